"""Mixing sources to target weights by balanced sampling.

Each source gets a share of all words by its weight, bounded by how often its
documents may be repeated.  Every document is taken a whole number of times;
what is left of the ratio is an inclusion probability, and the cube method
rounds these probabilities: it moves them along directions that change
neither the number of documents nor the number of words expected from the
source, until nearly all are 0 or 1.  A small landing problem remains, in
which the last documents are taken so that the words come out right.

A source of any size is dealt into blocks of bounded size that are rounded
side by side, each to its own expected totals.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product
from random import Random

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import materialize

WORD = r"[^\x20\x09-\x0D]+"
NEARLY = 1e-9


def source_targets(sizes: DataFrame, weights: Sequence[float], max_repeats: int) -> DataFrame:
    """The words wanted from each source: its share by weight of all words,
    at most ``max_repeats`` times what it has, the excess shared again by
    weight among the others.

    Weights go round in the order of the sources' names (by code point, NULL
    last).  With the sources in order of how soon they reach their bound, the
    words for each unit of weight rise while bounded sources are set aside
    and fall afterwards, so the level that holds for the rest is the highest.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("documents"))
    place = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (place % len(weights) + 1).cast("int"))
    bound = F.col("source_size") * max_repeats
    by_bound = Window.orderBy(bound / F.col("weight"), "place")
    everything = Window.partitionBy()
    earlier = by_bound.rowsBetween(Window.unboundedPreceding, -1)
    later = by_bound.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(everything) - F.coalesce(F.sum(bound).over(earlier), F.lit(0)))
             / F.sum("weight").over(later))
    return (totals.withColumn("place", place).withColumn("weight", weight).withColumn("level", level)
            .withColumn("target", F.least(bound.cast("double"), F.max("level").over(everything) * F.col("weight")))
            .select("source", "source_size", "documents", "target"))


def balance(chances: np.ndarray, sizes: np.ndarray, draw: Random, undecided: int = 10) -> np.ndarray:
    """Round ``chances`` in place to 0 or 1, keeping their sum and the sum
    weighted by ``sizes``; returns the at most ``undecided`` (3 or more) places
    still between.

    Each move follows the largest open document, projected on the directions
    that change neither sum: it is decided while all others give way a little,
    and the last ones open are small.
    """
    chances[:] = np.where((chances < NEARLY) | (chances > 1 - NEARLY), np.round(chances), chances)
    left = np.flatnonzero((chances > 0) & (chances < 1))
    left = left[np.argsort(-sizes[left], kind="stable")]
    while len(left) > undecided:
        now, off = chances[left], sizes[left] - sizes[left].mean()
        spread = off @ off
        for followed in range(3):  # at most two documents can be tied down by the two sums
            step = -1 / len(left) - (off[followed] / spread * off if spread else 0 * off)
            step[followed] += 1
            if step[followed] > NEARLY:
                break
        step[np.abs(step) < 1e-12] = 0
        moving = step != 0
        up, down = (1 - now[moving]) / step[moving], -now[moving] / step[moving]
        ahead, back = np.maximum(up, down).min(), -np.minimum(up, down).max()
        now = now + (ahead if draw.random() * (ahead + back) < back else -back) * step
        decided = (now < NEARLY) | (now > 1 - NEARLY)
        chances[left] = np.where(decided, np.round(now), now)
        left = left[~decided]
    return left


def land(chances: np.ndarray, sizes: np.ndarray, left: np.ndarray) -> None:
    """Decide the documents left by the combination whose words come nearest
    to those expected, of equal ones that with the nearest number."""
    words, number = chances[left] @ sizes[left], chances[left].sum()
    own = sizes[left].tolist()
    chances[left] = min(product((0, 1), repeat=len(left)), key=lambda taken: (
        abs(words - sum(size for size, t in zip(own, taken) if t)), abs(number - sum(taken)), taken))


def mix_sources(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), max_repeats: int = 3,
                block: int = 5_000, carried: Sequence[str] = ()) -> DataFrame:
    """How often to take each document of ``docs`` (``doc_id``, ``text``,
    ``source``) so that the sources reach their targets.

    Returns, for every row, ``doc_id``, ``source``, ``size`` (words parted by
    ASCII white space; 0 for NULL and empty texts), ``source_size``,
    ``target`` (words wanted from the source), ``copies`` (0 to
    ``max_repeats``), ``taken`` (words times copies) and the ``carried``
    columns.  A NULL source is a
    source of its own; documents without words are taken like others of their
    source but count for nothing; rows that repeat are decided one by one; an
    empty table gives no rows; other columns are ignored.  The same rows give
    the same mix, however they are stored.
    """
    words = F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long")
    sizes = materialize(docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), words.alias("size"),
                                    *carried))
    targets = source_targets(sizes, weights, max_repeats)
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    placed = (sizes.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
              .withColumn("copies", F.least(F.floor(ratio + NEARLY), F.lit(max_repeats)))
              .withColumn("chance", F.greatest(ratio - F.col("copies"), F.lit(0.0)))
              .withColumn("order", F.xxhash64("doc_id", "size"))
              .withColumn("block", F.pmod("order", F.ceil(F.col("documents") / block)))
              .select("doc_id", "source", "size", "source_size", "target", "copies", "chance", "order", "block",
                      *carried))

    def rounded(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["order", "doc_id", "size", *carried], ignore_index=True)
        chances, words = rows["chance"].to_numpy(copy=True), rows["size"].to_numpy()
        land(chances, words, balance(chances, words, Random(f"{rows['source'][0]}/{rows['block'][0]}")))
        return rows.assign(copies=rows["copies"] + chances.astype("int64"))

    return (placed.groupBy("source", "block").applyInPandas(rounded, placed.schema)
            .select("doc_id", "source", "size", "source_size", "target", "copies",
                    (F.col("size") * F.col("copies")).alias("taken"), *carried))
