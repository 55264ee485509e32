"""Sampling the documents of a corpus that resemble a small target set.

Importance resampling: features (runs of words) are hashed into buckets, and
each bucket gains or loses weight by how much commoner it is in the target set
than in the corpus.  An array of those gains scores the documents, Gumbel
noise is added, and the highest scores are drawn.

The lowest score drawn is not found by sorting the corpus.  A quantile sketch
brackets it, exact counts on both sides tell whether the bracket holds it (if
not, it is widened), and only the rows within the bracket are sorted.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import floor, log
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from storelens.llm.texts import utf8
from storelens.session import materialize

#: Lower-case letters for A-Z, and a space for all other ASCII but digits.
FOLDED = bytes(b if b > 127 or bytes([b]).isalnum() else 32 for b in range(256)).lower()


def bucket_counts(text: bytes, longest_run: int, buckets: int) -> tuple[int, np.ndarray]:
    """The number of words, and the bucket of every run of words."""
    words = text.translate(FOLDED).split()
    runs = [words] + [[b" ".join(words[i:i + n]) for i in range(len(words) - n + 1)] for n in range(2, longest_run + 1)]
    return len(words), np.concatenate([np.fromiter(map(crc32, run), np.int64, len(run)) for run in runs]) % buckets


def count_features(texts: DataFrame, longest_run: int, buckets: int) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch["text"]:
                counts += np.bincount(bucket_counts(text.as_py(), longest_run, buckets)[1], minlength=buckets)
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[seen])], ["bucket", "features"])

    totals = np.zeros(buckets, np.int64)
    for bucket, features in (texts.select(utf8()).mapInArrow(count, "bucket long, features long")
                             .groupBy("bucket").agg(F.sum("features")).collect()):  # a row for each bucket
        totals[bucket] = features
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """1000 times the log of how much commoner a bucket is in the target."""
    a, b = int(corpus.sum()) + len(corpus), int(target.sum()) + len(target)
    return np.array([floor(1000 * log((t + 1) * a / ((s + 1) * b))) for s, t in zip(corpus.tolist(), target.tolist())])


def numbered(rows: DataFrame, *order: Column) -> DataFrame:
    """``rows`` with their ``rank`` in ``order``, from 1, sorted and numbered in
    many tasks: what earlier tasks hold is added to a row's place in its own."""
    ordered = materialize(rows.orderBy(*order).withColumn("place", F.monotonically_increasing_id())
                          .withColumn("part", F.shiftright("place", 33)))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy("part").count().select("part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    rank = F.col("before") + F.col("place").bitwiseAND(F.lit((1 << 33) - 1)) + 1
    return ordered.join(F.broadcast(parts), "part").withColumn("rank", rank).drop("part", "place", "before")


def best_first() -> list[Column]:
    return [F.desc("score"), F.asc_nulls_last("doc_id")]


def last_drawn(scored: DataFrame, number: int, drawn: int, margin: float = 0.001) -> Row:
    """The row at place ``drawn`` of ``number`` by falling score."""
    while True:
        share = 1 - drawn / number
        bracket = scored.agg(F.percentile_approx("score", [max(0.0, share - margin), min(1.0, share + margin)],
                                                 10_000).alias("b"))
        low, high = bracket.first().b
        above, reached = scored.agg(F.count_if(F.col("score") > high), F.count_if(F.col("score") >= low)).first()
        if above < drawn <= reached:
            within = numbered(scored.filter(F.col("score").between(low, high)).select("score", "doc_id"), *best_first())
            return within.filter(F.col("rank") == drawn - above).first()
        margin *= 4


def sample_like_target(docs: DataFrame, target: DataFrame, percent: int = 10, least_words: int = 20, longest_run: int = 1,
                       buckets: int = 10_000, seed: int = 2024) -> DataFrame:
    """Draw ``percent`` of the documents of ``docs`` (``doc_id``, ``text``)
    with at least ``least_words`` words, in proportion to how much they
    resemble the texts of ``target`` (``text``).

    Returns for every document ``doc_id``, ``n_features``, ``weight`` (the sum
    of its features' gains), ``score`` (with noise that depends on ``seed`` and
    ``doc_id`` alone) and ``rank`` (from 1 by falling score, ties to the
    smaller ``doc_id``; NULL if not drawn).

    NULL and empty texts have no words, weigh 0 and are not drawn; very long
    texts are read whole; rows that repeat are drawn one by one; documents
    without an id share one noise and come last among equals; an empty target
    makes rare features gain; an empty table gives no rows; other columns are
    ignored.
    """
    gains = bucket_gains(count_features(docs, longest_run, buckets), count_features(target, longest_run, buckets))

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [(words, len(own), int(gains[own].sum())) for words, own in (
                bucket_counts(text.as_py(), longest_run, buckets) for text in batch["text"])]
            columns = zip(*found) if found else [()] * 3
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, pa.int64()) for c in columns)],
                                             ["doc_id", "n_words", "n_features", "weight"])

    named = F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    drawn_number = F.conv(F.substring(F.sha2(named.cast("binary"), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((drawn_number + 0.5) / float(1 << 32))))
    scored = materialize(docs.select(F.col("doc_id").cast("long"), utf8())
                         .mapInArrow(weigh, "doc_id long, n_words long, n_features long, weight long")
                         .withColumn("score", F.col("weight") + noise))
    able = F.col("n_words") >= least_words
    number = scored.filter(able).count()
    drawn = percent * number // 100
    columns = ["doc_id", "n_features", "weight", "score"]
    unranked = F.lit(None).cast("long").alias("rank")
    if not drawn:
        return scored.select(*columns, unranked)
    last = last_drawn(scored.filter(able), number, drawn)
    among_equals = F.lit(True) if last.doc_id is None else F.coalesce(F.col("doc_id") <= last.doc_id, F.lit(False))
    taken = able & ((F.col("score") > last.score) | (F.col("score") == last.score) & among_equals)
    # Repeated rows can share the last place; those beyond it are not drawn.
    rank = F.when(F.col("rank") <= drawn, F.col("rank")).alias("rank")
    return (numbered(scored.filter(taken).select(columns), *best_first()).select(*columns, rank)
            .union(scored.filter(~taken).select(*columns, unranked)))
