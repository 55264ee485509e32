"""Exact top-k search by integer inner product.

Term-at-a-time accumulation: a block of vectors is turned into posting lists,
one for each dimension, of the vectors that are not zero there.  A query adds
each of its own dimensions, weighted, into a score array with a place for
every vector of the block.  The best of the block are selected by partition,
and the selections of all blocks are merged.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Postings = dict[int, tuple[np.ndarray | slice, np.ndarray]]
FOUND = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, scale: float) -> DataFrame:
    """Components as integers; vectors that are NULL or hold a NULL or
    non-finite component are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return (vectors.filter(F.col("vec_id").isNotNull() & F.coalesce(finite, F.lit(False)))
            .select(F.col("vec_id").cast("long"),
                    F.transform("embedding", lambda x: F.floor(x.cast("double") * scale)).alias("vector")))


def terms(vectors: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, dimension and weight of every component that is not zero."""
    vectors = vectors.combine_chunks()
    lengths = np.diff(vectors.offsets.to_numpy())
    weight = vectors.flatten().to_numpy(zero_copy_only=False)
    row = np.repeat(np.arange(len(lengths)), lengths)
    dimension = np.arange(len(weight)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    kept = weight != 0
    return row[kept], dimension[kept], weight[kept]


def postings(vectors: pa.ChunkedArray) -> Postings:
    row, dimension, weight = terms(vectors)
    order = np.argsort(dimension, kind="stable")
    row, dimension, weight = row[order], dimension[order], weight[order]
    starts = np.flatnonzero(np.r_[True, dimension[1:] != dimension[:-1]]) if len(dimension) else []
    lists = zip(np.split(row, starts[1:]), np.split(weight, starts[1:])) if len(dimension) else []
    # A dimension in which no vector is zero needs no list of places.
    return {int(dimension[at]): (slice(None) if len(rows) == len(vectors) else rows, weights)
            for at, (rows, weights) in zip(starts, lists)}


def best(scores: np.ndarray, k: int) -> np.ndarray:
    """Places of the ``k`` highest scores, of equal ones the first."""
    if len(scores) <= k:
        return np.arange(len(scores))
    least = np.partition(scores, len(scores) - k)[len(scores) - k]
    above = np.flatnonzero(scores > least)
    return np.r_[above, np.flatnonzero(scores == least)[:k - len(above)]]


def search_block(queries: pa.Table, vectors: pa.Table, k: int) -> pa.Table:
    vectors = vectors.sort_by("vec_id")
    ids, lists = vectors["vec_id"].to_numpy(), postings(vectors["vector"])
    row, dimension, weight = terms(queries["vector"])
    ends = np.searchsorted(row, np.arange(len(queries) + 1))
    found = []
    for at, query_id in enumerate(queries["query_id"].to_pylist()):
        scores = np.zeros(len(ids), np.int64)
        for d, w in zip(dimension[ends[at]:ends[at + 1]].tolist(), weight[ends[at]:ends[at + 1]]):
            if d in lists:
                places, weights = lists[d]
                scores[places] += w * weights
        others = np.r_[:np.searchsorted(ids, query_id), np.searchsorted(ids, query_id, "right"):len(ids)]
        top = others[best(scores[others], k)] if len(others) < len(ids) else best(scores, k)
        found.append((np.full(len(top), query_id), ids[top], scores[top]))
    columns = [np.concatenate(c) for c in zip(*found)] if found else [np.empty(0, np.int64)] * 3
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["query_id", "vec_id", "score"])


def top_k(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256,
          query_block: int = 8_192, vector_block: int = 32_768) -> DataFrame:
    """The ``k`` vectors of ``vectors`` (``vec_id``, ``embedding``) with the
    highest inner product with each row that ``is_query`` marks, itself left
    out.  Components count as ``floor(scale * x)``.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``; of
    equal scores the smaller ``vec_id`` comes first, and a query gets fewer
    rows if there are fewer other vectors.  Vectors that are NULL or hold a
    NULL or non-finite component take no part; where lengths differ, missing
    components count as zero.  Rows that repeat a ``vec_id`` count as one
    vector's own and are not found by it.  Other columns are ignored.

    Queries and vectors are dealt into blocks of bounded size, and a task
    compares one block of each.
    """
    whole = whole_vectors(vectors, scale)
    asked = whole_vectors(vectors.filter(is_query), scale).withColumnRenamed("vec_id", "query_id")
    query_blocks = max(1, -(-asked.count() // query_block))
    vector_blocks = max(1, -(-whole.count() // vector_block))

    def dealt(column: str, blocks: int) -> Column:
        return F.pmod(F.xxhash64(column), F.lit(blocks)).cast("int")

    def every(blocks: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))

    left = asked.select("query_id", "vector", dealt("query_id", query_blocks).alias("q"), every(vector_blocks).alias("v"))
    right = whole.select("vec_id", "vector", dealt("vec_id", vector_blocks).alias("v"), every(query_blocks).alias("q"))
    found = (left.groupBy("q", "v").cogroup(right.groupBy("q", "v"))
             .applyInArrow(lambda a, b: search_block(a.select(["query_id", "vector"]), b.select(["vec_id", "vector"]), k),
                           FOUND))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
