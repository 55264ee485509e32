"""Approximate nearest neighbours by an inverted multi-index.

Vectors are cut into two halves, and each half is quantised by centroids of
its own, so every pair of centroids is a cell of the index.  The inner product
of a query with a pair is the sum of those of its halves.  A heap therefore
gives the cells of a query best first without looking at all of them, until
they hold enough entries, and only those entries are compared with the query
itself.

How many entries are enough depends on the data: it is measured on a sample of
queries, compared with every entry.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import materialize

FOUND = "query_id long, rank int, vec_id long, score double"
#: Tasks among which copies of one vector are spread before they meet.
SPREAD = 64


def taking_part(vectors: DataFrame) -> DataFrame:
    """Vectors in double precision with a ``key`` that only equal ones share;
    those NULL, zero or not finite throughout are left out."""
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    usable = F.col("vec_id").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    vector = F.transform("embedding", lambda x: x.cast("double"))
    return (vectors.filter(F.coalesce(usable, F.lit(False))).select(F.col("vec_id").cast("long"), vector.alias("vector"))
            .withColumn("key", F.concat_ws(" ", F.xxhash64("vector").cast("string"),
                                           F.xxhash64(F.lit(1), "vector").cast("string"))))


def distinct_vectors(vectors: DataFrame, members: int) -> DataFrame:
    """One row for all equal vectors, with the ``members`` smallest of their
    ids: no search returns more of them.  Copies are thinned out within
    ``SPREAD`` parts first, so one vector with very many meets in small numbers."""
    part = Window.partitionBy("key", F.pmod(F.xxhash64("vec_id"), F.lit(SPREAD))).orderBy("vec_id")
    return (vectors.withColumn("place", F.dense_rank().over(part)).filter(F.col("place") <= members)
            .groupBy("key").agg(F.any_value("vector").alias("vector"),
                                F.slice(F.array_sort(F.collect_set("vec_id")), 1, members).alias("vec_ids")))


def matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Vectors as rows; missing components count as zero."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    rows = np.zeros((len(vectors), width))
    rows[np.arange(width) < np.diff(vectors.offsets.to_numpy())[:, None]] = vectors.flatten().to_numpy()
    return rows


def nearest(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return (points @ centroids.T - (centroids**2).sum(axis=1) / 2).argmax(axis=1)


def fit_centroids(points: np.ndarray, number: int, rounds: int = 10) -> np.ndarray:
    centroids = points[:number].copy()
    for _ in range(rounds):
        own = nearest(points, centroids)
        sums = np.zeros_like(centroids)
        np.add.at(sums, own, points)
        counts = np.bincount(own, minlength=len(centroids))[:, None]
        centroids = np.where(counts, sums / np.maximum(counts, 1), centroids)
    return centroids


def best_pairs(first: np.ndarray, second: np.ndarray) -> Iterator[tuple[float, int]]:
    """Pairs of centroids by falling sum of their products with a query's
    halves, as (sum, cell)."""
    rows, columns = np.argsort(-first), np.argsort(-second)
    a, b = first[rows].tolist(), second[columns].tolist()
    heap = [(-a[0] - b[0], 0, 0)]
    while heap:
        below, i, j = heappop(heap)
        yield -below, int(rows[i]) * len(b) + int(columns[j])
        if j + 1 < len(b):
            heappush(heap, (-a[i] - b[j + 1], i, j + 1))
        if not j and i + 1 < len(a):
            heappush(heap, (-a[i + 1] - b[0], i + 1, 0))


@dataclass
class MultiIndex:
    """Centroids of both halves, and the entries in each cell.  Its size is
    bounded by the number of centroids, whatever is indexed."""

    first: np.ndarray
    second: np.ndarray
    shard_rows: int
    sizes: np.ndarray | None = None

    @property
    def width(self) -> int:
        return self.first.shape[1] + self.second.shape[1]

    def halves(self, points: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return points[:, :self.first.shape[1]], points[:, self.first.shape[1]:]

    def products(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        a, b = self.halves(queries)
        return a @ self.first.T, b @ self.second.T

    def cells(self, points: np.ndarray) -> np.ndarray:
        a, b = self.halves(points)
        return nearest(a, self.first) * len(self.second) + nearest(b, self.second)

    def reach(self, first: np.ndarray, second: np.ndarray, entries: int) -> tuple[float, np.ndarray]:
        """The cells that a query visits until they hold ``entries``, and the
        sum of the last of them."""
        held, visited = 0, []
        for total, cell in best_pairs(first, second):
            if self.sizes[cell]:
                visited.append(cell)
                held += int(self.sizes[cell])
                if held >= entries:
                    break
        return total, np.array(visited)

    def shards(self, cells: np.ndarray) -> np.ndarray:
        """The shards over which the entries of ``cells`` are spread.  Entries
        lie in the order of their cells and are cut every ``shard_rows``."""
        ends = np.cumsum(self.sizes)
        low, high = (ends - self.sizes)[cells] // self.shard_rows, (ends[cells] - 1) // self.shard_rows
        edges = np.zeros(int(ends[-1]) // self.shard_rows + 2, np.int64)
        np.add.at(edges, low, 1)
        np.add.at(edges, high + 1, -1)
        return np.flatnonzero(np.cumsum(edges) > 0)

    def shard_of(self, cells: np.ndarray, draws: np.ndarray) -> np.ndarray:
        """Each entry's shard: its place within its cell is drawn at random."""
        return ((np.cumsum(self.sizes) - self.sizes)[cells] + draws % self.sizes[cells]) // self.shard_rows


def fit_index(entries: DataFrame, number: int, width: int, sample_rows: int, most_centroids: int,
              shard_rows: int) -> MultiIndex:
    """An index of as many cells as to hold about 16 of the ``number`` entries
    each, up to ``most_centroids`` squared, fitted on about ``sample_rows``."""
    drawn = F.pmod(F.xxhash64("key"), F.lit(number)) < sample_rows
    sample = matrix(entries.filter(drawn).select("key", "vector").toArrow().sort_by("key")["vector"], width)
    centroids = max(1, min(most_centroids, int((number / 16) ** 0.5)))
    half = (width + 1) // 2
    return MultiIndex(fit_centroids(sample[:, :half], centroids), fit_centroids(sample[:, half:], centroids), shard_rows)


def entries_needed(entries: DataFrame, queries: np.ndarray, index: MultiIndex, k: int, recall: float) -> int:
    """How many entries queries must visit to meet the share ``recall`` of
    their ``k`` nearest, measured by comparing ``queries`` with all entries."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scores, cells = np.full((len(queries), k), -np.inf), np.zeros((len(queries), k), np.int64)
        for batch in batches:
            scores = np.hstack([scores, queries @ matrix(batch["vector"], index.width).T])
            cells = np.hstack([cells, np.tile(batch["cell"].to_numpy(), (len(queries), 1))])
            kept = np.argpartition(-scores, k - 1, axis=1)[:, :k]
            scores, cells = np.take_along_axis(scores, kept, 1), np.take_along_axis(cells, kept, 1)
        query, place = np.nonzero(np.isfinite(scores))
        yield pa.RecordBatch.from_arrays([pa.array(query), pa.array(cells[query, place]), pa.array(scores[query, place])],
                                         ["query", "cell", "score"])

    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "cell"))
    found = (entries.select("vector", "cell").mapInArrow(compare, "query long, cell long, score double")
             .withColumn("rank", rank).filter(F.col("rank") <= k).select("query", "cell").toArrow())
    first, second = index.products(queries)
    needed = []
    for query in range(len(queries)):
        order = np.argsort(-(first[query][:, None] + second[query]).ravel(), kind="stable")
        visited = np.empty(len(order), np.int64)
        visited[order] = np.cumsum(index.sizes[order])
        needed.append(visited[found["cell"].to_numpy()[found["query"].to_numpy() == query]])
    return int(np.quantile(np.concatenate(needed), recall, method="higher"))


def rerank(shard: pa.Table, index: MultiIndex, k: int, at_once: int = 512) -> pa.Table:
    """Compare the queries of a shard with the entries of the cells they
    visit, and keep the ``k`` best of each."""
    asked, entries = shard.filter(pc.field("asked")), shard.filter(~pc.field("asked")).sort_by("cell")
    vectors, cells = matrix(entries["vector"], index.width), entries["cell"].to_numpy()
    starts = np.flatnonzero(np.r_[len(cells) > 0, cells[1:] != cells[:-1]])
    found = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for at in range(0, len(asked) if len(cells) else 0, at_once):
        part = asked.slice(at, at_once)
        queries, reach = matrix(part["vector"], index.width), part["reach"].to_numpy()
        first, second = index.products(queries)
        scores = np.full((len(queries), len(vectors)), -np.inf)
        for start, end in zip(starts, np.r_[starts[1:], len(cells)]):
            i, j = divmod(int(cells[start]), len(index.second))
            visiting = np.flatnonzero(first[:, i] + second[:, j] >= reach - 1e-9 * np.abs(reach))
            scores[visiting, start:end] = queries[visiting] @ vectors[start:end].T
        if k < scores.shape[1]:
            top = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        else:
            top = np.tile(np.arange(scores.shape[1]), (len(scores), 1))
        query, place = np.nonzero(np.isfinite(np.take_along_axis(scores, top, 1)))
        entry = top[query, place]
        # Products summed in one order, wherever the entry stands in its shard.
        found.append((at + query, entry, np.einsum("ij,ij->i", queries[query], vectors[entry])))
    query, entry, score = map(np.concatenate, zip(*found))
    return pa.table({"key": asked["key"].take(query), "vec_ids": entries["vec_ids"].take(entry), "score": score})


def nearest_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, recall: float = 0.95,
                       sample_rows: int = 32_768, sample_queries: int = 256, most_centroids: int = 256,
                       shard_rows: int = 8_192, query_block: int = 65_536) -> DataFrame:
    """For each row of ``vectors`` (``vec_id``, ``embedding``) that
    ``is_query`` marks, the ``k`` other rows found to have the largest inner
    product with it.

    Returns ``query_id``, ``rank`` (from 1, ties to the smaller ``vec_id``),
    ``vec_id`` and ``score``, the inner product of the original vectors in
    double precision.  Every row is indexed; about the share ``recall`` of the
    true neighbours is found.  Centroids are fitted on about ``sample_rows``
    vectors, and the depth of the search on about ``sample_queries`` queries.

    Vectors that are NULL, all zero or hold a NULL or non-finite component
    take no part; where lengths differ, missing components count as zero.
    Rows that repeat count once, a query gets fewer rows if there are fewer
    others, an empty table gives none, and other columns are ignored.
    """
    spark = vectors.sparkSession
    entries = materialize(distinct_vectors(taking_part(vectors), k + 1))
    asked = taking_part(vectors.filter(is_query))
    queries = materialize(asked.groupBy("key").agg(F.any_value("vector").alias("vector")))
    number, width = entries.agg(F.count(F.lit(1)), F.max(F.size("vector"))).first()
    query_number = queries.count()
    if not query_number:
        return spark.createDataFrame([], FOUND)

    index = fit_index(entries, number, width, sample_rows, most_centroids, shard_rows)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.append_column("cell", pa.array(index.cells(matrix(batch["vector"], width))))

    entries = materialize(entries.mapInArrow(place, "key string, vector array<double>, vec_ids array<long>, cell long"))
    counts = entries.groupBy("cell").count().toArrow()  # a row for each cell at most
    index.sizes = np.zeros(len(index.first) * len(index.second), np.int64)
    index.sizes[counts["cell"].to_numpy()] = counts["count"].to_numpy()
    tried = queries.filter(F.pmod(F.xxhash64("key"), F.lit(query_number)) < sample_queries).select("vector").toArrow()
    depth = max(k + 1, entries_needed(entries, matrix(tried["vector"], width), index, k + 1, recall) if len(tried) else number)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            reached = [index.reach(a, b, depth) for a, b in zip(*index.products(matrix(batch["vector"], width)))]
            shards = [index.shards(cells) for _, cells in reached]
            yield pa.RecordBatch.from_arrays(
                [batch["key"], batch["vector"], pa.array([r for r, _ in reached], pa.float64()),
                 pa.array(shards, pa.list_(pa.int64()))], ["key", "vector", "reach", "shards"])

    def to_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.set_column(4, "draw", pa.array(index.shard_of(batch["cell"].to_numpy(), batch["draw"].to_numpy())))

    blocks = -(-query_number // query_block)
    stored = (entries.withColumn("draw", F.shiftrightunsigned(F.xxhash64(F.lit(2), "key"), 1))
              .mapInArrow(to_shards, "key string, vector array<double>, vec_ids array<long>, cell long, shard long")
              .withColumns({"asked": F.lit(False), "block": F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))}))
    # Walking the heap takes long for its few bytes, so queries are spread by number.
    visits = (queries.repartition(-(-query_number // 512)).mapInArrow(route, "key string, vector array<double>, reach double, shards array<long>")
              .withColumns({"asked": F.lit(True), "block": F.pmod(F.xxhash64("key"), F.lit(blocks)).cast("int"),
                            "shard": F.explode("shards")}).drop("shards"))
    found = (stored.unionByName(visits, allowMissingColumns=True).groupBy("shard", "block")
             .applyInArrow(lambda rows: rerank(rows, index, k + 1), "key string, vec_ids array<long>, score double"))
    best = F.row_number().over(Window.partitionBy("key").orderBy(F.desc("score"), "vec_id"))
    lists = (found.select("key", "score", F.explode("vec_ids").alias("vec_id")).withColumn("rank", best)
             .filter(F.col("rank") <= k + 1)
             .groupBy("key").agg(F.array_sort(F.collect_list(F.struct("rank", "vec_id", "score"))).alias("found")))
    others = F.filter("found", lambda f: f.vec_id != F.col("query_id"))
    return (asked.select("key", F.col("vec_id").alias("query_id")).distinct().join(lists, "key")
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("place", "f"))
            .select("query_id", (F.col("place") + 1).alias("rank"), "f.vec_id", "f.score"))
