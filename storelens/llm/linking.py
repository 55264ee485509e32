"""Finding links between documents that share a bucket, and the groups that
links join, directly or through others."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.session import materialize


def _whole_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows that come sorted by ``bucket``, cut only between buckets."""
    held = None
    for batch in batches:
        new = pa.Table.from_batches([batch])
        held = pa.concat_tables([held, new]).combine_chunks() if held else new
        bucket = held["bucket"].to_numpy()
        if len(bucket) and bucket[0] != bucket[-1]:
            last = int(np.searchsorted(bucket, bucket[-1]))
            yield held.slice(0, last)
            held = held.slice(last)
    if held:
        yield held


def links_within_buckets(buckets: DataFrame, search: Callable[[pa.Table], pa.RecordBatch], crowd: int) -> DataFrame:
    """The links (``a``, ``b``) that ``search`` finds among the rows of
    ``buckets`` (``node``, ``fingerprint``, ``bucket``); it is given some
    whole buckets at a time.

    A bucket with more than ``crowd`` rows is dealt into parts, and each two
    parts are searched together by a task of their own.
    """
    crowded = materialize(buckets.groupBy("bucket").count().filter(F.col("count") > crowd)
                          .select("bucket", F.ceil(F.col("count") / crowd).alias("parts")))
    if not crowded.isEmpty():
        part = F.pmod(F.xxhash64("node"), F.coalesce("parts", F.lit(1)))
        buckets = (buckets.join(crowded, "bucket", "left")
                   .select("node", "fingerprint", "bucket", part.alias("part"),
                           F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)).alias("other"))
                   .select("node", "fingerprint",
                           F.xxhash64("bucket", F.least("part", "other"), F.greatest("part", "other"))
                           .alias("bucket")))
    return (buckets.repartition("bucket").sortWithinPartitions("bucket")
            .mapInArrow(lambda batches: map(search, _whole_buckets(batches)), "a long, b long"))


def _lowest_neighbour(pairs: DataFrame) -> DataFrame:
    return pairs.join(pairs.groupBy("a").agg(F.min("b").alias("low")), "a")


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node that ``links`` (``a``, ``b``) mention, as
    rows (``node``, ``component``); a component is named by its lowest node.

    Each round ties every node's larger neighbours to its lowest neighbour,
    and then the node itself and its smaller neighbours, until the links are
    stars around the lowest nodes.  The number of rounds grows with the
    logarithm of the longest chain.  A round's links are written to shared
    storage, so a lost executor does not send the job back to the start.
    """
    links = materialize(links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct())
    before = None
    while True:
        state = links.agg(F.count(F.lit(1)), F.expr("bit_xor(xxhash64(a, b))")).first()
        if state == before or not state[0]:
            root = F.col("b")
            return links.select(F.col("a").alias("node"), root.alias("component")).union(
                links.select(root.alias("node"), root.alias("component")).distinct())
        before = state
        both = links.union(links.select("b", "a"))
        larger = (_lowest_neighbour(both).filter("b > a").select(F.col("b").alias("a"), F.least("a", "low").alias("b"))
                  .distinct())
        tied = _lowest_neighbour(larger)
        links = materialize(tied.filter("b <> low").select(F.col("b").alias("a"), F.col("low").alias("b"))
                            .union(tied.select("a", "low")).distinct())
