"""Sampling the documents of a corpus that resemble good text.

Importance resampling: two generative models count hashed word n-grams, one
over texts labelled good (the target), one over the whole corpus (the raw
text).  A document's importance is the ratio of its probabilities under the
two.  Adding Gumbel noise to the log ratios and taking the k highest draws k
documents without replacement in proportion to their importance.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import utf8
from storelens.session import materialize

#: Runs of letters and digits, or of other signs.
TOKEN = re.compile(rb"[a-z0-9\x80-\xff]+|[^\sa-z0-9\x80-\xff]+")
BUCKET_BITS = 14
MIX = np.uint64(0x9E3779B97F4A7C15)


def ngrams(text: bytes) -> np.ndarray:
    """The hashed words and word pairs of a text."""
    tokens = TOKEN.findall(text.lower())
    words = np.fromiter(map(crc32, tokens), np.uint64, len(tokens))
    pairs = words[:-1] * np.uint64(0x100000001B3) + words[1:]
    return (np.concatenate([words, pairs]) * MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)


def log_ratios(docs: DataFrame, good: DataFrame) -> np.ndarray:
    """For each n-gram bucket, the log of its probability in the ``good``
    documents over that in all ``docs``.  ``good`` (``doc_id``) is small."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for text, is_good in zip(batch["text"], batch["good"].to_pylist()):
                own = np.bincount(ngrams(text.as_py()), minlength=1 << BUCKET_BITS)
                counts[0] += own
                if is_good:
                    counts[1] += own
        seen = np.flatnonzero(counts[0])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(counts[0, seen]), pa.array(counts[1, seen])],
                                         ["bucket", "raw", "target"])

    marked = docs.select("doc_id", utf8()).join(F.broadcast(good.withColumn("good", F.lit(True))), "doc_id", "left")
    totals = (marked.select("text", "good").mapInArrow(count, "bucket long, raw long, target long")
              .groupBy("bucket").agg(F.sum("raw"), F.sum("target")).collect())  # a row for each bucket
    counts = np.ones((2, 1 << BUCKET_BITS))
    for bucket, raw, target in totals:
        counts[:, bucket] += raw, target
    raw, target = counts / counts.sum(axis=1, keepdims=True)
    return np.log(target / raw)


def log_importance(docs: DataFrame, ratios: np.ndarray, carried: Sequence[str] = ()) -> DataFrame:
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [float(ratios[ngrams(text.as_py())].sum()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.float64()), *(batch[c] for c in carried)],
                ["doc_id", "log_importance", *carried])

    return (docs.select(F.col("doc_id").cast("long"), utf8(), *carried)
            .mapInArrow(score, ", ".join(["doc_id long, log_importance double", *(f"{c} string" for c in carried)])))


def kth_highest(values: DataFrame, k: int, bins: int = 10_000) -> float:
    """The ``k``-th highest of the column ``value``, exactly: counts by range
    narrow down where it lies until few distinct values are left."""
    while True:
        low, high = values.agg(F.min("value"), F.max("value")).first()
        width = (high - low) / bins
        if not width or low + width == low:
            return low
        place = F.least(F.floor((F.col("value") - low) / width), F.lit(bins - 1))
        for place_, count in sorted(values.groupBy(place).count().collect(), reverse=True):
            if k <= count:
                break
            k -= count
        values = values.filter(place == place_)
        if count <= bins:
            return sorted((r.value for r in values.select("value").collect()), reverse=True)[k - 1]


def sample_by_importance(docs: DataFrame, labels: DataFrame, good_rows: int = 20_000, seed: int = 7,
                         carried: Sequence[str] = ()) -> DataFrame:
    """Draw the documents of ``docs`` (``doc_id``, ``text``) that resemble
    those that ``labels`` (``doc_id``, ``quality``) calls good (1).

    As many are drawn as are likelier under the target model than under the
    raw one.  The raw model counts every document; the target model counts at
    most ``good_rows`` labelled ones, chosen by a hash of their ids.

    Returns ``doc_id``, ``log_importance`` and the ``carried`` columns
    (strings) of the documents drawn.  NULL
    and empty texts hold nothing against them, have the log importance 0 and
    are drawn like others; equal documents are drawn one by one; without good
    labels or documents nothing is drawn; other columns are ignored.
    """
    good = (labels.filter("quality = 1 and doc_id is not null").select(F.col("doc_id").cast("long")).distinct()
            .orderBy(F.xxhash64("doc_id"), "doc_id").limit(good_rows))
    scored = materialize(log_importance(docs, log_ratios(docs, good), carried))
    likely = scored.filter("log_importance >= 0").count() if not good.isEmpty() else 0
    if not likely:
        return scored.limit(0)
    uniform = (F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 11) + 0.5) / float(1 << 53)
    noisy = scored.withColumn("value", F.col("log_importance") - F.log(-F.log(uniform)))
    return noisy.filter(F.col("value") >= kth_highest(noisy, likely)).select("doc_id", "log_importance", *carried)
