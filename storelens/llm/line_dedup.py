"""Removing lines that many documents repeat.

Two Bloom filters, of hashes seen in one document and in two or more, tell
which lines may be repeats: a line seen once is in the second filter only by
chance.  Only suspected repeats are sent through a shuffle, where the exact
number of documents and the first of them are found.

The filters' size follows from the number of lines, up to a bound on what each
worker holds.  Tasks send the places of the bits they would set, not whole
filters, so what they send grows with the lines and not with the number of
tasks.  With far more lines than bits the filter suspects more lines than need
be, and the result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import utf8
from storelens.session import materialize

SHARD_BITS = 1 << 20
BITS_PER_LINE = 8
KEY_BYTES = 16


def line_keys(text: bytes) -> list[bytes]:
    """A 128-bit hash for each line, stripped and in lower case (both ASCII
    only); an empty line has none."""
    from xxhash import xxh3_128_digest

    return [line and xxh3_128_digest(line) for line in map(bytes.strip, text.lower().split(b"\n"))]


def bit_places(keys: np.ndarray, bits: int) -> np.ndarray:
    """Two places in a filter for each key, from the halves of its hash."""
    return np.frombuffer(keys, "<u8").reshape(-1, 2) & np.uint64(bits - 1)


def filter_size(docs: DataFrame, most: int) -> int:
    """Bits of a filter for all lines of ``docs``: a power of two, one shard
    at least and ``most`` at most."""
    text = F.col("text").cast("string")
    breaks = F.octet_length(text) - F.octet_length(F.replace(text, F.lit("\n"), F.lit("")))
    lines = docs.select(F.sum(F.coalesce(breaks, F.lit(0)) + 1)).first()[0] or 0
    return min(most, max(SHARD_BITS, 1 << (BITS_PER_LINE * lines - 1).bit_length()))


def _document_keys(text: bytes) -> list[bytes]:
    return [key for key in dict.fromkeys(line_keys(text)) if key]


def seen_twice(docs: DataFrame, bits: int, chunk: int = 1_000_000) -> np.ndarray:
    """The filter of lines seen in two documents or more, as packed bits."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def places(keys: list[bytes]) -> pa.RecordBatch:
            found, counts = np.unique(np.frombuffer(b"".join(keys), f"V{KEY_BYTES}"), return_counts=True)
            once = np.unique(bit_places(found, bits))
            twice = np.unique(bit_places(found[counts > 1], bits))
            edges = np.arange(0, bits + 1, SHARD_BITS, dtype=np.uint64)
            columns = [[(p[a:b] % SHARD_BITS).astype("<u4").tobytes() for a, b in zip(at, at[1:])]
                       for p in (once, twice) for at in [np.searchsorted(p, edges)]]
            return pa.RecordBatch.from_arrays(
                [pa.array(range(bits // SHARD_BITS), pa.int32()), *(pa.array(c, pa.binary()) for c in columns)],
                ["shard", "once", "twice"])

        keys: list[bytes] = []
        for batch in batches:
            for text in batch["text"]:
                keys += _document_keys(text.as_py())
                if len(keys) >= chunk:
                    yield places(keys)
                    keys = []
        if keys:
            yield places(keys)

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shards: dict[int, np.ndarray] = {}
        for batch in batches:
            for shard, once, twice in zip(*(batch[c] for c in ("shard", "once", "twice"))):
                seen = shards.setdefault(shard.as_py(), np.zeros((2, SHARD_BITS), bool))
                once, twice = (np.frombuffer(x.as_py(), "<u4") for x in (once, twice))
                seen[1, once] |= seen[0, once]
                seen[0, once] = True
                seen[1, twice] = True
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(shards), pa.int32()),
             pa.array([np.packbits(s[1]).tobytes() for s in shards.values()], pa.binary())], ["shard", "bits"])

    sent = docs.select(utf8()).mapInArrow(mark, "shard int, once binary, twice binary")
    merged = sent.filter("length(once) > 0").repartition("shard").mapInArrow(merge, "shard int, bits binary")
    packed = np.zeros((bits // SHARD_BITS, SHARD_BITS // 8), np.uint8)
    for row in merged.toLocalIterator():  # bits / 8 bytes in all
        packed[row.shard] = np.frombuffer(row.bits, np.uint8)
    return packed.reshape(-1)


def repeated_lines(docs: DataFrame, min_docs: int, filter_bits: int) -> DataFrame:
    """The keys of lines found in at least ``min_docs`` documents, and the
    first of these."""
    filter_bits = filter_size(docs, filter_bits)
    twice = docs.sparkSession.sparkContext.broadcast(seen_twice(docs, filter_bits))

    def suspects(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packed = twice.value
        for batch in batches:
            found = [_document_keys(text.as_py()) for text in batch["text"]]
            keys = np.frombuffer(b"".join(key for own in found for key in own), f"V{KEY_BYTES}")
            at = bit_places(keys, filter_bits)
            hit = ((packed[at >> np.uint64(3)] << (at & np.uint64(7)).astype(np.uint8)) & 128 > 0).all(axis=1)
            owner = np.repeat(np.arange(len(found)), list(map(len, found)))[hit]
            yield pa.RecordBatch.from_arrays([pa.array(keys[hit].tolist(), pa.binary()), batch["doc_id"].take(owner)],
                                             ["key", "doc_id"])

    return (docs.select(F.col("doc_id").cast("long"), utf8()).mapInArrow(suspects, "key binary, doc_id long")
            .groupBy("key").agg(F.count(F.lit(1)).alias("documents"), F.min("doc_id").alias("first"))
            .filter(F.col("documents") >= min_docs).select("key", "first"))


def drop_repeated_lines(docs: DataFrame, min_docs: int = 10, keep_first: bool = False,
                        filter_bits: int = 1 << 30, broadcast_keys: int = 1_000_000) -> DataFrame:
    """Drop every line of ``docs`` (``doc_id``, ``text``) that at least
    ``min_docs`` documents hold, wherever it stands; with ``keep_first``, the
    document of the smallest ``doc_id`` keeps its own.

    Lines end at ``\\n`` and are compared without ASCII white space at their
    ends and with A-Z in lower case; empty lines stay.  A row is a document,
    so rows that repeat count each time.  Returns the rows with ``text``
    replaced (NULL becomes empty) and ``n_lines`` (before) and ``n_dropped``
    added; columns of these names are replaced, others stay as they are.

    ``filter_bits`` (a power of two) bounds the filter's size, which is what
    the driver and each worker hold.  Up to ``broadcast_keys`` repeated lines
    are sent to all workers; more are joined to their documents.
    """
    docs = docs.drop("n_lines", "n_dropped").withColumn("text", utf8())
    repeated = materialize(repeated_lines(docs, min_docs, filter_bits))
    columns = docs.columns
    # A document travels as one struct, so no column of it can clash with those added here.
    rows = docs.select(F.struct(*[docs[c] for c in columns]).alias("doc"), F.col("doc_id").cast("long").alias("of"))
    if repeated.count() <= broadcast_keys:
        known = docs.sparkSession.sparkContext.broadcast({bytes(r.key): r.first for r in repeated.collect()})
    else:
        known = None

        def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [_document_keys(text.as_py()) for text in batch["text"]]
                owner = np.repeat(np.arange(len(found)), list(map(len, found)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array([key for own in found for key in own], pa.binary()), batch["doc_id"].take(owner)],
                    ["key", "id"])

        own = (docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(keys, "key binary, id long")
               .join(repeated, "key").groupBy("id")
               .agg(F.collect_set(F.struct("key", "first")).alias("repeated")))
        rows = rows.join(own, F.col("of").eqNullSafe(F.col("id")), "left")

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        everywhere = known.value if known else {}
        for batch in batches:
            texts, before, dropped = [], [], []
            doc = pa.RecordBatch.from_struct_array(batch["doc"])
            for at, (doc_id, text) in enumerate(zip(batch["of"].to_pylist(), doc["text"])):
                text = text.as_py()
                lines, keys = text.split(b"\n"), line_keys(text)
                first = everywhere if known else {r["key"]: r["first"] for r in batch["repeated"][at].as_py() or ()}
                kept = [line for line, key in zip(lines, keys)
                        if key not in first or keep_first and first[key] == doc_id]
                texts.append(b"\n".join(kept))
                before.append(len(lines))
                dropped.append(len(lines) - len(kept))
            texts = pa.array(texts, pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays(
                [*(texts if c == "text" else doc[c] for c in columns),
                 pa.array(before, pa.int64()), pa.array(dropped, pa.int64())], [*columns, "n_lines", "n_dropped"])

    kinds = ", ".join(f"`{f.name}` {'string' if f.name == 'text' else f.dataType.simpleString()}"
                      for f in docs.schema)
    return rows.mapInArrow(drop, f"{kinds}, n_lines long, n_dropped long")
