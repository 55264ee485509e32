"""Near-duplicate documents by SimHash fingerprints.

A fingerprint has 64 bits, each set when it is set in the hashes of more than
half of the document's word shingles, so texts that share most shingles have
fingerprints that differ in few bits.

Fingerprints within ``max_bits`` are found exactly.  Cut into
``max_bits + 3`` blocks, two such fingerprints agree in at least three, so
they meet in a bucket of equal blocks.  In a bucket, the Hamming distances to
a table of reference fingerprints are computed first: a distance to a
reference differs by no more than the distance between two fingerprints, so a
pair whose coordinates differ by more is discarded unseen, and only survivors
are compared.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.linking import connected_components, links_within_buckets
from storelens.llm.texts import utf8
from storelens.session import materialize

BITS, SHARED_BLOCKS, SEED = 64, 3, 42
REFERENCES = np.random.default_rng(SEED).integers(0, 2**64, 16, np.uint64)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """The fingerprint as a signed 64-bit integer."""
    from xxhash import xxh64_digest

    words = text.lower().split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        shingles = iter([b" ".join(words)])
        count = 1
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words))))
        count = len(words) - shingle_words + 1
    hashes = np.frombuffer(b"".join(map(xxh64_digest, shingles, repeat(SEED))), np.uint8).reshape(count, 8)
    ones = sum(np.unpackbits(hashes[i:i + 65536], axis=1).sum(0, np.int64) for i in range(0, count, 65536))
    return int.from_bytes(np.packbits(2 * ones > count).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, shingle_words: int, carried: Sequence[str] = ()) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(text.as_py(), shingle_words) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(found, pa.int64()), *(batch[c] for c in carried)],
                ["doc_id", "fingerprint", *carried])

    return (docs.select(F.col("doc_id").cast("long"), utf8(), *carried)
            .mapInArrow(read, ", ".join(["doc_id long, fingerprint long", *(f"{c} string" for c in carried)])))


def block_masks(max_bits: int) -> list[int]:
    """Masks of every choice of blocks, as signed 64-bit integers."""
    blocks = max_bits + SHARED_BLOCKS
    edges = [BITS * i // blocks for i in range(blocks + 1)]
    parts = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [reduce(int.__or__, chosen) for chosen in combinations(parts, SHARED_BLOCKS)]
    return [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]


def _apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    return np.bitwise_count(a ^ b)


def _near(prints: np.ndarray, table: np.ndarray, a, b, max_bits: int) -> np.ndarray:
    """Which pairs are near: first by the table, then exactly."""
    kept = np.flatnonzero((np.abs(table[a] - table[b]) <= max_bits).all(axis=1))
    a, b = (x[kept] if np.ndim(x) else x for x in (a, b))
    return kept[_apart(prints[a], prints[b]) <= max_bits]


def links_in_bucket(prints: np.ndarray, table: np.ndarray, max_bits: int) -> Iterator[tuple[int, np.ndarray]]:
    """Links that join all that near pairs join, fewer than fingerprints:
    each one reached looks only among those not reached yet, and of them only
    at those as far from the first reference."""
    left = np.argsort(table[:, 0], kind="stable")
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            first = table[left, 0]
            low, high = (np.searchsorted(first, x, side) for x, side in (
                (table[at, 0] - max_bits, "left"), (table[at, 0] + max_bits, "right")))
            hits = low + _near(prints, table, left[low:high], at, max_bits)
            if len(hits):
                yield at, left[hits]
                queue.extend(left[hits])
                left = np.delete(left, hits)


def bucket_links(rows: pa.Table, max_bits: int, few: int = 16) -> pa.RecordBatch:
    """Links among rows (``bucket``, ``fingerprint``, ``node``) sorted by
    bucket."""
    bucket, prints, node = (rows[c].to_numpy() for c in ("bucket", "fingerprint", "node"))
    prints = prints.view(np.uint64)
    starts = np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]])
    sizes = np.diff(np.r_[starts, len(bucket)])
    shared = np.repeat(sizes > 1, sizes)
    table = np.zeros((len(bucket), len(REFERENCES)), np.int8)
    table[shared] = _apart(prints[shared, None], REFERENCES)
    a, b = [], []
    small = np.flatnonzero(np.repeat((sizes > 1) & (sizes <= few), sizes))
    for step in range(1, few):
        one, two = small[:-step], small[step:]
        same = bucket[one] == bucket[two]
        one, two = one[same], two[same]
        near = _near(prints, table, one, two, max_bits)
        a.append(node[one[near]])
        b.append(node[two[near]])
    for start, size in zip(starts[sizes > few], sizes[sizes > few]):
        part = slice(start, start + size)
        for one, two in links_in_bucket(prints[part], table[part], max_bits):
            a.append(np.full(len(two), node[part][one]))
            b.append(node[part][two])
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])


def near_links(nodes: DataFrame, max_bits: int, crowd: int = 50_000) -> DataFrame:
    """Links (``a``, ``b``) that join the ``nodes`` (``node``,
    ``fingerprint``, no fingerprint twice) as all pairs within ``max_bits``
    would."""
    buckets = nodes.select("node", "fingerprint", F.explode(F.array(*[
        F.xxhash64(F.lit(i), F.col("fingerprint").bitwiseAND(F.lit(mask).cast("long")))
        for i, mask in enumerate(block_masks(max_bits))])).alias("bucket"))
    return links_within_buckets(buckets, lambda rows: bucket_links(rows, max_bits), crowd)


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """Group the documents of ``docs`` (``doc_id``, ``text``) whose
    fingerprints differ in at most ``max_bits`` bits, directly or through
    others.

    Returns ``doc_id``, ``fingerprint`` (long) and ``component_id``, the
    smallest ``doc_id`` of the group, for every row.  Words are lower-cased
    (A-Z) and parted by ASCII white space.  A text of fewer words than a
    shingle is one shingle; NULL, empty and blank texts have fingerprint 0
    and are grouped like any other.  Equal texts are compared once, however
    many there are.  Repeated rows each get their row; an empty table gives
    none; other columns are ignored.
    """
    marked = materialize(fingerprints(docs, shingle_words))
    nodes = materialize(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    components = connected_components(near_links(nodes.filter("node is not null"), max_bits))
    named = (nodes.join(components, "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")


def first_of_each_group(docs: DataFrame, key: str, shingle_words: int = 3, max_bits: int = 3) -> DataFrame:
    """The ``key`` (a column of strings) of the first document of each group
    that ``near_duplicates`` describes: the one with the smallest ``doc_id``,
    and among those that share it the smallest key.

    Groups are joined by fingerprint and not by ``doc_id``, so different texts
    under one id stay apart.
    """
    nodes = materialize(fingerprints(docs, shingle_words, [key]).groupBy("fingerprint")
                        .agg(F.min(F.struct("doc_id", key)).alias("first")))
    components = connected_components(near_links(nodes.select(F.col("fingerprint").alias("node"), "fingerprint"),
                                                 max_bits))
    return (nodes.withColumnRenamed("fingerprint", "node").join(components, "node", "left")
            .groupBy(F.coalesce("component", "node")).agg(F.min("first").alias("first")).select(f"first.{key}"))
