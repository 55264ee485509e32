"""Fingerprints that stay alike when a text is edited.

Randomised edit embedding: a reader walks over the characters of a text and,
at each step, writes down the one it stands on; a random table shared by all
texts says, by step and character, whether it then moves on or stays.  Two
readers that an edit has put out of step fall into step again by chance, so
texts a few edits apart have written sequences a few places apart: edit
distance becomes Hamming distance.

A fingerprint samples the written sequence.  Every place of the fingerprint
owns a random share of the steps and keeps the character of the step ranked
lowest among those the walk reached, so texts of nearly equal lengths sample
the same steps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator, Sequence
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.linking import connected_components, links_within_buckets
from storelens.session import materialize

PLACES, SYMBOLS, SEED = 128, 15, 11
STEPS = 1 << 16  # the walk's random table repeats after so many steps
CHECK_EVERY = 64
LONGEST_SLICE = 1 << 20
DIGITS = np.frombuffer(b"0123456789abcdef", np.uint8)

_random = np.random.default_rng(SEED)
MOVES = _random.integers(0, 2, (STEPS, 256), np.uint8)
SYMBOL_OF = _random.integers(1, SYMBOLS + 1, (PLACES, 256), np.uint8)


@lru_cache(maxsize=None)
def sampled_steps(power: int) -> dict[int, int]:
    """Steps below ``2 ** power`` at which a place of the fingerprint finds a
    lower rank than at all its steps before, with that place.

    Ranks are drawn in slices of at most ``LONGEST_SLICE`` steps, the same
    ones for every power, so a very long text takes time but no more memory."""
    draw = np.random.default_rng(SEED)
    lowest, found, start = np.full(PLACES, 2.0), {}, 0
    while start < 1 << power:
        size = min(max(start, 1 << 10), LONGEST_SLICE)
        places, ranks = draw.integers(0, PLACES, size, np.uint8), draw.random(size)
        for at in np.flatnonzero(ranks < lowest[places]).tolist():  # few, once each place has met many steps
            if ranks[at] < lowest[places[at]]:
                lowest[places[at]], found[start + at] = ranks[at], int(places[at])
        start += size
    return found


def fingerprints(texts: Sequence[str]) -> np.ndarray:
    """A row of ``PLACES`` symbols for each text; 0 where a short text has
    nothing to sample."""
    marks = np.zeros((len(texts), PLACES), np.uint8)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    if not lengths.sum():
        return marks
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    codes = np.r_[(codes * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8), np.zeros(CHECK_EVERY, np.uint8)]
    end = np.cumsum(lengths)
    at, row = end - lengths, np.arange(len(texts))
    steps = sampled_steps(max(10, int(16 * lengths.max()).bit_length()))
    step = 0
    while True:
        going = at < end
        if not going.all():
            at, end, row = at[going], end[going], row[going]
        if not len(at):
            return marks
        for step in range(step, step + CHECK_EVERY):
            here = codes.take(at)
            place = steps.get(step)
            if place is not None:
                inside = at < end
                marks[row[inside], place] = SYMBOL_OF[place].take(here[inside])
            at = at + MOVES[step % STEPS].take(here)
        step += 1


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The share of equal places among those that either text fills."""
    filled = ((a > 0) | (b > 0)).sum(-1)
    return np.where(filled > 0, ((a == b) & (a > 0)).sum(-1) / np.maximum(filled, 1), 1.0)


def as_text(marks: np.ndarray) -> list[str]:
    flat = DIGITS[marks].tobytes().decode()
    return [flat[i:i + PLACES] for i in range(0, len(flat), PLACES)]


def as_marks(column: pa.Array) -> np.ndarray:
    flat = np.frombuffer("".join(column.to_pylist()).encode(), np.uint8).reshape(-1, PLACES)
    return np.searchsorted(DIGITS, flat).astype(np.uint8)


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` (a hexadecimal digit for each place) of
    every row of ``docs`` (``doc_id``, ``text``).  Equal texts have equal
    fingerprints; NULL and empty texts have one of zeros."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [text or "" for text in batch["text"].to_pylist()]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(as_text(fingerprints(texts)), pa.string())],
                                             ["doc_id", "fingerprint"])

    return (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
            .mapInArrow(read, "doc_id long, fingerprint string"))


def links_among(rows: pa.Table, least: float) -> pa.RecordBatch:
    """Links that join what all pairs alike in a share ``least`` would join,
    within each bucket of ``rows`` (``bucket``, ``fingerprint``, ``node``,
    sorted by bucket): each document reached looks only among those not
    reached yet."""
    bucket, node = rows["bucket"].to_numpy(), rows["node"].to_numpy()
    a, b = [node[:0]], [node[:0]]
    edges = np.r_[np.flatnonzero(np.r_[True, bucket[1:] != bucket[:-1]]), len(bucket)]
    for start, end in zip(edges, edges[1:]):
        if end - start < 2:
            continue
        marks, own = as_marks(rows["fingerprint"].slice(start, end - start)), node[start:end]
        left = np.arange(end - start)
        while len(left) > 1:
            queue, left = [left[0]], left[1:]
            while queue and len(left):
                at = queue.pop()
                alike = likeness(marks[at], marks[left]) >= least
                a.append(np.full(alike.sum(), own[at]))
                b.append(own[left[alike]])
                queue.extend(left[alike])
                left = left[~alike]
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x), pa.int64()) for x in (a, b)], ["a", "b"])


def band_length(least: float) -> int:
    """The longest bands of which two fingerprints alike in a share ``least``
    (above 0) always have an equal one that is not empty.

    The places that either text fills lie in at least ``filled / length``
    bands, so one band is equal if fewer places than that differ.
    """
    differing = {filled: max(d for d in range(filled + 1) if (filled - d) / filled >= least)
                 for filled in range(1, PLACES + 1)}
    return max(n for n in range(1, PLACES + 1) if all(d * n < filled for filled, d in differing.items()))


def similar_documents(docs: DataFrame, least: float = 0.8, crowd: int = 10_000) -> DataFrame:
    """Group the documents whose fingerprints are alike in a share ``least``
    of their places, directly or through others, as ``doc_id`` and
    ``component_id`` (the smallest of the group), for every row.

    Bit-sampled banding: fingerprints that agree in a band of neighbouring
    places meet there and are compared in full.  Bands are so short that any
    two that are ``least`` alike share one, so no link is lost.  Equal texts
    are compared once; NULL and empty texts form one group; rows without a
    ``doc_id`` have no group; other columns are ignored.
    """
    band = band_length(least)
    marked = materialize(fingerprint_documents(docs))
    nodes = materialize(marked.filter("doc_id is not null").groupBy("fingerprint").agg(F.min("doc_id").alias("node")))
    # Places left empty by short texts say nothing about likeness.
    bands = F.array_compact(F.array(*[
        F.when(own != "0" * min(band, PLACES - i), F.xxhash64(F.lit(i), own))
        for i in range(0, PLACES, band) for own in [F.substring("fingerprint", i + 1, band)]]))
    links = links_within_buckets(nodes.select("node", "fingerprint", F.explode(bands).alias("bucket")),
                                 lambda rows: links_among(rows, least), crowd)
    named = (nodes.join(connected_components(links), "node", "left")
             .select("fingerprint", F.coalesce("component", "node").alias("component_id")))
    return (marked.join(named, "fingerprint", "left")
            .select("doc_id", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")))


COMPARED = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
            "near_edited double, near_next double")
BORDER = "partition long, first boolean, text string"


def _compare(ids: list, texts: list[str], following: list[str]) -> pa.RecordBatch:
    """Each text beside its edited form and the text that follows it."""
    edited = []
    for text, after in zip(texts, following):
        tail = len(text) // 4
        edited.append(text[:len(text) - tail] + after[:tail])
    own, other = np.split(fingerprints([*texts, *edited]), 2)
    after = np.r_[own[1:], fingerprints(following[-1:])] if following[:-1] == texts[1:] else fingerprints(following)
    hashes = [hashlib.sha256(text.encode()).hexdigest() for text in edited]
    columns = [ids, list(map(len, texts)), hashes, as_text(own), as_text(other), likeness(own, other),
               likeness(own, after)]
    names = [part.split()[0] for part in COMPARED.split(", ")]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def compare_with_edits(docs: DataFrame, chunk_chars: int = 4_000_000) -> DataFrame:
    """Fingerprint every document of ``docs`` (``doc_id``, ``text``) and an
    edited form of it, whose last quarter is replaced by the beginning of the
    next document (by ``doc_id``; after the last comes the first).

    Returns ``doc_id``, ``n_chars``, the SHA-256 of the edited text, both
    fingerprints, and how like the document's fingerprint is to that of its
    edited form and of the next document (0 to 1).  NULL texts count as
    empty; rows that share a ``doc_id`` follow each other by their texts; a
    single document follows itself; an empty table gives no rows; other
    columns are ignored.

    The documents are sorted by range, and a task reads its range in order.
    The last document of a range waits for the first of the next one; these
    pairs, one for each range, are compared afterwards.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition = TaskContext.get().partitionId()

        def rows(compared: pa.RecordBatch | None, borders: list[tuple]) -> pa.RecordBatch:
            """Finished rows, or documents at a border of the range."""
            size = compared.num_rows if compared else len(borders)
            done = compared.columns if compared else [pa.array([b[0] for b in borders], pa.int64()),
                                                      *(pa.nulls(size, k) for k in kinds[1:])]
            last = list(zip(*borders)) or [[None] * size] * 3
            return pa.RecordBatch.from_arrays(
                [*done, pa.array([None if compared else partition] * size, pa.int64()),
                 pa.array(last[1], pa.bool_()), pa.array(last[2], pa.string())],
                [part.split()[0] for part in f"{COMPARED}, {BORDER}".split(", ")])

        kinds = [pa.int64(), pa.int64(), *[pa.string()] * 3, *[pa.float64()] * 2]
        ids: list = []
        texts: list[str] = []
        size, begun = 0, False
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                text = text.as_py() or ""
                if not begun:
                    yield rows(None, [(doc_id, True, text)])
                    begun = True
                ids.append(doc_id)
                texts.append(text)
                size += len(text)
                if size >= chunk_chars and len(texts) > 1:
                    yield rows(_compare(ids[:-1], texts[:-1], texts[1:]), [])
                    ids, texts, size = ids[-1:], texts[-1:], len(text)
        if len(texts) > 1:
            yield rows(_compare(ids[:-1], texts[:-1], texts[1:]), [])
        if texts:
            yield rows(None, [(ids[-1], False, texts[-1])])

    def join_borders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _compare(*(batch[c].to_pylist() for c in ("doc_id", "text", "following")))

    ordered = (docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text"), F.lit("")).alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text"))
    found = materialize(ordered.mapInArrow(read, f"{COMPARED}, {BORDER}"))
    starts = found.filter("first").select("partition", F.col("text").alias("following"))
    # Which range follows which: a row of two numbers for each range.
    order = Window.orderBy("partition")
    follows = starts.select("partition", F.coalesce(
        F.lead("partition").over(order), F.min("partition").over(Window.partitionBy())).alias("next"))
    ends = found.filter("not first").select("partition", "doc_id", "text").join(follows, "partition")
    crossed = (ends.join(starts.withColumnRenamed("partition", "next"), "next")
               .select("doc_id", "text", "following").mapInArrow(join_borders, COMPARED))
    return found.filter("partition is null").drop("partition", "first", "text").union(crossed)
