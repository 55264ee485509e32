"""Aligning the tokens of two tokenizers over the same texts.

Both tokenizers cut a text's bytes into consecutive pieces, A and B.  Merging
the two sorted lists of piece ends shows which pieces overlap, and where both
end, a group of pieces ends that cover the same bytes.

The merge runs along a path through the table of all A and B ends.  Diagonals
at equal distances, searched by bisection, cut the path into pieces of equal
work that need nothing from each other, however the texts are spread over them.
Every piece emits its overlaps, and groups that cross a cut are joined again.

Both tokenizers start anew with each word, so documents are read in chunks whose
different words are aligned once; each document repeats what its words gave.

How common an overlap is gets counted over the whole corpus.  A chunk of
documents asks for the counts of the id pairs that it holds, once each, so the
shuffled rows are far fewer than overlaps, and no pair is hot.
"""

from __future__ import annotations

import os
import re
from array import array
from base64 import b64decode
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.session import materialize

BYTE_BPE_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
SPACE = "\u2581"
#: White space before a space, where tokens can reach over the border of two words.
UNEVEN = re.compile(r"(?:\A|\s) | \Z")


class TwoTokenizers:
    """The token ids of texts under both tokenizers, as little-endian unsigned
    32-bit integers.

    Both start a new token where a space follows anything but white space.  A
    text's ids are then those of its words in turn, and a word that recurs is
    encoded once.  Known words are forgotten when they take ``limit`` bytes.
    """

    def __init__(self, a_file: str, b_file: str, limit: int = 150 << 20):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        with open(a_file, "rb") as lines:
            ranks = {b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.a = Encoding("a", pat_str=BYTE_BPE_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.b = SentencePieceProcessor(model_file=b_file)
        self.a_bytes = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.a_bytes[rank] = token
        pieces = map(self.b.id_to_piece, range(self.b.get_piece_size()))
        self.b_bytes = [bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace(SPACE, " ").encode()
                        for i, piece in enumerate(pieces)]
        self.a_lengths, self.b_lengths = (np.array([len(t) for t in tokens]) for tokens in (self.a_bytes, self.b_bytes))
        # Ids as written in a list of groups: followed by "," within a group,
        # by "|" after its last A and by ";" after its last B.
        self.written = [b"%d%c" % (i, sign) for tokens, signs in ((self.a_bytes, b",|"), (self.b_bytes, b",;"))
                        for i in range(len(tokens)) for sign in signs]
        self.written_lengths = np.array(list(map(len, self.written)))
        self.a_words: dict[str, bytes] = {}
        self.b_words: dict[str, bytes | None] = {}  # None: changed by a tokenizer
        self.used, self.limit = 0, limit

    def learn(self, words: list[str]) -> None:
        # Words that a space can follow are one text to A, cut again where each ends.
        joined = [word for word in words if " " not in word and not word[-1:].isspace()]
        ids = np.array(self.a.encode_ordinary("".join([" " + word for word in joined])), "<u4")
        ends = np.cumsum([1 + len(word.encode()) for word in joined], dtype=np.int64)
        borders = 4 * np.searchsorted(np.cumsum(self.a_lengths[ids]), ends, "right")
        packed, start = ids.tobytes(), 0
        for word, end in zip(joined, borders.tolist()):
            self.a_words[word], start = packed[start:end], end
        for word, b in zip(words, self.b.encode(words, num_threads=1)):
            if word not in self.a_words:
                self.a_words[word] = array("I", self.a.encode_ordinary(" " + word)).tobytes()
            same = (" " + word).encode() == b"".join(map(self.b_bytes.__getitem__, b))
            self.b_words[word] = array("I", b).tobytes() if same else None
            self.used += 200 + 10 * len(word)

    def encode_words(self, words: list[str]) -> tuple[list[bytes], list[bytes | None]]:
        """The ids of different words, each after a space; None for B where it
        changes the word."""
        a = list(map(self.a_words.get, words))
        if None in a:
            if self.used > self.limit:
                self.a_words.clear()
                self.b_words.clear()
                self.used = 0
            self.learn([word for word in words if word not in self.a_words])
            a = list(map(self.a_words.__getitem__, words))
        return a, list(map(self.b_words.__getitem__, words))

    def encode(self, text: str | None) -> tuple[bytes, bytes]:
        """The ids of a text after a space; none if it is empty or its bytes
        are not those of its tokens."""
        words = split_words(text)
        different = list(dict.fromkeys(words))
        a, b = (dict(zip(different, ids)) for ids in self.encode_words(different))
        if None in b.values():
            return b"", b""
        return b"".join(map(a.__getitem__, words)), b"".join(map(b.__getitem__, words))


def numbering() -> defaultdict[str, int]:
    """Numbers new keys from 0 on, in the order in which they are looked up."""
    numbers = defaultdict(int)
    numbers.default_factory = numbers.__len__
    return numbers


def split_words(text: str | None) -> list[str]:
    """The parts of a text that tokens never reach over, or all of it."""
    if not text:
        return []
    return [text] if UNEVEN.search(text) else text.split(" ")


@lru_cache(maxsize=1)
def two_tokenizers(a_file: str, b_file: str) -> TwoTokenizers:
    """One table for each Python worker, kept from task to task."""
    return TwoTokenizers(a_file, b_file)


def cut_path(a: np.ndarray, b: np.ndarray, work: int) -> tuple[np.ndarray, np.ndarray]:
    """Where to cut the sorted ends ``a`` and ``b`` so that each piece merges
    ``work`` of them.  The path crosses diagonal ``d`` after ``i`` ends of
    ``a`` and ``d - i`` of ``b``; all diagonals are bisected side by side."""
    diagonals = np.r_[0, np.arange(work, len(a) + len(b), work), len(a) + len(b)]
    low, high = np.maximum(0, diagonals - len(b)), np.minimum(diagonals, len(a))
    while (open_ := np.flatnonzero(low < high)).size:
        middle = (low[open_] + high[open_]) // 2
        further = a[middle] <= b[diagonals[open_] - middle - 1]
        low[open_[further]], high[open_[~further]] = middle[further] + 1, middle[~further]
    i, j = low, diagonals - low
    # An end in both lists stays whole: a cut between its two entries moves on.
    inner = np.flatnonzero((i > 0) & (j < len(b)))
    j[inner] += a[i[inner] - 1] == b[j[inner]]
    return i, j


def overlaps(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The overlapping tokens within one piece of the path, as places in ``a``
    and in ``b``, and which ends of each are shared.  Each end closes exactly
    one overlap."""
    after_a, after_b = np.searchsorted(b, a), np.searchsorted(a, b)
    a_shared, b_shared = np.zeros(len(a), bool), np.zeros(len(b), bool)
    inside = np.flatnonzero(after_a < len(b))
    inside = inside[b[after_a[inside]] == a[inside]]
    a_shared[inside], b_shared[after_a[inside]] = True, True
    own = np.flatnonzero(~b_shared)
    return np.r_[np.arange(len(a)), after_b[own]], np.r_[after_a, own], a_shared, b_shared


def align(a_lengths: np.ndarray, b_lengths: np.ndarray, work: int = 1 << 16) -> tuple[np.ndarray, ...]:
    """Overlaps and shared ends of two ways to cut the same bytes."""
    a, b = np.cumsum(a_lengths), np.cumsum(b_lengths)
    i, j = cut_path(a, b, work)
    pieces = []
    for a_from, a_to, b_from, b_to in zip(i, i[1:], j, j[1:]):
        a_at, b_at, a_shared, b_shared = overlaps(a[a_from:a_to], b[b_from:b_to])
        pieces.append((a_at + a_from, b_at + b_from, a_shared, b_shared))
    return tuple(map(np.concatenate, zip(*pieces)))


def written_order(a_shared: np.ndarray, b_shared: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Places of all tokens in a list that holds, group after group, the
    group's A tokens and then its B tokens.  A group ends with a shared end,
    so numbering these joins the groups that cross a cut of the path."""
    a_ends, b_ends = np.flatnonzero(a_shared) + 1, np.flatnonzero(b_shared) + 1
    a_group, b_group = np.cumsum(a_shared) - a_shared, np.cumsum(b_shared) - b_shared
    return np.arange(len(a_shared)) + np.r_[0, b_ends][a_group], np.arange(len(b_shared)) + a_ends[b_group]


def write_words(words: TwoTokenizers, codes: np.ndarray, ends: np.ndarray, at_once: int = 1 << 16) -> list[bytes]:
    """The groups of each word as ``a1,a2|b1;a3|b2,b3;``.  A word's codes reach
    up to its end."""
    written = b"".join(b"".join(map(words.written.__getitem__, codes[at:at + at_once].tolist()))
                       for at in range(0, len(codes), at_once))
    borders = np.r_[0, np.cumsum(words.written_lengths[codes])][np.r_[0, ends]].tolist()
    return [written[start:end] for start, end in zip(borders, borders[1:])]


def write_groups(written: list[bytes], places: np.ndarray, digest: bool, at_once: int = 1 << 16) -> str:
    """The groups of one document, or the SHA-256 of them; empty without
    tokens."""
    parts = (b"".join(map(written.__getitem__, places[at:at + at_once].tolist())) for at in range(0, len(places), at_once))
    if not len(places):
        return ""
    if not digest:
        return b"".join(parts)[:-1].decode()
    found, held = sha256(), b""
    for part in parts:
        found.update(held)
        held = part
    found.update(held[:-1])
    return found.hexdigest()


def aligned_chunk(words: TwoTokenizers, doc_ids: list, texts: list[np.ndarray], different: list[str], digest: bool,
                  chunk: int) -> pa.RecordBatch:
    """Align some documents in one go.  ``texts`` are the places of their words
    in ``different``.  Both tokenizers start anew with each word, so a word is
    aligned once, however often it occurs.  All that is counted over the corpus
    goes by id pairs, numbered within the chunk; its first row lists them."""
    encoded = words.encode_words(different)
    changed = np.array([ids is None for ids in encoded[1]], bool)
    if changed.any():
        texts = [places[:0] if changed[places].any() else places for places in texts]
        encoded = tuple([b"" if skip else ids for ids, skip in zip(side, changed)] for side in encoded)
    a, b = (np.frombuffer(b"".join(ids), "<u4").astype(np.int64) for ids in encoded)
    a_counts, b_counts = (np.array([len(ids) // 4 for ids in side], np.int64) for side in encoded)
    a_at, b_at, a_shared, b_shared = align(words.a_lengths[a], words.b_lengths[b])
    a_word = np.repeat(np.arange(len(different)), a_counts)
    n_links, n_groups = (np.bincount(places, minlength=len(different)) for places in (a_word[a_at], a_word[a_shared]))
    pairs, number = np.unique(a[a_at] * len(words.b_lengths) + b[b_at], return_inverse=True)
    number = number[np.argsort(a_word[a_at], kind="stable")]

    # From words to documents: each occurrence of a word repeats its links.
    word = np.concatenate(texts)
    document = np.repeat(np.arange(len(texts)), [len(places) for places in texts])
    repeated = n_links[word]
    first_link = (np.cumsum(n_links) - n_links)[word] - (np.cumsum(repeated) - repeated)
    link_pair = number[np.repeat(first_link, repeated) + np.arange(repeated.sum())]
    held, times = np.unique(np.repeat(document * len(pairs), repeated) + link_pair, return_counts=True)
    held_document, held_pair = np.divmod(held, max(1, len(pairs)))

    codes = np.empty(len(a) + len(b), np.int64)
    a_place, b_place = written_order(a_shared, b_shared)
    codes[a_place] = 2 * a + a_shared
    codes[b_place] = 2 * (len(words.a_lengths) + b) + b_shared
    written = write_words(words, codes, np.cumsum(a_counts + b_counts))
    groups = [write_groups(written, places, digest) for places in texts]

    def for_each(counts: np.ndarray) -> pa.Array:
        sums = np.r_[0, np.cumsum(counts[word])]
        borders = np.r_[0, np.cumsum([len(places) for places in texts])]
        return pa.array(sums[borders[1:]] - sums[borders[:-1]])

    def lists(values: np.ndarray) -> pa.Array:
        borders = np.searchsorted(held_document, np.arange(len(doc_ids) + 1))
        return pa.ListArray.from_arrays(pa.array(borders, pa.int32()), pa.array(values, pa.int32()))

    def first(values: np.ndarray) -> pa.Array:
        return pa.array([values] + [None] * (len(doc_ids) - 1), pa.list_(pa.int64()))

    return pa.RecordBatch.from_arrays(
        [pa.array(doc_ids, pa.int64()), *map(for_each, (a_counts, b_counts, n_groups, n_links)), pa.array(groups),
         pa.array(np.full(len(doc_ids), chunk)), lists(held_pair), lists(times), first(pairs),
         first(np.bincount(held_pair, minlength=len(pairs)))],
        ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "chunk", "pair_places", "pair_times", "pairs",
         "pair_documents"])


ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, groups string"
CHUNKED = (f"{ALIGNED}, chunk long, pair_places array<int>, pair_times array<int>, pairs array<long>, "
           "pair_documents array<long>")


def rate_links(docs: pa.Table, counts: pa.Table) -> pa.Table:
    """Sum up for each document of a chunk what is known of its id pairs."""
    counts = counts.sort_by("place")
    places = docs["pair_places"].combine_chunks()
    place, times = places.flatten().to_numpy(), docs["pair_times"].combine_chunks().flatten().to_numpy().astype(np.int64)
    borders = np.r_[0, np.cumsum(np.diff(places.offsets.to_numpy()))]

    def total(column: str) -> np.ndarray:
        sums = np.r_[0, np.cumsum(counts[column].to_numpy()[place] * times)]
        return sums[borders[1:]] - sums[borders[:-1]]

    rated = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups"])
    return rated.append_column("n_best", pa.array(total("best"))).append_column("count_sum", pa.array(total("documents")))


def align_tokens(docs: DataFrame, a_file: str | None = None, b_file: str | None = None, digest: bool = False,
                 chunk_tokens: int = 1 << 21) -> DataFrame:
    """Align the tokens of two tokenizers over the texts of ``docs``
    (``doc_id``, ``text``), each read after a space.

    ``a_file`` holds the ranks of a byte-level BPE and ``b_file`` a
    SentencePiece model; every executor can read them.  By default they are
    ``byte_bpe_50k.tiktoken`` and ``piece_bpe_32k.model`` in the folder that
    the environment variable TOKENIZER_DIR names.

    Returns for every row ``doc_id``, ``n_a`` and ``n_b`` (tokens),
    ``n_groups``, ``n_links`` (overlapping pairs of tokens), ``groups``
    (``a1,a2|b1;a3|b2,b3``: the ids of each group; with ``digest`` the SHA-256
    of that), ``n_best`` (links whose id pair occurs in as many documents as
    any pair of its A id) and ``count_sum`` (over all links, the documents
    that hold their id pair).

    NULL and empty texts, and those that a tokenizer changes, have no tokens:
    their numbers are 0 and ``groups`` is empty.  Special tokens written in a
    text are plain text.  Very long texts are aligned piece by piece.  Rows
    that repeat count as documents of their own, an empty table gives no rows,
    and other columns are ignored.
    """
    folder = os.environ.get("TOKENIZER_DIR", "")
    files = (a_file or os.path.join(folder, "byte_bpe_50k.tiktoken"), b_file or os.path.join(folder, "piece_bpe_32k.model"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = two_tokenizers(*files)
        chunk = TaskContext.get().partitionId() << 32

        def aligned() -> pa.RecordBatch:
            return aligned_chunk(words, doc_ids, texts, list(places), digest, chunk)

        waiting, doc_ids, texts, places = 0, [], [], numbering()
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                parts = split_words(text.as_py())
                doc_ids.append(doc_id)
                texts.append(np.fromiter(map(places.__getitem__, parts), np.int32, len(parts)))
                # No text has more tokens of one kind than bytes.
                waiting += text.as_buffer().size if parts else 0
                if waiting >= chunk_tokens:
                    yield aligned()
                    chunk, waiting, doc_ids, texts, places = chunk + 1, 0, [], [], numbering()
        if doc_ids:
            yield aligned()

    b_ids = _pieces(files[1])
    aligned = materialize(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).mapInArrow(read, CHUNKED))
    held = (aligned.filter("pairs is not null")
            .select("chunk", F.posexplode(F.arrays_zip("pairs", "pair_documents")).alias("place", "held"))
            .select("chunk", "place", F.col("held.pairs").alias("pair"), "held.pair_documents"))
    most = F.max("documents").over(Window.partitionBy(F.floor(F.col("pair") / b_ids)))
    counts = (held.groupBy("pair").agg(F.sum("pair_documents").alias("documents"))
              .withColumn("best", (F.col("documents") == most).cast("long")))
    return (aligned.drop("pairs", "pair_documents").groupBy("chunk")
            .cogroup(held.join(counts, "pair").select(F.col("chunk").alias("of"), "place", "documents", "best").groupBy("of"))
            .applyInArrow(rate_links, f"{ALIGNED}, n_best long, count_sum long"))


@lru_cache
def _pieces(b_file: str) -> int:
    from sentencepiece import SentencePieceProcessor

    return SentencePieceProcessor(model_file=b_file).get_piece_size()
