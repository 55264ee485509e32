"""Packing documents into training sequences of a fixed length.

Sum-of-squares online packing: windows that are partly filled are counted by
their fill level, and every document goes to the level at which the sum of
the squared counts grows least.  That keeps the levels evenly used, so later
documents find a window they complete, and most documents stay whole.

A task packs its documents in blocks of a bounded number of tokens.  Windows
still open at the end of a block are filled up from the emptiest ones, and
what then remains is cut into sequences whose lengths are powers of two, so
no sequence needs padding.
"""

from __future__ import annotations

import os
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

from storelens.llm.texts import utf8

PIECES = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
          "sequence_id long, offset long")
ID_BYTES = 4


class WordIds(dict):
    """Token ids of the words seen so far, as little-endian unsigned 32-bit
    integers.

    The tokenizer never joins characters across white space, so a text's ids
    are those of its words in turn, and a word that recurs is encoded once.
    The table is emptied when it holds ``limit`` words.
    """

    def __init__(self, path: str, limit: int = 1_000_000, longest: int = 100):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer, self.limit, self.longest = Tokenizer.from_file(path), limit, longest

    def __missing__(self, word: bytes) -> bytes:
        found = self.tokenizer.encode(word.decode("utf-8", "replace"), add_special_tokens=False).ids
        ids = np.array(found, "<u4").tobytes()
        if len(word) <= self.longest:
            if len(self) >= self.limit:
                self.clear()
            self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if b"<|" not in text:  # special tokens are written in lower case only
            text = text.lower()
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_ids(path: str) -> WordIds:
    """One table for each Python worker, kept from task to task."""
    return WordIds(path)


class Piece:
    """Consecutive token ids of one document."""

    __slots__ = ("doc_id", "start", "ids", "doc_tokens")

    def __init__(self, doc_id: int, start: int, ids: bytes, doc_tokens: int):
        self.doc_id, self.start, self.ids, self.doc_tokens = doc_id, start, ids, doc_tokens

    def __len__(self) -> int:
        return len(self.ids) // ID_BYTES

    def cut(self, length: int) -> tuple[Piece, Piece]:
        at = length * ID_BYTES
        return (Piece(self.doc_id, self.start, self.ids[:at], self.doc_tokens),
                Piece(self.doc_id, self.start + length, self.ids[at:], self.doc_tokens))


class Packer:
    """Windows of ``window`` tokens being filled; ``full`` holds those done."""

    def __init__(self, window: int):
        self.window = window
        self.full: list[list[Piece]] = []
        self._reset()

    def _reset(self) -> None:
        self.open: dict[int, list[list[Piece]]] = {}
        # Moving a window from level h to h + n changes the sum of squared
        # counts by 2 * (count[h + n] - count[h] + 1).  Half a count at level
        # 0 and minus half a count at the top make the same expression hold
        # for a new window and for one that is completed and no longer counted.
        self.counts = np.zeros(self.window + 1)
        self.counts[0], self.counts[-1] = 0.5, -0.5

    def add(self, document: Piece) -> None:
        while len(document) >= self.window:
            head, document = document.cut(self.window)
            self.full.append([head])
        if not len(document):
            return
        size = len(document)
        before = self.counts[: self.window - size + 1]
        growth = np.where(before > 0, self.counts[size:] - before, np.inf)
        level = len(growth) - 1 - int(np.argmin(growth[::-1]))  # of equals, the fullest
        window = []
        if level:
            window = self.open[level].pop()
            self.counts[level] -= 1
        window.append(document)
        if level + size == self.window:
            self.full.append(window)
        else:
            self.open.setdefault(level + size, []).append(window)
            self.counts[level + size] += 1

    def close(self) -> None:
        """Fill the open windows from the emptiest ones, cutting documents
        where a gap ends, and split the last into powers of two."""
        left = deque(w for level in sorted(self.open, reverse=True) for w in self.open[level])
        self._reset()
        while left:
            window = left.popleft()
            gap = self.window - sum(map(len, window))
            while gap and left:
                piece = left[-1].pop()
                if len(piece) > gap:
                    piece, rest = piece.cut(gap)
                    left[-1].append(rest)
                window.append(piece)
                gap -= len(piece)
                if not left[-1]:
                    left.pop()
            if gap:
                self.full.extend(powers_of_two(window))
            else:
                self.full.append(window)


def powers_of_two(pieces: list[Piece]) -> Iterator[list[Piece]]:
    pieces = pieces[::-1]
    total = sum(map(len, pieces))
    for power in reversed(range(total.bit_length())):
        need = total & (1 << power)
        sequence = []
        while need:
            piece = pieces.pop()
            if len(piece) > need:
                piece, rest = piece.cut(need)
                pieces.append(rest)
            sequence.append(piece)
            need -= len(piece)
        if sequence:
            yield sequence


def pack_documents(docs: DataFrame, tokenizer: str | None = None, window: int = 4096, end_id: int = 2,
                   block_windows: int = 1024) -> DataFrame:
    """Pack the texts of ``docs`` (``doc_id``, ``text``) into sequences.

    ``tokenizer`` is a tokenizer file that every executor can read; by
    default ``word_bpe_49k.json`` in the folder that the environment variable
    TOKENIZER_DIR names.  Each document's ids are followed by ``end_id``.

    Returns a row for each piece of a document: ``ids`` (little-endian
    unsigned 32-bit integers), ``start`` (the document's ids before it),
    ``length``, ``doc_tokens``, and its place, ``sequence_id`` and ``offset``.
    Every id lies in exactly one piece, and every sequence has ``window`` ids
    or a power of two below it.  A NULL or empty text is a document of the
    end id alone; rows that repeat are packed as often as they occur; an
    empty table gives no pieces; other columns are ignored.
    """
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = word_ids(tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
        packer, waiting = Packer(window), 0
        next_id = TaskContext.get().partitionId() << 40

        def emit() -> pa.RecordBatch:
            nonlocal next_id
            rows = []
            for sequence in packer.full:
                offset = 0
                for p in sequence:
                    rows.append((p.doc_id, p.start, len(p), p.ids, p.doc_tokens, next_id, offset))
                    offset += len(p)
                next_id += 1
            packer.full = []
            kinds = [pa.int64(), pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
            return pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*rows) if rows else [()] * 7, kinds)], names)

        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"]):
                ids = words.encode(text.as_py()) + end
                packer.add(Piece(doc_id, 0, ids, len(ids) // ID_BYTES))
                waiting += len(ids) // ID_BYTES
                if waiting >= block_windows * window:
                    packer.close()
                    yield emit()
                    waiting = 0
        packer.close()
        yield emit()

    return docs.select("doc_id", utf8()).mapInArrow(pack, PIECES)
