"""Toxicity scores from a small recurrent network.

A bidirectional gated recurrent network reads windows of words and pools its
states by attention.  A word enters as a learned vector, the sum of one for
the word and one for each of its character n-grams, and as how much more often
its n-grams, and the word, occur in toxic texts than in others.  One part of
the labelled sample gives these rates, the other trains vectors and network
together, so that the network learns how far the rates hold for texts it has
not seen.  Training and scoring are plain numpy; texts are scored over all
their overlapping windows, and the highest score counts.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.texts import utf8

GRAMS = (3, 4, 5)
RATES, VECTOR = len(GRAMS) + 1, 8
FEATURES = RATES + VECTOR
BUCKET_BITS, VECTOR_BITS = 18, 15
HIDDEN, WINDOW, STRIDE = 8, 64, 48
PRIOR = 20  # documents' worth of doubt about every rate
MIX = np.uint64(0x9E3779B97F4A7C15)

_bytes = np.arange(256)
#: Letters, digits and all characters beyond ASCII are parts of words.
IN_WORD = (_bytes >= 128) | np.isin(_bytes, np.frombuffer(b"0123456789abcdefghijklmnopqrstuvwxyz", np.uint8))
WORD = re.compile(rb"[0-9a-z\x80-\xff]+")
LETTER_HASH = np.random.default_rng(5).integers(0, 2**64, (32, 256), np.uint64)


def hashed_words(texts: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """The words of ``texts``, hashed: for every size of character n-gram the
    bucket at each place (-1 where an n-gram would cross words), then where
    each word starts, its own bucket last; and the number of words by text."""
    data = np.frombuffer(b" ".join([b"", *(t.lower() for t in texts), b"     "]), np.uint8)
    inside = IN_WORD[data]
    letters = np.where(inside, data, 32).astype(np.uint64)
    edges = np.flatnonzero(inside[1:] != inside[:-1]) + 1
    starts, ends = edges[::2], edges[1::2]
    places = []
    for size in GRAMS:
        span = len(data) - max(GRAMS)
        code = letters[:span].copy()
        whole = np.ones(span, bool)
        for i in range(1, size):
            code = code << np.uint64(8) | letters[i:span + i]
            if i < size - 1:
                whole &= inside[i:span + i]
        bucket = (code * MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int32)
        places.append(np.where(whole, bucket, -1))
    if len(starts):
        at = np.arange(starts[0], ends[-1])
        owner = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, ends[-1]]))
        part = np.where(inside[at], LETTER_HASH[(at - starts[owner]) & 31, data[at]], np.uint64(0))
        word = np.add.reduceat(part, starts - starts[0])
        places.append((word * MIX >> np.uint64(64 - BUCKET_BITS)).astype(np.int32))
    else:
        places.append(np.empty(0, np.int32))
    text_ends = np.cumsum([len(t) + 1 for t in texts])
    counts = np.diff(np.r_[0, np.searchsorted(starts, text_ends, "right")])
    return places, starts, counts


@dataclass
class Rates:
    """Log of how many times as often each bucket occurs in toxic texts."""

    tables: np.ndarray  # a row for each size of n-gram, one for words

    @classmethod
    def learn(cls, texts: Sequence[bytes], toxic: np.ndarray) -> Rates:
        seen = np.zeros((2, RATES, 1 << BUCKET_BITS), np.float32)
        for text, label in zip(texts, toxic):
            for feature, places in enumerate(hashed_words([text])[0]):
                own = np.unique(places)
                seen[int(label), feature, own[own >= 0]] += 1
        share = max(float(np.mean(toxic)), 1e-3) if len(toxic) else 1e-3
        rate = (seen[1] + PRIOR * share) / (seen.sum(axis=0) + PRIOR)
        return cls(np.log(rate / share).astype(np.float32))

    def of_words(self, places: list[np.ndarray], starts: np.ndarray) -> np.ndarray:
        """A row for each hashed word: the most telling n-gram of each size,
        and the word."""
        features = np.zeros((len(starts), RATES), np.float32)
        if len(starts):
            for i, at in enumerate(places[:-1]):
                told = np.where(at >= 0, self.tables[i].take(at), np.float32(-9))
                features[:, i] = np.maximum.reduceat(told, starts - 1)
            features[:, -1] = self.tables[-1].take(places[-1])
        return np.maximum(features, -3)


@dataclass
class Spelling:
    """The places of vectors from which those of hashed words are summed."""

    word: np.ndarray  # one for each word
    parts: np.ndarray  # those of all words' shortest n-grams
    first: np.ndarray  # each word's first n-gram

    @classmethod
    def of(cls, places: list[np.ndarray], starts: np.ndarray) -> Spelling:
        at = np.flatnonzero(places[0] >= 0)
        shift = BUCKET_BITS - VECTOR_BITS
        return cls(places[-1] >> shift, places[0][at] >> shift, np.searchsorted(at, starts - 1))

    def sizes(self) -> np.ndarray:
        """The number of n-grams of each word."""
        return np.diff(np.r_[self.first, len(self.parts)])

    def some(self, words: np.ndarray) -> Spelling:
        """That of chosen words."""
        size = self.sizes()[words]
        first = np.cumsum(size) - size
        return Spelling(self.word[words], self.parts[np.arange(size.sum()) + np.repeat(self.first[words] - first, size)],
                        first)


def windows(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First word, length and text of all overlapping windows; a text without
    words has one empty window."""
    number = np.maximum(1, -(-(counts - WINDOW) // STRIDE) + 1)
    text = np.repeat(np.arange(len(counts)), number)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(number) - number, number)
    first = np.minimum(nth * STRIDE, np.maximum(counts[text] - WINDOW, 0))
    length = np.minimum(counts[text] - first, WINDOW)
    return (np.cumsum(counts) - counts)[text] + first, length, text


def by_step(features: np.ndarray, first: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Features as (step, window, feature), zero beyond a window's end, and
    which steps are within."""
    step = np.arange(WINDOW)[:, None]
    within = step < length
    if not len(features):
        return np.zeros((WINDOW, len(first), features.shape[1]), np.float32), within
    return features[np.where(within, first + step, 0)] * within[..., None], within


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def sum_by(place: np.ndarray, rows: np.ndarray, places: int) -> np.ndarray:
    """Sums of the rows that share a place."""
    return np.stack([np.bincount(place, column, places) for column in rows.T], axis=1).astype(rows.dtype)


class Network:
    """Two gated recurrent layers, one for each direction, attention over
    their joined states, and a logistic output."""

    def __init__(self, seed: int = 3):
        draw = np.random.default_rng(seed)
        shapes = {"input": (2, FEATURES, 3 * HIDDEN), "state": (2, HIDDEN, 3 * HIDDEN), "bias": (2, 3 * HIDDEN),
                  "attend": (2 * HIDDEN,), "output": (2 * HIDDEN,), "offset": (1,)}
        self.weights = {name: (draw.normal(0, 0.3, shape) * (name not in ("bias", "offset"))).astype(np.float32)
                        for name, shape in shapes.items()}
        # Vectors start at zero, so what training has not met says nothing.
        for name in ("word", "part"):
            self.weights[name] = np.zeros((1 << VECTOR_BITS, VECTOR), np.float32)

    def vectors(self, spelling: Spelling) -> np.ndarray:
        """A learned vector for each word."""
        own = self.weights["word"].take(spelling.word, axis=0)
        if len(own):
            own += np.add.reduceat(self.weights["part"].take(spelling.parts, axis=0), spelling.first)
        return own

    @staticmethod
    def vector_gradients(to_vectors: np.ndarray, spelling: Spelling) -> dict[str, np.ndarray]:
        """What the gradients of words' vectors make of those they are summed from."""
        to_parts = np.repeat(to_vectors, spelling.sizes(), axis=0)
        return {"word": sum_by(spelling.word, to_vectors, 1 << VECTOR_BITS),
                "part": sum_by(spelling.parts, to_parts, 1 << VECTOR_BITS)}

    def _run(self, x: np.ndarray, direction: int, keep: list | None) -> np.ndarray:
        w, h = self.weights, np.zeros((x.shape[1], HIDDEN), np.float32)
        given = x @ w["input"][direction] + w["bias"][direction]
        states = np.empty((*x.shape[:2], HIDDEN), np.float32)
        for t in range(len(x))[::-1 if direction else 1]:
            own = h @ w["state"][direction]
            gates = sigmoid(given[t, :, :2 * HIDDEN] + own[:, :2 * HIDDEN])
            update, reset = gates[:, :HIDDEN], gates[:, HIDDEN:]
            new = np.tanh(given[t, :, 2 * HIDDEN:] + reset * own[:, 2 * HIDDEN:])
            if keep is not None:
                keep.append((t, h, update, reset, new, own[:, 2 * HIDDEN:]))
            h = new + update * (h - new)
            states[t] = h
        return states

    def logits(self, x: np.ndarray, within: np.ndarray, keep: dict | None = None) -> np.ndarray:
        w, runs = self.weights, [[], []]
        states = np.concatenate([self._run(x, d, runs[d] if keep is not None else None) for d in (0, 1)], axis=2)
        weight = np.exp(np.where(within, np.clip(states @ w["attend"], -30, 30), -np.inf))
        weight /= np.maximum(weight.sum(axis=0), 1e-30)
        pooled = np.einsum("tb,tbh->bh", weight, states)
        if keep is not None:
            keep.update(runs=runs, states=states, weight=weight, pooled=pooled)
        return pooled @ w["output"] + w["offset"]

    def gradients(self, x: np.ndarray, within: np.ndarray, toxic: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Of the mean cross entropy over a batch of windows, by the network's
        own weights and by what it is given."""
        w, kept = self.weights, {}
        error = (sigmoid(self.logits(x, within, kept)) - toxic)[:, None] / len(toxic)
        states, weight, pooled = kept["states"], kept["weight"], kept["pooled"]
        grads = {name: np.zeros_like(w[name]) for name in ("input", "state", "bias", "attend")}
        to_x = np.zeros_like(x)
        grads["output"], grads["offset"] = (pooled * error).sum(axis=0), error.sum(axis=0)
        to_pooled = error * w["output"]
        to_attention = weight * ((states - pooled) * to_pooled).sum(axis=2)
        grads["attend"] = np.einsum("tb,tbh->h", to_attention, states)
        to_states = weight[..., None] * to_pooled + to_attention[..., None] * w["attend"]
        for d in (0, 1):
            to_h = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, before, update, reset, new, own in reversed(kept["runs"][d]):
                to_h = to_h + to_states[t, :, d * HIDDEN:(d + 1) * HIDDEN]
                to_new = to_h * (1 - update) * (1 - new * new)
                to_gates = [to_h * (before - new) * update * (1 - update), to_new * own * reset * (1 - reset)]
                to_given = np.concatenate([*to_gates, to_new], axis=1)
                to_own = np.concatenate([*to_gates, to_new * reset], axis=1)
                grads["input"][d] += x[t].T @ to_given
                to_x[t] += to_given @ w["input"][d].T
                grads["bias"][d] += to_given.sum(axis=0)
                grads["state"][d] += before.T @ to_own
                to_h = to_h * update + to_own @ w["state"][d].T
        return grads, to_x

    def train(self, rates: np.ndarray, spelling: Spelling, words: np.ndarray, within: np.ndarray, toxic: np.ndarray,
              steps: int = 400, batch: int = 256, rate: float = 0.01, decay: float = 0.02,
              seed: int = 4) -> None:
        """Adam on batches of windows drawn at random.  ``words`` (step,
        window) are places in ``rates`` and ``spelling``.  Vectors shrink by
        ``decay`` at every step, so that only what many texts bear out stays."""
        draw = np.random.default_rng(seed)
        mean, square = ({k: np.zeros_like(v) for k, v in self.weights.items()} for _ in "12")
        for step in range(1, steps + 1):
            chosen = draw.integers(0, len(toxic), batch)
            for name in ("word", "part"):
                self.weights[name] *= 1 - decay
            inside = within[:, chosen]
            distinct, own = np.unique(words[:, chosen], return_inverse=True)
            spelled = spelling.some(distinct)
            given = np.concatenate([rates[distinct], self.vectors(spelled)], axis=1)
            grads, to_x = self.gradients(given[own] * inside[..., None], inside, toxic[chosen])
            to_vectors = sum_by(own[inside], to_x[inside][:, RATES:], len(distinct))
            for name, grad in (grads | self.vector_gradients(to_vectors, spelled)).items():
                mean[name] = 0.9 * mean[name] + 0.1 * grad
                square[name] = 0.99 * square[name] + 0.01 * grad * grad
                change = (mean[name] / (1 - 0.9 ** step)) / (np.sqrt(square[name] / (1 - 0.99 ** step)) + 1e-8)
                self.weights[name] -= (rate * (1 - step / (steps + 1)) * change).astype(np.float32)


@dataclass
class ToxicityModel:
    rates: Rates
    network: Network

    @classmethod
    def learn(cls, texts: Sequence[bytes], toxic: Sequence[int]) -> ToxicityModel:
        """Every other text gives the rates, the rest train the network: of
        each, the window most likely toxic and, if it is clean, another."""
        labels = np.asarray(toxic, np.float32)
        rates, network = Rates.learn(texts[::2], labels[::2]), Network()
        texts, labels = texts[1::2], labels[1::2]
        if not len(labels):
            return cls(rates, network)
        known: dict[bytes, int] = {}
        found = [np.array([known.setdefault(word, len(known)) for word in WORD.findall(text.lower())], np.int64)
                 for text in texts]
        places, starts, _ = hashed_words([b" ".join(known)])
        told = rates.of_words(places, starts)
        word = np.concatenate(found)
        first, length, text = windows(np.array(list(map(len, found))))
        telling = np.r_[told.sum(axis=1)[word], np.zeros(WINDOW, np.float32)]
        worst = np.array([telling[a:a + n].max(initial=-9) for a, n in zip(first, length)])
        order = np.lexsort((-worst, text))
        top = np.flatnonzero(np.r_[True, text[order][1:] != text[order][:-1]])
        others = np.random.default_rng(6).integers(0, len(text), len(text) // 4)
        chosen = np.r_[order[top], others[labels[text[others]] == 0]]
        words, within = by_step(word[:, None], first[chosen], length[chosen])
        network.train(told, Spelling.of(places, starts), words[..., 0].astype(np.int64), within, labels[text[chosen]])
        return cls(rates, network)

    def scores(self, texts: Sequence[bytes]) -> np.ndarray:
        """The highest score of each text's windows."""
        places, starts, counts = hashed_words(texts)
        features = np.concatenate([self.rates.of_words(places, starts),
                                   self.network.vectors(Spelling.of(places, starts))], axis=1)
        first, length, text = windows(counts)
        found = np.concatenate([
            self.network.logits(*by_step(features, first[i:i + 4096], length[i:i + 4096]))
            for i in range(0, len(first), 4096)]) if len(first) else np.empty(0)
        highest = np.full(len(texts), -np.inf)
        np.maximum.at(highest, text, found)
        return sigmoid(highest)


def held_out(doc_id: str = "doc_id"):
    """A quarter of all documents, by a checksum of their ids, from whose
    labels nothing is learned."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 4 == 2


def score_toxicity(docs: DataFrame, labels: DataFrame, rows: int = 8_000, threshold: float = 0.3,
                   chunk_bytes: int = 2_000_000) -> DataFrame:
    """Score the texts of ``docs`` (``doc_id``, ``text``) for toxicity, as
    learned from ``labels`` (``doc_id``, ``toxic``).

    The model is fitted on the driver to at most ``rows`` labelled documents,
    chosen by a hash of their ids; held-out documents are never among them.

    Returns ``doc_id``, ``held_out``, ``score`` (0 to 1) and ``predicted``
    (1 from ``threshold`` on) for every row.  Whole texts are read; NULL and
    empty ones are scored as texts without words; repeated rows each get
    their row; without labels all scores are near one half; other columns
    are ignored.
    """
    usable = (labels.filter(F.col("doc_id").isNotNull() & F.col("toxic").isNotNull() & ~held_out())
              .select(F.col("doc_id").cast("long"), F.col("toxic").cast("int")).dropDuplicates(["doc_id"])
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows))
    sample = sorted(docs.select("doc_id", utf8()).join(F.broadcast(usable), "doc_id")
                    .select(F.xxhash64("doc_id"), "text", "toxic").collect())
    model = docs.sparkSession.sparkContext.broadcast(
        ToxicityModel.learn([bytes(r.text) for r in sample], [r.toxic for r in sample]))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, texts, size = [], [], 0
            for text in batch["text"]:
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= chunk_bytes:
                    found.append(model.value.scores(texts))
                    texts, size = [], 0
            found.append(model.value.scores(texts))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(np.concatenate(found), pa.float64())],
                                             ["doc_id", "score"])

    return (docs.select(F.col("doc_id").cast("long"), utf8()).mapInArrow(score, "doc_id long, score double")
            .select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                    (F.col("score") >= threshold).cast("int").alias("predicted")))
