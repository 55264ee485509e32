"""Gradients against finite differences, scores against plain loops, and
accuracy on held-out texts.
The words that count as toxic here are made up for the test."""

import re

import numpy as np

from storelens.llm import toxicity


def test_gradients():
    draw = np.random.default_rng(0)
    network = toxicity.Network()
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    words = toxicity.Spelling.of(*toxicity.hashed_words([b"one two twofold a onetwo"])[:2])
    rates = draw.normal(size=(5, toxicity.RATES))
    own = draw.integers(0, 5, (toxicity.WINDOW, 4))
    within = np.arange(toxicity.WINDOW)[:, None] < np.array([64, 10, 3, 40])
    toxic = np.array([1.0, 0, 1, 0])

    def given():
        return np.concatenate([rates, network.vectors(words)], axis=1)[own] * within[..., None]

    def loss():
        p = toxicity.sigmoid(network.logits(given(), within))
        return -(toxic * np.log(p) + (1 - toxic) * np.log(1 - p)).mean()

    grads, to_x = network.gradients(given(), within, toxic)
    to_vectors = toxicity.sum_by(own[within], to_x[within][:, toxicity.RATES:], 5)
    grads |= network.vector_gradients(to_vectors, words)
    assert grads.keys() == network.weights.keys()
    for name, grad in grads.items():
        at = np.unravel_index(np.argmax(np.abs(grad)), grad.shape)
        values = network.weights[name]
        before, ends = values[at], []
        for change in (1e-3, -1e-3):
            values[at] = before + change
            ends.append(loss())
        values[at] = before
        assert grad[at] and np.isclose((ends[0] - ends[1]) / 2e-3, grad[at], rtol=0.02, atol=1e-5), name


def plain_score(model, text):
    """One text, word by word and step by step."""
    def bucket(code):
        return (code * int(toxicity.MIX) % 2**64) >> (64 - toxicity.BUCKET_BITS)

    shift, w, features = toxicity.BUCKET_BITS - toxicity.VECTOR_BITS, model.network.weights, []
    for word in re.findall(rb"[0-9a-z\x80-\xff]+", text.lower()):
        padded = b" " + word + b" "
        grams = [[bucket(int.from_bytes(padded[i:i + n], "big")) for i in range(len(padded) - n + 1)]
                 for n in toxicity.GRAMS]
        whole = bucket(sum(int(toxicity.LETTER_HASH[i % 32, c]) for i, c in enumerate(word)) % 2**64)
        told = [max((table[g] for g in own), default=-3) for table, own in zip(model.rates.tables, grams)]
        vector = w["word"][whole >> shift] + sum(w["part"][g >> shift] for g in grams[0])
        features.append(np.r_[np.maximum([*told, model.rates.tables[-1][whole]], -3), vector])

    def run(steps, d):
        h, size, states = np.zeros(toxicity.HIDDEN), toxicity.HIDDEN, []
        for x in steps:
            a, b = x @ w["input"][d] + w["bias"][d], h @ w["state"][d]
            update, reset = (toxicity.sigmoid(a[i:i + size] + b[i:i + size]) for i in (0, size))
            h = update * h + (1 - update) * np.tanh(a[2 * size:] + reset * b[2 * size:])
            states.append(h)
        return states

    def score(window):
        padding = [np.zeros(toxicity.FEATURES)] * (toxicity.WINDOW - len(window))
        back = run([*window, *padding][::-1], 1)[::-1]
        states = [np.r_[f, b] for f, b in zip(run(window, 0), back)]
        weights = [np.exp(s @ w["attend"]) for s in states]
        pooled = sum(a * s for a, s in zip(weights, states)) / sum(weights)
        return toxicity.sigmoid(pooled @ w["output"] + w["offset"])[0]

    last = max(len(features) - toxicity.WINDOW, 0)
    starts = {min(i, last) for i in range(0, last + toxicity.STRIDE, toxicity.STRIDE)}
    return max(score(features[i:i + toxicity.WINDOW]) for i in starts)


def test_scores_equal_plain_loops():
    draw = np.random.default_rng(2)
    words = ["a", "No", "grün", "42", "kana", "lopo", "Grobz", "grobzen", "a-b", "x" * 70]
    texts = [" ".join(draw.choice(words, n)).encode() for n in draw.integers(1, 150, 80)]
    model = toxicity.ToxicityModel.learn(texts, [int(b"robz" in t[:99]) for t in texts])
    assert np.abs(model.network.weights["word"]).max() > 0 < np.abs(model.network.weights["part"]).max()
    np.testing.assert_allclose(model.scores(texts), [plain_score(model, t) for t in texts], atol=1e-4)


def test_windows_overlap_and_cover_every_word():
    counts = np.array([0, 1, 64, 65, 1000])
    first, length, text = toxicity.windows(counts)
    begin = np.cumsum(counts) - counts
    for i, n in enumerate(counts):
        own = [(a - begin[i], a - begin[i] + k) for a, k, t in zip(first, length, text) if t == i]
        assert own[0][0] == 0 and own[-1][1] == n
        assert all(b[0] < a[1] for a, b in zip(own, own[1:]))


def test_held_out_accuracy(spark):
    draw = np.random.default_rng(1)
    clean = [f"{a}{b}" for a in ("ka", "lo", "mi", "ter", "su", "re") for b in ("na", "po", "du", "lin", "sa", "vo")]
    rows, labels = [], []
    for i in range(1500):
        words = draw.choice(clean, int(draw.integers(3, 400))).tolist()
        bad = int(draw.random() < 0.3)
        for _ in range(2 * bad):  # a stem with many endings
            words[int(draw.integers(0, len(words)))] = "Grobz" + str(draw.choice(clean))
        rows.append((i, " ".join(words), 0.5))
        labels.append((i, bad))
    rows += [(5000, None, 0.5), (5001, "", 0.5), (5001, "", 0.5), (None, "kana", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double")
    found = toxicity.score_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int")).collect()
    assert len(found) == len(rows) and all(0 <= r.score <= 1 for r in found)
    assert all(r.predicted == (r.score >= 0.3) for r in found)
    truth = dict(labels)
    held = [(truth[r.doc_id], r.predicted) for r in found if r.held_out and r.doc_id in truth]
    assert 250 < len(held) < 500
    assert np.mean([a == b for a, b in held]) > 0.97
    assert toxicity.score_toxicity(docs.limit(0), spark.createDataFrame([], "doc_id long, toxic int")).count() == 0
