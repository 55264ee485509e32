"""Likeness follows edits; every document meets the next one."""

import hashlib
import tracemalloc

import numpy as np

from storelens.llm.edit_fingerprint import (PLACES, band_length, compare_with_edits, fingerprints, likeness, sampled_steps,
                                             similar_documents)


def some_text(draw, n):
    return "".join(draw.choice(list("etaoin shrdlu\n"), n))


def test_few_edits_keep_fingerprints_alike():
    draw = np.random.default_rng(9)
    near, far = [], []
    for n in (300, 3000, 30_000):
        text, other = some_text(draw, n), some_text(draw, n)
        edited = text
        for at in draw.integers(0, n, 4).tolist():
            edited = edited[:at] + "xy" + edited[at + 1:]
        a, b, c, again = fingerprints([text, edited, other, text])
        near.append(likeness(a, b))
        far.append(likeness(a, c))
        assert (a == again).all() and (a == fingerprints([text])[0]).all()
    assert min(near) > 0.7 > 0.4 > max(far)


def test_steps_are_those_of_the_lowest_ranks():
    for power in (10, 14, 21):
        steps = sampled_steps(power)
        assert steps == {step: place for step, place in sampled_steps(22).items() if step < 1 << power}
        assert len(set(steps.values())) == PLACES
    tracemalloc.start()
    sampled_steps(26)  # for texts of four million characters
    assert tracemalloc.get_traced_memory()[1] < 100 << 20
    tracemalloc.stop()


def test_documents_meet_the_next(make_docs):
    draw = np.random.default_rng(10)
    texts = [some_text(draw, int(n)) for n in draw.integers(0, 800, 200)] + [None, "é\U0001f600ab"]
    whole = [t or "" for t in texts]
    rows = sorted(compare_with_edits(make_docs(texts).repartition(5), chunk_chars=5000).collect())
    assert [r.doc_id for r in rows] == list(range(len(texts)))
    for row, text, after in zip(rows, whole, whole[1:] + whole[:1]):
        tail = len(text) // 4
        edited = text[:len(text) - tail] + after[:tail]
        assert row.n_chars == len(text) and row.edited_sha256 == hashlib.sha256(edited.encode()).hexdigest()
        marks = fingerprints([text, edited, after])
        assert row.near_edited == likeness(marks[0], marks[1]) and row.near_next == likeness(marks[0], marks[2])


def test_odd_rows(odd_docs):
    rows = compare_with_edits(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.fingerprint for r in rows if r.doc_id in (1, 2)} == {"0" * 128}
    assert compare_with_edits(odd_docs.limit(0)).count() == 0
    single = compare_with_edits(odd_docs.filter("doc_id = 8")).first()
    assert single.near_next == 1


def test_similar_documents_are_grouped(make_docs):
    draw = np.random.default_rng(11)
    texts = [some_text(draw, 2000) for _ in range(20)]
    texts += [t[:700] + "!" + t[700:] for t in texts[:10]] + [texts[0]]
    groups = {r.doc_id: r.component_id for r in similar_documents(make_docs(texts)).collect()}
    assert groups == {**{i: i for i in range(20)}, **{20 + i: i for i in range(10)}, 30: 0}


def test_chains_of_edits_join_as_all_pairs_do(make_docs):
    draw = np.random.default_rng(12)
    texts = ["", None, "a", "b"]
    for _ in range(4):
        text = some_text(draw, 1500)
        for at in range(100, 1500, 100):  # each text is near the one before, not the first
            texts.append(text)
            text = text[:at] + some_text(draw, 30) + text[at + 30:]
    marks = fingerprints([t or "" for t in texts])
    group = list(range(len(texts)))
    for i in range(len(texts)):
        for j in range(i):
            if likeness(marks[i], marks[j]) >= 0.8 and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    assert len(set(group)) < len(texts) / 2
    for crowd in (10_000, 3):  # with all in one task, and with crowded buckets dealt out
        found = similar_documents(make_docs(texts), crowd=crowd).collect()
        assert {r.doc_id: r.component_id for r in found} == dict(enumerate(group))


def test_pairs_at_the_threshold_share_a_band(make_docs):
    assert [band_length(least) for least in (1, 0.9, 0.8, 0.75, 0.5, 0.1)] == [128, 9, 4, 3, 1, 1]
    draw = np.random.default_rng(13)
    texts = []
    for n in draw.integers(100, 600, 20_000).tolist():
        text = edited = some_text(draw, n)
        for at in draw.integers(0, n, draw.integers(1, 10)).tolist():
            edited = edited[:at] + "x" + edited[at + 1:]
        texts += [text, edited]
    marks = fingerprints(texts)
    one, two = marks[::2], marks[1::2]
    alike = likeness(one, two)
    # Just alike enough, and different somewhere in every eight places that are not empty.
    eights = ((one == two).reshape(-1, 16, 8).all(-1) & one.reshape(-1, 16, 8).any(-1)).any(-1)
    chosen = np.flatnonzero((alike >= 0.8) & (alike < 0.83) & ~eights)
    assert len(chosen)
    pairs = [texts[2 * i + side] for i in chosen.tolist() for side in (0, 1)]
    groups = {r.doc_id: r.component_id for r in similar_documents(make_docs(pairs)).collect()}
    assert all(groups[i] == groups[i + 1] for i in range(0, len(pairs), 2))
