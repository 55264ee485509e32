"""Source targets against sharing step by step, and the mix against them."""

from random import Random

import numpy as np

from storelens.llm.mixing import balance, land, mix_sources


def shared_targets(sizes, weights=(5, 2, 1), most=3):
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    total, fixed = sum(sizes.values()), {}
    while True:
        rest = total - sum(fixed.values())
        free = [s for s in names if s not in fixed]
        share = {s: rest * weight[s] / sum(weight[f] for f in free) for s in free}
        above = {s: most * sizes[s] for s in free if share[s] > most * sizes[s]}
        if not above:
            return fixed | share
        fixed |= above


def test_targets_and_totals(make_docs):
    draw = np.random.default_rng(4)
    names = ["b", "a", None, "É", "z", "tiny", "nothing"]
    sources = [names[i] for i in draw.choice(5, 2000, p=[0.6, 0.2, 0.1, 0.05, 0.05])] + ["tiny"] * 3 + ["nothing"]
    sizes = [*draw.lognormal(4, 1, 2000).astype(int).tolist(), 5, 6, 0, 0]
    docs = make_docs([" \n".join(["w"] * n) for n in sizes], sources)
    rows = mix_sources(docs, block=500).collect()
    assert [r.size for r in sorted(rows)] == sizes
    totals = {s: sum(n for n, own in zip(sizes, sources) if own == s) for s in set(sources)}
    expected = shared_targets(totals)
    for source in totals:
        own = [r for r in rows if r.source == source]
        assert all(r.source_size == totals[source] and abs(r.target - expected[source]) < 1e-6 for r in own)
        assert all(0 <= r.copies <= 3 and r.taken == r.copies * r.size for r in own)
        assert abs(sum(r.taken for r in own) - expected[source]) <= 10
    again = mix_sources(docs.repartition(7, "text"), block=500).collect()
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, again), key=str)


def test_small_sources_are_balanced_by_chance():
    sizes = np.array([4000, *range(900, 150, -40), 7, 7, 7, 5, 5, 3, 3, 2, 1, 1])
    chance = np.linspace(0.2, 0.8, len(sizes))
    taken, missed = np.zeros((2000, len(sizes))), []
    for seed, own in enumerate(taken):  # a row of ``taken`` is rounded in place
        own[:] = chance
        left = balance(own, sizes, Random(seed))
        assert len(left) <= 10 and abs(own.sum() - chance.sum()) < 1e-6 and abs((own - chance) @ sizes) < 1e-3
        landed = own.copy()
        land(landed, sizes, left)
        assert set(landed) <= {0, 1}
        missed.append(abs((landed - chance) @ sizes))
    assert max(missed) <= 2000 and np.median(missed) < 50  # half the largest document at most
    # Moves are as likely as not to round up, so what is expected stays each document's chance.
    assert np.abs(taken.mean(axis=0) - chance).max() < 0.05


def test_equal_sizes_and_certain_documents():
    chances = np.array([0.0, 1.0, *[0.5] * 40])
    left = balance(chances, np.full(42, 9), Random(1))
    land(chances, np.full(42, 9), left)
    assert chances[:2].tolist() == [0, 1] and chances.sum() == 21


def test_odd_rows(odd_docs):
    rows = mix_sources(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    assert {r.doc_id: r.size for r in rows}[1] == 0
    assert mix_sources(odd_docs.limit(0)).count() == 0
    assert all(r.taken == 0 for r in mix_sources(odd_docs.filter("doc_id <= 3")).collect())
