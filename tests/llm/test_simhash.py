"""Near-duplicate groups against fingerprints and links worked out pair by
pair."""

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from storelens.llm import simhash
from storelens.llm.linking import connected_components


def plain_fingerprint(text, n=3):
    words = "".join(c.lower() if c.isascii() else c for c in text or "")
    for space in "\t\n\v\f\r":
        words = words.replace(space, " ")
    words = [w for w in words.split(" ") if w]
    if not words:
        return 0
    shingles = [" ".join(words[i:i + n]) for i in range(max(1, len(words) - n + 1))]
    hashes = [xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_documents_are_grouped_as_by_all_pairs(make_docs):
    draw = np.random.default_rng(2)
    texts = [None, "", "  \n", "One", "one", "A b"]
    for _ in range(15):
        words = [f"w{w}" for w in draw.integers(0, 5000, int(draw.integers(5, 300)))]
        for _ in range(6):
            copy = list(words)
            copy[int(draw.integers(0, len(copy)))] = "Changed"
            texts.append(" ".join(copy))
    prints = [plain_fingerprint(t) for t in texts]
    near = [(a, b) for a in range(len(texts)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    expected = groups(range(len(texts)), near)
    for row in simhash.near_duplicates(make_docs(texts)).collect():
        assert row.fingerprint % 2**64 == prints[row.doc_id]
        assert row.component_id == expected[row.doc_id]


@pytest.mark.parametrize("crowd", [50_000, 20])
def test_no_link_is_lost_in_dense_groups(spark, crowd):
    """One group of many fingerprints a few bits apart, and random others."""
    draw = np.random.default_rng(3)
    dense = {0x1234567812345678 ^ sum(1 << int(b) for b in draw.choice(12, draw.integers(0, 7))) for _ in range(300)}
    prints = [*dense, *map(int, draw.integers(0, 2**63, 200))]
    near = [(a, b) for a in range(len(prints)) for b in range(a) if (prints[a] ^ prints[b]).bit_count() <= 3]
    nodes = spark.createDataFrame(list(enumerate(prints)), "node long, fingerprint long")
    links = [tuple(r) for r in simhash.near_links(nodes, 3, crowd).collect()]
    assert all((prints[a] ^ prints[b]).bit_count() <= 3 for a, b in links)
    assert groups(range(len(prints)), links) == groups(range(len(prints)), near)


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(40)] + [(100, 101), (102, 101), (7, 7)]
    found = connected_components(spark.createDataFrame(chain, "a long, b long")).collect()
    assert {r.node: r.component for r in found} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100, 102: 100}
    assert len(found) == 44


def test_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == odd_docs.count()
    found = {(r.doc_id, r.fingerprint): r.component_id for r in rows}
    assert found[1, 0] == found[2, 0] == found[3, 0] == 1
    assert len({r.component_id for r in rows if r.doc_id == 6}) == 1
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0
