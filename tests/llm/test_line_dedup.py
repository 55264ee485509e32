"""Kept lines against counting every line."""

from collections import Counter

import numpy as np
import pytest

from storelens.llm.line_dedup import BITS_PER_LINE, SHARD_BITS, drop_repeated_lines, filter_size


def key(line):
    return "".join(c.lower() if c.isascii() else c for c in line.strip(" \t\n\v\f\r"))


def kept(texts, least, keep_first=False):
    counts = Counter(k for t in texts for k in {key(line) for line in (t or "").split("\n")} if k)
    first = {}
    for i, t in enumerate(texts):
        for line in (t or "").split("\n"):
            first.setdefault(key(line), i)
    return ["\n".join(line for line in (t or "").split("\n")
                      if counts[key(line)] < least or keep_first and first[key(line)] == i) for i, t in enumerate(texts)]


@pytest.mark.parametrize("options", [{}, {"broadcast_keys": 0}, {"keep_first": True}, {"filter_bits": 1 << 20}])
def test_lines_are_dropped_everywhere(make_docs, options):
    draw = np.random.default_rng(12)
    lines = [f"Line {i} É" for i in range(3000)]
    weights = 1 / np.arange(1, 3001)
    texts = ["\n".join(str(line) + " \t" * int(draw.integers(0, 2)) for line in
                       draw.choice(lines, int(draw.integers(1, 30)), p=weights / weights.sum())) for _ in range(300)]
    texts += [None, "", "\n\n", "LINE 0 É\n\nonly here"]
    rows = sorted(drop_repeated_lines(make_docs(texts), 10, **options).collect())
    assert [r.text for r in rows] == kept(texts, 10, options.get("keep_first", False))
    assert [r.n_lines for r in rows] == [(t or "").count("\n") + 1 for t in texts]
    assert all(r.n_dropped == r.n_lines - (r.text.count("\n") + 1 if r.text or r.n_dropped < r.n_lines else 0) for r in rows)


def test_odd_rows(odd_docs):
    found = drop_repeated_lines(odd_docs, 3)
    assert found.columns == [*(c for c in odd_docs.columns if c != "n_lines"), "n_lines", "n_dropped"]
    rows = found.collect()
    assert len(rows) == odd_docs.count()
    assert [r.text for r in rows if r.doc_id == 6] == [""]
    assert drop_repeated_lines(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("broadcast_keys", [0, 1_000_000])
def test_extra_columns_keep_their_values(make_docs, broadcast_keys):
    extra = ["_id", "_repeated", "id", "of", "doc", "key", "repeated"]
    docs = make_docs(["same line\nand one more"] * 12).selectExpr("doc_id", "text", *(f"'{c}' as {c}" for c in extra))
    for row in drop_repeated_lines(docs, 10, broadcast_keys=broadcast_keys).collect():
        assert row.text == "" and [row[c] for c in extra] == extra


def test_filter_grows_with_the_lines(make_docs):
    docs = make_docs(["é\n" * (SHARD_BITS // 4), None, ""])
    assert filter_size(docs, 1 << 30) == SHARD_BITS * BITS_PER_LINE // 2
    assert filter_size(docs, SHARD_BITS) == filter_size(docs.limit(0), 1 << 30) == SHARD_BITS
