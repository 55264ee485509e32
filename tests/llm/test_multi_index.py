"""Neighbours found by the index against those of a full comparison."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm.multi_index import best_pairs, nearest_neighbours

SCHEMA = "vec_id long, embedding array<float>"


def brute_force(vectors, is_query, k):
    whole = {i: np.array(v, np.float64) for i, v in vectors}
    return {q: sorted((-float(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k] for q in whole if is_query(q)}


def by_query(found):
    lists = {}
    for r in sorted(found.collect(), key=lambda r: (r.query_id, r.rank)):
        lists.setdefault(r.query_id, []).append((-r.score, r.vec_id))
        assert r.rank == len(lists[r.query_id])
    return lists


def test_pairs_come_best_first():
    first, second = np.random.default_rng(1).normal(size=(2, 9))
    found = list(best_pairs(first, second))
    assert found == sorted(found, key=lambda f: -f[0])
    assert sorted(cell for _, cell in found) == list(range(81))
    assert all(total == pytest.approx(first[cell // 9] + second[cell % 9]) for total, cell in found)


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 300, "query_block": 40, "sample_rows": 500, "sample_queries": 60}])
def test_recall_and_order(spark, sizes):
    draw = np.random.default_rng(3)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(3_000, 15)).astype(np.float32))]
    found = by_query(nearest_neighbours(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 20 == 0, 20, **sizes))
    true = brute_force(vectors, lambda q: q % 20 == 0, 20)
    assert set(found) == set(true) and all(len(f) == 20 and f == sorted(f) for f in found.values())
    shared = [len({i for _, i in found[q]} & {i for _, i in true[q]}) for q in true]
    assert sum(shared) >= 0.9 * 20 * len(true)
    scores = dict(vectors)
    for q, f in found.items():
        for negative, i in f:
            assert -negative == pytest.approx(np.dot(np.float64(scores[q]), np.float64(scores[i])), rel=1e-12)


def test_copies_of_one_vector(spark):
    """More copies than neighbours are asked for: the smallest ids are found."""
    draw = np.random.default_rng(4)
    vectors = [(i, v.tolist()) for i, v in enumerate(draw.normal(size=(200, 8)).astype(np.float32))]
    vectors += [(i, (3 * np.ones(8)).tolist()) for i in range(200, 600)]
    found = by_query(nearest_neighbours(spark.createDataFrame(vectors, SCHEMA), F.col("vec_id") % 20 == 0, 5, recall=1.0))
    for q, f in brute_force(vectors, lambda q: q % 20 == 0, 5).items():
        assert [i for _, i in found[q]] == [i for _, i in f]


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (1, [0.5, 0.5], 2), (2, None, 3), (3, [nan, 1.0], 4), (4, [inf, 1.0], 5), (5, [None, 1.0], 6),
            (6, [], 7), (7, [0.0, 0.0], 8), (None, [1.0, 1.0], 9), (8, [2.0], 10), (1, [0.5, 0.5], 2)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    everything = F.col("vec_id") < 6
    assert by_query(nearest_neighbours(frame, everything)) == {0: [(-2.0, 8), (-0.75, 1)], 1: [(-1.0, 8), (-0.75, 0)]}
    assert nearest_neighbours(frame.limit(0), everything).count() == 0
    assert nearest_neighbours(frame.filter("vec_id = 0"), everything).count() == 0
    assert nearest_neighbours(frame, F.col("vec_id") == 99).count() == 0
