"""Top matches against a full matrix of scores."""

import numpy as np
from pyspark.sql import functions as F

from storelens.llm.vector_search import top_k


def brute_force(vectors, is_query, k):
    whole = {i: np.floor(256 * np.array(v, np.float64)).astype(int) for i, v in vectors}
    return {q: sorted((-int(whole[q] @ v), i) for i, v in whole.items() if i != q)[:k] for q in whole if is_query(q)}


def test_exact_with_ties(spark):
    draw = np.random.default_rng(5)
    vectors = [(int(i), np.float32(draw.normal(0, 0.1, 12) * (draw.random(12) < 0.6)).tolist()) for i in range(300)]
    vectors += [(300 + i, vectors[3][1]) for i in range(40)]
    frame = spark.createDataFrame(vectors, "vec_id long, embedding array<float>")
    for blocks in ({}, {"query_block": 7, "vector_block": 50}):
        found = {}
        for r in top_k(frame, F.col("vec_id") % 3 == 0, 5, **blocks).orderBy("query_id", "rank").collect():
            found.setdefault(r.query_id, []).append((-r.score, r.vec_id))
            assert r.rank == len(found[r.query_id])
        assert found == brute_force(vectors, lambda q: q % 3 == 0, 5)


def test_odd_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(0, [1.0, 0.5], 1), (1, [0.5, 0.5], 2), (2, None, 3), (3, [nan, 1.0], 4), (4, [inf, 1.0], 5), (5, [None, 1.0], 6),
            (6, [], 7), (7, [0.0, 0.0], 8), (None, [1.0, 1.0], 9)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank int")
    found = [(r.query_id, r.vec_id, r.score) for r in top_k(frame, F.col("vec_id") < 6, 5).orderBy("query_id", "rank").collect()]
    assert found == [(0, 1, 128 * 256 + 128 * 128), (0, 6, 0), (0, 7, 0), (1, 0, 128 * 256 + 128 * 128), (1, 6, 0), (1, 7, 0)]
    assert top_k(frame.limit(0), F.col("vec_id") % 50 == 0).count() == 0
    assert top_k(frame.filter("vec_id = 0"), F.col("vec_id") % 50 == 0).count() == 0
