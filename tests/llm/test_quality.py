"""Good texts are drawn, junk is not, and the k-th highest value is exact."""

import numpy as np

from storelens.llm import quality


def test_good_documents_are_drawn(spark):
    draw = np.random.default_rng(6)
    words = [f"w{i}" for i in range(300)]
    rows, good = [], []
    for i in range(600):
        junk = i % 5 == 0
        text = " ".join(draw.choice(words, 80))
        rows.append((i, text.replace(" ", " || ") if junk else text, 1.0))
        if i % 2:
            good.append((i, int(not junk)))
    rows += [(1000, None, 1.0), (1001, "", 1.0), (1001, "", None), (1002, "w1 " * 100_000, 1.0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, log_importance double")
    labels = spark.createDataFrame(good + [(None, 1), (7, None)], "doc_id long, quality int")
    drawn = {r.doc_id for r in quality.sample_by_importance(docs, labels).collect()}
    junk = {i for i in range(0, 600, 5)}
    assert len(junk & drawn) <= 3 and len(drawn - junk) >= 470
    assert quality.sample_by_importance(docs, labels.limit(0)).count() == 0
    assert quality.sample_by_importance(docs.limit(0), labels).count() == 0


def test_kth_highest(spark):
    values = np.random.default_rng(7).normal(size=3000).round(2).tolist() + [1e6, -1e9] + [0.5] * 500
    frame = spark.createDataFrame([(v,) for v in values], "value double")
    for k in (1, 2, 700, 1500, len(values)):
        assert quality.kth_highest(frame, k, bins=50) == sorted(values, reverse=True)[k - 1]
