"""Scores and draws against plain Python."""

import re
from hashlib import sha256
from math import floor, log
from zlib import crc32

import pytest

from storelens.llm.target_sampling import numbered, sample_like_target
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text, longest_run):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i:i + n]) for n in range(1, longest_run + 1) for i in range(len(words) - n + 1)]


def plainly(docs, target, percent, least_words, longest_run, buckets):
    def counts(texts):
        found = [0] * buckets
        for text in texts:
            for f in features(text, longest_run)[1]:
                found[crc32(f.encode()) % buckets] += 1
        return found

    s, t = counts(text for _, text in docs), counts(target)
    rows = []
    for doc_id, text in docs:
        words, own = features(text, longest_run)
        weight = sum(floor(1000 * log((t[b] + 1) * (sum(s) + buckets) / ((s[b] + 1) * (sum(t) + buckets))))
                     for b in (crc32(f.encode()) % buckets for f in own))
        h = int(sha256(f"2024:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
        rows.append([doc_id, len(own), weight, weight + floor(-1000 * log(-log((h + 0.5) / 4294967296))), len(words)])
    able = sorted((r for r in rows if r[4] >= least_words), key=lambda r: (-r[3], r[0] is None, r[0]))
    ranks = {id(r): i + 1 for i, r in enumerate(able[:percent * len(able) // 100])}
    return sorted(((*r[:4], ranks.get(id(r))) for r in rows), key=str)


@pytest.mark.parametrize("percent, least_words, longest_run, buckets", [(10, 20, 1, 10_000), (35, 3, 2, 50), (100, 0, 1, 7)])
def test_equals_plain_python(spark, make_docs, percent, least_words, longest_run, buckets):
    texts = [" ".join(f"W{i * j % 23},É{j % 5}" for j in range(i % 40)) for i in range(300)] + [None, "", "--", "ß" * 9000]
    target = ["w1 w2 w3 é1", None, "w4 W1"]
    found = sample_like_target(make_docs(texts), make_docs(target), percent, least_words, longest_run, buckets)
    assert (sorted(map(tuple, found.collect()), key=str)
            == plainly(list(enumerate(texts)), target, percent, least_words, longest_run, buckets))


def test_odd_rows(spark, odd_docs):
    found = sample_like_target(odd_docs, odd_docs.limit(0), percent=50, least_words=1).collect()
    assert len(found) == odd_docs.count()
    ranks = sorted(r["rank"] for r in found if r["rank"])
    assert ranks == list(range(1, sum(r.n_features > 0 for r in found) // 2 + 1))
    assert sample_like_target(odd_docs.limit(0), odd_docs).count() == 0


def test_numbering_over_many_tasks(spark):
    rows = numbered(spark.range(1000).select((F.col("id") * 7 % 1000).alias("v")).repartition(9), F.desc("v")).collect()
    assert {(r.v, r["rank"]) for r in rows} == {(v, 1000 - v) for v in range(1000)}
