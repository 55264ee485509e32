"""The stages in turn: junk, common lines and near duplicates go, the rest is
mixed and packed."""

import os

import numpy as np
from pyspark.sql import functions as F

import corpus_pipeline


def test_whole_pipeline(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    kept = docs
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, sf001).cache()
        assert kept.columns == docs.columns, name
        assert 0 < kept.count()
        assert kept.select("doc_id").subtract(before.select("doc_id")).count() == 0
    tokens = corpus_pipeline.run(spark, sf001).groupBy("sequence_id").sum("length").collect()
    assert all(n == 4096 or n & (n - 1) == 0 for _, n in tokens)


def test_odd_documents_pass_every_stage(spark, tmp_path, odd_docs):
    base = str(tmp_path)
    spark.createDataFrame([(i, 1) for i in range(9)], "doc_id long, quality int").write.parquet(f"{base}/labels.parquet")
    for docs in (odd_docs, odd_docs.limit(0)):
        for _, stage in corpus_pipeline.STAGES[:-1]:
            assert stage(spark, docs, base).columns == docs.columns
            assert stage(spark, docs, base).count() <= 3 * docs.count()


def test_extra_columns_keep_their_values(spark, tmp_path, make_docs):
    extra = ["row_key", "given_id", "_id", "_repeated", "id", "of", "repeated", "doc", "copies", "key"]
    docs = make_docs([f"a text of its own {i}\nand a line" for i in range(12)])
    docs = docs.select("doc_id", "text", "source", *[F.concat(F.lit(f"{c} "), "text").alias(c) for c in extra])
    spark.createDataFrame([(i, 1) for i in range(12)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, str(tmp_path))
        assert found.columns == docs.columns and found.count()
        assert all(r[c].startswith(f"{c} a text of its own") for r in found.collect() for c in extra)


def test_one_document_of_each_group_stays(spark, make_docs):
    words = " ".join(f"w{i}" for i in np.arange(400))
    docs = make_docs([words, words, words.replace("w9 ", "v "), "something else altogether here"])
    found = corpus_pipeline.keep_one_of_each_group(spark, docs, "")
    assert sorted(r.doc_id for r in found.collect()) == [0, 3]


def test_a_text_with_many_copies_stays_once(spark, make_docs):
    text = "\n".join(f"line {i} of a text that is found all over the place" for i in range(20))
    docs = make_docs(["a text of its own", *[text] * 12])
    found = corpus_pipeline.keep_one_of_each_group(spark, corpus_pipeline.drop_common_lines(spark, docs, ""), "")
    assert [r.doc_id for r in found.collect() if r.text == text] == [1]


def test_documents_without_an_id_of_their_own_stay(spark, tmp_path):
    draw = np.random.default_rng(14)
    sentences = [" ".join(draw.permutation([f"good{i}" for i in range(40)])) for _ in range(12)]
    texts = [f"{a} {b}" for a, b in zip(sentences, sentences[1:] + sentences[:1])]
    ids = [0, 1, 2, 3, 4, 5, None, None, None, 7, 7, 7]
    junk = [" ".join(f"junk{i}" for i in draw.integers(0, 5000, 2000)) for _ in range(20)]
    rows = [*zip(ids, texts, ["a"] * 12), *((100 + i, text, "a") for i, text in enumerate(junk))]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    base = str(tmp_path)
    spark.createDataFrame([(i, int(i < 100)) for i in [*range(6), *range(100, 120)]], "doc_id long, quality int") \
        .write.parquet(f"{base}/labels.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, base).cache()
        assert sorted((str(r.doc_id), r.text) for r in docs.collect()) == sorted(zip(map(str, ids), texts)), name
