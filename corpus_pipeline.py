"""A training corpus from raw documents, in five stages.

Each stage takes ``(spark, docs, base_dir)`` and returns the documents it
keeps, with all their columns; the last returns the pieces of the packed
sequences.  ``run`` writes what a stage returns to shared storage and reads
it again for the next, so a lost executor repeats one stage at most.

Stages tell documents apart by all that their rows hold, so documents without
a ``doc_id`` and different documents that share one are treated like others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import line_dedup, mixing, packing, quality, simhash
from storelens.llm.texts import KEY, own_id, with_decisions, with_keys
from storelens.session import materialize
from storelens.sources.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the documents drawn for their likeness to texts labelled good."""
    drawn = quality.sample_by_importance(with_keys(docs), read_table(spark, base_dir, "labels"), carried=[KEY])
    return with_decisions(docs, drawn.select(KEY).distinct()).select("doc.*")


def drop_common_lines(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take lines that ten or more documents hold out of all but the first,
    so a text with many copies stays whole in one of them.  Documents that
    share the first one's id keep the lines too."""
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), own_id(docs).alias("doc_id"), "text")
    changed = F.col("doc").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.length("text").cast("long"))
    return line_dedup.drop_repeated_lines(rows, keep_first=True).select(changed.alias("doc")).select("doc.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    first = simhash.first_of_each_group(with_keys(docs), KEY)
    return with_decisions(docs, first).dropDuplicates([KEY]).select("doc.*")


def mix_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Repeat and leave out documents so that sources reach their targets."""
    copies = mixing.mix_sources(with_keys(docs), carried=[KEY]).groupBy(KEY).agg(F.sum("copies").alias("copies"))
    return (with_decisions(docs, copies.filter("copies > 0")).dropDuplicates([KEY])
            .select("doc", F.explode(F.array_repeat(F.lit(1), F.col("copies").cast("int")))).select("doc.*"))


def pack(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Pack the documents into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_common_lines),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("mixing sources to target weights", mix_sources),
    ("packing", pack),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the stored documents."""
    docs = read_table(spark, base_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, base_dir))
    return docs
