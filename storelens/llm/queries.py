"""The jobs of this package applied to stored tables.

Each takes a session and the folder that holds the tables
(``documents``, ``labels``, ``benchmark``, ``embeddings``, ``pages``), works on every row
and returns one compact row for each result: identifiers, places and digests
instead of texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.llm import (edit_fingerprint, html_text, line_dedup, mixing, multi_index, packing, quality,
                           simhash, target_sampling, token_alignment, toxicity, vector_search)
from storelens.sources.tables import read_table


def packed_pieces(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(read_table(spark, base_dir, "documents"))
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id",
                         "offset")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints differ in up to 3 bits."""
    groups = simhash.near_duplicates(read_table(spark, base_dir, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def source_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many words of each document a mix of sources by weight takes."""
    return (mixing.mix_sources(read_table(spark, base_dir, "documents"))
            .select("doc_id", "size", "source_size", "target", "taken"))


def nearest_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five best matches of every fiftieth vector among all others."""
    return vector_search.top_k(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 50 == 0)


def page_texts(spark: SparkSession, base_dir: str) -> DataFrame:
    """The main text of every web page."""
    return html_text.extract_text(read_table(spark, base_dir, "pages"))


def toxicity_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """A toxicity score for every document, learned from the labels."""
    return toxicity.score_toxicity(read_table(spark, base_dir, "documents"), read_table(spark, base_dir, "labels"))


def quality_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """The documents drawn for their likeness to texts labelled good."""
    return quality.sample_by_importance(read_table(spark, base_dir, "documents"),
                                        read_table(spark, base_dir, "labels"))


def edit_likeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fingerprints of all documents and their edited forms, compared."""
    return edit_fingerprint.compare_with_edits(read_table(spark, base_dir, "documents"))


def lines_dropped(spark: SparkSession, base_dir: str) -> DataFrame:
    """What removing lines found in ten or more documents leaves of each."""
    kept = line_dedup.drop_repeated_lines(read_table(spark, base_dir, "documents"))
    return kept.select(F.col("doc_id").cast("long"), "n_lines", "n_dropped",
                       F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two tokenizers overlap in every document."""
    aligned = token_alignment.align_tokens(read_table(spark, base_dir, "documents"), digest=True)
    return aligned.withColumnRenamed("groups", "groups_sha256")


def near_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The nearest twenty vectors found for every twentieth one."""
    return multi_index.nearest_neighbours(read_table(spark, base_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def benchmark_like_sample(spark: SparkSession, base_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark."""
    return target_sampling.sample_like_target(read_table(spark, base_dir, "documents"),
                                              read_table(spark, base_dir, "benchmark"))
