"""Loaded views of the stored feeds.

The point-of-sale feeds arrive with re-deliveries; reports read them as the
keyed table holds them, the first arrival per key.  Columns are pruned
before the de-duplication so the scan reads only what the report needs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from storelens.operators.dedup import loaded_reviews, loaded_state
from storelens.schemas import FEED_KEYS
from storelens.sources.tables import read_table


def feed(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = read_table(spark, base_dir, name)
    return df.select(*columns) if columns else df


def loaded(spark: SparkSession, base_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """The feed reduced to its first arrival per key, with ``columns`` kept."""
    key = FEED_KEYS[name]
    df = read_table(spark, base_dir, name)
    if columns:
        keep = list(dict.fromkeys([*key, "ingest_seq", *columns]))
        df = df.select(*keep)
    return loaded_state(df, key)


def reviews(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Guest reviews as stored, re-deliveries dropped."""
    df = read_table(spark, base_dir, "guest_reviews")
    if columns:
        keep = list(dict.fromkeys(["review_id", "pc_number", "response_datetime", "comment", *columns]))
        df = df.select(*keep)
    return loaded_reviews(df)
