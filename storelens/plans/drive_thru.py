"""Drive-thru jobs over the flat timer rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import drive_thru as ops
from storelens.plans.feeds import feed

FLAT = ["file_id", "day", "store", "time_measure", *ops.MEASURES]


def conformed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.conform_drive_thru(feed(spark, base_dir, "drive_thru_times", FLAT))


def keyed(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.dedup_drive_thru(conformed(spark, base_dir))


def load_drive_thru(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed drive-thru table: one row per (day, store, time measure)."""
    return keyed(spark, base_dir)


def drive_thru_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cars served and car-weighted mean times per store."""
    return ops.drive_thru_summary(keyed(spark, base_dir), ["store_pc"])


def drive_thru_by_daypart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cars served and car-weighted mean times per daypart across stores."""
    return ops.drive_thru_summary(keyed(spark, base_dir), ["time_measure"])


def drive_thru_store_averages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Unweighted mean service and lane time per store."""
    return ops.drive_thru_store_averages(keyed(spark, base_dir))


def drive_thru_scorecard(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store week, month, quarter and year to date against the previous period."""
    return ops.drive_thru_scorecard(conformed(spark, base_dir))
