"""Jobs over the manifest of landed report files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelens.operators import files as ops
from storelens.plans.feeds import feed

MANIFEST = ["file_id", "file_name", "received_at"]


def catalog_report_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """Landed files with report type, business date and legacy flag; copies skipped."""
    return ops.catalog_files(feed(spark, base_dir, "report_files", MANIFEST))


def latest_report_files(spark: SparkSession, base_dir: str) -> DataFrame:
    """The newest landed file per report type and business date."""
    return ops.latest_files(feed(spark, base_dir, "report_files", MANIFEST))


def delivery_completeness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report types missing per business date among the six daily workbooks."""
    return ops.delivery_completeness(feed(spark, base_dir, "report_files", MANIFEST))


def files_after_high_water(spark: SparkSession, base_dir: str) -> DataFrame:
    """Dated files after the latest loaded sales date (all if nothing is loaded)."""
    return ops.after_high_water(feed(spark, base_dir, "report_files", ["file_id", "file_name"]),
                                feed(spark, base_dir, "sales_day", ["date"]))
