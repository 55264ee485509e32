"""The store-day mart: one wide row per store and business day."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import percent_of
from storelens.operators.drive_thru import weighted_mean
from storelens.operators.write import write_table
from storelens.plans import drive_thru
from storelens.plans.feeds import loaded, reviews

KEY = ["pc_number", "date"]


def build_store_day_mart(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, labor, drive-thru and guest survey figures of every store-day
    found in any of the four feeds.  Each feed is brought to one row per
    store-day before they are joined."""
    sales = loaded(spark, base_dir, "sales_day", ["net_sales", "guest_count"]).select(
        *KEY, "net_sales", F.col("guest_count").alias("guests"))
    labor = loaded(spark, base_dir, "labor_lines", ["total_hours", "total_pay"]).groupBy(*KEY).agg(
        F.sum("total_hours").cast("decimal(28,2)").alias("labor_hours"),
        F.sum("total_pay").cast("decimal(28,2)").alias("labor_pay"))
    timers = (drive_thru.keyed(spark, base_dir)
              .groupBy(F.col("store_pc").cast("string").alias("pc_number"), F.col("day").alias("date"))
              .agg(F.sum("total_cars").alias("cars"), F.when(F.count("service") > 0, weighted_mean("service")).alias("service")))
    surveys = (reviews(spark, base_dir, ["report_date", "osat", "ltr"])
               .groupBy("pc_number", F.col("report_date").alias("date"))
               .agg(F.count(F.lit(1)).alias("reviews"), F.avg("osat").alias("osat"), F.avg("ltr").alias("ltr")))
    mart = reduce(lambda a, b: a.join(b, KEY, "full"), [sales, labor, timers, surveys])
    return mart.select(*KEY, "net_sales", "guests", "labor_hours", "labor_pay",
                       percent_of("labor_pay", "net_sales").alias("labor_pct"), "cars", "service",
                       F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"), "osat", "ltr")


def run_build_store_day_mart(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the mart to ``path``, by month; months written before are replaced."""
    mart = build_store_day_mart(spark, base_dir).withColumn("month", F.date_format("date", "yyyy-MM"))
    write_table(mart.hint("rebalance", "month"), path, ["month"], "partitions")
