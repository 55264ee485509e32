"""Store figures over periods of any kind: the scorecard as of every day, and
sales over overlapping windows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import percent_change, percent_of
from storelens.operators.periods import join_periods, running_totals
from storelens.plans import drive_thru
from storelens.plans.feeds import feed, loaded

KEY = ["pc_number", "date"]
MONEY_SUM = "decimal(28,2)"


def scorecard_history(spark: SparkSession, base_dir: str) -> DataFrame:
    """The location scorecard of every store as of every day of sales: week,
    month, quarter and year to date, with growth against the period before."""
    stores = feed(spark, base_dir, "sales_day", KEY)
    sales = loaded(spark, base_dir, "sales_day", ["net_sales", "guest_count", "void_qty", "refund"]).drop("ingest_seq")
    labor = loaded(spark, base_dir, "labor_lines", ["total_pay"]).groupBy(*KEY).agg(F.sum("total_pay").alias("pay"))
    timers = (drive_thru.keyed(spark, base_dir)
              .groupBy(F.col("store_pc").cast("string").alias("pc_number"), F.col("day").alias("date"))
              .agg(F.sum("total_cars").alias("cars"), F.sum(F.col("service") * F.col("total_cars")).alias("waited"),
                   F.count(F.lit(1)).alias("timed")))
    # Labor and timer rows can be older than the first sales and count from the start of their period.
    ends = stores.agg(F.struct(F.min("date").alias("first"), F.max("date").alias("last"))).scalar()
    oldest = reduce(DataFrame.union, [df.select("date") for df in (stores, labor, timers)]).agg(F.min("date")).scalar()
    days = (stores.select("pc_number").distinct().withColumns({"ends": ends, "oldest": oldest})
            .select("pc_number", F.explode(F.sequence("oldest", "ends.last")).alias("date")))
    daily = reduce(lambda a, b: a.join(b, KEY, "left"), [days, sales, labor, timers])
    sums = ["net_sales", "guest_count", "void_qty", "refund", "pay", "cars", "waited", "timed"]
    totals = running_totals(daily, "pc_number", sums, ["net_sales", "guest_count"])
    known = totals.withColumn("first", ends.getField("first")).filter(F.col("as_of") >= F.col("first"))

    def growth(column: str) -> F.Column:
        now, before = F.coalesce(column, F.lit(0)), F.coalesce(f"prev_{column}", F.lit(0))
        return F.when(before > 0, percent_change(now, before))

    timed = F.col("timed") > 0
    return known.select(
        "pc_number", "as_of", "period", F.col("net_sales").cast(MONEY_SUM).alias("net_sales"),
        growth("net_sales").alias("sales_change"), growth("guest_count").alias("guest_change"),
        percent_of("pay", "net_sales").alias("labor_pct"), F.col("void_qty").cast("bigint").alias("void_qty"),
        F.col("refund").cast(MONEY_SUM).alias("refund"),
        F.when(timed, F.coalesce("cars", F.lit(0))).cast("bigint").alias("cars"),
        F.when(timed & (F.col("cars") > 0), F.coalesce("waited", F.lit(0)).cast("double") / F.col("cars").cast("double"))
        .alias("service"))


def four_week_sales(spark: SparkSession, base_dir: str, weeks: int = 4) -> DataFrame:
    """Net sales per store over every window of ``weeks`` whole weeks; a new
    one starts each Monday, so windows overlap.  Smooths weekday effects when
    stores are compared over time."""
    sales = loaded(spark, base_dir, "sales_day", ["net_sales"])
    mondays = (sales.agg(F.min("date").alias("lo"), F.max("date").alias("hi"))
               .select("hi", F.explode(F.sequence(F.trunc("lo", "week").cast("date"), "hi", F.expr("interval 7 days"))).alias("start")))
    windows = (mondays.withColumn("end", F.date_add("start", 7 * weeks - 1)).filter(F.col("end") <= F.col("hi"))
               .select("start", "end"))
    return (join_periods(sales, windows).groupBy("pc_number", "start", "end")
            .agg(F.sum("net_sales").cast(MONEY_SUM).alias("net_sales"), F.count(F.lit(1)).alias("days")))
