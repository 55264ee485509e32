"""Nightly jobs over the point-of-sale feeds: the load with its ledger, the
preview of a backfill and the forecast of the coming week."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelens.operators.dedup import keep_latest
from storelens.operators.ingest import matrix_export
from storelens.operators.write import apply_to_table, read_keyed
from storelens.plans.feeds import feed, loaded
from storelens.schemas import FEED_KEYS, FEEDS, struct_of
from storelens.session import fresh_dir, materialize, side_by_side
from storelens.sources.tables import read_landed
from storelens.streaming.jobs import merge_first

LEDGER = "feed STRING, file_id STRING, received BIGINT, inserted BIGINT, repeated BIGINT, conflicting BIGINT"
NOT_MEASURES = ["ingest_seq", "file_id", "received_at", "store"]


def measures_of(name: str) -> list[str]:
    return [c for c in struct_of(FEEDS[name]).names if c not in (*FEED_KEYS[name], *NOT_MEASURES)]


def delivery_ledger(rows: DataFrame, stored: DataFrame, name: str) -> DataFrame:
    """Per delivery, how many of its ``rows`` the keyed table took, how many
    repeat what is ``stored`` under their key and how many contradict it.

    The measures are compared by a hash, so a row meets eight bytes of its
    stored counterpart.  Rows of one key and file are counted before they are
    joined, so a key delivered over and over is not hot."""
    key, measures = FEED_KEYS[name], measures_of(name)
    values = F.xxhash64(*[part for m in measures for part in (F.col(m).isNull(), F.col(m))])
    counted = rows.groupBy(*key, "file_id", values.alias("values")).agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingest_seq").alias("first"))
    known = stored.select(*key, F.col("ingest_seq").alias("taken"), values.alias("stored_values"))
    inserted = (F.col("first") == F.col("taken")).cast("bigint")
    same = F.col("values") == F.col("stored_values")
    return (counted.join(known, key).groupBy("file_id")
            .agg(F.sum("rows").alias("received"), F.sum(inserted).alias("inserted"),
                 F.sum(F.when(same, F.col("rows") - inserted).otherwise(0)).alias("repeated"),
                 F.sum(F.when(~same, F.col("rows")).otherwise(0)).alias("conflicting"))
            .select(F.lit(name).alias("feed"), "*"))


def run_load_pos_feeds(spark: SparkSession, base_dir: str, folder: str) -> None:
    """Load the six feeds into keyed tables under ``folder``, the first arrival
    of each key, and write the ledger of all deliveries beside them.  A second
    run over the same feeds changes nothing."""
    def load(name: str) -> DataFrame:
        rows = read_landed(spark, base_dir, name)
        apply_to_table(spark, f"{folder}/{name}", rows, merge_first(FEED_KEYS[name]), counts=False, grain="month")
        return delivery_ledger(rows, read_keyed(spark, f"{folder}/{name}", FEEDS[name]), name)

    def replace(before: DataFrame | None, now: DataFrame) -> DataFrame:
        return now if before is None else before.join(now, ["feed", "file_id"], "left_anti").unionByName(now)

    ledgers = side_by_side(spark, [partial(load, name) for name in FEED_KEYS])
    apply_to_table(spark, f"{folder}/ledger", materialize(reduce(DataFrame.union, ledgers)), replace, "feed", counts=False)


def load_pos_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """What every delivery added to the keyed tables, repeated or contradicted."""
    folder = fresh_dir(spark, "pos")
    run_load_pos_feeds(spark, base_dir, folder)
    return read_keyed(spark, f"{folder}/ledger", LEDGER)


def compare_tables(new: DataFrame, old: DataFrame, key: list[str], measures: list[str], change: str) -> DataFrame:
    """Keys found in either table, each once: only new, only old ('kept'),
    'changed' with the names of the measures that differ, or 'same'; and by how
    much ``change`` rises.  Numbers are compared by value."""
    def side(df: DataFrame, name: str) -> DataFrame:
        return df.select(*key, F.struct(*[F.col(m).cast("decimal(26,6)").alias(m) for m in measures]).alias(name))

    both = side(new, "new").join(side(old, "old"), key, "full")
    differ = F.array_compact(F.array(*[F.when(~F.col(f"new.{m}").eqNullSafe(F.col(f"old.{m}")), F.lit(m))
                                       for m in sorted(measures)]))
    status = (F.when(F.col("old").isNull(), "new").when(F.col("new").isNull(), "kept")
              .when(F.size(differ) > 0, "changed").otherwise("same"))
    zero = F.lit(0).cast("decimal(26,6)")
    return both.withColumn("status", status).select(
        *key, "status", F.when(F.col("status") == "changed", differ).otherwise(F.array().cast("array<string>")).alias("changed"),
        (F.coalesce(f"new.{change}", zero) - F.coalesce(f"old.{change}", zero)).alias(f"{change}_change"))


def preview_backfill(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-days that the landed matrix exports would add to the loaded
    sales, change or leave alone."""
    cells = feed(spark, base_dir, "matrix_cells")
    exported = matrix_export(cells, None, feed(spark, base_dir, "store_master", ["pc_number"]))["sales_day"]
    measures, key = measures_of("sales_day"), FEED_KEYS["sales_day"]
    sales = loaded(spark, base_dir, "sales_day", measures).fillna(0, measures)
    return compare_tables(keep_latest(exported, key, "file_id"), sales, key, measures, "net_sales")


def weekday_forecast(sales: DataFrame, until: Column, days: Column, weeks: int = 8) -> DataFrame:
    """Expected net sales per store on each of ``days`` (an array of dates),
    from rows dated ``until`` or before.

    The mean of the same weekday over the last ``weeks`` weeks, newer ones
    weighing more; stores without that weekday take their mean of all days
    known in that time, and stores silent for longer that of all their days."""
    age = F.floor(F.datediff("until", "date") / 7)
    weight = F.when(age < weeks, F.pow(F.lit(0.8), age))
    known = (sales.filter(F.col("net_sales").isNotNull()).withColumn("until", until).filter(F.col("date") <= F.col("until"))
             .select("pc_number", F.weekday("date").alias("weekday"), F.col("net_sales").cast("double").alias("net"),
                     weight.alias("weight")))

    def mean() -> Column:
        return F.try_divide(F.sum(F.col("net") * F.col("weight")), F.sum("weight"))

    by_weekday = known.groupBy("pc_number", "weekday").agg(mean().alias("usual"))
    by_store = known.groupBy("pc_number").agg(F.coalesce(mean(), F.avg("net")).alias("overall"))
    return (by_store.withColumn("date", F.explode(days)).withColumn("weekday", F.weekday("date"))
            .join(by_weekday, ["pc_number", "weekday"], "left")
            .select("pc_number", "date", F.coalesce("usual", "overall").alias("forecast")))


def forecast_store_sales(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each store's expected net sales for the coming week; the last known
    week, forecast from the weeks before it, stands beside what was sold."""
    sales = loaded(spark, base_dir, "sales_day", ["net_sales"])
    last = feed(spark, base_dir, "sales_day", ["date"]).agg(F.max("date")).scalar()
    before = weekday_forecast(sales, F.date_sub(last, 7), F.sequence(F.date_sub(last, 6), last))
    coming = weekday_forecast(sales, last, F.sequence(F.date_add(last, 1), F.date_add(last, 7)))
    # Stores are those with sales before the last known week.
    forecasts = before.union(coming.join(before.select("pc_number").distinct(), "pc_number", "left_semi"))
    return (forecasts.join(sales.select("pc_number", "date", F.col("net_sales").alias("actual")), ["pc_number", "date"], "left")
            .select("pc_number", "date", "actual", "forecast"))
