"""Nightly load, backfill preview and forecast.  Figures are made up."""

import datetime as dt


import pytest
from pyspark.sql import functions as F

from storelens.plans import nightly
from storelens.schemas import FEED_KEYS

from tests.frames import frame

D = dt.date


def test_loading_again_changes_nothing(spark, sf001, tmp_path):
    folder = str(tmp_path)
    seen = []
    for _ in range(2):
        nightly.run_load_pos_feeds(spark, sf001, folder)
        seen.append({t: sorted(map(str, spark.read.parquet(f"{folder}/{t}").collect())) for t in (*FEED_KEYS, "ledger")})
    assert seen[0] == seen[1]
    inserted = {r.feed: r.n for r in spark.read.parquet(f"{folder}/ledger").groupBy("feed").agg(F.sum("inserted").alias("n")).collect()}
    assert inserted == {t: len(seen[0][t]) for t in FEED_KEYS}


def test_a_delivery_that_repeats_itself(spark):
    rows = [(1, "f", "A", D(2024, 1, 1), "Visa", 5), (2, "f", "A", D(2024, 1, 1), "Visa", 5), (3, "f", "A", D(2024, 1, 1), "Visa", None),
            (4, "g", "A", D(2024, 1, 1), "Visa", 6), (5, "g", "A", D(2024, 1, 2), "Visa", None), (6, "h", "A", D(2024, 1, 2), "Visa", None)]
    feed = frame(spark, rows, "ingest_seq long, file_id string, pc_number string, date date, tender_type string, detail_amount decimal(18,2)")
    stored = nightly.merge_first(FEED_KEYS["tender_lines"])(None, feed)
    found = {r.file_id: tuple(r)[2:] for r in nightly.delivery_ledger(feed, stored, "tender_lines").collect()}
    assert found == {"f": (3, 1, 1, 1), "g": (2, 1, 0, 1), "h": (1, 0, 1, 0)}


def test_tables_are_compared_by_value(spark):
    new = frame(spark, [("A", 1, "2.50"), ("B", 3, "1.00"), ("C", 4, "1.00")], "k string, a long, b decimal(18,6)")
    old = frame(spark, [("A", 1, "2.5"), ("B", 2, "9.00"), ("D", 4, "1.00")], "k string, a long, b decimal(18,2)")
    found = {r.k: tuple(r)[1:] for r in nightly.compare_tables(new, old, ["k"], ["b", "a"], "b").collect()}
    assert found == {"A": ("same", [], 0), "B": ("changed", ["a", "b"], -8), "C": ("new", [], 1), "D": ("kept", [], -1)}


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_preview_covers_both_sides(spark, request, scale):
    base = request.getfixturevalue(scale)
    found = nightly.preview_backfill(spark, base).cache()
    assert found.count() == found.select("pc_number", "date").distinct().count()
    old = nightly.loaded(spark, base, "sales_day", ["net_sales"])
    assert found.filter("status <> 'new'").count() == old.count()


@pytest.mark.parametrize("scale", ["sf01", "odd"])
def test_forecast_beats_last_week_and_knows_no_later_rows(spark, request, tmp_path, scale):
    base = request.getfixturevalue(scale)
    rows = nightly.forecast_store_sales(spark, base).collect()
    feed = spark.read.parquet(f"{base}/sales_day.parquet")
    last = feed.agg(F.max("date")).first()[0]
    assert {r.date for r in rows} == {last + dt.timedelta(i) for i in range(-6, 8)} and all(r.forecast is not None for r in rows)
    sold = {(r.pc_number, r.date): r.net_sales for r in nightly.loaded(spark, base, "sales_day", ["net_sales"]).collect()}
    week = dt.timedelta(7)
    checked = [(float(r.actual), r.forecast, float(sold[r.pc_number, r.date - week])) for r in rows
               if r.actual is not None and sold.get((r.pc_number, r.date - week)) is not None]
    assert sum(abs(f - a) for a, f, _ in checked) <= 1.1 * sum(abs(b - a) for a, _, b in checked)
    later = F.col("date") > F.lit(last - week)
    feed.withColumn("net_sales", F.when(later, F.lit(1)).otherwise(F.col("net_sales")).cast("decimal(18,2)")).select(
        feed.columns).write.parquet(f"{tmp_path}/sales_day.parquet")
    changed = {(r.pc_number, r.date): r.forecast for r in nightly.forecast_store_sales(spark, str(tmp_path)).collect()}
    assert all(changed[r.pc_number, r.date] == pytest.approx(r.forecast) for r in rows if r.date <= last)
