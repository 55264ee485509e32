"""Periods of any kind and blocks found by their headers.  Stores and figures
are made up for the tests."""

import datetime as dt
import random
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.operators import ingest
from storelens.operators.periods import join_periods
from storelens.plans.ingest import ingest_sheets_by_headers, run_load_sheets_by_headers
from storelens.plans import sales, scorecard

from tests.frames import frame
from tests.test_ingest_cases import cells_of, dims, manifest

D = dt.date
NAME = "20250302_Summary v2_Sales by Daypart 2025-03-02 to 2025-03-02_x.xlsx"
HEADERS = ["Sales", "% Sales", "Guest Count", "Avg Check"]


def test_interval_join_equals_comparing_all(spark):
    draw = random.Random(8)
    day = lambda: D(2023, 11, 1) + dt.timedelta(draw.randrange(500))
    facts = [(i, day()) for i in range(300)] + [(300, None)]
    periods = [(i, *sorted((day(), day()))) for i in range(200)] + [(200, D(2024, 1, 5), D(2024, 1, 5)), (201, None, day()),
                                                                    (202, D(2024, 5, 2), D(2024, 5, 1))]
    f, p = frame(spark, facts, "fact int, date date"), frame(spark, periods, "period int, start date, end date")
    expected = sorted((a, b) for a, d in facts for b, lo, hi in periods if d and lo and lo <= d <= hi)
    for bin_days in (1, 32, 1000):
        found = join_periods(f, p, bin_days=bin_days)
        assert sorted((r.fact, r.period) for r in found.collect()) == expected
    plan = join_periods(f, p)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_last_day_of_the_history_equals_the_scorecards(spark, sf01):
    history = scorecard.scorecard_history(spark, sf01).cache()
    last = history.filter(F.col("as_of") == history.agg(F.max("as_of")).first()[0])
    for report in (sales.growth_to_date, sales.labor_pct_to_date, sales.voids_refunds_to_date):
        expected = report(spark, sf01)
        assert sorted(map(tuple, last.select(*expected.columns).collect()), key=str) == sorted(map(tuple, expected.collect()), key=str)


def test_inserted_columns_only_move_blocks(spark):
    rows = [["", "100001 - 1 Oak St", "", "", "", "100002 - 2 Oak St", "", "", ""], ["Daypart", *HEADERS, *HEADERS],
            ["Lunch", "$10.00", "60%", "5.9", "$2.00", "--", "", "7", "1"], ["Total", "1", "1", "1", "1", "1", "1", "1", "1"]]
    # A blank column, a foreign one, and the second block's location over its third column.
    moved = [[row[0], "", *row[1:5], "note", *row[5:]] for row in rows]
    moved[0][6:] = ["elsewhere", "", "", "100002 - 2 Oak St", ""]
    moved[1][7:9] = ["NET SALES"[4:], " Percent Sales"]
    unknown = [[row[0], *row[5:]] for row in rows]
    unknown[0][1] = "999999 - gone"
    cells = cells_of(spark, "a", rows).union(cells_of(spark, "b", moved)).union(cells_of(spark, "c", unknown))
    found = ingest.blocks_by_header(cells, manifest(spark, *((f, NAME) for f in "abc")), dims(spark)).collect()
    figures = {f: sorted((str(r.pc_number), r.date, r.label, r.measure, r.value) for r in found if r.file_id == f) for f in "abc"}
    assert figures["a"] == figures["b"] and len(figures["a"]) == 8
    assert {(r.file_id, r.first_col) for r in found} == {("a", 1), ("a", 5), ("b", 2), ("b", 7), ("c", 1)}
    assert ("100001", D(2025, 3, 2), "Lunch", "check_count", Decimal(5)) in figures["a"]
    assert {pc for pc, *_ in figures["c"]} == {"None"}


def test_headers_give_what_places_give(spark, sf01, tmp_path):
    found = ingest_sheets_by_headers(spark, sf01).cache()
    cells, files, stores = (spark.read.parquet(f"{sf01}/{t}.parquet") for t in ("sheet_cells", "report_files", "store_master"))
    compared = 0
    for table, layout in ingest.rules.BLOCK_LAYOUTS.items():
        measures = [name for name, _ in layout["measures"]]
        placed, _ = ingest.blocked_sheet(cells, files, stores, table, place=True)
        long = placed.select("file_id", F.col("col").alias("first_col"), "row", "pc_number", "date",
                             F.col(layout["label"]).alias("label"),
                             *[F.col(m).cast("decimal(26,6)").alias(m) for m in measures]).unpivot(
            ["file_id", "first_col", "row", "pc_number", "date", "label"], measures, "measure", "value")
        own = found.filter("pc_number is not null").join(long.select("file_id").distinct(), "file_id", "left_semi")
        assert long.exceptAll(own).count() == own.exceptAll(long).count() == 0
        compared += own.count()
    assert compared == found.filter("pc_number is not null").count() > 0
    counts = run_load_sheets_by_headers(spark, sf01, str(tmp_path / "t"), str(tmp_path / "u"))
    assert counts["figures"] == compared == spark.read.parquet(str(tmp_path / "t")).count()
