"""Loads and reports on small tables with expected values worked out by hand.
Stores, reports and survey answers are made up for the tests."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from storelens.operators import ingest, reviews, sales, tenders
from storelens.operators.audit import differing_rows
from storelens.operators.drive_thru import drive_thru_sheets
from storelens.plans import loads, nightly
from storelens.plans.ingest import load_report_files
from storelens.sources.tables import read_landed, read_table

from tests.frames import frame
from tests.test_ingest_cases import cells_of, dims, manifest

D = dt.date
NAME = "20250302_Summary v2_{} 2025-03-02 to 2025-03-02_x.xlsx"
DAYPARTS = [["", "100001 - 1 Oak St", "", "", ""], ["Daypart", "Sales", "% Sales", "Guest Count", "Avg Check"],
            ["Lunch", "$10.00", "60%", "5", "$2.00"], ["Dinner", "$20.00", "40%", "4", "$5.00"]]


def test_report_files_load_once_per_key(spark, tmp_path):
    tender = [["x"], ["", "GL Description", "100001 - 1 Oak St"], ["", "Credit Card - Visa", "9.00"], ["", "Cash", "1.00"]]
    renamed = [DAYPARTS[0], ["Daypart", "Sales", "Share", "Guest Count", "Avg Check"], *DAYPARTS[2:]]
    sheets = {"f1": DAYPARTS, "f2": tender, "f3": DAYPARTS, "f4": [["nothing"]], "f5": DAYPARTS, "f6": renamed}
    cells = cells_of(spark, "f0", [["Report"], ["", "100001 - 1 Oak St"], ["Net Sales", "50.00"]])
    for file_id, rows in sheets.items():
        cells = cells.union(cells_of(spark, file_id, rows))
    daypart = NAME.format("Sales by Daypart")
    files = manifest(spark, ("f0", NAME.format("Sales Mix Detail")), ("f1", daypart), ("f2", NAME.format("Tender Type")),
                     ("f3", daypart.replace("_x", "_copy")), ("f4", daypart), ("f5", daypart), ("f6", daypart))
    folder = str(tmp_path / "facts")
    first = load_report_files(spark, files, cells, dims(spark), folder)
    assert first["daypart_sales"] == {"inserted": 2, "skipped": 2}  # f5 repeats f1
    assert first["sales_day"]["inserted"] == 1 and first["tender_lines"]["inserted"] == 2
    stored = spark.read.parquet(f"{folder}/daypart_sales").collect()
    assert {(r.daypart, r.file_id, r.net_sales) for r in stored} == {("Lunch", "f1", Decimal(10)), ("Dinner", "f1", Decimal(20))}
    status = {r.file_id: r.status for r in spark.read.parquet(f"{folder}/report_files").collect()}
    assert status == {"f0": "read", "f1": "read", "f2": "read", "f5": "read", "f3": "skipped: derived copy",
                      "f4": "rejected: no header row or no known store", "f6": "rejected: headers missing: % Sales"}
    again = load_report_files(spark, files, cells, dims(spark), folder)
    assert all(c["inserted"] == 0 for c in again.values())


def test_a_file_without_a_declared_column_is_refused(spark, tmp_path, sf001):
    folder = str(tmp_path / "sales_day.parquet")
    whole = read_table(spark, sf001, "sales_day").coalesce(1)
    whole.write.parquet(folder)
    assert read_landed(spark, str(tmp_path), "sales_day").count() == whole.count()
    before = set(os.listdir(folder))
    whole.drop("net_sales").withColumn("refund", F.lit("1")).write.mode("append").parquet(folder)
    new = next(f for f in os.listdir(folder) if f.endswith(".parquet") and f not in before)
    with pytest.raises(ValueError, match=rf"{new} lacks declared columns: net_sales .*none.*, refund .*string") as refused:
        nightly.run_load_pos_feeds(spark, str(tmp_path), str(tmp_path / "t"))
    assert not any(f in str(refused.value) for f in before if f.endswith(".parquet"))


def test_differences_are_found_by_group(spark):
    rows = [(f"s{i % 3}", D(2024, 1 + i % 5, 1 + i // 15), i) for i in range(200)]
    changed = [(*rows[7][:2], None), *rows[:7], *rows[8:150], ("new", D(2024, 1, 1), 1)]
    ddl, key = "s string, d date, v int", ["s", "d"]
    groups = {"store": F.col("s"), "month": F.trunc("d", "month")}
    found = differing_rows(frame(spark, changed, ddl), frame(spark, rows, ddl), key, ["v"], groups).collect()
    expected = {rows[7][:2]: (None, 7), ("new", D(2024, 1, 1)): (1, "absent")} | {r[:2]: ("absent", r[2]) for r in rows[150:]}
    assert {(r.s, r.d): tuple(x.v if x else "absent" for x in (r.new, r.old)) for r in found} == expected
    assert differing_rows(frame(spark, rows, ddl), frame(spark, rows[::-1], ddl), key, ["v"], groups).count() == 0


def test_writers_insert_nothing_the_second_time(spark, tmp_path, sf001):
    for run in (loads.run_load_drive_thru, loads.run_load_reviews):
        path = str(tmp_path / run.__name__)
        first, again = run(spark, sf001, path), run(spark, sf001, path)
        assert first["inserted"] == spark.read.parquet(path).count() > 0
        assert again == {"inserted": 0, "skipped": first["inserted"] + first["skipped"]}
    first = loads.run_split_reviews(spark, sf001, str(tmp_path / "valid"), str(tmp_path / "rejects"))
    assert sum(part["inserted"] for part in first.values()) == read_table(spark, sf001, "guest_reviews").count()


def test_timer_workbook(spark):
    rows = [["", "Report Day:01/05/2024", "Day: 01/09/2024 (printed)"], ["Store", "Time Measure", "Service", "Menu 1", "Total Cars"],
            ["", "", "(s)"], ["100001 Oak", "Lunch", "30", "12", "9"], ["", "Dinner", "--", "0", "7"], ["Total", "Lunch", "1", "1", "16"]]
    found = {(r.store, r.time_measure): r for r in drive_thru_sheets(cells_of(spark, "t", rows)).collect()}
    assert set(found) == {("100001 Oak", "Lunch"), ("100001 Oak", "Dinner"), ("Total", "Lunch")}
    dinner = found["100001 Oak", "Dinner"]
    assert (dinner.day, dinner.service, dinner.total_cars, dinner.menu_all) == (D(2024, 1, 5), None, 7.0, None)


def test_header_check_names_what_is_missing(spark):
    rows = [["", "100001 - 1 Oak St", "", "", "100009 - x"], ["Subcategory Name", "quantity sold", " SALES", "Percent Sales", "Qty Sold", "Net", "% Sales"]]
    files = manifest(spark, ("a", NAME.format("Sales by Subcategory")), ("b", NAME.format("Labor Hours")))
    found = {r.file_id: tuple(r)[2:] for r in ingest.header_check(cells_of(spark, "a", rows), files).collect()}
    assert found == {"a": (2, ["Sales"], False), "b": (0, [], False)}


def test_restatements_and_reconciliation(spark):
    t = [dt.datetime(2024, 1, i) for i in range(1, 5)]
    rows = [(1, "A", D(2024, 1, 1), t[0], 10, None), (2, "A", D(2024, 1, 1), t[1], 99, 5), (3, "A", D(2024, 1, 1), t[2], 12, None),
            (4, "B", D(2024, 1, 1), t[3], 7, 1)]
    feed = frame(spark, rows, "ingest_seq long, pc_number string, date date, received_at timestamp_ntz, net_sales decimal(18,2), refund decimal(18,2)")
    assert [tuple(r) for r in sales.restatements(feed, ["net_sales", "refund"]).collect()] == [
        ("A", D(2024, 1, 1), "net_sales", Decimal(10), Decimal(12), Decimal(2), 3, t[0], t[2])]
    part = "pc_number string, date date, net_sales decimal(18,2)"
    day = D(2024, 1, 1)
    found = sales.reconcile_feeds({
        "sales_day": frame(spark, [("A", day, 10)], part), "daypart_sales": frame(spark, [("A", day, 4), ("A", day, 5)], part),
        "order_type_sales": frame(spark, [("A", day, None)], part), "subcategory_sales": frame(spark, [("B", day, 3)], part)})
    assert {r.pc_number: tuple(r)[2:] for r in found.collect()} == {
        "A": (10, 9, None, None, -1, None, None, ["subcategory_sales"]),
        "B": (None, None, None, 3, None, None, None, ["sales_day", "daypart_sales", "order_type_sales"])}


def test_filters_and_reports_without_matches(spark):
    rows = [(1, D(2024, 1, 1), "A", "Other", 5, 9, "Yes"), (2, D(2024, 1, 2), "A", "In-store", None, 9, "Yes"),
            (3, D(2024, 1, 2), "B", "In-store", 4, 0, "No"), (4, D(2024, 1, 3), "B", "In-store", 4, 8, "")]
    found = frame(spark, rows, "review_id long, report_date date, pc_number string, order_channel string, osat int, ltr int, accuracy string")
    ids = lambda **conditions: sorted(r.review_id for r in reviews.filter_reviews(found, **conditions).collect())
    assert ids() == [1, 3] and ids(start=D(2024, 1, 1)) == [1] and ids(min_ltr=1) == [1] and ids(accuracy=["No"]) == [3]
    assert ids(pcs=[]) == ids(channels=[]) == []
    facts = frame(spark, [("A", D(2024, 1, 1)), ("A", D(2024, 1, 2)), ("B", D(2024, 1, 2))], "pc_number string, date date")
    assert sales.slice_facts(facts, ["A"], D(2024, 1, 2)).count() == 1 and sales.slice_facts(facts, [], D(2024, 1, 2)).count() == 0
    assert sales.slice_facts(facts, None, D(2024, 1, 1), D(2024, 1, 2)).count() == 3
    empty = reviews.score_statistics(frame(spark, [(None, 7)], "osat int, ltr int")).collect()
    assert [(r.score_name, r.n, r.median) for r in empty] == [("osat", 0, None), ("ltr", 1, 7.0)]
    cash = frame(spark, [(D(2024, 1, 1), "Cash", 5)], "date date, tender_type string, detail_amount decimal(18,2)")
    assert [tuple(r) for r in tenders.gift_card_redeem_activity(cash).collect()] == [(None, 0, None, None, None)]
