"""Period reports worked out by hand, and the jobs that write tables, on
small feeds the tests build themselves."""

import datetime as dt
import os

from storelens.functions.columns import clean_file_name, is_total_label
from storelens.operators import sales
from storelens.operators.drive_thru import drive_thru_scorecard
from storelens.operators.grid import fill_right
from storelens.plans import loads

from tests.frames import frame

D = dt.date
TENDERS = "ingest_seq bigint, pc_number string, date date, tender_type string, detail_amount decimal(18,2)"


def test_labor_percent_to_date(spark):
    net = frame(spark, [("A", D(2024, 4, 10), 200), ("A", D(2024, 5, 15), 100), ("B", D(2024, 5, 1), 50)],
                "pc_number string, date date, net_sales decimal(18,2)")
    pay = frame(spark, [("A", D(2024, 4, 10), 20), ("A", D(2024, 5, 15), 25), ("A", D(2023, 5, 15), 999)],
                "pc_number string, date date, total_pay decimal(18,2)")
    # Every store-day is delivered twice; that changes neither stores nor dates.
    got = {(r.pc_number, r.period): r.labor_pct for r in sales.labor_pct_to_date(pay, net, net.union(net)).collect()}
    assert got == {("A", "week"): 25, ("A", "month"): 25, ("A", "quarter"): 15, ("A", "year"): 15,
                   ("B", "week"): None, ("B", "month"): None, ("B", "quarter"): None, ("B", "year"): None}


def test_voids_and_refunds_to_date(spark):
    rows = frame(spark, [("A", D(2024, 5, 15), 2, 1.5), ("A", D(2024, 5, 9), 1, None), ("A", D(2024, 4, 30), 5, 2),
                         ("A", D(2024, 1, 1), 7, 3), ("A", D(2023, 12, 31), 100, 100)],
                 "pc_number string, date date, void_qty bigint, refund decimal(18,2)")
    got = {r.period: (r.void_qty, float(r.refund)) for r in sales.voids_refunds_to_date(rows, rows).collect()}
    assert got == {"week": (3, 1.5), "month": (3, 1.5), "quarter": (8, 3.5), "year": (15, 6.5)}


def test_drive_thru_scorecard(spark):
    rows = [("f1", D(2024, 5, 15), 1, "Lunch", 10, 100, 200), ("f2", D(2024, 5, 15), 1, "Lunch", 90, 900, 900),
            ("f1", D(2024, 5, 15), 1, "Dinner", 30, None, 100), ("f1", D(2024, 5, 8), 1, "Lunch", 20, 50, 100),
            ("f1", D(2024, 3, 1), 2, "Lunch", 5, 60, 70)]
    flat = frame(spark, [(f, d, pc, t, cars, None, None, service, None, lane) for f, d, pc, t, cars, service, lane in rows],
                 "file_id string, day date, store_pc bigint, time_measure string, total_cars bigint, menu_all bigint, "
                 "greet_all bigint, service bigint, lane_queue bigint, lane_total bigint")
    got = {(r.store_pc, r.period): r for r in drive_thru_scorecard(flat).collect()}
    assert len(got) == 8
    week = got[1, "week"]  # the second delivery of the lunch row does not count
    assert (week.cars, week.prev_cars, week.cars_change) == (40, 20, 100)
    # The row without a service time still counts among the cars: 10 * 100 / 40.
    assert (week.service, week.prev_service, week.service_change) == (25, 50, -50)
    assert (week.lane_total, week.prev_lane_total, week.lane_total_change) == (125, 100, 25)
    assert (got[2, "quarter"].cars, got[2, "quarter"].prev_cars, got[2, "quarter"].cars_change) == (0, 5, -100)
    assert got[2, "year"].cars == 5 and got[2, "week"].service is None


def test_tender_upserts_and_replacements(spark, tmp_path):
    table = str(tmp_path / "tenders")
    loads.run_upsert_tenders(spark, frame(spark, [(1, "A", D(2024, 1, 1), "Visa", 1), (2, "B", D(2024, 1, 1), "Visa", 2),
                                                  (3, "A", D(2024, 1, 2), "Visa", 3)], TENDERS), table)
    loads.run_upsert_tenders(spark, frame(spark, [(4, "A", D(2024, 1, 1), "Visa", 9)], TENDERS), table)

    def stored():
        return sorted((r.pc_number, r.date.day, int(r.detail_amount)) for r in spark.read.parquet(table).collect())

    assert stored() == [("A", 1, 9), ("A", 2, 3), ("B", 1, 2)]
    loads.run_replace_tender_dates(spark, frame(spark, [(5, "C", D(2024, 1, 1), "Amex", 7)], TENDERS), table)
    assert stored() == [("A", 2, 3), ("C", 1, 7)]


def test_accounting_report_is_exported_with_a_header(spark, sf001, tmp_path):
    out = str(tmp_path / "report")
    loads.run_export_tender_report(spark, sf001, out)
    files = [os.path.join(out, name) for name in os.listdir(out) if name.endswith(".csv")]
    lines = [line for name in files for line in open(name).read().splitlines()]
    report = loads.tender_report_export(spark, sf001)
    assert lines[0].split(",") == report.columns
    assert len(lines) == report.count() + len(files)


def test_titles_fill_to_the_right(spark):
    cells = frame(spark, [("f", 0, 1, 0, None), ("f", 0, 1, 1, "North"), ("f", 0, 1, 2, " "), ("f", 0, 1, 3, "South"),
                          ("f", 0, 1, 4, None), ("f", 0, 2, 0, None)],
                  "file_id string, sheet_idx int, row int, col int, value string")
    got = {(r.row, r.col): r.value for r in fill_right(cells).collect()}
    assert got == {(1, 0): None, (1, 1): "North", (1, 2): "North", (1, 3): "South", (1, 4): "South", (2, 0): None}


def test_file_names_and_total_labels(spark):
    names = ["Sales – May/2024?.xlsx", "***", None]
    df = frame(spark, [(v,) for v in names], "v string")
    assert [r[0] for r in df.select(clean_file_name("v")).collect()] == ["Sales - May2024.xlsx", "attachment", "attachment"]
    labels = frame(spark, [(v,) for v in (" Total ", "GRAND TOTAL", "Subtotal", "Lunch")], "v string")
    assert [r[0] for r in labels.select(is_total_label("v")).collect()] == [True, True, False, False]
