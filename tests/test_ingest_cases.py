"""Report sheets and survey mail built by the tests (locations, labels and
comments below are made up for the tests) read into fact rows."""

import datetime as dt
from decimal import Decimal

from storelens.operators import grid, ingest, survey

D = dt.date
STORES = [("100001", "Oak", "100001 - 1 Oak St", 1), ("100002", "Elm", "100002 - 2 Oak St", 2)]
MANIFEST = "file_id string, file_name string, received_at timestamp_ntz"


def cells_of(spark, file_id, rows, sheet="Report", sheet_idx=0):
    out = []
    for r, row in enumerate(rows):
        for c, v in enumerate(row):
            if v != "":
                out.append((file_id, sheet_idx, sheet, r, c, v))
    return spark.createDataFrame(out, "file_id string, sheet_idx int, sheet string, row int, col int, value string")


def dims(spark):
    return spark.createDataFrame(STORES, "pc_number string, store string, location string, ordinal int")


def manifest(spark, *files):
    return spark.createDataFrame([(f, n, dt.datetime(2025, 3, 3, 9)) for f, n in files], MANIFEST)


def test_blocked_daypart_sheet(spark):
    rows = [["Report", "", "", "", "", "", "", "", ""],
            ["", "100001 - 1 Oak St", "", "", "", "100002 - 2 Oak St", "", "", ""],
            ["Daypart", "Sales", "% Sales", "Guest Count", "Avg Check", "Sales", "% Sales", "Guest Count", "Avg Check"],
            ["Daypart 1", "$1,200.00", "60%", "150", "$8.00", "$500.00", "100%", "50", "$10.00"],
            ["Daypart 2", "$800.00", "40%", "80", "$10.00", "--", "--", "--", "--"],
            ["Total", "$2,000.00", "100%", "230", "$8.70", "$500.00", "100%", "50", "$10.00"]]
    c = cells_of(spark, "f1", rows)
    m = manifest(spark, ("f1", "20250302_Summary v2_Sales by Daypart 2025-03-02 to 2025-03-02_x.xlsx"),
                 ("f2", "20250302_Summary v2_Sales by Daypart 2025-03-02 to 2025-03-02_x.xlsx"))
    out, rejects = ingest.blocked_sheet(c, m, dims(spark), "daypart_sales")
    got = {(r.pc_number, r.daypart): r for r in out.collect()}
    assert len(got) == 4
    a = got[("100001", "Daypart 1")]
    assert a.net_sales == Decimal("1200.00") and a.percent_sales == Decimal("0.600000") and a.check_count == 150
    assert a.date == D(2025, 3, 2)
    b = got[("100002", "Daypart 2")]
    assert b.net_sales is None and b.check_count is None
    assert [r.file_id for r in rejects.collect()] == ["f2"]  # a file without cells has no header


def test_summary_sheet_skips_blank_and_total_columns(spark):
    rows = [["Report", "", "", ""],
            ["", "100001 - 1 Oak St", "", "Total"],
            ["Net Sales (all)", "2000.00", "9", "2000.00"],
            ["Guest Count", "230.7", "", "230"],
            ["Gift Card Sales", "-25.00", "", "-25.00"],
            ["Net Sales (all)", "n/a", "", ""]]
    c = cells_of(spark, "s1", rows)
    m = manifest(spark, ("s1", "20250302_Summary v2_Sales Mix Detail2025-03-02 to 2025-03-02_x.xlsx"))
    out = ingest.summary_sheet(c, m, dims(spark)).collect()
    assert len(out) == 1
    r = out[0]
    assert r.pc_number == "100001" and r.net_sales == Decimal("2000.00")
    assert r.guest_count == 230 and r.gift_card_sales == Decimal("-25.00") and r.cash_in is None


def test_tender_sheet(spark):
    rows = [["Sum of Amount", "", "LOCATION NAME", "", ""],
            ["Sales Mix Tran Type", "GL Description", "100001 - 1 Oak St", "100002 - 2 Oak St", "Total"],
            ["Non Cash Media 1", "Credit Card - Visa", "900.00", "300.00", "1200.00"],
            ["Non Cash Media 1", "Visa - Kiosk", "40.00", "0", "40.00"],
            ["Cash Due", "", "100.00", "", "100.00"],
            ["Total", "", "1040.00", "300.00", "1340.00"]]
    c = cells_of(spark, "t1", rows, "Pivot")
    m = manifest(spark, ("t1", "20250302_Summary v2_Tender Type 2025-03-02 to 2025-03-02_x.xlsx"))
    out = sorted((r.row, r.pc_number, r.tender_type, r.detail_amount)
                 for r in ingest.tender_sheet(c, m, dims(spark)).collect())
    assert out == [(2, "100001", "Visa", Decimal("900.00")), (2, "100002", "Visa", Decimal("300.00")),
                   (3, "100001", "Visa-Kiosk", Decimal("40.00")), (4, "100001", "Cash Due", Decimal("100.00"))]


def test_matrix_export(spark):
    rows = [["", "03/01/2025", "03/02/2025"],
            ["", "100001 - 1 Oak St", "100001 - 1 Oak St"],
            ["Net Sales", "$2,000.00", "-"],
            ["Cash In", "$90.00", "$80.00"],
            ["Cash Due", "$100.00", ""],
            ["Non Cash Media 1, 4000061,Credit Card - Visa", "$900.00", "-$5.00"],
            ["Crew Total Hours", "40.5", "0"],
            ["Crew Total Value", "$600.00", "0"]]
    c = cells_of(spark, "m1", rows, "Sheet1")
    m = manifest(spark, ("m1", "Matrix export 03-02-2025.csv"))
    parts = ingest.matrix_export(c, m, dims(spark))
    s = {r.date: r for r in parts["sales_day"].collect()}
    assert s[D(2025, 3, 1)].cash_in == Decimal("100.00") and s[D(2025, 3, 2)].cash_in == Decimal("0.00")
    assert s[D(2025, 3, 2)].net_sales == Decimal("0.00")
    assert [(r.date, r.tender_type) for r in parts["tender_lines"].collect()] == [(D(2025, 3, 1), "Visa")]
    assert parts["tender_lines"].count() == 1
    with_negative = ingest.matrix_export(c, m, dims(spark), keep_negative_tenders=True)["tender_lines"]
    assert with_negative.count() == 2
    lab = parts["labor_lines"].collect()
    assert len(lab) == 1 and lab[0].labor_position == "Crew" and lab[0].total_pay == Decimal("600.00")


def test_matrix_export_shuffles_values_once(spark, capsys):
    rows = [["", "03/01/2025"], ["", "100001 - 1 Oak St"], ["Non Cash Media 1, 4000061,Credit Card - Visa", "$900.00"]]
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        tenders = ingest.matrix_export(cells_of(spark, "m1", rows, "Sheet1"), manifest(spark, ("m1", "Matrix export 1.csv")),
                                       dims(spark))["tender_lines"]
        tenders.explain()
    finally:
        spark.conf.set(limit, before)
    # Values on one side of a single join, dates and stores of columns on the other.
    assert capsys.readouterr().out.count("Exchange") == 2


def test_fill_down_matches_sequential_fill(spark):
    values = ["", "A", "", "", "B", "", "", "", "", "", "C", "", ""]
    rows = [(i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame([("f", 0, "S", r, 0, v) for r, v in rows],
                               "file_id string, sheet_idx int, sheet string, row int, col int, value string")
    got = {r.row: r.value for r in grid.fill_down(df, 0, chunk_rows=3).collect()}
    last, expected = None, {}
    for r, v in rows:
        last = v if v else last
        expected[r] = last
    assert got == expected


def test_fill_merged_copies_top_left(spark):
    c = cells_of(spark, "f", [["", "100001 - 1 Oak St", "", ""]])
    m = spark.createDataFrame([("f", 0, 0, 0, 1, 3)], "file_id string, sheet_idx int, first_row int, "
                                                      "last_row int, first_col int, last_col int")
    out = sorted((r.col, r.value) for r in grid.fill_merged(c, m).collect())
    assert out == [(1, "100001 - 1 Oak St"), (2, "100001 - 1 Oak St"), (3, "100001 - 1 Oak St")]


# Made-up survey alert bodies for the tests.
TEXT_BODY = """Subject: Guest feedback alert 100001
Date: 3/2/25 7:00 AM
Report Date: 03/02/2025
----------------------------------------
100001 - 1 Oak St
3/1/25 8:05 AM
3/1/25 6:30 PM
5
9
Yes
Please tell us more about your visit
Quick service.
Friendly crew.
Go to survey

100001 - 1 Oak St
Other
3/1/25 9:00 AM
3/1/25 7:00 PM

10

Go to survey

100001 - 1 Oak St
3/1/25 9:00 AM
not a time
4
4
No
Go to survey

100001 - 1 Oak St
3/1/25 9:00 AM
3/1/25 9:30 PM
4.5
4
No
Go to survey
"""

HTML_BODY = """<table>
<tr class="row-data"><td>100001 - 1 Oak St</td><td></td><td>3/1/25 8:05 AM</td>
<td>3/1/25 6:30 PM</td><td>5</td><td>9</td><td>Yes</td><td></td></tr>
<tr class="comments-row"><td><div class="comments-verbiage">Quick service. Friendly crew.</div></td></tr>
<tr class="row-data"><td>100002 - 2 Oak St</td><td>x</td><td>3/1/25 8:05 AM</td>
<td>3/1/25 6:45 PM</td><td>2</td><td>3</td><td>No</td><td></td></tr>
<tr class="row-data"><td>100002 - 2 Oak St</td><td></td><td>bad</td>
<td>3/1/25 6:50 PM</td><td>3</td><td>4</td><td>No</td><td></td></tr>
<tr class="comments-row"><td><div class="comments-verbiage">Cold &amp; slow</div></td></tr>
</table>"""

MAIL = "message_id string, received_at timestamp_ntz, file_name string, body string"


def test_survey_text_and_html_layouts(spark):
    mail = spark.createDataFrame([
        ("m1", dt.datetime(2025, 3, 2, 7), "survey_100001.txt", TEXT_BODY),
        ("m2", dt.datetime(2025, 3, 2, 8), "survey_2025-03-02_100001.txt", HTML_BODY),
        ("m3", dt.datetime(2025, 3, 2, 9), "no_date.txt", "100001 - 1 Oak St\nOther\n3/1/25 7:00 PM\n5\n5\nYes\nGo to survey\n"),
    ], MAIL)
    out = survey.survey_reviews(mail, dims(spark)).collect()
    text = sorted([r for r in out if r.message_id == "m1"], key=lambda r: r.review_pos)
    html = sorted([r for r in out if r.message_id == "m2"], key=lambda r: r.review_pos)
    assert not [r for r in out if r.message_id == "m3"]  # no report date anywhere: skipped
    assert len(text) == 2  # a bad response time and a non-integer score drop a review
    first = text[0]
    assert (first.order_channel, first.osat, first.ltr, first.accuracy) == ("In-store", 5, 9, "Yes")
    assert first.comment == "Quick service. Friendly crew."
    assert first.transaction_datetime == dt.datetime(2025, 3, 1, 8, 5)
    assert first.report_date == D(2025, 3, 2) and first.pc_number == "100001"
    other = text[1]
    assert other.order_channel == "Other" and other.transaction_datetime is None
    assert other.response_datetime == dt.datetime(2025, 3, 1, 19, 0)
    assert other.osat is None and other.ltr == 10 and other.comment is None
    assert len(html) == 3
    assert (html[0].comment, html[0].response_datetime) == (first.comment, first.response_datetime)
    assert html[1].order_channel == "Other" and html[1].comment is None  # its comment is not the next review's
    assert html[2].transaction_datetime is None and html[2].comment == "Cold & slow"



def test_tender_sheet_by_header(spark):
    rows = [["Sum of Amount", "", "LOCATION NAME", "", "", ""],
            ["Sales Mix Tran Type", "GL Description", "Store 100001 - 1 Oak St", "100002 - 2 Oak St", "999999 - Gone",
             "Total"],
            ["Non Cash Media 1", "Credit Card - Visa", "900.00", "$-3.00", "5.00", "1200.00"],
            ["Non Cash Media 3", " Delivery: Uber Eats ", "0", "12.50", "", "12.50"],
            ["", "", "7.00", "", "", ""],
            ["Non Cash Media 1", "Grand Total", "1040.00", "300.00", "", "1340.00"],
            ["Non Cash Media 2", "Gift Card Redeem", "n/a", "4", "", "4"]]
    c = cells_of(spark, "t1", rows, "Pivot")
    m = manifest(spark, ("t1", "20250302_Summary v2_Tender Type 2025-03-02 to 2025-03-02_x.xlsx"),
                 ("t2", "Tender Type without a range.xlsx"))
    out = sorted((r.row, r.pc_number, r.date, r.tender_type, r.detail_amount)
                 for r in ingest.tender_sheet_by_header(c, m, dims(spark)).collect())
    assert out == [(2, "100001", D(2025, 3, 2), "Visa", Decimal("900.00")),
                   (2, "100002", D(2025, 3, 2), "Visa", Decimal("-3.00")),
                   (3, "100002", D(2025, 3, 2), "Uber Eats", Decimal("12.50")),
                   (6, "100002", D(2025, 3, 2), "Gift Card Redeem", Decimal("4.00"))]


def test_tender_sheet_by_header_needs_label_header(spark):
    rows = [["x"], ["Sales Mix Tran Type", "Description", "100001 - 1 Oak St"], ["a", "Visa", "5"]]
    c = cells_of(spark, "t1", rows, "Pivot")
    m = manifest(spark, ("t1", "Tender Type 2025-03-02 to 2025-03-02.xlsx"))
    assert ingest.tender_sheet_by_header(c, m, dims(spark)).count() == 0


def test_fill_down_random_sheets_match_sequential(spark):
    import random

    rnd = random.Random(7)
    rows, expected = [], {}
    for f in ("a", "b", "c"):
        for sheet in (0, 1):
            last = None
            for r in range(rnd.randint(0, 40)):
                v = rnd.choice(["", "", " ", " ", f"{f}{sheet}-{r}"])
                rows.append((f, sheet, "S", r, 0, v))
                last = v if v.strip() else last
                expected[(f, sheet, r)] = last
    df = spark.createDataFrame(rows, "file_id string, sheet_idx int, sheet string, row int, col int, value string")
    for chunk in (1, 2, 5, 4096):
        got = {(r.file_id, r.sheet_idx, r.row): r.value for r in grid.fill_down(df, 0, chunk_rows=chunk).collect()}
        assert got == expected, chunk
