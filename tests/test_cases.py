"""Hand-computed cases for the report semantics, on small frames the tests
build themselves (including NULLs, repeats and blank labels)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from storelens.functions.columns import parse_currency, parse_number, parse_share, tender_category
from storelens.operators import calendar, dedup, periods, reviews, sales, stores, tenders
from storelens.operators.drive_thru import drive_thru_summary

from tests.frames import frame

D = dt.date
SALES = ("ingest_seq bigint, pc_number string, date date, dd_adjusted_no_markup decimal(18,2), "
         "pa_sales_tax decimal(18,2), gift_card_sales decimal(18,2), cash_in decimal(18,2), paid_out decimal(18,2)")
TENDERS = "ingest_seq bigint, pc_number string, date date, tender_type string, detail_amount decimal(18,2)"


def money(x):
    return None if x is None else Decimal(str(x)).quantize(Decimal("0.01"))


def test_keep_first_and_latest_use_the_full_key(spark):
    rows = [(1, "100001", D(2024, 1, 1), "Breakfast", 10), (2, "100001", D(2024, 1, 1), "Lunch", 20),
            (3, "100001", D(2024, 1, 1), "Breakfast", 11), (4, "100001", D(2024, 1, 1), "Lunch", 21)]
    df = frame(spark, rows, "ingest_seq bigint, pc_number string, date date, daypart string, v int")
    key = ["pc_number", "date", "daypart"]
    first = {r.daypart: r.v for r in dedup.keep_first(df, key).collect()}
    last = {r.daypart: r.v for r in dedup.keep_latest(df, key).collect()}
    assert first == {"Breakfast": 10, "Lunch": 20}
    assert last == {"Breakfast": 11, "Lunch": 21}


def test_reviews_without_comment_never_collide(spark):
    t = dt.datetime(2024, 1, 1, 8, 0)
    rows = [(1, "100001", t, None), (2, "100001", t, None), (3, "100001", t, "ok"), (4, "100001", t, "ok")]
    df = frame(spark, rows, "review_id bigint, pc_number string, response_datetime timestamp_ntz, comment string")
    assert sorted(r.review_id for r in dedup.loaded_reviews(df).collect()) == [1, 2, 3]


def test_first_tender_per_category_against_summed(spark):
    s = frame(spark, [(1, "100001", D(2024, 1, 1), 100, 7, -5, 50, 3)], SALES)
    t = frame(spark, [(10, "100001", D(2024, 1, 1), "Visa", 900),
                               (11, "100001", D(2024, 1, 1), "Visa-Kiosk", 40),
                               (12, "100001", D(2024, 1, 1), "GL Adjustment", 5)], TENDERS)
    first = tenders.tender_sales_report(s, t).collect()
    summed = tenders.tender_sales_report_summed(s, t).collect()
    assert first[0].visa == Decimal("900.00") and first[0].mastercard == Decimal("0.00")
    assert summed[0].visa == Decimal("940.00")
    assert first[0].total == Decimal("112.00") and first[0].weekday == "Mon"


def test_closed_days_are_filled_only_when_no_store_reported(spark):
    rows = [(1, "A", D(2024, 1, 1), 1, 1, 1, 1, 1), (2, "B", D(2024, 1, 1), 1, 1, 1, 1, 1),
            (3, "A", D(2024, 1, 3), 1, 1, 1, 1, 1)]
    s = frame(spark, rows, SALES)
    t = frame(spark, [], TENDERS)
    out = tenders.tender_sales_report(s, t).collect()
    assert len(out) == 5
    gap = [r for r in out if r.date == D(2024, 1, 2)]
    assert sorted(r.pc_number for r in gap) == ["A", "B"] and all(r.total == 0 for r in gap)
    grid = calendar.fill_missing_days(s, ["cash_in"]).collect()
    assert len(grid) == 6 and sum(r.filled for r in grid) == 3


def test_null_total_when_a_term_is_null(spark):
    s = frame(spark, [(1, "A", D(2024, 1, 1), None, 1, 1, 1, 1)], SALES)
    out = tenders.tender_sales_report(s, frame(spark, [], TENDERS)).collect()
    assert out[0].total is None


def test_average_check_with_null(spark):
    df = frame(spark, [("A", D(2024, 1, 1), 10.0), ("A", D(2024, 1, 2), None)],
                               "pc_number string, date date, avg_check double")
    df = df.withColumn("net_sales", F.lit(None).cast("decimal(18,2)")).withColumn(
        "guest_count", F.lit(None).cast("bigint")).withColumn("dd_discount", F.lit(None).cast("decimal(18,2)"))
    for c in ("void_amount", "refund", "dd_adjusted_no_markup"):
        df = df.withColumn(c, F.lit(None).cast("decimal(18,2)"))
    assert sales.executive_kpis(df).first().avg_check == 10.0
    assert sales.executive_kpis(df).first().total_net_sales == 0
    assert sales.store_comparison(df).first().avg_check == 5.0


def test_period_bounds(spark):
    def bounds(as_of):
        b = periods.period_bounds(F.lit(as_of).cast("date"))
        row = spark.range(1).select(*[F.struct(*v).alias(k) for k, v in b.items()]).first()
        return {k: tuple(row[k]) for k in b}

    b = bounds("2024-03-03")
    assert b["week"] == (D(2024, 2, 26), D(2024, 3, 3), D(2024, 2, 19), D(2024, 2, 25))
    assert b["month"][2:] == (D(2024, 2, 1), D(2024, 2, 29))
    q = bounds("2024-05-15")["quarter"]
    assert q == (D(2024, 4, 1), D(2024, 5, 15), D(2024, 1, 1), D(2024, 3, 31))
    y = bounds("2024-05-15")["year"]
    assert y[2:] == (D(2023, 1, 1), D(2023, 12, 31))


def test_growth_uses_whole_previous_period(spark):
    rows = [("A", D(2024, 4, 10), 200, 20), ("A", D(2024, 2, 10), 100, 10), ("A", D(2024, 5, 15), 100, 10)]
    df = frame(spark, rows, "pc_number string, date date, net_sales decimal(18,2), guest_count bigint")
    out = {r.period: r for r in sales.growth_to_date(df, df).collect()}
    assert out["quarter"].sales_change == 200.0  # 300 this quarter against 100 in the whole first quarter
    assert out["month"].sales_change == -50.0     # 100 against 200 in April
    assert out["week"].sales_change is None       # nothing the week before


def test_number_cleaners(spark):
    vals = ["$1,234.50", "-$6.10", "--", "(5.00)", None, "24.74%"]
    df = frame(spark, [(v,) for v in vals], "v string")
    out = df.select(parse_number("v").alias("n"), parse_currency("v").alias("c"), parse_share("v").alias("s")).collect()
    assert [r.n for r in out] == [money(1234.5), money(-6.1), None, money(5), None, money(24.74)]
    assert [r.c for r in out] == [money(1234.5), money(-6.1), money(0), money(0), money(0), money(0)]
    assert out[5].s == Decimal("0.247400")


def test_tender_categories(spark):
    labels = ["GC Redeem", "Gift Card Redeem Offline", "Clover Go", "Door Dash", "Doordash", "American Express",
              "Master Card", "Uber Eats", None]
    df = frame(spark, [(v,) for v in labels], "v string")
    got = [r.c for r in df.select(tender_category("v").alias("c")).collect()]
    assert got == ["gift_card_redeem", "gift_card_redeem", None, "door_dash", "door_dash", "amex", "mastercard",
                   "uber_eats", None]


def test_cash_and_net_promoter(spark):
    df = frame(spark, [("A", D(2024, 1, 1), 100, None, 15)],
                               "pc_number string, date date, cash_in decimal(18,2), paid_in decimal(18,2), "
                               "paid_out decimal(18,2)")
    assert sales.cash_kpis(df).first().net_cash == Decimal("85.00")
    r = frame(spark, [("A", v) for v in [10, 9, 7, 3, None]], "pc_number string, ltr int")
    assert reviews.net_promoter(r).first().nps == 20.0


def test_store_resolution(spark):
    dim = frame(spark, [("100001", 1, "100001 - 1 Oak St."), ("100002", 2, "100002 - 2 Elm St")],
                                "pc_number string, ordinal int, location string")
    texts = ["1 OAK ST.", "", "Total", "100002 - 2 Elm St", "2 Elm", "100001‑ 1 Oak St", None]
    loc = frame(spark, [(t,) for t in texts], "location string")
    out = {r.location: r.pc_number for r in stores.resolve_locations(loc, dim).collect()}
    assert out["1 OAK ST."] == "100001"
    assert out[""] is None and out["Total"] is None and out[None] is None
    assert out["100002 - 2 Elm St"] == "100002"
    assert out["2 Elm"] == "100002"
    assert out["100001‑ 1 Oak St"] == "100001"


def test_car_weighted_means(spark):
    rows = [(D(2024, 3, 2), 100001, "Daypart 1", 10, 30, 3, 50, 20, 100),
            (D(2024, 3, 2), 100001, "Daypart 2", 30, 40, None, 80, 80, 200)]
    df = frame(spark, rows, "day date, store_pc bigint, time_measure string, total_cars bigint, "
                                     "menu_all bigint, greet_all bigint, service bigint, lane_queue bigint, "
                                     "lane_total bigint")
    out = drive_thru_summary(df, ["store_pc"]).first()
    assert out.total_cars == 40 and out.lane_total == 175.0 and out.greet_all == 0.75


def test_share_of_total_is_signed(spark):
    df = frame(spark, [("Coffee", 100), ("Discounts", -20)], "subcategory string, net_sales decimal(18,2)")
    df = df.withColumn("qty_sold", F.lit(1).cast("bigint"))
    out = {r.subcategory: r.share for r in sales.subcategory_mix(df).collect()}
    assert out == {"Coffee": 1.25, "Discounts": -0.25}


def test_cash_matrix_margins_equal_cell_sums(spark):
    rows = [("A", D(2024, 1, 1), 10, None, None), ("B", D(2024, 1, 3), 5, 1, 2)]
    df = frame(spark, rows, "pc_number string, date date, cash_in decimal(18,2), paid_in decimal(18,2), "
                                     "paid_out decimal(18,2)")
    out = sales.cash_matrix(df).collect()
    cells = [r for r in out if r.date is not None and r.pc_number is not None]
    assert len(cells) == 4  # dates present x stores present; 2024-01-02 is not a date of the data
    grand = [r for r in out if r.date is None and r.pc_number is None][0]
    assert grand.net_cash == sum(r.net_cash for r in cells) == Decimal("14.00")
