"""Sales, mix, labor and cash jobs over the stored point-of-sale feeds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import calendar, sales as ops
from storelens.plans.feeds import feed, loaded

SALES_MEASURES = ["gross_sales", "net_sales", "dd_adjusted_no_markup", "pa_sales_tax", "dd_discount",
                  "guest_count", "avg_check", "gift_card_sales", "void_amount", "refund", "void_qty",
                  "cash_in", "paid_in", "paid_out"]


def executive_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Headline sales figures over the whole loaded sales table."""
    s = loaded(spark, base_dir, "sales_day", ["net_sales", "guest_count", "avg_check", "dd_discount"])
    return ops.executive_kpis(s)


def sales_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily net sales per store."""
    return ops.sales_trend(loaded(spark, base_dir, "sales_day", ["net_sales"]))


def store_share(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guests, net sales and each store's share of total net sales."""
    return ops.store_share(loaded(spark, base_dir, "sales_day", ["net_sales", "guest_count"]))


def store_comparison(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store totals of sales, guests, discounts, voids, refunds and adjusted sales."""
    cols = ["avg_check", "net_sales", "guest_count", "dd_discount", "void_amount", "refund",
            "dd_adjusted_no_markup"]
    return ops.store_comparison(loaded(spark, base_dir, "sales_day", cols))


def store_adjustments_long(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-store discounts, voids and refunds in long form."""
    return ops.store_adjustments_long(
        loaded(spark, base_dir, "sales_day", ["dd_discount", "void_amount", "refund"]))


def sales_report_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Control totals of the loaded sales table."""
    cols = ["net_sales", "dd_adjusted_no_markup", "pa_sales_tax", "cash_in", "paid_out"]
    return ops.sales_report_totals(loaded(spark, base_dir, "sales_day", cols))


def daily_control_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores reporting, net sales and gift card sales per day."""
    return ops.daily_control_totals(loaded(spark, base_dir, "sales_day", ["net_sales", "gift_card_sales"]))


def order_type_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales, guests and guest share by order type."""
    return ops.order_type_mix(loaded(spark, base_dir, "order_type_sales", ["net_sales", "guests"]))


def subcategory_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales, quantity and signed share by subcategory."""
    return ops.subcategory_mix(loaded(spark, base_dir, "subcategory_sales", ["net_sales", "qty_sold"]))


def daypart_summary(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales, mean check, check count and check share by daypart."""
    return ops.daypart_summary(
        loaded(spark, base_dir, "daypart_sales", ["net_sales", "avg_check", "check_count"]))


def labor_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labor hours, pay and the summed labor percentage."""
    cols = ["total_hours", "reg_hours", "ot_hours", "total_pay", "percent_labor"]
    return ops.labor_kpis(loaded(spark, base_dir, "labor_lines", cols))


def labor_by_position(spark: SparkSession, base_dir: str) -> DataFrame:
    """Hours, pay and mean labor percentage per position."""
    cols = ["total_hours", "reg_hours", "ot_hours", "total_pay", "percent_labor"]
    return ops.labor_by_position(loaded(spark, base_dir, "labor_lines", cols))


def cash_kpis(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cash in, paid in, paid out, net cash and mean daily net cash."""
    return ops.cash_kpis(loaded(spark, base_dir, "sales_day", ["cash_in", "paid_in", "paid_out"]))


def cash_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net cash per store."""
    return ops.cash_by_store(loaded(spark, base_dir, "sales_day", ["cash_in", "paid_in", "paid_out"]))


def cash_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net cash per date and store."""
    return ops.cash_trend(loaded(spark, base_dir, "sales_day", ["cash_in", "paid_in", "paid_out"]))


def cash_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Date by store net cash, zero-filled, with margins."""
    return ops.cash_matrix(loaded(spark, base_dir, "sales_day", ["cash_in", "paid_in", "paid_out"]))


def store_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stores and dates of the sales feed, as often as delivered."""
    return feed(spark, base_dir, "sales_day", ["pc_number", "date"])


def labor_pct_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labor cost as a percent of net sales per store, period to date."""
    labor = loaded(spark, base_dir, "labor_lines", ["total_pay"])
    sales = loaded(spark, base_dir, "sales_day", ["net_sales"])
    return ops.labor_pct_to_date(labor, sales, store_days(spark, base_dir))


def growth_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales and guest growth per store against the previous period."""
    sales = loaded(spark, base_dir, "sales_day", ["net_sales", "guest_count"])
    return ops.growth_to_date(sales, store_days(spark, base_dir))


def voids_refunds_to_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """Void counts and refunds per store, period to date."""
    sales = loaded(spark, base_dir, "sales_day", ["void_qty", "refund"])
    return ops.voids_refunds_to_date(sales, store_days(spark, base_dir))


def missing_sales_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Calendar days in the sales span on which no store reported."""
    return calendar.missing_dates(feed(spark, base_dir, "sales_day", ["date"]))


def calendar_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores reporting on each of the last seven days of data."""
    return calendar.calendar_coverage(feed(spark, base_dir, "sales_day", ["pc_number", "date"]))


def sales_in_range(spark: SparkSession, base_dir: str, stores: list[str] | None = None, start=None,
                   end=None) -> DataFrame:
    """Loaded sales rows of chosen stores between two dates; by default all
    stores over the latest seven days of data."""
    columns = ["net_sales", "guest_count", "avg_check", "dd_discount"]
    rows = loaded(spark, base_dir, "sales_day", columns).select("pc_number", "date", *columns)
    if start is None:
        rows = ops.default_range(rows, 6)
        return rows if stores is None else rows.filter(F.col("pc_number").isin(stores))
    return ops.slice_facts(rows, stores, start, end)


def sales_restatement_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales figures that changed between a store-day's first and last delivery."""
    return ops.restatements(feed(spark, base_dir, "sales_day",
                                 ["pc_number", "date", "ingest_seq", "received_at", *SALES_MEASURES]), SALES_MEASURES)


def reconcile_sales_feeds(spark: SparkSession, base_dir: str) -> DataFrame:
    """Net sales per store-day beside the sums of the three detail feeds."""
    names = ["sales_day", "daypart_sales", "order_type_sales", "subcategory_sales"]
    return ops.reconcile_feeds({name: loaded(spark, base_dir, name, ["net_sales"]) for name in names})


def recent_sales_dates(spark: SparkSession, base_dir: str, k: int = 7) -> DataFrame:
    """The k latest distinct business dates with sales (a top-k report)."""
    return (feed(spark, base_dir, "sales_day", ["date"]).distinct()
            .orderBy(F.col("date").desc()).limit(k))


def fill_missing_store_days(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily sales grid with a zero row for every store-day not reported."""
    s = loaded(spark, base_dir, "sales_day", ["net_sales", "guest_count", "cash_in"])
    return calendar.fill_missing_days(s, ["net_sales", "guest_count", "cash_in"])


def gift_card_sign_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sign profile of gift card sales in the loaded table."""
    from storelens.operators.audit import sign_profile

    return sign_profile(loaded(spark, base_dir, "sales_day", ["gift_card_sales"]), "gift_card_sales")
