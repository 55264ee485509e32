"""Sales, mix, labor and cash reports over loaded (de-duplicated) tables.

Inputs are the keyed tables (first arrival per key).  Sums are exact
DECIMAL(28,2); dashboard sums treat an all-NULL group as 0, control totals
keep NULL.  Shares use the signed total of the aggregated groups, read as a
scalar subquery, so no single-partition window is needed.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import col_, percent_change, percent_of
from storelens.operators.calendar import bounds, explode_days, max_of
from storelens.operators.periods import per_period

MONEY_SUM = "decimal(28,2)"


def sum0(c: str | Column, dtype: str = MONEY_SUM) -> Column:
    """Sum ignoring NULL, 0 when every value is NULL."""
    return F.coalesce(F.sum(col_(c)), F.lit(0)).cast(dtype)


def sum_null(c: str | Column, dtype: str = MONEY_SUM) -> Column:
    """Sum ignoring NULL, NULL when every value is NULL."""
    return F.sum(col_(c)).cast(dtype)


def mean(c: str | Column) -> Column:
    """Mean of non-NULL values as DOUBLE, NULL if none."""
    return F.avg(col_(c)).cast("double")


def share_of_total(df: DataFrame, measure: str, name: str) -> DataFrame:
    """Add ``name`` = measure / signed total of measure over ``df``; NULL if the total is 0."""
    total = df.agg(F.sum(measure)).scalar()
    return df.withColumn(name, F.when(total != 0, col_(measure).cast("double") / total.cast("double")))


def net_cash(df: DataFrame) -> DataFrame:
    """cash_in + paid_in - paid_out with each NULL taken as 0."""
    z = F.lit(0)
    return df.withColumn("net_cash", (F.coalesce("cash_in", z) + F.coalesce("paid_in", z)
                                      - F.coalesce("paid_out", z)).cast("decimal(20,2)"))


# --- headline sales ---------------------------------------------------------

def executive_kpis(sales: DataFrame) -> DataFrame:
    return sales.agg(
        sum0("net_sales").alias("total_net_sales"),
        sum0("guest_count", "bigint").alias("total_guests"),
        mean("avg_check").alias("avg_check"),
        sum0("dd_discount").alias("total_discount"),
    )


def sales_trend(sales: DataFrame) -> DataFrame:
    return sales.groupBy("date", "pc_number").agg(sum0("net_sales").alias("net_sales"))


def store_share(sales: DataFrame) -> DataFrame:
    per = sales.groupBy("pc_number").agg(sum0("guest_count", "bigint").alias("guests"),
                                         sum0("net_sales").alias("net_sales"))
    return share_of_total(per, "net_sales", "share")


def store_comparison(sales: DataFrame) -> DataFrame:
    """Store totals with every NULL measure counted as 0 first, so the mean
    check includes zero days."""
    z = F.lit(0)
    return sales.groupBy("pc_number").agg(
        F.avg(F.coalesce("avg_check", z)).cast("double").alias("avg_check"),
        sum0("net_sales").alias("net_sales"),
        sum0("guest_count", "bigint").alias("guests"),
        sum0("dd_discount").alias("discount"),
        sum0("void_amount").alias("void_amount"),
        sum0("refund").alias("refund"),
        sum0("dd_adjusted_no_markup").alias("adjusted_sales"),
    )


def store_adjustments_long(sales: DataFrame) -> DataFrame:
    """Per store sums of discounts, voids and refunds as (measure, value) rows."""
    wide = sales.groupBy("pc_number").agg(
        sum0("dd_discount").alias("discount"), sum0("void_amount").alias("void_amount"),
        sum0("refund").alias("refund"))
    return wide.unpivot("pc_number", ["discount", "void_amount", "refund"], "measure", "value")


def sales_report_totals(sales: DataFrame) -> DataFrame:
    return sales.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("pc_number").alias("stores"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        sum_null("net_sales").alias("net_sales"),
        sum_null("dd_adjusted_no_markup").alias("adjusted_sales"),
        sum_null("pa_sales_tax").alias("sales_tax"),
        sum_null("cash_in").alias("cash_in"),
        sum_null("paid_out").alias("paid_out"),
    )


def daily_control_totals(sales: DataFrame) -> DataFrame:
    return sales.groupBy("date").agg(
        F.count_distinct("pc_number").alias("stores"),
        sum_null("net_sales").alias("net_sales"),
        sum_null("gift_card_sales").alias("gift_card_sales"),
    )


# --- product mix and dayparts ----------------------------------------------

def order_type_mix(df: DataFrame) -> DataFrame:
    per = df.groupBy("order_type").agg(sum0("net_sales").alias("net_sales"),
                                       sum0("guests", "bigint").alias("guests"))
    return share_of_total(per, "guests", "guest_share")


def subcategory_mix(df: DataFrame) -> DataFrame:
    per = df.groupBy("subcategory").agg(sum0("net_sales").alias("net_sales"),
                                        sum0("qty_sold", "bigint").alias("qty_sold"))
    return share_of_total(per, "net_sales", "share")


def daypart_summary(df: DataFrame) -> DataFrame:
    per = df.groupBy("daypart").agg(sum0("net_sales").alias("net_sales"),
                                    mean("avg_check").alias("avg_check"),
                                    sum0("check_count", "bigint").alias("check_count"))
    return share_of_total(per, "check_count", "check_share")


# --- labor ------------------------------------------------------------------

def labor_kpis(labor: DataFrame) -> DataFrame:
    """Labor totals.  ``percent_labor_sum`` is a sum, as the source report
    defines it; it is a ratio only for one store-day."""
    return labor.agg(
        sum0("total_hours").alias("total_hours"), sum0("reg_hours").alias("reg_hours"),
        sum0("ot_hours").alias("ot_hours"), sum0("total_pay").alias("total_pay"),
        sum0("percent_labor", "decimal(28,6)").alias("percent_labor_sum"),
    )


def labor_by_position(labor: DataFrame) -> DataFrame:
    return labor.groupBy("labor_position").agg(
        sum0("total_hours").alias("total_hours"), sum0("reg_hours").alias("reg_hours"),
        sum0("ot_hours").alias("ot_hours"), sum0("total_pay").alias("total_pay"),
        mean("percent_labor").alias("avg_percent_labor"),
    )


# --- cash -------------------------------------------------------------------

def cash_kpis(sales: DataFrame) -> DataFrame:
    return net_cash(sales).agg(
        sum0("cash_in").alias("cash_in"), sum0("paid_in").alias("paid_in"),
        sum0("paid_out").alias("paid_out"), sum0("net_cash").alias("net_cash"),
        mean("net_cash").alias("avg_net_cash"),
    )


def cash_by_store(sales: DataFrame) -> DataFrame:
    return net_cash(sales).groupBy("pc_number").agg(sum0("net_cash").alias("net_cash"))


def cash_trend(sales: DataFrame) -> DataFrame:
    return net_cash(sales).groupBy("date", "pc_number").agg(sum0("net_cash").alias("net_cash"))


def cash_matrix(sales: DataFrame) -> DataFrame:
    """Date x store net cash, zero-filled, with store, date and grand totals.

    Cells cover every (date present, store present): each store's day range
    is generated and semi-joined to the dates present, then ``cube`` adds the
    margins in the same aggregation.  The margins are sums of the cells."""
    cash = net_cash(sales).select("pc_number", "date", "net_cash")
    lo, hi = bounds(cash, "date")
    dates = cash.select("date").distinct()
    grid = (explode_days(cash.select("pc_number").distinct(), ["pc_number"], lo, hi)
            .join(dates, "date", "left_semi")
            .withColumn("net_cash", F.lit(0).cast("decimal(20,2)")))
    cells = cash.unionByName(grid)
    return (cells.cube("date", "pc_number").agg(sum0("net_cash").alias("net_cash"))
            .select("date", "pc_number", "net_cash"))


# --- period to date ---------------------------------------------------------
# ``store_days`` has the stores and dates of ``sales``.  Given the feed as
# delivered, finding the last date and the stores needs no de-duplication.

def labor_pct_to_date(labor: DataFrame, sales: DataFrame, store_days: DataFrame) -> DataFrame:
    """100 x labor pay / net sales per store and period to date."""
    as_of = max_of(store_days, "date")
    pay = per_period(labor.select("pc_number", "date", "total_pay"), as_of, ["pc_number"],
                     lambda m: {"pay": F.sum(F.when(m, F.col("total_pay")))}, with_previous=False)
    net = per_period(sales.select("pc_number", "date", "net_sales"), as_of, ["pc_number"],
                     lambda m: {"net": F.sum(F.when(m, F.col("net_sales")))}, with_previous=False,
                     all_groups=store_days)
    joined = net.join(pay, ["pc_number", "period"], "left")
    return joined.select("pc_number", "period",
                         percent_of("pay", "net").alias("labor_pct"))


def growth_to_date(sales: DataFrame, store_days: DataFrame) -> DataFrame:
    """% change of net sales and guests, period to date against the whole
    previous period; NULL unless the previous sum is above 0."""
    as_of = max_of(store_days, "date")

    def aggs(m: Column) -> dict[str, Column]:
        return {"net": F.coalesce(F.sum(F.when(m, F.col("net_sales"))), F.lit(0)),
                "guests": F.coalesce(F.sum(F.when(m, F.col("guest_count"))), F.lit(0))}

    res = per_period(sales.select("pc_number", "date", "net_sales", "guest_count"), as_of,
                     ["pc_number"], aggs, all_groups=store_days)
    z = F.lit(0)
    net, prev_net = F.coalesce("net", z), F.coalesce("prev_net", z)
    g, prev_g = F.coalesce("guests", z), F.coalesce("prev_guests", z)
    return res.select("pc_number", "period",
                      F.when(prev_net > 0, percent_change(net, prev_net)).alias("sales_change"),
                      F.when(prev_g > 0, percent_change(g, prev_g)).alias("guest_change"))


def voids_refunds_to_date(sales: DataFrame, store_days: DataFrame) -> DataFrame:
    """Void counts and refund totals per store and period to date."""
    as_of = max_of(store_days, "date")
    res = per_period(sales.select("pc_number", "date", "void_qty", "refund"), as_of, ["pc_number"],
                     lambda m: {"void_qty": F.sum(F.when(m, F.col("void_qty"))).cast("bigint"),
                                "refund": F.sum(F.when(m, F.col("refund"))).cast(MONEY_SUM)},
                     with_previous=False, all_groups=store_days)
    return res.select("pc_number", "period", "void_qty", "refund")


def slice_facts(df: DataFrame, stores: Sequence[str] | None, start, end=None) -> DataFrame:
    """Facts of the given stores within [start, end]; one date means start =
    end.  An empty store list selects nothing."""
    end = start if end is None else end
    cond = F.col("date").between(F.lit(start).cast("date"), F.lit(end).cast("date"))
    if stores is not None:
        cond = cond & F.col("pc_number").isin(list(stores)) if stores else F.lit(False)
    return df.filter(cond)


def default_range(df: DataFrame, lookback: int) -> DataFrame:
    """Rows of the data-anchored default range [greatest(min, max - n), max]."""
    b = df.agg(F.struct(F.min("date").alias("lo"), F.max("date").alias("hi"))).scalar()
    lo = F.greatest(b.getField("lo"), F.date_sub(b.getField("hi"), lookback))
    return df.filter(F.col("date").between(lo, b.getField("hi")))


def restatements(feed: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per store-day and measure whose first and last delivered values
    differ (NULL equals NULL only): both values, the change, the number of
    deliveries and when the two arrived."""
    def ends(column: str) -> list[Column]:
        return [F.min_by(column, "ingest_seq").alias(f"first_{column}"), F.max_by(column, "ingest_seq").alias(f"last_{column}")]

    per_day = feed.groupBy("pc_number", "date").agg(
        F.count(F.lit(1)).alias("deliveries"), *[c for name in ("received_at", *measures) for c in ends(name)])
    values = F.array(*[F.struct(F.lit(m).alias("measure"),
                                F.col(f"first_{m}").cast("decimal(26,6)").alias("first_value"),
                                F.col(f"last_{m}").cast("decimal(26,6)").alias("last_value")) for m in measures])
    return (per_day.filter("deliveries > 1")
            .select("pc_number", "date", "deliveries", F.col("first_received_at").alias("first_received"),
                    F.col("last_received_at").alias("last_received"), F.inline(values))
            .filter(~F.col("first_value").eqNullSafe(F.col("last_value")))
            .select("pc_number", "date", "measure", "first_value", "last_value",
                    (F.col("last_value") - F.col("first_value")).alias("change"), "deliveries", "first_received",
                    "last_received"))


def reconcile_feeds(feeds: dict[str, DataFrame]) -> DataFrame:
    """Sales per store-day against the sums of the daypart, order-type and
    subcategory rows, and the feeds without any row for the day.

    ``feeds`` are loaded tables by name, sales first.  All rows meet in one
    aggregation by store-day."""
    names = dict(zip(feeds, ["sales", "dayparts", "order_types", "subcategories"]))
    rows = reduce(DataFrame.union, [df.select("pc_number", "date", F.lit(name).alias("feed"), "net_sales")
                                    for name, df in feeds.items()])
    own = {name: F.col("feed") == name for name in names}
    sums = [F.sum(F.when(own[name], F.col("net_sales"))).cast("decimal(18,2)" if column == "sales" else "decimal(28,2)")
            .alias(column) for name, column in names.items()]
    absent = F.array_compact(F.array(*[F.when(F.count_if(own[name]) == 0, F.lit(name)) for name in names]))
    gaps = [(F.col(column) - F.col("sales")).alias(gap) for column, gap in
            (("dayparts", "daypart_gap"), ("order_types", "order_type_gap"), ("subcategories", "subcategory_gap"))]
    return (rows.groupBy("pc_number", "date").agg(*sums, absent.alias("missing"))
            .select("pc_number", "date", *names.values(), *gaps, "missing"))
