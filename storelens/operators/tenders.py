"""Tender reports and tender audits.

The accounting report attaches one amount per tender category to each
store-day of sales.  Categories are pivoted with one conditional
``min_by``/``sum`` per column inside a single aggregation grouped by
(pc_number, date), and joined once to the sales rows.  Both sides are then
hash-partitioned on the same keys, so the join adds no shuffle of its own.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.functions import rules
from storelens.functions.columns import (tender_category, tender_dashboard_label,
                                         tender_summed_column, weekday_name)
from storelens.operators.calendar import missing_dates
from storelens.operators.dedup import keep_first
from storelens.operators.sales import MONEY_SUM, sum0

KEY = ["pc_number", "date"]


def first_tender_per_category(tenders: DataFrame) -> DataFrame:
    """Per store-day, the amount of the first-arriving tender row of each
    report category (NULL amount read as 0), one column per category."""
    cat = tender_category("tender_type")
    t = tenders.select("pc_number", "date", "ingest_seq", "detail_amount", cat.alias("category"))
    t = t.filter(F.col("category").isNotNull())
    cols = [F.coalesce(F.min_by("detail_amount", F.when(F.col("category") == c, F.col("ingest_seq"))),
                       F.lit(0)).cast("decimal(18,2)").alias(c)
            for c in rules.REPORT_TENDER_COLUMNS]
    return t.groupBy(*KEY).agg(*cols)


def tender_sales_report(sales: DataFrame, tenders: DataFrame, keys: DataFrame | None = None) -> DataFrame:
    """The accounting report: per store-day adjusted sales, tax, gift card
    sales, their total, cash due, the first tender of each card or delivery
    category and paid out; plus zero rows for every store on days on which
    no store reported (closed days).

    ``sales`` is the loaded sales table, ``tenders`` the tender rows.
    ``keys`` optionally gives the sales table's (pc_number, date) pairs from
    a cheaper source with the same pairs, such as a two-column scan of the
    feed the loaded table was de-duplicated from; the closed-day rows need
    only those pairs."""
    pivot = first_tender_per_category(tenders)
    gift = F.abs("gift_card_sales")
    s = sales.select(
        "pc_number", "date",
        F.col("dd_adjusted_no_markup").alias("adjusted_sales"),
        F.col("pa_sales_tax").alias("sales_tax"),
        gift.alias("gift_card"),
        (F.col("dd_adjusted_no_markup") + F.col("pa_sales_tax") + gift).cast("decimal(21,2)").alias("total"),
        "cash_in", "paid_out")
    joined = s.join(pivot, KEY, "left")
    cols = ["pc_number", "date", weekday_name("date").alias("weekday"), "adjusted_sales", "sales_tax",
            "gift_card", "total", "cash_in",
            *[F.coalesce(F.col(c), F.lit(0)).cast("decimal(18,2)").alias(c) for c in rules.REPORT_TENDER_COLUMNS],
            "paid_out"]
    report = joined.select(*cols)
    return report.unionByName(closed_day_rows(sales if keys is None else keys, report))


def closed_day_rows(sales: DataFrame, report: DataFrame) -> DataFrame:
    """Zero rows for every store present on each day between the first and
    last sales date on which no store has a row (``sales`` needs only
    ``pc_number`` and ``date``).  A day on which only some
    stores are missing is not filled."""
    closed = missing_dates(sales).agg(F.collect_list("date")).scalar()  # the calendar bounds it
    grid = (sales.select("pc_number").distinct().select("pc_number", closed.alias("closed"))
            .select("pc_number", F.explode("closed").alias("date")))
    zero = {}
    for name, dtype in report.dtypes:
        if name in ("pc_number", "date"):
            continue
        zero[name] = weekday_name("date") if name == "weekday" else F.lit(0).cast(dtype)
    return grid.select("pc_number", "date", *[v.alias(k) for k, v in zero.items()])


def tender_sales_report_summed(sales: DataFrame, tenders: DataFrame) -> DataFrame:
    """Report variant: alias labels of one column are summed, NULL sales
    measures count as 0 and no closed-day rows are added."""
    col = tender_summed_column("tender_type")
    t = tenders.select("pc_number", "date", "detail_amount", col.alias("column"))
    t = t.filter(F.col("column").isNotNull())
    pivot = t.groupBy(*KEY).agg(*[
        F.sum(F.when(F.col("column") == c, F.col("detail_amount"))).alias(c)
        for c in rules.REPORT_TENDER_COLUMNS])
    z = F.lit(0)
    adj = F.coalesce("dd_adjusted_no_markup", z).cast("decimal(18,2)")
    tax = F.coalesce("pa_sales_tax", z).cast("decimal(18,2)")
    gift = F.abs(F.coalesce("gift_card_sales", z)).cast("decimal(18,2)")
    s = sales.select("pc_number", "date", adj.alias("adjusted_sales"), tax.alias("sales_tax"),
                     gift.alias("gift_card"), (adj + tax + gift).cast("decimal(21,2)").alias("total"),
                     F.coalesce("cash_in", z).cast("decimal(18,2)").alias("cash_in"),
                     F.coalesce("paid_out", z).cast("decimal(18,2)").alias("paid_out"))
    joined = s.join(pivot, KEY, "left")
    return joined.select(
        "pc_number", "date", weekday_name("date").alias("weekday"), "adjusted_sales", "sales_tax",
        "gift_card", "total", "cash_in",
        *[F.coalesce(F.col(c), z).cast(MONEY_SUM).alias(c) for c in rules.REPORT_TENDER_COLUMNS],
        "paid_out")


def dashboard_tenders(tenders: DataFrame) -> DataFrame:
    """Tender rows with ledger adjustment labels (any label containing 'gl',
    which also catches 'Google Pay') dropped and the label normalized."""
    kept = tenders.filter(~F.lower("tender_type").contains("gl"))
    return kept.withColumn("label", tender_dashboard_label("tender_type"))


def tender_totals(tenders: DataFrame) -> DataFrame:
    return dashboard_tenders(tenders).groupBy("label").agg(sum0("detail_amount").alias("amount"))


def tender_by_store(tenders: DataFrame) -> DataFrame:
    return (dashboard_tenders(tenders).groupBy("pc_number", "label")
            .agg(sum0("detail_amount").alias("amount")))


# --- audits -----------------------------------------------------------------

def tender_label_census(tenders: DataFrame) -> DataFrame:
    return tenders.groupBy("tender_type").agg(F.count(F.lit(1)).alias("rows"),
                                              F.min("date").alias("first_date"),
                                              F.max("date").alias("last_date"))


def tender_rule_coverage(tenders: DataFrame) -> DataFrame:
    """Report category of every raw label; NULL exposes unmatched labels."""
    return (tenders.withColumn("category", tender_category("tender_type"))
            .groupBy("tender_type", "category")
            .agg(F.count(F.lit(1)).alias("rows"), sum0("detail_amount").alias("amount")))


def tender_dedup_impact(tenders: DataFrame) -> DataFrame:
    """What keeping the first tender per store, date and category discards."""
    t = tenders.withColumn("category", tender_category("tender_type")).filter(F.col("category").isNotNull())
    t = t.select("pc_number", "date", "category", "ingest_seq", "detail_amount")
    before = t.groupBy("category").agg(F.count(F.lit(1)).alias("rows_before"),
                                       sum0("detail_amount").alias("amount_before"))
    kept = keep_first(t, ["pc_number", "date", "category"], "ingest_seq")
    after = kept.groupBy("category").agg(F.count(F.lit(1)).alias("rows_after"),
                                         sum0("detail_amount").alias("amount_after"))
    return (before.join(after, "category", "left")
            .select("category", "rows_before", "amount_before",
                    F.coalesce("rows_after", F.lit(0)).alias("rows_after"),
                    F.coalesce("amount_after", F.lit(0)).cast(MONEY_SUM).alias("amount_after"),
                    (F.col("amount_before") - F.coalesce("amount_after", F.lit(0))).cast(MONEY_SUM)
                    .alias("discarded_amount")))


def duplicate_keys(df: DataFrame, key: list[str], order: str, measure: str) -> DataFrame:
    """Keys delivered more than once: copies, first and last arrival, and
    whether the copies disagree on ``measure`` (NULL equals NULL).

    Copies disagree when their smallest and largest values differ or when
    some are NULL and some are not; every part combines map-side, so a hot
    key never gathers its values in one task (as a distinct count would)."""
    m = F.col(measure)
    out = df.groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"),
        F.min(order).alias("first_seq"), F.max(order).alias("last_seq"),
        F.min(m).alias("__lo"), F.max(m).alias("__hi"), F.count(m).alias("__non_null"))
    differ = (F.coalesce(F.col("__lo") != F.col("__hi"), F.lit(False))
              | ((F.col("__non_null") > 0) & (F.col("__non_null") < F.col("copies"))))
    return (out.filter(F.col("copies") > 1).withColumn("amounts_differ", differ)
            .drop("__lo", "__hi", "__non_null"))


def gift_card_redeem_activity(tenders: DataFrame) -> DataFrame:
    """Daily and overall count, sum, min and max of gift-card-redeem rows."""
    t = tenders.filter(F.col("tender_type").ilike("%gc%redeem%")
                       | F.col("tender_type").ilike("%gift%card%redeem%"))
    figures = [F.count(F.lit(1)).alias("rows"), F.sum("detail_amount").cast(MONEY_SUM).alias("amount"),
               F.min("detail_amount").alias("min_amount"), F.max("detail_amount").alias("max_amount")]
    # The overall row comes from an aggregation without groups, which gives a
    # row even when nothing matches.
    overall = t.agg(*figures).select(F.lit(None).cast("date").alias("date"), "rows", "amount", "min_amount", "max_amount")
    return t.groupBy("date").agg(*figures).union(overall)
