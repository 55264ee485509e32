"""Tender jobs: the accounting report and the tender dashboards and audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.display import format_report
from storelens.operators import tenders as ops
from storelens.operators.stores import lookup_store
from storelens.plans.feeds import feed, loaded

REPORT_SALES = ["dd_adjusted_no_markup", "pa_sales_tax", "gift_card_sales", "cash_in", "paid_out"]
TENDER_COLS = ["pc_number", "date", "ingest_seq", "tender_type", "detail_amount"]


def tender_sales_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per store-day sales, tax, gift cards and the first tender of each
    card or delivery category, with zero rows for closed days."""
    sales = loaded(spark, base_dir, "sales_day", REPORT_SALES)
    tenders = feed(spark, base_dir, "tender_lines", TENDER_COLS)
    # De-duplication keeps every (store, date) pair, so the closed-day rows
    # read the pairs straight from a two-column scan of the feed.
    keys = feed(spark, base_dir, "sales_day", ["pc_number", "date"])
    return ops.tender_sales_report(sales, tenders, keys)


def tender_report_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """The accounting report laid out as the sheet handed to accounting:
    store name first, the date as MM/dd/yy, amounts as numbers, ordered by
    store name, then date.  Write it with ``export_report(..., 'csv')``."""
    report = tender_sales_report(spark, base_dir)
    stores = (feed(spark, base_dir, "store_master", ["pc_number", "store", "ordinal"])
              .groupBy("pc_number").agg(F.min_by("store", "ordinal").alias("store")))
    named = lookup_store(report, stores)
    amounts = [c for c in report.columns if c not in ("pc_number", "date", "weekday")]
    ordered = named.orderBy(F.col("store_name").asc_nulls_last(), "pc_number", "date")
    out = ordered.select(F.col("store_name").alias("store"), "pc_number", "date", "weekday", *amounts)
    return format_report(out, {"date": "date"})


def tender_sales_report_summed(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report variant summing alias tender labels, missing amounts as zero."""
    sales = loaded(spark, base_dir, "sales_day", REPORT_SALES)
    tenders = feed(spark, base_dir, "tender_lines", TENDER_COLS)
    return ops.tender_sales_report_summed(sales, tenders)


def tender_totals(spark: SparkSession, base_dir: str) -> DataFrame:
    """Amount per normalized tender label, ledger adjustments excluded."""
    return ops.tender_totals(loaded(spark, base_dir, "tender_lines", ["detail_amount"]))


def tender_by_store(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tender totals per store and normalized label."""
    return ops.tender_by_store(loaded(spark, base_dir, "tender_lines", ["detail_amount"]))


def tender_label_census(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every raw tender label with its row count and first and last date."""
    return ops.tender_label_census(feed(spark, base_dir, "tender_lines", ["tender_type", "date"]))


def tender_rule_coverage(spark: SparkSession, base_dir: str) -> DataFrame:
    """Report category of each raw tender label, exposing unmatched labels."""
    return ops.tender_rule_coverage(feed(spark, base_dir, "tender_lines", ["tender_type", "detail_amount"]))


def tender_dedup_impact(spark: SparkSession, base_dir: str) -> DataFrame:
    """What keeping the first tender per store, date and category discards."""
    return ops.tender_dedup_impact(feed(spark, base_dir, "tender_lines", TENDER_COLS))


def duplicate_tender_keys(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tender keys delivered more than once and their surplus rows."""
    return ops.duplicate_keys(feed(spark, base_dir, "tender_lines", TENDER_COLS),
                              ["pc_number", "date", "tender_type"], "ingest_seq", "detail_amount")


def gift_card_redeem_activity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daily and overall statistics of gift-card-redeem tender rows."""
    return ops.gift_card_redeem_activity(
        feed(spark, base_dir, "tender_lines", ["date", "tender_type", "detail_amount"]))


def store_day_cash_gaps(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-days with sales but no tender rows, or tender rows but no sales
    row, in the loaded tables: what the accounting report fills with zeros
    or silently drops."""
    from storelens.operators.audit import store_day_gaps

    sales = loaded(spark, base_dir, "sales_day", ["net_sales"])
    tenders = loaded(spark, base_dir, "tender_lines", ["detail_amount"])
    return store_day_gaps(sales, tenders)
