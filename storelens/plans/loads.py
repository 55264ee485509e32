"""Load and table-maintenance jobs.

Each job here returns the table's next state as a lazy DataFrame, so it can
be checked before anything is written; the ``run_*`` functions write that
state to a Parquet table partitioned by business date and return the counts
a loader reports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.operators import audit, load as ops
from storelens.operators.stores import store_name_aliases as alias_audit
from storelens.operators.calendar import bounds, max_of
from storelens.operators.dedup import keep_first, keep_latest
from storelens.operators.write import apply_to_table, export_report
from storelens.plans.drive_thru import keyed as keyed_drive_thru_rows
from storelens.plans.feeds import feed
from storelens.plans.tenders import tender_report_export
from storelens.schemas import REVIEW_KEY
from storelens.sources.tables import read_landed

SALES_LOAD_COLUMNS = ["ingest_seq", "pc_number", "date", "store", "net_sales", "guest_count", "gift_card_sales"]
TENDER_COLUMNS = ["ingest_seq", "pc_number", "date", "tender_type", "detail_amount"]


def load_sales_insert_ignore(spark: SparkSession, base_dir: str) -> DataFrame:
    """The keyed sales table after loading the feed: first arrival per
    store-day wins, later re-deliveries are skipped."""
    return ops.insert_ignore(None, feed(spark, base_dir, "sales_day", SALES_LOAD_COLUMNS), ["pc_number", "date"])


def load_tenders_upsert(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tender table after upserting the feed: last arrival per store,
    date and label wins."""
    return ops.upsert(None, feed(spark, base_dir, "tender_lines", TENDER_COLUMNS),
                      ["pc_number", "date", "tender_type"])


def load_tenders_replace_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The tender table after applying each delivery as a replacement of
    all stores' rows on its dates, in arrival order."""
    f = feed(spark, base_dir, "tender_lines", ["ingest_seq", "file_id", *TENDER_COLUMNS[1:]])
    return ops.replace_dates_by_delivery(f)


def load_reviews_once(spark: SparkSession, base_dir: str) -> DataFrame:
    """Guest reviews stored once per (store, response time, comment)."""
    cols = ["review_id", "pc_number", "response_datetime", "comment", "osat", "ltr", "created_at"]
    return ops.insert_ignore(None, feed(spark, base_dir, "guest_reviews", cols),
                             ["pc_number", "response_datetime", "comment"], "review_id")


def clean_sales_for_load(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales rows ready to load: keyless rows dropped, gift card sales made
    absolute and NULL numbers set to 0."""
    cols = ["ingest_seq", "pc_number", "date", "store", "net_sales", "gift_card_sales", "guest_count",
            "paid_in", "paid_out"]
    return ops.clean_for_load(feed(spark, base_dir, "sales_day", cols), cols[4:])


def delete_sales_from_date(spark: SparkSession, base_dir: str) -> DataFrame:
    """The sales table after removing every row from the first day of the
    latest month onward."""
    s = feed(spark, base_dir, "sales_day", ["ingest_seq", "pc_number", "date", "net_sales"])
    return ops.delete_from(s, F.trunc(max_of(s, "date"), "month"))


def fix_gift_card_signs(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gift card sales made positive from 30 days after the first date onward."""
    s = feed(spark, base_dir, "sales_day", ["ingest_seq", "pc_number", "date", "gift_card_sales"])
    lo, _ = bounds(s, "date")
    return ops.fix_signs(s, "gift_card_sales", F.date_add(lo, 30))


def sales_patches(feed_df: DataFrame) -> DataFrame:
    """Patch list from the feed: store-days whose first and last deliveries
    disagree on net sales, with the last delivery's value."""
    key = ["pc_number", "date"]
    first = keep_first(feed_df.select(*key, "ingest_seq", "net_sales"), key)
    last = keep_latest(feed_df.select(*key, "ingest_seq", "net_sales"), key)
    both = first.alias("a").join(last.alias("b"), key)
    return both.filter(~F.col("a.net_sales").eqNullSafe(F.col("b.net_sales"))) \
        .select(*key, F.col("b.net_sales").alias("net_sales"))


def apply_sales_corrections(spark: SparkSession, base_dir: str) -> DataFrame:
    """The loaded sales table with net sales overwritten by the patch list."""
    f = feed(spark, base_dir, "sales_day", ["ingest_seq", "pc_number", "date", "net_sales"])
    target = keep_first(f, ["pc_number", "date"])
    return ops.apply_corrections(target, sales_patches(f), ["pc_number", "date"], "net_sales")


def table_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Rows, date span, distinct dates and stores of each fact feed."""
    names = ["sales_day", "daypart_sales", "tender_lines", "labor_lines", "order_type_sales",
             "subcategory_sales", "guest_reviews"]
    tables = {}
    for n in names:
        d = "report_date" if n == "guest_reviews" else "date"
        tables[n] = feed(spark, base_dir, n, ["pc_number", d])
    return audit.table_profile(tables, {"guest_reviews": "report_date"})


def store_freshness(spark: SparkSession, base_dir: str) -> DataFrame:
    """Latest sales date, rows and distinct days per store of the dimension."""
    return audit.store_freshness(feed(spark, base_dir, "store_master", ["pc_number"]),
                                 feed(spark, base_dir, "sales_day", ["pc_number", "date"]))


def missing_stores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stores of the dimension that never report sales."""
    return audit.missing_stores(feed(spark, base_dir, "store_master", ["pc_number", "store"]),
                                feed(spark, base_dir, "sales_day", ["pc_number"]))


# --- writers ---------------------------------------------------------------

STORE_LABEL_TABLES = ["sales_day", "tender_lines", "labor_lines", "daypart_sales", "subcategory_sales",
                      "order_type_sales"]


def store_name_aliases(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-name spellings in the six point-of-sale tables, each with the
    store master's name it is rewritten to, the rows it covers and the rows
    whose store number disagrees with the named store."""
    facts = {t: feed(spark, base_dir, t, ["store", "pc_number"]) for t in STORE_LABEL_TABLES}
    return alias_audit(facts, feed(spark, base_dir, "store_master", ["pc_number", "store", "ordinal"]))


def run_load_sales(spark: SparkSession, base_dir: str, table_path: str) -> dict:
    """Insert the sales feed into the keyed table at ``table_path``
    (first arrival wins) and report files, rows inserted and skipped."""
    batch = feed(spark, base_dir, "sales_day", SALES_LOAD_COLUMNS + ["file_id"]).select(
        *SALES_LOAD_COLUMNS, "file_id")
    files = batch.select("file_id").distinct().count()
    rows = batch.count()
    counts = apply_to_table(spark, table_path, batch.drop("file_id"),
                            lambda t, b: ops.insert_ignore(t, b, ["pc_number", "date"]))
    inserted = counts["after"] - counts["before"]
    return {"files": files, "rows": rows, "inserted": inserted, "skipped": rows - inserted}


def _insert_new(spark: SparkSession, batch: DataFrame, table_path: str, key: list[str], order: str, by: str,
                identity: list[str] | None = None) -> dict:
    counts = apply_to_table(spark, table_path, batch, lambda t, b: ops.insert_ignore(t, b, key, order, identity), by,
                            grain="month")
    inserted = counts["after"] - counts["before"]
    return {"inserted": inserted, "skipped": batch.count() - inserted}


def run_load_drive_thru(spark: SparkSession, base_dir: str, table_path: str) -> dict:
    """Insert the drive-thru feed's rows, each day, store and time measure
    once, and report the conformed rows inserted and skipped."""
    return _insert_new(spark, keyed_drive_thru_rows(spark, base_dir), table_path, ["day", "store_pc", "time_measure"],
                       "store_pc", "day")


def run_load_reviews(spark: SparkSession, base_dir: str, table_path: str) -> dict:
    """Append new guest reviews to the stored ones and report the rows
    inserted and skipped."""
    return _insert_new(spark, read_landed(spark, base_dir, "guest_reviews"), table_path, REVIEW_KEY, "review_id",
                       "response_datetime", ["review_id"])


def run_split_reviews(spark: SparkSession, base_dir: str, valid_path: str, reject_path: str) -> dict:
    """Write the reviews that pass the table's rules to one table and the
    others, with the rules they fail, to another; each review once."""
    rows = read_landed(spark, base_dir, "guest_reviews")
    checked = rows.withColumn("failed", audit.failed_rules(audit.review_rules()))
    parts = {"valid": (checked.filter(F.size("failed") == 0).drop("failed"), valid_path),
             "rejected": (checked.filter(F.size("failed") > 0), reject_path)}
    return {name: _insert_new(spark, part, path, ["review_id"], "review_id", "created_at")
            for name, (part, path) in parts.items()}


def run_export_tender_report(spark: SparkSession, base_dir: str, path: str) -> None:
    """Write the accounting report as CSV with a header."""
    export_report(tender_report_export(spark, base_dir), path)


def run_upsert_tenders(spark: SparkSession, batch: DataFrame, table_path: str) -> dict:
    """Upsert tender rows; only the dates of the batch are rewritten."""
    return apply_to_table(spark, table_path, batch,
                          lambda t, b: ops.upsert(t, b, ["pc_number", "date", "tender_type"]))


def run_replace_tender_dates(spark: SparkSession, delivery: DataFrame, table_path: str) -> dict:
    """Apply one tender delivery: all stores' rows on its dates are replaced."""
    return apply_to_table(spark, table_path, delivery, ops.replace_dates)


def run_delete_sales_from(spark: SparkSession, table_path: str, cutoff: str, out_path: str) -> dict:
    """Write the sales table without rows dated ``cutoff`` or later to
    ``out_path`` (a new table version, so emptied date partitions are gone)
    and report the rows removed and remaining."""
    t = spark.read.parquet(table_path)
    c = F.lit(cutoff).cast("date")
    preview = ops.delete_preview(t, c).groupBy("removed").agg(F.sum("rows").alias("rows")).collect()
    counts = {bool(r["removed"]): int(r["rows"]) for r in preview}
    ops.delete_from(t, c).write.mode("errorifexists").partitionBy("date").parquet(out_path)
    return {"removed": counts.get(True, 0), "remaining": counts.get(False, 0)}
