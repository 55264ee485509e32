"""Ingest jobs: landed report sheets and survey mail to fact rows."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelens.functions.columns import first_match, leading_pc, parse_plain_number, strip_ws
from storelens.functions.rules import summary_prefixes
from storelens.operators import ingest as ops
from storelens.operators.audit import differing_rows, trace_values
from storelens.operators.dedup import keep_first
from storelens.operators.drive_thru import drive_thru_sheets
from storelens.operators.grid import sheet_cells
from storelens.operators.load import insert_ignore_reviews
from storelens.operators.survey import survey_reviews, unread_mail
from storelens.operators.write import apply_to_table, read_keyed, write_table
from storelens.plans.feeds import feed, loaded
from storelens.schemas import FEED_KEYS
from storelens.session import fresh_dir, materialize, side_by_side
from storelens.streaming.jobs import merge_first

MANIFEST = ["file_id", "file_name", "received_at"]
FILE_STATUS = ("file_id STRING, file_name STRING, received_at TIMESTAMP_NTZ, report_type STRING, target STRING, "
               "rows BIGINT, status STRING")


def _inputs(spark: SparkSession, base_dir: str):
    return (feed(spark, base_dir, "sheet_cells"), feed(spark, base_dir, "report_files", MANIFEST),
            feed(spark, base_dir, "store_master", ["pc_number", "ordinal", "location", "store"]))


def _blocked(spark: SparkSession, base_dir: str, table: str) -> DataFrame:
    cells, manifest, stores = _inputs(spark, base_dir)
    rows, _ = ops.blocked_sheet(cells, manifest, stores, table)
    return rows


def ingest_daypart_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Daypart sales rows from blocked 'Sales by Daypart' sheets."""
    return _blocked(spark, base_dir, "daypart_sales")


def ingest_labor_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Labor rows from blocked 'Labor Hours' sheets."""
    return _blocked(spark, base_dir, "labor_lines")


def ingest_order_type_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Order-type sales rows from blocked 'Menu Mix Metrics' sheets."""
    return _blocked(spark, base_dir, "order_type_sales")


def ingest_subcategory_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subcategory rows from blocked 'Sales by Subcategory' sheets."""
    return _blocked(spark, base_dir, "subcategory_sales")


def ingest_sales_summary_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """One sales row per file and store from 'Sales Mix Detail' summary sheets."""
    cells, manifest, stores = _inputs(spark, base_dir)
    return ops.summary_sheet(cells, manifest, stores)


def ingest_tender_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Tender rows per file, store and mapped label from 'Tender Type' pivots."""
    cells, manifest, stores = _inputs(spark, base_dir)
    return ops.tender_sheet(cells, manifest, stores)


def ingest_tender_sheets_by_header(spark: SparkSession, base_dir: str) -> DataFrame:
    """Backfill tender rows from 'Tender Type' pivots, found by their header
    row: any header cell with a known store number is a store column and the
    'GL Description' label is kept, minus card and delivery prefixes."""
    cells, manifest, stores = _inputs(spark, base_dir)
    return ops.tender_sheet_by_header(cells, manifest, stores)


def ingest_matrix_exports(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sales, tender and labor rows of date-by-store matrix exports, in long
    form: those landed with the daily reports and those landed for backfill."""
    cells, manifest, stores = _inputs(spark, base_dir)
    landed = sheet_cells(cells, ops.matrix_files(manifest), None)
    return ops.matrix_long(ops.matrix_export(landed.union(feed(spark, base_dir, "matrix_cells")), None, stores))


def ingest_survey_mail(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed guest reviews parsed from survey alert mail, each stored once."""
    mail = feed(spark, base_dir, "survey_mail", ["message_id", "received_at", "file_name", "body"])
    stores = feed(spark, base_dir, "store_master", ["pc_number", "ordinal", "location"])
    return insert_ignore_reviews(None, survey_reviews(mail, stores))


def survey_mail_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Survey messages that give no review, with the reason."""
    return unread_mail(feed(spark, base_dir, "survey_mail", ["message_id", "received_at", "file_name", "body"]))


def ingest_drive_thru_sheets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Flat timer rows from landed drive-thru timer workbooks."""
    return drive_thru_sheets(feed(spark, base_dir, "timer_cells"))


def ingest_sheets_by_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Figures of all blocked sheets in long form, found by their column
    headers, wherever the blocks stand."""
    return ops.blocks_by_header(*_inputs(spark, base_dir))


def run_load_sheets_by_headers(spark: SparkSession, base_dir: str, path: str, unknown_path: str) -> dict[str, int]:
    """Write the figures of known stores to ``path``, by month, and list the
    blocks without one, with the rows they hold, at ``unknown_path``."""
    figures = materialize(ingest_sheets_by_headers(spark, base_dir))
    known = F.col("pc_number").isNotNull()
    write_table(figures.filter(known).withColumn("month", F.date_format("date", "yyyy-MM")).hint("rebalance", "month"),
                path, ["month"], "partitions")
    unknown = figures.filter(~known).groupBy("file_id", "first_col").agg(F.count_distinct("row").alias("rows"))
    write_table(unknown, unknown_path, (), "overwrite")
    return {"figures": figures.filter(known).count(), "blocks without a store": spark.read.parquet(unknown_path).count()}


def check_sheet_headers(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store blocks and missing column headers of every blocked workbook."""
    cells, manifest, _ = _inputs(spark, base_dir)
    return ops.header_check(cells, manifest)


def trace_gift_card_values(spark: SparkSession, base_dir: str) -> DataFrame:
    """Gift card sales per store-day across the raw summary cell, the compiled
    summary row and the loaded sales table, each from its first arrival."""
    cells, manifest, stores = _inputs(spark, base_dir)
    files = ops.files_of_type(manifest, "Sales Mix Detail")
    arrivals = manifest.select("file_id", F.struct("received_at", "file_id").alias("arrival"))
    c = ops.first_sheet_cells(cells, files)
    metric = first_match(F.lower(strip_ws("value")), summary_prefixes(), "prefix")
    gc_row = (c.filter((F.col("col") == 0) & (metric == "gift_card_sales"))
              .groupBy("file_id").agg(F.max("row").alias("row")))
    store_cols = (c.filter(F.col("row") == 1).select("file_id", "col", leading_pc("value").alias("pc_number"))
                  .join(stores.select("pc_number").distinct(), "pc_number", "left_semi"))
    raw = (c.join(gc_row, ["file_id", "row"]).join(store_cols, ["file_id", "col"]).join(files, "file_id")
           .select("pc_number", "date", "file_id", parse_plain_number("value").alias("raw")))
    compiled = (ops.summary_sheet(c, manifest, stores, prepared=True)
                .select("pc_number", "date", "file_id", F.col("gift_card_sales").alias("compiled")))

    def first_arrival(rows: DataFrame, value: str) -> DataFrame:
        return (rows.join(arrivals, "file_id").groupBy("pc_number", "date")
                .agg(F.min_by(value, "arrival").alias(value)))

    sales = loaded(spark, base_dir, "sales_day", ["gift_card_sales"])
    stages = {"raw": first_arrival(raw, "raw"), "compiled": first_arrival(compiled, "compiled"),
              "loaded": sales.select("pc_number", "date", F.col("gift_card_sales").alias("loaded"))}
    return trace_values(stages, ["pc_number", "date"], ["raw", "compiled"])


def compiled_sales_differences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Store-days on which the sales compiled from the summary workbooks are
    not those of the loaded table, on the dates that workbooks cover, with both
    sides' figures; a side without the store-day is NULL."""
    cells, manifest, stores = _inputs(spark, base_dir)
    arrival = F.struct("received_at", "file_id")
    compiled = materialize(keep_first(ops.summary_sheet(cells, manifest, stores).join(
        manifest.select("file_id", "received_at"), "file_id"), FEED_KEYS["sales_day"], arrival))
    measures = [c for c in compiled.columns if c not in ("file_id", "received_at", *FEED_KEYS["sales_day"])]
    sales = loaded(spark, base_dir, "sales_day", measures).join(compiled.select("date").distinct(), "date", "left_semi")
    return differing_rows(compiled, sales, FEED_KEYS["sales_day"], measures,
                          {"store": F.col("pc_number"), "month": F.trunc("date", "month")})


def load_report_files(spark: SparkSession, manifest: DataFrame, cells: DataFrame, stores: DataFrame, folder: str,
                      strict: bool = True) -> dict[str, dict[str, int]]:
    """Load report files into the six fact tables under ``folder``, each key
    once, and keep each file's status in ``report_files`` beside them.

    A key's row comes from the file that arrived first, and within it from the
    topmost, then leftmost entry; loading files again, or in another order,
    gives the same tables.  Returns the rows inserted and skipped per table."""
    tables, status = ops.route_reports(cells, manifest, stores, strict)
    arrival = F.struct("received_at", "file_id", "row", "col")

    def load(table: str) -> dict[str, int]:
        change = apply_to_table(spark, f"{folder}/{table}", tables[table], merge_first(FEED_KEYS[table], arrival),
                                grain="month")
        inserted = change["after"] - change["before"]
        return {"inserted": inserted, "skipped": tables[table].count() - inserted}

    counts = dict(zip(tables, side_by_side(spark, (partial(load, table) for table in tables))))
    apply_to_table(spark, f"{folder}/report_files", status, merge_first(["file_id"], "received_at"), "received_at",
                   counts=False, grain="month")
    return counts


def run_load_reports(spark: SparkSession, base_dir: str, folder: str) -> dict[str, dict[str, int]]:
    """Load all landed report files into the fact tables under ``folder``."""
    cells, manifest, stores = _inputs(spark, base_dir)
    return load_report_files(spark, manifest, cells, stores, folder)


def ingest_report_workbooks(spark: SparkSession, base_dir: str) -> DataFrame:
    """The daily job: load every landed report file into the fact tables and
    tell, per file, the rows read, the rows stored, and why a file gave none."""
    folder = fresh_dir(spark, "facts")
    run_load_reports(spark, base_dir, folder)
    stored = reduce(DataFrame.union, [read_keyed(spark, f"{folder}/{t}", "file_id STRING") for t in FEED_KEYS])
    status = read_keyed(spark, f"{folder}/report_files", FILE_STATUS)
    return (status.join(stored.groupBy("file_id").agg(F.count(F.lit(1)).alias("stored")), "file_id", "left")
            .select("file_id", "file_name", "report_type", "target", "rows", F.coalesce("stored", F.lit(0)).alias("stored"),
                    "status"))
