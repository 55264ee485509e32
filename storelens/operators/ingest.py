"""Report sheets to fact rows.

Each landed workbook is routed by its file name to one layout:

- blocked sheets (dayparts, labor, order types, subcategories): a header
  row with a label column; above it, store locations each start a block of
  measure columns;
- the summary sheet: metrics down column 0, stores across row 1;
- the tender pivot: tender labels in column 1 (else 0), stores across row 1;
- the matrix export: a date row and a store row, metrics down column 0.

All reshaping is joins and aggregations over the long cell table, keyed by
file, row and column: a store block is expanded to its column numbers and
equi-joined to the cells, and the measures of a row are gathered with one
conditional aggregation per (file, store, row).  Files are processed in
parallel; a file without a header becomes a reject row instead of failing
the job.  Every layout reads its de-duplicated cells several times (header,
stores, labels, values), so they are computed once and checkpointed.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions import rules
from storelens.functions.columns import (first_match, is_blank, iso_date_in, landed_business_date, leading_pc,
                                         parse_currency, parse_day, parse_number, parse_plain_number, report_type,
                                         strip_ws, tender_sheet_label)
from storelens.operators.grid import CELL_KEY, distinct_cells, locate_header, sheet_cells
from storelens.session import materialize, side_by_side

TYPE_OF_TABLE = {table: t for t, table in rules.REPORT_TYPES}


def files_of_type(manifest: DataFrame, report_type: str) -> DataFrame:
    """Non-copy files whose name contains the report type, with the first
    ISO date of the name as business date."""
    return (manifest.filter(F.col("file_name").contains(report_type) & ~F.col("file_name").contains("_copy"))
            .select("file_id", iso_date_in("file_name").alias("date")))


def _measure_value(raw: Column, kind: str) -> Column:
    """Cell text to a typed measure: digits, '.' and '-' kept; a '%' cell is
    divided by 100; counts truncate."""
    n = parse_number(raw, "decimal(38,10)")
    n = F.when(raw.contains("%"), n / F.lit(100)).otherwise(n)
    if kind == "money":
        return n.try_cast("decimal(18,2)")
    if kind == "share":
        return n.try_cast("decimal(18,6)")
    return n.try_cast("bigint")


def first_sheet_cells(cells: DataFrame, files: DataFrame, prepared: bool = False) -> DataFrame:
    """De-duplicated cells of the first sheet of ``files``, written once
    (they are read by several steps).  ``prepared`` cells already are that
    table for a wider set of files and are only narrowed to ``files``."""
    if prepared:
        return sheet_cells(cells, files, None)
    return materialize(distinct_cells(sheet_cells(cells, files, 0)))


def _known_stores(stores: DataFrame) -> DataFrame:
    return stores.select("pc_number").distinct()


def blocked_sheet(cells: DataFrame, manifest: DataFrame, stores: DataFrame, table: str,
                  prepared: bool = False, place: bool = False) -> tuple[DataFrame, DataFrame]:
    """Flatten blocked sheets of one report type.  Returns (rows, rejects);
    with ``place``, rows tell where in the sheet they start (row, col).

    Header row: first row of rows 0-29 whose trimmed lower-case cell matches
    the layout's label header; its column holds the labels.  Every location
    cell of the row above starts a block of the layout's measure columns.
    One output row per block and data row with a non-blank, non-total label.
    """
    layout = rules.BLOCK_LAYOUTS[table]
    measures = layout["measures"]
    files = files_of_type(manifest, TYPE_OF_TABLE[table])
    c = first_sheet_cells(cells, files, prepared)
    header = locate_header(c, F.lower(strip_ws("value")).rlike(layout["header"]), 30)
    hc = c.join(header, ["file_id", "sheet_idx"])

    blocks = (hc.filter(F.col("row") == F.col("header_row") - 1)
              .select("file_id", "sheet_idx", F.col("col").alias("block_col"), leading_pc("value").alias("pc_number"))
              .join(_known_stores(stores), "pc_number", "left_semi"))
    labels = (hc.filter((F.col("row") > F.col("header_row")) & (F.col("col") == F.col("label_col")))
              .filter(~is_blank("value") & ~F.lower(strip_ws("value")).startswith("total"))
              .select("file_id", "sheet_idx", "row", F.col("value").alias("label")))
    # Expand every block to its measure columns: (block_col + i, i).
    offsets = F.array(*[F.lit(i) for i in range(len(measures))])
    block_cols = blocks.select("file_id", "sheet_idx", "pc_number", "block_col",
                               F.explode(offsets).alias("m")).withColumn("col", F.col("block_col") + F.col("m"))
    values = (hc.filter(F.col("row") > F.col("header_row"))
              .select("file_id", "sheet_idx", "row", "col", "value")
              .join(block_cols, ["file_id", "sheet_idx", "col"]))
    gathered = values.groupBy("file_id", "sheet_idx", "row", "block_col").agg(
        *[F.max(F.when(F.col("m") == i, F.col("value"))).alias(f"v{i}") for i in range(len(measures))])
    grid = labels.join(blocks, ["file_id", "sheet_idx"])
    out = grid.join(gathered, ["file_id", "sheet_idx", "row", "block_col"], "left").join(files, "file_id")
    rows = out.select("file_id", "pc_number", "date", F.col("label").alias(layout["label"]),
                      *[_measure_value(F.col(f"v{i}"), kind).alias(name) for i, (name, kind) in enumerate(measures)],
                      *([F.col("row"), F.col("block_col").alias("col")] if place else []))
    rejects = rejected_files(files, header, f"{table}: no header row")
    return rows, rejects


def rejected_files(files: DataFrame, header: DataFrame, reason: str) -> DataFrame:
    """Files for which no header was found, as reject rows."""
    return (files.join(header, "file_id", "left_anti")
            .select("file_id", F.lit(None).cast("int").alias("row"), F.lit("reshape").alias("stage"),
                    F.lit(reason).alias("reason")))


def summary_sheet(cells: DataFrame, manifest: DataFrame, stores: DataFrame, brand: str = "brand",
                  prepared: bool = False, place: bool = False) -> DataFrame:
    """'Sales Mix Detail' sheets: metrics down column 0, store locations across
    row 1; one sales row per file and store column.  A repeated metric takes
    the parseable value of the highest row; counts truncate."""
    files = files_of_type(manifest, "Sales Mix Detail")
    c = first_sheet_cells(cells, files, prepared)
    store_cols = (c.filter(F.col("row") == 1)
                  .select("file_id", "col", leading_pc("value").alias("pc_number"))
                  .join(_known_stores(stores), "pc_number", "left_semi"))
    metric = first_match(F.lower(strip_ws("value")), rules.summary_prefixes(brand), "prefix")
    metric_rows = (c.filter(F.col("col") == 0).select("file_id", "row", metric.alias("metric"))
                   .filter(F.col("metric").isNotNull()))
    vals = (c.join(store_cols, ["file_id", "col"]).join(metric_rows, ["file_id", "row"])
            .select("file_id", "pc_number", "row", "metric",
                    parse_plain_number("value", "decimal(38,10)").alias("v"))
            .filter(F.col("v").isNotNull()))
    names = [m for _, m in rules.summary_prefixes(brand)]
    picked = vals.groupBy("file_id", "pc_number").agg(
        *[F.max_by("v", F.when(F.col("metric") == m, F.col("row"))).alias(m) for m in names])
    base = store_cols.groupBy("file_id", "pc_number").agg(F.min("col").alias("col")).join(files, "file_id")
    out = base.join(picked, ["file_id", "pc_number"], "left")
    typed = {m: ("bigint" if m in ("guest_count", "void_qty") else
                 "decimal(18,6)" if m == "avg_check" else "decimal(18,2)") for m in names}
    order = ["gross_sales", "net_sales", "dd_adjusted_no_markup", "pa_sales_tax", "dd_discount", "guest_count",
             "avg_check", "gift_card_sales", "void_amount", "refund", "void_qty", "cash_in", "paid_in", "paid_out"]
    return out.select("file_id", "pc_number", "date", *[F.col(m).try_cast(typed[m]).alias(m) for m in order],
                      *([F.lit(1).alias("row"), F.col("col")] if place else []))


def tender_sheet(cells: DataFrame, manifest: DataFrame, stores: DataFrame, prepared: bool = False,
                 place: bool = False) -> DataFrame:
    """'Tender Type' pivot sheets: one tender row per (file, row, store
    column) with a non-zero amount.  The label is column 1, else column 0,
    mapped by the loader's label rules; total rows are skipped."""
    files = files_of_type(manifest, "Tender Type")
    c = first_sheet_cells(cells, files, prepared)
    store_cols = (c.filter((F.col("row") == 1) & (F.col("col") >= 2))
                  .select("file_id", "col", leading_pc("value").alias("pc_number"))
                  .join(_known_stores(stores), "pc_number", "left_semi"))
    lab = c.filter((F.col("row") >= 2) & F.col("col").isin(0, 1) & ~is_blank("value"))
    labels = lab.groupBy("file_id", "row").agg(F.max_by("value", "col").alias("raw_label"))
    labels = labels.filter(~F.lower(strip_ws("raw_label")).startswith("total"))
    vals = (c.filter(F.col("row") >= 2).join(store_cols, ["file_id", "col"]).join(labels, ["file_id", "row"])
            .select("file_id", "row", "col", "pc_number", "raw_label",
                    F.regexp_replace(strip_ws("value"), r"[$,]", "").try_cast("decimal(18,2)").alias("amount"),
                    is_blank("value").alias("blank")))
    vals = vals.filter(~F.col("blank") & F.col("amount").isNotNull() & (F.col("amount") != 0))
    return vals.join(files, "file_id").select(
        "file_id", "row", "pc_number", "date", tender_sheet_label("raw_label").alias("tender_type"),
        F.col("amount").alias("detail_amount"), *([F.col("col")] if place else []))


# Header cells of a tender pivot that are not store columns.
TENDER_HEADER_NOT_STORES = ["Sales Mix Tran Type", "GL Description", "Total"]


def tender_sheet_by_header(cells: DataFrame, manifest: DataFrame, stores: DataFrame) -> DataFrame:
    """Backfill reading of 'Tender Type' pivots, driven by the header row.

    Row 1 is the header.  The label column is the first header cell reading
    exactly 'GL Description' (a file without one yields nothing); every other
    header cell except the tran-type and 'Total' columns is a store column
    when it holds six digits anywhere that are a known store number.  Data
    rows with a blank, 'total' or 'grand total' label are skipped; amounts
    keep only digits, '.' and '-', and zero or unparsable ones are skipped.
    'Credit Card - ' and 'Delivery: ' are removed from labels.  The date is
    the first date of the name's '<date> to <date>' range."""
    span = F.regexp_extract("file_name", r"(\d{4}-\d{2}-\d{2}) to \d{4}-\d{2}-\d{2}", 1)
    files = (manifest.filter(F.col("file_name").contains("Tender Type") & ~F.col("file_name").contains("_copy"))
             .select("file_id", F.when(span != "", F.try_to_date(span, "yyyy-MM-dd")).alias("date"))
             .filter(F.col("date").isNotNull()))
    c = first_sheet_cells(cells, files)
    head = c.filter(F.col("row") == 1)
    label_col = (head.filter(F.col("value") == "GL Description")
                 .groupBy("file_id").agg(F.min("col").alias("label_col")))
    store_cols = (head.filter(~F.col("value").isin(TENDER_HEADER_NOT_STORES))
                  .select("file_id", "col", F.regexp_extract("value", r"(\d{6})", 1).alias("pc_number"))
                  .join(_known_stores(stores), "pc_number", "left_semi"))
    body = c.filter(F.col("row") > 1).join(label_col, "file_id")
    labels = (body.filter(F.col("col") == F.col("label_col"))
              .select("file_id", "row", strip_ws("value").alias("label"))
              .filter((F.col("label") != "") & ~F.lower("label").isin("total", "grand total")))
    amount = F.regexp_replace("value", r"[^\d.\-]", "").try_cast("decimal(18,2)")
    vals = (body.join(store_cols, ["file_id", "col"])
            .select("file_id", "row", "pc_number", amount.alias("detail_amount"))
            .filter(F.col("detail_amount").isNotNull() & (F.col("detail_amount") != 0)))
    clean = strip_ws(F.replace(F.replace("label", F.lit("Credit Card - "), F.lit("")),
                               F.lit("Delivery: "), F.lit("")))
    return (vals.join(labels, ["file_id", "row"]).join(files, "file_id")
            .select("file_id", "row", "pc_number", "date", clean.alias("tender_type"), "detail_amount"))


# --- matrix export -----------------------------------------------------------

def labelled_cells(cells: DataFrame) -> DataFrame:
    """One cell per position, as ``distinct_cells`` picks it, with the text of
    its row's column 0 as ``label`` (NULL without one).  All of it happens
    where the cells of a row meet, so they are shuffled once."""
    row = ["file_id", "sheet_idx", "row"]
    label = F.max(F.when(F.col("col") == 0, strip_ws("value"))).over(Window.partitionBy(*row))
    return (cells.select(*CELL_KEY, "value").repartition(*row).groupBy(*CELL_KEY).agg(F.min("value").alias("value"))
            .withColumn("label", label))


def matrix_columns(cells: DataFrame, stores: DataFrame) -> DataFrame:
    """Per file and column from 1 the (date, pc_number) it holds, with the date
    row: the first row with a date in column 1 or later; the store row is the
    next one.  Only cells that read as a date or a store are joined."""
    sheet = ["file_id", "sheet_idx"]
    inner = cells.filter(F.col("col") >= 1)
    dated = (inner.select(*sheet, "col", F.col("row").alias("date_row"), parse_day("value").alias("date"))
             .filter(F.col("date").isNotNull()))
    pcs = (inner.select(*sheet, "col", (F.col("row") - 1).alias("date_row"), leading_pc("value").alias("pc_number"))
           .join(_known_stores(stores), "pc_number", "left_semi"))
    return (dated.join(dated.groupBy(*sheet).agg(F.min("date_row").alias("date_row")), [*sheet, "date_row"], "left_semi")
            .join(pcs, [*sheet, "date_row", "col"]))


def matrix_files(manifest: DataFrame) -> DataFrame:
    """The matrix exports among landed files, copies left out."""
    return manifest.filter(F.col("file_name").startswith(rules.MATRIX_EXPORT_PREFIX)
                           & ~F.col("file_name").contains("_copy")).select("file_id")


def matrix_export(cells: DataFrame, manifest: DataFrame | None, stores: DataFrame, brand: str = "Brand",
                  keep_negative_tenders: bool = False) -> dict[str, DataFrame]:
    """Date x store matrix exports to sales, tender and labor rows.  Without a
    ``manifest``, all ``cells`` are those of matrix exports.

    Sales labels are exact; absent metrics and blank cells are 0, and 'Cash
    In' and 'Cash Due' share cash_in, the lower row winning.  Tender rows come from the ledger
    code in the label, or from its words if the code is unknown, and keep amounts > 0 (or != 0).  Labor rows come from
    '<position> Total Hours' / 'Total Value' rows with values > 0.

    Cells carry their row's label, so each output takes only the rows that it
    reads to their columns' dates and stores."""
    if manifest is not None:
        cells = sheet_cells(cells, matrix_files(manifest), None)
    c = materialize(labelled_cells(cells))
    columns = materialize(matrix_columns(c, stores))

    def values(wanted: DataFrame, columns: DataFrame = columns) -> DataFrame:
        return (wanted.filter(F.col("col") >= 1).withColumn("amount", parse_currency("value", "decimal(18,2)"))
                .drop("value", "label").join(columns, ["file_id", "sheet_idx", "col"])
                .filter(F.col("row") > F.col("date_row") + 1))

    # The lowest row labelled with a metric sets it, even where its cell is
    # blank or absent (then 0): columns know that row of each metric.
    metric = first_match(F.col("label"), rules.matrix_sales_labels(brand), "exact")
    metrics = c.withColumn("metric", metric).filter(F.col("metric").isNotNull())
    names = list(dict.fromkeys(m for _, m in rules.matrix_sales_labels(brand)))
    last_rows = metrics.filter(F.col("col") == 0).groupBy("file_id", "sheet_idx").agg(
        F.map_from_arrays(F.array(*map(F.lit, names)), F.array(*[F.max(F.when(F.col("metric") == m, F.col("row")))
                                                                 for m in names])).alias("last_rows"))
    sv = (values(metrics, columns.join(last_rows, ["file_id", "sheet_idx"]))
          .filter(F.col("row") == F.col("last_rows")[F.col("metric")]))
    picked = sv.groupBy("file_id", "pc_number", "date").agg(
        *[F.max(F.when(F.col("metric") == m, F.col("amount"))).alias(m) for m in names])
    cols = columns.select("file_id", "pc_number", "date").distinct()
    sales = cols.join(picked, ["file_id", "pc_number", "date"], "left").select(
        "file_id", "pc_number", "date",
        *[F.coalesce(F.col(m), F.lit(0)).try_cast("bigint" if m in ("guest_count", "void_qty") else
                                                   "decimal(18,6)" if m == "avg_check" else "decimal(18,2)").alias(m)
          for m in names])

    code = F.regexp_extract("label", r",\s*(\d{7})\s*,", 1)
    by_words = first_match(F.lower("label"), rules.MATRIX_TENDER_WORDS, "contains")
    tender = F.coalesce(first_match(code, rules.MATRIX_TENDER_CODES, "exact"),
                        F.when(F.col("label").startswith(rules.MATRIX_TENDER_PREFIX), by_words))
    keep = (F.col("amount") != 0) if keep_negative_tenders else (F.col("amount") > 0)
    tenders = (values(c.withColumn("tender_type", tender).filter(F.col("tender_type").isNotNull())).filter(keep)
               .select("file_id", "row", "pc_number", "date", "tender_type", F.col("amount").alias("detail_amount")))

    kind = F.regexp_extract("label", r"^(.*\S)\s+Total\s+(Hours|Value)$", 2)
    position = F.regexp_extract("label", r"^(.*\S)\s+Total\s+(Hours|Value)$", 1)
    lv = values(c.withColumn("kind", kind).withColumn("labor_position", position).filter(F.col("kind") != "")).filter(
        F.col("amount") > 0)
    labor = lv.groupBy("file_id", "pc_number", "date", "labor_position").agg(
        F.coalesce(F.max_by("amount", F.when(F.col("kind") == "Hours", F.col("row"))), F.lit(0))
        .cast("decimal(18,2)").alias("total_hours"),
        F.coalesce(F.max_by("amount", F.when(F.col("kind") == "Value", F.col("row"))), F.lit(0))
        .cast("decimal(18,2)").alias("total_pay"))
    return {"sales_day": sales, "tender_lines": tenders, "labor_lines": labor}


def matrix_long(parts: dict[str, DataFrame]) -> DataFrame:
    """The three matrix outputs in one long frame:
    (file_id, target, pc_number, date, label, measure, value)."""
    s = parts["sales_day"]
    measures = [c for c in s.columns if c not in ("file_id", "pc_number", "date")]
    sales = s.select("file_id", "pc_number", "date", *[F.col(m).cast("decimal(18,6)").alias(m) for m in measures]) \
        .unpivot(["file_id", "pc_number", "date"], measures, "measure", "value") \
        .select("file_id", F.lit("sales_day").alias("target"), "pc_number", "date",
                F.lit(None).cast("string").alias("label"), "measure", "value")
    t = parts["tender_lines"].select("file_id", F.lit("tender_lines").alias("target"), "pc_number", "date",
                                     F.col("tender_type").alias("label"), F.lit("detail_amount").alias("measure"),
                                     F.col("detail_amount").cast("decimal(18,6)").alias("value"))
    lab = parts["labor_lines"].unpivot(["file_id", "pc_number", "date", "labor_position"],
                                       ["total_hours", "total_pay"], "measure", "value") \
        .select("file_id", F.lit("labor_lines").alias("target"), "pc_number", "date",
                F.col("labor_position").alias("label"), "measure", F.col("value").cast("decimal(18,6)").alias("value"))
    return sales.unionByName(t).unionByName(lab)


def short_header(name: str) -> Column:
    """A lower-case column header with long words in their short forms."""
    return reduce(lambda text, words: F.regexp_replace(text, rf"\b{words[0]}\b", words[1]), rules.HEADER_WORDS, F.col(name))


def blocks_by_header(cells: DataFrame, manifest: DataFrame, stores: DataFrame) -> DataFrame:
    """Blocked sheets of all four types, read by their column headers.

    A block starts wherever the type's headers stand side by side in order, so
    columns put in between move blocks but lose nothing.  Its store is the first
    text above its own columns, never a neighbour's; without a known store,
    ``pc_number`` is NULL.  One row per block, labelled row and measure.

    Every header cell votes for the column at which its block would start if
    it is the i-th header; a start with a vote from each header is a block."""
    layouts = F.array_compact(F.array(*[
        F.when(F.col("file_name").contains(TYPE_OF_TABLE[table]), F.struct(
            F.lit(layout["header"]).alias("label_header"),
            F.array(*[F.struct(F.lit(i).alias("i"), F.lit(header.lower()).alias("header"), F.lit(name).alias("measure"),
                               F.lit(kind).alias("kind"))
                      for i, (header, (name, kind)) in enumerate(zip(rules.BLOCK_HEADERS[table], layout["measures"]))]
                    ).alias("measures")))
        for table, layout in rules.BLOCK_LAYOUTS.items()]))
    files = (manifest.filter(~F.col("file_name").contains("_copy"))
             .select("file_id", iso_date_in("file_name").alias("date"), F.inline(layouts)))
    c = first_sheet_cells(cells, files).join(files.select("file_id", "label_header"), "file_id")
    name = F.lower(strip_ws("value"))
    header = locate_header(c, F.rlike(name, F.col("label_header")), 30).drop("sheet_idx")
    c = c.select("file_id", "row", "col", "value").join(header, "file_id")
    right = F.col("col") > F.col("label_col")

    wanted = files.select("file_id", F.inline("measures"))
    headers = (c.filter((F.col("row") == F.col("header_row")) & right).withColumn("name", name)
               .select("file_id", "col", short_header("name").alias("header")))
    starts = (headers.join(wanted, ["file_id", "header"])
              .groupBy("file_id", (F.col("col") - F.col("i")).alias("first_col")).agg(F.count_distinct("i").alias("votes"))
              .join(files.select("file_id", F.size("measures").alias("votes")), ["file_id", "votes"], "left_semi")
              .join(header, "file_id").filter(F.col("first_col") > F.col("label_col")).select("file_id", "first_col"))
    columns = starts.join(wanted, "file_id").withColumn("col", F.col("first_col") + F.col("i"))
    places = (c.filter((F.col("row") == F.col("header_row") - 1) & ~is_blank("value")).join(columns, ["file_id", "col"])
              .groupBy("file_id", "first_col").agg(leading_pc(F.min_by("value", "col")).alias("pc_number"))
              .join(_known_stores(stores), "pc_number", "left_semi"))
    labels = (c.filter((F.col("row") > F.col("header_row")) & (F.col("col") == F.col("label_col")))
              .filter(~is_blank("value") & ~name.startswith("total")).select("file_id", "row", F.col("value").alias("label")))
    typed = F.coalesce(*[F.when(F.col("kind") == kind, _measure_value(F.col("value"), kind).cast("decimal(26,6)"))
                         for kind in ("money", "share", "count")])
    return (labels.join(columns, "file_id").join(c.select("file_id", "row", "col", "value"), ["file_id", "row", "col"], "left")
            .join(places, ["file_id", "first_col"], "left").join(files.select("file_id", "date"), "file_id")
            .select("file_id", "first_col", "row", "pc_number", "date", "label", "measure", typed.alias("value")))


def header_check(cells: DataFrame, manifest: DataFrame, prepared: bool = False) -> DataFrame:
    """Per blocked workbook, how many store blocks it has and which expected
    column headers some block lacks at their place.

    A workbook without cells or header row has no blocks.  Valid workbooks
    have blocks and lack nothing."""
    layouts = F.array_compact(F.array(*[
        F.when(F.col("file_name").contains(TYPE_OF_TABLE[table]), F.struct(
            F.lit(TYPE_OF_TABLE[table]).alias("report_type"), F.lit(rules.BLOCK_LAYOUTS[table]["header"]).alias("label"),
            F.array(*map(F.lit, expected)).alias("expected")))
        for table, expected in rules.BLOCK_HEADERS.items()]))
    files = manifest.filter(~F.col("file_name").contains("_copy")).select("file_id", F.inline(layouts))
    key = ["file_id", "report_type"]
    c = sheet_cells(cells.filter(F.col("row") < 30), files, 0)
    c = c if prepared else distinct_cells(c)
    c = c.select("file_id", "row", "col", F.lower(strip_ws("value")).alias("name")).join(files, "file_id")
    header = c.filter(F.rlike("name", F.col("label"))).groupBy(*key).agg(F.min(F.struct("row", "col")).alias("header"))
    c = c.join(header, key)
    blocks = c.filter((F.col("row") == F.col("header.row") - 1) & (F.col("col") > F.col("header.col")) & (F.col("name") != ""))
    wanted = (blocks.select(*key, F.col("col").alias("block"), F.posexplode("expected").alias("i", "wanted"))
              .withColumn("col", F.col("block") + F.col("i")))
    names = c.filter(F.col("row") == F.col("header.row")).select(*key, "col", short_header("name").alias("name"))
    lacks = F.when(~F.coalesce(F.col("name") == F.lower("wanted"), F.lit(False)), F.col("wanted"))
    found = (wanted.join(names, [*key, "col"], "left").groupBy(*key)
             .agg(F.count_distinct("block").cast("int").alias("blocks"), F.sort_array(F.collect_set(lacks)).alias("missing")))
    return (files.join(found, key, "left")
            .select(*key, F.coalesce("blocks", F.lit(0)).alias("blocks"),
                    F.coalesce("missing", F.array().cast("array<string>")).alias("missing"))
            .withColumn("valid", (F.col("blocks") > 0) & (F.size("missing") == 0)))


def route_reports(cells: DataFrame, manifest: DataFrame, stores: DataFrame, strict: bool = False,
                  exports: bool = True) -> tuple[dict[str, DataFrame], DataFrame]:
    """Route every landed file to its layout and flatten it.

    Returns the rows of the six fact tables, written once, each with the file
    it came from, that file's arrival and the row's place in the sheet; and
    one status row per landed file: its report type, target table, the rows it
    gave and ``read``, or why it gave none.  A file without a date in its name
    takes the day before it arrived.  With ``strict``, workbooks whose column
    headers are missing, renamed or moved give no rows; without ``exports``,
    matrix exports give none.  A bad file becomes a
    status row and never stops the others."""
    named = manifest.filter(~F.col("file_name").contains("_copy"))
    # The first-sheet cells of every file are de-duplicated and written once;
    # each layout narrows them to its own files.
    shared = first_sheet_cells(cells, named)
    bad = materialize(header_check(shared, named, prepared=True).filter("size(missing) > 0").select("file_id", "missing"))
    used = named.join(bad, "file_id", "left_anti") if strict else named

    tables = {t: blocked_sheet(shared, used, stores, t, prepared=True, place=True)[0] for t in rules.BLOCK_LAYOUTS}
    tables["sales_day"] = summary_sheet(shared, used, stores, prepared=True, place=True)
    tables["tender_lines"] = tender_sheet(shared, used, stores, prepared=True, place=True)
    for table, rows in (matrix_export(shared, used, stores) if exports else {}).items():
        tables[table] = tables[table].unionByName(rows, allowMissingColumns=True).fillna(0, ["row", "col"])
    arrivals = manifest.select("file_id", "received_at",
                               landed_business_date("file_name", "received_at").alias("landed_date"))
    dated = [rows.join(arrivals, "file_id").withColumn("date", F.coalesce("date", "landed_date")).drop("landed_date")
             for rows in tables.values()]
    tables = dict(zip(tables, side_by_side(cells.sparkSession, (partial(materialize, rows) for rows in dated))))

    counts = reduce(DataFrame.union, [rows.select("file_id") for rows in tables.values()]).groupBy("file_id").agg(
        F.count(F.lit(1)).alias("rows"))
    target = first_match(report_type("file_name"), [*rules.REPORT_TYPES, (rules.MATRIX_EXPORT, "matrix export")], "exact")
    status = (manifest.select("file_id", "file_name", "received_at", report_type("file_name").alias("report_type"),
                              target.alias("target"))
              .join(counts, "file_id", "left")
              .join(shared.select("file_id", F.lit(True).alias("has_cells")).distinct(), "file_id", "left")
              .join(bad, "file_id", "left"))
    reason = (F.when(F.col("file_name").contains("_copy"), "skipped: derived copy")
              .when(F.col("rows") > 0, "read")
              .when(F.col("report_type").isNull(), "rejected: unknown report type")
              .when(F.col("has_cells").isNull(), "rejected: no decoded cells")
              .when(F.size("missing") > 0, F.concat(F.lit("rejected: headers missing: "), F.array_join("missing", ", ")))
              .otherwise("rejected: no header row or no known store"))
    return tables, status.select("file_id", "file_name", "received_at", "report_type", "target",
                                 F.coalesce("rows", F.lit(0)).alias("rows"), reason.alias("status"))
