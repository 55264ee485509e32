"""Cell grids: the long form ``(file_id, sheet_idx, sheet, row, col, value)``
of decoded spreadsheet and CSV files, and the positional operators the
report layouts need.

Position carries meaning in these sheets (stores across a row, labels down a
column), so every operator here is a join or aggregation keyed by file and
row or column number.  Nothing depends on physical row order, and windows
are partitioned by file and sheet so a file's cells are handled together
while many files run in parallel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelens.functions.columns import is_blank

CELL_KEY = ["file_id", "sheet_idx", "row", "col"]


def distinct_cells(cells: DataFrame) -> DataFrame:
    """One cell per position; a re-delivered copy of a position counts once
    (the smallest value is kept so the choice is deterministic)."""
    return cells.groupBy(*CELL_KEY).agg(F.min("sheet").alias("sheet"), F.min("value").alias("value")) \
        .select("file_id", "sheet_idx", "sheet", "row", "col", "value")


def sheet_cells(cells: DataFrame, files: DataFrame, sheet_idx: int | None = 0) -> DataFrame:
    """Cells of the listed files (``files`` has ``file_id``), one sheet or all."""
    c = cells if sheet_idx is None else cells.filter(F.col("sheet_idx") == sheet_idx)
    return c.join(files.select("file_id").distinct(), "file_id", "left_semi")


def fill_merged(cells: DataFrame, merges: DataFrame) -> DataFrame:
    """Copy the top-left value of every merged range to all of its cells.

    The range is expanded with ``explode(sequence)`` on both axes (its size
    is the number of cells it covers) and joined to the top-left cell."""
    expanded = merges.select(
        "file_id", "sheet_idx", "first_row", "first_col",
        F.explode(F.sequence("first_row", "last_row")).alias("row"),
        "first_col", "last_col").select(
        "file_id", "sheet_idx", "row", "first_row", "first_col",
        F.explode(F.sequence("first_col", "last_col")).alias("col"))
    tops = cells.select("file_id", "sheet_idx", F.col("row").alias("first_row"), F.col("col").alias("first_col"),
                        "sheet", F.col("value").alias("top_value"))
    filled = expanded.join(tops, ["file_id", "sheet_idx", "first_row", "first_col"])
    filled = filled.select("file_id", "sheet_idx", "sheet", "row", "col", F.col("top_value").alias("value"))
    kept = cells.join(filled.select(*CELL_KEY), CELL_KEY, "left_anti")
    return kept.unionByName(filled)


def locate_header(cells: DataFrame, matches: Column, max_rows: int | None = 30) -> DataFrame:
    """Per file and sheet, the first row (then first column) whose cell
    satisfies ``matches``; files with no match are absent."""
    c = cells.filter(matches)
    if max_rows is not None:
        c = c.filter(F.col("row") < max_rows)
    return (c.groupBy("file_id", "sheet_idx").agg(F.min(F.struct("row", "col")).alias("h"))
            .select("file_id", "sheet_idx", F.col("h.row").alias("header_row"), F.col("h.col").alias("label_col")))


def fill_right(cells: DataFrame) -> DataFrame:
    """Carry the last non-blank value of each row to the right over blanks
    (header rows whose merged titles span several columns)."""
    w = Window.partitionBy("file_id", "sheet_idx", "row").orderBy("col").rowsBetween(Window.unboundedPreceding, 0)
    v = F.when(~is_blank("value"), F.col("value"))
    return cells.withColumn("value", F.last(v, ignorenulls=True).over(w))


def fill_down(cells: DataFrame, col: int, chunk_rows: int = 4096) -> DataFrame:
    """Carry the last non-blank value of column ``col`` down its rows; rows
    before the first such value stay NULL.

    A segmented scan, so one very long sheet does not land in one task: rows
    are cut into chunks of ``chunk_rows``; each chunk fills itself, and the
    value carried into a chunk comes from a small per-file table holding the
    last value of every earlier chunk."""
    target = cells.filter(F.col("col") == col).withColumn("__chunk", F.floor(F.col("row") / chunk_rows))
    v = F.when(~is_blank("value"), F.col("value"))
    in_chunk = Window.partitionBy("file_id", "sheet_idx", "__chunk").orderBy("row") \
        .rowsBetween(Window.unboundedPreceding, 0)
    filled = target.withColumn("__own", F.last(v, ignorenulls=True).over(in_chunk))
    # A chunk's own fill at its last row is the chunk's last value (NULL if
    # it has none).  Taken from the filled rows, which are already clustered
    # by chunk, so this needs no further shuffle of the cells.
    chunks = (filled.groupBy("file_id", "sheet_idx", "__chunk")
              .agg(F.max_by("__own", "row").alias("__last")))
    # The value carried into a chunk is the last value of the nearest earlier
    # chunk that has one.
    before = Window.partitionBy("file_id", "sheet_idx").orderBy("__chunk") \
        .rowsBetween(Window.unboundedPreceding, -1)
    keyed = chunks.withColumn("__in", F.last("__last", ignorenulls=True).over(before))
    out = filled.join(keyed.select("file_id", "sheet_idx", "__chunk", "__in"),
                      ["file_id", "sheet_idx", "__chunk"], "left")
    return out.withColumn("value", F.coalesce("__own", "__in")).drop("__chunk", "__own", "__in")
