"""Drive-thru timer rows: conform, de-duplicate and report speed.

Flat timer rows carry the store as text (``'100001  Name'``; sometimes blank
or ``Total``) and whole seconds written as reals.  The keyed table holds one
row per (day, store number, time measure).  Bulk re-exports repeat keys, so
the kept row is the smallest by (file_id, measures) with NULL first, picked
with ``min`` over a struct: a map-side-combined aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions import rules
from storelens.functions.columns import first_positive, leading_digits_long, percent_change
from storelens.operators.calendar import max_of
from storelens.operators.periods import per_period
from storelens.session import materialize

MEASURES = ["total_cars", "menu_all", "greet_all", "service", "lane_queue", "lane_total"]
TIMES = ["menu_all", "greet_all", "service", "lane_queue", "lane_total"]


def derive_first_positive(df: DataFrame) -> DataFrame:
    """menu_all and greet_all: first positive of board and lane 1 (lane 2 ignored)."""
    return (df.withColumn("menu_all", first_positive("menu_board", "menu_1"))
            .withColumn("greet_all", first_positive("greet", "greet_1")))


def conform_drive_thru(rows: DataFrame) -> DataFrame:
    """Flat timer rows to the keyed table's columns: store number from the
    leading digits of the store text (rows without them or without a time
    measure are dropped) and measures truncated to BIGINT, NULL kept."""
    store_pc = leading_digits_long("store")
    out = rows.select("file_id", "day", store_pc.alias("store_pc"), "time_measure",
                      *[F.col(m).try_cast("bigint").alias(m) for m in MEASURES])
    return out.filter(F.col("store_pc").isNotNull() & F.col("time_measure").isNotNull())


def dedup_drive_thru(conformed: DataFrame) -> DataFrame:
    """One row per (day, store_pc, time_measure): smallest file_id, then
    smallest measures in order, NULL first.  Exact repeats count once."""
    key = ["day", "store_pc", "time_measure"]
    best = F.min(F.struct("file_id", *MEASURES)).alias("b")
    return conformed.groupBy(*key).agg(best).select(*key, *[F.col(f"b.{m}").alias(m) for m in MEASURES])


def weighted(x: str, mask: Column | None = None) -> tuple[Column, Column]:
    """(sum of x * cars over rows with x, sum of cars over all rows)."""
    cars = F.col("total_cars")
    val = F.col(x) * cars
    if mask is not None:
        val, cars = F.when(mask, val), F.when(mask, cars)
    return F.sum(val), F.sum(cars)


def weighted_mean(x: str, mask: Column | None = None) -> Column:
    """Car-weighted mean; rows with a NULL time still count in the weights,
    which lowers the mean, as the source dashboard does.  NULL unless the
    weights sum above 0."""
    num, den = weighted(x, mask)
    return F.when(den > 0, F.coalesce(num, F.lit(0)).cast("double") / den.cast("double"))


def drive_thru_summary(keyed: DataFrame, by: list[str]) -> DataFrame:
    return keyed.groupBy(*by).agg(
        F.coalesce(F.sum("total_cars"), F.lit(0)).cast("bigint").alias("total_cars"),
        *[weighted_mean(x).alias(x) for x in TIMES])


def drive_thru_store_averages(keyed: DataFrame) -> DataFrame:
    return keyed.groupBy("store_pc").agg(
        F.avg("service").cast("double").alias("avg_service"),
        F.avg("lane_total").cast("double").alias("avg_lane_total"),
        F.count(F.lit(1)).alias("rows"))


def drive_thru_scorecard(conformed: DataFrame) -> DataFrame:
    """Cars and car-weighted service and lane times per store for week, month,
    quarter and year to date against the previous period, with % change.

    The figures are those of the keyed rows; the last day and the stores are
    the same in the conformed rows, which are cheaper to read."""
    as_of = max_of(conformed, "day")

    def aggs(m: Column) -> dict[str, Column]:
        return {"cars": F.coalesce(F.sum(F.when(m, F.col("total_cars"))), F.lit(0)).cast("bigint"),
                "service": weighted_mean("service", m),
                "lane_total": weighted_mean("lane_total", m)}

    res = per_period(dedup_drive_thru(conformed).select("day", "store_pc", *MEASURES), as_of, ["store_pc"], aggs, date_col="day",
                     all_groups=conformed)
    z = F.lit(0).cast("bigint")
    cars, prev_cars = F.coalesce("cars", z), F.coalesce("prev_cars", z)
    return res.select(
        "store_pc", "period", cars.alias("cars"), prev_cars.alias("prev_cars"),
        percent_change(cars, prev_cars).alias("cars_change"),
        "service", "prev_service", percent_change("service", "prev_service").alias("service_change"),
        "lane_total", "prev_lane_total", percent_change("lane_total", "prev_lane_total").alias("lane_total_change"))


PREFERRED_SHEET = "Paginated Summary Multi Store R"
FLAT_MEASURES = [c for _, c in rules.DRIVE_THRU_HEADERS]


def drive_thru_sheets(cells: DataFrame) -> DataFrame:
    """Drive-thru timer workbooks (long cell form) to flat timer rows.

    Per file: the preferred summary sheet, else the first sheet; the business
    day is the first 'Day: MM/DD/YYYY' in column-major order; the header row
    is the first row holding 'Time Measure', and the ten timing columns are
    found by their exact header text.  Store names are filled down the
    store column (rows above the first store are dropped); rows without a
    time measure are skipped; menu_all and greet_all take the first
    positive of board and lane 1."""
    from storelens.functions.columns import parse_number, strip_ws
    from storelens.operators.grid import distinct_cells, fill_down, locate_header

    c = distinct_cells(cells)
    sheets = c.groupBy("file_id").agg(F.min(F.struct((F.col("sheet") != PREFERRED_SHEET).alias("other"),
                                                     F.col("sheet_idx"))).alias("s"))
    # The chosen sheet's cells feed the day, header, store and value steps;
    # they are computed once and checkpointed.
    c = materialize(c.join(sheets.select("file_id", F.col("s.sheet_idx").alias("sheet_idx")), ["file_id", "sheet_idx"]))
    day_text = F.regexp_extract("value", r"Day:\s*(\d{1,2}/\d{1,2}/\d{4})", 1)
    days = (c.filter(day_text != "")
            .groupBy("file_id").agg(F.min_by(day_text, F.struct("col", "row")).alias("d"))
            .select("file_id", F.try_to_date("d", "M/d/yyyy").alias("day")))
    header = locate_header(c, strip_ws("value") == "Time Measure", None)
    hc = c.join(header, ["file_id", "sheet_idx"])
    names = [("Store", "store"), ("Time Measure", "time_measure")] + rules.DRIVE_THRU_HEADERS
    # One trim and one map lookup per cell: Spark may evaluate this below the
    # header-row filter, on every cell, so it must stay cheap.
    lookup = F.create_map(*[F.lit(x) for pair in names for x in pair])
    name_expr = F.try_element_at(lookup, F.coalesce(strip_ws("value"), F.lit("")))
    fields = (hc.filter(F.col("row") == F.col("header_row"))
              .select("file_id", "sheet_idx", "col", name_expr.alias("field"))
              .filter(F.col("field").isNotNull()))
    body = hc.filter(F.col("row") > F.col("header_row")).select("file_id", "sheet_idx", "sheet", "row", "col", "value")
    store_col = fields.filter(F.col("field") == "store").select("file_id", "sheet_idx", F.col("col").alias("sc"))
    store_cells = (body.join(store_col, ["file_id", "sheet_idx"]).filter(F.col("col") == F.col("sc")).drop("sc"))
    # Every data row needs a store cell to carry the name into, present or not.
    rows = body.select("file_id", "sheet_idx", "sheet", "row").distinct()
    rows = rows.join(store_col, ["file_id", "sheet_idx"]).withColumn("col", F.col("sc")).drop("sc")
    rows = rows.join(store_cells.select("file_id", "sheet_idx", "row", "value"), ["file_id", "sheet_idx", "row"], "left")
    stores = fill_down(rows.withColumn("col", F.lit(0)), 0).select("file_id", "sheet_idx", "row",
                                                                   F.col("value").alias("store"))
    vals = body.join(fields, ["file_id", "sheet_idx", "col"])
    wide = vals.groupBy("file_id", "sheet_idx", "row").agg(
        F.max(F.when(F.col("field") == "time_measure", F.col("value"))).alias("time_measure"),
        *[F.max(F.when(F.col("field") == f, F.col("value"))).alias(f) for f in FLAT_MEASURES])
    out = (wide.join(stores, ["file_id", "sheet_idx", "row"])
           .filter(F.col("store").isNotNull() & (strip_ws("time_measure") != ""))
           .join(days, "file_id", "left"))
    out = out.select("file_id", "day", "store", strip_ws("time_measure").alias("time_measure"),
                     *[parse_number(F.col(f), "double").alias(f) for f in FLAT_MEASURES])
    return derive_first_positive(out)
