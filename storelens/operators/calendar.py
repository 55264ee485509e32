"""Calendars: date ranges, gaps and per-store day grids.

Range ends (``min``/``max`` of a column) are one-row aggregates used as
scalar subqueries: Spark runs them once and inlines the value, so no cross
join and no driver round trip is needed.  Day spines come from
``explode(sequence(lo, hi))`` and are bounded by the calendar span, not by
the data volume.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bounds(df: DataFrame, col: str = "date") -> tuple[Column, Column]:
    """(min, max) of a column as scalar-subquery columns."""
    agg = df.agg(F.struct(F.min(col).alias("lo"), F.max(col).alias("hi")).alias("b"))
    b = agg.scalar()
    return b.getField("lo"), b.getField("hi")


def max_of(df: DataFrame, col: str = "date") -> Column:
    """max(col) of a DataFrame as a scalar-subquery column."""
    return df.agg(F.max(col)).scalar()


def explode_days(df: DataFrame, keep: Sequence[str], lo: Column, hi: Column, name: str = "date") -> DataFrame:
    """Each row of ``df`` (its ``keep`` columns) once per day from ``lo`` to
    ``hi``; no rows when either is NULL or lo > hi.

    The ends are bound to columns before use, so a scalar-subquery end runs
    once instead of once per reference."""
    ends = df.select(*keep, lo.alias("__lo"), hi.alias("__hi"))
    days = F.when(F.col("__lo") <= F.col("__hi"), F.sequence("__lo", "__hi"))
    return ends.select(*keep, F.explode(days).alias(name))


def day_spine(df: DataFrame, lo: Column, hi: Column, name: str = "date") -> DataFrame:
    """One row per day from ``lo`` to ``hi``; empty when either is NULL or lo > hi."""
    return explode_days(df.sparkSession.range(1), [], lo, hi, name)


def missing_dates(df: DataFrame, col: str = "date") -> DataFrame:
    """Calendar days between the first and last date of ``df`` with no row."""
    lo, hi = bounds(df, col)
    present = df.select(F.col(col).alias("date")).distinct()
    return day_spine(df, lo, hi).join(present, "date", "left_anti")


def calendar_coverage(df: DataFrame, days: int = 7, store: str = "pc_number") -> DataFrame:
    """Distinct stores reporting on each of the last ``days`` days of data, zeros included."""
    hi = max_of(df, "date")
    lo = F.date_sub(hi, days - 1)
    counts = (df.filter(F.col("date") >= lo)
              .groupBy("date").agg(F.count_distinct(store).alias("stores")))
    spine = day_spine(df, lo, hi)
    return (spine.join(counts, "date", "left")
            .select("date", F.coalesce("stores", F.lit(0)).cast("bigint").alias("stores")))


def store_day_grid(df: DataFrame, store: str = "pc_number", lo: Column | None = None,
                   hi: Column | None = None) -> DataFrame:
    """Every (store present in ``df``, day from lo to hi) pair.

    Built per store by ``explode(sequence)``; its size is the grid itself, so
    nothing is broadcast or collected."""
    if lo is None or hi is None:
        lo, hi = bounds(df, "date")
    return explode_days(df.select(store).distinct(), [store], lo, hi)


def fill_missing_days(reduced: DataFrame, measures: list[str], store: str = "pc_number") -> DataFrame:
    """A row for every store present and every calendar day of the data span.

    Existing rows keep their measures (NULL stays NULL) with ``filled`` false;
    absent pairs get zero measures and ``filled`` true."""
    grid = store_day_grid(reduced, store)
    have = reduced.select(store, "date", *measures, F.lit(False).alias("filled"))
    joined = grid.join(have, [store, "date"], "left")
    out = [store, "date"]
    for m in measures:
        dtype = dict(reduced.dtypes)[m]
        out.append(F.when(F.col("filled").isNull(), F.lit(0).cast(dtype)).otherwise(F.col(m)).alias(m))
    out.append(F.coalesce(F.col("filled"), F.lit(True)).alias("filled"))
    return joined.select(*out)
