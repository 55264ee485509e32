"""Period-to-date windows and the range join of facts to them.

Current periods end at ``as_of``: the trailing week (as_of-6..as_of) and the
month, quarter and year from their first day.  The previous period of the
week is the seven days before it; those of the month, quarter and year are
the whole previous calendar period.

Facts are tagged with the windows they fall in by exploding a filtered
array of at most eight window structs, then aggregated once per
(group, period): one scan and one shuffle however many periods and stores,
instead of a query per store and period.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIODS = ["week", "month", "quarter", "year"]


def period_bounds(as_of: Column) -> dict[str, tuple[Column, Column, Column, Column]]:
    """period -> (current start, current end, previous start, previous end)."""
    out = {"week": (F.date_sub(as_of, 6), as_of, F.date_sub(as_of, 13), F.date_sub(as_of, 7))}
    for name, months in (("month", 1), ("quarter", 3), ("year", 12)):
        start = F.trunc(as_of, name)
        out[name] = (start, as_of, F.add_months(start, -months), F.date_sub(start, 1))
    return out


def tag_periods(df: DataFrame, as_of: Column, date_col: str = "date",
                with_previous: bool = True) -> DataFrame:
    """Add ``period`` and ``previous`` (bool) columns; a row appears once per
    window it falls in and not at all if it falls in none."""
    d = F.col(date_col)
    # as_of is bound to a column once: every window bound below refers to
    # it, and each inline copy of a scalar subquery would run on its own.
    df = df.withColumn("__as_of", as_of)
    as_of = F.col("__as_of")
    windows = []
    for name, (lo, hi, plo, phi) in period_bounds(as_of).items():
        spans = [(False, lo, hi)] + ([(True, plo, phi)] if with_previous else [])
        for previous, a, b in spans:
            tag = F.struct(F.lit(name).alias("period"), F.lit(previous).alias("previous"))
            windows.append(F.when(d.between(a, b), tag))
    # The windows are tested outside any lambda and NULLs compacted away.
    hit = F.array_compact(F.array(*windows))
    earliest = F.add_months(F.trunc(as_of, "year"), -12 if with_previous else 0)
    return (df.filter(d >= F.least(earliest, F.date_sub(as_of, 13)))
            .withColumn("__w", F.explode(hit))
            .withColumn("period", F.col("__w.period"))
            .withColumn("previous", F.col("__w.previous"))
            .drop("__w", "__as_of"))


def per_period(df: DataFrame, as_of: Column, groups: Sequence[str],
               aggs: Callable[[Column], dict[str, Column]], date_col: str = "date",
               with_previous: bool = True, all_groups: DataFrame | None = None) -> DataFrame:
    """Aggregate per (groups, period).

    ``aggs(mask)`` returns named aggregate columns computed over rows where
    ``mask`` holds; it is called with the current-period mask and, when
    ``with_previous``, with the previous-period mask (names prefixed
    ``prev_``).  ``all_groups`` lists the groups that must appear for every
    period even with no rows."""
    tagged = tag_periods(df, as_of, date_col, with_previous)
    cols = [c.alias(n) for n, c in aggs(~F.col("previous")).items()]
    if with_previous:
        cols += [c.alias("prev_" + n) for n, c in aggs(F.col("previous")).items()]
    result = tagged.groupBy(*groups, "period").agg(*cols)
    if all_groups is not None:
        grid = all_groups.select(*groups).distinct().withColumn(
            "period", F.explode(F.array(*[F.lit(p) for p in PERIODS])))
        result = grid.join(result, [*groups, "period"], "left")
    return result


def join_periods(facts: DataFrame, periods: DataFrame, date_col: str = "date", start: str = "start", end: str = "end",
                 bin_days: int = 32) -> DataFrame:
    """Each row of ``facts`` with every row of ``periods`` whose days, both
    ends included, hold its date.  Periods may overlap, and there may be
    thousands; one without a start or end, or that ends before it starts,
    holds nothing.

    Periods are cut into bins of ``bin_days`` days, and facts meet them in the
    one bin that holds their date: an equal-key join, with one row per period
    and bin, however many facts there are."""
    def bin_of(day: Column) -> Column:
        return F.floor(F.unix_date(day) / bin_days)

    cut = (periods.filter(F.col(start) <= F.col(end))
           .withColumn("__bin", F.explode(F.sequence(bin_of(F.col(start)), bin_of(F.col(end))))))
    return (facts.withColumn("__bin", bin_of(F.col(date_col))).join(cut, "__bin")
            .filter(F.col(date_col).between(F.col(start), F.col(end))).drop("__bin"))


def running_totals(daily: DataFrame, group: str, sums: Sequence[str], previous: Sequence[str]) -> DataFrame:
    """Period-to-date sums as of every day of ``daily``, which has one row per
    ``group`` and calendar day without gaps.

    Returns a row per ``group``, ``as_of`` and ``period`` with the sums of
    ``sums`` over the current period, and those of ``previous`` over the
    previous one as ``prev_<name>``.  Running sums within each period and one
    total per whole period take the place of a window of days per date."""
    days = Window.partitionBy(group).orderBy("date")
    week = daily.select(
        group, F.col("date").alias("as_of"), F.lit("week").alias("period"),
        *[F.sum(c).over(days.rowsBetween(-6, 0)).alias(c) for c in sums],
        *[F.sum(c).over(days.rowsBetween(-13, -7)).alias(f"prev_{c}") for c in previous])
    starts = F.array(*[F.struct(F.lit(name).alias("period"), F.trunc("date", name).cast("date").alias("start"),
                                F.add_months(F.trunc("date", name), -months).alias("before"))
                       for name, months in (("month", 1), ("quarter", 3), ("year", 12))])
    tagged = daily.select("*", F.inline(starts))
    so_far = Window.partitionBy(group, "period", "start").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    current = tagged.select(group, F.col("date").alias("as_of"), "period", "before",
                            *[F.sum(c).over(so_far).alias(c) for c in sums])
    whole = tagged.groupBy(group, "period", F.col("start").alias("before")).agg(
        *[F.sum(c).alias(f"prev_{c}") for c in previous])
    return week.unionByName(current.join(whole, [group, "period", "before"], "left").drop("before"))
