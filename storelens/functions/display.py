"""Display formats for reports that people read: dashboard cards and the
exported accounting sheet.

Each formatter turns a typed column into text with native expressions
(``format_number``, ``date_format``), and a NULL becomes ``'N/A'``.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.functions.columns import col_

MISSING = "N/A"


def _or_missing(value: Column, text: Column) -> Column:
    return F.when(value.isNull(), F.lit(MISSING)).otherwise(text)


def money_text(c: str | Column) -> Column:
    """'$1,234.56' (a negative amount reads '$-5.00')."""
    v = col_(c)
    return _or_missing(v, F.concat(F.lit("$"), F.format_number(v.cast("double"), 2)))


def count_text(c: str | Column) -> Column:
    """'12,345' for a whole count."""
    v = col_(c)
    return _or_missing(v, F.format_number(v.cast("double"), 0))


def percent_text(c: str | Column) -> Column:
    """'12.34%' for a value already in percent."""
    v = col_(c)
    return _or_missing(v, F.concat(F.format_string("%.2f", v.cast("double")), F.lit("%")))


def seconds_text(c: str | Column) -> Column:
    """'123 sec', rounded to whole seconds."""
    v = col_(c)
    return _or_missing(v, F.concat(F.format_string("%.0f", v.cast("double")), F.lit(" sec")))


def short_date_text(c: str | Column) -> Column:
    """'MM/dd/yy'."""
    v = col_(c)
    return _or_missing(v, F.date_format(v, "MM/dd/yy"))


def weekday_text(c: str | Column) -> Column:
    """English three-letter weekday name."""
    v = col_(c)
    return _or_missing(v, F.date_format(v, "EEE"))


FORMATS = {"money": money_text, "count": count_text, "percent": percent_text, "seconds": seconds_text,
           "date": short_date_text, "weekday": weekday_text}


def format_report(df: DataFrame, kinds: Mapping[str, str]) -> DataFrame:
    """Replace the listed columns by their display text (``kinds`` maps a
    column to one of ``FORMATS``); other columns pass through unchanged."""
    unknown = set(kinds.values()) - set(FORMATS)
    if unknown:
        raise ValueError(f"unknown formats: {sorted(unknown)}")
    return df.select(*[FORMATS[kinds[c]](c).alias(c) if c in kinds else F.col(c) for c in df.columns])
