"""Column expressions shared by the jobs.

All of these build native Spark ``Column`` expressions, so they stay inside
whole-stage code generation.  The one exception is ``nfkc``, a vectorised
pandas UDF, because Spark has no Unicode normalisation function; callers
apply it to distinct values only.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from storelens.functions import rules


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


# --- text -----------------------------------------------------------------

@F.pandas_udf(StringType())
def nfkc(s: pd.Series) -> pd.Series:
    """Unicode NFKC normal form of each value; NULL stays NULL."""
    return s.map(lambda v: unicodedata.normalize("NFKC", v) if isinstance(v, str) else v)


def strip_ws(c: str | Column) -> Column:
    """Trim every kind of white space (``trim`` leaves tabs and NBSP)."""
    return F.regexp_replace(col_(c), r"^[\s\u00a0]+|[\s\u00a0]+$", "")


def normalize_text(c: str | Column, unicode_normalize: bool = True) -> Column:
    """NULL to '', NFKC, non-breaking spaces and hyphens made plain, stripped.

    Pure ASCII text is already in NFKC form; callers pass
    ``unicode_normalize=False`` for it (see ``is_ascii``) so that only other
    text goes through the Python normaliser."""
    v = F.coalesce(col_(c), F.lit(""))
    if unicode_normalize:
        v = nfkc(v)
    v = F.translate(v, "\u00a0\u2010\u2011", " --")
    return strip_ws(v)


def is_ascii(c: str | Column) -> Column:
    """True for NULL or text made only of ASCII characters."""
    return F.coalesce(col_(c), F.lit("")).rlike(r"^[\x00-\x7F]*$")


def location_key(c: str | Column, unicode_normalize: bool = True) -> Column:
    """Matching key of a store location: normalized, lower-case, no '.' or ',',
    white space collapsed."""
    v = F.lower(normalize_text(c, unicode_normalize))
    v = F.regexp_replace(v, r"[.,]", "")
    return F.trim(F.regexp_replace(v, r"\s+", " "))


def name_key(c: str | Column) -> Column:
    """Matching key of a store name: lower case with everything but letters
    and digits removed, so 'Harlow Creek', 'HARLOW CREEK', 'HarlowCreek' and
    a space-padded copy share one key."""
    return F.regexp_replace(F.lower(col_(c)), r"[^\p{L}\p{N}]", "")


def matches_any(c: str | Column, patterns: Iterable[str], negate: bool = False) -> Column:
    """Case-insensitive search of a label by SQL LIKE patterns ('%' any
    text); with ``negate`` the labels matching none.  NULL labels match
    nothing, also when negated."""
    v = col_(c)
    hit = F.lit(False)
    for p in patterns:
        hit = hit | v.ilike(p)
    return F.when(v.isNotNull(), ~hit if negate else hit).otherwise(F.lit(False))


def leading_pc(c: str | Column, digits: int = 6) -> Column:
    """Store number written at the start of a label (``'100001 - 1 Oak St'``)."""
    return F.nullif(F.regexp_extract(strip_ws(col_(c)), rf"^(\d{{{digits}}})", 1), F.lit(""))


def leading_digits_long(c: str | Column) -> Column:
    """The leading run of digits of a label as BIGINT, NULL if there is none."""
    digits = F.regexp_extract(F.coalesce(col_(c), F.lit("")), r"^(\d+)", 1)
    return F.when(digits != "", digits.try_cast("decimal(38,0)").cast("bigint"))


def is_blank(c: str | Column) -> Column:
    return F.coalesce(strip_ws(col_(c)) == "", F.lit(True))


def clean_file_name(c: str | Column) -> Column:
    """Safe file name: long dashes to '-', only letters, digits, space and
    '._-' kept; empty becomes 'attachment'."""
    v = F.translate(F.coalesce(col_(c), F.lit("")), "\u2013\u2014", "--")
    v = F.trim(F.regexp_replace(v, r"[^\p{L}\p{N} ._-]", ""))
    return F.when(v == "", F.lit("attachment")).otherwise(v)


# --- numbers --------------------------------------------------------------

def parse_number(c: str | Column, dtype: str = "decimal(18,2)") -> Column:
    """Report cell to number: keep only digits, '.' and '-'; empty or
    unparsable gives NULL (so '(5.00)' reads as 5 and '--' as NULL)."""
    kept = F.regexp_replace(col_(c), r"[^0-9.\-]", "")
    return kept.try_cast("decimal(38,10)").try_cast(dtype)


def parse_share(c: str | Column, dtype: str = "decimal(18,6)") -> Column:
    """Like ``parse_number``; a cell written with '%' is divided by 100."""
    raw = col_(c)
    n = parse_number(raw, "decimal(38,10)")
    n = F.when(raw.contains("%"), n / F.lit(100)).otherwise(n)
    return n.try_cast(dtype)


def parse_plain_number(c: str | Column, dtype: str = "decimal(18,2)") -> Column:
    """Summary sheet values: '$' and ',' removed, then a plain cast; anything
    else is NULL."""
    v = F.regexp_replace(strip_ws(col_(c)), r"[$,]", "")
    return v.try_cast("decimal(38,10)").try_cast(dtype)


def parse_currency(c: str | Column, dtype: str = "decimal(18,2)") -> Column:
    """Currency cell: '$' and ',' removed; blank, dash or unparsable is 0."""
    v = F.regexp_replace(strip_ws(col_(c)), r"[$,]", "")
    return F.coalesce(v.try_cast("decimal(38,10)"), F.lit(0)).try_cast(dtype)


# --- labels ---------------------------------------------------------------

def first_match(c: Column, rules_: Iterable[tuple[str, str]], kind: str,
                default: Column | None = None) -> Column:
    """Ordered label rules as a ``when`` chain; the first matching rule wins.

    ``kind`` is ``exact``, ``prefix``, ``contains`` or ``ilike`` (patterns may
    then be lists)."""
    expr = None
    for pattern, value in rules_:
        patterns = pattern if isinstance(pattern, list) else [pattern]
        cond = None
        for p in patterns:
            if kind == "exact":
                one = c == F.lit(p)
            elif kind == "prefix":
                one = c.startswith(p)
            elif kind == "contains":
                one = c.contains(p)
            elif kind == "ilike":
                one = c.ilike(p)
            else:
                raise ValueError(kind)
            cond = one if cond is None else (cond | one)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    if default is not None:
        expr = expr.otherwise(default)
    return expr


def tender_category(c: str | Column) -> Column:
    """Accounting report category of a raw tender label, or NULL."""
    return first_match(col_(c), [(pats, cat) for cat, pats in rules.TENDER_CATEGORIES], "ilike")


def tender_sheet_label(c: str | Column) -> Column:
    """Tender label as the sales loader writes it; unmatched labels pass."""
    return first_match(F.lower(col_(c)), rules.TENDER_SHEET_LABELS, "contains", default=col_(c))


def tender_dashboard_label(c: str | Column) -> Column:
    """Lower-cased tender label with the ledger-code renames applied."""
    low = F.lower(col_(c))
    return first_match(low, rules.TENDER_DASHBOARD_RENAMES, "exact", default=low)


def tender_summed_column(c: str | Column) -> Column:
    """Summed-report column of a tender label, or NULL."""
    return first_match(F.lower(F.trim(col_(c))), rules.TENDER_SUMMED_ALIASES, "exact")


def report_type(file_name: str | Column) -> Column:
    """Report type from the landed file name, or NULL."""
    name = col_(file_name)
    typed = first_match(name, [(t, t) for t, _ in rules.REPORT_TYPES], "contains")
    return typed.when(name.startswith(rules.MATRIX_EXPORT_PREFIX), F.lit(rules.MATRIX_EXPORT))


def is_total_label(c: str | Column) -> Column:
    """Trimmed lower-case label starts with 'total' or is a grand/store/overall total."""
    low = F.lower(strip_ws(col_(c)))
    return low.startswith("total") | low.isin("grand total", "store total", "overall total")


# --- dates ----------------------------------------------------------------

def business_date_from_name(file_name: str | Column) -> Column:
    """First ISO date in a file name, else an MM-DD-YYYY date in it."""
    name = col_(file_name)
    iso = F.regexp_extract(name, r"(\d{4}-\d{2}-\d{2})", 1)
    us = F.regexp_extract(name, r"(\d{2}-\d{2}-\d{4})", 1)
    return F.coalesce(
        F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd")),
        F.when(us != "", F.try_to_date(us, "MM-dd-yyyy")),
    )


def iso_date_in(text: str | Column) -> Column:
    """First ISO date in a text, or NULL."""
    iso = F.regexp_extract(col_(text), r"(\d{4}-\d{2}-\d{2})", 1)
    return F.when(iso != "", F.try_to_date(iso, "yyyy-MM-dd"))


def landed_business_date(file_name: str | Column, received_at: str | Column) -> Column:
    """Business date of a landed file: the first ISO date in its name, else
    the yyyyMMdd that the name starts with, else the day before it arrived."""
    stamp = F.regexp_extract(col_(file_name), r"^(\d{8})", 1)
    return F.coalesce(iso_date_in(file_name), F.when(stamp != "", F.try_to_date(stamp, "yyyyMMdd")),
                      F.date_sub(F.to_date(col_(received_at)), 1))


def parse_datetime(c: str | Column) -> Column:
    """Survey times such as '3/1/25 8:05 AM', or NULL."""
    v = strip_ws(col_(c))
    return F.coalesce(
        F.try_to_timestamp(v, F.lit("M/d/yy h:mm a")),
        F.try_to_timestamp(v, F.lit("M/d/yyyy h:mm a")),
    ).cast("timestamp_ntz")


def parse_day(c: str | Column) -> Column:
    """Dates written M/d/yy, M/d/yyyy or ISO, or NULL."""
    v = strip_ws(col_(c))
    return F.coalesce(F.try_to_date(v, "M/d/yyyy"), F.try_to_date(v, "M/d/yy"),
                      F.try_to_date(v, "yyyy-MM-dd"))


def weekday_name(c: str | Column) -> Column:
    """English three-letter weekday name."""
    return F.date_format(col_(c), "EEE")


# --- scores ---------------------------------------------------------------

def osat_band(c: str | Column) -> Column:
    v = col_(c)
    return F.when(v >= 4, "high").when(v == 3, "neutral").when(v.isNotNull(), "low")


def ltr_band(c: str | Column) -> Column:
    v = col_(c)
    return F.when(v >= 7, "high").when(v >= 4, "medium").when(v.isNotNull(), "low")


def nps_group(c: str | Column) -> Column:
    v = col_(c)
    return F.when(v >= 9, "promoter").when(v >= 7, "passive").when(v.isNotNull(), "detractor")


def first_positive(a: str | Column, b: str | Column) -> Column:
    """First value above zero, else NULL (drive-thru board, then lane 1)."""
    return F.coalesce(F.when(col_(a) > 0, col_(a)), F.when(col_(b) > 0, col_(b)))


def percent_change(cur: str | Column, prev: str | Column) -> Column:
    """100 * (cur - prev) / prev; NULL for NULL input or prev = 0."""
    c, p = col_(cur).cast("double"), col_(prev).cast("double")
    return F.when(p != 0, F.lit(100.0) * (c - p) / p)


def percent_of(a: str | Column, b: str | Column) -> Column:
    """100 * a / b, NULL unless b > 0."""
    return F.when(col_(b) > 0, F.lit(100.0) * col_(a).cast("double") / col_(b).cast("double"))
