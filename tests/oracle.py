"""Compare a Spark job with its reference SQL run by DuckDB."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["store_master", "sales_day", "daypart_sales", "tender_lines", "labor_lines", "order_type_sales",
          "subcategory_sales", "drive_thru_times", "guest_reviews", "survey_mail", "report_files",
          "sheet_cells"]


def duck(base_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(base_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int, decimal.Decimal)):
        return round(float(v), 6)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e9 else float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(records):
    out = [tuple(norm(x) for x in r) for r in records]
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def compare(spark_df, con, sql):
    """Assert same column names and the same multiset of normalized rows."""
    cur = con.execute(sql)
    duck_cols = [d[0] for d in cur.description]
    expected = rows_of(cur.fetchall())
    assert spark_df.columns == duck_cols, (spark_df.columns, duck_cols)
    got = rows_of(spark_df.collect())
    assert len(got) == len(expected), (len(got), len(expected))
    for g, e in zip(got, expected):
        assert g == e, (g, e)
