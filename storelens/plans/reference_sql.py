"""Reference SQL of the reports, written independently in DuckDB's dialect.

Each ``sql/<query>.sql`` file states what one job returns over the stored
tables, registered as views under their own names.  The test suite runs it
beside the Spark job and compares the results; it is never used to compute
a report.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")


def reference_sql(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def available() -> dict[str, str]:
    """Every query that has reference SQL, by name."""
    return {p.stem: p.read_text() for p in sorted(SQL_DIR.glob("*.sql"))}
