"""Declared schemas of the landed feeds and of the tables the jobs build.

Money is DECIMAL(18,2) and shares or averages DECIMAL(18,6), so sums do not
depend on partition order.  Times carry no zone (TIMESTAMP_NTZ).  Every
schema is declared; nothing is inferred.
"""

from __future__ import annotations

from pyspark.sql.types import StructType

M = "DECIMAL(18,2)"
R = "DECIMAL(18,6)"

_FEED_HEAD = "ingest_seq BIGINT, file_id STRING, received_at TIMESTAMP_NTZ, store STRING, pc_number STRING, date DATE"

_CELLS = "file_id STRING, sheet_idx INT, sheet STRING, row INT, col INT, value STRING"

FEEDS: dict[str, str] = {
    "store_master": "pc_number STRING, store STRING, location STRING, ordinal INT, district STRING, opened_on DATE",
    "sales_day": (
        f"{_FEED_HEAD}, gross_sales {M}, net_sales {M}, dd_adjusted_no_markup {M}, pa_sales_tax {M}, "
        f"dd_discount {M}, guest_count BIGINT, avg_check {R}, gift_card_sales {M}, void_amount {M}, "
        f"refund {M}, void_qty BIGINT, cash_in {M}, paid_in {M}, paid_out {M}"
    ),
    "daypart_sales": f"{_FEED_HEAD}, daypart STRING, net_sales {M}, percent_sales {R}, check_count BIGINT, avg_check {R}",
    "tender_lines": f"{_FEED_HEAD}, tender_type STRING, detail_amount {M}",
    "labor_lines": (
        f"{_FEED_HEAD}, labor_position STRING, reg_hours {M}, ot_hours {M}, total_hours {M}, "
        f"reg_pay {M}, ot_pay {M}, total_pay {M}, percent_labor {R}"
    ),
    "order_type_sales": (
        f"{_FEED_HEAD}, order_type STRING, net_sales {M}, percent_sales {R}, guests BIGINT, "
        f"percent_guest {R}, avg_check {R}"
    ),
    "subcategory_sales": f"{_FEED_HEAD}, subcategory STRING, qty_sold BIGINT, net_sales {M}, percent_sales {R}",
    "drive_thru_times": (
        "file_id STRING, day DATE, store STRING, time_measure STRING, total_cars DOUBLE, menu_board DOUBLE, "
        "greet DOUBLE, menu_1 DOUBLE, greet_1 DOUBLE, menu_2 DOUBLE, greet_2 DOUBLE, service DOUBLE, "
        "lane_queue DOUBLE, lane_total DOUBLE, menu_all DOUBLE, greet_all DOUBLE"
    ),
    "guest_reviews": (
        "review_id BIGINT, report_date DATE, pc_number STRING, restaurant_address STRING, order_channel STRING, "
        "transaction_datetime TIMESTAMP_NTZ, response_datetime TIMESTAMP_NTZ, osat INT, ltr INT, "
        "accuracy STRING, comment STRING, created_at TIMESTAMP_NTZ"
    ),
    "survey_mail": (
        "message_id STRING, received_at TIMESTAMP_NTZ, sender STRING, subject STRING, file_name STRING, body STRING"
    ),
    "report_files": (
        "file_id STRING, file_name STRING, received_at TIMESTAMP_NTZ, sender STRING, subject STRING, "
        "n_bytes BIGINT, sheets ARRAY<STRING>, merges ARRAY<STRUCT<sheet_idx: INT, first_row: INT, "
        "last_row: INT, first_col: INT, last_col: INT>>"
    ),
    "sheet_cells": _CELLS,
    "timer_cells": _CELLS,
    "matrix_cells": _CELLS,
}

# Keys of the six point-of-sale feeds: (pc_number, date) plus the label column.
FEED_KEYS: dict[str, list[str]] = {
    "sales_day": ["pc_number", "date"],
    "daypart_sales": ["pc_number", "date", "daypart"],
    "tender_lines": ["pc_number", "date", "tender_type"],
    "labor_lines": ["pc_number", "date", "labor_position"],
    "order_type_sales": ["pc_number", "date", "order_type"],
    "subcategory_sales": ["pc_number", "date", "subcategory"],
}

# Key under which a re-delivered guest review is the same review.
REVIEW_KEY = ["pc_number", "response_datetime", "comment"]

# Reviews parsed from survey mail, as stored.
MAIL_REVIEWS = (
    "message_id STRING, review_pos INT, body_hash STRING, created_at TIMESTAMP_NTZ, report_date DATE, "
    "pc_number STRING, restaurant_address STRING, order_channel STRING, transaction_datetime TIMESTAMP_NTZ, "
    "response_datetime TIMESTAMP_NTZ, osat INT, ltr INT, accuracy STRING, comment STRING"
)


def struct_of(ddl: str) -> StructType:
    """Parse a DDL column list into a ``StructType``."""
    return StructType.fromDDL(ddl)


def columns_of(feed: str, columns: list[str]) -> StructType:
    """The declared schema of some columns of a feed."""
    declared = struct_of(FEEDS[feed])
    return StructType([declared[name] for name in columns])
