"""Keeping one row per key.

Feeds are re-delivered: the same key arrives again later with a larger
arrival number (``ingest_seq`` or ``review_id``).  The loaded state keeps the
first arrival; an upsert keeps the last.

Both are written as an aggregation with ``min_by``/``max_by``, not as a
``row_number`` window: the aggregation combines map-side, so a key holding a
third of all rows costs one small partial row per task instead of one huge
sorted partition.  Rows of fixed-width columns are picked column by column,
which Spark does by hashing; rows with text are picked as one struct, for
which it sorts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, DataType, DateType, DecimalType, NumericType, TimestampNTZType,
                               TimestampType)

_ROW = "__row"
_NULL_KEY = "__null_key"


def _fixed_width(kind: DataType) -> bool:
    return isinstance(kind, (NumericType, BooleanType, DateType, TimestampType, TimestampNTZType)) and not (
        isinstance(kind, DecimalType) and kind.precision > 18)


def _pick(df: DataFrame, key: Sequence[str], order: str | Column, first: bool,
          null_keys: str = "group") -> DataFrame:
    order_col = F.col(order) if isinstance(order, str) else order
    cols = df.columns
    pick = F.min_by if first else F.max_by
    group = [F.col(k) for k in key]
    if null_keys == "drop":
        cond = None
        for k in key:
            cond = F.col(k).isNotNull() if cond is None else cond & F.col(k).isNotNull()
        df = df.filter(cond)
    elif null_keys == "distinct":
        any_null = None
        for k in key:
            any_null = F.col(k).isNull() if any_null is None else any_null | F.col(k).isNull()
        # A key with a NULL part never conflicts: it becomes its own group.
        group.append(F.when(any_null, order_col).alias(_NULL_KEY))
    elif null_keys != "group":
        raise ValueError(null_keys)
    rest = [f for f in df.schema if f.name not in key]
    if isinstance(order, str) and all(_fixed_width(f.dataType) for f in rest):
        picked = df.groupBy(*group).agg(*[pick(f.name, order_col).alias(f.name) for f in rest])
        return picked.select(*cols)
    out = df.groupBy(*group).agg(pick(F.struct(*[F.col(c) for c in cols]), order_col).alias(_ROW))
    return out.select(f"{_ROW}.*")


def keep_first(df: DataFrame, key: Sequence[str], order: str | Column = "ingest_seq",
               null_keys: str = "group") -> DataFrame:
    """One row per key: the one with the smallest ``order``.

    ``null_keys``: ``group`` treats NULL as a value, ``distinct`` makes every
    row with a NULL key part its own key, ``drop`` removes such rows.
    ``order`` must be unique within a key for the result to be deterministic.
    """
    return _pick(df, key, order, True, null_keys)


def keep_latest(df: DataFrame, key: Sequence[str], order: str | Column = "ingest_seq",
                null_keys: str = "group") -> DataFrame:
    """One row per key: the one with the largest ``order`` (last arrival wins)."""
    return _pick(df, key, order, False, null_keys)


def loaded_state(feed: DataFrame, key: Sequence[str]) -> DataFrame:
    """A point-of-sale feed as the keyed table holds it: first arrival per key."""
    return keep_first(feed, key, "ingest_seq")


def loaded_reviews(reviews: DataFrame) -> DataFrame:
    """Guest reviews as stored: a re-delivery (same store, response time and
    comment) is dropped, keeping the smallest ``review_id``; reviews without a
    comment never collide."""
    return keep_first(reviews, ["pc_number", "response_datetime", "comment"], "review_id",
                      null_keys="distinct")
