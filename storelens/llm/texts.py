"""Reading document texts in tasks, and telling document rows apart."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType

KEY = "row_key"


def utf8(column: str = "text"):
    """A text column as its UTF-8 bytes, NULL read as empty.

    ``bytes.split``, ``strip`` and ``lower`` know ASCII white space and A-Z
    only, which is what the jobs of this package mean by words and letters.
    """
    return F.coalesce(F.col(column), F.lit("")).cast("binary").alias(column)


def _content(docs: DataFrame) -> list[Column]:
    """What a hash of whole rows reads.  Hashes pass over NULLs, so it is said
    of each column whether it is NULL."""
    values = [F.to_json(docs[f.name]) if isinstance(f.dataType, (ArrayType, MapType, StructType)) else docs[f.name]
              for f in docs.schema]
    return [part for value in values for part in (value.isNull(), value)]


def row_key(docs: DataFrame) -> Column:
    """128 bits of hash over all columns, as text: only rows equal in
    everything share it, however the rows are stored."""
    content = _content(docs)
    return F.concat_ws(" ", F.xxhash64(*content).cast("string"), F.xxhash64(F.lit(1), *content).cast("string"))


def own_id(docs: DataFrame) -> Column:
    """``doc_id``, or where it is missing a number from 2 ** 62 on, taken from
    the row's hash."""
    number = F.shiftrightunsigned(F.xxhash64(*_content(docs)), 2) + F.lit(1 << 62)
    return F.coalesce(docs["doc_id"].cast("long"), number)


def with_keys(docs: DataFrame) -> DataFrame:
    """``docs`` with their ``row_key``, and with numbers in place of missing ids."""
    return docs.withColumns({KEY: row_key(docs), "doc_id": own_id(docs)})


def with_decisions(docs: DataFrame, decisions: DataFrame) -> DataFrame:
    """Join whole document rows to ``decisions`` (a row per ``row_key``).

    The document travels as one struct ``doc``, so columns of equal names on
    both sides cannot clash.
    """
    rows = docs.select(F.struct(*[docs[c] for c in docs.columns]).alias("doc"), row_key(docs).alias(KEY))
    return rows.join(decisions, KEY)
