"""Reading stored feeds and tables.

Each feed is one Parquet dataset named after the table under a base folder
(``<base>/<name>.parquet``).  Reports trust the declared schemas; loads check
each landed file against them first, so a delivery with a missing or retyped
column stops the load instead of being stored as NULL.
"""

from __future__ import annotations

from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from storelens.schemas import FEEDS, struct_of
from storelens.session import side_by_side


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a stored table; one with a declared schema is read with it, so no
    file is opened before the query runs."""
    path = table_path(base_dir, name)
    return spark.read.schema(struct_of(FEEDS[name])).parquet(path) if name in FEEDS else spark.read.parquet(path)


def read_landed(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read a feed to load it, after checking that every one of its files has
    all declared columns with their types.

    A column that one delivery lacks would read as NULL and be stored as such.
    Raises ``ValueError`` naming the files and columns."""
    declared, landed = struct_of(FEEDS[name]), read_table(spark, base_dir, name)

    def lacking(file: str) -> str:
        types = dict(spark.read.parquet(file).dtypes)
        wrong = [f"{f.name} {f.dataType.simpleString()} (found {types.get(f.name, 'none')})"
                 for f in declared if types.get(f.name) != f.dataType.simpleString()]
        return f"{file} lacks declared columns: {', '.join(wrong)}" if wrong else ""

    faults = list(filter(None, side_by_side(spark, [partial(lacking, unquote(file)) for file in landed.inputFiles()])))
    if faults:
        raise ValueError("; ".join(sorted(faults)))
    return landed


def read_feed_stream(spark: SparkSession, base_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """Read a feed folder as a file stream of Parquet deliveries.

    ``base_dir`` may hold other tables too: only files and folders named like
    the feed are picked up.  A file is read once across restarts when the query keeps a
    checkpoint.
    """
    reader = spark.readStream.schema(struct_of(FEEDS[name]))
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # A glob over the base folder matches single-file deliveries and
    # deliveries written as folders of part files alike.
    return reader.parquet(f"{base_dir.rstrip('/')}/{name}*.parquet")
