"""Spark session helpers.

``build_session`` is a convenience for command-line runs and tests; jobs never
create sessions themselves, they take the one they are given.
"""

from __future__ import annotations

import tempfile
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}


def build_session(master: str = "local[*]", shuffle_partitions: int = 8,
                  app_name: str = "storelens", extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and staged tables.

    The cluster names it in ``spark.checkpoint.dir``.  Only a local-mode
    session without that setting gets a fresh private folder, which is then
    recorded on the session so later calls agree.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master
    if not master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir must name a shared folder on a cluster")
    folder = tempfile.mkdtemp(prefix="storelens-ckpt-")
    spark.conf.set("spark.checkpoint.dir", folder)
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, unique sub-folder of the checkpoint folder for one run."""
    import uuid

    return f"{checkpoint_dir(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once, write it as a Parquet table in a new folder under
    the session's shared checkpoint folder and return that table.

    For intermediates that a plan reads several times (the distinct
    spellings of a text column, the de-duplicated cells of a sheet): every
    later use reads the written table instead of re-deriving it, and a lost
    executor does not send the job back to the source scan.  The folder is
    removed when the session's JVM ends.

    A written table rather than ``DataFrame.checkpoint``: the latter computes
    the plan twice (once to count, once to save) unless it is also cached, and
    stores rows instead of columns."""
    spark = df.sparkSession
    path = fresh_dir(spark, "materialized")
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).deleteOnExit(folder)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def side_by_side(spark: SparkSession, jobs: Iterable[Callable[[], Result]], at_once: int = 8) -> list[Result]:
    """Run functions that start Spark jobs independent of each other at the
    same time, and return their results in order.  Small jobs then share the
    cluster instead of each waiting for the last task of the one before."""
    in_thread = inheritable_thread_target(spark)
    with ThreadPoolExecutor(at_once) as pool:
        return [started.result() for started in [pool.submit(in_thread(job)) for job in jobs]]
