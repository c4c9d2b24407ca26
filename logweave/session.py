"""Session helpers: a configured SparkSession and the shared checkpoint folder."""

from __future__ import annotations

import re
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

# Settings every job here relies on: UTC wall clock, adaptive execution with
# skew-join splitting, and Arrow for the few pandas-backed operators.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "logweave",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings above plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs that cut lineage or keep streaming state write below it, so it must be
    a folder every executor can reach (HDFS, S3, a shared mount).  A local
    session that names none gets a folder below its SQL warehouse; on a cluster
    the setting is required, because a default there may be a local disk whose
    files other executors cannot read.
    """
    path = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        warehouse = spark.conf.get("spark.sql.warehouse.dir", "spark-warehouse")
        path = warehouse.rstrip("/") + "/_checkpoints"
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(path)
    return path.rstrip("/")


# Folders of the intermediate tables this process has written and not yet removed.
_TABLES: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()
_WRITTEN: set[str] = set()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` once as a Parquet table in the shared checkpoint folder and read it back.

    Used where one intermediate result feeds several branches of a plan (so it is
    not recomputed per branch) and to cut long lineage.  The table is written in
    one pass (an RDD checkpoint would compute its input twice), keeps column
    pruning and filter pushdown for the readers, and, unlike a local checkpoint,
    survives the loss of an executor.  ``discard`` removes one such table,
    ``discard_all`` every table this process still holds.
    """
    spark = df.sparkSession
    path = new_folder(spark, "tables")
    cleanup = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(cleanup, "false")
    spark.conf.set(cleanup, "true")  # once the table is stored, nothing needs the shuffle files behind it
    try:
        df.write.mode("errorifexists").parquet(path)
    finally:
        spark.conf.set(cleanup, before)
    # The schema is known, so the read needs no job to infer it and an empty table is fine.
    table = spark.read.schema(df.schema).parquet(path)
    _TABLES[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Remove a table that ``materialize`` returned, once nothing reads it any more."""
    path = _TABLES.pop(table, None)
    if path in _WRITTEN:
        _remove(table.sparkSession, path)


def discard_all(spark: SparkSession) -> None:
    """Remove every intermediate table and unnamed store of this process; call it when the results are stored."""
    for path in list(_WRITTEN):
        _remove(spark, path)


def _remove(spark: SparkSession, path: str) -> None:
    _WRITTEN.discard(path)
    delete_folder(spark, path)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself in this process."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)


def new_folder(spark: SparkSession, kind: str) -> str:
    """A new path below the checkpoint folder, for one run's output; ``discard_all`` removes it."""
    path = scratch_path(spark, kind, uuid.uuid4().hex)
    _WRITTEN.add(path)
    return path


def scratch_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared checkpoint folder for one job's own output."""
    return "/".join([checkpoint_dir(spark), *parts])
