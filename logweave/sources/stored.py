"""Stored tables that jobs replace: a store keeps versions, and new ones become visible together.

A job that changes several tables, such as users and the outcome of each request,
writes them in a new folder and then adds one row to the store's list of versions.
Readers find the latest listed folder of a table, so they never see a half-written
change, and a job that is stopped and run again leaves the store as one run would.
A store has one writer at a time.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.session import new_folder
from logweave.sources.tables import load_table
from logweave.streaming.sinks import read_if_exists


def store_tables(spark: SparkSession, tables: Mapping[str, DataFrame], store: str | None = None,
                 partition_by: Sequence[str] = ()) -> dict[str, DataFrame]:
    """Write the next version of each table and return them as stored.

    Without a ``store`` they go to a new one below the checkpoint folder, which
    ``discard_all`` removes.  Earlier versions stay, so a table may be computed
    from its own last version.
    """
    store = store or new_folder(spark, "stores")
    folder, stored = uuid.uuid4().hex, {}
    for name, table in tables.items():
        path = f"{store}/{folder}/{name}"
        table.write.partitionBy(*partition_by).parquet(path)
        stored[name] = spark.read.schema(table.schema).parquet(path)
    versions = read_if_exists(spark, f"{store}/versions")
    last = versions.agg(F.max("version")).first()[0] if versions is not None else 0
    row = spark.range(0, 1, 1, 1).select(F.lit(last + 1).cast("long").alias("version"), F.lit(folder).alias("folder"),
                                         F.lit(list(tables)).alias("tables"))
    row.write.mode("append").parquet(f"{store}/versions")
    return stored


def read_stored(spark: SparkSession, store: str, name: str) -> DataFrame | None:
    """The latest version of a table, or None if the store has none."""
    versions = read_if_exists(spark, f"{store}/versions")
    if versions is None:
        return None
    last = versions.where(F.array_contains("tables", name)).orderBy(F.desc("version")).first()
    return spark.read.parquet(f"{store}/{last.folder}/{name}") if last else None


def latest_table(spark: SparkSession, data_dir: str, name: str, store: str | None) -> DataFrame:
    """The table as ``store`` last kept it, else the one of ``data_dir``."""
    stored = read_stored(spark, store, name) if store else None
    return load_table(spark, data_dir, name) if stored is None else stored
