"""Loading the named Parquet tables a job works on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    """Location of table ``name`` inside a folder of ``<name>.parquet`` tables."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(data_dir, name))


def spread_input(df: DataFrame, *keys: str) -> DataFrame:
    """Spread a scan that arrives in fewer splits than the cluster has cores.

    Parquet splits at row-group boundaries, so a file written as one large row
    group is read by one task.  When that happens the rows are hash-distributed
    on ``keys`` (a unique row identity, so the spread is even and a retried task
    gets the same rows without the sort a round-robin split needs) before the
    expensive per-row work such as JSON decoding.  A scan that already has
    enough splits is left alone, so large inputs pay nothing.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() >= cores:
        return df
    return df.repartition(cores, *keys) if keys else df.repartition(cores)


# Columns that identify one record of each log table.
LOG_IDENTITY = {"temperature_log": ("topic", "partition", "offset"),
                "quote_log": ("topic", "partition", "offset"),
                "line_log": ("line_id",)}


def load_log(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a record-log table, spreading it over the cluster when it is under-split."""
    return spread_input(load_table(spark, data_dir, name), *LOG_IDENTITY.get(name, ()))
