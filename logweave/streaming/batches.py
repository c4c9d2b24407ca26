"""Tables that a streaming query extends by one partition per micro-batch.

A batch that is delivered again replaces its own partition, so it counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def replace_partitions(rows: DataFrame, folder: str, by: str) -> None:
    """Write rows to a partitioned table; partitions that they don't touch stay as they are."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(folder))


def write_batch(rows: DataFrame, folder: str, batch_id: int) -> None:
    replace_partitions(rows.withColumn("batch_id", F.lit(batch_id).cast("long")), folder, "batch_id")
