"""Keyed aggregates over record logs: compaction, counts, offsets and sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def compact_latest(log: DataFrame, keys: Sequence[str] = ("topic", "partition"),
                   key: str = "key", order: str = "offset") -> DataFrame:
    """Log compaction: the last record per key; a null value (tombstone) deletes the key.

    A ``groupBy`` with ``max_by`` keeps one partial row per task and key, so a
    key holding a large share of the log does not gather in one task.
    """
    keys = list(keys)
    last = (log.where(F.col(key).isNotNull())
               .groupBy(*keys, key)
               .agg(F.max(order).alias(order),
                    F.max_by(F.col("value"), F.col(order)).alias("value")))
    return last.where(F.col("value").isNotNull())


def count_by(df: DataFrame, key: Column, name: str = "key") -> DataFrame:
    """Number of rows per value of ``key`` (nulls form one group)."""
    return df.groupBy(key.alias(name)).agg(F.count(F.lit(1)).alias("n"))


def end_offsets(*logs: DataFrame) -> DataFrame:
    """Next offset after the last record, per topic and partition, over the given logs."""
    parts = [lg.select("topic", "partition", "offset") for lg in logs]
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    return allp.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("end_offset"))


def next_offsets(ends: DataFrame, saved: DataFrame, consumer: str) -> DataFrame:
    """Upserted saved offsets of ``consumer`` after it read everything in ``ends``.

    Partitions with records take ``end_offset``; saved rows of partitions without
    records keep their value (null stays null).
    """
    mine = saved.where(F.col("consumer") == consumer).select(
        "topic", "partition", F.col("offset").alias("_saved"))
    merged = ends.join(mine, ["topic", "partition"], "full_outer")
    return merged.select(
        F.lit(consumer).alias("consumer"), "topic", "partition",
        F.when(F.col("end_offset").isNotNull(), F.col("end_offset"))
         .otherwise(F.col("_saved")).alias("offset"))


def upsert_offsets(saved: DataFrame, updates: DataFrame) -> DataFrame:
    """The saved-offset table with ``updates`` replacing rows of the same key."""
    k = ["consumer", "topic", "partition"]
    return saved.join(updates.select(*k), k, "left_anti").unionByName(updates.select(*k, "offset"))


def size_stats(log: DataFrame, by: Sequence[str] = ("topic",)) -> DataFrame:
    """Count, mean, min and max of value sizes in bytes; tombstones are not counted."""
    size = F.octet_length("value")
    return (log.where(F.col("value").isNotNull()).groupBy(*by)
               .agg(F.count(F.lit(1)).alias("records"), F.avg(size).alias("mean_bytes"),
                    F.min(size).alias("min_bytes"), F.max(size).alias("max_bytes")))


def partition_skew(log: DataFrame) -> DataFrame:
    """Records, distinct keys and the heaviest key's share per topic partition."""
    per_key = log.groupBy("topic", "partition", "key").agg(F.count(F.lit(1)).alias("_n"))
    # Most records first, then the smallest key by bytes.
    rank = F.when(F.col("key").isNotNull(), F.struct((-F.col("_n")).alias("n"), F.col("key").alias("k")))
    agg = (per_key.groupBy("topic", "partition")
                  .agg(F.sum("_n").alias("records"),
                       F.count("key").alias("distinct_keys"),
                       F.min_by(F.col("key"), rank).alias("_top"),
                       F.min(rank).alias("_best")))
    return agg.select("topic", "partition", "records", "distinct_keys",
                      F.col("_top").cast("string").alias("top_key"),
                      (-F.col("_best.n") / F.col("records")).alias("top_share"))
