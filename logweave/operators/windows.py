"""Tumbling-window statistics over keyed readings.

All windows are epoch-aligned and half-open, ``[window_ms, window_ms + size)``.
Aggregates are plain ``groupBy`` aggregations, so Spark combines partial
results map-side before the shuffle and a hot key costs one partial row per
task and window rather than all of its rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.readings import INDOOR, OUTDOOR


def window_stats(counted: DataFrame, keys: Sequence[str] = ("topic", "sensor_id"),
                 value: str = "value", time: str = "t_ms") -> DataFrame:
    """Count, sum, mean, true min and max, last value and last time per key and window.

    The last value is the one with the largest time, ties going to the later
    record time, then higher partition, then higher offset.
    """
    keys = list(keys)
    order = F.struct(F.col(time), F.col("timestamp"), F.col("partition"), F.col("offset"))
    return (counted.groupBy(*keys, "window_ms")
                   .agg(F.count(F.lit(1)).alias("n"),
                        F.sum(value).alias("total"),
                        F.min(value).alias("min_value"),
                        F.max(value).alias("max_value"),
                        F.max_by(F.col(value), order).alias("last_value"),
                        F.max(time).alias("last_ms"))
                   .withColumn("mean", F.col("total") / F.col("n")))


def window_counts(counted: DataFrame, keys: Sequence[str] = ("topic", "sensor_id")) -> DataFrame:
    """Number of counted readings per key and window."""
    return counted.groupBy(*keys, "window_ms").agg(F.count(F.lit(1)).alias("n"))


def window_average(counted: DataFrame, keys: Sequence[str] = ("topic", "sensor_id"),
                   value: str = "value") -> DataFrame:
    """Count, total and mean per key and window."""
    return (counted.groupBy(*keys, "window_ms")
                   .agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
                   .withColumn("mean", F.col("total") / F.col("n")))


def closed_windows(stats: DataFrame, stream_end: DataFrame, size_ms: int,
                   grace_ms: int = 0, on: Sequence[str] = ("topic",)) -> DataFrame:
    """Keep windows whose end plus grace is at or before the stream end of their group.

    ``stream_end`` has one row per group (``on``) with ``topic_max_ms``; it is a
    handful of rows, one per topic, so it is broadcast.
    """
    return (stats.join(F.broadcast(stream_end), list(on))
                 .where(F.col("window_ms") + F.lit(size_ms + grace_ms) <= F.col("topic_max_ms"))
                 .drop("topic_max_ms"))


def window_changelog(counted: DataFrame, keys: Sequence[str] = ("topic", "sensor_id"),
                     value: str = "value",
                     order: Sequence[str] = ("timestamp", "partition", "offset")) -> DataFrame:
    """Every intermediate value of the window statistics, one row per counted reading.

    A window spans a few seconds of one key, so the window partition is small.
    """
    w = (Window.partitionBy(*keys, "window_ms").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return counted.withColumns({
        "n": F.count(F.lit(1)).over(w),
        "total": F.sum(value).over(w),
        "min_value": F.min(value).over(w),
        "max_value": F.max(value).over(w),
    }).withColumn("mean", F.col("total") / F.col("n"))


def tagged_by_side(stats: DataFrame) -> DataFrame:
    """Statistics of both topics as one output, tagged INTERNAL (indoor) or EXTERNAL (outdoor)."""
    side = F.when(F.col("topic") == INDOOR, F.lit("INTERNAL")).when(F.col("topic") == OUTDOOR, F.lit("EXTERNAL"))
    return stats.select(side.alias("source"), "sensor_id", "window_ms", "n", "mean", "min_value", "max_value", "last_ms")
