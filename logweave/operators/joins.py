"""Joins: the time-bounded interval join and key-based relational joins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def interval_join(left: DataFrame, right: DataFrame, keys: Sequence[str], left_time: str,
                  right_time: str, within_ms: int) -> DataFrame:
    """Inner join of rows with equal ``keys`` whose times differ by at most ``within_ms``.

    Spark has no range-join strategy for batch plans, and an equi join on the key
    alone compares every pair of a key.  Time is cut into buckets twice the
    tolerance wide; each left row sits in its own bucket and each right row is
    copied to the buckets of ``t - within`` and ``t + within`` (two, or one when
    they coincide), so every left row within the tolerance shares exactly one
    bucket with it.  The join runs on (keys, bucket) and the exact bound is
    tested afterwards: each matching pair is produced once, a hot key is spread
    over its buckets, and the right side is shuffled at most twice.
    """
    keys = list(keys)
    w = F.lit(int(within_ms)).cast("long")
    width = F.lit(max(2 * int(within_ms), 1)).cast("long")
    lb = left.withColumn("_bucket", F.floor(F.col(left_time) / width))
    rt = F.col(right_time)
    rb = right.withColumn("_bucket", F.explode(F.array_distinct(F.array(F.floor((rt - w) / width),
                                                                      F.floor((rt + w) / width)))))
    joined = lb.join(rb, [*keys, "_bucket"], "inner")
    return joined.where(F.abs(F.col(left_time) - F.col(right_time)) <= w).drop("_bucket")


def paired_readings(indoor: DataFrame, outdoor: DataFrame, within_ms: int) -> DataFrame:
    """Pairs of valid readings of one sensor at most ``within_ms`` apart; both sides may be streams."""
    def side(rows: DataFrame, name: str) -> DataFrame:
        return rows.select("sensor_id", F.col("partition").alias(f"{name}_partition"), F.col("offset").alias(f"{name}_offset"),
                           F.col("t_ms").alias(f"t_{name}"), F.col("value").alias(f"value_{name}"),
                           *(F.col(c).alias(f"{c}_{name}") for c in rows.columns if c == "event_time"))
    pairs = interval_join(side(indoor, "in"), side(outdoor, "out"), ["sensor_id"], "t_in", "t_out", within_ms)
    if "event_time_in" in pairs.columns:  # tells Spark how long either side can still find a partner
        near = f"interval {within_ms} milliseconds"
        pairs = pairs.where(f"event_time_in >= event_time_out - {near} and event_time_in <= event_time_out + {near}")
    return pairs.select("sensor_id", "in_partition", "in_offset", "out_partition", "out_offset", "t_in", "t_out",
                        "value_in", "value_out")


def full_name(first: Column | str, last: Column | str) -> Column:
    """First and last name joined by one space; a null first name is left out."""
    f = F.col(first) if isinstance(first, str) else first
    lname = F.col(last) if isinstance(last, str) else last
    return F.concat_ws(" ", f, lname)


def find_orphans(child: DataFrame, parent: DataFrame, fk: str, pk: str = "id") -> DataFrame:
    """Child rows whose non-null ``fk`` has no parent row (anti join)."""
    parents = parent.select(F.col(pk).alias(fk)).distinct()
    return child.where(F.col(fk).isNotNull()).join(parents, fk, "left_anti")


def lookup(df: DataFrame, keys: DataFrame, on: str) -> tuple[DataFrame, DataFrame]:
    """(rows whose key is requested, requested keys that are not found)."""
    hits = df.join(keys, on, "left_semi")
    misses = keys.join(df.select(on), on, "left_anti")
    return hits, misses
