"""Temperature readings: decoding log records, validity bounds and the lateness rule.

A reading is the JSON value ``{"id", "sensorId", "value", "timestamp"}`` of a
record of the indoor or outdoor topic.  The windowed jobs count *valid*
readings (string sensor id, numeric value strictly inside the bounds, integer
epoch-millisecond time) that are not *late*: a reading is late when an
earlier-offset valid reading of the same topic partition already carried a
time at or past the end of the reading's window (zero grace), which is when a
log-ordered stream processor has already closed that window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.functions.json import READING_SCHEMA, with_parsed
from logweave.functions.time import micros_of_parts
from logweave.operators.scans import running_max_before

INDOOR, OUTDOOR = "temp-indoor", "temp-outdoor"
# Strict validity bounds of a temperature; the averaging jobs use 50 as upper bound.
LOW, HIGH, HIGH_AVERAGING = -15.0, 60.0, 50.0
WINDOW_MS = 5000
# Offsets per block of a log partition in the lateness scan.
OFFSET_BLOCK = 1 << 20


def decode_readings(log: DataFrame) -> DataFrame:
    """One row per record with ``status`` ('ok', 'corrupt', 'tombstone') and typed fields.

    Keeps the record coordinates and time; fields are null unless status is 'ok'.
    """
    text = F.col("value").cast("string")
    base = log.select("topic", "partition", "offset", "timestamp",
                      F.col("key").cast("string").alias("key"), text.alias("value_text"))
    parsed = with_parsed(base, "value_text", READING_SCHEMA, "_j")
    ok = F.col("_j._ok")
    status = (F.when(F.col("value_text").isNull(), F.lit("tombstone"))
               .when(~ok, F.lit("corrupt")).otherwise(F.lit("ok")))
    return parsed.select(
        "topic", "partition", "offset", "timestamp", "key", "value_text",
        status.alias("status"),
        F.when(ok, F.col("_j.id")).alias("reading_id"),
        F.when(ok, F.col("_j.sensorId")).alias("sensor_id"),
        F.when(ok, F.col("_j.value")).alias("value"),
        F.when(ok, F.col("_j.timestamp")).alias("t_ms"),
    )


def decode_mixed_times(log: DataFrame) -> DataFrame:
    """Readings whose time is either epoch milliseconds or a date-time array in UTC.

    Records without an id, a sensor id, a numeric value or a time in one of the two
    forms are left out.  Every value is parsed once, whichever form its time has.
    """
    text = log.select("topic", "partition", "offset", F.col("value").cast("string").alias("value_text"))
    parsed = with_parsed(text, "value_text", "id string, sensorId string, value double, timestamp variant", "_j")
    # Each step comes from a one-element generator, so it runs once per record: the optimizer
    # would copy it to every place that names it, and the steps together name them hundreds of times.
    d = parsed.select("topic", "partition", "offset", F.inline(F.array("_j"))).where(
        "_ok and id is not null and sensorId is not null and value is not null")
    kind = F.schema_of_variant("timestamp")
    millis = F.when(kind == "BIGINT", F.try_variant_get("timestamp", "$", "bigint"))
    parts = F.when(kind == "ARRAY<BIGINT>", F.try_variant_get("timestamp", "$", "array<bigint>"))
    d = d.select("*", F.inline(F.array(F.struct(millis.alias("_millis"), parts.alias("_parts")))))
    micros = F.coalesce(F.col("_millis") * 1000, micros_of_parts("_parts"))
    d = d.select("*", F.explode(F.array(F.timestamp_micros(micros))).alias("reading_time"))
    return d.select("topic", "partition", "offset", F.col("id").alias("reading_id"), F.col("sensorId").alias("sensor_id"),
                    "value", "reading_time").where("reading_time is not null")


def in_bounds(value: Column | str, low: float = LOW, high: float = HIGH) -> Column:
    """``low < value < high``; null and NaN fail."""
    v = F.col(value) if isinstance(value, str) else value
    return F.coalesce((v > F.lit(low)) & (v < F.lit(high)) & ~F.isnan(v), F.lit(False))


def valid_readings(decoded: DataFrame, low: float = LOW, high: float = HIGH,
                   need_time: bool = True) -> DataFrame:
    """Decoded readings with a sensor id, an in-bounds value and (optionally) a time."""
    cond = (F.col("status") == "ok") & F.col("sensor_id").isNotNull() & in_bounds("value", low, high)
    if need_time:
        cond = cond & F.col("t_ms").isNotNull()
    return decoded.where(cond)


def window_start(t_ms: Column | str, size_ms: int = WINDOW_MS) -> Column:
    """Start of the epoch-aligned tumbling window ``[w, w + size)`` holding ``t_ms``."""
    t = F.col(t_ms) if isinstance(t_ms, str) else t_ms
    return t - F.pmod(t, F.lit(size_ms).cast("long"))


def with_lateness(valid: DataFrame, size_ms: int = WINDOW_MS, grace_ms: int = 0,
                  offset_block: int = OFFSET_BLOCK, once: bool = False) -> DataFrame:
    """Add ``window_ms``, ``stream_ms`` (largest earlier-offset time in the partition) and ``late``.

    The running maximum is a blocked prefix scan over offsets, so a busy log
    partition is spread over many tasks.  With ``once``, a record that was
    delivered again counts once.
    """
    df = valid.withColumn("window_ms", window_start("t_ms", size_ms))
    df = running_max_before(df, ["topic", "partition"], "offset", "t_ms",
                            F.floor(F.col("offset") / F.lit(offset_block)), out="stream_ms", once=once)
    late = F.coalesce(F.col("stream_ms") >= F.col("window_ms") + F.lit(size_ms + grace_ms), F.lit(False))
    return df.withColumn("late", late)


def topic_stream_end(valid: DataFrame) -> DataFrame:
    """Largest valid reading time per topic: windows ending at or before it are closed."""
    return valid.groupBy("topic").agg(F.max("t_ms").alias("topic_max_ms"))
