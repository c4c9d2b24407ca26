"""Window statistics and pairs of readings over both topics as one stream with one event time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.operators.joins import paired_readings
from logweave.operators.readings import INDOOR, OUTDOOR, WINDOW_MS, decode_readings, valid_readings, window_start
from logweave.operators.scans import number_rows, running_max_before
from logweave.session import discard, materialize
from logweave.sources.topics import read_topic
from logweave.streaming.batches import write_batch
from logweave.streaming.sinks import read_if_exists
from logweave.streaming.windows import start_batches

_WINDOW = ["topic", "sensor_id", "window_ms"]
_PARTS = {"n": F.sum, "total": F.sum, "min_value": F.min, "max_value": F.max, "last_ms": F.max}


def in_stream_time(valid: DataFrame, before_ms: int | None = None, size_ms: int = WINDOW_MS,
                   block_rows: int = 1 << 20) -> DataFrame:
    """Readings whose window was still open when they arrived, with ``window_ms``.

    All topics and partitions are one stream in order of append time.  Its time is the
    largest of the readings before, starting at ``before_ms``.  This total order has no key to
    split by, so rows are numbered in it and the running maximum goes by blocks of numbers.
    """
    rows = valid.select("timestamp", "topic", "partition", "offset", "sensor_id", "t_ms", "value")
    rows = number_rows(rows, [F.col(c) for c in ("timestamp", "topic", "partition", "offset")])
    rows = running_max_before(rows, [], "position", "t_ms", F.floor(F.col("position") / block_rows), out="stream_ms")
    start = F.lit(before_ms).cast("long")
    rows = rows.withColumns({"stream_ms": F.greatest("stream_ms", start), "window_ms": window_start("t_ms", size_ms)})
    return rows.where(F.coalesce(F.col("stream_ms") < F.col("window_ms") + size_ms, F.lit(True)))


def closed_windows_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, size_ms: int = WINDOW_MS,
                          fmt: str = "parquet", options=None, trigger=None) -> StreamingQuery:
    """Statistics of each window of both topics, added to ``sink``/final once, when a reading of either passes its end.

    Records must arrive in order of append time from batch to batch; inside a batch
    their order is free, and where batches begin and end changes nothing.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = read_if_exists(spark, f"{sink}/times")
        before = None if earlier is None else earlier.where(F.col("batch_id") < batch_id).agg(F.max("stream_ms")).first()[0]
        valid = materialize(valid_readings(decode_readings(batch)))
        value = F.col("value")
        parts = in_stream_time(valid, before, size_ms).groupBy(*_WINDOW).agg(
            F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"), F.min(value).alias("min_value"),
            F.max(value).alias("max_value"), F.max("t_ms").alias("last_ms"))
        write_batch(parts, f"{sink}/parts", batch_id)
        now = valid.agg(F.max("t_ms")).first()[0]
        discard(valid)
        if now is None or before is not None and now <= before:
            return
        # Only windows that ended since the last batch; their bounds reach the scan.
        ended = spark.read.parquet(f"{sink}/parts").where((F.col("batch_id") <= batch_id) & (F.col("window_ms") <= now - size_ms))
        if before is not None:
            ended = ended.where(F.col("window_ms") > before - size_ms)
        final = ended.groupBy(*_WINDOW).agg(*(f(c).alias(c) for c, f in _PARTS.items()))
        write_batch(final, f"{sink}/final", batch_id)
        write_batch(spark.range(1).select(F.lit(now).cast("long").alias("stream_ms")), f"{sink}/times", batch_id)
    log = read_topic(spark, source, [INDOOR, OUTDOOR], fmt=fmt, stream=True, options=options)
    return start_batches(log, write, checkpoint, trigger)


def pair_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, within_ms: int = 1000,
                delay: str = "10 minutes", fmt: str = "parquet", options=None, trigger=None) -> StreamingQuery:
    """Pairs of indoor and outdoor readings, appended to ``sink`` exactly once while both topics go on.

    Either side keeps a reading until the other one's times have passed it by
    ``within_ms`` and ``delay``; readings that come later than that find no partner.
    """
    def side(topic: str) -> DataFrame:
        log = read_topic(spark, source, [topic], fmt=fmt, stream=True, options=options)
        valid = valid_readings(decode_readings(log)).withColumn("event_time", F.timestamp_millis("t_ms"))
        return valid.withWatermark("event_time", delay)
    w = paired_readings(side(INDOOR), side(OUTDOOR), within_ms).writeStream.format("parquet")
    w = w.option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start(sink)
