"""Streaming jobs: each starts a query and returns its ``StreamingQuery``.

Sources are record logs (Kafka in production, a folder of log files
otherwise) or folders of text files.  Every query has a checkpoint; sinks are
either Spark's exactly-once file sink or a keyed, idempotent ``foreachBatch``
sink from :mod:`logweave.streaming.sinks`, so stopping and restarting a query
neither loses nor repeats output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.functions.text import tokens
from logweave.functions.time import utc_day
from logweave.operators.readings import HIGH, INDOOR, LOW, OUTDOOR, decode_readings
from logweave.plans.logs import reading_relay_of, storable_quotes, stream_pipe_of
from logweave.sources.files import hoist_and_tag, read_lines
from logweave.sources.topics import origin_headers, read_topic, write_topic
from logweave.streaming.sinks import append_new

LOG_KEY = ["topic", "partition", "offset"]


def _start(writer, checkpoint: str, trigger: dict | None):
    writer = writer.option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer


def log_stream(spark: SparkSession, source: str, topics=None, fmt: str = "parquet",
               options: dict[str, str] | None = None, committed_only: bool = False) -> DataFrame:
    """A log as a stream; folder sources take ``maxFilesPerTrigger`` and ``pathGlobFilter``."""
    return read_topic(spark, source, topics, fmt=fmt, stream=True, committed_only=committed_only,
                      options=options)


# ---------------------------------------------------------------- record movement

def pipe(spark: SparkSession, source: str, sink: str, checkpoint: str, topic: str = INDOOR,
         fmt: str = "parquet", options=None, trigger=None) -> StreamingQuery:
    """Copy a topic's records unchanged into another topic (a folder, exactly once)."""
    s = stream_pipe_of(log_stream(spark, source, [topic], fmt, options))
    return _start(s.writeStream.format("parquet"), checkpoint, trigger).start(sink)


def publish_readings(spark: SparkSession, source: str, sink: str, checkpoint: str, to_topic: str, by: str = "reading_id",
                     fmt: str = "parquet", sink_fmt: str = "parquet", options=None, trigger=None) -> StreamingQuery:
    """Publish valid readings of both topics as records of ``to_topic``, keyed by ``reading_id`` or ``sensor_id``.

    Headers name the record that each was made from, so that readers of a Kafka
    topic can drop what a repeated batch sent again.
    """
    s = _valid(log_stream(spark, source, [INDOOR, OUTDOOR], fmt, options, committed_only=True)).where(F.col(by).isNotNull())
    return write_topic(s, sink, to_topic, by, "value_text", headers=origin_headers("topic", "partition", "offset"),
                       fmt=sink_fmt, checkpoint=checkpoint, trigger=trigger)


def _valid(log: DataFrame) -> DataFrame:
    value = F.col("value")
    return decode_readings(log).where((F.col("status") == "ok") & F.col("sensor_id").isNotNull() & (value > LOW) & (value < HIGH))


def relay_readings(spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet",
                   options=None, trigger=None) -> StreamingQuery:
    """Re-key readings by reading id and produce them once each, with their source coordinates."""
    s = reading_relay_of(log_stream(spark, source, [INDOOR, OUTDOOR], fmt, options, committed_only=True))

    def write(batch: DataFrame, epoch_id: int) -> None:
        append_new(batch, sink, ["src_topic", "src_partition", "src_offset"],
                   ["src_topic", "src_partition"], "src_offset")
    return _start(s.writeStream.foreachBatch(write), checkpoint, trigger).start()


def store_quotes(spark: SparkSession, source: str, store: str, checkpoint: str,
                 saved_offsets: DataFrame | None = None, consumer: str = "price-db-writer",
                 fmt: str = "parquet", options=None, trigger=None) -> StreamingQuery:
    """Store decoded quotes once each, with rejected records and the consumer's next offsets.

    A batch appends all three to ``store`` in one write, so its rows and offsets
    are committed together; ``kind`` tells them apart: ``prices`` rows, ``quarantine``
    rows with a reason, and ``offsets`` rows whose ``offset`` is the next one to
    read, behind stored and rejected records alike (:func:`saved_next_offsets`).
    Records before the saved offsets are skipped.
    """
    s = log_stream(spark, source, ["prices"], fmt, options)
    if saved_offsets is not None:
        start = (saved_offsets.where(F.col("consumer") == consumer)
                 .select("topic", "partition", F.col("offset").alias("_start")))
        s = (s.join(F.broadcast(start), ["topic", "partition"], "left")
              .where(F.col("offset") >= F.coalesce(F.col("_start"), F.lit(0))).drop("_start"))

    def write(batch: DataFrame, epoch_id: int) -> None:
        good, bad = storable_quotes(batch)
        after = batch.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("offset"))
        rows = (good.withColumn("kind", F.lit("prices"))
                    .unionByName(bad.withColumn("kind", F.lit("quarantine")), allowMissingColumns=True)
                    .unionByName(after.withColumns({"kind": F.lit("offsets"), "consumer": F.lit(consumer)}),
                                 allowMissingColumns=True))
        append_new(rows, store, ["kind", *LOG_KEY], ["topic", "partition"], "offset", partition_by=["kind"])
    return _start(s.writeStream.foreachBatch(write), checkpoint, trigger).start()


def saved_next_offsets(store: DataFrame) -> DataFrame:
    """Each consumer's next offset per topic partition from the table that :func:`store_quotes` fills."""
    return (store.where("kind = 'offsets'").groupBy("consumer", "topic", "partition")
                 .agg(F.max("offset").alias("offset")))


def ingest_readings(spark: SparkSession, source: str, target: str, checkpoint: str, fmt: str = "parquet",
                    options=None, trigger=None) -> StreamingQuery:
    """Land valid readings as a typed table partitioned by day; quarantine the rest with a reason."""
    s = log_stream(spark, source, [INDOOR, OUTDOOR], fmt, options)

    def write(batch: DataFrame, epoch_id: int) -> None:
        landed, rejected = landed_readings(batch)
        append_new(landed, f"{target}/readings", ["side", "partition", "offset"], ["side", "partition"],
                   "offset", partition_by=["day"])
        append_new(rejected, f"{target}/quarantine", LOG_KEY, ["topic", "partition"], "offset")
    return _start(s.writeStream.foreachBatch(write), checkpoint, trigger).start()


def landed_readings(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(typed readings that land, rejected records with the reason)."""
    d = decode_readings(log)
    v = F.col("value")
    reason = (F.when(F.col("status") != "ok", F.col("status"))
               .when(F.col("reading_id").isNull(), F.lit("no id"))
               .when(F.col("sensor_id").isNull(), F.lit("no sensor id"))
               .when(v.isNull(), F.lit("no value"))
               .when(~((v > LOW) & (v < HIGH)), F.lit("out of range"))
               .when(F.col("t_ms").isNull(), F.lit("no timestamp")))
    d = d.withColumn("reason", reason)
    ts = F.timestamp_millis("t_ms")
    landed = d.where(F.col("reason").isNull()).select(
        F.when(F.col("topic") == INDOOR, F.lit("indoor")).otherwise(F.lit("outdoor")).alias("side"),
        "partition", "offset", "reading_id", "sensor_id", "value", ts.alias("reading_time"),
        utc_day("t_ms").alias("day"))
    rejected = d.where(F.col("reason").isNotNull()).select(*LOG_KEY, "value_text", "reason")
    return landed, rejected


# ---------------------------------------------------------------- text

def file_lines_to_topic(spark: SparkSession, folder: str, sink: str, checkpoint: str,
                        trigger=None, sink_fmt: str = "parquet") -> StreamingQuery:
    """New text files in ``folder`` become records ``{line, data_source}`` of the topic ``lines``."""
    lines = hoist_and_tag(read_lines(spark, folder, stream=True), "value").drop("value")
    return write_topic(lines, sink, "lines", None, F.to_json(F.struct("line", "data_source")), fmt=sink_fmt,
                       checkpoint=checkpoint, trigger=trigger)


def topic_to_text_files(spark: SparkSession, source: str, topic: str, folder: str, checkpoint: str,
                        fmt: str = "parquet", options=None, trigger=None) -> StreamingQuery:
    """Each record's value of a text topic written as one line of text files (exactly once)."""
    s = log_stream(spark, source, [topic], fmt, options).select(F.col("value").cast("string").alias("value"))
    return _start(s.writeStream.format("text"), checkpoint, trigger).start(folder)


def word_count_stream(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str,
                      trigger=None) -> StreamingQuery:
    """Updated word counts per batch (update mode) from a stream of lines (column ``line``)."""
    counts = (lines.select(F.explode(tokens(F.col("line"))).alias("word"))
                   .groupBy("word").agg(F.count(F.lit(1)).alias("n")))

    def write(batch: DataFrame, epoch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch_id={epoch_id}")
    return _start(counts.writeStream.outputMode("update").foreachBatch(write), checkpoint, trigger).start()


def latest_counts(updates: DataFrame) -> DataFrame:
    """The final count per word from the update batches of :func:`word_count_stream`."""
    return updates.groupBy("word").agg(F.max_by("n", "batch_id").alias("n"))


def filtered_merge_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, fmt: str = "parquet",
                          options=None, trigger=None) -> StreamingQuery:
    """Valid readings of both topics merged unchanged into one output topic (exactly once)."""
    out = _valid(log_stream(spark, source, [INDOOR, OUTDOOR], fmt, options)).select("topic", "partition", "offset", "key", F.col("value_text").alias("value"))
    return _start(out.writeStream.format("parquet"), checkpoint, trigger).start(sink)


def for_each_stream(spark: SparkSession, source: str, outcomes: str, checkpoint: str, handler, on_error,
                    topics=(INDOOR, OUTDOOR), fmt: str = "parquet", options=None, trigger=None) -> StreamingQuery:
    """Hand every consumed reading to ``handler``; failures go to ``on_error``.

    The batch's offsets are committed to the checkpoint only after the batch
    function returns, so a crash re-delivers the batch; outcomes are stored keyed
    by record, so the re-delivery does not record an outcome twice.
    """
    from logweave.operators.folds import for_each
    s = decode_readings(log_stream(spark, source, list(topics), fmt, options)).select(
        "topic", "partition", "offset", "status", "sensor_id")

    def write(batch: DataFrame, epoch_id: int) -> None:
        append_new(for_each(batch, handler, on_error, LOG_KEY), outcomes, LOG_KEY, ["topic", "partition"], "offset")
    return _start(s.writeStream.foreachBatch(write), checkpoint, trigger).start()
