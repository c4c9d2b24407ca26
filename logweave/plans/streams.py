"""Jobs that run a streaming query over the tables and return what its sink holds.

Each starts a query on a stream of the table files, runs it until the
available input is processed (``availableNow``), and reads the sink back.
Checkpoints and sinks go to fresh folders below the shared checkpoint folder.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle
from pyspark.sql.types import LongType, StructField, StructType, TimestampType

from logweave.functions.text import tokens
from logweave.operators.readings import INDOOR, OUTDOOR, decode_readings, topic_stream_end, valid_readings
from logweave.plans.reports import SILENT_MS
from logweave.plans.sensors import window_stats_final
from logweave.session import scratch_path
from logweave.sources.tables import load_log, load_table, table_path
from logweave.streaming.heating import finish_bill, heating_bill_stream
from logweave.streaming.outages import CHANGES, current_outages, outage_stream
from logweave.streaming.sinks import read_if_exists
from logweave.streaming.stateful import process_keyed, stateful_word_count as start_word_counter, use_rocksdb
from logweave.streaming.stream_time import closed_windows_stream

LINE_SCHEMA = "line_id long, file string, line_no int, line string, ts timestamp"


def line_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """``line_log`` of ``data_dir``, one file or a folder of them, as a file stream.

    The braces make the path a pattern; a stream takes a single file only from one.
    All files go into one batch: those of a table need not follow the order of time.
    """
    return (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", str((1 << 31) - 1))
                 .parquet(table_path(data_dir, "{line_log}")))


def _run_to_end(query) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))


def stateful_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running per-word counts from the streaming counter with checkpointed state."""
    run = scratch_path(spark, "stateful_word_count", uuid.uuid4().hex)
    _run_to_end(start_word_counter(spark, line_stream(spark, data_dir), f"{run}/out", f"{run}/checkpoint",
                                   {"availableNow": True}))
    return spark.read.parquet(f"{run}/out")


class FileProgress(StatefulProcessor):
    """Per file: lines and tokens read so far and the latest read time, one row per batch."""

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.totals = handle.getValueState("totals", StructType([
            StructField("lines", LongType()), StructField("tokens", LongType()),
            StructField("last_ts", TimestampType())]))

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        lines, toks, last = (0, 0, None)
        if self.totals.exists():
            lines, toks, last = self.totals.get()
        for pdf in rows:
            lines += len(pdf)
            toks += int(pdf["n_tokens"].sum())
            newest = pdf["ts"].max()
            last = newest if last is None or newest > pd.Timestamp(last) else last
        self.totals.update((lines, toks, pd.Timestamp(last).to_pydatetime()))
        yield pd.DataFrame({"file": [key[0]], "lines": [lines], "tokens": [toks], "last_ts": [last]})

    def close(self) -> None:
        pass


def process_keyed_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """A user keyed processor over the line stream: per file, running line and token totals."""
    use_rocksdb(spark)
    run = scratch_path(spark, "process_keyed", uuid.uuid4().hex)
    lines = line_stream(spark, data_dir).select("file", "ts", F.size(tokens(F.col("line"))).alias("n_tokens"))
    out = process_keyed(lines, ["file"], FileProgress(), "file string, lines long, tokens long, last_ts timestamp")
    q = (out.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", f"{run}/checkpoint").trigger(availableNow=True).start(f"{run}/out"))
    _run_to_end(q)
    return spark.read.parquet(f"{run}/out")


def published_heating_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heating bill's lines as the stream over both topics publishes them, until the log's end."""
    run = scratch_path(spark, "heating_bill_stream", uuid.uuid4().hex)
    log = load_table(spark, data_dir, "temperature_log").where(F.col("topic").isin(INDOOR, OUTDOOR))
    counted = log.groupBy("topic").agg((F.max("partition") + 1).alias("n")).collect()  # one row per topic
    partitions = {INDOOR: 1, OUTDOOR: 1} | {r.topic: r.n for r in counted}
    # All files go into one batch: files of a table need not follow the order of offsets.
    _run_to_end(heating_bill_stream(spark, table_path(data_dir, "{temperature_log}"), f"{run}/out", f"{run}/checkpoint",
                                    partitions, options={"maxFilesPerTrigger": str((1 << 31) - 1)},
                                    trigger={"availableNow": True}))
    return finish_bill(spark, f"{run}/out")


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silence of a sensor of more than a minute, from the alerts that the stream raised and corrected.

    A sensor that is silent at the end is measured up to its topic's last reading.
    """
    run = scratch_path(spark, "sensor_outages", uuid.uuid4().hex)
    # One batch: files of a table need not follow the order in which records were appended.
    _run_to_end(outage_stream(spark, table_path(data_dir, "{temperature_log}"), f"{run}/out", f"{run}/checkpoint", SILENT_MS,
                              options={"maxFilesPerTrigger": str((1 << 31) - 1)}, trigger={"availableNow": True}))
    ends = topic_stream_end(valid_readings(decode_readings(load_log(spark, data_dir, "temperature_log"))))
    silent = (F.coalesce("to_ms", "topic_max_ms") - F.col("from_ms")).alias("silent_ms")
    found = current_outages(spark.read.schema(CHANGES).parquet(f"{run}/out")).join(F.broadcast(ends), "topic")
    return found.select("topic", "sensor_id", "from_ms", "to_ms", silent).where(F.col("silent_ms") > SILENT_MS)


def window_stats_stream_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed 5 s windows by the time of the whole stream, beside what each topic's own time gives."""
    run = scratch_path(spark, "stream_windows", uuid.uuid4().hex)
    _run_to_end(closed_windows_stream(spark, table_path(data_dir, "{temperature_log}"), f"{run}/out", f"{run}/checkpoint",
                                      options={"maxFilesPerTrigger": str((1 << 31) - 1)}, trigger={"availableNow": True}))
    key = ["topic", "sensor_id", "window_ms"]
    by_topic = window_stats_final(spark, data_dir).select(*key, F.col("n").alias("topic_rule_n"), F.col("total").alias("topic_rule_total"))
    final = read_if_exists(spark, f"{run}/out/final")
    final = by_topic.selectExpr(*key, "0L n", "0D total", "0D min_value", "0D max_value", "0L last_ms").limit(0) if final is None else final
    return final.join(by_topic, key, "full").select(*key, "n", "total", (F.col("total") / F.col("n")).alias("mean"), "min_value",
                                                    "max_value", "last_ms", "topic_rule_n", "topic_rule_total")
