"""Window statistics of reading topics as a stream, under the lateness rule of each partition.

Whether a reading is late depends on the times that its own topic partition delivered before
it. Spark keeps one watermark per query, which moves with the slowest or fastest partition and only
between batches, so it cannot decide this. Instead, each micro-batch runs the batch operators on
its new records and merges them with what the batch before it left: per partition the next offset
and the highest time, and the windows that a partition can still add to.

A window is final once every partition of its topic has passed its end. The caller therefore states how
many partitions each topic has. Records of one partition must arrive in offset order from batch
to batch; inside a batch their order is free. Records delivered again are skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.operators.readings import WINDOW_MS, decode_readings, valid_readings, with_lateness
from logweave.session import delete_folder, discard, materialize
from logweave.sources.topics import read_topic
from logweave.streaming.sinks import append_new, read_if_exists

PROGRESS = "topic string, partition int, next_offset long, max_ms long"
WINDOWS = ("topic string, sensor_id string, window_ms long, n long, total double, min_value double, max_value double, "
           "last struct<t_ms:long,timestamp:timestamp,partition:int,offset:long,value:double>, updated boolean, closed boolean")
RECORD = ["topic", "partition", "offset", "timestamp", "status", "sensor_id", "value", "t_ms"]
PROGRESS_KEY = ["topic", "partition"]
WINDOW_KEY = ["topic", "sensor_id", "window_ms"]


class BatchTables:
    """Tables below ``path`` to which a streaming query adds one folder per micro-batch.

    A replayed batch reads what the batch before it left and adds only rows that its own folder
    lacks, so it ends the same as if it had run once. State is needed for one
    batch only; this process removes the state folders that it wrote itself.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self.old: dict[int, list[str]] = {}

    def read(self, name: str, batch_id: int, schema: str) -> DataFrame:
        table = read_if_exists(self.spark, f"{self.path}/{name}/batch_id={batch_id}")
        return self.spark.createDataFrame([], schema) if table is None else table

    def write(self, name: str, batch_id: int, rows: DataFrame, keys: Sequence[str], state: bool = True) -> DataFrame:
        """Store ``rows`` as this batch's part of a table and return them as stored."""
        folder = f"{self.path}/{name}/batch_id={batch_id}"
        append_new(rows, folder, keys)
        if state:
            self.old.setdefault(batch_id, []).append(folder)
        stored = read_if_exists(self.spark, folder)
        return rows.limit(0) if stored is None else stored

    def forget_before(self, batch_id: int) -> None:
        for done in [b for b in self.old if b < batch_id]:
            for folder in self.old.pop(done):
                delete_folder(self.spark, folder)


def first_progress(spark: SparkSession, partitions: Mapping[str, int]) -> DataFrame:
    """Progress before the first record: every partition of every topic, with no time seen."""
    rows = [(topic, p, 0, None) for topic, n in partitions.items() for p in range(n)]
    return spark.createDataFrame(rows, PROGRESS)


def merge_batch(records: DataFrame, progress: DataFrame, windows: DataFrame,
                size_ms: int = WINDOW_MS) -> tuple[DataFrame, DataFrame]:
    """(progress, windows) after a batch of decoded ``records``, which are read several times, given both before it."""
    valid = valid_readings(records).drop("status")
    # One row per partition of the log, so it is small whatever the readings are.
    before = F.broadcast(progress)
    in_time = (~F.col("late") & (F.col("offset") >= F.coalesce("next_offset", F.lit(0)))
               & ~F.coalesce(F.col("max_ms") >= F.col("window_ms") + size_ms, F.lit(False)))
    fresh = (with_lateness(valid, size_ms, once=True).join(before, PROGRESS_KEY, "left").where(in_time)
             .groupBy(*WINDOW_KEY)
             .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total"), F.min("value").alias("min_value"),
                  F.max("value").alias("max_value"),
                  F.max(F.struct("t_ms", "timestamp", "partition", "offset", "value")).alias("last"))
             .withColumn("updated", F.lit(True)))
    merged = (windows.withColumn("updated", F.lit(False)).unionByName(fresh).groupBy(*WINDOW_KEY)
              .agg(F.sum("n").alias("n"), F.sum("total").alias("total"), F.min("min_value").alias("min_value"),
                   F.max("max_value").alias("max_value"), F.max("last").alias("last"),
                   F.bool_or("updated").alias("updated")))
    read = records.groupBy(*PROGRESS_KEY).agg((F.max("offset") + 1).alias("next_offset"))
    times = valid.groupBy(*PROGRESS_KEY).agg(F.max("t_ms").alias("max_ms"))
    progress = (progress.unionByName(read, allowMissingColumns=True).unionByName(times, allowMissingColumns=True)
                .groupBy(*PROGRESS_KEY).agg(F.max("next_offset").alias("next_offset"), F.max("max_ms").alias("max_ms")))
    return progress, merged


def closing_times(progress: DataFrame, ended: bool = False) -> DataFrame:
    """Per topic, the time up to which its windows are final (``closed_ms``).

    While the log goes on, that is what all partitions have passed, and null as long as one has
    delivered no reading. Once it has ended, the highest time of any partition decides.
    """
    slowest = F.when(F.count("max_ms") == F.count(F.lit(1)), F.min("max_ms"))
    return progress.groupBy("topic").agg((F.max("max_ms") if ended else slowest).alias("closed_ms"))


def mark_closed(windows: DataFrame, closing: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Add ``closed``: whether a window is final by the times of :func:`closing_times`."""
    closed = F.coalesce(F.col("window_ms") + size_ms <= F.col("closed_ms"), F.lit(False))
    return (windows.drop("closed").join(F.broadcast(closing), "topic", "left")
            .withColumn("closed", closed).drop("closed_ms"))


def advance(tables: BatchTables, batch: DataFrame, batch_id: int, partitions: Mapping[str, int],
            size_ms: int = WINDOW_MS) -> tuple[DataFrame, DataFrame]:
    """Run one micro-batch on the stored state; returns (progress, windows with ``updated`` and ``closed``)."""
    if batch_id == 0:
        progress = first_progress(tables.spark, partitions)
    else:
        progress = tables.read("progress", batch_id - 1, PROGRESS)
    known = tables.read("windows", batch_id - 1, WINDOWS).where("not closed").drop("closed")
    # Stored narrow, so that the JSON of a record is parsed once and not for every use of its fields.
    records = materialize(decode_readings(batch).select(*RECORD))
    progress, windows = merge_batch(records, progress, known, size_ms)
    progress = tables.write("progress", batch_id, progress, PROGRESS_KEY)
    windows = tables.write("windows", batch_id, mark_closed(windows, closing_times(progress), size_ms), WINDOW_KEY)
    discard(records)
    return progress, windows


def window_stats_stream(spark: SparkSession, source: str, sink: str, checkpoint: str,
                        partitions: Mapping[str, int], size_ms: int = WINDOW_MS, fmt: str = "parquet",
                        options=None, trigger=None,
                        publish: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Statistics per topic, sensor and window, kept below ``sink`` and read by :func:`window_results`.

    ``partitions`` gives the number of partitions of each topic. Every batch adds the windows that became final to
    the table ``final``; each is there once, also after a restart. ``publish`` receives the windows that
    a batch changed or closed, for a topic; a batch that is replayed publishes them again.
    """
    tables = BatchTables(spark, sink)

    def write(batch: DataFrame, batch_id: int) -> None:
        _, windows = advance(tables, batch, batch_id, partitions, size_ms)
        tables.write("final", batch_id, statistics(windows.where("closed")), WINDOW_KEY, state=False)
        if publish:
            publish(statistics(windows.where("updated or closed"), "closed"))
        tables.forget_before(batch_id)
    return start_batches(read_topic(spark, source, list(partitions), fmt=fmt, stream=True, options=options),
                         write, checkpoint, trigger)


def start_batches(stream: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    w = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start()


def statistics(windows: DataFrame, *more: str) -> DataFrame:
    return windows.select(*WINDOW_KEY, "n", "total", (F.col("total") / F.col("n")).alias("mean"), "min_value",
                          "max_value", F.col("last.value").alias("last_value"), F.col("last.t_ms").alias("last_ms"),
                          *more)


def last_batch(spark: SparkSession, sink: str) -> int:
    """The number of the last batch with state below ``sink``."""
    return int(spark.read.parquet(f"{sink}/progress").agg(F.max("batch_id")).first()[0])


def windows_left(tables: BatchTables, batch_id: int, size_ms: int = WINDOW_MS) -> DataFrame:
    """The windows still open after a batch; ``closed`` tells which of them the end of the log closes."""
    left = tables.read("windows", batch_id, WINDOWS).where("not closed")
    return mark_closed(left, closing_times(tables.read("progress", batch_id, PROGRESS), ended=True), size_ms)


def window_results(spark: SparkSession, sink: str, still_open: bool = False, size_ms: int = WINDOW_MS) -> DataFrame:
    """The statistics of a log that has ended, from the tables of :func:`window_stats_stream`.

    These are the windows that became final while it ran and those that its end closes. With
    ``still_open``, the newest windows, which no reading of their topic has passed, come too.
    """
    left = windows_left(BatchTables(spark, sink), last_batch(spark, sink), size_ms)
    left = statistics(left if still_open else left.where("closed"))
    final = read_if_exists(spark, f"{sink}/final")
    return left if final is None else final.select(*left.columns).unionByName(left)
