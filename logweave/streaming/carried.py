"""Streams whose rows depend on what earlier batches left: event times and periodic word counts.

A batch reads the small table that the batch before left and writes its own, as
partitions named for the batch.  A batch that is delivered again replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.operators.readings import INDOOR, OUTDOOR
from logweave.plans.logs import event_times
from logweave.plans.text import counts_at_ticks, counts_in_ticks
from logweave.session import discard, materialize
from logweave.sources.topics import read_topic
from logweave.streaming.batches import write_batch
from logweave.streaming.windows import start_batches

HIGHEST = "topic string, partition int, highest long"
COUNTS = "tick_ms long, word string, n long"


def left_by(spark: SparkSession, folder: str, schema: str, batch_id: int) -> DataFrame:
    """What a batch left in a table; nothing before the first one."""
    if batch_id < 0:
        return spark.createDataFrame([], schema)
    return spark.read.schema(f"{schema}, batch_id long").parquet(folder).where(F.col("batch_id") == batch_id).drop("batch_id")


def event_time_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, topics=(INDOOR, OUTDOOR),
                      fmt: str = "parquet", options=None, trigger=None) -> StreamingQuery:
    """Event times of readings as :func:`logweave.plans.logs.event_times` gives them, in ``sink``/readings.

    A partition's records must arrive in the order of offsets from batch to batch.
    Its highest event time so far is carried over, one row per topic partition.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        earlier = left_by(spark, f"{sink}/highest", HIGHEST, batch_id - 1)
        timed = materialize(event_times(batch.dropDuplicates(["topic", "partition", "offset"]), earlier))
        write_batch(timed, f"{sink}/readings", batch_id)
        reached = timed.select("topic", "partition", F.col("event_ms").alias("highest")).unionByName(earlier)
        write_batch(reached.groupBy("topic", "partition").agg(F.max("highest").alias("highest")), f"{sink}/highest", batch_id)
        discard(timed)
    return start_batches(read_topic(spark, source, list(topics), fmt=fmt, stream=True, options=options), write, checkpoint, trigger)


def word_snapshot_stream(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str, every_ms: int = 1000,
                         trigger=None) -> StreamingQuery:
    """Every word's count so far at each tick of a stream of lines; :func:`word_snapshots` reads them.

    A tick is final once a line of a later one has come.  The newest tick stays open:
    its counts are all that the next batch needs.  A line that comes after its tick
    became final counts in the open one, so counts never fall.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        left = left_by(spark, f"{sink}/open", COUNTS, batch_id - 1)
        since = left.agg(F.max("tick_ms")).first()[0]
        per_tick, ticks = counts_in_ticks(batch, every_ms, since)
        per_tick = per_tick.unionByName(left.withColumnRenamed("n", "c")).groupBy("word", "tick_ms").agg(F.sum("c").alias("c"))
        counts = materialize(counts_at_ticks(per_tick, ticks.union(left.select("tick_ms")).distinct()))
        newest = F.lit(counts.agg(F.max("tick_ms")).first()[0])
        write_batch(counts.where(F.col("tick_ms") < newest), f"{sink}/final", batch_id)
        write_batch(counts.where(F.col("tick_ms") == newest), f"{sink}/open", batch_id)
        discard(counts)
    return start_batches(lines, write, checkpoint, trigger)


def word_snapshots(spark: SparkSession, sink: str) -> DataFrame:
    """(tick_ms, word, n) of a stream that has ended: its final ticks and the one still open."""
    final, still_open = (spark.read.schema(f"{COUNTS}, batch_id long").parquet(f"{sink}/{name}") for name in ("final", "open"))
    last = still_open.agg(F.max("batch_id")).first()[0]
    return final.unionByName(still_open.where(F.col("batch_id") == F.lit(last))).drop("batch_id")
