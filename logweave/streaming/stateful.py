"""Keyed processing that remembers earlier batches.

With ``transformWithStateInPandas``, a user processor receives, per key and
micro-batch, the key's new rows and its state handle, and may emit any number of
rows.  The per-occurrence word counter instead numbers each batch by blocks, so
that a frequent word is no single task, and keeps one count per word in a table
beside the query's checkpoint; a stopped and restarted stream continues every
count where it stopped.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StreamingQuery
from pyspark.sql.types import StructType

from logweave.functions.text import tokens
from logweave.operators.scans import running_count
from logweave.session import discard, materialize
from logweave.streaming.sinks import append_new, read_if_exists
from logweave.streaming.windows import BatchTables, start_batches

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb(spark: SparkSession) -> None:
    """Keyed state of stateful processors lives in the RocksDB state store."""
    spark.conf.set("spark.sql.streaming.stateStore.providerClass", ROCKSDB)


def process_keyed(stream: DataFrame, keys: Sequence[str], processor: StatefulProcessor,
                  schema: str | StructType, mode: str = "Append", time_mode: str = "None") -> DataFrame:
    """Run a user ``StatefulProcessor`` per key over a stream (or a batch DataFrame)."""
    return stream.groupBy(*keys).transformWithStateInPandas(
        statefulProcessor=processor, outputStructType=schema, outputMode=mode, timeMode=time_mode)


def token_rows(lines: DataFrame) -> DataFrame:
    return lines.select("line_id", "ts", F.posexplode(tokens(F.col("line"))).alias("position", "word")) \
                .withColumn("position", F.col("position").cast("int"))


def stateful_word_count(spark: SparkSession, lines: DataFrame, sink: str, checkpoint: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Per-occurrence running word counts from a stream of lines, kept in ``sink``.

    Rows of one batch are numbered by time, line and position.  Only the first
    batch of a run can be a replay; it adds the rows that ``sink`` lacks.
    """
    tables = BatchTables(spark, f"{checkpoint}/words")
    started = False

    def write(batch: DataFrame, batch_id: int) -> None:
        nonlocal started
        placed: list[DataFrame] = []

        def store(rows: DataFrame) -> DataFrame:
            placed.append(materialize(rows))
            return placed[-1]

        rows = running_count(token_rows(batch), ["word"], ["ts", "line_id", "position"], store=store)
        earlier = tables.read("counts", batch_id - 1, "word string, n long").select("word", "n")
        count = (F.col("running_count") + F.coalesce("n", F.lit(0))).alias("running_count")
        counted = rows.join(earlier, "word", "left").select("line_id", "position", "word", count, "ts")
        if not started and read_if_exists(spark, sink) is not None:
            append_new(counted, sink, ["word", "running_count"], range_col="line_id")
        else:
            counted.write.mode("append").parquet(sink)
        started = True
        new = placed[0].groupBy("word").agg(F.count(F.lit(1)).alias("n"))
        tables.write("counts", batch_id, earlier.unionByName(new).groupBy("word").agg(F.sum("n").alias("n")), ["word"])
        tables.forget_before(batch_id - 1)  # a replay of this batch needs the one before
        for table in placed:
            discard(table)

    return start_batches(lines, write, checkpoint, trigger)
