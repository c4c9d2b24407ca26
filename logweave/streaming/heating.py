"""The heating bill as a streaming query that publishes each line once, when it can no longer change.

Every micro-batch closes windows as :mod:`logweave.streaming.windows` does and pairs the newly
closed ones with recent windows of the other side. A window still open ends after the time that
all partitions have passed, so each later pair comes after the *horizon*, one window length before that
time. Pairs up to the horizon are published, each sensor's bill going on from its last line.

State follows the newest readings and the number of sensors, not the length of the log: windows that
can still be paired, pairs behind the horizon and one last line per sensor.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logweave.operators.joins import interval_join
from logweave.operators.readings import INDOOR, OUTDOOR, WINDOW_MS
from logweave.plans.sensors import JOIN_WITHIN_MS, bill_from_pairs, bill_line
from logweave.sources.topics import read_topic
from logweave.streaming.sinks import read_if_exists
from logweave.streaming.windows import (WINDOW_KEY, BatchTables, advance, closing_times, last_batch, start_batches,
                                        windows_left)

RECENT = "topic string, sensor_id string, window_ms long, mean double, last_ms long"
PAIRS = "sensor_id string, indoor_window_ms long, outdoor_window_ms long, time_ms long, difference double"
PAIR_KEY = ["sensor_id", "indoor_window_ms", "outdoor_window_ms"]


def new_pairs(windows: DataFrame, within_ms: int = JOIN_WITHIN_MS) -> DataFrame:
    """Pairs of an indoor and an outdoor window of a sensor of which at least one is ``new``."""
    def side(topic: str, tag: str) -> DataFrame:
        return windows.where(F.col("topic") == topic).select(
            "sensor_id", F.col("window_ms").alias(f"{tag}_window_ms"),
            *(F.col(c).alias(f"{c}_{tag}") for c in ("mean", "last_ms", "new")))
    pairs = interval_join(side(INDOOR, "indoor"), side(OUTDOOR, "outdoor"), ["sensor_id"],
                          "last_ms_indoor", "last_ms_outdoor", within_ms)
    return pairs.where("new_indoor or new_outdoor").select(
        *PAIR_KEY, F.greatest("last_ms_indoor", "last_ms_outdoor").alias("time_ms"),
        (F.col("mean_indoor") - F.col("mean_outdoor")).alias("difference"))


def continued_bills(due: DataFrame, last_lines: DataFrame, clamp: bool = True) -> DataFrame:
    """The bill of each ``due`` pair, going on from its sensor's last published line.

    The last line comes first in its sensor's order, so it only gives the next pair its previous time.
    """
    base = last_lines.select("sensor_id", F.col("bill").alias("base"))
    going_on = last_lines.select(*due.columns).join(due.select("sensor_id").distinct(), "sensor_id", "left_semi")
    return (bill_from_pairs(due.unionByName(going_on), clamp)
            .join(last_lines.select(*PAIR_KEY), PAIR_KEY, "left_anti").join(base, "sensor_id", "left")
            .withColumn("bill", F.col("bill") + F.coalesce("base", F.lit(0.0))).drop("base"))


def publish_bills(tables: BatchTables, batch_id: int, closed: DataFrame, horizon_ms: int | None,
                  clamp: bool = True) -> DataFrame:
    """Pair newly closed windows and store the lines of all pairs up to the horizon (none if it is null)."""
    horizon = F.lit(horizon_ms).cast("long")
    reached = F.coalesce(F.col("time_ms") <= horizon, F.lit(False))
    new = closed.select(*WINDOW_KEY, (F.col("total") / F.col("n")).alias("mean"), F.col("last.t_ms").alias("last_ms"))
    windows = (tables.read("recent", batch_id - 1, RECENT).withColumn("new", F.lit(False))
               .unionByName(new.withColumn("new", F.lit(True))))
    waiting = tables.read("pairs", batch_id - 1, f"{PAIRS}, due boolean").where("not due").drop("due")
    pairs = tables.write("pairs", batch_id, waiting.unionByName(new_pairs(windows)).withColumn("due", reached), PAIR_KEY)
    last_lines = tables.read("last_lines", batch_id - 1, f"{PAIRS}, bill double")
    bills = continued_bills(pairs.where("due").drop("due"), last_lines, clamp)
    lines = tables.write("lines", batch_id, bills.withColumn("line", bill_line(
        F.col("sensor_id"), F.col("bill"), F.col("time_ms"))), PAIR_KEY, state=False)
    newest = F.max_by(F.struct(*last_lines.columns[1:]), F.struct("time_ms", *PAIR_KEY[1:])).alias("newest")
    tables.write("last_lines", batch_id, last_lines.unionByName(lines.drop("line")).groupBy("sensor_id").agg(newest)
                 .select("sensor_id", "newest.*"), ["sensor_id"])
    pairable = F.coalesce(F.col("last_ms") + JOIN_WITHIN_MS > horizon, F.lit(True))
    tables.write("recent", batch_id, windows.where(pairable).drop("new"), WINDOW_KEY)
    return lines


def heating_bill_stream(spark: SparkSession, source: str, out: str, checkpoint: str, partitions: Mapping[str, int],
                        clamp: bool = True, fmt: str = "parquet", options=None, trigger=None,
                        publish: Callable[[DataFrame], None] | None = None) -> StreamingQuery:
    """Publish the heating bill of both topics to the table ``lines`` below ``out``.

    ``partitions`` gives the number of partitions of each topic. ``publish`` receives each batch's
    lines, for a topic; a replayed batch publishes them again. After the log's end, :func:`finish_bill` adds the rest.
    """
    tables = BatchTables(spark, out)

    def write(batch: DataFrame, batch_id: int) -> None:
        progress, windows = advance(tables, batch, batch_id, partitions)
        passed = F.when(F.count("closed_ms") == F.count(F.lit(1)), F.min("closed_ms"))
        horizon = closing_times(progress).agg(passed - WINDOW_MS).first()[0]
        lines = publish_bills(tables, batch_id, windows.where("closed"), horizon, clamp)
        if publish:
            publish(lines)
        tables.forget_before(batch_id)
    return start_batches(read_topic(spark, source, list(partitions), fmt=fmt, stream=True, options=options),
                         write, checkpoint, trigger)


def finish_bill(spark: SparkSession, out: str, clamp: bool = True) -> DataFrame:
    """Publish what the end of the log makes final and return all published lines.

    Call it only after the last record, when the query has stopped; calling it again changes nothing.
    """
    tables, last = BatchTables(spark, out), last_batch(spark, out)
    publish_bills(tables, last + 1, windows_left(tables, last).where("closed"), (1 << 63) - 1, clamp)
    return published_lines(spark, out)


def published_lines(spark: SparkSession, out: str) -> DataFrame:
    lines = read_if_exists(spark, f"{out}/lines")
    columns = f"{PAIRS}, bill double, line string"
    return spark.createDataFrame([], columns) if lines is None else lines.drop("batch_id")
