"""Streamed windows and bills equal the batch jobs on unsorted readings, cut anywhere and restarted."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_root
from logs import BASE_MS, make_log, reading_value
from logweave.plans import sensors
from logweave.sources.tables import load_table
from logweave.streaming.heating import finish_bill, heating_bill_stream, published_lines
from logweave.streaming.windows import BatchTables, advance, window_results, window_stats_stream

OPTIONS = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}
NOW = {"availableNow": True}


def run(query):
    query.awaitTermination()
    assert query.exception() is None


def partitions_of(log):
    return {r.topic: r.n for r in log.groupBy("topic").agg((F.max("partition") + 1).alias("n")).collect()}


def add_files(log, folder, cuts, first, last):
    """Files ``first`` to ``last`` of the log cut into ranges of offsets, oldest first."""
    top = log.agg(F.max("offset")).first()[0] + 1
    for i in range(first, last + 1):
        log.where((F.col("offset") >= i * top // cuts) & (F.col("offset") < (i + 1) * top // cuts)) \
           .coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


@pytest.fixture(scope="module")
def readings(spark):
    return load_table(spark, os.path.join(data_root(), "sf0.001"), "temperature_log")


def test_windows_follow_each_partitions_own_lateness(spark, readings, scratch):
    sizes = partitions_of(readings)
    seen = []
    for first, last in ((0, 1), (2, 3)):  # the second run continues from the checkpoint
        add_files(readings, f"{scratch}/in", 4, first, last)
        run(window_stats_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", sizes, options=OPTIONS,
                                trigger=NOW, publish=lambda rows: seen.append(rows.count())))
    assert len(seen) == 4
    early = spark.read.parquet(f"{scratch}/out/final")
    assert early.count() > 0  # windows are published while the log goes on
    want = sensors.window_stats_final_of(readings)
    assert_same_rows(window_results(spark, f"{scratch}/out").select(*want.columns), want)
    everything = sensors.window_stats_of(readings)
    assert_same_rows(window_results(spark, f"{scratch}/out", still_open=True).select(*everything.columns), everything)


def test_bill_is_published_once_and_equals_the_batch_bill(spark, readings, scratch):
    sizes = partitions_of(readings)
    before = None
    for first, last in ((0, 1), (2, 2)):
        add_files(readings, f"{scratch}/in", 3, first, last)
        run(heating_bill_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", sizes, options=OPTIONS,
                                trigger=NOW))
        before = before or published_lines(spark, f"{scratch}/out").count()
    assert before > 0
    want = sensors.heating_bill_of(readings)
    for _ in range(2):  # finishing twice publishes nothing twice
        assert_same_rows(finish_bill(spark, f"{scratch}/out").select(*want.columns), want)


def test_redelivered_records_and_slow_partitions(spark, scratch):
    # Made-up readings: partition 1 still adds to the first window after partition 0 has passed it.
    def record(partition, offset, t_ms, value):
        return ("temp-indoor", partition, offset, "s1", reading_value("s1", value, BASE_MS + t_ms), BASE_MS + t_ms)
    first = [record(0, 0, 1000, 20.0), record(0, 1, 7000, 22.0)]
    second = [record(0, 1, 7000, 22.0), record(0, 2, 2000, 50.0), record(1, 0, 3000, 30.0), record(1, 1, 12000, 25.0)]
    for i, rows in enumerate((first, second)):
        make_log(spark, rows).coalesce(1).write.parquet(f"{scratch}/in/part-{i}")
        run(window_stats_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", {"temp-indoor": 2},
                                options=OPTIONS, trigger=NOW))
        final = window_results(spark, f"{scratch}/out").orderBy("window_ms").collect()
        published = os.path.exists(f"{scratch}/out/final")
        assert published == (i == 1)
    assert [(r.window_ms - BASE_MS, r.n, r.total, r.last_value) for r in final] == [(0, 2, 50.0, 30.0),
                                                                                   (5000, 1, 22.0, 22.0)]


def test_each_record_of_a_batch_is_parsed_once(spark, scratch):
    # Made-up readings: the second comes twice, and the last one is late.
    times = [(0, 1000), (1, 2000), (1, 2000), (2, 6000), (3, 3000)]
    log = make_log(spark, [("temp-indoor", 0, offset, "s1", reading_value("s1", 20.0, BASE_MS + t), BASE_MS + t)
                           for offset, t in times])
    read = spark.sparkContext.accumulator(0)

    def counted(value):
        read.add(1)
        return value
    batch = log.withColumn("value", F.udf(counted, "binary").asNondeterministic()("value"))
    progress, windows = advance(BatchTables(spark, scratch), batch, 0, {"temp-indoor": 1})
    assert [(r.window_ms - BASE_MS, r.n, r.closed) for r in windows.orderBy("window_ms").collect()] == [
        (0, 2, True), (5000, 1, False)]
    assert [(r.next_offset, r.max_ms - BASE_MS) for r in progress.collect()] == [(4, 6000)]
    assert read.value == len(times)
