"""Windows and pairs of both topics as one stream: against a plain replay and the batch join, cut anywhere and restarted."""

import os

import pytest
from pyspark.sql import functions as F

from compare import assert_same_rows
from conftest import data_root
from logweave.operators.readings import decode_readings, valid_readings
from logweave.plans import reports, sensors, streams
from logweave.sources.tables import load_table
from logweave.streaming.stream_time import closed_windows_stream, in_stream_time, pair_stream

OPTIONS, NOW = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}, {"availableNow": True}


@pytest.fixture(scope="module")
def readings(spark):
    return load_table(spark, os.path.join(data_root(), "sf0.001"), "temperature_log")


def replay(valid):
    """{window: [n, total, min, max, last]} of closed windows, reading by reading."""
    now, windows = None, {}
    for r in sorted(valid.collect(), key=lambda r: (r.timestamp, r.topic, r.partition, r.offset)):
        start = r.t_ms - r.t_ms % 5000
        if now is None or now < start + 5000:
            windows.setdefault((r.topic, r.sensor_id, start), []).append((r.value, r.t_ms))
        now = r.t_ms if now is None else max(now, r.t_ms)
    return {k: (len(v), round(sum(x for x, _ in v), 6), min(v)[0], max(v)[0], max(t for _, t in v))
            for k, v in windows.items() if k[2] + 5000 <= now}


def found_windows(table):
    return {(r.topic, r.sensor_id, r.window_ms): (r.n, round(r.total, 6), r.min_value, r.max_value, r.last_ms)
            for r in table.where("n is not null").collect()}


def add_files(log, folder, cuts, first, last):
    """Parts ``first`` to ``last`` of the log, cut by append time."""
    times = sorted(r.timestamp for r in log.select("timestamp").collect())
    edges = [times[k * len(times) // cuts] for k in range(1, cuts)]
    for i in range(first, last + 1):
        part = log.where(F.col("timestamp") >= edges[i - 1]) if i else log
        part = part.where(F.col("timestamp") < edges[i]) if i < cuts - 1 else part
        part.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")


def test_windows_close_by_the_time_of_the_whole_stream(spark, readings, scratch):
    want = replay(valid_readings(decode_readings(readings)))
    for first, last in ((0, 1), (2, 2)):  # the second run continues from the checkpoint
        add_files(readings, f"{scratch}/in", 3, first, last)
        closed_windows_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", options=OPTIONS,
                              trigger=NOW).awaitTermination()
    final = spark.read.parquet(f"{scratch}/out/final")
    assert final.count() == len(want) and final.select("batch_id").distinct().count() == 3
    assert found_windows(final) == want
    both = streams.window_stats_stream_final(spark, os.path.join(data_root(), "sf0.001"))
    assert found_windows(both) == want
    by_topic = sensors.window_stats_final_of(readings)
    assert both.where("topic_rule_n is not null").count() == by_topic.count()


def test_the_running_time_goes_by_blocks(spark, readings):
    valid = valid_readings(decode_readings(readings))
    assert_same_rows(in_stream_time(valid, block_rows=100), in_stream_time(valid))


def test_streamed_pairs_equal_the_batch_join(spark, readings, scratch):
    for first, last in ((0, 1), (2, 2)):
        add_files(readings, f"{scratch}/in", 3, first, last)
        pair_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", delay="1 day", options=OPTIONS,
                    trigger=NOW).awaitTermination()
    assert_same_rows(spark.read.parquet(f"{scratch}/out"), sensors.interval_join_readings(spark, os.path.join(data_root(), "sf0.001")))


def test_firm_history_grows_with_its_changes(spark, scratch):
    changes = load_table(spark, os.path.join(data_root(), "sf0.001"), "firm_changes")
    want = reports.firm_versions(changes)
    middle = changes.approxQuantile("change_seq", [0.5], 0.0)[0]
    older, newer = changes.where(F.col("change_seq") <= middle), changes.where(F.col("change_seq") > middle)
    assert reports.add_firm_changes(spark, f"{scratch}/s", older).where("valid_to_ms is null").count()
    for part in (newer, newer, older, changes):
        assert_same_rows(reports.add_firm_changes(spark, f"{scratch}/s", part), want)
    assert_same_rows(reports.add_firm_changes(spark, f"{scratch}/other", newer.unionByName(older)), want)
