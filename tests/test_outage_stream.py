"""Silence alerts as a stream: raised in time, corrected, never repeated, and equal to the batch report."""

import json
import os

from conftest import data_root
from logweave.plans import reports, streams
from logweave.streaming.outages import current_outages, outage_stream

SCHEMA = "key binary, value binary, topic string, partition int, offset long, timestamp timestamp, timestampType int"


def append(spark, folder, offset, *readings):
    """Made-up records (sensor, reading time, append time), in seconds, as one more file of a log."""
    rows = [(None, json.dumps({"id": f"{offset + k}", "sensorId": s, "value": 20.0, "timestamp": t * 1000}).encode(),
             "temp-indoor", 0, offset + k, at) for k, (s, t, at) in enumerate(readings)]
    spark.createDataFrame(rows, "key binary, value binary, topic string, partition int, offset long, at long").selectExpr(
        "key", "value", "topic", "partition", "offset", "timestamp_seconds(at) timestamp", "0 timestampType").coalesce(
        1).write.mode("append").parquet(folder)


def run(spark, scratch):
    outage_stream(spark, f"{scratch}/log", f"{scratch}/out", f"{scratch}/ck", delay="0 seconds",
                  trigger={"availableNow": True}).awaitTermination()
    changes = spark.read.parquet(f"{scratch}/out")
    return changes.count(), {(r.sensor_id, r.from_ms // 1000, r.to_ms and r.to_ms // 1000) for r in current_outages(changes).collect()}


def test_alerts_are_raised_during_a_silence_and_corrected(spark, scratch):
    append(spark, f"{scratch}/log", 0, ("a", 1000, 1000), ("b", 1000, 1000), ("b", 1055, 1055), ("b", 1110, 1110), ("b", 1150, 1150))
    assert run(spark, scratch)[1] == {("a", 1000, None)}          # a is still silent
    append(spark, f"{scratch}/log", 10, ("a", 1200, 1200), ("b", 1200, 1200))
    n, found = run(spark, scratch)                                # restarted: a is back, nothing is repeated
    assert (n, found) == (2, {("a", 1000, 1200)})
    append(spark, f"{scratch}/log", 20, ("a", 1100, 1210), ("b", 1210, 1210))
    assert run(spark, scratch)[1] == {("a", 1000, 1100), ("a", 1100, 1200)}  # a late reading splits the outage
    append(spark, f"{scratch}/log", 30, ("a", 1050, 1215), ("a", 1150, 1215))
    assert run(spark, scratch)[1] == set()                        # and later ones end both


def test_streamed_outages_equal_the_report(spark):
    path = os.path.join(data_root(), "sf0.001")
    want = {tuple(r) for r in reports.sensor_outages(spark, path).collect()}
    assert want and {tuple(r) for r in streams.sensor_outages(spark, path).collect()} == want
