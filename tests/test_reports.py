"""Reports on small made-up logs with hand-worked results."""

import datetime as dt
import json

from logs import BASE_MS, make_log, readings_log
from logweave.plans import reports


def at(ms):
    return dt.datetime.fromtimestamp((BASE_MS + ms) / 1000, tz=dt.timezone.utc)


def test_deliveries_count_when_their_outcome_came_back(spark):
    rows = [("t", 3, at(0), at(100), "acknowledged"), ("t", None, at(4999), at(5000), "error"), ("t", 1, at(10), None, None),
            ("t", 2, at(20), at(30), "Error"), ("t", 1, at(40), at(50), "acknowledged")]
    sends = spark.createDataFrame(rows, "topic string, partition int, sent_at timestamp, reported_at timestamp, outcome string")
    found = {r.window_ms - BASE_MS: tuple(r)[2:] for r in reports.delivery_audit_of(sends).collect()}
    assert found == {0: (5, 2, 0, [1, 3]), 5000: (0, 0, 1, [])}


def test_bars_take_first_and_last_price(spark):
    hour = BASE_MS - BASE_MS % 3_600_000

    def quote(k, t, price, **other):
        value = {"id": k, "symbol": "ABCD", "name": None, "price": price, "timestamp": hour + t} | other
        return "prices", 0, k, "ABCD", json.dumps(value), hour

    log = make_log(spark, [quote(1, 50, 3.0), quote(2, 10, 5.0), quote(3, 99, 4.0), quote(4, 3_600_000 * 5, 7), quote(5, 1, -1.0),
                           quote(6, 1, 9.0, symbol=7), quote(7, 1, 9.0, id="x")])
    bars = [tuple(r)[2:] for r in reports.hourly_bars_of(log).orderBy("hour_start").collect()]
    assert bars == [(5.0, 5.0, 3.0, 4.0, 3, None), (7.0, 7.0, 7.0, 7.0, 1, 4.0)]


def test_versions_of_a_firm(spark):
    one, two = (1, "A", None, "x"), (1, "B", None, "x")
    rows = [(1, "r", 10, None, one), (2, "u", 20, one, one), (3, "u", 30, one, two), (3, "u", 30, one, two), (4, "d", 40, two, None),
            (5, "d", 50, two, None), (6, "c", 60, None, two), (7, "u", 70, None, None)]
    firm = "struct<id: long, name: string, eik: string, address: string>"
    changes = spark.createDataFrame(rows, f"change_seq long, op string, ts_ms long, before {firm}, after {firm}")
    found = [(r.change_seq, r.name, r.valid_from_ms, r.valid_to_ms) for r in reports.firm_versions(changes).orderBy("change_seq").collect()]
    assert found == [(1, "A", 10, 30), (3, "B", 30, 40), (6, "B", 60, None)]


def test_outages_between_readings_and_at_the_end(spark):
    times = [0, 60_000, 59_000, 120_001, 190_000, 190_000]
    log = readings_log(spark, {"temp-indoor": [(t, 20.0) for t in times]}).union(
        readings_log(spark, {"temp-indoor": [(300_000, 20.0)]}, sensor="s2"))
    found = [(r.sensor_id, r.from_ms - BASE_MS, r.to_ms and r.to_ms - BASE_MS, r.silent_ms) for r in reports.outages_of(log).orderBy("from_ms").collect()]
    assert found == [("s1", 60_000, 120_001 + 0, 60_001), ("s1", 120_001, 190_000, 69_999), ("s1", 190_000, None, 110_000)]


def test_grace_that_counts_every_reading(spark):
    log = readings_log(spark, {"temp-indoor": [(0, 20.0)] * 98 + [(20_000, 20.0), (1000, 20.0)]})
    assert tuple(reports.grace_of(log).first()) == ("temp-indoor", 100, 1, 0, 15_001, 15_001)


def test_lines_round_exact_decimals(spark):
    log = readings_log(spark, {"temp-indoor": [(100, 30.25), (4100, 31.25), (5000, 0.000005), (5001, -1.000015), (10_000, 1.0)]})
    lines = [r.line for r in reports.stats_lines_of(log).orderBy("window_ms").collect()]
    assert lines == [
        f"INTERNAL -> Count:  2, Sum:  61.50000, Avg: 30.75000,  Min: 30.25000,  Max: 31.25000, Time: {BASE_MS + 4100}",
        f"INTERNAL -> Count:  2, Sum:  -1.00001, Avg: -0.50001,  Min: -1.00002,  Max:  0.00001, Time: {BASE_MS + 5001}"]
