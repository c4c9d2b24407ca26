"""Small hand-worked cases for the operators."""

import datetime as dt

from pyspark.sql import functions as F

from logweave.operators.aggregates import compact_latest
from logweave.operators.readings import decode_readings, in_bounds, valid_readings, with_lateness
from logweave.operators.routing import route_by_integer, route_by_ordinal, route_by_suffix, route_hot_keys
from logweave.operators.windows import window_stats
from logs import BASE_MS, make_log, reading_value


def test_compaction_keeps_last_value_per_key(spark):
    seq = [("p3", "10"), ("p5", "7"), ("p3", "11"), ("p6", "25"), ("p6", "12"), ("p5", "14"), ("p5", "17")]
    log = make_log(spark, [("t", 0, i, k, v, BASE_MS + i) for i, (k, v) in enumerate(seq)])
    got = {(r.key.decode(), r.value.decode()) for r in compact_latest(log).collect()}
    assert got == {("p3", "11"), ("p5", "17"), ("p6", "12")}


def test_compaction_drops_tombstoned_keys_and_null_keys(spark):
    log = make_log(spark, [("t", 0, 0, "a", "1", BASE_MS), ("t", 0, 1, "a", None, BASE_MS + 1),
                           ("t", 0, 2, None, "x", BASE_MS + 2), ("t", 1, 0, "a", "2", BASE_MS)])
    got = {(r.partition, r.key.decode(), r.value.decode()) for r in compact_latest(log).collect()}
    assert got == {(1, "a", "2")}


def test_bounds_are_strict(spark):
    vals = [-15.0, -14.99, 59.99, 60.0, float("nan"), None]
    df = spark.createDataFrame([(v,) for v in vals], "v double")
    kept = [r.v for r in df.where(in_bounds("v")).collect()]
    assert sorted(kept) == [-14.99, 59.99]


def test_late_readings_by_partition_stream_time(spark):
    times = [1000, 6000, 2000, 3000, 11000]
    log = make_log(spark, [("temp-indoor", 0, i, "s", reading_value("s", 30.0, t), BASE_MS + i)
                           for i, t in enumerate(times)])
    flagged = with_lateness(valid_readings(decode_readings(log)))
    late = {r.t_ms: r.late for r in flagged.collect()}
    assert late == {1000: False, 6000: False, 2000: True, 3000: True, 11000: False}
    counts = {r.window_ms: r.n for r in window_stats(flagged.where(~F.col("late"))).collect()}
    assert counts == {0: 1, 5000: 1, 10000: 1}


def test_lateness_spans_offset_blocks(spark):
    # Blocks of two offsets: the late reading's stream time comes from an earlier block.
    times = [1000, 9000, 2000, 2500, 3000]
    log = make_log(spark, [("temp-indoor", 0, i, "s", reading_value("s", 30.0, t), BASE_MS + i)
                           for i, t in enumerate(times)])
    flagged = with_lateness(valid_readings(decode_readings(log)), offset_block=2)
    assert {r.t_ms: r.late for r in flagged.collect()} == {1000: False, 9000: False, 2000: True,
                                                           2500: True, 3000: True}


def test_true_maximum_and_last_value(spark):
    def stats(values):
        log = make_log(spark, [("temp-indoor", 0, i, "s", reading_value("s", v, 100 + i), BASE_MS + i)
                               for i, v in enumerate(values)])
        v = with_lateness(valid_readings(decode_readings(log)))
        return window_stats(v).first()
    r = stats([34.0, 26.0])
    assert (r.max_value, r.last_value) == (34.0, 26.0)
    assert stats([-5.0, -3.0]).max_value == -3.0


def test_decode_marks_tombstones_and_corrupt_values(spark):
    # Made-up records for the test, including deliberately broken values.
    log = make_log(spark, [
        ("t", 0, 0, "s", reading_value("s", 1.0, 5), BASE_MS),
        ("t", 0, 1, "s", None, BASE_MS),
        ("t", 0, 2, "s", '{"id":"x","sensorId":"s","value":2', BASE_MS),   # cut off
        ("t", 0, 3, "s", "s;3.0;17", BASE_MS),                              # not JSON
        ("t", 0, 4, "s", '{"id":"y","sensorId":"s","value":"warm","timestamp":9}', BASE_MS),
        ("t", 0, 5, "s", '{"id":"z","sensorId":"s","value":null,"unit":"C"}', BASE_MS),
    ])
    got = {r.offset: (r.status, r.value, r.t_ms) for r in decode_readings(log).collect()}
    assert got[0] == ("ok", 1.0, 5)
    assert got[1][0] == "tombstone"
    assert got[2][0] == "corrupt" and got[3][0] == "corrupt"
    assert got[4] == ("ok", None, 9)
    assert got[5] == ("ok", None, None)


def test_routes(spark):
    df = spark.createDataFrame([("QZLM", 7, "a.b.13"), ("JOKA", -7, "nodot"), ("ZZZZ", None, "x.y"),
                                (None, 3, "a.5")], "sym string, k long, name string")
    out = df.select(route_by_ordinal(F.col("sym"), ["QZLM", "KRVA", "BXNO", "TLPQ", "MZRD", "WUFE", "JOKA"], 4)
                    .alias("o"), route_by_integer(F.col("k"), 6, F.lit(1)).alias("i"),
                    route_by_suffix(F.col("name"), 4).alias("s")).collect()
    assert [r.o for r in out] == [0, 2, 0, 0]
    assert [r.i for r in out] == [1, 5, 1, 3]
    assert [r.s for r in out] == [1, 0, 0, 1]


def test_hot_key_routes(spark):
    rows = [("h0", 0, i) for i in range(30)] + [("h1", 1, i) for i in range(30)] + \
           [(f"k{j}", j, 0) for j in range(8)] + [("stranger", None, 0)]
    df = spark.createDataFrame(rows, "key string, idx long, salt long")
    df = df.withColumn("known", F.when(~F.col("key").isin("h0", "h1", "stranger"), F.col("idx")))
    r = df.select("key", "known", route_hot_keys(F.col("key"), ["h0", "h1"], F.col("known"),
                                                 F.col("salt"), 12).alias("route")).collect()
    hot0 = {x.route for x in r if x.key == "h0"}
    hot1 = {x.route for x in r if x.key == "h1"}
    assert hot0 == {0, 1, 2} and hot1 == {3, 4, 5}
    for x in r:
        if x.known is not None:
            assert x.route == 6 + x.known % 6
    assert [x.route for x in r if x.key == "stranger"] == [11]


def test_time_parts_roundtrip(spark):
    from logweave.functions.time import utc_parts
    rows = [(1769990411725,), (1769990400000,), (1769990401000,), (-1,)]
    df = spark.createDataFrame(rows, "ms long").select("ms", utc_parts(F.col("ms")).alias("p"))
    got = {r.ms: r.p for r in df.collect()}
    assert got[1769990411725] == [2026, 2, 2, 0, 0, 11, 725000000]
    assert got[1769990400000] == [2026, 2, 2, 0, 0]
    assert got[1769990401000] == [2026, 2, 2, 0, 0, 1]
    assert got[-1] == [1969, 12, 31, 23, 59, 59, 999000000]
    epoch = dt.datetime(1970, 1, 1)
    for ms, p in got.items():
        p = p + [0] * (7 - len(p))
        assert dt.datetime(*p[:6], p[6] // 1000) == epoch + dt.timedelta(milliseconds=ms)


def test_time_parts_ignore_session_zone(spark):
    from logweave.functions.time import utc_day, utc_parts
    zone = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        r = spark.createDataFrame([(1769990400000,)], "ms long").select(
            utc_day("ms").alias("d"), utc_parts("ms").alias("p")).first()
        assert r.d == dt.date(2026, 2, 2) and r.p == [2026, 2, 2, 0, 0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_merge_changes_is_idempotent(spark):
    from logweave.plans.logs import current_rows, merge_changes
    schema = ("change_seq long, op string, ts_ms long, before struct<id long, name string, eik string, "
              "address string>, after struct<id long, name string, eik string, address string>, table_name string")
    rows = [(1, "r", 0, None, (1, "A", "1", "x"), "firms"), (2, "c", 0, None, (2, "B", "2", None), "firms"),
            (3, "u", 0, (1, "A", "1", "x"), (1, "A2", "1", "y"), "firms"), (4, "d", 0, (2, "B", "2", None), None, "firms"),
            (4, "d", 0, (2, "B", "2", None), None, "firms")]
    ch = spark.createDataFrame(rows, schema)
    once = merge_changes(None, ch)
    twice = merge_changes(once, ch)
    want = {(1, "A2", "1", "y")}
    assert {tuple(r) for r in current_rows(once).collect()} == want
    assert {tuple(r) for r in current_rows(twice).collect()} == want
    assert sorted(map(tuple, once.collect())) == sorted(map(tuple, twice.collect()))


def test_rows_land_in_their_route_partition(spark):
    from logweave.operators.routing import repartition_by_route
    df = spark.createDataFrame([(i, i % 5) for i in range(50)], "id long, route int")
    out = repartition_by_route(df, "route", 5).select("route", F.spark_partition_id().alias("p")).collect()
    assert all(r.route == r.p for r in out)
