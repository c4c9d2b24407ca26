"""Reading times written as numbers and as date-time arrays."""

from datetime import datetime

import pytest

from logweave.operators.readings import decode_mixed_times

GOOD = {"1770000000123": datetime(2026, 2, 2, 2, 40, 0, 123000), "[2026,2,2,2,40]": datetime(2026, 2, 2, 2, 40),
        "[2026,2,2,2,40,7]": datetime(2026, 2, 2, 2, 40, 7), "[2024,2,29,0,0,59,999999999]": datetime(2024, 2, 29, 0, 0, 59, 999999),
        "[1969,12,31,23,59,59,500000000]": datetime(1969, 12, 31, 23, 59, 59, 500000)}
BAD = ["[2026,2,2,2]", "[2026,2,2,2,40,7,0,0]", "[2026,2,30,2,40]", "[2026,13,1,2,40]", "[2026,2,2,24,0]", "[2026,2,2,2,60]",
       "[2026,2,2,2,40,60]", "[2026,2,2,2,40,1,1000000000]", "[2026,2,2,2,40.5]", '[2026,2,2,2,"40"]', "[2026,2,2,2,null]",
       "[]", "null", '"1770000000123"', "1.5", "[2026,2,2,2,40,-1]", "[99999999999,2,2,2,40]", "{}", "true"]


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_in_either_form(spark, zone):
    texts = [f'{{"id":"r","sensorId":"s","value":900,"timestamp":{t}}}' for t in [*GOOD, *BAD]]
    texts += ['{"sensorId":"s","value":1,"timestamp":[2026,2,2,2,40]}', '{"id":"r","sensorId":"s","value":"1","timestamp":1}',
              '{"id":"r","sensorId":"s","value":1}', '{"id":"r","sensorId":"s","value":1,"timestamp":[2026,2,2', None]
    log = spark.createDataFrame([("t", 0, k, t) for k, t in enumerate(texts)], "topic string, partition int, offset long, value string")
    log = log.selectExpr("*", "cast(null as binary) key", "current_timestamp() timestamp")
    old = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        found = decode_mixed_times(log).selectExpr("offset", "unix_micros(reading_time) t").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", old)
    epoch = datetime(1970, 1, 1)
    want = {k: round((t - epoch).total_seconds() * 1_000_000) for k, t in enumerate(GOOD.values())}
    assert {r.offset: r.t for r in found} == want


def test_each_value_is_parsed_once(spark):
    log = spark.createDataFrame([("t", 0, 0, "{}")], "topic string, partition int, offset long, value string")
    plan = decode_mixed_times(log)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
    assert plan.count("parseJson(") <= 2  # for an id or a sensor id that looks like a number
