"""A log value is one complete JSON object, and a text field holds text."""

import pytest

from logweave.functions.json import QUOTE_SCHEMA, READING_SCHEMA, decode_json_map, is_json_object, with_parsed

GOOD = '{"id":"a","sensorId":"s","value":1.5,"timestamp":7}'


@pytest.mark.parametrize("text, complete", [
    (GOOD, True), (GOOD + " \n", True), ('{"id":"}{"}', True), ('{"id":{"x":[1]}}', True), ("{}", True),
    (GOOD + " tail", False), (GOOD + GOOD, False), (GOOD + "," + GOOD, False), (GOOD + "],[" + GOOD, False),
    (GOOD + ',"v":' + GOOD, False), (GOOD[:-1], False), ("[" + GOOD + "]", False), ("7", False), ("", False), (None, False)])
def test_one_complete_object(spark, text, complete):
    row = spark.createDataFrame([(text,)], "t string")
    parsed = with_parsed(row, "t", READING_SCHEMA, "r").select("r._ok", is_json_object("t"), decode_json_map("t")).first()
    assert parsed[0] == parsed[1] == complete
    assert complete or parsed[2] == {}


@pytest.mark.parametrize("value, kept", [
    ('"s1"', "s1"), ('"17"', "17"), ('"true"', "true"), ('"[x"', "[x"), ("17", None), ("-1.5e3", None), ("true", None),
    ("[1]", None), ('{"a":1}', None), ("null", None)])
def test_text_fields_hold_text(spark, value, kept):
    rows = spark.createDataFrame([(f'{{"id":{value},"sensorId":{value},"symbol":{value}}}',)], "t string")
    reading = with_parsed(rows, "t", READING_SCHEMA, "r").select("r.id", "r.sensorId", "r._ok").first()
    assert tuple(reading) == (kept, kept, True)
    assert with_parsed(rows, "t", QUOTE_SCHEMA, "q").select("q.symbol").first()[0] == kept


def test_fields_are_checked_once_however_often_they_are_named(spark):
    rows = spark.createDataFrame([(GOOD,)], "t string")
    sensor = with_parsed(rows, "t", READING_SCHEMA, "r").where("r.sensorId is not null and length(r.sensorId) < 9")
    used = sensor.selectExpr("r.sensorId", "upper(r.sensorId) name", "r.id")
    assert used.first().name == "S"
    assert used._jdf.queryExecution().optimizedPlan().toString().count("RLIKE") == 2  # one for each text field
