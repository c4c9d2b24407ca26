"""Jobs on small made-up tables with hand-worked results."""

import datetime as dt
import json
import os
from decimal import ROUND_HALF_UP, Decimal

from conftest import data_root
from logs import BASE_MS, make_log, reading_value
from logweave.plans import catalog, logs, sensors, streams, users
from logweave.sources.stored import read_stored, store_tables

NOON = dt.datetime(2026, 1, 5, 12, tzinfo=dt.timezone.utc)
FIRM = "struct<id: long, name: string, eik: string, address: string>"


def save(folder, **tables):
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    return folder


def rows(df, key="offset"):
    return [tuple(r) for r in df.orderBy(key).collect()]


def readings(spark, folder):
    values = [reading_value("s2", 20.5, 7, "a"), reading_value("s2", -15, 8, "b"), reading_value("s1", None, 9, "c"), None, "not json",
              reading_value("hf-sensor-01", 59.9, 10, "d"), reading_value("s1", 60, 11, "e"), '{"id":"f","value":3}']
    values += [reading_value("hf-sensor-02", 1, 12, f"g{k}") for k in range(40)]
    return save(folder, temperature_log=make_log(spark, [("temp-indoor", 0, k, "k", v, BASE_MS) for k, v in enumerate(values)]))


def test_decoded_readings_and_corrupt_records(spark, scratch):
    found = rows(sensors.decode_readings_job(spark, readings(spark, scratch), f"{scratch}/store"))
    assert [r[3:] for r in found[:8]] == [
        ("ok", "a", "s2", 20.5, 7), ("ok", "b", "s2", -15.0, 8), ("ok", "c", "s1", None, 9), ("tombstone", None, None, None, None),
        ("corrupt", None, None, None, None), ("ok", "d", "hf-sensor-01", 59.9, 10), ("ok", "e", "s1", 60.0, 11), ("ok", "f", None, 3.0, None)]
    assert [(r.offset, r.value_text) for r in read_stored(spark, f"{scratch}/store", "corrupt_records").collect()] == [(4, "not json")]


def test_verdicts_and_quality(spark, scratch):
    readings(spark, scratch)
    found = {r[2]: r[5] for r in rows(sensors.validate_readings(spark, scratch, f"{scratch}/store"))}
    assert {k: v for k, v in found.items() if k < 8} == {0: "valid", 1: "out_of_range", 2: "missing", 5: "valid", 6: "out_of_range"}
    assert [r[2] for r in rows(read_stored(spark, f"{scratch}/store", "rejected_readings"))] == [1, 2, 6]
    assert rows(sensors.sensor_quality_report(spark, scratch), "sensor_id") == [
        ("temp-indoor", "hf-sensor-01", 1, 0, 0), ("temp-indoor", "hf-sensor-02", 40, 0, 0),
        ("temp-indoor", "s1", 0, 1, 1), ("temp-indoor", "s2", 1, 1, 0)]


def test_hot_sensors_use_three_partitions(spark, scratch):
    found = rows(logs.route_hot_sensors(spark, readings(spark, scratch)))
    assert [r[4] for r in found if r[3] == "s1"] == [6, 6] and [r[4] for r in found if r[3] == "s2"] == [7, 7]
    assert {r[4] for r in found if r[3] == "hf-sensor-01"} <= {0, 1, 2} and {r[4] for r in found if r[3] == "hf-sensor-02"} == {3, 4, 5}


def test_handler_sees_every_record(spark, scratch):
    found = sensors.for_each_reading(spark, readings(spark, scratch)).orderBy("offset").collect()
    assert len(found) == 48 and [r.offset for r in found if r.error is not None] == [3, 4, 7]


def test_quotes_as_maps_and_back(spark, scratch):
    values = ['{"id":1,"symbol":"QZLM","price":2.50,"Extra":null}', "{} x", None, '{"id":2,"name":"é","timestamp":5}',
              r'{"name":"x\":1","symbol":"y", ":5" : 1e3 ,"timestamp":-0}', '{"a":{"b":1},"id":3}']
    save(scratch, quote_log=make_log(spark, [("prices", 0, k, "k", v, BASE_MS) for k, v in enumerate(values)]))
    assert [r[2] for r in rows(logs.decode_json_map_job(spark, scratch))] == [
        {"id": "1", "symbol": "QZLM", "price": "2.50", "Extra": None}, {}, {}, {"id": "2", "name": "é", "timestamp": "5"},
        {"name": 'x":1', "symbol": "y", ":5": "1e3", "timestamp": "-0"}, {"a": '{"b":1}', "id": "3"}]
    assert [(r[1], json.loads(r[2])) for r in rows(logs.encode_quotes_json(spark, scratch))[:2]] == [
        (0, {"id": 1, "symbol": "QZLM", "name": None, "price": 2.5, "timestamp": None}),
        (3, {"id": 2, "symbol": None, "name": "é", "price": None, "timestamp": 5})]


def test_prices_are_stored_by_id_range(spark, scratch):
    quote = '{{"id":{0},"symbol":"QZLM","name":"n","price":1.5,"timestamp":{1}}}'
    values = [quote.format(k, BASE_MS) for k in (1, 2, 3, 9, 12)]
    offsets = spark.createDataFrame([], "consumer string, topic string, partition int, offset long")
    save(scratch, quote_log=make_log(spark, [("prices", 0, k, "k", v, BASE_MS) for k, v in enumerate(values)]), saved_offsets=offsets)
    found = logs.price_store_scan(spark, scratch, store=f"{scratch}/store")
    assert {r.quote_id: r.range_id for r in found.collect()} == {1: 0, 2: 0, 3: 0, 9: 2, 12: 3}


def lines(spark, folder, *texts):
    made = [(k, "ab"[k % 2], k, line, NOON + dt.timedelta(seconds=k)) for k, line in enumerate(texts)]
    return save(folder, line_log=spark.createDataFrame(made, "line_id long, file string, line_no int, line string, ts timestamp"))


def test_keyed_processor_keeps_totals(spark, scratch):
    found = streams.process_keyed_job(spark, lines(spark, scratch, "x y", "z", "x y z")).collect()
    last = {r.file: (r.lines, r.tokens, r.last_ts.second) for r in sorted(found, key=lambda r: r.lines)}
    assert last == {"a": (2, 5, 2), "b": (1, 1, 1)}


def firm_changes(spark, *changes):
    return spark.createDataFrame(list(changes), f"change_seq long, op string, ts_ms long, before {FIRM}, after {FIRM}")


def test_integer_keys_route_by_remainder(spark, scratch):
    changes = firm_changes(spark, (1, "c", 1, None, (13, "A", None, None)), (2, "d", 2, (-1, "B", None, None), None), (3, "u", 3, None, None))
    found = rows(logs.route_by_integer_key(spark, save(scratch, firm_changes=changes)), "change_seq")
    assert found[:2] == [(1, "c", 13, 1), (2, "d", -1, 5)] and found[2][2] is None and 0 <= found[2][3] < 6


def test_stored_firms_take_each_change_once(spark, scratch):
    a, b = (1, "A", None, "x"), (2, "B", None, None)
    first = save(f"{scratch}/1", firm_changes=firm_changes(spark, (1, "c", 1, None, a), (2, "c", 2, None, b)))
    second = save(f"{scratch}/2", firm_changes=firm_changes(spark, (3, "d", 3, a, None)))
    store = f"{scratch}/store"
    assert rows(logs.firm_cdc_apply(spark, first, store), "id") == [a, b]
    assert rows(logs.firm_cdc_apply(spark, second, store), "id") == [b]
    for again in (first, second):
        assert rows(logs.firm_cdc_apply(spark, again, store), "id") == [b]


def test_a_rerun_stores_the_same_tables(spark, scratch):
    path = os.path.join(data_root(), "sf0.001")
    jobs = [(logs.next_offsets_job, ["saved_offsets"]),
            (catalog.delete_books_cascade, ["books", "book_authors"]), (catalog.delete_authors_restricted, ["authors", "author_deletions"])]
    for job, names in jobs:
        runs = []
        for _ in range(2):
            job(spark, path, store=f"{scratch}/store")
            runs.append([sorted(map(repr, read_stored(spark, f"{scratch}/store", name).collect())) for name in names])
        assert runs[0] == runs[1] and all(runs[0]), job.__name__


def test_a_store_shows_only_complete_versions(spark, scratch):
    one, two = spark.range(1), spark.range(2)
    assert read_stored(spark, scratch, "t") is None
    store_tables(spark, {"t": one, "u": one}, scratch)
    store_tables(spark, {"t": read_stored(spark, scratch, "t").union(two)}, scratch)
    two.write.parquet(f"{scratch}/unfinished/t")  # a run that stopped before its version was listed
    assert read_stored(spark, scratch, "t").count() == 3 and read_stored(spark, scratch, "u").count() == 1
    assert read_stored(spark, scratch, "v") is None


def test_bill_lines_have_fixed_widths(spark, scratch):
    path = os.path.join(data_root(), "sf0.001")
    bills = {(r.sensor_id, r.indoor_window_ms, r.outdoor_window_ms): r for r in sensors.heating_bill(spark, path).collect()}
    found = sensors.bill_report_lines(spark, path, f"{scratch}/store").collect()
    assert len(found) == len(bills) > 0
    for r in found:
        own = bills[r.sensor_id, r.indoor_window_ms, r.outdoor_window_ms]
        bill = str(Decimal(str(own.bill)).quantize(Decimal("0.00001"), ROUND_HALF_UP))
        assert r.line == f"SENSOR-ID: {r.sensor_id.rjust(12)} -> CONSUMED HEATING POWER:{bill.rjust(9)}, Time: {own.time_ms}"
