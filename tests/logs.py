"""Builders of small record logs for tests."""

import datetime as dt
import json

from logweave.sources.topics import LOG_SCHEMA

BASE_MS = 1_700_000_000_000


def reading_value(sensor, value, t_ms, rid=None):
    body = {"id": rid or f"r{sensor}{t_ms}", "sensorId": sensor, "value": value, "timestamp": t_ms}
    return json.dumps(body, separators=(",", ":"))


def make_log(spark, records):
    """records: (topic, partition, offset, key, value_text_or_None, append_ms)."""
    rows = []
    for topic, part, off, key, value, append_ms in records:
        rows.append((None if key is None else key.encode(),
                     None if value is None else value.encode(),
                     topic, part, off,
                     dt.datetime.fromtimestamp(append_ms / 1000, tz=dt.timezone.utc), 0))
    return spark.createDataFrame(rows, LOG_SCHEMA)


def readings_log(spark, side_rows, sensor="s1", base=BASE_MS):
    """side_rows: {topic: [(t_offset_ms, value), ...]} in offset order, one partition each."""
    recs = []
    for topic, rows in side_rows.items():
        for off, (t, v) in enumerate(rows):
            recs.append((topic, 0, off, sensor, reading_value(sensor, v, base + t, f"{topic}-{off}"),
                         base + t + 3))
    return make_log(spark, recs)
