"""Alerts for silent sensors, raised by timers while the silence lasts and corrected by late readings.

Each sensor of a topic keeps the stretches of time in which its readings follow
each other within the limit.  What lies between two stretches is an outage.  A timer set
behind the last reading raises the alert.  Timers run on the append time of records: a reading's
own time may come late, but the log's clock goes on.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle, StreamingQuery
from pyspark.sql.types import ArrayType, BooleanType, LongType, StructField, StructType

from logweave.operators.readings import INDOOR, OUTDOOR, decode_readings, valid_readings
from logweave.sources.topics import read_topic
from logweave.streaming.stateful import process_keyed, use_rocksdb

CHANGES = "topic string, sensor_id string, version long, from_ms long, to_ms long, withdrawn boolean"
_COLUMNS = [field.split()[0] for field in CHANGES.split(", ")]
WEEK_MS = 7 * 86_400_000


def stretches(times: np.ndarray, limit: int) -> list[tuple[int, int]]:
    """(first, last) of each stretch of times that follow each other within ``limit``."""
    times = np.unique(times)
    cuts = np.flatnonzero(np.diff(times) > limit)
    return list(zip(times[np.append(0, cuts + 1)].tolist(), times[np.append(cuts, len(times) - 1)].tolist()))


def merged(known: list[tuple[int, int]], new: list[tuple[int, int]], limit: int) -> list[tuple[int, int]]:
    """Both lists of stretches as one, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted([*known, *new]):
        if out and first - out[-1][1] <= limit:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


class SilenceWatch(StatefulProcessor):
    """Per topic and sensor: what changed in its outages, each change once.

    ``keep_ms`` is how long before a sensor's last reading stretches are
    remembered; readings older than that no longer correct anything.
    """

    def __init__(self, limit_ms: int, keep_ms: int):
        self.limit, self.keep = limit_ms, keep_ms

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.handle = handle
        self.state = handle.getValueState("stretches", StructType([
            StructField("firsts", ArrayType(LongType())), StructField("lasts", ArrayType(LongType())),
            StructField("alerted", BooleanType()), StructField("version", LongType())]))

    def _load(self) -> tuple[list[tuple[int, int]], bool, int]:
        if not self.state.exists():
            return [], False, 0
        firsts, lasts, alerted, version = self.state.get()
        return list(zip(firsts, lasts)), alerted, version

    def _store(self, known: list[tuple[int, int]], alerted: bool, version: int) -> None:
        self.state.update(([a for a, _ in known], [b for _, b in known], alerted, version))

    @staticmethod
    def _outages(known: list[tuple[int, int]], alerted: bool) -> dict[int, int | None]:
        ended: dict[int, int | None] = {a[1]: b[0] for a, b in zip(known, known[1:])}
        return ended | ({known[-1][1]: None} if alerted else {})

    @staticmethod
    def _rows(key, rows: list[tuple]) -> pd.DataFrame:
        frame = pd.DataFrame([(*key, *r) for r in rows], columns=_COLUMNS)
        return frame.astype({"version": "int64", "from_ms": "int64", "to_ms": "Int64", "withdrawn": "bool"})

    def handleInputRows(self, key, rows, timerValues) -> Iterator[pd.DataFrame]:
        before, alerted, version = self._load()
        known = before
        for frame in rows:
            known = merged(known, stretches(frame["t_ms"].to_numpy(), self.limit), self.limit)
        oldest = min(known[-1][1] - self.keep, (before or known)[-1][1])
        before, known = ([s for s in part if s[1] >= oldest] for part in (before, known))
        old = self._outages(before, alerted)
        alerted = alerted and known[-1][1] == before[-1][1]
        new = self._outages(known, alerted)
        changes = [(start, end, False) for start, end in new.items() if start not in old or old[start] != end]
        changes += [(start, None, True) for start in old if start not in new]
        self._store(known, alerted, version + 1)
        if not before or known[-1][1] != before[-1][1]:
            for timer in list(self.handle.listTimers()):
                self.handle.deleteTimer(timer)
            self.handle.registerTimer(known[-1][1] + self.limit + 1)
        if changes:
            yield self._rows(key, [(version + 1, *c) for c in changes])

    def handleExpiredTimer(self, key, timerValues, expiredTimerInfo) -> Iterator[pd.DataFrame]:
        known, alerted, version = self._load()
        if known and not alerted:
            self._store(known, True, version + 1)
            yield self._rows(key, [(version + 1, known[-1][1], None, False)])

    def close(self) -> None:
        pass


def outage_stream(spark: SparkSession, source: str, sink: str, checkpoint: str, limit_ms: int = 60_000,
                  keep_ms: int = WEEK_MS, delay: str = "10 seconds", fmt: str = "parquet", options=None,
                  trigger=None) -> StreamingQuery:
    """Changes of sensors' outages, appended to ``sink`` exactly once; :func:`current_outages` reads them.

    An alert has no ``to_ms`` until the sensor is back.  ``delay`` is how far the
    append times of different partitions may be apart from batch to batch.
    """
    use_rocksdb(spark)
    log = read_topic(spark, source, [INDOOR, OUTDOOR], fmt=fmt, stream=True, options=options)
    readings = valid_readings(decode_readings(log)).select("topic", "sensor_id", "t_ms", "timestamp")
    changes = process_keyed(readings.withWatermark("timestamp", delay), ["topic", "sensor_id"],
                            SilenceWatch(limit_ms, keep_ms), CHANGES, time_mode="EventTime")
    w = changes.writeStream.format("parquet").outputMode("append").option("checkpointLocation", checkpoint)
    return (w.trigger(**trigger) if trigger else w).start(sink)


def current_outages(changes: DataFrame) -> DataFrame:
    """(topic, sensor_id, from_ms, to_ms) as the latest changes have them; ``to_ms`` is null during a silence."""
    last = changes.groupBy("topic", "sensor_id", "from_ms").agg(F.max_by(F.struct("to_ms", "withdrawn"), "version").alias("l"))
    return last.where("not l.withdrawn").select("topic", "sensor_id", "from_ms", "l.to_ms")
