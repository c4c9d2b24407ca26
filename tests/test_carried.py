"""Streams that carry something over give what one batch over the same rows gives."""

from pyspark.sql import functions as F

from logs import BASE_MS, make_log, reading_value
from logweave.plans.logs import event_times
from logweave.sources.topics import LOG_SCHEMA
from logweave.streaming.carried import event_time_stream

ONE_FILE = {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}


def same(found, expected):
    assert sorted(map(tuple, found.select(*expected.columns).collect())) == sorted(map(tuple, expected.collect()))


def test_event_times_of_a_cut_log(spark, scratch):
    times = [None, 5, None, 3, None, 40, None, None, 7, None, 90, None]
    records = [("temp-indoor", p, k, "s", reading_value("s", 20.0, None if t is None else BASE_MS + t * (p + 1)), BASE_MS - 50 + k)
               for k, t in enumerate(times) for p in (0, 1)]
    records += [("temp-indoor", 0, 12, "s", "cut {", BASE_MS), ("temp-outdoor", 0, 0, "s", reading_value("s", 1.0, None), BASE_MS)]
    log = make_log(spark, records)
    for name, low, high in (("a", 0, 1), ("b", 1, 6), ("c", 6, 7)):
        log.where((F.col("offset") >= low) & (F.col("offset") < high)).coalesce(1).write.parquet(f"{scratch}/in/{name}")

    def run():
        query = event_time_stream(spark, f"{scratch}/in", f"{scratch}/out", f"{scratch}/ck", options=ONE_FILE, trigger={"availableNow": True})
        query.awaitTermination()
    run()
    log.where("offset >= 7").coalesce(1).write.parquet(f"{scratch}/in/d")
    run()  # a restart goes on from the highest times so far
    expected = event_times(log)
    assert {r.source for r in expected.collect()} == {"payload", "partition", "append"}
    same(spark.read.parquet(f"{scratch}/out/readings"), expected)
