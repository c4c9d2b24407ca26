"""Streaming forms: stream equals batch, and restarts or replays add nothing."""

import os
import tempfile

from pyspark.sql import functions as F

from conftest import data_root
from logweave.plans import logs
from logweave.plans.streams import LINE_SCHEMA
from logweave.sources.tables import load_table
from logweave.sources.topics import LOG_SCHEMA
from logweave.streaming import jobs
from logweave.streaming.stateful import stateful_word_count


def tables():
    return os.path.join(data_root(), "sf0.001")


def split_files(df, order_col, parts, folder, first=None):
    """Write ``df`` as ``parts`` files in ``order_col`` order; return the folder."""
    rows = df.orderBy(order_col).withColumn("_part", F.ntile(parts).over(
        __import__("pyspark.sql", fromlist=["Window"]).Window.orderBy(order_col)))
    n = parts if first is None else first
    for p in range(1, n + 1):
        rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p:03d}")
    return rows


def add_part(rows, p, folder):
    rows.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(f"{folder}/part-{p:03d}")


def run(q):
    q.awaitTermination()
    assert q.exception() is None


def log_source(spark, table, folder, parts=3, first=None):
    log = load_table(spark, tables(), table)
    rows = split_files(log, "offset", parts, folder, first)
    return rows


def stream_opts():
    return {"maxFilesPerTrigger": "1", "recursiveFileLookup": "true"}


def test_pipe_copies_every_record_once_across_restarts(spark):
    d = tempfile.mkdtemp(prefix="run-")
    rows = log_source(spark, "temperature_log", f"{d}/in", parts=3, first=2)
    run(jobs.pipe(spark, f"{d}/in", f"{d}/out", f"{d}/ck", options=stream_opts(), trigger={"availableNow": True}))
    add_part(rows, 3, f"{d}/in")
    run(jobs.pipe(spark, f"{d}/in", f"{d}/out", f"{d}/ck", options=stream_opts(), trigger={"availableNow": True}))
    got = spark.read.parquet(f"{d}/out")
    want = logs.stream_pipe_of(load_table(spark, tables(), "temperature_log").where(F.col("topic") == "temp-indoor"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_relay_is_exactly_once_under_replay(spark):
    d = tempfile.mkdtemp(prefix="run-")
    log_source(spark, "temperature_log", f"{d}/in", parts=3)
    run(jobs.relay_readings(spark, f"{d}/in", f"{d}/out", f"{d}/ck1", options=stream_opts(),
                            trigger={"availableNow": True}))
    # A second query with its own checkpoint replays every batch into the same sink.
    run(jobs.relay_readings(spark, f"{d}/in", f"{d}/out", f"{d}/ck2", options=stream_opts(),
                            trigger={"availableNow": True}))
    got = spark.read.parquet(f"{d}/out")
    want = logs.reading_relay_of(load_table(spark, tables(), "temperature_log"))
    assert got.count() == want.count()
    assert got.exceptAll(want.select(*got.columns)).count() == 0


def test_store_quotes_from_saved_offsets(spark):
    d = tempfile.mkdtemp(prefix="run-")
    log_source(spark, "quote_log", f"{d}/in", parts=2)
    saved = load_table(spark, tables(), "saved_offsets")
    for ck in ("ck1", "ck2"):
        run(jobs.store_quotes(spark, f"{d}/in", f"{d}/store", f"{d}/{ck}", saved_offsets=saved,
                              options=stream_opts(), trigger={"availableNow": True}))
    store = spark.read.parquet(f"{d}/store")
    want = logs.quotes_to_store(spark, tables())
    got = store.where("kind = 'prices'").select(*want.columns)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0
    # The next offset lies behind every consumed record, rejected ones included.
    offsets = {(r.topic, r.partition): r.offset for r in jobs.saved_next_offsets(store).collect()}
    log = load_table(spark, tables(), "quote_log").alias("l").join(
        saved.where("consumer = 'price-db-writer'").alias("s"), ["topic", "partition"], "left")
    read = log.where("l.offset >= coalesce(s.offset, 0)").groupBy("topic", "partition").agg(F.max("l.offset").alias("m"))
    assert offsets == {(r.topic, r.partition): r.m + 1 for r in read.collect()}


def test_ingest_lands_each_reading_once(spark):
    d = tempfile.mkdtemp(prefix="run-")
    log_source(spark, "temperature_log", f"{d}/in", parts=2)
    for ck in ("ck1", "ck2"):
        run(jobs.ingest_readings(spark, f"{d}/in", f"{d}/t", f"{d}/{ck}", options=stream_opts(),
                                 trigger={"availableNow": True}))
    got = spark.read.parquet(f"{d}/t/readings")
    want, rejected = jobs.landed_readings(load_table(spark, tables(), "temperature_log"))
    assert got.count() == want.count()
    assert got.select(*want.columns).exceptAll(want).count() == 0
    assert spark.read.parquet(f"{d}/t/quarantine").count() == rejected.count()


def test_word_counter_replays_a_batch_and_keeps_no_word_in_one_process(spark):
    d = tempfile.mkdtemp(prefix="run-")
    lines = spark.range(300).selectExpr("id as line_id", "'f' as file", "int(id) as line_no", "'often often w' || id % 7 as line",
                                        "timestamp_seconds(id) as ts")
    split_files(lines, "line_id", 3, f"{d}/in")
    for _ in range(2):
        stream = (spark.readStream.schema(LINE_SCHEMA).option("maxFilesPerTrigger", "1")
                  .option("recursiveFileLookup", "true").parquet(f"{d}/in"))
        query = stateful_word_count(spark, stream, f"{d}/out", f"{d}/ck", {"availableNow": True})
        run(query)
        assert not any(p["stateOperators"] for p in query.recentProgress)
        got = spark.read.parquet(f"{d}/out").groupBy("word").agg(F.count("*").alias("n"), F.countDistinct("running_count").alias("m"),
                                                                 F.max("running_count").alias("last")).collect()
        assert len(got) == 8 and sum(r.n for r in got) == 900 and all(r.n == r.m == r.last for r in got)
        for name in ("2", ".2.crc"):  # as if the run had stopped before it noted its last batch
            if os.path.exists(f"{d}/ck/commits/{name}"):
                os.remove(f"{d}/ck/commits/{name}")


def test_filtered_merge_and_handler_streams(spark):
    from logweave.plans.sensors import describe_failure, reading_handler
    d = tempfile.mkdtemp(prefix="run-")
    log_source(spark, "temperature_log", f"{d}/in", parts=2)
    run(jobs.filtered_merge_stream(spark, f"{d}/in", f"{d}/merged", f"{d}/ck1", options=stream_opts(),
                                   trigger={"availableNow": True}))
    got = spark.read.parquet(f"{d}/merged")
    want = logs.filtered_readings_merge(spark, tables())
    assert got.count() == want.count() and got.exceptAll(want.select(*got.columns)).count() == 0
    for ck in ("ck2", "ck3"):  # the second query re-delivers every batch
        run(jobs.for_each_stream(spark, f"{d}/in", f"{d}/outcomes", f"{d}/{ck}", reading_handler, describe_failure,
                                 options=stream_opts(), trigger={"availableNow": True}))
    out = spark.read.parquet(f"{d}/outcomes")
    total = load_table(spark, tables(), "temperature_log").count()
    assert out.count() == total
    assert out.where(F.col("outcome") == "failed").count() > 0
