"""Records that streams publish, and sinks that look only at what a batch touches."""

import re

from pyspark.sql import functions as F

from logs import BASE_MS, make_log, reading_value
from logweave.functions.json import decode_json_map
from logweave.plans.reports import window_stats_lines
from logweave.sources.stored import read_stored
from logweave.sources.topics import first_deliveries, write_topic
from logweave.streaming.jobs import file_lines_to_topic, latest_counts, publish_readings, topic_to_text_files, word_count_stream
from logweave.streaming.sinks import append_new, in_ranges

NOW = {"availableNow": True}


def test_published_readings_name_their_origin(spark, scratch):
    records = [("temp-indoor", 0, k, "s", reading_value("s", v, BASE_MS + k), BASE_MS) for k, v in enumerate([20.0, 21.0, 500.0])]
    make_log(spark, records + [("temp-outdoor", 1, 0, "s", "cut {", BASE_MS)]).write.parquet(f"{scratch}/in")
    for run in ("one", "two"):  # the second query delivers everything again
        publish_readings(spark, f"{scratch}/in", f"{scratch}/out/{run}", f"{scratch}/{run}", "checked", by="sensor_id", trigger=NOW).awaitTermination()
    sent = spark.read.parquet(f"{scratch}/out/one", f"{scratch}/out/two")
    assert sent.columns == ["topic", "key", "value", "headers"] and sent.count() == 4
    once = first_deliveries(sent).select("topic", F.col("key").cast("string"), F.col("value").cast("string"), F.expr(
        "transform(headers, h -> string(h.value))").alias("origin")).orderBy("value").collect()
    assert [tuple(r) for r in once] == [("checked", "s", records[k][4], ["temp-indoor", "0", str(k)]) for k in (0, 1)]
    unmarked = sent.withColumn("headers", F.lit(None).cast(sent.schema["headers"].dataType))
    assert first_deliveries(unmarked).count() == 4


def test_a_batch_becomes_records(spark, scratch):
    write_topic(spark.range(3).withColumn("more", F.lit(1)), scratch + "/t", "ids", F.col("id").cast("string"), F.lit("v"), partition=F.lit(2))
    found = spark.read.parquet(scratch + "/t")
    assert found.columns == ["topic", "key", "value", "partition"] and found.where("topic = 'ids' and partition = 2").count() == 3


def test_lines_pass_through_a_topic(spark, scratch):
    spark.createDataFrame([("a b a",), ("b",)], "value string").coalesce(1).write.text(f"{scratch}/text")
    file_lines_to_topic(spark, f"{scratch}/text", f"{scratch}/topic", f"{scratch}/c1", NOW).awaitTermination()
    topic = spark.read.parquet(f"{scratch}/topic").select(F.get_json_object(F.col("value").cast("string"), "$.line").alias("line"))
    assert sorted(r.line for r in topic.collect()) == ["a b a", "b"]
    make_log(spark, [("lines", 0, k, None, v, BASE_MS) for k, v in enumerate(["x", "y z"])]).write.parquet(f"{scratch}/log")
    topic_to_text_files(spark, f"{scratch}/log", "lines", f"{scratch}/files", f"{scratch}/c2", trigger=NOW).awaitTermination()
    assert sorted(r.value for r in spark.read.text(f"{scratch}/files").collect()) == ["x", "y z"]


def test_counts_of_a_stream_of_lines(spark, scratch):
    for k, line in enumerate(["a b a", "b c"]):
        spark.createDataFrame([(line,)], "line string").coalesce(1).write.parquet(f"{scratch}/in/{k}")
    lines = spark.readStream.schema("line string").options(maxFilesPerTrigger=1, recursiveFileLookup=True).parquet(f"{scratch}/in")
    word_count_stream(spark, lines, f"{scratch}/out", f"{scratch}/ck", NOW).awaitTermination()
    assert {r.word: r.n for r in latest_counts(spark.read.parquet(f"{scratch}/out")).collect()} == {"a": 2, "b": 2, "c": 1}


def test_a_sink_reads_only_the_offsets_of_a_batch(spark, scratch):
    rows = spark.range(1000).selectExpr("'t' as topic", "int(id % 2) as partition", "id as offset")
    assert append_new(rows, scratch + "/s", ["topic", "partition", "offset"], ["topic", "partition"], "offset") == 1000
    batch = rows.where("offset between 990 and 995").union(spark.sql("select 't', 1, 1001L"))
    stored = spark.read.parquet(scratch + "/s").where(in_ranges(batch, ["topic", "partition"], "offset"))
    pushed = re.search(r"PushedFilters: \[(.*)", stored._jdf.queryExecution().toString()).group(1)
    assert "GreaterThanOrEqual(offset,990)" in pushed and stored.count() == 3 + 5
    assert append_new(batch, scratch + "/s", ["topic", "partition", "offset"], ["topic", "partition"], "offset") == 1
    assert append_new(batch.limit(0), scratch + "/s", ["topic", "partition", "offset"], ["topic", "partition"], "offset") == 0


def test_maps_keep_numbers_as_written(spark):
    text = '{"name":"A [x] 2.50","price":2.50,"more":{"n":1.50,"l":[2.0,"3.0",-1e5]},"k2":null,"q":"\\"1.0","ok":true}'
    found = spark.createDataFrame([(text,)], "t string").select(decode_json_map("t")).first()[0]
    assert found == {"name": "A [x] 2.50", "price": "2.50", "more": '{"n":1.50,"l":[2.0,"3.0",-1e5]}', "k2": None, "q": '"1.0', "ok": "true"}


def test_window_lines_are_published(spark, scratch):
    log = make_log(spark, [("temp-indoor", 0, k, "s", reading_value("s", 20.0 + k, BASE_MS + 4000 * k), BASE_MS) for k in range(5)])
    log.write.parquet(f"{scratch}/d/temperature_log.parquet")
    lines = window_stats_lines(spark, f"{scratch}/d", f"{scratch}/store").collect()
    records = read_stored(spark, f"{scratch}/store", "window_lines").selectExpr("topic", "string(key)", "string(value)").collect()
    assert lines and sorted(map(tuple, records)) == sorted(("window_lines", r.sensor_id, r.line) for r in lines)
