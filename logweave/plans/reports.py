"""Reports that operators of the logs read: deliveries, outages, grace periods, price bars and firm history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.operators.readings import (INDOOR, WINDOW_MS, decode_readings, topic_stream_end, valid_readings,
                                         with_lateness)
from logweave.operators.windows import closed_windows
from logweave.plans.logs import decoded_quotes
from logweave.plans.sensors import readings_of
from logweave.session import materialize, new_folder
from logweave.sources.stored import store_tables
from logweave.sources.tables import load_log, load_table
from logweave.sources.topics import to_records
from logweave.streaming.batches import replace_partitions
from logweave.streaming.sinks import read_if_exists

HOUR_MS, SILENT_MS = 3_600_000, 60_000


def _aligned(ms: Column, size_ms: int) -> Column:
    return ms - F.pmod(ms, F.lit(size_ms))


def delivery_audit_of(sends: DataFrame, report_ms: int = WINDOW_MS) -> DataFrame:
    """Per topic and reporting window: sends, outcomes that came back, and the partitions of those."""
    known = F.col("outcome").isin("acknowledged", "error") & F.col("reported_at").isNotNull()
    events = F.array(F.struct(F.col("sent_at").alias("at"), F.lit("sent").alias("what"), F.lit(None).cast("int").alias("partition")),
                     F.when(known, F.struct(F.col("reported_at").alias("at"), F.col("outcome").alias("what"), "partition")))
    e = sends.select("topic", F.explode(F.array_compact(events)).alias("e")).select("topic", "e.*")
    return (e.groupBy("topic", _aligned(F.unix_millis("at"), report_ms).alias("window_ms"))
             .agg(F.count_if(F.col("what") == "sent").alias("sent"),
                  F.count_if(F.col("what") == "acknowledged").alias("acknowledged"),
                  F.count_if(F.col("what") == "error").alias("failed"),
                  F.sort_array(F.collect_set("partition")).alias("partitions")))


def delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records sent, acknowledged and failed per topic and 5 s window."""
    return delivery_audit_of(load_table(spark, data_dir, "producer_sends"))


def hourly_bars_of(log: DataFrame) -> DataFrame:
    """Opening, highest, lowest and closing price per symbol and UTC hour of the quote time."""
    q = decoded_quotes(log).select("partition", "offset", "q.*").where(
        "id is not null and symbol is not null and price > 0 and timestamp is not null")
    order = F.struct("timestamp", "partition", "offset")
    bars = q.groupBy("symbol", F.timestamp_millis(_aligned(F.col("timestamp"), HOUR_MS)).alias("hour_start")).agg(
        F.min_by("price", order).alias("open"), F.max("price").alias("high"), F.min("price").alias("low"),
        F.max_by("price", order).alias("close"), F.count_distinct("id").alias("quotes"))
    # One row per hour: a symbol's window is small.
    before = F.lag("close").over(Window.partitionBy("symbol").orderBy("hour_start"))
    return bars.withColumn("previous_close", before)


def hourly_quote_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly price bars per stock symbol with the previous close."""
    return hourly_bars_of(load_log(spark, data_dir, "quote_log"))


def firm_versions(changes: DataFrame) -> DataFrame:
    """Every version of each firm and the time it was valid, from captured changes."""
    fields = ["name", "eik", "address"]
    c = changes.select(
        F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id")).alias("id"), "change_seq", "op", "ts_ms",
        F.when(F.col("op") != "d", F.struct(*(F.col(f"after.{f}").alias(f) for f in fields))).alias("version"))
    c = c.where("id is not null").dropDuplicates(["change_seq"])
    order = Window.partitionBy("id").orderBy("change_seq")
    # Null before the first change and after a delete, so either begins a new version.
    before = F.lag("version").over(order)
    c = c.withColumn("same", before.isNotNull() & before.eqNullSafe(F.col("version")))
    turns = c.where((F.col("op") == "d") | ~F.col("same")).withColumn("valid_to_ms", F.lead("ts_ms").over(order))
    return turns.where("op != 'd'").select("id", "change_seq", "version.*", F.col("ts_ms").alias("valid_from_ms"), "valid_to_ms")


def add_firm_changes(spark: SparkSession, store: str, changes: DataFrame, parts: int = 16) -> DataFrame:
    """Take captured changes into a stored history and return it.

    Firms lie in ``parts`` by id.  Those with a new change are worked out again from all
    their changes, which the store keeps, so later changes close open versions,
    their order of arrival is free, and changes that come again alter nothing.  Changes are
    kept last: a run that stops before that is repeated in full.
    """
    firm = F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id"))
    new = changes.withColumn("part", F.pmod(firm, F.lit(parts)).cast("int")).where("part is not null").dropDuplicates(["change_seq"])
    kept = read_if_exists(spark, f"{store}/changes")
    new = materialize(new if kept is None else new.join(kept.select("change_seq"), "change_seq", "left_anti").select(*new.columns))
    touched = [r.part for r in new.select("part").distinct().collect()]  # as many numbers as parts
    if touched:
        known = new if kept is None else new.unionByName(kept.where(F.col("part").isin(touched)))
        history = firm_versions(known).withColumn("part", F.pmod("id", F.lit(parts)).cast("int"))
        replace_partitions(history, f"{store}/history", "part")
        new.write.mode("append").partitionBy("part").parquet(f"{store}/changes")
    history = read_if_exists(spark, f"{store}/history")
    return firm_versions(changes).limit(0) if history is None else history.drop("part")


def firm_history(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Full history of the firm table, as stored after taking in the captured changes."""
    return add_firm_changes(spark, store or new_folder(spark, "stores"), load_table(spark, data_dir, "firm_changes"))


def outages_of(log: DataFrame, silent_ms: int = SILENT_MS) -> DataFrame:
    """Gaps of more than ``silent_ms`` between a sensor's readings, or after its last one.

    Readings are first reduced to the earliest and latest time per slice of
    ``silent_ms``.  No gap within a slice is long enough, so a busy sensor costs
    one row per slice.
    """
    v = valid_readings(decode_readings(log))
    slices = v.groupBy("topic", "sensor_id", F.floor(F.col("t_ms") / silent_ms).alias("slice")).agg(
        F.min("t_ms").alias("first"), F.max("t_ms").alias("from_ms"))
    ends = slices.groupBy("topic").agg(F.max("from_ms").alias("end"))
    following = F.lead("first").over(Window.partitionBy("topic", "sensor_id").orderBy("slice"))
    gaps = slices.withColumn("to_ms", following).join(ends, "topic")
    gaps = gaps.withColumn("silent_ms", F.coalesce("to_ms", "end") - F.col("from_ms"))
    return gaps.where(F.col("silent_ms") > silent_ms).select("topic", "sensor_id", "from_ms", "to_ms", "silent_ms")


def sensor_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silence of a sensor of more than a minute."""
    return outages_of(load_log(spark, data_dir, "temperature_log"))


def grace_of(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Per topic, how long windows must stay open to count 99%, 99.9% and all valid readings."""
    r = with_lateness(readings_of(log), size_ms)
    need = F.greatest(F.lit(0), F.coalesce(F.col("stream_ms") - F.col("window_ms") - size_ms + 1, F.lit(0)))
    needs = r.groupBy("topic", need.alias("need")).agg(F.count(F.lit(1)).alias("n"))
    upto = F.sum("n").over(Window.partitionBy("topic").orderBy("need"))
    needs = needs.withColumns({"upto": upto, "all": F.sum("n").over(Window.partitionBy("topic"))})
    return needs.groupBy("topic").agg(
        F.sum("n").alias("readings"), F.coalesce(F.sum(F.when(F.col("need") > 0, F.col("n"))), F.lit(0)).alias("late"),
        F.min(F.expr("case when upto * 100 >= all * 99 then need end")).alias("grace_99_ms"),
        F.min(F.expr("case when upto * 1000 >= all * 999 then need end")).alias("grace_999_ms"), F.max("need").alias("grace_all_ms"))


def grace_needed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grace periods to choose for the windowed jobs."""
    return grace_of(load_log(spark, data_dir, "temperature_log"))


def _five_decimals(total: str, n: str = "1") -> str:
    """SQL for total / n with five decimals, rounded once, half away from zero; total counts units of 1e-15."""
    return f"sign({total}) * ((2 * abs({total}) + {n} * 10000000000BD) div (2 * {n} * 10000000000BD)) / 100000D"


def stats_lines_of(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    """Closed window statistics of both sides as fixed-width lines, from exact decimal sums."""
    valid = readings_of(log)
    exact = (F.col("value").cast("decimal(20,15)") * F.expr("1000000000000000BD")).cast("decimal(28,0)")
    stats = (with_lateness(valid, size_ms).where("not late").withColumn("v", exact).groupBy("topic", "sensor_id", "window_ms")
             .agg(F.count(F.lit(1)).alias("n"), F.sum("v").cast("decimal(34,0)").alias("total"), F.min("v").alias("low"),
                  F.max("v").alias("high"), F.max("t_ms").alias("last_ms")))
    source = F.when(F.col("topic") == INDOOR, "INTERNAL").otherwise("EXTERNAL")
    line = F.format_string("%s -> Count:%3d, Sum:%10.5f, Avg:%9.5f,  Min:%9.5f,  Max:%9.5f, Time: %d", source, "n",
                           F.expr(_five_decimals("total")), F.expr(_five_decimals("total", "n")), F.expr(_five_decimals("low")),
                           F.expr(_five_decimals("high")), "last_ms")
    return closed_windows(stats, topic_stream_end(valid), size_ms).select(
        source.alias("source"), "sensor_id", "window_ms", line.alias("line"))


def window_stats_lines(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The text lines of the merged window statistics, published as records of the topic ``window_lines``."""
    lines = stats_lines_of(load_log(spark, data_dir, "temperature_log"))
    records = to_records(lines, "window_lines", "sensor_id", "line")
    return store_tables(spark, {"window_lines": records}, store)["window_lines"].select(*lines.columns)
