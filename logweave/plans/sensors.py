"""Sensor analytics over the indoor and outdoor temperature logs.

The flagship is the heating bill: per sensor, the closed 5 s window means of
indoor and outdoor readings are paired when their last readings lie within 1 s,
and the positive indoor-minus-outdoor difference is integrated over time.
The other jobs here are the stages it is built from (decoding, validity,
lateness, window statistics, the interval join, the time integral) offered as
jobs of their own, plus daily and quality summaries of the same readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logweave.functions.time import utc_day
from logweave.operators.folds import fold_by_key, for_each
from logweave.operators.joins import interval_join, paired_readings
from logweave.operators.readings import (HIGH, HIGH_AVERAGING, INDOOR, LOW, OUTDOOR, WINDOW_MS,
                                         decode_readings, in_bounds, topic_stream_end,
                                         valid_readings, with_lateness)
from logweave.operators.scans import gap_integral
from logweave.operators.windows import (closed_windows, tagged_by_side, window_average, window_changelog,
                                        window_counts, window_stats)
from logweave.session import materialize
from logweave.sources.stored import store_tables
from logweave.sources.tables import load_log
from logweave.sources.topics import to_records

JOIN_WITHIN_MS = 1000
# Time blocks of the blocked running integrals: pairs come one per window, so an
# hour of them is small; raw readings of a hot sensor need finer blocks.
PAIR_BLOCK_MS = 3_600_000
READING_BLOCK_MS = 10_000


def temperature_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_log(spark, data_dir, "temperature_log")


READING_COLUMNS = ["topic", "partition", "offset", "timestamp", "sensor_id", "value", "t_ms"]


def readings_of(log: DataFrame, low: float = LOW, high: float = HIGH) -> DataFrame:
    """Valid readings, decoded once and written to the checkpoint folder.

    Lateness, window statistics and the closed-window test each read these rows;
    materialising the narrow typed rows means the JSON of the log is parsed once
    rather than once per branch of the plan.
    """
    return materialize(valid_readings(decode_readings(log), low, high).select(*READING_COLUMNS))


# ---------------------------------------------------------------- heating bill

def heating_pairs(log: DataFrame, size_ms: int = WINDOW_MS,
                  within_ms: int = JOIN_WITHIN_MS) -> DataFrame:
    """Paired closed indoor and outdoor windows of each sensor.

    Columns: sensor_id, indoor_window_ms, outdoor_window_ms, time_ms, difference.
    """
    valid = readings_of(log)
    counted = with_lateness(valid, size_ms).where(~F.col("late"))
    stats = (counted.groupBy("topic", "sensor_id", "window_ms")
                    .agg(F.avg("value").alias("mean"), F.max("t_ms").alias("last_ms")))
    closed = closed_windows(stats, topic_stream_end(valid), size_ms)
    inside = closed.where(F.col("topic") == INDOOR).select(
        "sensor_id", F.col("window_ms").alias("indoor_window_ms"),
        F.col("mean").alias("mean_in"), F.col("last_ms").alias("last_in"))
    outside = closed.where(F.col("topic") == OUTDOOR).select(
        "sensor_id", F.col("window_ms").alias("outdoor_window_ms"),
        F.col("mean").alias("mean_out"), F.col("last_ms").alias("last_out"))
    pairs = interval_join(inside, outside, ["sensor_id"], "last_in", "last_out", within_ms)
    return pairs.select(
        "sensor_id", "indoor_window_ms", "outdoor_window_ms",
        F.greatest("last_in", "last_out").alias("time_ms"),
        (F.col("mean_in") - F.col("mean_out")).alias("difference"))


def bill_from_pairs(pairs: DataFrame, clamp: bool = True) -> DataFrame:
    """Running bill per sensor in (time_ms, indoor_window_ms, outdoor_window_ms) order."""
    weight = F.greatest(F.col("difference"), F.lit(0.0)) if clamp else F.col("difference")
    billed = gap_integral(pairs, ["sensor_id"], ["time_ms", "indoor_window_ms", "outdoor_window_ms"],
                          "time_ms", weight, F.floor(F.col("time_ms") / F.lit(PAIR_BLOCK_MS)),
                          out="bill")
    return billed.select("sensor_id", "indoor_window_ms", "outdoor_window_ms", "time_ms",
                         "difference", "bill")


def heating_bill_of(log: DataFrame, clamp: bool = True, size_ms: int = WINDOW_MS,
                    within_ms: int = JOIN_WITHIN_MS) -> DataFrame:
    # Pairs are few (one per window pair); the blocked integral reads them twice.
    return bill_from_pairs(materialize(heating_pairs(log, size_ms, within_ms)), clamp)


def heating_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and window pair: the running heating bill of the positive difference."""
    return heating_bill_of(temperature_log(spark, data_dir), clamp=True)


def heating_bill_signed(spark: SparkSession, data_dir: str) -> DataFrame:
    """The heating bill with the signed difference, so colder indoor periods reduce it."""
    return heating_bill_of(temperature_log(spark, data_dir), clamp=False)


def bill_totals_of(bill: DataFrame) -> DataFrame:
    """Per sensor: number of pairs, time of the last pair and the bill after it."""
    order = F.struct("time_ms", "indoor_window_ms", "outdoor_window_ms")
    return (bill.groupBy("sensor_id")
                .agg(F.count(F.lit(1)).alias("pairs"),
                     F.max_by(F.col("time_ms"), order).alias("last_ms"),
                     F.max_by(F.col("bill"), order).alias("bill")))


def heating_bill_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final heating bill per sensor."""
    return bill_totals_of(heating_bill(spark, data_dir))


def bill_line(sensor_id, bill, time_ms):
    """The published text of one bill row: fixed-width sensor id, five-decimal bill, time."""
    return F.format_string("SENSOR-ID: %12s -> CONSUMED HEATING POWER:%9.5f, Time: %d",
                           sensor_id, F.round(bill, 5), time_ms)


def bill_report_lines(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Each heating bill row formatted as a line, published as records of the topic ``bill_lines``."""
    bill = heating_bill(spark, data_dir)
    lines = bill.select("sensor_id", "indoor_window_ms", "outdoor_window_ms",
                        bill_line(F.col("sensor_id"), F.col("bill"), F.col("time_ms")).alias("line"))
    records = to_records(lines, "bill_lines", "sensor_id", "line")
    return store_tables(spark, {"bill_lines": records}, store)["bill_lines"].select(*lines.columns)


# ---------------------------------------------------------------- window jobs

def counted_of(log: DataFrame, high: float = HIGH, size_ms: int = WINDOW_MS) -> DataFrame:
    return with_lateness(readings_of(log, LOW, high), size_ms).where(~F.col("late"))


def window_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counted readings per topic, sensor and 5 s window."""
    counted = counted_of(temperature_log(spark, data_dir))
    return window_counts(counted).select("topic", "sensor_id", "window_ms", "n")


def window_stats_of(log: DataFrame) -> DataFrame:
    return window_stats(counted_of(log)).select(
        "topic", "sensor_id", "window_ms", "n", "total", "mean", "min_value", "max_value",
        "last_value", "last_ms")


def window_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics of every 5 s window, open or closed."""
    return window_stats_of(temperature_log(spark, data_dir))


def window_stats_final_of(log: DataFrame, size_ms: int = WINDOW_MS) -> DataFrame:
    valid = readings_of(log)
    counted = with_lateness(valid, size_ms).where(~F.col("late"))
    closed = closed_windows(window_stats(counted), topic_stream_end(valid), size_ms)
    return closed.select("topic", "sensor_id", "window_ms", "n", "total", "mean",
                         "min_value", "max_value", "last_ms")


def window_stats_final(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per closed 5 s window, with no grace."""
    return window_stats_final_of(temperature_log(spark, data_dir))


def merged_window_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closed window statistics of both sides, tagged INTERNAL or EXTERNAL, in one output."""
    return tagged_by_side(window_stats_final(spark, data_dir))


def window_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, total and mean per 5 s window with the averaging upper bound of 50."""
    counted = counted_of(temperature_log(spark, data_dir), high=HIGH_AVERAGING)
    return window_average(counted).select("topic", "sensor_id", "window_ms", "n", "total", "mean")


def window_stats_changelog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every intermediate window statistic, one update per counted reading."""
    counted = counted_of(temperature_log(spark, data_dir))
    return window_changelog(counted).select(
        "topic", "partition", "offset", "sensor_id", "window_ms", "n", "total", "mean",
        "min_value", "max_value")


# ---------------------------------------------------------------- reading jobs

def decode_readings_job(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Every temperature record decoded; corrupt ones also go, as read, to the table ``corrupt_records``."""
    d = decode_readings(temperature_log(spark, data_dir)).withColumnRenamed("t_ms", "ts_ms")
    corrupt = F.col("status") == "corrupt"
    columns = ["topic", "partition", "offset", "status", "reading_id", "sensor_id", "value", "ts_ms"]
    # Written once, so that the log is parsed once for both tables.
    d = materialize(d.select(*columns, *(F.when(corrupt, F.col(c)).alias(c) for c in ("key", "value_text"))))
    store_tables(spark, {"corrupt_records": d.where(corrupt).select("topic", "partition", "offset", "key", "value_text")}, store)
    return d.select(*columns)


def reading_verdict(value="value", low: float = LOW, high: float = HIGH):
    v = F.col(value)
    return (F.when(v.isNull() | F.isnan(v), F.lit("missing"))
             .when(~in_bounds(v, low, high), F.lit("out_of_range"))
             .otherwise(F.lit("valid")))


def validate_readings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Valid or rejected (out of range, missing) for each decoded reading with a sensor id.

    Rejected ones also go to the table ``rejected_readings``.
    """
    d = decode_readings(temperature_log(spark, data_dir))
    d = d.where((F.col("status") == "ok") & F.col("sensor_id").isNotNull())
    d = materialize(d.select("topic", "partition", "offset", "sensor_id", "value", reading_verdict().alias("verdict")))
    store_tables(spark, {"rejected_readings": d.where("verdict != 'valid'")}, store)
    return d


def sensor_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic and sensor: counts of valid, out-of-range and missing values."""
    d = decode_readings(temperature_log(spark, data_dir))
    d = d.where((F.col("status") == "ok") & F.col("sensor_id").isNotNull())
    verdict = reading_verdict()
    return (d.groupBy("topic", "sensor_id")
             .agg(F.count_if(verdict == "valid").alias("valid"),
                  F.count_if(verdict == "out_of_range").alias("out_of_range"),
                  F.count_if(verdict == "missing").alias("missing")))


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, sensor and UTC day: count, mean, min and max of valid readings."""
    v = valid_readings(decode_readings(temperature_log(spark, data_dir)))
    day = utc_day("t_ms")
    return (v.groupBy("topic", "sensor_id", day.alias("day"))
             .agg(F.count(F.lit(1)).alias("n"), F.avg("value").alias("mean"),
                  F.min("value").alias("min_value"), F.max("value").alias("max_value")))


def flag_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each valid reading with its window and whether it arrived after the window closed."""
    flagged = with_lateness(readings_of(temperature_log(spark, data_dir)), WINDOW_MS)
    return flagged.select("topic", "partition", "offset", "sensor_id",
                          F.col("t_ms"), "window_ms", "late")


def interval_join_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor and outdoor valid readings of one sensor taken at most 1 s apart."""
    v = valid_readings(decode_readings(temperature_log(spark, data_dir)))
    return paired_readings(v.where(F.col("topic") == INDOOR), v.where(F.col("topic") == OUTDOOR), JOIN_WITHIN_MS)


def time_integral(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running time integral of each sensor's valid readings per topic."""
    v = readings_of(temperature_log(spark, data_dir))
    out = gap_integral(v, ["topic", "sensor_id"], ["t_ms", "partition", "offset"], "t_ms",
                       F.col("value"), F.floor(F.col("t_ms") / F.lit(READING_BLOCK_MS)))
    return out.select("topic", "partition", "offset", "sensor_id", "t_ms", "integral")


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the tables as views of their own names; they state
# what the jobs above return and serve as their test oracles.

VALID_READINGS_SQL = """
raw AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                   AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END AS j
  FROM temperature_log
), typed AS (
  SELECT topic, "partition", "offset", "timestamp",
         CASE WHEN json_type(j->'sensorId') = 'VARCHAR' THEN j->>'sensorId' END AS sensor_id,
         CASE WHEN json_type(j->'value') IN ('DOUBLE', 'UBIGINT', 'BIGINT')
              THEN CAST(j->>'value' AS DOUBLE) END AS value,
         CASE WHEN json_type(j->'timestamp') IN ('UBIGINT', 'BIGINT')
              THEN CAST(j->>'timestamp' AS BIGINT) END AS t_ms
  FROM raw WHERE j IS NOT NULL
), valid AS (
  SELECT * FROM typed
  WHERE sensor_id IS NOT NULL AND t_ms IS NOT NULL AND value > -15 AND value < 60
), flagged AS (
  SELECT *, t_ms - t_ms % 5000 AS window_ms,
         max(t_ms) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS stream_ms
  FROM valid
), counted AS (
  SELECT * FROM flagged WHERE stream_ms IS NULL OR stream_ms < window_ms + 5000
)"""

HEATING_PAIRS_SQL = VALID_READINGS_SQL + """, stats AS (
  SELECT topic, sensor_id, window_ms, avg(value) AS mean, max(t_ms) AS last_ms
  FROM counted GROUP BY ALL
), closed AS (
  SELECT s.* FROM stats s JOIN (SELECT topic, max(t_ms) AS m FROM valid GROUP BY topic) e
    ON s.topic = e.topic WHERE s.window_ms + 5000 <= e.m
), pairs AS (
  SELECT i.sensor_id, i.window_ms AS indoor_window_ms, o.window_ms AS outdoor_window_ms,
         greatest(i.last_ms, o.last_ms) AS time_ms, i.mean - o.mean AS difference
  FROM closed i JOIN closed o ON i.sensor_id = o.sensor_id
   AND i.topic = 'temp-indoor' AND o.topic = 'temp-outdoor'
   AND abs(i.last_ms - o.last_ms) <= 1000
)"""

HEATING_BILL_SQL = "WITH " + HEATING_PAIRS_SQL + """, gaps AS (
  SELECT *, time_ms - lag(time_ms) OVER w AS gap FROM pairs
  WINDOW w AS (PARTITION BY sensor_id ORDER BY time_ms, indoor_window_ms, outdoor_window_ms)
)
SELECT sensor_id, indoor_window_ms, outdoor_window_ms, time_ms, difference,
       sum(coalesce(greatest(difference, 0) * gap, 0)) OVER (PARTITION BY sensor_id
           ORDER BY time_ms, indoor_window_ms, outdoor_window_ms
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS bill
FROM gaps"""

HEATING_BILL_SIGNED_SQL = HEATING_BILL_SQL.replace("greatest(difference, 0) * gap", "difference * gap")

HEATING_BILL_TOTALS_SQL = """
SELECT sensor_id, count(*) AS pairs,
       arg_max(time_ms, (time_ms, indoor_window_ms, outdoor_window_ms)) AS last_ms,
       arg_max(bill, (time_ms, indoor_window_ms, outdoor_window_ms)) AS bill
FROM (""" + HEATING_BILL_SQL + """) GROUP BY sensor_id"""

WINDOW_COUNT_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT topic, sensor_id, window_ms, count(*) AS n FROM counted GROUP BY ALL"""

WINDOW_STATS_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT topic, sensor_id, window_ms, count(*) AS n, sum(value) AS total, avg(value) AS mean,
       min(value) AS min_value, max(value) AS max_value,
       arg_max(value, ("t_ms", "timestamp", "partition", "offset")) AS last_value,
       max(t_ms) AS last_ms
FROM counted GROUP BY ALL"""

WINDOW_STATS_FINAL_SQL = "WITH " + VALID_READINGS_SQL + """, stats AS (
  SELECT topic, sensor_id, window_ms, count(*) AS n, sum(value) AS total, avg(value) AS mean,
         min(value) AS min_value, max(value) AS max_value, max(t_ms) AS last_ms
  FROM counted GROUP BY ALL
)
SELECT s.* FROM stats s JOIN (SELECT topic, max(t_ms) AS m FROM valid GROUP BY topic) e
  ON s.topic = e.topic WHERE s.window_ms + 5000 <= e.m"""

MERGED_WINDOW_STATS_SQL = """
SELECT CASE topic WHEN 'temp-indoor' THEN 'INTERNAL' ELSE 'EXTERNAL' END AS source,
       sensor_id, window_ms, n, mean, min_value, max_value, last_ms
FROM (""" + WINDOW_STATS_FINAL_SQL + ")"

WINDOW_AVERAGE_SQL = ("WITH " + VALID_READINGS_SQL.replace("value < 60", "value < 50") + """
SELECT topic, sensor_id, window_ms, count(*) AS n, sum(value) AS total, sum(value) / count(*) AS mean
FROM counted GROUP BY ALL""")

WINDOW_STATS_CHANGELOG_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT topic, "partition", "offset", sensor_id, window_ms,
       count(*) OVER w AS n, sum(value) OVER w AS total, avg(value) OVER w AS mean,
       min(value) OVER w AS min_value, max(value) OVER w AS max_value
FROM counted
WINDOW w AS (PARTITION BY topic, sensor_id, window_ms ORDER BY "timestamp", "partition", "offset"
             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)"""

SENSOR_DAILY_STATS_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT topic, sensor_id, CAST(make_timestamp(t_ms * 1000) AS DATE) AS day, count(*) AS n,
       avg(value) AS mean, min(value) AS min_value, max(value) AS max_value
FROM valid GROUP BY ALL"""

FLAG_LATE_READINGS_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT topic, "partition", "offset", sensor_id, t_ms, window_ms,
       coalesce(stream_ms >= window_ms + 5000, false) AS late
FROM flagged"""

INTERVAL_JOIN_READINGS_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT i.sensor_id, i."partition" AS in_partition, i."offset" AS in_offset,
       o."partition" AS out_partition, o."offset" AS out_offset, i.t_ms AS t_in, o.t_ms AS t_out,
       i.value AS value_in, o.value AS value_out
FROM valid i JOIN valid o ON i.sensor_id = o.sensor_id AND i.topic = 'temp-indoor'
 AND o.topic = 'temp-outdoor' AND abs(i.t_ms - o.t_ms) <= 1000"""

TIME_INTEGRAL_SQL = "WITH " + VALID_READINGS_SQL + """, g AS (
  SELECT *, t_ms - lag(t_ms) OVER (PARTITION BY topic, sensor_id ORDER BY t_ms, "partition", "offset") AS gap
  FROM valid
)
SELECT topic, "partition", "offset", sensor_id, t_ms,
       sum(coalesce(value * gap, 0)) OVER (PARTITION BY topic, sensor_id ORDER BY t_ms, "partition", "offset"
                                           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS integral
FROM g"""


# ---------------------------------------------------------------- user folds and handlers

def window_fold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per topic, sensor and 5 s window, the statistics accumulator folded in reading order.

    The accumulator (count, sum, min, max, last value, last time) is updated
    reading by reading in (time, partition, offset) order from an initial value,
    as a windowed aggregate with an initialiser and an adder does; the window
    bounds each group.
    """
    counted = counted_of(temperature_log(spark, data_dir))
    init = F.struct(F.lit(0).cast("long").alias("n"), F.lit(0.0).alias("total"),
                    F.lit(None).cast("double").alias("min_value"), F.lit(None).cast("double").alias("max_value"),
                    F.lit(None).cast("double").alias("last_value"), F.lit(None).cast("long").alias("last_ms"))

    def step(acc, x):
        return F.struct((acc["n"] + 1).alias("n"), (acc["total"] + x["v"]).alias("total"),
                        F.least(acc["min_value"], x["v"]).alias("min_value"),
                        F.greatest(acc["max_value"], x["v"]).alias("max_value"),
                        x["v"].alias("last_value"), x["t"].alias("last_ms"))
    element = F.struct(F.col("value").alias("v"), F.col("t_ms").alias("t"))
    folded = fold_by_key(counted, ["topic", "sensor_id", "window_ms"], ["t_ms", "partition", "offset"],
                         element, init, step)
    return folded.select("topic", "sensor_id", "window_ms", "result.*").withColumn(
        "mean", F.col("total") / F.col("n"))


def reading_handler(rec: dict) -> None:
    """Accept a decodable reading with a sensor id; anything else raises."""
    if rec.get("status") != "ok":
        raise ValueError(f"record is {rec.get('status')}")
    if rec.get("sensor_id") is None:
        raise ValueError("reading has no sensor id")


def describe_failure(rec: dict, exc: Exception) -> str:
    return f"{rec.get('topic')}/{rec.get('partition')}@{rec.get('offset')}: {exc}"


def for_each_reading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each temperature record handed to the reading handler, with its outcome."""
    d = decode_readings(temperature_log(spark, data_dir)).select(
        "topic", "partition", "offset", "status", "sensor_id")
    return for_each(d, reading_handler, describe_failure, ["topic", "partition", "offset"])


def ingest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed readings table as the ingest stream lands it (one row per valid record)."""
    from logweave.streaming.jobs import landed_readings
    landed, _ = landed_readings(temperature_log(spark, data_dir))
    return landed


INGEST_READINGS_SQL = "WITH " + VALID_READINGS_SQL.replace(
    "CASE WHEN json_type(j->'sensorId') = 'VARCHAR' THEN j->>'sensorId' END AS sensor_id,",
    "CASE WHEN json_type(j->'sensorId') = 'VARCHAR' THEN j->>'sensorId' END AS sensor_id,\n"
    "         CASE WHEN json_type(j->'id') = 'VARCHAR' THEN j->>'id' END AS reading_id,") + """
SELECT CASE WHEN topic = 'temp-indoor' THEN 'indoor' ELSE 'outdoor' END AS side, "partition", "offset",
       reading_id, sensor_id, value, make_timestamp(t_ms * 1000) AS reading_time,
       CAST(make_timestamp(t_ms * 1000) AS DATE) AS day
FROM valid WHERE reading_id IS NOT NULL"""

WINDOW_FOLD_SQL = "WITH " + VALID_READINGS_SQL + """
SELECT topic, sensor_id, window_ms, count(*) AS n, sum(value) AS total, min(value) AS min_value,
       max(value) AS max_value, arg_max(value, (t_ms, "partition", "offset")) AS last_value,
       arg_max(t_ms, (t_ms, "partition", "offset")) AS last_ms, avg(value) AS mean
FROM counted GROUP BY ALL"""


def hourly_heating_bill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per sensor and UTC hour of the pair time: pairs, the bill added in the hour and the bill at its end.

    The running bill is read at the last pair of the hour (in bill order); the
    amount added is the clamped difference times the gap of each pair in the
    hour, so the hours of a sensor add up to its final bill.
    """
    bill = heating_bill(spark, data_dir)
    order = F.struct("time_ms", "indoor_window_ms", "outdoor_window_ms")
    hour = F.col("time_ms") - F.pmod(F.col("time_ms"), F.lit(3_600_000))
    per_hour = (bill.groupBy("sensor_id", hour.alias("hour_ms"))
                    .agg(F.count(F.lit(1)).alias("pairs"), F.max_by("bill", order).alias("bill_at_end")))
    # One row per sensor and hour: the window over a sensor's hours is small.
    w = Window.partitionBy("sensor_id").orderBy("hour_ms")
    prev_end = F.lag("bill_at_end").over(w)
    return per_hour.select("sensor_id", "hour_ms", "pairs",
                           (F.col("bill_at_end") - F.coalesce(prev_end, F.lit(0.0))).alias("bill_added"),
                           "bill_at_end")


HOURLY_HEATING_BILL_SQL = """
WITH b AS (""" + HEATING_BILL_SQL + """),
h AS (
  SELECT sensor_id, time_ms - time_ms % 3600000 AS hour_ms, count(*) AS pairs,
         arg_max(bill, (time_ms, indoor_window_ms, outdoor_window_ms)) AS bill_at_end
  FROM b GROUP BY ALL
)
SELECT sensor_id, hour_ms, pairs,
       bill_at_end - coalesce(lag(bill_at_end) OVER (PARTITION BY sensor_id ORDER BY hour_ms), 0) AS bill_added,
       bill_at_end
FROM h"""
