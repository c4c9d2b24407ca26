"""Reliable movement of record logs: compaction, counting, codecs, offsets and routing.

These jobs read the temperature and price logs (``temperature_log``,
``quote_log``), the saved consumer positions (``saved_offsets``) and the
captured firm changes (``firm_changes``), and produce what a consumer, a
producer or the log itself would hold: compacted topics, per-key counters,
re-encoded values, next offsets, lag, routes and relayed or stored records.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.functions.time import utc_parts
from logweave.functions.json import QUOTE_SCHEMA, decode_json_map, encode_json, is_json_object, with_parsed
from logweave.operators.aggregates import (compact_latest, count_by, end_offsets, next_offsets,
                                           partition_skew, size_stats, upsert_offsets)
from logweave.operators.readings import INDOOR, OFFSET_BLOCK, decode_readings, in_bounds
from logweave.operators.routing import route_by_integer, route_by_ordinal, route_hot_keys
from logweave.operators.scans import number_rows, running_max_before
from logweave.session import materialize
from logweave.sources.stored import latest_table, read_stored, store_tables
from logweave.sources.tables import load_log, load_table
from logweave.sources.topics import as_text, resume_from_offsets

# Stock symbols the price partitioner knows, in partition order.
PRICE_SYMBOLS = ["QZLM", "KRVA", "BXNO", "TLPQ", "MZRD", "WUFE", "JOKA"]
# High-frequency sensors that the reading partitioner spreads over three partitions each.
HOT_SENSORS = ["hf-sensor-01", "hf-sensor-02"]


def _temps(spark, data_dir):
    return load_log(spark, data_dir, "temperature_log")


def _quotes(spark, data_dir):
    return load_log(spark, data_dir, "quote_log")


# ---------------------------------------------------------------- compaction and counts

def compact_latest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The temperature log after compaction: last record per key in each partition."""
    kept = compact_latest(_temps(spark, data_dir))
    return as_text(kept).select("topic", "partition", "key", "offset", "value")


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Records per record key of the temperature log, tombstones and nulls included."""
    log = _temps(spark, data_dir)
    return count_by(log, F.col("key").cast("string"), "key")


def count_by_json_field(spark: SparkSession, data_dir: str, field: str = "symbol") -> DataFrame:
    """Quote records per value of a JSON field read schemalessly."""
    fields = decode_json_map(F.col("value").cast("string"))
    return count_by(_quotes(spark, data_dir), F.try_element_at(fields, F.lit(field)), field)


def decode_json_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each quote value as a map of field name to text; bad input gives an empty map."""
    return _quotes(spark, data_dir).select(
        "partition", "offset", decode_json_map(F.col("value").cast("string")).alias("fields"))


def message_size_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Value size in bytes per topic over both logs."""
    both = _temps(spark, data_dir).select("topic", "value").unionByName(
        _quotes(spark, data_dir).select("topic", "value"))
    return size_stats(both)


def partition_skew_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per log partition: records, distinct keys, heaviest key and its share."""
    return partition_skew(_temps(spark, data_dir))


# ---------------------------------------------------------------- quotes

def decoded_quotes(log: DataFrame) -> DataFrame:
    """Quote records whose value is one complete JSON object, with the typed quote ``q``."""
    text = F.col("value").cast("string")
    base = log.select("topic", "partition", "offset", "timestamp", text.alias("value_text"))
    parsed = with_parsed(base, "value_text", QUOTE_SCHEMA, "q")
    return parsed.where(F.col("q._ok"))


def encode_quotes_json(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decoded quotes written back as JSON with every field, nulls included."""
    q = decoded_quotes(_quotes(spark, data_dir))
    return q.select("partition", "offset",
                    encode_json(*[F.col(f"q.{c}").alias(c) for c in
                                  ["id", "symbol", "name", "price", "timestamp"]]).alias("json"))


def parse_quote_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quote epoch-millisecond time as a timestamp and as date-time parts."""
    q = decoded_quotes(_quotes(spark, data_dir)).where(F.col("q.timestamp").isNotNull())
    ms = F.col("q.timestamp")
    return q.select("partition", "offset", ms.alias("quote_ms"),
                    F.timestamp_millis(ms).alias("quote_time"), utc_parts(ms).alias("parts"))


def latest_quote_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current price table: the latest decodable quote per symbol."""
    q = decoded_quotes(_quotes(spark, data_dir))
    q = q.where(F.col("q.symbol").isNotNull() & F.col("q.price").isNotNull()
                & F.col("q.timestamp").isNotNull())
    order = F.struct(F.col("q.timestamp"), F.col("partition"), F.col("offset"))
    best = F.max_by(F.struct(F.col("q.name").alias("name"), F.col("q.price").alias("price"),
                             F.col("q.timestamp").alias("quote_ms")), order)
    return (q.groupBy(F.col("q.symbol").alias("symbol")).agg(best.alias("b"))
             .select("symbol", "b.name", "b.price", "b.quote_ms"))


def route_quotes_by_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition of each quote by its symbol's place in the fixed symbol list, mod 4."""
    log = _quotes(spark, data_dir)
    sym = F.col("key").cast("string")
    return log.select("partition", "offset", sym.alias("symbol"),
                      route_by_ordinal(sym, PRICE_SYMBOLS, 4).alias("route"))


# ---------------------------------------------------------------- offsets

def consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each saved position trails the end of its log partition."""
    ends = end_offsets(_temps(spark, data_dir), _quotes(spark, data_dir))
    saved = load_table(spark, data_dir, "saved_offsets")
    j = saved.join(ends, ["topic", "partition"], "left")
    return j.select("consumer", "topic", "partition", F.col("offset").alias("saved_offset"),
                    "end_offset",
                    (F.col("end_offset") - F.coalesce(F.col("offset"), F.lit(0))).alias("lag"))


def next_offsets_job(spark: SparkSession, data_dir: str, consumer: str = "bill-calculator",
                     store: str | None = None) -> DataFrame:
    """Next offsets of a consumer that has read both logs completely, also upserted into ``saved_offsets``."""
    saved = latest_table(spark, data_dir, "saved_offsets", store)
    ends = end_offsets(_temps(spark, data_dir), _quotes(spark, data_dir))
    after = materialize(next_offsets(ends, saved, consumer))
    store_tables(spark, {"saved_offsets": upsert_offsets(saved, after)}, store)
    return after


def resume_from_offsets_job(spark: SparkSession, data_dir: str,
                            consumer: str = "reading-relay") -> DataFrame:
    """Temperature records the consumer still has to process."""
    rest = resume_from_offsets(_temps(spark, data_dir), load_table(spark, data_dir, "saved_offsets"),
                               consumer)
    return as_text(rest).select("topic", "partition", "offset", "key", "value")


def read_assigned_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Indoor records of the assigned partitions (number mod 12 in 0, 1, 2), with metadata."""
    log = _temps(spark, data_dir).where(F.col("topic") == INDOOR)
    log = log.where(F.pmod(F.col("partition"), F.lit(12)).isin(0, 1, 2))
    return as_text(log).select("topic", "partition", "offset", "key", "value",
                               F.col("timestamp").alias("record_time"))


# ---------------------------------------------------------------- readings as records

def filtered_readings_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Valid readings of both topics merged unchanged into one output."""
    d = decode_readings(_temps(spark, data_dir))
    keep = (F.col("status") == "ok") & F.col("sensor_id").isNotNull() & in_bounds("value")
    return d.where(keep).select("topic", "partition", "offset", "key",
                                F.col("value_text").alias("value"))


def first_occurrences(log: DataFrame) -> DataFrame:
    """One record per topic and reading id: the first occurrence, with the number of copies."""
    d = decode_readings(log).where(F.col("reading_id").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    first = F.min_by(F.struct("partition", "offset", "key", F.col("value_text").alias("value")), order)
    return (d.groupBy("topic", "reading_id")
             .agg(first.alias("f"), F.count(F.lit(1)).alias("occurrences"))
             .select("topic", "reading_id", "f.partition", "f.offset", "f.key", "f.value",
                     "occurrences"))


def dedupe_readings(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """First occurrences of all readings; they replace the table ``distinct_readings``, so a rerun adds nothing."""
    once = first_occurrences(_temps(spark, data_dir))
    return store_tables(spark, {"distinct_readings": once}, store)["distinct_readings"]


def latest_reading_per_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each indoor sensor's latest record, as a replicated lookup table holds it."""
    log = _temps(spark, data_dir).where((F.col("topic") == INDOOR) & F.col("key").isNotNull())
    order = F.struct("timestamp", "partition", "offset")
    last = (log.groupBy(F.col("key").cast("string").alias("sensor_id"))
               .agg(F.max_by(F.struct(F.col("value").cast("string").alias("value"),
                                      F.col("timestamp").alias("record_time")), order).alias("l")))
    return last.where(F.col("l.value").isNotNull()).select("sensor_id", "l.value", "l.record_time")


def assign_event_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event time of every decodable reading: payload, else partition stream time, else append."""
    return event_times(_temps(spark, data_dir))


def event_times(log: DataFrame, earlier: DataFrame | None = None) -> DataFrame:
    """(topic, partition, offset, event_ms, source) of the decodable readings of a log.

    ``earlier`` holds the highest event time (``highest``) of each topic partition
    before the first record of ``log``.
    """
    d = materialize(decode_readings(log).where(F.col("status") == "ok")
                    .select("topic", "partition", "offset", "timestamp", "t_ms"))
    append_ms = F.unix_millis("timestamp")
    first = d.groupBy("topic", "partition").agg(F.min("offset").alias("_first"))
    if earlier is None:
        first = first.withColumn("_highest", F.lit(None).cast("long"))
    else:
        first = first.join(earlier.withColumnRenamed("highest", "_highest"), ["topic", "partition"], "left")
    d = d.join(first, ["topic", "partition"])
    contrib = F.when(F.col("t_ms").isNotNull(), F.col("t_ms")).when(
        F.col("offset") == F.col("_first"), F.coalesce("_highest", append_ms))
    d = d.withColumn("_contrib", contrib)
    d = running_max_before(d, ["topic", "partition"], "offset", "_contrib",
                           F.floor(F.col("offset") / F.lit(OFFSET_BLOCK)), out="_prior")
    d = d.withColumn("_prior", F.greatest("_prior", "_highest"))
    event = F.coalesce("t_ms", "_prior", append_ms)
    source = (F.when(F.col("t_ms").isNotNull(), F.lit("payload"))
               .when(F.col("_prior").isNotNull(), F.lit("partition")).otherwise(F.lit("append")))
    return d.select("topic", "partition", "offset", event.alias("event_ms"), source.alias("source"))


def _sensor_index(ids: DataFrame) -> DataFrame:
    """0-based index of each distinct sensor id in ascending byte order."""
    distinct = ids.where(F.col("sensor_id").isNotNull()).select("sensor_id").distinct()
    return number_rows(distinct, [F.col("sensor_id")], out="_pos").withColumn(
        "sensor_index", F.col("_pos") - 1).drop("_pos")


def route_readings_by_sensor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route every record by its sensor's ordinal in the indoor sensor list, mod 12."""
    d = decode_readings(_temps(spark, data_dir))
    idx = _sensor_index(d.where((F.col("topic") == INDOOR) & (F.col("status") == "ok")))
    j = d.join(idx, "sensor_id", "left")
    route = F.coalesce(F.pmod(F.col("sensor_index"), F.lit(12)), F.lit(0)).cast("int")
    return j.select("topic", "partition", "offset", "sensor_id", route.alias("route"))


def route_hot_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread the hot sensors over three partitions each; other sensors by their index."""
    d = decode_readings(_temps(spark, data_dir)).where(
        (F.col("status") == "ok") & F.col("sensor_id").isNotNull())
    idx = _sensor_index(d.where(~F.col("sensor_id").isin(HOT_SENSORS)))
    j = d.join(idx, "sensor_id", "left")
    salt = F.xxhash64("topic", "partition", "offset")
    route = route_hot_keys(F.col("sensor_id"), HOT_SENSORS, F.col("sensor_index"), salt, 12)
    return j.select("topic", "partition", "offset", "sensor_id", route.alias("route"))


def reading_relay_of(log: DataFrame) -> DataFrame:
    """Records with a decodable reading id, re-keyed by it, value unchanged."""
    d = decode_readings(log).where(F.col("reading_id").isNotNull())
    return d.select(F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
                    F.col("offset").alias("src_offset"), F.col("reading_id").alias("key"),
                    F.col("value_text").alias("value"))


def reading_relay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Temperature readings re-keyed by reading id for the output topic."""
    return reading_relay_of(_temps(spark, data_dir))


def stream_pipe_of(log: DataFrame) -> DataFrame:
    return as_text(log).select(F.col("partition").alias("src_partition"),
                               F.col("offset").alias("src_offset"), "key", "value")


def stream_pipe(spark: SparkSession, data_dir: str) -> DataFrame:
    """The indoor topic copied unchanged (batch view of the pipe)."""
    return stream_pipe_of(_temps(spark, data_dir).where(F.col("topic") == INDOOR))


# ---------------------------------------------------------------- price store

def storable_quotes(log: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows the price store accepts, rejected records with a reason)."""
    q = decoded_quotes(log)
    sym = F.col("q.symbol")
    reason = (F.when(F.col("q.id").isNull(), F.lit("id"))
               .when(sym.isNull() | (F.length(sym) < 1) | (F.length(sym) > 5), F.lit("symbol"))
               .when(F.col("q.name").isNull(), F.lit("name"))
               .when(F.col("q.price").isNull(), F.lit("price"))
               .when(F.col("q.timestamp").isNull(), F.lit("timestamp")))
    q = q.withColumn("reason", reason)
    good = q.where(F.col("reason").isNull()).select(
        "topic", "partition", "offset", F.col("q.id").alias("quote_id"), F.col("q.symbol").alias("symbol"),
        F.col("q.name").alias("name"), F.col("q.price").alias("price"),
        F.timestamp_millis(F.col("q.timestamp")).alias("quote_time"))
    text = F.col("value").cast("string")
    undecodable = log.where(~is_json_object(text)).select(
        "topic", "partition", "offset", text.alias("value_text"), F.lit("not a JSON object").alias("reason"))
    bad = q.where(F.col("reason").isNotNull()).select("topic", "partition", "offset", "value_text", "reason")
    return good, bad.unionByName(undecodable)


def quotes_to_store(spark: SparkSession, data_dir: str, consumer: str = "price-db-writer") -> DataFrame:
    """Quotes the price store holds after consuming the prices topic from the saved offsets."""
    rest = resume_from_offsets(_quotes(spark, data_dir).where(F.col("topic") == "prices"),
                               load_table(spark, data_dir, "saved_offsets"), consumer)
    good, _ = storable_quotes(rest)
    return good


# ---------------------------------------------------------------- firm changes

def firm_id(changes: DataFrame) -> F.Column:
    return F.when(F.col("after").isNull(), F.col("before.id")).otherwise(F.col("after.id"))


def route_by_integer_key(spark: SparkSession, data_dir: str, n: int = 6) -> DataFrame:
    """Route each captured firm change by its integer key mod 6."""
    ch = load_table(spark, data_dir, "firm_changes")
    fid = firm_id(ch)
    return ch.select("change_seq", "op", fid.alias("firm_id"),
                     route_by_integer(fid, n, F.xxhash64("change_seq", "op")).alias("route"))


def merge_changes(stored: DataFrame | None, changes: DataFrame) -> DataFrame:
    """Merge captured changes into a stored state table; merging the same changes again is a no-op.

    The largest ``change_seq`` per id decides: a delete removes the row, otherwise
    the after image is the row, even with no earlier change.

    The stored table keeps, per id, the deciding ``change_seq`` and a ``deleted``
    flag (deleted rows stay as markers), so a change older than or equal to what
    is stored never wins.  ``current_rows`` drops the markers.
    """
    ch = changes.withColumn("_id", F.when(F.col("op") == "d", F.col("before.id")).otherwise(F.col("after.id")))
    new = ch.where(F.col("_id").isNotNull()).select(
        F.col("_id").alias("id"), "change_seq", (F.col("op") == "d").alias("deleted"),
        F.col("after.name").alias("name"), F.col("after.eik").alias("eik"), F.col("after.address").alias("address"))
    both = new if stored is None else stored.select(*new.columns).unionByName(new)
    last = both.groupBy("id").agg(F.max_by(F.struct(*[c for c in new.columns if c != "id"]),
                                           F.col("change_seq")).alias("l"))
    return last.select("id", "l.*")


def current_rows(state: DataFrame) -> DataFrame:
    return state.where(~F.col("deleted")).select("id", "name", "eik", "address")


def firm_cdc_apply(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Current firms after merging the captured changes into the stored table ``firms``."""
    before = read_stored(spark, store, "firms") if store else None
    state = merge_changes(before, load_table(spark, data_dir, "firm_changes"))
    return current_rows(store_tables(spark, {"firms": state}, store)["firms"])


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the tables as views of their own names.

_OBJ = "CASE WHEN value IS NOT NULL AND json_valid(decode(value)) AND json_type(decode(value)) = 'OBJECT' THEN decode(value) END"

COMPACT_LATEST_SQL = """
WITH r AS (SELECT *, row_number() OVER (PARTITION BY topic, "partition", key ORDER BY "offset" DESC) AS rn
           FROM temperature_log WHERE key IS NOT NULL)
SELECT topic, "partition", decode(key) AS key, "offset", decode(value) AS value
FROM r WHERE rn = 1 AND value IS NOT NULL"""

COUNT_BY_KEY_SQL = "SELECT decode(key) AS key, count(*) AS n FROM temperature_log GROUP BY 1"

COUNT_BY_JSON_FIELD_SQL = f"""
SELECT j->>'symbol' AS symbol, count(*) AS n FROM (SELECT {_OBJ} AS j FROM quote_log) GROUP BY 1"""

MESSAGE_SIZE_STATS_SQL = """
SELECT topic, count(*) AS records, avg(octet_length(value)) AS mean_bytes,
       CAST(min(octet_length(value)) AS INT) AS min_bytes, CAST(max(octet_length(value)) AS INT) AS max_bytes
FROM (SELECT topic, value FROM temperature_log UNION ALL SELECT topic, value FROM quote_log)
WHERE value IS NOT NULL GROUP BY topic"""

PARTITION_SKEW_REPORT_SQL = """
WITH k AS (SELECT topic, "partition", key, count(*) AS n FROM temperature_log GROUP BY ALL),
t AS (SELECT topic, "partition", sum(n) AS records, count(key) AS distinct_keys FROM k GROUP BY ALL),
top AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY topic, "partition" ORDER BY n DESC, key) AS rn
                       FROM k WHERE key IS NOT NULL) WHERE rn = 1)
SELECT t.topic, t."partition", t.records, t.distinct_keys, decode(top.key) AS top_key,
       top.n / t.records AS top_share
FROM t LEFT JOIN top ON t.topic = top.topic AND t."partition" = top."partition" """

_QUOTES = f"""q AS (
  SELECT topic, "partition", "offset", "timestamp", j,
         CASE WHEN json_type(j->'id') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'id' AS BIGINT) END AS id,
         CASE WHEN json_type(j->'symbol') = 'VARCHAR' THEN j->>'symbol' END AS symbol,
         CASE WHEN json_type(j->'name') = 'VARCHAR' THEN j->>'name' END AS name,
         CASE WHEN json_type(j->'price') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'price' AS DOUBLE) END AS price,
         CASE WHEN json_type(j->'timestamp') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'timestamp' AS BIGINT) END AS ts
  FROM (SELECT *, {_OBJ} AS j FROM quote_log) WHERE j IS NOT NULL
)"""

PARSE_QUOTE_TIME_SQL = "WITH " + _QUOTES + """, t AS (SELECT *, make_timestamp(ts * 1000) AS qt FROM q WHERE ts IS NOT NULL)
SELECT "partition", "offset", ts AS quote_ms, qt AS quote_time,
       CAST(list_slice([year(qt), month(qt), day(qt), hour(qt), minute(qt), CAST(second(qt) AS INT),
                        CAST((ts % 1000) * 1000000 AS INT)], 1,
                  CASE WHEN ts % 1000 <> 0 THEN 7 WHEN second(qt) <> 0 THEN 6 ELSE 5 END) AS INT[]) AS parts
FROM t"""

LATEST_QUOTE_PER_SYMBOL_SQL = "WITH " + _QUOTES + """
SELECT symbol, name, price, ts AS quote_ms FROM (
  SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts DESC, "partition" DESC, "offset" DESC) AS rn
  FROM q WHERE symbol IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL) WHERE rn = 1"""

ROUTE_QUOTES_BY_SYMBOL_SQL = """
SELECT "partition", "offset", decode(key) AS symbol,
       CAST(coalesce(CASE WHEN list_position(['QZLM', 'KRVA', 'BXNO', 'TLPQ', 'MZRD', 'WUFE', 'JOKA'], decode(key)) > 0
            THEN (list_position(['QZLM', 'KRVA', 'BXNO', 'TLPQ', 'MZRD', 'WUFE', 'JOKA'], decode(key)) - 1) % 4 END, 0) AS INT) AS route
FROM quote_log"""

_ENDS = """ends AS (
  SELECT topic, "partition", max("offset") + 1 AS end_offset FROM (
    SELECT topic, "partition", "offset" FROM temperature_log UNION ALL
    SELECT topic, "partition", "offset" FROM quote_log) GROUP BY ALL)"""

CONSUMER_LAG_SQL = "WITH " + _ENDS + """
SELECT s.consumer, s.topic, s."partition", s."offset" AS saved_offset, e.end_offset,
       e.end_offset - coalesce(s."offset", 0) AS lag
FROM saved_offsets s LEFT JOIN ends e ON s.topic = e.topic AND s."partition" = e."partition" """

NEXT_OFFSETS_SQL = "WITH " + _ENDS + """, mine AS (SELECT * FROM saved_offsets WHERE consumer = 'bill-calculator')
SELECT 'bill-calculator' AS consumer, coalesce(e.topic, m.topic) AS topic,
       coalesce(e."partition", m."partition") AS "partition",
       CASE WHEN e.end_offset IS NOT NULL THEN e.end_offset ELSE m."offset" END AS "offset"
FROM ends e FULL OUTER JOIN mine m ON e.topic = m.topic AND e."partition" = m."partition" """

RESUME_FROM_OFFSETS_SQL = """
SELECT l.topic, l."partition", l."offset", decode(l.key) AS key, decode(l.value) AS value
FROM temperature_log l LEFT JOIN (SELECT * FROM saved_offsets WHERE consumer = 'reading-relay') s
  ON l.topic = s.topic AND l."partition" = s."partition"
WHERE l."offset" >= coalesce(s."offset", 0)"""

READ_ASSIGNED_PARTITIONS_SQL = """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value, "timestamp" AS record_time
FROM temperature_log WHERE topic = 'temp-indoor' AND "partition" % 12 IN (0, 1, 2)"""

_READINGS = f"""r AS (
  SELECT topic, "partition", "offset", "timestamp", key, value, j,
         CASE WHEN json_type(j->'id') = 'VARCHAR' THEN j->>'id' END AS reading_id,
         CASE WHEN json_type(j->'sensorId') = 'VARCHAR' THEN j->>'sensorId' END AS sensor_id,
         CASE WHEN json_type(j->'value') IN ('DOUBLE', 'UBIGINT', 'BIGINT') THEN CAST(j->>'value' AS DOUBLE) END AS v,
         CASE WHEN json_type(j->'timestamp') IN ('UBIGINT', 'BIGINT') THEN CAST(j->>'timestamp' AS BIGINT) END AS t
  FROM (SELECT *, {_OBJ} AS j FROM temperature_log) WHERE j IS NOT NULL
)"""

FILTERED_READINGS_MERGE_SQL = "WITH " + _READINGS + """
SELECT topic, "partition", "offset", decode(key) AS key, decode(value) AS value
FROM r WHERE sensor_id IS NOT NULL AND v > -15 AND v < 60"""

DEDUPE_READINGS_SQL = "WITH " + _READINGS + """
SELECT topic, reading_id, "partition", "offset", decode(key) AS key, decode(value) AS value, occurrences FROM (
  SELECT *, row_number() OVER (PARTITION BY topic, reading_id ORDER BY "timestamp", "partition", "offset") AS rn,
         count(*) OVER (PARTITION BY topic, reading_id) AS occurrences
  FROM r WHERE reading_id IS NOT NULL) WHERE rn = 1"""

LATEST_READING_PER_SENSOR_SQL = """
SELECT decode(key) AS sensor_id, decode(value) AS value, "timestamp" AS record_time FROM (
  SELECT *, row_number() OVER (PARTITION BY key ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
  FROM temperature_log WHERE topic = 'temp-indoor' AND key IS NOT NULL) WHERE rn = 1 AND value IS NOT NULL"""

ASSIGN_EVENT_TIME_SQL = "WITH " + _READINGS + """, f AS (
  SELECT *, min("offset") OVER (PARTITION BY topic, "partition") AS first_off FROM r
), c AS (
  SELECT *, CASE WHEN t IS NOT NULL THEN t WHEN "offset" = first_off THEN epoch_ms("timestamp") END AS contrib FROM f
), p AS (
  SELECT *, max(contrib) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                               ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior FROM c
)
SELECT topic, "partition", "offset", coalesce(t, prior, epoch_ms("timestamp")) AS event_ms,
       CASE WHEN t IS NOT NULL THEN 'payload' WHEN prior IS NOT NULL THEN 'partition' ELSE 'append' END AS source
FROM p"""

ROUTE_READINGS_BY_SENSOR_SQL = "WITH " + _READINGS + """, l AS (
  SELECT sensor_id, row_number() OVER (ORDER BY sensor_id) - 1 AS pos
  FROM (SELECT DISTINCT sensor_id FROM r WHERE topic = 'temp-indoor' AND sensor_id IS NOT NULL)
), a AS (
  SELECT t.topic, t."partition", t."offset", r.sensor_id
  FROM temperature_log t LEFT JOIN r ON t.topic = r.topic AND t."partition" = r."partition" AND t."offset" = r."offset"
)
SELECT a.topic, a."partition", a."offset", a.sensor_id, CAST(coalesce(l.pos % 12, 0) AS INT) AS route
FROM a LEFT JOIN l ON a.sensor_id = l.sensor_id"""

READING_RELAY_SQL = "WITH " + _READINGS + """
SELECT topic AS src_topic, "partition" AS src_partition, "offset" AS src_offset, reading_id AS key,
       decode(value) AS value FROM r WHERE reading_id IS NOT NULL"""

STREAM_PIPE_SQL = """
SELECT "partition" AS src_partition, "offset" AS src_offset, decode(key) AS key, decode(value) AS value
FROM temperature_log WHERE topic = 'temp-indoor'"""

QUOTES_TO_STORE_SQL = "WITH " + _QUOTES.replace("FROM quote_log", "FROM quote_log WHERE topic = 'prices'") + """
SELECT q.topic, q."partition", q."offset", id AS quote_id, symbol, name, price, make_timestamp(ts * 1000) AS quote_time
FROM q LEFT JOIN (SELECT * FROM saved_offsets WHERE consumer = 'price-db-writer') s
  ON q.topic = s.topic AND q."partition" = s."partition"
WHERE q."offset" >= coalesce(s."offset", 0) AND id IS NOT NULL AND length(symbol) BETWEEN 1 AND 5
  AND name IS NOT NULL AND price IS NOT NULL AND ts IS NOT NULL"""

FIRM_CDC_APPLY_SQL = """
WITH c AS (SELECT *, CASE WHEN op = 'd' THEN before.id ELSE after.id END AS fid FROM firm_changes),
l AS (SELECT *, row_number() OVER (PARTITION BY fid ORDER BY change_seq DESC) AS rn FROM c WHERE fid IS NOT NULL)
SELECT fid AS id, after.name AS name, after.eik AS eik, after.address AS address FROM l WHERE rn = 1 AND op <> 'd'"""


# ---------------------------------------------------------------- price store

def in_id_ranges(prices: DataFrame, column: str, ranges: int) -> DataFrame:
    """Rows with ``range_id``, the number of the equal range of ``column`` they fall into."""
    lo, hi = prices.agg(F.coalesce(F.min(column), F.lit(0)), F.coalesce(F.max(column), F.lit(0))).first()
    width = max(-(-(hi - lo + 1) // ranges), 1)
    return prices.withColumn("range_id", F.floor((F.col(column) - F.lit(lo)) / F.lit(width)).cast("int"))


def read_store_ranges(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                      ranges: int, properties: dict[str, str] | None = None) -> DataFrame:
    """Partitioned JDBC read: ``ranges`` parallel queries over ``column``."""
    return spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper,
                           numPartitions=ranges, properties=properties or {})


def write_store_jdbc(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None) -> None:
    """Append rows to a database table in batches; the database assigns its own ids."""
    df.write.jdbc(url, table, mode="append", properties={"batchsize": "1000", **(properties or {})})


def price_store_scan(spark: SparkSession, data_dir: str, ranges: int = 4, store: str | None = None) -> DataFrame:
    """The price table, stored in one folder per range of its id, so that a reader of some ranges opens only those."""
    prices = in_id_ranges(materialize(quotes_to_store(spark, data_dir)), "quote_id", ranges)
    return store_tables(spark, {"prices": prices}, store, partition_by=["range_id"])["prices"]
