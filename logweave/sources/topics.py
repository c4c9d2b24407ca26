"""Record logs (topics): partitioned, offset-ordered records with key, value and time.

A log has the columns of Spark's Kafka source:
``key binary, value binary, topic string, partition int, offset long,
timestamp timestamp, timestampType int``.  In production the records come from
Kafka (``fmt="kafka"``); a Parquet folder with the same columns is read and
written the same way, which is how logs are archived and how the jobs are tested.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

LOG_SCHEMA = ("key binary, value binary, topic string, partition int, offset long, "
              "timestamp timestamp, timestampType int")
LOG_COLUMNS = ["key", "value", "topic", "partition", "offset", "timestamp", "timestampType"]


def read_topic(spark: SparkSession, source: str, topics: Iterable[str] | None = None,
               partitions: Iterable[int] | None = None, fmt: str = "parquet",
               stream: bool = False, committed_only: bool = False,
               options: dict[str, str] | None = None) -> DataFrame:
    """Read the records of ``topics`` (all when None), optionally only ``partitions``.

    ``fmt="kafka"`` treats ``source`` as the bootstrap servers and subscribes to
    the topics, or assigns the partitions when they are given; ``committed_only``
    reads only records of committed transactions.  Any other ``fmt`` reads a
    folder of log records; topic and partition filters are pushed to the scan.
    """
    topics = list(topics) if topics is not None else None
    partitions = list(partitions) if partitions is not None else None
    reader = spark.readStream if stream else spark.read
    if fmt == "kafka":
        opts = {"kafka.bootstrap.servers": source, **(options or {})}
        if committed_only:
            opts["kafka.isolation.level"] = "read_committed"
        if partitions is not None and topics:
            import json
            opts["assign"] = json.dumps({t: partitions for t in topics})
        elif topics:
            opts["subscribe"] = ",".join(topics)
        df = reader.format("kafka").options(**opts).load()
        return df.select(*LOG_COLUMNS)
    if stream:
        df = reader.schema(LOG_SCHEMA).options(**(options or {})).format(fmt).load(source)
    else:
        df = reader.options(**(options or {})).format(fmt).load(source)
    if topics is not None:
        df = df.where(F.col("topic").isin(topics))
    if partitions is not None:
        df = df.where(F.col("partition").isin(partitions))
    return df


def as_text(df: DataFrame, *cols: str) -> DataFrame:
    """Decode binary ``cols`` (default key and value) as UTF-8 text; null stays null."""
    cols = cols or ("key", "value")
    return df.withColumns({c: F.col(c).cast("string") for c in cols})


def write_topic(df: DataFrame, sink: str, topic: str | Column | None = None,
                key: Column | str | None = None, value: Column | str | None = None,
                partition: Column | str | None = None, headers: Column | None = None, fmt: str = "parquet",
                mode: str = "append", options: dict[str, str] | None = None,
                checkpoint: str | None = None, trigger: dict | None = None) -> StreamingQuery | None:
    """Publish rows as keyed records of ``topic``; a stream starts a query with ``checkpoint`` and returns it.

    ``key`` and ``value`` are expressions over ``df`` (text or binary).  For
    Kafka, ``sink`` is the bootstrap servers; otherwise a folder of records.  A
    folder gets every record of a stream once.  Kafka may get those of a repeated
    batch again; with :func:`origin_headers`, :func:`first_deliveries` tells them apart.
    """
    given = ["partition"] * (partition is not None) + ["headers"] * (headers is not None)
    out = to_records(df, topic, key, value, partition, headers).select("topic", "key", "value", *given)
    options = {**(options or {}), **({"kafka.bootstrap.servers": sink} if fmt == "kafka" else {"path": sink})}
    if not df.isStreaming:
        writer = out.write.format(fmt).options(**options)
        (writer if fmt == "kafka" else writer.mode(mode)).save()
        return None
    if checkpoint is None:
        raise ValueError("a stream needs a checkpoint folder")
    query = out.writeStream.format(fmt).options(**options).option("checkpointLocation", checkpoint)
    return (query.trigger(**trigger) if trigger else query).start()


def to_records(df: DataFrame, topic: str | Column | None, key: Column | str | None,
               value: Column | str | None, partition: Column | str | None = None,
               headers: Column | None = None) -> DataFrame:
    """Add what a log record holds to rows: topic, key and value, and a partition and headers if given."""
    def col(c):
        return F.col(c) if isinstance(c, str) else c
    exprs = {
        "topic": F.lit(topic) if isinstance(topic, str) else (topic if topic is not None else F.col("topic")),
        "key": col(key).cast("binary") if key is not None else F.lit(None).cast("binary"),
        "value": col(value).cast("binary") if value is not None else F.col("value").cast("binary"),
    }
    if partition is not None:
        exprs["partition"] = col(partition).cast("int")
    if headers is not None:
        exprs["headers"] = headers
    return df.withColumns(exprs)


# Names of the headers that say which record another one was made from.
ORIGIN = ["source-topic", "source-partition", "source-offset"]


def origin_headers(topic: Column | str, partition: Column | str, offset: Column | str) -> Column:
    """Record headers with the place of the record that a new one is made from."""
    place = [F.col(c) if isinstance(c, str) else c for c in (topic, partition, offset)]
    return F.array(*[F.struct(F.lit(name).alias("key"), c.cast("string").cast("binary").alias("value"))
                     for name, c in zip(ORIGIN, place)])


def first_deliveries(records: DataFrame) -> DataFrame:
    """Records without repeated deliveries, by topic and the place in their headers.

    Records without such headers all stay.  Repeats differ only in their own
    place in the log; any one of them may be the one that stays.
    """
    def header(name: str) -> Column:
        return F.get(F.filter("headers", lambda h: h["key"] == name), F.lit(0))["value"]
    names = [f"_origin{k}" for k in range(len(ORIGIN))]
    placed = records.withColumns({c: header(name) for c, name in zip(names, ORIGIN)})
    known = F.col(names[0]).isNotNull()
    return placed.where(known).dropDuplicates(["topic", *names]).unionByName(placed.where(~known)).drop(*names)


def resume_from_offsets(log: DataFrame, offsets: DataFrame, consumer: str) -> DataFrame:
    """Records a consumer still has to read: offset >= its saved next offset.

    A partition without a saved row, or with a null offset, starts at 0.  The
    saved-offset table holds one row per (consumer, topic, partition), so it is
    joined by key; Spark broadcasts it when it is small.
    """
    saved = (offsets.where(F.col("consumer") == consumer)
             .select("topic", "partition", F.col("offset").alias("_start")))
    return (log.join(saved, ["topic", "partition"], "left")
               .where(F.col("offset") >= F.coalesce(F.col("_start"), F.lit(0)))
               .drop("_start"))
