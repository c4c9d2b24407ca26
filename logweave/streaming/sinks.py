"""Replay-safe micro-batch sinks for ``foreachBatch``.

Spark records each micro-batch's source offsets in the query checkpoint before
running it, so a batch that fails or is retried after a restart covers exactly
the same records again.  The sinks here make the write idempotent: rows carry a
key (for logs, the source topic, partition and offset), and a batch appends
only keys the target does not hold yet.  The lookup is narrowed to the key
ranges present in the batch, so its cost follows the batch, not the table.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_, or_

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def read_if_exists(spark, path: str, fmt: str = "parquet") -> DataFrame | None:
    """A table, or None if nothing was written there yet; any other fault in reading it is an error."""
    try:
        return spark.read.format(fmt).load(path)
    except AnalysisException as error:
        if error.getCondition() not in ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA"):
            raise
        return None


def in_ranges(rows: DataFrame, by: Sequence[str], value: str) -> Column:
    """A filter on the range of ``value`` that ``rows`` hold in each group, as literals that reach a table's scan.

    One line per group comes to the driver, so ``by`` names topic partitions or the like, not record keys.
    """
    ranges = rows.groupBy(*by).agg(F.min(value).alias("_low"), F.max(value).alias("_high")).collect()
    tests = [reduce(and_, [F.col(c).eqNullSafe(F.lit(r[c])) for c in by], F.col(value).between(r["_low"], r["_high"]))
             for r in ranges if r["_low"] is not None]
    while len(tests) > 1:  # in pairs, so that the condition stays shallow with many partitions
        tests = [reduce(or_, tests[k:k + 2]) for k in range(0, len(tests), 2)]
    return tests[0] if tests else F.lit(False)


def append_new(batch: DataFrame, target: str, keys: Sequence[str],
               range_keys: Sequence[str] = (), range_col: str | None = None,
               partition_by: Sequence[str] = ()) -> int:
    """Append the rows of ``batch`` whose ``keys`` are not yet in ``target``; returns the count.

    With ``range_col`` (an offset), the existing keys are read only for the
    (``range_keys``) groups and offset ranges the batch touches.  Files are written
    in that order, so their statistics let a scan skip what lies outside.
    """
    spark = batch.sparkSession
    existing = read_if_exists(spark, target)
    batch = batch.dropDuplicates(list(keys)).persist()
    new = batch
    if existing is not None:
        if range_col is not None:
            existing = existing.where(in_ranges(batch, range_keys, range_col))
        new = batch.join(existing.select(*keys), list(keys), "left_anti").select(*batch.columns).persist()
    n = new.count()
    if n:
        w = (new.sortWithinPartitions(*partition_by, *range_keys, range_col) if range_col else new).write.mode("append")
        if partition_by:
            w = w.partitionBy(*partition_by)
        w.parquet(target)
    new.unpersist()
    batch.unpersist()
    return n
