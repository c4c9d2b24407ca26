"""Ordered prefix scans that stay parallel when one key holds a large share of rows.

A running value over a key ordered by some column is usually written as a
window ``partitionBy(key).orderBy(...)``, which puts every row of a key into one
task.  When a key (a hot sensor, a busy log partition, a frequent word) holds a
third of all rows, that task holds a third of the data.  The scans below split
each key into blocks of its order (offset ranges, time buckets), compute the
running value inside each block with a bounded window, aggregate one summary row
per block, carry the summaries across blocks with a small window over the
summary table, and join the carry back.  Every shuffle is keyed by
(key, block), so no task sees more than one block of one key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize


_EXACT = "decimal(38,10)"


def _cols(names: Sequence[str]) -> list[Column]:
    return [F.col(n) for n in names]


def running_max_before(df: DataFrame, keys: Sequence[str], order: str, value: str,
                       block: Column, out: str = "prior_max",
                       where: Column | None = None, once: bool = False) -> DataFrame:
    """Add ``out`` = max of ``value`` over earlier rows (by ``order``) of the same key.

    ``block`` must be a non-decreasing function of ``order`` within a key, such as
    ``offset div 1048576``.  Only rows where ``where`` holds contribute (all rows
    receive a value); rows without an earlier contributing row get null.  With
    ``once``, only the first of a key's rows with the same ``order`` stays.
    """
    keys = list(keys)
    contrib = F.when(where, F.col(value)) if where is not None else F.col(value)
    b = df.withColumns({"_blk": block, "_contrib": contrib})
    part = Window.partitionBy(*keys, "_blk")
    again = F.lag(order).over(part.orderBy(order)).eqNullSafe(F.col(order)) if once else F.lit(False)
    b = b.withColumns({
        "_again": again,
        "_inner": F.max("_contrib").over(part.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)),
        # The block summary comes from the windowed rows, so the summary and the
        # rows share one shuffle instead of reading and decoding the input twice.
        "_bmax": F.max("_contrib").over(part),
    })
    summary = b.groupBy(*keys, "_blk").agg(F.max("_bmax").alias("_bmax"))
    carry_w = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.withColumn("_carry", F.max("_bmax").over(carry_w)).drop("_bmax")
    return (b.where(~F.col("_again")).drop("_again", "_bmax").join(summary, [*keys, "_blk"], "left")
             .withColumn(out, F.greatest("_carry", "_inner"))
             .drop("_blk", "_contrib", "_inner", "_carry"))


def running_count(df: DataFrame, keys: Sequence[str], order: Sequence[str], block_rows: int = 1 << 20,
                  out: str = "running_count", store: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Add ``out`` = 1-based count of rows of the same key up to and including this one.

    Keys must not be null and ``order`` must be total within one. Rows are numbered in the order of key and ``order``, so a
    row's count is its distance from the first row of its key. That first number comes by
    (key, block of ``block_rows`` rows), which bounds a task however frequent a key is.
    ``store`` writes the sorted rows and reads them back.
    """
    keys = list(keys)
    rows = number_rows(df, _cols([*keys, *order]), out="_n", store=store)
    rows = rows.withColumn("_blk", F.floor(F.col("_n") / F.lit(block_rows)))
    first = (rows.groupBy(*keys, "_blk").agg(F.min("_n").alias("_first"))
                 .withColumn("_first", F.min("_first").over(Window.partitionBy(*keys))))
    return (rows.join(first, [*keys, "_blk"])
                .withColumn(out, F.col("_n") - F.col("_first") + 1).drop("_n", "_blk", "_first"))


def gap_integral(df: DataFrame, keys: Sequence[str], order: Sequence[str], time: str,
                 weight: Column, block: Column, out: str = "integral") -> DataFrame:
    """Add ``out`` = running sum of ``weight_i * (time_i - time_(i-1))`` per key.

    Rows are taken in ``order`` (which must start with ``time``); the first row of
    a key adds 0.  Each gap is charged at the later row's weight.  ``block`` must
    be a non-decreasing function of ``time``, such as a day bucket.
    """
    keys, order = list(keys), list(order)
    b = df.withColumns({"_blk": block, "_w": weight.cast("double")})
    inner = Window.partitionBy(*keys, "_blk").orderBy(*order)
    b = b.withColumns({
        "_prev_t": F.lag(time).over(inner),
        "_rn": F.row_number().over(inner),
    })
    # Steps are summed as decimals, so the running total does not depend on the
    # order in which partial sums are combined.
    b = b.withColumn("_step", F.when(F.col("_prev_t").isNotNull(),
                                     (F.col("_w") * (F.col(time) - F.col("_prev_t"))).cast(_EXACT))
                               .otherwise(F.lit(0).cast(_EXACT)))
    part = Window.partitionBy(*keys, "_blk")
    run = part.orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    b = b.withColumns({
        "_inner": F.sum("_step").over(run),
        "_bsum": F.sum("_step").over(part),
        "_first_t": F.min(time).over(part),
        "_last_t": F.max(time).over(part),
        "_first_w": F.max(F.when(F.col("_rn") == 1, F.col("_w"))).over(part),
    })
    summary = (b.groupBy(*keys, "_blk")
                .agg(*[F.max(c).alias(c) for c in ("_bsum", "_first_t", "_last_t", "_first_w")]))
    b = b.drop("_bsum", "_first_t", "_last_t", "_first_w")
    sw = Window.partitionBy(*keys).orderBy("_blk")
    summary = summary.withColumn("_prev_last", F.lag("_last_t").over(sw))
    summary = summary.withColumn(
        "_entry", F.when(F.col("_prev_last").isNotNull(),
                         (F.col("_first_w") * (F.col("_first_t") - F.col("_prev_last"))).cast(_EXACT))
                   .otherwise(F.lit(0).cast(_EXACT)))
    summary = summary.withColumn("_btotal", F.col("_bsum") + F.col("_entry"))
    summary = summary.withColumn(
        "_carry", F.coalesce(F.sum("_btotal").over(sw.rowsBetween(Window.unboundedPreceding, -1)),
                             F.lit(0).cast(_EXACT)))
    summary = summary.select(*keys, "_blk", "_carry", "_entry")
    return (b.join(summary, [*keys, "_blk"], "left")
             .withColumn(out, (F.col("_carry") + F.col("_entry") + F.col("_inner")).cast("double"))
             .drop("_blk", "_w", "_prev_t", "_rn", "_step", "_inner", "_carry", "_entry"))


def number_rows(df: DataFrame, order: Sequence[Column], out: str = "position",
                store: Callable[[DataFrame], DataFrame] = materialize) -> DataFrame:
    """Add a 1-based ``out`` in the total order ``order`` without a single-task window.

    Spark range-partitions and sorts the rows.  Each row's partition number and
    place inside that partition are stored with it, because a later read lists
    files by size and not in sort order.  A row's number is the count of all
    earlier partitions plus its place.
    """
    row_id = F.monotonically_increasing_id()  # partition number above bit 33, place below
    placed = store(df.orderBy(*order).withColumn("_mid", row_id))
    placed = placed.withColumn("_pid", F.shiftright("_mid", 33))
    sizes = placed.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    sizes = sizes.select("_pid", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_base"))
    # One row per partition of the sorted data: bounded by the partition count.
    return (placed.join(F.broadcast(sizes), "_pid")
                  .withColumn(out, (F.col("_base") + F.col("_mid").bitwiseAND((1 << 33) - 1) + 1).cast("long"))
                  .drop("_pid", "_mid", "_base"))
