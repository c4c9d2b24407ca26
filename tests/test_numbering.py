"""Global numbering must not depend on how many files the sorted rows fill."""

import pytest
from pyspark.sql import functions as F

from logweave.operators.scans import number_rows


@pytest.fixture
def many_files(spark):
    """Sorts write one file per partition, and partitions differ in size."""
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.coalescePartitions.enabled",
                                            "spark.sql.shuffle.partitions")}
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.shuffle.partitions", "7")
    yield spark
    for k, v in saved.items():
        spark.conf.set(k, v)


def test_numbers_follow_the_order_over_many_files(many_files):
    rows = many_files.range(0, 50_000, numPartitions=5).withColumns({
        "k": F.pmod(F.xxhash64("id"), F.lit(1000)),
        # Late keys carry long values, so file sizes run against the sort order.
        "pad": F.repeat(F.lit("x"), F.pmod(F.xxhash64("id"), F.lit(1000)).cast("int"))})
    got = number_rows(rows, [F.col("k").desc(), F.col("id")]).select("k", "id", "position").toPandas()
    want = got.sort_values(["k", "id"], ascending=[False, True])
    assert want.position.tolist() == list(range(1, 50_001))


def test_numbers_of_an_empty_table(spark):
    assert number_rows(spark.range(0), [F.col("id")]).count() == 0
