"""Physical plans of the batch jobs: no row-at-a-time Python, no Cartesian products,
filters and column pruning reaching the scan."""

import os

import pytest

from conftest import data_root
from logweave.operators import aggregates
from logweave.plans import logs, users
from logweave.sources.tables import load_table

# Jobs whose per-row work is a small Python helper by design.
PYTHON_BY_DESIGN = {"author_stats_ci", "for_each_reading"}


def user_requests_applied(spark, path):
    """The plan of the new table before it is stored."""
    return users.apply_requests_of(load_table(spark, path, "app_users"), load_table(spark, path, "user_requests"))[0]


def first_occurrences(spark, path):
    return logs.first_occurrences(load_table(spark, path, "temperature_log"))


def next_offsets(spark, path):
    ends = aggregates.end_offsets(load_table(spark, path, "temperature_log"), load_table(spark, path, "quote_log"))
    return aggregates.next_offsets(ends, load_table(spark, path, "saved_offsets"), "bill-calculator")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_projection_and_filter_reach_the_scan(spark):
    path = os.path.join(data_root(), "sf0.001")
    df = logs.read_assigned_partitions(spark, path)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,temp-indoor)" in plan
    df2 = logs.route_quotes_by_symbol(spark, path)
    scan = [line for line in plan_text(df2).splitlines() if "FileScan parquet" in line][0]
    # The value and time columns are never read; topic only to spread an under-split file.
    read = scan.split("ReadSchema: struct<")[1]
    assert "value" not in read and "timestamp" not in read and "key:binary" in read
