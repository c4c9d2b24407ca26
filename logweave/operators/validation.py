"""Row validation: every failed rule of a row reported as (field, invalid value, message).

A rule is a field name, the field's value rendered as text, a condition that
holds for valid rows and a message.  All rules of a row are evaluated in one
projection; failing ones are collected into an array and inlined, so a valid
row produces no output row at all.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    field: str
    value: Column
    ok: Column
    message: str


def violations(df: DataFrame, key: str, rules: Sequence[Rule]) -> DataFrame:
    """One row per (row, failed rule): key, field, invalid_value, message."""
    checks = [F.when(~F.coalesce(r.ok, F.lit(False)),
                     F.struct(F.lit(r.field).alias("field"), r.value.cast("string").alias("invalid_value"),
                              F.lit(r.message).alias("message")))
              for r in rules]
    failed = df.select(F.col(key), F.array_compact(F.array(*checks)).alias("_v"))
    return failed.select(key, F.inline("_v"))


def jvm_trim(c: Column) -> Column:
    """Strip leading and trailing characters up to U+0020, as the JVM's ``String.trim``."""
    return F.regexp_replace(c, r"^[\x00-\x20]+|[\x00-\x20]+$", "")


def length_between(c: Column, lo: int, hi: int, trim: bool = True) -> Column:
    v = jvm_trim(c) if trim else c
    return F.length(v).between(lo, hi)


def full_match(c: Column, pattern: str) -> Column:
    """The whole text matches ``pattern`` (not just a part of it)."""
    return c.rlike(rf"\A(?:{pattern})\z")
