"""Text files as record sources and sinks, one record per line."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str, stream: bool = False,
               options: dict[str, str] | None = None) -> DataFrame:
    """One row per line (column ``value``) of the text files under ``path``.

    As a stream, new files in the folder are picked up; a file that keeps
    growing is not tailed.
    """
    reader = spark.readStream if stream else spark.read
    return reader.options(**(options or {})).text(path)


def write_lines(df: DataFrame, line: Column | str, path: str, mode: str = "append") -> None:
    """Write one text line per row."""
    c = F.col(line) if isinstance(line, str) else line
    df.select(c.alias("value")).write.mode(mode).text(path)


def hoist_and_tag(df: DataFrame, line: Column | str, field: str = "line",
                  static_field: str = "data_source", static_value: str = "test-file-source") -> DataFrame:
    """Wrap a bare line as a record field and add a constant tag field."""
    c = F.col(line) if isinstance(line, str) else line
    return df.withColumns({field: c, static_field: F.lit(static_value)})
