"""Comparing a Spark result with a DuckDB statement over the same tables."""

import datetime as dt
import decimal
import math
import os

import duckdb

TABLES = ["temperature_log", "quote_log", "line_log", "firm_changes", "saved_offsets", "authors",
          "books", "book_authors", "publishers", "formats", "app_users", "user_requests"]


def duck(data_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, decimal.Decimal):
        return float(v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return norm(v.asDict())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


def key(row):
    return tuple((x is None, str(type(x)), x if not isinstance(x, float) else round(x, 6)) for x in row)


def close(a, b, rel=1e-9, abs_=1e-6):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(close(x, y, rel, abs_) for x, y in zip(a, b))
    return a == b


def compare(spark_df, con, sql, rel=1e-9, abs_=1e-6):
    """Return (ok, message): same columns, same multiset of rows within tolerance."""
    cols = spark_df.columns
    got = [tuple(norm(x) for x in r) for r in spark_df.collect()]
    rel_ = con.execute(sql)
    names = [d[0] for d in rel_.description]
    want = [tuple(norm(x) for x in r) for r in rel_.fetchall()]
    if [c.lower() for c in names] != [c.lower() for c in cols]:
        return False, f"columns differ: {cols} vs {names}"
    if len(got) != len(want):
        return False, f"row counts differ: spark {len(got)} vs sql {len(want)}"
    got.sort(key=key)
    want.sort(key=key)
    for i, (a, b) in enumerate(zip(got, want)):
        if not close(a, b, rel, abs_):
            return False, f"row {i} differs: spark {a} vs sql {b}"
    return True, f"{len(got)} rows match"


def assert_same_rows(got, want, rel=1e-9, abs_=1e-6):
    """Two DataFrames hold the same rows, each as often, within the tolerance."""
    assert got.columns == want.columns
    rows = [sorted((tuple(norm(x) for x in r) for r in df.collect()), key=key) for df in (got, want)]
    assert len(rows[0]) == len(rows[1])
    for a, b in zip(*rows):
        assert close(a, b, rel, abs_), f"{a} is not {b}"
