"""Time columns computed from epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_MS = 86_400_000


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_day(ms: Column | str) -> Column:
    """UTC calendar date of an epoch-millisecond time."""
    return F.date_from_unix_date(F.floor(_c(ms) / F.lit(DAY_MS)).cast("int"))


def utc_parts(ms: Column | str) -> Column:
    """[year, month, day, hour, minute, second, nanosecond] in UTC, with the zero tail omitted.

    The nanosecond is left out when it is 0, and the second too when both are 0,
    as the JVM's date-time array form writes a time (at least five elements).
    """
    m = _c(ms)
    day = utc_day(m)
    in_day = F.pmod(m, F.lit(DAY_MS))
    hour = F.floor(in_day / F.lit(3_600_000)).cast("int")
    minute = F.floor(F.pmod(in_day, F.lit(3_600_000)) / F.lit(60_000)).cast("int")
    second = F.floor(F.pmod(in_day, F.lit(60_000)) / F.lit(1000)).cast("int")
    nanos = (F.pmod(m, F.lit(1000)) * 1_000_000).cast("int")
    parts = F.array(F.year(day), F.month(day), F.dayofmonth(day), hour, minute, second, nanos)
    size = F.when(nanos != 0, 7).when(second != 0, 6).otherwise(5)
    return F.slice(parts, F.lit(1), size)


def micros_of_parts(parts: Column | str) -> Column:
    """Epoch microseconds of the array that :func:`utc_parts` writes; null for one that is no date and time.

    It takes five to seven whole numbers; those left out at the end are 0.
    """
    p = _c(parts)
    year, month, day, hour, minute, second, nanos = (F.coalesce(F.get(p, F.lit(k)), F.lit(0)) for k in range(7))
    limits = [(year, 1, 9999), (month, 1, 12), (day, 1, 31), (hour, 0, 23), (minute, 0, 59), (second, 0, 59),
              (nanos, 0, 999_999_999)]
    fits = F.size(p).between(5, 7) & ~F.exists(p, lambda n: n.isNull())
    for value, low, high in limits:
        fits = fits & value.between(low, high)
    date = F.try_to_date(F.when(fits, F.format_string("%04d-%02d-%02d", year, month, day)), "yyyy-MM-dd")
    seconds = F.unix_date(date).cast("long") * 86_400 + hour * 3600 + minute * 60 + second
    return seconds * 1_000_000 + F.floor(nanos / 1000)
