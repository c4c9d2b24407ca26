"""Choosing output partitions for records, as custom producer partitioners do.

Each strategy adds an integer route column; ``repartition_by_route`` then
redistributes rows so that one task writes each route.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def route_by_ordinal(key: Column, names: Sequence[str], n: int) -> Column:
    """(0-based first position of ``key`` in ``names``) mod ``n``; unknown or null keys go to 0."""
    pos = F.array_position(F.array(*[F.lit(x) for x in names]), key)
    return F.coalesce(F.when(pos > 0, F.pmod(pos - 1, F.lit(n))), F.lit(0)).cast("int")


def route_by_integer(key: Column, n: int, fallback: Column) -> Column:
    """``key`` mod ``n`` (never negative); rows without a key use ``fallback`` mod ``n``."""
    return F.coalesce(F.pmod(key, F.lit(n)), F.pmod(fallback, F.lit(n))).cast("int")


def route_by_suffix(key: Column, n: int) -> Column:
    """The integer after the key's last dot mod ``n``; keys without one go to 0."""
    tail = F.when(F.instr(key, ".") > 0, F.substring_index(key, ".", -1))
    return F.coalesce(F.pmod(tail.try_cast("long"), F.lit(n)), F.lit(0)).cast("int")


def route_hot_keys(key: Column, hot: Sequence[str], known_index: Column, salt: Column, n: int,
                   spread: int = 3) -> Column:
    """Spread each hot key over ``spread`` routes and map known keys by their index.

    Hot key ``i`` goes to ``spread*i + (salt mod spread)``; a known key with index
    ``j`` to ``spread*H + (j mod (n - spread*H))``; anything else to ``n - 1``.
    """
    h = len(hot)
    if n <= spread * h:
        raise ValueError("the partition count must exceed spread times the number of hot keys")
    pos = F.array_position(F.array(*[F.lit(x) for x in hot]), key)
    hot_route = (pos - 1) * spread + F.pmod(salt, F.lit(spread))
    known_route = F.lit(spread * h) + F.pmod(known_index, F.lit(n - spread * h))
    return (F.when(pos > 0, hot_route)
             .when(known_index.isNotNull(), known_route)
             .otherwise(F.lit(n - 1))).cast("int")


def repartition_by_route(df: DataFrame, route: str, n: int) -> DataFrame:
    """Place every row in the Spark partition numbered by its route (0 to n - 1)."""
    return df.repartitionById(n, F.col(route))
