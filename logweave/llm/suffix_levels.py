"""Repeated byte strings, found with a family of suffix arrays that grows batch by batch.

A suffix array puts suffixes that begin alike side by side.  These arrays are
sparse and in the order of fingerprints.  Of the seeds (``SEED_BYTES`` bytes) in a string of
``length`` bytes, the one with the least fingerprint stands for it; neighbouring strings that
the same seed stands for make one entry, filed under the seed and then under the rest of the
entry's text.  Equal strings choose the same seed, so they always meet in the array.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.session import delete_folder, discard, materialize, new_folder

SEED_BYTES = 64
#: Strings whose starts a task looks at together.
_BLOCK = 1 << 20
_BASE, _MIX = 0x9E3779B97F4A7C15, 0xD6E8FEB86659FD93
_BYTES = np.random.default_rng(7).integers(0, 1 << 64, 256, dtype=np.uint64)
_DOC = ["doc_id", "text_hash"]


def _powers(base: int) -> np.ndarray:
    out = np.full(_BLOCK + 4096, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 1 << 64))


class Fingerprints:
    """64-bit fingerprints of any stretches of a block of bytes."""

    def __init__(self, data: bytes):
        values = _BYTES[np.frombuffer(data, np.uint8)] * _UP[:len(data)]
        self.upto = np.concatenate([np.zeros(1, np.uint64), np.add.accumulate(values)])

    def of(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        h = (self.upto[stop] - self.upto[start]) * _DOWN[start]
        h = (h ^ (h >> np.uint64(32))) * np.uint64(_MIX)
        return h ^ (h >> np.uint64(29))

    def rolling(self, length: int) -> np.ndarray:
        """Those of all stretches of ``length`` bytes."""
        start = np.arange(len(self.upto) - length)
        return self.of(start, start + length)


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For every ``width`` neighbouring values, the place of the first least one (by all but the last 21 bits)."""
    low = np.uint64((1 << 21) - 1)
    keys, done = (values & ~low) | np.arange(len(values), dtype=np.uint64), 1
    while done < width:
        step = min(done, width - done)
        keys = np.minimum(keys[:len(keys) - step], keys[step:])
        done += step
    return (keys & low).astype(np.int64)


def array_entries(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(seed, rest, n, start, stop, seed_at) of one text's entries, as arrays.

    Entries that follow each other and are equal, as in a long line of one
    character, come as one with their number ``n``.
    """
    parts = []
    for at in range(0, len(data) - length + 1, _BLOCK):
        block = data[at:at + _BLOCK + length - 1]
        prints = Fingerprints(block)
        seeds = prints.rolling(SEED_BYTES)
        place = least_places(seeds, length - SEED_BYTES + 1)
        start = np.flatnonzero(np.diff(place, prepend=-1))
        stop = np.append(start[1:], len(place)) + length - 1
        seed, rest = seeds[place[start]], prints.of(start, stop)
        new = np.concatenate([[True], (seed[1:] != seed[:-1]) | (rest[1:] != rest[:-1])])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(new)) - 1
        parts.append((seed[first].view(np.int64), rest[first].view(np.int64), last - first + 1, start[first] + at,
                      stop[last] + at, place[start[first]] + at))
    return tuple(np.concatenate(column) for column in zip(*parts)) if parts else (np.empty(0, np.int64),) * 6


def _identified(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    text = F.coalesce(F.col(text_col), F.lit(""))
    return docs.select(F.col(id_col).cast("long").alias("doc_id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))


def _all_entries(texts: DataFrame, length: int) -> DataFrame:
    names = [*_DOC, "seed", "rest", "n", "start", "stop", "seed_at"]

    def find(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found = [array_entries(text.encode(), length) for text in batch["text"]]
            sizes = [len(f[0]) for f in found]
            ids = (batch[c].astype("Int64").repeat(sizes).reset_index(drop=True) for c in _DOC)
            yield pd.DataFrame(dict(zip(names, [*ids, *(np.concatenate(c) for c in zip(*found))])), columns=names)
    return texts.where(F.octet_length("text") >= length).mapInPandas(
        find, "doc_id long, text_hash long, seed long, rest long, n long, start long, stop long, seed_at long")


def _merged(rows: DataFrame) -> DataFrame:
    """An array with each distinct entry once, and how often it occurs."""
    return materialize(rows.groupBy("seed", "rest").agg(F.sum("n").alias("n")))


class SuffixLevels:
    """Suffix arrays of geometric sizes: level k is free or holds 2**k batches.

    A new batch is scanned against all levels for seeds that it shares with them, then joins the first
    free level together with all levels below it.  So an entry is merged as often as the
    number of batches can be halved, not once per batch.
    """

    def __init__(self) -> None:
        self.levels: list[DataFrame | None] = []
        self.matches: list[DataFrame] = []

    def add(self, entries: DataFrame) -> None:
        array = _merged(entries)
        within = array.groupBy("seed").agg(F.sum("n").alias("n")).where("n > 1").select("seed")
        found = [array.join(level.select("seed"), "seed", "left_semi").select("seed") for level in self.arrays()]
        self.matches.append(materialize(reduce(DataFrame.union, found, within).distinct()))
        for k, level in enumerate(self.levels):
            if level is None:
                self.levels[k] = array
                return
            merged = _merged(array.union(level))
            discard(array)
            discard(level)
            self.levels[k], array = None, merged
        self.levels.append(array)

    def arrays(self) -> list[DataFrame]:
        return [level for level in self.levels if level is not None]

    def matched(self) -> DataFrame:
        """(seed, rest, n): all entries whose seed occurs elsewhere, each distinct one once."""
        seeds = materialize(reduce(DataFrame.union, self.matches).distinct())
        known = _merged(reduce(DataFrame.union, self.arrays()).join(seeds, "seed", "left_semi"))
        for table in (seeds, *self.matches, *self.arrays()):
            discard(table)
        return known


def repeated_ranges(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                    batches: int = 4) -> DataFrame:
    """(doc_id, text_hash, ranges): each text's byte ranges made of strings of ``length`` bytes that start elsewhere too.

    Documents enter the family of arrays in ``batches``; their number changes the
    work, not the result.  An entry that occurs twice is repeated as a whole.  One that only
    shares its seed is repeated in part at most, as at the ends of a copied passage.
    Its strings are compared one by one, where longer parts of them occur elsewhere too.
    """
    if length < SEED_BYTES + 4:
        raise ValueError(f"length must be {SEED_BYTES + 4} or more")
    spark, texts = docs.sparkSession, _identified(docs, id_col, text_col)
    batch = F.pmod(F.xxhash64(*_DOC), F.lit(batches)).cast("int")
    folder = new_folder(spark, "tables")
    found = _all_entries(texts, length).withColumn("batch", batch)
    found.write.partitionBy("batch").parquet(folder)
    found = spark.read.schema(found.schema).parquet(folder)
    family = SuffixLevels()
    for k in range(batches):
        family.add(found.where(F.col("batch") == k))
    known = family.matched()
    several = known.groupBy("seed").agg(F.count(F.lit(1)).alias("entries"), F.min("n").alias("least"))
    several = materialize(several.where("entries > 1 and least = 1").select("seed", F.lit(True).alias("partly")))
    known = materialize(known.join(several, "seed", "left").where("n > 1 or partly").withColumnRenamed("n", "times"))
    found = materialize(found.join(known, ["seed", "rest"]).select(
        *_DOC, "seed", "rest", "start", "stop", "seed_at", "times", "partly"))
    delete_folder(spark, folder)
    copies = found.where("times > 1").select(*_DOC, "start", "stop")
    # One of equal entries is enough to compare with.
    place = F.min(F.struct(*_DOC, "start", "stop", "seed_at")).alias("place")
    partly = found.where("partly").groupBy("seed", "rest").agg(place, (F.max("times") == 1).alias("once"))
    partly = partly.select("seed", "once", "place.*")
    pieces = materialize(_pieces(texts, partly, length))
    strings = materialize(_strings(_shared(pieces, "core"), length))
    discard(pieces)
    matched = _shared(strings, "string").where("once")
    ranges = copies.unionByName(matched.select(*_DOC, "start", (F.col("start") + length).alias("stop")))
    ranges = materialize(ranges.groupBy(*_DOC).agg(F.collect_list(F.struct("start", "stop")).alias("ranges")))
    for table in (found, strings):
        discard(table)
    return ranges


def _shared(rows: DataFrame, col: str) -> DataFrame:
    """The rows whose seed and ``col`` another row has too."""
    known = materialize(rows.groupBy("seed", col).agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n"))
    return rows.join(known, ["seed", col], "left_semi")


def _pieces(texts: DataFrame, entries: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, seed, once, start, core, piece): entries in up to four pieces.

    A string has its seed somewhere, and the bytes around it fill at least three
    steps of a quarter of what is left of ``length``, some before the seed and the
    others behind.  Strings with the same number of steps before it form a piece.  All
    of them hold its ``core``, the seed with these steps, so pieces whose core
    is nowhere else need no look at single strings.
    """
    step = (length - SEED_BYTES) // 4
    fields = ["seed", "once", "start", "stop", "seed_at"]
    names = [*_DOC, "seed", "once", "start", "core", "piece"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows: list[tuple] = []
            for doc_id, text_hash, text, *wanted in batch.itertuples(index=False):
                data, doc_id = text.encode(), None if pd.isna(doc_id) else int(doc_id)
                for k in range(0, len(wanted[0]), 1024):
                    rows += [(doc_id, text_hash, *r) for r in _cores(data, *(w[k:k + 1024] for w in wanted), length, step)]
                    if len(rows) > 20_000:
                        yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
                        rows = []
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})
    wanted = entries.groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text")).agg(
        F.collect_list(F.struct(*fields)).alias("wanted"))
    rows = texts.join(wanted, F.expr("doc_id <=> of and text_hash = of_text"))
    rows = rows.select(*_DOC, "text", *(F.col(f"wanted.{f}").alias(f) for f in fields))
    return rows.mapInPandas(cut, "doc_id long, text_hash long, seed long, once boolean, start long, core long, piece binary")


def _cores(data: bytes, seed: np.ndarray, once: np.ndarray, start: np.ndarray, stop: np.ndarray, seed_at: np.ndarray,
           length: int, step: int) -> Iterator[tuple[int, bool, int, int, bytes]]:
    # Equal neighbours that were counted as one entry occur more than once, so their first is enough.
    sizes = np.minimum(stop - start, 2 * length - SEED_BYTES)
    parts = [data[a:b] for a, b in zip(start.tolist(), (start + sizes).tolist())]
    begin, seed_at = np.cumsum(sizes) - sizes, seed_at - start
    prints = Fingerprints(b"".join(parts))
    for before in range(4):
        low = np.maximum(0, seed_at - (step * (before + 1) - 1 if before < 3 else length))
        high = np.minimum(sizes - length, seed_at - step * before)
        has = np.flatnonzero(low <= high)
        at = (begin + seed_at - step * before)[has]
        cores = prints.of(at, at + SEED_BYTES + 3 * step) ^ np.uint64(before)
        for k, a, b, core in zip(has.tolist(), low[has].tolist(), (high[has] + length).tolist(), cores.view(np.int64).tolist()):
            yield seed[k], once[k], start[k] + a, core, parts[k][a:b]


def _strings(pieces: DataFrame, length: int) -> DataFrame:
    """(doc_id, text_hash, seed, once, start, string): the fingerprint of every string of the pieces."""
    names = [*_DOC, "seed", "once", "start"]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for k in range(0, len(batch), 2048):
                part = batch.iloc[k:k + 2048]
                sizes = part["piece"].map(len).to_numpy()
                counts = sizes - length + 1
                nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
                at = np.repeat(np.cumsum(sizes) - sizes, counts) + nth
                rows = part[names].loc[part.index.repeat(counts)].reset_index(drop=True)
                rows["start"] += nth
                rows["string"] = Fingerprints(b"".join(part["piece"])).of(at, at + length).view(np.int64)
                yield rows.astype({"doc_id": "Int64"})
    return pieces.select(*names, "piece").mapInPandas(
        cut, "doc_id long, text_hash long, seed long, once boolean, start long, string long")


def _rest(text: str, ranges) -> tuple[bytes, int, int]:
    """What is left of a text's bytes without ``ranges``, and the bytes and runs that go."""
    data, kept, at, runs = text.encode(), [], 0, 0
    if ranges is None:
        return data, 0, 0
    for start, stop in sorted((r["start"], r["stop"]) for r in ranges):
        if start > at or not runs:
            runs += 1
            kept.append(data[at:start])
        at = max(at, stop)
    left = b"".join(kept) + data[at:]
    return left, len(data) - len(left), runs


def drop_repeated_strings(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 200,
                          batches: int = 4) -> DataFrame:
    """(row, kept, n_bytes, n_removed, n_spans) of every row; ``row`` holds its columns, ``kept`` the bytes left.

    Every byte goes that is part of a string of ``length`` bytes which also starts
    somewhere else, in the same text or another; all its copies go, also the first.
    ``n_spans`` counts the runs that go.  ``kept`` may begin or end inside a
    character.  A null text is empty; texts under ``length`` bytes stay; a repeated row counts
    as another text, so both lose what they share.  Very long texts are read in blocks of a megabyte.
    """
    ranges = repeated_ranges(docs, id_col, text_col, length, batches)

    def rest(texts: pd.Series, ranges: pd.Series) -> pd.DataFrame:
        return pd.DataFrame(map(_rest, texts, ranges), columns=["kept", "n_removed", "n_spans"])

    text: Column = F.coalesce(F.col(text_col), F.lit(""))
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("_id"), text.alias("_text"))
    rows = rows.withColumn("_hash", F.xxhash64("_text")).join(ranges, F.expr("_id <=> doc_id and _hash = text_hash"), "left")
    left = F.pandas_udf(rest, "kept binary, n_removed long, n_spans long")("_text", "ranges")
    return rows.withColumn("left", left).select("row", "left.kept", F.octet_length("_text").cast("long").alias("n_bytes"),
                                                "left.n_removed", "left.n_spans")
