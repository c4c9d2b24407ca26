"""Best-fit packing of tokenised documents after Martello-Toth dominance reduction."""

from __future__ import annotations

import os
import zlib
from base64 import b64decode
from bisect import bisect_left, bisect_right, insort
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from logweave.session import materialize

#: How byte_bpe_50k cuts a text before it merges bytes.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
SPECIAL = {"<|endoftext|>": 50256}


@lru_cache(maxsize=1)
def _encoders(ranks: bytes, definition: str):
    """The same vocabulary in two libraries: the first is several times faster."""
    merges = {b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
    fast = tiktoken.Encoding("byte_bpe_50k", pat_str=PATTERN, mergeable_ranks=merges, special_tokens=SPECIAL)
    return fast, Tokenizer.from_str(definition)


def token_ids(text: str, ranks: bytes, definition: str) -> np.ndarray:
    """The ids that ``tokenizers`` gives without added special tokens."""
    fast, full = _encoders(ranks, definition)
    try:
        return fast.encode_to_numpy(text, allowed_special="all")
    except BaseException as error:  # its regular expression gives up on very long white space
        if type(error).__name__ != "PanicException" and not isinstance(error, ValueError):
            raise
        return np.array(full.encode(text, add_special_tokens=False).ids, dtype=np.uint32)


def tokenized_pieces(docs: DataFrame, id_col: str, text_col: str, capacity: int, end_id: int,
                     tokenizer_dir: str) -> DataFrame:
    """(doc_id, piece, start, length, ids_crc32): every document's ids and ``end_id``, cut where longer than ``capacity``.

    All pieces of a cut document are full but the first.
    """
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.tiktoken"), "rb") as f:
        ranks = f.read()
    with open(os.path.join(tokenizer_dir, "byte_bpe_50k.json"), encoding="utf-8") as f:
        definition = f.read()
    # The vocabulary has a fixed size of 2.4 MB; executors need no file of their own.
    vocabulary = docs.sparkSession.sparkContext.broadcast((ranks, definition))

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for doc_id, text in zip(batch["doc_id"], batch["text"]):
                ids = np.append(token_ids(text, *vocabulary.value), end_id).astype("<u4")
                first = len(ids) % capacity or capacity
                edges = [0, *range(first, len(ids) + 1, capacity)]
                out += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b].tobytes()))
                        for k, (a, b) in enumerate(zip(edges, edges[1:]))]
            frame = pd.DataFrame(out, columns=["doc_id", "piece", "start", "length", "ids_crc32"])
            yield frame.astype({"doc_id": "Int64"})

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    return rows.mapInPandas(cut, "doc_id long, piece int, start long, length long, ids_crc32 long")


def reduce_dominated(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Fix sets of at most two sizes that dominate every other set with their larger size.

    {j, k} dominates when k, the largest size that fits beside j, is at least as
    large as any other company j could have: k fills the sequence exactly, or no
    two pieces fit beside j, or the best two that fit are no larger than k and no
    three fit.  Takes the fixed pieces out of ``counts`` and returns (sequences,
    sizes in one).
    """
    fixed, sizes = [], sorted(s for s, n in counts.items() if n)

    def take(times: int, *content: int) -> None:
        fixed.append((times, content))
        for size in content:
            counts[size] -= times
            if not counts[size]:
                sizes.remove(size)

    for j in sorted(sizes, reverse=True):
        while counts[j]:
            room = capacity - j
            others = [s for s in sizes[:bisect_right(sizes, room)] if s != j or counts[j] > 1]
            if not others:
                take(counts[j], j)
                continue
            k = others[-1]
            least = [s for s in others[:3] for _ in range(min(3, counts[s] - (s == j)))][:3]
            alone = len(least) < 2 or least[0] + least[1] > room
            if k != room and not alone:
                if len(least) > 2 and sum(least) <= room or _best_pair(others, counts, j, room) > k:
                    break
            take(counts[j] // 2 if j == k else min(counts[j], counts[k]), j, k)
    return fixed


def _best_pair(others: list[int], counts: dict[int, int], j: int, room: int) -> int:
    best, low, high = 0, 0, len(others) - 1
    while low <= high:
        both = others[low] + others[high]
        if both > room or low == high and counts[others[low]] - (others[low] == j) < 2:
            high -= 1
        else:
            best, low = max(best, both), low + 1
    return best


def best_fit(counts: dict[int, int], capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Best-fit decreasing over sizes with counts: (sequences, sizes in one) for each distinct filling."""
    rooms: list[int] = []                      # sorted, without repeats
    open_: dict[int, list[list]] = {}          # room -> [sequences, sizes in one]

    def put(room: int, times: int, content: tuple[int, ...]) -> None:
        if times:
            if room not in open_:
                insort(rooms, room)
            open_.setdefault(room, []).append([times, content])

    for size in sorted((s for s, n in counts.items() if n), reverse=True):
        left = counts[size]
        while left:
            at = bisect_left(rooms, size)
            if at < len(rooms):
                room = rooms[at]
                times, content = open_[room].pop()
                if not open_[room]:
                    del open_[room], rooms[at]
            else:
                room, times, content = capacity, -(-left // (capacity // size)), ()
            # The tightest sequence stays the tightest while it takes more of this size.
            each = room // size
            whole = min(times, left // each)
            put(room - each * size, whole, content + (size,) * each)
            left -= whole * each
            if whole < times:
                put(room - left * size, 1, content + (size,) * left)
                put(room, times - whole - 1, content)
                left = 0
    return [(times, content) for groups in open_.values() for times, content in groups]


def plan_slots(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int, int]]:
    """Where the n-th piece of each size goes: (length, first, last, sequence, in_one, offset).

    Pieces ``first`` to ``last`` (exclusive) of that length go ``in_one`` to a sequence,
    from ``sequence`` on, side by side from ``offset``.  The list has a few rows per
    distinct size, however many documents there are.
    """
    counts = dict(counts)
    used, sequence, slots = dict.fromkeys(counts, 0), 0, []
    for times, content in reduce_dominated(counts, capacity) + best_fit(counts, capacity):
        offset = 0
        for size in sorted(set(content), reverse=True):
            in_one = content.count(size)
            slots.append((size, used[size], used[size] + times * in_one, sequence, in_one, offset))
            used[size] += times * in_one
            offset += in_one * size
        sequence += times
    return slots


def pack(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", capacity: int = 1024, end_id: int = 2,
         tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most ``capacity`` tokens.

    Returns (doc_id, piece, start, length, ids_crc32, sequence_id, offset) per
    piece.  The fillings are planned from the number of pieces of each length, at
    most ``capacity`` rows; pieces then find their slot by their number among
    those of their length.  Null texts count as empty and hold ``end_id`` alone.
    Rows that repeat an id are packed as often as they occur.  ``tokenizer_dir``
    defaults to the environment variable TOKENIZER_DIR.
    """
    tokenizer_dir = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    pieces = tokenized_pieces(docs, id_col, text_col, capacity, end_id, tokenizer_dir)
    # Lots keep a very common length from being numbered by one task.
    lot = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1024)).cast("int")
    pieces = materialize(pieces.withColumn("lot", lot))
    lots = pieces.groupBy("length", "lot").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("length").orderBy("lot").rowsBetween(Window.unboundedPreceding, -1)
    lots = materialize(lots.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))))
    counts = {length: n for length, n in lots.groupBy("length").agg(F.sum("n")).collect()}
    slots = docs.sparkSession.createDataFrame(
        plan_slots(counts, capacity), "size long, first long, last long, sequence long, in_one long, place long")
    nth = F.row_number().over(Window.partitionBy("length", "lot").orderBy("doc_id", "piece", "ids_crc32")) - 1
    numbered = pieces.withColumn("nth", nth).join(lots.drop("n"), ["length", "lot"])
    numbered = numbered.withColumn("nth", F.col("nth") + F.col("before"))
    # A few slots per length: bounded by the capacity, not by the corpus.
    placed = numbered.join(F.broadcast(slots), F.expr("length = size and nth >= first and nth < last"))
    nth = F.col("nth") - F.col("first")
    return placed.select(
        "doc_id", "piece", "start", "length", "ids_crc32",
        (F.col("sequence") + F.floor(nth / F.col("in_one"))).cast("long").alias("sequence_id"),
        (F.col("place") + F.pmod(nth, F.col("in_one")) * F.col("length")).alias("offset"))
