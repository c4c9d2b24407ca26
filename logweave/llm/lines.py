"""Line dedup: repeated runs of lines, found with a suffix array over line numbers."""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.operators.scans import number_rows
from logweave.session import discard, materialize

_DOC = ["doc_id", "text_hash"]


def line_runs(text: str, min_words: int) -> list[tuple[int, int, int, list[tuple[int, int]]]]:
    """(place, hash, hash, runs) of each line with a word; places count such lines from 0.

    ``runs`` has the (length, end) of the shortest runs of at least ``min_words``
    words that begin at the line, one for the run found from its first line on
    and one for each last line from which it was found backwards.  Any longer run
    is covered by such runs within it.  ``end`` is the index in the split text
    behind the run and the blank lines that follow it.
    """
    lines = text.encode().split(b"\n")
    counts = [len(line.split()) for line in lines]
    at = [k for k, n in enumerate(counts) if n]
    upto = [0]
    for k in at:
        upto.append(upto[-1] + counts[k])
    runs: list[set[int]] = [set() for _ in at]
    start = 0
    for last in range(len(at)):
        if upto[last + 1] - upto[start] < min_words:
            continue
        first = start
        while upto[last + 1] - upto[start + 1] >= min_words:
            start += 1
        for k in range(first, start + 1):  # the first end at which k reaches the words
            if upto[last] - upto[k] < min_words:
                runs[k].add(last - k + 1)
        runs[start].add(last - start + 1)
    ends = [*at[1:], len(lines)]
    out = []
    for k, own in enumerate(runs):
        digest = xxhash.xxh3_128_intdigest(lines[at[k]])
        out.append((k, at[k], (digest >> 64) - (1 << 63), (digest & (1 << 64) - 1) - (1 << 63),
                    [(n, ends[k + n - 1]) for n in sorted(own)]))
    return out


def _text_hash(text: Column) -> Column:
    return F.xxhash64(F.coalesce(text, F.lit("")))


def repeated_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_words: int = 50) -> DataFrame:
    """(doc_id, text_hash, at, end): line ranges that repeat an earlier run of at least ``min_words`` words.

    Suffixes of the documents' line sequences are ranked by their first 1, 2, 4,
    ... lines: the rank at twice the depth is the place of the pair of ranks at a
    suffix and that many lines further on, among all distinct pairs.  Suffixes
    that share the first n lines form a longest-common-prefix interval, named by
    the two ranks that cover these lines.  Every interval of a run of at least
    ``min_words`` words keeps its first member, in order of (doc_id, line); the
    runs of the others are returned.  Overlapping runs together make up each
    maximal repeat.  Lines that occur once end a run, so only repeated ones are
    ranked, and doubling stops at the longest run needed, at most ``min_words``
    lines, however long documents are.
    """
    def batches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            rows = [(doc_id, text_hash, *line) for doc_id, text_hash, text in frame.itertuples(index=False)
                    for line in line_runs(text, min_words)]
            names = ["doc_id", "text_hash", "i", "at", "h1", "h2", "runs"]
            yield pd.DataFrame(rows, columns=names).astype({"doc_id": "Int64"})

    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), _text_hash(F.col(text_col)).alias("text_hash"),
                        F.col(text_col).alias("text")).where("text is not null")
    lines = texts.mapInPandas(
        batches, "doc_id long, text_hash long, i int, at int, h1 long, h2 long, runs array<struct<n int, end int>>")
    lines = materialize(lines.dropDuplicates([*_DOC, "i"]))
    known = lines.groupBy("h1", "h2").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    known = number_rows(known.select("h1", "h2"), [F.col("h1"), F.col("h2")], out="rank")

    doc = Window.partitionBy(*_DOC).orderBy("i")
    lone = F.min(F.when(F.col("rank").isNull(), F.col("i"))).over(doc.rowsBetween(0, Window.unboundedFollowing))
    ranked = lines.join(known, ["h1", "h2"], "left").withColumn("lone", lone)
    ranked = ranked.withColumn("runs", F.expr("filter(runs, r -> lone is null or i + r.n <= lone)"))
    useful = F.max(F.size("runs")).over(Window.partitionBy(*_DOC)) > 0
    ranked = (ranked.withColumn("useful", useful).where("useful")
                    .select(*_DOC, "i", "at", F.coalesce("rank", F.lit(0)).alias("rank"), "runs"))
    ranked = materialize(ranked)
    longest = ranked.select(F.max(F.expr("array_max(transform(runs, r -> r.n))"))).first()[0] or 0

    depth, intervals = 1, []
    while depth <= longest:
        ahead = F.collect_list("rank").over(doc.rowsBetween(0, depth))
        here = ranked.withColumn("ahead", ahead)
        found = here.select(*_DOC, "i", "at", "rank", "ahead", F.explode("runs").alias("r"))
        found = found.where(f"r.n >= {depth} and r.n < {2 * depth}")
        intervals.append(materialize(found.select(
            *_DOC, "i", "at", "r.n", "r.end", "rank", F.expr(f"ahead[r.n - {depth}]").alias("rank2"))))
        if 2 * depth <= longest:
            pairs = here.withColumn("next", F.coalesce(F.get("ahead", F.lit(depth)), F.lit(0))).drop("ahead")
            order = number_rows(pairs.select("rank", "next").distinct(), [F.col("rank"), F.col("next")], out="deeper")
            deeper = materialize(pairs.join(order, ["rank", "next"]).select(
                *_DOC, "i", "at", F.col("deeper").alias("rank"), "runs"))
            discard(ranked)
            ranked = deeper
        depth *= 2
    if not intervals:
        return ranked.select(*_DOC, "at", F.col("at").alias("end")).where("false")
    members = intervals[0]
    for more in intervals[1:]:
        members = members.union(more)
    key, place = ["n", "rank", "rank2"], F.struct("doc_id", "text_hash", "i")
    # Stored before the join, which adaptive execution can then split where one run has very many copies.
    first = materialize(members.groupBy(*key).agg(F.min(place).alias("first"), F.max(place).alias("last")).where("first != last"))
    return members.join(first, key).where(place != F.col("first")).select(*_DOC, "at", "end")


def drop_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                        min_words: int = 50) -> DataFrame:
    """(row, text, lines_removed) of every row; ``row`` holds its columns, ``text`` what is left of the text.

    Later copies of a repeated run go, with the blank lines behind each removed
    line; the first copy stays.  A document that copies another one of at least
    ``min_words`` words ends up empty.  Null and empty texts are returned as they
    are.  Rows that repeat both id and text count as one document.
    """
    runs = repeated_runs(docs, id_col, text_col, min_words)
    gone = runs.groupBy(*_DOC).agg(F.collect_set(F.struct("at", "end")).alias("gone"))

    def rest(texts: pd.Series, gone: pd.Series) -> pd.DataFrame:
        out = []
        for text, ranges in zip(texts, gone):
            if ranges is None or text is None:
                out.append((text, 0))
                continue
            kept, at, lines = [], 0, text.split("\n")
            for r in sorted(ranges, key=lambda r: r["at"]):
                kept += lines[at:r["at"]]
                at = max(at, r["end"])
            kept += lines[at:]
            out.append(("\n".join(kept), len(lines) - len(kept)))
        return pd.DataFrame(out, columns=["text", "lines_removed"])

    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).cast("long").alias("_id"), F.col(text_col).alias("_text"))
    rows = rows.withColumn("_hash", _text_hash(F.col("_text")))
    rows = rows.join(gone, F.expr("_id <=> doc_id and _hash = text_hash"), "left")
    left = F.pandas_udf(rest, "text string, lines_removed int")("_text", "gone")
    return rows.withColumn("left", left).select("row", "left.text", "left.lines_removed")
