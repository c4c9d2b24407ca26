"""Source divergence: how differently the sources of a language use its terms.

A term's share of a source is an integer, ``1 + floor(1e9 * (count + 2) / (total + 2 * terms))``, and two
shares p and q differ by ``floor((p - q)^2 / (p + q))``, so every run and every partitioning gives the same numbers.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.session import materialize

#: Of the ASCII bytes only letters belong to a term, in lower case; all others end one.
_FOLD = bytes(b if b > 127 else ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(256))
#: Counted terms that a task holds before it hands them on; Spark adds them up further before the shuffle.
_HELD = 250_000


def count_terms(docs: DataFrame, lang_col: str = "lang", source_col: str = "source",
                text_col: str = "text") -> DataFrame:
    """(lang, source, term, n, docs): occurrences of each term and documents that have it.

    Every task adds up its own documents first, so a frequent term is a few rows.
    """
    texts = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                          ((lang_col, "lang"), (source_col, "source"), (text_col, "text"))))
    parts = texts.mapInPandas(count_batches, "lang string, source string, term string, n long, docs long")
    return parts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def count_batches(batches: Iterator[pd.DataFrame], most: int = _HELD) -> Iterator[pd.DataFrame]:
    """Counts of (lang, source, text) rows, handed on whenever all groups together hold more than ``most`` terms."""
    groups: dict[tuple[str, str], tuple[Counter, Counter]] = {}
    held = 0
    for batch in batches:
        for lang, source, text in batch.itertuples(index=False):
            terms = text.encode().translate(_FOLD).split()
            n, docs = groups.setdefault((lang, source), (Counter(), Counter()))
            held -= len(n)
            n.update(terms)
            docs.update(set(terms))
            held += len(n)
            if held > most:
                yield _counted(groups)
                groups, held = {}, 0
    yield _counted(groups)


def _counted(groups: dict[tuple[str, str], tuple[Counter, Counter]]) -> pd.DataFrame:
    columns: dict[str, list] = {"lang": [], "source": [], "term": [], "n": [], "docs": []}
    for (lang, source), (n, docs) in groups.items():
        columns["lang"] += [lang] * len(n)
        columns["source"] += [source] * len(n)
        columns["term"] += map(bytes.decode, n)
        columns["n"] += n.values()
        columns["docs"] += map(docs.__getitem__, n)
    return pd.DataFrame(columns)


def share(count: str, total: str, terms: str) -> Column:
    """A term's share in units of 1e-9; decimals keep counts beyond nine billion exact."""
    return F.expr(f"1 + (1000000000BD * ({count} + 2)) div cast(nullif({total} + 2 * {terms}, 0) as decimal(20, 0))")


def difference(p: str, q: str) -> str:
    """SQL for how far two shares differ."""
    return f"(({p} - {q}) * ({p} - {q}) div ({p} + {q}))"


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text",
                      min_docs: int = 10, top_terms: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank) for every source of every language.

    Part ``pair`` ranks the other sources of the language by their difference over
    all terms, part ``term`` the ``top_terms`` terms that the source uses more than
    the language does.  Terms are runs of letters, without case for A-Z, that at least
    ``min_docs`` documents of the language have.

    Null languages, sources and texts count as empty strings, which are groups
    like any other.  Repeated rows count as often as they occur.  A source without
    terms, or a language without any, still has its pairs; an empty table gives no rows.
    """
    counts = materialize(count_terms(docs, lang_col, source_col, text_col))
    kept = materialize(counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("lang_n"))
                             .where(F.col("docs") >= min_docs).select("lang", "term", "lang_n"))
    used = materialize(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]))
    groups = _groups(docs, used, kept, lang_col, source_col)
    shares = used.join(groups, ["lang", "source"]).withColumn("p", share("n", "total", "terms"))
    shares = materialize(shares.select("lang", "source", "place", "term", "p", "zero",
                                       share("lang_n", "lang_total", "terms").alias("q")))
    return _pairs(groups, shares).unionByName(_terms(shares, top_terms))


def _groups(docs: DataFrame, used: DataFrame, kept: DataFrame, lang_col: str, source_col: str) -> DataFrame:
    """One row per source of a language: its place among them, all counts, and the share ``zero`` of an absent term."""
    named = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(name) for c, name in
                          ((lang_col, "lang"), (source_col, "source")))).distinct()
    totals = used.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    langs = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("lang_n").alias("lang_total"))
    known = named.join(totals, ["lang", "source"], "left").join(langs, "lang", "left").na.fill(0)
    place = F.row_number().over(Window.partitionBy("lang").orderBy("source"))
    return materialize(known.withColumns({"place": place, "zero": share("0", "total", "terms")}))


def pair_corrections(shares: DataFrame) -> DataFrame:
    """(lang, a, b, value): what terms that two sources both use add to the difference of these sources.

    The terms of a language form a frequent-pattern tree: a term is the path of
    its sources in their order, each with its share, and terms that begin alike
    share nodes, which count them.  A node is corrected against each of its
    ancestors once, times its count, however many terms pass through it.
    """
    step = F.struct("place", "p", "zero")
    paths = shares.groupBy("lang", "term").agg(F.sort_array(F.collect_list(step)).alias("path"))
    paths = paths.groupBy("lang", "path").agg(F.count(F.lit(1)).alias("n"))
    above = F.explode(F.expr("transform(sequence(1, size(path)), i -> slice(path, 1, i))"))
    nodes = paths.select("lang", above.alias("path"), "n").groupBy("lang", "path").agg(F.sum("n").alias("n"))
    both = nodes.where("size(path) > 1").select(
        "lang", "n", F.element_at("path", -1).alias("b"), F.explode(F.expr("slice(path, 1, size(path) - 1)")).alias("a"))
    value = " ".join([difference("a.p", "b.p"), "-", difference("a.p", "b.zero"), "-", difference("a.zero", "b.p"),
                      "+", difference("a.zero", "b.zero")])
    return both.groupBy("lang", F.col("a.place").alias("a"), F.col("b.place").alias("b")).agg(
        F.sum(F.expr(f"n * ({value})")).alias("value"))


def _pairs(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """Part ``pair``: the difference if no term occurred, then what one and what both of the sources change."""
    a = groups.select("lang", "source", F.col("place").alias("a"), F.col("zero").alias("zero_a"), "terms")
    b = groups.select("lang", F.col("source").alias("item"), F.col("place").alias("b"), F.col("zero").alias("zero_b"))
    pairs = a.join(b, "lang").where("a != b")
    # Terms of equal share differ alike from an absent one: one row per distinct share, not per term.
    alike = shares.groupBy("lang", F.col("place").alias("a"), "p", "zero").agg(F.count(F.lit(1)).alias("n"))
    change = F.expr(f"n * ({difference('p', 'zero_b')} - {difference('zero', 'zero_b')})")
    one = alike.join(b, "lang").where("a != b").groupBy("lang", "a", "b").agg(F.sum(change).alias("value"))
    changes = one.unionByName(pair_corrections(shares))
    swapped = changes.select("lang", F.col("b").alias("a"), F.col("a").alias("b"), "value")
    changes = changes.unionByName(swapped).groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    base = F.coalesce(F.expr(f"terms * {difference('zero_a', 'zero_b')}"), F.lit(0))
    summed = pairs.join(changes, ["lang", "a", "b"], "left").withColumn("value", base + F.coalesce("value", F.lit(0)))
    return _ranked(summed, "pair")


def _terms(shares: DataFrame, top: int) -> DataFrame:
    more = shares.where("p > q").select("lang", "source", F.col("term").alias("item"),
                                        F.expr(difference("p", "q")).alias("value"))
    return _ranked(more, "term").where(F.col("rank") <= top)


def _ranked(rows: DataFrame, part: str) -> DataFrame:
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")
    return rows.select("lang", "source", F.lit(part).alias("part"), "item", "value", F.row_number().over(order).alias("rank"))
