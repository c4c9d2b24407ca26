"""Mixing sources to target weights by Pareto order sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.words import WORD
from logweave.operators.scans import number_rows
from logweave.session import materialize

#: Slices of the sampling order whose sizes are summed before any row is looked at singly.
_SLICES = 1 << 16


def word_count(text: Column) -> Column:
    """Words of a text; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: Sequence[int] = (1, 2, 3), max_copies: int = 3) -> DataFrame:
    """(source, source_size, target) from rows (source, size).

    Sources in code-point order, null last, weigh ``weights`` in turn and share
    the total size by weight.  A target stops at ``max_copies`` times its
    source's size; what is over is shared by weight among the others, until no
    target is above its limit.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = number_rows(sources, [F.col("source").asc_nulls_last()])
    weight = F.element_at(F.array(*map(F.lit, weights)), F.pmod(F.col("position") - 1, F.lit(len(weights))).cast("int") + 1)
    sources = materialize(place.select("source", "source_size", weight.cast("double").alias("weight"),
                                       (F.col("source_size") * max_copies).cast("double").alias("most")))
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    share, full = 0.0, -1
    while True:  # sources only ever join the full ones, so this ends
        over = F.col("most") <= F.col("weight") * share
        at = sources.agg(F.sum(F.when(over, F.col("most")).otherwise(0.0)), F.sum(F.when(~over, F.col("weight"))),
                         F.count(F.when(over, 1))).first()
        if at[2] == full or not at[1]:
            break
        share, full = (total - (at[0] or 0.0)) / at[1], at[2]
    return sources.select("source", "source_size",
                          F.least("most", F.col("weight") * share).alias("target"))


def _preference(size: Column) -> Column:
    """How much a document of a size is preferred; grows by one with each doubling."""
    return F.length(F.bin(size))


def _expected(size: Column, scale: Column, max_copies: int) -> tuple[Column, Column]:
    """The certain copies of a document of a size, and its chance of one more."""
    copies = F.least(scale * _preference(size), F.lit(float(max_copies)))
    whole = F.floor(copies + F.lit(1e-9))
    return whole, F.greatest(copies - whole, F.lit(0.0))


def _scales(sizes: DataFrame, targets: DataFrame, max_copies: int) -> DataFrame:
    """(of, scale, certain) per source with words: ``scale`` times a document's preference are its expected copies.

    They stop at ``max_copies``, and together they hold the target.  ``certain`` are
    the words of the whole copies.  All comes from one row per source and preference.
    """
    classes = sizes.where("size > 0").groupBy("source", _preference(F.col("size")).alias("w")).agg(
        F.sum("size").alias("words"), F.min("size").alias("size"))
    upwards = Window.partitionBy("source").orderBy("w")
    full = F.coalesce(F.sum("words").over(Window.partitionBy("source").orderBy(F.desc("w")).rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    classes = materialize(classes.withColumns({"full": full, "weighed": F.sum(F.col("w") * F.col("words")).over(upwards)}))
    # The fewest of the most preferred sizes that must be full for the others to stay below the limit.
    scale = (F.col("target") - max_copies * F.col("full")) / F.col("weighed")
    fits = classes.join(targets.withColumnRenamed("source", "of"), F.expr("source <=> of")).withColumn("scale", scale)
    fits = fits.where(F.col("scale") * F.col("w") <= max_copies + 1e-9).groupBy("of").agg(F.max_by("scale", "w").alias("scale"))
    whole, _ = _expected(F.col("size"), F.col("scale"), max_copies)
    return classes.join(fits, F.expr("source <=> of")).groupBy("of", "scale").agg(F.sum(whole * F.col("words")).alias("certain"))


def sampling_rank(key: Column, chance: Column, seed: int) -> Column:
    """Pareto order: random odds divided by inclusion odds, mapped to 0..1 with its order kept."""
    random = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    p = F.least(F.greatest(chance, F.lit(1e-9)), F.lit(1 - 1e-9))
    ratio = (random / (1 - random)) / (p / (1 - p))
    return ratio / (1 + ratio)


def _cut(rows: DataFrame, amounts: DataFrame) -> DataFrame:
    """(source, cut): per source, rows (source, size, rank) ranked below ``cut`` hold at most ``amount`` words.

    Sizes are summed per slice of the order first, so only the slice in which
    the amount is reached is sorted, not a source.
    """
    rows = rows.withColumn("slice", F.floor(F.col("rank") * _SLICES))
    slices = rows.groupBy("source", "slice").agg(F.sum("size").alias("size"))
    upto = F.sum("size").over(Window.partitionBy("source").orderBy("slice"))
    reached = (slices.withColumn("upto", upto).join(amounts, F.expr("source <=> wanted"))
                     .where("upto > amount").groupBy("source")
                     .agg(F.min_by(F.struct("slice", (F.col("upto") - F.col("size")).alias("held"), "amount"), "slice").alias("at"))
                     .select(F.col("source").alias("wanted"), "at.*"))
    near = rows.alias("r").join(reached.alias("a"), F.expr("r.source <=> a.wanted and r.slice = a.slice"))
    held = F.col("held") + F.sum("size").over(Window.partitionBy("source").orderBy("rank"))
    return (near.select("source", "rank", "amount", held.alias("held")).where("held > amount")
                .groupBy("source").agg(F.min("rank").alias("cut")))


def plan_mix(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
             weights: Sequence[int] = (1, 2, 3), max_copies: int = 3, seed: int = 11, fills: int = 4) -> DataFrame:
    """One row per source: its size, its target and which of its documents the mix takes.

    Documents have unequal chances: the expected copies grow with the logarithm
    of a document's size, by the source's ``scale``.  Whole ones are certain; what
    is left is the chance of one more.  Documents take that copy in Pareto
    order until the next one would exceed the target.  What is then missing, less
    than that document's size, is filled in the same order with documents that
    still fit, and so on ``fills`` times.  ``steps`` has the largest size and the
    cut in the order for each time.
    """
    sizes = docs.select(F.col(id_col).alias("doc_id"), F.col(source_col).alias("source"),
                        word_count(F.col(text_col)).alias("size"))
    sizes = materialize(sizes)
    targets = materialize(source_targets(sizes, weights, max_copies))
    plan = targets.join(_scales(sizes, targets, max_copies), F.expr("source <=> of"), "left")
    plan = materialize(plan.select(F.col("source").alias("of"), "source_size", "target", F.coalesce("scale", F.lit(0.0)).alias("scale"),
                                   F.coalesce("certain", F.lit(0)).alias("certain"), F.expr("cast(array() as array<struct<most: double, cut: double>>)").alias("steps")))
    whole, chance = _expected(F.col("size"), F.col("scale"), max_copies)
    ranked = materialize(sizes.where("size > 0").join(plan, F.expr("source <=> of")).where(whole < max_copies).select(
        "source", "size", sampling_rank(F.col("doc_id"), chance, seed).alias("rank")))
    for _ in range(fills):
        rows = ranked.join(plan.select("of", "steps"), F.expr("source <=> of")).withColumn("taken", F.expr(_TAKEN))
        got = rows.where("taken").groupBy("source").agg(F.sum("size").alias("got")).withColumnRenamed("source", "had")
        rest = F.col("target") - F.col("certain") - F.coalesce("got", F.lit(0))
        amounts = materialize(plan.join(got, F.expr("of <=> had"), "left").select(F.col("of").alias("wanted"), rest.alias("amount")))
        open_ = rows.where("not taken").join(amounts, F.expr("source <=> wanted"))
        # The first time every document has its place in the order, however large it is.
        first = F.size("steps") == 0
        cut = _cut(open_.where(first | (F.col("size") <= F.col("amount"))).select("source", "size", "rank"), amounts)
        step = F.struct(F.when(first, float("inf")).otherwise(F.col("amount")).alias("most"), F.coalesce("cut", F.lit(2.0)).alias("cut"))
        plan = materialize(plan.join(amounts, F.expr("of <=> wanted")).join(cut, F.expr("of <=> source"), "left").select(
            "of", "source_size", "target", "scale", "certain", F.array_append("steps", step).alias("steps")))
    return plan.withColumnRenamed("of", "source")


#: Whether a document of ``size`` at ``rank`` takes a copy beyond the whole ones.
_TAKEN = "exists(steps, s -> size <= s.most and rank < s.cut)"


def mixed_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", source_col: str = "source",
                 weights: Sequence[int] = (1, 2, 3), max_copies: int = 3, seed: int = 11) -> DataFrame:
    """(row, size, source_size, target, copies) of every row; ``row`` holds its columns.

    Whether a document is taken follows from its source's line of the plan, so
    texts are never shuffled.  The same input and seed give the same mix.  Null
    texts have size 0, a null source is a source of its own, and rows that repeat
    an id and a size are taken or left together.
    """
    plan = plan_mix(docs, id_col, text_col, source_col, weights, max_copies, seed)
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(source_col).alias("own_source"),
                       word_count(F.col(text_col)).alias("size"))
    rows = rows.join(plan, F.expr("own_source <=> source"))
    whole, chance = _expected(F.col("size"), F.col("scale"), max_copies)
    rows = rows.withColumn("rank", sampling_rank(F.col("id"), chance, seed))
    copies = F.least(whole + F.expr(_TAKEN).cast("long"), F.lit(max_copies))
    return rows.select("row", "size", "source_size", "target", copies.alias("copies"))


def mix(docs: DataFrame, **options) -> DataFrame:
    """The mixed corpus: the rows of ``docs``, each as often as the mix takes it."""
    taken = mixed_copies(docs, **options).where("copies > 0")
    again = F.explode(F.sequence(F.lit(1), F.col("copies").cast("int")))
    return taken.select("row", again.alias("copy")).select("row.*")
