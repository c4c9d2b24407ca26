"""Prefix trie of conversations: which beginnings they share and what caching these would save."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.words import WORD
from logweave.operators.scans import running_count
from logweave.session import materialize

#: Columns that identify a node: 128 bits over all turns from the root to it.
NODE = ["key1", "key2"]
_PARENT = ["parent1", "parent2"]


def conversation_paths(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id",
                       turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
                       block_turns: int = 1 << 16) -> DataFrame:
    """(conv_id, depth, words, key, parent key): the nodes that each conversation passes, from the root on.

    A key is the exclusive or of one hash per turn and depth, so it is a running
    value, and a conversation of any length is keyed in blocks of ``block_turns``.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(conv_col).cast("long").alias("conv_id"), F.col(turn_col).alias("turn"),
                        role.alias("role"), text.alias("text")).where("conv_id is not null")

    def narrow(placed: DataFrame) -> DataFrame:
        return materialize(placed.select(
            "conv_id", "_mid", F.xxhash64(F.lit(1), "role", "text").alias("hash1"),
            F.xxhash64(F.lit(2), "role", "text").alias("hash2"),
            F.regexp_count("text", F.lit(WORD)).cast("long").alias("words")))
    steps = running_count(rows, ["conv_id"], ["turn", "role", "text"], out="depth", store=narrow)
    steps = steps.select("conv_id", "depth", "words", F.xxhash64("depth", "hash1").alias("step1"),
                         F.xxhash64("depth", "hash2").alias("step2"), F.expr(f"depth div {block_turns}").alias("block"))
    steps = materialize(steps)

    block = Window.partitionBy("conv_id").orderBy("block")
    ends = steps.groupBy("conv_id", "block").agg(*(F.bit_xor(f"step{i}").alias(f"step{i}") for i in (1, 2)))
    before = ends.select("conv_id", (F.col("block") + 1).alias("block"),
                         *(F.bit_xor(f"step{i}").over(block).alias(f"before{i}") for i in (1, 2)))
    before = before.join(ends.where("block > 0").select("conv_id", "block"), ["conv_id", "block"])
    upto = Window.partitionBy("conv_id", "block").orderBy("depth").rowsBetween(Window.unboundedPreceding, 0)
    keyed = steps.join(before, ["conv_id", "block"], "left").withColumns(
        {f"key{i}": F.bit_xor(f"step{i}").over(upto).bitwiseXOR(F.coalesce(f"before{i}", F.lit(0))) for i in (1, 2)})
    parents = [F.col(f"key{i}").bitwiseXOR(F.col(f"step{i}")).alias(f"parent{i}") for i in (1, 2)]
    known = rows.select("conv_id")
    if conversations is not None:
        known = known.union(conversations.select(F.col(conv_col).cast("long")).where(F.col(conv_col).isNotNull()))
    zero, none = F.lit(0).cast("long"), F.lit(None).cast("long")
    roots = known.distinct().select("conv_id", zero.alias("depth"), zero.alias("words"), zero.alias("key1"),
                                    zero.alias("key2"), none.alias("parent1"), none.alias("parent2"))
    return materialize(roots.unionByName(keyed.select("conv_id", "depth", "words", *NODE, *parents)))


def subtree_sums(paths: DataFrame, nodes: DataFrame, values: Sequence[str], height: int = 8) -> DataFrame:
    """(key, values): ``values`` summed over the subtree of every node.

    ``nodes`` names each node by a conversation through it and its depth, ``paths``
    has the nodes of these conversations.  Depths form bands of ``height``.  A node
    adds its values to its ancestors in its own band only.  The tops of the bands
    are a tree of their own, ``height`` times lower, which is summed in the same
    way; their complete sums then go to the band above each.  So a node becomes
    at most ``height`` rows twice, and a conversation of n turns takes
    log n / log ``height`` rounds.
    """
    place = ["conv_id", "depth"]
    band = Window.partitionBy("conv_id", F.expr(f"depth div {height}")).orderBy("depth").rowsBetween(
        Window.unboundedPreceding, 0)
    above = paths.select(*place, F.collect_list(F.struct(*NODE)).over(band).alias("above"))

    def lift(rows: DataFrame) -> DataFrame:
        return rows.join(above, place).select(F.explode("above").alias("to"), *values).select("to.*", *values)

    def total(rows: DataFrame) -> DataFrame:
        return rows.groupBy(*NODE).agg(*(F.sum(v).alias(v) for v in values))

    own = materialize(total(lift(nodes.select(*place, *values))))
    if (nodes.agg(F.max("depth")).first()[0] or 0) < height:
        return own
    coarse = F.expr(f"depth div {height}").alias("depth")
    tops = nodes.where(F.col("depth") % height == 0).select("conv_id", coarse, *NODE).join(own, NODE)
    tops = materialize(tops)
    done = subtree_sums(paths.where(F.col("depth") % height == 0).select("conv_id", coarse, *NODE), tops, values, height)
    below = tops.where("depth > 0").select("conv_id", (F.col("depth") * height - 1).alias("depth"), *NODE)
    return materialize(total(own.unionByName(lift(below.join(done, NODE)))))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, height: int = 8,
                **columns: str) -> tuple[DataFrame, DataFrame]:
    """The nodes of the trie, and the node at which each conversation ends.

    A node stands for the conversations that begin with the same turns, role and
    text; the root for all.  Nodes have ``conv_id``, the smallest conversation through them, ``depth``,
    ``parent_conv_id``, ``n_convs``, ``n_children``, ``n_leaves`` (nodes without
    children in the subtree) and ``saved_tokens``: the words that need not be read
    again in the subtree if every shared turn is read once.  ``key1`` and ``key2``
    identify a node in both results.

    Turns are ordered by ``turn``, null first, then by role and text; a null role
    or text is empty, and repeated rows are turns of their own.  Rows without a
    conversation are left out.  ``conversations`` may add some that have no turns;
    they end at the root.  No conversation at all gives no nodes.
    """
    paths = conversation_paths(turns, conversations, **columns)
    nodes = materialize(paths.groupBy(*NODE).agg(
        F.min("conv_id").alias("conv_id"), F.count(F.lit(1)).alias("n_convs"),
        *(F.max(c).alias(c) for c in ("depth", "words", *_PARENT))))
    children = nodes.where("depth > 0").groupBy(*(F.col(p).alias(k) for p, k in zip(_PARENT, NODE))).agg(
        F.count(F.lit(1)).alias("n_children"))
    nodes = nodes.join(children, NODE, "left").withColumn("n_children", F.coalesce("n_children", F.lit(0)))
    nodes = materialize(nodes.withColumns({"n_leaves": (F.col("n_children") == 0).cast("long"),
                                           "saved_tokens": (F.col("n_convs") - 1) * F.col("words")}))
    sums = subtree_sums(paths.select("conv_id", "depth", *NODE), nodes, ["n_leaves", "saved_tokens"], height)
    # Stored on both sides, so that adaptive execution can split the children of one very common turn.
    parents = nodes.select(*(F.col(k).alias(p) for p, k in zip(_PARENT, NODE)), F.col("conv_id").alias("parent_conv_id"))
    found = nodes.drop("n_leaves", "saved_tokens", "words").join(sums, NODE).join(parents, _PARENT, "left")
    last = paths.groupBy("conv_id").agg(F.max_by(F.struct(*NODE), "depth").alias("node"))
    return (found.select(*NODE, "conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"),
            last.select("conv_id", "node.*"))
