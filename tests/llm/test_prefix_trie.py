"""The prefix trie against one built turn by turn, on small made-up conversations."""

import random

from pyspark.sql import functions as F

from logweave.llm.prefix_trie import NODE, conversation_paths, prefix_trie

SCHEMA = "conv_id long, turn long, role string, text string"


def slow_trie(rows, without_turns=()):
    """{(conv_id, depth): (parent, members, children, leaves, saved)} and {conv_id: (conv_id, depth) of its last node}."""
    turns = {c: [] for c in without_turns}
    for c, turn, role, text in rows:
        if c is not None:
            turns.setdefault(c, []).append(((turn is not None, turn or 0), role or "", text or ""))
    paths = {c: tuple(t[1:] for t in sorted(ts)) for c, ts in turns.items()}
    members = {}
    for c, path in paths.items():
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
    name = {p: (min(cs), len(p)) for p, cs in members.items()}
    out = {}
    for p, cs in members.items():
        below = [q for q in members if q[:len(p)] == p]
        leaves = sum(not any(len(r) == len(q) + 1 and r[:len(q)] == q for r in members) for q in below)
        saved = sum((len(members[q]) - 1) * len(q[-1][1].split()) for q in below if q)
        children = sum(len(q) == len(p) + 1 for q in below)
        out[name[p]] = (min(members[p[:-1]]) if p else None, len(cs), children, leaves, saved)
    return out, {c: name[path] for c, path in paths.items()}


def found_trie(nodes, ends):
    nodes = nodes.collect()
    name = {(n.key1, n.key2): (n.conv_id, n.depth) for n in nodes}
    assert len(name) == len(nodes)
    return ({(n.conv_id, n.depth): (n.parent_conv_id, n.n_convs, n.n_children, n.n_leaves, n.saved_tokens) for n in nodes},
            {e.conv_id: name[e.key1, e.key2] for e in ends.collect()})


def conversations(seed, n, depth):
    rng = random.Random(seed)
    return [(c, t, rng.choice(["user", "bot"]) if rng.random() < 0.1 else "user", rng.choice(["a b", "a b", "a", "", None]))
            for c in range(n) for t in range(rng.randint(1, depth))]


def test_trie_equals_one_built_turn_by_turn(spark):
    for height in (2, 3, 8):
        rows = conversations(height, 40, 12)
        nodes, ends = prefix_trie(spark.createDataFrame(rows, SCHEMA), height=height)
        assert found_trie(nodes, ends) == slow_trie(rows)


def test_odd_turns(spark):
    # Made up: null and equal turn numbers, null roles and texts, repeated rows, no conversation, and none of its turns.
    rows = [(5, None, "user", "first"), (5, 1, "user", "b"), (5, 1, "user", "a c"), (6, 0, "user", "first"), (6, 3, "user", "a c"),
            (6, 3, "user", "a c"), (7, 0, None, None), (8, 1, "", ""), (None, 1, "user", "nobody's"), (-3, 1, "user", "first")]
    turns = spark.createDataFrame(rows, SCHEMA)
    for name in ("depth", "key1", "words", "above", "parent1", "node"):
        turns = turns.withColumn(name, F.lit("clash"))
    ids = spark.createDataFrame([(5,), (99,), (None,)], "conv_id long")
    assert found_trie(*prefix_trie(turns, ids)) == slow_trie(rows, [5, 99])
    assert prefix_trie(turns.limit(0))[0].count() == 0


def test_a_long_conversation_is_keyed_in_blocks(spark):
    rows = [(1, t, "user", f"{t % 7}") for t in range(300)] + [(2, t, "user", f"{t % 7}") for t in range(250)]
    turns = spark.createDataFrame(rows, SCHEMA)
    whole, blocks = (conversation_paths(turns, block_turns=n).orderBy("conv_id", "depth").select("conv_id", "depth", *NODE)
                     .collect() for n in (1 << 16, 16))
    assert whole == blocks
    assert found_trie(*prefix_trie(turns, height=4)) == slow_trie(rows)
