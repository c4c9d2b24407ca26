"""Repeated byte strings against a search of every string, on small made-up texts."""

import random
from collections import Counter

from pyspark.sql import functions as F

from logweave.llm import suffix_levels
from logweave.llm.suffix_levels import drop_repeated_strings


def slow_rest(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[k:k + length] for d in data for k in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for k in range(len(d) - length + 1):
            if seen[d[k:k + length]] > 1:
                gone[k:k + length] = [True] * length
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


def texts_with_repeats():
    """Made up: copies, near copies, shared passages that overlap, periods of several lengths, and short texts."""
    rng = random.Random(3)
    letters = [chr(97 + k) for k in range(20)] + ["é", " ", "\n", "\U0001F600"]
    fresh = lambda n: "".join(rng.choices(letters, k=n))
    passage, base = fresh(500), fresh(900)
    texts = [None, "", "short", "x" * 199, "y" * 200, "z" * 201, base, base, base[:450] + "!" + base[451:], fresh(700)]
    texts += [fresh(rng.randint(0, 90)) + passage[rng.randint(0, 150):rng.randint(330, 500)] + fresh(50) for _ in range(12)]
    texts += ["ab" * 300, fresh(40) + "abc" * 150, fresh(75) * 6, "q" * 1500 + fresh(100) + "q" * 300, passage[100:310]]
    return texts


def test_rest_equals_that_of_a_full_search(spark):
    texts = texts_with_repeats()
    rows = [(k if k % 9 else None, t) for k, t in enumerate(texts)] + [(6, texts[6])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for name in ("row", "start", "stop", "seed", "text_hash", "n", "ranges", "batch"):
        docs = docs.withColumn(name, F.lit("clash"))
    want = sorted(slow_rest([t for _, t in rows], 200))
    for batches in (1, 3):
        found = drop_repeated_strings(docs, batches=batches).collect()
        assert sorted((r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found) == want
    assert drop_repeated_strings(docs.limit(0)).count() == 0


def test_blocks_of_a_long_text_find_every_string(monkeypatch):
    text = "".join(texts_with_repeats()[6:]).encode()
    whole = suffix_levels.array_entries(text, 200)
    monkeypatch.setattr(suffix_levels, "_BLOCK", 1000)
    blocks = suffix_levels.array_entries(text, 200)

    def strings(entries):  # the seed that stands for each string, by its start
        return {k: seed for seed, _, _, start, stop, _ in zip(*entries) for k in range(start, stop - 199)}
    assert strings(whole) == strings(blocks)
    assert sorted(strings(blocks)) == list(range(len(text) - 199))
