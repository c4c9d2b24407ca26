"""Source divergence against sums over every term and pair of sources, on small made-up texts."""

import random
import re
from collections import Counter

import pandas as pd
from pyspark.sql import functions as F

from logweave.llm.divergence import count_batches, source_divergence

SCHEMA = "doc_id long, lang string, source string, text string"


def slow_divergence(rows, min_docs, top):
    docs = [(lang or "", source or "", re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+",
                                                  "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")))
            for _, lang, source, text in rows]
    out = set()
    for lang in {d[0] for d in docs}:
        held = Counter(t for d in docs if d[0] == lang for t in set(d[2]))
        kept = [t for t, n in held.items() if n >= min_docs]
        counts = {s: Counter() for la, s, _ in docs if la == lang}
        for la, s, terms in docs:
            if la == lang:
                counts[s].update(t for t in terms if t in set(kept))
        total = sum(counts.values(), Counter())

        def shares(c):
            return {t: 1 + 1_000_000_000 * (c[t] + 2) // (c.total() + 2 * len(kept)) for t in kept}

        def f(p, q):
            return (p - q) ** 2 // (p + q)
        p, q = {s: shares(c) for s, c in counts.items()}, shares(total)
        for s in counts:
            pairs = [(r, sum(f(p[s][t], p[r][t]) for t in kept)) for r in counts if r != s]
            terms = [(t, f(p[s][t], q[t])) for t in kept if counts[s][t] and p[s][t] > q[t]]
            for part, items, most in (("pair", pairs, len(pairs)), ("term", terms, top)):
                items.sort(key=lambda i: (-i[1], i[0].encode()))
                out |= {(lang, s, part, *item, k + 1) for k, item in enumerate(items[:most])}
    return out


def test_divergence_equals_sums_over_all_terms(spark):
    rng = random.Random(4)
    words = ["The", "the", "cat", "Été", "été", "naïve", "x1y", "dog-eared", "zu", "rare"]
    rows = [(k, rng.choice(["en", "fr"]), rng.choice("abcde"), " ".join(rng.choices(words, range(1, 11), k=rng.randint(0, 30))))
            for k in range(120)]
    # Made-up odd rows: null and empty fields, a repeated row, a source and a language without terms.
    rows += [(200, None, None, None), (201, "", "b", "the the"), (202, "en", "f", "12 34"), (203, "xx", "a", ""), (203, "xx", "a", ""),
             (204, "xx", "b", None), (205, "fr", None, "the " * 5000), (206, "en", "a", "\u0080é\U0001F600A")]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("term", "n", "docs", "place", "zero", "path"):
        docs = docs.withColumn(name, F.lit("clash"))
    for min_docs, top in ((1, 3), (10, 10)):
        found = source_divergence(docs, min_docs=min_docs, top_terms=top).collect()
        assert len(found) == len(set(found))
        assert {tuple(r) for r in found} == slow_divergence(rows, min_docs, top)
    assert source_divergence(docs.limit(0)).count() == 0


def test_counts_are_handed_on_however_many_groups_share_them():
    rows = pd.DataFrame([("x", f"s{k}", f"common word{chr(97 + k % 26)} common") for k in range(500)], columns=["lang", "source", "text"])
    parts = list(count_batches(iter([rows]), most=20))
    assert max(map(len, parts)) <= 22
    counted = pd.concat(parts).groupby("term")[["n", "docs"]].sum()
    assert tuple(counted.loc["common"]) == (1000, 500) and counted["n"].sum() == 1500
