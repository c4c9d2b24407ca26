"""Quality rules: a decision list learned by sequential covering."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.statistics import FEATURES, bounded_sample, feature, with_statistics
from logweave.session import materialize


@dataclass(frozen=True)
class Rule:
    """Rejects a text when every (feature, at least, threshold) holds; ``at least`` False means below."""

    tests: tuple[tuple[str, bool, float], ...]
    precision: float

    def holds(self, x: np.ndarray) -> np.ndarray:
        out = np.ones(len(x), bool)
        for name, at_least, threshold in self.tests:
            out &= (x[:, FEATURES.index(name)] >= threshold) == at_least
        return out

    def column(self) -> Column:
        out = F.lit(True)
        for name, at_least, threshold in self.tests:
            out = out & (feature(name) >= threshold if at_least else feature(name) < threshold)
        return out


def _grow(x: np.ndarray, bad: np.ndarray, cuts: list[np.ndarray], most: int) -> list[tuple[str, bool, float]]:
    """Add the test that gains most information on bad rows, until only bad rows are left."""
    tests, inside = [], np.ones(len(x), bool)
    while len(tests) < most and (~bad & inside).any():
        p, n = (bad & inside).sum(), inside.sum()
        best = (1e-9, None, None)
        for k, name in enumerate(FEATURES):
            above = x[inside, k][:, None] >= cuts[k]
            hits = np.stack([(above & bad[inside][:, None]).sum(0), above.sum(0)]).astype(float)
            for at_least, (hit, size) in ((True, hits), (False, np.array([[p], [n]]) - hits)):
                with np.errstate(divide="ignore", invalid="ignore"):
                    gain = np.where(hit > 0, hit * (np.log2(hit / size) - np.log2(p / n)), 0)
                if len(gain) and gain.max() > best[0]:
                    at = int(gain.argmax())
                    best = (gain[at], (name, at_least, float(cuts[k][at])), above[:, at] == at_least)
        if best[1] is None:
            break
        tests.append(best[1])
        inside[np.flatnonzero(inside)] = best[2]
    return tests


def learn_rules(x: np.ndarray, bad: np.ndarray, max_rules: int = 16, max_tests: int = 5,
                min_precision: float = 0.8) -> list[Rule]:
    """Ordered rules for the bad rows of ``x`` (columns ``FEATURES``).

    Each rule grows on two thirds of the rows that earlier rules leave and loses
    its last tests as long as that is worth it on the other third.  Learning
    ends with the first rule that is right there in less than ``min_precision``.
    """
    rules, left = [], np.ones(len(x), bool)
    part = np.random.default_rng(1).random(len(x)) < 1 / 3
    cuts = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, 65))) if len(x) else np.empty(0) for k in range(len(FEATURES))]
    if bad.any():  # thresholds that separate rare bad rows need their own quantiles
        cuts = [np.unique([*c, *np.quantile(x[bad, k], np.linspace(0, 1, 33))]) for k, c in enumerate(cuts)]
    while len(rules) < max_rules and (bad & left & ~part).sum() >= 3:
        grow, prune = left & ~part, left & part
        tests = _grow(x[grow], bad[grow], cuts, max_tests)
        best = (-2.0, None)
        for n in range(1, len(tests) + 1):
            hit = Rule(tuple(tests[:n]), 0).holds(x[prune])
            p, q = (hit & bad[prune]).sum(), (hit & ~bad[prune]).sum()
            if (worth := (p - q) / max(p + q, 1)) > best[0]:
                best = (worth, Rule(tuple(tests[:n]), float(p / max(p + q, 1))))
        if best[1] is None or best[1].precision < min_precision:
            break
        rules.append(best[1])
        left &= ~best[1].holds(x)
    return rules


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one conditional expression: the first rule that holds rejects."""
    out = F.when(F.lit(False), F.lit(False))
    for rule in rules:
        out = out.when(rule.column(), F.lit(False))
    return out.otherwise(F.lit(True))


def quality_verdicts(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     label_col: str = "quality", min_words: int = 50, max_repeat_percent: int = 50,
                     max_labelled: int = 50_000) -> DataFrame:
    """(doc_id, counts..., base_failed, kept) of every row.

    Texts with fewer than ``min_words`` words, or more than ``max_repeat_percent``
    of them in repeated 3-word windows, fail.  The others are kept unless a
    learned rule rejects them.  Rules are learned from at most about
    ``max_labelled`` labelled documents (``label_col`` 0 marks the bad ones);
    without labels, none are.  A null text has no words and fails.
    """
    stats = materialize(with_statistics(docs, id_col, text_col))
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") * 100 > F.col("n_words") * max_repeat_percent)
    marks = labels.select(F.col(id_col).alias("of"), F.col(label_col).alias("mark")).where("mark is not null")
    known = stats.where(~failed).join(marks, F.expr("doc_id = of"))
    sample = bounded_sample(known, "doc_id", max_labelled).select("doc_id", "mark", *map(feature, FEATURES))
    sample = sample.toPandas().sort_values("doc_id")
    rules = learn_rules(sample.iloc[:, 2:].to_numpy(float), sample["mark"].to_numpy() == 0)
    return stats.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
                        failed.alias("base_failed"), (~failed & verdict(rules)).alias("kept"))
