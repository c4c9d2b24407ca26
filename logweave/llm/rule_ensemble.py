"""Quality classifier: a sparse ensemble of rules taken from decision trees."""

from __future__ import annotations

import re

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.statistics import FEATURES, bounded_sample, feature, with_statistics
from logweave.session import materialize

_BRANCH = re.compile(r"( *)(If|Else) \(feature (\d+) (<=|>) (\S+)\)")


def tree_rules(description: str) -> set[tuple[tuple[str, str, float], ...]]:
    """The path to every node of a tree, as (feature, comparison, threshold) tests.

    A path that tests a feature twice the same way keeps the tighter test.
    """
    rules, path = set(), []
    for depth, _, k, sign, threshold in _BRANCH.findall(description):
        level = len(depth)
        path = [p for p in path if p[0] < level] + [(level, FEATURES[int(k)], sign, float(threshold))]
        tests: dict[tuple[str, str], float] = {}
        for _, name, sign_, value in path:
            old = tests.get((name, sign_), value)
            tests[name, sign_] = min(old, value) if sign_ == "<=" else max(old, value)
        rules.add(tuple(sorted((name, sign_, value) for (name, sign_), value in tests.items())))
    return rules


def rule_column(rule: tuple[tuple[str, str, float], ...]) -> Column:
    out = F.lit(True)
    for name, sign, threshold in rule:
        out = out & (feature(name) <= threshold if sign == "<=" else feature(name) > threshold)
    return out.cast("double")


def fit_ensemble(known: DataFrame, trees: int = 20, depth: int = 3, penalty: float = 0.002) -> Column:
    """A probability column from rows with features and ``mark`` 0 or 1.

    Rules are the tree paths of a small random forest; logistic weights under an
    absolute-value penalty leave few of them.
    """
    classes = known.select(F.count(F.lit(1)), F.coalesce(F.avg("mark"), F.lit(0.5))).first()
    if not 0 < classes[1] < 1 or not classes[0]:
        return F.lit(float(classes[1]))
    vectors = VectorAssembler(inputCols=[f"f_{name}" for name in FEATURES], outputCol="x").transform(known)
    forest = RandomForestClassifier(featuresCol="x", labelCol="mark", numTrees=trees, maxDepth=depth, seed=5,
                                    featureSubsetStrategy="onethird").fit(vectors)
    rules = sorted(set().union(*(tree_rules(tree.toDebugString) for tree in forest.trees)))
    if not rules:
        return F.lit(float(classes[1]))
    held = known.select("mark", *(rule_column(rule).alias(f"r{k}") for k, rule in enumerate(rules)))
    held = VectorAssembler(inputCols=[f"r{k}" for k in range(len(rules))], outputCol="r").transform(held)
    model = LogisticRegression(featuresCol="r", labelCol="mark", elasticNetParam=1.0, regParam=penalty,
                               maxIter=60).fit(held.select("mark", "r"))
    score = F.lit(model.intercept)
    for rule, weight in zip(rules, model.coefficients):
        if weight:
            score = score + rule_column(rule) * F.lit(float(weight))
    return 1 / (1 + F.exp(-score))


def quality_scores(docs: DataFrame, labels: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                   label_col: str = "quality", max_labelled: int = 50_000) -> DataFrame:
    """(doc_id, score, predicted) of every row: the probability of label 1, and 1 from 0.5 on.

    Learns from at most about ``max_labelled`` documents for which ``learn``, a
    condition on ``doc_id``, holds and a label exists.  Null and empty texts are
    scored by their statistics like any other text.  Without labels of both
    kinds every score is the share of label 1, or 0.5.
    """
    stats = materialize(with_statistics(docs, id_col, text_col))
    marks = labels.select(F.col(id_col).alias("of"), F.col(label_col).cast("double").alias("mark"))
    known = stats.where(learn).join(marks.where("mark is not null"), F.expr("doc_id = of"))
    known = materialize(bounded_sample(known, "doc_id", max_labelled).select("mark", *map(feature, FEATURES)))
    return stats.select("doc_id", fit_ensemble(known).alias("score")).select(
        "doc_id", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
