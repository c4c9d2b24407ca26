"""Toxicity: a factorization machine over hashed terms."""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.statistics import bounded_sample

_TERM, _BREAK = re.compile(r"\w+"), re.compile(r"\W")
#: Terms are hashed into so many slots.
SLOTS = 1 << 20
#: Letters of a word's beginning that count as a term of their own, so that inflected forms share one.
STEM = 5


def term_slots(text: str | None) -> set[int]:
    """The slots of the distinct lower-case words of a whole text and of their stems."""
    words: set[str] = set()
    text, start = text or "", 0
    while start < len(text):  # by megabytes that end between words
        cut = _BREAK.search(text, start + (1 << 20))
        end = cut.start() if cut else len(text)
        words.update(_TERM.findall(text[start:end].lower()))
        start = end
    stems = {w[:STEM] + "-" for w in words if len(w) >= STEM}
    return {zlib.crc32(w.encode()) % SLOTS for w in words | stems}


@dataclass
class FactorizationMachine:
    """Logistic model of terms and, by the products of their factors, of pairs of terms."""

    slots: np.ndarray      # sorted slots that have a weight
    bias: float
    weights: np.ndarray
    factors: np.ndarray    # one row per slot

    def score(self, rows: list[np.ndarray]) -> np.ndarray:
        """Probabilities for rows of slots; those without a weight count for nothing."""
        row, slot = _flat(rows)
        place = np.searchsorted(self.slots, slot)
        known = place < len(self.slots)
        known[known] = self.slots[place[known]] == slot[known]
        return _probability(self.margin(row[known], place[known], len(rows))[0])

    def margin(self, row: np.ndarray, term: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
        v = self.factors[term]
        sums = np.stack([np.bincount(row, v[:, f], n) for f in range(v.shape[1])], 1)
        pairs = (sums ** 2).sum(1) - np.bincount(row, (v * v).sum(1), n)
        return self.bias + np.bincount(row, self.weights[term], n) + pairs / 2, sums


def _probability(margin: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _flat(rows: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])
    return row, np.concatenate(rows) if len(rows) else np.empty(0, np.int32)


def _term_counts(rows: list[np.ndarray], size: int) -> np.ndarray:
    """How many texts have each term; a few texts at a time, because counting widens the numbers."""
    counts = np.zeros(size, np.int64)
    for k in range(0, len(rows), 1000):
        counts += np.bincount(np.concatenate(rows[k:k + 1000]), minlength=size)
    return counts


def first_weights(rows: list[np.ndarray], toxic: np.ndarray, n_terms: int) -> np.ndarray:
    """Log odds of toxic texts among those with a term, drawn to zero by three standard errors."""
    hits = _term_counts([rows[k] for k in np.flatnonzero(toxic)], n_terms) + 0.5
    misses = _term_counts([rows[k] for k in np.flatnonzero(1 - toxic)], n_terms) + 0.5
    odds = np.log(hits / misses * (1 / toxic.mean() - 1))
    return np.sign(odds) * np.maximum(0, np.abs(odds) - 3 * np.sqrt(1 / hits + 1 / misses))


def fit(rows: list[np.ndarray], toxic: np.ndarray, size: int = 4, min_docs: int = 3, steps: int = 500, batch: int = 256,
        rate: float = 0.05, decay: float = 1e-4) -> FactorizationMachine:
    """Learn from texts, given as slots, in ``steps`` small batches; both classes weigh the same.

    Every slot in ``min_docs`` texts or more has a weight and factors, whether or
    not it says anything alone: a pair may.  Step sizes shrink with a slot's own past slopes (AdaGrad),
    from a start that keeps rare terms from learning single texts by heart.
    """
    share = float(toxic.mean()) if len(toxic) else 0.0
    if not 0 < share < 1:
        return FactorizationMachine(np.empty(0, np.int32), 3.0 if share else -3.0, np.empty(0), np.empty((0, size)))
    slots = np.flatnonzero(_term_counts(rows, SLOTS) >= min_docs).astype(np.int32)
    place = np.full(SLOTS, -1, np.int32)
    place[slots] = np.arange(len(slots))
    terms_of = [at[at >= 0] for at in (place[row] for row in rows)]
    random, toxic = np.random.default_rng(3), toxic.astype(float)
    model = FactorizationMachine(slots, -2.0, first_weights(terms_of, toxic, len(slots)),
                                 random.normal(0, 0.02, (len(slots), size)))
    weight = np.where(toxic == 1, 0.5 / share, 0.5 / (1 - share))
    past_bias, past_weights, past_factors = 0.1, np.full(len(slots), 0.1), np.full((len(slots), size), 0.1)
    order = np.empty(0, np.int64)
    for _ in range(steps):
        if len(order) < min(batch, len(rows)):
            order = np.concatenate([order, random.permutation(len(rows))])
        texts, order = order[:batch], order[batch:]
        at, terms = _flat([terms_of[t] for t in texts])
        margin, sums = model.margin(at, terms, len(texts))
        error = weight[texts] * (_probability(margin) - toxic[texts]) / len(texts)
        used, nth = np.unique(terms, return_inverse=True)
        own = np.bincount(nth, error[at], len(used))
        mixed = np.stack([np.bincount(nth, error[at] * sums[at, f], len(used)) for f in range(size)], 1)
        slope = own + decay * model.weights[used]
        past_weights[used] += slope ** 2
        model.weights[used] -= rate * slope / np.sqrt(past_weights[used])
        slope = mixed - own[:, None] * model.factors[used] + decay * model.factors[used]
        past_factors[used] += slope ** 2
        model.factors[used] -= rate * slope / np.sqrt(past_factors[used])
        past_bias += error.sum() ** 2
        model.bias -= rate * error.sum() / past_bias ** 0.5
    return model


def learn_model(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_col: str = "doc_id",
                text_col: str = "text", label_col: str = "toxic", max_labelled: int = 30_000) -> FactorizationMachine:
    """Fit on at most about ``max_labelled`` documents that have a label and for which ``learn`` holds."""
    marks = labels.select(F.col(id_col).cast("long").alias("doc_id"), F.col(label_col).alias("mark")).where("mark is not null")
    marks = marks.where(learn) if learn is not None else marks
    marks = bounded_sample(marks, "doc_id", max_labelled)
    slots = F.pandas_udf(lambda texts: pd.Series([sorted(term_slots(t)) for t in texts]), "array<int>")
    texts = docs.select(F.col(id_col).cast("long").alias("of"), F.col(text_col).alias("text"))
    # Bounded by ``max_labelled`` rows of two numbers, and saves a shuffle of all texts.
    toxic = (F.col("mark") == 1).cast("int").alias("toxic")
    known = texts.join(F.broadcast(marks), F.expr("of = doc_id")).select("doc_id", toxic, slots("text").alias("slots"))
    ids, marks, rows = [], [], []
    for batch in known.toArrow().to_batches():  # texts stay slices of the batches: four bytes a term
        ids.append(batch["doc_id"].to_numpy(zero_copy_only=False))
        marks.append(batch["toxic"].to_numpy(zero_copy_only=False))
        ends, flat = batch["slots"].offsets.to_numpy(), batch["slots"].values.to_numpy(zero_copy_only=False)
        rows += [flat[a:b] for a, b in zip(ends, ends[1:])]
    if not rows:
        return fit([], np.empty(0))
    toxic = np.concatenate(marks)
    order = np.lexsort((toxic, np.concatenate(ids)))
    return fit([rows[k] for k in order], toxic[order])


def toxicity_column(text: Column, model: FactorizationMachine) -> Column:
    """The probability that a text is toxic; a null or empty text gets that of no terms."""
    @F.pandas_udf("double")
    def score(series: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in series:
            for_each = [model.score([np.array(list(term_slots(t)), np.int32)]) for t in texts]
            yield pd.Series(np.concatenate(for_each) if for_each else [], dtype=float)
    return score(text)


def score_toxicity(docs: DataFrame, labels: DataFrame, learn: Column | None = None, id_col: str = "doc_id",
                   text_col: str = "text", **options) -> DataFrame:
    """(row, score) of every row of ``docs``; ``row`` holds its columns."""
    model = learn_model(docs, labels, learn, id_col, text_col, **options)
    return docs.select(F.struct("*").alias("row"), toxicity_column(F.col(text_col), model).alias("score"))
