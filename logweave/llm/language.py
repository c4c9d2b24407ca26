"""Language identification by mixture inference over character n-grams."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_BUCKETS = 1 << 16
#: Texts are handled in groups of about so many characters.
_GROUP = 1 << 21
_BETWEEN_WORDS = re.compile(r"[\W\d_]")
UNKNOWN = "und"


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def word_ngrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(bucket, word, text) for the letter trigrams of all texts, with a word's edges as characters.

    ``text`` has the index of the text of each word.
    """
    texts = [t.lower() for t in texts]
    joined = "\n".join(texts)
    lengths = np.array([len(t) + 1 for t in texts], np.int64)
    codes = np.frombuffer(("\n" + joined + "\n\n").encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[codes]
    codes = np.where(letter, codes, 0).astype(np.uint64)
    middle = np.flatnonzero(letter[1:-1]) + 1
    mixed = (codes[middle - 1] * np.uint64(0x9E3779B1) + codes[middle]) * np.uint64(0x85EBCA77) + codes[middle + 1]
    bucket = ((mixed * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(48)).astype(np.int64)
    begins = ~letter[middle - 1]
    word = np.cumsum(begins) - 1
    text = np.searchsorted(np.cumsum(lengths), middle[begins] - 1, side="right")
    return bucket, word, text


def learn_languages(texts: DataFrame) -> tuple[list[str], np.ndarray]:
    """Language names and log likelihoods (bucket, language) from all rows (text, lang)."""
    def counts(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total: dict[str, np.ndarray] = {}
        for frame in frames:
            for lang, own in frame.groupby("lang")["text"]:
                for group in _groups(own.tolist()):
                    for part in [group] if len(group) > 1 else ([block] for block in _blocks(group[0])):
                        total[lang] = total.get(lang, 0) + np.bincount(word_ngrams(part)[0], minlength=_BUCKETS)
        for lang, n in total.items():
            at = np.flatnonzero(n)
            yield pd.DataFrame({"lang": lang, "bucket": at, "n": n[at]})

    found = texts.where("text is not null and lang is not null").select("text", "lang").mapInPandas(
        counts, "lang string, bucket int, n long")
    # At most one row per language and bucket reaches the driver.
    found = found.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(found["lang"].unique())
    table = np.full((_BUCKETS, len(names)), 0.5)
    for k, name in enumerate(names):
        own = found[found["lang"] == name]
        table[own["bucket"], k] += own["n"]
    return names, np.log(table / table.sum(0)).astype(np.float32) if names else table


def _blocks(text: str) -> Iterator[str]:
    """A text in blocks of about ``_GROUP`` characters, cut between words; only a longer run of letters is cut itself."""
    start = 0
    while len(text) - start > 2 * _GROUP:
        cut = _BETWEEN_WORDS.search(text, start + _GROUP, start + 2 * _GROUP)
        end = cut.start() if cut else start + 2 * _GROUP
        yield text[start:end]
        start = end
    yield text[start:]


def _groups(texts: list[str]) -> Iterator[list[str]]:
    """The texts in groups of about ``_GROUP`` characters; one that is much longer stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > 2 * _GROUP:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text)
        if size >= _GROUP:
            yield group
            group, size = [], 0
    if group:
        yield group


def _word_evidence(texts: list[str], table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(evidence, text) of each word: its log likelihood by language, less the best one's, in steps of 1/16."""
    bucket, word, text = word_ngrams(texts)
    if not len(bucket):
        return np.zeros((0, table.shape[1])), text
    logs = np.add.reduceat(table[bucket], np.flatnonzero(np.diff(word, prepend=-1)), axis=0)
    return np.round(np.maximum(logs - logs.max(1, keepdims=True), -30) * 16) / 16, text


def _merged_evidence(text: str, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(evidence, words) of a very long text: words with equal evidence are one row, so memory doesn't grow with the text."""
    langs = list(range(table.shape[1]))
    total = pd.DataFrame(columns=[*langs, "n"], dtype=float)
    for block in _blocks(text):
        own = pd.DataFrame(_word_evidence([block], table)[0], columns=langs).assign(n=1.0)
        own = own.groupby(langs, as_index=False, sort=False)["n"].sum()
        total = pd.concat([total, own]).groupby(langs, as_index=False, sort=False)["n"].sum() if len(total) else own
    return total[langs].to_numpy(float), total["n"].to_numpy(float)


class _Words:
    """The words of some texts, in the order of the texts, for expectation-maximisation."""

    def __init__(self, evidence: np.ndarray, weight: np.ndarray, text: np.ndarray) -> None:
        self.evidence, self.weight, self.text = evidence, weight, text
        self.like = np.exp(evidence)
        self.first = np.flatnonzero(np.diff(text, prepend=-1))
        self.place = np.repeat(np.arange(len(self.first)), np.diff(np.append(self.first, len(text))))
        self.total = np.add.reduceat(weight, self.first)

    def of(self, texts: np.ndarray) -> _Words:
        """The words of the texts for which a condition holds."""
        own = texts[self.place]
        return _Words(self.evidence[own], self.weight[own], self.text[own])

    def fit(self, allowed: np.ndarray, rounds: int) -> tuple[np.ndarray, np.ndarray]:
        """(proportions, log likelihood) of each text with its allowed languages."""
        theta = allowed / allowed.sum(1, keepdims=True)
        for _ in range(rounds):
            part = self.like * theta[self.place]
            part *= (self.weight / part.sum(1))[:, None]
            theta = np.add.reduceat(part, self.first, axis=0) / self.total[:, None]
        return theta, np.add.reduceat(self.weight * np.log((self.like * theta[self.place]).sum(1)), self.first)


def _chosen_mixtures(words: _Words, penalty: float, rounds: int) -> np.ndarray:
    """Each text's proportions with the languages that have the best penalised likelihood."""
    langs = words.like.shape[1]
    theta, value = words.fit(np.ones((len(words.first), langs)), rounds)
    cost = penalty * np.log(words.total + 1)
    # If all languages together gain less than a second one costs, the best single language is the answer.
    alone = np.add.reduceat(words.evidence * words.weight[:, None], words.first, axis=0)
    single = value - alone.max(1) <= cost
    theta[single] = np.eye(langs)[alone[single].argmax(1)]
    at = np.flatnonzero(~single)
    words, value, allowed = words.of(~single) if len(at) else words, value[at], np.ones((len(at), langs), bool)
    while len(at):
        # Leave out one language at a time, and let the others take over its words.
        trials = []
        for k in range(langs):
            rest = allowed.copy()
            rest[:, k] = False
            possible = allowed[:, k] & rest.any(1)
            rest[~possible] = allowed[~possible]
            share, left = words.fit(rest, rounds)
            trials.append((share, np.where(possible, left, -np.inf)))
        left = np.stack([t[1] for t in trials], 1)
        drop = left.argmax(1)
        better = value - left.max(1) <= cost[at]
        rows = np.flatnonzero(better)
        theta[at[rows]] = np.stack([t[0] for t in trials], 1)[rows, drop[rows]]
        allowed[rows, drop[rows]] = False
        if not len(rows):
            break
        words, at, value, allowed = words.of(better), at[rows], left.max(1)[rows], allowed[rows]
    return theta


def mixtures(texts: list[str], table: np.ndarray, rounds: int = 8, penalty: float = 2.0) -> np.ndarray:
    """Each text's language proportions; a row of zeros for a text without letters.

    Expectation-maximisation treats every word as drawn from one language.  From
    all languages, the least useful one is then left out and the others are fitted
    again, as long as that costs no more log likelihood than ``penalty`` times the
    logarithm of the number of words.
    """
    share = np.zeros((len(texts), table.shape[1]))
    if not table.shape[1]:
        return share
    if len(texts) == 1 and len(texts[0]) > 2 * _GROUP:
        evidence, weight = _merged_evidence(texts[0], table)
        text = np.zeros(len(weight), np.int64)
    else:
        evidence, text = _word_evidence(texts, table)
        weight = np.ones(len(text))
    if len(text):
        words = _Words(evidence, weight, text)
        share[text[words.first]] = _chosen_mixtures(words, penalty, rounds)
    return share


def identify_languages(docs: DataFrame, learn: Column, id_col: str = "doc_id", text_col: str = "text",
                       lang_col: str = "lang") -> DataFrame:
    """(doc_id, lang_pred, score, languages) of every row.

    ``languages`` maps each language of the selected set to its proportion;
    ``lang_pred`` is the largest one and ``score`` its proportion.  Null texts and
    texts without letters get ``und`` and 0.  Learns from the text and non-null
    language of all rows for which ``learn``, a condition on ``doc_id``, holds;
    without any, every text is ``und``.  Repeated rows all stay and count as often
    as they occur.  Very long texts are read whole, in blocks.
    """
    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"),
                       F.col(lang_col).alias("lang"))
    names, table = learn_languages(rows.where(learn))

    def batch(texts: pd.Series) -> pd.DataFrame:
        out = []
        for group in _groups([t or "" for t in texts]):
            for share in mixtures(group, table):
                if share.any():
                    found = {names[k]: float(share[k]) for k in np.flatnonzero(share)}
                    out.append((names[int(share.argmax())], min(float(share.max()), 1.0), found))
                else:
                    out.append((UNKNOWN, 0.0, {}))
        return pd.DataFrame(out, columns=["lang_pred", "score", "languages"])

    found = F.pandas_udf(batch, "lang_pred string, score double, languages map<string,double>")("text")
    return rows.select("doc_id", found.alias("found")).select("doc_id", "found.*")
