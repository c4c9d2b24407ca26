"""Statistics of whole texts that quality rules test."""

from __future__ import annotations


import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logweave.llm.words import word_blocks

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: What learned rules may test: ratios that don't depend on the length of a text, and its length.
FEATURES = ["n_words", "word_length", "symbols_per_word", "dup_line_share", "repeat_share", "distinct_share",
            "upper_share", "digit_share", "punctuation_share", "words_per_line"]
_SPACES, _SYMBOLS = np.frombuffer(b" \t\n\r\v\f", np.uint8), np.frombuffer(b"#*$%&|<>", np.uint8)
_PUNCTUATION = np.array([b for b in range(33, 127) if not chr(b).isalnum()])


def text_statistics(text: str | None) -> tuple:
    """``COUNTS`` and then ``FEATURES`` of a text; a null text has no words."""
    data = (text or "").encode()
    chars = np.bincount(np.frombuffer(data, np.uint8), minlength=256)
    parts = [np.fromiter(map(hash, words), np.int64, len(words)) for words in word_blocks(data)]
    words = np.concatenate(parts) if parts else np.empty(0, np.int64)
    n = len(words)
    lines = [line for line in data.split(b"\n") if line and not line.isspace()]
    dup_lines = len(lines) - len(set(lines))
    repeated = _repeated(words)
    word_chars = int(chars.sum() - chars[128:192].sum() - chars[_SPACES].sum())  # continuation bytes are no characters
    upper, lower = int(chars[65:91].sum()), int(chars[97:123].sum())
    per_word, per_char = 1 / max(n, 1), 1 / max(word_chars, 1)
    symbols = int(chars[_SYMBOLS].sum())
    return (n, word_chars, symbols, dup_lines, repeated,
            float(n), word_chars * per_word, symbols * per_word, dup_lines / max(len(lines), 1), repeated * per_word,
            len(np.unique(words)) * per_word, upper / max(upper + lower, 1), int(chars[48:58].sum()) * per_char,
            int(chars[_PUNCTUATION].sum()) * per_char, n / max(len(lines), 1))


def _repeated(words: np.ndarray) -> int:
    """Words in 3-word windows that occur more than once."""
    if len(words) < 4:
        return 0
    mixed = words.view(np.uint64)
    windows = (mixed[:-2] * np.uint64(0x9E3779B97F4A7C15) + mixed[1:-1]) * np.uint64(0xC2B2AE3D27D4EB4F) + mixed[2:]
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    again = counts[which] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift:len(words) - 2 + shift] |= again
    return int(covered.sum())


def with_statistics(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(doc_id, COUNTS..., f struct of FEATURES) of every row."""
    names = [*COUNTS, *(f"f_{name}" for name in FEATURES)]
    kinds = ", ".join([*(f"{name} long" for name in COUNTS), *(f"f_{name} double" for name in FEATURES)])

    def batch(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([text_statistics(t) for t in texts], columns=names)

    rows = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.pandas_udf(batch, kinds)(F.col(text_col)).alias("s"))
    return rows.select("doc_id", "s.*")


def feature(name: str) -> Column:
    return F.col(f"f_{name}")


def bounded_sample(rows: DataFrame, key: str, max_rows: int) -> DataFrame:
    """At most about ``max_rows`` rows, the same ones on every run: all of them if there are no more."""
    n = rows.count()
    if n <= max_rows:
        return rows
    return rows.where(F.pmod(F.xxhash64(F.lit(7), key), F.lit(1 << 30)) < int((1 << 30) * max_rows / n))


