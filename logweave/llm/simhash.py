"""SimHash near-duplicates: texts whose fingerprints differ in a few bits."""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logweave.llm.components import connected_components
from logweave.llm.words import word_blocks
from logweave.session import materialize

#: Seed of the shingle hashes.
SEED = 42


def fingerprint(text: str | None, shingle_words: int = 3) -> int:
    """The signed 64-bit SimHash of a text.

    A-Z are lower-cased.  A bit is set if it is set in over half of the XXH64
    hashes of the word shingles, repeats included.  A text with fewer words than
    a shingle has one shingle of them all; a text without words has fingerprint 0.
    """
    votes, count, tail = np.zeros(64, np.int64), 0, []
    for words in word_blocks((text or "").encode().lower()):
        words = tail + words
        shingles = zip(*(words[i:] for i in range(shingle_words)))
        votes, count = _vote(votes, count, shingles)
        tail = words[max(0, len(words) - shingle_words + 1):]
    if tail and not count:
        votes, count = _vote(votes, count, [tail])
    bits = np.packbits(2 * votes > count, bitorder="little")
    return int(bits.view("<i8")[0])


def _vote(votes: np.ndarray, count: int, shingles) -> tuple[np.ndarray, int]:
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    return votes + bits.sum(axis=0, dtype=np.int64), count + len(hashes)


def fingerprint_column(text: Column, shingle_words: int = 3) -> Column:
    def batch(texts: pd.Series) -> pd.Series:
        return pd.Series([fingerprint(t, shingle_words) for t in texts], dtype="int64")
    return F.pandas_udf(batch, "long")(text)


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                    shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row: 16 hex digits and the smallest id reachable.

    Fingerprints link when they differ in at most ``max_distance`` bits (0, 1 or
    2).  The index is multi-index hashing in which a table entry keeps the other
    segment whole: both 32-bit segments of a distinct fingerprint are replaced by
    every value in their Hamming ball of radius 1, and the resulting 65 keys are
    looked up in one table.  Two fingerprints within 2 bits always meet at a key,
    and a key holds at most 65 fingerprints, so a group of thousands of near
    copies costs as much as the same number of unrelated texts.  The complete
    distance of each match is verified before it links.

    Null and empty texts have fingerprint 0 and link with each other.  Rows that
    repeat an id are kept; null ids keep a component if another row shares it.
    """
    if max_distance not in (0, 1, 2):
        raise ValueError("max_distance must be 0, 1 or 2")
    marked = materialize(docs.select(F.col(id_col).cast("long").alias("doc_id"),
                                     fingerprint_column(F.col(text_col), shingle_words).alias("fp")))
    nodes = marked.groupBy("fp").agg(F.min("doc_id").alias("rep"))
    links = _links(nodes.where("rep is not null"), max_distance) if max_distance else None
    if links is not None:
        found = connected_components(links)
        nodes = nodes.join(found, nodes.rep == found.node, "left")
        nodes = nodes.select("fp", F.coalesce("component", "rep").alias("rep"))
    return marked.join(nodes, "fp").select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), F.col("rep").alias("component_id"))


def _links(nodes: DataFrame, max_distance: int) -> DataFrame:
    segments = (range(0, 32), range(32, 64))
    masks = [0, *(1 << bit for segment in segments for bit in segment)]
    signed = [m - (1 << 64) if m >> 63 else m for m in masks]
    keys = F.explode(F.array(*[F.col("fp").bitwiseXOR(F.lit(m)) for m in signed]))
    table = nodes.select("fp", "rep", keys.alias("key"))
    # Within 1 bit: the key must be a fingerprint itself; within 2: any common neighbour will do.
    entry = F.struct("rep", "fp")
    hub = F.min(entry if max_distance == 2 else F.when(F.col("key") == F.col("fp"), entry))
    matches = table.withColumn("hub", hub.over(Window.partitionBy("key")))
    return (matches.where(F.bit_count(F.col("fp").bitwiseXOR(F.col("hub.fp"))) <= max_distance)
                   .where("rep != hub.rep").select(F.col("rep").alias("a"), F.col("hub.rep").alias("b")))


def keep_one_of_each(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     shingle_words: int = 3, max_distance: int = 2) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of their near-duplicate group, one per id.

    Rows with a null id have no place in the order of ids and are kept.
    """
    found = near_duplicates(docs, id_col, text_col, shingle_words, max_distance)
    first = found.where("doc_id = component_id").select(F.col("doc_id").alias("_first")).distinct()
    packed = docs.select(F.col(id_col).cast("long").alias("_id"), F.struct("*").alias("_row"))
    kept = packed.join(first, F.col("_id") == F.col("_first")).dropDuplicates(["_id"])
    return kept.select("_row.*").union(packed.where("_id is null").select("_row.*"))
