"""The operators applied to the tables of a data folder, one function per job."""

from __future__ import annotations

import os
import secrets

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.llm import (decision_list, divergence, embeddings, language, lines, mixing, packing, rule_ensemble,
                          simhash, suffix_levels, surrogates, toxicity)
from logweave.sources.tables import load_table


def fold(divisor: int) -> Column:
    """Which of ``divisor`` parts a document belongs to, by the CRC-32 of its id."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(divisor))


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return simhash.near_duplicates(load_table(spark, data_dir, "documents"))


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without later copies of repeated line runs."""
    left = lines.drop_repeated_lines(load_table(spark, data_dir, "documents"))
    return left.select("row.doc_id", "text", "lines_removed")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Base statistics and the decision list's verdict for all documents."""
    return decision_list.quality_verdicts(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all documents, learned without a held-out fifth of them."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    scored = toxicity.score_toxicity(docs, labels, learn=fold(5) != 0).select("row.doc_id", "score")
    return scored.select("doc_id", (fold(5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Languages of all documents, learned without a held-out third of them."""
    found = language.identify_languages(load_table(spark, data_dir, "documents"), learn=fold(3) != 1)
    return found.select("doc_id", (fold(3) == 1).alias("held_out"), "lang_pred", "score", "languages")


def embedding_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return embeddings.cosine_links(load_table(spark, data_dir, "embeddings"))


def without_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents with surrogates for personal data; LOGWEAVE_SURROGATE_KEY holds the key.

    Without one, a random key is used: nobody can repeat the mapping, and each run has its own.
    """
    key = os.environ.get("LOGWEAVE_SURROGATE_KEY") or secrets.token_hex(32)
    replaced = surrogates.replace_personal_data(load_table(spark, data_dir, "documents"), key)
    return replaced.select("row.doc_id", "text", "n_replaced")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality of all documents, learned without a held-out third of them."""
    docs, labels = load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "labels")
    scored = rule_ensemble.quality_scores(docs, labels, learn=fold(3) != 1)
    return scored.select("doc_id", (fold(3) == 1).alias("held_out"), "score", "predicted")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens."""
    return packing.pack(load_table(spark, data_dir, "documents"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix of the sources takes of every document."""
    taken = mixing.mixed_copies(load_table(spark, data_dir, "documents"))
    return taken.select("row.doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))


def source_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the sources of each language differ in their terms, and the terms that set each apart."""
    return divergence.source_divergence(load_table(spark, data_dir, "documents"))


def repeated_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of all documents without strings of 200 bytes that occur more than once."""
    left = suffix_levels.drop_repeated_strings(load_table(spark, data_dir, "documents"))
    return left.select("row.doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
