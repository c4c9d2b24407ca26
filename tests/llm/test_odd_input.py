"""Every operator and pipeline stage on odd rows, and on tables without rows."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from logweave.llm import (decision_list, embeddings, language, lines, mixing, packing, rule_ensemble, simhash,
                          surrogates, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int"
LINE = "a line of words that many other texts hold as well "


def odd_documents(spark):
    """Made-up rows: nulls, empty and very long texts, repeated rows and ids, and columns with clashing names."""
    rows = [(1, None, None, None, None), (2, "", "en", "a", 0), (3, " \n\t\n ", "en", "a", 5), (4, "word", "en", None, 4),
            (5, (LINE * 10 + "\n") * 3000, "en", "a", None), (6, (LINE * 10 + "\n") * 2, "en", "b", None),
            (6, (LINE * 10 + "\n") * 2, "en", "b", None), (7, "x" * 300_000, "fr", "b", None),
            (8, " " * 300_000 + "é <|endoftext|> \u0000 \U0001F600", "fr", "b", None), (9, "word", "en", "b", 4),
            (9, "another text with the same id", "de", "a", 4), (None, "no id", "de", "a", 5), (10, "123 456 !!", None, "a", 10)]
    docs = spark.createDataFrame(rows, SCHEMA)
    for name in ("row", "size", "rank", "copies", "fp", "component_id", "text_hash", "label", "score", "id", "at", "new"):
        docs = docs.withColumn(name, F.lit("clash"))
    return docs


def labels(spark):
    return spark.createDataFrame([(2, 0, 0), (4, 1, 1), (5, 1, 0), (9, None, None)], "doc_id long, quality int, toxic int")


def every():
    return F.col("doc_id") >= 0


OPERATORS = {
    "simhash": lambda docs, marks: simhash.near_duplicates(docs),
    "lines": lambda docs, marks: lines.drop_repeated_lines(docs),
    "decision_list": lambda docs, marks: decision_list.quality_verdicts(docs, marks),
    "toxicity": lambda docs, marks: toxicity.score_toxicity(docs, marks),
    "language": lambda docs, marks: language.identify_languages(docs, every()),
    "surrogates": lambda docs, marks: surrogates.replace_personal_data(docs, "key"),
    "rule_ensemble": lambda docs, marks: rule_ensemble.quality_scores(docs, marks, every()),
    "mixing": lambda docs, marks: mixing.mixed_copies(docs),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_every_row_has_one_result(spark, name):
    docs = odd_documents(spark)
    assert OPERATORS[name](docs, labels(spark)).count() == docs.count()
    assert OPERATORS[name](docs.limit(0), labels(spark).limit(0)).count() == 0


def test_packing_takes_odd_rows(spark):
    docs = odd_documents(spark)
    pieces = packing.pack(docs).toPandas()
    assert len(pieces[pieces.piece == 0]) == docs.count()
    assert packing.pack(docs.limit(0)).count() == 0


def test_embeddings_take_odd_rows(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.0], 1), (3, [1.0, 0.0], 2), (4, [1.0, 0.0], None), (5, None, 1), (6, [], 1),
            (7, [0.0, 0.0], 1), (8, [nan, 1.0], 1), (9, [None, 1.0], 1), (10, [inf, 1.0], 1), (11, [1.0, 0.0, 0.0], 1),
            (12, [1.0, 0.0], 1)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").withColumn("rep", F.lit("clash"))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embeddings.cosine_links(vectors).collect()}
    linked = {1: (2, 1, True), 2: (2, 1, False), 12: (2, 1, False)}
    assert found == {r[0]: linked.get(r[0], (0, r[0], True)) for r in rows}
    assert embeddings.cosine_links(vectors.limit(0)).count() == 0


@pytest.mark.parametrize("number", range(5))
def test_stages_take_odd_and_no_rows(spark, scratch, number):
    name, stage = corpus_pipeline.STAGES[number]
    labels(spark).write.parquet(f"{scratch}/labels.parquet")
    docs = odd_documents(spark)
    result = stage(spark, docs, scratch)
    if number < 4:
        assert result.columns == docs.columns
    assert result.count() > 0
    assert stage(spark, docs.limit(0), scratch).count() == 0
