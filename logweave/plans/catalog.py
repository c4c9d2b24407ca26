"""Catalog SQL over books, authors, their links, publishers and formats.

The catalog view is an inner five-table join; author statistics group the
joined rows by author name; the maintenance jobs find broken references,
delete with cascade or restriction, nest books under publishers, validate
books and search them by title and tags.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logweave.operators.joins import find_orphans as orphans_of
from logweave.operators.joins import full_name
from logweave.operators.scans import number_rows
from logweave.operators.validation import Rule, jvm_trim, violations
from logweave.sources.stored import latest_table, read_stored, store_tables
from logweave.sources.tables import load_table

# Date the book validator checks publishing years against.
RUN_DATE = "2026-02-02"


def _t(spark, data_dir, name):
    return load_table(spark, data_dir, name)


def catalog_rows(books: DataFrame, links: DataFrame, authors: DataFrame, publishers: DataFrame,
                 formats: DataFrame) -> DataFrame:
    """Joined rows of the view with the author's id and names kept for ordering."""
    b = books.select("id", "title", "publisher", "format", "isbn", "published_date", "price")
    a = authors.select(F.col("id").alias("author_id"), "first_name", "last_name")
    p = publishers.select(F.col("id").alias("publisher"), F.col("name").alias("publisher_name"))
    f = formats.select(F.col("id").alias("format"), F.col("name").alias("format_name"))
    return (b.join(links.withColumnRenamed("book_id", "id"), "id")
             .join(a, "author_id")
             .join(p, "publisher")
             .join(f, "format"))


def catalog_view_of(books, links, authors, publishers, formats) -> DataFrame:
    rows = catalog_rows(books, links, authors, publishers, formats)
    return rows.select("id", "title", full_name("first_name", "last_name").alias("authors"),
                       F.col("format_name").alias("format"), "isbn",
                       F.col("publisher_name").alias("publisher"), "published_date", "price")


def _catalog_tables(spark, data_dir):
    return [_t(spark, data_dir, n) for n in ("books", "book_authors", "authors", "publishers", "formats")]


def catalog_view(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book with each of its authors, its format and publisher names."""
    return catalog_view_of(*_catalog_tables(spark, data_dir))


def catalog_sorted(spark: SparkSession, data_dir: str) -> DataFrame:
    """The catalog rows numbered by author last name descending, then first name."""
    rows = catalog_rows(*_catalog_tables(spark, data_dir))
    order = [F.col("last_name").desc(), F.col("first_name").asc_nulls_first(),
             F.col("id").asc(), F.col("author_id").asc()]
    return number_rows(rows, order).select("position", "id", "author_id", "first_name",
                                           "last_name", "title")


def author_stats_of(authors, links, books, first="first_name", last="last_name") -> DataFrame:
    joined = (authors.select(F.col("id").alias("author_id"), "first_name", "last_name")
              .join(links, "author_id").join(books.select(F.col("id").alias("book_id"), "price"), "book_id"))
    return joined


def author_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per author name: number of linked books and their mean price."""
    j = author_stats_of(_t(spark, data_dir, "authors"), _t(spark, data_dir, "book_authors"),
                        _t(spark, data_dir, "books"))
    return (j.groupBy("first_name", "last_name")
             .agg(F.count(F.lit(1)).alias("book_count"), F.avg("price").alias("average_price"))
             .select("first_name", "last_name", full_name("first_name", "last_name").alias("author"),
                     "book_count", F.col("average_price").cast("decimal(9,6)")))


def fold_text(s: pd.Series) -> pd.Series:
    """Canonical decomposition, combining marks dropped, then lower case."""
    def one(x):
        if x is None:
            return None
        d = unicodedata.normalize("NFD", x)
        return "".join(ch for ch in d if unicodedata.category(ch) != "Mn").lower()
    return s.map(one)


def fold_name(c):
    """Folded form of a name column (Arrow-batched pandas function)."""
    return F.pandas_udf(fold_text, "string")(c)


def author_stats_ci(spark: SparkSession, data_dir: str) -> DataFrame:
    """Author statistics with names grouped ignoring case and accents."""
    j = author_stats_of(_t(spark, data_dir, "authors"), _t(spark, data_dir, "book_authors"),
                        _t(spark, data_dir, "books"))
    # Fold each distinct name once, then join the folded keys back.
    names = (j.select(F.col("first_name").alias("_f"), F.col("last_name").alias("_l")).distinct()
              .withColumns({"first_key": fold_name(F.col("_f")), "last_key": fold_name(F.col("_l"))}))
    j = (j.join(names, F.col("first_name").eqNullSafe(F.col("_f")) & (F.col("last_name") == F.col("_l")))
          .select("first_name", "last_name", "first_key", "last_key", "price"))
    return (j.groupBy("first_key", "last_key")
             .agg(F.min(full_name("first_name", "last_name")).alias("author"),
                  F.count(F.lit(1)).alias("book_count"), F.avg("price").alias("average_price"))
             .select("first_key", "last_key", "author", "book_count",
                     F.col("average_price").cast("decimal(9,6)")))


def enrich_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each book with its publisher (required) and format (optional) names."""
    books = _t(spark, data_dir, "books").select("id", "title", "publisher", "format")
    p = _t(spark, data_dir, "publishers").select(F.col("id").alias("publisher"),
                                                  F.col("name").alias("publisher_name"))
    f = _t(spark, data_dir, "formats").select(F.col("id").alias("format"), F.col("name").alias("format_name"))
    return (books.join(p, "publisher", "inner").join(f, "format", "left")
                 .select("id", "title", "publisher_name", "format_name"))


def find_orphans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catalog rows whose reference has no parent row, per reference."""
    books, links, authors, publishers, formats = _catalog_tables(spark, data_dir)
    out = []
    for child, fk, parent, rel, book_col, author_col in [
        (books, "publisher", publishers, "books.publisher", "id", None),
        (books, "format", formats, "books.format", "id", None),
        (links, "book_id", books, "book_authors.book_id", "book_id", "author_id"),
        (links, "author_id", authors, "book_authors.author_id", "book_id", "author_id"),
    ]:
        o = orphans_of(child, parent, fk)
        out.append(o.select(F.lit(rel).alias("relation"), F.col(book_col).alias("book_id"),
                            (F.col(author_col) if author_col else F.lit(None).cast("long")).alias("author_id"),
                            F.col(fk).alias("missing_id")))
    res = out[0]
    for o in out[1:]:
        res = res.unionByName(o)
    return res


def delete_books_cascade_of(books: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(books without those of negative price, links without links to deleted books)."""
    doomed = books.where(F.col("price") < 0).select(F.col("id").alias("book_id"))
    kept_books = books.join(doomed.withColumnRenamed("book_id", "id"), "id", "left_anti")
    kept_links = links.join(doomed, "book_id", "left_anti")
    return kept_books, kept_links


def delete_books_cascade(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """The link table after deleting negatively priced books with cascade; both tables go to ``store``."""
    books, links = delete_books_cascade_of(
        latest_table(spark, data_dir, "books", store), latest_table(spark, data_dir, "book_authors", store))
    stored = store_tables(spark, {"books": books, "book_authors": links}, store)
    return stored["book_authors"].select("book_id", "author_id")


def delete_authors_restricted_of(authors: DataFrame, links: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(outcome per requested author, authors table after the delete)."""
    requested = authors.where(F.col("first_name").isNull()).select("id")
    blocking = links.groupBy(F.col("author_id").alias("id")).agg(F.count(F.lit(1)).alias("blocking_links"))
    outcome = (requested.join(blocking, "id", "left")
                        .select("id", F.coalesce("blocking_links", F.lit(0)).alias("blocking_links")))
    outcome = outcome.select("id", F.when(F.col("blocking_links") > 0, F.lit("refused"))
                             .otherwise(F.lit("deleted")).alias("outcome"), "blocking_links")
    deleted = outcome.where(F.col("outcome") == "deleted").select("id")
    return outcome, authors.join(deleted, "id", "left_anti")


def delete_authors_restricted(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Delete authors without a first name unless books still link to them.

    The authors left and the outcomes, which are returned, go to ``store``, with those of earlier runs.
    """
    outcome, left = delete_authors_restricted_of(
        latest_table(spark, data_dir, "authors", store), latest_table(spark, data_dir, "book_authors", store))
    earlier = read_stored(spark, store, "author_deletions") if store else None
    if earlier is not None:
        outcome = outcome.unionByName(earlier.join(outcome.select("id"), "id", "left_anti"))
    return store_tables(spark, {"authors": left, "author_deletions": outcome}, store)["author_deletions"]


def nest_books_by_publisher(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each publisher with its books sorted by lower-cased title, then id, numbered from 1."""
    books = _t(spark, data_dir, "books")
    pubs = _t(spark, data_dir, "publishers").select("id", "name")
    grouped = (books.groupBy(F.col("publisher").alias("id"))
                    .agg(F.sort_array(F.collect_list(F.struct(F.lower("title").alias("k"), F.col("id"),
                                                              F.col("title")))).alias("_b")))
    numbered = F.transform("_b", lambda x, i: F.struct((i + 1).cast("int").alias("pos"),
                                                       x["id"].alias("id"), x["title"].alias("title")))
    empty = F.array().cast("array<struct<pos:int,id:bigint,title:string>>")
    return (pubs.join(grouped, "id", "left")
                .select("id", "name", F.coalesce(numbered, empty).alias("books")))


def validate_books_of(books: DataFrame, run_date: str = RUN_DATE) -> DataFrame:
    year = F.year("published_date")
    rules = [
        Rule("title", F.col("title"), F.length(jvm_trim(F.col("title"))).between(2, 50),
             "Title must be between 2 and 50 characters"),
        Rule("publishingDate", year, F.col("published_date").isNull() | (year <= F.year(F.lit(run_date))),
             "Publishing year must not be in the future"),
        Rule("price", F.col("price"), F.col("price").isNull() | (F.col("price") >= 0),
             "Price must not be negative"),
    ]
    return violations(books, "id", rules)


def validate_books(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the book rules: title length, future year, negative price."""
    return validate_books_of(_t(spark, data_dir, "books"))


def book_search_title(spark: SparkSession, data_dir: str, part: str = "ka") -> DataFrame:
    """Books whose title contains ``part`` (case-sensitive)."""
    return _t(spark, data_dir, "books").where(F.col("title").contains(part)).select("id", "title")


def book_search_tags(spark: SparkSession, data_dir: str, tags: tuple[str, ...] = ("crime", "noir")) -> DataFrame:
    """Books whose tags share one of ``tags`` ('any') and those sharing none ('none')."""
    b = _t(spark, data_dir, "books").where(F.col("tags").isNotNull())
    hit = F.coalesce(F.arrays_overlap("tags", F.array(*[F.lit(t) for t in tags])), F.lit(False))
    return b.select("id", F.when(hit, F.lit("any")).otherwise(F.lit("none")).alias("match"))


# ---------------------------------------------------------------- result SQL
# DuckDB statements over the catalog tables as views of their own names.

_JOINED = """
FROM books b JOIN book_authors ba ON ba.book_id = b.id JOIN authors a ON a.id = ba.author_id
JOIN publishers p ON p.id = b.publisher JOIN formats f ON f.id = b.format"""

CATALOG_VIEW_SQL = """
SELECT b.id, b.title, concat_ws(' ', a.first_name, a.last_name) AS authors, f.name AS format, b.isbn,
       p.name AS publisher, b.published_date, b.price""" + _JOINED

CATALOG_SORTED_SQL = """
SELECT row_number() OVER (ORDER BY a.last_name DESC, a.first_name ASC NULLS FIRST, b.id, a.id) AS position,
       b.id, a.id AS author_id, a.first_name, a.last_name, b.title""" + _JOINED

_STATS = """
FROM authors a JOIN book_authors ba ON ba.author_id = a.id JOIN books b ON b.id = ba.book_id"""

AUTHOR_STATS_SQL = """
SELECT a.first_name, a.last_name, concat_ws(' ', a.first_name, a.last_name) AS author, count(*) AS book_count,
       round(CAST(sum(b.price) AS DOUBLE) / count(b.price), 6) AS average_price""" + _STATS + """
GROUP BY a.first_name, a.last_name"""

AUTHOR_STATS_CI_SQL = """
SELECT lower(strip_accents(a.first_name)) AS first_key, lower(strip_accents(a.last_name)) AS last_key,
       min(concat_ws(' ', a.first_name, a.last_name)) AS author, count(*) AS book_count,
       round(CAST(sum(b.price) AS DOUBLE) / count(b.price), 6) AS average_price""" + _STATS + """
GROUP BY 1, 2"""

ENRICH_BOOKS_SQL = """
SELECT b.id, b.title, p.name AS publisher_name, f.name AS format_name
FROM books b JOIN publishers p ON p.id = b.publisher LEFT JOIN formats f ON f.id = b.format"""

FIND_ORPHANS_SQL = """
SELECT 'books.publisher' AS relation, id AS book_id, CAST(NULL AS BIGINT) AS author_id, publisher AS missing_id
FROM books WHERE publisher IS NOT NULL AND publisher NOT IN (SELECT id FROM publishers)
UNION ALL
SELECT 'books.format', id, NULL, format FROM books WHERE format IS NOT NULL AND format NOT IN (SELECT id FROM formats)
UNION ALL
SELECT 'book_authors.book_id', book_id, author_id, book_id FROM book_authors
WHERE book_id IS NOT NULL AND book_id NOT IN (SELECT id FROM books)
UNION ALL
SELECT 'book_authors.author_id', book_id, author_id, author_id FROM book_authors
WHERE author_id IS NOT NULL AND author_id NOT IN (SELECT id FROM authors)"""

DELETE_BOOKS_CASCADE_SQL = """
SELECT book_id, author_id FROM book_authors WHERE book_id NOT IN (SELECT id FROM books WHERE price < 0)"""

DELETE_AUTHORS_RESTRICTED_SQL = """
SELECT a.id, CASE WHEN count(ba.author_id) > 0 THEN 'refused' ELSE 'deleted' END AS outcome,
       count(ba.author_id) AS blocking_links
FROM authors a LEFT JOIN book_authors ba ON ba.author_id = a.id WHERE a.first_name IS NULL GROUP BY a.id"""

NEST_BOOKS_BY_PUBLISHER_SQL = """
WITH g AS (SELECT publisher, list(struct_pack(id := id, title := title) ORDER BY lower(title), id) AS l
           FROM books GROUP BY publisher)
SELECT p.id, p.name,
       coalesce(list_transform(g.l, lambda x, i: struct_pack(pos := CAST(i AS INT), id := x.id, title := x.title)),
                []) AS books
FROM publishers p LEFT JOIN g ON g.publisher = p.id"""

VALIDATE_BOOKS_SQL = """
SELECT id, 'title' AS field, title AS invalid_value, 'Title must be between 2 and 50 characters' AS message
FROM books WHERE NOT length(regexp_replace(title, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')) BETWEEN 2 AND 50
UNION ALL
SELECT id, 'publishingDate', CAST(year(published_date) AS VARCHAR), 'Publishing year must not be in the future'
FROM books WHERE year(published_date) > 2026
UNION ALL
SELECT id, 'price', CAST(price AS VARCHAR), 'Price must not be negative' FROM books WHERE price < 0"""

BOOK_SEARCH_TITLE_SQL = "SELECT id, title FROM books WHERE contains(title, 'ka')"

BOOK_SEARCH_TAGS_SQL = """
SELECT id, CASE WHEN list_has_any(tags, ['crime', 'noir']) THEN 'any' ELSE 'none' END AS match
FROM books WHERE tags IS NOT NULL"""
