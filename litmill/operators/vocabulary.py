"""Disorder vocabulary: names from export files, search strings, slugs and rewrites.

An export file is an XML document with ``Disorder`` elements at any depth;
the first direct ``Name`` child of each is the disorder's name.  Names are
deduplicated exactly, then rewritten into search strings: ``and/or`` and
``or/and`` become ``or`` and each ``word or word`` pair is parenthesised.
The slug names the query's saved result files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmill.functions import text, xml


def _parsed(files: DataFrame) -> DataFrame:
    return xml.explode_disorders(files)


def malformed_files(files: DataFrame) -> DataFrame:
    """Vocabulary files that are not one well-formed XML document."""
    return _parsed(files).filter(F.col("ordinal").isNull() & ~F.col("well_formed")).select("file_name")


def vocabulary_scan(files: DataFrame) -> DataFrame:
    """Every disorder name with its file and ordinal, before deduplication."""
    return (
        _parsed(files)
        .filter(F.col("ordinal").isNotNull() & F.col("well_formed"))
        .filter(F.col("name").isNotNull() & (F.col("name") != ""))
        .select("file_name", "ordinal", "name")
    )


def build_queries(names: DataFrame) -> DataFrame:
    """Distinct names with their search string and slug."""
    return (
        names.select("name").distinct()
        .withColumn("query", text.vocabulary_query(F.col("name")))
        .withColumn("slug", text.slug(F.col("query")))
        .select("name", "query", "slug")
    )


def vocabulary_build(files: DataFrame) -> DataFrame:
    """The deduplicated name list of all well-formed files, rewritten into queries."""
    return build_queries(vocabulary_scan(files))


def distinct_queries(vocab: DataFrame) -> DataFrame:
    """One row per distinct query string, with its slug."""
    return vocab.select("query", "slug").distinct()


def conjunctive_rewrite(queries: DataFrame) -> DataFrame:
    """The all-words expression each query runs as, and its number of pieces."""
    pieces = text.conjunctive_pieces(F.col("query"))
    return queries.select(
        "query",
        F.array_join(pieces, " AND ").alias("expression"),
        F.size(pieces).cast("long").alias("n_terms"),
    )


def slug_collisions(queries: DataFrame) -> DataFrame:
    """Slugs shared by two or more distinct queries."""
    return (
        queries.select("query", "slug").distinct()
        .groupBy("slug")
        .agg(F.array_sort(F.collect_list("query")).alias("queries"), F.count(F.lit(1)).alias("n_queries"))
        .filter(F.col("n_queries") >= 2)
        .select("slug", "queries", F.col("n_queries").cast("long"))
    )


def flag_keyword(queries: DataFrame, keyword: str = "syndrome") -> DataFrame:
    """Add ``flagged``: the query contains ``keyword``, ignoring case."""
    return queries.withColumn("flagged", text.contains_keyword(F.col("query"), keyword))
