"""Fetched article sets: validation, memberships and one stored record per article.

A set is a ``<PubmedArticleSet>`` document whose direct ``PubmedArticle``
children are keyed by ``MedlineCitation/PMID``.  Sets overlap and may carry
different text for the same article.  Compaction handles sets smallest
first, so the stored copy of an article is the one from the smallest set
holding it (then the smallest set name, then its first occurrence there);
here that is a ``min_by`` aggregate rather than a sequential loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmill.functions import xml
from litmill.operators.ranking import global_row_number

# Path endings that mark compaction state in the work folders.
PROCESSED_MARKER = r"/csv/([^/]*)\.csv$"
STORED_ARTICLE = r"/efetch/PubmedArticle/([0-9]+)\.xml$"


def parse_sets(sets: DataFrame) -> DataFrame:
    """Status rows (null position) and article rows for every set."""
    return xml.explode_article_sets(sets)


def malformed_sets(parsed: DataFrame) -> DataFrame:
    """``(set_name, set_bytes)`` of every set that does not parse."""
    return parsed.filter(F.col("position").isNull() & ~F.col("well_formed")).select("set_name", "set_bytes")


def occurrences(parsed: DataFrame) -> DataFrame:
    """Article rows of well-formed sets: ``(set_name, set_bytes, position, pmid, article_xml)``."""
    return parsed.filter(F.col("position").isNotNull() & F.col("well_formed")).select(
        "set_name", "set_bytes", "position", "pmid", "article_xml"
    )


def set_membership(parsed: DataFrame) -> DataFrame:
    """Every occurrence of an article in a well-formed set."""
    return occurrences(parsed).select("set_name", "position", "pmid")


def _winner_key():
    return F.struct("set_bytes", "set_name", "position")


def first_seen(occ: DataFrame) -> DataFrame:
    """Per pmid: the winning copy, the number of sets holding it and of distinct versions."""
    keyed = occ.filter(F.col("pmid").isNotNull())
    return keyed.groupBy("pmid").agg(
        F.min_by(F.struct("set_name", "article_xml"), _winner_key()).alias("w"),
        F.count_distinct("set_name").alias("n_sets"),
        F.count_distinct(F.sha2("article_xml", 256)).alias("n_versions"),
        F.count(F.lit(1)).alias("n_occurrences"),
    )


def article_first_seen(parsed: DataFrame) -> DataFrame:
    """One record per article over all well-formed sets."""
    return first_seen(occurrences(parsed)).select(
        "pmid", F.col("w.set_name").alias("set_name"), F.col("w.article_xml").alias("article_xml"),
        F.col("n_sets").cast("long"), F.col("n_versions").cast("long"),
    )


def article_version_conflicts(parsed: DataFrame) -> DataFrame:
    """Articles with two or more distinct versions, and the set compaction keeps."""
    return (
        first_seen(occurrences(parsed))
        .filter(F.col("n_versions") >= 2)
        .select(
            "pmid", F.col("n_versions").cast("long"), F.col("n_occurrences").cast("long"),
            F.col("n_sets").cast("long"), F.col("w.set_name").alias("winner_set"),
        )
    )


def processed_set_names(local_files: DataFrame) -> DataFrame:
    """Set names that already have a membership file."""
    return local_files.filter(F.col("path").rlike(PROCESSED_MARKER)).select(
        F.regexp_extract("path", PROCESSED_MARKER, 1).alias("set_name")
    ).distinct()


def stored_pmids(local_files: DataFrame) -> DataFrame:
    """Pmids that already have a stored article file."""
    return local_files.filter(F.col("path").rlike(STORED_ARTICLE)).select(
        F.regexp_extract("path", STORED_ARTICLE, 1).cast("long").alias("pmid")
    ).distinct()


def unprocessed_sets(sets: DataFrame, processed: DataFrame) -> DataFrame:
    """Sets still to compact, numbered in handling order (smallest first, then name)."""
    todo = sets.select("set_name", "set_bytes").join(processed, "set_name", "left_anti")
    return global_row_number(todo, [F.asc("set_bytes"), F.asc("set_name")], "handle_order")


def compact(sets: DataFrame, processed: DataFrame, stored: DataFrame) -> dict[str, DataFrame]:
    """One compaction pass over the sets not yet processed.

    Returns ``articles`` (new pmids only, never overwriting ``stored``),
    ``memberships`` (every occurrence, stored or not), ``rejects`` (malformed
    sets, left unmarked) and ``processed`` (well-formed sets handled now,
    empty ones included).
    """
    todo = sets.join(processed, "set_name", "left_anti")
    parsed = parse_sets(todo)
    occ = occurrences(parsed)
    articles = (
        occ.filter(F.col("pmid").isNotNull())
        .join(stored, "pmid", "left_anti")
        .groupBy("pmid")
        .agg(F.min_by(F.struct("set_name", "article_xml"), _winner_key()).alias("w"))
        .select("pmid", "w.set_name", "w.article_xml")
    )
    done = parsed.filter(F.col("position").isNull() & F.col("well_formed")).select("set_name")
    return {
        "articles": articles,
        "memberships": occ.select("set_name", "position", "pmid"),
        "rejects": malformed_sets(parsed),
        "processed": done,
    }
