"""Runnable streaming and workflow jobs over a folder of archive tables.

Each job streams the named table's file from the folder with
``availableNow``, keeps its checkpoint and tables in a fresh folder under
the session's shared work folder (``spark.checkpoint.dir``), and returns the
maintained table once all landed input is processed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litmill.operators import vocabulary
from litmill.plans import steps
from litmill.session import fresh_dir
from litmill.sources.tables import read_table
from litmill.streaming import incremental
from litmill.streaming.core import file_stream


def _stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    schema = read_table(spark, root, name).schema
    return file_stream(spark, root, schema, f"{name}.parquet")


def manifest_stream_ingest(spark: SparkSession, root: str) -> DataFrame:
    """Append-only manifest log: every landed file-list line once, with lineage."""
    work = fresh_dir(spark, "manifest_log")
    incremental.ingest_manifest(_stream(spark, root, "manifest_lines"), f"{work}/log", f"{work}/_checkpoint")
    return incremental.read_log(spark, f"{work}/log")


def stream_current_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Current manifest maintained from a stream of file-list lines."""
    work = fresh_dir(spark, "current_manifest")
    incremental.maintain_current_manifest(
        _stream(spark, root, "manifest_lines"), f"{work}/current", f"{work}/_checkpoint"
    )
    return incremental.read_current(spark, f"{work}/current")


def stream_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Per-label hit totals over streamed hit-list lines."""
    work = fresh_dir(spark, "hit_totals")
    incremental.hit_totals(_stream(spark, root, "hit_list_lines"), f"{work}/totals", f"{work}/_checkpoint")
    return incremental.read_totals(spark, f"{work}/totals")


def stream_new_abstract_matches(spark: SparkSession, root: str) -> DataFrame:
    """Hits of every vocabulary query over abstracts as they arrive."""
    work = fresh_dir(spark, "abstract_matches")
    queries = vocabulary.distinct_queries(vocabulary.vocabulary_build(read_table(spark, root, "disorder_files")))
    incremental.match_new_abstracts(_stream(spark, root, "abstracts"), queries, f"{work}/hits",
                                    f"{work}/_checkpoint")
    return spark.read.parquet(f"{work}/hits").select("query", "pmid")


def stream_archive_unpack(spark: SparkSession, root: str) -> DataFrame:
    """Article file table kept up to date as package members land."""
    work = fresh_dir(spark, "article_files")
    incremental.overlay_members(_stream(spark, root, "archive_members"), f"{work}/files", f"{work}/_checkpoint")
    return incremental.read_article_files(spark, f"{work}/files")


def stream_set_compaction(spark: SparkSession, root: str) -> DataFrame:
    """Stored articles of a streaming compaction of fetched sets."""
    work = fresh_dir(spark, "set_compaction")
    incremental.compact_sets(_stream(spark, root, "article_sets"), work, f"{work}/_checkpoint")
    return incremental.read_store(spark, work)


def daily_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Daily run: ingest landed file lists, rewrite the current manifest, rebuild the merged table."""
    work = fresh_dir(spark, "daily_refresh")
    return steps.daily_refresh(spark, root, read_table(spark, root, "hit_list_lines"), work,
                               "manifest_lines.parquet")


def corpus_refresh_run(spark: SparkSession, root: str) -> DataFrame:
    """The whole scheduled run, returning the topic corpus."""
    work = fresh_dir(spark, "corpus_refresh")
    return steps.refresh_corpus(spark, root, work)
