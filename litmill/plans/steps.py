"""Workflow runs that leave tables behind: daily refresh and the full scheduled run.

Each step writes its output before the next step reads it.  The full run keeps
its outputs in a folder named after the state of its input files, and skips the
steps that are complete there: a run that stopped resumes, a run with nothing
new changes nothing, and new input starts every step afresh.  Outputs that readers consume
are published as complete versions (see :func:`publish_snapshot`).
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmill.operators import hits, manifest, search, vocabulary
from litmill.operators.mirror_store import MirrorStore
from litmill.sources.sinks import is_complete, publish_snapshot, read_snapshot, write_csv, write_hit_lists, write_table
from litmill.sources.tables import input_state, read_table
from litmill.streaming import incremental
from litmill.streaming.core import file_stream

log = logging.getLogger(__name__)


def _once(spark: SparkSession, path: str, build) -> str:
    """Write ``build()`` to ``path`` unless a complete table is already there."""
    if not is_complete(spark, path):
        write_table(build(), path)
    return path


def quarantine_manifest_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write the problem lines to a quarantine table; every line still flows on unchanged."""
    write_table(manifest.manifest_validation(lines), path)
    return lines


def quarantine_hit_lines(lines: DataFrame, path: str) -> DataFrame:
    """Write hit-list lines that are not ids, and bad headers, to a quarantine table; return the counted hits."""
    write_table(hits.hit_list_validation(lines), path)
    return hits.counted_hits(lines)


def ingest_landed_lists(spark: SparkSession, landing: str, work: str, pattern: str = "*.parquet") -> str:
    """Append newly landed file-list lines to the log; returns the log path."""
    schema = spark.read.parquet(f"{landing.rstrip('/')}/{pattern}").schema
    stream = file_stream(spark, landing, schema, pattern)
    log_path = f"{work}/manifest_log"
    incremental.ingest_manifest(stream, log_path, f"{work}/_checkpoints/manifest_log")
    return log_path


def daily_refresh(spark: SparkSession, landing: str, hit_lines: DataFrame, work: str,
                  pattern: str = "*.parquet") -> DataFrame:
    """Ingest new file lists, rewrite the current manifest, rebuild and publish the merged table."""
    log_path = ingest_landed_lists(spark, landing, work, pattern)
    incremental.refresh_current_from_log(spark, log_path, f"{work}/current_manifest")
    current = read_snapshot(spark, f"{work}/current_manifest")
    publish_snapshot(hits.merge_with_current(hit_lines, current), f"{work}/merged")
    merged = read_snapshot(spark, f"{work}/merged")
    stats = [manifest.profile(incremental.read_log(spark, log_path), "manifest_log"),
             manifest.profile(current, "current_manifest"), manifest.profile(merged, "merged")]
    for s in stats:
        log.info("stage %s", s.first())
    return merged.select(*hits.MERGED_COLUMNS)


def refresh_corpus(spark: SparkSession, root: str, work: str, manifest_pattern: str = "manifest_lines.parquet") -> DataFrame:
    """The whole scheduled run over what has landed in ``root``; call it again with the same ``work`` folder.

    Every step resumes from its written output as long as the input files stay the same.

    1. Plan the mirror sync, write the plan and carry it out.
    2. Refresh the article file table from the packages that the mirror then holds.
    3. Append landed file-list lines to the log and rewrite the current manifest.
    4. Rebuild the query list (CSV with a header, queries first).
    5. Search all queries and write one hit list per query.
    6. Merge hits with the current manifest; write the topic corpus as Parquet and CSV.
    """
    def t(name: str) -> DataFrame:
        return read_table(spark, root, name)

    log_folder, work = work, f"{work}/runs/{input_state(spark, root)}"
    if not is_complete(spark, f"{work}/article_files"):
        store = MirrorStore(spark, f"{log_folder}/mirror")
        store.adopt(t("local_files"), t("archive_members"))
        store.sync(t("mirror_listings"), t("archive_members"))
        write_table(store.article_files(), f"{work}/article_files")

    log_path = ingest_landed_lists(spark, root, log_folder, manifest_pattern)
    if not is_complete(spark, f"{work}/current_manifest/_latest"):
        incremental.refresh_current_from_log(spark, log_path, f"{work}/current_manifest")
    current = read_snapshot(spark, f"{work}/current_manifest")

    vocab_path = _once(spark, f"{work}/vocabulary", lambda: vocabulary.vocabulary_build(t("disorder_files")))
    vocab = spark.read.parquet(vocab_path)
    if not is_complete(spark, f"{work}/queries_csv"):
        write_csv(vocab.select("query", "name", "slug"), f"{work}/queries_csv")

    queries = vocabulary.distinct_queries(vocab)
    if not is_complete(spark, f"{work}/hit_lists/_latest"):
        write_hit_lists(search.local_search(t("abstracts"), queries), f"{work}/hit_lists")
    found = read_snapshot(spark, f"{work}/hit_lists").select("query", "pmid")

    def corpus() -> DataFrame:
        return search.corpus_by_pmid(found).join(current, "pmid", "left").select(
            "pmid", "matched_queries", "n_queries", "accession_id", "article_file", "article_path", "license",
            "manifest_path",
        )

    corpus_path = _once(spark, f"{work}/topic_corpus", corpus)
    out = spark.read.parquet(corpus_path)
    if not is_complete(spark, f"{work}/topic_corpus_csv"):
        write_csv(out, f"{work}/topic_corpus_csv")
    return out
