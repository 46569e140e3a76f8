"""Jobs that leave their tables, CSV files, rejects and counts in a folder.

Each takes its input tables and the folder to write to.  Tables are written
once and later ones start from them.  What was set aside is written beside the
result, and counts are returned, so that a run can be judged without another scan.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmill.operators import compaction, hits, manifest, mirror, responses, search, vocabulary
from litmill.operators.search_index import SearchIndex
from litmill.sources import files
from litmill.sources.landed import read_csv_files
from litmill.sources.sinks import write_csv, write_hit_lists, write_table

log = logging.getLogger(__name__)


def _written(df: DataFrame, path: str) -> DataFrame:
    return df.sparkSession.read.parquet(write_table(df, path))


def run_vocabulary(files: DataFrame, out: str) -> DataFrame:
    """Write ``vocabulary``, ``queries_csv`` and ``malformed_files``; return the distinct queries."""
    write_table(vocabulary.malformed_files(files), f"{out}/malformed_files")
    vocab = _written(vocabulary.vocabulary_build(files), f"{out}/vocabulary")
    write_csv(vocab.select("query", "name", "slug"), f"{out}/queries_csv")
    return vocabulary.distinct_queries(vocab)


def run_merge(hit_lines: DataFrame, manifest_lines: DataFrame, out: str) -> dict[str, tuple[int, int | None]]:
    """Write ``current_manifest``, ``merged`` and ``merged_csv``, and problem lines of both inputs.

    Returns the number of rows and the highest pmid of the current manifest, the grouped hits and the merged table.
    """
    write_table(manifest.manifest_validation(manifest_lines), f"{out}/manifest_problems")
    write_table(hits.hit_list_validation(hit_lines), f"{out}/hit_list_problems")
    current = _written(manifest.current_manifest(manifest_lines), f"{out}/current_manifest")
    merged = _written(hits.merge_with_current(hit_lines, current), f"{out}/merged")
    write_csv(merged, f"{out}/merged_csv")
    stages = {"current_manifest": current, "hits": hits.grouped_hits(hit_lines), "merged": merged}
    return {name: tuple(df.agg(F.count(F.lit(1)), F.max("pmid")).first()) for name, df in stages.items()}


FILE_MERGE_COLUMNS = [c for c in hits.MERGED_COLUMNS if c not in ("line_no", "last_updated")]


def merge_files(spark: SparkSession, mirror_folder: str, list_folder: str, out: str, known_as: str | None = None) -> DataFrame:
    """Run the merge from the CSV files of a mirror and of saved hit lists; return the merged CSV, read back.

    The lines are written as tables first, so every file is read once.  ``known_as`` is what paths in
    the result start with instead of ``mirror_folder``.  Row counts and highest pmids go to the log.
    """
    lines = _written(files.read_file_lists(spark, mirror_folder, known_as), f"{out}/manifest_lines")
    found = _written(files.read_hit_lists(spark, list_folder), f"{out}/hit_list_lines")
    for stage, (rows, highest) in run_merge(found, lines, out).items():
        log.info("%s: %d rows, highest pmid %s", stage, rows, highest)
    merged = read_csv_files(spark, f"{out}/merged_csv", FILE_MERGE_COLUMNS)
    return merged.select(F.col("pmid").cast("long"), *FILE_MERGE_COLUMNS[1:])


def run_collect(merged: DataFrame, members: DataFrame, out: str) -> DataFrame:
    """Write ``articles``, the full texts that ``merged`` points to, and ``missing_articles``; return the texts."""
    found = _written(mirror.collect_articles(merged, members), f"{out}/articles")
    write_table(found.filter(~F.col("found")).select("pmid", "article_path"), f"{out}/missing_articles")
    return found.filter("found")


def run_package_audit(manifest_lines: DataFrame, members: DataFrame, out: str) -> DataFrame:
    """Write ``package_paths``, and those of them that are ``missing`` or ``unlisted``; return the audit of all packages."""
    found = _written(mirror.package_paths(manifest_lines, members), f"{out}/package_paths")
    write_table(found.filter("listed and not delivered").select("archive_name", "path"), f"{out}/missing")
    write_table(found.filter("delivered and not listed").select("archive_name", "path"), f"{out}/unlisted")
    return mirror.package_audit(found)


def run_quarantine(members: DataFrame, out: str) -> DataFrame:
    """Write ``usable_members`` and ``quarantine``, which has the reasons of all others; return the latter."""
    write_table(mirror.usable_members(members), f"{out}/usable_members")
    return _written(mirror.member_quarantine(members), f"{out}/quarantine")


def run_search(abstracts: DataFrame, queries: DataFrame, out: str) -> DataFrame:
    """Write the id list of each query and return the number of hits of all queries, zeros included."""
    found = abstracts.sparkSession.read.parquet(write_hit_lists(search.local_search(abstracts, queries), f"{out}/hit_lists"))
    return search.query_hit_counts(queries, found)


def run_query_list(index: SearchIndex, queries: DataFrame, manifest_lines: DataFrame, out: str) -> DataFrame:
    """Write ``matches`` of a user's own queries, and ``unmatched_queries``; return the matches with their full text's path."""
    found = index.search(search.all_words_clauses(queries)).join(manifest.current_paths(manifest_lines), "pmid", "left")
    matches = _written(found.select("query", "pmid", "article_path"), f"{out}/matches")
    write_table(queries.join(matches, "query", "left_anti"), f"{out}/unmatched_queries")
    return matches


def load_work_folder(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load the XML files of a work folder into tables below ``out``, which jobs can read; return one status row for each file.

    Well-formed files go to ``search_responses``, ``article_sets`` and ``disorder_files``.  All others, and files in an
    unknown folder, are listed in ``rejected_files``.  No file is changed.
    """
    read = files.read_work_files(spark, folder)
    found = spark.read.schema(read.schema).parquet(write_table(read, f"{out}/work_files", ["kind"]))
    good = found.filter("well_formed")
    named = [F.col("path").alias("file_name"), "xml"]
    set_name = F.regexp_replace("path", r"^efetch/([^/]*/)?|\.xml$", "").alias("set_name")
    write_table(good.filter("kind = 'response'").select(*named), f"{out}/search_responses.parquet")
    write_table(good.filter("kind = 'article_set'").select(set_name, F.col("bytes").alias("set_bytes"), "xml"), f"{out}/article_sets.parquet")
    write_table(good.filter("kind = 'vocabulary'").select(*named), f"{out}/disorder_files.parquet")
    status = found.select("path", "kind", "bytes", "well_formed", "records")
    write_table(status.filter("not well_formed or kind is null"), f"{out}/rejected_files")
    return status


def run_pruned_search(abstracts: DataFrame, queries: DataFrame, saved: DataFrame, out: str) -> DataFrame:
    """Write ``surviving_queries``, those that saved responses leave, and their id lists; return the hits."""
    kept = _written(responses.prune_queries(responses.attach_counts(queries, saved)), f"{out}/surviving_queries")
    lists = write_hit_lists(search.search_any_of_groups(abstracts, kept), f"{out}/hit_lists")
    return abstracts.sparkSession.read.parquet(lists).select("query", "pmid")


def run_compaction(sets: DataFrame, processed: DataFrame, stored: DataFrame, out: str) -> dict[str, DataFrame]:
    """Write ``articles``, ``memberships``, ``rejects`` and, last, the ``processed`` markers; return the four tables."""
    parts = compaction.compact(sets, processed, stored)
    return {name: _written(parts[name], f"{out}/{name}") for name in ("articles", "memberships", "rejects", "processed")}
