"""Incremental jobs over landing folders: manifest log, current manifest, hit totals,
new abstract matches, article file overlay and set compaction.

Each job keeps append-only logs keyed by the natural identity of its input
(a file-list line, a hit-list line, a set occurrence) and derives its
maintained table from state, so arrival order, splits and restarts never
change the final result.  No watermark is set: late files must still count.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litmill.functions import paths
from litmill.operators import compaction, hits, manifest, mirror, search
from litmill.sources.sinks import append_new, read_snapshot, publish_snapshot, table_exists, write_table
from litmill.streaming.core import run_batches

LOG_COLUMNS = manifest.SOURCE_COLUMNS + ["grp", "kind", "package_date"]
LOG_KEYS = ["manifest_path", "line_no"]
LOG_PARTITIONS = ["kind", "grp", "package_date"]


def _log_rows(df: DataFrame) -> DataFrame:
    name = paths.base_name("manifest_path")
    return df.select(
        *manifest.SOURCE_COLUMNS,
        paths.grp_of(name).alias("grp"),
        paths.kind_of(name).alias("kind"),
        paths.package_date_of(name).alias("package_date"),
    )


def ingest_manifest(stream: DataFrame, log_path: str, checkpoint: str) -> None:
    """Append every landed file-list line once to the manifest log at ``log_path``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        append_new(_log_rows(batch), log_path, LOG_KEYS, LOG_PARTITIONS)

    run_batches(stream, handle, checkpoint)


def read_log(spark: SparkSession, log_path: str) -> DataFrame:
    """The manifest log, columns in source order."""
    return spark.read.parquet(log_path).select(*LOG_COLUMNS)


def maintain_current_manifest(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the current manifest at ``table_path`` up to date as lines stream in.

    The latest line per pmid is streaming state (a ``max_by`` aggregate kept
    in the checkpoint's state store), so a late line only replaces a winner
    that sorts before it.  After every batch the non-retracted winners are
    published as a new complete version of the table.
    """
    keyed = manifest.with_lineage(stream)
    cols = ["manifest_path", "line_no", "accession_id", "article_file", "retracted"]
    latest = keyed.groupBy("pmid").agg(F.max_by(F.struct(*cols), manifest.order_key("path")).alias("w"))

    def handle(batch: DataFrame, batch_id: int) -> None:
        current = (
            batch.select("pmid", "w.*")
            .filter(F.col("retracted") == "no")
            .withColumn("article_path", paths.article_path("manifest_path", "article_file"))
        )
        publish_snapshot(current, table_path)

    run_batches(latest, handle, checkpoint, output_mode="complete")


def read_current(spark: SparkSession, table_path: str) -> DataFrame:
    """The maintained current manifest."""
    return read_snapshot(spark, table_path).select(
        "pmid", "manifest_path", "line_no", "accession_id", "article_file", "retracted", "article_path"
    )


def hit_totals(stream: DataFrame, totals_path: str, checkpoint: str) -> None:
    """Running per-label totals over hit-list lines; exact once every line has arrived.

    Spark's state remembers which lines and which hits were seen, so each batch
    adds only what it changes in the counts, under its own number.
    """
    lines = stream.select("file_name", "line_no", "line")
    seen = {
        "lines": hits.classified(lines.dropDuplicates(["file_name", "line_no"])),
        "hits": hits.classified(lines).select("label", "pmid").dropDuplicates(["label", "pmid"]),
    }
    for count, new in seen.items():

        def handle(batch: DataFrame, batch_id: int, count: str = count) -> None:
            changes = batch.groupBy("label").agg(F.count("pmid").alias("added"))
            write_table(changes, f"{totals_path}/count={count}/batch={batch_id}")

        run_batches(new, handle, f"{checkpoint}/{count}")


def read_totals(spark: SparkSession, totals_path: str) -> DataFrame:
    """``(label, hits, lines)`` as of the last batch: distinct articles and counted lines per hit list."""
    changes = spark.read.parquet(totals_path)
    return changes.groupBy("label").agg(
        *[F.sum(F.when(F.col("count") == c, F.col("added")).otherwise(0)).alias(c) for c in ("hits", "lines")]
    )


def match_new_abstracts(stream: DataFrame, queries: DataFrame, hits_path: str, checkpoint: str) -> None:
    """Match each arriving batch of abstracts against every query; append new hits once."""
    qs = queries.select("query").distinct()

    def handle(batch: DataFrame, batch_id: int) -> None:
        found = search.local_search(batch, qs)
        append_new(found, hits_path, ["query", "pmid"])

    run_batches(stream, handle, checkpoint)


def overlay_members(stream: DataFrame, table_path: str, checkpoint: str) -> None:
    """Keep the newest copy of every (group, path) as package members land.

    A batch writes one row for each file that it holds, under its own number:
    how many copies landed and, unless a newer one stands already, the newest
    of them.  Of what stands, only the times are read, never the content.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        landed = mirror.archive_unpack(batch).withColumn("at", F.struct("package_date", "modified_at"))
        newest = F.lit(True)
        if batch_id and table_exists(spark, table_path):
            # A batch that runs again replaces its own rows, so those don't count.
            before = spark.read.parquet(table_path).filter((F.col("batch") < batch_id) & F.col("newest"))
            standing = before.groupBy(F.col("grp").alias("_grp"), F.col("member_path").alias("_path")).agg(
                F.max(F.struct("package_date", "modified_at")).alias("standing")
            )
            same = F.col("grp").eqNullSafe(F.col("_grp")) & F.col("member_path").eqNullSafe(F.col("_path"))
            landed = landed.join(standing, same, "left")
            # Of copies with equal times the greatest content wins, which readers decide.
            newest = F.col("standing").isNull() | (F.col("at") >= F.col("standing"))
        rows = landed.withColumn("newest", newest).select(
            "grp", "member_path", "archive_name", "package_date", "modified_at",
            F.when(F.col("newest"), F.col("content")).alias("content"), "newest", "copies",
        )
        write_table(rows, f"{table_path}/batch={batch_id}")

    run_batches(stream, handle, checkpoint)


def read_article_files(spark: SparkSession, table_path: str) -> DataFrame:
    """The article file table: the newest copy of every file, and how many copies landed."""
    order = F.when(F.col("newest"), F.struct("package_date", "modified_at", "content"))
    return spark.read.parquet(table_path).groupBy("grp", "member_path").agg(
        F.max_by(F.struct("archive_name", "package_date", "content"), order).alias("w"), F.sum("copies").alias("copies")
    ).select("grp", "member_path", "w.*", "copies")


def compact_sets(stream: DataFrame, base: str, checkpoint: str) -> None:
    """Compact article sets as they arrive.

    Per batch: memberships and rejects are appended once each; articles
    whose pmid is not yet stored are appended (the smallest set of the batch
    wins); then the batch's well-formed sets are marked processed, last.
    """

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        processed_path = f"{base}/processed"
        store_path = f"{base}/articles"
        processed = (
            spark.read.parquet(processed_path) if table_exists(spark, processed_path)
            else spark.createDataFrame([], "set_name string")
        )
        stored = (
            spark.read.parquet(store_path).select("pmid") if table_exists(spark, store_path)
            else spark.createDataFrame([], "pmid long")
        )
        out = compaction.compact(batch, processed, stored)
        append_new(out["memberships"], f"{base}/memberships", ["set_name", "position"])
        append_new(out["rejects"], f"{base}/rejects", ["set_name"])
        append_new(out["articles"], store_path, ["pmid"])
        append_new(out["processed"], processed_path, ["set_name"])

    run_batches(stream, handle, checkpoint)


def read_store(spark: SparkSession, base: str) -> DataFrame:
    """Stored articles of a streaming compaction."""
    return spark.read.parquet(f"{base}/articles").select("pmid", "set_name", "article_xml")


def refresh_current_from_log(spark: SparkSession, log_path: str, table_path: str) -> str:
    """Rewrite the current manifest from the whole log as a new complete version."""
    return publish_snapshot(manifest.current_manifest(read_log(spark, log_path)), table_path)


__all__ = [
    "ingest_manifest", "read_log", "maintain_current_manifest", "read_current", "hit_totals", "read_totals",
    "match_new_abstracts", "overlay_members", "read_article_files", "compact_sets", "read_store", "refresh_current_from_log",
    "write_table",
]
