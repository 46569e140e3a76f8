"""File-list lines: lineage, latest line per article, current manifest and audits.

A file list is a CSV naming every article of one package.  The baseline
lists come first, then the daily lists; the last line naming an article
wins whole, and the article is current when that line says ``retracted`` is
exactly ``no``.  "Last" is a total order on (kind, manifest_path, line_no),
so every fold here is a ``max_by`` aggregate: it is partially aggregated
before the shuffle, which keeps placeholder ids such as null or 0 (about a
tenth of all lines) from landing in one task.  Identical repeated lines
(a file read twice) share their order key and therefore never change a
winner.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmill.functions import paths

SOURCE_COLUMNS = [
    "manifest_path", "line_no", "article_file", "article_citation", "accession_id",
    "last_updated", "pmid", "license", "retracted", "landed_at",
]

CURRENT_COLUMNS = [
    "pmid", "manifest_path", "line_no", "kind", "article_file", "article_citation", "accession_id",
    "last_updated", "license", "retracted", "landed_at", "article_path",
]


def with_lineage(lines: DataFrame) -> DataFrame:
    """Add ``file_name``, ``grp``, ``kind``, ``kind_rank`` and ``package_date`` from the path."""
    name = paths.base_name("manifest_path")
    return (
        lines.withColumn("file_name", name)
        .withColumn("grp", paths.grp_of(F.col("file_name")))
        .withColumn("kind", paths.kind_of(F.col("file_name")))
        .withColumn("kind_rank", paths.kind_rank(F.col("file_name")))
        .withColumn("package_date", paths.package_date_of(F.col("file_name")))
    )


def order_key(order: str = "path") -> Column:
    """Sort key of a line: path order, or chronological order by package date."""
    if order == "path":
        return F.struct("kind_rank", "manifest_path", "line_no")
    if order == "chronological":
        return F.struct("kind_rank", "package_date", "manifest_path", "line_no")
    raise ValueError(f"unknown order {order!r}")


def latest_lines(lines: DataFrame, order: str = "path", columns: list[str] | None = None) -> DataFrame:
    """The last line per pmid under ``order``, whole, retraction flags unfiltered.

    Null is one pmid and so is 0.  ``columns`` selects what the winner keeps;
    by default every source column plus ``kind`` and ``package_date``.
    """
    keyed = with_lineage(lines)
    keep = columns or SOURCE_COLUMNS + ["kind", "package_date"]
    keep = [c for c in keep if c != "pmid"]
    winner = F.max_by(F.struct(*keep), order_key(order)).alias("w")
    return keyed.groupBy("pmid").agg(winner).select("pmid", "w.*")


def current_manifest(lines: DataFrame, order: str = "path") -> DataFrame:
    """Latest line per pmid, kept when ``retracted`` is exactly ``no``, with ``article_path``."""
    latest = latest_lines(lines, order)
    return (
        latest.filter(F.col("retracted") == "no")
        .withColumn("article_path", paths.article_path("manifest_path", "article_file"))
        .select(*CURRENT_COLUMNS)
    )


def manifest_latest(lines: DataFrame) -> DataFrame:
    """Latest line per pmid in path order, retracted ones included."""
    cols = [c for c in CURRENT_COLUMNS if c != "article_path"]
    return latest_lines(lines, "path").select(*cols)


def manifest_latest_chronological(lines: DataFrame) -> DataFrame:
    """Latest line per pmid ordered by package date before path."""
    cols = [
        "pmid", "manifest_path", "line_no", "kind", "package_date", "article_file", "accession_id",
        "last_updated", "license", "retracted",
    ]
    return latest_lines(lines, "chronological").select(*cols)


def manifest_as_of(lines: DataFrame, as_of: str | Column) -> DataFrame:
    """The current manifest built only from lines landed at or before ``as_of``."""
    ts = F.lit(as_of).cast("timestamp") if isinstance(as_of, str) else as_of
    landed = lines.filter(F.col("landed_at") <= ts)
    return current_manifest(landed).select(
        "pmid", "manifest_path", "line_no", "accession_id", "article_file", "retracted", "landed_at",
        "article_path",
    )


def current_paths(lines: DataFrame) -> DataFrame:
    """``(pmid, article_path)`` of the current manifest, from no more columns than that takes."""
    latest = latest_lines(lines, columns=["manifest_path", "article_file", "retracted"])
    return latest.filter(F.col("retracted") == "no").select(
        "pmid", paths.article_path("manifest_path", "article_file").alias("article_path")
    )


def manifest_changes(lines: DataFrame, since: Column, until: Column) -> DataFrame:
    """How the current manifest of ``until`` differs from that of ``since``: ``(pmid, change, old_path, new_path)``.

    ``added`` and ``removed`` articles are current at one moment only, ``moved`` ones have another path and
    ``updated`` ones another line with the same path.  Both winners come from one pass over the lines, and
    ``until`` may lie before ``since``.
    """
    keyed = with_lineage(lines.filter(F.col("landed_at") <= F.greatest(since, until)))
    line = F.struct("manifest_path", "line_no", "retracted", paths.article_path("manifest_path", "article_file").alias("path"))

    def winner(moment: Column) -> Column:
        return F.max_by(line, F.when(F.col("landed_at") <= moment, order_key("path")))

    both = keyed.groupBy("pmid").agg(winner(since).alias("old"), winner(until).alias("new")).select(
        "pmid", *[F.when(F.col(f"{side}.retracted") == "no", F.col(side)).alias(side) for side in ("old", "new")]
    )
    same_line = F.struct("old.manifest_path", "old.line_no").eqNullSafe(F.struct("new.manifest_path", "new.line_no"))
    change = (
        F.when(F.col("old").isNull(), F.lit("added"))
        .when(F.col("new").isNull(), F.lit("removed"))
        .when(~F.col("old.path").eqNullSafe(F.col("new.path")), F.lit("moved"))
        .otherwise(F.lit("updated"))
    )
    return both.filter(~same_line).select(
        "pmid", change.alias("change"), F.col("old.path").alias("old_path"), F.col("new.path").alias("new_path")
    )


def split_scan(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Lines with recognised file-list names and their lineage; and the rejected lines."""
    name = paths.base_name("manifest_path")
    parts = paths.strict_list_parts(name)
    tagged = lines.select(
        "*", parts["grp"].alias("grp"), parts["kind"].alias("kind"),
        parts["package_date"].alias("package_date"),
    )
    accepted = tagged.filter(F.col("kind").isNotNull()).select(
        "manifest_path", "line_no", "grp", "kind", "package_date", "article_file", "article_citation",
        "accession_id", "last_updated", "pmid", "license", "retracted", "landed_at",
    )
    rejected = tagged.filter(F.col("kind").isNull()).select(*SOURCE_COLUMNS)
    return accepted, rejected


def manifest_scan(lines: DataFrame) -> DataFrame:
    """Every line of a recognised file list, with group, kind and package date."""
    return split_scan(lines)[0]


def _is_yes(c: str = "retracted") -> Column:
    return F.lower(F.trim(F.col(c))) == "yes"


def _real_pmid() -> Column:
    return F.col("pmid").isNotNull() & (F.col("pmid") != 0)


def retraction_history(lines: DataFrame) -> DataFrame:
    """Per article ever flagged retracted: count, first flagging file, latest line and restore."""
    keyed = with_lineage(lines.filter(_real_pmid()))
    retractions = (
        keyed.filter(_is_yes())
        .dropDuplicates(["manifest_path", "line_no"])
        .groupBy("pmid")
        .agg(
            F.count(F.lit(1)).alias("retraction_lines"),
            F.min_by("manifest_path", order_key("path")).alias("first_retraction_path"),
        )
    )
    last = (
        keyed.join(retractions.select("pmid"), "pmid", "left_semi")
        .groupBy("pmid")
        .agg(F.max_by(F.struct("manifest_path", "retracted"), order_key("path")).alias("w"))
        .select("pmid", F.col("w.manifest_path").alias("last_path"), F.col("w.retracted").alias("last_flag"))
    )
    return retractions.join(last, "pmid").select(
        "pmid", "retraction_lines", "first_retraction_path", "last_path", "last_flag",
        F.coalesce(F.col("last_flag") == "no", F.lit(False)).alias("restored"),
    )


def group_moves(lines: DataFrame) -> DataFrame:
    """Articles whose daily lines sit in another licence group than their last baseline line."""
    keyed = with_lineage(lines.filter(_real_pmid()))
    base = (
        keyed.filter(F.col("kind") == "baseline")
        .groupBy("pmid")
        .agg(F.max_by("grp", F.struct("manifest_path", "line_no")).alias("baseline_grp"))
    )
    daily = keyed.filter(F.col("kind") == "incr").join(base, "pmid")
    moved = F.col("grp") != F.col("baseline_grp")
    return (
        daily.groupBy("pmid", "baseline_grp")
        .agg(
            F.max_by("grp", F.struct("package_date", "manifest_path", "line_no")).alias("latest_grp"),
            F.min(F.when(moved, F.col("package_date"))).alias("first_move_date"),
            F.max(moved.cast("int")).alias("_moved"),
        )
        .filter(F.col("_moved") == 1)
        .select("pmid", "baseline_grp", "latest_grp", "first_move_date")
    )


def order_disagreements(lines: DataFrame) -> DataFrame:
    """Articles where path order and chronological order pick different latest lines."""
    keyed = with_lineage(lines)
    w = F.struct("manifest_path", "line_no", "retracted")
    agg = keyed.groupBy("pmid").agg(
        F.max_by(w, order_key("path")).alias("p"), F.max_by(w, order_key("chronological")).alias("d")
    )
    differ = (F.col("p.manifest_path") != F.col("d.manifest_path")) | (F.col("p.line_no") != F.col("d.line_no"))
    return agg.filter(differ).select(
        "pmid",
        F.col("p.manifest_path").alias("path_manifest_path"),
        F.col("p.retracted").alias("path_retracted"),
        F.col("d.manifest_path").alias("date_manifest_path"),
        F.col("d.retracted").alias("date_retracted"),
        F.coalesce(F.col("p.retracted") == "no", F.lit(False)).alias("current_by_path"),
        F.coalesce(F.col("d.retracted") == "no", F.lit(False)).alias("current_by_date"),
    )


def file_list_summary(lines: DataFrame, late_hours: float = 48.0) -> DataFrame:
    """Per landed file list: lines, repeats, articles, retractions and arrival delay."""
    per_line = lines.groupBy("manifest_path", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("pmid").alias("pmid"),
        F.first("retracted").alias("retracted"),
        F.min("landed_at").alias("landed_at"),
    )
    per_file = per_line.groupBy("manifest_path").agg(
        F.count(F.lit(1)).alias("lines"),
        (F.sum("copies") - F.count(F.lit(1))).alias("repeated_lines"),
        F.count_distinct(F.when(_real_pmid(), F.col("pmid"))).alias("distinct_pmids"),
        F.count_if(_is_yes()).alias("retractions"),
        F.min("landed_at").alias("landed_at"),
    )
    name = paths.base_name("manifest_path")
    delay = (F.unix_micros("landed_at") - F.unix_date("package_date").cast("long") * 86_400_000_000) / 3.6e9
    return (
        per_file.withColumn("grp", paths.grp_of(name))
        .withColumn("kind", paths.kind_of(name))
        .withColumn("package_date", paths.package_date_of(name))
        .withColumn("delay_hours", delay)
        .withColumn("late", F.col("delay_hours") > late_hours)
        .select(
            "manifest_path", "grp", "kind", "package_date", F.col("lines").cast("long"),
            F.col("repeated_lines").cast("long"), F.col("distinct_pmids").cast("long"),
            F.col("retractions").cast("long"), "landed_at", "delay_hours", "late",
        )
    )


ISSUE_NAMES = ["null_flag", "null_pmid", "null_updated", "odd_flag", "repeated", "unknown_name", "zero_pmid"]


def manifest_validation(lines: DataFrame) -> DataFrame:
    """One row per distinct line with data problems, naming the problems in sorted order."""
    name = paths.base_name("manifest_path")
    known = paths.strict_list_parts(name)["kind"].isNotNull()
    per_line = lines.groupBy("manifest_path", "line_no").agg(
        F.count(F.lit(1)).alias("copies"),
        F.first("pmid", ignorenulls=False).alias("pmid"),
        F.first("retracted", ignorenulls=False).alias("retracted"),
        F.first("last_updated", ignorenulls=False).alias("last_updated"),
    )
    r = F.col("retracted")
    checks = {
        "null_flag": r.isNull(),
        "null_pmid": F.col("pmid").isNull(),
        "null_updated": F.col("last_updated").isNull(),
        "odd_flag": r.isNotNull() & (r != "no") & (r != "yes"),
        "repeated": F.col("copies") > 1,
        "unknown_name": ~known,
        "zero_pmid": F.coalesce(F.col("pmid") == 0, F.lit(False)),
    }
    issues = F.array_compact(F.array(*[F.when(checks[n], F.lit(n)) for n in ISSUE_NAMES]))
    return (
        per_line.select("manifest_path", "line_no", issues.alias("issues"))
        .filter(F.size("issues") > 0)
    )


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (manifest_path, line_no): repeated copies collapse."""
    return lines.dropDuplicates(["manifest_path", "line_no"])


def profile(df: DataFrame, stage: str) -> DataFrame:
    """Row count and highest pmid of one stage."""
    return df.agg(F.count(F.lit(1)).alias("rows"), F.max("pmid").alias("max_pmid")).select(
        F.lit(stage).alias("stage"), F.col("rows").cast("long"), F.col("max_pmid").cast("long")
    )
