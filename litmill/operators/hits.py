"""Saved per-query hit lists: scanning, validation, merging with the manifest, overlaps.

A hit list is a CSV ``csv/<label>.csv`` whose first line is the header
``PMID``.  Its rows arrive here as ``(file_name, line_no, line)``.  Lines
that repeat the same ``(file_name, line_no)`` are copies of one line.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmill.functions import paths, text
from litmill.operators import manifest as mf

MERGED_COLUMNS = [
    "pmid", "matched_queries", "manifest_path", "line_no", "article_file", "article_citation",
    "accession_id", "last_updated", "license", "retracted", "article_path",
]


def _trimmed() -> Column:
    return text.trim_ws(F.col("line"))


def classified(lines: DataFrame) -> DataFrame:
    """Lines with ``label``, ``is_header`` and ``pmid`` (null unless an id), copies included."""
    t = _trimmed()
    return (
        lines.withColumn("label", paths.hit_list_label("file_name"))
        .withColumn("is_header", F.col("line_no") == 1)
        .withColumn(
            "pmid",
            F.when(~F.col("is_header") & t.rlike("^[0-9]+$"), t.try_cast("long")),
        )
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Distinct lines with ``label``, ``is_header`` and ``pmid`` (null unless an id)."""
    return classified(lines.dropDuplicates(["file_name", "line_no"]))


def counted_hits(lines: DataFrame) -> DataFrame:
    """Counted lines: not a header and an all-digit id; ``(file_name, label, line_no, pmid)``."""
    return classify_lines(lines).filter(F.col("pmid").isNotNull()).select("file_name", "label", "line_no", "pmid")


def hit_list_scan(lines: DataFrame) -> DataFrame:
    """One row per counted line: ``(label, line_no, pmid)``."""
    return counted_hits(lines).select("label", "line_no", "pmid")


def hit_list_validation(lines: DataFrame) -> DataFrame:
    """Headers that are not ``PMID`` and body lines that are not ids, with the reason."""
    c = classify_lines(lines)
    t = _trimmed()
    reason = (
        F.when(F.col("is_header"), F.when(t != "PMID", F.lit("bad_header")))
        .when(F.col("pmid").isNull(), F.when(t == "", F.lit("empty")).otherwise(F.lit("not_an_id")))
    )
    return c.select("file_name", "line_no", "line", reason.alias("reason")).filter(F.col("reason").isNotNull())


def hit_sets(lines: DataFrame) -> DataFrame:
    """Distinct ``(label, pmid)``: the hit set of every label."""
    return counted_hits(lines).select("label", "pmid").distinct()


def labels_with_lines(lines: DataFrame) -> DataFrame:
    """Every label that has any line."""
    return lines.select(paths.hit_list_label("file_name").alias("label")).distinct()


def grouped_hits(lines: DataFrame) -> DataFrame:
    """One row per hit pmid with the sorted, ``|``-joined file names of its counted lines."""
    return counted_hits(lines).groupBy("pmid").agg(
        F.array_join(F.array_sort(F.collect_list("file_name")), "|").alias("matched_queries")
    )


def merge_with_current(lines: DataFrame, current: DataFrame) -> DataFrame:
    """Every hit pmid with its row of an already built current manifest, or nulls."""
    return current.join(grouped_hits(lines), "pmid", "right").select(*MERGED_COLUMNS)


def merge_hit_lists(lines: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Every hit pmid with its current full-text row, or nulls (a right outer join)."""
    return merge_with_current(lines, mf.current_manifest(manifest_lines))


def stage_profile(lines: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Row counts and highest pmid of the manifest log, current manifest, hits and merged table."""
    current = mf.current_manifest(manifest_lines)
    grouped = grouped_hits(lines)
    merged = current.join(grouped, "pmid", "right")
    return (
        mf.profile(manifest_lines, "manifest_log")
        .unionByName(mf.profile(current, "current_manifest"))
        .unionByName(mf.profile(grouped, "hits"))
        .unionByName(mf.profile(merged, "merged"))
    )


def orphan_hits(lines: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Hit pmids without a current row: ``retracted`` when some line names them, else ``absent``."""
    hits = counted_hits(lines).groupBy("pmid").agg(F.count_distinct("file_name").alias("n_lists"))
    latest = mf.latest_lines(manifest_lines.filter(F.col("pmid").isNotNull()), columns=["retracted"])
    joined = hits.join(latest.withColumn("_named", F.lit(True)), "pmid", "left")
    current = F.coalesce(F.col("retracted") == "no", F.lit(False))
    return joined.filter(~current).select(
        "pmid",
        F.when(F.col("_named"), F.lit("retracted")).otherwise(F.lit("absent")).alias("reason"),
        F.col("n_lists").cast("long"),
    )


def regained_hits(recovered: DataFrame, lines: DataFrame, manifest_lines: DataFrame) -> DataFrame:
    """Add to recovered pmids whether a hit list names them, and whether that hit regains its full text.

    It does not if any file-list line has the pmid: such a line may be a retraction, which must stand.
    """
    named = manifest_lines.select("pmid").distinct().withColumn("named", F.lit(True))
    hit = counted_hits(lines).select("pmid").distinct().withColumn("hit", F.lit(True))
    is_hit = F.col("hit").isNotNull()
    return recovered.join(hit, "pmid", "left").join(named, "pmid", "left").select(
        *recovered.columns, is_hit.alias("is_hit"), (is_hit & F.col("named").isNull()).alias("regained")
    )


def query_overlap(lines: DataFrame) -> DataFrame:
    """Pairs of labels whose hit sets share pmids, with sizes and Jaccard index.

    Pmids are first grouped by the exact set of labels naming them, so the
    pair expansion runs once per distinct label set, weighted by how many
    pmids share it, rather than once per pmid.
    """
    hs = hit_sets(lines)
    sizes = hs.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    signatures = (
        hs.groupBy("pmid")
        .agg(F.array_sort(F.collect_list("label")).alias("labels"))
        .filter(F.size("labels") > 1)
        .groupBy("labels")
        .agg(F.count(F.lit(1)).alias("weight"))
    )
    pairs = (
        signatures.select("weight", F.posexplode("labels").alias("i", "label_a"), "labels")
        .select("weight", "label_a", F.explode(F.slice("labels", F.col("i") + 2, 1 << 30)).alias("label_b"))
        .groupBy("label_a", "label_b")
        .agg(F.sum("weight").alias("shared"))
    )
    a = sizes.select(F.col("label").alias("label_a"), F.col("size").alias("size_a"))
    b = sizes.select(F.col("label").alias("label_b"), F.col("size").alias("size_b"))
    return (
        pairs.join(a, "label_a").join(b, "label_b")
        .select(
            "label_a", "label_b", F.col("shared").cast("long"), F.col("size_a").cast("long"),
            F.col("size_b").cast("long"),
            (F.col("shared") / (F.col("size_a") + F.col("size_b") - F.col("shared"))).alias("jaccard"),
        )
    )


def identical_hit_sets(lines: DataFrame) -> DataFrame:
    """Groups of two or more labels with exactly the same non-empty hit set.

    Each label's set gets an order-independent fingerprint (its size and two
    sums of 64-bit pmid hashes), computed with partial aggregation, so no
    hit set is ever collected into one row.  Each fingerprint group is then
    checked exactly: its labels have identical sets precisely when the union
    of their pmids is no larger than one set.
    """
    hs = hit_sets(lines)
    h1 = F.xxhash64(F.col("pmid"), F.lit(1))
    h2 = F.xxhash64(F.col("pmid"), F.lit(2))
    fp = hs.groupBy("label").agg(
        F.count(F.lit(1)).alias("set_size"),
        F.sum(h1.cast("decimal(38,0)")).alias("s1"),
        F.sum(h2.cast("decimal(38,0)")).alias("s2"),
    )
    groups = fp.groupBy("set_size", "s1", "s2").agg(
        F.array_sort(F.collect_list("label")).alias("labels"), F.count(F.lit(1)).alias("n_labels")
    ).filter(F.col("n_labels") >= 2)
    members = groups.select("set_size", "s1", "s2", F.explode("labels").alias("label"))
    union = (
        hs.join(members, "label")
        .select("s1", "s2", "set_size", "pmid")
        .distinct()
        .groupBy("set_size", "s1", "s2")
        .agg(F.count(F.lit(1)).alias("union_size"))
    )
    checked = groups.join(union, ["set_size", "s1", "s2"]).withColumn(
        "labels",
        F.when(
            F.col("union_size") == F.col("set_size"), F.col("labels")
        ).otherwise(F.raise_error(F.lit("hit-set fingerprint collision"))),
    )
    return checked.select("labels", F.col("n_labels").cast("long"), F.col("set_size").cast("long"))


def approx_query_hit_counts(lines: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct pmids per label (HyperLogLog++), 0 exactly for empty lists."""
    c = classify_lines(lines)
    return c.groupBy("label").agg(
        F.approx_count_distinct("pmid", rsd).cast("double").alias("approx_hits")
    )
