"""Saved remote search responses: counts, coverage reporting and count-based pruning.

A response ``esearch/<slug>.xml`` holds the remote service's hit count in
the first ``Count`` child of its root.  A response that is empty, malformed
or lacks a usable count reads as zero hits, with a status saying why.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litmill.functions import paths, text, xml
from litmill.operators.ranking import global_row_number


def parse_responses(responses: DataFrame) -> DataFrame:
    """``(label, hit_count, status)`` per response."""
    parsed = xml.response_count(F.col("xml"))
    return responses.select(
        paths.response_label("file_name").alias("label"),
        parsed["hit_count"].alias("hit_count"),
        parsed["status"].alias("status"),
    )


def ranked(responses: DataFrame) -> DataFrame:
    """Parsed responses with ``rank``: by hit count descending, then label."""
    return global_row_number(parse_responses(responses), [F.desc("hit_count"), F.asc("label")])


def coverage_report(responses: DataFrame, tail: int = 5) -> DataFrame:
    """Hit count, status, rank, log10 count and the least-covered mark per response."""
    r = ranked(responses)
    total = r.select(F.count(F.lit(1))).scalar()
    return r.select(
        "label", "hit_count", "status", "rank",
        F.when(F.col("hit_count") > 0, F.log10(F.col("hit_count").cast("double"))).alias("log10_count"),
        (F.col("rank") > total - tail).alias("least_covered"),
    )


def zero_hit_share(responses: DataFrame) -> DataFrame:
    """Responses with no hits, all responses, and the percentage to two decimals."""
    p = parse_responses(responses)
    agg = p.agg(
        F.count_if(F.col("hit_count") == 0).cast("long").alias("zero_hit_queries"),
        F.count(F.lit(1)).cast("long").alias("total_queries"),
    )
    return agg.select(
        "zero_hit_queries", "total_queries",
        F.round(F.try_divide(F.col("zero_hit_queries") * 100.0, F.col("total_queries")), 2).alias("zero_hit_pct"),
    )


def least_covered_queries(responses: DataFrame, k: int = 5) -> DataFrame:
    """The last ``k`` responses of the report's order, with their rank."""
    r = ranked(responses)
    total = r.select(F.count(F.lit(1))).scalar()
    return r.filter(F.col("rank") > total - k).select("label", "hit_count", "rank")


def hit_count_quantiles(responses: DataFrame, levels=(0.5, 0.9, 0.99), accuracy: int = 10_000) -> DataFrame:
    """Approximate percentiles of the saved hit counts (Greenwald-Khanna sketch)."""
    p = parse_responses(responses)
    qs = p.agg(F.percentile_approx("hit_count", list(levels), accuracy).alias("v"))
    return qs.select(
        F.posexplode(F.col("v")).alias("i", "value")
    ).select(
        F.element_at(F.array(*[F.lit(float(x)) for x in levels]), F.col("i") + 1).alias("p"),
        F.col("value").cast("long"),
    )


def attach_counts(queries: DataFrame, responses: DataFrame, keyword: str = "syndrome") -> DataFrame:
    """Each distinct query with its saved count (0 without a usable response) and flag."""
    counts = parse_responses(responses).select(F.col("label").alias("slug"), "hit_count")
    return (
        queries.select("query", "slug").distinct()
        .join(counts, "slug", "left")
        .select(
            "query", "slug", F.coalesce(F.col("hit_count"), F.lit(0)).cast("long").alias("hit_count"),
            text.contains_keyword(F.col("query"), keyword).alias("flagged"),
        )
    )


def prune_queries(counted: DataFrame, flagged_only: bool = False) -> DataFrame:
    """Drop queries without hits and keep one query per equal count.

    By default one query survives per (hit_count, flagged), the smallest in
    binary order.  With ``flagged_only`` only flagged queries collapse per
    count and every unflagged query with hits stays.
    """
    kept = counted.filter(F.col("hit_count") > 0)
    cols = ["query", "slug", "hit_count", "flagged"]
    if flagged_only:
        flagged = kept.filter(F.col("flagged"))
        survivors = flagged.groupBy("hit_count").agg(
            F.min_by(F.struct("query", "slug"), F.col("query")).alias("w")
        ).select("w.query", "w.slug", "hit_count", F.lit(True).alias("flagged"))
        return survivors.unionByName(kept.filter(~F.col("flagged")).select(*cols))
    return kept.groupBy("hit_count", "flagged").agg(
        F.min_by(F.struct("query", "slug"), F.col("query")).alias("w")
    ).select("w.query", "w.slug", "hit_count", "flagged")


def complete_lists(runs: DataFrame) -> DataFrame:
    """``(query, run_at, ids)``: the distinct ids that each run found for each query, possibly none.

    Only requests whose hit list was fetched and is as long as the response says take part.
    """
    parsed = xml.response_count(F.col("xml"))
    whole = (F.col("response.status") == "ok") & (F.size("ids") == F.col("response.hit_count"))
    return (
        runs.filter("hit_ids is not null")
        .select("query", "run_at", parsed.alias("response"), F.array_distinct(F.array_compact("hit_ids")).alias("ids"))
        .filter(whole)
        .groupBy("query", "run_at")
        .agg(F.array_distinct(F.flatten(F.collect_list("ids"))).alias("ids"))
    )


def run_changes(runs: DataFrame) -> DataFrame:
    """Articles ``found`` or ``lost`` by a query since the latest earlier run with a complete list of it.

    A failed or cut-short fetch is no list, so it never shows as lost articles.  A query's first list gives no rows.
    """
    in_time = Window.partitionBy("query").orderBy("run_at")
    compared = complete_lists(runs).select(
        "query", "run_at", "ids", F.lag("ids").over(in_time).alias("before"), F.lag("run_at").over(in_time).alias("previous_run_at")
    ).filter("before is not null")

    def changed(change: str, some: str, others: str) -> DataFrame:
        return compared.select(
            "query", "run_at", F.explode(F.array_except(some, others)).alias("pmid"), F.lit(change).alias("change"), "previous_run_at"
        )

    return changed("found", "ids", "before").unionByName(changed("lost", "before", "ids"))


def response_gaps(queries: DataFrame, responses: DataFrame) -> DataFrame:
    """Slugs of queries without a response, and response labels of no current query."""
    slugs = queries.select("query", "slug").distinct().groupBy("slug").agg(
        F.count(F.lit(1)).alias("n_queries")
    )
    labels = responses.select(paths.response_label("file_name").alias("slug")).distinct()
    missing = slugs.join(labels, "slug", "left_anti").select(
        "slug", F.lit("no_response").alias("side"), F.col("n_queries").cast("long")
    )
    stale = labels.join(slugs, "slug", "left_anti").select(
        "slug", F.lit("stale_response").alias("side"), F.lit(0).cast("long").alias("n_queries")
    )
    return missing.unionByName(stale)


def count_list_mismatch(responses: DataFrame, listed: DataFrame) -> DataFrame:
    """Labels whose saved count differs from the distinct ids in the saved list.

    ``listed`` holds ``(label, listed)`` for every label with a hit-list file.
    """
    reported = parse_responses(responses).select("label", F.col("hit_count").alias("reported"))
    both = reported.join(listed, "label", "full")
    return both.filter(~F.col("reported").eqNullSafe(F.col("listed"))).select(
        "label", F.col("reported").cast("long"), F.col("listed").cast("long"),
        (F.col("listed") - F.col("reported")).cast("long").alias("difference"),
    )
