"""Runnable jobs over a folder of archive tables.

Each job takes a session and the folder holding the Parquet tables, reads
what it needs and returns its result as a lazy DataFrame.  The ``run_*`` jobs
in :mod:`litmill.plans.outputs` also leave tables, CSV files and rejects behind.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litmill.operators import compaction, hits, manifest, mirror, responses, search, similarity, vocabulary
from litmill.operators.mirror_store import MirrorStore
from litmill.operators.search_index import SearchIndex, fetched_records
from litmill.session import fresh_dir, work_root
from litmill.sources.tables import input_state, read_table

DEFAULT_AS_OF = "2026-01-01 00:00:00"
DEFAULT_UNTIL = "2026-01-08 00:00:00"


def _t(spark: SparkSession, root: str, name: str) -> DataFrame:
    return read_table(spark, root, name)


def _utc(moment: str) -> Column:
    return F.lit(f"{moment}+00:00").cast("timestamp")


def _vocab(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.vocabulary_build(_t(spark, root, "disorder_files"))


def _queries(spark: SparkSession, root: str) -> DataFrame:
    return vocabulary.distinct_queries(_vocab(spark, root))


# --- manifest -------------------------------------------------------------------


def manifest_scan(spark: SparkSession, root: str) -> DataFrame:
    """All lines of recognised file lists, with licence group, kind and package date."""
    return manifest.manifest_scan(_t(spark, root, "manifest_lines"))


def current_manifest(spark: SparkSession, root: str) -> DataFrame:
    """One current, non-retracted row per article with the path of its full text."""
    return manifest.current_manifest(_t(spark, root, "manifest_lines"))


def manifest_latest(spark: SparkSession, root: str) -> DataFrame:
    """Latest line per article in path order, retracted ones included."""
    return manifest.manifest_latest(_t(spark, root, "manifest_lines"))


def manifest_latest_chronological(spark: SparkSession, root: str) -> DataFrame:
    """Latest line per article ordered by package date first."""
    return manifest.manifest_latest_chronological(_t(spark, root, "manifest_lines"))


def manifest_as_of(spark: SparkSession, root: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """The current manifest as it stood at ``as_of`` (UTC)."""
    return manifest.manifest_as_of(_t(spark, root, "manifest_lines"), _utc(as_of))


def retraction_history(spark: SparkSession, root: str) -> DataFrame:
    """Articles ever flagged retracted: how often, where first, and whether restored."""
    return manifest.retraction_history(_t(spark, root, "manifest_lines"))


def group_moves(spark: SparkSession, root: str) -> DataFrame:
    """Articles whose daily lists move them to another licence group."""
    return manifest.group_moves(_t(spark, root, "manifest_lines"))


def order_disagreements(spark: SparkSession, root: str) -> DataFrame:
    """Articles where path and chronological order disagree on the latest line."""
    return manifest.order_disagreements(_t(spark, root, "manifest_lines"))


def file_list_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per landed file list: lines, repeats, articles, retractions, delay."""
    return manifest.file_list_summary(_t(spark, root, "manifest_lines"))


def manifest_validation(spark: SparkSession, root: str) -> DataFrame:
    """File-list lines with data problems and the problems' names."""
    return manifest.manifest_validation(_t(spark, root, "manifest_lines"))


# --- hit lists ------------------------------------------------------------------


def hit_list_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every counted hit-list line as ``(label, line_no, pmid)``."""
    return hits.hit_list_scan(_t(spark, root, "hit_list_lines"))


def hit_list_validation(spark: SparkSession, root: str) -> DataFrame:
    """Hit-list lines that are not ids, and bad headers."""
    return hits.hit_list_validation(_t(spark, root, "hit_list_lines"))


def merge_hit_lists(spark: SparkSession, root: str) -> DataFrame:
    """Saved hit lists joined to the current manifest."""
    return hits.merge_hit_lists(_t(spark, root, "hit_list_lines"), _t(spark, root, "manifest_lines"))


def stage_profile(spark: SparkSession, root: str) -> DataFrame:
    """Row counts and highest pmid at each stage of the merge."""
    return hits.stage_profile(_t(spark, root, "hit_list_lines"), _t(spark, root, "manifest_lines"))


def orphan_hits(spark: SparkSession, root: str) -> DataFrame:
    """Hit articles without current full text, with the reason."""
    return hits.orphan_hits(_t(spark, root, "hit_list_lines"), _t(spark, root, "manifest_lines"))


def topic_change_feed(spark: SparkSession, root: str, since: str = DEFAULT_AS_OF, until: str = DEFAULT_UNTIL) -> DataFrame:
    """Full texts of hit articles added, removed, moved or updated between two moments (UTC)."""
    changes = manifest.manifest_changes(_t(spark, root, "manifest_lines"), _utc(since), _utc(until))
    return changes.join(hits.counted_hits(_t(spark, root, "hit_list_lines")).select("pmid"), "pmid", "left_semi")


def pmid_recovery(spark: SparkSession, root: str) -> DataFrame:
    """Ids that file lists lack and the articles' own XML has, and the hits that regain their full text."""
    lines = _t(spark, root, "manifest_lines")
    recovered = mirror.recovered_pmids(lines, _t(spark, root, "archive_members"))
    return hits.regained_hits(recovered, _t(spark, root, "hit_list_lines"), lines)


def query_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Pairs of saved hit lists sharing articles, with Jaccard index."""
    return hits.query_overlap(_t(spark, root, "hit_list_lines"))


def identical_hit_sets(spark: SparkSession, root: str) -> DataFrame:
    """Groups of saved hit lists with exactly the same articles."""
    return hits.identical_hit_sets(_t(spark, root, "hit_list_lines"))


def approx_query_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct articles per saved hit list."""
    return hits.approx_query_hit_counts(_t(spark, root, "hit_list_lines"))


def approx_query_overlap(spark: SparkSession, root: str) -> DataFrame:
    """Strongly overlapping saved hit lists found by MinHash banding."""
    return similarity.similar_pairs(hits.hit_sets(_t(spark, root, "hit_list_lines")))


def query_hit_components(spark: SparkSession, root: str) -> DataFrame:
    """Connected clusters of saved hit lists linked by shared articles."""
    hs = hits.hit_sets(_t(spark, root, "hit_list_lines"))
    comp = similarity.connected_components(hs, "label", "pmid")
    members = hs.join(comp, "label")
    stats = members.groupBy("component").agg(
        F.count_distinct("label").alias("component_size"), F.count_distinct("pmid").alias("component_pmids")
    )
    return comp.join(stats, "component").select(
        "label", "component", F.col("component_size").cast("long"), F.col("component_pmids").cast("long")
    )


# --- vocabulary -----------------------------------------------------------------


def vocabulary_scan(spark: SparkSession, root: str) -> DataFrame:
    """Every disorder name with file and ordinal, before deduplication."""
    return vocabulary.vocabulary_scan(_t(spark, root, "disorder_files"))


def vocabulary_build(spark: SparkSession, root: str) -> DataFrame:
    """Deduplicated disorder names with search strings and slugs."""
    return _vocab(spark, root)


def conjunctive_rewrite(spark: SparkSession, root: str) -> DataFrame:
    """The all-words expression each query runs as."""
    return vocabulary.conjunctive_rewrite(_queries(spark, root).select("query"))


def slug_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Slugs shared by different queries."""
    return vocabulary.slug_collisions(_queries(spark, root))


# --- search -----------------------------------------------------------------------


def term_postings(spark: SparkSession, root: str) -> DataFrame:
    """``(term, pmid, tf)`` postings of the abstract corpus."""
    return search.term_postings(_t(spark, root, "abstracts"))


def term_document_frequency(spark: SparkSession, root: str) -> DataFrame:
    """Document and collection frequency of every corpus term."""
    return search.term_document_frequency(_t(spark, root, "abstracts"))


def frequent_terms_approx(spark: SparkSession, root: str) -> DataFrame:
    """The hundred terms in the most documents."""
    return search.frequent_terms(_t(spark, root, "abstracts"), 100)


def abstract_index(spark: SparkSession, root: str) -> SearchIndex:
    """The stored index of the abstracts, built by the first search and used by all later ones.

    It lies in the shared work folder under a name made from the state of the table's files.
    """
    state = input_state(spark, f"{root.rstrip('/')}/abstracts.parquet")
    index = SearchIndex(spark, f"{work_root(spark)}/abstract-index-{state}")
    if not index.segments:
        index.add(_t(spark, root, "abstracts"))
    return index


def local_search(spark: SparkSession, root: str) -> DataFrame:
    """Every vocabulary query against the abstracts, all words required."""
    return abstract_index(spark, root).search(search.all_words_clauses(_queries(spark, root)))


def search_index_refresh(spark: SparkSession, root: str) -> DataFrame:
    """Every vocabulary query against the abstracts as fetched article sets update them.

    A new index is built from the abstracts, and the fetched records are then added to it.
    """
    index = SearchIndex(spark, fresh_dir(spark, "search-index"))
    index.add(_t(spark, root, "abstracts"))
    index.add(fetched_records(article_first_seen(spark, root)))
    return index.search(search.all_words_clauses(_queries(spark, root)))


def search_any_of_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every vocabulary query against the abstracts, ``or`` words as alternatives."""
    return abstract_index(spark, root).search(search.any_of_clauses(_queries(spark, root)))


def query_hit_counts(spark: SparkSession, root: str) -> DataFrame:
    """Matching abstracts per vocabulary query, zeros included."""
    return search.query_hit_counts(_queries(spark, root), local_search(spark, root))


def _with_manifest(by_pmid: DataFrame, manifest_lines: DataFrame, cols: list[str]) -> DataFrame:
    current = manifest.current_manifest(manifest_lines)
    return by_pmid.join(current, "pmid", "left").select("pmid", "matched_queries", "n_queries", *cols)


TOPIC_COLUMNS = ["accession_id", "article_file", "article_path", "license", "last_updated", "manifest_path"]


def topic_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Flagship: search hits per article with its current, non-retracted manifest row."""
    found = local_search(spark, root)
    return _with_manifest(search.corpus_by_pmid(found), _t(spark, root, "manifest_lines"), TOPIC_COLUMNS)


def query_fulltext_coverage(spark: SparkSession, root: str) -> DataFrame:
    """Per query: hits with current full text, lost to retraction, or absent from the mirror."""
    q = _queries(spark, root)
    found = local_search(spark, root)
    latest = manifest.latest_lines(_t(spark, root, "manifest_lines"), columns=["retracted"]).filter(
        F.col("pmid").isNotNull()
    )
    j = found.join(latest.withColumn("_named", F.lit(True)), "pmid", "left")
    current = F.coalesce(F.col("retracted") == "no", F.lit(False))
    per_q = j.groupBy("query").agg(
        F.count(F.lit(1)).alias("hits"),
        F.count_if(current).alias("with_fulltext"),
        F.count_if(F.col("_named") & ~current).alias("retracted"),
        F.count_if(F.col("_named").isNull()).alias("absent"),
    )
    return q.select("query").distinct().join(per_q, "query", "left").select(
        "query", *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in
                   ["hits", "with_fulltext", "retracted", "absent"]]
    )


def query_year_trend(spark: SparkSession, root: str) -> DataFrame:
    """Matching articles per query and publication year, with those that have open full text and the total so far."""
    current = manifest.current_paths(_t(spark, root, "manifest_lines"))
    return search.hits_by_year(local_search(spark, root), _t(spark, root, "abstracts"), current)


# --- remote responses -------------------------------------------------------------


def coverage_report(spark: SparkSession, root: str) -> DataFrame:
    """Per saved response: hit count, status, rank, log value, least-covered mark."""
    return responses.coverage_report(_t(spark, root, "search_responses"))


def zero_hit_share(spark: SparkSession, root: str) -> DataFrame:
    """Responses with no hits, all responses and the percentage."""
    return responses.zero_hit_share(_t(spark, root, "search_responses"))


def least_covered_queries(spark: SparkSession, root: str) -> DataFrame:
    """The five saved responses with the fewest hits."""
    return responses.least_covered_queries(_t(spark, root, "search_responses"))


def hit_count_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of saved hit counts."""
    return responses.hit_count_quantiles(_t(spark, root, "search_responses"))


def _counted_queries(spark: SparkSession, root: str) -> DataFrame:
    return responses.attach_counts(_queries(spark, root), _t(spark, root, "search_responses"))


def api_search_prune(spark: SparkSession, root: str) -> DataFrame:
    """Queries surviving count-based pruning before the id fetch."""
    return responses.prune_queries(_counted_queries(spark, root))


def prune_flagged_only(spark: SparkSession, root: str) -> DataFrame:
    """Pruning that collapses only flagged queries with equal counts."""
    return responses.prune_queries(_counted_queries(spark, root), flagged_only=True)


def api_search_hits(spark: SparkSession, root: str) -> DataFrame:
    """Ids for each surviving query, honouring its or-alternatives."""
    survivors = responses.prune_queries(_counted_queries(spark, root))
    return abstract_index(spark, root).search(search.any_of_clauses(survivors))


API_TOPIC_COLUMNS = ["accession_id", "article_file", "article_path", "license", "manifest_path"]


def api_topic_corpus(spark: SparkSession, root: str) -> DataFrame:
    """Remote-search branch end to end: prune, match with alternatives, attach the manifest."""
    found = api_search_hits(spark, root)
    return _with_manifest(search.corpus_by_pmid(found), _t(spark, root, "manifest_lines"), API_TOPIC_COLUMNS)


def response_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Queries without a saved response and responses of no current query."""
    return responses.response_gaps(_queries(spark, root), _t(spark, root, "search_responses"))


def new_literature_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Articles that each query found or lost since its previous complete search run, with their full text's path."""
    changed = responses.run_changes(_t(spark, root, "search_runs"))
    return changed.join(manifest.current_paths(_t(spark, root, "manifest_lines")), "pmid", "left").select(
        "query", "run_at", "pmid", "change", "previous_run_at", "article_path"
    )


def count_list_mismatch(spark: SparkSession, root: str) -> DataFrame:
    """Saved counts that disagree with the saved id lists."""
    lines = _t(spark, root, "hit_list_lines")
    c = hits.classify_lines(lines)
    listed = c.groupBy("label").agg(F.count_distinct("pmid").alias("listed"))
    return responses.count_list_mismatch(_t(spark, root, "search_responses"), listed)


# --- article sets -----------------------------------------------------------------


def _parsed_sets(spark: SparkSession, root: str) -> DataFrame:
    return compaction.parse_sets(_t(spark, root, "article_sets"))


def set_membership(spark: SparkSession, root: str) -> DataFrame:
    """Every occurrence of an article in a well-formed set."""
    return compaction.set_membership(_parsed_sets(spark, root))


def malformed_set_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Fetched sets that do not parse."""
    return compaction.malformed_sets(_parsed_sets(spark, root))


def article_first_seen(spark: SparkSession, root: str) -> DataFrame:
    """One record per article from the smallest set holding it."""
    return compaction.article_first_seen(_parsed_sets(spark, root))


def article_version_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Articles whose fetched copies differ."""
    return compaction.article_version_conflicts(_parsed_sets(spark, root))


def unprocessed_sets(spark: SparkSession, root: str) -> DataFrame:
    """Sets still to compact, in handling order."""
    processed = compaction.processed_set_names(_t(spark, root, "local_files"))
    return compaction.unprocessed_sets(_t(spark, root, "article_sets"), processed)


def compact_article_sets(spark: SparkSession, root: str) -> DataFrame:
    """New articles stored by one compaction pass."""
    files = _t(spark, root, "local_files")
    out = compaction.compact(
        _t(spark, root, "article_sets"), compaction.processed_set_names(files), compaction.stored_pmids(files)
    )
    return out["articles"]


# --- mirror -----------------------------------------------------------------------


def missing_baselines(spark: SparkSession, root: str) -> DataFrame:
    """Remote baseline file lists the local mirror lacks."""
    return mirror.missing_baselines(_t(spark, root, "mirror_listings"), _t(spark, root, "local_files"))


def missing_increments(spark: SparkSession, root: str) -> DataFrame:
    """Remote daily dates the local mirror lacks."""
    return mirror.missing_increments(_t(spark, root, "mirror_listings"), _t(spark, root, "local_files"))


def mirror_sync_plan(spark: SparkSession, root: str) -> DataFrame:
    """Load, keep or drop per group and file list."""
    return mirror.sync_plan(_t(spark, root, "mirror_listings"), _t(spark, root, "local_files"))


def mirror_sync_apply(spark: SparkSession, root: str) -> DataFrame:
    """Carry out the sync plan in a new store, and report each package the mirror then holds."""
    members = _t(spark, root, "archive_members")
    store = MirrorStore(spark, fresh_dir(spark, "mirror"))
    store.adopt(_t(spark, root, "local_files"), members)
    return store.holdings(store.sync(_t(spark, root, "mirror_listings"), members))


def archive_unpack(spark: SparkSession, root: str) -> DataFrame:
    """Newest copy of every article file over the unpacked daily packages."""
    return mirror.archive_unpack(_t(spark, root, "archive_members"))


def article_file_changes(spark: SparkSession, root: str) -> DataFrame:
    """Article files that each daily package added or changed, with their content."""
    return mirror.file_changes(_t(spark, root, "archive_members"))


def package_audit(spark: SparkSession, root: str) -> DataFrame:
    """Every daily package against its file list: paths missing, unlisted or in conflict."""
    return mirror.package_audit(mirror.package_paths(_t(spark, root, "manifest_lines"), _t(spark, root, "archive_members")))


def retired_article_files(spark: SparkSession, root: str) -> DataFrame:
    """Unpacked article files that are retracted, in another licence group by now, or never listed."""
    return mirror.retired_files(_t(spark, root, "manifest_lines"), _t(spark, root, "archive_members"))


def archive_member_quarantine(spark: SparkSession, root: str) -> DataFrame:
    """Unpacked members that are not usable article files."""
    return mirror.member_quarantine(_t(spark, root, "archive_members"))


def collect_articles(spark: SparkSession, root: str) -> DataFrame:
    """Full text of every current article the merged hit table points to."""
    merged = hits.merge_hit_lists(_t(spark, root, "hit_list_lines"), _t(spark, root, "manifest_lines"))
    return mirror.collect_articles(merged, _t(spark, root, "archive_members"))
