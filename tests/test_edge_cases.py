"""Hand-made edge cases of the manifest fold, pruning, hit lists, mirror plan and compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from litmill.operators import compaction, hits, manifest, mirror, responses

LINE = ("manifest_path string, line_no long, article_file string, article_citation string, accession_id string, "
        "last_updated timestamp, pmid long, license string, retracted string, landed_at timestamp")
T0 = datetime(2026, 1, 1)


def path(grp: str, day: str | None = None) -> str:
    name = f"oa_{grp}_xml.incr.{day}.filelist.csv" if day else f"oa_{grp}_xml.PMC001xxxxxx.baseline.2025-12-16.filelist.csv"
    return f"/m/oa_{grp}/xml/{name}"


def lines(spark, rows):
    return spark.createDataFrame(
        [(p, n, f"PMC0/{pmid}.xml", None, "PMC", T0, pmid, "CC", flag, T0) for p, n, pmid, flag in rows], LINE
    )


def test_path_order_and_chronological_order(spark):
    df = lines(spark, [(path("other", "2026-01-02"), 1, 7, "no"), (path("comm", "2026-01-09"), 1, 7, "no")])
    assert manifest.current_manifest(df).first()["manifest_path"] == path("other", "2026-01-02")
    assert manifest.current_manifest(df, "chronological").first()["manifest_path"] == path("comm", "2026-01-09")


def test_later_line_in_file_and_retraction_flags(spark):
    p = path("comm", "2026-01-02")
    df = lines(spark, [
        (p, 1, 1, "no"), (p, 2, 1, "yes"),
        (p, 3, 2, "yes"), (p, 4, 2, "no"),
        (p, 5, 3, None), (p, 6, 4, "No"),
        (p, 7, None, "no"), (p, 8, None, "no"), (p, 9, None, "no"),
    ])
    got = {r["pmid"]: r["line_no"] for r in manifest.current_manifest(df).collect()}
    assert got == {2: 4, None: 9}


def test_no_daily_lists_gives_baseline(spark):
    df = lines(spark, [(path("comm"), 1, 5, "no")])
    assert manifest.current_manifest(df).count() == 1


def test_merge_keeps_hits_without_manifest(spark):
    hl = spark.createDataFrame(
        [("csv/b.csv", 1, "PMID"), ("csv/b.csv", 2, " 9\r"), ("csv/a.csv", 1, "PMID"), ("csv/a.csv", 2, "9"),
         ("csv/a.csv", 3, "x"), ("csv/_A or B_ x.csv", 1, "PMID"), ("csv/_A or B_ x.csv", 2, "9")],
        "file_name string, line_no long, line string",
    )
    merged = hits.merge_hit_lists(hl, lines(spark, [(path("comm"), 1, 5, "no")])).collect()
    assert len(merged) == 1
    assert merged[0]["matched_queries"] == "csv/_A or B_ x.csv|csv/a.csv|csv/b.csv"
    assert merged[0]["manifest_path"] is None
    labels = {r["label"] for r in hits.hit_list_scan(hl).collect()}
    assert labels == {"a", "b", "_A or B_ x"}


def test_pruning_rules(spark):
    counted = spark.createDataFrame(
        [("x syndrome", "s1", 7, True), ("y syndrome", "s2", 7, True), ("p", "s3", 7, False), ("q", "s4", 7, False),
         ("zero", "s5", 0, False)],
        "query string, slug string, hit_count long, flagged boolean",
    )
    assert sorted(r["query"] for r in responses.prune_queries(counted).collect()) == ["p", "x syndrome"]
    kept = sorted(r["query"] for r in responses.prune_queries(counted, flagged_only=True).collect())
    assert kept == ["p", "q", "x syndrome"]


def test_stale_group_reloads_everything(spark):
    html = ('<a href="oa_g1_xml.S1.baseline.2025-12-16.filelist.csv">oa_g1_xml.S1.baseline.2025-12-16.filelist.csv</a>'
            '<a href="oa_g1_xml.S2.baseline.2025-12-16.filelist.csv">x</a> '
            '<a href="oa_g1_xml.incr.2026-01-01.filelist.csv">oa_g1_xml.incr.2026-01-01.filelist.csv</a>\n'
            '<a href="oa_g2_xml.incr.2026-01-01.filelist.csv">y</a><a href="oa_g2_xml.incr.2026-01-02.filelist.csv">z</a>'
            '<a href="oa_g2_xml.incr.2026-01-03.filelist.csv">z</a><a href="oa_g2_xml.incr.2026-01-03.tar.gz">t</a>')
    listings = spark.createDataFrame([("g1", T0, html), ("g2", T0, html)], "grp string, fetched_at timestamp, html string")
    local = spark.createDataFrame(
        [("/m/oa_g1/xml/oa_g1_xml.S1.baseline.2025-12-16.filelist.csv", 1, T0),
         ("/m/oa_g1/xml/oa_g1_xml.incr.2026-01-01.filelist.csv", 1, T0),
         ("/m/oa_g2/xml/oa_g2_xml.incr.2026-01-01.filelist.csv", 1, T0),
         ("/m/oa_g2/xml/oa_g2_xml.incr.2026-01-03.filelist.csv", 1, T0)],
        "path string, size_bytes long, modified_at timestamp",
    )
    plan = {(r["grp"], r["filelist_name"]): r["action"] for r in mirror.sync_plan(listings, local).collect()}
    assert plan[("g1", "oa_g1_xml.S1.baseline.2025-12-16.filelist.csv")] == "load"
    assert plan[("g1", "oa_g1_xml.S2.baseline.2025-12-16.filelist.csv")] == "load"
    assert plan[("g1", "oa_g1_xml.incr.2026-01-01.filelist.csv")] == "load"
    assert plan[("g2", "oa_g2_xml.incr.2026-01-01.filelist.csv")] == "keep"
    assert plan[("g2", "oa_g2_xml.incr.2026-01-02.filelist.csv")] == "load"
    gaps = [(r["grp"], str(r["package_date"])) for r in mirror.missing_increments(listings, local).collect()]
    assert gaps == [("g2", "2026-01-02")]


def art(pmid: int, body: str) -> str:
    return f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID><B>{body}</B></MedlineCitation></PubmedArticle>"


def test_compaction_small_set_wins_and_state_is_respected(spark):
    sets = spark.createDataFrame(
        [("small", 10, f"<PubmedArticleSet>{art(1, 'small')}</PubmedArticleSet>"),
         ("large", 99, f"<PubmedArticleSet>{art(1, 'large')}{art(2, 'two')}{art(3, 'old')}</PubmedArticleSet>"),
         ("done", 5, f"<PubmedArticleSet>{art(4, 'skip')}</PubmedArticleSet>"),
         ("empty", 1, "<PubmedArticleSet></PubmedArticleSet>"),
         ("cut", 2, f"<PubmedArticleSet>{art(5, 'cut')}"),
         ("amp", 3, f"<PubmedArticleSet>{art(6, 'a & b')}</PubmedArticleSet>"),
         ("tail", 4, f"<PubmedArticleSet>{art(7, 'ok')}</PubmedArticleSet>trailing")],
        "set_name string, set_bytes long, xml string",
    )
    processed = spark.createDataFrame([("done",)], "set_name string")
    stored = spark.createDataFrame([(3,)], "pmid long")
    out = compaction.compact(sets, processed, stored)
    arts = {r["pmid"]: (r["set_name"], r["article_xml"]) for r in out["articles"].collect()}
    assert arts == {1: ("small", art(1, "small")), 2: ("large", art(2, "two"))}
    assert sorted((r["set_name"], r["pmid"]) for r in out["memberships"].collect()) == [
        ("large", 1), ("large", 2), ("large", 3), ("small", 1)]
    assert sorted(r["set_name"] for r in out["rejects"].collect()) == ["amp", "cut", "tail"]
    assert sorted(r["set_name"] for r in out["processed"].collect()) == ["empty", "large", "small"]


def test_unprocessed_order(spark):
    sets = spark.createDataFrame([("b", 5, ""), ("a", 5, ""), ("c", 1, ""), ("d", 9, "")],
                                 "set_name string, set_bytes long, xml string")
    files = spark.createDataFrame([("/w/csv/d.csv", 1, T0)], "path string, size_bytes long, modified_at timestamp")
    got = [(r["set_name"], r["handle_order"]) for r in
           compaction.unprocessed_sets(sets, compaction.processed_set_names(files)).orderBy("handle_order").collect()]
    assert got == [("c", 1), ("a", 2), ("b", 3)]


def test_response_statuses_and_rank(spark):
    rs = spark.createDataFrame(
        [("esearch/a.xml", "<r><Count>3</Count></r>"), ("esearch/b.xml", "<r><Count/></r>"),
         ("esearch/c.xml", "<r/>"), ("esearch/d.xml", "<r><Count>x</Count></r>"), ("esearch/e.xml", "<r><Count>3")],
        "file_name string, xml string",
    )
    rep = {r["label"]: (r["hit_count"], r["status"], r["rank"], r["least_covered"])
           for r in responses.coverage_report(rs).collect()}
    assert rep["a"] == (3, "ok", 1, True)
    assert {rep[k][1] for k in "bcde"} == {"empty_count", "missing_count", "non_numeric", "malformed"}
    assert [rep[k][2] for k in "bcde"] == [2, 3, 4, 5]
    share = responses.zero_hit_share(rs).first()
    assert (share["zero_hit_queries"], share["total_queries"], share["zero_hit_pct"]) == (4, 5, 80.0)


def test_plan_applied_leaves_nothing_to_load(spark):
    from support import data_dir
    from litmill.sources.tables import read_table

    root = str(data_dir() / "sf0.01")
    listings, local = read_table(spark, root, "mirror_listings"), read_table(spark, root, "local_files")
    plan = mirror.sync_plan(listings, local)
    assert plan.filter(F.col("action") == "load").count() > 0
    after = mirror.apply_plan(plan, local, "/mirror/pmc_oa")
    replan = mirror.sync_plan(listings, after)
    assert replan.filter(F.col("action") == "load").count() == 0
    assert replan.filter(F.col("action") == "drop").count() == 0


def test_smallest_set_wins_when_sets_are_large(spark):
    def article(pmid: int, text: str) -> str:
        return f"<PubmedArticle><MedlineCitation><PMID>{pmid}</PMID></MedlineCitation>{text}</PubmedArticle>"

    large = "x" * 5_000_000
    rows = [(name, size, f"<PubmedArticleSet>{''.join(articles)}</PubmedArticleSet>") for name, size, articles in (
        ("a", 3, [article(1, large), article(2, "a")]), ("b", 2, [article(1, "b"), article(3, large)]), ("c", 1, [article(3, "c")]),
    )]
    parsed = compaction.parse_sets(spark.createDataFrame(rows, "set_name string, set_bytes long, xml string").coalesce(1))
    got = {(r["pmid"], r["set_name"], r["n_sets"]) for r in compaction.article_first_seen(parsed).collect()}
    assert got == {(1, "b", 2), (2, "a", 1), (3, "c", 2)}
