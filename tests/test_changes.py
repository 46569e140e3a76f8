"""Change feeds and recovered ids, on small tables made up for the test and against plain Python."""

from __future__ import annotations

import xml.etree.ElementTree as ElementTree
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from litmill.functions import xml
from litmill.operators import hits, manifest, mirror, responses
from litmill.plans import jobs, outputs
from litmill.sources.tables import read_table

from support import data_dir, spark_rows


def test_changes_lead_from_one_state_to_the_other(spark):
    root = str(data_dir() / "sf0.01")
    topic = {r.pmid for r in hits.counted_hits(read_table(spark, root, "hit_list_lines")).select("pmid").distinct().collect()}

    def state(moment: str) -> dict:
        return {r.pmid: r.article_path for r in jobs.manifest_as_of(spark, root, moment).collect() if r.pmid in topic}

    old, new = "2025-12-20 00:00:00", "2026-01-10 00:00:00"
    for since, until in ((old, new), (new, old)):
        now = state(since)
        for row in jobs.topic_change_feed(spark, root, since, until).collect():
            assert now.get(row.pmid) == row.old_path
            assert (row.change == "added") == (row.pmid not in now)
            if row.change == "removed":
                del now[row.pmid]
            else:
                now[row.pmid] = row.new_path
        assert now == state(until)
    assert jobs.topic_change_feed(spark, root, old, old).count() == 0


def test_late_package_touches_only_its_files(spark):
    members = read_table(spark, str(data_dir() / "sf0.01"), "archive_members")
    late = F.col("archive_name").contains("2025-12-2")
    landed, earlier = members.filter(late), members.filter(~late)
    touched = mirror.with_package_keys(landed).select("grp", "member_path").distinct()
    changed = mirror.landed_changes(landed, earlier)
    assert changed.join(touched, ["grp", "member_path"], "left_anti").count() == 0
    kept = mirror.file_changes(earlier).join(touched, ["grp", "member_path"], "left_anti")
    assert spark_rows(kept.select(changed.columns).union(changed))[1] == spark_rows(mirror.file_changes(members))[1]


def _response(count: str) -> str:
    return f"<eSearchResult><Count>{count}</Count></eSearchResult>"


def test_failed_fetches_are_not_lost_articles(spark):
    day = [datetime(2026, 1, n) for n in range(1, 7)]
    rows = [
        ("a", day[0], _response("2"), [1, 2]),
        ("a", day[1], _response("2"), None),
        ("a", day[2], _response("3"), [1, 2]),  # cut short
        ("a", day[3], _response(" 2 "), [2, 3, 3, None]),
        ("a", day[4], _response("0"), []),
        ("a", day[5], _response("1"), [3]),
        ("A", day[5], _response("1"), [9]),
        ("b", day[0], "<eSearchResult><Count>1</Count>", [5]),
        ("b", day[1], _response("1"), [5]),
    ]
    runs = spark.createDataFrame(rows, "query string, run_at timestamp, xml string, hit_ids array<long>")
    got = {(r.query, r.run_at.day, r.pmid, r.change, r.previous_run_at.day) for r in responses.run_changes(runs).collect()}
    assert got == {
        ("a", 4, 3, "found", 1), ("a", 4, 1, "lost", 1),
        ("a", 5, 2, "lost", 4), ("a", 5, 3, "lost", 4), ("a", 6, 3, "found", 5),
    }
    assert responses.run_changes(runs.limit(0)).count() == 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_alerts_match_lists_compared_in_python(spark, folder):
    root = str(data_dir() / folder)
    lists: dict = {}
    for r in read_table(spark, root, "search_runs").collect():
        try:
            count = int(ElementTree.fromstring(r.xml or "").find("Count").text)
        except (ElementTree.ParseError, AttributeError, TypeError, ValueError):
            continue
        if r.hit_ids is not None and len(ids := {i for i in r.hit_ids if i is not None}) == count:
            lists.setdefault(r.query, {}).setdefault(r.run_at, set()).update(ids)
    path = {r.pmid: r.article_path for r in jobs.current_manifest(spark, root).select("pmid", "article_path").collect()}
    want = set()
    for query, runs in lists.items():
        times = sorted(runs)
        for before, now in zip(times, times[1:]):
            for pmid in runs[before] ^ runs[now]:
                want.add((query, now, pmid, "found" if pmid in runs[now] else "lost", before, path.get(pmid)))
    got = [tuple(r) for r in jobs.new_literature_alerts(spark, root).collect()]
    assert want and len(got) == len(want) and set(got) == want


def _article(*ids: str) -> str:
    found = "".join(f'<article-id pub-id-type="pmid">{i}</article-id>' for i in ids)
    return f'<article><front><article-meta><article-id pub-id-type="doi">7</article-id>{found}</article-meta></front></article>'


@pytest.mark.parametrize("doc, pmid", [
    (_article(" 12 "), 12), (_article("x", "0", "-3", "5", "6"), 5), (_article(), None), (_article("1") + "<", None),
    (_article("4").replace("article>", "book>"), None), ("", None), (None, None),
    (_article("4").replace("front>", "back>"), None), ('<?xml version="1.0" encoding="UTF-16"?>' + _article("8"), 8),
])
def test_pmid_of_an_article(doc, pmid):
    assert xml.article_pmid(doc) == pmid


def test_recovered_ids_never_undo_a_retraction(spark):
    at, name = datetime(2026, 1, 1), "/m/oa_comm/xml/oa_comm_xml.incr.2026-01-0{}.filelist.csv"
    rows = [
        (name.format(1), 1, "f/1.xml", "PMC1", None, "no"), (name.format(1), 2, "f/2.xml", "PMC2", 0, "no"),
        (name.format(1), 3, "f/3.xml", "PMC3", 0, "no"), (name.format(2), 1, "f/3.xml", "PMC3", 0, "yes"),
        (name.format(1), 4, "f/4.xml", "PMC4", None, "no"), (name.format(2), 2, "f/9.xml", "PMC9", 22, "yes"),
        (name.format(1), 5, "f/5.xml", "PMC5", 0, "no"), (name.format(2), 5, "f/5.xml", "PMC5", 55, "no"),
    ]
    lines = spark.createDataFrame(rows, "manifest_path string, line_no long, article_file string, accession_id string, pmid long, retracted string")
    package = "oa_comm_xml.incr.2026-01-0{}.tar.gz"
    files = [(package.format(1), f"f/{n}.xml", _article(str(11 * n))) for n in (1, 2, 3, 5)]
    files += [(package.format(1), "f/4.xml", _article("44")), (package.format(2), "f/4.xml", "<article>")]
    members = spark.createDataFrame(files, "archive_name string, member_path string, content string").select(
        "*", F.length("content").cast("long").alias("member_bytes"), F.lit(at).alias("modified_at")
    )
    lists = spark.createDataFrame([("csv/q.csv", 1, "PMID"), ("csv/q.csv", 2, "11"), ("csv/q.csv", 3, "22")], "file_name string, line_no long, line string")
    got = hits.regained_hits(mirror.recovered_pmids(lines, members), lists, lines)
    assert sorted(tuple(r) for r in got.collect()) == [
        ("comm", "f/1.xml", "PMC1", 11, True, True), ("comm", "f/2.xml", "PMC2", 22, True, False),
    ]


def test_recovered_ids_of_a_whole_mirror(spark):
    root = str(data_dir() / "sf0.01")
    last: dict = {}
    for r in manifest.with_lineage(read_table(spark, root, "manifest_lines")).collect():
        key = (r.kind_rank, r.manifest_path, r.line_no)
        if (r.grp, r.article_file) not in last or key > last[r.grp, r.article_file][0]:
            last[r.grp, r.article_file] = (key, r)
    want = {}
    for r in jobs.archive_unpack(spark, root).collect():
        line = last.get((r.grp, r.member_path), (None, None))[1]
        if line and not line.pmid and line.retracted == "no" and (pmid := xml.article_pmid(r.content)):
            want[r.grp, r.member_path] = pmid
    got = jobs.pmid_recovery(spark, root).collect()
    assert want and len(got) == len(want) and {(r.grp, r.article_file): r.pmid for r in got} == want


def test_package_audit_leaves_the_paths_that_differ(spark, tmp_path):
    root = str(data_dir() / "sf0.01")
    audit = outputs.run_package_audit(read_table(spark, root, "manifest_lines"), read_table(spark, root, "archive_members"), str(tmp_path))
    total = audit.agg(F.sum("missing"), F.sum("unlisted")).first()
    assert tuple(total) == tuple(spark.read.parquet(f"{tmp_path}/{t}").count() for t in ("missing", "unlisted"))
    assert audit.filter("listed - missing != delivered - unlisted").count() == 0
