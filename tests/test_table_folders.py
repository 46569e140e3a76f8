"""Jobs that follow a table as it grows read it whole, be it one file or a folder of files.

All rows are made up for the test.
"""

from __future__ import annotations

from datetime import datetime

import pytest

from litmill.plans import streams

DAY = datetime(2026, 1, 2)
LIST = "/mirror/pmc_oa/oa_comm/xml/oa_comm_xml.incr.2026-01-02.filelist.csv"
BASELINE = "/mirror/pmc_oa/oa_comm/xml/oa_comm_xml.PMC000xxxxxx.baseline.2025-12-16.filelist.csv"
LISTING = "<pre>" + "".join(f'<a href="{p.rsplit("/")[-1]}">{p.rsplit("/")[-1]}</a>   2026-01-02 09:01  1M\n' for p in (BASELINE, LIST)) + "</pre>"
PACKAGES = [f"oa_comm_xml.incr.2026-01-0{day}.tar.gz" for day in (2, 3)]
VOCABULARY = "<R><DisorderList><Disorder><Name>Red fever</Name></Disorder></DisorderList></R>"


def _set(pmid: int) -> str:
    return f"<PubmedArticleSet><PubmedArticle><MedlineCitation><PMID>{pmid}</PMID></MedlineCitation></PubmedArticle></PubmedArticleSet>"


TABLES = {
    "manifest_lines": (
        "manifest_path string, line_no long, article_file string, article_citation string, accession_id string, "
        "last_updated timestamp, pmid long, license string, retracted string, landed_at timestamp",
        [(LIST, n, f"PMC0/{pmid}.xml", None, f"PMC{pmid}", DAY, pmid, "CC", flag, DAY) for n, pmid, flag in ((1, 1, "no"), (2, 2, "no"), (3, 2, "yes"))],
    ),
    "hit_list_lines": ("file_name string, line_no long, line string", [("csv/red fever.csv", n, line) for n, line in enumerate(("PMID", "1", "2"), 1)]),
    "abstracts": (
        "pmid long, title string, abstract string, journal string, pub_year int, lang string",
        [(1, "Red fever", "", "J", 2020, "en"), (2, "Fever", "red skin", "J", 2021, "en"), (3, "Fever", "", "J", 2021, "en")],
    ),
    "archive_members": (
        "archive_name string, member_path string, member_bytes long, modified_at timestamp, content string",
        [(PACKAGES[0], "PMC0/1.xml", 10, DAY, "<article/>"), (PACKAGES[0], "PMC0/2.xml", 10, DAY, "<article/>"),
         (PACKAGES[1], "PMC0/2.xml", 22, DAY, "<article>new</article>")],
    ),
    "article_sets": ("set_name string, set_bytes long, xml string", [("a", 1, _set(7)), ("b", 2, _set(8))]),
    "disorder_files": ("file_name string, xml string", [("vocabulary/a.xml", VOCABULARY), ("vocabulary/b.xml", VOCABULARY)]),
    "mirror_listings": ("grp string, fetched_at timestamp, html string", [("comm", DAY, LISTING), ("other", DAY, "<html></html>")]),
    "local_files": ("path string, size_bytes long, modified_at timestamp", [(LIST, 1, DAY), (BASELINE, 1, DAY)]),
}

# What to look at in each row of a job's result, and what that is over all rows.
RESULTS = {
    "corpus_refresh_run": (lambda r: (r["pmid"], r["accession_id"]), {(1, "PMC1"), (2, None)}),
    "daily_refresh": (lambda r: (r["pmid"], r["accession_id"]), {(1, "PMC1"), (2, None)}),
    "manifest_stream_ingest": (lambda r: (r["line_no"], r["pmid"]), {(1, 1), (2, 2), (3, 2)}),
    "stream_archive_unpack": (lambda r: (r["member_path"], r["content"]), {("PMC0/1.xml", "<article/>"), ("PMC0/2.xml", "<article>new</article>")}),
    "stream_current_manifest": (lambda r: (r["pmid"], r["accession_id"]), {(1, "PMC1")}),
    "stream_hit_counts": (lambda r: (r["hits"], r["lines"]), {(2, 2)}),
    "stream_new_abstract_matches": (lambda r: (r["query"], r["pmid"]), {("Red fever", 1), ("Red fever", 2)}),
    "stream_set_compaction": (lambda r: (r["pmid"], r["set_name"]), {(7, "a"), (8, "b")}),
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("tables")
    for name, (schema, rows) in TABLES.items():
        for row in rows:
            spark.createDataFrame([row], schema).coalesce(1).write.mode("append").parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", RESULTS)
def test_table_of_several_files_is_read_whole(spark, folder, job):
    seen, expected = RESULTS[job]
    rows = getattr(streams, job)(spark, folder).collect()
    assert len(rows) == len(expected)
    assert {seen(r) for r in rows} == expected
