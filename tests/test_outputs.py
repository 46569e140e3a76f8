"""Files written from the tables read back to the same rows, and jobs leave what they promise."""

from __future__ import annotations

import pytest
from support import data_dir
from pyspark.sql import functions as F

from litmill.operators import compaction
from litmill.plans import jobs, outputs
from litmill.sources import files
from litmill.sources.tables import read_table


@pytest.fixture(scope="module")
def root():
    return str(data_dir() / "sf0.001")


def same(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_file_lists_are_aligned_by_name(spark, tmp_path):
    folder = tmp_path / "oa_comm" / "xml"
    folder.mkdir(parents=True)
    # Two made-up lists with their columns in different order.
    (folder / "a b.csv").write_text('Article File,PMID,Retracted,Article Citation\nP/1.xml,11,no,"One, ""two"""\nP/2.xml,x,yes,\n')
    (folder / "c+d.csv").write_text("PMID,Article File\n13,P/3.xml\n")
    rows = files.read_file_lists(spark, str(folder)).orderBy("manifest_path", "line_no").collect()
    assert [(r.manifest_path, r.article_file, r.pmid, r.retracted, r.article_citation) for r in rows] == [
        (f"{folder}/a b.csv", "P/1.xml", 11, "no", 'One, "two"'),
        (f"{folder}/a b.csv", "P/2.xml", None, "yes", None),
        (f"{folder}/c+d.csv", "P/3.xml", 13, None, None),
    ]


def test_hit_lists_and_queries_from_files(spark, root, tmp_path):
    (tmp_path / "lists").mkdir()
    (tmp_path / "lists" / "rare thing.csv").write_text("PMID\n5\n 7\r\n\n9\n")
    (tmp_path / "lists" / "_a or b_.csv").write_text("ids,note\n6,x\n")
    lines = files.read_hit_lists(spark, str(tmp_path / "lists")).orderBy("file_name", "line_no").collect()
    assert [tuple(r) for r in lines] == [("_a or b_.csv", 1, "ids"), ("_a or b_.csv", 2, "6")] + [
        ("rare thing.csv", i + 1, x) for i, x in enumerate(["PMID", "5", " 7", "", "9"])]

    (tmp_path / "set é.1.xml").write_text("<PubmedArticleSet/>")
    assert [tuple(r) for r in files.read_article_sets(spark, str(tmp_path / "*.xml")).collect()] == [("set é.1", 19, "<PubmedArticleSet/>")]
    assert [tuple(r) for r in files.read_responses(spark, str(tmp_path / "*.xml")).collect()] == [("esearch/set é.1.xml", "<PubmedArticleSet/>")]

    outputs.run_vocabulary(read_table(spark, root, "disorder_files"), str(tmp_path))
    queries = files.read_queries(spark, str(tmp_path / "queries_csv"))
    assert same(queries, jobs.vocabulary_build(spark, root).select("query", "slug").distinct())
    assert spark.read.parquet(str(tmp_path / "malformed_files")).count() == 1

    counts = outputs.run_search(read_table(spark, root, "abstracts"), queries, str(tmp_path))
    assert same(counts, jobs.query_hit_counts(spark, root))


def test_merge_from_files_by_hand(spark, tmp_path):
    lists, mirror = tmp_path / "work/csv", tmp_path / "mirror/oa_comm/xml"
    lists.mkdir(parents=True)
    mirror.mkdir(parents=True)
    # Made-up files: columns in another order, quoted line breaks, a retraction, a list that Spark takes for hidden.
    (mirror / "oa_comm_xml.PMC0.baseline.2025-12-16.filelist.csv").write_text(
        'Article File,PMID,Retracted,Article Citation\nP/1.xml,11,no,"One,\n ""two"" \r é"\nP/2.xml,12,no,\nP/3.xml,13,no,x\n')
    (mirror / "oa_comm_xml.incr.2026-01-01.filelist.csv").write_text("PMID,Retracted,Article File\n12,yes,P/2.xml\n13,no,Q/3.xml\n")
    (lists / "_a or b_.csv").write_text("PMID\n11\n 13\r\nx\n")
    (lists / "c.csv").write_text("ids,note\n11,12\n12,\n")

    def merge(out):
        got = outputs.merge_files(spark, str(tmp_path / "mirror"), str(tmp_path / "work"), str(tmp_path / out), known_as="/m")
        return {r["pmid"]: (r["matched_queries"], r["article_citation"], r["article_path"]) for r in got.collect()}

    assert merge("out") == {
        11: ("csv/_a or b_.csv|csv/c.csv", 'One,\n "two" \r é', "/m/oa_comm/xml/P/1.xml"),
        12: ("csv/c.csv", None, None), 13: ("csv/_a or b_.csv", None, "/m/oa_comm/xml/Q/3.xml")}
    (lists / "damaged list.csv").write_bytes(b"PMID\n\xff\n")
    with pytest.raises(Exception, match="damaged list.csv is not a valid UTF-8"):
        merge("again")


def test_merge_leaves_tables_csv_and_counts(spark, root, tmp_path):
    counts = outputs.run_merge(read_table(spark, root, "hit_list_lines"), read_table(spark, root, "manifest_lines"), str(tmp_path))
    merged = jobs.merge_hit_lists(spark, root)
    assert counts["merged"] == (merged.count(), merged.agg(F.max("pmid")).first()[0])
    assert same(spark.read.parquet(str(tmp_path / "merged")), merged)
    written = spark.read.option("header", True).option("escape", '"').option("multiLine", True).csv(str(tmp_path / "merged_csv"))
    assert written.columns == merged.columns and written.count() == merged.count()

    texts = outputs.run_collect(merged, read_table(spark, root, "archive_members"), str(tmp_path))
    missing = spark.read.parquet(str(tmp_path / "missing_articles"))
    assert texts.count() + missing.count() == merged.filter("article_path is not null").count()


def test_compaction_leaves_nothing_to_do(spark, root, tmp_path):
    sets, local = read_table(spark, root, "article_sets"), read_table(spark, root, "local_files")
    done, stored = compaction.processed_set_names(local), compaction.stored_pmids(local)
    first = outputs.run_compaction(sets, done, stored, str(tmp_path / "1"))
    assert same(first["articles"], jobs.compact_article_sets(spark, root)) and not first["memberships"].isEmpty()
    again = outputs.run_compaction(
        sets, done.union(first["processed"]), stored.union(first["articles"].select("pmid")), str(tmp_path / "2")
    )
    assert again["articles"].isEmpty() and again["processed"].isEmpty() and same(again["rejects"], first["rejects"])


def test_usable_copies_stay_beside_bad_ones(spark, tmp_path):
    rows = [("a", "1.xml", "<article/>"), ("a", "1.xml", ""), ("a", "1.xml", "<article>"), ("a", "2.xml", "<other/>"), ("a", "3.txt", "<article/>"), ("b", "1.xml", "<article/>")]
    members = spark.createDataFrame([(a, p, len(c), c) for a, p, c in rows], "archive_name string, member_path string, member_bytes long, content string")
    bad = outputs.run_quarantine(members, str(tmp_path))
    assert sorted((r["member_path"], r["reason"]) for r in bad.collect()) == [("1.xml", "empty"), ("1.xml", "malformed"), ("2.xml", "not_article"), ("3.txt", "not_xml_name")]
    assert sorted(r["archive_name"] for r in spark.read.parquet(f"{tmp_path}/usable_members").collect()) == ["a", "b"]
