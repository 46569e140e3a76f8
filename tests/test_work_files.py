"""Work folders, query lists and yearly counts, on files made up for the test and against plain Python."""

from __future__ import annotations

from collections import Counter

from litmill.operators import search
from litmill.operators.search_index import SearchIndex
from litmill.plans import jobs, outputs
from litmill.sources import files
from litmill.sources.tables import read_table

from support import data_dir

# Documents made up for the test: name, content, kind and records (None if malformed).
WORK_FILES = [
    ("esearch/_a b.xml", b"<r><Count>2</Count><IdList><Id>1</Id><Id>2</Id></IdList><Id>3</Id></r>", "response", 2),
    ("esearch/.hidden.xml", b"<r/>", "response", 0),
    ("esearch/empty.xml", b"", "response", None),
    ("esearch/latin.xml", b"<r>\xe9</r>", "response", None),
    ("efetch/PubmedArticleSet/\u00fc%20.1.xml", b"<s><PubmedArticle/><x><PubmedArticle/></x><PubmedArticle/></s>", "article_set", 2),
    ("efetch/PubmedArticleSet/cut.2.xml", b"<s><PubmedArticle/>", "article_set", None),
    ("vocabulary/v.xml", b"<v><l><Disorder><Disorder/></Disorder></l></v>", "vocabulary", 2),
    ("elsewhere/x.xml", b"<x/>", None, 0),
]


def test_no_work_file_is_lost(spark, tmp_path):
    for name, content, _, _ in WORK_FILES:
        path = tmp_path / "work" / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(content)
    out = str(tmp_path / "tables")
    got = outputs.load_work_folder(spark, str(tmp_path / "work"), out)
    assert {tuple(r) for r in got.collect()} == {(n, k, len(c), r is not None, r or 0) for n, c, k, r in WORK_FILES}
    rejected = {r["path"] for r in spark.read.parquet(f"{out}/rejected_files").collect()}
    assert rejected == {n for n, _, k, r in WORK_FILES if k is None or r is None}
    assert [tuple(r) for r in read_table(spark, out, "article_sets").collect()] == [("\u00fc%20.1", len(WORK_FILES[4][1]), WORK_FILES[4][1].decode())]
    assert jobs.coverage_report(spark, out).count() == 2
    assert all((tmp_path / "work" / n).read_bytes() == c for n, c, _, _ in WORK_FILES)


def test_empty_work_folder(spark, tmp_path):
    (tmp_path / "work").mkdir()
    assert outputs.load_work_folder(spark, str(tmp_path / "work"), str(tmp_path / "tables")).isEmpty()
    assert jobs.coverage_report(spark, str(tmp_path / "tables")).isEmpty()


def test_own_query_list(spark, tmp_path):
    (tmp_path / "mine.csv").write_text('"a.b `c`, d",note\nCaf\u00e9 with milk,1\n"two\nlines",2\n,3\nCaf\u00e9 with milk,4\ntea,5\n"-",6\n', encoding="utf-8")
    queries = files.read_queries(spark, str(tmp_path / "mine.csv"))
    assert sorted(r["query"] for r in queries.collect()) == ["-", "Caf\u00e9 with milk", "tea", "two\nlines"]
    texts = [(1, "Milk", "in a cafe"), (2, None, "Lines, two"), (3, "milk", None)]
    index = SearchIndex(spark, str(tmp_path / "index"))
    index.add(spark.createDataFrame(texts, "pmid long, title string, abstract string"))
    lines = read_table(spark, str(data_dir() / "sf0.001"), "manifest_lines").limit(0)
    found = outputs.run_query_list(index, queries, lines, str(tmp_path / "found"))
    assert {tuple(r) for r in found.collect()} == {("Caf\u00e9 with milk", 1, None), ("two\nlines", 2, None)}
    assert {r["query"] for r in spark.read.parquet(str(tmp_path / "found/unmatched_queries")).collect()} == {"tea", "-"}


def test_hits_by_year(spark):
    years = {1: 2001, 2: 2001, 3: 2004, 4: None, 5: 1999}
    hits = [("a", n) for n in years] + [("b", 4)]
    got = search.hits_by_year(
        spark.createDataFrame(hits, "query string, pmid long"),
        spark.createDataFrame(list(years.items()), "pmid long, pub_year int"),
        spark.createDataFrame([(2,), (4,), (9,), (None,)], "pmid long"),
    )
    want = [("a", None, 1, 1, None), ("a", 1999, 1, 0, 1), ("a", 2001, 2, 1, 3), ("a", 2004, 1, 0, 4), ("b", None, 1, 1, None)]
    assert Counter(tuple(r) for r in got.collect()) == Counter(want)
