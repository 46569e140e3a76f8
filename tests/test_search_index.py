"""The stored search index against searches of the texts themselves."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest

from litmill.operators import search
from litmill.operators.search_index import SearchIndex
from litmill.plans import jobs
from litmill.sources.tables import read_table

import reference_impl as ref
from support import data_dir

COLUMNS = "pmid long, title string, abstract string"


def found(index, *queries):
    asked = index.spark.createDataFrame([(q,) for q in queries], "query string")
    return sorted(tuple(r) for r in index.search(search.all_words_clauses(asked)).collect())


def test_updates_replace_and_add_without_a_rebuild(spark, tmp_path):
    def records(*rows):
        return spark.createDataFrame(list(rows), COLUMNS)

    index = SearchIndex(spark, str(tmp_path / "index"), buckets=4)
    assert found(index, "red") == []
    assert index.add(records((1, "Red fox", None), (2, "red", "dog"), (3, None, "blue dog"), (None, "red", ""))) == 3
    first = {p: p.stat().st_mtime_ns for p in (tmp_path / "index").rglob("segment-*/**/*.parquet")}
    assert found(index, "red", "dog", "red dog", "()") == [("dog", 2), ("dog", 3), ("red", 1), ("red", 2), ("red dog", 2)]

    news = records((2, "green", "dog"), (3, None, "blue dog"), (4, "Réd", ""))
    assert index.add(news) == 2
    want = [("dog", 2), ("dog", 3), ("red", 1), ("red", 4)]
    assert found(index, "red", "dog", "red dog") == want
    assert index.add(news) == 0 and len(index.segments) == 2
    assert all(p.stat().st_mtime_ns == t for p, t in first.items())

    # An update that stopped before its list was published is invisible, and works when it is run again.
    stopped = SearchIndex(spark, index.path)
    stopped._publish = lambda segments: (_ for _ in ()).throw(KeyboardInterrupt())
    with pytest.raises(KeyboardInterrupt):
        stopped.add(records((1, "dog", None)))
    assert found(SearchIndex(spark, index.path), "red", "dog", "red dog") == want
    again = SearchIndex(spark, index.path)
    assert again.buckets == 4 and again.add(records((1, "dog", None))) == 1
    after = found(again, "red", "dog")
    assert after == [("dog", 1), ("dog", 2), ("dog", 3), ("red", 4)]
    again.merge()
    assert len(again.segments) == 1 and found(SearchIndex(spark, index.path), "red", "dog") == after


def test_searches_read_only_the_buckets_of_their_terms(spark, tmp_path):
    index = SearchIndex(spark, str(tmp_path), buckets=16)
    index.add(spark.createDataFrame([(i, f"w{i} w{i + 1}", "") for i in range(200)], COLUMNS))
    read = index.postings(spark.createDataFrame([("w7",)], "term string"))
    assert len(read.inputFiles()) >= 1 and 2 <= read.count() < 120
    assert "PartitionFilters: [isnotnull(bucket" in read._jdf.queryExecution().toString()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_fetched_records_update_the_abstracts(spark, folder):
    root = str(data_dir() / folder)
    docs = {r["pmid"]: ref.document(r["title"], r["abstract"]) for r in read_table(spark, root, "abstracts").collect()}
    old = dict(docs)
    for r in jobs.article_first_seen(spark, root).collect():
        article = ET.fromstring(r["article_xml"]).find("MedlineCitation/Article")
        title = article.find("ArticleTitle") if article is not None else None
        parts = article.findall("Abstract/AbstractText") if article is not None else []
        docs[r["pmid"]] = ref.document("".join(title.itertext()) if title is not None else "", " ".join("".join(p.itertext()) for p in parts))
    assert docs != old
    queries = {r["query"] for r in jobs.vocabulary_build(spark, root).select("query").collect()}
    terms = {p: set(ref.tokens(d)) for p, d in docs.items()}
    want = {(q, p) for q in queries for p, t in terms.items() if ref.matches_all(q, t)}
    assert {tuple(r) for r in jobs.search_index_refresh(spark, root).collect()} == want
    before = {tuple(r) for r in search.local_search(read_table(spark, root, "abstracts"), jobs._queries(spark, root)).collect()}
    assert {tuple(r) for r in jobs.local_search(spark, root).collect()} == before
