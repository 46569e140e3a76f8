"""Many-query search equals brute-force containment over whole tables, plus hand-made cases."""

from __future__ import annotations

import xml.etree.ElementTree as ET

import pytest

from litmill.operators import search, vocabulary
from litmill.sources.tables import read_table

import reference_impl as ref
from support import data_dir


def _names_by_python(files) -> set[str]:
    names = []
    for row in files:
        try:
            root = ET.fromstring(row["xml"])
        except ET.ParseError:
            continue
        for d in root.iter("Disorder"):
            n = d.find("Name")
            if n is not None and n.text:
                names.append(n.text)
    return set(names)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_vocabulary_and_search_match_brute_force(spark, folder):
    root = str(data_dir() / folder)
    files = read_table(spark, root, "disorder_files")
    vocab = vocabulary.vocabulary_build(files)
    queries = {r["query"] for r in vocab.select("query").distinct().collect()}
    assert {r["name"] for r in vocab.select("name").collect()} == _names_by_python([r.asDict() for r in files.collect()])

    abstracts = read_table(spark, root, "abstracts")
    docs = {r["pmid"]: set(ref.tokens(ref.document(r["title"], r["abstract"]))) for r in abstracts.collect()}
    qdf = vocabulary.distinct_queries(vocab)

    got = {(r["query"], r["pmid"]) for r in search.local_search(abstracts, qdf).collect()}
    want = {(q, p) for q in queries for p, terms in docs.items() if ref.matches_all(q, terms)}
    assert got == want

    got = {(r["query"], r["pmid"]) for r in search.search_any_of_groups(abstracts, qdf).collect()}
    want = {(q, p) for q in queries for p, terms in docs.items() if ref.matches_any_of(q, terms)}
    assert got == want


def _run(spark, fn, query, docs):
    abstracts = spark.createDataFrame(
        [(i + 1, None, d) for i, d in enumerate(docs)], "pmid long, title string, abstract string"
    )
    q = spark.createDataFrame([(query,)], "query string")
    return sorted(r["pmid"] for r in fn(abstracts, q).collect())


def test_alternatives_hand_cases(spark):
    assert _run(spark, search.search_any_of_groups, "(a or b) c", ["a c", "b c", "a b"]) == [1, 2]
    q = "(early-onset or late)-onset ataxia"
    assert _run(spark, search.search_any_of_groups, q, ["late onset ataxia", "late ataxia"]) == [1]
    assert _run(spark, search.search_any_of_groups, "or & -", ["or"]) == []


def test_all_words_hand_cases(spark):
    docs = ["Ménière DISEASE", "meniere", "ataxia tremor", "(a or b) c", "<i>x</i> &amp;"]
    assert _run(spark, search.local_search, "Ménière's disease", docs) == []
    assert _run(spark, search.local_search, "Meniere disease", docs) == [1]
    assert _run(spark, search.local_search, "ataxia with tremor", docs) == [3]
    assert _run(spark, search.local_search, "(a or b) c", docs) == [4]
    assert _run(spark, search.local_search, "amp i", docs) == [5]
    assert _run(spark, search.local_search, "- &", docs) == []


def test_postings_tf(spark):
    abstracts = spark.createDataFrame([(1, "A a", "b <i>a</i>"), (2, None, None)],
                                      "pmid long, title string, abstract string")
    got = sorted(tuple(r) for r in search.term_postings(abstracts).collect())
    assert got == [("a", 1, 3), ("b", 1, 1), ("i", 1, 2)]
