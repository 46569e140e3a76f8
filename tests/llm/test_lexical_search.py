"""Ranked search against scores of every document."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from litmill.llm.lexical_search import best_documents

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(texts, queries, k):
    docs = [(i, Counter(terms(t))) for i, t in texts]
    N, L = sum(bool(c) for _, c in docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    rows = []
    for item, text in queries:
        scored = []
        for doc_id, c in docs:
            m = 100 - 50 + (50 * c.total() * N) // L
            s = sum(math.floor(1000 * math.log((2 * N + 2) / (2 * df[t] + 1))) * ((10**9 * c[t]) // (1000 * c[t] + 20 * m)) for t in set(terms(text)) if c[t])
            if s > 0:
                scored.append((-s, doc_id))
        rows += [(item, i + 1, d, -s) for i, (s, d) in enumerate(sorted(scored)[:k])]
    return sorted(rows)


@pytest.mark.parametrize("k", [1, 5, 50])
def test_best_documents_are_those_of_all_scores(spark, documents, texts, k):
    words = sorted({w for _, t in texts for w in terms(t)})
    pick = random.Random(k)
    queries = [(i, " ".join(pick.choices(words, k=n))) for i, n in enumerate([1, 2, 5, 30, 80])]
    queries += [(10, "ONE, two; one"), (11, ""), (12, None), (13, "nowhere"), (14, "zürich na")]
    asked = spark.createDataFrame(queries, "item_id long, text string")
    assert sorted(tuple(r) for r in best_documents(documents, asked, k).collect()) == expected(texts, queries, k)


def test_reading_goes_on_through_ties_and_long_lists(spark):
    # Made-up texts: many equal scores, and documents that are good only by two middling terms.
    pick = random.Random(2)
    texts = [(i, " ".join(pick.choices("abcdefgh", [40, 20, 9, 5, 3, 2, 1, 1], k=pick.choice([3, 3, 9, 60])))) for i in range(3000)]
    queries = [(f"q{i}", " ".join(q)) for i, q in enumerate(["ab", "gh", "abcdefgh", "ceg", "a"])]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(3)
    got = best_documents(docs, spark.createDataFrame(queries, "item_id string, text string"), 20)
    assert sorted(tuple(r) for r in got.collect()) == expected(texts, queries, 20)


def test_odd_rows(spark, documents, nothing):
    some = spark.createDataFrame([(1, "one"), (1, "two")], "item_id long, text string")
    assert best_documents(nothing, some).isEmpty()
    assert best_documents(documents, some.limit(0)).columns == ["item_id", "rank", "doc_id", "score"]
    assert best_documents(documents, some.limit(0)).isEmpty()
    rows = spark.createDataFrame([(None, "one", 3), (7, "one", 4), (7, "one", 4), (8, None, 5), (9, "three", 6)], "doc_id long, text string, score long")
    assert [r["doc_id"] for r in best_documents(rows, some).orderBy("rank").collect()] == [7, 7, None]
