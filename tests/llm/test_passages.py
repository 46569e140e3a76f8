"""Passages of earlier documents against a comparison of all windows."""

from __future__ import annotations

import hashlib
import re

import pytest

from litmill.llm import passages, queries
from litmill.llm.passages import earlier_passages


def expected(texts, width):
    words = [(i, re.findall(r"[^\x20\x09-\x0D]+", t or "")) for i, t in texts]
    first = {}
    for i, w in words:
        for a in range(len(w) - width + 1):
            key = tuple(w[a : a + width])
            first[key] = min(first.get(key, 1 << 63), (1 << 63) - 1 if i is None else i)
    rows = []
    for i, w in words:
        covered = set()
        for a in range(len(w) - width + 1):
            if first[tuple(w[a : a + width])] < ((1 << 63) - 1 if i is None else i):
                covered.update(range(a, a + width))
        rows.append((i, len(w), tuple(sorted(covered))))
    return sorted(rows, key=repr)


def found(df):
    return sorted(((r["doc_id"], r["n_words"], tuple(w for a, b in zip(r["starts"], r["ends"]) for w in range(a, b))) for r in df.collect()), key=repr)


@pytest.mark.parametrize("width,shard_bytes", [(50, 8 << 20), (50, 3000), (16, 3000)])
def test_covered_words_are_those_of_all_windows(documents, texts, width, shard_bytes, monkeypatch):
    monkeypatch.setattr(passages, "SHARD_BYTES", shard_bytes)
    want = expected(texts, width)
    assert found(earlier_passages(documents, width)) == want
    assert sum(bool(covered) for _, _, covered in want) > 5


def test_odd_rows(spark, nothing):
    assert earlier_passages(nothing).isEmpty()
    # Made-up texts: a passage within one document only, equal ids, missing ids, and rows that touch.
    p, q = " ".join(f"p{i}" for i in range(60)), " ".join(f"q{i}" for i in range(49))
    texts = [(1, p + " " + p), (2, q + " x"), (3, q + " y"), (4, "z " + p), (4, "z " + p), (None, p), (None, p + " " + q), (5, q), (6, None), (7, "")]
    rows = spark.createDataFrame([(*r, 1) for r in texts], "doc_id long, text string, place long")
    assert found(earlier_passages(rows)) == expected(texts, 50)


def test_digests_of_what_is_left(spark, documents, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    rows = {tuple(r) for r in queries.words_without_earlier_passages(spark, str(tmp_path)).collect()}
    texts = [tuple(r) for r in documents.select("doc_id", "text").collect()]
    by_id = {r[0]: set(r[2]) for r in expected(texts, 50)}
    want = set()
    for doc_id, text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        kept = " ".join(w for i, w in enumerate(words) if i not in by_id[doc_id])
        want.add((doc_id, len(words), len(by_id[doc_id]), hashlib.sha256(kept.encode()).hexdigest()))
    assert rows == want
