"""Approximate and graph jobs over hit lists against exact brute-force answers on whole tables."""

from __future__ import annotations

import math
from collections import defaultdict

import pytest

from litmill.operators import hits, responses, search, similarity
from litmill.sources.tables import read_table

import reference_impl as ref
from support import data_dir

FOLDERS = ["sf0.01", "odd"]


def _sets(spark, root):
    sets = defaultdict(set)
    for r in hits.hit_sets(read_table(spark, root, "hit_list_lines")).collect():
        sets[r["label"]].add(r["pmid"])
    return sets


@pytest.mark.parametrize("folder", FOLDERS)
def test_minhash_pairs(spark, folder):
    root = str(data_dir() / folder)
    sets = _sets(spark, root)
    got = {(r["label_a"], r["label_b"]): r["est_jaccard"]
           for r in similarity.similar_pairs(hits.hit_sets(read_table(spark, root, "hit_list_lines"))).collect()}
    labels = sorted(sets)
    for i, a in enumerate(labels):
        for b in labels[i + 1:]:
            j = len(sets[a] & sets[b]) / len(sets[a] | sets[b])
            if j >= 0.6:
                assert (a, b) in got
            if (a, b) in got:
                assert j >= 0.4 and abs(got[(a, b)] - j) <= 0.1


@pytest.mark.parametrize("folder", FOLDERS)
def test_components(spark, folder):
    root = str(data_dir() / folder)
    sets = _sets(spark, root)
    parent = {label: label for label in sets}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    owner = {}
    for label, s in sets.items():
        for p in s:
            if p in owner:
                ra, rb = find(label), find(owner[p])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
            else:
                owner[p] = label
    comp = defaultdict(list)
    for label in sets:
        comp[find(label)].append(label)
    want = {label: min(m) for m in comp.values() for label in m}
    hs = hits.hit_sets(read_table(spark, root, "hit_list_lines"))
    got = {r["label"]: r["component"] for r in similarity.connected_components(hs).collect()}
    assert got == want


@pytest.mark.parametrize("folder", FOLDERS)
def test_approx_counts_and_quantiles(spark, folder):
    root = str(data_dir() / folder)
    sets = _sets(spark, root)
    approx = {r["label"]: r["approx_hits"] for r in hits.approx_query_hit_counts(read_table(spark, root, "hit_list_lines")).collect()}
    for label, est in approx.items():
        exact = len(sets.get(label, ()))
        assert (est == 0) == (exact == 0)
        assert abs(est - exact) <= 0.05 * exact
    counts = sorted(r["hit_count"] for r in responses.parse_responses(read_table(spark, root, "search_responses")).collect())
    n = len(counts)
    for r in responses.hit_count_quantiles(read_table(spark, root, "search_responses")).collect():
        target = math.ceil(r["p"] * n)
        ranks = [i + 1 for i, v in enumerate(counts) if v == r["value"]]
        assert ranks and any(abs(k - target) <= 0.01 * n for k in ranks)


@pytest.mark.parametrize("folder", FOLDERS)
def test_frequent_terms(spark, folder):
    root = str(data_dir() / folder)
    abstracts = read_table(spark, root, "abstracts")
    df = defaultdict(int)
    rows = abstracts.collect()
    for r in rows:
        for t in set(ref.tokens(ref.document(r["title"], r["abstract"]))):
            df[t] += 1
    ranked = sorted(df.values(), reverse=True)
    d = ranked[99] if len(ranked) >= 100 else 0
    slack = 0.001 * len(rows)
    got = {r["term"]: r["est_df"] for r in search.frequent_terms(abstracts, 100).collect()}
    assert len(got) <= 100
    for t, v in df.items():
        if v > d + slack:
            assert t in got
    for t, est in got.items():
        assert df[t] >= d - slack and abs(est - df[t]) <= slack
