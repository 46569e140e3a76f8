"""Searches find the same matches in however many blocks and parts documents and queries meet.

All rows are made up for the test.
"""

from __future__ import annotations

import json
import re

import pyarrow as pa
import pytest

from litmill.functions.matching import match_block
from litmill.operators import search
from litmill.plans import jobs

from test_table_folders import TABLES

NAMES = ["Red fever", "Blue skin", "Fever", "Blue or red skin"]
VOCABULARY = f"<R>{''.join(f'<Disorder><Name>{n}</Name></Disorder>' for n in NAMES)}</R>"

# What each search gives: the first five columns of each row.
RESULTS = {
    "search_any_of_groups": {("Red fever", 1), ("Red fever", 2), ("Fever", 1), ("Fever", 2), ("Fever", 3), ("(Blue or red) skin", 2)},
    "query_hit_counts": {("Red fever", 2, False), ("Fever", 3, False), ("Blue skin", 0, False), ("(Blue or red) skin", 0, False)},
    "query_fulltext_coverage": {("Red fever", 2, 1, 1, 0), ("Fever", 3, 1, 1, 1), ("Blue skin", 0, 0, 0, 0), ("(Blue or red) skin", 0, 0, 0, 0)},
    "query_year_trend": {("Red fever", 2020, 1, 1, 1), ("Red fever", 2021, 1, 0, 2), ("Fever", 2020, 1, 1, 1), ("Fever", 2021, 2, 0, 3)},
    "topic_corpus": {(1, ("Fever", "Red fever"), 2, "PMC1", "PMC0/1.xml"), (2, ("Fever", "Red fever"), 2, None, None), (3, ("Fever",), 1, None, None)},
    "search_index_refresh": {("Red fever", 1), ("Red fever", 2), ("Fever", 1), ("Fever", 2), ("Fever", 3)},
}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("searched")
    for name, (schema, rows) in (TABLES | {"disorder_files": ("file_name string, xml string", [("vocabulary/a.xml", VOCABULARY)])}).items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return str(root)


@pytest.mark.parametrize("job", RESULTS)
def test_many_blocks_and_parts(spark, folder, monkeypatch, job):
    monkeypatch.setattr(search, "BLOCK_TERMS", 1)
    monkeypatch.setattr(search, "BLOCK_QUERIES", 2)
    rows = [tuple(tuple(v) if isinstance(v, list) else v for v in r[:5]) for r in getattr(jobs, job)(spark, folder).collect()]
    assert len(rows) == len(RESULTS[job]) and set(rows) == RESULTS[job]


def test_hits_are_counted_where_they_are(spark, folder):
    plan = jobs.query_hit_counts(spark, folder)._jdf.queryExecution().toString()
    assert "partial_count(pmid" in plan and not re.search(r"keys=\[query#\d+, pmid#", plan)


def test_block_by_hand():
    held = {None: "a b", 7: "a c c", 8: "b c", **{n: "common" for n in range(100, 200)}, 150: "common a"}
    documents = pa.table({"pmid": pa.array([p for p, t in held.items() for _ in t.split()], pa.int64()), "term": [w for t in held.values() for w in t.split()]})
    asked = {
        "a": [[["a"]]], "a and (b or c)": [[["a"]], [["b"], ["c"]]], "a-c or b-c": [[["a", "c"], ["b", "c"]]],
        "a common": [[["a"]], [["common"]]], "a missing": [[["a"]], [["missing"]]], "b common": [[["b"]], [["common"]]],
    }
    found = match_block(documents, pa.table({"query": list(asked), "clauses": [json.dumps(c) for c in asked.values()]}))
    assert {r["query"]: set(r["pmids"]) for r in found.to_pylist()} == {"a": {None, 7, 150}, "a and (b or c)": {None, 7}, "a-c or b-c": {7, 8}, "a common": {150}}
    assert match_block(documents.slice(0, 0), pa.table({"query": ["a"], "clauses": ['[[["a"]]]']})).num_rows == 0
