"""Each job with reference SQL returns exactly the rows DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from litmill.plans import jobs, oracle

from support import data_dir, duck_rows, spark_rows

QUERIES = sorted(oracle.all_sql())
FOLDERS = ["sf0.01", "odd"]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", QUERIES)
def test_matches_reference_sql(spark, name, folder):
    root = data_dir() / folder
    cols, got = spark_rows(getattr(jobs, name)(spark, str(root)))
    want = duck_rows(oracle.sql_for(name), root, cols)
    assert len(got) == len(want), f"{name}: {len(got)} rows, reference {len(want)}"
    assert got == want
