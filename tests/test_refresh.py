"""The scheduled run picks up new input and repeats nothing otherwise."""

from __future__ import annotations

import shutil

from support import data_dir
from pyspark.sql import functions as F

from litmill.plans.steps import refresh_corpus
from litmill.session import fresh_dir

TABLES = ("mirror_listings", "local_files", "archive_members", "disorder_files", "abstracts")


def test_second_run_shows_what_landed_in_between(spark, tmp_path):
    source = data_dir() / "sf0.001"
    for name in (*TABLES, "manifest_lines"):
        shutil.copy(source / f"{name}.parquet", tmp_path / f"{name}.parquet")
    work = fresh_dir(spark, "refresh")

    def run():
        return {r["pmid"]: r["accession_id"] for r in refresh_corpus(spark, str(tmp_path), work, "manifest_lines*.parquet").collect()}

    first = run()
    assert run() == first
    current = [p for p, accession in first.items() if accession][:3]
    assert current
    # A later list that retracts three articles, made up for this test.
    lines = spark.read.parquet(str(source / "manifest_lines.parquet")).filter(F.col("pmid").isin(current)).dropDuplicates(["pmid"])
    late = lines.withColumn("retracted", F.lit("yes")).withColumn(
        "manifest_path", F.regexp_replace("manifest_path", "[^/]+$", "oa_comm_xml.incr.2026-02-01.filelist.csv"))
    late.toPandas().astype({"last_updated": "datetime64[us]", "landed_at": "datetime64[us]"}).to_parquet(tmp_path / "manifest_lines_2.parquet")
    second = run()
    assert second == {p: None if p in current else accession for p, accession in first.items()}
