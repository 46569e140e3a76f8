"""Streaming jobs: split arrivals, restarts and replays give the batch result."""

from __future__ import annotations

import glob
import shutil
import tempfile

from pyspark.sql import functions as F

from litmill.operators import hits, manifest, mirror, search, vocabulary
from litmill.sources.tables import read_table
from litmill.streaming import incremental
from litmill.streaming.core import file_stream

from support import data_dir, spark_rows

ROOT = str(data_dir() / "sf0.01")


def _land(df, landing: str, name: str, scratch: str) -> None:
    out = f"{scratch}/{name}"
    df.coalesce(1).write.parquet(out)
    shutil.copy(glob.glob(f"{out}/part-*.parquet")[0], f"{landing}/{name}.parquet")


def _split(spark, table: str, key, parts: int):
    df = read_table(spark, ROOT, table)
    bucket = F.abs(F.xxhash64(key)) % parts
    return df.schema, [df.filter(bucket == i) for i in range(parts)]


def test_manifest_log_and_current_survive_restarts(spark):
    base = tempfile.mkdtemp(prefix="litmill-stream-")
    landing, scratch = f"{base}/landing", f"{base}/scratch"
    shutil.os.makedirs(landing)
    schema, parts = _split(spark, "manifest_lines", F.col("manifest_path"), 4)
    log, ckpt = f"{base}/log", f"{base}/ckpt"
    cur, cur_ckpt = f"{base}/current", f"{base}/cur_ckpt"

    def run():
        incremental.ingest_manifest(file_stream(spark, landing, schema, max_files=1), log, ckpt)
        incremental.maintain_current_manifest(file_stream(spark, landing, schema, max_files=1), cur, cur_ckpt)

    _land(parts[2], landing, "p2", scratch)
    _land(parts[0], landing, "p0", scratch)
    run()
    _land(parts[3], landing, "p3", scratch)
    _land(parts[1], landing, "p1", scratch)
    _land(parts[0], landing, "p0-again", scratch)
    run()
    run()

    lines = read_table(spark, ROOT, "manifest_lines")
    got = incremental.read_log(spark, log)
    assert got.count() == lines.dropDuplicates(["manifest_path", "line_no"]).count()
    assert spark_rows(manifest.current_manifest(got))[1] == spark_rows(manifest.current_manifest(lines))[1]
    want = manifest.current_manifest(lines).select(*incremental.read_current(spark, cur).columns)
    assert spark_rows(incremental.read_current(spark, cur))[1] == spark_rows(want)[1]


def test_hit_totals_abstract_matches_and_overlay(spark):
    base = tempfile.mkdtemp(prefix="litmill-stream-")
    scratch = f"{base}/scratch"
    for sub in ("h", "a", "m"):
        shutil.os.makedirs(f"{base}/{sub}")

    hschema, hparts = _split(spark, "hit_list_lines", F.col("line_no"), 3)
    aschema, aparts = _split(spark, "abstracts", F.col("pmid"), 3)
    mschema, mparts = _split(spark, "archive_members", F.concat("archive_name", "content"), 3)
    vocab = vocabulary.vocabulary_build(read_table(spark, ROOT, "disorder_files"))
    queries = vocabulary.distinct_queries(vocab)
    for i in range(3):
        _land(hparts[i], f"{base}/h", f"h{i}", scratch)
        _land(aparts[i], f"{base}/a", f"a{i}", scratch)
        _land(mparts[2 - i], f"{base}/m", f"m{i}", scratch)
        incremental.hit_totals(file_stream(spark, f"{base}/h", hschema, max_files=1), f"{base}/ht",
                               f"{base}/hc")
        incremental.match_new_abstracts(file_stream(spark, f"{base}/a", aschema, max_files=1), queries,
                                        f"{base}/ah", f"{base}/ac")
        incremental.overlay_members(file_stream(spark, f"{base}/m", mschema, max_files=1), f"{base}/mt",
                                    f"{base}/mc")

    lines = read_table(spark, ROOT, "hit_list_lines")
    c = hits.classify_lines(lines)
    want = c.groupBy("label").agg(F.count_distinct("pmid").cast("long").alias("hits"),
                                  F.count("pmid").cast("long").alias("lines"))
    assert spark_rows(incremental.read_totals(spark, f"{base}/ht"))[1] == spark_rows(want)[1]

    got = spark.read.parquet(f"{base}/ah").select("query", "pmid")
    assert spark_rows(got)[1] == spark_rows(search.local_search(read_table(spark, ROOT, "abstracts"), queries))[1]

    cols = ["grp", "member_path", "archive_name", "package_date", "content", "copies"]
    want = mirror.archive_unpack(read_table(spark, ROOT, "archive_members")).select(*cols)
    assert spark_rows(incremental.read_article_files(spark, f"{base}/mt"))[1] == spark_rows(want)[1]
