"""Results that must not depend on size, restarts or damaged input."""

from __future__ import annotations

import gzip
import io
import tarfile

import pytest
from pyspark.sql import functions as F

from litmill.functions.xml import whole_number
from litmill.operators.ranking import global_row_number
from litmill.operators.similarity import connected_components
from litmill.session import fresh_dir
from litmill.sources.archives import expand_archives
from litmill.sources.sinks import append_new, publish_snapshot, read_snapshot


def test_long_chain_is_one_component(spark):
    chain = [(f"q{i:03}", p) for i in range(300) for p in (i, i + 1)] + [("alone", 9999)]
    got = {r["label"]: r["component"] for r in connected_components(spark.createDataFrame(chain, "label string, pmid long")).collect()}
    assert got == {**{f"q{i:03}": "q000" for i in range(300)}, "alone": "alone"}


def test_ranks_over_many_partitions(spark):
    rows = spark.range(0, 200_000, 1, 40).withColumn("x", F.xxhash64("id"))
    ranks = global_row_number(rows, [F.col("x"), F.col("id")]).agg(F.count_distinct("rank"), F.min("rank"), F.max("rank")).first()
    assert tuple(ranks) == (200_000, 1, 200_000)


def test_numbers_are_judged_by_value():
    assert [whole_number(t) for t in ("0", "0007", str(2**63 - 1), str(2**63), "", "1 ", "²", "9" * 5000)] == [0, 7, 2**63 - 1, None, None, None, None, None]


def test_log_takes_rows_without_a_partition_once(spark):
    path = fresh_dir(spark, "log")
    rows = spark.createDataFrame([(1, None), (2, "comm"), (3, None)], "line long, grp string")
    for _ in range(2):
        append_new(rows, path, ["line"], ["grp"])
    assert spark.read.parquet(path).count() == 3


def test_newest_snapshot_is_read(spark):
    base = fresh_dir(spark, "snapshot")
    for n in range(3):
        publish_snapshot(spark.range(n), base)
        assert read_snapshot(spark, base).count() == n


def package(texts: list[bytes]) -> bytes:
    """An uncompressed package with one member for each text."""
    buffer = io.BytesIO()
    with tarfile.open(fileobj=buffer, mode="w") as tar:
        for i, text in enumerate(texts):
            member = tarfile.TarInfo(f"PMC1/{i}.xml")
            member.size = len(text)
            tar.addfile(member, io.BytesIO(text))
    return buffer.getvalue()


def test_packages_are_read_whole_or_fail(spark, tmp_path):
    texts = [f"<a>{i} é</a>".encode() * 40 for i in range(20)]
    plain = package(texts)
    good = gzip.compress(plain)
    # Deliberately damaged copies: cut short, a broken header, a wrong checksum, text in another encoding.
    header = plain.index(b"PMC1/9.xml")
    damaged = [good[:-200], gzip.compress(plain[:header] + b"\x01" * 512 + plain[header + 512 :]),
               good[:-8] + b"\0\0\0\0" + good[-4:], gzip.compress(package(["é".encode("latin-1")])), gzip.compress(plain[: header])]
    for i, data in enumerate([good, *damaged]):
        folder = tmp_path / str(i)
        folder.mkdir()
        (folder / f"p{i}.tar.gz").write_bytes(data)
        rows = expand_archives(spark, str(folder))
        if i == 0:
            assert sorted(r["content"].encode() for r in rows.collect()) == sorted(texts)
        else:
            with pytest.raises(Exception, match=f"damaged archive .*p{i}.tar.gz"):
                rows.collect()
