"""Landed package archives (``.tar.gz``) expanded into one row per member file.

Only archive paths are distributed; each task streams its archives member by
member through ``tarfile`` and yields bounded Arrow batches, so no archive is
ever held whole in memory and no 2 GiB per-file limit applies.  Any damaged
archive fails the job, naming the archive.
"""

from __future__ import annotations

import gzip
import tarfile
import zlib
from collections.abc import Iterator
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from litmill.sources.landed import storage

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("archive_name", T.StringType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("member_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampType()),
        T.StructField("content", T.StringType()),
    ]
)

BATCH_ROWS = 256


def _open(uri: str):
    filesystem, path = storage(uri)
    return filesystem.open_input_stream(path, compression=None)


class _Unpacked:
    """The decompressed bytes of a package; remembers where the last byte other than zero ended."""

    def __init__(self, raw):
        self.file, self.size, self.filled = gzip.GzipFile(fileobj=raw), 0, 0

    def read(self, n: int) -> bytes:
        data = self.file.read(n)
        if used := len(data.rstrip(b"\0")):
            self.filled = self.size + used
        self.size += len(data)
        return data

    def finish(self, end: int) -> None:
        """Read to the end, which tests the checksum; members must end at ``end`` with two empty blocks after them."""
        while self.read(1 << 20):
            pass
        if self.filled > end or self.size < end + 2 * tarfile.BLOCKSIZE:
            raise tarfile.ReadError("no proper end of the archive")


def _members(uri: str) -> Iterator[tuple]:
    name = uri.rsplit("/", 1)[-1]
    try:
        with _open(uri) as raw, tarfile.open(fileobj=(unpacked := _Unpacked(raw)), mode="r|") as tar:
            for m in tar:
                if not m.isfile():
                    continue
                data = tar.extractfile(m).read()
                yield (name, m.name, len(data), datetime.fromtimestamp(m.mtime, tz=timezone.utc),
                       data.decode("utf-8"))
            unpacked.finish(tar.offset)
    except (UnicodeDecodeError, tarfile.TarError, zlib.error, EOFError, OSError) as e:
        raise RuntimeError(f"damaged archive {uri}: {e}") from e


def expand_archives(spark: SparkSession, folder: str, pattern: str = "*.tar.gz", partitions: int | None = None) -> DataFrame:
    """One row per regular member of every archive in ``folder`` matching ``pattern``."""
    listed = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(folder).select("path")
    n = partitions or spark.sparkContext.defaultParallelism

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pdf in batches:
            for uri in pdf["path"]:
                rows = []
                for row in _members(uri):
                    rows.append(row)
                    if len(rows) >= BATCH_ROWS:
                        yield pd.DataFrame(rows, columns=MEMBER_SCHEMA.fieldNames())
                        rows = []
                if rows:
                    yield pd.DataFrame(rows, columns=MEMBER_SCHEMA.fieldNames())

    return listed.repartition(n, "path").mapInPandas(run, MEMBER_SCHEMA)
