"""Parquet tables of the archive, one file or folder per table under a root folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = (
    "manifest_lines", "archive_members", "abstracts", "article_sets", "hit_list_lines",
    "search_responses", "disorder_files", "mirror_listings", "local_files",
)


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def table_schema(spark: SparkSession, root: str, name: str):
    """Schema of a table, read from its footer only."""
    return read_table(spark, root, name).schema


def input_state(spark: SparkSession, root: str) -> str:
    """A name for the files under ``root`` as they are now, by path, size and time of change."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    row = files.agg(F.count(F.lit(1)), F.hex(F.bit_xor(F.xxhash64("path", "length", "modificationTime")))).first()
    return f"{row[0]}-{row[1]}"
