"""Writers: Parquet tables, CSV exports, per-query hit lists and versioned snapshots.

Append-only logs take each key once: a batch is deduplicated, anti-joined to
the keys already in the log (joined on the partition columns too, so only
the touched partitions are read) and appended.  Spark commits a write job
atomically, and re-running a batch after a stop finds its rows already in
the log, so replays add nothing.
"""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException


def table_exists(spark: SparkSession, path: str) -> bool:
    """True when a Parquet table has been written at ``path``."""
    try:
        spark.read.parquet(path).schema
        return True
    except AnalysisException:
        return False


def is_complete(spark: SparkSession, path: str) -> bool:
    """True when a Spark write job has committed output at ``path`` (its ``_SUCCESS`` marker exists).

    Hadoop resolves the path, as it does for Spark's readers and writers.
    """
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def append_new(batch: DataFrame, path: str, keys: list[str], partition_by: list[str] | None = None) -> None:
    """Append the rows of ``batch`` whose key is not yet in the log at ``path``."""
    spark = batch.sparkSession
    new = batch.dropDuplicates(keys)
    if table_exists(spark, path):
        on = list(dict.fromkeys((partition_by or []) + keys))
        existing = spark.read.parquet(path).select(*on)
        # File names without a date or group leave partition columns null; those rows count as seen too.
        same = reduce(and_, (new[c].eqNullSafe(existing[c]) for c in on))
        new = new.join(existing, same, "left_anti")
    w = new.write.mode("append")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)


def write_table(df: DataFrame, path: str, partition_by: list[str] | None = None) -> str:
    """Write (replace) a Parquet table and return its path."""
    w = df.write.mode("overwrite")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def write_csv(df: DataFrame, path: str) -> str:
    """Write a CSV export with a header line; arrays are joined with ``|``."""
    out = df.select(
        *[F.array_join(F.col(f.name), "|").alias(f.name) if f.dataType.typeName() == "array" else F.col(f.name)
          for f in df.schema.fields]
    )
    # Spark trims values unless told not to; names and queries keep their spaces.
    keep = {"ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    out.write.mode("overwrite").options(header=True, escape='"', **keep).csv(path)
    return path


def write_hit_lists(hits: DataFrame, path: str) -> str:
    """One id list per query, keyed by a hash of the query text.

    Slugs of different queries collide, so lists are keyed by
    ``sha2(query)`` and the slug is only a label.  All lists are published as
    one new version sorted by query, so a query without hits loses its old list.
    """
    keyed = hits.withColumn("query_id", F.sha2(F.col("query"), 256))
    return publish_snapshot(keyed.select("query_id", "query", "pmid").sort("query_id", "pmid"), path)


_POINTER = "number long, version string"


def _pointers(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_POINTER).json(path)


def publish_snapshot(df: DataFrame, base: str) -> str:
    """Write a complete new version under ``base``, then point ``base/_latest`` at it.

    Pointers are numbered and added, never replaced.  Readers take the highest,
    so they see either the old or the new table and never none.
    """
    spark = df.sparkSession
    version = f"v-{uuid.uuid4().hex}"
    target = f"{base.rstrip('/')}/{version}"
    df.write.mode("overwrite").parquet(target)
    pointers = f"{base.rstrip('/')}/_latest"
    last = _pointers(spark, pointers).agg(F.max("number")).first()[0] if is_complete(spark, pointers) else 0
    spark.createDataFrame([(last + 1, version)], _POINTER).coalesce(1).write.mode("append").json(pointers)
    return target


def read_snapshot(spark: SparkSession, base: str) -> DataFrame:
    """The latest complete version published under ``base``."""
    version = _pointers(spark, f"{base.rstrip('/')}/_latest").agg(F.max_by("version", "number")).first()[0]
    return spark.read.parquet(f"{base.rstrip('/')}/{version}")
