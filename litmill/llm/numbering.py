"""Gapless numbers within groups of any size, without bringing a group into one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A group is numbered in parts; more than the cores that work on one group.
PARTS = 512


def numbered(rows: DataFrame, group: str, order: list[Column], name: str) -> DataFrame:
    """Add ``name``: 0, 1, 2, ... within each value of ``group``, which must not be null.

    Rows are dealt to parts of their group by a hash of ``order`` and numbered
    there; a part starts after all rows of the parts before it.  The numbers
    depend on the rows only, not on how they are stored.
    """
    parts = rows.withColumn("_part", F.pmod(F.xxhash64(*order), F.lit(PARTS)).cast("int"))
    before = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.groupBy(group, "_part").agg(F.count(F.lit(1)).alias("_n")).select(
        F.col(group).alias("_group"), F.col("_part").alias("_of"), F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start")
    )
    within = F.row_number().over(Window.partitionBy(group, "_part").orderBy(*order))
    return (
        parts.withColumn("_within", within)
        .join(starts, (F.col(group) == F.col("_group")) & (F.col("_part") == F.col("_of")))
        .withColumn(name, F.col("_start") + F.col("_within") - 1)
        .drop("_part", "_within", "_group", "_of", "_start")
    )
