"""Global row numbers without moving a whole table into one task.

``row_number()`` over a window without ``partitionBy`` sorts everything in
one partition.  Here the frame is range-sorted across partitions instead;
``monotonically_increasing_id`` then encodes each row's partition and its
position in it, a small per-partition count gives the offsets, and the rank
is offset plus position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litmill.session import stored

_POS_BITS = 33


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add ``name``: 1-based position of each row under ``order``, which must be a total order."""
    # Written once: offsets and positions must come from one and the same sort.
    ids = stored(df.sort(*order).withColumn("_mid", F.monotonically_increasing_id()), "ranks")
    ids = ids.withColumn("_part", F.shiftright("_mid", _POS_BITS)).withColumn(
        "_pos", F.col("_mid").bitwiseAND((1 << _POS_BITS) - 1)
    )
    counts = ids.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        (F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1))).alias("_off"),
    ).fillna(0, subset=["_off"])
    return (
        ids.join(offsets, "_part")
        .withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("long"))
        .drop("_mid", "_part", "_pos", "_off")
    )
