"""Connected components of any edge table, in a number of steps logarithmic in the longest chain.

Large-star and small-star steps alternate: each node hands its neighbours to
the smallest node it knows, so chains halve and every component ends as a star
around its smallest node.  Minima are aggregates and hubs are joins, so no
neighbourhood is collected.  There is no limit on the number of steps: the loop
ends when a step changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmill.session import stored


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node among it and its neighbours."""
    both = edges.union(edges.select("low", "high"))
    least = both.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    # Only edges from a node to a larger neighbour are moved.
    return (
        edges.join(least, edges["low"] == least["node"])
        .select("high", F.least("least", "low").alias("low"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    least = edges.groupBy(F.col("high").alias("node")).agg(F.min("low").alias("least"))
    moved = edges.join(least, edges["high"] == least["node"]).select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.filter("high != low").union(least.select("node", "least"))


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(node, component)`` for every node with an edge: the smallest node it is connected to.

    ``edges`` links column ``a`` with column ``b`` of the same type.  Edges
    with a null end and loops are ignored, so a node that has only those is
    not returned.
    """
    now = edges.filter(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    now, before = stored(now, "components"), None
    while True:
        state = now.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before or state[0] == 0:
            break
        before = state
        now = stored(_small_star(_large_star(now).distinct()).distinct(), "components")
    return now.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        now.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
    )
