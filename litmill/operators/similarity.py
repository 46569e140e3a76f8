"""Set similarity between hit lists: MinHash banding and connected components.

MinHash signatures are computed per label with partial aggregation (one
minimum per hash function), so no hit set is ever collected.  Banding turns
similar signatures into shared bucket keys; candidate pairs come from
buckets, never from all pairs of labels.

Connected components link each label to the smallest label of every article it
holds, and contract those links (see :mod:`litmill.operators.components`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litmill.operators import components


def minhash_signatures(sets: DataFrame, key: str, item: str, num_hashes: int) -> DataFrame:
    """``(key, sig array<long>)``: the minimum of ``num_hashes`` seeded hashes per key."""
    seeds = F.sequence(F.lit(1), F.lit(num_hashes))
    exploded = sets.select(key, item, F.posexplode(seeds).alias("i", "seed"))
    mins = exploded.groupBy(key, "i").agg(F.min(F.xxhash64(F.col(item), F.col("seed"))).alias("h"))
    return mins.groupBy(key).agg(F.array_sort(F.collect_list(F.struct("i", "h"))).alias("s")).select(
        key, F.transform("s", lambda x: x["h"]).alias("sig")
    )


def similar_pairs(sets: DataFrame, key: str = "label", item: str = "pmid", bands: int = 100, rows: int = 4,
                  min_estimate: float = 0.5) -> DataFrame:
    """Pairs of keys whose estimated Jaccard index is at least ``min_estimate``.

    With 100 bands of 4 rows, a pair with Jaccard 0.6 becomes a candidate
    with probability above 0.999999; 400 hash functions give an estimate
    whose standard error is at most 0.025.
    """
    k = bands * rows
    sig = minhash_signatures(sets, key, item, k)
    banded = sig.select(
        key, "sig", F.posexplode(F.sequence(F.lit(0), F.lit(bands - 1))).alias("_p", "band")
    ).select(
        key, "band", F.xxhash64(F.slice("sig", F.col("band") * rows + 1, rows)).alias("bucket")
    )
    a = banded.select(F.col(key).alias("label_a"), "band", "bucket")
    b = banded.select(F.col(key).alias("label_b"), "band", "bucket")
    cand = a.join(b, ["band", "bucket"]).filter(F.col("label_a") < F.col("label_b")).select(
        "label_a", "label_b"
    ).distinct()
    sa = sig.select(F.col(key).alias("label_a"), F.col("sig").alias("sa"))
    sb = sig.select(F.col(key).alias("label_b"), F.col("sig").alias("sb"))
    est = F.size(F.filter(F.arrays_zip("sa", "sb"), lambda z: z["sa"] == z["sb"])) / F.lit(float(k))
    return (
        cand.join(sa, "label_a").join(sb, "label_b")
        .select("label_a", "label_b", est.alias("est_jaccard"))
        .filter(F.col("est_jaccard") >= min_estimate)
    )


def connected_components(sets: DataFrame, node: str = "label", via: str = "pmid") -> DataFrame:
    """``(node, component)``: the smallest node reachable through shared ``via`` values."""
    e = sets.select(node, via).distinct()
    least = e.groupBy(via).agg(F.min(node).alias("_least"))
    linked = components.connected_components(e.join(least, via), node, "_least")
    return e.select(node).distinct().join(linked.withColumnRenamed("node", node), node, "left").select(
        node, F.coalesce("component", node).alias("component")
    )
