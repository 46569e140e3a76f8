"""Order documents so that every prefix holds each source in its target share.

Two sources are merged by rounding: of the first ``m`` places, the one with
share ``w`` has ``w * m`` to the nearest whole number.  More sources are merged
two at a time, those of least weight first, and a merged pair counts as one
source from then on.  A pair takes at most two thirds of the places of the pair
above it, so the roundings on the way down to a source add up to less than two
places, for any weights, number of sources and length of the table.

Each source is cut into blocks of equal size, and half a block takes a place.
Every source is therefore less than one block away from its share until the
first source runs out.  The place of a half block follows from its number and
the weights alone, so no schedule has to be worked out in one piece.
"""

from __future__ import annotations

from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction
from heapq import heapify, heappop, heappush

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from litmill.llm.numbering import numbered

# Weights are whole multiples of one over this, about as exact as a double.
UNIT = 1 << 60
# Documents of a block.
BLOCK_ROWS = 16
_STEPS = "array<struct<whole: decimal(20,0), own: decimal(20,0), first: int>>"


def merge_steps(weights: Mapping[str, float]) -> dict[str, list[tuple[int, int, int]]]:
    """For each source its merges, innermost first: weight of the pair, own weight, and 1 for the side that is rounded."""
    if not weights or min(weights.values()) <= 0:
        raise ValueError("positive weights are needed")
    total = sum(map(Fraction, weights.values()))
    # A merged pair holds its two sides, so that paths are read off from the top.
    heap = [(max(1, round(UNIT * Fraction(w) / total)), i, source) for i, (source, w) in enumerate(sorted(weights.items()))]
    heapify(heap)
    at = len(heap)
    while len(heap) > 1:
        small, large = heappop(heap), heappop(heap)
        heappush(heap, (small[0] + large[0], at, (large, small)))
        at += 1
    out, below = {}, [(heap[0], [])]
    while below:
        (whole, _, what), steps = below.pop()
        if isinstance(what, tuple):
            below += [(side, [(whole, side[0], first), *steps]) for side, first in zip(what, (1, 0))]
        else:
            out[what] = steps
    return out


def _slot(number: Column, steps: Column) -> Column:
    """The place of a source's half block ``number`` among those of all sources."""
    def up(at: Column, step: Column) -> Column:
        # The smallest m for which the rounded share of m + 1 places exceeds ``at``.
        return F.call_function("div", (2 * at + 1).cast("decimal(20,0)") * step["whole"] - step["first"], 2 * step["own"])

    return F.aggregate(steps, number.cast("long"), up)


def source_counts(documents: DataFrame) -> dict[str, int]:
    """Documents of each source; a missing source counts as the empty name."""
    rows = documents.groupBy(F.coalesce("source", F.lit("")).alias("source")).count().collect()
    return {r["source"]: r["count"] for r in rows}


def mixed(documents: DataFrame, weights: Mapping[str, float], block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``documents`` with ``block``, ``slot`` and ``place``: sort by slot and place for the mixed order.

    ``weights`` holds the target weight of every source, the empty name for
    rows without one; a source that is not listed is an error when its rows
    are read.  Every row is kept once.  When a source runs out, its slots stay
    empty and the others keep their ratio.  Rows without id, repeated rows and
    empty texts take places like any other.  Columns of those three names are
    replaced.  ``block_rows`` must be even, as a slot holds half a block.
    """
    if block_rows < 2 or block_rows % 2:
        raise ValueError("block_rows must be even")
    half = block_rows // 2
    steps = documents.sparkSession.createDataFrame(
        [(s, [(Decimal(a), Decimal(b), c) for a, b, c in path]) for s, path in merge_steps(weights).items()], f"_source string, _steps {_STEPS}"
    )
    rows = documents.drop("block", "slot", "place").withColumn("_from", F.coalesce("source", F.lit("")))
    order = [F.xxhash64("doc_id"), F.col("doc_id")]
    placed = numbered(rows, "_from", order, "_number").join(F.broadcast(steps), F.col("_from") == F.col("_source"), "left")
    known = F.coalesce("_steps", F.raise_error(F.concat(F.lit("no weight for source "), "_from")).cast(_STEPS))
    return (
        placed.withColumn("block", F.floor(F.col("_number") / block_rows))
        .withColumn("slot", _slot(F.floor(F.col("_number") / half), known))
        .withColumn("place", F.col("_number") % half)
        .drop("_from", "_number", "_source", "_steps")
    )
