"""Shards chosen by a weighted hash tree of regions, racks and shards.

At each level every child draws a number from a hash of the document and its
own name, scaled by its weight, and the smallest draw wins.  A child's draw
depends on nothing but itself, so a change of weights moves rows only between
subtrees whose weights change, in proportion to the change.

Shards added later stand beside the regions, each as a subtree of its own.
All other draws stay as they are, so an added shard takes rows from the others
and no row moves between shards that were there before.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

Weights = tuple[tuple[tuple[float, ...], ...], ...]


@dataclass(frozen=True)
class Tree:
    """Weights of the shards in each rack of each region, then of those added later.

    Shards are numbered in this order, from 0.
    """

    regions: Weights
    added: tuple[float, ...] = ()

    @staticmethod
    def even(regions: int, racks: int, shards: int) -> Tree:
        """Equal weights everywhere."""
        return Tree((((1.0,) * shards,) * racks,) * regions)

    def grown(self, weight: float = 1.0) -> Tree:
        """The same tree with one more shard."""
        return Tree(self.regions, (*self.added, weight))


def _weight(tree: float | tuple) -> float:
    return tree if isinstance(tree, (int, float)) else sum(map(_weight, tree))


def _winner(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    """The result of the child with the smallest draw; an exponential variable whose rate is the weight."""
    draws = []
    for name, weight, result in children:
        if weight > 0:
            share = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + 0.5) / float(1 << 53)
            draws.append(F.struct((-F.log(share) / weight).alias("draw"), F.lit(name).alias("name"), result.alias("shard")))
    if not draws:
        raise ValueError("no shard has a positive weight")
    return F.array_min(F.array(*draws))["shard"] if len(draws) > 1 else draws[0]["shard"]


def shard_of(key: Column, tree: Tree) -> Column:
    """The shard of each ``key``; it depends on the key and the tree alone.  A null key counts as a value."""
    number, top = 0, []
    for i, region in enumerate(tree.regions):
        racks = []
        for j, rack in enumerate(region):
            shards = []
            for k, weight in enumerate(rack):
                shards.append((f"{i}/{j}/{k}", weight, F.lit(number)))
                number += 1
            if _weight(rack) > 0:
                racks.append((f"{i}/{j}", _weight(rack), shards))
        if racks:
            top.append((f"{i}", _weight(region), racks))
    chosen = []
    for name, weight, racks in top:
        inner = [(rack, rack_weight, F.lit(at)) for at, (rack, rack_weight, _) in enumerate(racks)]
        place = [_winner(key, shards) for _, _, shards in racks]
        rack = _winner(key, inner)
        chosen.append(reduce(lambda rest, at: F.when(rack == at, place[at]).otherwise(rest), range(len(place) - 1), place[-1]))
    entries = [(name, weight, F.lit(at)) for at, (name, weight, _) in enumerate(top)]
    entries += [(f"added {i}", weight, F.lit(len(top) + i)) for i, weight in enumerate(tree.added)]
    chosen += [F.lit(number + i) for i in range(len(tree.added))]
    region = _winner(key, entries)
    return reduce(lambda rest, at: F.when(region == at, chosen[at]).otherwise(rest), range(len(chosen) - 1), chosen[-1])
