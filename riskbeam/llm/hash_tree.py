"""Shard rows by descending a tree of regions, racks and shards with weighted hash draws.

At each level every branch draws an exponential number from a hash of the row's
key and the branch's name, divided by the branch's weight; the lowest draw wins.
A branch is therefore taken in proportion to its weight, and when one weight
changes, rows only move into or out of that branch's subtree.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


class Shard(NamedTuple):
    """A leaf of the tree; a branch weighs as much as the shards below it."""

    region: str
    rack: str
    shard: int
    weight: float = 1.0


def _lowest_draw(key: Column, branches: dict[str, tuple[float, Column]]) -> Column:
    """The value of the branch that wins the key's draw."""
    if len(branches) == 1:
        return next(iter(branches.values()))[1]
    draws = [
        F.struct(
            (-F.log((F.shiftrightunsigned(F.xxhash64(F.lit(name), key), 11) + 0.5) / 2.0**53) / weight).alias("draw"),
            F.lit(i).alias("branch"),
        )
        for i, (name, (weight, _)) in enumerate(branches.items())
    ]
    winner = F.array_min(F.array(*draws))["branch"]
    return F.element_at(F.array(*(value for _, value in branches.values())), winner + 1)


def shard_of(key: Column, shards: Sequence[Shard]) -> Column:
    """The shard number of a key. Shards of weight 0 or less get nothing; null is a key like any other."""
    live = sorted(s for s in shards if s.weight > 0)
    if not live:
        raise ValueError("no shard has a positive weight")
    regions = {}
    for region, in_region in groupby(live, lambda s: s.region):
        racks = {}
        for rack, in_rack in groupby(in_region, lambda s: s.rack):
            leaves = {f"{region}/{rack}/{s.shard}": (s.weight, F.lit(s.shard)) for s in in_rack}
            racks[f"{region}/{rack}"] = (sum(w for w, _ in leaves.values()), _lowest_draw(key, leaves))
        regions[region] = (sum(w for w, _ in racks.values()), _lowest_draw(key, racks))
    return _lowest_draw(key, regions)


def assign_shards(rows: DataFrame, key: str, shards: Sequence[Shard], name: str = "shard") -> DataFrame:
    """Add each row's shard as ``name``, replacing a column of that name.

    Equal keys share a shard; nothing is shuffled.
    """
    return rows.withColumn(name, shard_of(F.col(key), shards))
