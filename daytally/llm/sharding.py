"""Sharding by a hierarchical weighted hash tree.

Shards lie in racks, and racks in regions.  A row descends from the top: at each level every
branch draws a lot from the row's key and the branch's name, divided by the weight below it, and
the smallest lot wins.  So branches get rows in proportion to their weight, and a row leaves its
branch only for one whose weight has grown relative to it.  Capacity that is added as a region
of its own takes rows only into itself.

Everything is built from column expressions.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Shard:
    """A shard, the rack and region it lies in, and its share of the rows in relation to others."""

    number: int
    region: int
    rack: int
    weight: float = 1.0


def layout(shards: int, racks: int = 3, each: int = 4) -> list[Shard]:
    """``shards`` shards of equal weight, ``each`` in a rack and ``racks`` racks in a region."""
    return [Shard(k, k // (racks * each), k // each % racks) for k in range(shards)]


def with_region(tree: list[Shard], added: int = 1) -> list[Shard]:
    """The tree and ``added`` shards more, in a new region."""
    region, number = max((s.region for s in tree), default=-1) + 1, max((s.number for s in tree), default=-1) + 1
    return tree + [Shard(number + k, region, 0) for k in range(added)]


def winner(key: Column, branches: dict[tuple[int, ...], float]) -> Column:
    """The last part of the name of the branch with the smallest lot.  ``branches``: name and
    weight.  An equal lot goes to the smaller number."""
    lots = []
    for name, weight in sorted(branches.items()):
        hashed = F.shiftrightunsigned(F.xxhash64(key, *map(F.lit, name)), 11)
        lots.append(F.struct((-F.ln((hashed + 0.5) * 2.0**-53) / weight).alias("lot"), F.lit(name[-1]).alias("branch")))
    return F.array_min(F.array(*lots))["branch"] if len(lots) > 1 else F.lit(next(iter(branches))[-1])


def shard_of(key: Column, tree: list[Shard]) -> Column:
    """The number of the shard that a row with ``key`` belongs to.  Rows without a key share one.

    ``tree`` needs a shard of a weight above 0; those of weight 0 get no rows.
    """

    def descend(shards: list[Shard], above: tuple[int, ...]) -> Column:
        names = [(s.region, s.rack, s.number)[: len(above) + 1] for s in shards]
        weights = {n: sum(s.weight for s, m in zip(shards, names, strict=True) if m == n) for n in names}
        chosen = winner(key, weights)
        if len(above) == 2:
            return chosen
        below = {n: descend([s for s, m in zip(shards, names, strict=True) if m == n], n) for n in weights}
        first, *others = sorted(below)
        return reduce(lambda rest, n: F.when(chosen == n[-1], below[n]).otherwise(rest), others, below[first])

    return descend([s for s in tree if s.weight > 0], ())
