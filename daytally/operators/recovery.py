"""Finding the few keys whose totals differ, without bringing both sides' keys together.

Each row adds its value to three of a fixed number of cells, chosen by its key; rows of the other
side subtract theirs.  Keys with equal totals cancel out, whatever rows make them up.  A cell that
is left with a single key gives that key's number back, since it holds the value also multiplied by
the number and by its square.  Taking the key out of its other cells uncovers further ones.  Only
the cells are shuffled, so the cost of an exchange depends on them and not on the number of keys.

All sums are taken modulo the prime ``PRIME``.  A differing key stays unseen once in 2 ** 31 times.
"""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.sketches import row_hash

PRIME = 2**31 - 1
#: Multiplier and shift that choose a key's cell in each third of the table
PLACES = ((1_103_515_245, 12_345), (1_664_525, 1_013_904_223), (69_069, 907_633_385))
#: One factor for each measure, so that differences in several don't cancel
FACTORS = (1, 48_271, 16_807, 742_938_285)
SUMS = ("w0", "w1", "w2")


def key_number(keys: Sequence[str]) -> Column:
    """A number from 1 to ``PRIME - 1`` that stands for the key; different keys rarely share one."""
    return F.pmod(row_hash(keys), F.lit(PRIME - 1)) + 1


def weight(measures: Sequence[str], scale: int) -> Column:
    """One number for all measures of a row, additive over rows.  NULL counts as zero."""
    total = F.lit(0).cast("long")
    for name, factor in zip(measures, FACTORS, strict=False):
        units = (F.coalesce(F.col(name), F.lit(0)) * 10**scale).cast("decimal(38, 0)") % PRIME
        total = F.pmod(total + F.pmod(units.cast("long"), F.lit(PRIME)) * factor, F.lit(PRIME))
    return total


def cells_of(number: int, cells: int) -> list[int]:
    """The cells, one in each third of the table, that hold a key."""
    part = cells // 3
    return [k * part + (number * a + b) % PRIME % part for k, (a, b) in enumerate(PLACES)]


def peel(table: dict[int, Sequence[int]], cells: int) -> list[int] | None:
    """The numbers of all keys left in the ``table`` of cells, or None if they are too many to tell apart."""
    left = {cell: [s % PRIME for s in sums] for cell, sums in table.items()}
    found: set[int] = set()
    queue, steps = list(left), 0
    while queue:
        cell = queue.pop()
        value, first, second = left[cell]
        if not value or (value * second - first * first) % PRIME:
            continue
        number = first * pow(value, -1, PRIME) % PRIME
        steps += 1
        if cell not in (places := cells_of(number, cells)) or any(p not in left for p in places):
            continue
        if steps > 2 * cells:
            return None
        found ^= {number}
        for place in places:
            power = value
            for k in range(3):
                left[place][k] = (left[place][k] - power) % PRIME
                power = power * number % PRIME
            queue.append(place)
    return None if any(any(sums) for sums in left.values()) else sorted(found)


def differing_numbers(rows: DataFrame, group: str, cells: int) -> DataFrame:
    """``group`` and ``number`` of every key whose weights don't add up to zero.

    ``rows`` has ``group``, ``number`` and ``weight``.  A group with too many such keys for ``cells`` cells
    (about four fifths of them) has a single row with a NULL ``number``.
    """
    part = cells // 3
    places = [F.pmod(F.col("number") * a + b, F.lit(PRIME)) % part + k * part for k, (a, b) in enumerate(PLACES)]
    w1 = F.col("weight") * F.col("number") % PRIME
    spread = rows.select(group, "number", F.col("weight").alias("w0"), w1.alias("w1")).withColumn("w2", F.col("w1") * F.col("number") % PRIME)
    spread = spread.select(group, *SUMS, F.explode(F.array(*places)).alias("cell"))
    sums = spread.groupBy(group, "cell").agg(*[F.pmod(F.sum(w), F.lit(PRIME)).alias(w) for w in SUMS])

    def solve(held: pa.Table) -> pa.Table:
        columns = [held.column(c).to_pylist() for c in ("cell", *SUMS)]
        numbers = peel({cell: tuple(sums) for cell, *sums in zip(*columns, strict=True)}, cells)
        numbers = [None] if numbers is None else numbers
        groups = held.column(group).take(pa.array([0] * len(numbers), pa.int64()))
        return pa.table({group: groups, "number": pa.array(numbers, pa.int64())})

    kind = dict(rows.dtypes)[group]
    return sums.groupBy(group).applyInArrow(solve, f"`{group}` {kind}, number bigint")
