"""Cheap summaries: approximate distinct counts, heavy hitters, quantiles and
order-independent fingerprints.  All are mergeable aggregates, so Spark computes
them partially before the shuffle and no group ever lands whole in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.operators.lineage import materialize

_MASK16 = 0xFFFF


def row_hash(cols: Sequence[str]) -> Column:
    """64-bit hash of a tuple that tells NULL apart from any value and keeps column
    positions (Spark's hash skips NULL inputs, so a NULL flag precedes each value)."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNull(), F.col(c)]
    return F.xxhash64(*parts)


def multiset_fingerprint(df: DataFrame, group: Sequence[str], cols: Sequence[str], name: str) -> DataFrame:
    """Per group, the sum modulo 2^64 of the rows' 64-bit hashes: the same for equal
    multisets whatever their order or partitioning, and different for unequal ones
    except by a collision (about one chance in 2^64).

    The four 16-bit digits of the hashes are summed apart and carried afterwards, so no sum
    can overflow below 2^47 rows in a group."""
    digits = [F.sum(F.shiftrightunsigned("_h", 16 * k).bitwiseAND(F.lit(_MASK16))).alias(f"_d{k}") for k in range(4)]
    agg = df.select(*group, row_hash(cols).alias("_h")).groupBy(*group).agg(*digits)
    carried, total = F.lit(0).cast("long"), F.lit(0).cast("long")
    for k in range(4):
        digit = F.col(f"_d{k}") + carried
        total = total.bitwiseOR(F.shiftleft(digit.bitwiseAND(F.lit(_MASK16)), 16 * k))
        carried = F.shiftrightunsigned(digit, 16)
    return agg.select(*group, total.alias(name))


def heavy_hitters(df: DataFrame, item: str, share: float) -> DataFrame:
    """Items holding at least ``share`` of all rows, with their row counts.

    Counting per item is a partially aggregated group-by, so a hot item is reduced to one row
    per map task before the shuffle.  The counts are stored, and their sum is the total.
    """
    counts = materialize(df.groupBy(item).agg(F.count(F.lit(1)).alias("approx_rows")), "item-counts")
    total = counts.agg(F.sum("approx_rows")).first()[0] or 0
    return counts.where(F.col(item).isNotNull() & (F.col("approx_rows") >= total * share)).select(item, F.col("approx_rows").cast("long"))
