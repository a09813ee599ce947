"""Line items that differ, found from small sketches of both sides."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import diff as D
from daytally.operators import totals as T
from daytally.operators.lineage import materialize
from daytally.operators.recovery import PRIME, differing_numbers, key_number, weight
from daytally.plans.lineitems import LINE_ITEM_DIFF_SQL
from daytally.plans.reconcile import reconciliation
from daytally.spec import DEFAULT_SPEC, ReconSpec


def values_differ(spec: ReconSpec) -> Column:
    """Whether any total differs, an absent or NULL one counted as zero."""
    sides = [[F.coalesce(F.col(f"{side}_{m.name}"), F.lit(0)) for side in ("source", "table")] for m in spec.measures]
    return reduce(Column.__or__, [a != b for a, b in sides])


def recover_differing_keys(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC, cells: int = 1536) -> DataFrame:
    """The line items of every available day whose totals differ, as ``line_item_diff`` gives them.

    A comparison of all keys moves every key of both sides.  Where nearly all agree, this job moves
    ``cells`` small sums a day instead, reads the differing keys from them, and compares only the rows
    of these exactly.  Days with more differences than the cells can tell apart are compared in full.
    A missing line item or a NULL total counts as zero, so one that is zero on the other side is equal.
    """
    r = reconciliation(spark, root, spec)
    keys = list(spec.key_columns)
    # Keys with a NULL part never pair, so each side has its own.
    partial = reduce(Column.__or__, [F.col(k).isNull() for k in keys])

    def side(rows: DataFrame, name: str) -> DataFrame:
        rows = rows.join(r.available_days, "business_date", "left_semi")
        return rows.withColumn("side", F.when(partial, name)).withColumn("number", key_number([*keys, "side"]))

    feed, table = side(r.settled, "feed"), side(T.table_rows(r.table, spec), "table")
    added = feed.select("business_date", "number", weight([m.feed_column for m in spec.measures], spec.input_scale).alias("weight"))
    taken = weight([m.table_column for m in spec.measures], spec.input_scale)
    taken = table.select("business_date", "number", F.pmod(-taken, F.lit(PRIME)).alias("weight"))
    found = materialize(differing_numbers(added.unionAll(taken), "business_date", cells))

    some = found.where(F.col("number").isNotNull())
    sums = [make(rows.join(some, ["business_date", "number"], "left_semi"), spec) for make, rows in ((T.source_key_sums, feed), (T.table_key_sums, table))]
    items = D.diff_keys(D.source_key_totals(sums[0], spec), D.table_key_totals(sums[1], spec), spec)
    crowded = found.where(F.col("number").isNull()).select("business_date")
    if not crowded.isEmpty():
        items = items.unionByName(reconciliation(spark, root, spec, crowded).line_items)
    return items.where(values_differ(spec))


RECOVER_DIFFERING_KEYS_SQL = f"""
SELECT * FROM ({LINE_ITEM_DIFF_SQL.strip().rstrip(';')})
WHERE coalesce(source_volume, 0) <> coalesce(table_volume, 0) OR coalesce(source_revenue, 0) <> coalesce(table_revenue, 0)
"""
