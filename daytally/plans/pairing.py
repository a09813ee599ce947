"""Counterparts of line items that one side lacks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.lineage import materialize
from daytally.operators.pairing import pair_off
from daytally.plans.analytics import normalized_order, normalized_product
from daytally.plans.reconcile import reconciliation
from daytally.spec import DEFAULT_SPEC, ReconSpec


def possible_pairs(rows: DataFrame) -> DataFrame:
    """``left`` (source only), ``right`` (table only) and ``points`` of all rows that may be paired.

    ``rows`` has ``id, diff_class, day, ordered, product, volume, revenue``.  Of date, order, product and
    totals three must agree, so each pair shares one of four sets of columns, which are joined on.  Only
    a missing order may differ, which keeps the many sales of one product at one price apart.
    """
    sides = {}
    for side, kind in (("s", "source_only"), ("t", "table_only")):
        sides[side] = rows.where(F.col("diff_class") == kind).drop("diff_class").select(*[F.col(c).alias(f"{side}_{c}") for c in rows.columns if c != "diff_class"])
    source, table = sides["s"], sides["t"]

    def same(*names: str) -> Column:
        out = F.lit(True)
        for n in names:
            out = out & (F.col(f"s_{n}") == F.col(f"t_{n}"))
        return out

    totals = ("volume", "revenue")
    near = source.withColumn("near", F.explode(F.array(*[F.date_add("s_day", n) for n in (-1, 1)])))
    found = [
        near.join(table, same("ordered", "product", *totals) & (F.col("near") == F.col("t_day"))).drop("near"),
        source.where("s_ordered IS NULL").join(table, same("day", "product", *totals)),
        source.where("s_ordered IS NOT NULL").join(table.where("t_ordered IS NULL"), same("day", "product", *totals)),
        source.join(table, same("day", "ordered", *totals)),
        source.join(table, same("day", "ordered", "product")),
    ]
    pairs = found[0]
    for more in found[1:]:
        pairs = pairs.unionByName(more)
    agree = [F.coalesce(same(*names), F.lit(False)).cast("int") for names in (("day",), ("ordered",), ("product",), totals)]
    return pairs.select(F.col("s_id").alias("left"), F.col("t_id").alias("right"), sum(agree[1:], agree[0]).alias("points")).distinct()


def pair_one_sided_keys(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Each line item that the table lacks, with its counterpart among those that the file lacks: a key
    that was mistyped or lost, or a row settled a day off.

    Each row has one counterpart at most, and no other choice of pairs has a higher sum of ``points``,
    which count what agrees of date, order, product and totals.
    """
    items = reconciliation(spark, root, spec).line_items.where(F.col("diff_class").isin("source_only", "table_only"))
    order, product = spec.key_columns
    values = [F.coalesce(f"source_{m.name}", f"table_{m.name}").alias(m.name) for m in spec.measures]
    rows = items.select(
        F.monotonically_increasing_id().alias("id"), "diff_class", F.col("business_date").alias("day"), order, product,
        normalized_order(F.col(order)).alias("ordered"), normalized_product(F.col(product)).alias("product"), *values,
    )
    rows = materialize(rows)
    pairs = pair_off(possible_pairs(rows.drop(order, product)))
    source, table = (
        rows.where(F.col("diff_class") == kind).select(F.col("id").alias(key), F.col("day").alias(f"{name}_date"), *[F.col(k).alias(f"{name}_{k}") for k in spec.key_columns])
        for name, kind, key in (("source", "source_only", "left"), ("table", "table_only", "right"))
    )
    return source.join(pairs, "left", "left").join(table, "right", "left").select(
        "source_date", *[f"source_{k}" for k in spec.key_columns], "table_date", *[f"table_{k}" for k in spec.key_columns], "points"
    )
