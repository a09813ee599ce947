"""What the line items that don't reconcile have in common."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.lineage import materialize
from daytally.plans.reconcile import reconciliation
from daytally.sources.tables import SourceTables
from daytally.spec import DEFAULT_SPEC, ReconSpec

ATTRIBUTES = ("store", "till_version", "channel", "payment")


def all_patterns(cells: DataFrame, attributes: tuple[str, ...] = ATTRIBUTES) -> DataFrame:
    """``items`` and ``differing`` of every pattern that ``cells`` have: one to all attributes fixed to
    values, the others NULL.  ``fixed`` counts the fixed ones."""
    choices = cells.withColumn("choice", F.explode(F.sequence(F.lit(1), F.lit(2 ** len(attributes) - 1))))
    chosen = [F.col("choice").bitwiseAND(F.lit(1 << k)) != 0 for k in range(len(attributes))]
    known = F.lit(True)
    for name, taken in zip(attributes, chosen, strict=True):
        known = known & (~taken | F.col(name).isNotNull())
    values = [F.when(taken, F.col(name)).alias(name) for name, taken in zip(attributes, chosen, strict=True)]
    rows = choices.where(known).select(*values, F.bit_count("choice").alias("fixed"), "items", "differing")
    return rows.groupBy(*attributes, "fixed").agg(F.sum("items").alias("items"), F.sum("differing").alias("differing"))


def find_patterns(cells: DataFrame, least_percent: int = 3, times: int = 3, attributes: tuple[str, ...] = ATTRIBUTES) -> list[tuple]:
    """The patterns where differing rows pile up, found one by one among the rows that no earlier one
    covers, as tuples of the attributes, ``items`` and ``differing``.

    ``cells`` has ``items`` and ``differing`` for each combination of attributes.  A pattern must hold
    ``least_percent`` of all differing rows and have them ``times`` as often as the uncovered rows have,
    so there are at most 100 / ``least_percent``, and each costs one pass over the cells.
    """
    outset, found = None, []
    while True:
        items, differing = cells.agg(F.sum("items"), F.sum("differing")).first()
        outset = outset or differing
        if not differing:
            return found
        exact = "decimal(38, 0)"
        enough = F.col("differing") * 100 >= F.lit(outset) * least_percent
        dense = F.col("differing").cast(exact) * items >= F.col("items").cast(exact) * (times * differing)
        share = F.col("differing").cast("double") * F.col("differing") / F.col("items")
        order = [share.desc(), F.col("fixed"), *[F.col(a).asc_nulls_first() for a in attributes]]
        best = all_patterns(cells, attributes).where(enough & dense).orderBy(*order).first()
        if best is None:
            return found
        found.append(tuple(best[a] for a in attributes) + (best["items"], best["differing"]))
        inside = F.lit(True)
        for a in attributes:
            if best[a] is not None:
                inside = inside & F.col(a).eqNullSafe(F.lit(best[a]))
        cells = cells.where(~inside)


def mismatch_patterns(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The stores, till versions, channels and payments, alone or combined, where line items differ in
    value far more often than elsewhere, in the order in which they explain most.

    Line items that both sides have are matched to the table ``order_origins`` by order number; those
    without an origin don't count.
    """
    items = reconciliation(spark, root, spec).line_items.where(F.col("diff_class").isin("equal", "value_mismatch"))
    order = F.col(spec.key_columns[0])
    numbered = items.select(F.when(order.rlike(r"^[0-9]+\z"), order.try_cast("bigint")).alias("order_no"), (F.col("diff_class") != "equal").cast("long").alias("differs"))
    origins = SourceTables.from_folder(spark, root).read("order_origins").select("order_no", *ATTRIBUTES)
    orders = numbered.groupBy("order_no").agg(F.count(F.lit(1)).alias("items"), F.sum("differs").alias("differing"))
    cells = orders.join(origins, "order_no").groupBy(*ATTRIBUTES).agg(F.sum("items").alias("items"), F.sum("differing").alias("differing"))
    found = find_patterns(materialize(cells))
    schema = f"rank int, {', '.join(f'{a} string' for a in ATTRIBUTES)}, items bigint, differing bigint"
    return spark.createDataFrame([(rank, *row) for rank, row in enumerate(found, 1)], schema)
