"""Line-item comparison of per-key totals.

Both sides are first rolled up to one row per (day, order, product), so repeated
keys never fan out in a join.  Keys join with plain equality: a NULL key part never
pairs, so such groups surface as one-sided keys.  Because the two sides are grouped
on exactly the join keys, the pairing reuses the aggregation's hash partitioning and
needs no further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.functions.measures import variance
from daytally.operators.totals import rounded_source, rounded_table
from daytally.spec import DEFAULT_SPEC, ReconSpec

DIFF_CLASSES = ("equal", "value_mismatch", "null_measure", "source_only", "table_only")


def _join_keys(spec: ReconSpec) -> list[str]:
    return ["business_date", *spec.key_columns]


def source_key_totals(source_sums: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Rounded feed totals per key, never NULL."""
    return source_sums.select(*_join_keys(spec), F.col("src_rows").alias("row_count"), *rounded_source(spec))


def table_key_totals(table_sums: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Rounded table totals per key, NULL when all of a measure's values are NULL."""
    return table_sums.select(*_join_keys(spec), F.col("tbl_rows").alias("row_count"), *rounded_table(spec))


def pair_keys(source_totals: DataFrame, table_totals: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Inner equi-join of rounded per-key totals: keys found on both sides, side by side."""
    s = source_totals.select(*_join_keys(spec), *[f"source_{m.name}" for m in spec.measures])
    t = table_totals.select(*_join_keys(spec), *[f"table_{m.name}" for m in spec.measures])
    return s.join(t, _join_keys(spec), "inner")


def source_only_keys(source_totals: DataFrame, table_totals: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Anti-join: feed keys the table lacks on that day (NULL key parts never match)."""
    return source_totals.join(table_totals.select(*_join_keys(spec)), _join_keys(spec), "left_anti")


def table_only_keys(source_totals: DataFrame, table_totals: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Anti-join: table keys the day's settled feed lacks."""
    return table_totals.join(source_totals.select(*_join_keys(spec)), _join_keys(spec), "left_anti")


def differs(spec: ReconSpec = DEFAULT_SPEC) -> Column:
    """True when any measure differs, NULL when none differs but a comparison is
    unknown (a NULL table total), false when all agree."""
    out = None
    for m in spec.measures:
        c = F.col(f"source_{m.name}") != F.col(f"table_{m.name}")
        out = c if out is None else (out | c)
    return out


def filter_mismatches(paired: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Paired keys whose rounded volume or revenue differs, under three-valued logic:
    a key whose only difference is unknown is not kept."""
    return paired.where(differs(spec))


def project_details(paired: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The side-by-side detail columns, in their reported order."""
    cols = ["business_date", *spec.key_columns]
    for m in spec.measures:
        cols += [f"source_{m.name}", f"table_{m.name}"]
    return paired.select(*cols)


def diff_keys(source_totals: DataFrame, table_totals: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Classify every key of either side: ``source_only``, ``table_only``,
    ``value_mismatch``, ``null_measure`` or ``equal`` (first that holds).

    One full outer join with a presence flag per side, since keys and totals can both
    be NULL.  Variances count an absent side as 0 and are NULL when a present side's
    total is NULL.
    """
    s = source_totals.select(
        *_join_keys(spec), *[f"source_{m.name}" for m in spec.measures], F.lit(True).alias("_in_source")
    )
    t = table_totals.select(
        *_join_keys(spec), *[f"table_{m.name}" for m in spec.measures], F.lit(True).alias("_in_table")
    )
    j = s.join(t, _join_keys(spec), "full")
    in_s = F.col("_in_source").isNotNull()
    in_t = F.col("_in_table").isNotNull()
    d = differs(spec)
    diff_class = (
        F.when(~in_t, "source_only")
        .when(~in_s, "table_only")
        .when(d, "value_mismatch")
        .when(d.isNull(), "null_measure")
        .otherwise("equal")
    )
    cols = list(_join_keys(spec))
    for m in spec.measures:
        src = F.col(f"source_{m.name}")
        tbl = F.col(f"table_{m.name}")
        side_s = F.when(in_s, src).otherwise(F.lit(0))
        side_t = F.when(in_t, tbl).otherwise(F.lit(0))
        cols += [src.alias(f"source_{m.name}"), tbl.alias(f"table_{m.name}"), variance(side_s, side_t, spec).alias(f"{m.name}_variance")]
    return j.select(*cols, diff_class.alias("diff_class"))
