"""Nesting a day's detail rows into one ordered, capped list."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructField, StructType, StringType

from daytally.spec import DEFAULT_SPEC, ReconSpec


def detail_struct_type(spec: ReconSpec = DEFAULT_SPEC) -> ArrayType:
    fields = [StructField(k, StringType()) for k in spec.key_columns]
    for m in spec.measures:
        fields += [StructField(f"source_{m.name}", spec.output_type), StructField(f"table_{m.name}", spec.output_type)]
    return ArrayType(StructType(fields))


def nest_details(details: DataFrame, days: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per day of ``days``: ``detail_count`` (all detail rows), ``truncated`` and
    ``details``, the first ``max_details`` records in ascending key order.

    The cap is a ranked window filter, which Spark turns into a partial per-group
    limit before the shuffle, so a day with millions of detail rows moves at most
    ``max_details`` rows per map task instead of all of them.
    """
    keys = list(spec.key_columns)
    value_cols = []
    for m in spec.measures:
        value_cols += [f"source_{m.name}", f"table_{m.name}"]
    w = Window.partitionBy("business_date").orderBy(*[F.col(k).asc_nulls_first() for k in keys])
    top = details.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") <= spec.max_details)
    lists = top.groupBy("business_date").agg(
        F.sort_array(F.collect_list(F.struct(*keys, *value_cols))).alias("details")
    )
    counts = details.groupBy("business_date").agg(F.count(F.lit(1)).alias("detail_count"))
    out = days.select("business_date").join(counts, "business_date", "left").join(lists, "business_date", "left")
    empty = F.array().cast(detail_struct_type(spec))
    return out.select(
        "business_date",
        F.coalesce(F.col("detail_count"), F.lit(0)).cast("long").alias("detail_count"),
        (F.coalesce(F.col("detail_count"), F.lit(0)) > spec.max_details).alias("truncated"),
        F.coalesce(F.col("details"), empty).alias("details"),
    )
