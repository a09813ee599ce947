"""Approximate and fingerprint jobs: cheap enough to run for every day at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import totals as T
from daytally.operators.sketches import heavy_hitters, multiset_fingerprint
from daytally.plans.reconcile import reconciliation
from daytally.spec import DEFAULT_SPEC, ReconSpec


def approx_distinct_orders_per_day(
    spark: SparkSession, root: str, relative_sd: float = 0.01, spec: ReconSpec = DEFAULT_SPEC
) -> DataFrame:
    """Estimated distinct orders per available day on each side (HyperLogLog++;
    ``relative_sd`` 0.01 keeps almost every estimate within 3%)."""
    r = reconciliation(spark, root, spec)
    order = spec.key_columns[0]
    src = r.settled.groupBy("business_date").agg(F.approx_count_distinct(order, relative_sd).alias("source_orders"))
    tbl = T.table_rows(r.table, spec).groupBy("business_date").agg(
        F.approx_count_distinct(order, relative_sd).alias("table_orders")
    )
    out = r.available_days.join(src, "business_date", "left").join(tbl, "business_date", "left")
    return out.select(
        "business_date",
        F.coalesce(F.col("source_orders"), F.lit(0)).cast("long").alias("source_orders"),
        F.coalesce(F.col("table_orders"), F.lit(0)).cast("long").alias("table_orders"),
    )


def approx_hot_products(spark: SparkSession, root: str, share: float = 0.01, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Products holding at least ``share`` of all settled feed rows."""
    r = reconciliation(spark, root, spec)
    return heavy_hitters(r.settled.select(spec.key_columns[1]), spec.key_columns[1], share)


def approx_variance_quantiles(
    spark: SparkSession, root: str, accuracy: int = 10_000, spec: ReconSpec = DEFAULT_SPEC
) -> DataFrame:
    """Per month, the median, 90th and 99th percentile of absolute revenue differences
    of line items that do not reconcile (rank error at most 1/``accuracy`` of the count)."""
    li = reconciliation(spark, root, spec).line_items
    rows = li.where((F.col("diff_class") != "equal") & F.col("revenue_variance").isNotNull())
    agg = rows.groupBy(F.trunc("business_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.percentile_approx(F.abs("revenue_variance"), [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "month_start",
        F.col("row_count").cast("long"),
        *[F.col("_q")[i].cast(spec.output_type).alias(n) for i, n in enumerate(("p50", "p90", "p99"))],
    )


def day_fingerprint_check(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Order-independent 64-bit fingerprints of each available day's per-key totals on
    both sides; equal fingerprints clear a day without a full diff."""
    r = reconciliation(spark, root, spec)
    vals = [*spec.key_columns]
    src = r.available_source_totals.select(
        "business_date", *vals, *[F.col(f"source_{m.name}").alias(m.name) for m in spec.measures]
    )
    tbl = r.available_table_totals.select(
        "business_date", *vals, *[F.col(f"table_{m.name}").alias(m.name) for m in spec.measures]
    )
    cols = [*vals, *[m.name for m in spec.measures]]
    sfp = multiset_fingerprint(src, ["business_date"], cols, "source_fingerprint")
    tfp = multiset_fingerprint(tbl, ["business_date"], cols, "table_fingerprint")
    out = r.available_days.join(sfp, "business_date", "left").join(tfp, "business_date", "left")
    s = F.coalesce(F.col("source_fingerprint"), F.lit(0).cast("long"))
    t = F.coalesce(F.col("table_fingerprint"), F.lit(0).cast("long"))
    return out.select("business_date", s.alias("source_fingerprint"), t.alias("table_fingerprint"), (s == t).alias("same"))
