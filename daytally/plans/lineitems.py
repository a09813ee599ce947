"""Line-item jobs: per-key totals, pairing, anti-joins, the classified diff, and
reconciliation at product or order grain."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.measures import round_measure, variance
from daytally.operators import totals as T
from daytally.plans.base_sql import reconciliation_sql
from daytally.plans.reconcile import reconciliation
from daytally.spec import DEFAULT_SPEC, ReconSpec


def source_key_totals(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Settled feed rolled up to one row per day, order and product (exact strings)."""
    return reconciliation(spark, root, spec).source_totals


def table_key_totals(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Processed table rolled up to one row per settlement day, order and product."""
    return reconciliation(spark, root, spec).table_totals


def paired_key_totals(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per-key totals of both sides for keys present on both sides of the same day."""
    r = reconciliation(spark, root, spec)
    return r.paired.select("business_date", *spec.key_columns, "source_volume", "table_volume", "source_revenue", "table_revenue")


def key_value_mismatches(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Paired keys whose rounded totals differ, on every day whatever its verdict."""
    return reconciliation(spark, root, spec).key_mismatches


def source_only_keys(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Feed keys of an available day that the table lacks on that day."""
    r = reconciliation(spark, root, spec)
    return r.source_only.select("business_date", *spec.key_columns, "source_volume", "source_revenue")


def table_only_keys(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Table keys of an available day that the day's settled feed lacks."""
    r = reconciliation(spark, root, spec)
    return r.table_only.select("business_date", *spec.key_columns, "table_volume", "table_revenue")


def line_item_diff(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Every key of every available day classified as equal, value_mismatch,
    null_measure, source_only or table_only."""
    return reconciliation(spark, root, spec).line_items


def diff_class_counts(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per available day, the number of keys in each diff class next to the verdict."""
    r = reconciliation(spark, root, spec)
    classes = ("equal", "value_mismatch", "null_measure", "source_only", "table_only")
    counts = r.line_items.groupBy("business_date").agg(
        *[F.count(F.when(F.col("diff_class") == c, 1)).alias(f"{c}_keys") for c in classes]
    )
    status = r.summary_via_keys.select("business_date", "status")
    out = r.available_days.join(status, "business_date", "left").join(counts, "business_date", "left")
    return out.select(
        "business_date", "status", *[F.coalesce(F.col(f"{c}_keys"), F.lit(0)).cast("long").alias(f"{c}_keys") for c in classes]
    )


def _grain_reconciliation(spark: SparkSession, root: str, grain: str, spec: ReconSpec) -> DataFrame:
    """Per available day and ``grain`` value: totals of both sides, verdict, variances.

    The two sides are unioned and aggregated once instead of full-joined: grouping
    treats NULL as one value (so a NULL product is its own product on both sides) and
    partial aggregation keeps a hot product from landing whole in one task.
    """
    r = reconciliation(spark, root, spec)
    src = r.settled.join(r.available_days, "business_date", "left_semi").select(
        "business_date",
        grain,
        *[F.col(m.feed_column).alias(f"s_{m.name}") for m in spec.measures],
        *[F.lit(None).cast(spec.input_type).alias(f"t_{m.name}") for m in spec.measures],
    )
    tbl = T.table_rows(r.table, spec).join(r.available_days, "business_date", "left_semi").select(
        "business_date",
        grain,
        *[F.lit(None).cast(spec.input_type).alias(f"s_{m.name}") for m in spec.measures],
        *[F.col(m.table_column).cast(spec.input_type).alias(f"t_{m.name}") for m in spec.measures],
    )
    agg = src.unionByName(tbl).groupBy("business_date", grain).agg(
        *[F.sum(f"s_{m.name}").alias(f"s_{m.name}") for m in spec.measures],
        *[F.sum(f"t_{m.name}").alias(f"t_{m.name}") for m in spec.measures],
    )
    cols, equal = [], F.lit(True)
    for m in spec.measures:
        s = round_measure(F.coalesce(F.col(f"s_{m.name}"), F.lit(0)), spec)
        t = round_measure(F.coalesce(F.col(f"t_{m.name}"), F.lit(0)), spec)
        equal = equal & (s == t)
        cols += [s.alias(f"source_{m.name}"), t.alias(f"table_{m.name}"), variance(s, t, spec).alias(f"{m.name}_variance")]
    return agg.select("business_date", grain, F.when(equal, "match").otherwise("mismatch").alias("status"), *cols)


def product_day_reconciliation(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Reconciliation of each available day at product grain."""
    return _grain_reconciliation(spark, root, "product_id", spec)


def order_day_reconciliation(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Reconciliation of each available day at order grain, ignoring products, so
    orders whose product codes drifted still match on totals."""
    return _grain_reconciliation(spark, root, "order_id", spec)


def product_variance_rollup(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Line-item differences rolled up to products over all available days."""
    r = reconciliation(spark, root, spec)
    zero = F.lit(0).cast(spec.output_type)
    agg = r.line_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("key_rows"),
        F.count(F.when(F.col("diff_class") != "equal", 1)).alias("unequal_rows"),
        *[F.sum(f"source_{m.name}").alias(f"s_{m.name}") for m in spec.measures],
        *[F.sum(f"table_{m.name}").alias(f"t_{m.name}") for m in spec.measures],
    )
    cols = []
    for m in spec.measures:
        s = F.coalesce(F.col(f"s_{m.name}"), zero).cast(spec.output_type)
        t = F.coalesce(F.col(f"t_{m.name}"), zero).cast(spec.output_type)
        cols += [s.alias(f"source_{m.name}"), t.alias(f"table_{m.name}"), variance(s, t, spec).alias(f"{m.name}_variance")]
    return agg.select("product_id", F.col("key_rows").cast("long"), F.col("unequal_rows").cast("long"), *cols)


# Equivalent SQL (DuckDB) restating the jobs above over views of the input tables.
SOURCE_KEY_TOTALS_SQL = reconciliation_sql("SELECT * FROM src_keys")

TABLE_KEY_TOTALS_SQL = reconciliation_sql("SELECT * FROM tbl_keys")

PAIRED_KEY_TOTALS_SQL = reconciliation_sql("SELECT * FROM paired")

KEY_VALUE_MISMATCHES_SQL = reconciliation_sql("SELECT * FROM key_mismatches")

SOURCE_ONLY_KEYS_SQL = reconciliation_sql(
    """
SELECT s.business_date, s.order_id, s.product_id, s.source_volume, s.source_revenue
FROM avail_src s
WHERE NOT EXISTS (SELECT 1 FROM tbl_keys t WHERE t.business_date = s.business_date
                  AND t.order_id = s.order_id AND t.product_id = s.product_id)
"""
)

TABLE_ONLY_KEYS_SQL = reconciliation_sql(
    """
SELECT t.business_date, t.order_id, t.product_id, t.table_volume, t.table_revenue
FROM avail_tbl t
WHERE NOT EXISTS (SELECT 1 FROM src_keys s WHERE t.business_date = s.business_date
                  AND t.order_id = s.order_id AND t.product_id = s.product_id)
"""
)

LINE_ITEM_DIFF_SQL = reconciliation_sql("SELECT * FROM line_items")

DIFF_CLASS_COUNTS_SQL = reconciliation_sql(
    """
SELECT d.business_date, s.status,
       count(l.diff_class) FILTER (WHERE l.diff_class = 'equal') AS equal_keys,
       count(l.diff_class) FILTER (WHERE l.diff_class = 'value_mismatch') AS value_mismatch_keys,
       count(l.diff_class) FILTER (WHERE l.diff_class = 'null_measure') AS null_measure_keys,
       count(l.diff_class) FILTER (WHERE l.diff_class = 'source_only') AS source_only_keys,
       count(l.diff_class) FILTER (WHERE l.diff_class = 'table_only') AS table_only_keys
FROM available_days d JOIN summary s USING (business_date) LEFT JOIN line_items l USING (business_date)
GROUP BY d.business_date, s.status
"""
)


def _grain_sql(grain: str) -> str:
    return reconciliation_sql(
        f"""
, sp AS (SELECT business_date, {grain} AS g, sum(quantity) AS sv, sum(revenue) AS sr FROM settled
         WHERE business_date IN (SELECT business_date FROM available_days) GROUP BY business_date, {grain})
, tp AS (SELECT business_date, {grain} AS g, sum(processed_quantity) AS tv, sum(processed_revenue) AS tr FROM tbl
         WHERE business_date IN (SELECT business_date FROM available_days) GROUP BY business_date, {grain})
, j AS (
  SELECT coalesce(sp.business_date, tp.business_date) AS business_date, coalesce(sp.g, tp.g) AS g,
         round(coalesce(sv, 0), 2) AS sv, round(coalesce(tv, 0), 2) AS tv,
         round(coalesce(sr, 0), 2) AS sr, round(coalesce(tr, 0), 2) AS tr
  FROM sp FULL JOIN tp ON sp.business_date = tp.business_date AND sp.g IS NOT DISTINCT FROM tp.g
)
SELECT business_date, g AS {grain},
       CASE WHEN sv = tv AND sr = tr THEN 'match' ELSE 'mismatch' END AS status,
       CAST(sv AS DECIMAL(38,2)) AS source_volume, CAST(tv AS DECIMAL(38,2)) AS table_volume,
       CAST(sv - tv AS DECIMAL(38,2)) AS volume_variance,
       CAST(sr AS DECIMAL(38,2)) AS source_revenue, CAST(tr AS DECIMAL(38,2)) AS table_revenue,
       CAST(sr - tr AS DECIMAL(38,2)) AS revenue_variance
FROM j
"""
    )


PRODUCT_DAY_RECONCILIATION_SQL = _grain_sql("product_id")

ORDER_DAY_RECONCILIATION_SQL = _grain_sql("order_id")

PRODUCT_VARIANCE_ROLLUP_SQL = reconciliation_sql(
    """
, p AS (
  SELECT product_id, count(*) AS key_rows, count(*) FILTER (WHERE diff_class <> 'equal') AS unequal_rows,
         CAST(coalesce(sum(source_volume), 0) AS DECIMAL(38,2)) AS source_volume,
         CAST(coalesce(sum(table_volume), 0) AS DECIMAL(38,2)) AS table_volume,
         CAST(coalesce(sum(source_revenue), 0) AS DECIMAL(38,2)) AS source_revenue,
         CAST(coalesce(sum(table_revenue), 0) AS DECIMAL(38,2)) AS table_revenue
  FROM line_items GROUP BY product_id
)
SELECT product_id, key_rows, unequal_rows, source_volume, table_volume,
       CAST(source_volume - table_volume AS DECIMAL(38,2)) AS volume_variance,
       source_revenue, table_revenue, CAST(source_revenue - table_revenue AS DECIMAL(38,2)) AS revenue_variance
FROM p
"""
)
