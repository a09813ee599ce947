"""Analyses over reconciliation results: scorecards, rankings, streaks, hidden and
unexplained differences, cross-day and near-miss key matching."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daytally.functions.dates import hours_after_day_end
from daytally.functions.measures import round_measure, zero_if_empty
from daytally.operators import totals as T
from daytally.operators.graph import connected_components
from daytally.plans.base_sql import reconciliation_sql
from daytally.plans.reconcile import reconciliation
from daytally.spec import DEFAULT_SPEC, ReconSpec

CLASSES = ("value_mismatch", "null_measure", "source_only", "table_only")


def monthly_recon_scorecard(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per calendar month: days by status and the net and absolute variances."""
    s = reconciliation(spark, root, spec).summary
    zero = F.lit(0).cast(spec.output_type)
    ok = F.col("status") != "error"
    agg = s.groupBy(F.trunc("business_date", "month").alias("month_start")).agg(
        F.count(F.lit(1)).alias("days"),
        F.count(F.when(F.col("status") == "match", 1)).alias("match_days"),
        F.count(F.when(F.col("status") == "mismatch", 1)).alias("mismatch_days"),
        F.count(F.when(F.col("status") == "error", 1)).alias("error_days"),
        F.sum(F.when(ok, F.col("volume_variance"))).alias("nv"),
        F.sum(F.when(ok, F.col("revenue_variance"))).alias("nr"),
        F.sum(F.when(ok, F.abs("revenue_variance"))).alias("ar"),
    )
    return agg.select(
        "month_start",
        *[F.col(c).cast("long") for c in ("days", "match_days", "mismatch_days", "error_days")],
        F.coalesce(F.col("nv"), zero).cast(spec.output_type).alias("net_volume_variance"),
        F.coalesce(F.col("nr"), zero).cast(spec.output_type).alias("net_revenue_variance"),
        F.coalesce(F.col("ar"), zero).cast(spec.output_type).alias("abs_revenue_variance"),
    )


def _ranked(df: DataFrame, order: list, n: int) -> DataFrame:
    """Top ``n`` rows by ``order`` with a gap-free rank.  The sort-and-limit runs as a
    per-partition top-n followed by a merge of at most n rows per partition; the rank
    window then orders only those ``n`` rows."""
    top = df.orderBy(*order).limit(n)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def top_variance_days(spark: SparkSession, root: str, n: int = 20, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The mismatch days with the largest absolute revenue variance."""
    s = reconciliation(spark, root, spec).summary.where(F.col("status") == "mismatch")
    order = [F.abs("revenue_variance").desc(), F.abs("volume_variance").desc(), F.col("business_date").asc()]
    return _ranked(s, order, n).select("rank", "business_date", "revenue_variance", "volume_variance")


def top_revenue_variance_keys(spark: SparkSession, root: str, n: int = 100, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The line items with the largest absolute revenue difference over all available days."""
    li = reconciliation(spark, root, spec).line_items.where(F.col("revenue_variance").isNotNull())
    order = [
        F.abs("revenue_variance").desc(),
        F.col("business_date").asc(),
        F.col("order_id").asc_nulls_last(),
        F.col("product_id").asc_nulls_last(),
        F.col("diff_class").asc(),
    ]
    return _ranked(li, order, n).select(
        "rank", "business_date", "order_id", "product_id", "diff_class", "source_revenue", "table_revenue", "revenue_variance"
    )


def mismatch_streaks(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Maximal runs of consecutive calendar days that all mismatch.

    Gaps and islands: consecutive days share ``day number - rank``.  The input has one
    row per calendar day, so the ordered window is bounded by the calendar (about 366
    rows a year), not by the data volume.
    """
    s = reconciliation(spark, root, spec).summary.where(F.col("status") == "mismatch")
    w = Window.orderBy("business_date")
    runs = s.withColumn("_island", F.unix_date("business_date") - F.row_number().over(w))
    return runs.groupBy("_island").agg(
        F.min("business_date").alias("start_date"),
        F.max("business_date").alias("end_date"),
        F.count(F.lit(1)).alias("days"),
        F.sum("revenue_variance").cast(spec.output_type).alias("revenue_variance"),
    ).drop("_island")


def _class_counts(line_items: DataFrame) -> DataFrame:
    return line_items.groupBy("business_date").agg(
        *[F.count(F.when(F.col("diff_class") == c, 1)).alias(f"{c}_keys") for c in CLASSES],
        F.sum(F.when(F.col("diff_class") != "equal", F.abs("revenue_variance"))).alias("_abs_rev"),
    )


def hidden_offset_days(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Days that match on totals while line items disagree, because errors cancel out."""
    r = reconciliation(spark, root, spec)
    match_days = r.summary_via_keys.where(F.col("status") == "match").select("business_date")
    counts = _class_counts(r.line_items.where(F.col("diff_class") != "equal"))
    out = counts.join(match_days, "business_date", "left_semi")
    return out.select(
        "business_date",
        *[F.col(f"{c}_keys").cast("long") for c in CLASSES],
        F.coalesce(F.col("_abs_rev"), F.lit(0)).cast(spec.output_type).alias("abs_revenue_difference"),
    )


def unexplained_mismatch_days(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Mismatch days without any detail row, with the one-sided and NULL-measure keys
    that explain them instead."""
    r = reconciliation(spark, root, spec)
    days = r.summary_via_keys.where(F.col("status") == "mismatch")
    # A detail row of a mismatch day is a key whose values differ, and those are counted anyway.
    out = days.join(_class_counts(r.line_items), "business_date", "left").where(F.coalesce("value_mismatch_keys", F.lit(0)) == 0)
    return out.select(
        "business_date",
        *[F.coalesce(F.col(f"{c}_keys"), F.lit(0)).cast("long").alias(f"{c}_keys") for c in ("source_only", "table_only", "null_measure")],
        "invalid_rows",
        "volume_variance",
        "revenue_variance",
    )


def rolling_variance_7d(spark: SparkSession, root: str, window_days: int = 7, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Trailing seven-calendar-day revenue variance and counts of mismatch and error days.

    Each day is copied to the ``window_days`` days whose window holds it and the copies
    are grouped by that target day: an equi-join and one aggregation, with no ordered
    window over all days.
    """
    s = reconciliation(spark, root, spec).summary
    spread = s.select(
        F.explode(F.sequence(F.col("business_date"), F.date_add("business_date", window_days - 1))).alias("target"),
        "status",
        "revenue_variance",
    )
    scope = s.select(F.col("business_date").alias("target"))
    agg = spread.join(scope, "target", "inner").groupBy("target").agg(
        F.sum(F.when(F.col("status") != "error", F.col("revenue_variance"))).alias("rv"),
        F.count(F.when(F.col("status") == "mismatch", 1)).alias("mismatch_days_7d"),
        F.count(F.when(F.col("status") == "error", 1)).alias("error_days_7d"),
    )
    return agg.select(
        F.col("target").alias("business_date"),
        F.coalesce(F.col("rv"), F.lit(0)).cast(spec.output_type).alias("revenue_variance_7d"),
        F.col("mismatch_days_7d").cast("long"),
        F.col("error_days_7d").cast("long"),
    )


def _one_sided(line_items: DataFrame, cls: str, spec: ReconSpec) -> DataFrame:
    out = line_items.where(F.col("diff_class") == cls)
    for k in spec.key_columns:
        out = out.where(F.col(k).isNotNull())
    return out


def _same_values(spec: ReconSpec):
    same = F.lit(True)
    for m in spec.measures:
        same = same & (F.col(f"source_{m.name}") == F.col(f"table_{m.name}"))
    return F.coalesce(same, F.lit(False))


def cross_day_key_matches(spark: SparkSession, root: str, window_days: int = 1, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys missing from the table on one day and found only in the table on an
    adjacent day: late or early settlement.

    Each source-only key is copied to the candidate table days within the window and
    joined on (order, product, day) — an equi-join, never a range join.
    """
    return cross_day_pairs(reconciliation(spark, root, spec).line_items, window_days, spec)


def cross_day_pairs(li: DataFrame, window_days: int = 1, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The pairs among classified line items, see :func:`cross_day_key_matches`."""
    keys = list(spec.key_columns)
    src = _one_sided(li, "source_only", spec).select(
        *keys,
        F.col("business_date").alias("source_date"),
        "source_volume",
        "source_revenue",
        F.explode(
            F.array(*[F.lit(d) for d in range(-window_days, window_days + 1) if d != 0])
        ).alias("day_shift"),
    ).withColumn("table_date", F.date_add("source_date", F.col("day_shift")))
    tbl = _one_sided(li, "table_only", spec).select(
        *keys, F.col("business_date").alias("table_date"), "table_volume", "table_revenue"
    )
    j = src.join(tbl, [*keys, "table_date"], "inner")
    return j.select(
        *keys,
        "source_date",
        "table_date",
        F.col("day_shift").cast("int"),
        "source_volume",
        "table_volume",
        "source_revenue",
        "table_revenue",
        _same_values(spec).alias("same_values"),
    )


def normalized_order(c):
    """Order number without leading zeros; all zeros become ``0``."""
    return F.when(c.rlike("^0+$"), F.lit("0")).otherwise(F.regexp_replace(c, "^0+", ""))


def normalized_product(c):
    """Product code trimmed of surrounding white space, in ASCII upper case."""
    trimmed = F.regexp_replace(c, r"^\s+|\s+$", "")
    return F.translate(trimmed, "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")


def near_miss_keys(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """One-sided keys of a day that would pair after cleaning the key text: leading
    zeros in order numbers, case or surrounding spaces in product codes."""
    return near_miss_pairs(reconciliation(spark, root, spec).line_items, spec)


def near_miss_pairs(li: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The pairs among classified line items, see :func:`near_miss_keys`."""
    src = _one_sided(li, "source_only", spec).select(
        "business_date",
        F.col("order_id").alias("source_order_id"),
        F.col("product_id").alias("source_product_id"),
        normalized_order(F.col("order_id")).alias("_o"),
        normalized_product(F.col("product_id")).alias("_p"),
        "source_volume",
        "source_revenue",
    )
    tbl = _one_sided(li, "table_only", spec).select(
        "business_date",
        F.col("order_id").alias("table_order_id"),
        F.col("product_id").alias("table_product_id"),
        normalized_order(F.col("order_id")).alias("_o"),
        normalized_product(F.col("product_id")).alias("_p"),
        "table_volume",
        "table_revenue",
    )
    j = src.join(tbl, ["business_date", "_o", "_p"], "inner").where(
        (F.col("source_order_id") != F.col("table_order_id")) | (F.col("source_product_id") != F.col("table_product_id"))
    )
    return j.select(
        "business_date",
        "source_order_id",
        "source_product_id",
        "table_order_id",
        "table_product_id",
        "source_revenue",
        "table_revenue",
        _same_values(spec).alias("same_values"),
    )


def non_settled_in_table(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Table-only keys whose order and product do appear in the day's file, but under
    a status other than exactly settled."""
    r = reconciliation(spark, root, spec)
    return other_status_keys(r.feed, r.line_items, spec)


def other_status_keys(feed: DataFrame, li: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The keys among classified line items, see :func:`non_settled_in_table`."""
    keys = list(spec.key_columns)
    status = F.col(spec.status_column)
    others = (
        feed.where(status.isNull() | (status != spec.settled_value))
        .groupBy("business_date", *keys)
        .agg(
            F.array_sort(F.collect_set(status)).alias("feed_statuses"),
            F.max(status.isNull()).alias("has_null_status"),
        )
    )
    tbl = _one_sided(li, "table_only", spec).select("business_date", *keys, "table_volume", "table_revenue")
    return tbl.join(others, ["business_date", *keys], "inner")


# Equivalent SQL (DuckDB) restating the jobs above over views of the input tables.
MONTHLY_RECON_SCORECARD_SQL = reconciliation_sql(
    """
SELECT date_trunc('month', business_date)::DATE AS month_start, count(*) AS days,
       count(*) FILTER (WHERE status = 'match') AS match_days,
       count(*) FILTER (WHERE status = 'mismatch') AS mismatch_days,
       count(*) FILTER (WHERE status = 'error') AS error_days,
       CAST(coalesce(sum(volume_variance) FILTER (WHERE status <> 'error'), 0) AS DECIMAL(38,2)) AS net_volume_variance,
       CAST(coalesce(sum(revenue_variance) FILTER (WHERE status <> 'error'), 0) AS DECIMAL(38,2)) AS net_revenue_variance,
       CAST(coalesce(sum(abs(revenue_variance)) FILTER (WHERE status <> 'error'), 0) AS DECIMAL(38,2)) AS abs_revenue_variance
FROM summary GROUP BY 1
"""
)

TOP_VARIANCE_DAYS_SQL = reconciliation_sql(
    """
, r AS (
  SELECT CAST(row_number() OVER (ORDER BY abs(revenue_variance) DESC, abs(volume_variance) DESC, business_date) AS INTEGER) AS rank,
         business_date, revenue_variance, volume_variance
  FROM summary WHERE status = 'mismatch'
)
SELECT * FROM r WHERE rank <= 20
"""
)

TOP_REVENUE_VARIANCE_KEYS_SQL = reconciliation_sql(
    """
, r AS (
  SELECT CAST(row_number() OVER (ORDER BY abs(revenue_variance) DESC, business_date,
              order_id ASC NULLS LAST, product_id ASC NULLS LAST, diff_class) AS INTEGER) AS rank,
         business_date, order_id, product_id, diff_class, source_revenue, table_revenue, revenue_variance
  FROM line_items WHERE revenue_variance IS NOT NULL
)
SELECT * FROM r WHERE rank <= 100
"""
)

MISMATCH_STREAKS_SQL = reconciliation_sql(
    """
, m AS (
  SELECT business_date, revenue_variance,
         business_date - CAST(row_number() OVER (ORDER BY business_date) AS INTEGER) AS island
  FROM summary WHERE status = 'mismatch'
)
SELECT min(business_date) AS start_date, max(business_date) AS end_date, count(*) AS days,
       CAST(sum(revenue_variance) AS DECIMAL(38,2)) AS revenue_variance
FROM m GROUP BY island
"""
)

HIDDEN_OFFSET_DAYS_SQL = reconciliation_sql(
    """
SELECT l.business_date,
       count(*) FILTER (WHERE diff_class = 'value_mismatch') AS value_mismatch_keys,
       count(*) FILTER (WHERE diff_class = 'null_measure') AS null_measure_keys,
       count(*) FILTER (WHERE diff_class = 'source_only') AS source_only_keys,
       count(*) FILTER (WHERE diff_class = 'table_only') AS table_only_keys,
       CAST(coalesce(sum(abs(l.revenue_variance)), 0) AS DECIMAL(38,2)) AS abs_revenue_difference
FROM line_items l JOIN summary s USING (business_date)
WHERE s.status = 'match' AND l.diff_class <> 'equal'
GROUP BY l.business_date
"""
)

UNEXPLAINED_MISMATCH_DAYS_SQL = reconciliation_sql(
    """
SELECT s.business_date,
       count(l.diff_class) FILTER (WHERE l.diff_class = 'source_only') AS source_only_keys,
       count(l.diff_class) FILTER (WHERE l.diff_class = 'table_only') AS table_only_keys,
       count(l.diff_class) FILTER (WHERE l.diff_class = 'null_measure') AS null_measure_keys,
       s.invalid_rows, s.volume_variance, s.revenue_variance
FROM summary s LEFT JOIN line_items l USING (business_date)
WHERE s.status = 'mismatch' AND s.business_date NOT IN (SELECT business_date FROM details)
GROUP BY s.business_date, s.invalid_rows, s.volume_variance, s.revenue_variance
"""
)

ROLLING_VARIANCE_7D_SQL = reconciliation_sql(
    """
SELECT a.business_date,
       CAST(coalesce(sum(b.revenue_variance) FILTER (WHERE b.status <> 'error'), 0) AS DECIMAL(38,2)) AS revenue_variance_7d,
       count(*) FILTER (WHERE b.status = 'mismatch') AS mismatch_days_7d,
       count(*) FILTER (WHERE b.status = 'error') AS error_days_7d
FROM summary a JOIN summary b ON b.business_date BETWEEN a.business_date - 6 AND a.business_date
GROUP BY a.business_date
"""
)

CROSS_DAY_KEY_MATCHES_SQL = reconciliation_sql(
    """
SELECT s.order_id, s.product_id, s.business_date AS source_date, t.business_date AS table_date,
       CAST(t.business_date - s.business_date AS INTEGER) AS day_shift,
       s.source_volume, t.table_volume, s.source_revenue, t.table_revenue,
       coalesce(s.source_volume = t.table_volume AND s.source_revenue = t.table_revenue, false) AS same_values
FROM line_items s JOIN line_items t
  ON s.order_id = t.order_id AND s.product_id = t.product_id
 AND abs(t.business_date - s.business_date) = 1
WHERE s.diff_class = 'source_only' AND t.diff_class = 'table_only'
"""
)

NEAR_MISS_KEYS_SQL = reconciliation_sql(
    r"""
, one_sided AS (
  SELECT *, CASE WHEN regexp_full_match(order_id, '0+') THEN '0' ELSE regexp_replace(order_id, '^0+', '') END AS o,
         upper(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) AS p
  FROM line_items WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
SELECT s.business_date, s.order_id AS source_order_id, s.product_id AS source_product_id,
       t.order_id AS table_order_id, t.product_id AS table_product_id,
       s.source_revenue, t.table_revenue,
       coalesce(s.source_volume = t.table_volume AND s.source_revenue = t.table_revenue, false) AS same_values
FROM one_sided s JOIN one_sided t ON s.business_date = t.business_date AND s.o = t.o AND s.p = t.p
WHERE s.diff_class = 'source_only' AND t.diff_class = 'table_only'
  AND (s.order_id <> t.order_id OR s.product_id <> t.product_id)
"""
)

NON_SETTLED_IN_TABLE_SQL = reconciliation_sql(
    """
, others AS (
  SELECT business_date, order_id, product_id,
         list_sort(list_distinct(list(transaction_status))) AS feed_statuses,
         bool_or(transaction_status IS NULL) AS has_null_status
  FROM feed WHERE transaction_status IS NULL OR transaction_status <> 'settled'
  GROUP BY business_date, order_id, product_id
)
SELECT l.business_date, l.order_id, l.product_id, l.table_volume, l.table_revenue, o.feed_statuses, o.has_null_status
FROM line_items l JOIN others o
  ON l.business_date = o.business_date AND l.order_id = o.order_id AND l.product_id = o.product_id
WHERE l.diff_class = 'table_only'
"""
)


def day_offset_edges(line_items: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Edges between days that one key moves between: source-only on one day and
    table-only on another.

    For one key, every source-only day is linked to every table-only day other than
    itself, and these links make all the key's days one connected set as soon as the
    key has both kinds and two distinct days.  So each such key links its days to
    its earliest day (a star) instead of emitting every pair.
    """
    keys = list(spec.key_columns)
    one = line_items.where(F.col("diff_class").isin("source_only", "table_only"))
    for k in keys:
        one = one.where(F.col(k).isNotNull())
    one = one.select(*keys, "business_date", (F.col("diff_class") == "source_only").alias("_s"))
    per_key = one.groupBy(*keys).agg(
        F.min("business_date").alias("_root"),
        F.max("business_date").alias("_last"),
        F.max(F.col("_s").cast("int")).alias("_has_s"),
        F.max((~F.col("_s")).cast("int")).alias("_has_t"),
    )
    linked = per_key.where((F.col("_has_s") == 1) & (F.col("_has_t") == 1) & (F.col("_root") != F.col("_last")))
    return (
        one.join(linked, keys)
        .where(F.col("business_date") != F.col("_root"))
        .select(F.col("_root").alias("src"), F.col("business_date").alias("dst"))
        .distinct()
    )


def day_offset_clusters(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Days linked by keys that are one-sided on both, grouped into clusters so
    offsetting misplacements are reviewed together."""
    li = reconciliation(spark, root, spec).line_items
    comps = connected_components(day_offset_edges(li, spec))
    sizes = comps.groupBy("component").agg(F.count(F.lit(1)).alias("days"))
    return comps.join(sizes, "component").select(
        F.col("node").alias("business_date"), F.col("component").alias("cluster_id"), F.col("days").cast("long")
    )


def late_load_profile(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per settlement day, how the table's rows spread over load delays, measured from
    the end of the day (midnight UTC): by the end of the next day, within a week,
    or later; with the longest delay in hours.  It sizes cut-offs such as the one
    used for late-load verdict changes."""
    t = T.table_rows(reconciliation(spark, root, spec).table, spec)
    lag = hours_after_day_end(spec.table_loaded_column, "business_date")
    agg = t.select("business_date", lag.alias("_lag")).groupBy("business_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col("_lag") <= 24, 1)).alias("loaded_by_next_day"),
        F.count(F.when((F.col("_lag") > 24) & (F.col("_lag") <= 168), 1)).alias("loaded_within_week"),
        F.count(F.when(F.col("_lag") > 168, 1)).alias("loaded_later"),
        F.max("_lag").alias("max_lag_hours"),
    )
    return agg.select(
        "business_date",
        *[F.col(c).cast("long") for c in ("row_count", "loaded_by_next_day", "loaded_within_week", "loaded_later")],
        "max_lag_hours",
    )


def repeated_load_impact(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per reconciled day with repeated table rows (identical values, any load time):
    the extra copies, the volume and revenue they add, and the verdict the day would
    get without them — telling double loads apart from other causes of a mismatch."""
    r = reconciliation(spark, root, spec)
    cols = ["business_date", *spec.key_columns, *[m.table_column for m in spec.measures]]
    groups = T.table_rows(r.table, spec).groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies"))
    extra = groups.where(F.col("_copies") > 1).groupBy("business_date").agg(
        F.sum(F.col("_copies") - 1).alias("repeated_rows"),
        *[
            F.sum(F.coalesce(F.col(m.table_column), F.lit(0)) * (F.col("_copies") - 1)).alias(f"_x_{m.name}")
            for m in spec.measures
        ],
    )
    src = T.source_day_sums(r.settled, spec)
    days = r.summary.where(F.col("status") != "error").select("business_date", "status")
    j = extra.join(days, "business_date").join(src, "business_date", "left").join(r.table_day_sums, "business_date", "left")
    equal = F.lit(True)
    out = []
    for m in spec.measures:
        s = round_measure(zero_if_empty(f"src_{m.name}", spec), spec)
        t = round_measure(zero_if_empty(f"tbl_{m.name}", spec) - F.col(f"_x_{m.name}"), spec)
        equal = equal & (s == t)
        out.append(round_measure(F.col(f"_x_{m.name}"), spec).alias(f"excess_{m.name}"))
    return j.select(
        "business_date",
        F.col("repeated_rows").cast("long"),
        *out,
        "status",
        F.when(equal, "match").otherwise("mismatch").alias("status_without_repeats"),
    )


LATE_LOAD_PROFILE_SQL = reconciliation_sql(
    """
, lags AS (
  SELECT business_date,
         (epoch_us(loaded_at) - epoch_us(CAST(business_date + 1 AS TIMESTAMP))) / 3600000000.0 AS lag
  FROM tbl
)
SELECT business_date, count(*) AS row_count,
       count(*) FILTER (WHERE lag <= 24) AS loaded_by_next_day,
       count(*) FILTER (WHERE lag > 24 AND lag <= 168) AS loaded_within_week,
       count(*) FILTER (WHERE lag > 168) AS loaded_later,
       max(lag) AS max_lag_hours
FROM lags GROUP BY business_date
"""
)

REPEATED_LOAD_IMPACT_SQL = reconciliation_sql(
    """
, groups AS (
  SELECT business_date, order_id, product_id, processed_quantity, processed_revenue, count(*) AS copies
  FROM tbl GROUP BY business_date, order_id, product_id, processed_quantity, processed_revenue
), extra AS (
  SELECT business_date, sum(copies - 1) AS repeated_rows,
         sum(coalesce(processed_quantity, 0) * (copies - 1)) AS xv,
         sum(coalesce(processed_revenue, 0) * (copies - 1)) AS xr
  FROM groups WHERE copies > 1 GROUP BY business_date
)
SELECT e.business_date, e.repeated_rows,
       CAST(round(e.xv, 2) AS DECIMAL(38,2)) AS excess_volume,
       CAST(round(e.xr, 2) AS DECIMAL(38,2)) AS excess_revenue,
       s.status,
       CASE WHEN round(coalesce(a.sv, 0), 2) = round(coalesce(b.tv, 0) - e.xv, 2)
             AND round(coalesce(a.sr, 0), 2) = round(coalesce(b.tr, 0) - e.xr, 2)
            THEN 'match' ELSE 'mismatch' END AS status_without_repeats
FROM extra e JOIN summary s USING (business_date)
LEFT JOIN src_day a USING (business_date) LEFT JOIN tbl_day b USING (business_date)
WHERE s.status <> 'error'
"""
)
