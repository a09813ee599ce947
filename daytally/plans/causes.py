"""What each day's variance is made of."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators import totals as T
from daytally.operators.lineage import materialize
from daytally.plans.analytics import cross_day_pairs, near_miss_pairs, other_status_keys
from daytally.plans.base_sql import reconciliation_sql
from daytally.plans.feed import repeated_rows
from daytally.plans.reconcile import reconciliation
from daytally.sources.feed import day_file_rows
from daytally.spec import DEFAULT_SPEC, ReconSpec


def variance_causes(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per available day and cause, the line items it explains and their part of the variances.

    Every line item that differs has one cause, the first that holds of: settled on another day, key
    written differently, in the file under another status, not in the table, not in the file, sent
    twice, loaded twice, a feed or table measure that is missing or no number, and other values.
    What sums of rounded line items leave of the day's variance is ``rounding``, so a day's rows
    always add up to its variances.
    """
    r = reconciliation(spark, root, spec)
    key = ["business_date", *spec.key_columns]
    items = materialize(r.line_items.where(F.col("diff_class") != "equal"))

    def marked(rows: DataFrame, cause: str) -> DataFrame:
        return rows.select(*key, F.lit(cause).alias("_cause"))

    def side(pairs: DataFrame, day: str, prefix: str) -> DataFrame:
        return pairs.select(F.col(day).alias("business_date"), *[F.col(f"{prefix}{k}").alias(k) for k in spec.key_columns])

    moved = materialize(cross_day_pairs(items, spec=spec))
    respelled = materialize(near_miss_pairs(items, spec))
    # Only rows of keys that both sides have can explain a difference in value.
    both = items.where(F.col("diff_class").isin("value_mismatch", "null_measure")).select(*key)
    raw = day_file_rows(r._feed_in, spec, r._listing_all).where(F.col(spec.status_column) == spec.settled_value).join(both, key, "left_semi")
    sent = repeated_rows(raw, spec).join(r.listed.select("business_date", "file_name"), "file_name")
    feed = r.feed.where(F.col(spec.status_column) == spec.settled_value).join(both, key, "left_semi")
    table = T.table_rows(r.table, spec).join(both, key, "left_semi")
    values = [m.table_column for m in spec.measures]
    loaded = table.groupBy(*key, *values).count().where("count > 1")

    def unread(columns: list[str]):
        return F.greatest(*[F.col(c).isNull() for c in columns])

    found = [
        ("other_day", side(moved, "source_date", "").unionByName(side(moved, "table_date", ""))),
        ("key_text", side(respelled, "business_date", "source_").unionByName(side(respelled, "business_date", "table_"))),
        ("other_status", other_status_keys(r.feed, items, spec)),
        ("sent_twice", sent),
        ("loaded_twice", loaded),
        ("feed_measure", feed.where(unread([m.feed_column for m in spec.measures]))),
        ("table_measure", table.where(unread(values))),
    ]
    marks = marked(found[0][1], found[0][0])
    for name, rows in found[1:]:
        marks = marks.unionByName(marked(rows, name))
    marks = marks.groupBy(*key).agg(F.collect_set("_cause").alias("_causes"))

    has = lambda name: F.coalesce(F.array_contains("_causes", name), F.lit(False))
    cause = F.when(has("other_day"), "other_day").when(has("key_text"), "key_text").when(has("other_status"), "other_status")
    cause = cause.when(F.col("diff_class") == "source_only", "not_in_table").when(F.col("diff_class") == "table_only", "not_in_feed")
    for name in ("sent_twice", "loaded_twice", "feed_measure", "table_measure"):
        cause = cause.when(has(name), name)
    names = [m.name for m in spec.measures]
    parts = [(F.coalesce(f"source_{n}", F.lit(0)) - F.coalesce(f"table_{n}", F.lit(0))).alias(n) for n in names]
    causes = items.join(marks, key, "left").select("business_date", cause.otherwise("value").alias("cause"), *parts)
    causes = causes.groupBy("business_date", "cause").agg(F.count(F.lit(1)).alias("key_count"), *[F.sum(n).cast(spec.output_type).alias(f"{n}_variance") for n in names])
    causes = materialize(causes)

    explained = causes.groupBy("business_date").agg(*[F.sum(f"{n}_variance").alias(f"_{n}") for n in names])
    rest = [(F.col(f"{n}_variance") - F.coalesce(f"_{n}", F.lit(0))).cast(spec.output_type).alias(f"{n}_variance") for n in names]
    days = r.summary.where(F.col("status") != "error").join(explained, "business_date", "left")
    rounding = days.select("business_date", F.lit("rounding").alias("cause"), F.lit(0).cast("long").alias("key_count"), *rest)
    return causes.unionByName(rounding.where(" OR ".join(f"{n}_variance != 0" for n in names)))


# Equivalent SQL (DuckDB) over views of the input tables.
VARIANCE_CAUSES_SQL = reconciliation_sql(
    r"""
, cleaned AS (
  SELECT *, CASE WHEN regexp_full_match(order_id, '0+') THEN '0' ELSE regexp_replace(order_id, '^0+', '') END AS o,
         upper(regexp_replace(product_id, '^\s+|\s+$', '', 'g')) AS p
  FROM line_items WHERE diff_class IN ('source_only', 'table_only') AND order_id IS NOT NULL AND product_id IS NOT NULL
), moved AS (
  SELECT s.business_date AS a, t.business_date AS b, s.order_id, s.product_id
  FROM cleaned s JOIN cleaned t ON s.order_id = t.order_id AND s.product_id = t.product_id AND abs(s.business_date - t.business_date) = 1
  WHERE s.diff_class = 'source_only' AND t.diff_class = 'table_only'
), respelled AS (
  SELECT s.business_date, s.order_id AS so, s.product_id AS sp, t.order_id AS too, t.product_id AS tp
  FROM cleaned s JOIN cleaned t ON s.business_date = t.business_date AND s.o = t.o AND s.p = t.p
  WHERE s.diff_class = 'source_only' AND t.diff_class = 'table_only' AND (s.order_id <> t.order_id OR s.product_id <> t.product_id)
), marks AS (
  SELECT a AS business_date, order_id, product_id, 'other_day' AS mark FROM moved
  UNION SELECT b, order_id, product_id, 'other_day' FROM moved
  UNION SELECT business_date, so, sp, 'key_text' FROM respelled
  UNION SELECT business_date, too, tp, 'key_text' FROM respelled
  UNION SELECT business_date, order_id, product_id, 'other_status' FROM feed WHERE transaction_status IS DISTINCT FROM 'settled'
  UNION SELECT business_date, order_id, product_id, 'sent_twice' FROM feed WHERE transaction_status = 'settled'
        GROUP BY business_date, order_id, product_id, quantity_text, revenue_text, memo HAVING count(*) > 1
  UNION SELECT business_date, order_id, product_id, 'loaded_twice' FROM tbl
        GROUP BY business_date, order_id, product_id, processed_quantity, processed_revenue HAVING count(*) > 1
  UNION SELECT business_date, order_id, product_id, 'feed_measure' FROM feed
        WHERE transaction_status = 'settled' AND (quantity IS NULL OR revenue IS NULL)
  UNION SELECT business_date, order_id, product_id, 'table_measure' FROM tbl WHERE processed_quantity IS NULL OR processed_revenue IS NULL
), known AS (
  SELECT business_date, order_id, product_id, list(mark) AS m FROM marks
  WHERE order_id IS NOT NULL AND product_id IS NOT NULL GROUP BY business_date, order_id, product_id
), caused AS (
  SELECT l.business_date,
         CASE WHEN list_contains(m, 'other_day') AND diff_class IN ('source_only', 'table_only') THEN 'other_day'
              WHEN list_contains(m, 'key_text') THEN 'key_text'
              WHEN diff_class = 'table_only' AND list_contains(m, 'other_status') THEN 'other_status'
              WHEN diff_class = 'source_only' THEN 'not_in_table'
              WHEN diff_class = 'table_only' THEN 'not_in_feed'
              WHEN list_contains(m, 'sent_twice') THEN 'sent_twice'
              WHEN list_contains(m, 'loaded_twice') THEN 'loaded_twice'
              WHEN list_contains(m, 'feed_measure') THEN 'feed_measure'
              WHEN list_contains(m, 'table_measure') THEN 'table_measure'
              ELSE 'value' END AS cause,
         coalesce(source_volume, 0) - coalesce(table_volume, 0) AS v, coalesce(source_revenue, 0) - coalesce(table_revenue, 0) AS r
  FROM line_items l LEFT JOIN known k
    ON l.business_date = k.business_date AND l.order_id = k.order_id AND l.product_id = k.product_id
  WHERE diff_class <> 'equal'
), parts AS (
  SELECT business_date, cause, count(*) AS key_count, CAST(sum(v) AS DECIMAL(38,2)) AS volume_variance,
         CAST(sum(r) AS DECIMAL(38,2)) AS revenue_variance
  FROM caused GROUP BY business_date, cause
), rest AS (
  SELECT s.business_date, CAST(s.volume_variance - coalesce(sum(p.volume_variance), 0) AS DECIMAL(38,2)) AS v,
         CAST(s.revenue_variance - coalesce(sum(p.revenue_variance), 0) AS DECIMAL(38,2)) AS r
  FROM summary s LEFT JOIN parts p USING (business_date) WHERE s.status <> 'error'
  GROUP BY s.business_date, s.volume_variance, s.revenue_variance
)
SELECT * FROM parts
UNION ALL SELECT business_date, 'rounding', 0, v, r FROM rest WHERE v <> 0 OR r <> 0
"""
)
