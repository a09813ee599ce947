"""Equivalent SQL (DuckDB dialect) for the cleaned inputs of a reconciliation, over
views named after the input tables.  The SQL restates each job's result in plain
relational terms; tests run it in DuckDB and compare with the Spark jobs."""

# Day files, typed feed rows, settled feed rows, table rows, and the per-day and
# per-key sums of both sides, as common table expressions.  __FEED_FILES__ and
# __SETTLED_DATA__ stand for the listing and the table (a name or a subquery).
RECONCILIATION_INPUTS_TEMPLATE = r"""
WITH listing AS (
  SELECT file_name, landed_at, header,
         CASE WHEN regexp_full_match(file_name, 'Sales_Out_[0-9]{6}\.csv')
              THEN substr(file_name, 11, 6) END AS token
  FROM __FEED_FILES__
), listed AS (
  SELECT *, try_strptime('20' || token, '%Y%m%d')::DATE AS business_date FROM listing
), day_files AS (
  SELECT file_name, landed_at, header, business_date, header IS NOT NULL AS available
  FROM listed WHERE business_date IS NOT NULL
), available_days AS (
  SELECT business_date FROM day_files WHERE available
), feed AS (
  SELECT try_strptime('20' || substr(file_name, 11, 6), '%Y%m%d')::DATE AS business_date,
         file_name, line_no, order_id, product_id, transaction_status,
         CASE WHEN regexp_full_match(trim(quantity), '[+-]?[0-9]+([.][0-9]+)?')
              THEN TRY_CAST(trim(quantity) AS DECIMAL(18,4)) END AS quantity,
         CASE WHEN regexp_full_match(trim(revenue), '[+-]?[0-9]+([.][0-9]+)?')
              THEN TRY_CAST(trim(revenue) AS DECIMAL(18,4)) END AS revenue,
         (quantity IS NOT NULL AND NOT regexp_full_match(trim(quantity), '[+-]?[0-9]+([.][0-9]+)?'))
      OR (revenue IS NOT NULL AND NOT regexp_full_match(trim(revenue), '[+-]?[0-9]+([.][0-9]+)?')) AS invalid,
         memo, quantity AS quantity_text, revenue AS revenue_text
  FROM sales_feed
  WHERE regexp_full_match(file_name, 'Sales_Out_[0-9]{6}\.csv')
    AND try_strptime('20' || substr(file_name, 11, 6), '%Y%m%d') IS NOT NULL
), settled AS (
  SELECT business_date, file_name, line_no, order_id, product_id,
         coalesce(quantity, 0) AS quantity, coalesce(revenue, 0) AS revenue, invalid
  FROM feed WHERE transaction_status = 'settled'
), tbl AS (
  SELECT settlement_date AS business_date, order_id, product_id,
         processed_quantity, processed_revenue, loaded_at
  FROM __SETTLED_DATA__ WHERE settlement_date IS NOT NULL
), src_day AS (
  SELECT business_date, count(*) AS settled_rows, sum(quantity) AS sv, sum(revenue) AS sr,
         count(*) FILTER (WHERE invalid) AS invalid_rows
  FROM settled GROUP BY business_date
), tbl_day AS (
  SELECT business_date, count(*) AS row_count, sum(processed_quantity) AS tv,
         sum(processed_revenue) AS tr
  FROM tbl GROUP BY business_date
), scope AS (
  SELECT business_date, bool_or(available) AS available FROM (
    SELECT business_date, available FROM day_files
    UNION ALL SELECT business_date, false FROM tbl_day
  ) GROUP BY business_date
), summary AS (
  SELECT s.business_date,
         CASE WHEN NOT s.available THEN 'error'
              WHEN round(coalesce(a.sv, 0), 2) = round(coalesce(b.tv, 0), 2)
               AND round(coalesce(a.sr, 0), 2) = round(coalesce(b.tr, 0), 2) THEN 'match'
              ELSE 'mismatch' END AS status,
         CASE WHEN s.available THEN CAST(round(coalesce(a.sv, 0), 2) AS DECIMAL(38,2)) END AS source_volume,
         CASE WHEN s.available THEN CAST(round(coalesce(b.tv, 0), 2) AS DECIMAL(38,2)) END AS table_volume,
         CASE WHEN s.available THEN CAST(round(coalesce(a.sv, 0), 2) - round(coalesce(b.tv, 0), 2) AS DECIMAL(38,2)) END AS volume_variance,
         CASE WHEN s.available THEN CAST(round(coalesce(a.sr, 0), 2) AS DECIMAL(38,2)) END AS source_revenue,
         CASE WHEN s.available THEN CAST(round(coalesce(b.tr, 0), 2) AS DECIMAL(38,2)) END AS table_revenue,
         CASE WHEN s.available THEN CAST(round(coalesce(a.sr, 0), 2) - round(coalesce(b.tr, 0), 2) AS DECIMAL(38,2)) END AS revenue_variance,
         CASE WHEN s.available THEN coalesce(a.invalid_rows, 0) END AS invalid_rows
  FROM scope s LEFT JOIN src_day a USING (business_date) LEFT JOIN tbl_day b USING (business_date)
), src_keys AS (
  SELECT business_date, order_id, product_id, count(*) AS row_count,
         CAST(round(sum(quantity), 2) AS DECIMAL(38,2)) AS source_volume,
         CAST(round(sum(revenue), 2) AS DECIMAL(38,2)) AS source_revenue
  FROM settled GROUP BY business_date, order_id, product_id
), tbl_keys AS (
  SELECT business_date, order_id, product_id, count(*) AS row_count,
         CAST(round(sum(processed_quantity), 2) AS DECIMAL(38,2)) AS table_volume,
         CAST(round(sum(processed_revenue), 2) AS DECIMAL(38,2)) AS table_revenue
  FROM tbl GROUP BY business_date, order_id, product_id
), paired AS (
  SELECT s.business_date, s.order_id, s.product_id, s.source_volume, t.table_volume,
         s.source_revenue, t.table_revenue
  FROM src_keys s JOIN tbl_keys t
    ON s.business_date = t.business_date AND s.order_id = t.order_id AND s.product_id = t.product_id
), key_mismatches AS (
  SELECT * FROM paired
  WHERE source_volume <> table_volume OR source_revenue <> table_revenue
), details AS (
  SELECT k.* FROM key_mismatches k
  WHERE k.business_date IN (SELECT business_date FROM summary WHERE status = 'mismatch')
), avail_src AS (
  SELECT * FROM src_keys WHERE business_date IN (SELECT business_date FROM available_days)
), avail_tbl AS (
  SELECT * FROM tbl_keys WHERE business_date IN (SELECT business_date FROM available_days)
), line_items AS (
  SELECT coalesce(s.business_date, t.business_date) AS business_date,
         coalesce(s.order_id, t.order_id) AS order_id,
         coalesce(s.product_id, t.product_id) AS product_id,
         s.source_volume, t.table_volume,
         CAST(CASE WHEN s.business_date IS NULL THEN 0 ELSE s.source_volume END
              - CASE WHEN t.business_date IS NULL THEN 0 ELSE t.table_volume END AS DECIMAL(38,2)) AS volume_variance,
         s.source_revenue, t.table_revenue,
         CAST(CASE WHEN s.business_date IS NULL THEN 0 ELSE s.source_revenue END
              - CASE WHEN t.business_date IS NULL THEN 0 ELSE t.table_revenue END AS DECIMAL(38,2)) AS revenue_variance,
         CASE WHEN t.business_date IS NULL THEN 'source_only'
              WHEN s.business_date IS NULL THEN 'table_only'
              WHEN (s.source_volume <> t.table_volume OR s.source_revenue <> t.table_revenue) THEN 'value_mismatch'
              WHEN (s.source_volume <> t.table_volume OR s.source_revenue <> t.table_revenue) IS NULL THEN 'null_measure'
              ELSE 'equal' END AS diff_class
  FROM avail_src s FULL JOIN avail_tbl t
    ON s.business_date = t.business_date AND s.order_id = t.order_id AND s.product_id = t.product_id
)
"""


def reconciliation_sql(select: str, feed_files: str = "feed_files", settled_data: str = "settled_data") -> str:
    """The input CTEs followed by ``select`` (which may start with more CTEs: ``, x AS (...)``)."""
    head = RECONCILIATION_INPUTS_TEMPLATE.replace("__FEED_FILES__", feed_files).replace("__SETTLED_DATA__", settled_data)
    return head + select
