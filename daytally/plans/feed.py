"""Jobs over the landing folder and the raw feed rows: token parsing, header checks,
typed and settled feeds, profiles, quarantines and repeated rows."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import hours_after_day_end, utc_date
from daytally.functions.measures import is_invalid_measure, parse_measure, round_measure
from daytally.plans.base_sql import reconciliation_sql
from daytally.sinks.results import StoredRuns, scratch_folder
from daytally.sources import feed as S
from daytally.sources.tables import SourceTables
from daytally.spec import DEFAULT_SPEC, ReconSpec

_WS = r"^[ \t]+|[ \t]+$"


def parse_feed_tokens(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Every listed file name with its yyMMdd token, business day and day-file flag."""
    return S.day_file_listing(SourceTables.from_folder(spark, root).feed_files, spec)


def load_daily_feed(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows of every landed day file, typed: business date from the file name, decimal
    measures, and an invalid flag for measure text that is not a plain decimal."""
    t = SourceTables.from_folder(spark, root)
    return as_rows(S.typed_feed(t.sales_feed, spec, t.feed_files), spec)


def as_rows(typed: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Typed feed rows with measures of the processed table's type (NULL if too large for it)."""
    return typed.withColumns({m.feed_column: F.col(m.feed_column).try_cast(spec.row_type) for m in spec.measures})


def write_typed_feed(spark: SparkSession, root: str, out_path: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Store the typed feed, partitioned by business day, as the new content of the table at
    ``out_path``, and return the per-file report of invalid measures.

    Rows are brought together by day before they are written, so a day has few files; Spark
    splits busy days by their measured size.
    """
    stored = StoredRuns(spark, out_path)
    rows = load_daily_feed(spark, root, spec).hint("rebalance", "business_date")
    stored.replace(rows, partition_by="business_date")
    return stored.read().groupBy("business_date", "file_name").agg(
        F.count(F.lit(1)).alias("row_count"), F.count(F.when(F.col("invalid"), 1)).alias("invalid_rows")
    )


def stored_daily_feed(spark: SparkSession, root: str, out_path: str | None = None, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Store the typed feed by business day (in a new scratch folder by default) and return it as stored."""
    out_path = out_path or scratch_folder(spark, "typed-feed")
    write_typed_feed(spark, root, out_path, spec)
    return StoredRuns(spark, out_path).read().select(*load_daily_feed(spark, root, spec).columns)


def settled_feed_rows(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Settled rows of day files with blank or broken measures filled with zero and flagged."""
    t = SourceTables.from_folder(spark, root)
    typed = S.typed_feed(t.sales_feed, spec, t.feed_files)
    return as_rows(S.settled_rows(typed, spec), spec).select(
        "business_date", "file_name", "line_no", *spec.key_columns, *[m.feed_column for m in spec.measures], "invalid"
    )


def header_check(feed_files: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Missing, extra and reordered columns of each listed header, before any read."""
    required = F.array(*[F.lit(c) for c in spec.required_columns])
    names = F.split(F.col("header"), ",", -1)
    present_in_header_order = F.filter(names, lambda x: F.array_contains(required, x))
    present_in_required_order = F.filter(required, lambda x: F.array_contains(names, x))
    return feed_files.where(F.col("header").isNotNull()).select(
        "file_name",
        "header",
        F.filter(required, lambda x: ~F.array_contains(names, x)).alias("missing_columns"),
        F.filter(names, lambda x: ~F.array_contains(required, x)).alias("extra_columns"),
        (present_in_header_order != present_in_required_order).alias("reordered"),
        (F.col("header") == F.lit(",".join(spec.required_columns))).alias("canonical"),
    )


def feed_header_check(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Header validation of every listed file with a header."""
    return header_check(SourceTables.from_folder(spark, root).feed_files, spec)


def table_period_slice(
    spark: SparkSession,
    root: str,
    start: _dt.date = _dt.date(2024, 5, 1),
    end: _dt.date = _dt.date(2024, 5, 31),
    spec: ReconSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Processed-table rows of the requested days, unchanged; the range predicate is
    pushed into the scan (and prunes partitions of a date-partitioned table)."""
    t = SourceTables.from_folder(spark, root).settled_data
    d = F.col(spec.table_date_column)
    return t.where((d >= F.lit(start)) & (d <= F.lit(end)))


def invalid_measure_rows(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Quarantine: day-file rows whose quantity or revenue text is not a plain decimal,
    whatever their status, with the raw text kept for follow-up."""
    t = SourceTables.from_folder(spark, root)
    rows = S.day_file_rows(t.sales_feed, spec, t.feed_files)
    q, r = (m.feed_column for m in spec.measures)
    bad_q, bad_r = is_invalid_measure(q), is_invalid_measure(r)
    return rows.select(
        "business_date",
        "file_name",
        "line_no",
        spec.status_column,
        F.col(q).alias("quantity_text"),
        F.col(r).alias("revenue_text"),
        bad_q.alias("bad_quantity"),
        bad_r.alias("bad_revenue"),
    ).where(F.col("bad_quantity") | F.col("bad_revenue"))


def quarantine_invalid_rows(spark: SparkSession, root: str, out_path: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Store the invalid-measure rows as the new content of their own table, and return it as
    stored.  Rows that a corrected file no longer has leave the table."""
    stored = StoredRuns(spark, out_path)
    stored.replace(invalid_measure_rows(spark, root, spec).hint("rebalance", "business_date"), partition_by="business_date")
    return stored.read()


def stored_invalid_rows(spark: SparkSession, root: str, out_path: str | None = None, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Quarantine the invalid-measure rows (in a new scratch folder by default) and return them as stored."""
    stored = quarantine_invalid_rows(spark, root, out_path or scratch_folder(spark, "quarantine"), spec)
    return stored.select(*invalid_measure_rows(spark, root, spec).columns)


def files_to_set_aside(feed_files: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Listed day files whose header lacks a required column: they must not be read
    as if complete (see also ``read_daily_csv(set_aside=...)``)."""
    checked = header_check(feed_files, spec)
    day = S.day_file_listing(feed_files, spec).where("is_day_file").select("file_name", "business_date")
    return checked.where(F.size("missing_columns") > 0).join(day, "file_name").select(
        "business_date", "file_name", "header", "missing_columns"
    )


def _near_settled(status, spec: ReconSpec):
    cleaned = F.translate(F.regexp_replace(status, _WS, ""), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return (status != spec.settled_value) & (cleaned == spec.settled_value)


def feed_status_profile(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Each raw status spelling of day-file rows: rows, revenue, and whether the exact
    settled filter keeps it or it only looks like settled."""
    t = SourceTables.from_folder(spark, root)
    typed = S.typed_feed(t.sales_feed, spec, t.feed_files)
    rev = [m for m in spec.measures if m.name == "revenue"][0].feed_column
    st = F.col(spec.status_column)
    agg = typed.groupBy(spec.status_column).agg(
        F.count(F.lit(1)).alias("row_count"), F.sum(F.coalesce(F.col(rev), F.lit(0))).alias("_rev")
    )
    return agg.select(
        spec.status_column,
        "row_count",
        F.coalesce(st == spec.settled_value, F.lit(False)).alias("is_settled"),
        F.coalesce(_near_settled(st, spec), F.lit(False)).alias("near_settled"),
        round_measure(F.coalesce(F.col("_rev"), F.lit(0)), spec).alias("revenue"),
    )


def status_variant_impact(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per day, the volume and revenue in rows spelled like settled but not exactly."""
    t = SourceTables.from_folder(spark, root)
    typed = S.typed_feed(t.sales_feed, spec, t.feed_files)
    near = typed.where(_near_settled(F.col(spec.status_column), spec))
    agg = near.groupBy("business_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        *[F.sum(F.coalesce(F.col(m.feed_column), F.lit(0))).alias(f"_{m.name}") for m in spec.measures],
    )
    return agg.select(
        "business_date", "row_count", *[round_measure(F.col(f"_{m.name}"), spec).alias(m.name) for m in spec.measures]
    )


def feed_repeated_rows(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Rows sent more than once within one day file: equal in every field but the line
    number.  The memo (up to tens of thousands of characters) is compared through its
    SHA-256 digest and length, so the shuffle carries 40 bytes instead of the text."""
    t = SourceTables.from_folder(spark, root)
    return repeated_rows(S.day_file_rows(t.sales_feed, spec, t.feed_files), spec)


def repeated_rows(rows: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The repeated ones among rows of day files, see :func:`feed_repeated_rows`."""
    text_cols = [*spec.key_columns, spec.status_column, *[m.feed_column for m in spec.measures]]
    memo_key = []
    if "memo" in rows.columns:
        memo_key = [F.sha2(F.col("memo"), 256).alias("_memo_sha"), F.length("memo").alias("_memo_len")]
    grouped = rows.groupBy("file_name", *text_cols, *memo_key).agg(
        F.count(F.lit(1)).alias("copies"), F.min("line_no").alias("first_line")
    )
    return grouped.where(F.col("copies") >= 2).select("file_name", *text_cols, "copies", "first_line")


def table_repeated_loads(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Table rows present more than once with identical values, whatever their load times."""
    t = SourceTables.from_folder(spark, root).settled_data
    cols = [spec.table_date_column, *spec.key_columns, *[m.table_column for m in spec.measures]]
    lc = spec.table_loaded_column
    grouped = t.groupBy(*cols).agg(
        F.count(F.lit(1)).alias("copies"), F.min(lc).alias("first_loaded_at"), F.max(lc).alias("last_loaded_at")
    )
    return grouped.where(F.col("copies") >= 2)


def stray_feed_files(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Listed files that are not day files, with the rows they hold."""
    t = SourceTables.from_folder(spark, root)
    listing = S.day_file_listing(t.feed_files, spec).where(~F.col("is_day_file")).select("file_name")
    stray = t.feed_files.join(listing, "file_name", "left_semi")
    counts = S.file_row_counts(t.sales_feed.join(listing, "file_name", "left_semi").select("file_name"))
    return stray.join(counts, "file_name", "left").select(
        "file_name", "landed_at", "header", F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count")
    )


def file_landing_lag(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """How late each day file landed after its business day closed (midnight UTC)."""
    listed = S.listed_days(SourceTables.from_folder(spark, root).feed_files, spec)
    return listed.select(
        "business_date",
        "file_name",
        "landed_at",
        hours_after_day_end("landed_at", "business_date").alias("lag_hours"),
        F.datediff(utc_date("landed_at"), F.col("business_date")).cast("int").alias("lag_days"),
    )


def feed_file_profile(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Per listed day file with a header: rows by kind, invalid and NULL-key rows,
    distinct orders, and whether the header carries extra columns."""
    t = SourceTables.from_folder(spark, root)
    listed = S.listed_days(t.feed_files, spec).where("available")
    typed = S.typed_feed(t.sales_feed, spec, t.feed_files)
    null_key = F.lit(False)
    for k in spec.key_columns:
        null_key = null_key | F.col(k).isNull()
    order_col = spec.key_columns[0]
    per_file = typed.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count(F.when(F.col(spec.status_column) == spec.settled_value, 1)).alias("settled_rows"),
        F.count(F.when(F.col("invalid"), 1)).alias("invalid_rows"),
        F.count(F.when(null_key, 1)).alias("null_key_rows"),
        F.countDistinct(order_col).alias("distinct_orders"),
    )
    required = F.array(*[F.lit(c) for c in spec.required_columns])
    extra = F.size(F.filter(F.split("header", ",", -1), lambda x: ~F.array_contains(required, x))) > 0
    out = listed.join(per_file, "file_name", "left")
    return out.select(
        "business_date",
        "file_name",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("row_count", "settled_rows", "invalid_rows", "null_key_rows", "distinct_orders")],
        extra.alias("extra_columns"),
    )


__all__ = [
    "parse_feed_tokens",
    "load_daily_feed",
    "settled_feed_rows",
    "feed_header_check",
    "table_period_slice",
    "invalid_measure_rows",
    "feed_status_profile",
    "status_variant_impact",
    "feed_repeated_rows",
    "table_repeated_loads",
    "stray_feed_files",
    "file_landing_lag",
    "feed_file_profile",
    "write_typed_feed",
    "quarantine_invalid_rows",
    "files_to_set_aside",
]


# Equivalent SQL (DuckDB) restating the jobs above over views of the input tables.
PARSE_FEED_TOKENS_SQL = r"""
WITH t AS (
  SELECT file_name, CASE WHEN regexp_full_match(file_name, 'Sales_Out_[0-9]{6}\.csv')
                         THEN substr(file_name, 11, 6) END AS token
  FROM feed_files
)
SELECT file_name, token, try_strptime('20' || token, '%Y%m%d')::DATE AS business_date,
       try_strptime('20' || token, '%Y%m%d') IS NOT NULL AS is_day_file
FROM t
"""

LOAD_DAILY_FEED_SQL = reconciliation_sql(
    """
SELECT business_date, file_name, line_no, order_id, product_id, transaction_status, quantity, revenue, invalid
FROM feed
"""
)

SETTLED_FEED_ROWS_SQL = reconciliation_sql(
    "SELECT business_date, file_name, line_no, order_id, product_id, quantity, revenue, invalid FROM settled"
)

FEED_HEADER_CHECK_SQL = """
WITH h AS (
  SELECT file_name, header, string_split(header, ',') AS names,
         ['order_id', 'product_id', 'transaction_status', 'quantity', 'revenue'] AS req
  FROM feed_files WHERE header IS NOT NULL
)
SELECT file_name, header,
       list_filter(req, lambda x: NOT list_contains(names, x)) AS missing_columns,
       list_filter(names, lambda x: NOT list_contains(req, x)) AS extra_columns,
       list_filter(names, lambda x: list_contains(req, x)) <> list_filter(req, lambda x: list_contains(names, x)) AS reordered,
       header = 'order_id,product_id,transaction_status,quantity,revenue' AS canonical
FROM h
"""

TABLE_PERIOD_SLICE_SQL = """
SELECT * FROM settled_data WHERE settlement_date BETWEEN DATE '2024-05-01' AND DATE '2024-05-31'
"""

INVALID_MEASURE_ROWS_SQL = reconciliation_sql(
    """
, flagged AS (
  SELECT business_date, file_name, line_no, transaction_status, quantity_text, revenue_text,
         quantity_text IS NOT NULL AND quantity IS NULL AS bad_quantity,
         revenue_text IS NOT NULL AND revenue IS NULL AS bad_revenue
  FROM feed
)
SELECT * FROM flagged WHERE bad_quantity OR bad_revenue
"""
)

_NEAR_SETTLED = (
    "(transaction_status <> 'settled' AND "
    "lower(regexp_replace(transaction_status, '^[ \\t]+|[ \\t]+$', '', 'g')) = 'settled')"
)

FEED_STATUS_PROFILE_SQL = reconciliation_sql(
    f"""
SELECT transaction_status, count(*) AS row_count,
       coalesce(transaction_status = 'settled', false) AS is_settled,
       coalesce({_NEAR_SETTLED}, false) AS near_settled,
       CAST(round(sum(coalesce(revenue, 0)), 2) AS DECIMAL(38,2)) AS revenue
FROM feed GROUP BY transaction_status
"""
)

STATUS_VARIANT_IMPACT_SQL = reconciliation_sql(
    f"""
SELECT business_date, count(*) AS row_count,
       CAST(round(sum(coalesce(quantity, 0)), 2) AS DECIMAL(38,2)) AS volume,
       CAST(round(sum(coalesce(revenue, 0)), 2) AS DECIMAL(38,2)) AS revenue
FROM feed WHERE {_NEAR_SETTLED}
GROUP BY business_date
"""
)

FEED_REPEATED_ROWS_SQL = reconciliation_sql(
    """
SELECT file_name, order_id, product_id, transaction_status, quantity_text AS quantity, revenue_text AS revenue,
       count(*) AS copies, min(line_no) AS first_line
FROM feed
GROUP BY file_name, order_id, product_id, transaction_status, quantity_text, revenue_text, memo
HAVING count(*) >= 2
"""
)

TABLE_REPEATED_LOADS_SQL = """
SELECT settlement_date, order_id, product_id, processed_quantity, processed_revenue,
       count(*) AS copies, min(loaded_at) AS first_loaded_at, max(loaded_at) AS last_loaded_at
FROM settled_data
GROUP BY settlement_date, order_id, product_id, processed_quantity, processed_revenue
HAVING count(*) >= 2
"""

STRAY_FEED_FILES_SQL = reconciliation_sql(
    """
, counts AS (SELECT file_name, count(*) AS n FROM sales_feed GROUP BY file_name)
SELECT l.file_name, l.landed_at, l.header, coalesce(c.n, 0) AS row_count
FROM listed l LEFT JOIN counts c USING (file_name)
WHERE l.business_date IS NULL
"""
)

FILE_LANDING_LAG_SQL = reconciliation_sql(
    """
SELECT business_date, file_name, landed_at,
       (epoch_us(landed_at) - epoch_us(CAST(business_date + 1 AS TIMESTAMP))) / 3600000000.0 AS lag_hours,
       CAST(CAST(landed_at AS DATE) - business_date AS INTEGER) AS lag_days
FROM day_files
"""
)

FEED_FILE_PROFILE_SQL = reconciliation_sql(
    """
, per_file AS (
  SELECT file_name, count(*) AS row_count,
         count(*) FILTER (WHERE transaction_status = 'settled') AS settled_rows,
         count(*) FILTER (WHERE invalid) AS invalid_rows,
         count(*) FILTER (WHERE order_id IS NULL OR product_id IS NULL) AS null_key_rows,
         count(DISTINCT order_id) AS distinct_orders
  FROM feed GROUP BY file_name
)
SELECT d.business_date, d.file_name,
       coalesce(p.row_count, 0) AS row_count, coalesce(p.settled_rows, 0) AS settled_rows,
       coalesce(p.invalid_rows, 0) AS invalid_rows, coalesce(p.null_key_rows, 0) AS null_key_rows,
       coalesce(p.distinct_orders, 0) AS distinct_orders,
       len(list_filter(string_split(d.header, ','), lambda x: x NOT IN
           ('order_id', 'product_id', 'transaction_status', 'quantity', 'revenue'))) > 0 AS extra_columns
FROM day_files d LEFT JOIN per_file p USING (file_name)
WHERE d.available
"""
)
