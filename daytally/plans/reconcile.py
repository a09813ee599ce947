"""Day-level reconciliation jobs: verdicts, totals, details and their renderings."""

from __future__ import annotations

import datetime as _dt
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import format_period, parse_period
from daytally.functions.measures import round_measure, zero_if_empty
from daytally.functions.render import markdown_report, result_json
from daytally.operators import totals as T
from daytally.operators.nest import nest_details
from daytally.operators.lineage import materialize
from daytally.operators.reconcile import Reconciliation
from daytally.plans.base_sql import reconciliation_sql
from daytally.plans.feed import files_to_set_aside
from daytally.sinks.results import ResultsTable, scratch_folder
from daytally.sources import feed as S
from daytally.sources.csv import read_daily_csv
from daytally.sources.landing import listing_with_headers
from daytally.sources.tables import SourceTables, read_table
from daytally.spec import DEFAULT_SPEC, ReconSpec


def reconciliation(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC, days=None) -> Reconciliation:
    t = SourceTables.from_folder(spark, root)
    return Reconciliation(t.sales_feed, t.feed_files, t.settled_data, spec, days)


def reconcile_all_days(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Every day in scope (listed day files plus table settlement dates): verdict,
    rounded totals of both sides, signed variances and invalid feed rows."""
    return reconciliation(spark, root, spec).summary


def source_day_totals(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Feed control totals per available day (listed with a header), zeros for a
    header-only file."""
    r = reconciliation(spark, root, spec)
    sums = T.source_day_sums(r.settled, spec)
    return r.available_days.join(sums, "business_date", "left").select(
        "business_date",
        F.coalesce(F.col("src_rows"), F.lit(0)).cast("long").alias("settled_rows"),
        *T.rounded_source(spec),
        F.coalesce(F.col("src_invalid"), F.lit(0)).cast("long").alias("invalid_rows"),
    )


def table_day_totals(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Processed-table control totals per settlement day; no status filter."""
    r = reconciliation(spark, root, spec)
    return r.table_day_sums.select(
        "business_date", F.col("tbl_rows").alias("row_count"), *T.rounded_table(spec, keep_null=False)
    )


def source_availability(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Whether each day's file arrived: present, header_only, zero_bytes or missing."""
    t = SourceTables.from_folder(spark, root)
    return S.source_availability(t.feed_files, t.sales_feed, t.settled_data, spec)


def mismatch_details_all_days(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Keys present on both sides of every mismatch day whose rounded totals differ."""
    return reconciliation(spark, root, spec).details


def nested_mismatch_lists(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Each mismatch day's detail rows as one sorted list capped at ``max_details``."""
    r = reconciliation(spark, root, spec).stored()
    return nest_details(r.details, r.mismatch_days, spec)


def _with_nested(r: Reconciliation, summary: DataFrame, spec: ReconSpec) -> DataFrame:
    nested = nest_details(r.details, r.mismatch_days, spec)
    return summary.join(nested, "business_date", "left")


def day_result_json(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Each day's result serialized in one of three JSON shapes: error, match, mismatch."""
    r = reconciliation(spark, root, spec).stored()
    j = _with_nested(r, r.summary_via_keys, spec).withColumn("token", format_period("business_date", spec))
    return j.select("business_date", "status", result_json(spec).alias("payload"))


def render_day_reports(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Each day's result as a short Markdown report."""
    r = reconciliation(spark, root, spec).stored()
    j = _with_nested(r, r.summary_via_keys, spec)
    return j.select("business_date", "status", markdown_report(spec).alias("report"))


def reconcile_day(spark: SparkSession, root: str, token: str = "240527", spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Reconcile one requested ``yyMMdd`` token and return its JSON result.

    The listing is checked for the day's file first, and without one nothing else is read.
    Otherwise only that file's rows and that settlement date are, so the scans prune to one day.
    """
    try:
        day = _dt.date(2000 + int(token[:2]), int(token[2:4]), int(token[4:])) if re.fullmatch(r"[0-9]{6}", token) else None
    except ValueError:
        day = None
    listing = SourceTables.from_folder(spark, root).feed_files
    if day and listing.where((F.col("file_name") == spec.day_file_name(token)) & F.col("header").isNotNull()).isEmpty():
        day = None
    base = spark.range(1).select(F.lit(token).alias("token"), parse_period(F.lit(token), spec).alias("business_date"))
    if day is None:
        out = base.withColumn("status", F.lit("error"))
        for c in ("source_volume", "table_volume", "volume_variance", "source_revenue", "table_revenue", "revenue_variance"):
            out = out.withColumn(c, F.lit(None).cast(spec.output_type))
        out = out.withColumn("details", F.lit(None)).withColumn("detail_count", F.lit(0)).withColumn("truncated", F.lit(False))
        return out.select("token", "business_date", "status", result_json(spec).alias("payload"))
    r = reconciliation(spark, root, spec, days=[day]).stored()
    day_row = base.join(r.summary_via_keys, "business_date", "left")
    j = _with_nested(r, day_row, spec).withColumn("status", F.coalesce(F.col("status"), F.lit("error")))
    return j.select("token", "business_date", "status", result_json(spec).alias("payload"))


def reconcile_as_of(
    spark: SparkSession,
    root: str,
    as_of: _dt.datetime = _dt.datetime(2024, 3, 31, 23, 59, 59, 999999, tzinfo=_dt.timezone.utc),
    spec: ReconSpec = DEFAULT_SPEC,
) -> DataFrame:
    """What a reconciliation of every day returned at ``as_of``: only files landed and
    table rows loaded by then count."""
    t = SourceTables.from_folder(spark, root)
    return as_of_summary(t, as_of, spec)


def _ts(value: _dt.datetime):
    return F.lit(value).cast("timestamp")


def as_of_summary(t: SourceTables, as_of: _dt.datetime, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    listing = t.feed_files.where(F.col("landed_at") <= _ts(as_of))
    table = t.settled_data.where(F.col(spec.table_loaded_column) <= _ts(as_of))
    return Reconciliation(t.sales_feed, listing, table, spec).summary


def verdict_changes_after_late_loads(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Available days whose verdict a run 24 hours after the file landed would have
    given differently from today's, because table rows loaded late.

    One scan of the table: each row is tagged against its day's cutoff (a join with
    the day-grain listing) and early and full sums come from one aggregation.
    """
    r = reconciliation(spark, root, spec)
    cut = r.listed.where("available").select(
        "business_date", (F.col("landed_at") + F.expr("INTERVAL 24 HOURS")).alias("cutoff")
    )
    rows = T.table_rows(r.table, spec).join(cut, "business_date", "inner")
    early = F.col(spec.table_loaded_column) <= F.col("cutoff")
    tbl = rows.groupBy("business_date").agg(
        *[F.sum(m.table_column).alias(f"tbl_{m.name}") for m in spec.measures],
        *[F.sum(F.when(early, F.col(m.table_column))).alias(f"early_{m.name}") for m in spec.measures],
        F.sum(F.when(~early, 1).otherwise(0)).alias("late_rows"),
    )
    src = T.source_day_sums(r.settled, spec)
    j = cut.join(src, "business_date", "left").join(tbl, "business_date", "left")

    def status(prefix: str):
        source = [round_measure(zero_if_empty(f"src_{m.name}", spec), spec) for m in spec.measures]
        table = [round_measure(zero_if_empty(f"{prefix}_{m.name}", spec), spec) for m in spec.measures]
        return T.verdict(F.lit(True), source, table)

    out = j.select(
        "business_date",
        "cutoff",
        status("early").alias("status_at_cutoff"),
        status("tbl").alias("final_status"),
        F.coalesce(F.col("late_rows"), F.lit(0)).cast("long").alias("late_rows"),
    )
    return out.where(F.col("status_at_cutoff") != F.col("final_status"))


# Equivalent SQL (DuckDB) restating the jobs above over views of the input tables.
RECONCILE_ALL_DAYS_SQL = reconciliation_sql("SELECT * FROM summary")

SOURCE_DAY_TOTALS_SQL = reconciliation_sql(
    """
SELECT d.business_date, coalesce(a.settled_rows, 0) AS settled_rows,
       CAST(round(coalesce(a.sv, 0), 2) AS DECIMAL(38,2)) AS source_volume,
       CAST(round(coalesce(a.sr, 0), 2) AS DECIMAL(38,2)) AS source_revenue,
       coalesce(a.invalid_rows, 0) AS invalid_rows
FROM available_days d LEFT JOIN src_day a USING (business_date)
"""
)

TABLE_DAY_TOTALS_SQL = reconciliation_sql(
    """
SELECT business_date, row_count,
       CAST(round(coalesce(tv, 0), 2) AS DECIMAL(38,2)) AS table_volume,
       CAST(round(coalesce(tr, 0), 2) AS DECIMAL(38,2)) AS table_revenue
FROM tbl_day
"""
)

SOURCE_AVAILABILITY_SQL = reconciliation_sql(
    """
, days AS (SELECT business_date FROM day_files UNION SELECT business_date FROM tbl_day)
, counts AS (SELECT file_name, count(*) AS n FROM sales_feed GROUP BY file_name)
, states AS (
  SELECT d.business_date, f.landed_at,
         CASE WHEN f.file_name IS NULL THEN 'missing'
              WHEN f.header IS NULL THEN 'zero_bytes'
              WHEN coalesce(c.n, 0) = 0 THEN 'header_only'
              ELSE 'present' END AS file_state
  FROM days d LEFT JOIN day_files f USING (business_date) LEFT JOIN counts c ON c.file_name = f.file_name
)
SELECT business_date, 'Sales_Out_' || strftime(business_date, '%y%m%d') || '.csv' AS file_name,
       file_state, file_state IN ('present', 'header_only') AS available, landed_at
FROM states
"""
)

MISMATCH_DETAILS_ALL_DAYS_SQL = reconciliation_sql("SELECT * FROM details")

NESTED_MISMATCH_LISTS_SQL = reconciliation_sql(
    """
, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_date ORDER BY order_id, product_id) AS rk FROM details
), lists AS (
  SELECT business_date,
         list(struct_pack(order_id, product_id, source_volume, table_volume, source_revenue, table_revenue)
              ORDER BY order_id, product_id) FILTER (WHERE rk <= 1000) AS details,
         count(*) AS detail_count
  FROM ranked GROUP BY business_date
)
SELECT s.business_date, coalesce(l.detail_count, 0) AS detail_count,
       coalesce(l.detail_count, 0) > 1000 AS truncated,
       coalesce(l.details, []) AS details
FROM summary s LEFT JOIN lists l USING (business_date)
WHERE s.status = 'mismatch'
"""
)

RECONCILE_AS_OF_SQL = reconciliation_sql(
    "SELECT * FROM summary",
    feed_files="(SELECT * FROM feed_files WHERE landed_at <= TIMESTAMPTZ '2024-03-31 23:59:59.999999+00')",
    settled_data="(SELECT * FROM settled_data WHERE loaded_at <= TIMESTAMPTZ '2024-03-31 23:59:59.999999+00')",
)

VERDICT_CHANGES_AFTER_LATE_LOADS_SQL = reconciliation_sql(
    """
, cut AS (SELECT business_date, landed_at + INTERVAL 24 HOUR AS cutoff FROM day_files WHERE available)
, early AS (
  SELECT c.business_date, c.cutoff,
         sum(t.processed_quantity) FILTER (WHERE t.loaded_at <= c.cutoff) AS ev,
         sum(t.processed_revenue) FILTER (WHERE t.loaded_at <= c.cutoff) AS er,
         count(t.business_date) FILTER (WHERE t.loaded_at > c.cutoff) AS late_rows
  FROM cut c LEFT JOIN tbl t USING (business_date)
  GROUP BY c.business_date, c.cutoff
), both_runs AS (
  SELECT e.business_date, e.cutoff,
         CASE WHEN round(coalesce(a.sv, 0), 2) = round(coalesce(e.ev, 0), 2)
               AND round(coalesce(a.sr, 0), 2) = round(coalesce(e.er, 0), 2)
              THEN 'match' ELSE 'mismatch' END AS status_at_cutoff,
         s.status AS final_status, e.late_rows
  FROM early e LEFT JOIN src_day a USING (business_date) JOIN summary s USING (business_date)
)
SELECT * FROM both_runs WHERE status_at_cutoff <> final_status
"""
)


def touched_days(t: SourceTables, since: _dt.datetime, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Days whose day file landed after ``since`` or that got table rows loaded after it."""
    files = S.listed_days(t.feed_files.where(F.col("landed_at") > _ts(since)), spec).select("business_date")
    rows = (
        t.settled_data.where(F.col(spec.table_loaded_column) > _ts(since))
        .select(F.to_date(F.col(spec.table_date_column)).alias("business_date"))
        .where(F.col("business_date").isNotNull())
    )
    return files.unionByName(rows).distinct()


def refresh_results(
    results: ResultsTable, t: SourceTables, since: _dt.datetime, spec: ReconSpec = DEFAULT_SPEC
) -> DataFrame:
    """Recompute only the days touched since the last run and merge them into
    ``results``; untouched days keep their stored rows.  Returns the touched days.

    The touched days are stored first, so the recomputation and the merge read the
    same set even if new rows arrive meanwhile, and a re-run after a stop rewrites
    the same partitions.
    """
    days = materialize(touched_days(t, since, spec))
    # The calendar bounds this list, and as plain values it reaches the scans.
    dates = [r["business_date"] for r in days.collect()]
    fresh = Reconciliation(t.sales_feed, t.feed_files, t.settled_data, spec, days=dates).summary
    results.upsert(fresh)
    return days


def incremental_reconciliation(
    spark: SparkSession,
    root: str,
    since: _dt.datetime = _dt.datetime(2024, 6, 30, tzinfo=_dt.timezone.utc),
    spec: ReconSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The results table after an incremental run.

    The table first holds the results as they stood at ``since`` (files and rows
    landed or loaded by then).  The run then recomputes the days touched by later
    files or late loads and merges them in; ``updated`` marks those days.
    """
    t = SourceTables.from_folder(spark, root)
    results = ResultsTable(spark, scratch_folder(spark, "recon-results"))
    results.upsert(as_of_summary(t, since, spec))
    days = refresh_results(results, t, since, spec)
    return results.read().join(days.withColumn("updated", F.lit(True)), "business_date", "left").select(
        *T.SUMMARY_COLUMNS, F.coalesce(F.col("updated"), F.lit(False)).alias("updated")
    )


def write_reconciliation(spark: SparkSession, root: str, results_path: str, spec: ReconSpec = DEFAULT_SPEC) -> ResultsTable:
    """Reconcile every day and store the rows in a day-keyed results table."""
    results = ResultsTable(spark, results_path)
    results.upsert(reconcile_all_days(spark, root, spec))
    return results


def stored_reconciliation(spark: SparkSession, root: str, results_path: str | None = None, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """Reconcile every day, store the rows in the results table at ``results_path`` (a new scratch
    folder by default), where they replace those of an earlier run, and return what it holds."""
    return write_reconciliation(spark, root, results_path or scratch_folder(spark, "recon-days"), spec).read()


def reconcile_csv_drops(
    spark: SparkSession,
    landing_root: str,
    listing: DataFrame,
    table_name: str,
    dates=None,
    spec: ReconSpec = DEFAULT_SPEC,
) -> Reconciliation:
    """Reconcile real CSV drops in ``landing_root`` against the processed table
    ``table_name`` read through the catalog.

    ``listing`` names the landed files and their header lines; each file is read by
    its own header names (see :func:`daytally.sources.csv.read_daily_csv`), and with
    ``dates`` only those days' files and table rows are read.
    """
    rows = read_daily_csv(spark, landing_root, listing, dates, spec)
    feed = rows.withColumn("line_no", F.lit(None).cast("long")).drop("business_date")
    return Reconciliation(feed, listing, read_table(spark, table_name), spec, dates)


def reconcile_landing_folder(
    spark: SparkSession, folder: str, table_name: str, token: str | None = None, spec: ReconSpec = DEFAULT_SPEC
) -> DataFrame:
    """Reconcile the day files in ``folder`` with the catalog table ``table_name``: per day the
    status, variances, invalid rows and JSON result.

    Only the folder's path and the table's name are needed.  With a ``yyMMdd`` ``token`` the
    result has that day alone: its file is looked for first, and no other file is read.  A file
    that lacks a required column is set aside unread, and its day is an error.
    """
    listing = listing_with_headers(spark, folder, token, spec)
    lacking = files_to_set_aside(listing, spec).select("file_name")
    # Like a file without a header, one that lacks columns leaves its day unavailable.
    usable = materialize(listing.join(lacking.withColumn("lacking", F.lit(True)), "file_name", "left"))
    usable = usable.select("file_name", "landed_at", F.when(F.col("lacking").isNull(), F.col("header")).alias("header"))
    rows = read_daily_csv(spark, folder, usable, spec=spec).withColumn("line_no", F.lit(None).cast("long")).drop("business_date")
    table = read_table(spark, table_name)
    if token:
        table = table.where(F.to_date(spec.table_date_column) == parse_period(F.lit(token), spec))
    r = Reconciliation(rows, usable, table, spec).stored()
    days = r.summary_via_keys
    if token:
        asked = spark.range(1).select(parse_period(F.lit(token), spec).alias("business_date"), F.lit(token).alias("token"))
        days = asked.join(days, "business_date", "left").withColumn("status", F.coalesce("status", F.lit("error")))
    else:
        days = days.withColumn("token", format_period("business_date", spec))
    return _with_nested(r, days, spec).select(
        "business_date", "status", "volume_variance", "revenue_variance", "invalid_rows", result_json(spec).alias("payload")
    )
