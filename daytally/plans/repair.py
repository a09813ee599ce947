"""Reloading the days of the processed table that don't reconcile."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.operators.reconcile import Reconciliation
from daytally.sinks.days import DayTable, RowLog
from daytally.sinks.results import scratch_folder
from daytally.sources.tables import SourceTables
from daytally.spec import DEFAULT_SPEC, ReconSpec


class RepairFailed(RuntimeError):
    """Reloaded days still don't reconcile."""


def mismatch_days(r: Reconciliation) -> list[dt.date]:
    return [row["business_date"] for row in r.mismatch_days.orderBy("business_date").collect()]


def source_rows(r: Reconciliation, loaded_at: dt.datetime, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The settled rows of the day files as rows of the processed table.  A measure that is missing or
    no plain decimal stays NULL."""
    measures = [F.col(m.feed_column).cast(spec.row_type).alias(m.table_column) for m in spec.measures]
    return r.feed.where(F.col(spec.status_column) == spec.settled_value).select(
        F.col("business_date").alias(spec.table_date_column), *spec.key_columns, *measures, F.lit(loaded_at).cast("timestamp").alias(spec.table_loaded_column)
    )


def repair_days(table: DayTable, replaced: RowLog, feed: DataFrame, listing: DataFrame, spec: ReconSpec = DEFAULT_SPEC) -> list[dt.date]:
    """Reload every mismatch day of ``table`` from its source file and return these days.

    The rows that give way are first kept in ``replaced``, under the state of the table that had
    them.  A run that stops before the table has its new rows changes nothing, and the next one finds
    the replaced rows already kept.  Last, the reloaded days are reconciled again.
    """
    before = table.read().drop("reloaded")
    days = mismatch_days(Reconciliation(feed, listing, before, spec))
    if not days:
        return []
    state = table.accepted()[-1]["run"]
    kept = replaced.read()
    if kept is None or kept.where(F.col("state") == state).isEmpty():
        rows = before.where(F.to_date(spec.table_date_column).isin(days))
        replaced.write(rows.withColumn("state", F.lit(state)), False)
    now = dt.datetime.now(dt.timezone.utc)
    table.replace_days(source_rows(Reconciliation(feed, listing, before, spec, days), now, spec), days)
    left = mismatch_days(Reconciliation(feed, listing, table.read(), spec, days))
    if left:
        raise RepairFailed(f"reloaded from their files, but still a mismatch: {', '.join(map(str, left))}")
    return days


def repair_mismatch_days(spark: SparkSession, root: str, folder: str | None = None, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """The processed table after every mismatch day has been reloaded from its source file, with
    ``reloaded`` true for the rows of these days.

    The repaired table lies in ``folder``/table and the replaced rows in ``folder``/replaced (a new
    scratch folder by default); a run on a folder that has a table repairs that one.
    """
    t = SourceTables.from_folder(spark, root)
    folder = folder or scratch_folder(spark, "repair")
    table = DayTable(spark, f"{folder}/table", spec.table_date_column)
    if not table.accepted():
        table.replace(t.settled_data)
    repair_days(table, RowLog(spark, f"{folder}/replaced"), t.sales_feed, t.feed_files, spec)
    return table.read()
