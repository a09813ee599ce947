"""The day-keyed results table and the incremental refresh."""

import datetime as dt
from collections import Counter

from pyspark.sql import functions as F

from daytally.plans import reconcile as R
from daytally.sinks.results import ResultsTable


def _rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_upsert_replaces_only_the_written_days(spark, scratch_dir):
    table = ResultsTable(spark, f"{scratch_dir}/results")
    first = spark.createDataFrame(
        [(dt.date(2024, 5, 1), "match"), (dt.date(2024, 5, 2), "mismatch"), (dt.date(2024, 6, 1), "error")],
        "business_date date, status string",
    )
    table.upsert(first)
    table.upsert(spark.createDataFrame([(dt.date(2024, 5, 2), "match")], "business_date date, status string"))
    table.upsert(spark.createDataFrame([(dt.date(2024, 5, 2), "match")], "business_date date, status string"))
    got = {r.business_date: r.status for r in table.read().collect()}
    assert got == {dt.date(2024, 5, 1): "match", dt.date(2024, 5, 2): "match", dt.date(2024, 6, 1): "error"}


def test_incremental_equals_full_reconciliation(spark, sf001):
    inc = R.incremental_reconciliation(spark, sf001)
    full = R.reconcile_all_days(spark, sf001)
    assert _rows(inc.drop("updated")) == _rows(full)
    since = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
    t = spark.read.parquet(f"{sf001}/feed_files.parquet")
    s = spark.read.parquet(f"{sf001}/settled_data.parquet")
    late_files = {
        dt.datetime.strptime(r.file_name[10:16], "%y%m%d").date()
        for r in t.where(F.col("landed_at") > F.lit(since)).collect()
        if r.file_name.startswith("Sales_Out_") and r.file_name.endswith(".csv") and len(r.file_name) == 20
    }
    late_rows = {r.settlement_date for r in s.where(F.col("loaded_at") > F.lit(since)).collect() if r.settlement_date}
    assert {r.business_date for r in inc.where("updated").collect()} == late_files | late_rows


def test_write_reconciliation_round_trip(spark, sf0001, scratch_dir):
    table = R.write_reconciliation(spark, sf0001, f"{scratch_dir}/recon")
    assert _rows(table.read().select(*R.reconcile_all_days(spark, sf0001).columns)) == _rows(R.reconcile_all_days(spark, sf0001))


def test_refresh_can_run_again_without_changing_the_table(spark, sf0001, scratch_dir):
    from daytally.sources.tables import SourceTables

    since = dt.datetime(2024, 6, 30, tzinfo=dt.timezone.utc)
    t = SourceTables.from_folder(spark, sf0001)
    results = ResultsTable(spark, f"{scratch_dir}/results")
    results.upsert(R.as_of_summary(t, since))
    R.refresh_results(results, t, since)
    once = _rows(results.read())
    # A second run, as after a stop between the merge and the hand-off, changes nothing.
    R.refresh_results(results, t, since)
    assert _rows(results.read()) == once
    assert once == _rows(R.reconcile_all_days(spark, sf0001).select(*results.read().columns))
