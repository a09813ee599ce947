"""Stored feed tables: the typed feed by day and the quarantine."""

from pyspark.sql import functions as F

from daytally.plans import feed as FD
from daytally.plans import reconcile as R
from daytally.sinks.results import StoredRuns


def test_typed_feed_round_trip_and_invalid_report(spark, odd, scratch_dir):
    report = FD.write_typed_feed(spark, odd, f"{scratch_dir}/typed")
    typed = FD.load_daily_feed(spark, odd)
    assert StoredRuns(spark, f"{scratch_dir}/typed").read().count() == typed.count()
    want = {r.file_name: r.n for r in typed.groupBy("file_name").agg(F.count(F.when(F.col("invalid"), 1)).alias("n")).collect()}
    assert {r.file_name: r.invalid_rows for r in report.collect()} == want


def test_quarantine_holds_exactly_the_invalid_rows(spark, odd, scratch_dir):
    stored = FD.quarantine_invalid_rows(spark, odd, f"{scratch_dir}/quarantine")
    assert stored.count() == FD.invalid_measure_rows(spark, odd).count()
    assert stored.where(~(F.col("bad_quantity") | F.col("bad_revenue"))).count() == 0


def test_a_second_run_changes_no_stored_table(spark, odd, scratch_dir):
    for name, run, rows in (
        ("days", R.stored_reconciliation, R.reconcile_all_days(spark, odd)),
        ("feed", FD.stored_daily_feed, FD.load_daily_feed(spark, odd)),
        ("invalid", FD.stored_invalid_rows, FD.invalid_measure_rows(spark, odd)),
    ):
        for _ in range(2):
            stored = run(spark, odd, f"{scratch_dir}/{name}")
            assert stored.columns == rows.columns
            assert stored.exceptAll(rows).isEmpty() and rows.exceptAll(stored).isEmpty(), name


def test_files_lacking_required_columns_are_set_aside(spark):
    listing = spark.createDataFrame(
        [("Sales_Out_240601.csv", None, "order_id,product_id,quantity,revenue"),
         ("Sales_Out_240602.csv", None, "order_id,product_id,transaction_status,quantity,revenue"),
         ("notes.csv", None, "a,b")],
        "file_name string, landed_at timestamp, header string",
    )
    rows = FD.files_to_set_aside(listing).collect()
    assert [(r.file_name, r.missing_columns) for r in rows] == [("Sales_Out_240601.csv", ["transaction_status"])]
