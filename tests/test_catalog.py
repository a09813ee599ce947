"""Reading the processed table through the catalog, partition-pruned by day."""

import datetime as dt
from collections import Counter

from daytally.operators.reconcile import Reconciliation
from daytally.plans import reconcile as R
from daytally.sources.tables import SourceTables
from tests.fixture_days import write_tables


def test_catalog_table_is_pruned_to_the_requested_day(spark, tmp_path):
    root = write_tables(spark, str(tmp_path / "folder"))
    folder = SourceTables.from_folder(spark, root)
    spark.sql("CREATE DATABASE IF NOT EXISTS recon_test")
    folder.sales_feed.write.mode("overwrite").saveAsTable("recon_test.sales_feed")
    folder.feed_files.write.mode("overwrite").saveAsTable("recon_test.feed_files")
    folder.settled_data.write.mode("overwrite").partitionBy("settlement_date").saveAsTable("recon_test.settled_data")

    catalog = SourceTables.from_catalog(spark, "recon_test")
    day = dt.date(2024, 5, 27)
    via_catalog = Reconciliation(catalog.sales_feed, catalog.feed_files, catalog.settled_data, days=[day]).summary
    via_folder = Reconciliation(folder.sales_feed, folder.feed_files, folder.settled_data, days=[day]).summary
    assert Counter(map(tuple, via_catalog.collect())) == Counter(map(tuple, via_folder.collect()))
    row = via_catalog.collect()[0]
    assert row.status == "mismatch" and str(row.revenue_variance) == "500.00"

    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        plan = via_catalog._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")
    scan = [line for line in plan.splitlines() if "PartitionFilters" in line and "settled_data" in line]
    assert scan, plan
    assert "2024-05-27" in scan[0].split("PartitionFilters:")[1].split("]")[0]

    for token, status in (("240527", "mismatch"), ("240604", "error"), ("750101", "error")):
        found = R.reconcile_day(spark, "catalog:recon_test", token)
        assert found.collect() == R.reconcile_day(spark, root, token).collect()
        assert found.first().status == status
    assert "sales_feed" not in R.reconcile_day(spark, root, "240604")._jdf.queryExecution().executedPlan().toString()
