"""Physical plans: filters and column pruning reach the scans, no Python UDF or
Cartesian product appears, and key pairing reuses the aggregation's partitioning."""

import pytest

from daytally.plans import analytics as A
from daytally.plans import feed as FD
from daytally.plans import lineitems as L
from daytally.plans import reconcile as R
from daytally.plans import requests as Q
from daytally.plans import sketches as SK


def plan_text(df):
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


JOBS = [
    R.reconcile_all_days, R.mismatch_details_all_days, R.day_result_json, L.line_item_diff, L.product_day_reconciliation,
    A.rolling_variance_7d, A.cross_day_key_matches, A.near_miss_keys, FD.feed_repeated_rows, SK.day_fingerprint_check,
    Q.resolve_request_dates,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_no_python_udf_or_cartesian_product(spark, sf0001, job):
    text = plan_text(job(spark, sf0001))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert bad not in text, bad


def test_scan_reads_only_needed_columns(spark, sf0001):
    text = plan_text(R.reconcile_all_days(spark, sf0001))
    feed_scan = [line for line in text.splitlines() if "sales_feed.parquet" in line]
    assert feed_scan and all("memo" not in line for line in feed_scan)


def test_period_slice_pushes_the_range(spark, sf0001):
    text = plan_text(FD.table_period_slice(spark, sf0001))
    assert "GreaterThanOrEqual(settlement_date,2024-05-01)" in text and "LessThanOrEqual(settlement_date,2024-05-31)" in text


def test_key_pairing_adds_no_shuffle_after_aggregation(spark, sf0001):
    # The shape at scale: neither key side is small enough to broadcast.
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        text = plan_text(L.paired_key_totals(spark, sf0001))
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", "true")
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # Two aggregations (feed and table keys), each shuffled once on the keys; the join
    # reuses that partitioning instead of shuffling again.
    import re

    on_keys = re.findall(r"Exchange hashpartitioning\(business_date#\d+, order_id#\d+, product_id#\d+", text)
    assert len(on_keys) == 2
    assert "SortMergeJoin" in text


def test_command_line_lists_every_folder_job():
    from daytally.__main__ import jobs

    names = jobs()
    for name in ("reconcile_all_days", "line_item_diff", "answer_requests", "approx_hot_products", "feed_header_check"):
        assert name in names
    assert not [n for n in names if n.startswith("_") or n.startswith("write_")]
