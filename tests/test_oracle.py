"""Every job with a stateable result is compared, row for row, with its equivalent SQL
run in DuckDB over the same Parquet tables."""

import pytest

from daytally.plans import analytics as A
from daytally.plans import feed as FD
from daytally.plans import lineitems as L
from daytally.plans import reconcile as R
from daytally.plans import requests as Q
from tests.support import assert_same_rows

CASES = {
    "reconcile_all_days": (R.reconcile_all_days, R.RECONCILE_ALL_DAYS_SQL),
    "source_day_totals": (R.source_day_totals, R.SOURCE_DAY_TOTALS_SQL),
    "table_day_totals": (R.table_day_totals, R.TABLE_DAY_TOTALS_SQL),
    "source_availability": (R.source_availability, R.SOURCE_AVAILABILITY_SQL),
    "mismatch_details_all_days": (R.mismatch_details_all_days, R.MISMATCH_DETAILS_ALL_DAYS_SQL),
    "nested_mismatch_lists": (R.nested_mismatch_lists, R.NESTED_MISMATCH_LISTS_SQL),
    "reconcile_as_of": (R.reconcile_as_of, R.RECONCILE_AS_OF_SQL),
    "verdict_changes_after_late_loads": (R.verdict_changes_after_late_loads, R.VERDICT_CHANGES_AFTER_LATE_LOADS_SQL),
    "source_key_totals": (L.source_key_totals, L.SOURCE_KEY_TOTALS_SQL),
    "table_key_totals": (L.table_key_totals, L.TABLE_KEY_TOTALS_SQL),
    "paired_key_totals": (L.paired_key_totals, L.PAIRED_KEY_TOTALS_SQL),
    "key_value_mismatches": (L.key_value_mismatches, L.KEY_VALUE_MISMATCHES_SQL),
    "source_only_keys": (L.source_only_keys, L.SOURCE_ONLY_KEYS_SQL),
    "table_only_keys": (L.table_only_keys, L.TABLE_ONLY_KEYS_SQL),
    "line_item_diff": (L.line_item_diff, L.LINE_ITEM_DIFF_SQL),
    "diff_class_counts": (L.diff_class_counts, L.DIFF_CLASS_COUNTS_SQL),
    "product_day_reconciliation": (L.product_day_reconciliation, L.PRODUCT_DAY_RECONCILIATION_SQL),
    "order_day_reconciliation": (L.order_day_reconciliation, L.ORDER_DAY_RECONCILIATION_SQL),
    "product_variance_rollup": (L.product_variance_rollup, L.PRODUCT_VARIANCE_ROLLUP_SQL),
    "monthly_recon_scorecard": (A.monthly_recon_scorecard, A.MONTHLY_RECON_SCORECARD_SQL),
    "top_variance_days": (A.top_variance_days, A.TOP_VARIANCE_DAYS_SQL),
    "top_revenue_variance_keys": (A.top_revenue_variance_keys, A.TOP_REVENUE_VARIANCE_KEYS_SQL),
    "mismatch_streaks": (A.mismatch_streaks, A.MISMATCH_STREAKS_SQL),
    "hidden_offset_days": (A.hidden_offset_days, A.HIDDEN_OFFSET_DAYS_SQL),
    "unexplained_mismatch_days": (A.unexplained_mismatch_days, A.UNEXPLAINED_MISMATCH_DAYS_SQL),
    "rolling_variance_7d": (A.rolling_variance_7d, A.ROLLING_VARIANCE_7D_SQL),
    "cross_day_key_matches": (A.cross_day_key_matches, A.CROSS_DAY_KEY_MATCHES_SQL),
    "near_miss_keys": (A.near_miss_keys, A.NEAR_MISS_KEYS_SQL),
    "non_settled_in_table": (A.non_settled_in_table, A.NON_SETTLED_IN_TABLE_SQL),
    "late_load_profile": (A.late_load_profile, A.LATE_LOAD_PROFILE_SQL),
    "repeated_load_impact": (A.repeated_load_impact, A.REPEATED_LOAD_IMPACT_SQL),
    "parse_feed_tokens": (FD.parse_feed_tokens, FD.PARSE_FEED_TOKENS_SQL),
    "load_daily_feed": (FD.load_daily_feed, FD.LOAD_DAILY_FEED_SQL),
    "settled_feed_rows": (FD.settled_feed_rows, FD.SETTLED_FEED_ROWS_SQL),
    "feed_header_check": (FD.feed_header_check, FD.FEED_HEADER_CHECK_SQL),
    "table_period_slice": (FD.table_period_slice, FD.TABLE_PERIOD_SLICE_SQL),
    "invalid_measure_rows": (FD.invalid_measure_rows, FD.INVALID_MEASURE_ROWS_SQL),
    "feed_status_profile": (FD.feed_status_profile, FD.FEED_STATUS_PROFILE_SQL),
    "status_variant_impact": (FD.status_variant_impact, FD.STATUS_VARIANT_IMPACT_SQL),
    "feed_repeated_rows": (FD.feed_repeated_rows, FD.FEED_REPEATED_ROWS_SQL),
    "table_repeated_loads": (FD.table_repeated_loads, FD.TABLE_REPEATED_LOADS_SQL),
    "stray_feed_files": (FD.stray_feed_files, FD.STRAY_FEED_FILES_SQL),
    "file_landing_lag": (FD.file_landing_lag, FD.FILE_LANDING_LAG_SQL),
    "feed_file_profile": (FD.feed_file_profile, FD.FEED_FILE_PROFILE_SQL),
    "resolve_request_dates": (Q.resolve_request_dates, Q.RESOLVE_REQUEST_DATES_SQL),
    "request_date_agreement": (Q.request_date_agreement, Q.REQUEST_DATE_AGREEMENT_SQL),
}


@pytest.mark.parametrize("name", sorted(CASES))
@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_matches_equivalent_sql(spark, data_root, name, which):
    job, sql = CASES[name]
    root = f"{data_root}/{which}"
    assert_same_rows(job(spark, root), sql, root)
