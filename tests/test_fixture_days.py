"""The reconciliation rules on ten hand-written days, one rule per day."""

import json
from collections import Counter
from decimal import Decimal

import pytest

from daytally.plans import lineitems as L
from daytally.plans import reconcile as R
from tests.fixture_days import EXPECTED, day, write_tables


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    return write_tables(spark, str(tmp_path_factory.mktemp("fixture")))


def _dec(v):
    return None if v is None else Decimal(v)


def test_verdicts_and_variances(spark, root):
    got = {r.business_date: r for r in R.reconcile_all_days(spark, root).collect()}
    assert set(got) == {day(d) for d in EXPECTED}
    for d, (status, vv, rv, _, _) in EXPECTED.items():
        row = got[day(d)]
        assert row.status == status, d
        assert row.volume_variance == _dec(vv), d
        assert row.revenue_variance == _dec(rv), d


def test_documented_example_totals(spark, root):
    row = [r for r in R.reconcile_all_days(spark, root).collect() if r.business_date == day("2024-05-27")][0]
    assert (row.source_revenue, row.table_revenue) == (Decimal("15000.00"), Decimal("14500.00"))
    assert (row.source_volume, row.table_volume) == (Decimal("150.00"), Decimal("145.00"))


def test_error_day_has_no_numbers(spark, root):
    row = [r for r in R.reconcile_all_days(spark, root).collect() if r.business_date == day("2024-06-04")][0]
    assert row.status == "error"
    assert row.source_volume is None and row.table_revenue is None and row.invalid_rows is None


def test_detail_rows_only_on_mismatch_days(spark, root):
    details = Counter(r.business_date for r in R.mismatch_details_all_days(spark, root).collect())
    for d, (_, _, _, n, _) in EXPECTED.items():
        assert details.get(day(d), 0) == n, d
    only = [r for r in R.mismatch_details_all_days(spark, root).collect() if r.business_date == day("2024-05-27")][0]
    assert (only.order_id, only.product_id) == ("1045", "A-101")
    assert (only.source_volume, only.table_volume) == (Decimal("10.00"), Decimal("5.00"))


def test_line_item_classes(spark, root):
    rows = L.line_item_diff(spark, root).collect()
    for d, (_, _, _, _, classes) in EXPECTED.items():
        got = sorted(r.diff_class for r in rows if r.business_date == day(d) and r.diff_class != "equal")
        assert got == sorted(classes), d
    assert not [r for r in rows if r.business_date == day("2024-06-04")]


def test_cancelling_errors_are_visible_in_key_mismatches(spark, root):
    rows = [r for r in L.key_value_mismatches(spark, root).collect() if r.business_date == day("2024-05-29")]
    assert len(rows) == 2


def test_json_payloads_parse_back(spark, root):
    payloads = {r.business_date: json.loads(r.payload) for r in R.day_result_json(spark, root).collect()}
    assert set(payloads[day("2024-06-04")]) == {"error"}
    match = payloads[day("2024-05-28")]
    assert match["status"] == "match" and match["date"] == "240528"
    assert match["message"] == "All settled transactions match successfully between CSV and Delta Table."
    mm = payloads[day("2024-05-27")]
    assert mm["delta_revenue"] == 14500 and mm["source_revenue"] == 15000
    assert mm["revenue_variance"] == 500 and mm["volume_variance"] == 5
    assert mm["mismatched_orders"] == [
        {"order_id": "1045", "product_id": "A-101", "source_volume": 10, "table_volume": 5,
         "source_revenue": 1000, "table_revenue": 500}
    ]
    assert payloads[day("2024-05-31")]["mismatched_orders"] == []
    mixed = payloads[day("2024-06-05")]["mismatched_orders"][0]
    assert mixed["table_revenue"] is None and mixed["table_volume"] == 2


def test_reconcile_day_token(spark, root):
    row = R.reconcile_day(spark, root, "240527").collect()[0]
    assert row.status == "mismatch" and row.business_date == day("2024-05-27")
    bad = R.reconcile_day(spark, root, "240231").collect()[0]
    assert bad.status == "error" and bad.business_date is None and "240231" in json.loads(bad.payload)["error"]
    missing = R.reconcile_day(spark, root, "240604").collect()[0]
    assert missing.status == "error" and set(json.loads(missing.payload)) == {"error"}


def test_reports_show_the_day_numbers(spark, root):
    reports = {r.business_date: r.report for r in R.render_day_reports(spark, root).collect()}
    assert "not arrived" in reports[day("2024-06-04")]
    assert "match" in reports[day("2024-05-28")]
    mm = reports[day("2024-05-27")]
    for number in ("15000.00", "14500.00", "500.00", "150.00", "145.00", "5.00"):
        assert number in mm
    assert "| 1045 | A-101 | 10.00 | 5.00 | 1000.00 | 500.00 |" in mm


def test_source_availability_states(spark, root):
    states = {r.business_date: r.file_state for r in R.source_availability(spark, root).collect()}
    assert states[day("2024-06-03")] == "header_only"
    assert states[day("2024-06-04")] == "missing"
    assert states[day("2024-05-27")] == "present"


def test_detail_cap_and_truncation(spark, tmp_path):
    from dataclasses import replace

    from daytally.operators.nest import nest_details
    from daytally.operators.reconcile import Reconciliation
    from daytally.sources.tables import SourceTables
    from daytally.spec import DEFAULT_SPEC

    root = write_tables(spark, str(tmp_path))
    spec = replace(DEFAULT_SPEC, max_details=0)
    t = SourceTables.from_folder(spark, root)
    r = Reconciliation(t.sales_feed, t.feed_files, t.settled_data, spec)
    nested = {x.business_date: x for x in nest_details(r.details, r.mismatch_days, spec).collect()}
    assert nested[day("2024-05-27")].truncated and nested[day("2024-05-27")].details == []
    assert nested[day("2024-05-27")].detail_count == 1
