"""Properties of the reconciliation on generated days: a clean copy matches, row
order and splitting a table row change nothing, a multi-day run equals one-day runs,
and the line-item classes agree with the anti-joins and the mismatch filter."""

import datetime as dt
from collections import Counter
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from daytally.operators.reconcile import Reconciliation
from tests.fixture_days import FEED_SCHEMA, LISTING_SCHEMA, TABLE_SCHEMA

DAYS = [dt.date(2024, 5, 27) + dt.timedelta(days=i) for i in range(3)]
cents = st.integers(min_value=-5000, max_value=50000)
rows = st.lists(
    st.tuples(
        st.sampled_from(DAYS),
        st.sampled_from(["1", "2", "007", "7", None]),
        st.sampled_from(["A", "a", "B ", None]),
        st.sampled_from(["settled", "settled", "settled", "Settled", "pending", None]),
        cents,
        cents,
    ),
    min_size=1,
    max_size=25,
)


def _feed(data):
    out = []
    for i, (d, o, p, status, q, r) in enumerate(data):
        out.append(("Sales_Out_" + d.strftime("%y%m%d") + ".csv", i + 2, o, p, status, f"{q / 100:.2f}", f"{r / 100:.2f}", None))
    return out


def _listing():
    return [("Sales_Out_" + d.strftime("%y%m%d") + ".csv", dt.datetime.combine(d, dt.time(23)), "order_id,product_id,transaction_status,quantity,revenue") for d in DAYS]


def _table(data, split=False):
    out = []
    for d, o, p, status, q, r in data:
        if status != "settled":
            continue
        q, r = Decimal(q) / 100, Decimal(r) / 100
        parts = [(q, r)] if not split else [(q / 2, r / 2), (q - q / 2, r - r / 2)]
        for pq, pr in parts:
            out.append((d, o, p, pq.quantize(Decimal("0.0001")), pr.quantize(Decimal("0.0001")), dt.datetime.combine(d, dt.time(23))))
    return out


def _recon(spark, feed, table):
    f = spark.createDataFrame(feed, FEED_SCHEMA)
    listing = spark.createDataFrame(_listing(), LISTING_SCHEMA)
    t = spark.createDataFrame(table, TABLE_SCHEMA)
    return Reconciliation(f, listing, t)


def _bag(df):
    return Counter(tuple(r) for r in df.collect())


SETTINGS = settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(rows)
def test_clean_copy_matches_and_splitting_changes_nothing(spark, data):
    plain = _recon(spark, _feed(data), _table(data))
    assert {r.status for r in plain.summary.collect()} == {"match"}
    split = _recon(spark, _feed(data), _table(data, split=True))
    assert _bag(split.summary) == _bag(plain.summary)
    assert _bag(split.line_items) == _bag(plain.line_items)


@SETTINGS
@given(rows, st.randoms())
def test_row_order_changes_nothing(spark, data, rnd):
    shuffled = list(data)
    rnd.shuffle(shuffled)
    a = _recon(spark, _feed(data), _table(data[: len(data) // 2]))
    b = _recon(spark, _feed(shuffled), list(reversed(_table(data[: len(data) // 2]))))
    assert _bag(a.summary) == _bag(b.summary)
    assert _bag(a.line_items) == _bag(b.line_items)
    assert _bag(a.details) == _bag(b.details)


@SETTINGS
@given(rows)
def test_multi_day_run_equals_one_day_runs(spark, data):
    feed, table = _feed(data), _table(data[::2])
    everything = _recon(spark, feed, table)
    whole = {r.business_date: tuple(r) for r in everything.summary.collect()}
    f = spark.createDataFrame(feed, FEED_SCHEMA)
    listing = spark.createDataFrame(_listing(), LISTING_SCHEMA)
    t = spark.createDataFrame(table, TABLE_SCHEMA)
    for d in DAYS:
        one = Reconciliation(f, listing, t, days=[d]).summary.collect()
        assert [tuple(r) for r in one] == [whole[d]]


@SETTINGS
@given(rows)
def test_classes_agree_with_anti_joins_and_mismatch_filter(spark, data):
    r = _recon(spark, _feed(data), _table(data[1::2]))
    li = r.line_items.collect()

    def keys(rows_, cls):
        return Counter((x.business_date, x.order_id, x.product_id) for x in rows_ if x.diff_class == cls)

    assert keys(li, "source_only") == Counter((x.business_date, x.order_id, x.product_id) for x in r.source_only.collect())
    assert keys(li, "table_only") == Counter((x.business_date, x.order_id, x.product_id) for x in r.table_only.collect())
    assert keys(li, "value_mismatch") == Counter((x.business_date, x.order_id, x.product_id) for x in r.key_mismatches.collect())
