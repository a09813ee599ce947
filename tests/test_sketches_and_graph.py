"""Approximate jobs against exact answers, fingerprints against the diff, and day
clusters against a brute-force union-find."""

import math

from pyspark.sql import functions as F

from daytally.plans import analytics as A
from daytally.plans import lineitems as L
from daytally.plans import sketches as SK
from daytally.plans.reconcile import reconciliation


def test_distinct_orders_within_tolerance(spark, sf001):
    est = {r.business_date: r for r in SK.approx_distinct_orders_per_day(spark, sf001).collect()}
    r = reconciliation(spark, sf001)
    exact = {x.business_date: x.n for x in r.settled.groupBy("business_date").agg(F.countDistinct("order_id").alias("n")).collect()}
    assert est
    within5 = 0
    for d, row in est.items():
        n = exact.get(d, 0)
        assert abs(row.source_orders - n) <= 0.15 * n
        within5 += abs(row.source_orders - n) <= 0.05 * n
    assert within5 >= 0.95 * len(est)


def test_hot_products_bounds(spark, sf001):
    r = reconciliation(spark, sf001)
    counts = {x.product_id: x.n for x in r.settled.groupBy("product_id").agg(F.count("*").alias("n")).collect()}
    total = sum(counts.values())
    got = {x.product_id: x.approx_rows for x in SK.approx_hot_products(spark, sf001).collect()}
    for p, n in counts.items():
        if p is not None and n >= 0.01 * total:
            assert p in got
    for p, n in got.items():
        assert counts[p] >= 0.009 * total
        assert abs(n - counts[p]) <= 0.001 * total


def test_quantiles_rank_error(spark, sf001):
    li = L.line_item_diff(spark, sf001).where((F.col("diff_class") != "equal") & F.col("revenue_variance").isNotNull())
    by_month = {}
    for row in li.select(F.trunc("business_date", "month").alias("m"), F.abs("revenue_variance").alias("v")).collect():
        by_month.setdefault(row.m, []).append(row.v)
    for row in SK.approx_variance_quantiles(spark, sf001).collect():
        values = sorted(by_month[row.month_start])
        n = len(values)
        assert row.row_count == n
        for q, got in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)


def test_fingerprint_agrees_with_line_items(spark, odd):
    fp = {r.business_date: r.same for r in SK.day_fingerprint_check(spark, odd).collect()}
    li = L.line_item_diff(spark, odd)
    unequal = {r.business_date for r in li.where(F.col("diff_class") != "equal").select("business_date").distinct().collect()}
    assert fp
    for d, same in fp.items():
        assert same == (d not in unequal)


def test_day_clusters_match_brute_force(spark, sf001):
    li = L.line_item_diff(spark, sf001).where("order_id is not null and product_id is not null").collect()
    src = {}
    tbl = {}
    for r in li:
        if r.diff_class == "source_only":
            src.setdefault((r.order_id, r.product_id), set()).add(r.business_date)
        elif r.diff_class == "table_only":
            tbl.setdefault((r.order_id, r.product_id), set()).add(r.business_date)
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            x = parent[x]
        return x

    for key, days in src.items():
        for d in days:
            for e in tbl.get(key, ()):
                if d != e:
                    a, b = find(d), find(e)
                    parent[max(a, b)] = min(a, b)
    comps = {}
    for x in list(parent):
        comps.setdefault(find(x), set()).add(x)
    want = {d: (min(c), len(c)) for c in comps.values() if len(c) >= 2 for d in c}
    got = {r.business_date: (r.cluster_id, r.days) for r in A.day_offset_clusters(spark, sf001).collect()}
    assert got == want
