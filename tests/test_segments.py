"""Segmentation equals an exhaustive search, and finds planted changes of level."""

import datetime as dt
import random
from decimal import Decimal
from itertools import combinations

import numpy as np
import pytest

from daytally.operators.segments import penalty, segments
from daytally.plans.changes import levels, variance_levels
from daytally.plans.lineitems import product_day_reconciliation


def cost(values, starts, price):
    parts = [values[a:b] for a, b in zip(starts, [*starts[1:], len(values)], strict=True)]
    return sum(((p - p.mean()) ** 2).sum() + price for p in parts)


@pytest.mark.parametrize("shortest", [1, 3])
@pytest.mark.parametrize("price", [0.5, 20.0, 300.0])
def test_no_split_is_better(price, shortest):
    chance = np.random.default_rng(2)
    for _ in range(40):
        n = int(chance.integers(1, 10))
        values = chance.integers(-9, 10, n).astype(float) + 20 * (np.arange(n) > n // 2)
        found = segments(values, price, shortest)
        every = [[0, *rest] for k in range(n) for rest in combinations(range(1, n), k)]
        every = [s for s in every if len(s) == 1 or min(np.diff([*s, n])) >= shortest]
        assert found[0] == 0 and cost(values, found, price) == pytest.approx(min(cost(values, s, price) for s in every))


def test_odd_series():
    assert segments(np.zeros(0), 1.0) == []
    assert segments(np.array([5.0]), penalty(np.array([5.0]))) == [0]
    assert segments(np.zeros(50), penalty(np.zeros(50))) == [0]


def test_planted_changes_are_found(spark):
    chance, first = random.Random(5), dt.date(2024, 1, 1)
    rows = []
    for day in range(120):
        level = 500 if 40 <= day < 90 else 0
        rows.append(("moves", first + dt.timedelta(day), Decimal(level + chance.randint(-20, 20))))
        rows.append(("one bad day", first + dt.timedelta(day), Decimal(900 if day == 60 else 0)))
        rows.append((None, first + dt.timedelta(day), None if day % 3 else Decimal(0)))
    df = spark.createDataFrame(rows, "product_id string, business_date date, revenue_variance decimal(38, 2)").repartition(5)
    found = levels(df).orderBy("product_id", "segment").collect()
    assert [(r.product_id, r.segment, (r.first_day - first).days, r.days) for r in found] == [(None, 1, 0, 120), ("moves", 1, 0, 40), ("moves", 2, 40, 50), ("moves", 3, 90, 30), ("one bad day", 1, 0, 120)]
    assert abs(found[2].daily_level - 500) < 10
    assert levels(df.limit(0)).count() == 0


def test_levels_hold_every_day_and_amount(spark, odd):
    want = {}
    for r in product_day_reconciliation(spark, odd).collect():
        days, total = want.get(r.product_id, (0, Decimal(0)))
        want[r.product_id] = (days + 1, total + (r.revenue_variance or 0))
    found = {}
    for r in variance_levels(spark, odd).collect():
        days, total = found.get(r.product_id, (0, Decimal(0)))
        found[r.product_id] = (days + r.days, total + r.revenue_variance)
    assert found == want
