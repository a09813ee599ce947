"""Patterns equal those of a plain search, and planted ones are found."""

import random
from collections import defaultdict
from fractions import Fraction
from itertools import product

import pytest
from pyspark.sql import functions as F

from daytally.plans.lineitems import line_item_diff
from daytally.plans.patterns import ATTRIBUTES, find_patterns, mismatch_patterns


def plain_search(rows):
    """``rows``: attributes and whether the row differs."""
    outset, found = sum(d for *_, d in rows), []
    while rows and sum(d for *_, d in rows):
        counts = defaultdict(lambda: [0, 0])
        for *values, differs in rows:
            for mask in product([0, 1], repeat=4):
                if any(mask) and all(v is not None for v, m in zip(values, mask) if m):
                    count = counts[tuple(v if m else None for v, m in zip(values, mask))]
                    count[0] += 1
                    count[1] += differs
        share = Fraction(3 * sum(d for *_, d in rows), len(rows))
        fit = [(-Fraction(d * d, n), sum(v is not None for v in p), tuple((v is not None, v or "") for v in p), p, n, d)
               for p, (n, d) in counts.items() if 100 * d >= 3 * outset and Fraction(d, n) >= share]
        if not fit:
            break
        *_, best, items, differing = min(fit)
        found.append((*best, items, differing))
        rows = [r for r in rows if not all(b is None or b == v for b, v in zip(best, r))]
    return found


def test_planted_patterns(spark):
    chance = random.Random(8)
    rows = []
    for _ in range(6000):
        values = [chance.choice([f"S-{k}" for k in range(8)] + [None]), chance.choice("123"), chance.choice(["web", "phone"]), chance.choice(["card", "cash", None])]
        bad = (values[0] == "S-3" and values[1] == "2") or values[2:] == ["web", "cash"] and values[1] == "1"
        rows.append((*values, int(chance.random() < (0.6 if bad else 0.02))))
    cells = spark.createDataFrame(rows, ", ".join(f"{a} string" for a in ATTRIBUTES) + ", differs int")
    cells = cells.groupBy(*ATTRIBUTES).agg(F.count("*").alias("items"), F.sum("differs").alias("differing"))
    found = find_patterns(cells)
    assert found == plain_search(rows)
    assert {p[:4] for p in found} >= {("S-3", "2", None, None), (None, "1", "web", "cash")}
    assert find_patterns(cells.where("items < 0")) == []


@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_equals_plain_search(spark, data_root, which):
    root = f"{data_root}/{which}"
    origins = {r.order_no: tuple(r[a] for a in ATTRIBUTES) for r in spark.read.parquet(f"{root}/order_origins.parquet").collect()}
    items = line_item_diff(spark, root).where("diff_class IN ('equal', 'value_mismatch')").collect()
    numbers = [(int(r.order_id), r.diff_class != "equal") for r in items if r.order_id and r.order_id.isascii() and r.order_id.isdigit()]
    want = plain_search([(*origins[n], int(d)) for n, d in numbers if n in origins])
    got = mismatch_patterns(spark, root).orderBy("rank").collect()
    assert [tuple(r)[1:] for r in got] == want and [r.rank for r in got] == list(range(1, len(want) + 1))
