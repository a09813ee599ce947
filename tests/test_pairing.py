"""Pairings are permitted, use each row once, and none has more points."""

import datetime as dt
import random
from decimal import Decimal
from itertools import permutations

import pytest

from daytally.operators.pairing import best_pairs, pair_off
from daytally.plans import pairing as PA
from daytally.plans.lineitems import source_only_keys, table_only_keys
from tests.fixture_days import file_name, write_tables


def most_points(edges):
    points = {(a, b): p for a, b, p in edges}
    lefts, rights = sorted({a for a, _ in points}), sorted({b for _, b in points})
    rights += [None] * len(lefts)
    return max(sum(points.get(pair, 0) for pair in zip(lefts, chosen)) for chosen in permutations(rights, len(lefts)))


def test_small_graphs_equal_exhaustive_search():
    chance = random.Random(4)
    for _ in range(300):
        edges = [(a, 100 + b, chance.choice([3, 3, 4])) for a in range(4) for b in range(chance.randint(1, 4)) if chance.random() < 0.5]
        found = best_pairs(edges)
        assert set(found) <= set(edges)
        assert len({a for a, _, _ in found}) == len({b for _, b, _ in found}) == len(found)
        assert sum(p for _, _, p in found) == (most_points(edges) if edges else 0)


def test_components_are_solved_apart(spark):
    edges = [(1, 11, 3), (2, 12, 3), (2, 13, 4), (3, 13, 4), (4, 14, 4), (4, 15, 3), (5, 14, 3)]
    rows = pair_off(spark.createDataFrame(edges, "left bigint, right bigint, points int")).collect()
    assert sorted(map(tuple, rows)) == [(1, 11, 3), (2, 12, 3), (3, 13, 4), (4, 15, 3), (5, 14, 3)] or sum(r.points for r in rows) == 16


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_each_row_once_and_only_permitted_pairs(spark, data_root, which):
    root = f"{data_root}/{which}"
    rows = PA.pair_one_sided_keys(spark, root).collect()
    sources = [(r.business_date, r.order_id, r.product_id) for r in source_only_keys(spark, root).collect()]
    assert sorted(map(str, sources)) == sorted(str((r.source_date, r.source_order_id, r.source_product_id)) for r in rows)
    pairs = [r for r in rows if r.points is not None]
    taken = [(r.table_date, r.table_order_id, r.table_product_id) for r in pairs]
    assert pairs and len(set(taken)) == len(taken)
    assert set(taken) <= {(r.business_date, r.order_id, r.product_id) for r in table_only_keys(spark, root).collect()}
    for r in pairs:
        assert r.points >= 3 and abs((r.source_date - r.table_date).days) <= 1
        if r.source_order_id is not None and r.table_order_id is not None:
            assert (r.source_order_id.lstrip("0") or "0") == (r.table_order_id.lstrip("0") or "0")


def test_hand_written_pairs(spark, scratch_dir):
    days = ["2024-05-27", "2024-05-28"]
    feed = [(file_name(d), 2 + k, o, p, "settled", q, "10", None) for k, (d, o, p, q) in enumerate([
        (days[0], "7", "A", "1"), (days[0], None, "B", "2"), (days[0], "9", "C", "3"), (days[0], "5", "D", "4"), (days[0], "6", "E", "5")])]
    table = [(dt.date.fromisoformat(d), o, p, Decimal(q), Decimal(10), dt.datetime(2024, 5, 30)) for d, o, p, q in [
        (days[0], "07", "a ", 1), (days[0], "8", "B", 2), (days[1], "9", "C", 3), (days[0], "5", "X", 4), (days[1], "6", "E", 99)]]
    root = write_tables(spark, f"{scratch_dir}/t", feed, [(file_name(d), dt.datetime(2024, 5, 29), "h") for d in days], table)
    got = {r.source_product_id: (r.table_order_id, r.table_product_id, r.points) for r in PA.pair_one_sided_keys(spark, root).collect()}
    assert got == {"A": ("07", "a ", 4), "B": ("8", "B", 3), "C": ("9", "C", 3), "D": ("5", "X", 3), "E": (None, None, None)}
