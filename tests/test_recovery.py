"""Keys recovered from sketches equal those of the full comparison."""

import random
from collections import defaultdict

import pytest

from daytally.operators.recovery import PRIME, cells_of, differing_numbers, peel
from daytally.plans.lineitems import line_item_diff
from daytally.plans.recovery import RECOVER_DIFFERING_KEYS_SQL, recover_differing_keys, values_differ
from daytally.spec import DEFAULT_SPEC
from tests.support import assert_same_rows, rows_multiset


def sketch(weights, cells):
    table = defaultdict(lambda: [0, 0, 0])
    for number, weight in weights.items():
        for cell in cells_of(number, cells):
            for k in range(3):
                table[cell][k] += weight * number**k
    return table


@pytest.mark.parametrize("count", [0, 1, 2, 40, 200])
def test_few_keys_come_back(count):
    chance = random.Random(count)
    weights = {chance.randrange(1, PRIME): chance.choice([-5, 1, 99, PRIME - 1]) for _ in range(count)}
    assert peel(sketch(weights, 300), 300) == sorted(weights)


def test_too_many_keys_are_reported():
    chance = random.Random(3)
    for count in (290, 400, 5000):
        assert peel(sketch({chance.randrange(1, PRIME): 1 for _ in range(count)}, 300), 300) is None


def test_rows_cancel_out_by_group(spark):
    rows = [("a", 7, 5), ("a", 7, PRIME - 5), ("a", 8, 2), ("a", 8, 2), ("b", 9, 1), ("b", 9, 1), ("b", 9, PRIME - 2)]
    rows += [("c", n, 1) for n in range(1, 200)] + [(None, 4, 1)]
    found = differing_numbers(spark.createDataFrame(rows, "day string, number bigint, weight bigint"), "day", 30).collect()
    assert {tuple(r) for r in found} == {("a", 8), ("c", None), (None, 4)}


@pytest.mark.parametrize("cells", [6, 1536])
@pytest.mark.parametrize("which", ["sf0.001", "odd"])
def test_equals_the_full_comparison(spark, data_root, which, cells):
    root = f"{data_root}/{which}"
    found = recover_differing_keys(spark, root, cells=cells)
    want = line_item_diff(spark, root).where(values_differ(DEFAULT_SPEC))
    assert found.columns == want.columns
    assert rows_multiset(found.collect()) == rows_multiset(want.collect())


def test_equals_sql(spark, sf0001):
    assert_same_rows(recover_differing_keys(spark, sf0001), RECOVER_DIFFERING_KEYS_SQL, sf0001)
