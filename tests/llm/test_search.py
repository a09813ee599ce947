"""Exact top-k search against all products."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from daytally.llm import top_k
from daytally.llm.top_k import search, top_products, usable


def best(ids, vectors, query, k):
    scores = vectors @ vectors[query]
    order = [j for j in np.lexsort((ids, -scores)) if ids[j] != ids[query]][:k]
    return [(int(ids[query]), int(ids[j]), int(scores[j])) for j in order]


@pytest.mark.parametrize("spread", [0.02, 0.3, 3.0])
def test_every_way_of_pruning_finds_the_same(spread):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(5, 8))
    vectors = (40 * rng.lognormal(0, spread, (600, 1)) * (centres[rng.integers(0, 5, 600)] + spread / 3 * rng.normal(size=(600, 8)))).astype(np.int64)
    ids = rng.permutation(600)
    asks = np.arange(0, 600, 7)
    expected = [x for q in asks for x in best(ids, vectors, q, 4)]
    least = np.array([best(ids, vectors, q, 4)[-1][2] for q in asks])
    for known in (least, least - 5, np.full(len(asks), -(2**63))):
        found = search(ids[asks], vectors[asks], known, ids, vectors, 4)
        assert sorted(zip(*map(np.ndarray.tolist, found), strict=True)) == sorted(expected)


@pytest.mark.parametrize("sign", [1, -1])
def test_vectors_near_an_axis_are_found(sign):
    rng = np.random.default_rng(6)
    vectors = (1000 * (sign * np.eye(6)[rng.integers(0, 2, 400)] + rng.normal(0, 0.2, (400, 6)))).astype(np.int64)
    vectors = (vectors * (1000 / np.linalg.norm(vectors, axis=1))[:, None]).astype(np.int64)
    ids, asks = np.arange(400), np.arange(0, 400, 3)
    expected = [x for q in asks for x in best(ids, vectors, q, 60)]
    least = np.array([best(ids, vectors, q, 60)[-1][2] for q in asks])
    assert np.mean(least > 0.8 * 1000**2) > 0.5, "most queries choose by a coordinate"
    found = search(ids[asks], vectors[asks], least, ids, vectors, 60)
    assert sorted(zip(*map(np.ndarray.tolist, found), strict=True)) == sorted(expected)


def test_results_over_several_buckets_with_odd_rows(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BUCKET", 32)
    rng = np.random.default_rng(8)
    vectors = rng.integers(-50, 50, (150, 6))
    vectors[20:60] = vectors[20]  # many equal vectors, so that ids decide
    rows = [(k, [float(x) for x in v]) for k, v in enumerate(vectors)]
    odd = [(1000, None), (1001, [1.0, None] * 3), (1002, [float("nan")] * 6), (1003, [float("inf")] * 6), (1010, [1.0, 2.0]), (None, [1.0] * 6)]
    df = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>").where(usable(F.col("embedding")))
    whole = df.select("vec_id", F.transform("embedding", lambda x: F.floor(x)).alias("vector"))
    found = top_products(whole, F.col("vec_id") % 10 == 0, 5).orderBy("query_id", "rank").collect()
    expected = [x for q in range(0, 150, 10) for x in best(np.arange(150), vectors, q, 5)]
    assert [(r.query_id, r.vec_id, r.score) for r in found] == expected
    assert [r["rank"] for r in found] == [1, 2, 3, 4, 5] * 15
    assert top_products(whole.limit(0), F.lit(True), 5).count() == 0


def test_large_numbers_stay_exact():
    a = np.array([[2**30, 1]], np.int64)
    assert top_k.products(a, a).tolist() == [[2**60 + 1]]


def test_repeated_rows_hide_no_hit(spark, monkeypatch):
    monkeypatch.setattr(top_k, "BUCKET", 16)
    rng = np.random.default_rng(9)
    vectors = rng.integers(-50, 50, (90, 5)) * np.repeat([1, 3, 40], 30)[:, None]
    ids = [k // 2 if k < 20 else k for k in range(90)]  # the first ten ids have two vectors each
    rows = [(i, v.tolist()) for i, v in zip(ids, vectors, strict=True)]
    df = spark.createDataFrame(rows * 3 + rows[-1:] * 50, "vec_id bigint, vector array<bigint>")
    found = {}
    for r in top_products(df, F.col("vec_id") % 3 == 0, 4).orderBy("query_id", "rank").collect():
        found.setdefault(r.query_id, []).append((r.vec_id, r.score))
    scores = {}
    for a, x in rows:
        for b, y in rows:
            if a % 3 == 0 and a != b:
                of = scores.setdefault(a, {})
                of[b] = max(of.get(b, -(10**9)), int(np.dot(x, y)))
    assert found == {a: sorted(of.items(), key=lambda s: (-s[1], s[0]))[:4] for a, of in scores.items()}
