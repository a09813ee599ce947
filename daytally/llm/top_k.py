"""Exact search for the largest inner products, by norm-bucketed retrieval.

Vectors are sorted by length and cut into buckets of equal size, so those of a bucket are about
equally long.  The bucket of the longest gives every query a first threshold, its k-th best score
there.  In each other bucket the threshold, divided by the lengths, becomes a least cosine.  Above
one, the bucket can't hold a better vector, and neither of the two is sent to the other.  Queries
with similar thresholds travel together, so that whole blocks of them skip the buckets of short
vectors.  If the least cosine is high, only vectors whose
value at the query's strongest coordinate allows such a cosine are tried; if it is low, those that
are long enough.  The products of what remains are computed and compared.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.numbering import numbered
from daytally.operators.lineage import materialize

BUCKET = 4096
#: From this cosine on, candidates are chosen by a coordinate.
HIGH = 0.8
#: Whole products below this are exact in floating point.
EXACT = 2.0**53


def usable(vector: Column) -> Column:
    """Whether a vector is there and all its components are finite numbers."""
    good = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(good, F.lit(False))


def products(queries: np.ndarray, items: np.ndarray) -> np.ndarray:
    """Inner products of whole numbers, without rounding."""
    longest = [float(np.abs(v).max(initial=0)) for v in (queries, items)]
    if longest[0] * longest[1] * queries.shape[1] < EXACT:
        return (queries.astype(float) @ items.astype(float).T).astype(np.int64)
    return queries @ items.T


def allowed(query: np.ndarray, items: np.ndarray, lengths: np.ndarray, cosine: float) -> np.ndarray:
    """The items whose value at the query's strongest coordinate allows a cosine of ``cosine``.
    If the coordinate's own axis is that close to the query, the values reach up to its end."""
    unit = query / np.linalg.norm(query)
    at = int(np.abs(unit).argmax())
    middle, reach = unit[at] * cosine, np.sqrt(max(0.0, (1 - cosine**2) * (1 - unit[at] ** 2)))
    lowest = -1.0 if unit[at] <= -cosine else middle - reach
    highest = 1.0 if unit[at] >= cosine else middle + reach
    value = items[:, at] / np.maximum(lengths, 1e-300)
    return np.flatnonzero((value >= lowest - 1e-9) & (value <= highest + 1e-9))


def search(ids: np.ndarray, queries: np.ndarray, least: np.ndarray, item_ids: np.ndarray, items: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query its ``k`` best items of a bucket, of those with a score of ``least`` or more
    and another id: arrays of query, item and score.  Equal scores go to the smaller id, and an id
    with several vectors counts once, with its best score."""
    lengths = np.linalg.norm(items.astype(float), axis=1)
    order = np.argsort(-lengths, kind="stable")
    items, item_ids, lengths = items[order], item_ids[order], lengths[order]
    sizes = np.linalg.norm(queries.astype(float), axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        shortest = np.where(least > 0, least / sizes * (1 - 1e-9), 0.0)
    cosine = shortest / max(lengths.max(initial=0), 1e-300)
    repeated = len(np.unique(item_ids)) < len(item_ids)
    found = []

    def keep(q: int, which: np.ndarray, scores: np.ndarray) -> None:
        fit = np.flatnonzero((scores >= least[q]) & (item_ids[which] != ids[q]))
        best = fit[np.lexsort((item_ids[which[fit]], -scores[fit]))]
        if repeated:
            best = best[np.sort(np.unique(item_ids[which[best]], return_index=True)[1])]
        best = best[:k]
        found.append((np.full(len(best), ids[q]), item_ids[which[best]], scores[best]))

    for q in np.flatnonzero((cosine <= 1) & (cosine >= HIGH)):
        which = allowed(queries[q], items, lengths, float(cosine[q]))
        keep(q, which, products(queries[q : q + 1], items[which])[0])
    low = np.flatnonzero(cosine < HIGH)
    for part in np.array_split(low, -(-len(low) // 256) or 1):
        if len(part):
            long_enough = np.arange(np.searchsorted(-lengths, -shortest[part].min(), side="right"))
            for q, scores in zip(part, products(queries[part], items[long_enough]), strict=True):
                keep(q, long_enough, scores)
    return [np.concatenate([f[c] for f in found] or [np.zeros(0, np.int64)]) for c in range(3)]


def top_products(vectors: DataFrame, is_query: Column, k: int) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of the ``k`` best vectors for every
    query, or of all if there are fewer.

    ``vectors`` has ``vec_id`` and ``vector`` (whole numbers); ``is_query`` marks the queries among
    them.  Null vectors and rows without ``vec_id`` take no part; a vector is compared with others
    of the same number of components, and never with rows of its own ``vec_id``.  Repeated rows
    count once.  Where different vectors share a ``vec_id``, its score is the best of theirs.
    """
    length = F.aggregate("vector", F.lit(0.0), lambda total, x: total + x.cast("double") * x)
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("vector").isNotNull() & (F.size("vector") > 0))
    rows = rows.select("vec_id", "vector", F.size("vector").alias("width"), (-F.sqrt(length)).alias("shortness"), is_query.alias("asks"))
    rows = materialize(rows.dropDuplicates(["vec_id", "vector"]))
    ranked = numbered(rows, ["shortness", "vec_id"], "place", within="width").withColumn("bucket", F.floor(F.col("place") / BUCKET))
    items = materialize(ranked.select("vec_id", "vector", "width", "bucket", "shortness"))
    buckets = materialize(items.groupBy("width", "bucket").agg((-F.min("shortness")).alias("longest")))
    asking = rows.where("asks").select("vec_id", "vector", "width", "shortness")

    def compare(asked: pa.Table, held: pa.Table) -> pa.Table:
        if not (asked.num_rows and held.num_rows):
            columns = [np.zeros(0, np.int64)] * 3
        else:
            sides = [np.stack(t.column("vector").to_numpy()) for t in (asked, held)]
            ids = [t.column("vec_id").to_numpy() for t in (asked, held)]
            columns = search(ids[0], sides[0], asked.column("least").to_numpy(), ids[1], sides[1], k)
        return pa.table(dict(zip(("query_id", "vec_id", "score"), columns, strict=True)))

    def best(asked: DataFrame, where: str) -> DataFrame:
        # ``reach`` is the shortest length at which a vector can still score ``least``.
        reach = F.when(F.col("least") > 0, F.col("least") / -F.col("shortness") * (1 - 1e-9)).otherwise(0.0)
        asked = numbered(asked.withColumn("reach", reach), ["reach", "vec_id"], "place", within="width")
        asked = materialize(asked.withColumn("block", F.floor(F.col("place") / BUCKET)))
        blocks = asked.groupBy("width", "block").agg(F.min("reach").alias("nearest"))
        pairs = materialize(blocks.join(buckets.where(where), "width").where("nearest <= longest").drop("nearest"))
        key = ["width", "bucket", "block"]
        left = asked.join(pairs, ["width", "block"]).where("reach <= longest").select(*key, "vec_id", "vector", "least")
        right = items.join(pairs, ["width", "bucket"]).select(*key, "vec_id", "vector")
        right = right.toDF(*right.columns)
        return materialize(left.groupBy(*key).cogroup(right.groupBy(*key)).applyInArrow(compare, "query_id bigint, vec_id bigint, score bigint"))

    lowest = F.lit(-(2**63)).cast("bigint")
    first = best(asking.withColumn("least", lowest), "bucket = 0")
    # Several vectors of one id may each have found the same partner.
    reached = first.groupBy(F.col("query_id").alias("vec_id")).agg(F.min("score").alias("least"), F.count_distinct("vec_id").alias("held"))
    reached = reached.where(F.col("held") >= k).drop("held")
    others = best(asking.join(reached, "vec_id", "left").withColumn("least", F.coalesce("least", lowest)), "bucket > 0")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    scores = first.union(others).groupBy("query_id", "vec_id").agg(F.max("score").alias("score"))
    ranks = scores.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranks.select("query_id", "rank", "vec_id", "score")
