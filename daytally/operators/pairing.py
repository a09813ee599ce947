"""The best one-to-one pairing of two sides of a graph.

Edges come as a table.  Most lie alone and are taken at once; the rest fall into connected
components, which are solved one by one, each in a task that has nothing but its edges.
"""

from __future__ import annotations

from collections import defaultdict, deque
from collections.abc import Iterable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.graph import connected_components
from daytally.operators.lineage import materialize

PAIR = "left bigint, right bigint, points int"


def best_pairs(edges: Iterable[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
    """The pairs with the highest sum of points that use no node twice.

    Each step adds one pair by the most rewarding path that leads from a free left node, over edges
    not taken and back over taken ones, to a free right node; it ends when no path gains anything.
    """
    points, right_of, left_of = defaultdict(dict), {}, {}
    for left, right, value in edges:
        points[left][right] = value
    while True:
        gain = {left: 0 for left in points if left not in right_of}
        came, waiting, best = {}, deque(gain), (0, None)
        while waiting:
            left = waiting.popleft()
            for right, value in points[left].items():
                total = gain[left] + value
                if right_of.get(left) == right or total <= came.get(right, (0, None))[0]:
                    continue
                came[right] = (total, left)
                owner = left_of.get(right)
                if owner is None:
                    best = max(best, (total, right), key=lambda x: x[0])
                elif total - points[owner][right] > gain.get(owner, 0) or owner not in gain:
                    gain[owner] = total - points[owner][right]
                    waiting.append(owner)
        right = best[1]
        if right is None:
            return [(left, right, points[left][right]) for left, right in right_of.items()]
        while right is not None:
            left = came[right][1]
            right_of[left], left_of[right], right = right, left, right_of.get(left)


def pair_off(edges: DataFrame) -> DataFrame:
    """The best pairing among ``edges`` (``left``, ``right``, ``points`` above 0): numbers of the left
    nodes differ from those of the right ones."""
    edges = materialize(edges.select("left", "right", "points"))
    lefts, rights = (edges.groupBy(side).agg(F.count(F.lit(1)).alias(f"{side}_edges")) for side in ("left", "right"))
    counted = materialize(edges.join(lefts, "left").join(rights, "right"))
    alone = (F.col("left_edges") == 1) & (F.col("right_edges") == 1)
    tangled = counted.where(~alone).select("left", "right", "points")
    parts = connected_components(tangled.select(F.col("left").alias("src"), F.col("right").alias("dst")))

    def solve(rows: pd.DataFrame) -> pd.DataFrame:
        found = best_pairs(rows[["left", "right", "points"]].itertuples(index=False, name=None))
        return pd.DataFrame(found, columns=["left", "right", "points"])

    solved = tangled.join(parts.withColumnRenamed("node", "left"), "left").groupBy("component").applyInPandas(solve, PAIR)
    return counted.where(alone).select("left", "right", "points").unionByName(solved)
