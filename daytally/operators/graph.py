"""Connected components of a graph held as an edge DataFrame.

Labels start as the node itself and shrink to the smallest node of the component:
each round takes the smallest label among a node and its neighbours, then jumps to
the label's own label (pointer jumping), which shortens long chains quickly.  Every
round is stored with a reliable checkpoint, so the lineage stays one round deep and
a lost executor costs at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.operators.lineage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``edges`` (``src``, ``dst``; undirected);
    ``component`` is the smallest node of the node's component."""
    both = edges.select("src", "dst").unionByName(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = materialize(both.where(F.col("src") != F.col("dst")).distinct(), "graph-edges")
    labels = materialize(both.select(F.col("src").alias("node")).distinct().withColumn("label", F.col("node")), "graph-labels")
    while True:
        from_neighbours = both.join(labels.withColumnRenamed("node", "src"), "src").select(
            F.col("dst").alias("node"), "label"
        )
        smallest = labels.unionByName(from_neighbours).groupBy("node").agg(F.min("label").alias("label"))
        parent = smallest.select(F.col("node").alias("label"), F.col("label").alias("grand"))
        jumped = smallest.join(parent, "label", "left").select(
            "node", F.least(F.col("label"), F.coalesce(F.col("grand"), F.col("label"))).alias("label")
        )
        jumped = materialize(jumped, "graph-labels")
        changed = jumped.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old"))
        labels = jumped
        if changed.limit(1).count() == 0:
            return labels.select("node", F.col("label").alias("component"))
