"""A Merkle manifest of a dataset: digests that show whether any row has changed, and short
proofs that a row belongs to the whole.

Rows are the leaves of one tree for each group, and the roots of these trees are the leaves of
a last one.  Every 16 consecutive nodes have a parent.  A tree is cut into aligned subtrees of
256 leaves.  A builder appends the nodes of a subtree to a log in the order in which they are
completed (postorder), so builders need not know of each other, and a node's place in the log
follows from the subtree's size alone.  Proofs are read from these places.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.numbering import numbered
from daytally.operators.lineage import materialize

FAN = 16
LEVELS = 2
SPAN = FAN**LEVELS
PATH = "before array<string>, after array<string>"


def combined(digests: list[str]) -> str:
    return hashlib.sha256("".join(digests).encode()).hexdigest()


def row_digest(columns: list[Column]) -> Column:
    """The SHA-256 of a row: each value as its UTF-8 size, a colon and the value, or as a dash if null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts).cast("binary"), 256)


def height(count: int) -> int:
    """Levels above ``count`` nodes until one is left."""
    levels = 0
    while count > 1:
        count, levels = -(-count // FAN), levels + 1
    return levels


def completion_log(leaves: list[str], levels: int) -> list[str]:
    """All nodes of a subtree in the order in which an appending builder completes them."""
    log, runs = [], [[] for _ in range(levels + 1)]
    for place, digest in enumerate(leaves):
        last, level = place == len(leaves) - 1, 0
        log.append(digest)
        runs[0].append(digest)
        while level < levels and (last or len(runs[level]) == FAN):
            digest, runs[level] = combined(runs[level]), []
            level += 1
            log.append(digest)
            runs[level].append(digest)
    return log


def log_place(level: int, index: int, count: int) -> int:
    """Where the log of a subtree over ``count`` leaves holds the ``index``-th node of ``level``:
    after all nodes up to its level whose leaves begin no later than its own end, and after the
    higher nodes that are complete when its leaves begin."""
    start, end = index * FAN**level, min((index + 1) * FAN**level, count)
    lower = sum(-(-end // FAN**k) for k in range(level + 1)) - 1
    return lower + sum(start // FAN**k for k in range(level + 1, LEVELS + 1))


def paths(log: list[str], count: int, levels: int) -> Iterator[tuple[list[str], list[str]]]:
    """For each leaf, level by level, the digests before and after its ancestor in its run."""
    runs = []
    for level in range(levels):
        nodes = [log[log_place(level, k, count)] for k in range(-(-count // FAN**level))]
        runs.append([nodes[k : k + FAN] for k in range(0, len(nodes), FAN)])
    for leaf in range(count):
        before, after = [], []
        for level in range(levels):
            run, at = divmod(leaf // FAN**level, FAN)
            before.append("".join(runs[level][run][:at]))
            after.append("".join(runs[level][run][at + 1 :]))
        yield before, after


def build(nodes: DataFrame) -> list[DataFrame]:
    """The logs of all trees, one table for every two levels, lowest first.

    ``nodes`` has ``tree``, ``size`` (the tree's leaves), ``place`` (from 0), ``digest`` and
    ``item``, which is kept beside its leaf.  A table has a row for each aligned subtree."""

    def append(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, leaves = batch.column("size").to_pylist(), batch.column("leaves").to_pylist()
            logs = [completion_log(x, min(LEVELS, height(n))) for x, n in zip(leaves, sizes, strict=True)]
            kept = [batch.column(c) for c in ("tree", "size", "subtree", "items")]
            yield pa.RecordBatch.from_arrays([*kept, pa.array(logs, pa.list_(pa.string()))], ["tree", "size", "subtree", "items", "log"])

    tables, most = [], nodes.agg(F.max("size")).first()[0] or 0
    while True:
        subtree = F.floor(F.col("place") / SPAN).alias("subtree")
        grouped = nodes.groupBy("tree", "size", subtree).agg(F.array_sort(F.collect_list(F.struct("place", "digest", "item"))).alias("nodes"))
        rows = grouped.select("tree", "size", "subtree", F.col("nodes.digest").alias("leaves"), F.col("nodes.item").alias("items"))
        kind = rows.schema["items"].dataType.simpleString()
        schema = f"tree bigint, size bigint, subtree bigint, items {kind}, log array<string>"
        tables.append(materialize(rows.mapInArrow(append, schema)))
        if most <= SPAN:
            return tables
        most = -(-most // SPAN)
        nodes = tables[-1].select("tree", F.ceil(F.col("size") / SPAN).alias("size"), F.col("subtree").alias("place"), F.element_at("log", -1).alias("digest"), F.lit(None).cast("int").alias("item"))


def descend(tables: list[DataFrame], above: DataFrame) -> DataFrame:
    """The paths from the lowest subtrees to the top: ``tree``, ``place``, ``before``, ``after``.
    ``above`` has the paths that go on from each tree's root, with ``place`` 0."""

    def extend(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                count = len(row["items"])
                found = list(paths(row["log"], count, min(LEVELS, height(row["size"]))))
                columns = [[row["tree"]] * count, [row["subtree"] * SPAN + k for k in range(count)]]
                columns += [[path[side] + row[name] for path in found] for side, name in enumerate(("before", "after"))]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), *[pa.list_(pa.string())] * 2), strict=True)], ["tree", "place", "before", "after"])

    for table in reversed(tables):
        rows = table.withColumn("place", F.col("subtree")).join(above, ["tree", "place"])
        above = rows.mapInArrow(extend, f"tree bigint, place bigint, {PATH}")
    return above


def audit(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check against it what is found of them now.

    ``rows`` has ``tree`` (any group, null included), ``name``, ``digest`` and ``found``, the digest
    that the row has now.  Leaves lie in the order of ``name`` and ``digest``, groups in their own
    with null first.  Repeated rows are leaves of their own.  Returns for every row ``name``,
    ``leaf``, ``subroot``, ``root``, ``proof_sha256`` (of all its siblings on the way to the root),
    ``folded_root`` (what ``found`` leads to) and ``verified``.  An empty table gives no rows.
    """
    lined = materialize(numbered(materialize(rows.select(F.col("tree").alias("group"), "name", "digest", "found")), ["group", "name", "digest"], "line"))
    groups = lined.groupBy("group").agg(F.count(F.lit(1)).alias("size"), F.min("line").alias("first line"))
    groups = materialize(numbered(groups, ["group"], "tree")).withColumnRenamed("group", "its group")
    leaves = lined.join(groups, F.col("group").eqNullSafe(F.col("its group")))
    place, item = F.col("line") - F.col("first line"), F.struct("name", "found")
    trees = build(leaves.select("tree", "size", place.alias("place"), "digest", item.alias("item")))

    subroots = trees[-1].select("tree", F.element_at("log", -1).alias("subroot"))
    count = groups.count()
    top = build(subroots.select(F.lit(0).cast("bigint").alias("tree"), F.lit(count).cast("bigint").alias("size"), F.col("tree").alias("place"), F.col("subroot").alias("digest"), F.lit(None).cast("int").alias("item")))
    end = top[-1].select(F.element_at("log", -1)).first()
    empty = F.array().cast("array<string>")
    start = rows.sparkSession.range(1).select(F.col("id").alias("tree"), F.col("id").alias("place"), empty.alias("before"), empty.alias("after"))
    above = descend(top, start).select(F.col("place").alias("tree"), F.lit(0).cast("bigint").alias("place"), "before", "after")
    # The lowest subtrees are joined with what lies above them; their own part is added row by row.
    above = descend(trees[1:], above).withColumnRenamed("place", "subtree")
    last = trees[0].join(above, ["tree", "subtree"]).join(subroots, "tree")
    kind = rows.schema["name"].dataType
    names = ["name", "leaf", "subroot", "proof_sha256", "folded_root"]

    def prove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, (size, log, before, after, subroot) in enumerate(zip(*[batch.column(c).to_pylist() for c in ("size", "log", "before", "after", "subroot")], strict=True)):
                items = batch.column("items").slice(at, 1).flatten()
                levels, proofs, folded = min(LEVELS, height(size)), [], []
                upper = "".join(b + a for b, a in zip(before, after, strict=True))
                for found, (own_before, own_after) in zip(items.field("found").to_pylist(), paths(log, len(items), levels), strict=True):
                    proofs.append(combined([*[b + a for b, a in zip(own_before, own_after, strict=True)], upper]))
                    for b, a in zip(own_before + before, own_after + after, strict=True):
                        found = combined([b, found, a])
                    folded.append(found)
                leaves = [log[log_place(0, k, len(items))] for k in range(len(items))]
                yield pa.RecordBatch.from_arrays([items.field("name"), *[pa.array(x, pa.string()) for x in (leaves, [subroot] * len(items), proofs, folded)]], names)

    proved = last.mapInArrow(prove, f"name {kind.simpleString()}, leaf string, subroot string, proof_sha256 string, folded_root string")
    root = F.lit(end[0] if end else None).cast("string")
    return proved.select("name", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
