"""The manifest equals one that is built recursively in plain Python."""

import hashlib

import pytest
from pyspark.sql import functions as F

from daytally.llm.merkle import FAN, LEVELS, audit, completion_log, height, log_place, row_digest


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and each leaf's siblings from its run up to the root."""
    proofs, nodes, owners = [[] for _ in leaves], list(leaves), [[k] for k in range(len(leaves))]
    while len(nodes) > 1:
        runs = [range(k, min(k + FAN, len(nodes))) for k in range(0, len(nodes), FAN)]
        for run in runs:
            for k in run:
                for leaf in owners[k]:
                    proofs[leaf] += [nodes[j] for j in run if j != k]
        owners = [[x for k in run for x in owners[k]] for run in runs]
        nodes = [digest(*[nodes[k] for k in run]) for run in runs]
    return nodes[0], proofs


@pytest.mark.parametrize("count", [1, 2, 15, 16, 17, 31, 100, 240, 255, 256])
def test_log_places_follow_from_the_size(count):
    leaves = [digest(str(k)) for k in range(count)]
    log, nodes = completion_log(leaves, height(count)), leaves
    assert log[-1] == plain_tree(leaves)[0]
    for level in range(LEVELS + 1):
        assert [log[log_place(level, k, count)] for k in range(len(nodes))] == nodes
        if len(nodes) == 1:
            break
        nodes = [digest(*nodes[k : k + FAN]) for k in range(0, len(nodes), FAN)]


def test_row_digest_parts_values_and_marks_nulls(spark):
    row = spark.sql("SELECT 7L AS a, CAST(NULL AS string) AS b, 'é:' AS c").select(row_digest([F.col(c) for c in "abc"])).first()[0]
    assert row == digest("1:7-3:é:")


def test_audit_equals_plain_trees(spark):
    # Made-up groups: one of three tiers of subtrees is too slow here, one of two is not.
    sizes = {None: 3, "a": 1, "b": 17, "ö": 300, "z": 256}
    rows = [(g, k, digest(f"{g} {k}"), digest(f"{g} {k}" if k % 5 else "changed")) for g, n in sizes.items() for k in range(n)]
    rows += [("b", 3, digest("b 3"), digest("b 3")), ("b", None, digest("no name"), digest("no name"))]
    table = spark.createDataFrame(rows, "tree string, name bigint, digest string, found string").repartition(5)
    got = sorted((r.leaf, r.name, r.subroot, r.root, r.proof_sha256, r.folded_root == r.root, r.verified) for r in audit(table).collect() if r.name is not None)
    assert len(got) == len(rows) - 1

    order = sorted(sizes, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: sorted((r for r in rows if r[0] == g), key=lambda r: (r[1] is not None, r[1] or 0, r[2])) for g in order}
    built = {g: plain_tree([r[2] for r in trees[g]]) for g in order}
    root, tops = plain_tree([built[g][0] for g in order])
    want = [
        (r[2], r[1], built[g][0], root, digest(*built[g][1][k], *tops[order.index(g)]), r[2] == r[3], r[2] == r[3])
        for g in order
        for k, r in enumerate(trees[g])
        if r[1] is not None
    ]
    assert got == sorted(want)


def test_audit_of_nothing_and_of_one_row(spark):
    schema = "tree string, name bigint, digest string, found string"
    assert audit(spark.createDataFrame([], schema)).collect() == []
    only = audit(spark.createDataFrame([(None, 1, "aa", "aa")], schema)).first()
    assert (only.leaf, only.subroot, only.root, only.proof_sha256, only.verified) == ("aa", "aa", "aa", digest(), True)
