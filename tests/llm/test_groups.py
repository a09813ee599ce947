"""Near duplicates, fingerprints and shards."""

import re
from collections import Counter

from pyspark.sql import functions as F

from daytally.llm.fingerprints import SAMPLES, fingerprints, likeness
from daytally.llm.near_duplicates import near_duplicates, one_of_each
from daytally.llm.numbering import numbered
from daytally.llm.sharding import Shard, layout, shard_of, with_region
from tests.llm.conftest import ODD_TEXTS, prose


def shingles(text, n):
    words = re.findall(r"[^\x20\x09-\x0d]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + n]) for i in range(max(1, len(words) - n + 1))} if words else set()


def components(texts, n):
    sets, parent = [shingles(t, n) for t in texts], list(range(len(texts)))

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for a in range(len(sets)):
        for b in range(a):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                x, y = root(a), root(b)
                parent[max(x, y)] = min(x, y)
    return {k: (len(sets[k]), root(k)) for k in range(len(sets))}


def test_groups_equal_those_of_all_pairs(documents, rng):
    base, texts = prose(rng, 120).split(), list(ODD_TEXTS)
    for _ in range(80):  # copies of one text with more and more changed words, some of them linked by others only
        changed = list(base)
        for _ in range(rng.randint(0, 14)):
            changed[rng.randrange(len(changed))] = prose(rng, 1, "de")
        texts.append(" ".join(changed))
    texts += [prose(rng, rng.randint(1, 80)) for _ in range(60)] + [texts[-1].upper()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(documents(texts), words=4).collect()}
    assert found == components(texts, 4)


def test_one_document_of_each_group_stays(documents, rng):
    a, b = prose(rng, 50), prose(rng, 50)
    docs = documents([a, b, a, a, None, None, b, b], ids=[7, 3, 5, 5, 1, 2, None, None])
    kept = one_of_each(docs)
    assert kept.schema == docs.schema
    assert sorted(str(r.doc_id) for r in kept.collect()) == ["1", "2", "3", "5", "None", "None"]
    assert one_of_each(docs.limit(0)).count() == 0


def test_different_texts_with_one_id_are_judged_each(documents, rng):
    a, b, c, d = (prose(rng, 50) for _ in range(4))
    rows = [(1, a), (1, b), (1, b), (2, b), (2, c), (3, a), (3, d), (4, None), (4, "")]
    kept = one_of_each(documents([t for _, t in rows], ids=[i for i, _ in rows]))
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(1, a), (1, b), (2, c), (3, d), (4, None), (4, "")])
    alone = one_of_each(documents([a, b, a], ids=[1, 2, 3]))
    assert sorted(r.doc_id for r in alone.collect()) == [1, 2]


def test_equal_samples_estimate_weighted_jaccard_similarity(documents, rng):
    pairs = []
    for k in range(150):
        words = prose(rng, 200).split()
        pairs += [" ".join(words), " ".join(words[: 200 - k] + prose(rng, k, "de").split())]
    rows = fingerprints(documents(pairs), ["doc_id"], "text").withColumn("pair", F.floor(F.col("doc_id") / 2))
    both = rows.where("doc_id % 2 = 0").alias("a").join(rows.where("doc_id % 2 = 1").alias("b"), "pair")
    errors = []
    for pair, found in both.select("pair", likeness(F.col("a.samples"), F.col("b.samples"))).collect():
        a, b = (Counter(pairs[2 * pair + k].split()) for k in range(2))
        errors.append(found - (a & b).total() / (a | b).total())
    assert len(errors) == 150
    assert abs(sum(errors) / 150) < 0.04
    assert sum(e * e for e in errors) / 150 < 1 / SAMPLES / 2


def test_fingerprints_of_odd_texts(documents):
    rows = {r.doc_id: r.samples for r in fingerprints(documents(ODD_TEXTS), ["doc_id"], "text").collect()}
    assert set(rows) == {k for k, t in enumerate(ODD_TEXTS) if (t or "").strip()}
    assert rows[3] == rows[4]


def shards(spark, tree, rows=20_000):
    return [r[0] for r in spark.range(rows).select(shard_of(F.col("id"), tree)).collect()]


def test_rows_move_into_new_capacity_only(spark):
    tree = layout(24)
    before, after = shards(spark, tree), shards(spark, with_region(tree))
    moved = [b for a, b in zip(before, after, strict=True) if a != b]
    assert set(moved) == {24} and 600 < len(moved) < 1000
    assert set(before) == set(range(24)) and max(Counter(before).values()) < 1.2 * 20_000 / 24


def test_weights_and_confined_movement(spark):
    tree = layout(24)
    heavier = [Shard(s.number, s.region, s.rack, 3.0 if s.number == 2 else 1.0) for s in tree]
    before, after = shards(spark, tree), shards(spark, heavier)
    assert 1.8 < after.count(2) / before.count(2) < 3.4
    assert all(b < 12 for a, b in zip(before, after, strict=True) if a != b), "rows move only within or into the heavier region"
    assert set(shards(spark, [Shard(5, 0, 0), Shard(6, 0, 0, 0.0)])) == {5}


def test_numbers_have_no_gaps(spark):
    rows = spark.range(1000).select(F.col("id"), (F.col("id") % 3).alias("kind"), F.lit("x").alias("start")).repartition(7)
    assert [r.n for r in numbered(rows, ["id"], "n").orderBy("id").collect()] == list(range(1000))
    by_kind = numbered(rows, ["id"], "n", within="kind").collect()
    assert all(r.n == r.id // 3 for r in by_kind)
    assert numbered(rows.limit(0), ["id"], "n", within="kind").count() == 0
