"""Jobs over the folder of tables, against plain Python on small ones."""

import zlib
from collections import defaultdict
from hashlib import sha256

import corpus_pipeline
from daytally.llm import jobs
from tests.llm.conftest import ODD_TEXTS, prose


def edited(texts):
    following = texts[1:] + texts[:1]
    return [t[: len(t) - len(t) // 4] + n[: len(t) // 4] for t, n in zip(texts, following, strict=True)]


def test_edited_texts_and_their_fingerprints(spark, documents, scratch_dir, rng):
    texts = [*ODD_TEXTS, prose(rng, 60), "né 日本 " * 9, prose(rng, 5)]
    documents(texts).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = jobs.document_fingerprints(spark, scratch_dir).orderBy("doc_id").collect()
    plain = [t or "" for t in texts]
    assert [(r.doc_id, r.n_chars, r.edited_sha256) for r in rows] == [
        (k, len(t), sha256(e.encode()).hexdigest()) for k, (t, e) in enumerate(zip(plain, edited(plain), strict=True))
    ]

    def alike(a, b):
        if not (a and b):
            return float(a == b)
        return sum(a[k : k + 8] == b[k : k + 8] for k in range(0, len(a), 8)) / (len(a) / 8)

    for r, after in zip(rows, rows[1:] + rows[:1], strict=True):
        assert r.near_edited == alike(r.fingerprint, r.edited_fingerprint)
        assert r.near_next == alike(r.fingerprint, after.fingerprint)


def test_fingerprints_of_repeated_ids(spark, documents, scratch_dir):
    texts, ids = ["one two three", "one two three", "four five", None, "six", "six"], [1, 1, 1, 2, None, None]
    documents(texts, ids=ids).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = jobs.document_fingerprints(spark, scratch_dir).collect()
    assert sorted((str(r.doc_id), r.n_chars) for r in rows) == [("1", 9), ("1", 13), ("2", 0), ("None", 3)]


def test_shards_state_sizes_and_gapless_places(spark, documents, scratch_dir):
    documents(ODD_TEXTS).write.parquet(f"{scratch_dir}/documents.parquet")
    rows = jobs.document_shards(spark, scratch_dir).collect()
    places = defaultdict(list)
    for r in rows:
        data = (ODD_TEXTS[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(data) + 8, zlib.crc32(data))
        assert r.grown_shard in (r.shard, 24)
        places[r.shard].append(r.slot)
    assert len(rows) == len(ODD_TEXTS)
    assert all(sorted(held) == list(range(len(held))) for held in places.values())


def test_stages_of_the_pipeline_on_odd_texts(spark, documents, scratch_dir, rng):
    text = prose(rng, 40)
    docs = documents([*ODD_TEXTS, text, text, f"{text} mail a.b@mail.example.com"])
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, scratch_dir)
    assert kept.schema == docs.schema
    # One of the two texts "a" goes, and so do both later copies of the made-up prose.
    assert sorted(r.doc_id for r in kept.collect()) == [k for k in range(len(ODD_TEXTS) + 1) if k != 4]
    clean = corpus_pipeline.remove_private_data(spark, docs, scratch_dir)
    assert clean.schema == docs.schema
    by_id = {r.doc_id: r.text for r in clean.collect()}
    assert [by_id[k] for k in range(len(ODD_TEXTS))] == ODD_TEXTS
    assert by_id[len(ODD_TEXTS) + 2] == f"{text} mail [email]"
