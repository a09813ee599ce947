"""Quality, language and private data: held-out accuracy and odd texts."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from daytally.llm import language, private_data, quality
from daytally.llm.texts import text_bytes
from tests.llm.conftest import ODD_TEXTS, prose


def test_network_tells_noise_from_prose(spark, documents, rng):
    good = [prose(rng, rng.randint(10, 80)) for _ in range(300)]
    bad = [" ".join(f"{w}{rng.choice('%#*')}" for w in prose(rng, rng.randint(10, 80)).split()) for _ in range(150)]
    texts = good + bad
    labels = spark.createDataFrame([(k, int(k < 300)) for k in range(450) if k % 4] + [(None, 1), (900, 0), (1, None)], "doc_id int, quality int")
    net = quality.train(documents(texts), labels)
    scores = {r.doc_id: r.score for r in quality.score_quality(documents(texts + ODD_TEXTS), net).collect()}
    assert len(scores) == 450 + len(ODD_TEXTS)
    assert all(0 <= s <= 1 for s in scores.values())
    held_out = range(0, 450, 4)
    assert sum((scores[k] >= 0.5) == (k < 300) for k in held_out) >= 0.95 * len(held_out)
    kept = quality.keep_good(documents(texts), net, 0.5)
    assert kept.count() == sum(scores[k] >= 0.5 for k in range(450))


def test_scores_without_any_label(spark, documents):
    net = quality.train(documents(["a b"]), spark.createDataFrame([], "doc_id bigint, quality int"))
    assert abs(quality.score_quality(documents(["a b"]), net).first().score - 0.5) < 0.3


@pytest.mark.parametrize("labels", [[], [(0, None), (1, 5)], [(0, 0), (1, 0)], [(900, 1), (901, 0)]])
def test_all_texts_stay_if_labels_teach_nothing(spark, documents, scratch_dir, labels):
    spark.createDataFrame(labels, "doc_id bigint, quality int").write.parquet(f"{scratch_dir}/labels.parquet")
    docs = documents(["the other and there", "a b", *ODD_TEXTS])
    assert corpus_pipeline.drop_poor_texts(spark, docs, scratch_dir).count() == docs.count()


def test_all_texts_with_letters_stay_if_no_language_is_given(spark, documents, scratch_dir):
    docs = documents(ODD_TEXTS, langs=[None] * len(ODD_TEXTS))
    kept = corpus_pipeline.drop_unknown_languages(spark, docs, scratch_dir)
    assert {r.doc_id for r in kept.collect()} == {k for k, t in enumerate(ODD_TEXTS) if re.search(r"[^\W\d_]", t or "")}


def test_languages_are_told_apart(documents, rng):
    langs = [rng.choice(["en", "de"]) for _ in range(200)]
    docs = documents([prose(rng, 30, x) for x in langs], langs=langs)
    samples = language.sample_languages(docs.where("doc_id % 3 != 1"))
    found = {r.doc_id: r.lang_pred for r in language.detect_language(docs.where("doc_id % 3 = 1"), samples).collect()}
    assert len(found) == 67 and all(found[k] == langs[k] for k in found)
    odd = {r.doc_id: r for r in language.detect_language(documents(ODD_TEXTS), samples).collect()}
    assert {k for k, r in odd.items() if r.lang_pred == "und"} == {k for k, t in enumerate(ODD_TEXTS) if not re.search(r"[^\W\d_]", t or "")}
    assert all(0 <= r.score <= 1 for r in odd.values())
    kept = {r.text for r in language.keep_known_languages(documents(ODD_TEXTS + ["the other and there"]), samples).collect()}
    assert "the other and there" in kept and not kept & {None, "", "!!! ???", "日本語のテキスト"}


def test_languages_without_samples(documents):
    docs = documents(["a text"], langs=[None])
    assert language.sample_languages(docs) == ()
    assert language.detect_language(docs, ()).first().lang_pred == "und"


def test_a_language_of_long_texts_only_is_learned(documents, rng):
    langs = ["en"] * 30 + ["de"] * 3 + ["xx", "yy"]
    texts = [prose(rng, 30) for _ in range(30)] + ["1. " * 20_000 + prose(rng, 8000, "de") for _ in range(3)] + ["123 !", ""]
    samples = language.sample_languages(documents(texts, langs=langs))
    assert [name for name, _ in samples] == ["de", "en"]
    assert all(1000 < len(s) <= 20_000 for _, s in samples)
    found = language.detect_language(documents([prose(rng, 30, x) for x in ("de", "en", "de")]), samples)
    assert [r.lang_pred for r in found.orderBy("doc_id").collect()] == ["de", "en", "de"]


def test_texts_share_the_room_of_a_sample():
    assert language.shared_out([b"aaaaaaaa", b"b", b"cccccc"], 9) == b"aaaabcccc"
    assert language.shared_out([b"aa", b"b"], 9) == b"aab"
    assert language.shared_out([], 9) == b""


def test_automaton_holds_exactly_the_substrings():
    sample = b"abracadabra abraham"
    steps = language.suffix_automaton(sample)

    def occurs(text):
        state = 0
        for c in text:
            if c not in steps[state]:
                return False
            state = steps[state][c]
        return True

    rng = random.Random(3)
    for _ in range(3000):
        text = bytes(rng.choices(b"abrcdhm ", k=rng.randint(1, 6)))
        assert occurs(text) == (text in sample)


@pytest.mark.parametrize("seed", range(3))
def test_exact_kinds_equal_plain_patterns(seed):
    """Text made up of the signs that the patterns care about."""
    rng = random.Random(seed)
    patterns = {
        "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        "card": r"[0-9]([\x20-]?[0-9])+",
        "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
    }

    def holds(kind, text):
        digits = re.sub("[^0-9]", "", text)
        if kind == "ip":
            return all(int(p) <= 255 for p in text.split("."))
        if kind == "card":
            total = sum(sum(map(int, str(int(d) * (1 + k % 2)))) for k, d in enumerate(reversed(digits)))
            return 16 <= len(digits) <= 19 and total % 10 == 0
        return kind == "email" or 8 <= len(digits) <= 15

    for _ in range(4000):
        text = "".join(rng.choices("12 5.-+@ab_(0", k=60))
        expected = [(k, *m.span()) for k, p in patterns.items() for m in re.finditer(p, text) if holds(k, m[0])]
        assert private_data.patterned(text)[0] == expected


def test_secrets_are_found_without_labels(documents, rng):
    """The credentials and addresses are made up for the test."""
    hexes = ["".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40)]
    texts = [f'{prose(rng, 20)} token = "{h}" {prose(rng, 5)}' for h in hexes]
    texts += [f"{prose(rng, 20)} on page 1234567890 of version 10.11.12-b {prose(rng, 5)}" for _ in range(60)]
    texts += ["mail a.b@mail.example.com or +1 (555) 555-0100, host 10.0.0.1, card 4111 1111 1111 1111", *ODD_TEXTS]
    docs = documents(texts)
    model = private_data.learn(docs)
    found = {r.doc_id: r for r in private_data.find_private_data(docs, model).collect()}
    for k, h in enumerate(hexes):
        start = texts[k].index(h)
        assert found[k].spans == f"secret:{start}:{start + 40}"
    assert all(found[k].spans == "" for k in range(40, 100))
    assert [found[100][f"n_{kind}"] for kind in private_data.KINDS] == [1, 1, 1, 1]
    clean = private_data.redact(docs, model)
    assert clean.schema == docs.schema
    by_id = {r.doc_id: r.text for r in clean.collect()}
    assert by_id[100] == "mail [email] or [phone], host [ip], card [card]"
    assert all(by_id[101 + k] == t for k, t in enumerate(ODD_TEXTS))


def test_no_candidates_and_no_rows(documents):
    docs = documents(["no digits here"])
    assert private_data.learn(docs) == private_data.PrivateData(frozenset())
    assert private_data.find_private_data(docs.where(F.lit(False)), private_data.learn(docs)).count() == 0


def test_quality_equals_a_plain_convolution_of_each_text_alone():
    net = quality.ByteConvNet.start(3)
    # Made-up texts whose words repeat across the borders between texts.
    texts = ["abc abd", "abc", None, "", "abc abc ab", "x" * 50, " a a", "é è é è"]

    def plain(text):
        data, codes, start, before = text.encode(), [], 0, None
        for k, byte in enumerate(data):
            if k and data[k - 1] in b"\t\n\v\f\r ":
                start, before = k, start
            codes.append(byte + 256 * (before is not None and data[k - (start - before)] == byte))
        codes += [0] * (quality.CHUNK + quality.STRIDE)
        chunks = range(0, max(len(data), 1), quality.STRIDE)
        found = [sum(net.filters[p, codes[c + p]].astype(float) for p in range(quality.CHUNK)) for c in chunks]
        total = np.maximum(np.max(found, axis=0), 0) @ net.combine
        return 1 / (1 + np.exp(-total))

    scores = net.scores(*text_bytes(pa.array(texts)))
    assert np.allclose(scores, [plain(t or "") for t in texts], atol=1e-6)
    alone = [net.scores(*text_bytes(pa.array([t], pa.string())))[0] for t in texts]
    assert scores.tolist() == alone


@pytest.mark.parametrize("segment", [4, 256])
def test_phrases_equal_those_of_a_greedy_parse(monkeypatch, segment):
    monkeypatch.setattr(language, "SEGMENT", segment)
    samples = (("aa", b" abra cadabra abracadabra " * 40), ("bb", b" barbara " + b"a" * 700))
    rng = random.Random(4)
    texts = ["abra cadabra abracadabra " * 30, "a" * 1500, "", None, "b", "abra cadabra", "q" * 9]
    texts += ["".join(rng.choices("abrcd q", k=rng.randint(1, 60))) for _ in range(200)]

    def parsed(text, sample):
        phrase, count = b"", 1
        for c in language.symbols(pa.array([text]))[0].tobytes():
            if phrase + bytes([c]) in sample:
                phrase += bytes([c])
            else:
                count, phrase = count + 1, bytes([c]) if bytes([c]) in sample else b""
        return count

    counts, _ = language.phrase_counts(pa.array(texts), samples)
    assert counts.tolist() == [[parsed(t or "", s) for _, s in samples] for t in texts]


def test_credentials_without_digits_are_found(documents, rng):
    """The passwords are made up for the test."""
    words = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=14)) for _ in range(40)]
    texts = [f'{prose(rng, 20)} password = "{w}" {prose(rng, 5)}' for w in words] + [f"{prose(rng, 20)}: {prose(rng, 9)}" for _ in range(60)]
    texts += [f'token = "{"a1b2c3d4e5" * 300}"'] * 20 + [f"{prose(rng, 20)} on page 1234567890 of version 10.11.12-b {prose(rng, 5)}" for _ in range(40)]
    docs = documents(texts)
    found = {r.doc_id: r.spans for r in private_data.find_private_data(docs, private_data.learn(docs)).collect()}
    for k, w in enumerate(words):
        start = texts[k].index(w)
        assert found[k] == f"secret:{start}:{start + 14}"
    assert all(found[k] == "" for k in range(40, 100))
    assert all(found[k] == "secret:9:3009" for k in range(100, 120))
    assert all(found[k] == "" for k in range(120, 160))
