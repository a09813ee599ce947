"""Collocations equal those of plain counting."""

import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from daytally.llm import collocations as C
from tests.llm.conftest import ODD_TEXTS


def plain_collocations(rows, least, most):
    counts, totals = defaultdict(Counter), Counter()
    for text, lang in rows:
        lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0a-\x0d]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for n in range(1, 5):
                counts[lang or "und"].update(tuple(words[i : i + n]) for i in range(len(words) - n + 1))
    out = []
    for lang, f in counts.items():
        found = []
        candidates = {p: a for p, a in f.items() if len(p) > 1 and a >= least}
        longer = defaultdict(int)
        for p, a in candidates.items():
            for n in range(2, len(p)):
                for i in range(len(p) - n + 1):
                    longer[p[i : i + n]] = max(longer[p[i : i + n]], a)
        for p, a in candidates.items():
            if 100 * longer[p] >= 80 * a:
                continue
            score, _, left, right = min((2_000_000 * a // (f[p[:k]] + f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:most], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, totals[lang], -score))
    return sorted(out)


@pytest.mark.parametrize("common", [1 << 18, 40, 1])
def test_equals_plain_counting(spark, documents, rng, monkeypatch, common):
    monkeypatch.setattr(C, "COMMON", common)
    monkeypatch.setattr(C, "BUCKET", 500)
    # Made-up text of few words with set phrases, odd texts and a word that has a third of all places.
    words = ["the", "The", "of", "é", "Zß", "a\x00b", "new york", "new york city", "on the one hand", "the the the"]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\t", "  ", ", ", ".\n"]) for _ in range(60)) for _ in range(60)]
    langs = [rng.choice(["en", "de", None, "und"]) for _ in texts]
    texts, langs = texts + ODD_TEXTS, langs + ["en"] * len(ODD_TEXTS)
    got = C.collocations(documents(texts, langs=langs), least=5, most=40)
    assert sorted(tuple(r) for r in got.collect()) == plain_collocations(zip(texts, langs, strict=True), 5, 40)


def test_no_texts(spark, documents):
    assert C.collocations(documents([])).collect() == []
    assert C.collocations(documents([None, "", " .,"])).collect() == []


def test_a_filter_holds_all_its_words(spark):
    numbers = np.random.default_rng(3).integers(0, 2**64, 1000, np.uint64)
    table = spark.createDataFrame([(int(x),) for x in numbers[:500].view(np.int64)], "number bigint")
    bits = C.word_filter(table)
    assert C.within(bits, numbers[:500]).all() and C.within(bits, numbers[500:]).mean() < 0.1
