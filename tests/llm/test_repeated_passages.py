"""Repeated passages equal those found by counting every string."""

import hashlib
import subprocess
import sys
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest

from daytally.llm import repeated_passages as R
from tests.llm.conftest import ODD_TEXTS, prose


def plain_removal(texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(d[i : i + R.LENGTH] for d in data for i in range(len(d) - R.LENGTH + 1))
    out = []
    for k, d in enumerate(data):
        gone = np.zeros(len(d) + 2, bool)
        for i in range(len(d) - R.LENGTH + 1):
            if counts[d[i : i + R.LENGTH]] > 1:
                gone[i + 1 : i + R.LENGTH + 1] = True
        kept = bytes(b for b, g in zip(d, gone[1:-1], strict=True) if not g)
        out.append((k, len(d), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), hashlib.sha256(kept).hexdigest()))
    return out


def made_up_texts(rng):
    """Prose with copies, edited copies, and passages just below, at and above the length in other surroundings."""
    texts = [prose(rng, rng.randint(5, 300), rng.choice(["en", "de"])) for _ in range(15)]
    texts += [texts[0], texts[1] + "!", "?" + texts[2]]
    for _ in range(12):
        text = rng.choice(texts)
        at = rng.randrange(len(text))
        texts.append(text[:at] + "#" + text[at + 1 :])
    passage = prose(rng, 200)
    for length in (380, 399, 400, 401, 500, 900, *[450] * 12):
        texts.append(prose(rng, rng.randint(1, 60)) + passage[:length] + prose(rng, rng.randint(1, 60)))
    return texts


@pytest.mark.parametrize("together", [1000, 3, 1])
def test_equals_counting_every_string(spark, documents, rng, monkeypatch, together):
    monkeypatch.setattr(R, "TOGETHER", together)
    texts = made_up_texts(rng)
    got = R.remove_repeated(documents(texts)).collect()
    assert sorted(tuple(r) for r in got) == plain_removal(texts)


def test_odd_texts_and_ids(spark, documents):
    texts = [*ODD_TEXTS, "x" * 401, "ab" * 300]
    got = R.remove_repeated(documents(texts)).collect()
    assert sorted(tuple(r) for r in got) == plain_removal(texts)
    same = R.remove_repeated(documents(["y" + "z" * 500] * 3, ids=[None, None, 7])).collect()
    assert sorted((r.doc_id or 0, r.n_removed) for r in same) == [(0, 501), (0, 501), (7, 501)]
    assert R.remove_repeated(documents([])).collect() == []


def test_parts_of_a_long_text_have_each_string_once(rng, monkeypatch):
    monkeypatch.setattr(R, "BLOCK_BYTES", 700)
    text = prose(rng, 900)
    batch = pa.RecordBatch.from_arrays([pa.array([1]), pa.array([2]), pa.array([text])], ["t1", "t2", "text"])
    runs = [r for found in R.runs_of(iter([batch])) for r in found.to_pylist()]
    starts = sorted(s for r in runs for s in range(r["start"], r["start"] + r["size"]))
    assert starts == list(range(len(text.encode()) - R.LENGTH + 1))


def test_deep_shallow_sorting_finds_equal_suffixes():
    rng = np.random.default_rng(5)
    # Made-up strings that agree for long and branch off at any byte.
    strings = [bytearray(b"a" * R.LENGTH) for _ in range(200)]
    for s in strings[20:]:
        s[rng.integers(0, R.LENGTH)] = rng.integers(97, 100)
    data = np.frombuffer(b"".join(strings) + bytes(8), np.uint8)
    words = np.zeros(len(data) - 7, np.uint64)
    for k in range(8):
        words = (words << np.uint64(8)) | data[k : k + len(words)]
    counts = Counter(bytes(s) for s in strings)
    got = R.deep_shallow(words, np.arange(200) * R.LENGTH, np.zeros(200, np.int64))
    assert got.tolist() == [counts[bytes(s)] > 1 for s in strings]


def test_hashes_are_the_same_in_whatever_order_a_worker_imports_modules():
    names = ["repeated_passages", "near_duplicates"]
    show = "print(repeated_passages.SYMBOLS.tolist(), near_duplicates.FACTORS.tolist())"
    found = set()
    for order in (names, names[::-1]):
        code = "; ".join([*[f"from daytally.llm import {n}" for n in order], show])
        run = subprocess.run([sys.executable, "-c", code], cwd=Path(__file__).parents[2], capture_output=True, text=True, check=True)
        found.add(run.stdout)
    assert len(found) == 1
