"""Tokenising, counting and packing against the tokenizer libraries."""

import os
from functools import lru_cache
from itertools import product
from zlib import crc32

import numpy as np
import pytest
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from daytally.llm.byte_pairs import SPLIT, ByteTokenizer, check_round_trip, encode
from daytally.llm.packing import fractional_solution, pack, plan
from daytally.llm.token_counts import count_tokens
from daytally.llm.word_tokens import WordTokenizer
from tests.llm.conftest import ODD_TEXTS, prose


@pytest.fixture
def folder():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def test_byte_pairs_equal_the_library_and_decode_to_the_text(documents, folder, rng):
    path = f"{folder}/byte_bpe_multi_50k.tiktoken"
    tokenizer = ByteTokenizer(path)
    library = tiktoken.Encoding("own", pat_str=SPLIT, mergeable_ranks=tokenizer.ranks, special_tokens={})
    texts = ODD_TEXTS + ["".join(rng.choices("aeint  '’sé\n1\x1c\x85=<|>日", k=50)) for _ in range(300)]
    docs = documents(texts)
    found = {r.doc_id: r.ids for r in encode(docs, path).collect()}
    for k, text in enumerate(texts):
        assert found[k] == library.encode_ordinary(text or "")
        assert tokenizer.decode(found[k]) == (text or "").encode()
    assert check_round_trip(docs.limit(0), path).count() == 0


def test_counts_come_from_the_cache_once_it_has_them(spark, documents, folder, scratch_dir):
    model, cache = f"{folder}/piece_bpe_32k.model", f"{scratch_dir}/counts"
    library = SentencePieceProcessor(model_file=model)
    docs = documents(ODD_TEXTS)
    for _ in range(2):
        found = {r.doc_id: (r.n_bytes, r.n_tokens) for r in count_tokens(docs, model, cache).collect()}
        assert found == {k: (len((t or "").encode()), len(library.encode(t or ""))) for k, t in enumerate(ODD_TEXTS)}
        stored = spark.read.parquet(cache)
        assert stored.count() == len({t or "" for t in ODD_TEXTS})
    assert count_tokens(docs.limit(0), model, cache).count() == 0


def test_packing_holds_every_piece_once_without_gaps(documents, folder, rng):
    path = f"{folder}/word_bpe_49k.json"
    library = Tokenizer.from_file(path)
    library.encode_special_tokens = True
    texts = ODD_TEXTS + [prose(rng, rng.randint(1, 60), "de") for _ in range(60)]
    rows = pack(documents(texts), path, capacity=64).collect()
    expected = {}
    for k, text in enumerate(texts):
        ids = np.array([*library.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        expected |= {(k, p): (64 * p, len(ids[64 * p : 64 * p + 64]), crc32(ids[64 * p : 64 * p + 64])) for p in range(-(-len(ids) // 64))}
    assert {(r.doc_id, r.piece): (r.start, r.length, r.ids_crc32) for r in rows} == expected
    assert len(rows) == len(expected)
    sequences = {}
    for r in sorted(rows, key=lambda r: (r.sequence_id, r.offset)):
        assert r.offset == sequences.get(r.sequence_id, 0)
        sequences[r.sequence_id] = r.offset + r.length
    assert max(sequences.values()) <= 64
    assert pack(documents([]), path).count() == 0


def test_ids_of_letters_with_marks_equal_the_library(folder):
    path = f"{folder}/word_bpe_49k.json"
    library, own = Tokenizer.from_file(path), WordTokenizer(path)
    library.encode_special_tokens = True
    # Made-up words of all letters with each of the common combining marks, composed or not.
    marks = [chr(0x300 + k) for k in range(0x30)]
    texts = [f"a{letter}{mark}b {letter}{mark}" for letter in "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdjhtwyΣΩİı" for mark in marks]
    for text in texts:
        assert np.frombuffer(own.text(text), "<u4").tolist() == library.encode(text, add_special_tokens=False).ids, ascii(text)


def test_plan_solves_what_filling_sequences_does_not(rng):
    # Lengths that never fill a sequence to the end: 900 sequences hold them.
    assert sum(u.times for u in plan({1041: 600, 549: 600, 529: 600, 469: 1200}, 2048)) <= 902
    for _ in range(30):
        # Small cases against an exhaustive search, one sequence after the other.
        histogram = {rng.randint(2, 12): rng.randint(1, 3) for _ in range(3)}
        assert sum(u.times for u in plan(histogram, 12)) <= fewest(tuple(sorted(histogram.items())), 12) + 1


def test_fractional_solution_covers_many_lengths_as_well_as_few():
    for lengths in (range(500, 510), range(20, 1600)):
        count = np.zeros(2049, np.int64)
        count[lengths] = np.arange(len(lengths)) % 50 + 1
        covered = np.zeros(2049)
        for held, times in fractional_solution(count, 2048):
            np.add.at(covered, list(held), times)
        assert (covered >= count - 1e-6).all()


@lru_cache(maxsize=None)
def fewest(left, capacity):
    left = tuple((length, n) for length, n in left if n)
    if not left:
        return 0
    lengths = [length for length, _ in left]
    best = None
    for taken in product(*[range(n + 1) for _, n in left]):
        if taken[-1] and sum(t * length for t, length in zip(taken, lengths)) <= capacity:
            found = 1 + fewest(tuple((length, n - t) for (length, n), t in zip(left, taken)), capacity)
            best = found if best is None else min(best, found)
    return best


def test_plan_comes_close_to_the_lower_bound(rng):
    histogram = {}
    for _ in range(20_000):
        length = min(512, int(rng.lognormvariate(4, 1)) + 1)
        histogram[length] = histogram.get(length, 0) + 1
    uses = plan(histogram, 512)
    total = sum(length * held for length, held in histogram.items())
    assert sum(u.times for u in uses) <= 1.005 * total / 512 + 1
    assert plan({}, 512) == []
    assert [(u.times, u.lengths) for u in plan({300: 3}, 512)] == [(3, (300,))]
