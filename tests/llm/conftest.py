import random

import pytest

SYLLABLES = {
    "en": ["the", "and", "ing", "er", "th", "wh", "ou", "ed", "st", "ly"],
    "de": ["der", "ung", "sch", "ein", "ü", "ch", "keit", "ß", "zu", "pf"],
}


def prose(rng: random.Random, words: int, lang: str = "en") -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


#: Texts made up for the tests: null, empty, blank, one letter, repeated, very long and foreign.
ODD_TEXTS = [None, "", " \n\t ", "a", "a", "A b", "!!! ???", "x" * 40_000, "word " * 20_000, "日本語のテキスト", "né́e \x1c\x85 <|endoftext|>"]


@pytest.fixture
def rng():
    return random.Random(11)


@pytest.fixture
def documents(spark):
    """Makes a documents table, with columns whose names operators might use themselves."""

    def make(texts, ids=None, langs=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, (langs or ["en"] * len(texts))[k], k, None, f"s{k % 3}") for k, (i, t) in enumerate(zip(ids, texts, strict=True))]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, score bigint, key string, length string").repartition(3)

    return make
