"""Token ids of whole texts by a lower-casing word tokenizer, remembered word by word.

Such a tokenizer drops white space and never joins what it parts, so a text's ids are those of
its words in order.  Most words of a corpus occur often; each is encoded once in a worker.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from unicodedata import is_normalized, normalize

import numpy as np

#: Words that a worker remembers before it starts anew, which bounds its memory.
REMEMBERED = 500_000
OTHER_SPACES = "\x1c\x1d\x1e\x1f"
ENDS = ".,;:!?"


def byte_letters() -> dict[int, int]:
    """The printable character that stands for each byte in the vocabulary: itself if it is
    printable Latin-1 and no space, else the next free one from 256 on."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    return {b: b for b in plain} | {b: 256 + k for k, b in enumerate(others)}


LETTER = byte_letters()


class WordTokenizer:
    """Encodes texts with the ``tokenizers`` file at ``path``, without special tokens."""

    def __init__(self, path: str) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_file(path)
        self.whole.encode_special_tokens = True
        self.known: dict[str, bytes] = {}

    def word(self, word: str) -> bytes:
        """The ids of a word as little-endian 32-bit numbers."""
        ids = self.known.get(word)
        if ids is None:
            core = word.rstrip(ENDS)
            if core != word and core.isalpha():
                ids = self.word(core) + self.word(word[len(core) :])
            elif (low := word.lower()).isalpha() and "\u03a3" not in word and is_normalized("NFC", word):
                letters = low.encode().decode("latin-1").translate(LETTER)
                ids = np.array([t.id for t in self.whole.model.tokenize(letters)], "<u4").tobytes()
            else:
                ids = np.array(self.whole.encode(word, add_special_tokens=False).ids, "<u4").tobytes()
            self.known[word] = ids
        return ids

    def text(self, text: str | None) -> bytes:
        """The ids of a text as little-endian 32-bit numbers; a null counts as empty."""
        if len(self.known) > REMEMBERED:
            self.known.clear()
        text = text or ""
        if not text.isascii():
            text = normalize("NFC", text)
            if not is_normalized("NFC", text.lower()):
                # The tokenizer composes letters and marks first; lower case would compose anew.
                return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        if "\u03a3" not in text:  # a capital sigma's lower case depends on its place in Python only
            text = text.lower()
        # str.split() also parts at four control characters that the tokenizer keeps.
        words = re.split(r"[ \t\n\r]+", text) if any(c in text for c in OTHER_SPACES) else text.split()
        known = self.known
        return b"".join([known.get(w) or self.word(w) for w in words])


@lru_cache(maxsize=1)
def word_tokenizer(path: str) -> WordTokenizer:
    """The worker's tokenizer for the file at ``path``."""
    return WordTokenizer(path)
