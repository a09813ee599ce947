"""Language identification by cross-parsing.

Each language is known by a sample of its text, held as a suffix automaton: the graph of all
strings that occur in the sample.  A text is parsed greedily into the longest phrases that
the sample contains.  Few phrases mean that the text resembles the sample; phrases times the
logarithm of the sample's length, over the text's length, estimate the cross-entropy, and the
language with the smallest estimate wins.

Parsing runs in numpy on all texts of a batch at once, in segments of ``SEGMENT`` symbols.  A
segment first assumes that a phrase begins with it, and is parsed again from where the segment
before it has really ended, until no end changes: phrases may be of any length.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.llm.texts import kept_rows, text_bytes, with_results
from daytally.operators.lineage import materialize

SEGMENT = 256
UNDETERMINED = "und"
LETTERS = np.zeros(256, bool)
LETTERS[ord("a") : ord("z") + 1] = True
LETTERS[128:] = True


def symbols(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Lower-case letters as bytes, each run of anything else as one space, and the offsets
    of the texts.  A text begins with a space."""
    data, offsets = text_bytes(pc.utf8_lower(column.cast(pa.large_string())))
    letter = LETTERS[data]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    starts = offsets[:-1][np.diff(offsets) > 0]
    keep[starts] = True
    ends = np.concatenate([[0], np.cumsum(keep)])
    return np.where(letter, data, 32).astype(np.uint8)[keep], ends[offsets]


def suffix_automaton(sample: bytes) -> list[dict[int, int]]:
    """The transitions of each state; state 0 is the start, and every string that can be
    followed from there occurs in the sample."""
    step: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for c in sample:
        new = len(step)
        step.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at != -1 and c not in step[at]:
            step[at][c] = new
            at = link[at]
        if at != -1:
            onward = step[at][c]
            if length[onward] != length[at] + 1:
                copy = len(step)
                step.append(dict(step[onward]))
                length.append(length[at] + 1)
                link.append(link[onward])
                link[onward] = copy
                while at != -1 and step[at].get(c) == onward:
                    step[at][c] = copy
                    at = link[at]
                onward = copy
            link[new] = onward
        last = new
    return step


@lru_cache(maxsize=2)
def parsers(samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, int, list[np.ndarray]]:
    """For all languages one column number for each byte; the number of columns; and for each
    language a table of state and column that gives the next state.  Where no longer match
    exists it gives the complement of the state in which the next phrase goes on.  Column 0 is
    for bytes in no sample, and the last one, the padding, stays where it is."""
    seen = sorted(set(b"".join(s for _, s in samples)))
    column = np.zeros(256, np.int32)
    column[seen] = np.arange(1, len(seen) + 1)
    width = len(seen) + 2
    tables = []
    for _, sample in samples:
        steps = suffix_automaton(sample)
        restart = np.zeros(width, np.int32)
        for c, to in steps[0].items():
            restart[column[c]] = to
        table = np.tile(~restart, (len(steps), 1))
        for state, onward in enumerate(steps):
            table[state, column[list(onward)]] = list(onward.values())
        table[:, -1] = np.arange(len(steps))
        tables.append((table * width + (table < 0) * (width - 1)).astype(np.int32).ravel())
    return column, width, tables


def parse(table: np.ndarray, steps: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each segment (a column of ``steps``) ends if it begins in ``state``, and how many phrases
    end within it."""
    ended = np.zeros(steps.shape[1], np.int32)
    for c in steps:
        state = table[state + c]
        over = state >> 31
        ended -= over
        state = state ^ over
    return state, ended


def phrase_counts(column: pa.Array, samples: tuple[tuple[str, bytes], ...]) -> tuple[np.ndarray, np.ndarray]:
    """Phrases that each text needs by each language (text x language), and its symbols."""
    codes, width, tables = parsers(samples)
    data, offsets = symbols(column)
    lengths = np.diff(offsets)
    segments = np.maximum(1, -(-lengths // SEGMENT))
    first = np.concatenate([[0], np.cumsum(segments)[:-1]]).astype(np.int64)
    lanes = np.full(int(segments.sum()) * SEGMENT, width - 1, np.int32)
    lanes[np.arange(len(data)) + np.repeat(first * SEGMENT - offsets[:-1], lengths)] = codes[data]
    steps = np.ascontiguousarray(lanes.reshape(-1, SEGMENT).T)
    counts = np.empty((len(lengths), len(tables)), np.int64)
    for k, table in enumerate(tables):
        begun = np.zeros(steps.shape[1], np.int32)
        reached, ended = parse(table, steps, begun)
        while True:
            before = np.concatenate([[0], reached[:-1]]).astype(np.int32)
            before[first] = 0
            changed = np.flatnonzero(before != begun)
            if not len(changed):
                break
            begun = before
            reached[changed], ended[changed] = parse(table, steps[:, changed], begun[changed])
        counts[:, k] = np.add.reduceat(ended, first) + 1
    return counts, lengths


def has_letters(column: pa.Array) -> np.ndarray:
    """Whether each text has a letter; a null has none."""
    return pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)


def identify(column: pa.Array, samples: tuple[tuple[str, bytes], ...]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, score and symbols a phrase of each text.  The score is the share by which the
    winner's cross-entropy lies under the next one's (1 if only one language is known).  Texts
    that are null or have no letter are ``und`` with score 0; equal estimates go to the language
    that comes first."""
    if not len(column):
        return [], np.zeros(0), np.zeros(0)
    if not samples:
        return [UNDETERMINED] * len(column), np.zeros(len(column)), np.zeros(len(column))
    lettered = has_letters(column)
    counts, lengths = phrase_counts(column, samples)
    entropy = counts * np.log2([len(s) + 2 for _, s in samples]) / np.maximum(lengths, 1)[:, None]
    best = entropy.argmin(axis=1)
    rows = np.arange(len(best))
    ordered = np.sort(entropy, axis=1)
    score = 1 - ordered[:, 0] / ordered[:, 1] if len(samples) > 1 else np.ones(len(best))
    names = [samples[b][0] if ok else UNDETERMINED for b, ok in zip(best, lettered, strict=True)]
    return names, np.where(lettered, score, 0.0), np.where(lettered, lengths / counts[rows, best], 0.0)


def shared_out(texts: list[bytes], most: int) -> bytes:
    """The texts end to end, in at most ``most`` bytes.  Short ones are whole, and the others get
    equal shares of what is left."""
    shares, room = [0] * len(texts), most
    for left, k in enumerate(sorted(range(len(texts)), key=lambda k: len(texts[k]))):
        shares[k] = min(len(texts[k]), room // (len(texts) - left))
        room -= shares[k]
    return b"".join(t[:n] for t, n in zip(texts, shares, strict=True))


def sample_languages(docs: DataFrame, most_bytes: int = 20_000, most_rows: int = 64) -> tuple[tuple[str, bytes], ...]:
    """For each value of ``lang`` that a text with letters has, up to ``most_bytes`` letters and
    spaces from texts drawn by a hash of ``doc_id``.  At most ``most_rows`` texts a language are
    drawn, and of each at most ``most_bytes`` bytes from its middle, which bounds what the driver
    holds.  Rows without a ``doc_id`` are not drawn."""
    named = docs.where(F.col("lang").isNotNull() & F.col("doc_id").isNotNull())
    lettered = F.col("text").rlike(r"\p{L}")
    order = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    drawn = named.where(lettered).select("doc_id", "lang").withColumn("place", F.row_number().over(order)).where(F.col("place") <= most_rows)
    ids = materialize(drawn.select("doc_id", "lang").distinct())
    # Without the signs between letters, the middle of a lettered text has letters too.
    letters = F.regexp_replace("text", r"[\x00-\x7F&&[^A-Za-z]]+", " ").cast("binary")
    start = F.greatest(F.lit(0), F.floor((F.octet_length("letters") - most_bytes) / 2)).cast("int") + 1
    rows = named.where(lettered).join(F.broadcast(ids), ["doc_id", "lang"]).select("doc_id", "lang", letters.alias("letters"))
    rows = rows.select("doc_id", "lang", F.substring("letters", start, F.lit(most_bytes)).alias("piece")).collect()
    pieces: dict[str, list[tuple]] = {}
    for r in rows:
        pieces.setdefault(r["lang"], []).append((r["doc_id"], bytes(r["piece"]).decode(errors="ignore")))
    letters_of = {name: [symbols(pa.array([p]))[0].tobytes() for _, p in sorted(held)] for name, held in pieces.items()}
    return tuple((name, shared_out(letters_of[name], most_bytes)) for name in sorted(pieces))


def detect_language(docs: DataFrame, samples: tuple[tuple[str, bytes], ...]) -> DataFrame:
    """``doc_id``, ``lang_pred`` and ``score`` (0 to 1) for every row of ``docs``."""
    found = {"lang_pred": "string", "score": "double"}
    return with_results(docs, "doc_id", "text", found, lambda texts: list(identify(texts, samples)[:2]))


def keep_known_languages(docs: DataFrame, samples: tuple[tuple[str, bytes], ...], least_phrase: float = 1.5) -> DataFrame:
    """The rows, with all their columns, whose text has letters and is written in a familiar
    script: the winner's phrases hold ``least_phrase`` symbols or more on average.  Without
    samples no script is unfamiliar, and all texts with letters stay."""
    if not samples:
        return kept_rows(docs, "text", has_letters)
    return kept_rows(docs, "text", lambda texts: identify(texts, samples)[2] >= least_phrase)
