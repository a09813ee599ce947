"""Personal data and secrets in whole texts.

E-mail addresses, IP addresses, payment cards and phone numbers have exact patterns.  Other
private strings, such as access tokens, have none, and no labelled examples exist.  They are
found by weak supervision: rules of three sorts (patterns, word lists and context) vote for or
against every string that holds a digit or is given as a credential; expectation-maximisation over all votes of the corpus
estimates how reliable each rule is and how likely each string is private; and a classifier
learns these likelihoods from the form of the string and its surroundings, and decides.

Votes and forms have few values.  Spark counts their combinations, and only the counts are
gathered.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from daytally.llm.texts import blocks, with_results

KINDS = ("email", "ip", "card", "phone")
OTHER = "secret"
LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile(r"[0-9]")
NO_DIGIT = re.compile(r"[^0-9]+")

STRING = re.compile(r"[A-Za-z0-9_+/=.@-]*")
#: A string without digits that something is set to
GIVEN = re.compile(r"[=:]\s{0,3}['\"]?([A-Za-z][A-Za-z_+/=.@-]{7,}+)(?![0-9])")
LEAST_LENGTH, REACH = 8, 32
CREDENTIALS = ("token", "secret", "password", "passwd", "pwd", "key", "auth", "bearer", "credential", "login")
PERSONAL = ("ssn", "passport", "iban", "account", "born", "phone", "licence no", "customer", "patient")
PUBLIC = ("version", "page", "section", "copyright", "isbn", "doi", "http", "www", "commit", "issue", "chapter")

Span = tuple[str, int, int]


def luhn(digits: str) -> bool:
    """Whether the check digit of a card number is right."""
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(doubled) + sum(map(int, digits[-1::-2]))) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """E-mail addresses from left to right, found from their @ signs so that long strings
    without one cost nothing."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and text[start - 1] in LOCAL:
            start -= 1
        if start < at and (tail := DOMAIN.match(text, at)):
            free = tail.end()
            yield start, free
        at = text.find("@", max(at + 1, free))


def patterned(text: str) -> tuple[list[Span], list[tuple[int, int]]]:
    """The strings of exact kinds, by kind and place; and the places of all strings that look
    like one, with those whose digits don't fit."""
    found, looked = [("email", a, b) for a, b in emails(text)], []
    if DIGIT.search(text):
        for m in IP.finditer(text):
            looked.append(m.span())
            if all(len(p) <= 3 and int(p) <= 255 for p in (part.lstrip("0") or "0" for part in m[0].split("."))):
                found.append(("ip", *m.span()))
        for m in CARD.finditer(text):
            digits = NO_DIGIT.sub("", m[0])
            if len(digits) >= 13:
                looked.append(m.span())
            if 16 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        for m in PHONE.finditer(text):
            looked.append(m.span())
            if 8 <= len(NO_DIGIT.sub("", m[0])) <= 15:
                found.append(("phone", *m.span()))
    return found, looked + [(a, b) for _, a, b in found]


def untouched(spans: Iterable[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Those of the ascending ``spans`` that overlap no taken place."""
    taken, k = sorted(taken), 0
    for start, end in spans:
        while k < len(taken) and taken[k][1] <= start:
            k += 1
        if k == len(taken) or taken[k][0] >= end:
            yield start, end


def with_digits(text: str) -> Iterator[tuple[int, int]]:
    """Strings of ``LEAST_LENGTH`` characters or more that hold a digit."""
    at = 0
    while digit := DIGIT.search(text, at):
        start = digit.start()
        while start > at and STRING.fullmatch(text[start - 1]):
            start -= 1
        end = STRING.match(text, digit.start()).end()
        if end - start >= LEAST_LENGTH:
            yield start, end
        at = end


def given_words(text: str) -> Iterator[tuple[int, int]]:
    """Strings without digits that a credential is set to, as in ``password: ...``."""
    for m in GIVEN.finditer(text):
        before = text[max(0, m.start() - REACH) : m.start()].lower()
        if any(w in before for w in CREDENTIALS):
            yield m.span(1)


def candidates(text: str, taken: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """All strings that the rules vote on, in order.  They touch no taken place."""
    found = list(untouched(with_digits(text), taken))
    return sorted([*found, *untouched(given_words(text), taken + found)])


def votes_and_form(text: str, start: int, end: int) -> tuple[str, str]:
    """One letter for each rule: p for private, n for not, and - for no opinion; and the form:
    length, make-up and surroundings, as one letter each."""
    string = text[start:end]
    lower = string.lower()
    before, after = text[max(0, start - REACH) : start].lower(), text[end : end + 1]
    digits = sum(c.isdigit() for c in string)
    letters = sum(c.isalpha() for c in string)
    mixed = min(digits, letters) >= 3 and digits + letters >= 0.9 * len(string)
    quoted = before[-1:] in ("'", '"') and after == before[-1:]
    given = re.search(r"[=:]\s*['\"]?\Z", before) is not None
    rules = (
        "p" if mixed and len(string) >= 20 else "n" if len(string) < 12 else "-",
        "n" if letters == 0 or digits <= 4 and string[-digits:].isdigit() else "-",
        "p" if any(w in before for w in CREDENTIALS) else "-",
        "p" if any(w in before for w in PERSONAL) else "-",
        "n" if any(w in before or w in lower for w in PUBLIC) else "-",
        "p" if quoted else "n" if before[-1:].isspace() and after in ("", " ", "\n", ".", ",") else "-",
        "p" if given else "-",
    )
    form = (
        "abcd"[sum(len(string) >= n for n in (12, 20, 32))],
        "m" if mixed else "d" if not letters else "o" if digits else "l",
        "q" if quoted else "-",
        "g" if given else "-",
        "w" if any(w in before for w in CREDENTIALS + PERSONAL) else "-",
    )
    return "".join(rules), "".join(form)


def reliabilities(votes: list[str], counts: np.ndarray, rounds: int = 100) -> np.ndarray:
    """How likely a string with each pattern of votes is private, by expectation-maximisation of
    a model in which the rules err independently.  It starts from the majority of the votes."""
    cast = np.array([["-np".index(v) for v in pattern] for pattern in votes])
    private = 1 / (1 + np.exp((cast == 1).sum(axis=1) - (cast == 2).sum(axis=1) + 0.5))
    for _ in range(rounds):
        odds = np.log(((private * counts).sum() + 1) / (((1 - private) * counts).sum() + 1)) * np.ones(len(votes))
        for rule in cast.T:
            yes = np.bincount(rule, private * counts, 3) + (0.5, 0.25, 0.75)
            no = np.bincount(rule, (1 - private) * counts, 3) + (0.5, 0.75, 0.25)
            odds += np.log(yes / yes.sum() / (no / no.sum()))[rule]
        private = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return private


def classifier(forms: list[str], private: np.ndarray, counts: np.ndarray) -> dict[str, float]:
    """The probability that a string of each form is private, by naive Bayes on its letters,
    learned from the estimated likelihoods."""
    odds = {f: np.log(((private * counts).sum() + 1) / (((1 - private) * counts).sum() + 1)) for f in set(forms)}
    for place in range(len(forms[0]) if forms else 0):
        letters = sorted({f[place] for f in forms})
        which = np.array([letters.index(f[place]) for f in forms])
        yes = np.bincount(which, private * counts, len(letters)) + 0.5
        no = np.bincount(which, (1 - private) * counts, len(letters)) + 0.5
        for f in odds:
            odds[f] += np.log(yes / yes.sum() / (no / no.sum()))[letters.index(f[place])]
    return {f: float(1 / (1 + np.exp(-np.clip(x, -30, 30)))) for f, x in odds.items()}


@dataclass(frozen=True)
class PrivateData:
    """Finds private strings; ``forms`` are those that the classifier holds for private."""

    forms: frozenset[str]

    def spans(self, text: str | None) -> list[Span]:
        """All private strings: exact kinds in their order, then others; each by place."""
        text = text or ""
        found, looked = patterned(text)
        if self.forms:
            found += [(OTHER, a, b) for a, b in candidates(text, looked) if votes_and_form(text, a, b)[1] in self.forms]
        return found

    def redacted(self, text: str | None) -> str | None:
        """The text with each private string replaced by its kind in brackets.  Where two
        overlap, the whole stretch is replaced under the first one's kind."""
        spans = sorted((a, b, kind) for kind, a, b in self.spans(text))
        if not spans:
            return text
        parts, at = [], 0
        for start, end, kind in spans:
            if start >= at:
                parts += [text[at:start], f"[{kind}]"]
            at = max(at, end)
        return "".join(parts) + text[at:]


def learn(docs: DataFrame) -> PrivateData:
    """Weigh the rules on all texts of ``docs`` and train the classifier.  Without candidates it
    accepts exact kinds only."""

    def cast(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = filter(None, batch.column("text").to_pylist())
            rows = [votes_and_form(t, a, b) for t in texts for a, b in candidates(t, patterned(t)[1])]
            yield pa.RecordBatch.from_arrays([pa.array([r[k] for r in rows], pa.string()) for k in (0, 1)], ["votes", "form"])

    cases = docs.select(F.col("text").cast("string").alias("text")).mapInArrow(cast, "votes string, form string")
    rows = cases.groupBy("votes", "form").count().orderBy("votes", "form").collect()
    if not rows:
        return PrivateData(frozenset())
    counts, forms = np.array([r["count"] for r in rows], float), [r["form"] for r in rows]
    private = reliabilities([r["votes"] for r in rows], counts)
    return PrivateData(frozenset(f for f, p in classifier(forms, private, counts).items() if p >= 0.5))


def listed(spans: list[Span]) -> str:
    """The spans as ``kind:start:end``, in code points, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def find_private_data(docs: DataFrame, model: PrivateData) -> DataFrame:
    """For every row of ``docs`` its ``doc_id``, how many strings of each exact kind its text holds
    (``n_email`` and so on), the SHA-256 digest of their list, and the list of all spans.  A null
    text counts as empty and has none."""
    columns = {f"n_{kind}": "bigint" for kind in KINDS} | {"base_sha256": "string", "spans": "string"}

    def work(texts: pa.Array) -> list:
        rows = []
        for spans in map(model.spans, texts.to_pylist()):
            exact = [s for s in spans if s[0] != OTHER]
            kinds = [s[0] for s in exact]
            rows.append((*map(kinds.count, KINDS), sha256(listed(exact).encode()).hexdigest(), listed(spans)))
        return [list(column) for column in zip(*rows, strict=True)] or [[]] * len(columns)

    return with_results(docs, "doc_id", "text", columns, work)


def redact(docs: DataFrame, model: PrivateData) -> DataFrame:
    """The same rows and columns with private strings in ``text`` replaced by their kind."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in blocks(batches, "text"):
            texts = pa.array([model.redacted(t) for t in batch.column("text").to_pylist()], batch.schema.field("text").type)
            yield batch.set_column(batch.schema.get_field_index("text"), batch.schema.field("text"), texts)

    return docs.mapInArrow(run, docs.schema)
