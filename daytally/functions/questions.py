"""The days that a question in free wording asks about."""

from __future__ import annotations

import calendar
import datetime as dt
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass

#: Letters, digits and hyphens that stand together count as one word.
WORD = re.compile(r"(?:[^\W_]|-)+")
DAY_OF_MONTH = re.compile(r"([0-9]{1,2})(?:st|nd|rd|th)?")
MONTHS = {name.lower()[:size]: k for k, name in enumerate(calendar.month_name) if name for size in (3, len(name))}
WEEKDAYS = {name.lower(): k for k, name in enumerate(calendar.day_name)}
ONE_DAY = dt.timedelta(1)


@dataclass
class Reading:
    """``words`` words that name the days from ``first`` to ``last``, or one day of each year: the latest
    up to a limit.  Without either they look like a date but name nothing."""

    words: int
    first: dt.date | None = None
    last: dt.date | None = None
    yearly: tuple[int, int] | None = None


def real_date(year: int, month: int, day: int) -> dt.date | None:
    try:
        return dt.date(year, month, day)
    except ValueError:
        return None


def whole_month(year: int, month: int) -> tuple[dt.date | None, dt.date | None]:
    first = real_date(year, month, 1)
    return first, first and first.replace(day=calendar.monthrange(year, month)[1])


def readings(words: list[str], gaps: list[str], asked: dt.date) -> Iterator[Reading]:
    """Everything that the beginning of ``words`` may name.  ``gaps`` has what follows each word."""
    word = words[0]
    if re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", word):
        day = real_date(*map(int, word.split("-")))
        yield Reading(1, day, day)
    elif re.fullmatch(r"[0-9]{6}", word):
        day = real_date(2000 + int(word[:2]), int(word[2:4]), int(word[4:]))
        yield Reading(1, day, day)
    elif word in ("today", "yesterday"):
        day = asked - ONE_DAY * (word == "yesterday")
        yield Reading(1, day, day)
    if len(words) < 2 or not gaps[0].isspace():
        return
    after = words[1]
    if word == "last" and after in WEEKDAYS:
        day = asked - ONE_DAY * ((asked.weekday() - WEEKDAYS[after] - 1) % 7 + 1)
        yield Reading(2, day, day)
    elif (word, after) == ("last", "week"):
        monday = asked - ONE_DAY * (asked.weekday() + 7)
        yield Reading(2, monday, monday + 6 * ONE_DAY)
    elif (word, after) == ("last", "month"):
        end = asked.replace(day=1) - ONE_DAY
        yield Reading(2, end.replace(day=1), end)
    elif word in MONTHS and re.fullmatch(r"[0-9]{4}", after):
        yield Reading(2, *whole_month(int(after), MONTHS[word]))
    elif re.fullmatch(r"[0-9]{1,6}", word) and words[1:3] == ["days", "ago"] and gaps[1].isspace():
        day = asked - int(word) * ONE_DAY if int(word) < asked.toordinal() else None
        yield Reading(3, day, day)
    month, number = (word, after) if word in MONTHS else (after, word)
    found = DAY_OF_MONTH.fullmatch(number)
    if month in MONTHS and found:
        yield Reading(2, yearly=(MONTHS[month], int(found[1])))
        if len(words) > 2 and re.fullmatch(r"\s*,?\s*", gaps[1]) and re.fullmatch(r"[0-9]{4}", words[2]):
            day = real_date(int(words[2]), MONTHS[month], int(found[1]))
            yield Reading(3, day, day)


def latest(yearly: tuple[int, int], limit: dt.date) -> dt.date | None:
    """The last day with this month and number up to ``limit``.  Leap days are eight years apart at most."""
    found = (real_date(limit.year - back, *yearly) for back in range(9) if limit.year > back)
    return next((day for day in found if day and day <= limit), None)


def named_days(question: str | None, asked: dt.date) -> list[dt.date]:
    """All days that ``question`` names, in order and each once.

    Days are written as 2024-05-27, 240527, "May 27th, 2024" or "27 May", or relative to the day
    ``asked``: today, yesterday, 3 days ago, last Monday.  "last week", "last month", "June 2024" and
    "May 3 to May 7" name several.  The longest reading counts, and a date that doesn't exist names
    nothing.
    """
    found = list(WORD.finditer(question or ""))
    words = [w[0].lower() if w[0].isascii() else w[0] for w in found]
    gaps = [question[a.end() : b.start()] for a, b in zip(found, found[1:])] + [""]
    parts, at = [], 0
    while at < len(words):
        best = max(readings(words[at : at + 3], gaps[at : at + 3], asked), key=lambda r: r.words, default=None)
        if best:
            parts.append((at, best))
        at += best.words if best else 1
    days, following = set(), None
    for at, part in reversed(parts):
        end = at + part.words
        joined = following and following[0] == end + 1 and words[end] == "to" and gaps[end - 1].isspace() and gaps[end].isspace()
        until = following[1] if joined else None
        if part.yearly:
            part.first = part.last = latest(part.yearly, until or asked)
        if part.first:
            last = max(part.last, until) if until and part.first == part.last else part.last
            days.update(part.first + n * ONE_DAY for n in range((last - part.first).days + 1))
        following = (at, part.first if part.first == part.last else None)
    return sorted(days)
