"""Day tokens and calendar helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.spec import DEFAULT_SPEC, ReconSpec

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_HOUR = 3_600_000_000


def day_token(file_name: Column | str, spec: ReconSpec = DEFAULT_SPEC) -> Column:
    """The six-digit token of a day-file name, or NULL when the whole name is not
    exactly prefix + six ASCII digits + suffix (case counts)."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    return F.when(name.rlike(spec.day_file_regex), F.regexp_extract(name, spec.day_file_regex, 1))


def parse_period(token: Column | str, spec: ReconSpec = DEFAULT_SPEC) -> Column:
    """Read a ``yyMMdd`` token as a date (years 2000-2099); NULL when it is not a real date."""
    tok = F.col(token) if isinstance(token, str) else token
    return F.when(tok.rlike(r"^[0-9]{6}\z"), F.try_to_date(tok, spec.token_format))


def format_period(date: Column | str, spec: ReconSpec = DEFAULT_SPEC) -> Column:
    """The ``yyMMdd`` token of a date; the inverse of :func:`parse_period` for 2000-2099."""
    d = F.col(date) if isinstance(date, str) else date
    return F.date_format(d, spec.token_format)


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(t) / F.lit(MICROS_PER_DAY)).cast("int"))


def hours_after_day_end(ts: Column | str, date: Column | str) -> Column:
    """Hours from midnight UTC at the end of ``date`` to the instant ``ts`` (negative if earlier)."""
    t = F.col(ts) if isinstance(ts, str) else ts
    d = F.col(date) if isinstance(date, str) else date
    day_end_micros = (F.unix_date(d).cast("long") + 1) * F.lit(MICROS_PER_DAY)
    return (F.unix_micros(t) - day_end_micros).cast("double") / F.lit(float(MICROS_PER_HOUR))


def _is_leap_2000s(yy: Column) -> Column:
    """Leap year test for 20yy from its two digits (every fourth year, 2000 included)."""
    tens, units = F.substring(yy, 1, 1), F.substring(yy, 2, 1)
    return (tens.isin("0", "2", "4", "6", "8") & units.isin("0", "4", "8")) | (
        tens.isin("1", "3", "5", "7", "9") & units.isin("2", "6")
    )


def day_file_date(file_name: Column | str, spec: ReconSpec = DEFAULT_SPEC) -> Column:
    """Business date of a day-file name, NULL for any other name.

    Same result as ``parse_period(day_token(name))`` but built from prefix, suffix and
    length tests, a digit test and string comparisons of month and day against the
    month's length, with no regular expression or date parser.  It runs once per
    feed row (and twice where a filter on it is pushed into the scan), so its cost
    matters at scale.
    """
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    if spec.token_format != "yyMMdd":
        return parse_period(day_token(name, spec), spec)
    start = len(spec.file_prefix) + 1
    tok = F.substring(name, start, 6)
    yy, mm, dd = F.substring(tok, 1, 2), F.substring(tok, 3, 2), F.substring(tok, 5, 2)
    shape = (
        name.startswith(spec.file_prefix)
        & name.endswith(spec.file_suffix)
        & (F.length(name) == len(spec.file_prefix) + 6 + len(spec.file_suffix))
        & (F.translate(tok, "0123456789", "") == "")
    )
    month_days = (
        F.when(mm == "02", F.when(_is_leap_2000s(yy), "29").otherwise("28"))
        .when(mm.isin("04", "06", "09", "11"), "30")
        .otherwise("31")
    )
    real = shape & (mm >= "01") & (mm <= "12") & (dd >= "01") & (dd <= month_days)
    return F.when(real, F.make_date(F.lit(2000) + yy.cast("int"), mm.cast("int"), dd.cast("int")))
