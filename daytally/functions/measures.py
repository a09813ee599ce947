"""Parsing and rounding of measures.

Feed measures arrive as text.  A text counts as a number only when, trimmed of
surrounding spaces, it is a plain decimal: an optional sign, digits, and an optional
point followed by fraction digits.  Everything else (``$12.50``, ``1,204.00``,
``NaN``, ``n/a``) is flagged instead of guessed at.  Sums are taken over exact
decimals and rounded half up only at the end, never per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.spec import DEFAULT_SPEC, ReconSpec

PLAIN_DECIMAL = r"^[+-]?[0-9]+([.][0-9]+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_plain_decimal(text: Column | str) -> Column:
    """True when the trimmed text is a plain decimal, false for other text, NULL for NULL."""
    return F.trim(_col(text)).rlike(PLAIN_DECIMAL)


def parse_measure(text: Column | str, spec: ReconSpec = DEFAULT_SPEC, plain: Column | None = None) -> Column:
    """The text as a decimal of the spec's input type when it is a plain decimal, otherwise NULL.
    ``plain`` is a column that already says whether it is one."""
    t = _col(text)
    return F.when(is_plain_decimal(t) if plain is None else plain, F.trim(t).try_cast(spec.input_type))


def is_invalid_measure(text: Column | str, plain: Column | None = None) -> Column:
    """True exactly when the text is non-NULL and not a plain decimal, however long."""
    t = _col(text)
    return t.isNotNull() & ~(is_plain_decimal(t) if plain is None else plain)


def round_measure(value: Column | str, spec: ReconSpec = DEFAULT_SPEC) -> Column:
    """Round an exact sum half up to the output scale, typed ``DECIMAL(38,2)``."""
    return F.round(_col(value), spec.output_scale).cast(spec.output_type)


def zero_if_empty(total: Column | str, spec: ReconSpec = DEFAULT_SPEC) -> Column:
    """A NULL total (empty or all-NULL sum) counts as zero."""
    return F.coalesce(_col(total), F.lit(0).cast(spec.output_type))


def variance(source: Column | str, table: Column | str, spec: ReconSpec = DEFAULT_SPEC) -> Column:
    """Signed variance, source minus table, as an exact decimal."""
    return (_col(source) - _col(table)).cast(spec.output_type)
