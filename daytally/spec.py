"""Configuration of a reconciliation: which columns are keys, which measures pair up,
how the feed marks a settled row, and the decimal types used for exact sums."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql.types import DecimalType


@dataclass(frozen=True)
class Measure:
    """A measure compared between the two sides.

    ``name`` is the output name (``volume``), ``feed_column`` the column of the landed
    file (``quantity``) and ``table_column`` the processed-table column
    (``processed_quantity``).
    """

    name: str
    feed_column: str
    table_column: str


@dataclass(frozen=True)
class ReconSpec:
    """Names and types of one reconciliation.

    The defaults describe daily sales drops ``Sales_Out_<yyMMdd>.csv`` checked against
    a ``settled_data`` table.
    """

    key_columns: tuple[str, ...] = ("order_id", "product_id")
    measures: tuple[Measure, ...] = (
        Measure("volume", "quantity", "processed_quantity"),
        Measure("revenue", "revenue", "processed_revenue"),
    )
    status_column: str = "transaction_status"
    settled_value: str = "settled"
    table_date_column: str = "settlement_date"
    table_loaded_column: str = "loaded_at"
    # Measures are parsed into this type before summing, so sums are exact.
    input_precision: int = 28
    # Typed feed rows are handed on with this precision, which the processed table has too.
    row_precision: int = 18
    input_scale: int = 4
    # Rounded totals are reported with this type.
    output_precision: int = 38
    output_scale: int = 2
    # Day files: prefix, a yyMMdd token, suffix; anything else is a stray file.
    file_prefix: str = "Sales_Out_"
    file_suffix: str = ".csv"
    token_format: str = "yyMMdd"
    # Longest detail list carried inside one day's JSON or Markdown result.
    max_details: int = 1000
    required_columns: tuple[str, ...] = field(default=())

    def __post_init__(self):
        if not self.required_columns:
            cols = (*self.key_columns, self.status_column, *(m.feed_column for m in self.measures))
            object.__setattr__(self, "required_columns", cols)

    @property
    def input_type(self) -> DecimalType:
        return DecimalType(self.input_precision, self.input_scale)

    @property
    def row_type(self) -> DecimalType:
        return DecimalType(self.row_precision, self.input_scale)

    @property
    def output_type(self) -> DecimalType:
        return DecimalType(self.output_precision, self.output_scale)

    @property
    def day_file_regex(self) -> str:
        """Java regex that a whole file name must match to be a day file; group 1 is the token."""
        return "^" + _quote(self.file_prefix) + "([0-9]{6})" + _quote(self.file_suffix) + r"\z"

    def day_file_name(self, token: str) -> str:
        return f"{self.file_prefix}{token}{self.file_suffix}"


def _quote(text: str) -> str:
    return "".join("\\" + c if not c.isalnum() and c != "_" else c for c in text)


DEFAULT_SPEC = ReconSpec()
