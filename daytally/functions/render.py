"""JSON and Markdown renderings of a day's result, as column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from daytally.spec import DEFAULT_SPEC, ReconSpec

MATCH_MESSAGE = "All settled transactions match successfully between CSV and Delta Table."
_KEEP_NULLS = {"ignoreNullFields": "false"}


def _num(c: Column) -> Column:
    return F.coalesce(c.cast("string"), F.lit("NULL"))


def _cell(c: Column) -> Column:
    return F.coalesce(F.replace(c.cast("string"), F.lit("|"), F.lit("\\|")), F.lit("NULL"))


def result_json(spec: ReconSpec = DEFAULT_SPEC) -> Column:
    """The day's result as JSON, over columns ``token, status``, the summary totals and
    variances, and ``details``, ``detail_count``, ``truncated`` of the nested list.

    error: ``{"error": ...}``; match: status, date, message; mismatch: status, date,
    the totals (``delta_*`` are the table's totals), variances and
    ``mismatched_orders``, with a ``truncation_notice`` only when the list is cut.
    """
    token = F.col("token")
    error = F.to_json(
        F.struct(F.format_string("%s: no day can be reconciled for this token, as no filled day file was found for it", F.coalesce(token, F.lit("none"))).alias("error"))
    )
    match = F.to_json(
        F.struct(F.lit("match").alias("status"), token.alias("date"), F.lit(MATCH_MESSAGE).alias("message"))
    )
    fields = [
        F.lit("mismatch").alias("status"),
        token.alias("date"),
        F.col("source_revenue").alias("source_revenue"),
        F.col("table_revenue").alias("delta_revenue"),
        F.col("source_volume").alias("source_volume"),
        F.col("table_volume").alias("delta_volume"),
        F.col("revenue_variance").alias("revenue_variance"),
        F.col("volume_variance").alias("volume_variance"),
        F.col("details").alias("mismatched_orders"),
    ]
    notice = F.format_string(
        f"list cut after {spec.max_details} entries; the day has %s", F.col("detail_count").cast("string")
    ).alias("truncation_notice")
    mismatch = F.to_json(F.struct(*fields), _KEEP_NULLS)
    mismatch_cut = F.to_json(F.struct(*fields, notice), _KEEP_NULLS)
    return (
        F.when(F.col("status") == "match", match)
        .when((F.col("status") == "mismatch") & F.col("truncated"), mismatch_cut)
        .when(F.col("status") == "mismatch", mismatch)
        .otherwise(error)
    )


def _day_heading() -> Column:
    """The day as a bold heading, such as **2024-05-27 (Mon)**."""
    return F.coalesce(F.concat(F.lit("**"), F.date_format("business_date", "yyyy-MM-dd (EEE)"), F.lit("**")), F.lit("**No valid day**"))


def not_arrived_report() -> Column:
    """Markdown for a day without a source file, or for a request that names no real day."""
    return F.concat(_day_heading(), F.lit(" - error: the source file has not arrived; none was dropped for this day yet, and nothing was compared."))


def _side_by_side(name: str) -> Column:
    """A bullet with both sides' total of a measure and their difference."""
    values = [_num(F.col(c)) for c in (f"source_{name}", f"table_{name}", f"{name}_variance")]
    return F.format_string(f"- {name.capitalize()}: %s in the file, %s in the table, variance %s", *values)


def markdown_report(spec: ReconSpec = DEFAULT_SPEC) -> Column:
    """A short Markdown report over the same columns as :func:`result_json`, with
    ``business_date`` for the heading."""
    fields = ("order_id", "product_id", "source_volume", "table_volume", "source_revenue", "table_revenue")
    headings = ("Order ID", "Product ID", "Source Vol", "Table Vol", "Source Rev", "Table Rev")

    def line(cells: list[Column]) -> Column:
        return F.concat(F.lit("| "), F.concat_ws(" | ", *cells), F.lit(" |"))

    lines = F.transform("details", lambda r: line([(_cell if f.endswith("_id") else _num)(r[f]) for f in fields]))
    top = F.array(line([F.lit(h) for h in headings]), line([F.lit("---")] * len(headings)))
    cut = F.when(F.col("truncated"), F.format_string("\n\nThe table is cut: %s of %s entries.", F.size("details").cast("string"), F.col("detail_count").cast("string")))
    table = F.when(F.size("details") > 0, F.concat(F.array_join(F.concat(top, lines), "\n"), F.coalesce(cut, F.lit(""))))
    no_table = F.lit("Every order and product that both sides hold agrees; look for keys that one side lacks.")
    bullets = F.concat_ws("\n", *[_side_by_side(m.name) for m in reversed(spec.measures)])
    mismatch = F.concat_ws("\n\n", F.concat(_day_heading(), F.lit(" - mismatch")), bullets, F.coalesce(table, no_table))
    match = F.concat(_day_heading(), F.lit(" - all settled transactions match."))
    return F.when(F.col("status") == "match", match).when(F.col("status") == "mismatch", mismatch).otherwise(not_arrived_report())
