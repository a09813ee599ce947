"""Days on which a product's variance moves to another level and stays there."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from daytally.operators.segments import penalty, segments
from daytally.plans.lineitems import product_day_reconciliation
from daytally.spec import DEFAULT_SPEC, ReconSpec

LEVELS = "product_id string, segment int, first_day date, last_day date, days int, revenue_variance decimal(38, 2), daily_level decimal(38, 2)"


def levels(series: DataFrame, shortest: int = 7) -> DataFrame:
    """The stretches of days over which each product's ``revenue_variance`` keeps its level.

    ``series`` has ``product_id``, ``business_date`` and ``revenue_variance``, one row for each product and
    day; a NULL variance counts as zero.  A stretch has ``shortest`` rows or more, so that single bad days
    don't count as changes; a product with fewer rows has one stretch.  A product's series is at most as long as the calendar.
    """

    def split(held: pa.Table) -> pa.Table:
        days = held.column("business_date").to_pylist()
        amounts = [x or Decimal(0) for x in held.column("revenue_variance").to_pylist()]
        order = sorted(range(len(days)), key=days.__getitem__)
        days, amounts = [days[i] for i in order], [amounts[i] for i in order]
        values = np.array(amounts, float)
        starts = segments(values, penalty(values), shortest)
        rows = []
        for number, (a, b) in enumerate(zip(starts, [*starts[1:], len(days)], strict=True), 1):
            total = sum(amounts[a:b], Decimal(0))
            level = (total / (b - a)).quantize(Decimal("0.01"), ROUND_HALF_UP)
            rows.append((number, days[a], days[b - 1], b - a, total, level))
        money = pa.decimal128(38, 2)
        kinds = (pa.int32(), pa.date32(), pa.date32(), pa.int32(), money, money)
        columns = [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True)]
        product = held.column("product_id").take(pa.array([0] * len(rows), pa.int64()))
        return pa.table([product, *columns], names=["product_id", "segment", "first_day", "last_day", "days", "revenue_variance", "daily_level"])

    return series.groupBy("product_id").applyInArrow(split, LEVELS)


def variance_levels(spark: SparkSession, root: str, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """For every product, the stretches of days over which its daily revenue variance keeps its level.

    A new stretch tells when something began or ended, such as a price that one side has wrong: its
    first day is where to look.  Only available days on which the product was sold count.
    """
    days = product_day_reconciliation(spark, root, spec)
    return levels(days.select("product_id", "business_date", "revenue_variance"))
