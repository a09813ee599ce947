"""Gapless row numbers over tables of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from daytally.operators.lineage import materialize


def numbered(df: DataFrame, order: list[str], name: str, within: str | None = None) -> DataFrame:
    """``df`` with the column ``name``: numbers from 0 without gaps in the order of ``order``,
    starting anew for each value of ``within`` if given.

    The rows are sorted by range over all tasks.  Only the number of rows in each partition is
    added up in one place; the partitions, unlike the rows, are few.  ``within`` should have few
    values, since the first number of each is sent to every task.
    """
    order = [within, *order] if within else order
    rows = materialize(df.orderBy(*order).withColumn("row id", F.monotonically_increasing_id()))
    part, place = F.shiftrightunsigned("row id", 33), F.col("row id").bitwiseAND(F.lit((1 << 33) - 1))
    sizes = rows.groupBy(part.alias("row part")).agg(F.count(F.lit(1)).alias("size"))
    before = Window.orderBy("row part").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("row part", F.coalesce(F.sum("size").over(before), F.lit(0)).alias("rows before"))
    out = rows.withColumn("row part", part).join(F.broadcast(starts), "row part").withColumn(name, F.col("rows before") + place)
    if within:
        firsts = out.groupBy(within).agg(F.min(name).alias("rows before group"))
        out = out.join(F.broadcast(firsts), within).withColumn(name, F.col(name) - F.col("rows before group"))
    return out.select(*df.columns, name)
