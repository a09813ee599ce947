"""Ten hand-written days, each testing one rule, as the three input tables."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

FEED = [
    # business_date, order_id, product_id, transaction_status, quantity, revenue
    ("2024-05-27", "1045", "A-101", "settled", "10", "1000"),
    ("2024-05-27", "1046", "B-200", "settled", "140", "14000"),
    ("2024-05-27", "1047", "C-300", "pending", "9", "900"),
    ("2024-05-28", "1", "A", "settled", "1", "10.10"),
    ("2024-05-28", "1", "A", "settled", "2", "20.20"),
    ("2024-05-28", "2", "A", "settled", None, None),
    ("2024-05-28", "3", "A", "Settled", "4", "40"),
    ("2024-05-28", "4", "A", None, "4", "40"),
    ("2024-05-29", "1", "A", "settled", "1", "10"),
    ("2024-05-29", "2", "A", "settled", "2", "20"),
    ("2024-05-30", "1", "A", "settled", "1", "10"),
    ("2024-05-31", "1", "A", "settled", "1", "10"),
    ("2024-06-01", None, "A", "settled", "1", "10"),
    ("2024-06-02", "1", "A", "settled", "1", "0.503"),
    ("2024-06-02", "1", "A", "settled", "1", "0.502"),
    ("2024-06-05", "1", "A", "settled", "1", "10"),
]

TABLE = [
    # settlement_date, order_id, product_id, processed_quantity, processed_revenue
    ("2024-05-27", "1045", "A-101", "5", "500"),
    ("2024-05-27", "1046", "B-200", "140", "14000"),
    ("2024-05-28", "1", "A", "3", "30.30"),
    ("2024-05-28", "2", "A", "0", "0"),
    ("2024-05-29", "1", "A", "2", "20"),
    ("2024-05-29", "2", "A", "1", "10"),
    ("2024-05-30", "2", "A", "3", "30"),
    ("2024-05-31", "1", "A", "1", None),
    ("2024-06-01", None, "A", "2", "10"),
    ("2024-06-02", "1", "A", "2", "1.01"),
    ("2024-06-04", "1", "A", "1", "10"),
    ("2024-06-05", "1", "A", "2", None),
]

# Day files that landed: every feed day, plus a header-only file on 2024-06-03.
# 2024-06-04 has no file at all.
HEADER = "order_id,product_id,transaction_status,quantity,revenue"
LISTED = ["2024-05-27", "2024-05-28", "2024-05-29", "2024-05-30", "2024-05-31", "2024-06-01", "2024-06-02", "2024-06-03", "2024-06-05"]

# business_date: status, volume_variance, revenue_variance, detail rows, non-equal classes
EXPECTED = {
    "2024-05-27": ("mismatch", "5", "500", 1, ["value_mismatch"]),
    "2024-05-28": ("match", "0", "0", 0, []),
    "2024-05-29": ("match", "0", "0", 0, ["value_mismatch", "value_mismatch"]),
    "2024-05-30": ("mismatch", "-2", "-20", 0, ["source_only", "table_only"]),
    "2024-05-31": ("mismatch", "0", "10", 0, ["null_measure"]),
    "2024-06-01": ("mismatch", "-1", "0", 0, ["source_only", "table_only"]),
    "2024-06-02": ("match", "0", "0", 0, []),
    "2024-06-03": ("match", "0", "0", 0, []),
    "2024-06-04": ("error", None, None, 0, []),
    "2024-06-05": ("mismatch", "-1", "10", 1, ["value_mismatch"]),
}


def day(s: str) -> dt.date:
    return dt.date.fromisoformat(s)


def file_name(d: str) -> str:
    return "Sales_Out_" + day(d).strftime("%y%m%d") + ".csv"


FEED_SCHEMA = StructType(
    [StructField(n, LongType() if n == "line_no" else StringType()) for n in
     ("file_name", "line_no", "order_id", "product_id", "transaction_status", "quantity", "revenue", "memo")]
)
LISTING_SCHEMA = StructType(
    [StructField("file_name", StringType()), StructField("landed_at", TimestampType()), StructField("header", StringType())]
)
TABLE_SCHEMA = StructType(
    [
        StructField("settlement_date", DateType()),
        StructField("order_id", StringType()),
        StructField("product_id", StringType()),
        StructField("processed_quantity", DecimalType(18, 4)),
        StructField("processed_revenue", DecimalType(18, 4)),
        StructField("loaded_at", TimestampType()),
    ]
)


def feed_rows(rows=FEED):
    out, line = [], {}
    for d, o, p, st, q, r in rows:
        name = file_name(d)
        line[name] = line.get(name, 1) + 1
        out.append((name, line[name], o, p, st, q, r, None))
    return out


def listing_rows(listed=LISTED, header=HEADER):
    return [(file_name(d), dt.datetime.combine(day(d), dt.time(3)) + dt.timedelta(days=1), header) for d in listed]


def table_rows(rows=TABLE):
    def dec(v):
        return None if v is None else Decimal(v)

    return [
        (day(d), o, p, dec(q), dec(r), dt.datetime.combine(day(d), dt.time(6)) + dt.timedelta(days=1))
        for d, o, p, q, r in rows
    ]


def write_tables(spark, root, feed=None, listing=None, table=None):
    spark.createDataFrame(feed if feed is not None else feed_rows(), FEED_SCHEMA).write.parquet(f"{root}/sales_feed.parquet")
    spark.createDataFrame(listing if listing is not None else listing_rows(), LISTING_SCHEMA).write.parquet(
        f"{root}/feed_files.parquet"
    )
    spark.createDataFrame(table if table is not None else table_rows(), TABLE_SCHEMA).write.parquet(
        f"{root}/settled_data.parquet"
    )
    return root
