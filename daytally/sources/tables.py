"""The four input tables of a reconciliation, read from a folder of Parquet files or
through the catalog."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Read a processed table through the catalog; the catalog picks Delta, Parquet or
    whatever format the table was created with."""
    return spark.table(name)


@dataclass
class SourceTables:
    """Lazily read inputs.

    ``sales_feed``: landed CSV rows as text (file_name, line_no and the file's columns);
    ``feed_files``: listing of the landing folder (file_name, landed_at, header);
    ``settled_data``: the processed table; ``recon_requests``: the request log.
    """

    spark: SparkSession
    root: str | None = None
    database: str | None = None

    @classmethod
    def from_folder(cls, spark: SparkSession, root: str) -> "SourceTables":
        """Tables stored as ``<root>/<name>.parquet``.  A root ``catalog:<database>``, or
        ``catalog:`` for the current one, stands for the tables registered there instead, so every
        job runs on either."""
        if root.startswith("catalog:"):
            return cls.from_catalog(spark, root.removeprefix("catalog:") or None)
        return cls(spark, root=root.rstrip("/"))

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str | None = None) -> "SourceTables":
        """Tables registered in the catalog, optionally under a database."""
        return cls(spark, database=database)

    def read(self, name: str) -> DataFrame:
        """The table ``name``, one of those above or any other beside them."""
        if self.root is not None:
            return self.spark.read.parquet(f"{self.root}/{name}.parquet")
        return read_table(self.spark, f"{self.database}.{name}" if self.database else name)

    @cached_property
    def sales_feed(self) -> DataFrame:
        return self.read("sales_feed")

    @cached_property
    def feed_files(self) -> DataFrame:
        return self.read("feed_files")

    @cached_property
    def settled_data(self) -> DataFrame:
        return self.read("settled_data")

    @cached_property
    def recon_requests(self) -> DataFrame:
        return self.read("recon_requests")
