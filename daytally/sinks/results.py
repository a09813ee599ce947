"""Stored tables that a stopped write cannot damage.

Every write goes to a folder of its own under ``rows`` and counts only once a line for it has
been added to ``accepted``, after all its files are in place.  Nothing that was stored before is
changed or removed, so a stop at any point leaves the last accepted content readable, and running
the job again simply adds another write.  A table has one writer at a time.
"""

from __future__ import annotations

import json
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from daytally.operators.lineage import materialize

ACCEPTED = "run string, number bigint, whole boolean, schema string, days array<date>"


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the cluster's shared checkpoint folder
    (``spark.checkpoint.dir``), for tables a job keeps between its steps."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


class StoredRuns:
    """The table at ``path`` as a series of accepted writes."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def accepted(self) -> list[Row]:
        """The writes that make up the content, oldest first: the last one that replaced
        everything and those after it."""
        try:
            runs = self.spark.read.schema(ACCEPTED).parquet(f"{self.path}/accepted").orderBy("number").collect()
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        since = max((r["number"] for r in runs if r["whole"]), default=0)
        return [r for r in runs if r["number"] >= since]

    def write(self, rows: DataFrame, whole: bool, partition_by: str | None = None, days: list | None = None) -> None:
        """Add ``rows``; with ``whole`` they replace all content, with ``days`` that of these days."""
        run, last = uuid.uuid4().hex, self.accepted()
        writer = rows.write.partitionBy(partition_by) if partition_by else rows.write
        writer.parquet(f"{self.path}/rows/{run}")
        line = [(run, last[-1]["number"] + 1 if last else 1, whole, rows.schema.json(), days)]
        self.spark.createDataFrame(line, ACCEPTED).coalesce(1).write.mode("append").parquet(f"{self.path}/accepted")

    def replace(self, rows: DataFrame, partition_by: str | None = None) -> None:
        """Make ``rows`` the whole content."""
        self.write(rows, True, partition_by)

    def rows_of(self, run: Row) -> DataFrame:
        """What one accepted write holds, which may be no rows."""
        schema = StructType.fromJson(json.loads(run["schema"]))
        return self.spark.read.schema(schema).parquet(f"{self.path}/rows/{run['run']}")

    def read(self) -> DataFrame:
        """The content after the last replacement."""
        return self.rows_of(self.accepted()[-1])


class ResultsTable(StoredRuns):
    """A results table with one row per value of ``key``, a business day: the latest written."""

    #: After so many writes the content is written anew, so that reads stay quick.
    MOST_RUNS = 50

    def __init__(self, spark: SparkSession, path: str, key: str = "business_date"):
        super().__init__(spark, path)
        self.key = key

    def upsert(self, rows: DataFrame) -> None:
        """Insert or replace the rows of the days in ``rows``."""
        self.write(rows, False)
        if len(self.accepted()) > self.MOST_RUNS:
            self.replace(materialize(self.read()))

    def read(self) -> DataFrame:
        """The latest row of each day."""
        parts = [
            self.rows_of(run).withColumn("_number", F.lit(run["number"]))
            for run in self.accepted()
        ]
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        latest = Window.partitionBy(self.key).orderBy(F.col("_number").desc())
        return rows.withColumn("_rank", F.row_number().over(latest)).where("_rank = 1").drop("_number", "_rank")
