"""Listing a landing folder with Spark's ``binaryFile`` source.

Only file metadata is selected (path, modification time, length), so the source
never reads file contents.  The listing gives a landing time and a size per file.
Spark's file index leaves zero-byte files out, so from a folder listing a zero-byte
drop looks missing; either way its day is unavailable.  Where the landing process records no
header lines, :func:`listing_with_headers` reads them from the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.functions.dates import day_token, parse_period
from daytally.spec import DEFAULT_SPEC, ReconSpec


def landing_listing(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """``file_name, landed_at, size_bytes`` of every file directly under ``root``
    whose name matches the glob ``pattern``."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", pattern).load(root)
    return files.select(
        F.element_at(F.split(F.col("path"), "/"), -1).alias("file_name"),
        F.col("modificationTime").alias("landed_at"),
        F.col("length").alias("size_bytes"),
    )


def listing_with_headers(spark: SparkSession, root: str, token: str | None = None, spec: ReconSpec = DEFAULT_SPEC) -> DataFrame:
    """``file_name, landed_at, header`` of the day files directly under ``root``, or only of the
    one that ``token`` names, found through the folder's file system.

    Each file is opened for its first line alone; a zero-byte file has none.  There is at most
    one day file for each calendar day, so the list stays small.
    """
    jvm = spark._jvm
    folder = jvm.org.apache.hadoop.fs.Path(root)
    system = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    pattern = spec.day_file_name(token) if token else f"{spec.file_prefix}??????{spec.file_suffix}"
    rows = []
    for status in system.globStatus(jvm.org.apache.hadoop.fs.Path(folder, pattern)) or []:
        header = None
        if status.getLen():
            stream = system.open(status.getPath())
            try:
                header = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8")).readLine()
            finally:
                stream.close()
        rows.append((status.getPath().getName(), status.getModificationTime(), header))
    listed = spark.createDataFrame(rows, "file_name string, millis bigint, header string")
    day_files = listed.where(parse_period(day_token("file_name", spec), spec).isNotNull())
    return day_files.select("file_name", F.timestamp_millis("millis").alias("landed_at"), "header")
