"""Writers for exported tables: CSV folders with a header, JSON Lines per scenario.

Spark writes folders of part files. A write fails if the target exists,
unless ``replace=True`` is passed, which replaces the folder: pass it only
for folders the caller owns. CSV quotes are escaped by doubling, line
breaks stay inside quoted fields and no value is trimmed, so a read-back with
``multiLine`` returns the text byte for byte. JSON keeps NULL fields as null.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "encoding": "UTF-8",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
    "emptyValue": '""',
    "lineSep": "\n",
    # Full microsecond precision, so timestamps read back equal.
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _mode(replace: bool) -> str:
    return "overwrite" if replace else "errorifexists"


def write_csv(df: DataFrame, path: str, replace: bool = False) -> str:
    """Write ``df`` as a CSV folder with a header; ``replace`` replaces a previous export there."""
    df.write.mode(_mode(replace)).options(**CSV_OPTIONS).csv(path)
    return path


def read_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read a CSV export back with its declared schema."""
    opts = {k: v for k, v in CSV_OPTIONS.items() if k not in ("emptyValue", "lineSep")}
    return spark.read.options(**opts).option("multiLine", "true").schema(schema).csv(path)


def write_json_lines(df: DataFrame, path: str, partition_by: str | None = None, replace: bool = False) -> str:
    """Write JSON Lines (one object per line, NULL fields kept), optionally one folder per value."""
    writer = df.write.mode(_mode(replace)).option("ignoreNullFields", "false").option("encoding", "UTF-8")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.json(path)
    return path
