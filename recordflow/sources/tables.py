"""Staged line tables.

Raw files land as tables with one row per line: `path`, `line_no` (1-based),
`line` (the bytes between two line feeds, a CRLF file keeping its `\\r`) and,
for arriving files, `arrived_at`.  Reading goes through the parquet source so
that column pruning and filters on `path` reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

LINE_TABLE_SCHEMA = StructType(
    [
        StructField("path", StringType()),
        StructField("line_no", LongType()),
        StructField("line", StringType()),
        StructField("arrived_at", TimestampType()),
    ]
)

# Side files shipped to every task, staged in the cache table under these paths.
DEPARTMENTS_PATH = "/cache/departments"
NAMES_PATH = "/cache/names.txt"
ALLOW_LIST_PATH = "/cache/allow.txt"
BATCH_LABEL_PATH = "/cache/batch.txt"
PROBES_META_PATH = "/cache/probes.meta"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the data folder, stored as `<data_dir>/<name>.parquet`."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_lines(spark: SparkSession, data_dir: str, name: str, suffix: str | None = None) -> DataFrame:
    """A line table, optionally only the files whose path ends in `suffix`."""
    df = read_table(spark, data_dir, name)
    if suffix is not None:
        df = df.where(F.col("path").endswith(suffix))
    return df


def side_file(cache: DataFrame, path: str) -> DataFrame:
    """The lines of one side file from the cache table: `line_no`, `line`."""
    return cache.where(F.col("path") == F.lit(path)).select("line_no", "line")
