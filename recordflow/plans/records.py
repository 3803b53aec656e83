"""Record validation jobs over the record line table.

A record is valid when, after dropping empty comma tokens, it has at least
four tokens and its second token is a strict 32-bit integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import distinct_tagged, read_text_lines, split_key_value, validity_counts, with_verdict, write_text
from recordflow.plans.sql import RECORDS_CTE
from recordflow.session import new_output_dir
from recordflow.sources import read_lines

# Folder names of the two outputs of the quarantine split.
CLEAN_OUTPUT = "clean"
QUARANTINE_OUTPUT = "quarantine"


def _records(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "record_lines")


VALIDATE_RECORDS_SQL = f"""
WITH {RECORDS_CTE}
SELECT path, line_no, line, reason IS NULL AS is_valid FROM records
"""


def validate_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every record line (without trailing CR) with its verdict: `path`, `line_no`, `line`, `is_valid`."""
    return with_verdict(_records(spark, data_dir)).select("path", "line_no", "line", "is_valid")


GOOD_BAD_COUNT_SQL = f"""
WITH {RECORDS_CTE}
SELECT CASE WHEN reason IS NULL THEN 'Good' ELSE 'bad' END AS status, count(*)::BIGINT AS n
FROM records GROUP BY 1
"""


def good_bad_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lines per verdict (`Good`, `bad`); writes `status TAB n` ordered by status, returns it read back."""
    out = out_dir or new_output_dir(spark, "good_bad_count")
    write_text(validity_counts(_records(spark, data_dir)), out, ["status", "n"], order_by=["status"])
    status, n = split_key_value()
    return read_text_lines(spark, out).select(status.alias("status"), n.cast("long").alias("n"))


GOOD_BAD_APPEND_SQL = f"""
WITH {RECORDS_CTE}
SELECT DISTINCT line || CASE WHEN reason IS NULL THEN 'good' ELSE 'bad' END AS tagged FROM records
"""


def good_bad_append_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each distinct line-plus-verdict (`good`/`bad` appended, no separator), written once in
    UTF-8 byte order and returned as read back: `tagged`."""
    out = out_dir or new_output_dir(spark, "good_bad_append")
    write_text(distinct_tagged(_records(spark, data_dir)), out, ["tagged"], order_by=["tagged"])
    return read_text_lines(spark, out).select(F.col("value").alias("tagged"))


VALIDITY_COUNTS_PER_FILE_SQL = f"""
WITH {RECORDS_CTE}
SELECT path, count(*) FILTER (WHERE reason IS NULL)::BIGINT AS good,
       count(*) FILTER (WHERE reason IS NOT NULL)::BIGINT AS bad, count(*)::BIGINT AS lines
FROM records GROUP BY path
"""


def validity_counts_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per record file: `good`, `bad` and total `lines`."""
    v = with_verdict(_records(spark, data_dir))
    return v.groupBy("path").agg(
        F.count(F.when(F.col("is_valid"), 1)).alias("good"),
        F.count(F.when(~F.col("is_valid"), 1)).alias("bad"),
        F.count(F.lit(1)).alias("lines"),
    )


RECORD_QUARANTINE_SQL = f"""
WITH {RECORDS_CTE}
SELECT path, line_no, line, reason FROM records
"""


QUARANTINE_SCHEMA = "path string, line_no bigint, line string, reason string, output string"


def split_clean_and_quarantine(verdicts: DataFrame, out_dir: str) -> None:
    """Write valid lines under `output=clean` and invalid ones, with their reason, under
    `output=quarantine`, in one pass: every line lands in exactly one output."""
    target = F.when(F.col("reason").isNull(), F.lit(CLEAN_OUTPUT)).otherwise(F.lit(QUARANTINE_OUTPUT))
    (
        verdicts.select("path", "line_no", "line", "reason", target.alias("output"))
        .write.mode("errorifexists")
        .partitionBy("output")
        .parquet(out_dir)
    )


def record_quarantine_split(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Route record lines to a clean and a quarantine output; returns both read back:
    `path`, `line_no`, `line`, `reason` (NULL for clean lines)."""
    out = out_dir or new_output_dir(spark, "record_quarantine")
    split_clean_and_quarantine(with_verdict(_records(spark, data_dir)), out)
    return spark.read.schema(QUARANTINE_SCHEMA).parquet(out).select("path", "line_no", "line", "reason")
