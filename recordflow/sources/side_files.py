"""Small side files: lookups, allow-lists, labels and format sidecars.

Side files are staged in the cache table (`path`, `line_no`, `line`).  Lookups
stay DataFrames and reach the big side of a join through a size-checked
broadcast; a single setting (a label, a delimiter) is read as one scalar, as a
job configuration value would be.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions import before_last, first_field_at, java_trim, split_literal, strict_int, strip_cr
from recordflow.sources.tables import side_file


def department_lookup_lines(cache: DataFrame, path: str) -> DataFrame:
    """Department side lines split at their first tab and trimmed:
    `line_no`, `dept_id`, `dept_name`. Lines without a tab are left out."""
    key, name = first_field_at(F.col("line"), "\t")
    return (
        side_file(cache, path)
        .select("line_no", java_trim(key).alias("dept_id"), java_trim(name).alias("dept_name"))
        .where(F.col("dept_id").isNotNull())
    )


def load_key_value_lookup(lines: DataFrame, key: str, value: str, order: str = "line_no") -> DataFrame:
    """Key-unique table from (key, value, order) rows; the row latest in `order` wins."""
    return lines.groupBy(key).agg(F.max_by(value, order).alias(value))


def load_department_lookup(cache: DataFrame, path: str) -> DataFrame:
    """`dept_id`, `dept_name`: one row per trimmed key, the later line winning, even with an empty name."""
    return load_key_value_lookup(department_lookup_lines(cache, path), "dept_id", "dept_name")


def name_value_lines(cache: DataFrame, path: str, skip_lines: int = 1, sep: str = ",") -> DataFrame:
    """Name side lines after the header: `line_no`, `name`, `value` (a strict integer).
    Lines with fewer than two fields or a bad value are left out."""
    fields = split_literal(strip_cr(F.col("line")), sep, 3)
    return (
        side_file(cache, path)
        .where(F.col("line_no") > F.lit(skip_lines))
        .select("line_no", F.get(fields, 0).alias("name"), strict_int(F.get(fields, 1)).alias("value"))
        .where(F.col("value").isNotNull())
    )


def load_name_lookup(cache: DataFrame, path: str, skip_lines: int = 1, sep: str = ",") -> DataFrame:
    """`name`, `value`: one row per name, the later line winning."""
    return load_key_value_lookup(name_value_lines(cache, path, skip_lines, sep), "name", "value")


def load_allow_list(cache: DataFrame, path: str) -> DataFrame:
    """Distinct allowed values, as untrimmed text: `value`."""
    return side_file(cache, path).select(strip_cr(F.col("line")).alias("value")).distinct()


def first_line_value(cache: DataFrame, path: str) -> str:
    """Line 1 of a side file without its trailing carriage return.

    Raises `ValueError` when the side file is missing or empty.
    """
    rows = side_file(cache, path).where(F.col("line_no") == 1).select(strip_cr(F.col("line")).alias("v")).take(1)
    if not rows:
        raise ValueError(f"side file {path} is missing or empty")
    return rows[0]["v"]


def sidecar_delimiter(cache: DataFrame, meta_path: str) -> str:
    """The delimiter named on line 1 of a `DELIMITER|RECORD_COUNT` sidecar.

    The delimiter is the text before the last `|`; the count is informational
    and not enforced.
    """
    rows = (
        side_file(cache, meta_path)
        .where(F.col("line_no") == 1)
        .select(before_last(strip_cr(F.col("line")), "|").alias("d"))
        .take(1)
    )
    if not rows or not rows[0]["d"]:
        raise ValueError(f"sidecar {meta_path} names no delimiter")
    return rows[0]["d"]


def side_file_present(cache: DataFrame, path: str) -> bool:
    """True when the side file has at least one staged line."""
    return bool(side_file(cache, path).take(1))
