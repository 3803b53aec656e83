"""Probe jobs: parse `name;value;gender` rows and match them against side files.

The probe delimiter is not fixed: it is named on line 1 of a metadata side
file as `DELIMITER|RECORD_COUNT`, and is read once as a job setting and then
used literally.  The names lookup and the allow-list are small side tables
reaching the probe rows through a size-checked broadcast, so the probe table
is never shuffled for a match.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import field, split_literal, strict_int, strip_cr
from recordflow.operators import inner_lookup, semi_join, with_column_once, write_text
from recordflow.plans.sql import ALLOW_CTE, NAMES_CTE, PROBES_CTE, strict_int_sql
from recordflow.session import new_output_dir
from recordflow.sources import (
    ALLOW_LIST_PATH,
    NAMES_PATH,
    PROBES_META_PATH,
    load_allow_list,
    load_name_lookup,
    read_lines,
    read_table,
    sidecar_delimiter,
)


def _cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cache_lines")


def probe_fields(lines: DataFrame, delimiter: str) -> DataFrame:
    """Every probe line split on `delimiter` (literal, empty fields kept):
    `path`, `line_no`, `_fields`."""
    fields = split_literal(strip_cr(F.col("line")), delimiter)
    return with_column_once(lines.select("path", "line_no", "line"), "_fields", fields).drop("line")


def probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe lines with `name`, `value`, `gender` (fields 1 to 3, NULL past the end) and `_n` fields."""
    delimiter = sidecar_delimiter(_cache(spark, data_dir), PROBES_META_PATH)
    split = probe_fields(read_lines(spark, data_dir, "probe_lines"), delimiter)
    return split.select(
        "path",
        "line_no",
        field(F.col("_fields"), 1).alias("name"),
        field(F.col("_fields"), 2).alias("value"),
        field(F.col("_fields"), 3).alias("gender"),
        F.size("_fields").alias("_n"),
    )


def name_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The names side file as a key-unique table: `name`, `value` (int)."""
    return load_name_lookup(_cache(spark, data_dir), NAMES_PATH)


LOAD_NAME_LOOKUP_SQL = f"""
WITH {NAMES_CTE}
SELECT name, value FROM names
"""


PARSE_PROBES_SQL = f"""
WITH {PROBES_CTE}
SELECT path, line_no, fs[1] AS name, fs[2] AS value, fs[3] AS gender FROM probes WHERE len(fs) >= 3
"""


def parse_probes_with_sidecar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe lines of three or more fields as `name`, `value`, `gender` text, untrimmed."""
    return probes(spark, data_dir).where(F.col("_n") >= 3).drop("_n")


ALLOWLIST_PROBE_FILTER_SQL = f"""
WITH {PROBES_CTE}, {ALLOW_CTE}
SELECT path, line_no, fs[1] AS name, fs[2] AS value, fs[3] AS gender
FROM probes WHERE fs[2] IN (SELECT value FROM allow)
"""


def allowed_probes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe rows whose value field equals an allow-list line as text; repeats kept."""
    allow = load_allow_list(_cache(spark, data_dir), ALLOW_LIST_PATH)
    return semi_join(probes(spark, data_dir), allow, [("value", "value")]).drop("_n")


def allowlist_probe_filter_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Keep probe rows with an allow-listed value; writes `name TAB value` lines and
    returns the kept rows: `path`, `line_no`, `name`, `value`, `gender`."""
    out = out_dir or new_output_dir(spark, "allowlist_probe_filter")
    kept = allowed_probes(spark, data_dir)
    write_text(kept, out, ["name", "value"])
    return kept


ALLOWLIST_HITS_PER_NAME_SQL = f"""
WITH {PROBES_CTE}, {ALLOW_CTE}
SELECT fs[1] AS name, count(*)::BIGINT AS n
FROM probes WHERE fs[2] IN (SELECT value FROM allow) GROUP BY 1
"""


def allowlist_hits_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per probe name, the number of its rows with an allow-listed value: `name`, `n`."""
    return allowed_probes(spark, data_dir).groupBy("name").agg(F.count(F.lit(1)).alias("n"))


SIDECAR_PAIR_MATCH_SQL = f"""
WITH {PROBES_CTE}, {NAMES_CTE}
SELECT p.path, p.line_no, p.fs[1] AS name, n.value, p.fs[3] AS gender
FROM probes p JOIN names n ON p.fs[1] = n.name AND {strict_int_sql('p.fs[2]')} = n.value
"""


def _probes_with_expected(spark: SparkSession, data_dir: str) -> DataFrame:
    typed = probes(spark, data_dir).withColumn("_int", strict_int(F.col("value")))
    lookup = name_lookup(spark, data_dir).withColumnRenamed("value", "expected")
    return inner_lookup(typed, lookup, "name", "name", ["expected"])


def sidecar_pair_match_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Probe rows whose name is in the names lookup with the same integer value (`020`
    matches 20, ` 20` does not); writes the matching names as text and returns
    `path`, `line_no`, `name`, `value` (int), `gender`."""
    out = out_dir or new_output_dir(spark, "sidecar_pair_match")
    matched = (
        _probes_with_expected(spark, data_dir)
        .where(F.col("_int") == F.col("expected"))
        .select("path", "line_no", "name", F.col("expected").alias("value"), "gender")
    )
    write_text(matched, out, ["name"])
    return matched


PAIR_VALUE_MISMATCHES_SQL = f"""
WITH {PROBES_CTE}, {NAMES_CTE}
SELECT p.path, p.line_no, p.fs[1] AS name, p.fs[2] AS probe_value, n.value AS expected
FROM probes p JOIN names n ON p.fs[1] = n.name
WHERE {strict_int_sql('p.fs[2]')} IS DISTINCT FROM n.value
"""


def pair_value_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Probe rows whose name is in the names lookup but whose value is not that integer:
    `path`, `line_no`, `name`, `probe_value` (text, NULL when absent), `expected`."""
    return (
        _probes_with_expected(spark, data_dir)
        .where(~F.col("_int").eqNullSafe(F.col("expected")))
        .select("path", "line_no", "name", F.col("value").alias("probe_value"), "expected")
    )
