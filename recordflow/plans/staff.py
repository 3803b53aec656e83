"""Staff jobs: enrich staff lines with department names from a small side file.

Staff lines are tab-separated `id, name, title, city, hire_date, grade,
dept_id`.  The departments side file maps a trimmed key to a trimmed name,
the later line winning.  The probe key is the seventh field exactly as
written, so a padded or lower-case key finds no name and gets NOT-FOUND.

The lookup is a few dozen rows while the staff table grows with the data,
so the join is a size-checked broadcast: the staff table is never shuffled,
and a department holding a third of all staff lines costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from recordflow.functions import field, field_or_empty, split_literal, strip_cr
from recordflow.operators import joined_line, lookup_join, read_text_lines, write_text
from recordflow.operators.components import smallest_connected
from recordflow.operators.joins import broadcast_if_small
from recordflow.operators.parsing import typed_rows, with_column_once
from recordflow.plans.sql import DEPARTMENTS_CTE, STAFF_CTE, strip_cr_sql
from recordflow.session import new_output_dir
from recordflow.sources import (
    DEPARTMENTS_PATH,
    department_lookup_lines,
    load_department_lookup,
    read_lines,
    read_table,
    side_file_present,
)

# Number of leading tab fields kept from each staff line.
STAFF_FIELDS = 7
STAFF_FIELD_NAMES = tuple(f"f{i}" for i in range(STAFF_FIELDS))

# Typed columns of a staff line.
STAFF_LAYOUT = (
    StructType().add("id", "long").add("name", "string").add("title", "string").add("city", "string")
    .add("hire_date", "date").add("grade", "string").add("dept_id", "string")
)

# Names of the job counters, in report order.
COUNTERS = ("RECORD_COUNT", "FILE_EXISTS", "FILE_NOT_FOUND", "SOME_OTHER_ERROR")


def _cache(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "cache_lines")


def staff_fields(lines: DataFrame) -> DataFrame:
    """Non-blank staff lines as `path`, `line_no`, `f0`..`f6` (empty strings past the end)."""
    fields = split_literal(strip_cr(F.col("line")), "\t", STAFF_FIELDS + 1)
    return (
        lines.where(strip_cr(F.col("line")) != F.lit(""))
        .withColumn("_fields", fields)
        .select("path", "line_no", *[field_or_empty(F.col("_fields"), i + 1).alias(n) for i, n in enumerate(STAFF_FIELD_NAMES)])
    )


def enrich_staff(lines: DataFrame, departments: DataFrame) -> DataFrame:
    """Non-blank staff lines with their first seven fields and `dept_name`
    (NOT-FOUND when the seventh field has no department or an empty name)."""
    return lookup_join(staff_fields(lines), departments, "f6", "dept_id", "dept_name", "dept_name")


LOAD_DEPARTMENT_LOOKUP_SQL = f"""
WITH {DEPARTMENTS_CTE}
SELECT dept_id, dept_name FROM departments
"""


def department_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """The departments side file as a key-unique table: `dept_id`, `dept_name`."""
    return load_department_lookup(_cache(spark, data_dir), DEPARTMENTS_PATH)


DEPARTMENT_LOOKUP_CONFLICTS_SQL = f"""
WITH {DEPARTMENTS_CTE}
SELECT dept_id, count(*)::BIGINT AS n, arg_max(dept_name, line_no) AS kept_name,
       count(DISTINCT dept_name)::BIGINT AS distinct_names
FROM dept_lines GROUP BY dept_id HAVING count(*) >= 2
"""


def department_lookup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keys defined on two or more lines: `dept_id`, `n`, the winning `kept_name`
    (the last line's) and the number of `distinct_names` among its lines."""
    lines = department_lookup_lines(_cache(spark, data_dir), DEPARTMENTS_PATH)
    return (
        lines.groupBy("dept_id")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.max_by("dept_name", "line_no").alias("kept_name"),
            F.count_distinct("dept_name").alias("distinct_names"),
        )
        .where(F.col("n") >= 2)
    )


STAFF_DEPARTMENT_JOIN_SQL = f"""
WITH {DEPARTMENTS_CTE}, {STAFF_CTE}
SELECT path, line_no, f0, f1, f2, f3, f4, f5, f6, dept_name FROM staff_joined
"""


class StaffJoinRun:
    """One run of the staff department join: its output folder and its counters."""

    def __init__(self, out_dir: str, counters: dict[str, int]):
        self.out_dir = out_dir
        self.counters = counters


def run_staff_department_join(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> StaffJoinRun:
    """Write every non-blank staff line with its department name as `f0 TAB .. f6 TAB dept_name`.

    RECORD_COUNT (all staff lines, blank ones too) is observed while the write
    runs, so the input is read once.  The side file gets exactly one outcome:
    FILE_EXISTS when present, or FILE_NOT_FOUND when absent (the join then finds
    no names).  An error while it is loaded fails the job before anything is
    written, so SOME_OTHER_ERROR stays 0 in every finished run.
    """
    out = out_dir or new_output_dir(spark, "staff_department_join")
    cache = _cache(spark, data_dir)
    counters = dict.fromkeys(COUNTERS, 0)
    departments = load_department_lookup(cache, DEPARTMENTS_PATH)
    if side_file_present(cache, DEPARTMENTS_PATH):
        departments = broadcast_if_small(departments)
        counters["FILE_EXISTS"] = 1
    else:
        counters["FILE_NOT_FOUND"] = 1
    observation = Observation("staff_join")
    lines = read_lines(spark, data_dir, "staff_lines").observe(observation, F.count(F.lit(1)).alias("RECORD_COUNT"))
    write_text(enrich_staff(lines, departments), out, [*STAFF_FIELD_NAMES, "dept_name"])
    counters["RECORD_COUNT"] = int(observation.get["RECORD_COUNT"])
    return StaffJoinRun(out, counters)


def staff_department_join_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Run the staff join, writing its text output, and return the joined rows with
    their `path` and `line_no`: `f0`..`f6`, `dept_name`."""
    run_staff_department_join(spark, data_dir, out_dir)
    joined = enrich_staff(read_lines(spark, data_dir, "staff_lines"), department_lookup(spark, data_dir))
    return joined.select("path", "line_no", *STAFF_FIELD_NAMES, "dept_name")


STAFF_JOIN_COUNTERS_SQL = f"""
SELECT 'RECORD_COUNT' AS counter, count(*)::BIGINT AS n FROM staff_lines
UNION ALL SELECT 'FILE_EXISTS', (SELECT (count(*) > 0)::BIGINT FROM cache_lines WHERE path = '{DEPARTMENTS_PATH}')
UNION ALL SELECT 'FILE_NOT_FOUND', (SELECT (count(*) = 0)::BIGINT FROM cache_lines WHERE path = '{DEPARTMENTS_PATH}')
UNION ALL SELECT 'SOME_OTHER_ERROR', 0::BIGINT
"""


def staff_join_counters(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The four counters of one staff join run, taken while it wrote its output: `counter`, `n`."""
    run = run_staff_department_join(spark, data_dir, out_dir)
    return spark.createDataFrame([(c, run.counters[c]) for c in COUNTERS], "counter string, n bigint")


STAFF_BY_DEPARTMENT_WRITE_SQL = f"""
WITH {DEPARTMENTS_CTE}, {STAFF_CTE}
SELECT dept_name, concat_ws(chr(9), f0, f1, f2, f3, f4, f5, f6) AS record FROM staff_joined
"""


def staff_by_department_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write each enriched staff line's seven fields, tab-joined, into one folder per
    department name (NOT-FOUND included); returns the folders read back: `dept_name`, `record`.

    Rows are rebalanced by department before the write: small departments are
    gathered into few files and one with a third of all lines is split over tasks.
    """
    out = out_dir or new_output_dir(spark, "staff_by_department")
    enriched = enrich_staff(read_lines(spark, data_dir, "staff_lines"), department_lookup(spark, data_dir))
    (
        enriched.select("dept_name", joined_line(STAFF_FIELD_NAMES).alias("value"))
        .hint("rebalance", "dept_name")
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .partitionBy("dept_name")
        .text(out)
    )
    back = read_text_lines(spark, out, "value string, dept_name string")
    return back.select("dept_name", F.col("value").alias("record"))


STAFF_UNMATCHED_DEPARTMENTS_SQL = f"""
WITH {DEPARTMENTS_CTE}, {STAFF_CTE}
SELECT coalesce(fs[7], '') AS dept_id, count(*)::BIGINT AS n
FROM staff LEFT JOIN departments d ON coalesce(fs[7], '') = d.dept_id
WHERE d.dept_name IS NULL OR d.dept_name = ''
GROUP BY 1
"""


def staff_unmatched_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff department keys with no department or an empty name: `dept_id`, `n` lines."""
    staff = staff_fields(read_lines(spark, data_dir, "staff_lines"))
    departments = broadcast_if_small(
        department_lookup(spark, data_dir).where(F.col("dept_name") != F.lit("")).select(F.col("dept_id").alias("f6"))
    )
    unmatched = staff.join(departments, "f6", "left_anti")
    return unmatched.groupBy(F.col("f6").alias("dept_id")).agg(F.count(F.lit(1)).alias("n"))


DEPARTMENT_HEADCOUNT_SQL = f"""
WITH {DEPARTMENTS_CTE}, {STAFF_CTE}
SELECT dept_name, count(*)::BIGINT AS n FROM staff_joined GROUP BY dept_name
"""


def department_headcount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff lines per looked-up department name, NOT-FOUND included: `dept_name`, `n`."""
    enriched = enrich_staff(read_lines(spark, data_dir, "staff_lines"), department_lookup(spark, data_dir))
    return enriched.groupBy("dept_name").agg(F.count(F.lit(1)).alias("n"))


STAFF_PARSE_REPORT_SQL = f"""
WITH {DEPARTMENTS_CTE},
flags AS (
  SELECT path, {strip_cr_sql('line')} = '' AS blank,
         len(string_split({strip_cr_sql('line')}, chr(9))) AS n_fields,
         string_split({strip_cr_sql('line')}, chr(9))[7] AS dept_key
  FROM staff_lines
)
SELECT path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
       count(*) FILTER (WHERE NOT blank AND n_fields < {STAFF_FIELDS})::BIGINT AS short_lines,
       count(*) FILTER (WHERE NOT blank AND n_fields >= {STAFF_FIELDS}
                        AND coalesce(d.dept_name, '') = '')::BIGINT AS unknown_department_lines,
       count(*) FILTER (WHERE NOT blank AND n_fields >= {STAFF_FIELDS}
                        AND coalesce(d.dept_name, '') <> '')::BIGINT AS matched_lines
FROM flags LEFT JOIN departments d ON flags.dept_key = d.dept_id
GROUP BY path
"""


def staff_parse_report_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Feed quality per staff file: `lines`, and how many of them are `blank_lines`,
    `short_lines` (fewer than seven tab fields), `unknown_department_lines` (a
    seventh field with no department or an empty name) or `matched_lines`; the
    four parts add up to `lines`.

    Department keys with a name form a size-checked broadcast table, so the
    staff lines are not shuffled for the lookup; the per-file counts are
    combined per task before the shuffle, so a file holding a third of all
    lines is merged from one partial row per task.
    """
    text = strip_cr(F.col("line"))
    lines = read_lines(spark, data_dir, "staff_lines").select(
        "path", (text == F.lit("")).alias("_blank"), split_literal(text, "\t", STAFF_FIELDS + 1).alias("_fields")
    )
    flagged = lines.select(
        "path",
        "_blank",
        (F.size("_fields") >= STAFF_FIELDS).alias("_full"),
        field_or_empty(F.col("_fields"), STAFF_FIELDS).alias("_key"),
    )
    named = broadcast_if_small(
        department_lookup(spark, data_dir)
        .where(F.col("dept_name") != F.lit(""))
        .select(F.col("dept_id").alias("_key"), F.lit(True).alias("_known"))
    )
    joined = flagged.join(named, "_key", "left")
    full = ~F.col("_blank") & F.col("_full")
    return joined.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_blank"), 1)).alias("blank_lines"),
        F.count(F.when(~F.col("_blank") & ~F.col("_full"), 1)).alias("short_lines"),
        F.count(F.when(full & F.col("_known").isNull(), 1)).alias("unknown_department_lines"),
        F.count(F.when(full & F.col("_known"), 1)).alias("matched_lines"),
    )


TYPED_STAFF_LOAD_SQL = f"""
WITH fields AS (SELECT path, line_no, string_split({strip_cr_sql('line')}, chr(9)) AS fs FROM staff_lines WHERE {strip_cr_sql('line')} <> ''),
judged AS (
  SELECT *, CASE WHEN len(fs) < 7 THEN 'too_few_fields'
                 WHEN NOT regexp_full_match(fs[1], '[+-]?[0-9]+') OR TRY_CAST(fs[1] AS BIGINT) IS NULL THEN 'id'
                 WHEN NOT regexp_full_match(fs[5], '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') OR TRY_CAST(fs[5] AS DATE) IS NULL THEN 'hire_date' END AS problem,
         CASE WHEN problem IS NULL THEN fs END AS f
  FROM fields)
SELECT path, line_no, TRY_CAST(f[1] AS BIGINT) AS id, f[2] AS name, f[3] AS title, f[4] AS city,
       TRY_CAST(f[5] AS DATE) AS hire_date, f[6] AS grade, f[7] AS dept_id, problem FROM judged
"""


def typed_staff_load(
    spark: SparkSession, data_dir: str, out_dir: str | None = None, layout: StructType = STAFF_LAYOUT, sep: str = "\t"
) -> DataFrame:
    """Staff lines as typed rows in `rows`, and the lines that do not fit, unchanged and with their problem, in `quarantine`.

    Returns both as one table, without the text of the quarantined lines.
    """
    out = out_dir or new_output_dir(spark, "typed-staff")
    parsed = typed_rows(read_lines(spark, data_dir, "staff_lines"), layout, sep)
    rows = parsed.where(F.col("problem").isNull()).drop("line", "problem")
    quarantine = parsed.where(F.col("problem").isNotNull()).select("path", "line_no", "line", "problem")
    rows.write.parquet(f"{out}/rows")
    quarantine.write.parquet(f"{out}/quarantine")
    loaded = spark.read.schema(rows.schema).parquet(f"{out}/rows").withColumn("problem", F.lit(None).cast("string"))
    refused = spark.read.schema(quarantine.schema).parquet(f"{out}/quarantine").drop("line")
    return loaded.unionByName(refused, allowMissingColumns=True)


STAFF_IDENTITIES_SQL = f"""
WITH RECURSIVE split AS (SELECT string_split({strip_cr_sql('line')}, chr(9)) AS fs FROM staff_lines),
listed AS (SELECT DISTINCT fs[1] AS id, fs[2] AS name, fs[5] AS hired FROM split WHERE len(fs) >= 5 AND fs[1] <> '' AND fs[2] <> '' AND fs[5] <> ''),
same AS (SELECT DISTINCT a.id, b.id AS other FROM listed a JOIN listed b USING (name, hired)),
reached AS (SELECT id, id AS other FROM listed UNION SELECT r.id, s.other FROM reached r JOIN same s ON r.other = s.id),
people AS (SELECT id, min(other) AS person_id FROM reached GROUP BY id)
SELECT id, person_id, count(*) OVER (PARTITION BY person_id)::BIGINT AS ids FROM people
"""


def staff_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every staff id with the one person it stands for: the smallest id among those that agree in name and hire date.

    Agreement carries over from id to id.  Lines without an id, name or hire date don't count.
    """
    fields = split_literal(strip_cr(F.col("line")), "\t", 6)
    rows = with_column_once(read_lines(spark, data_dir, "staff_lines").select("line"), "f", fields).where(F.size("f") >= 5)
    listed = rows.select(*[field(F.col("f"), i).alias(n) for i, n in ((1, "id"), (2, "name"), (5, "hired"))])
    listed = listed.where((F.col("id") != "") & (F.col("name") != "") & (F.col("hired") != ""))
    people = smallest_connected(listed.select("id", F.struct("name", "hired").alias("identity")), "id", "identity").withColumnRenamed("smallest", "person_id")
    return people.join(people.groupBy("person_id").agg(F.count(F.lit(1)).alias("ids")), "person_id").select("id", "person_id", "ids")
