"""Employee jobs over the employee line table.

Comma files (`.csv`) and tab files (`.tsv`) hold `id, name, age, gender,
salary`.  A line is an employee when it has at least five fields and age and
salary are strict 32-bit integers; text fields are never trimmed.  "Latest"
always means last in (path, line_no) order, which is business-date order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import assign_band, strip_cr
from recordflow.operators import (
    EMPLOYEE_COLUMNS,
    arg_extreme,
    duplicate_lines,
    first_of,
    last_per_key,
    match_vs_rest,
    max_per_group,
    parse_employees,
    project_fields,
    read_text_lines,
    refuse_separator,
    resent_files,
    split_key_value,
    strict_employee_rows,
    with_employee,
    with_position,
    write_text,
)
from recordflow.operators.joins import broadcast_if_small
from recordflow.plans.sql import EMPLOYEES_CTE, band_sql, strip_cr_sql
from recordflow.session import new_output_dir
from recordflow.sources import BATCH_LABEL_PATH, first_line_value, read_lines, read_table
from recordflow.streaming.jobs import CURRENT_EMPLOYEE_VALUES, current_employee_table

# Gender value matched by the female-only jobs and counted against all others.
FEMALE = "f"

# Lowest value reported by the banded maximum; negative salaries show as -1.
SALARY_FLOOR = -1

# Relative error of the distinct-id estimate and rank accuracy of the salary quantiles.
DISTINCT_RSD = 0.01
QUANTILE_ACCURACY = 10000


def _emp_lines(spark: SparkSession, data_dir: str, suffix: str | None = None) -> DataFrame:
    return read_lines(spark, data_dir, "emp_lines", suffix)


def employees(spark: SparkSession, data_dir: str, suffix: str | None = None) -> DataFrame:
    """Employee rows: path, line_no, id, name, age, gender, salary."""
    return parse_employees(_emp_lines(spark, data_dir, suffix))


def _latest_salary(emps: DataFrame) -> DataFrame:
    return last_per_key(emps, "name", ["salary"], ["path", "line_no"])


DROP_MALFORMED_EMPLOYEES_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT path, line_no, id, name, age, gender, salary FROM employees
"""


def drop_malformed_employees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed employee rows; every blank, header or broken line is dropped."""
    return employees(spark, data_dir)


def scan_employees_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed rows of all non-blank lines; the job fails, naming a path and line
    number, when any non-blank line is not an employee record."""
    return strict_employee_rows(_emp_lines(spark, data_dir))


PROJECT_NAME_SALARY_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT path, line_no,
       fs[2] || CASE WHEN ends_with(path, '.tsv') THEN chr(9) ELSE ',' END || fs[5] AS line
FROM emp_split WHERE len(fs) >= 5
"""


def project_name_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each line of five or more fields rewritten as `name<sep>salary`, untouched fields."""
    return project_fields(_emp_lines(spark, data_dir), (2, 5))


# Latest salary per name, as a CTE named latest over the female-only or all employees.
LATEST_SALARY_CTE = "latest AS (SELECT name, arg_max(salary, (path, line_no)) AS salary FROM employees GROUP BY name)"
LATEST_FEMALE_SALARY_CTE = (
    "latest AS (SELECT name, arg_max(salary, (path, line_no)) AS salary FROM employees "
    f"WHERE gender = '{FEMALE}' GROUP BY name)"
)

LATEST_SALARY_PER_NAME_SQL = f"""
WITH {EMPLOYEES_CTE}, {LATEST_SALARY_CTE}
SELECT name, salary FROM latest
"""


def latest_salary_per_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every employee name with the salary of its latest line."""
    return _latest_salary(employees(spark, data_dir))


HIGHEST_SALARY_SQL = f"""
WITH {EMPLOYEES_CTE}, {LATEST_SALARY_CTE}
SELECT name, salary FROM latest ORDER BY salary DESC, name LIMIT 1
"""


def highest_salary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The best-paid name after keeping each name's latest salary; the smallest name wins a tie.
    Writes `name TAB salary` and returns it read back (no row without employees)."""
    out = out_dir or new_output_dir(spark, "highest_salary")
    best = arg_extreme(_latest_salary(employees(spark, data_dir)), "name", "salary", highest=True)
    write_text(best, out, ["name", "salary"])
    name, salary = split_key_value()
    return read_text_lines(spark, out).select(name.alias("name"), salary.cast("int").alias("salary"))


def _female_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    emps = employees(spark, data_dir).where(F.col("gender") == F.lit(FEMALE))
    return _latest_salary(emps)


HIGHEST_FEMALE_SALARY_SQL = f"""
WITH {EMPLOYEES_CTE}, {LATEST_FEMALE_SALARY_CTE}
SELECT name, salary FROM latest ORDER BY salary DESC, name LIMIT 1
"""


def highest_female_salary(spark: SparkSession, data_dir: str) -> DataFrame:
    """The best-paid name among gender `f` lines, after keeping each name's latest such salary."""
    return arg_extreme(_female_latest(spark, data_dir), "name", "salary", highest=True)


LOWEST_FEMALE_SALARY_SQL = f"""
WITH {EMPLOYEES_CTE}, {LATEST_FEMALE_SALARY_CTE}
SELECT name, salary FROM latest ORDER BY salary ASC, name LIMIT 1
"""


def lowest_female_salary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The lowest-paid name among gender `f` lines, after keeping each name's latest such salary.
    Writes `name TAB salary` and returns it read back."""
    out = out_dir or new_output_dir(spark, "lowest_female_salary")
    write_text(arg_extreme(_female_latest(spark, data_dir), "name", "salary", highest=False), out, ["name", "salary"])
    name, salary = split_key_value()
    return read_text_lines(spark, out).select(name.alias("name"), salary.cast("int").alias("salary"))


FEMALE_MALE_COUNT_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT max(gender) AS label, count(*)::BIGINT AS n FROM employees GROUP BY gender = '{FEMALE}'
"""


def female_male_count_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Employee lines with gender exactly `f` against all others, each labelled with its
    greatest gender value; writes `label TAB n` and returns it read back."""
    out = out_dir or new_output_dir(spark, "female_male_count")
    write_text(match_vs_rest(employees(spark, data_dir), "gender", FEMALE), out, ["label", "n"], order_by=["label"])
    label, n = split_key_value()
    return read_text_lines(spark, out).select(label.alias("label"), n.cast("long").alias("n"))


GENDER_COUNTS_PER_BAND_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT {band_sql('age')} AS band, max(gender) AS label, count(*)::BIGINT AS n
FROM employees GROUP BY 1, gender = '{FEMALE}'
"""


def _banded(spark: SparkSession, data_dir: str, suffix: str | None = None) -> DataFrame:
    return employees(spark, data_dir, suffix).withColumn("band", assign_band("age"))


def gender_counts_per_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age band, the counts of gender `f` and of all other lines: `band`, `label`, `n`."""
    return match_vs_rest(_banded(spark, data_dir), "gender", FEMALE, group_by=["band"])


BANDED_MAX_SALARY_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT {band_sql('age')} AS band, gender, greatest(max(salary), {SALARY_FLOOR}) AS max_salary
FROM employees WHERE ends_with(path, '.tsv') GROUP BY 1, 2
"""


def banded_max_salary(emps_with_band: DataFrame) -> DataFrame:
    """Highest salary per (band, gender), never below -1: `band`, `gender`, `max_salary`."""
    return max_per_group(emps_with_band, ["band", "gender"], "salary", "max_salary", floor=SALARY_FLOOR)


def banded_max_salary_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Highest salary per age band and gender from the tab files, written as `gender TAB max`
    lines into one folder per band, ordered by gender; returns the folders read back."""
    out = out_dir or new_output_dir(spark, "banded_max_salary")
    result = banded_max_salary(_banded(spark, data_dir, ".tsv"))
    write_text(result, out, ["gender", "max_salary"], order_by=["gender"], partition_by=["band"])
    gender, top = split_key_value()
    back = read_text_lines(spark, out, "value string, band int")
    return back.select("band", gender.alias("gender"), top.cast("int").alias("max_salary"))


TOP_EARNER_PER_BAND_GENDER_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT band, gender, name, id, salary FROM (
  SELECT {band_sql('age')} AS band, gender, name, id, salary,
         row_number() OVER (PARTITION BY {band_sql('age')}, gender ORDER BY salary DESC, name, path, line_no) AS rn
  FROM employees)
WHERE rn = 1
"""


def top_earner_per_band_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (band, gender), the line with the highest salary; ties go to the smallest name,
    then the earliest (path, line_no). Computed as a partial `min_by`, not a window."""
    order = [(-F.col("salary").cast("long")), F.col("name"), F.col("path"), F.col("line_no")]
    return first_of(_banded(spark, data_dir), ["band", "gender"], ["name", "id", "salary"], order)


AGE_SORTED_EMPLOYEES_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT path, line_no, row_number() OVER (ORDER BY age, path, line_no)::BIGINT AS position,
       id, name, age, gender, salary
FROM employees
"""


def age_sorted_employees(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every employee line numbered by age as a number (ties in (path, line_no) order);
    the lines are written as text in that order."""
    out = out_dir or new_output_dir(spark, "age_sorted_employees")
    lines = parse_employees(_emp_lines(spark, data_dir), keep=("path", "line_no", "line"))
    lines = lines.select("path", "line_no", *EMPLOYEE_COLUMNS, strip_cr(F.col("line")).alias("text"))
    positioned = with_position(lines, [F.col("age"), F.col("path"), F.col("line_no")])
    positioned.sortWithinPartitions("position").select("text").write.mode("errorifexists").option(
        "lineSep", "\n"
    ).text(out)
    return positioned.select("path", "line_no", "position", *EMPLOYEE_COLUMNS)


EMPLOYEE_BAND_WRITE_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT {band_sql('age')} AS band, id, name, age, gender, salary FROM employees
"""


def employee_band_write(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write employee rows as `id TAB name TAB age TAB gender TAB salary` into one folder per
    age band, each ordered by name in byte order; returns the folders read back.

    A name may hold tabs.  An id or gender can't, as tab-separated text would give other
    fields back: the job then fails, naming path and line, before it writes anything.
    """
    out = out_dir or new_output_dir(spark, "employee_band_write")
    commas = _emp_lines(spark, data_dir, ".csv")  # fields of tab files hold no tabs
    refuse_separator(parse_employees(commas.where(F.contains("line", F.lit("\t")))), ["id", "gender"])
    rows = _banded(spark, data_dir)
    write_text(rows, out, list(EMPLOYEE_COLUMNS), order_by=["name", "path", "line_no"], partition_by=["band"])
    back = read_text_lines(spark, out, "value string, band int")
    # id is the first field and age, gender, salary the last three; a name may itself hold tabs.
    parts = F.split(F.col("value"), "\t", -1)
    k = F.size(parts)
    name = F.array_join(F.slice(parts, F.lit(2), k - 4), "\t")
    return back.select(
        "band",
        F.get(parts, 0).alias("id"),
        name.alias("name"),
        F.get(parts, k - 3).cast("int").alias("age"),
        F.get(parts, k - 2).alias("gender"),
        F.get(parts, k - 1).cast("int").alias("salary"),
    )


LATEST_SALARY_TEXT_EXPORT_SQL = f"""
WITH {EMPLOYEES_CTE}, {LATEST_SALARY_CTE}
SELECT name || chr(9) || CAST(salary AS VARCHAR) AS line FROM latest
"""


def latest_salary_text_export(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each name's latest salary written as `name TAB salary` lines ordered by name; returns
    the lines read back."""
    out = out_dir or new_output_dir(spark, "latest_salary_export")
    write_text(_latest_salary(employees(spark, data_dir)), out, ["name", "salary"], order_by=["name"])
    return read_text_lines(spark, out).select(F.col("value").alias("line"))


EMPLOYEE_CURRENT_SQL = f"""
WITH {EMPLOYEES_CTE}
SELECT id, name, age, gender, salary, path, line_no FROM (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY path DESC, line_no DESC) AS rn FROM employees)
WHERE rn = 1
"""

def employee_current_upsert(spark: SparkSession, data_dir: str, table_dir: str | None = None) -> DataFrame:
    """Merge the employee files into a persistent current-employee table by id, the
    bulk load first and arriving files after it, and return the final table.

    A merge keeps, per id, the line latest in (path, line_no) order, so a late
    file never overwrites a newer line and a re-sent file changes nothing.  Merged
    files are listed beside the table and not merged again; after a stop between a
    merge and its entry in the list the same rows are written again, which the table
    resolves to one row per id.  Merges are numbered on from run to run, and the
    table compacts itself every few of them.
    """
    folder = table_dir or new_output_dir(spark, "employee_current")
    table, applied = current_employee_table(f"{folder}/rows"), f"{folder}/applied"
    lines = _emp_lines(spark, data_dir)
    # A file's lines may lack an arrival time in part, so the list tells both deliveries of a file apart.
    schema = "path string, bulk boolean, batch_id int"
    # An empty first entry makes the list of merged files readable before there are any.
    spark.createDataFrame([], schema).write.mode("append").parquet(applied)
    last = spark.read.schema(schema).parquet(applied).agg(F.max("batch_id")).first()[0]
    for batch_id, bulk in enumerate((True, False), 0 if last is None else last + 1):
        merged = spark.read.schema(schema).parquet(applied).where(F.col("bulk") == bulk).select("path")
        due = lines.where(F.col("arrived_at").isNull() == bulk)
        new = due.join(broadcast_if_small(merged.distinct()), "path", "left_anti")
        table.merge(parse_employees(new, keep=("path", "line_no")), batch_id)
        new.select("path", F.lit(bulk).alias("bulk"), F.lit(batch_id).alias("batch_id")).distinct().write.mode("append").parquet(applied)
    return table.current(spark).select("id", *CURRENT_EMPLOYEE_VALUES)


EMPLOYEE_LINE_DUPLICATES_SQL = f"""
SELECT line, count(*)::BIGINT AS n, arg_min(path, (path, line_no)) AS first_path,
       arg_min(line_no, (path, line_no)) AS first_line_no
FROM (SELECT path, line_no, {strip_cr_sql('line')} AS line FROM emp_lines)
WHERE line <> ''
GROUP BY line HAVING count(*) >= 2
"""


def employee_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank employee line texts delivered two or more times, with the first occurrence."""
    return duplicate_lines(_emp_lines(spark, data_dir))


EMPLOYEE_PARSE_REPORT_SQL = f"""
WITH {EMPLOYEES_CTE},
flags AS (
  SELECT s.path, s.text = '' AS blank, e.path IS NOT NULL AS employee
  FROM emp_split s LEFT JOIN employees e ON s.path = e.path AND s.line_no = e.line_no
)
SELECT path, count(*)::BIGINT AS lines, count(*) FILTER (WHERE blank)::BIGINT AS blank_lines,
       count(*) FILTER (WHERE employee)::BIGINT AS employee_lines,
       count(*) FILTER (WHERE NOT blank AND NOT employee)::BIGINT AS malformed_lines
FROM flags GROUP BY path
"""


def employee_parse_report_per_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per employee file: all, blank, employee and malformed line counts (they add up)."""
    parsed = with_employee(_emp_lines(spark, data_dir)).withColumn("_blank", strip_cr(F.col("line")) == F.lit(""))
    return parsed.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("_blank"), 1)).alias("blank_lines"),
        F.count(F.when(F.col("is_employee"), 1)).alias("employee_lines"),
        F.count(F.when(~F.col("_blank") & ~F.col("is_employee"), 1)).alias("malformed_lines"),
    )


RESENT_FILES_SQL = """
WITH files AS (
  SELECT path, count(*) AS lines, string_agg(CAST(line_no AS VARCHAR) || ':' || line, chr(10) ORDER BY line_no) AS body
  FROM emp_lines GROUP BY path
),
grouped AS (SELECT path, lines, min(path) OVER (PARTITION BY lines, body) AS original_path FROM files)
SELECT path, original_path, lines::BIGINT AS lines FROM grouped WHERE path <> original_path
"""


def resent_employee_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee files that are exact copies of an earlier file (the smallest path of a copy set)."""
    return resent_files(_emp_lines(spark, data_dir))


def approx_salary_quantiles_per_band_gender(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per (band, gender): exact line count and approximate median and 90th percentile salary."""
    q = F.percentile_approx("salary", [0.5, 0.9], QUANTILE_ACCURACY)
    return (
        _banded(spark, data_dir)
        .groupBy("band", "gender")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select("band", "gender", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def approx_distinct_employee_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per age band: exact employee line count and an estimate of its distinct ids."""
    return _banded(spark, data_dir).groupBy("band").agg(
        F.count(F.lit(1)).alias("lines"), F.approx_count_distinct("id", DISTINCT_RSD).cast("long").alias("distinct_ids")
    )


APPEND_BATCH_LABEL_SQL = f"""
SELECT path, line_no,
       {strip_cr_sql('line')} || ',' ||
       (SELECT {strip_cr_sql('line')} FROM cache_lines WHERE path = '{BATCH_LABEL_PATH}' AND line_no = 1) AS line
FROM emp_lines WHERE ends_with(path, '.csv')
"""


def append_batch_label_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every line of the comma employee files with `,<batch label>` appended, blank and
    malformed lines included; the label is line 1 of the batch side file (an error when
    missing or empty). The lines are written as text."""
    label = first_line_value(read_table(spark, data_dir, "cache_lines"), BATCH_LABEL_PATH)
    lines = _emp_lines(spark, data_dir, ".csv")
    labelled = lines.select("path", "line_no", F.concat(strip_cr(F.col("line")), F.lit(","), F.lit(label)).alias("line"))
    out = out_dir or new_output_dir(spark, "append_batch_label")
    labelled.select("line").write.mode("errorifexists").option("lineSep", "\n").text(out)
    return labelled
