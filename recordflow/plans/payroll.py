"""Payroll reports that bring employee lines and staff lines together by person.

Employee lines carry dated salaries, staff lines job data; a person has the same id in
both.  The business date stands in the path, so (path, line_no) is date order and neither
late arrival nor a file sent again changes a report.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.functions import field, split_literal, strip_cr
from recordflow.operators import last_per_key, lookup_join, parse_employees
from recordflow.plans.employees import employees
from recordflow.plans.feeds import business_date
from recordflow.plans.sql import DEPARTMENTS_CTE, EMPLOYEES_CTE, strip_cr_sql
from recordflow.plans.staff import department_lookup
from recordflow.sources import read_lines

_DATE_SQL = "regexp_extract(path, '/dt=([0-9-]{10})/', 1)::DATE"
_STAFF_CTE = f"""
staff AS (SELECT path, line_no, string_split({strip_cr_sql('line')}, chr(9)) AS fs
          FROM staff_lines WHERE {strip_cr_sql('line')} <> '')"""


def _staff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-empty staff lines: path, line_no, id, name, title, grade, dept_id; null where a line has no such field."""
    line = strip_cr(F.col("line"))
    fields = read_lines(spark, data_dir, "staff_lines").where(line != "").select("path", "line_no", split_literal(line, "\t", 8).alias("f"))
    return fields.select("path", "line_no", *[field(F.col("f"), i).alias(n) for i, n in ((1, "id"), (2, "name"), (3, "title"), (6, "grade"), (7, "dept_id"))])


EMPLOYEE_SALARY_HISTORY_SQL = f"""
WITH {EMPLOYEES_CTE},
days AS (SELECT id, {_DATE_SQL} AS day, arg_max(ROW(name, age, gender, salary), ROW(path, line_no)) AS v FROM employees GROUP BY ALL),
starts AS (SELECT *, lag(v) OVER (PARTITION BY id ORDER BY day) IS DISTINCT FROM v AS is_new FROM days)
SELECT id, day AS valid_from, lead(day) OVER (PARTITION BY id ORDER BY day) AS valid_to, v[1] AS name, v[2] AS age, v[3] AS gender, v[4] AS salary
FROM starts WHERE is_new
"""


def employee_salary_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which name, age, gender and salary each employee had from when to when; the current version has no end."""
    values = ["name", "age", "gender", "salary"]
    dated = employees(spark, data_dir).withColumn("valid_from", business_date("path"))
    days = last_per_key(dated, ["id", "valid_from"], values, ["path", "line_no"])
    by_date = Window.partitionBy("id").orderBy("valid_from")
    versions = days.withColumn("_before", F.lag(F.struct(*values)).over(by_date)).where(~F.col("_before").eqNullSafe(F.struct(*values)))
    return versions.select("id", "valid_from", F.lead("valid_from").over(by_date).alias("valid_to"), *values)


PAYROLL_STAFF_RECONCILIATION_SQL = f"""
WITH {EMPLOYEES_CTE}, {_STAFF_CTE},
both_feeds AS (SELECT 'employee' AS feed, id, name, path, line_no FROM employees
               UNION ALL SELECT 'staff', fs[1], fs[2], path, line_no FROM staff)
SELECT id, min(feed) AS found_in, count(*)::BIGINT AS lines, arg_max(ROW(name), ROW(path, line_no))[1] AS name,
       regexp_extract(max(ROW(path, line_no))[1], '/dt=([0-9-]{{10}})/', 1)::DATE AS last_date
FROM both_feeds GROUP BY id HAVING min(feed) = max(feed)
"""


def payroll_staff_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """People who are paid but not in the staff feed, and staff on no payroll, with their last name and date."""
    columns = ["id", "name", "path", "line_no"]
    paid = employees(spark, data_dir).select(F.lit("employee").alias("feed"), *columns)
    rows = paid.union(_staff(spark, data_dir).select(F.lit("staff"), *columns))
    people = rows.groupBy("id").agg(
        F.min("feed").alias("found_in"),
        F.max("feed").alias("_other"),
        F.count(F.lit(1)).alias("lines"),
        F.max(F.struct("path", "line_no", "name")).alias("_last"),
    )
    return people.where(F.col("found_in") == F.col("_other")).select("id", "found_in", "lines", "_last.name", business_date("_last.path").alias("last_date"))


MONTHLY_DEPARTMENT_PAYROLL_SQL = f"""
WITH {EMPLOYEES_CTE}, {_STAFF_CTE}, {DEPARTMENTS_CTE},
paid AS (SELECT id, date_trunc('month', {_DATE_SQL})::DATE AS month, arg_max(salary, ROW(path, line_no)) AS salary FROM employees GROUP BY ALL),
placed AS (SELECT fs[1] AS id, date_trunc('month', {_DATE_SQL})::DATE AS month, arg_max(ROW(fs[7]), ROW(path, line_no)) AS dept FROM staff GROUP BY ALL),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM paid),
salaries AS (SELECT m.month, id, arg_max(salary, p.month) AS salary FROM months m JOIN paid p ON p.month <= m.month GROUP BY ALL),
places AS (SELECT m.month, id, arg_max(dept, p.month)[1] AS dept_id FROM months m JOIN placed p ON p.month <= m.month GROUP BY ALL)
SELECT month, coalesce(nullif(dept_name, ''), 'NOT-FOUND') AS dept_name, count(*)::BIGINT AS employees, sum(salary)::BIGINT AS payroll
FROM salaries LEFT JOIN places USING (month, id) LEFT JOIN departments USING (dept_id) GROUP BY ALL
"""


def monthly_department_payroll(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headcount and total salary per department at the end of each month.

    A person enters and leaves a department's totals only in months with news about them;
    running sums over the few (department, month) rows fill the months between.
    """
    month = F.trunc(business_date("path"), "month").alias("month")
    order = F.struct("path", "line_no").alias("at")
    paid = employees(spark, data_dir).select("id", month, order, "salary", F.lit(None).cast("struct<dept_id:string>").alias("place"))
    placed = _staff(spark, data_dir).select("id", month, order, F.lit(None).cast("int"), F.struct("dept_id"))
    latest = lambda value: F.max_by(value, F.when(F.col(value).isNotNull(), F.col("at"))).alias(value)
    news = paid.union(placed).groupBy("id", "month").agg(latest("salary"), latest("place"))
    by_month = Window.partitionBy("id").orderBy("month")
    known = [F.last(c, ignorenulls=True).over(by_month).alias(c) for c in ("salary", "place")]
    states = news.select("id", "month", *known, F.lead("month").over(by_month).alias("until")).where(F.col("salary").isNotNull())
    named = lookup_join(states.withColumn("dept_id", F.col("place.dept_id")), department_lookup(spark, data_dir), "dept_id", "dept_id", "dept_name", "dept_name")
    enters = F.struct("month", F.lit(1).alias("people"), F.col("salary").cast("long").alias("pay"))
    leaves = F.struct(F.col("until").alias("month"), F.lit(-1).alias("people"), (-F.col("salary").cast("long")).alias("pay"))
    changes = named.select("dept_name", F.inline(F.array(enters, leaves))).where(F.col("month").isNotNull())
    changes = changes.groupBy("dept_name", "month").agg(F.sum("people").alias("people"), F.sum("pay").alias("pay"))
    last_month = employees(spark, data_dir).agg(F.max(month)).first()[0]
    so_far = Window.partitionBy("dept_name").orderBy("month")
    totals = changes.where(F.col("month") <= F.lit(last_month).cast("date")).select(
        "dept_name",
        "month",
        F.sum("people").over(so_far).alias("employees"),
        F.sum("pay").over(so_far).alias("payroll"),
        F.coalesce(F.add_months(F.lead("month").over(so_far), -1), F.lit(last_month).cast("date")).alias("_through"),
    )
    every_month = F.explode(F.sequence("month", "_through", F.expr("INTERVAL 1 MONTH"))).alias("month")
    return totals.where(F.col("employees") > 0).select(every_month, "dept_name", "employees", "payroll")


def people_with_jobs(spark: SparkSession, data_dir: str) -> DataFrame:
    """`id`, `age`, `gender`, `salary`, `title`, `grade` of everyone in both feeds with gender f or m and a salary."""
    paid = last_per_key(employees(spark, data_dir), "id", ["age", "gender", "salary"], ["path", "line_no"])
    paid = paid.where(F.col("gender").isin("f", "m") & (F.col("salary") > 0))
    jobs = last_per_key(_staff(spark, data_dir).where(F.col("dept_id").isNotNull()), "id", ["title", "grade"], ["path", "line_no"])
    return paid.join(jobs, "id")


def adjusted_pay_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much less or more women earn than men, raw and at equal age, job title and grade (least squares).

    Spark sums up the people of each (title, grade); the regression needs only these sums,
    one row for each pair, on the driver.  A gap that the data do not determine is null.
    """
    values = {"age": F.col("age").cast("double"), "woman": (F.col("gender") == "f").cast("double"), "pay": F.log("salary")}
    products = [(a, b) for a in values for b in values]
    sums = [F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(k) for k, v in values.items()]]
    sums += [F.sum(values[a] * values[b]).alias(f"{a}_{b}") for a, b in products]
    jobs = people_with_jobs(spark, data_dir).groupBy("title", "grade").agg(*sums).toPandas()

    people, women = int(jobs["n"].sum()), jobs["woman"].sum()
    raw = adjusted = None
    if 0 < women < people:
        of_women = jobs["woman_pay"].sum()
        raw = math.expm1(of_women / women - (jobs["pay"].sum() - of_women) / (people - women))
        # What titles and grades explain is taken out of age, gender and pay; the rest is a regression on two values.
        constants = np.hstack([np.equal.outer(jobs[c].to_numpy(), jobs[c].unique()).astype(float) for c in ("title", "grade")])
        explained = constants.T @ jobs[list(values)].to_numpy()
        counts = constants.T @ (constants * jobs[["n"]].to_numpy())
        total = np.array([jobs[f"{a}_{b}"].sum() for a, b in products]).reshape(3, 3)
        rest = total - explained.T @ np.linalg.pinv(counts, hermitian=True) @ explained
        if rest[0, 0] > 1e-9 * total[0, 0]:
            rest = rest - np.outer(rest[:, 0], rest[0]) / rest[0, 0]
        if rest[1, 1] > 1e-9 * women:
            adjusted = math.expm1(rest[1, 2] / rest[1, 1])
    return spark.createDataFrame([(people, raw, adjusted)], "employees long, raw_gap double, adjusted_gap double")


PAYROLL_RESTATEMENTS_SQL = f"""
WITH {EMPLOYEES_CTE},
dated AS (SELECT id, salary, path, line_no, date_trunc('month', {_DATE_SQL})::DATE AS month, arrived_at FROM employees),
months AS (SELECT unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH))::DATE AS month FROM dated),
used AS (
  SELECT m.month, d.*, d.arrived_at IS NULL OR d.arrived_at < m.month + INTERVAL 1 MONTH AS closing
  FROM months m JOIN dated d ON d.month <= m.month),
latest AS (
  SELECT month, id, arg_max(salary, (path, line_no)) AS now, arg_max(salary, (path, line_no)) FILTER (WHERE closing) AS then_
  FROM (SELECT month, id, salary, path, line_no, closing FROM used) GROUP BY month, id)
SELECT month, count(then_)::BIGINT AS closing_employees, coalesce(sum(then_), 0)::BIGINT AS closing_payroll,
       count(*)::BIGINT AS current_employees, sum(now)::BIGINT AS current_payroll
FROM latest GROUP BY month
"""


def _payroll_changes(dated: DataFrame, month: str, name: str) -> DataFrame:
    """By how many employees and how much salary the payroll changes in each month, if a line counts from `month` on."""
    best = dated.groupBy("id", month).agg(F.max(F.struct("path", "line_no", "salary")).alias("best"))
    so_far = Window.partitionBy("id").orderBy(month)
    latest = best.select("id", month, F.max("best").over(so_far.rowsBetween(Window.unboundedPreceding, 0))["salary"].alias("salary"))
    before = F.lag("salary").over(so_far)
    changes = latest.select(F.col(month).alias("month"), before.isNull().cast("long").alias("people"), (F.col("salary").cast("long") - F.coalesce(before, F.lit(0))).alias("pay"))
    return changes.groupBy("month").agg(F.sum("people").alias(f"{name}_employees"), F.sum("pay").alias(f"{name}_payroll"))


def payroll_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each month's payroll as it looked when the month closed, and with the lines that arrived later.

    A line counts from its business month on, and in the closing figures from the month it arrived
    in if that is later.  Every employee adds a change to the months in which their latest salary
    changes, and a payroll is the sum of all changes so far, so no month goes through all employees.
    """
    lines = parse_employees(read_lines(spark, data_dir, "emp_lines"), keep=("path", "line_no", "arrived_at"))
    arrived = F.date_from_unix_date(F.floor(F.unix_seconds("arrived_at") / 86400).cast("int"))  # in UTC
    month = F.trunc(business_date("path"), "month")
    dated = lines.select("id", "path", "line_no", "salary", month.alias("month"), F.greatest(month, F.trunc(arrived, "month")).alias("known"))
    ends = dated.agg(F.min("month").alias("first"), F.max("month").alias("last")).where(F.col("first").isNotNull())
    months = ends.select(F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("month"))
    changes = months.join(_payroll_changes(dated, "known", "closing"), "month", "left").join(_payroll_changes(dated, "month", "current"), "month", "left")
    so_far = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)  # a row a month
    columns = ("closing_employees", "closing_payroll", "current_employees", "current_payroll")
    return changes.select("month", *[F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in columns])
