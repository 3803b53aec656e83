"""Feed monitoring: files that arrive late, and lines delivered more than once.

Landing paths name the business date as `/landing/<kind>/dt=YYYY-MM-DD/<file>`
and every line of a file carries the file's arrival time, so both reports are
plain aggregates over the line tables; nothing depends on how files are split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.operators import duplicate_lines
from recordflow.plans.sql import strip_cr_sql
from recordflow.session import ensure_checkpoint_dir
from recordflow.sources import read_lines

# Days after its business date from which an arriving file counts as late.
LATE_AFTER_DAYS = 5

# Business date in a landing path.
BUSINESS_DATE_PATTERN = r"/dt=([0-9]{4}-[0-9]{2}-[0-9]{2})/"


# Line tables that hold one feed each.
FEED_TABLES = ("emp_lines", "staff_lines", "record_lines", "token_lines", "text_lines", "probe_lines")


def business_date(path: Column | str) -> Column:
    """The date in a landing path, or NULL without one."""
    return F.to_date(F.nullif(F.regexp_extract(path, BUSINESS_DATE_PATTERN, 1), F.lit("")))


def late_files(lines: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per file that arrived at least `late_after_days` days after its business date:
    `path`, `business_date`, `arrival_date` (UTC), `delay_days`, `lines`."""
    per_file = lines.where(F.col("arrived_at").isNotNull()).groupBy("path").agg(
        F.min("arrived_at").alias("_arrived"), F.count(F.lit(1)).alias("lines")
    )
    dated = per_file.select(
        "path",
        business_date("path").alias("business_date"),
        F.date_from_unix_date(F.floor(F.unix_seconds("_arrived") / F.lit(86400)).cast("int")).alias("arrival_date"),
        "lines",
    )
    return dated.withColumn("delay_days", F.datediff("arrival_date", "business_date")).where(
        F.col("delay_days") >= late_after_days
    ).select("path", "business_date", "arrival_date", "delay_days", "lines")


LATE_EMPLOYEE_FILES_SQL = f"""
SELECT path, business_date, arrival_date, (arrival_date - business_date)::INTEGER AS delay_days, lines
FROM (
  SELECT path, CAST(regexp_extract(path, '/dt=([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})/', 1) AS DATE) AS business_date,
         CAST(timezone('UTC', min(arrived_at)) AS DATE) AS arrival_date, count(*)::BIGINT AS lines
  FROM emp_lines WHERE arrived_at IS NOT NULL GROUP BY path)
WHERE arrival_date - business_date >= {LATE_AFTER_DAYS}
"""


def late_employee_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Employee files that arrived five or more days after their business date."""
    return late_files(read_lines(spark, data_dir, "emp_lines"))


RECORD_LINE_DUPLICATES_SQL = f"""
SELECT line, count(*)::BIGINT AS n, arg_min(path, (path, line_no)) AS first_path,
       arg_min(line_no, (path, line_no)) AS first_line_no
FROM (SELECT path, line_no, {strip_cr_sql('line')} AS line FROM record_lines)
WHERE line <> ''
GROUP BY line HAVING count(*) >= 2
"""


def record_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-blank record lines delivered two or more times, with the count and first occurrence."""
    return duplicate_lines(read_lines(spark, data_dir, "record_lines"))


FEED_DELIVERY_CALENDAR_SQL = f"""
WITH lines AS ({" UNION ALL ".join(f"SELECT path, arrived_at FROM {t}" for t in FEED_TABLES)}),
files AS (SELECT path, split_part(path, '/', 3) AS feed, regexp_extract(path, '/dt=([0-9-]{{10}})/', 1)::DATE AS day,
                 count(*) AS n, min(arrived_at) AS arrived FROM lines GROUP BY path),
days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day FROM files)
SELECT feed, day, count(path)::BIGINT AS files, count(*) FILTER (regexp_matches(path, '-resend([.][^./]*)?$'))::BIGINT AS resent_files,
       coalesce(sum(n), 0)::BIGINT AS lines, min(arrived) AS first_arrived_at
FROM (SELECT DISTINCT feed FROM files) CROSS JOIN days LEFT JOIN files USING (feed, day) GROUP BY feed, day
"""


def feed_delivery_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each feed delivered for every business day, days without a file included.

    The delivered days, a few rows per day, are checkpointed, so the line tables are read once.
    """
    ensure_checkpoint_dir(spark)
    lines = reduce(DataFrame.union, [read_lines(spark, data_dir, t).select("path", "arrived_at") for t in FEED_TABLES])
    files = lines.groupBy("path").agg(F.count(F.lit(1)).alias("n"), F.min("arrived_at").alias("arrived"))
    days = (
        files.groupBy(F.split_part("path", F.lit("/"), F.lit(3)).alias("feed"), business_date("path").alias("day"))
        .agg(
            F.count(F.lit(1)).alias("files"),
            F.count_if(F.col("path").rlike(r"-resend([.][^./]*)?$")).alias("resent_files"),
            F.sum("n").alias("lines"),
            F.min("arrived").alias("first_arrived_at"),
        )
        .checkpoint()
    )
    first, last = (F.lit(d).cast("date") for d in days.agg(F.min("day"), F.max("day")).first())
    calendar = days.select("feed").distinct().select("feed", F.explode(F.sequence(first, last)).alias("day"))
    return calendar.join(days, ["feed", "day"], "left").fillna(0, ["files", "resent_files", "lines"])
