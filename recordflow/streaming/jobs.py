"""Streaming jobs over files landing in a folder.

Each arriving file lands as parquet with the line-table columns (`path`,
`line_no`, `line`, `arrived_at`).  A job is a Structured Streaming query over
that folder that runs until it has caught up with every file present
(`availableNow`) and stops; running it again with the same checkpoint folder
picks up only files that arrived since, so a stop and restart neither loses
nor repeats a file.

Two kinds of output:

- Running aggregates (counts, maxima, the current row per key) are kept in
  Spark's state store and published after every micro-batch into a
  `LatestRowTable`: each batch appends its updated keys under its own batch
  number, and a batch replayed after a failure appends the same rows again,
  which readers resolve to one row per key.
- Row outputs (enriched lines, tagged lines, routed records) go to the file
  sink, whose commit log makes every file's rows appear exactly once.

State grows with the number of distinct keys (words, tagged lines, ids), as
the results require; on a cluster the RocksDB state store keeps it on disk.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from recordflow.functions import assign_band, split_tokens, strip_cr
from recordflow.operators import explode_tokens, lookup_join, parse_employees, with_verdict
from recordflow.operators.records import COUNT_LABELS, TAG_LABELS
from recordflow.plans.records import CLEAN_OUTPUT, QUARANTINE_OUTPUT
from recordflow.plans.sql import EMPLOYEES_CTE
from recordflow.plans.staff import STAFF_FIELD_NAMES, staff_fields
from recordflow.sources import LINE_TABLE_SCHEMA
from recordflow.streaming.upsert import BATCH_COLUMN, LatestRowTable

# Files taken per micro-batch when catching up with a backlog: large enough that
# a backlog of many thousands of files takes few batches (each batch has a fixed
# planning and commit cost), small enough to bound one batch's work.
FILES_PER_TRIGGER = 1000

# Change of a salary, in percent of the old one, above which an alert is raised.
ALERT_PERCENT = 20
ALERT_SCHEMA = "id string, path string, line_no bigint, old_salary int, new_salary int"


def landed_lines(spark: SparkSession, landing_dir: str, files_per_trigger: int = FILES_PER_TRIGGER) -> DataFrame:
    """A stream of the line files in `landing_dir`, oldest first, `files_per_trigger` per batch."""
    return (
        spark.readStream.schema(LINE_TABLE_SCHEMA)
        .option("maxFilesPerTrigger", files_per_trigger)
        .option("latestFirst", "false")
        .parquet(landing_dir)
    )


def run_until_caught_up(writer: DataStreamWriter, checkpoint_dir: str, name: str) -> None:
    """Start the query, process every file present, and stop; raises if the query failed."""
    query = writer.option("checkpointLocation", checkpoint_dir).queryName(name).trigger(availableNow=True).start()
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise RuntimeError(f"streaming query {name} failed: {error}")


def publish_running(
    aggregated: DataFrame, table: LatestRowTable, checkpoint_dir: str, name: str
) -> None:
    """Run a streaming aggregate in update mode, merging each batch's changed keys into `table`."""

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    run_until_caught_up(aggregated.writeStream.outputMode("update").foreachBatch(merge), checkpoint_dir, name)


def append_rows(rows: DataFrame, out_dir: str, checkpoint_dir: str, name: str, partition_by: Sequence[str] = ()) -> None:
    """Append a stream of rows to a parquet folder through the exactly-once file sink."""
    writer = rows.writeStream.outputMode("append").format("parquet").option("path", out_dir)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    run_until_caught_up(writer, checkpoint_dir, name)


def _running_table(out_dir: str, keys: Sequence[str], values: Sequence[str]) -> LatestRowTable:
    return LatestRowTable(out_dir, keys, values, [BATCH_COLUMN])


# Running word counts -------------------------------------------------------------


def word_count_table(out_dir: str) -> LatestRowTable:
    return _running_table(out_dir, ["word"], ["n"])


def stream_word_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep the count of every whitespace word up to date in the table at `out_dir`."""
    counts = explode_tokens(lines).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    publish_running(counts, word_count_table(out_dir), checkpoint_dir, "streaming_word_count")


# Running term count -------------------------------------------------------------


def stream_term_count(lines: DataFrame, term: str, out_dir: str, checkpoint_dir: str, sep: str = ",") -> None:
    """Keep the number of exact `term` tokens up to date; no row until the term is seen."""
    tokens = lines.select(F.explode(split_tokens(strip_cr(F.col("line")), sep)).alias("word"))
    counts = tokens.where(F.col("word") == F.lit(term)).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
    publish_running(counts, word_count_table(out_dir), checkpoint_dir, "streaming_term_count")


# Running validity counts ------------------------------------------------------------


def validity_table(out_dir: str) -> LatestRowTable:
    return _running_table(out_dir, ["status"], ["n"])


def stream_validity_counts(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Keep the Good and bad line counts up to date."""
    status = F.when(F.col("is_valid"), F.lit(COUNT_LABELS[0])).otherwise(F.lit(COUNT_LABELS[1]))
    counts = with_verdict(lines).groupBy(status.alias("status")).agg(F.count(F.lit(1)).alias("n"))
    publish_running(counts, validity_table(out_dir), checkpoint_dir, "streaming_validity_counts")


# Running match-vs-rest gender counts --------------------------------------------------


def gender_count_table(out_dir: str) -> LatestRowTable:
    return _running_table(out_dir, ["is_match"], ["label", "n"])


def stream_gender_counts(lines: DataFrame, value: str, out_dir: str, checkpoint_dir: str) -> None:
    """Keep two counts up to date: employee lines with gender exactly `value`, and all
    others, each labelled with its greatest gender value."""
    emps = parse_employees(lines)
    counts = emps.groupBy((F.col("gender") == F.lit(value)).alias("is_match")).agg(
        F.max("gender").alias("label"), F.count(F.lit(1)).alias("n")
    )
    publish_running(counts, gender_count_table(out_dir), checkpoint_dir, "streaming_gender_counts")


# Running banded maximum ------------------------------------------------------------


def band_max_table(out_dir: str) -> LatestRowTable:
    return _running_table(out_dir, ["band", "gender"], ["max_salary"])


def stream_max_per_band(lines: DataFrame, out_dir: str, checkpoint_dir: str, floor: int = -1) -> None:
    """Keep the highest salary per (age band, gender), never below `floor`, up to date."""
    emps = parse_employees(lines).withColumn("band", assign_band("age"))
    top = emps.groupBy("band", "gender").agg(F.greatest(F.max("salary"), F.lit(floor)).alias("max_salary"))
    publish_running(top, band_max_table(out_dir), checkpoint_dir, "streaming_max_per_band")


# Current employee per id ------------------------------------------------------------

CURRENT_EMPLOYEE_VALUES = ("name", "age", "gender", "salary", "path", "line_no")


def current_employee_table(out_dir: str) -> LatestRowTable:
    """One row per id: its line latest in (path, line_no) order, whatever the arrival order."""
    return LatestRowTable(out_dir, ["id"], list(CURRENT_EMPLOYEE_VALUES), ["path", "line_no"])


def stream_current_employees(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Upsert each batch's employee lines into the current-employee table by id.

    A batch is first reduced to its latest line per id; the table keeps, per
    id, the line latest in (path, line_no) order, so a late or re-sent file
    never replaces a newer line.  No streaming state is needed.
    """
    table = current_employee_table(out_dir)
    emps = parse_employees(lines)

    def merge(batch: DataFrame, batch_id: int) -> None:
        table.merge(batch, batch_id)

    run_until_caught_up(emps.writeStream.foreachBatch(merge), checkpoint_dir, "streaming_employee_current")


# Salary alerts ----------------------------------------------------------------------

SALARY_ALERTS_SQL = f"""
WITH {EMPLOYEES_CTE},
arrivals AS (
  SELECT *, max(ROW(path, line_no)) OVER (PARTITION BY id ORDER BY arrived_at NULLS FIRST, path, line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS current
  FROM employees),
versions AS (
  SELECT *, lag(salary) OVER (PARTITION BY id ORDER BY arrived_at NULLS FIRST, path, line_no) AS old_salary
  FROM arrivals WHERE current IS NULL OR ROW(path, line_no) > current)
SELECT id, path, line_no, old_salary, salary AS new_salary FROM versions
WHERE 100 * abs(salary::BIGINT - old_salary) > {ALERT_PERCENT} * abs(old_salary::BIGINT)
"""


def current_salary_table(out_dir: str) -> LatestRowTable:
    """One row per id: the salary line latest in (path, line_no) order of those that have arrived."""
    return LatestRowTable(f"{out_dir}/current", ["id"], ["path", "line_no", "salary"], ["path", "line_no"])


def stream_salary_alerts(lines: DataFrame, out_dir: str, checkpoint_dir: str, percent: int = ALERT_PERCENT) -> None:
    """Append an alert when an arriving line moves an employee's salary by more than `percent` of the old one.

    An arriving line replaces an id's current line only if it comes later in (path, line_no)
    order, so late files raise nothing.  Lines of one batch are taken in order of arrival, so as
    long as files land whole and in that order, the alerts don't depend on how they are batched.

    A batch writes its alerts before it moves the current lines on.  If it is replayed after a
    failure, it therefore finds the same alerts again or none; `salary_alerts` reads each once.
    """
    table = current_salary_table(out_dir)
    arrived = F.coalesce(F.unix_micros("arrived_at"), F.lit(-(1 << 63)))  # the bulk load came first
    emps = parse_employees(lines, keep=("path", "line_no", "arrived_at")).select("id", "path", "line_no", "salary", arrived.alias("arrived"))

    def raise_alerts(batch: DataFrame, batch_id: int) -> None:
        rows = batch.persist()
        try:
            rows.count()  # fills the cache: the next step scans it twice at once, and executors would each read the files for it
            if batch_id == 0:
                table.merge(rows.limit(0), batch_id)  # gives a new table its schema
            changed = _replaced_salaries(rows, table.current(batch.sparkSession))
            old, new = F.col("old_salary").cast("long"), F.col("new_salary").cast("long")
            alerts = changed.where(100 * F.abs(new - old) > percent * F.abs(old))
            alerts.write.mode("append").parquet(f"{out_dir}/alerts")
            table.merge(rows, batch_id)
        finally:
            rows.unpersist()

    run_until_caught_up(emps.writeStream.foreachBatch(raise_alerts), checkpoint_dir, "streaming_salary_alerts")


def _replaced_salaries(rows: DataFrame, current: DataFrame) -> DataFrame:
    """The arriving rows that replace their id's current line, each with the salary before it.

    Each file is first reduced to one row per id, so an id with very many lines is ordered by
    file in one task and by line in as many tasks as it has files.
    """
    version = F.struct("path", "line_no", "salary")
    file = ["id", "arrived", "path"]
    earlier_files = Window.partitionBy("id").orderBy("arrived", "path").rowsBetween(Window.unboundedPreceding, -1)
    before_file = (
        rows.groupBy(file)
        .agg(F.max(version).alias("last"))
        .join(current.select("id", version.alias("stored")), "id", "left")
        .select(*file, F.greatest("stored", F.max("last").over(earlier_files)).alias("before_file"))
    )
    earlier_lines = Window.partitionBy(file).orderBy("line_no")
    old = rows.join(before_file, file).withColumn("old", F.greatest("before_file", F.lag(version).over(earlier_lines)))
    return old.where(F.struct("path", "line_no") > F.struct("old.path", "old.line_no")).select(
        "id", "path", "line_no", F.col("old.salary").alias("old_salary"), F.col("salary").alias("new_salary")
    )


def salary_alerts(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every alert raised so far, once."""
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out_dir}/alerts").distinct()


# Row outputs -------------------------------------------------------------------------


def stream_distinct_tagged(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Append each tagged record line (`good`/`bad` appended) the first time it is seen."""
    label = F.when(F.col("is_valid"), F.lit(TAG_LABELS[0])).otherwise(F.lit(TAG_LABELS[1]))
    tagged = with_verdict(lines).select(F.concat(F.col("line"), label).alias("tagged")).dropDuplicates(["tagged"])
    append_rows(tagged, out_dir, checkpoint_dir, "streaming_good_bad_append")


def stream_staff_enrichment(lines: DataFrame, departments: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Append every non-blank staff line with its department name; the lookup is a
    static, size-checked broadcast table."""
    enriched = lookup_join(staff_fields(lines), departments, "f6", "dept_id", "dept_name", "dept_name")
    rows = enriched.select("path", "line_no", *STAFF_FIELD_NAMES, "dept_name")
    append_rows(rows, out_dir, checkpoint_dir, "streaming_staff_enrichment")


def stream_record_quarantine(lines: DataFrame, out_dir: str, checkpoint_dir: str) -> None:
    """Append valid record lines under `output=clean` and invalid ones, with their
    reason, under `output=quarantine`."""
    target = F.when(F.col("reason").isNull(), F.lit(CLEAN_OUTPUT)).otherwise(F.lit(QUARANTINE_OUTPUT))
    routed = with_verdict(lines).select("path", "line_no", "line", "reason", target.alias("output"))
    append_rows(routed, out_dir, checkpoint_dir, "streaming_record_quarantine", partition_by=["output"])


def read_appended(spark: SparkSession, out_dir: str, schema: str | None = None) -> DataFrame:
    """Rows committed by the file sink (files of failed attempts are ignored).

    With `schema`, an output that has no rows yet reads as an empty table.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    return reader.parquet(out_dir)


def current_rows(spark: SparkSession, table: LatestRowTable, columns: Sequence[str]) -> DataFrame:
    """The current rows of a running table, as `columns`."""
    return table.current(spark).select(*columns)
