"""Empty tables give empty results, failures reach the caller, and merged files are not merged again."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from recordflow import session
from recordflow.operators import match_vs_rest
from recordflow.plans import employees, records, staff, words
from recordflow.sources import DEPARTMENTS_PATH, read_table

LINE_TABLES = ("emp_lines", "staff_lines", "record_lines", "token_lines", "cache_lines")


@pytest.fixture(scope="module")
def empty_dir(spark, data_root, scratch):
    """The line tables without lines; the side files are complete."""
    for name in LINE_TABLES:
        table = read_table(spark, f"{data_root}/sf0.001", name)
        (table if name == "cache_lines" else table.limit(0)).write.parquet(f"{scratch}/empty/{name}.parquet")
    return f"{scratch}/empty"


@pytest.mark.parametrize(
    "job",
    [
        employees.banded_max_salary_job,
        employees.employee_band_write,
        employees.employee_current_upsert,
        employees.latest_salary_text_export,
        records.record_quarantine_split,
        staff.staff_by_department_write,
        staff.staff_department_join_job,
        words.comma_term_count_job,
    ],
)
def test_no_lines_give_no_rows(spark, data_root, empty_dir, job):
    result = job(spark, empty_dir)
    assert result.count() == 0
    assert result.columns == job(spark, f"{data_root}/sf0.001").columns


def test_a_second_upsert_stores_nothing_new(spark, data_root, scratch):
    table = f"{scratch}/upsert-twice"
    first = employees.employee_current_upsert(spark, f"{data_root}/sf0.001", table).collect()
    stored = spark.read.parquet(f"{table}/rows/0").count()
    again = employees.employee_current_upsert(spark, f"{data_root}/sf0.001", table).collect()
    assert sorted(map(str, again)) == sorted(map(str, first))
    assert spark.read.parquet(f"{table}/rows/0").count() == stored


def test_an_error_while_sizing_departments_fails_the_join(spark, data_root, scratch, monkeypatch):
    def broken(table):
        raise RuntimeError("lost")

    monkeypatch.setattr(staff, "broadcast_if_small", broken)
    out = f"{scratch}/staff-join-error"
    with pytest.raises(RuntimeError, match="lost"):
        staff.run_staff_department_join(spark, f"{data_root}/sf0.001", out)
    files = spark._jvm.org.apache.hadoop.fs.Path(out).getFileSystem(spark._jsc.hadoopConfiguration())
    assert not files.exists(spark._jvm.org.apache.hadoop.fs.Path(out))


def test_a_missing_departments_file_is_counted(spark, data_root, scratch):
    folder = f"{scratch}/no-departments"
    read_table(spark, f"{data_root}/sf0.001", "staff_lines").write.parquet(f"{folder}/staff_lines.parquet")
    read_table(spark, f"{data_root}/sf0.001", "cache_lines").where(F.col("path") != DEPARTMENTS_PATH).write.parquet(f"{folder}/cache_lines.parquet")
    counters = staff.run_staff_department_join(spark, folder).counters
    assert counters["FILE_NOT_FOUND"] == 1 and counters["FILE_EXISTS"] == 0


def test_match_counts_need_no_sort(spark, capsys):
    match_vs_rest(spark.createDataFrame([("f",), ("m",), (None,)], "gender string"), "gender", "f").explain()
    first = capsys.readouterr().out.rsplit("Exchange", 1)[1]
    assert "HashAggregate" in first and "Sort" not in first


def test_a_cluster_needs_a_shared_folder(monkeypatch):
    class Context:
        master = "spark://host:7077"

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()

        class conf:
            @staticmethod
            def get(key, default=None):
                return default

    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_root(Session())
