"""What the writing jobs put on disk: text layout, order, folders, and refusal
to write into an existing folder."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from recordflow.plans import employees, records, staff, words
from recordflow.operators import write_text


def out_dir() -> str:
    return os.path.join(tempfile.mkdtemp(prefix="run-", dir="/tmp"), "out")


def text_lines(folder: str) -> list[str]:
    lines = []
    for part in sorted(glob.glob(os.path.join(folder, "part-*"))):
        with open(part, encoding="utf-8", newline="") as fh:
            lines.extend(fh.read().split("\n")[:-1])
    return lines


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_word_count_text_is_sorted_by_utf8_bytes(spark, small):
    target = out_dir()
    rows = words.word_count_job(spark, small, target).collect()
    lines = text_lines(target)
    assert len(lines) == len(rows)
    keys = [line.rsplit("\t", 1)[0] for line in lines]
    assert keys == sorted(keys, key=lambda k: k.encode("utf-8"))
    assert all(int(line.rsplit("\t", 1)[1]) >= 1 for line in lines)


def test_jobs_refuse_an_existing_output_folder(spark, small):
    target = out_dir()
    os.makedirs(target)
    with pytest.raises(Exception, match="already exists"):
        records.good_bad_count_job(spark, small, target)
    assert os.listdir(target) == []


def test_nulls_are_written_as_empty_fields(spark):
    target = out_dir()
    df = spark.createDataFrame([("a", None, "c")], "x string, y string, z string")
    write_text(df, target, ["x", "y", "z"])
    assert text_lines(target) == ["a\t\tc"]


def test_band_folders_are_sorted_by_gender(spark, small):
    target = out_dir()
    employees.banded_max_salary_job(spark, small, target).collect()
    folders = sorted(os.path.basename(p) for p in glob.glob(os.path.join(target, "band=*")))
    assert folders and set(folders) <= {"band=0", "band=1", "band=2"}
    for folder in folders:
        genders = [line.rsplit("\t", 1)[0] for line in text_lines(os.path.join(target, folder))]
        assert genders == sorted(genders, key=lambda g: g.encode("utf-8"))


def test_employee_band_folders_are_sorted_by_name(spark, small):
    target = out_dir()
    employees.employee_band_write(spark, small, target).collect()
    for folder in glob.glob(os.path.join(target, "band=*")):
        names = [line.split("\t")[1] for line in text_lines(folder)]
        assert names == sorted(names, key=lambda n: n.encode("utf-8"))


def test_age_sorted_text_follows_positions(spark, small):
    target = out_dir()
    rows = employees.age_sorted_employees(spark, small, target).collect()
    lines = text_lines(target)
    assert len(lines) == len(rows)
    ages = [r["age"] for r in sorted(rows, key=lambda r: r["position"])]
    assert ages == sorted(ages)


def test_staff_join_counts_every_line_read(spark, small):
    run = staff.run_staff_department_join(spark, small, out_dir())
    total = spark.read.parquet(f"{small}/staff_lines.parquet").count()
    assert run.counters == {"RECORD_COUNT": total, "FILE_EXISTS": 1, "FILE_NOT_FOUND": 0, "SOME_OTHER_ERROR": 0}


def test_strict_scan_fails_naming_a_malformed_line(spark, small):
    with pytest.raises(Exception, match=r"malformed employee line at /\S+:\d+"):
        employees.scan_employees_strict(spark, small).collect()


def test_strict_scan_returns_rows_of_clean_input(spark):
    from recordflow.operators import strict_employee_rows

    # Employee lines made up for the test.
    df = spark.createDataFrame(
        [("/a.csv", 1, "1,Ann,34,f,5000\r"), ("/a.csv", 2, ""), ("/b.tsv", 1, "2\tBo\t20\tm\t7")],
        "path string, line_no bigint, line string",
    )
    assert sorted(tuple(r) for r in strict_employee_rows(df).collect()) == [
        ("/a.csv", 1, "1", "Ann", 34, "f", 5000),
        ("/b.tsv", 1, "2", "Bo", 20, "m", 7),
    ]


@pytest.mark.parametrize("line", ["1\tz,Ann,30,f,5", "1,Ann,30,f\t,5"])
def test_rows_that_tab_separated_text_cannot_hold_are_refused(spark, scratch, line):
    """The lines are made up; in a comma file a tab may stand inside a field."""
    folder, target = f"{scratch}/tabs-{line.index(chr(9))}", out_dir()
    lines = [("/e/ok.csv", 1, "7,Bo\tb,31,m,6", None), ("/e/bad.csv", 4, line, None), ("/e/ok.tsv", 1, "8\tCy\t20\tf\t7", None)]
    spark.createDataFrame(lines, "path string, line_no long, line string, arrived_at timestamp").write.parquet(f"{folder}/emp_lines.parquet")
    with pytest.raises(ValueError, match="/e/bad.csv:4"):
        employees.employee_band_write(spark, folder, target)
    assert not os.path.exists(target)


def test_a_name_may_hold_tabs(spark, scratch):
    folder = f"{scratch}/tab-in-name"
    lines = [("/e/ok.csv", 1, "7,Bo\tb,31,m,6", None)]
    spark.createDataFrame(lines, "path string, line_no long, line string, arrived_at timestamp").write.parquet(f"{folder}/emp_lines.parquet")
    assert [tuple(r) for r in employees.employee_band_write(spark, folder, out_dir()).collect()] == [(2, "7", "Bo\tb", 31, "m", 6)]
