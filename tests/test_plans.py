"""Physical plans: side tables are broadcast, extremes keep one row per task,
scans read only the columns used, and no Python runs per row."""

from __future__ import annotations

import pytest

from recordflow.plans import employees, probes, staff, words


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query", [staff.department_headcount, probes.allowlist_hits_per_name, probes.pair_value_mismatches]
)
def test_side_tables_are_broadcast(spark, small, query):
    text = plan(query(spark, small))
    assert "BroadcastHashJoin" in text or "BroadcastExchange" in text
    assert "SortMergeJoin" not in text


def test_global_extreme_keeps_one_row_per_task(spark, small):
    assert "TakeOrderedAndProject" in plan(employees.highest_female_salary(spark, small))


def test_word_counts_combine_before_the_shuffle(spark, small):
    text = plan(words.word_count_per_file(spark, small))
    assert text.count("HashAggregate") >= 2


def test_scans_read_only_needed_columns(spark, small):
    text = plan(employees.drop_malformed_employees(spark, small))
    assert "ReadSchema: struct<path:string,line_no:bigint,line:string>" in text


@pytest.mark.parametrize(
    "query",
    [words.top_words, employees.latest_salary_per_name, employees.top_earner_per_band_gender, staff.department_headcount],
)
def test_no_python_evaluation(spark, small, query):
    text = plan(query(spark, small))
    assert "EvalPython" not in text and "PythonUDF" not in text


@pytest.mark.parametrize(
    "query",
    [
        employees.top_earner_per_band_gender,
        employees.employee_parse_report_per_file,
        probes.sidecar_pair_match_job,
        probes.allowlist_hits_per_name,
        staff.staff_parse_report_per_file,
    ],
)
def test_each_line_is_split_once(spark, small, query):
    text = plan(query(spark, small))
    # The broadcast side table is printed after the large table's branch and is split on its own.
    large_branch = text.split("BroadcastExchange")[0]
    assert large_branch.count("split(") == 1


def test_heavy_words_read_the_text_once(spark, small):
    df = words.approx_heavy_words(spark, small)
    df.collect()
    final = plan(df)
    # One scan feeds words and total, and no word is sent to a task of its own.
    assert final.split("== Initial Plan ==")[0].count("Scan parquet") == 1
    assert "hashpartitioning" not in final
