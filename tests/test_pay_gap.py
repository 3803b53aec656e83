"""The adjusted pay gap against a regression over all people at once."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from recordflow.plans.payroll import adjusted_pay_gap, people_with_jobs


def line_tables(spark, folder: str, employees: list[str], staff: list[str]) -> str:
    for name, lines in (("emp_lines", employees), ("staff_lines", staff)):
        rows = [("/landing/x/dt=2026-01-01/a.csv", i, line, None) for i, line in enumerate(lines, 1)]
        spark.createDataFrame(rows, "path string, line_no long, line string, arrived_at timestamp").write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("table_set", ["sf0.01", "odd"])
def test_gap_equals_full_regression(spark, data_root, table_set):
    people = people_with_jobs(spark, f"{data_root}/{table_set}").toPandas()
    pay, woman = np.log(people["salary"]), people["gender"] == "f"
    factors = np.column_stack([woman, people["age"], pd.get_dummies(people["title"]), pd.get_dummies(people["grade"])]).astype(float)
    adjusted = np.expm1(np.linalg.lstsq(factors, pay, rcond=None)[0][0])
    found = adjusted_pay_gap(spark, f"{data_root}/{table_set}").first()
    assert found["employees"] == len(people) > 100
    assert found["raw_gap"] == pytest.approx(np.expm1(pay[woman].mean() - pay[~woman].mean()), rel=1e-8)
    assert found["adjusted_gap"] == pytest.approx(adjusted, rel=1e-6)


def test_undetermined_gaps_are_null(spark, scratch):
    # Made-up people: each title has one gender only, so title and gender can't be told apart.
    staff = ["1\tA\tcook\tx\t2020-01-01\tG1\tD1", "2\tB\tclerk\tx\t2020-01-01\tG1\tD1"]
    both = line_tables(spark, f"{scratch}/one-gender-titles", ["1,A,30,f,100", "2,B,40,m,200"], staff)
    assert tuple(adjusted_pay_gap(spark, both).first()) == (2, pytest.approx(-0.5), None)
    nobody = line_tables(spark, f"{scratch}/nobody", [], [])
    assert tuple(adjusted_pay_gap(spark, nobody).first()) == (0, None, None)
