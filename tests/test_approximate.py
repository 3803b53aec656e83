"""Estimating queries stay within their stated error of the exact answer."""

from __future__ import annotations

import pytest

from recordflow.plans import employees, words
from recordflow.plans.sql import EMPLOYEES_CTE, WHITESPACE_TOKENS_SQL, band_sql
from tests.oracle import duckdb_rows

TOKENS = f"SELECT unnest({WHITESPACE_TOKENS_SQL}) AS word FROM text_lines"


@pytest.fixture(scope="module")
def data_dir(data_root):
    return f"{data_root}/sf0.01"


def test_distinct_words_within_five_percent(spark, data_dir):
    row = words.approx_distinct_words(spark, data_dir).collect()
    _, [(distinct, tokens)] = duckdb_rows(data_dir, f"SELECT count(DISTINCT word), count(*) FROM ({TOKENS})")
    assert len(row) == 1
    assert row[0]["tokens"] == tokens
    assert abs(row[0]["distinct_words"] - distinct) <= 0.05 * distinct


def test_heavy_words_are_complete_and_close(spark, data_dir):
    got = {r["word"]: r["n"] for r in words.approx_heavy_words(spark, data_dir).collect()}
    _, counts = duckdb_rows(data_dir, f"SELECT word, count(*) FROM ({TOKENS}) GROUP BY word")
    total = sum(n for _, n in counts)
    exact = dict(counts)
    assert {w for w, n in counts if n >= 0.001 * total} <= set(got)
    assert all(exact[w] >= 0.0005 * total for w in got)
    assert all(abs(got[w] - exact[w]) <= 0.0001 * total for w in got)


def test_salary_quantile_ranks_within_one_percent(spark, data_dir):
    got = employees.approx_salary_quantiles_per_band_gender(spark, data_dir).collect()
    _, rows = duckdb_rows(
        data_dir, f"WITH {EMPLOYEES_CTE} SELECT {band_sql('age')}, gender, list(salary) FROM employees GROUP BY 1, 2"
    )
    groups = {(b, g): sorted(s) for b, g, s in rows}
    assert len(got) == len(groups)
    for r in got:
        salaries = groups[(r["band"], r["gender"])]
        n = len(salaries)
        assert r["n"] == n
        for q, value in ((0.5, r["p50"]), (0.9, r["p90"])):
            below = sum(s < value for s in salaries)
            at_or_below = sum(s <= value for s in salaries)
            assert below - 0.01 * n <= q * n <= at_or_below + 0.01 * n


def test_distinct_ids_per_band_within_five_percent(spark, data_dir):
    got = {r["band"]: (r["lines"], r["distinct_ids"]) for r in employees.approx_distinct_employee_ids(spark, data_dir).collect()}
    _, rows = duckdb_rows(
        data_dir, f"WITH {EMPLOYEES_CTE} SELECT {band_sql('age')}, count(*), count(DISTINCT id) FROM employees GROUP BY 1"
    )
    assert set(got) == {b for b, _, _ in rows}
    for band, lines, distinct in rows:
        assert got[band][0] == lines
        assert abs(got[band][1] - distinct) <= 0.05 * distinct
