"""Runs of repeated words against a plain search, and the text that is left."""

from __future__ import annotations

import random

import numpy as np
import pytest

from recordflow.llm.periodic import runs_of, stretches, with_runs
from tests.llm.odd_rows import SCHEMA, odd_documents


def plain_runs(words: list, shortest: int = 6, exponent: int = 4, longest_period: int | None = None) -> list[tuple[int, int, int]]:
    """Stretches of one period, found by comparing every word with the one a period later; periods in rising order."""
    found: list[tuple[int, int, int]] = []
    for period in range(1, min(len(words) // exponent, longest_period or len(words)) + 1):
        start = 0
        for i in range(len(words) - period + 1):
            if i == len(words) - period or words[i] != words[i + period]:
                length = i - start + period
                smaller = any(a <= start and start + length <= a + n and period % p == 0 for a, n, p in found)
                if length >= max(shortest, exponent * period) and i > start and not smaller:
                    found.append((start, length, period))
                start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.mark.parametrize("exponent", [3, 4, 6])
def test_runs_equal_a_plain_search(exponent):
    rng = random.Random(exponent)
    for _ in range(600):
        letters, words = rng.randint(1, 3), []
        while len(words) < rng.randrange(1, 70):
            words += [rng.randrange(letters) for _ in range(rng.randrange(1, 8))] * rng.choice([1, 1, 2, 4, 7])
        want = plain_runs(words, exponent=exponent)
        assert runs_of(words, 6, exponent) == want
        hashes, docs = np.array(words, dtype=np.uint64) * np.uint64(7919), np.zeros(len(words), dtype=np.int64)
        inside = [(low + a, n, p) for low, high in stretches(hashes, docs, exponent) for a, n, p in runs_of(words[low:high], 6, exponent)]
        assert sorted(inside) == want


def test_odd_rows(spark):
    docs = odd_documents(spark)
    found = with_runs(docs).collect()
    assert len(found) == docs.count() and set(with_runs(docs).columns) == {*docs.columns, "runs", "collapsed"}
    for row in found:
        words = [w.decode() for w in (row["text"] or "").encode().split()]
        want = plain_runs(words, longest_period=100)
        assert [tuple(r) for r in row["runs"]] == want
        assert row["collapsed"] == collapsed(words, want)


def test_runs_do_not_cross_texts(spark):
    docs = spark.createDataFrame([(i, "again and again") for i in range(50)], "doc_id long, text string").coalesce(1)
    assert {(len(r["runs"]), r["collapsed"]) for r in with_runs(docs).collect()} == {(0, "again and again")}


def test_long_text_of_one_word(spark):
    docs = spark.createDataFrame([("no " * 300_000,)], "text string")
    row = with_runs(docs).first()
    assert [tuple(r) for r in row["runs"]] == [(0, 300_000, 1)] and row["collapsed"] == "no"


def test_empty_table(spark):
    assert with_runs(spark.createDataFrame([], SCHEMA)).count() == 0


def test_two_periods_are_no_run(spark):
    with pytest.raises(ValueError, match="three periods"):
        with_runs(odd_documents(spark), exponent=2)
