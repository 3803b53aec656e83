"""Word pairs that stand together more often than chance would have it."""

from __future__ import annotations

from collections import Counter
from math import log

import pytest

from recordflow.plans import words

LINES = [None, "", " ", "alone", "new york\r", "new  york", "new york", "old york", "new\u00a0york city", "\x0b \x0b", "a a a", "old town new town"]


def brute_force(lines: list[str | None]) -> dict[tuple[str, str], tuple[int, float]]:
    split = [[w for w in line.replace("\r", " ").split(" ") if w] for line in lines if line]
    counts = Counter(pair for tokens in split for pair in zip(tokens, tokens[1:]))
    t, found = counts.total(), {}
    for (first, second), n in counts.items():
        a, b = sum(m for p, m in counts.items() if p[0] == first), sum(m for p, m in counts.items() if p[1] == second)
        cells = ((n, a * b), (a - n, a * (t - b)), (b - n, (t - a) * b), (t - a - b + n, (t - a) * (t - b)))
        if n * t > a * b:
            found[first, second] = n, 2 * sum(seen * log(seen * t / chance) for seen, chance in cells if seen)
    return found


def test_pairs_and_scores_with_odd_and_repeated_lines(spark):
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    found = {(r["first"], r["second"]): (r["n"], pytest.approx(r["score"])) for r in words.collocations(df).collect()}
    assert found == brute_force(LINES) and ("new\u00a0york", "city") in found
    assert words.collocations(df.limit(0)).count() == 0


def test_words_are_totalled_before_they_are_joined(spark):
    """Totals are needed to measure, to join and to sum up; none of these works them out again."""
    df = spark.createDataFrame([(line,) for line in LINES], "line string")
    assert "HashAggregate" not in words.collocations(df)._jdf.queryExecution().executedPlan().toString()
