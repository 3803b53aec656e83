"""Streaming jobs over a landing folder fed by the test, with a stop and restart
between deliveries, compared with a brute-force count.  The lines are made up
for the test."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import datetime

import pytest

from recordflow.sources import LINE_TABLE_SCHEMA
from recordflow.streaming import (
    LatestRowTable,
    current_employee_table,
    current_rows,
    jobs,
    landed_lines,
    read_appended,
    salary_alerts,
    stream_current_employees,
    stream_distinct_tagged,
    stream_salary_alerts,
    stream_word_counts,
    word_count_table,
)

DELIVERIES = [
    [("/t/dt=1/a.txt", 1, "hi there hi\r", None), ("/t/dt=1/a.txt", 2, "", None)],
    [("/t/dt=2/b.txt", 1, "there\tv\x0bt  hi", datetime(2026, 2, 1))],
    [("/t/dt=1/a.txt-resend", 1, "hi there hi\r", datetime(2026, 2, 9))],
]


def folders():
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    return tuple(os.path.join(root, n) for n in ("landing", "out", "checkpoint"))


def deliver(spark, landing, rows):
    spark.createDataFrame(rows, LINE_TABLE_SCHEMA).write.mode("append").parquet(landing)


def test_word_counts_survive_restarts(spark):
    landing, out, checkpoint = folders()
    for rows in DELIVERIES:
        deliver(spark, landing, rows)
        stream_word_counts(landed_lines(spark, landing), out, checkpoint)
    # A run with nothing new changes nothing.
    stream_word_counts(landed_lines(spark, landing), out, checkpoint)
    want = Counter(w for rows in DELIVERIES for _, _, line, _ in rows for w in line.replace("\t", " ").replace("\r", " ").split(" ") if w)
    got = {r["word"]: r["n"] for r in current_rows(spark, word_count_table(out), ["word", "n"]).collect()}
    assert got == dict(want)


def test_tagged_lines_are_emitted_once(spark):
    landing, out, checkpoint = folders()
    batches = [
        [("/r/1.txt", 1, "a,1,b,c", None), ("/r/1.txt", 2, "a,1,b,c", None)],
        [("/r/2.txt", 1, "a,1,b,c\r", datetime(2026, 1, 3)), ("/r/2.txt", 2, "x", datetime(2026, 1, 3))],
    ]
    for rows in batches:
        deliver(spark, landing, rows)
        stream_distinct_tagged(landed_lines(spark, landing), out, checkpoint)
    assert sorted(r["tagged"] for r in read_appended(spark, out).collect()) == ["a,1,b,cgood", "xbad"]


def test_current_employee_ignores_late_older_lines(spark):
    landing, out, checkpoint = folders()
    newer = [("/e/dt=2026-03-01/x.csv", 1, "7,Ann,30,f,900", datetime(2026, 3, 1))]
    older_late = [("/e/dt=2026-01-01/y.csv", 4, "7,Ann,29,f,100", datetime(2026, 3, 20))]
    for rows in (newer, older_late):
        deliver(spark, landing, rows)
        stream_current_employees(landed_lines(spark, landing), out, checkpoint)
    got = [tuple(r) for r in current_rows(spark, current_employee_table(out), ["id", "salary", "path"]).collect()]
    assert got == [("7", 900, "/e/dt=2026-03-01/x.csv")]


def test_replaying_a_merge_does_not_double_it(spark):
    table = LatestRowTable(folders()[1], ["k"], ["n"], ["batch_id"])
    first = spark.createDataFrame([("a", 1), ("b", 2)], "k string, n long")
    table.merge(first, 0)
    table.merge(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    table.merge(spark.createDataFrame([("a", 5)], "k string, n long"), 1)
    assert sorted(tuple(r) for r in table.current(spark).collect()) == [("a", 5), ("b", 2)]


def test_word_counts_over_a_backlog_in_one_file_per_batch(spark):
    landing, out, checkpoint = folders()
    for rows in DELIVERIES:
        deliver(spark, landing, rows)
    # The whole backlog is read in one run, one file per micro-batch.
    stream_word_counts(landed_lines(spark, landing, files_per_trigger=1), out, checkpoint)
    want = Counter(w for rows in DELIVERIES for _, _, line, _ in rows for w in line.replace("\t", " ").replace("\r", " ").split(" ") if w)
    got = {r["word"]: r["n"] for r in current_rows(spark, word_count_table(out), ["word", "n"]).collect()}
    assert got == dict(want)
    # Each delivery holds words, so at least one batch per delivery published counts.
    assert len([p for p in os.listdir(f"{out}/0") if p.startswith("batch_id=")]) >= len(DELIVERIES)


@pytest.mark.parametrize("files_per_trigger", [1, 1000])
def test_salary_alerts_follow_arrival_and_business_order(spark, files_per_trigger):
    """The people are made up.  A late file with an older date raises nothing, and small changes don't either."""
    landing, out, checkpoint = folders()
    arrivals = [
        [("/e/dt=2026-02-01/a.csv", 1, "7,Ann,30,f,1000", None), ("/e/dt=2026-02-01/a.csv", 2, "8,Bo,30,m,-10", None)],
        [("/e/dt=2026-03-01/b.csv", 1, "7,Ann,30,f,1200", datetime(2026, 3, 1)), ("/e/dt=2026-03-01/b.csv", 2, "7,Ann,30,f,1441", datetime(2026, 3, 1))],
        [("/e/dt=2026-01-01/c.csv", 1, "7,Ann,29,f,1", datetime(2026, 3, 20)), ("/e/dt=2026-04-01/d.csv", 1, "8,Bo,30,m,-7", datetime(2026, 4, 1))],
    ]
    for rows in arrivals:
        spark.createDataFrame(rows, LINE_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)  # files land whole
        stream_salary_alerts(landed_lines(spark, landing, files_per_trigger), out, checkpoint)
    got = sorted(tuple(r) for r in salary_alerts(spark, out).collect())
    assert got == [("7", "/e/dt=2026-03-01/b.csv", 2, 1200, 1441), ("8", "/e/dt=2026-04-01/d.csv", 1, -10, -7)]


@pytest.mark.parametrize("stop", ["before the merge", "after the merge"])
def test_salary_alerts_survive_a_stop_within_a_batch(spark, monkeypatch, stop):
    """The people are made up.  The stopped batch runs again; each alert still counts once."""
    landing, out, checkpoint = folders()
    months = [[(f"/e/dt=2026-0{m}-01/a.csv", i, f"{i % 2},Ann,30,f,{m * 1000 + 300 * i}", datetime(2026, m, 1)) for i in range(4)] for m in (1, 2)]
    merge = LatestRowTable.merge

    def stopping(self, rows, batch_id):
        if batch_id == 0 or stop == "after the merge":
            merge(self, rows, batch_id)
        if batch_id == 1:
            raise RuntimeError("stopped")

    for number, rows in enumerate(months):
        spark.createDataFrame(rows, LINE_TABLE_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        if number == 1:
            with monkeypatch.context() as patch, pytest.raises(Exception, match="stopped"):
                patch.setattr(LatestRowTable, "merge", stopping)
                stream_salary_alerts(landed_lines(spark, landing), out, checkpoint)
        stream_salary_alerts(landed_lines(spark, landing), out, checkpoint)
    got = sorted((r.path[6:13], r.line_no, r.old_salary, r.new_salary) for r in salary_alerts(spark, out).collect())
    assert got == [("2026-01", 2, 1000, 1600), ("2026-01", 3, 1300, 1900), ("2026-02", 0, 1600, 2000), ("2026-02", 1, 1900, 2300), ("2026-02", 2, 2000, 2600), ("2026-02", 3, 2300, 2900)]


def test_a_batch_is_kept_before_its_rows_are_compared(spark, monkeypatch):
    """The comparison scans a batch twice at the same time; unless it is kept by then, executors read its files twice.  The people are made up."""
    landing, out, checkpoint = folders()
    deliver(spark, landing, [("/landing/emp/dt=2026-01-01/a.csv", 1, "7,Ann,30,f,100", None), ("/landing/emp/dt=2026-01-02/b.csv", 1, "7,Ann,30,f,200", None)])
    compare, kept = jobs._replaced_salaries, []

    def compared(rows, current):
        kept.append(rows._jdf.queryExecution().withCachedData().cacheBuilder().isCachedColumnBuffersLoaded())
        return compare(rows, current)

    monkeypatch.setattr(jobs, "_replaced_salaries", compared)
    stream_salary_alerts(landed_lines(spark, landing), out, checkpoint)
    assert kept == [True]
    assert [(r.old_salary, r.new_salary) for r in salary_alerts(spark, out).collect()] == [(100, 200)]
