"""Pseudonyms: the same in both feeds, keyed, and in the old places; one text file per feed and day.  All people and secrets are made up."""

from __future__ import annotations

import glob
import hashlib
import hmac
import os

import pytest
from pyspark.sql import functions as F

from recordflow.plans import landing

SCHEMA = "path string, line_no long, line string, arrived_at timestamp"
EMP = [
    ("/landing/emp/dt=2026-01-01/a.csv", 1, "id,name,age,gender,salary\r"),
    ("/landing/emp/dt=2026-01-01/a.csv", 2, "7,Ann,30,f,5\r"),
    ("/landing/emp/dt=2026-01-01/a.csv", 3, ""),
    ("/landing/emp/dt=2026-01-01/b.tsv", 1, "7\tBob\t31\tm\t6\textra"),
    ("/landing/emp/dt=2026-01-01/b.tsv", 2, "8"),
    ("/landing/emp/dt=2026-01-01/b.tsv", 3, "\t"),
]
STAFF = [("/landing/staff/dt=2026-01-02/s.tsv", 1, "7\tAnn\tclerk"), ("/landing/staff/dt=2026-01-02/s.tsv", 2, "Ann\t7\t")]


@pytest.fixture(scope="module")
def feeds(spark, scratch) -> str:
    folder = f"{scratch}/feeds"
    for name, rows in (("emp_lines", EMP), ("staff_lines", STAFF)):
        spark.createDataFrame([(*r, None) for r in rows], SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    return folder


def keyed(secret: bytes, kind: str, value: str) -> str:
    return "x" + hmac.new(secret, f"{kind}:{value}".encode(), hashlib.sha256).hexdigest()[:32]


@pytest.mark.parametrize("secret", [b"s", b"long" * 40])
def test_pseudonyms(spark, scratch, feeds, secret):
    out = f"{scratch}/pseudonyms-{len(secret)}"
    found = {(r["path"][-5:], r["line_no"]): (r["id"], r["name"], r["rest"]) for r in landing.pseudonymised_feeds(spark, feeds, secret, out).collect()}
    of_id, of_name = (lambda v, kind=kind: keyed(secret, kind, v) for kind in ("id", "name"))
    assert found == {
        ("a.csv", 1): ("id", "name", "age,gender,salary"),
        ("a.csv", 2): (of_id("7"), of_name("Ann"), "30,f,5"),
        ("a.csv", 3): ("", None, None),
        ("b.tsv", 1): (of_id("7"), of_name("Bob"), "31\tm\t6\textra"),
        ("b.tsv", 2): (of_id("8"), None, None),
        ("b.tsv", 3): ("", "", None),
        ("s.tsv", 1): (of_id("7"), of_name("Ann"), "clerk"),
        ("s.tsv", 2): (of_id("Ann"), of_name("7"), ""),
    }
    (file,) = glob.glob(f"{out}/feed=emp/dt=2026-01-01/file=a.csv/part-*")
    with open(file, newline="") as lines:
        assert lines.read() == f"id,name,age,gender,salary\n{of_id('7')},{of_name('Ann')},30,f,5\n\n"
    (file,) = glob.glob(f"{out}/feed=emp/dt=2026-01-01/file=b.tsv/part-*")
    with open(file, newline="") as lines:
        assert lines.read() == f"{of_id('7')}\t{of_name('Bob')}\t31\tm\t6\textra\n{of_id('8')}\n\t\n"


def test_a_secret_is_needed(spark, feeds):
    with pytest.raises(ValueError, match="secret"):
        landing.pseudonymised_feeds(spark, feeds, b"")


def test_one_file_per_feed_day_and_ending(spark, data_root, scratch):
    out = f"{scratch}/daily"
    rows = landing.daily_landing_files(spark, f"{data_root}/sf0.001", out)
    groups = rows.select("feed", "day", "ending").distinct().count()
    assert len(glob.glob(f"{out}/*/*/*/part-*")) == groups > 10
    with pytest.raises(Exception, match="PATH_ALREADY_EXISTS"):
        landing.daily_landing_files(spark, f"{data_root}/sf0.001", out)
    assert os.path.exists(f"{out}/_SUCCESS")


def test_daily_files_read_the_lines_once_per_step(spark, scratch, monkeypatch):
    """One pass for the fingerprints, one each for the copies and their originals, one to write; nulls, blank and repeated rows stay."""
    day = "/landing/emp/dt=2026-01-01"
    rows = {
        "emp_lines": [
            (f"{day}/a.csv", 1, "one"),
            (f"{day}/a.csv", 2, None),
            (f"{day}/b.csv", 1, "one"),
            (f"{day}/b.csv", 2, None),
            (f"{day}/c.csv", 1, "twice\r"),
            (f"{day}/c.csv", 1, "twice\r"),
            (f"{day}/d.csv", 1, ""),
            (None, 1, "nowhere"),
        ],
        "staff_lines": [("/landing/staff/dt=2026-01-01/a.csv", 1, "one"), ("/landing/staff/dt=2026-01-01/a.csv", 2, None)],
    }
    folder = f"{scratch}/once"
    for name in landing.FEED_TABLES:
        spark.createDataFrame([(*r, None) for r in rows.get(name, [])], SCHEMA).write.parquet(f"{folder}/{name}.parquet")
    read = spark.sparkContext.accumulator(0)

    def seen(line):
        read.add(1)
        return line

    tables = landing.read_lines
    monkeypatch.setattr(landing, "read_lines", lambda *a: tables(*a).withColumn("line", F.udf(seen, "string")("line")))
    found = sorted((r["feed"], str(r["day"]), r["ending"], r["line_no"], r["line"]) for r in landing.daily_landing_files(spark, folder).collect())
    emp = ["one", "", "twice\r", "twice\r", ""]
    assert found == [("emp", "2026-01-01", "csv", i, line) for i, line in enumerate(emp, 1)] + [
        ("staff", "2026-01-01", "csv", i, line) for i, line in enumerate(["one", ""], 1)
    ]
    assert 0 < read.value <= 4 * sum(map(len, rows.values()))
