"""Plain text files read back line by line, however they are split."""

from __future__ import annotations

import tempfile
from pathlib import Path

import pytest

from recordflow.operators import word_counts
from recordflow.sources.text_folder import read_text_folder

FILES = {
    "/a/dt=2026-01-01/one + 100% file.txt": "first\r\n\n\x0bthird é\x0c\nlast",
    "/a/two.txt": "".join(f"{i} наука 日本\n" for i in range(3000)),
    "/three.txt": "\n\n",
    "/empty.txt": "",
}


@pytest.fixture
def folder(scratch) -> str:
    root = tempfile.mkdtemp(dir=scratch)
    for name, text in FILES.items():
        file = Path(root + name)
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(text.encode())
    return root


@pytest.mark.parametrize("split_bytes", ["128m", "1000"])
def test_lines_keep_their_places(spark, folder, split_bytes):
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", split_bytes)
    try:
        rows = {tuple(r) for r in read_text_folder(spark, folder).collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    lines = {name: text.removesuffix("\n").split("\n") if text else [] for name, text in FILES.items()}
    assert rows == {(name, i, line) for name, found in lines.items() for i, line in enumerate(found, 1)}


def test_words_of_plain_files(spark, folder):
    counts = {r["word"]: r["n"] for r in word_counts(read_text_folder(spark, folder)).collect()}
    assert counts["наука"] == 3000 and counts["first"] == 1


def test_line_counts_of_splits_are_worked_out_once(spark, folder):
    plan = read_text_folder(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("FileScan parquet") == 1
