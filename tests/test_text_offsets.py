"""Byte offsets of lines in plain files, with huge lines, whatever the read splits."""

from __future__ import annotations

import os
import random

import pytest

from recordflow.sources.text_offsets import _scan, read_text_offsets

LIMIT = 100


def plain_lines(folder: str) -> list[tuple[str, int, str]]:
    found = []
    for top, _, names in os.walk(folder):
        for name in names:
            data, offset = open(os.path.join(top, name), "rb").read(), 0
            for line in data.split(b"\n")[: None if data and not data.endswith(b"\n") else -1]:
                text = line.removesuffix(b"\r")
                if len(text) < LIMIT:
                    found.append((os.path.join(top, name).removeprefix(folder), offset, text.decode()))
                offset += len(line) + 1
    return sorted(found)


@pytest.fixture()
def small_blocks(spark):
    """Local files in blocks of 512 bytes, so that every file is read in many splits."""
    settings = spark.sparkContext._jsc.hadoopConfiguration()
    changed = {"fs.local.block.size": "512", "fs.file.impl.disable.cache": "true"}
    for name, value in changed.items():
        settings.set(name, value)
    yield
    for name in changed:
        settings.unset(name)


@pytest.fixture(scope="module")
def folder(scratch) -> str:
    rng = random.Random(8)
    top = f"{scratch}/offset files, plain"
    os.makedirs(f"{top}/a b")
    line = lambda n: "".join(rng.choice("abé日🙂 \r\t") for _ in range(n))
    for i, name in enumerate(["one.txt", "a b/c+d%20é.txt", "a b/big"]):
        lines = [line(rng.choice([0, 1, 5, 30, 60, 2000 if i else 20])) + rng.choice(["", "\r"]) for _ in range(150)]
        with open(f"{top}/{name}", "wb") as file:
            file.write("\n".join(lines).encode() + (b"" if i == 1 else b"\n"))
    # A long line that ends just behind the end of a split, one that ends with it, and one over several splits.
    for name, long in (("tail", 512 - 6 + 10), ("even", 512 - 6 - 1), ("wide", 5 * 512 + 3)):
        with open(f"{top}/{name}", "wb") as file:
            file.write(b"first\n" + b"x" * long + b"\nafter\n" + b"y" * 700 + b"\nlast")
    for name, data in (("empty", b""), ("blank", b"\n\r\n\n")):
        with open(f"{top}/{name}", "wb") as file:
            file.write(data)
    return top


@pytest.mark.parametrize("split_bytes", [0, 700, 1024, 1 << 30])
def test_offsets_do_not_depend_on_splits(spark, small_blocks, folder, split_bytes):
    found = read_text_offsets(spark, folder, LIMIT, split_bytes)
    assert sorted(tuple(r) for r in found.collect()) == plain_lines(folder)


def test_tails_of_skipped_lines_are_told_apart(spark, small_blocks, folder):
    """The reader returns the tail of `/tail` as a line, and the line of `/even` in the same place is real."""
    unsure = {(r["path"], r["offset"], r["line"]) for r in _scan(spark, folder, LIMIT, 0).where("unsure").collect()}
    assert {("/tail", 512, "x" * 10), ("/even", 512, "after")} <= unsure


def test_a_huge_line_is_skipped(spark, scratch):
    top = f"{scratch}/huge"
    os.makedirs(top)
    with open(f"{top}/file", "wb") as file:
        file.write(b"before\n")
        for _ in range(300):
            file.write(b"x" * (1 << 20))
        file.write(b"\nafter\n")
    assert sorted(tuple(r) for r in read_text_offsets(spark, top, LIMIT).collect()) == [("/file", 0, "before"), ("/file", 7 + (300 << 20) + 1, "after")]


def test_a_folder_without_files(spark, scratch):
    os.makedirs(f"{scratch}/nothing")
    assert read_text_offsets(spark, f"{scratch}/nothing", LIMIT).count() == 0
