"""The latest-row table: compaction keeps every current row, bounds what a read touches, and survives a stop at any point."""

from __future__ import annotations

import random

import pytest

from recordflow.streaming.upsert import LatestRowTable


def versions(spark, batch: int, keys: int = 40):
    rng = random.Random(batch)
    return spark.createDataFrame([(rng.randrange(keys), f"p{rng.randrange(1000):03}", batch) for _ in range(30)], "k int, path string, n int").dropDuplicates(["k", "path"])


def rows(df) -> list[tuple]:
    return sorted(tuple(r) for r in df.collect())


@pytest.mark.parametrize("order_by", [["path", "n"], ["batch_id"]])
def test_reads_do_not_grow_with_batches(spark, scratch, order_by):
    """With order_by batch_id the last merge of a key wins, otherwise its greatest path."""
    name = order_by[0]
    plain = LatestRowTable(f"{scratch}/plain-{name}", ["k"], ["path", "n"], order_by, compact_every=1000)
    compacted = LatestRowTable(f"{scratch}/compacted-{name}", ["k"], ["path", "n"], order_by, compact_every=2)
    files = []
    for batch in range(8):
        batch_rows = versions(spark, batch).dropDuplicates(["k"]).coalesce(1).cache()
        for table in (plain, compacted):
            table.merge(batch_rows, batch)
        files.append(len(compacted.current(spark).inputFiles()))
        assert rows(compacted.current(spark)) == rows(plain.current(spark))
    assert compacted.generation(spark) == 4 and plain.generation(spark) == 0
    assert max(files[2:5]) >= max(files[5:])
    assert len(plain.current(spark).inputFiles()) > max(files)
    assert compacted.superseded(spark) == [f"{compacted.path}/{i}" for i in range(4)]


class Stopped(Exception):
    pass


@pytest.mark.parametrize("stop_at", ["before the rows", "within the rows", "before the mark"])
def test_a_stop_during_compaction_loses_nothing(spark, scratch, monkeypatch, stop_at):
    table = LatestRowTable(f"{scratch}/stopped-{stop_at.replace(' ', '-')}", ["k"], ["path", "n"], ["path", "n"], compact_every=1000)
    for batch in range(3):
        table.merge(versions(spark, batch), batch)
    want, append = rows(table.current(spark)), LatestRowTable._append

    def stopping(self, found, generation, batch_id):
        if stop_at != "before the rows":
            append(self, found.limit(7) if stop_at == "within the rows" else found, generation, batch_id)
        raise Stopped

    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(LatestRowTable, "_append", stopping)
        table.compact(spark, 2)
    assert table.generation(spark) == 0 and rows(table.current(spark)) == want
    # Merges go on, and a key that was in the half-written generation changes meanwhile.
    newer = spark.createDataFrame([(k, "p999x", 3) for k, _, _ in want], "k int, path string, n int")
    table.merge(newer, 3)
    table.compact(spark, 3)
    assert table.generation(spark) == 1 and rows(table.current(spark)) == rows(newer)


def test_a_replayed_batch_changes_nothing_after_compaction(spark, scratch):
    table = LatestRowTable(f"{scratch}/replayed", ["k"], ["n"], ["batch_id"], compact_every=2)
    for batch in (0, 1, 1, 2, 3, 3):
        table.merge(spark.createDataFrame([(1, batch * 10), (batch, 5)][: 1 + (batch > 1)], "k int, n int"), batch)
    assert rows(table.current(spark)) == [(1, 30), (2, 5), (3, 5)]


def test_generations_are_found_among_many(spark, scratch):
    table = LatestRowTable(f"{scratch}/many", ["k"], ["n"], ["batch_id"], compact_every=1)
    for batch in range(6):
        table.merge(spark.createDataFrame([(1, batch)], "k int, n int").coalesce(1), batch)
        assert table.generation(spark) == batch + 1
    assert rows(table.current(spark)) == [(1, 5)]
