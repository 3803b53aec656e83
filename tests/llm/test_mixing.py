"""Source mixing: targets and quotas against step-by-step versions, totals near their targets, odd rows."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from recordflow.llm.mixing import apportioned, mix_sources, with_targets
from tests.llm.odd_rows import odd_documents


def plain_targets(sizes: dict[str | None, int], weights=(1, 2, 3), ceiling=3) -> dict[str | None, float]:
    """Shares by weight; whatever lies above a limit is shared again until none is above."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, left, open_ = dict.fromkeys(names, 0.0), float(sum(sizes.values())), set(names)
    while left > 1e-9 and open_:
        unit = left / sum(weight[s] for s in open_)
        for s in open_:
            target[s] += unit * weight[s]
        left = sum(max(0.0, target[s] - ceiling * sizes[s]) for s in open_)
        full = {s for s in open_ if target[s] >= ceiling * sizes[s]}
        for s in full:
            target[s] = float(ceiling * sizes[s])
        open_ -= full
    return target


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 3, None: 50}, {"x": 7}, {"a": 1, "b": 1, "c": 5000}, {"a": 0, "b": 9}])
def test_targets_equal_repeated_sharing(spark, sizes):
    rows = with_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long")).collect()
    assert {r["source"]: pytest.approx(r["target"]) for r in rows} == plain_targets(sizes)


@pytest.mark.parametrize("seats", [0, 1, 7, 100])
def test_quotas_equal_handing_out_seats_one_by_one(spark, seats):
    votes = {"a": 53.0, "b": 24.0, "c": 23.0, "d": 0.5, "e": 0.0}
    heap, won = [(-v, name) for name, v in votes.items() if v], defaultdict(int)
    heapq.heapify(heap)
    for _ in range(seats):
        _, name = heapq.heappop(heap)
        won[name] += 1
        heapq.heappush(heap, (-votes[name] / (2 * won[name] + 1), name))
    claims = spark.createDataFrame([(n, v, seats, 10**6) for n, v in votes.items()], "name string, votes double, seats long, most long")
    got = apportioned(claims, "votes", "seats", "most", [], ["name"], "quota").collect()
    assert {r["name"]: r["quota"] for r in got} == {n: won[n] for n in votes}


def test_taken_words_come_near_targets_and_reruns_agree(spark):
    rows = [(i, None if i % 7 == 0 else f"s{min(i % 11, 5)}", (i * i) % 397) for i in range(6000)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    mix = mix_sources(docs, shard_words=20000)
    found = mix.collect()
    assert len(found) == len(rows)
    assert all(0 <= r["taken"] <= 3 * r["size"] for r in found)
    for r in mix.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target"), F.sum(F.col("copies") * F.col("size")).alias("whole")).collect():
        assert r["taken"] == pytest.approx(r["target"], rel=0.01)
        assert r["whole"] == pytest.approx(r["target"], rel=0.05)
    again = mix_sources(docs.repartition(5, "size"), shard_words=20000).collect()
    assert sorted(map(str, again)) == sorted(map(str, found))


def test_whole_documents_miss_a_target_by_less_than_one(spark):
    sizes = {"few": [700, 0, 900, 800], "long": [30000] + [40] * 5000, "many": [i % 90 for i in range(3000)], "one": [400000], "other": [90000]}
    rows = [(10000 * k + i, s, n) for k, (s, many) in enumerate(sizes.items()) for i, n in enumerate(many)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long")
    for seed in range(3):
        mix = mix_sources(docs, shard_words=20000, seed=seed)
        whole = mix.groupBy("source").agg(F.sum(F.col("copies") * F.col("size")).alias("whole"), F.first("target").alias("target"), F.max("copies").alias("most"))
        for r in whole.collect():
            assert r["whole"] > 0 and r["most"] <= 3
            assert abs(r["whole"] - r["target"]) < max(sizes[r["source"]])


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark).withColumn("size", F.coalesce(F.length("text"), F.lit(0)).cast("long")).withColumn("target", F.lit("clash"))
    assert mix_sources(docs).count() == docs.count()
    assert mix_sources(docs.limit(0)).count() == 0
