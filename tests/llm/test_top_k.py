"""Top-k search: results against scoring every pair, blocks that are never opened, odd vectors."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from recordflow.llm.top_k import VectorBlocks, exact_top_k


def plain_top(rows: list[tuple], k: int = 5) -> list[tuple]:
    sound = [(n, i, [math.floor(256 * x) for x in v]) for n, (i, v) in enumerate(rows) if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, i, q in sound:
        if i is not None and i % 5 == 0:
            scored = [(-sum(a * b for a, b in zip(q, v)), j is None, j or 0, j) for m, j, v in sound if m != n and len(v) == len(q)]
            out += [(i, rank, j, -s) for rank, (s, _, _, j) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out, key=str)


@pytest.mark.parametrize("sizes", [{}, {"shard_rows": 40, "batch_queries": 9, "block_rows": 4}])
def test_results_equal_scoring_every_pair(spark, sizes):
    rng = np.random.default_rng(2)
    rows = [(i, rng.normal(0, 0.02 if i % 3 else 0.2, 8).tolist()) for i in range(300)]
    rows += [(i, rows[7][1]) for i in range(300, 330)]  # ties
    rows += [(400, None), (405, [1.0, None]), (410, [float("nan")] * 8), (415, [float("inf")] * 8), (420, []), (425, []), (430, [0.5]), (None, rows[3][1]), (435, [3e6, 1e6, 7.0]), (440, [3e6, 1e6, 9.0])]
    rows += [rows[10], rows[10]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>").withColumn("score", F.lit("clash"))
    found = exact_top_k(table, F.col("vec_id") % 5 == 0, **sizes).collect()
    assert sorted(map(tuple, found), key=str) == plain_top(rows)


def test_far_blocks_stay_closed():
    centres = np.repeat(np.eye(16) * 200, 64, axis=0)
    vectors = centres + np.random.default_rng(1).integers(0, 9, centres.shape)
    every = np.arange(len(vectors))
    _, _, opened = VectorBlocks(vectors, 64).top(vectors[::64], every, every, every[::64], 5)
    assert opened == 16


def test_empty_table(spark):
    assert exact_top_k(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.col("vec_id") % 5 == 0).count() == 0
