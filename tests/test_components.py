"""Connected keys against a plain search, with long chains and a value that all keys share."""

from __future__ import annotations

import random

from recordflow.operators.components import smallest_connected


def plain(pairs: list[tuple[int, str]]) -> dict[int, int]:
    root = {k: k for k, _ in pairs}
    changed = True
    while changed:
        changed, low = False, {}
        for key, value in pairs:
            low[value] = min(low.get(value, key), root[key])
        for key, value in pairs:
            if low[value] < root[key]:
                root[key], changed = low[value], True
    return root


def test_chains_and_shared_values(spark):
    rng = random.Random(4)
    order = rng.sample(range(1000, 1200), 200)
    chain = [(k, f"c{i + j}") for i, k in enumerate(order) for j in (0, 1)]
    hub = [(k, "hub") for k in range(300)]
    loose = [(rng.randrange(2000, 2200), f"r{rng.randrange(150)}") for _ in range(200)]
    pairs = chain + hub + loose + loose[:20]
    found = smallest_connected(spark.createDataFrame(pairs, "k int, v string"), "k", "v").collect()
    assert {r["k"]: r["smallest"] for r in found} == plain(pairs) and len(found) == len(plain(pairs))


def test_no_pairs(spark):
    assert smallest_connected(spark.createDataFrame([], "k int, v string"), "k", "v").count() == 0
