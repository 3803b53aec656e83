"""Similarity join: classes and sizes against all pairs, links at the very limit, large groups in blocks, odd rows."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest

from recordflow.llm import jaccard
from recordflow.llm.jaccard import near_duplicates, set_parts, size_classes
from tests.llm.odd_rows import odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_set(text: str | None, size: int) -> frozenset:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if len(words) < size:
        return frozenset([tuple(words)] if words else [])
    return frozenset(tuple(words[i : i + size]) for i in range(len(words) - size + 1))


def plain_classes(rows: list[tuple[int, str | None]], size: int, least: int) -> dict[int, tuple[int, int]]:
    sets = {i: plain_set(t, size) for i, t in rows}
    ids, root = sorted(sets), {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in ids:
            for b in ids:
                if a < b and root[a] != root[b] and sets[a] and 100 * len(sets[a] & sets[b]) >= least * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
                    changed = True
    return {i: (len(sets[i]), root[i]) for i in ids}


def edited(text: str, edits: int, rng: random.Random) -> str:
    words = text.split()
    for _ in range(edits):
        at = rng.randrange(len(words))
        words[at : at + rng.randint(0, 1)] = [f"w{rng.randrange(10**6)}"]
    return " ".join(words)


@pytest.mark.parametrize(("size", "least", "block"), [(3, 90, 1024), (5, 80, 7)])
def test_classes_equal_comparing_all_pairs(spark, monkeypatch, size, least, block):
    monkeypatch.setattr(jaccard, "BLOCK_SETS", block)
    rng = random.Random(size)
    rows: list[tuple[int, str | None]] = [(900, None), (901, ""), (902, "one"), (903, "ONE"), (904, "a b"), (905, "a b c d e f g h i j k l"), (906, "b c d e f g h i j k l")]
    for family in range(12):
        base = " ".join(f"x{rng.randrange(3000)}" for _ in range(rng.choice([9, 12, 30, 90, 300])))
        rows += [(family * 40 + k, edited(base, rng.randint(0, max(1, len(base.split()) // 30)), rng)) for k in range(18)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), words=size, least=least).collect()
    assert {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in got} == plain_classes(rows, size, least)


def test_linked_sets_share_as_many_parts_as_promised():
    rng = np.random.default_rng(5)
    for least in (90, 80):
        for n in [*range(4, 60), 300, 1111]:
            most = n * (100 - least) // 100
            one = rng.integers(0, 1 << 63, n).astype(np.uint64) * np.uint64(2)
            other = np.concatenate([one[most // 2 :], rng.integers(0, 1 << 63, most // 2).astype(np.uint64)])[: n - most % 2]
            common = len(np.intersect1d(one, other))
            if 100 * common < least * (len(one) + len(other) - common):
                continue
            sizes = np.array([len(one), len(other)])
            parts, of, rules = set_parts(np.concatenate([one, other]), np.repeat([0, 1], sizes), sizes, least)
            shared = np.isin(parts, np.intersect1d(parts[of == 0], parts[of == 1]))
            classes = [(shared & (of == d) & (rules % 2 == up), d) for d in (0, 1) for up in (0, 1)]
            assert set(one) == set(other) or all(any(m.sum() > rules[m].max(initial=0) // 2 for m, of_ in classes if of_ == d) for d in (0, 1))
        lows, _ = size_classes(10**5, least)
        sizes = np.arange(1, 10**5)
        kind = np.searchsorted(lows, sizes, side="right")
        partner = np.searchsorted(lows, sizes * 100 // least, side="right")
        assert (partner - kind <= 1).all()


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    found = near_duplicates(docs).collect()
    assert len(found) == docs.count()
    classes = {r["doc_id"]: r["component_id"] for r in found if r["doc_id"] is not None}
    assert classes[5] == classes[6] == classes[7] == 5 and classes[1] == 1 and classes[2] == 2
    assert near_duplicates(docs.limit(0)).count() == 0
