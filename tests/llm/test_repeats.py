"""Repeated substrings: removed bytes against a plain search, the column-wise sort against comparing all, odd rows."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest

from recordflow.llm import repeats
from recordflow.llm.repeats import repeated_starts, without_repeats
from tests.llm.odd_rows import odd_documents


def plain_kept(texts: list[str | None], length: int) -> list[tuple[bytes, int]]:
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + length] for r in raw for i in range(len(r) - length + 1))
    out = []
    for r in raw:
        gone = np.zeros(len(r) + 1, dtype=bool)
        for i in range(len(r) - length + 1):
            if seen[r[i : i + length]] > 1:
                gone[i : i + length] = True
        out.append((bytes(b for b, g in zip(r, gone) if not g), int((np.diff(np.pad(gone, 1).astype(int)) == 1).sum())))
    return out


def test_column_sort_equals_comparing_all():
    rng = np.random.default_rng(4)
    for n in (1, 2, 40):
        columns = rng.integers(1, 3, (14, n)).astype(np.uint16)
        for i in range(n):
            columns[: rng.integers(0, 4), i] = 0
            columns[14 - rng.integers(0, 4) :, i] = 0
        found = repeated_starts(columns, 8)
        for c in range(7):
            for i in range(n):
                own = columns[c : c + 8, i]
                want = own.all() and any((columns[c : c + 8, j] == own).all() for j in range(n) if j != i)
                assert found[c, i] == want


@pytest.mark.parametrize("together", [5, 1 << 15])
def test_kept_bytes_equal_a_plain_search(spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "SORTED_STRINGS", together)
    rng = random.Random(together)
    word = lambda: rng.choice(["né", "日本", "a", "the", "mill", "river", f"{rng.randrange(10**5)}"])
    passages = [" ".join(word() for _ in range(rng.choice([30, 45, 60, 200]))) for _ in range(12)]
    texts: list[str | None] = [None, "", "é" * 99, "é" * 100, "é" * 101, "x" * 199, "x" * 200, "ab" * 300]
    for _ in range(60):
        parts = [" ".join(word() for _ in range(rng.randrange(1, 90)))]
        for _ in range(rng.randrange(3)):
            passage = rng.choice(passages)
            cut = rng.randrange(0, 40)
            parts += [passage[cut:], " ".join(word() for _ in range(rng.randrange(0, 40)))]
        texts.append("".join(parts))
    texts += texts[10:14]
    found = without_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)).collect()
    got = {r["doc_id"]: (bytes(r["kept"]), len(r["spans"])) for r in found}
    assert [got[i] for i in range(len(texts))] == plain_kept(texts, 200)


def test_odd_rows_and_empty_table(spark):
    docs = odd_documents(spark)
    rows = without_repeats(docs).collect()
    assert sorted((bytes(r["kept"]), len(r["spans"])) for r in rows) == sorted(plain_kept([r["text"] for r in docs.collect()], 200))
    assert without_repeats(docs.limit(0)).count() == 0
