"""Phrases against a plain count of everything, with groups of several sizes, and odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from recordflow.llm import phrases as mining
from recordflow.llm.phrases import best_phrases, phrase_counts
from tests.llm.odd_rows import odd_documents


def plain_counts(texts: list[str | None]) -> tuple[Counter, int]:
    counts, total = Counter(), 0
    for text in texts:
        lowered = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split("[.,;:!?\n\x0b\x0c\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            total += len(words)
            counts.update(tuple(words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    return counts, total


def plain_phrases(rows: list[tuple[str | None, str | None]], least: int, top: int) -> list[tuple]:
    by_lang, out = defaultdict(list), []
    for text, lang in rows:
        by_lang["und" if lang is None else lang].append(text)
    for lang, texts in by_lang.items():
        counts, total = plain_counts(texts)
        often = [p for p in counts if len(p) > 1 and counts[p] >= least]
        around = Counter()
        for p in often:
            for k in range(2, len(p)):
                for i in range(len(p) - k + 1):
                    around[p[i : i + k]] = max(around[p[i : i + k]], counts[p])
        found = []
        for p in often:
            if 100 * around[p] < 80 * counts[p]:
                score, k = min((2_000_000 * counts[p] // (counts[p[:k]] + counts[p[k:]]), k) for k in range(1, len(p)))
                found.append((-score, -counts[p], " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, total, -score))
    return sorted(out)


def made_up_rows() -> list[tuple[str, str | None]]:
    rng = random.Random(3)
    words = ["the", "The", "of", "mill", "é", "river", "old", "İx", "a-b", "🙂"]
    glue = [" ", " ", " ", "  ", "\t", ", ", ".\n"]
    text = lambda: "".join(rng.choices(words, range(10, 0, -1))[0] + rng.choice(glue) for _ in range(rng.randrange(60)))
    return [(text(), rng.choice(["en", "en", "fr", None])) for _ in range(400)]


def test_best_phrases_equal_a_plain_count(spark):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "text string, lang string").repartition(4)
    for least, top in ((5, 2000), (30, 7)):
        found = sorted(tuple(r) for r in best_phrases(docs, least=least, top=top).collect())
        assert found and found == plain_phrases(rows, least, top)


@pytest.mark.parametrize("budget", [20, 500, 1 << 21])
def test_counts_do_not_depend_on_the_groups(spark, budget):
    rows = [(text, "en") for text, _ in made_up_rows()]
    phrases, totals = phrase_counts(spark.createDataFrame(rows, "text string, lang string").repartition(3), least=10, budget=budget)
    counts, total = plain_counts([text for text, _ in rows])
    assert {tuple(r["words"]): r["n"] for r in phrases.collect()} == {p: n for p, n in counts.items() if n >= 10}
    assert [r["total"] for r in totals.collect()] == [total]


@pytest.mark.parametrize("budget", [20, 500])
def test_groups_return_each_frequent_phrase_once(spark, monkeypatch, budget):
    rows = [(text, "en") for text, _ in made_up_rows()]
    found, nodes = [], mining.phrase_nodes
    monkeypatch.setattr(mining, "phrase_nodes", lambda *given: found.append(nodes(*given)) or found[0])
    phrase_counts(spark.createDataFrame(rows, "text string, lang string").repartition(3), least=10, budget=budget)
    counts, _ = plain_counts([text for text, _ in rows])
    assert sorted(r["n"] for r in found[0].collect()) == sorted(n for p, n in counts.items() if len(p) > 1 and n >= 10)


def test_odd_and_empty_tables(spark):
    docs = odd_documents(spark)
    found = sorted(tuple(r) for r in best_phrases(docs, least=10).collect())
    assert found == plain_phrases([(r["text"], r["lang"]) for r in docs.collect()], 10, 2000)
    assert best_phrases(docs.limit(0)).count() == 0
