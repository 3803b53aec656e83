"""Quality rules: measures against a plain version, the cascade against all rules at once, odd rows."""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa

from recordflow.llm.quality import MEASURES, QUALITY_RULES, apply_quality_rules, passes, rule_order
from recordflow.llm.text_block import text_blocks
from tests.llm.odd_rows import PROSE, TEXTS, odd_documents

WORD = re.compile(r"[^\x20\x09-\x0D]+")
REPORT = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")


def plain_measures(text: str | None) -> tuple[int, ...]:
    text = text or ""
    words = WORD.findall(text)
    lines = [line for line in text.split("\n") if WORD.search(line)]
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count = Counter(windows)
    repeated = {i + k for i, w in enumerate(windows) if count[w] > 1 for k in range(3)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_measures_equal_a_plain_version(spark):
    docs = odd_documents(spark)
    found = apply_quality_rules(docs, report=REPORT).select("text", *REPORT).collect()
    assert len(found) == docs.count()
    for text, *measures in found:
        assert tuple(measures) == plain_measures(text)


def test_measures_do_not_depend_on_how_texts_are_blocked():
    column = pa.array(TEXTS, type=pa.string())
    for size in (1, 700, 1 << 20):
        got = [tuple(int(MEASURES[m](block)[i]) for m in REPORT) for _, _, block in text_blocks(column, size) for i in range(len(block))]
        assert got == [plain_measures(t) for t in TEXTS]


def test_every_order_of_the_rules_gives_the_same_verdict():
    column = pa.array([*TEXTS, "LOUD WORDS " * 60, "menu | item " * 60, " ".join(f"w{i} {i}" for i in range(80))], type=pa.string())
    (_, _, block), = text_blocks(column)
    at_once = np.ones(len(block), dtype=bool)
    for rule in QUALITY_RULES:
        at_once &= ~rule.rejects(*(MEASURES[m](block) for m in rule.measures))
    assert at_once.any() and not at_once.all()
    for order in (QUALITY_RULES, QUALITY_RULES[::-1], rule_order(column.to_pylist())):
        assert passes(block, order).tolist() == np.flatnonzero(at_once).tolist()


def test_clean_prose_stays_and_clashing_columns_are_replaced(spark):
    docs = odd_documents(spark)
    judged = apply_quality_rules(docs)
    assert sorted(judged.columns) == sorted(docs.columns)
    verdicts = {text: kept for text, kept in judged.select("text", "kept").collect()}
    assert verdicts[PROSE] and not verdicts[None] and not verdicts["one"]


def test_empty_table(spark):
    assert apply_quality_rules(odd_documents(spark).limit(0)).count() == 0
