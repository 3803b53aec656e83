"""Quality rules run as a short-circuit cascade.

A rule rejects documents by one or two measures of their text (word count, symbol
share, repeated lines, ...).  `rule_order` runs every rule on a small sample,
records its cost and how much it rejects, and orders the rules by rejections per
second.  `apply_quality_rules` then judges each document in that order: a
document rejected by one rule is not looked at by the later ones.  The order
changes the cost only, never the verdict.

Defined cases: a null or empty text has no words and is rejected by `short`;
repeated rows are judged alike; an empty table gives an empty result; a null
document id is carried along; documents of any length are measured whole.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import BooleanType, LongType, StructField, StructType

from recordflow.llm.text_block import WHITE_SPACE, TextBlock, text_blocks, with_text_columns

_SYMBOL = np.zeros(256, dtype=bool)
_SYMBOL[list(b"#*$%&|<>")] = True
_UPPER = np.zeros(256, dtype=bool)
_UPPER[65:91] = True
_LOWER = np.zeros(256, dtype=bool)
_LOWER[97:123] = True


def _word_chars(block: TextBlock) -> np.ndarray:
    """Code points that belong to words: UTF-8 bytes other than continuation bytes and white space."""
    return block.count_in_documents(~WHITE_SPACE[block.data] & ((block.data & 0xC0) != 0x80))


def _repeat_words(block: TextBlock) -> np.ndarray:
    """Words inside a run of three words that the same text holds at least twice."""
    hashes, first, docs = block.shingles(3)
    keys = hashes + docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    repeated = np.zeros(len(block.words[0]), dtype=bool)
    begins = first[np.concatenate([order[1:][same], order[:-1][same]])]
    for i in range(3):
        repeated[begins + i] = True
    return np.bincount(block.words[2][repeated], minlength=len(block))


def _lines(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines that hold a word: start, end, document."""
    begins, ends, docs = block.runs(block.data != 0x0A)
    words = np.concatenate([[0], np.cumsum(~WHITE_SPACE[block.data])])
    filled = words[ends] > words[begins]
    return begins[filled], ends[filled], docs[filled]


def _dup_lines(block: TextBlock) -> np.ndarray:
    """Lines with a word that equal an earlier line of the same text."""
    begins, ends, docs = _lines(block)
    keys = block.hashes(begins, ends) + docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    later = order[1:][keys[order[1:]] == keys[order[:-1]]]
    return np.bincount(docs[later], minlength=len(block))


def _shouted_words(block: TextBlock) -> np.ndarray:
    """Words with two or more capitals and no small letter, of A-Z only."""
    begins, ends, docs = block.words
    upper = np.concatenate([[0], np.cumsum(_UPPER[block.data])])
    lower = np.concatenate([[0], np.cumsum(_LOWER[block.data])])
    shouted = (upper[ends] - upper[begins] >= 2) & (lower[ends] == lower[begins])
    return np.bincount(docs[shouted], minlength=len(block))


MEASURES: dict[str, Callable[[TextBlock], np.ndarray]] = {
    "n_words": lambda block: block.n_words,
    "word_chars": _word_chars,
    "n_symbols": lambda block: block.count_in_documents(_SYMBOL[block.data]),
    "n_lines": lambda block: np.bincount(_lines(block)[2], minlength=len(block)),
    "n_dup_lines": _dup_lines,
    "n_repeat_words": _repeat_words,
    "n_shouted_words": _shouted_words,
}


@dataclass(frozen=True)
class QualityRule:
    """Rejects the documents for which `rejects` is true, given the arrays of its `measures`."""

    name: str
    measures: tuple[str, ...]
    rejects: Callable[..., np.ndarray]


QUALITY_RULES = (
    QualityRule("short", ("n_words",), lambda words: words < 50),
    QualityRule("repetitive", ("n_repeat_words", "n_words"), lambda repeated, words: 100 * repeated > 50 * words),
    QualityRule("symbols", ("n_symbols", "n_words"), lambda symbols, words: 100 * symbols > 20 * words),
    QualityRule("repeated lines", ("n_dup_lines", "n_lines"), lambda repeated, lines: 100 * repeated > 40 * lines),
    QualityRule("shouting", ("n_shouted_words", "n_words"), lambda shouted, words: 100 * shouted > 30 * words),
    QualityRule("unbroken text", ("word_chars", "n_words"), lambda chars, words: chars > 200 * words),
)


def rule_order(texts: Iterable[str | None], rules: Sequence[QualityRule] = QUALITY_RULES) -> list[QualityRule]:
    """The rules by falling rejections per second over sample texts; ties keep the given order."""
    column = pa.array(list(texts), type=pa.large_string())
    worth = []
    for rule in rules:
        rejected, began = 0, time.perf_counter()
        for _, _, block in text_blocks(column):
            rejected += int(rule.rejects(*(MEASURES[m](block) for m in rule.measures)).sum())
        worth.append(rejected / (time.perf_counter() - began))
    return [rule for _, rule in sorted(zip(worth, rules), key=lambda x: -x[0])]


def passes(block: TextBlock, rules: Sequence[QualityRule], known: Mapping[str, np.ndarray] = {}) -> np.ndarray:
    """Which documents pass all rules.  Each rule measures only what earlier ones left; `known` measures are reused."""
    left = at = np.arange(len(block))  # the documents left, as rows of the whole block and of the rest
    values = dict(known)
    for rule in rules:
        missing = [m for m in rule.measures if m not in values]
        if missing and len(at) < len(block):
            block = block.take(at)
            at = np.arange(len(block))
        values |= {m: MEASURES[m](block) for m in missing}
        passed = ~rule.rejects(*(values[m] for m in rule.measures))
        left, at = left[passed], at[passed]
        values = {m: v[passed] for m, v in values.items()}
    return left


def apply_quality_rules(
    docs: DataFrame,
    text: str = "text",
    rules: Sequence[QualityRule] = QUALITY_RULES,
    report: Sequence[str] = (),
    kept: str = "kept",
    sample_rows: int = 500,
) -> DataFrame:
    """`docs` with a boolean column `kept` and the measures named in `report`.

    Reported measures are taken of every document, all others only as far as the
    cascade gets.  `sample_rows` texts are read to find the order of the rules.
    An added column replaces one of the same name.
    """
    ordered = rule_order((row[0] for row in docs.select(text).head(sample_rows)), rules)

    def judge(block: TextBlock) -> dict[str, np.ndarray]:
        measures = {m: MEASURES[m](block) for m in report}
        verdict = np.zeros(len(block), dtype=bool)
        verdict[passes(block, ordered, measures)] = True
        return measures | {kept: verdict}

    fields = [StructField(m, LongType()) for m in report] + [StructField(kept, BooleanType())]
    return with_text_columns(docs, text, judge, StructType(fields))
