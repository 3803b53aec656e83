"""Repeated lines against a plain loop over all documents."""

from __future__ import annotations

import re

from recordflow.llm.lines import without_repeated_lines
from tests.llm.odd_rows import SCHEMA, odd_documents

SPACE = "[ \t\n\x0b\x0c\r]+"


def plain(line: str) -> str:
    line = "".join(c.lower() if c.isascii() else c for c in line)
    return " ".join(w for w in re.split(SPACE, line) if w)


def expected(rows: list[tuple[int | None, str | None]]) -> list[tuple]:
    first: dict[str, int] = {}  # the row that keeps a line: ranked by id, null last, then by row
    for row, (_, text) in sorted(enumerate(rows), key=lambda r: (r[1][0] is None, r[1][0] or 0, r[0])):
        for line in (text or "").split("\n"):
            first.setdefault(plain(line), row)
    out = []
    for row, (key, text) in enumerate(rows):
        kept, spans, at, seen, removed = "", [], 0, set(), 0
        for line in re.findall("[^\n]*\n|[^\n]+", text or ""):
            words = plain(line)
            if words and (first[words] != row or words in seen):
                removed += 1
            else:
                kept += line
                if spans and spans[-1][1] == at:
                    spans[-1] = spans[-1][0], at + len(line)
                else:
                    spans.append((at, at + len(line)))
            seen.add(words)
            at += len(line)
        out.append((key, kept, spans, len([w for w in (text or "").split("\n") if plain(w)]), removed))
    return sorted(out, key=repr)


def found(docs) -> list[tuple]:
    rows = without_repeated_lines(docs).select("doc_id", "kept", "kept_spans", "n_lines", "n_removed").collect()
    return sorted(((r[0], r[1], [tuple(s) for s in r[2]], r[3], r[4]) for r in rows), key=repr)


def test_earliest_line_stays(spark):
    docs = spark.createDataFrame([(1, "One  line\n\nb"), (2, "é\none line\n\nB"), (3, None)], "doc_id long, text string")
    assert found(docs) == [(1, "One  line\n\nb", [(0, 12)], 2, 0), (2, "é\n\n", [(0, 2), (11, 12)], 3, 2), (3, "", [], 0, 0)]


def test_odd_rows(spark):
    docs = odd_documents(spark)
    assert found(docs) == expected([(r["doc_id"], r["text"]) for r in docs.collect()])
    assert set(without_repeated_lines(docs).columns) == {*docs.columns, "kept_spans", "n_lines", "n_removed"}


def test_a_line_of_every_document_stays_once(spark):
    rows = [(i, f"own line {i}\nthe same  line\nÀ {i % 7}\n") for i in range(500, 0, -1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    assert found(docs) == expected(rows)


def test_repeated_rows_and_shared_ids_keep_one_copy(spark):
    rows = [(1, "one line"), (1, "one line"), (None, "two\nthree"), (None, "three\nfour"), (None, "one line"), (2, "five"), (2, "five\nsix"), (2, "six")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert found(docs) == expected(rows)
    assert sorted(" ".join(r[1] for r in found(docs)).split()) == ["five", "four", "line", "one", "six", "three", "two"]


def test_empty_table(spark):
    assert found(spark.createDataFrame([], SCHEMA)) == []
