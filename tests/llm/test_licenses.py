"""Licence scans: names against a plain search, passages with changed words, no Python in the plan, odd rows."""

from __future__ import annotations

import re

from recordflow.llm.licenses import LICENSE_NAMES, LICENSE_TEXTS, with_licenses
from tests.llm.odd_rows import PROSE, TEXTS, odd_documents

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
TEMPLATES = LICENSE_NAMES + LICENSE_TEXTS
NOTICES = [
    "Released under the MIT License. MIT-License mit license MITLicense mit licenses",
    "licensed under the Apache License, Version 2.0; GNU General  Public\nLicense general general public license",
    "émit license mit license",
    PROSE + LICENSE_TEXTS[0].words.replace("hereby", "herewith").replace("charge", "any charge").upper() + PROSE,
    PROSE + " ".join(LICENSE_TEXTS[0].words.split()[::2]),
    "Licensed under CC BY-NC 4.0.",
]


def plain_names(text: str | None) -> list[tuple[int, int]]:
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    found = []
    for i, template in enumerate(LICENSE_NAMES):
        wanted = template.words.split()
        found += [(i, at) for at in range(len(words)) if words[at : at + len(wanted)] == wanted]
    return found


def test_names_equal_a_plain_search(spark):
    docs = odd_documents(spark).select("doc_id", "text").union(spark.createDataFrame([(i, t) for i, t in enumerate(NOTICES * 2, 100)], "doc_id long, text string"))
    rows = with_licenses(docs).collect()
    assert len(rows) == docs.count()
    for row in rows:
        assert [(s["template"], s["start"]) for s in row["licenses"] if s["template"] < len(LICENSE_NAMES)] == plain_names(row["text"])
        assert row["n_words"] == len(WORD.findall(re.sub("[A-Z]", "a", row["text"] or "")))
    labels = {r["text"]: {TEMPLATES[s["template"]].label for s in r["licenses"]} for r in rows}
    assert labels[NOTICES[3]] == {"mit"} and not labels[NOTICES[4]] and labels[NOTICES[5]] == {"cc-by-nc"}
    assert not any(labels[t] for t in TEXTS)


def test_further_licences_and_versions(spark):
    notices = {
        "Subject to the terms of the Mozilla Public License, v. 2.0.": {"mpl"},
        "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, "
        "provided that the above copyright notice and this permission notice appear in all copies.": {"isc"},
        "Released under CC0.": {"cc0"},
        "Licensed under CC BY-NC-SA 4.0.": {"cc-by-nc-sa"},
        "Text: CC BY 3.0": {"cc-by"},
        "https://creativecommons.org/licenses/by-sa/2.5/": {"cc-by-sa"},
        "Creative Commons Attribution-NonCommercial 4.0 International": {"cc-by-nc"},
        "cc by the way": set(),
    }
    rows = with_licenses(spark.createDataFrame([(t,) for t in notices], "text string")).collect()
    assert {r["text"]: {TEMPLATES[s["template"]].label for s in r["licenses"]} for r in rows} == notices


def test_no_python_runs_on_the_texts(spark, capsys):
    with_licenses(odd_documents(spark)).explain("extended")
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out.split("Physical Plan")[1])


def test_empty_table(spark):
    assert with_licenses(odd_documents(spark).limit(0)).count() == 0
