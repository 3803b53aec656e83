"""Language identification: n-grams against a plain version, held-out accuracy, the filter's corrections, odd rows."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from recordflow.llm.language import LanguageFilter, learn_languages, ngrams, with_language
from recordflow.llm.queries import document_languages
from recordflow.llm.text_block import text_blocks
from tests.llm.odd_rows import TEXTS, odd_documents


def test_ngrams_equal_a_plain_version():
    column = pa.array([(t or "").lower() for t in TEXTS], type=pa.string())
    for first, _, block in text_blocks(column, 3000):
        grams, docs = ngrams(block)
        for i in range(len(block)):
            raw = re.sub(rb"[^a-z\x80-\xff]+", b" ", column[first + i].as_py().encode())
            want = [int.from_bytes(raw[k : k + 4], "big") for k in range(len(raw) - 3)]
            assert grams[docs == i].tolist() == want


def test_every_language_of_an_ngram_is_found_and_chance_is_small():
    rng = np.random.default_rng(3)
    own = [rng.integers(0, 1 << 32, 4000).astype(np.uint32) for _ in range(70)]
    model = LanguageFilter.built(tuple(f"l{i}" for i in range(70)), own)
    for i in (0, 63, 64, 69):
        found = np.bitwise_and.reduce([model.slots[at, i // 64] for at in model._places(own[i], 2, len(model.slots))])
        assert ((found >> np.uint64(i % 64)) & np.uint64(1)).all()
    assert (model.chance < 0.02).all()


def test_held_out_documents_are_recognised(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    truth = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang")
    found = document_languages(spark, folder).where("held_out").join(truth, "doc_id")
    right, n = found.agg(F.sum((F.col("lang_pred") == F.col("lang")).cast("int")), F.count("*")).first()
    assert n > 150 and right / n > 0.97


def test_odd_rows_and_tables(spark):
    docs = odd_documents(spark)
    model = learn_languages(docs)
    found = {r["text"]: (r["lang_pred"], r["score"]) for r in with_language(docs, model).collect()}
    assert found[None] == found[""] == found["### $$$ %%% | | | <> &&& ***"] == ("und", 0.0)
    assert all(0 <= score <= 1 for _, score in found.values())
    assert {lang for lang, _ in found.values()} == {"en", "und"}
    assert with_language(docs.limit(0), model).count() == 0
    assert {r["lang_pred"] for r in with_language(docs, learn_languages(docs.limit(0))).collect()} == {"und"}
