"""The corpus pipeline on a few made-up documents: what each stage removes, changes and leaves alone."""

from __future__ import annotations

import random

from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.odd_rows import odd_documents


def prose(seed: int, words: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(f"word{rng.randrange(5000)}" for _ in range(words))


def test_each_stage_takes_effect(spark, scratch):
    texts = {i: prose(i) for i in range(10, 70)}
    texts |= {80: texts[10], 81: texts[11] + " end", 82: "too short", 83: "### $$$ " * 200}
    leak = "password = hunter2hunter2"  # made up for this test
    texts[84] = f"{prose(84)} {leak} {prose(85)}"
    rows = [(i, t, "en", f"s{i % 3}", len(t)) for i, t in texts.items()]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    stages, seen = dict(corpus_pipeline.STAGES), {}
    for name, stage in stages.items():
        docs = corpus_pipeline.written(stage(spark, docs, ""), "stage-test")
        seen[name] = docs
    ids = lambda name: {r["doc_id"] for r in seen[name].select("doc_id").collect()}
    assert ids("quality rules") == set(texts) - {82, 83}
    assert ids("n-gram Jaccard join") == ids("secret scans") == set(texts) - {80, 81, 82, 83}
    clean = {r["doc_id"]: (r["text"], r["n_chars"]) for r in seen["secret scans"].collect()}
    assert clean[10] == (texts[10], len(texts[10]))
    assert clean[84][0] == texts[84].replace(leak, "[SECRET]") and clean[84][1] == len(clean[84][0])
    mixed = {r["doc_id"]: r["n"] for r in seen["mixing sources to target weights"].groupBy("doc_id").agg(F.count("*").alias("n")).collect()}
    assert max(mixed.values()) <= 3
    assert {d for r in seen["best-fit packing"].collect() for d in r["doc_ids"]} == set(mixed)


def test_one_copy_stays_whatever_the_ids(spark, scratch):
    texts = [prose(i) for i in range(5)]
    rows = [(1, texts[0]), (1, texts[0]), (None, texts[1]), (None, texts[1]), (2, texts[2]), (3, texts[2] + " end"), (3, texts[3]), (None, texts[4]), (4, texts[4])]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t)) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    stages = dict(corpus_pipeline.STAGES)
    for name in ("quality rules", "n-gram Jaccard join"):
        docs = corpus_pipeline.written(stages[name](spark, docs.repartition(3), ""), "stage-test")
    left = sorted(((r["doc_id"], r["text"]) for r in docs.collect()), key=str)
    assert left == sorted([(1, texts[0]), (None, texts[1]), (2, texts[2]), (3, texts[3]), (4, texts[4])], key=str)


def test_odd_and_empty_tables(spark, scratch):
    for docs in (odd_documents(spark), odd_documents(spark).limit(0)):
        rows = docs.count()
        for _, stage in corpus_pipeline.STAGES:
            docs = corpus_pipeline.written(stage(spark, docs, ""), "stage-test")
        assert (docs.count() > 0) == (rows > 0)
