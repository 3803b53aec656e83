"""Packing: ids against another tokenizer library, an exact round trip, few sequences, odd rows."""

from __future__ import annotations

import os
import zlib
from itertools import count

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordflow.llm.packing import best_fit, document_pieces, encoded, packed, sequences, tokenizer
from tests.llm.odd_rows import odd_documents


@pytest.fixture(scope="module")
def ranks_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


def test_packed_pieces_give_every_document_back(spark, ranks_path):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    docs = odd_documents(spark)
    pieces = packed(document_pieces(docs, ranks_path, capacity=64, keep_ids=True), capacity=64).cache()
    by_id: dict = {}
    for p in pieces.collect():
        assert len(p["ids"]) == p["length"] <= 64 and zlib.crc32(np.array(p["ids"], dtype="<u4").tobytes()) == p["ids_crc32"]
        by_id.setdefault(p["doc_id"], []).append((p["piece"], p["start"], p["ids"]))
    texts = [(r["doc_id"], r["text"] or "") for r in docs.collect()]
    for doc_id in {d for d, _ in texts}:
        same = [t for d, t in texts if d == doc_id]
        want = sorted(reference.encode(t, add_special_tokens=False).ids + [0] for t in same)
        if len(same) == 1:
            got = sorted(by_id[doc_id])
            assert [s for _, s, _ in got] == [sum(len(i) for _, _, i in got[:k]) for k in range(len(got))]
            assert all(len(i) == 64 for _, _, i in got[1:])
            assert [x for _, _, ids in got for x in ids] == want[0]
        else:
            assert sum(len(i) for _, _, i in by_id[doc_id]) == sum(map(len, want))
    whole = sequences(pieces).collect()
    assert sum(s["n_tokens"] for s in whole) == sum(len(i) for v in by_id.values() for _, _, i in v)
    assert all(len(s["input_ids"]) == s["n_tokens"] <= 64 for s in whole)


def test_ids_of_long_white_space(ranks_path):
    reference = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    spaces = [" " * 1_000_000, "\n" * 1_000_000, " \n\t\u3000\x85" * 200_000, "\n" * 1500 + " ", " " * 1500 + "\n", " " * 999, " " * 1000, " " * 1001, "\x1c" * 1200]
    for space in spaces:
        for text in (space, f"{space}a mill", f"the{space}mill's", f"1{space}", f"é{space}... {space}!", f"{space}\x1c{space}"):
            assert encoded(tokenizer(ranks_path), text) == reference.encode(text, add_special_tokens=False).ids, (space[:3], len(space), text[:3])


def test_long_white_space_is_packed(spark, ranks_path):
    docs = spark.createDataFrame([(1, "a" + " " * 1_000_000 + "b"), (2, "\n" * 1_000_000)], "doc_id long, text string")
    assert packed(document_pieces(docs, ranks_path)).agg({"length": "sum"}).first()[0] > 1_000_000


def fewest(lengths: list[int], capacity: int) -> int:
    """The fewest sequences, by trying every partition of a few pieces."""

    def fits(items: list[int], bins: list[int]) -> bool:
        if not items:
            return True
        for i in {b: i for i, b in enumerate(bins)}.values():
            if bins[i] >= items[0] and fits(items[1:], [*bins[:i], bins[i] - items[0], *bins[i + 1 :]]):
                return True
        return False

    return next(n for n in count() if fits(sorted(lengths, reverse=True), [capacity] * n))


def test_best_fit_needs_about_the_fewest_sequences():
    rng = np.random.default_rng(1)
    extra = 0
    for trial in range(60):
        lengths = rng.integers(1 if trial % 2 else 35, 101, 9)
        sequence, offset = best_fit(lengths, 100)
        for s in range(sequence.max() + 1):
            inside = sorted(zip(offset[sequence == s], lengths[sequence == s]))
            assert [a for a, _ in inside] == [sum(b for _, b in inside[:k]) for k in range(len(inside))] and sum(b for _, b in inside) <= 100
        more = sequence.max() + 1 - fewest(lengths.tolist(), 100)
        assert more == 0 if trial % 2 == 0 else more <= 1  # large pieces alone are packed perfectly
        extra += more
    assert extra <= 3
    many = rng.integers(1, 1500, 20000)
    assert (best_fit(many, 2048)[0].max() + 1) * 2048 < 1.01 * many.sum()


def test_empty_table(spark, ranks_path):
    assert packed(document_pieces(odd_documents(spark).limit(0), ranks_path)).count() == 0
