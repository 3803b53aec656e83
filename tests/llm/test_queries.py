"""The queries over whole tables, column by column, against plain versions."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from recordflow.llm import queries

SPACE = re.compile(r"[\x20\x09-\x0D]+")


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root) -> str:
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def texts(spark, folder) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()}


def by_id(df, key: str = "doc_id") -> dict:
    rows = df.collect()
    found = {r[key]: r for r in rows}
    assert len(found) == len(rows)
    return found


def words_of(text: str) -> list[str]:
    return [w for w in SPACE.split(text) if w]


def lowered(text: str) -> str:
    return "".join(c.lower() if c.isascii() else c for c in text)


def sha(data: str | bytes) -> str:
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def test_secrets(spark, folder, texts):
    name = "|".join("".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in n) for n in ("password", "passwd", "secret", "token", "api_?key"))
    rules = [
        ("assign", rf"""({name})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
        ("access", r"AKIA[A-Z0-9]+", 0, 20),
        ("hex", r"[0-9a-f]+", 0, 24),
    ]
    found = by_id(queries.document_secrets(spark, folder))
    assert set(found) == set(texts)
    for doc_id, text in texts.items():
        spans = sorted((m.start(), i, m.end()) for i, (_, rule, group, least) in enumerate(rules) for m in re.finditer(rule, text) if len(m[group]) >= least)
        kinds, row = Counter(rules[i][0] for _, i, _ in spans), found[doc_id]
        basic = ",".join(f"{rules[i][0]}:{a}:{b}" for a, i, b in spans)
        assert (row["n_assign"], row["n_access"], row["n_hex"]) == (kinds["assign"], kinds["access"], kinds["hex"])
        assert row["base_sha256"] == sha(basic) and set(filter(None, basic.split(","))) <= set(row["spans"].split(","))


def test_repeated_substrings(spark, folder, texts):
    length, raw, times = 200, {d: t.encode() for d, t in texts.items()}, Counter()
    for data in raw.values():
        times.update(hash(data[i : i + length]) for i in range(len(data) - length + 1))
    found = by_id(queries.repeated_substrings(spark, folder))
    for doc_id, data in raw.items():
        gone = np.zeros(len(data) + 2, dtype=np.int64)
        for i in range(len(data) - length + 1):
            if times[hash(data[i : i + length])] > 1:
                gone[i] += 1
                gone[i + length] -= 1
        removed = np.cumsum(gone[:-1]) > 0
        spans = int((np.diff(removed.astype(int), prepend=0) == 1).sum())
        kept = np.frombuffer(data, dtype=np.uint8)[~removed[: len(data)]].tobytes()
        assert tuple(found[doc_id])[1:5] == (len(data), int(removed.sum()), spans, sha(kept))


def test_languages(spark, folder):
    docs = {r["doc_id"]: r for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", "lang").collect()}
    found = by_id(queries.document_languages(spark, folder))
    right = tested = 0
    for doc_id, doc in docs.items():
        row = found[doc_id]
        assert row["held_out"] == (zlib.crc32(str(doc_id).encode()) % 5 == 0) and 0 <= row["score"] <= 1
        assert (row["lang_pred"] == "und") == (not any(c.isalpha() for c in doc["text"] or ""))
        if row["held_out"] and doc["lang"] and row["lang_pred"] != "und":
            tested, right = tested + 1, right + (row["lang_pred"] == doc["lang"])
    assert right >= 0.9 * tested > 0


def test_packing(spark, folder, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in queries.packed_documents(spark, folder).collect():
        pieces[r["doc_id"]].append((r["piece"], r["start"], r["length"], r["ids_crc32"]))
        sequences[r["sequence_id"]].append((r["offset"], r["length"]))
    assert set(pieces) == set(texts)
    for doc_id, text in texts.items():
        ids, at = np.array([*tokenizer.encode(text, add_special_tokens=False).ids, 0], dtype="<u4"), 0
        for i, (piece, start, length, crc) in enumerate(sorted(pieces[doc_id])):
            assert (piece, start) == (i, at) and crc == zlib.crc32(ids[at : at + length].tobytes()) and (i == 0 or length == 2048)
            at += length
        assert at == len(ids)
    for places in sequences.values():
        ends = np.cumsum([length for _, length in sorted(places)])
        assert [offset for offset, _ in sorted(places)] == [0, *ends[:-1]] and ends[-1] <= 2048
    total = sum(length for places in sequences.values() for _, length in places)
    assert len(sequences) <= 1.03 * total / 2048 + 1


def test_licenses(spark, folder, texts):
    phrases = {("mit", "license"): "mit", ("apache", "license"): "apache", ("general", "public", "license"): "gpl"}
    found = by_id(queries.document_licenses(spark, folder))
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered(text))
        places = [(i, label) for phrase, label in phrases.items() for i in range(len(words)) if tuple(words[i : i + len(phrase)]) == phrase]
        starts, labels, row = [i for i, _ in places], {label for _, label in places}, found[doc_id]
        assert tuple(row)[1:6] == (len(words), len(places), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert labels <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_near_duplicates(spark, folder, texts):
    sets, having = {}, defaultdict(list)
    for doc_id, text in texts.items():
        words = words_of(lowered(text))
        sets[doc_id] = {tuple(words[i : i + 3]) for i in range(max(len(words) - 2, 1))} if words else set()
        for shingle in sets[doc_id]:
            having[shingle].append(doc_id)
    root = {d: d for d in texts}

    def top(d: int) -> int:
        while root[d] != d:
            d = root[d]
        return d

    for doc_id, own in sets.items():
        shared = Counter(other for shingle in own for other in having[shingle] if other < doc_id)
        for other, common in shared.items():
            if 100 * common >= 90 * (len(own) + len(sets[other]) - common):
                low, high = sorted((top(doc_id), top(other)))
                root[high] = low
    found = by_id(queries.near_duplicate_classes(spark, folder))
    assert {d: (r["n_shingles"], r["component_id"]) for d, r in found.items()} == {d: (len(sets[d]), top(d)) for d in texts}


def test_nearest_vectors(spark, folder):
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    vector = next(f.name for f in table.schema if f.dataType.typeName() == "array")
    vectors = {}
    for row in table.select("vec_id", vector).collect():
        if row[1] is not None and all(x is not None and np.isfinite(x) for x in row[1]):
            vectors[row[0]] = np.floor(256 * np.array(row[1], dtype=np.float64)).astype(np.int64)
    want = []
    for query in (v for v in vectors if v % 50 == 0):
        scores = sorted((-int(vectors[query] @ other), v) for v, other in vectors.items() if v != query)[:5]
        want += [(query, rank, v, -score) for rank, (score, v) in enumerate(scores, 1)]
    assert sorted(tuple(r)[:4] for r in queries.nearest_vectors(spark, folder).collect()) == sorted(want)


def test_quality(spark, folder, texts):
    found = by_id(queries.document_quality(spark, folder))
    for doc_id, text in texts.items():
        words, row, lines = words_of(text), found[doc_id], [line for line in text.split("\n") if words_of(line)]
        windows = defaultdict(list)
        for i in range(len(words) - 2):
            windows[tuple(words[i : i + 3])].append(i)
        repeated = len({i + k for places in windows.values() if len(places) > 1 for i in places for k in range(3)})
        failed = len(words) < 50 or 100 * repeated > 50 * len(words)
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeated, failed)
        assert tuple(row[c] for c in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")) == want
        assert not (failed and row["kept"])


def test_source_mix(spark, folder, texts):
    source = {r["doc_id"]: r["source"] for r in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "source").collect()}
    sizes = Counter()
    for doc_id, text in texts.items():
        sizes[source[doc_id]] += len(words_of(text))
    weight = {s: i % 3 + 1 for i, s in enumerate(sorted(sizes, key=lambda s: (s is None, s or "")))}
    target, open_, left = {}, dict(weight), sum(sizes.values())
    while full := [s for s in open_ if left * open_[s] / sum(open_.values()) > 3 * sizes[s]]:
        for s in full:
            target[s] = 3 * sizes[s]
        left -= sum(target[s] for s in full)
        open_ = {s: w for s, w in open_.items() if s not in full}
    target |= {s: left * w / sum(open_.values()) for s, w in open_.items()}
    rows, taken = by_id(queries.source_mix(spark, folder)), Counter()
    for doc_id, row in rows.items():
        s = source[doc_id]
        assert (row["size"], row["source_size"]) == (len(words_of(texts[doc_id])), sizes[s]) and row["target"] == pytest.approx(target[s])
        assert 0 <= row["taken"] <= 3 * row["size"]
        taken[s] += row["taken"]
    assert all(abs(taken[s] - target[s]) <= 0.02 * target[s] + 2 for s in target)
    assert {d: r["taken"] for d, r in by_id(queries.source_mix(spark, folder)).items()} == {d: r["taken"] for d, r in rows.items()}
