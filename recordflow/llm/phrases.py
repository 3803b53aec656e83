"""Phrases of two to four words whose parts belong together, in corpora of any size.

Counting every phrase at once does not fit in memory, so the suffixes of all texts are
partitioned vertically, by the words they begin with:

1. Words are counted.  A word seen fewer than `least` times can't be part of a phrase;
   it ends the suffixes that reach it, and suffixes that begin with it are left out.
2. Words share groups so that a group has about `budget` suffixes.  A word with more has
   groups of its own, to which the second word deals its suffixes.  If that is as frequent,
   the third word deals them too, and the pair itself is counted apart.  So every phrase is
   counted in one group, which returns those seen `least` times and no parts of totals.
3. Each group's suffixes are sorted by themselves, down to four words.  Equal beginnings
   are the nodes of its subtree, and a node's count is the total of its leaves.  Equal
   suffixes are merged before they travel, so a frequent passage costs a row a task.

A phrase is scored where it is cut most easily: twice its count over the sum of its
parts' counts, in millionths, for the cut with the lowest score.

A-Z is lower-cased; punctuation and line ends cut texts into pieces, which phrases don't
cross.  Words travel as 64-bit hashes.  Defined cases: a null text is empty, a null
language is `und`; repeated rows count each; a language without phrases has no rows; an
empty table gives an empty result; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import written
from recordflow.llm.text_block import TextBlock, mixed, text_blocks
from recordflow.operators.joins import broadcast_if_small

#: Longest phrase, in words.
DEPTH = 4
#: Texts handled together, in bytes.
CHUNK_BYTES = 1 << 20
#: The frequent words' hashes are marked in a bitmap of 2**FILTER_BITS bits (16 MB); two words on one bit cost work, not results.
FILTER_BITS = 27

BETWEEN_WORDS = np.zeros(256, dtype=bool)
BETWEEN_WORDS[list(b" \t.,;:!?\n\x0b\x0c\r")] = True
BETWEEN_PIECES = np.zeros(256, dtype=bool)
BETWEEN_PIECES[list(b".,;:!?\n\x0b\x0c\r")] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

_ONE = np.uint64(1)


def _words(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Lower-cased words: start, end, hash (never 0), and a number that is equal for words of one piece only."""
    begins, ends, docs = block.runs(~BETWEEN_WORDS[block.data])
    piece = np.cumsum(BETWEEN_PIECES[block.data])[begins] + docs if len(begins) else begins
    return begins, ends, block.hashes(begins, ends, lower=True) | _ONE, piece


def _by_language(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, TextBlock]]:
    """The texts of each language in blocks of some megabytes."""
    waiting: dict[str, list[pa.Array]] = {}
    sizes: dict[str, int] = {}
    for batch in batches:
        langs = batch["lang"].dictionary_encode()
        codes = langs.indices.to_numpy()
        for code, lang in enumerate(langs.dictionary.to_pylist()):
            texts = batch["text"].filter(pa.array(codes == code))
            waiting.setdefault(lang, []).append(texts)
            sizes[lang] = sizes.get(lang, 0) + texts.nbytes
            if sizes[lang] >= CHUNK_BYTES:
                yield from ((lang, block) for _, _, block in text_blocks(pa.concat_arrays(waiting.pop(lang)), CHUNK_BYTES))
                sizes[lang] = 0
    for lang, parts in waiting.items():
        yield from ((lang, block) for _, _, block in text_blocks(pa.concat_arrays(parts), CHUNK_BYTES))


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for lang, block in _by_language(batches):
        begins, ends, hashes, _ = _words(block)
        names, first, times = np.unique(hashes, return_index=True, return_counts=True)
        inside = np.zeros(len(block.data) + 1, dtype=np.int8)
        order = np.sort(first)  # in the order of the text, so that their bytes can be cut out in one go
        inside[begins[order]] += 1
        inside[ends[order]] -= 1
        data = _LOWER[block.data[np.cumsum(inside[:-1], dtype=np.int8).astype(bool)]]
        offsets = np.concatenate([[0], np.cumsum(ends[order] - begins[order])]).astype(np.int32)
        words = pa.StringArray.from_buffers(len(order), pa.py_buffer(offsets), pa.py_buffer(data)).take(pa.array(np.searchsorted(order, first)))
        yield pa.RecordBatch.from_arrays([pa.array([lang] * len(names), pa.string()), pa.array(names.view(np.int64)), words, pa.array(times)], ["lang", "hash", "word", "n"])


def word_filter(frequent: DataFrame) -> np.ndarray:
    """A bitmap of the hashes of `frequent`, made in Spark; at most 2**(FILTER_BITS - 6) rows reach the driver."""
    bit = F.shiftrightunsigned("hash", 64 - FILTER_BITS)
    cells = frequent.groupBy(F.shiftright(bit, 6).alias("cell")).agg(F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), (bit % 64).cast("int"))).alias("bits"))
    found = cells.toArrow()
    bitmap = np.zeros(1 << (FILTER_BITS - 6), dtype=np.int64)
    bitmap[found["cell"].to_numpy()] = found["bits"].to_numpy()
    return bitmap.view(np.uint64)


def _merged(suffixes: np.ndarray, times: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Different suffixes with their total counts."""
    name = suffixes[:, 0].copy()
    for i in range(1, DEPTH):
        name = mixed(name) + suffixes[:, i]
    _, first, of = np.unique(name, return_index=True, return_inverse=True)
    return suffixes[first], np.bincount(of, times, len(first)).astype(np.int64)


def _suffix_sender(bitmap: np.ndarray, large: dict[str, dict[int, int]], groups: int):
    """Cuts texts into suffixes and deals them to groups: group, language, suffixes (4 hashes each), counts.

    `large` has, for each language, the number of groups of every word that is too frequent for one.
    """

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, block in _by_language(batches):
            _, _, words, piece = _words(block)
            place = words >> np.uint64(64 - FILTER_BITS)
            words = np.where(bitmap[place >> np.uint64(6)] >> (place & np.uint64(63)) & _ONE, words, np.uint64(0))
            suffixes = np.zeros((len(words), DEPTH), dtype=np.uint64)
            suffixes[:, 0] = words
            for i in range(1, min(DEPTH, len(words))):
                goes_on = (piece[i:] == piece[:-i]) & (suffixes[: len(words) - i, i - 1] > 0)
                suffixes[: len(words) - i, i] = np.where(goes_on, words[i:], np.uint64(0))
            suffixes = suffixes[suffixes[:, 1] > 0]  # single words are counted already
            suffixes, times = _merged(suffixes, np.ones(len(suffixes), dtype=np.int64))

            parts = large.get(lang, {})
            names = np.array(list(parts), dtype=np.uint64)
            split = np.isin(suffixes[:, 0], names) & np.isin(suffixes[:, 1], names)
            pairs = suffixes[split]
            pairs[:, 2:] = 0
            pairs, pair_times = _merged(pairs, times[split])
            suffixes, times = np.concatenate([suffixes, pairs]), np.concatenate([times, pair_times])
            split = np.concatenate([split, np.zeros(len(pairs), dtype=bool)])

            group = (mixed(suffixes[:, 0]) % np.uint64(groups)).astype(np.int64)
            for word, n in parts.items():
                own = np.flatnonzero(suffixes[:, 0] == np.uint64(word))
                dealt = mixed(mixed(suffixes[own, 1]) + np.where(split[own], suffixes[own, 2], np.uint64(0))) % np.uint64(n)
                group[own] = (mixed(np.uint64(word) + dealt) >> np.uint64(3)).astype(np.int64) | 1 << 61
            group[split] += 1 << 61  # marks the groups that don't count pairs
            order = np.lexsort((suffixes[:, 1], suffixes[:, 0], group))  # sorted suffixes take less room when compressed
            suffixes, times, group = suffixes[order], times[order], group[order]
            edges = np.flatnonzero(np.diff(group, prepend=-1, append=-1)).tolist()
            rows = [(int(group[a]), lang, suffixes[a:b].tobytes(), times[a:b].astype(np.uint32).tobytes()) for a, b in zip(edges, edges[1:])]
            if rows:
                kinds = (pa.int64(), pa.string(), pa.binary(), pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, kind in zip(zip(*rows), kinds)], ["group", "lang", "suffixes", "times"])

    return send


def subtree_counts(suffixes: np.ndarray, times: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The nodes of two and more words in the tree of some suffixes, level by level: their words, and how often they stand there."""
    order = np.lexsort(suffixes.T[::-1])
    suffixes, times = suffixes[order], times[order]
    new = np.zeros(len(suffixes), dtype=bool)
    new[:1] = True
    new[1:] = suffixes[1:, 0] != suffixes[:-1, 0]
    for depth in range(1, DEPTH):
        new[1:] |= suffixes[1:, depth] != suffixes[:-1, depth]
        first = np.flatnonzero(new)
        total = np.add.reduceat(times, first) if len(first) else times
        there = suffixes[first, depth] > 0
        yield suffixes[first[there], : depth + 1], total[there]


def _subtree_reader(least: int):
    """A group's phrases with at least `least` occurrences.  Groups dealt by the third word hold parts of their pairs, which are counted elsewhere."""

    def read(group: pa.Table) -> pa.Table:
        langs, out = group["lang"].to_pylist(), []
        shortest = 3 if group["group"][0].as_py() >> 62 else 2
        for lang in set(langs):
            own = group.filter(pa.array([x == lang for x in langs]))
            suffixes = np.frombuffer(b"".join(own["suffixes"].to_pylist()), dtype=np.uint64).reshape(-1, DEPTH)
            times = np.frombuffer(b"".join(own["times"].to_pylist()), dtype=np.uint32).astype(np.int64)
            for words, total in subtree_counts(suffixes, times):
                often = (total >= least) & (words.shape[1] >= shortest)
                words, total = words[often], total[often]
                offsets = pa.array(np.arange(len(words) + 1, dtype=np.int32) * words.shape[1])
                lists = pa.ListArray.from_arrays(offsets, pa.array(words.reshape(-1).view(np.int64)))
                out.append(pa.table({"lang": pa.array([lang] * len(words), pa.string()), "hashes": lists, "n": total}))
        return pa.concat_tables(out)

    read.__annotations__ = {"group": pa.Table, "return": pa.Table}
    return read


def phrase_nodes(texts: DataFrame, frequent: DataFrame, least: int, budget: int) -> DataFrame:
    """Every phrase of two and more words of `frequent` that occurs `least` times or more, once: `lang`, `hashes`, `n`."""
    # Of words with more than `budget` occurrences there are at most as many as groups.
    large: dict[str, dict[int, int]] = {}
    for r in frequent.where(F.col("n") > budget).select("lang", "hash", "n").collect():
        large.setdefault(r["lang"], {})[r["hash"] % (1 << 64)] = -(-r["n"] // budget)
    suffixes = frequent.where(F.col("n") <= budget).agg(F.sum("n")).first()[0] or 0
    send = _suffix_sender(word_filter(frequent), large, max(1, -(-suffixes // budget)))
    groups = texts.mapInArrow(send, "group long, lang string, suffixes binary, times binary").groupBy("group")
    return groups.applyInArrow(_subtree_reader(least), "lang string, hashes array<bigint>, n long")


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, budget: int = 1 << 20) -> tuple[DataFrame, DataFrame]:
    """All phrases of one to four words that occur `least` times or more, as `lang`, `words` (an array) and `n`; and each language's number of words."""
    texts = docs.select(F.coalesce(F.col(f"`{lang}`"), F.lit("und")).alias("lang"), F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    counted = texts.mapInArrow(_count_words, "lang string, hash long, word string, n long")
    vocabulary = written(counted.groupBy("lang", "hash").agg(F.first("word").alias("word"), F.sum("n").alias("n")), "vocabulary")
    totals = vocabulary.groupBy("lang").agg(F.sum("n").alias("total"))
    frequent = vocabulary.where(F.col("n") >= least)

    nodes = written(phrase_nodes(texts, frequent, least, budget), "phrase-nodes")

    names = broadcast_if_small(frequent.select("lang", "hash", "word"))
    spelt = nodes.select("lang", "hashes", "n", F.posexplode("hashes").alias("at", "hash")).join(names, ["lang", "hash"])
    spelt = spelt.groupBy("lang", "hashes", "n").agg(F.array_sort(F.collect_list(F.struct("at", "word"))).alias("spelt"))
    # A pair of words on one bit of the filter may bring in a rare word; phrases with one are as rare, so none is left here.
    phrases = spelt.select("lang", F.col("spelt.word").alias("words"), "n").union(frequent.select("lang", F.array("word"), "n"))
    return written(phrases, "phrases"), totals


def scored_phrases(phrases: DataFrame, inside: int = 80) -> DataFrame:
    """Phrases of two words and more with the counts of their parts: `lang`, `phrase`, `a`, `l`, `r`, `score`.

    A phrase goes if a longer one around it has `inside` percent of its occurrences or more.
    """
    joined = lambda words: F.array_join(words, " ")
    counts = phrases.select("lang", joined("words").alias("phrase"), "n")
    longer = phrases.where(F.size("words") >= 2).select("lang", "words", joined("words").alias("phrase"), F.col("n").alias("a"))

    cut = longer.select("lang", "words", "phrase", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", joined(F.slice("words", F.lit(1), F.col("k"))).alias("first"), joined(F.slice("words", F.col("k") + 1, F.size("words"))).alias("rest"))
    part = lambda on, name: counts.select("lang", F.col("phrase").alias(on), F.col("n").alias(name))
    halves = cut.join(part("first", "l"), ["lang", "first"]).join(part("rest", "r"), ["lang", "rest"])
    score = F.expr("(2000000 * CAST(a AS DECIMAL(20, 0))) div (CAST(l AS DECIMAL(20, 0)) + r)")  # the product may pass 64 bits
    lowest = halves.withColumn("score", score).groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    size = F.size("words")
    within = longer.where(size > 2).select("lang", "words", "a", F.explode(F.sequence(F.lit(2), size - 1)).alias("size"))
    within = within.select("lang", "words", "a", "size", F.explode(F.sequence(F.lit(1), size - F.col("size") + 1)).alias("at"))
    around = within.groupBy("lang", joined(F.slice("words", F.col("at"), F.col("size"))).alias("phrase")).agg(F.max("a").alias("around"))
    kept = lowest.join(around, ["lang", "phrase"], "left").where(F.coalesce(100 * F.col("around") < inside * F.col("a"), F.lit(True)))
    return kept.select("lang", "phrase", "a", "cut.l", "cut.r", "cut.score")


def best_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", least: int = 30, top: int = 2000) -> DataFrame:
    """Each language's `top` phrases by score, count and text: `lang`, `rank`, `phrase`, `a`, `l`, `r`, `n`, `score`.

    `a` counts the phrase, `l` and `r` the parts at its weakest cut, `n` all words of the language.
    """
    phrases, totals = phrase_counts(docs, text, lang, least)
    order: list[Column] = [F.desc("score"), F.desc("a"), F.col("phrase")]
    share = F.pmod(F.xxhash64("phrase"), F.lit(64))
    # The best of each share first, so that no task sorts a whole language.
    ranked = scored_phrases(phrases).withColumn("rank", F.row_number().over(Window.partitionBy("lang", share).orderBy(*order))).where(F.col("rank") <= top)
    ranked = ranked.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("long")).where(F.col("rank") <= top)
    return ranked.join(broadcast_if_small(totals), "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
