"""Exact similarity join on word n-grams with a token-group matrix.

Two texts link when the Jaccard similarity of their sets of word n-grams reaches
`least` percent.  Comparing all pairs is out of the question, so:

1. Each set is cut by hash into as many parts as sets of its size that link can
   differ in, and some spare ones.  Linked sets then agree on more whole parts than
   were spared.  These parts are the tokens of the matrix.
2. Each set leaves out as many of its most frequent parts as were spared: what
   passages that many texts quote have in common.  Of the parts on which two linked
   sets agree, the rarest always remains, so no link is missed.
3. Similar sets are partitioned into groups by following the parts that remain, and
   the matrix stores the union of parts of each group.  A set without a part in a
   group's union cannot link with any member.  Only the other groups are opened: the
   set travels there and is compared with the members on all n-grams.
4. The links' connected components are the classes of near duplicates.

Equal sets are one set throughout, so copies cost nothing.  A large group is opened
in blocks, each pair of blocks in a task of its own.

Defined cases: a null text or one without words has an empty set and links with
nothing; a text with fewer words than an n-gram is one n-gram; rows with the same
id count as one document; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, IntegerType, LongType, StructField, StructType

from recordflow.llm.components import connected_components
from recordflow.llm.storage import written
from recordflow.llm.text_block import TextBlock, mixed, with_text_columns
from recordflow.operators.joins import broadcast_if_small

PARTS = ArrayType(StructType([StructField("part", LongType()), StructField("rule", IntegerType())]))
#: Sets of a group that one task compares with each other.
BLOCK_SETS = 1024

_LOW = np.uint64(0xFFFFFFFF)
_HALF = np.uint64(32)


def _sums(values: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Sums of 64-bit values by place, modulo 2**64.  Halves stay exact as floating-point numbers."""
    high, low = (np.bincount(at, half.astype(np.float64), n).astype(np.uint64) for half in (values >> _HALF, values & _LOW))
    return (high << _HALF) + low


def ngram_sets(block: TextBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct n-grams of every document, A-Z lower-cased: hash, document (ascending)."""
    hashes, _, docs = block.shingles(size, lower=True)
    begins, ends, owner = block.words
    short = np.flatnonzero((block.n_words > 0) & (block.n_words < size))
    if len(short):
        inside = np.isin(owner, short)
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        words = mixed(block.hashes(begins[inside], ends[inside], lower=True) + place[inside].astype(np.uint64))
        hashes = np.concatenate([hashes, mixed(_sums(words, owner[inside], len(block))[short])])
        docs = np.concatenate([docs, short])
    keys = hashes + docs.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    order = np.argsort(keys)
    distinct = order[np.concatenate([[True], keys[order[1:]] != keys[order[:-1]]])] if len(order) else order
    distinct = distinct[np.argsort(docs[distinct], kind="stable")]
    return hashes[distinct], docs[distinct]


def size_classes(largest: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Smallest set size of each class, and the most n-grams in which linked sets of the class can differ.

    A class is wide enough that a linked set of another size is in the same or the next class.
    """
    lows = [1]
    while lows[-1] <= largest:
        lows.append(max(lows[-1] + 1, -(-lows[-1] * 100 * 100 // (least * least))))
    lows.append(max(lows[-1] + 1, -(-lows[-1] * 100 * 100 // (least * least))))
    sizes = np.array(lows, dtype=np.int64)
    return sizes[:-1], 2 * (sizes[1:] - 1) * (100 - least) // (100 + least)


def spare_parts(most: np.ndarray) -> np.ndarray:
    """Parts beyond the largest possible difference; more leave out more common passages and cost more rows."""
    return 3 + most // 6


def set_parts(hashes: np.ndarray, docs: np.ndarray, sizes: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Parts of every set: 48-bit hash, document (ascending), and a rule.

    The rule is 2 * (how many frequent parts to leave out) + (1 if the part was made for the next size class).
    """
    n = len(sizes)
    lows, most = size_classes(int(sizes.max(initial=1)), least)
    own = np.searchsorted(lows, sizes, side="right") - 1
    parts, owners, rules = [], [], []
    reaches_up = (sizes > 0) & (sizes * 100 // least >= lows[np.minimum(own + 1, len(lows) - 1)])
    for up, kind, member in ((0, own, sizes > 0), (1, own + 1, reaches_up)):
        kind = np.clip(kind, 0, len(lows) - 1)
        member = member & (most[kind] > 0)  # sets too small to differ link only if equal
        spare = spare_parts(most[kind])
        count = np.where(member, most[kind] + 1 + spare, 0)
        first = np.concatenate([[0], np.cumsum(count)])
        used = member[docs]
        own_hashes, own_docs = hashes[used], docs[used]
        part = ((own_hashes >> _HALF) * count[own_docs].astype(np.uint64) >> _HALF).astype(np.int64)
        at = first[own_docs] + part
        total = _sums(mixed(own_hashes + np.uint64(1)), at, first[-1])
        filled = np.flatnonzero(np.bincount(at, minlength=first[-1]))
        owner = np.searchsorted(first, filled, side="right") - 1
        label = (kind[owner] * (1 << 32) + filled - first[owner]).astype(np.uint64)
        lacking = count - np.bincount(owner, minlength=n)
        # If all parts on which two linked sets agree may be empty, that is what they share.
        bare = np.flatnonzero(member & (lacking > spare))
        parts += [mixed(total[filled] ^ mixed(label)), mixed(kind[bare].astype(np.uint64) + np.uint64(1 << 63))]
        owners += [owner, bare]
        left_out = 2 * np.maximum(spare - lacking, 0) + up
        rules += [left_out[owner], left_out[bare]]
    owners = np.concatenate(owners)
    order = np.argsort(owners, kind="stable")
    return np.concatenate(parts)[order] >> np.uint64(16), owners[order], np.concatenate(rules)[order]


def linked_in_block(sets: list[np.ndarray], least: int) -> np.ndarray:
    """For each of some sets, the first set of its connected component of links among them."""
    n = len(sets)
    sizes = np.array([len(s) for s in sets], dtype=np.int64)
    _, token, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(n), sizes)
    shared = times[token] > 1
    token, owner = np.unique(token[shared], return_inverse=True)[1], owner[shared]
    order = np.argsort(token, kind="stable")
    token, owner = token[order], owner[order]
    common = np.zeros((n, n), dtype=np.float32)
    width = 4096
    for low in range(0, int(token.max(initial=-1)) + 1, width):
        a, b = np.searchsorted(token, [low, low + width])
        matrix = np.zeros((n, width), dtype=np.float32)
        matrix[owner[a:b], token[a:b] - low] = 1
        common += matrix @ matrix.T
    common = common.astype(np.int64)
    links = 100 * common >= least * (sizes[:, None] + sizes - common)
    np.fill_diagonal(links, True)
    root = np.arange(n)
    while True:
        lower = np.where(links, root, n).min(axis=1)
        lower = lower[lower]
        if (lower == root).all():
            return root
        root = lower


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", words: int = 5, least: int = 80) -> DataFrame:
    """One row per row of `docs`: `key`, `n_shingles` and `component_id`, the smallest key of its class."""

    def measure(block: TextBlock) -> dict[str, np.ndarray]:
        hashes, owners = ngram_sets(block, words)
        sizes = np.bincount(owners, minlength=len(block))
        return {"n_shingles": sizes, "set_id": mixed(_sums(mixed(hashes), owners, len(block)) + sizes.astype(np.uint64)).view(np.int64)}

    def cut(block: TextBlock) -> dict[str, np.ndarray | pa.Array]:
        hashes, owners = ngram_sets(block, words)
        sizes = np.bincount(owners, minlength=len(block))
        parts, of, rules = set_parts(hashes, owners, sizes, least)
        items = pa.StructArray.from_arrays([pa.array(parts.view(np.int64)), pa.array(rules.astype(np.int32))], ["part", "rule"])
        name = mixed(_sums(mixed(hashes), owners, len(block)) + sizes.astype(np.uint64)).view(np.int64)
        return {"set_id": name, "parts": pa.ListArray.from_arrays(pa.array(np.searchsorted(of, np.arange(len(block) + 1)).astype(np.int32)), items)}

    def ngrams(block: TextBlock) -> dict[str, np.ndarray | pa.Array]:
        hashes, owners = ngram_sets(block, words)
        ends = np.searchsorted(owners, np.arange(len(block) + 1))
        return {"ngrams": pa.array([hashes[a:b].tobytes() for a, b in zip(ends, ends[1:])], pa.binary())}

    content = F.xxhash64("text")
    texts = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text")).withColumn("content", content)
    names = [StructField("n_shingles", LongType()), StructField("set_id", LongType())]
    sets = written(with_text_columns(texts, "text", measure, StructType(names)).drop("text"), "ngram-sets")

    # The parts are many and used twice; making them again is cheaper than keeping them.
    entries = with_text_columns(texts, "text", cut, StructType([names[1], StructField("parts", PARTS)])).select("set_id", F.inline("parts"))
    common = entries.groupBy("part").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    place = F.row_number().over(Window.partitionBy("set_id", "rule").orderBy(F.desc("n"), "part"))
    kept = entries.join(common, "part").distinct().withColumn("place", place).where(F.col("place") > F.floor(F.col("rule") / 2))
    matrix = written(kept.select("set_id", "part").distinct(), "set-parts")

    # The smallest set with a part seeds a group; following parts twice gathers what is similar.
    seeds = matrix.groupBy("part").agg(F.min("set_id").alias("near"))
    near = matrix.join(seeds, "part").groupBy("set_id").agg(F.min("near").alias("near"))
    wider = matrix.join(near, "set_id").groupBy("part").agg(F.min("near").alias("near"))
    groups = written(matrix.join(wider, "part").groupBy("set_id").agg(F.min("near").alias("group")), "set-groups")
    # Which groups' unions hold a part.  Of two groups, the sets of the one with the larger name visit the other.
    unions = matrix.join(groups, "set_id").select("part", "group").distinct()
    visits = matrix.join(groups.withColumnRenamed("group", "own"), "set_id").join(unions, "part").where(F.col("group") < F.col("own"))
    opened = written(groups.select("set_id", "group").union(visits.select("set_id", "group").distinct()), "opened-groups")
    blocks = opened.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / BLOCK_SETS).alias("blocks"), F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    block = F.pmod(F.xxhash64("set_id"), F.col("blocks"))
    cells = (
        opened.join(blocks, "group")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)))
        .groupBy("set_id")
        .agg(F.collect_list(F.struct("group", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"))).alias("cells"))
    )
    # One text stands for each set; its n-grams are made again rather than kept for all texts.
    chosen = sets.groupBy("set_id").agg(F.min(F.struct("content", "key")).alias("one")).join(cells, "set_id")
    chosen = written(chosen.select("set_id", F.col("one.content").alias("_content"), F.col("one.key").alias("_key"), "cells"), "compared-sets")
    compared = texts.join(broadcast_if_small(chosen), (F.col("content") == F.col("_content")) & F.col("key").eqNullSafe(F.col("_key")))
    compared = with_text_columns(compared.select("text", "set_id", "cells"), "text", ngrams, StructType([StructField("ngrams", BinaryType())]))

    def compare(cell: pa.Table) -> pa.Table:
        names, first = np.unique(cell["set_id"].to_numpy(), return_index=True)
        grams = cell["ngrams"]
        root = linked_in_block([np.frombuffer(grams[int(i)].as_py(), dtype=np.uint64) for i in first], least)
        return pa.table({"a": names, "b": names[root]})

    compare.__annotations__ = {"cell": pa.Table, "return": pa.Table}
    links = compared.select("set_id", "ngrams", F.inline("cells")).groupBy("group", "low", "high").applyInArrow(compare, "a long, b long")
    classes = connected_components(links)
    named = sets.select("key", "n_shingles", "set_id").join(classes.select(F.col("node").alias("set_id"), "component"), "set_id", "left")
    named = named.withColumn("class", F.coalesce("component", "set_id"))
    least_key = named.groupBy("class").agg(F.min("key").alias("least_key"))
    component = F.when(F.col("n_shingles") > 0, F.col("least_key")).otherwise(F.col("key"))
    return named.join(least_key, "class").select(F.col("key").alias(key), "n_shingles", component.alias("component_id"))
