"""Best-fit packing of tokenised documents into sequences of fixed capacity.

Documents are tokenised in the reading tasks; only ones longer than a sequence are
cut, into full pieces and one shorter first piece.  Pieces are dealt at random to
shards of bounded size, and each shard is packed by large-item matching: at most
two pieces above a third of the capacity fit into a sequence, so these are paired
first, the largest with the largest partner that fits; smaller pieces then go,
largest first, to the sequence with the smallest gap that takes them.

Defined cases: null counts as an empty text, which is one closing token; equal rows
are packed each; an empty table gives an empty result; columns named like added
ones are replaced.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from recordflow.llm.storage import written
from recordflow.llm.text_block import unused_name

#: How byte-level vocabularies of this family split text before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: White space that the split pattern would go through step by step until its stack is full.
LONG_SPACE = re.compile("[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{1000,}")

PIECE = "array<struct<piece:int,start:bigint,length:bigint,ids_crc32:bigint,ids:array<int>>>"


@cache
def tokenizer(path: str) -> tiktoken.Encoding:
    """The byte-level tokenizer of a rank file: one base64 token and its id on each line."""
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(path), pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def encoded(encoding: tiktoken.Encoding, text: str) -> list[int]:
    """The ids of `text`, however long its white space.

    The split pattern makes all white space one piece, but for a last character that has text after it:
    that belongs to the next piece.  Long white space is cut out by this rule and encoded by itself.
    """
    ids, at = [], 0
    for space in LONG_SPACE.finditer(text):
        end = space.end() - (space.end() < len(text))
        ids += encoding.encode_ordinary(text[at : space.start()])
        ids += encoding._encode_single_piece(text[space.start() : end])
        at = end
    return ids + encoding.encode_ordinary(text[at:])


def document_pieces(docs: DataFrame, ranks_path: str, capacity: int = 2048, text: str = "text", end_id: int = 0, keep_ids: bool = False) -> DataFrame:
    """One row per piece: the columns of `docs` but the text, and `piece`, `start`, `length`, `ids_crc32`, `ids`.

    `end_id` closes every document.  `ids` is null unless `keep_ids`.  `ranks_path` must exist on every executor.
    """

    def cut(texts: pa.Array) -> pa.Array:
        encoding = tokenizer(ranks_path)
        rows = []
        for value in texts:
            ids = np.array([*encoded(encoding, value.as_py() or ""), end_id], dtype="<u4")
            first = len(ids) % capacity or capacity
            ends = [*range(first, len(ids), capacity), len(ids)]
            rows.append(
                [
                    {"piece": i, "start": a, "length": b - a, "ids_crc32": zlib.crc32(ids[a:b].tobytes()), "ids": ids[a:b].astype(np.int32) if keep_ids else None}
                    for i, (a, b) in enumerate(zip([0, *ends], ends))
                ]
            )
        fields = [("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids_crc32", pa.int64()), ("ids", pa.list_(pa.int32()))]
        return pa.array(rows, type=pa.list_(pa.struct(fields)))

    cut.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    added = ("piece", "start", "length", "ids_crc32", "ids")
    others = [F.col(f"`{c}`") for c in docs.columns if c != text and c not in added]
    pieces = unused_name(docs, "pieces")
    cut_up = docs.select(*others, F.arrow_udf(cut, PIECE).asNondeterministic()(F.col(f"`{text}`")).alias(pieces))
    return cut_up.select(*others, F.inline(pieces))


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The sequence (from 0) and the offset of every piece, by large-item matching and best fit."""
    sequence, offset = np.zeros(len(lengths), dtype=np.int64), np.zeros(len(lengths), dtype=np.int64)
    order = np.argsort(-lengths, kind="stable").tolist()
    size = lengths.tolist()
    unpaired, present = defaultdict(list), 0  # large pieces by length, and a bit for each length that there is
    n_large = int((3 * lengths > capacity).sum())
    for i in reversed(order[:n_large]):
        unpaired[size[i]].append(i)
        present |= 1 << size[i]
    gaps, open_ = defaultdict(list), 0  # sequences by what is free in them, likewise
    used = 0

    def pop(stacks: dict[int, list[int]], mask: int, key: int) -> tuple[int, int]:
        value = stacks[key].pop()
        return value, mask if stacks[key] else mask & ~(1 << key)

    while present:
        i, present = pop(unpaired, present, present.bit_length() - 1)
        free = capacity - size[i]
        sequence[i] = used
        partner = (present & ((1 << (free + 1)) - 1)).bit_length() - 1
        if partner > 0:
            j, present = pop(unpaired, present, partner)
            sequence[j], offset[j] = used, size[i]
            free -= partner
        if free:
            gaps[free].append(used)
            open_ |= 1 << free
        used += 1
    for i in order[n_large:]:
        fitting = open_ >> size[i]
        if fitting:
            gap = size[i] + (fitting & -fitting).bit_length() - 1
            sequence[i], open_ = pop(gaps, open_, gap)
        else:
            gap, sequence[i], used = capacity, used, used + 1
        offset[i] = capacity - gap
        if gap > size[i]:
            gaps[gap - size[i]].append(int(sequence[i]))
            open_ |= 1 << (gap - size[i])
    return sequence, offset


def packed(pieces: DataFrame, capacity: int = 2048, shard_pieces: int = 8192) -> DataFrame:
    """`pieces` with `sequence_id` and `offset`.  Pieces are written once, so that numbers hold when tasks run again."""
    pieces = pieces.drop("sequence_id", "offset")
    shard = unused_name(pieces, "shard")
    table = written(pieces.withColumn(shard, F.xxhash64(F.monotonically_increasing_id())), "document-pieces")
    shards = max(1, -(-table.count() // shard_pieces))

    def pack(group: pa.Table) -> pa.Table:
        sequence, offset = best_fit(group["length"].to_numpy(), capacity)
        first = group[shard][0].as_py() << 32
        return group.drop_columns([shard]).append_column("sequence_id", pa.array(first + sequence)).append_column("offset", pa.array(offset))

    pack.__annotations__ = {"group": pa.Table, "return": pa.Table}
    schema = StructType([*pieces.schema.fields, StructField("sequence_id", LongType()), StructField("offset", LongType())])
    return table.withColumn(shard, F.pmod(F.col(shard), F.lit(shards))).groupBy(shard).applyInArrow(pack, schema)


def sequences(pieces: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per sequence of packed pieces that kept their ids: `sequence_id`, `n_tokens`, the documents, `input_ids`."""
    parts = F.array_sort(F.collect_list(F.struct("offset", F.col(key).alias("key"), "ids")))
    return (
        pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("n_tokens"), parts.alias("parts"))
        .select("sequence_id", "n_tokens", F.col("parts.key").alias(f"{key}s"), F.flatten("parts.ids").alias("input_ids"))
    )
