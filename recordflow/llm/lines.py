"""Removal of lines that stand in an earlier place of the corpus.

Two lines are equal if they have the same words, whatever the case of A-Z and the
white space between them.  Digests of all lines are grouped over the whole corpus; the
earliest occurrence, in the document with the smallest key and there the first, stays,
and the others go with their line feed.  Documents are written with a row number first,
which ranks those that share a key.

A frequent line is one row per task when digests are grouped, and its documents are dealt
to 64 shares when they learn that it goes, so no line's documents meet in one task.

Defined cases: lines without a word always stay; a null text counts as empty; null keys
rank last; repeated rows are documents of their own, of which the first keeps its lines; an
empty table gives an empty result; added columns replace those of the same name.
"""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.llm.storage import written
from recordflow.llm.text_block import TextBlock, mixed, text_blocks, unused_name
from recordflow.operators.joins import broadcast_if_small

#: Parts to which the documents of one line are dealt; a 64-bit mask tells which of them a line needs.
SHARES = 64

_STEP = 0x9E3779B97F4A7C15
_STEP_BACK = pow(_STEP, -1, 1 << 64)
_SPAN = pa.struct([("start", pa.int32()), ("end", pa.int32())])
_CLEANED = "struct<kept:string,kept_spans:array<struct<start:int,end:int>>,n_lines:bigint,n_removed:bigint>"


class Lines(NamedTuple):
    """The lines of a block with their line feeds, and two 64-bit digests of each line that has words."""

    begins: np.ndarray
    ends: np.ndarray
    worded: np.ndarray  # indices of the lines with words
    documents: np.ndarray  # of the lines with words
    digest: np.ndarray
    second: np.ndarray

    @property
    def in_document(self) -> np.ndarray:
        """Values that are equal for equal lines of one document only."""
        return in_document(self.digest, self.documents)


def in_document(digest: np.ndarray, documents: np.ndarray) -> np.ndarray:
    return digest ^ mixed(documents.astype(np.uint64) + np.uint64(1))


def _powers(base: int, n: int) -> np.ndarray:
    values = np.full(n, base, dtype=np.uint64)
    values[:1] = 1
    return np.multiply.accumulate(values)


def lines_of(block: TextBlock) -> Lines:
    edges = np.unique(np.concatenate([block.starts[:-1], np.flatnonzero(block.data == 10) + 1]))
    begins = edges[edges < len(block.data)]
    ends = np.append(begins[1:], len(block.data))[: len(begins)]
    first_byte, end_byte, documents = block.words
    line = np.searchsorted(begins, first_byte, side="right") - 1
    first = np.flatnonzero(np.diff(line, prepend=-1))  # the first word of each line that has any
    words = block.hashes(first_byte, end_byte, lower=True)
    forth, back = _powers(_STEP, len(words)), _powers(_STEP_BACK, len(words))
    digests = (mixed(np.add.reduceat(w * forth, first) * back[first]) if len(first) else w for w in (words, mixed(words + np.uint64(1))))
    return Lines(begins, ends, line[first], documents[first], *digests)


def _digests(texts: pa.Array) -> pa.Array:
    """The digests of every text's different lines."""
    parts = []
    for _, _, block in text_blocks(texts):
        lines = lines_of(block)
        once = np.sort(np.unique(lines.in_document, return_index=True)[1])
        pairs = pa.StructArray.from_arrays([pa.array(d[once].view(np.int64)) for d in (lines.digest, lines.second)], ["digest", "second"])
        offsets = np.searchsorted(lines.documents[once], np.arange(len(block) + 1))
        parts.append(pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pairs))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.list_(pa.struct([("digest", pa.int64()), ("second", pa.int64())])))


def _without(texts: pa.Array, gone: pa.Array) -> pa.Array:
    """Every text without the lines in `gone` and without lines that it has before."""
    parts = []
    for start, end, block in text_blocks(texts):
        lines = lines_of(block)
        known = gone.slice(start, end - start)
        owner = np.repeat(np.arange(len(block)), known.value_lengths().fill_null(0).to_numpy())
        earlier = in_document(known.flatten().to_numpy().view(np.uint64), owner)
        again = np.ones(len(lines.worded), dtype=bool)
        again[np.unique(lines.in_document, return_index=True)[1]] = False
        removed = again | np.isin(lines.in_document, earlier)
        stays = np.ones(len(lines.begins), dtype=bool)
        stays[lines.worded[removed]] = False
        kept = np.repeat(stays, lines.ends - lines.begins)
        sizes = np.concatenate([[0], np.cumsum(block.count_in_documents(kept))]).astype(np.int32)
        text = pa.StringArray.from_buffers(len(block), pa.py_buffer(sizes), pa.py_buffer(block.data[kept]))
        begins, ends, documents = block.runs(kept)
        points = np.concatenate([[0], np.cumsum(block.data & 0xC0 != 0x80)])  # code points before each byte
        base = points[block.starts[documents]]
        spans = pa.StructArray.from_arrays([pa.array((points[at] - base).astype(np.int32)) for at in (begins, ends)], fields=list(_SPAN))
        offsets = pa.array(np.searchsorted(documents, np.arange(len(block) + 1)).astype(np.int32))
        counts = [pa.array(np.bincount(d, minlength=len(block))) for d in (lines.documents, lines.documents[removed])]
        parts.append(pa.StructArray.from_arrays([text, pa.ListArray.from_arrays(offsets, spans), *counts], ["kept", "kept_spans", "n_lines", "n_removed"]))
    empty = pa.struct([("kept", pa.string()), ("kept_spans", pa.list_(_SPAN)), ("n_lines", pa.int64()), ("n_removed", pa.int64())])
    return pa.concat_arrays(parts) if parts else pa.array([], empty)


def _column_function(run: Callable[..., pa.Array], kind: str, *names: str):
    run.__annotations__ = {name: pa.Array for name in (*names, "return")}
    return F.arrow_udf(run, kind).asNondeterministic()  # so that no filter on its result runs it again


def repeated_lines(docs: DataFrame, key: str, text: str, row: str) -> DataFrame:
    """The lines that documents have to give up to earlier ones: `row`, a document's number, and `gone` (digests)."""
    digests = _column_function(_digests, "array<struct<digest:bigint,second:bigint>>", "texts")
    rank = F.struct(F.col(f"`{key}`").isNull(), F.col(f"`{key}`"), F.col(row))
    lines = written(docs.select(rank.alias("rank"), F.col(row).alias("row"), digests(F.col(f"`{text}`")).alias("lines")).select("rank", "row", F.inline("lines")), "line-digests")
    share = F.pmod(F.xxhash64("row"), F.lit(SHARES)).cast("int")
    places = lines.groupBy("digest", "second").agg(
        F.min("rank").alias("first"),
        F.min("row").alias("low"),
        F.max("row").alias("high"),
        F.bit_or(F.call_function("shiftleft", F.lit(1).cast("long"), share)).alias("shares"),
    )
    needed = F.filter(F.sequence(F.lit(0), F.lit(SHARES - 1)), lambda s: F.call_function("getbit", F.col("shares"), s) == 1)
    places = places.where(F.col("low") != F.col("high")).select("digest", "second", F.col("first")[row].alias("first"), F.explode(needed).alias("share"))
    later = lines.drop("rank").withColumn("share", share).join(places, ["digest", "second", "share"]).where(F.col("row") != F.col("first"))
    return later.groupBy("row").agg(F.collect_set("digest").alias("gone"))


def without_repeated_lines(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """`docs` with `kept`, the text that is left; `kept_spans`, its stretches in the original (code points, end
    exclusive); `n_lines`, the lines with words; and `n_removed`, how many of them went."""
    added = ("kept", "kept_spans", "n_lines", "n_removed")
    row = unused_name(docs, "row")
    numbered = written(docs.withColumn(row, F.monotonically_increasing_id()), "numbered-documents")
    gone = broadcast_if_small(written(repeated_lines(numbered, key, text, row), "repeated-lines"))
    cleaned = _column_function(_without, _CLEANED, "texts", "gone")(F.col(f"d.`{text}`"), F.col("g.gone"))
    others = [F.col(f"d.`{c}`") for c in docs.columns if c not in added]
    found = numbered.alias("d").join(gone.alias("g"), F.col(f"d.{row}") == F.col("g.row"), "left").select(F.struct(*others).alias("row"), cleaned.alias("result"))
    return found.select("row.*", "result.*")
