"""Removal of long substrings that stand anywhere else, by column-wise suffix sorting.

A byte goes if it lies in a string of `length` bytes that also starts at another
place, in the same text or another.  Sorting all suffixes of a corpus in one piece
is impossible, so:

1. Each window of `length` bytes picks an anchor: of the shorter strings in it, the
   one with the smallest hash, the leftmost of equals.  Equal windows pick the same
   anchor at the same distance, so only windows around anchors that occur twice can
   be repeated.
2. The surroundings of repeated anchors travel to the anchor's task, lined up at the
   anchor.  There they are sorted column by column from the right: every round puts
   one more symbol in front of each string and updates the order of all suffixes and
   the common prefixes of neighbours, as in building a collection's Burrows-Wheeler
   transform.  Columns are read one after another from a temporary file, so a round
   needs memory for one column only.
3. A window is repeated exactly if a neighbour shares `length` symbols with it.

Equal texts are handled once, and are repeated as a whole.

Defined cases: null counts as an empty text; texts shorter than `length` keep all;
an empty table gives an empty result; columns named `kept` or `spans` are replaced.
"""

from __future__ import annotations

import tempfile
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from recordflow.llm.storage import written
from recordflow.llm.text_block import TextBlock, unused_name, with_text_columns
from recordflow.operators.joins import broadcast_if_small

#: Bytes of an anchor.
ANCHOR_BYTES = 48
#: Strings that are sorted together, if their anchors allow it.
SORTED_STRINGS = 1 << 15

_PLACE_BITS = np.uint64(28)
ANCHORS = ArrayType(StructType([StructField("anchor", LongType()), StructField("at", IntegerType()), StructField("first", IntegerType()), StructField("last", IntegerType())]))


def anchors(block: TextBlock, length: int, size: int = ANCHOR_BYTES) -> tuple[np.ndarray, ...]:
    """The anchors of all windows: hash, document, and in its bytes the anchor's place and the first and last window."""
    n = len(block.data) - length + 1
    if n <= 0:
        return (np.zeros(0, dtype=np.int64),) * 5
    begins = np.arange(len(block.data) - size + 1)
    hashes = block.hashes(begins, begins + size)
    least = hashes >> _PLACE_BITS << _PLACE_BITS | begins.astype(np.uint64)
    width, reach = length - size + 1, 1
    while 2 * reach <= width:
        least = np.minimum(least[:-reach], least[reach:])
        reach *= 2
    least = np.minimum(least[:n], least[width - reach :][:n])
    place = (least & np.uint64((1 << 28) - 1)).astype(np.int64)
    # A window is real if it lies in one document.
    room = np.diff(block.starts) - length + 1
    owner = np.repeat(np.arange(len(block)), np.maximum(room, 0))
    real = block.starts[owner] + np.arange(len(owner)) - (np.cumsum(np.maximum(room, 0)) - np.maximum(room, 0))[owner]
    place = place[real]
    change = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (owner[1:] != owner[:-1])])) if len(place) else place
    last = np.concatenate([change[1:], [len(place)]])[: len(change)] - 1
    docs = owner[change]
    base = block.starts[docs]
    return hashes[place[change]].view(np.int64), docs, place[change] - base, real[change] - base, real[last] - base


def repeated_starts(columns: np.ndarray, length: int) -> np.ndarray:
    """Whether `length` symbols from each place on equal those of another string at the same column.

    `columns[c]` has the symbols of all strings at column c; 0 is outside of a string.
    """
    n_columns, n = columns.shape
    starts = n_columns - length + 1
    repeated = np.zeros((starts, n), dtype=bool)
    order = np.arange(n)
    ends = np.full(n + 1, n_columns, dtype=np.int32)  # ends[i]: where order[i - 1] and order[i] stop being equal
    for c in range(n_columns - 1, -1, -1):
        symbol = columns[c][order]
        moved = np.argsort(symbol, kind="stable")
        symbol = symbol[moved]
        same = np.flatnonzero((symbol[1:] == symbol[:-1]) & (symbol[1:] > 0)) + 1
        before, after = moved[same - 1] + 1, moved[same] + 1
        renewed = np.full(n + 1, c, dtype=np.int32)
        if c < length:  # ends before `length` can't become a full match any more
            alive = np.minimum(ends[before], ends[after - 1]) >= length
            same, before, after = same[alive], before[alive], after[alive]
        if len(same):
            spans = np.empty(2 * len(same), dtype=np.int64)
            spans[::2], spans[1::2] = before, after
            renewed[same] = np.minimum.reduceat(ends, spans)[::2]
        order, ends = order[moved], renewed
        if c < starts:
            full = ends >= c + length
            repeated[c, order] = full[:-1] | full[1:]
    return repeated


def _repeated_spans(rows: pa.Table, length: int) -> pa.RecordBatch:
    """The repeated stretches of texts around anchors: content, start, end."""
    width = length - ANCHOR_BYTES + 1
    at, first = rows["at"].to_numpy(), rows["first"].to_numpy()
    around = rows["around"].combine_chunks()
    n = len(rows)
    sizes = np.diff(np.frombuffer(around.buffers()[1], dtype=np.int32)[around.offset : around.offset + n + 1])
    data = np.frombuffer(around.buffers()[2], dtype=np.uint8)[np.frombuffer(around.buffers()[1], dtype=np.int32)[around.offset] :]
    shift = first - at + width - 1
    with tempfile.TemporaryFile() as file:
        columns = np.memmap(file, dtype=np.uint16, shape=(width - 1 + length, n))
        begins = np.concatenate([[0], np.cumsum(sizes)])
        for low in range(0, n, 1024):
            some = slice(low, min(low + 1024, n))
            owner = np.repeat(np.arange(some.start, some.stop), sizes[some])
            byte = np.arange(begins[some.start], begins[some.stop])
            columns[byte - begins[owner] + shift[owner], owner] = data[byte].astype(np.uint16) + 1
        found = repeated_starts(columns, length).T
        del columns
    edge = np.diff(np.pad(found, ((0, 0), (1, 1))).astype(np.int8), axis=1)
    string, begin = np.nonzero(edge == 1)
    end = np.nonzero(edge == -1)[1] - 1 + length
    base = (first - shift)[string]
    content = rows["content"].to_numpy()[string]
    return pa.RecordBatch.from_arrays([pa.array(content), pa.array((base + begin).astype(np.int32)), pa.array((base + end).astype(np.int32))], ["content", "start", "end"])


def united(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """The same stretches, with those that touch or overlap made one."""
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1][1]:
            out[-1] = out[-1][0], max(end, out[-1][1])
        else:
            out.append((start, end))
    return out


def repeated_spans(texts: DataFrame, length: int) -> DataFrame:
    """`content` and its repeated `spans` (bytes, end exclusive, apart from each other) for texts that have any."""

    def find(block: TextBlock) -> dict[str, pa.Array]:
        hashes, docs, at, first, last = anchors(block, length)
        items = pa.StructArray.from_arrays([pa.array(hashes), *(pa.array(x.astype(np.int32)) for x in (at, first, last))], ["anchor", "at", "first", "last"])
        return {"anchors": pa.ListArray.from_arrays(pa.array(np.searchsorted(docs, np.arange(len(block) + 1)).astype(np.int32)), items)}

    def surroundings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content, text, places in zip(*(batch.column(c) for c in ("content", "text", "places"))):
                raw = text.as_py().encode()
                strings, again = {}, []
                for p in sorted(places.as_py(), key=lambda p: p["first"]):
                    around = raw[p["first"] : p["last"] + length]
                    if strings.setdefault((p["anchor"], around), p) is not p:
                        # All of it stands in this text before, as in a run of one word: that settles both places.
                        again += [(q["first"], q["first"] + len(around)) for q in (strings[p["anchor"], around], p)]
                rows = [(anchor, p["at"], p["first"], None, around) for (anchor, around), p in strings.items()]
                rows += [(content.as_py(), None, start, end, None) for start, end in united(again)]
                columns = zip(*rows)
                arrays = [pa.array(next(columns), kind) for kind in (pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())]
                yield pa.RecordBatch.from_arrays([pa.array([content.as_py()] * len(rows)), *arrays], ["content", "anchor", "at", "first", "end", "around"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            settled = batch.filter(pc.is_null(batch["around"]))
            yield pa.RecordBatch.from_arrays([settled["content"], settled["first"], settled["end"]], ["content", "start", "end"])
            waiting.append(batch.filter(pc.is_valid(batch["around"])))
            if sum(map(len, waiting)) >= SORTED_STRINGS:
                rows = pa.Table.from_batches(waiting)
                anchor = rows["anchor"].to_numpy()
                whole = int(np.searchsorted(anchor, anchor[-1]))  # the last anchor may go on in the next batch
                if whole:
                    yield _repeated_spans(rows.slice(0, whole), length)
                    waiting = rows.slice(whole).to_batches()
        if sum(map(len, waiting)):
            yield _repeated_spans(pa.Table.from_batches(waiting), length)

    def merge(found: pa.Array) -> pa.Array:
        out = [[{"start": a, "end": b} for a, b in united((s["start"], s["end"]) for s in spans.as_py())] for spans in found]
        return pa.array(out, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())])))

    merge.__annotations__ = {"found": pa.Array, "return": pa.Array}
    copies = texts.groupBy("content").agg(F.count(F.lit(1)).alias("n"), F.first(F.octet_length("text")).alias("end"))
    copies = copies.where((F.col("n") > 1) & (F.col("end") >= length)).select("content", F.lit(0).alias("start"), "end")
    places = written(with_text_columns(texts, "text", find, StructType([StructField("anchors", ANCHORS)])).select("content", F.inline("anchors")), "text-anchors")
    one = F.xxhash64("content", "at")  # equal texts have equal places, which don't count as two
    twice = places.groupBy("anchor").agg(F.min(one).alias("low"), F.max(one).alias("high")).where(F.col("low") != F.col("high")).select("anchor")
    wanted = places.join(twice, "anchor").groupBy("content").agg(F.collect_set(F.struct("anchor", "at", "first", "last")).alias("places"))
    distinct = texts.groupBy("content").agg(F.first("text").alias("text"))
    strings = distinct.join(wanted, "content").mapInArrow(surroundings, "content long, anchor long, at int, first int, end int, around binary")
    spans = strings.repartition("anchor").sortWithinPartitions("anchor").mapInArrow(sort, "content long, start int, end int")
    together = F.arrow_udf(merge, "array<struct<start:int,end:int>>").asNondeterministic()
    return spans.union(copies).groupBy("content").agg(F.collect_list(F.struct("start", "end")).alias("found")).select("content", together("found").alias("spans"))


def without_repeats(docs: DataFrame, text: str = "text", length: int = 200) -> DataFrame:
    """`docs` with `spans`, the byte ranges to remove, and `kept`, the remaining bytes."""
    whole = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    content = F.xxhash64(whole)
    spans = written(repeated_spans(docs.select(content.alias("content"), whole.alias("text")), length), "repeated-spans")
    key = unused_name(docs, "content_key")
    joined = docs.drop("spans", "kept", "_content", "_spans").withColumn(key, content)
    joined = joined.join(broadcast_if_small(spans.select(F.col("content").alias("_content"), F.col("spans").alias("_spans"))), F.col(key) == F.col("_content"), "left")
    raw = whole.cast("binary")
    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("at"))
    step = lambda state, span: F.struct(F.concat(state["kept"], F.substring(raw, state["at"] + 1, span["start"] - state["at"])).alias("kept"), span["end"].alias("at"))
    rest = lambda state: F.concat(state["kept"], F.substring(raw, state["at"] + 1, F.octet_length(raw)))
    kept = F.when(F.col("_spans").isNull(), raw).otherwise(F.aggregate("_spans", start, step, rest))
    return joined.withColumns({"spans": F.coalesce("_spans", F.array().cast("array<struct<start:int,end:int>>")), "kept": kept}).drop(key, "_content", "_spans")
