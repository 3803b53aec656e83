"""Many texts as one byte array, for column-at-a-time work inside a task.

A `TextBlock` holds some megabytes of UTF-8 text with the offset of every
document.  Words, lines, their 64-bit hashes and per-document counts come from
whole-array operations, so no Python code runs per word.  Words are maximal runs
of bytes outside a separator set and never cross documents.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

#: Texts are cut into blocks of about this many bytes, which keeps a worker small; a longer text is a block of its own.
BLOCK_BYTES = 1 << 18

_MULTIPLIER = 0x9E3779B97F4A7C15
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWERED = np.arange(256)
_LOWERED[65:91] += 32
_LOWERED_VALUES = _BYTE_VALUES[_LOWERED]
_powers: dict[int, np.ndarray] = {}

WHITE_SPACE = np.zeros(256, dtype=bool)
WHITE_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


def _powers_of(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1) modulo 2**64, kept between calls and grown by doubling."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        size = max(BLOCK_BYTES + 1, 1 << (n - 1).bit_length())
        known = np.full(size, base, dtype=np.uint64)
        known[0] = 1
        np.multiply.accumulate(known, out=known)
        _powers[base] = known
    return known[:n]


def mixed(values: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit values, so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class TextBlock:
    """Documents `0 .. n-1`; document i is `data[starts[i]:starts[i + 1]]`."""

    def __init__(self, data: np.ndarray, starts: np.ndarray):
        self.data = data
        self.starts = starts

    def __len__(self) -> int:
        return len(self.starts) - 1

    def take(self, rows: np.ndarray) -> TextBlock:
        """The block of the documents `rows` (indices in ascending order)."""
        sizes = np.diff(self.starts)
        chosen = np.zeros(len(self), dtype=bool)
        chosen[rows] = True
        return TextBlock(self.data[np.repeat(chosen, sizes)], np.concatenate([[0], np.cumsum(sizes[rows])]))

    def count_in_documents(self, flags: np.ndarray) -> np.ndarray:
        """Per document, how many of its bytes are flagged."""
        running = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
        return running[self.starts[1:]] - running[self.starts[:-1]]

    def runs(self, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Maximal runs of flagged bytes, cut at document ends: start, end, document."""
        if not len(self.data):
            empty = np.zeros(0, dtype=np.int64)
            return empty, empty, empty
        edge = np.zeros(len(self.data) + 1, dtype=bool)
        edge[self.starts] = True
        before = np.concatenate([[False], inside])
        after = np.concatenate([inside, [False]])
        begins = np.flatnonzero(after & (~before | edge))
        ends = np.flatnonzero(before & (~after | edge))
        return begins, ends, np.searchsorted(self.starts, begins, side="right") - 1

    @cached_property
    def words(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """White-space-separated words: start, end, document."""
        return self.runs(~WHITE_SPACE[self.data])

    @cached_property
    def n_words(self) -> np.ndarray:
        return np.bincount(self.words[2], minlength=len(self))

    def hashes(self, begins: np.ndarray, ends: np.ndarray, lower: bool = False) -> np.ndarray:
        """64-bit hashes of byte ranges, equal for equal bytes wherever they stand; `lower` folds A-Z."""
        running = self._running_lower if lower else self._running
        return mixed((running[ends] - running[begins]) * _powers_of(_INVERSE, len(running))[begins])

    @cached_property
    def _running(self) -> np.ndarray:
        return self._running_sum(_BYTE_VALUES)

    @cached_property
    def _running_lower(self) -> np.ndarray:
        return self._running_sum(_LOWERED_VALUES)

    def _running_sum(self, values: np.ndarray) -> np.ndarray:
        out = np.zeros(len(self.data) + 1, dtype=np.uint64)
        np.cumsum(values[self.data] * _powers_of(_MULTIPLIER, len(self.data)), out=out[1:])
        return out

    def shingles(self, size: int, lower: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of all runs of `size` words: hash, index of the first word, document."""
        begins, ends, docs = self.words
        words = self.hashes(begins, ends, lower)
        n = len(words) - size + 1
        if n <= 0:
            empty = np.zeros(0, dtype=np.int64)
            return empty.astype(np.uint64), empty, empty
        value = words[:n].copy()
        for i in range(1, size):
            value = value * np.uint64(_MULTIPLIER) + words[i : n + i]
        first = np.flatnonzero(docs[:n] == docs[size - 1 :])
        return mixed(value[first]), first, docs[first]


def text_blocks(column: pa.Array, block_bytes: int = BLOCK_BYTES) -> Iterator[tuple[int, int, TextBlock]]:
    """Cuts an Arrow string or binary column into blocks: first row, end row, block.  Null counts as empty."""
    n = len(column)
    if not n:
        return
    wide = pa.types.is_large_string(column.type) or pa.types.is_large_binary(column.type)
    _, offsets, data = column.fill_null("" if pa.types.is_string(column.type) or pa.types.is_large_string(column.type) else b"").buffers()
    at = column.offset if column.null_count == 0 else 0
    starts = np.frombuffer(offsets, dtype=np.int64 if wide else np.int32)[at : at + n + 1].astype(np.int64)
    everything = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, dtype=np.uint8)
    first = 0
    while first < n:
        end = max(first + 1, int(np.searchsorted(starts, starts[first] + block_bytes, side="right")) - 1)
        yield first, end, TextBlock(everything[starts[first] : starts[end]], starts[first : end + 1] - starts[first])
        first = end


def unused_name(df: DataFrame, name: str) -> str:
    """`name`, with as many underscores in front as it takes to differ from the columns of `df`."""
    while name.lower() in {c.lower() for c in df.columns}:
        name = f"_{name}"
    return name


def with_text_columns(
    docs: DataFrame, text: str, measure: Callable[[TextBlock], dict[str, np.ndarray | pa.Array]], schema: StructType
) -> DataFrame:
    """`docs` with the columns of `schema`, which `measure` computes from the text column block by block.

    Only the text travels to Python.  A new column replaces one of the same name.
    """
    types = [to_arrow_type(field.dataType) for field in schema]

    def run(texts: pa.Array) -> pa.Array:
        parts = [measure(block) for _, _, block in text_blocks(texts)]
        columns = []
        for field, kind in zip(schema, types):
            chunks = [pa.array(part[field.name], type=kind) if isinstance(part[field.name], np.ndarray) else part[field.name].cast(kind) for part in parts]
            columns.append(pa.concat_arrays(chunks) if chunks else pa.array([], type=kind))
        return pa.StructArray.from_arrays(columns, fields=[pa.field(f.name, kind) for f, kind in zip(schema, types)])

    run.__annotations__ = {"texts": pa.Array, "return": pa.Array}
    # Marked as not deterministic so that no filter on its results runs it a second time.
    found = F.arrow_udf(run, schema).asNondeterministic()
    names = {field.name for field in schema}
    others = [F.col(f"`{c}`") for c in docs.columns if c not in names]
    result = unused_name(docs, "measured")
    return docs.select(*others, found(F.col(f"`{text}`")).alias(result)).select(
        *others, *[F.col(f"{result}.`{field.name}`").alias(field.name) for field in schema]
    )
