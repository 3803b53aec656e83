"""Byte offsets of lines within their files, and N-line records.

The offset of a line is the sum of (UTF-8 bytes + 1 line feed) over the
earlier lines of its file.  A file may hold a third of all lines, so the
running sum is never taken over a whole file in one window: lines are cut
into chunks of consecutive line numbers, each chunk's byte total is summed
first (a small table), and the running sum inside a chunk is bounded by the
chunk size.  The result does not depend on how files were split for reading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.functions import byte_length, strip_cr

# Lines per chunk of the two-level running sum; bounds the rows of any one window.
CHUNK_LINES = 1 << 16


def with_offsets(lines: DataFrame, chunk_lines: int = CHUNK_LINES) -> DataFrame:
    """Add `offset` (bigint) and `_chunk` to a line table with `path`, `line_no`, `line`."""
    sized = lines.withColumn("_chunk", F.floor((F.col("line_no") - 1) / F.lit(chunk_lines))).withColumn(
        "_size", (byte_length("line") + 1).cast("long")
    )
    chunk_totals = sized.groupBy("path", "_chunk").agg(F.sum("_size").alias("_chunk_bytes"))
    earlier_chunks = Window.partitionBy("path").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    chunk_starts = chunk_totals.select(
        "path", "_chunk", F.coalesce(F.sum("_chunk_bytes").over(earlier_chunks), F.lit(0)).alias("_chunk_start")
    )
    earlier_lines = Window.partitionBy("path", "_chunk").orderBy("line_no").rowsBetween(Window.unboundedPreceding, -1)
    within = F.coalesce(F.sum("_size").over(earlier_lines), F.lit(0))
    return (
        sized.join(chunk_starts, ["path", "_chunk"])
        .withColumn("offset", (F.col("_chunk_start") + within).cast("long"))
        .drop("_size", "_chunk_start")
    )


def line_offsets(lines: DataFrame) -> DataFrame:
    """`path`, `offset`, `line` (without a trailing CR) for every line, blank ones included."""
    return with_offsets(lines).select("path", "offset", strip_cr(F.col("line")).alias("line"))


def n_line_records(lines: DataFrame, n: int = 3) -> DataFrame:
    """Each run of `n` consecutive lines of a file as one record keyed by its first offset.

    Records are the lines without trailing CR joined by single line feeds;
    the last record of a file may be shorter.  Chunks are a multiple of `n`
    lines so that grouping reuses the offset computation's partitioning.
    """
    if n < 1:
        raise ValueError("n must be at least 1")
    chunk = n * max(1, CHUNK_LINES // n)
    with_off = with_offsets(lines, chunk).withColumn("_group", F.floor((F.col("line_no") - 1) / F.lit(n)))
    grouped = with_off.groupBy("path", "_chunk", "_group").agg(
        F.min("offset").alias("offset"),
        F.sort_array(F.collect_list(F.struct("line_no", strip_cr(F.col("line")).alias("text")))).alias("_lines"),
    )
    record = F.array_join(F.transform("_lines", lambda x: x["text"]), "\n")
    return grouped.select("path", "offset", record.alias("record"))


def skip_long_lines(lines: DataFrame, max_bytes: int) -> DataFrame:
    """Lines (without trailing CR) whose UTF-8 length is below `max_bytes`; longer ones are left out whole."""
    text = strip_cr(F.col("line"))
    return lines.where(byte_length(text) < max_bytes).select("path", "line_no", text.alias("line"))
