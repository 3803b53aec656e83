"""Positional jobs over the text line table: byte offsets, N-line records,
long-line filtering and per-file profiles.

A line's byte offset is the sum of (UTF-8 bytes + 1 line feed) over the
earlier lines of its file, counting a CRLF file's `\\r`.  Offsets come from a
two-level running sum (see `recordflow.operators.offsets`), so no single
window ever holds a whole file and results do not depend on read splits.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import byte_length, is_blank_line, strip_cr
from recordflow.operators import line_offsets, n_line_records, skip_long_lines, write_text
from recordflow.plans.sql import strip_cr_sql
from recordflow.session import ensure_checkpoint_dir, new_output_dir
from recordflow.sources import read_lines

# Lines per record of the N-line reader.
RECORD_LINES = 3

# Byte length from which a line counts as long.
MAX_LINE_BYTES = 1000


def _text(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_lines(spark, data_dir, "text_lines")


LINE_OFFSETS_SQL = f"""
SELECT path,
       (coalesce(sum(strlen(line) + 1) OVER (PARTITION BY path ORDER BY line_no
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS offset,
       {strip_cr_sql('line')} AS line
FROM text_lines
"""


def line_offsets_job(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every text line with its byte offset; writes `offset TAB line` and returns
    `path`, `offset`, `line` (without a trailing CR)."""
    out = out_dir or new_output_dir(spark, "line_offsets")
    ensure_checkpoint_dir(spark)
    offsets = line_offsets(_text(spark, data_dir)).checkpoint()  # written as text and returned, computed once
    write_text(offsets, out, ["offset", "line"])
    return offsets


N_LINE_RECORDS_SQL = f"""
WITH sized AS (
  SELECT path, line_no, {strip_cr_sql('line')} AS text,
         (coalesce(sum(strlen(line) + 1) OVER (PARTITION BY path ORDER BY line_no
                   ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0))::BIGINT AS line_offset
  FROM text_lines
)
SELECT path, min(line_offset) AS "offset", string_agg(text, chr(10) ORDER BY line_no) AS record
FROM sized GROUP BY path, (line_no - 1) // {RECORD_LINES}
"""


def n_line_record_job(spark: SparkSession, data_dir: str, n: int = RECORD_LINES) -> DataFrame:
    """Each run of `n` lines of a text file as one record: `path`, `offset`, `record`."""
    return n_line_records(_text(spark, data_dir), n)


SKIP_LONG_LINES_SQL = f"""
SELECT path, line_no, {strip_cr_sql('line')} AS line FROM text_lines
WHERE strlen({strip_cr_sql('line')}) < {MAX_LINE_BYTES}
"""


def skip_long_line_job(spark: SparkSession, data_dir: str, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Text lines below `max_bytes` UTF-8 bytes (without a trailing CR); longer ones left out whole."""
    return skip_long_lines(_text(spark, data_dir), max_bytes)


TEXT_FILE_PROFILE_SQL = f"""
SELECT path, count(*)::BIGINT AS lines,
       count(*) FILTER (WHERE regexp_full_match(line, '[ \\t\\r\\f\\x0B]*'))::BIGINT AS blank_lines,
       sum(strlen(line) + 1)::BIGINT AS bytes,
       max(strlen({strip_cr_sql('line')}))::INTEGER AS max_line_bytes,
       count(*) FILTER (WHERE strlen({strip_cr_sql('line')}) >= {MAX_LINE_BYTES})::BIGINT AS long_lines
FROM text_lines GROUP BY path
"""


def profile_files(lines: DataFrame, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Per file: `lines`, `blank_lines`, `bytes` (file size), `max_line_bytes` and
    `long_lines` (at least `max_bytes`, measured without a trailing CR)."""
    size = byte_length(strip_cr(F.col("line")))
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(is_blank_line("line"), 1)).alias("blank_lines"),
        F.sum((byte_length("line") + 1).cast("long")).alias("bytes"),
        F.max(size).cast("int").alias("max_line_bytes"),
        F.count(F.when(size >= max_bytes, 1)).alias("long_lines"),
    )


def text_file_profile(spark: SparkSession, data_dir: str, max_bytes: int = MAX_LINE_BYTES) -> DataFrame:
    """Line count, blank lines, bytes, longest line and long lines of every text file."""
    return profile_files(_text(spark, data_dir), max_bytes)
