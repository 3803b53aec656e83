"""Lines of plain text files with their byte offsets, huge lines skipped while reading.

Spark's DataFrame reader gives no offsets and holds every line in memory before a filter
sees it.  Hadoop's line reader knows each line's offset and keeps no more of a line than
a given number of bytes, so a line of any length passes through a small buffer.

It has one flaw: if a skipped line crosses the end of a read split, its tail is returned
as a line of its own, which seems to start exactly where the split ends.  A line that
does start there looks the same.  Such lines are therefore looked up in a second read,
whose splits end elsewhere; it only runs if there are any.
"""

from __future__ import annotations

from collections.abc import Iterator
from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from recordflow.functions import byte_length, strip_cr
from recordflow.operators.joins import broadcast_if_small
from recordflow.session import new_output_dir

_LINES = "offset bigint, line string, follows boolean"


def _with_follows(rows: Iterator[tuple[int, str]]) -> Iterator[tuple[int, str, bool]]:
    """Adds whether a line starts where the one before it ended."""
    end = 0
    for offset, line in rows:
        yield offset, line, offset == end
        end = offset + len(line.encode()) + 1


def _scan(spark: SparkSession, folder: str, max_bytes: int, split_bytes: int) -> DataFrame:
    """`path`, `offset`, `line`, `split_bytes` and `unsure`: whether the line may be the tail of a skipped one."""
    settings = {
        "mapreduce.input.fileinputformat.inputdir": folder.replace("\\", "\\\\").replace(",", "\\,"),
        "mapreduce.input.fileinputformat.input.dir.recursive": "true",
        "mapreduce.input.fileinputformat.split.minsize": str(split_bytes),
        "mapreduce.input.linerecordreader.line.maxlength": str(max_bytes + 2),  # counts the carriage return and the line feed
        "textinputformat.record.delimiter": "\n",
    }
    hadoop = "org.apache.hadoop"
    read = spark.sparkContext.hadoopRDD(f"{hadoop}.mapred.TextInputFormat", f"{hadoop}.io.LongWritable", f"{hadoop}.io.Text", conf=settings)
    lines = spark.createDataFrame(read.mapPartitions(_with_follows), _LINES, verifySchema=False)
    root = urlsplit(folder).path.rstrip("/")
    name = F.input_file_name()
    split_end = F.input_file_block_start() + F.input_file_block_length()
    return lines.select(
        F.substring(name, F.instr(name, root + "/") + F.lit(len(root)), F.length(name)).alias("path"),
        "offset",
        "line",
        F.input_file_block_length().alias("split_bytes"),
        ((F.col("offset") == split_end) & ~F.col("follows")).alias("unsure"),
    )


def read_text_offsets(spark: SparkSession, folder: str, max_bytes: int, split_bytes: int = 0) -> DataFrame:
    """The lines of all UTF-8 files below `folder` that have fewer than `max_bytes` bytes: `path`, `offset`, `line`.

    `path` begins at the folder, with a slash.  `offset` is the number of bytes before the
    line, whatever was skipped.  Only a line feed ends a line, and a line loses one trailing
    carriage return before it is measured.  Longer lines are left out whole.  Files whose
    names begin with `_` or `.` are not read, and a byte-order mark is dropped.  Read splits
    have `split_bytes` at least and don't change the result.  The lines are staged once as
    Parquet in the shared folder.
    """
    staged = new_output_dir(spark, "text-offsets")
    _scan(spark, folder, max_bytes, split_bytes).write.parquet(staged)
    lines = spark.read.parquet(staged)
    unsure, found = lines.where("unsure"), lines.where("NOT unsure")
    if unsure.take(1):
        size = lines.agg(F.max("split_bytes")).first()[0] + 1
        while unsure.where(F.col("offset") % size == 0).take(1):
            size += 1
        again = _scan(spark, folder, max_bytes, size).select("path", "offset")
        found = found.union(again.join(broadcast_if_small(unsure.select("path", "offset")), ["path", "offset"], "left_semi").join(unsure, ["path", "offset"]).select(*found.columns))
    text = strip_cr(F.col("line"))
    return found.where(byte_length(text) < max_bytes).select("path", "offset", text.alias("line"))
