"""Text sinks: `key TAB value` lines, sorted and partitioned outputs.

Lines are written unquoted and unescaped with the text writer (the CSV
writer would quote and trim).  NULL fields become empty strings first, since
`concat_ws` would otherwise skip them and shift the fields.  Every write fails
when the output folder already exists, before any task runs.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def joined_line(cols: Sequence[str | Column], sep: str = "\t") -> Column:
    """The columns as text joined by `sep`, NULL written as the empty string."""
    parts = [F.coalesce((F.col(c) if isinstance(c, str) else c).cast("string"), F.lit("")) for c in cols]
    return F.concat_ws(sep, *parts)


def write_text(
    df: DataFrame,
    path: str,
    cols: Sequence[str | Column],
    sep: str = "\t",
    order_by: Sequence[str | Column] = (),
    partition_by: Sequence[str] = (),
) -> None:
    """Write one text line per row; optionally globally ordered and one folder per partition value.

    With `partition_by`, rows inside each folder follow `order_by`.
    """
    out = df
    if order_by or partition_by:
        out = out.orderBy(*partition_by, *order_by)
    out = out.select(*partition_by, joined_line(cols, sep).alias("value"))
    writer = out.write.mode("errorifexists").option("lineSep", "\n")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.text(path)


def refuse_separator(df: DataFrame, cols: Sequence[str], sep: str = "\t") -> None:
    """Raise `ValueError` if a value of `cols` holds `sep` or a line feed, which would shift the fields when read back.

    Call it before `write_text`, so that nothing is written.  `df` has `path` and `line_no`, which the error names.
    """
    broken = F.lit(False)
    for c in cols:
        broken = broken | F.coalesce(F.contains(F.col(c), F.lit(sep)) | F.contains(F.col(c), F.lit("\n")), F.lit(False))
    found = df.where(broken).select("path", "line_no").take(1)
    if found:
        raise ValueError(f"text can't hold the separator inside a field: {found[0]['path']}:{found[0]['line_no']}")


def split_key_value(value: str = "value", sep: str = "\t") -> tuple[Column, Column]:
    """A written `key SEP value` line as (key, value), split at the last `sep`,
    so a key may itself hold the separator."""
    col = F.col(value)
    tail = F.substring_index(col, sep, -1)
    head = col.substr(F.lit(1), F.length(col) - F.length(tail) - F.lit(len(sep)))
    return head, tail


def read_text_lines(spark: SparkSession, path: str, schema: StructType | str | None = None) -> DataFrame:
    """Read back text written by `write_text`, splitting at line feeds only.

    `schema` names `value` and the partition columns; an output without rows has no
    partition folders and reads as an empty table of that schema.
    """
    plain = spark.read.option("lineSep", "\n").text(path)
    if schema is None:
        return plain
    wanted = spark.createDataFrame([], schema)
    if set(wanted.columns) - set(plain.columns):
        return wanted
    return spark.read.option("lineSep", "\n").schema(wanted.schema).text(path)
