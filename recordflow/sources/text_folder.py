"""Plain text files as a line table.

Spark reads large files in splits, in any order.  Each line gets its place in its split
from Spark's row ids, and each split the number of lines before it from a running sum
over the file's splits, so no file is ever sorted or held as a whole.
"""

from __future__ import annotations

from urllib.parse import urlsplit

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from recordflow.operators.joins import broadcast_if_small
from recordflow.session import ensure_checkpoint_dir, new_output_dir


def read_text_folder(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of all UTF-8 files below `folder`: `path` (below the folder, from its slash), `line_no` (from 1), `line`.

    Only a line feed ends a line.  As everywhere in Spark, files whose names begin with
    `_` or `.` are not read.  The lines are staged once as Parquet in the shared folder,
    which keeps their ids the same however often a task runs.
    """
    root = urlsplit(folder).path.rstrip("/")
    found = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))  # Spark leaves a plus sign as it is
    text = spark.read.option("recursiveFileLookup", "true").text(folder, lineSep="\n")
    lines = text.select(
        F.substring(found, F.instr(found, root + "/") + F.lit(len(root)), F.length(found)).alias("path"),
        F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("id"),
        F.col("value").alias("line"),
    )
    staged = new_output_dir(spark, "text-lines")
    lines.write.parquet(staged)
    lines = spark.read.schema(lines.schema).parquet(staged)
    splits = lines.groupBy("path", "split").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    earlier = Window.partitionBy("path").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    places = splits.select("path", "split", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) - F.col("first") + 1).alias("shift"))
    ensure_checkpoint_dir(spark)
    places = places.checkpoint()  # a row per split; measured first, then joined
    return lines.join(broadcast_if_small(places), ["path", "split"]).select("path", (F.col("id") + F.col("shift")).alias("line_no"), "line")
