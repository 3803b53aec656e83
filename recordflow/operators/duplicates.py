"""Repeated lines and re-sent files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions import strip_cr
from recordflow.operators.joins import broadcast_if_small
from recordflow.session import ensure_checkpoint_dir


def duplicate_lines(lines: DataFrame) -> DataFrame:
    """Non-blank line texts found on two or more lines, with the count and first occurrence."""
    text = strip_cr(F.col("line"))
    return (
        lines.select(text.alias("line"), "path", "line_no")
        .where(F.col("line") != F.lit(""))
        .groupBy("line")
        .agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("path", "line_no")).alias("_first"))
        .where(F.col("n") >= 2)
        .select("line", "n", F.col("_first.path").alias("first_path"), F.col("_first.line_no").alias("first_line_no"))
    )


def file_fingerprints(lines: DataFrame) -> DataFrame:
    """Per file: line count and two 64-bit order-independent content hashes of (line_no, line)."""
    return lines.groupBy("path").agg(
        F.count(F.lit(1)).alias("lines"),
        F.bit_xor(F.xxhash64("line_no", "line")).alias("_h1"),
        F.bit_xor(F.xxhash64("line", "line_no", F.lit("second"))).alias("_h2"),
    )


def resent_files(lines: DataFrame, prints: DataFrame | None = None) -> DataFrame:
    """Files that are exact copies of another file: `path`, `original_path`, `lines`.

    Files are grouped by line count and two content hashes; the smallest path
    of a group is its original.  The fingerprints and the candidate pairs (at
    most one row per file) are checkpointed so the fingerprint pass runs once,
    then each copy is compared line by line with its one original only (never
    all pairs), so no file that differs from its original is ever reported.  A
    copy could be missed only if a different file with a smaller path matched
    its line count and both 64-bit hashes.

    A caller that needs the fingerprints too passes them as `prints`, checkpointed.
    """
    ensure_checkpoint_dir(lines.sparkSession)
    if prints is None:
        prints = file_fingerprints(lines).checkpoint()
    originals = prints.groupBy("lines", "_h1", "_h2").agg(F.min("path").alias("original_path"))
    candidates = (
        prints.join(originals, ["lines", "_h1", "_h2"])
        .where(F.col("path") != F.col("original_path"))
        .select("path", "original_path", "lines")
        .checkpoint(eager=True)
    )
    pairs = broadcast_if_small(candidates.select("path", "original_path"))
    wanted = broadcast_if_small(candidates.select(F.col("original_path").alias("path")).distinct())
    copy_lines = lines.join(pairs, "path").select("path", "original_path", "line_no", "line")
    original_lines = lines.join(wanted, "path").select(
        F.col("path").alias("original_path"), "line_no", F.col("line").alias("_original_line")
    )
    compared = copy_lines.join(original_lines, ["original_path", "line_no"], "left")
    mismatches = compared.groupBy("path", "original_path").agg(
        F.sum(F.when(F.col("_original_line").eqNullSafe(F.col("line")), 0).otherwise(1)).alias("_bad")
    )
    return candidates.join(mismatches.where(F.col("_bad") == 0), ["path", "original_path"]).select(
        "path", "original_path", "lines"
    )
