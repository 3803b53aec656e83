"""Validation of comma records.

A record is valid when, after dropping empty comma tokens, it has at least
four tokens and the second one is a strict 32-bit integer.  Tokens are never
trimmed, so a lone space is a token and a padded number is not an integer.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions import split_tokens, strict_int, strip_cr
from recordflow.operators.parsing import with_column_once

# Verdict labels: counted lines are labelled Good and bad, tagged lines get good or bad appended.
COUNT_LABELS = ("Good", "bad")
TAG_LABELS = ("good", "bad")

# Reasons a record fails validation.
TOO_FEW_TOKENS = "too_few_tokens"
NOT_INTEGER = "not_integer"


def with_verdict(
    lines: DataFrame, line: str = "line", sep: str = ",", min_tokens: int = 4, int_position: int = 2
) -> DataFrame:
    """Replace `line` by its text without a trailing CR and add `is_valid` and `reason`
    (NULL when valid, else too_few_tokens or not_integer)."""
    tokens = split_tokens(F.col(line), sep)
    number = strict_int(F.get(F.col("_tokens"), int_position - 1))
    reason = F.when(F.size("_tokens") < min_tokens, F.lit(TOO_FEW_TOKENS)).when(number.isNull(), F.lit(NOT_INTEGER))
    stripped = lines.withColumn(line, strip_cr(F.col(line)))
    return (
        with_column_once(stripped, "_tokens", tokens)
        .withColumn("reason", reason)
        .withColumn("is_valid", F.col("reason").isNull())
        .drop("_tokens")
    )


def validity_counts(lines: DataFrame, labels: tuple[str, str] = COUNT_LABELS, group_by: tuple[str, ...] = ()) -> DataFrame:
    """Number of lines per verdict, labelled `status`; an absent verdict has no row."""
    status = F.when(F.col("is_valid"), F.lit(labels[0])).otherwise(F.lit(labels[1]))
    return with_verdict(lines).groupBy(*group_by, status.alias("status")).agg(F.count(F.lit(1)).alias("n"))


def tag_records(lines: DataFrame, labels: tuple[str, str] = TAG_LABELS, joiner: str = "") -> DataFrame:
    """`tagged`: each line with its verdict label appended."""
    label = F.when(F.col("is_valid"), F.lit(labels[0])).otherwise(F.lit(labels[1]))
    return with_verdict(lines).select(F.concat(F.col("line"), F.lit(joiner), label).alias("tagged"))


def distinct_tagged(lines: DataFrame) -> DataFrame:
    """Each distinct tagged line once."""
    return tag_records(lines).distinct()
