"""Token counting: whitespace words and exact comma terms.

Counts aggregate partially on the map side before the shuffle, so a word
that makes up a third of all tokens costs one row per task, not one per
occurrence.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.functions import WHITESPACE_CHARS, count_equal_fields, split_tokens, strip_cr


def explode_tokens(
    df: DataFrame, col: str = "line", delimiters: str = WHITESPACE_CHARS, token: str = "word", keep: Sequence[str] = ()
) -> DataFrame:
    """One row per non-empty token of `col`, splitting at any delimiter character."""
    return df.select(*keep, F.explode(split_tokens(strip_cr(F.col(col)), delimiters)).alias(token))


def word_counts(
    df: DataFrame, col: str = "line", delimiters: str = WHITESPACE_CHARS, token: str = "word", group_by: Sequence[str] = ()
) -> DataFrame:
    """Occurrences of each distinct token (per `group_by` group): `token`, `n`."""
    return (
        explode_tokens(df, col, delimiters, token, keep=group_by)
        .groupBy(*group_by, token)
        .agg(F.count(F.lit(1)).alias("n"))
    )


def term_count(
    df: DataFrame, term: str, col: str = "line", sep: str = ",", group_by: Sequence[str] = ()
) -> DataFrame:
    """Occurrences of the exact token `term` (per group): `word`, `n`.

    No row when the term never occurs.  Lines are not exploded: each line
    contributes its number of matching fields to a sum.
    """
    hits = count_equal_fields(strip_cr(F.col(col)), sep, term)
    counted = df.groupBy(*group_by).agg(F.sum(hits).cast("long").alias("n")).where(F.col("n") > 0)
    if group_by:
        return counted
    return counted.select(F.lit(term).alias("word"), "n")
