"""Grouped aggregates: last value per key, extremes per band, match-vs-rest counts.

All of them are declarative aggregates that Spark computes partially before
the shuffle, so a key holding a third of all rows is merged from per-task
partial results rather than gathered into one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def last_per_key(df: DataFrame, key: str | Sequence[str], values: Sequence[str], order_by: Sequence[str]) -> DataFrame:
    """For each key, the `values` of its row that is last in `order_by` (a unique order)."""
    keys = [key] if isinstance(key, str) else list(key)
    latest = F.max_by(F.struct(*values), F.struct(*order_by)).alias("_latest")
    return df.groupBy(*keys).agg(latest).select(*keys, *[F.col(f"_latest.{v}").alias(v) for v in values])


def max_per_group(df: DataFrame, group_by: Sequence[str], value: str, out: str, floor: int | None = -1) -> DataFrame:
    """Largest `value` per group, raised to `floor` when it is below (None: no floor)."""
    top: Column = F.max(value)
    if floor is not None:
        top = F.greatest(top, F.lit(floor))
    return df.groupBy(*group_by).agg(top.alias(out))


def match_vs_rest(df: DataFrame, col: str, value: str, group_by: Sequence[str] = ()) -> DataFrame:
    """Two counts per group: rows where `col` equals `value` exactly, and all others together.

    Each count is labelled with the greatest `col` value in its part (UTF-8
    byte order); an empty part has no row.
    """
    is_match = F.col(col).eqNullSafe(F.lit(value)).alias("_match")
    # Counting each value first needs no sort; the greatest value is then taken of few rows.
    return (
        df.groupBy(*group_by, col)
        .agg(F.count(F.lit(1)).alias("_n"))
        .groupBy(*group_by, is_match)
        .agg(F.max(col).alias("label"), F.sum("_n").alias("n"))
        .select(*group_by, "label", "n")
    )


def first_of(df: DataFrame, key: Sequence[str], values: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """For each key, the `values` of the row that comes first by the `order_by` columns."""
    best = F.min_by(F.struct(*values), F.struct(*order_by)).alias("_best")
    return df.groupBy(*key).agg(best).select(*key, *[F.col(f"_best.{v}").alias(v) for v in values])
