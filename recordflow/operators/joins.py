"""Joins of large line tables against small side tables.

The side table is measured first and broadcast only when it is provably
small; a larger one falls back to a shuffled join (which adaptive execution
may still turn into a broadcast at run time).  The large side is never
shuffled for a broadcast join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

# Largest side table, in estimated bytes, that is shipped whole to every task.
BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Value given to a probe row whose key is missing from the lookup or maps to an empty name.
NOT_FOUND = "NOT-FOUND"


def estimated_bytes(df: DataFrame) -> int:
    """Rows times fixed overhead plus the size of every column, in one small job.

    Strings and binaries count their bytes, nested values (arrays, maps,
    structs) the bytes of their JSON text, and other values 8 bytes each.
    """
    sizes: list[Column] = [F.lit(16)]
    for f in df.schema.fields:
        col = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (StringType, BinaryType)):
            sizes.append(F.coalesce(F.octet_length(col), F.lit(0)))
        elif isinstance(f.dataType, (ArrayType, MapType, StructType)):
            sizes.append(F.coalesce(F.octet_length(F.to_json(F.struct(col))), F.lit(0)))
        else:
            sizes.append(F.lit(8))
    total = sizes[0]
    for s in sizes[1:]:
        total = total + s
    row = df.agg(F.sum(total.cast("long")).alias("b")).first()
    return int(row["b"] or 0)


def broadcast_if_small(df: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES) -> DataFrame:
    """`broadcast(df)` when its measured size is within `limit_bytes`, else `df` unchanged."""
    return F.broadcast(df) if estimated_bytes(df) <= limit_bytes else df


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    left_key: str,
    lookup_key: str,
    lookup_value: str,
    out: str,
    default: str = NOT_FOUND,
) -> DataFrame:
    """Left join adding `out`: the looked-up value, or `default` when missing or empty.

    `lookup` must be unique on `lookup_key`, so the row count of `df` is kept.
    """
    side = broadcast_if_small(lookup.select(F.col(lookup_key).alias("_lk"), F.col(lookup_value).alias("_lv")))
    joined = df.join(side, df[left_key] == side["_lk"], "left")
    value = F.coalesce(F.nullif(F.col("_lv"), F.lit("")), F.lit(default))
    return joined.withColumn(out, value).drop("_lk", "_lv")


def semi_join(df: DataFrame, side: DataFrame, on: Sequence[tuple[str, str]]) -> DataFrame:
    """Rows of `df` with a match in `side` on all (df column, side column) pairs; duplicates kept."""
    renamed = side.select(*[F.col(s).alias(f"_s{i}") for i, (_, s) in enumerate(on)]).distinct()
    renamed = broadcast_if_small(renamed)
    cond = None
    for i, (d, _) in enumerate(on):
        c = df[d] == renamed[f"_s{i}"]
        cond = c if cond is None else cond & c
    return df.join(renamed, cond, "left_semi")


def inner_lookup(df: DataFrame, lookup: DataFrame, left_key: str, lookup_key: str, columns: Sequence[str]) -> DataFrame:
    """Inner join bringing `columns` of a key-unique lookup onto `df`."""
    side = broadcast_if_small(lookup.select(F.col(lookup_key).alias("_lk"), *columns))
    return df.join(side, df[left_key] == side["_lk"], "inner").drop("_lk")
