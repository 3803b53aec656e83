"""Extremes, top-k and global positions.

Global extremes and top-k keep k rows per task (`TakeOrderedAndProject`)
instead of sorting everything.  Global positions come from a range-partitioned
sort plus the running row count of the partitions before each one, so no
window ever spans the whole table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.session import ensure_checkpoint_dir


def arg_extreme(df: DataFrame, key: str, value: str, highest: bool = True) -> DataFrame:
    """The one (key, value) row with the highest (or lowest) value; the smallest key wins a tie.

    NULL values are left out; empty input gives no row.
    """
    order = F.col(value).desc() if highest else F.col(value).asc()
    return df.where(F.col(value).isNotNull()).select(key, value).orderBy(order, F.col(key).asc()).limit(1)


def top_k_with_rank(df: DataFrame, order: Sequence[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first `k` rows by `order` with their 1-based `rank` (k is a small report size)."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def range_sorted(df: DataFrame, order: Sequence[Column], partitions: int | None = None) -> DataFrame:
    """`df` range-partitioned and sorted by `order`: partition i holds keys before partition i+1."""
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *order).sortWithinPartitions(*order)


def with_position(df: DataFrame, order: Sequence[Column], position: str = "position", partitions: int | None = None) -> DataFrame:
    """Add `position`: 1 to the row count, following `order`, which must be unique.

    Rows are range-sorted and materialised once with a reliable checkpoint so
    that the per-partition counts and the numbering see the same layout.  The
    table of partition starts has one row per partition, so broadcasting it is
    bounded by the partition count, not by the data.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    sorted_rows = (
        range_sorted(df, order, partitions)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_row", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        sorted_rows.groupBy("_part")
        .agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
        .withColumn("_start", F.coalesce(F.sum("_n").over(before), F.lit(0)))
        .select("_part", "_first", "_start")
    )
    numbered = sorted_rows.join(F.broadcast(starts), "_part")
    pos = (F.col("_start") + F.col("_row") - F.col("_first") + F.lit(1)).cast("long")
    return numbered.withColumn(position, pos).drop("_part", "_row", "_first", "_start")
