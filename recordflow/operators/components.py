"""Groups of keys that belong together through chains of shared values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from recordflow.session import new_output_dir


def _written(df: DataFrame) -> DataFrame:
    """`df` as a table in the shared folder.  Unlike a checkpoint it has its true size, so plans of later rounds stay small."""
    path = new_output_dir(df.sparkSession, "connected-keys")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def smallest_connected(pairs: DataFrame, key: str, shared: str) -> DataFrame:
    """One row per key: `key` and `smallest`, the smallest key reachable through common values of `shared`.

    Keys with one label are a group.  Each round gives every value the smallest label of its
    keys, joins every group to the smallest label that any of its keys meets, and lets labels
    jump to their own label, so chains of any length take few rounds.  Keys of one value are
    never paired: a value or group with very many keys is one partial minimum a task.
    """
    pairs = _written(pairs.select(F.col(key).alias("key"), F.col(shared).alias("value")).distinct())
    labels = pairs.select("key", F.col("key").alias("label")).distinct()
    while True:
        values = pairs.join(labels, "key").groupBy("value").agg(F.min("label").alias("low"))
        met = pairs.join(values, "value").groupBy("key").agg(F.min("low").alias("low"))
        hooks = _written(labels.join(met, "key").groupBy("label").agg(F.min("low").alias("low")))
        if not hooks.where(F.col("low") != F.col("label")).take(1):
            return labels.select(F.col("key").alias(key), F.col("label").alias("smallest"))
        further = hooks.select(F.col("label").alias("low"), F.col("low").alias("lower"))
        hooks = hooks.join(further, "low").select("label", "lower")
        labels = _written(labels.join(hooks, "label").select("key", F.col("lower").alias("label")))
