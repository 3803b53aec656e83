"""Intermediate tables in the cluster's shared folder.

Results that several later steps read are written once as Parquet and read
back.  That cuts the lineage, so a lost executor costs only the reading task,
and it fixes row numbers that would otherwise depend on how a plan is run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from recordflow.session import new_output_dir


def written(df: DataFrame, name: str) -> DataFrame:
    """`df` as a table written below the shared folder; each call uses a new folder."""
    path = new_output_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
