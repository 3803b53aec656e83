"""Where jobs put what they write.

Jobs that write text or tables need a folder every executor can reach.  The
cluster names such a shared folder in `spark.checkpoint.dir`; jobs that are not
given an explicit output path write below it, in a new folder per run, and so do
the checkpoints that cut long lineages.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The session's shared folder: `spark.checkpoint.dir`; in local mode it may be unset, and the warehouse serves."""
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local($|\[)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        root = spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make `DataFrame.checkpoint()` usable, using the session's shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_root(spark) + "/recordflow-checkpoints")


def new_output_dir(spark: SparkSession, job: str) -> str:
    """A path that does not exist yet, below the shared folder, for one run of `job`."""
    return f"{shared_root(spark)}/recordflow-output/{job}-{uuid.uuid4().hex}"
