"""A persistent table that keeps, per key, the row latest in a given order.

Each merge appends its rows under `batch_id=<n>` and never rewrites or deletes earlier
output.  Readers resolve the current row per key with a partially aggregated `max_by`,
so a batch replayed after a failure (which writes the same rows again) changes nothing,
and a merge never touches rows of keys it did not see.

From time to time the table is compacted: the current rows are written as the first
batch of the next generation, and a mark beside it makes that generation the current
one in one step.  Merges and reads then use its folder only, so neither the rows read
nor the files listed grow with the number of batches:

    <path>/0/batch_id=0 ... batch_id=19
    <path>/1/batch_id=19            the current rows at that time
    <path>/1/batch_id=20 ...
    <path>/complete/1

A compaction that stops before its mark leaves the old generation in use; what it wrote
is written again next time, and repeated rows change nothing.  One process at a time may
merge and compact; any number may read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from recordflow.operators import last_per_key

BATCH_COLUMN = "batch_id"

#: Merges after which a table is compacted.
COMPACT_EVERY = 20


class LatestRowTable:
    """Rows keyed by `keys`; the current row of a key is its row latest in `order_by`.

    `order_by` may name `batch_id`, the merge number, to let the latest
    merge win; otherwise it names data columns such as (path, line_no), and
    the result does not depend on the order in which merges happen.
    """

    def __init__(self, path: str, keys: Sequence[str], values: Sequence[str], order_by: Sequence[str], compact_every: int = COMPACT_EVERY):
        self.path = path.rstrip("/")
        self.keys = list(keys)
        self.values = list(values)
        self.order_by = list(order_by)
        self.compact_every = compact_every

    def merge(self, rows: DataFrame, batch_id: int) -> None:
        """Merge `rows` as batch `batch_id`, reduced first to one row per key; every `compact_every`th batch compacts the table."""
        data_order = [c for c in self.order_by if c != BATCH_COLUMN]
        reduced = last_per_key(rows, self.keys, self.values, data_order) if data_order else rows
        self._append(reduced, self.generation(rows.sparkSession), batch_id)
        if (batch_id + 1) % self.compact_every == 0:
            self.compact(rows.sparkSession, batch_id)

    def current(self, spark: SparkSession) -> DataFrame:
        """The current row of every key."""
        stored = spark.read.parquet(f"{self.path}/{self.generation(spark)}")
        return last_per_key(stored, self.keys, self.values, self.order_by)

    def compact(self, spark: SparkSession, batch_id: int) -> None:
        """Start a new generation with the current rows, which count as merged by batch `batch_id`, the last one so far."""
        following = self.generation(spark) + 1
        self._append(self.current(spark), following, batch_id)
        spark.range(0).write.mode("append").parquet(self._mark(following))

    def generation(self, spark: SparkSession) -> int:
        """The generation in use.  Its number is found by doubling and halving, so no list of generations is read."""
        low, high = 0, 1
        while _exists(spark, self._mark(high)):
            low, high = high, 2 * high
        while high - low > 1:
            middle = (low + high) // 2
            low, high = (middle, high) if _exists(spark, self._mark(middle)) else (low, middle)
        return low

    def superseded(self, spark: SparkSession) -> list[str]:
        """Folders that new reads no longer use.  The table's owner may remove them once older reads have ended."""
        folders = [f"{self.path}/{i}" for i in range(self.generation(spark))]
        return [folder for folder in folders if _exists(spark, folder)]

    def _mark(self, generation: int) -> str:
        return f"{self.path}/complete/{generation}"

    def _append(self, rows: DataFrame, generation: int, batch_id: int) -> None:
        (
            rows.select(*self.keys, *self.values)
            .write.mode("append")
            .parquet(f"{self.path}/{generation}/{BATCH_COLUMN}={batch_id}")  # written even if empty, so that the table has a schema
        )


def _exists(spark: SparkSession, folder: str) -> bool:
    try:
        spark.read.schema("id long").parquet(folder)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return False
    return True
