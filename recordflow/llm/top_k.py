"""Exact top-k inner products with block-at-a-time pruning.

Vectors are cut into blocks of rows that lie near each other in the order of their
strongest component.  For each block the largest and smallest value of every
component are known, so a query can bound its best score in a block without looking
inside.  Each query opens its blocks from the highest bound down, scores all of a
block's vectors, and stops when the next bound falls below its k-th score so far.

The rows are dealt to shards of bounded size and the queries to batches; a task
searches one shard for one batch, and the few best of all shards are merged.

Components count as floor(scale * x).  Defined cases: vectors that are null or hold
a null or a non-finite component take no part; only vectors of the query's length
are compared with it; equal rows are separate vectors, and a query skips only its
own row; ties go to the smaller id, null last; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from recordflow.llm.storage import written

_NO_ID = np.iinfo(np.int64).max


class VectorBlocks:
    """Vectors of one length as blocks with the bounds of their components."""

    def __init__(self, vectors: np.ndarray, block_rows: int):
        strongest = np.abs(vectors).argmax(axis=1) if vectors.shape[1] else np.zeros(len(vectors), dtype=np.int64)
        sign = vectors[np.arange(len(vectors)), strongest] < 0 if vectors.shape[1] else strongest
        self.order = np.lexsort((sign, strongest))
        self.vectors = vectors[self.order]
        self.starts = np.arange(0, len(vectors), block_rows)
        self.ends = np.minimum(self.starts + block_rows, len(vectors))
        self.highest = np.maximum.reduceat(self.vectors, self.starts, axis=0)
        self.lowest = np.minimum.reduceat(self.vectors, self.starts, axis=0)

    def top(self, queries: np.ndarray, ids: np.ndarray, rows: np.ndarray, own: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, int]:
        """Scores and ids of each query's k best (-inf where there are fewer), and how many blocks were opened."""
        ids, rows = ids[self.order], rows[self.order]
        bound = np.maximum(queries, 0) @ self.highest.T + np.minimum(queries, 0) @ self.lowest.T
        turns = np.argsort(-bound, axis=1, kind="stable")
        scores = np.full((len(queries), k), -np.inf, dtype=queries.dtype)
        best = np.full((len(queries), k), _NO_ID)
        left, opened = np.arange(len(queries)), 0
        for turn in range(len(self.starts)):
            block = turns[left, turn]
            open_ = bound[left, block] >= scores[left, -1]  # an equal score may still win by its id
            left, block = left[open_], block[open_]
            if not len(left):
                break
            opened += len(left)
            for b in np.unique(block):
                asking = left[block == b]
                inside = slice(self.starts[b], self.ends[b])
                found = queries[asking] @ self.vectors[inside].T
                found[own[asking][:, None] == rows[inside]] = -np.inf
                every = np.concatenate([scores[asking], found], axis=1)
                names = np.concatenate([best[asking], np.broadcast_to(ids[inside], found.shape)], axis=1)
                order = np.lexsort((names, -every), axis=1)[:, :k]
                scores[asking] = np.take_along_axis(every, order, axis=1)
                best[asking] = np.take_along_axis(names, order, axis=1)
        return scores, best, opened


def exact_top_k(
    vectors: DataFrame,
    is_query: Column,
    k: int = 5,
    key: str = "vec_id",
    vector: str = "embedding",
    scale: float = 256,
    shard_rows: int = 8192,
    batch_queries: int = 4096,
    block_rows: int = 64,
) -> DataFrame:
    """`query_id`, `rank` (from 1), `vec_id` and `score` of the k best other vectors of each row where `is_query`."""
    numbers = F.col(vector).cast("array<double>")
    sound = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    rows = vectors.select(F.col(key).cast("long").alias("id"), numbers.alias("vector"), F.coalesce(is_query, F.lit(False)).alias("asks"))
    rows = written(rows.where(F.col("vector").isNotNull() & sound).withColumn("row", F.monotonically_increasing_id()), "search-vectors")
    n, asking = rows.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, batches = max(1, -(-n // shard_rows)), max(1, -(-asking // batch_queries))
    each = lambda count: F.explode(F.sequence(F.lit(0), F.lit(count - 1)))
    dealt = F.xxhash64("row")
    stored = rows.select("*", F.lit(False).alias("query"), F.pmod(dealt, F.lit(shards)).cast("int").alias("shard"), each(batches).alias("batch"))
    asked = rows.where("asks").select("*", F.lit(True).alias("query"), each(shards).alias("shard"), F.pmod(dealt, F.lit(batches)).cast("int").alias("batch"))

    def search(cell: pa.Table) -> pa.Table:
        query = cell["query"].to_numpy()
        values = cell["vector"].combine_chunks()
        matrix = np.floor(scale * values.flatten().to_numpy(zero_copy_only=False)).reshape(len(cell), cell["dims"][0].as_py())
        # Products beyond 53 bits need the longer floating-point type to stay exact.
        if matrix.size and float(np.abs(matrix).max()) ** 2 * matrix.shape[1] >= 2.0**53:
            matrix = matrix.astype(np.longdouble)
        ids = cell["id"].fill_null(_NO_ID).to_numpy()
        row = cell["row"].to_numpy()
        empty = np.zeros((0, k))
        scores, best = empty, empty.astype(np.int64)
        if query.any() and not query.all():
            scores, best, _ = VectorBlocks(matrix[~query], block_rows).top(matrix[query], ids[~query], row[~query], row[query], k)
        at, place = np.nonzero(scores > -np.inf)
        found = best[at, place]
        return pa.table(
            {
                "query": row[query][at],
                "query_id": pa.array(ids[query][at], mask=ids[query][at] == _NO_ID),
                "vec_id": pa.array(found, mask=found == _NO_ID),
                "score": np.clip(scores[at, place], -(2.0**63), 2.0**63 - 1024).astype(np.int64),
            }
        )

    search.__annotations__ = {"cell": pa.Table, "return": pa.Table}
    found = stored.union(asked).withColumn("dims", F.size("vector")).groupBy("shard", "batch", "dims").applyInArrow(search, "query long, query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("vec_id")))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
