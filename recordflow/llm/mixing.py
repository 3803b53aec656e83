"""Mixing sources to target weights by apportioning equal blocks of words.

1. Every source gets a target: its share by weight of all words, at most
   `ceiling` times what it holds; what a full source cannot take is shared again
   by weight among the others.
2. The mix consists of blocks of `block_words` words.  Sainte-Laguë apportionment
   hands them out one by one to the source with the highest quotient
   target / (2 * blocks so far + 1), and in the same way a source's blocks to its
   shards, so that every quota is an integer.
3. A shard lines up its documents in a seeded random order and takes its quota of
   blocks: whole rounds first, then neighbouring blocks from a seeded place on.
   Only the documents at the two ends of that run are taken in part.
4. For users who want whole documents, the source's shards stand in one line.  Every
   document comes as often as the target holds the whole source, and those at the
   head of the line once more, up to the document that comes nearest to the target.

Shards are seeded groups of a source's documents, more for a larger source, so
that no task holds a whole large source.  All choices depend on the seed and the
documents alone, and reruns agree.

Defined cases: a null source is a source of its own, last in order; documents
without words get nothing; rows with equal ids are separate documents; an empty
table gives an empty result; a column of the table named like an added one is
replaced.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from recordflow.operators.joins import broadcast_if_small

#: A source's documents fall into this many seeded buckets, and its shards are ranges of buckets.
BUCKETS = 1024


def with_targets(sources: DataFrame, weights: Sequence[float] = (1, 2, 3), ceiling: float = 3) -> DataFrame:
    """Adds `target` to a table of `source` and `source_size`; weights repeat along the sorted sources."""
    everything = Window.partitionBy()
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    place = F.row_number().over(by_name) - 1
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(ceiling))
    # Sources fill up in the order of limit / weight.  `level` is the share of a unit of weight if exactly
    # the sources before this one are full; the first source that this level doesn't fill has the right one.
    fills = Window.orderBy(F.col("limit") / F.col("weight"), F.col("place"))
    before = F.coalesce(F.sum("limit").over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    ahead = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    level = (F.sum("source_size").over(everything) - before) / ahead
    return (
        sources.withColumns({"weight": weight, "place": place, "limit": limit})
        .withColumn("level", level)
        .withColumn("fits", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level")))
        .withColumn("level", F.first("fits", ignorenulls=True).over(fills.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
        .withColumn("target", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), "limit")))
        .drop("weight", "place", "limit", "level", "fits")
    )


def apportioned(claims: DataFrame, votes: str, seats: str, most: str, by: Sequence[str], order: Sequence[str], quota: str) -> DataFrame:
    """Adds `quota`: the group's `seats` by Sainte-Laguë's highest quotients, at most `most` for a claim.

    Rounding votes to seats with a divisor that is surely too large or too small bounds
    each quota from both sides, so only a few quotients of each claim are compared.
    Ties go to the first claim in `order`.
    """
    group = Window.partitionBy(*by)
    total, n = F.sum(votes).over(group), F.count(F.lit(1)).over(group)
    at = lambda count: F.coalesce(F.floor(F.try_divide(F.col(votes) * count, total) + 0.5), F.lit(0))
    low = F.least(F.greatest(at(F.col(seats) - n / 2) - 1, F.lit(0)), F.col(most))
    high = F.least(at(F.col(seats) + n / 2) + 1, F.col(most))
    bounded = claims.withColumns({"_low": low.cast("long"), "_high": high.cast("long")}).withColumn("_open", F.col(seats) - F.sum("_low").over(group))
    seat = F.explode(F.when(F.col("_high") > F.col("_low"), F.sequence(F.col("_low") + 1, F.col("_high"))))
    ranked = (
        bounded.where(F.col(votes) > 0)
        .select(*by, *order, "_open", F.col(votes).alias("_votes"), seat.alias("_seat"))
        .withColumn("_rank", F.row_number().over(group.orderBy((F.col("_votes") / (2 * F.col("_seat") - 1)).desc(), *[F.col(c).asc_nulls_last() for c in order], "_seat")))
        .where(F.col("_rank") <= F.col("_open"))
        .groupBy(*dict.fromkeys([*by, *order]))
        .agg(F.count(F.lit(1)).alias("_won"))
    )
    keys = list(dict.fromkeys([*by, *order]))
    won = ranked.select(*[F.col(c).alias(f"_{c}") for c in keys], "_won")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in keys]
    return bounded.join(won, same, "left").withColumn(quota, F.col("_low") + F.coalesce("_won", F.lit(0))).drop("_low", "_high", "_open", "_won", *[f"_{c}" for c in keys])


def mix_sources(
    docs: DataFrame,
    size: str = "size",
    source: str = "source",
    key: str = "doc_id",
    weights: Sequence[float] = (1, 2, 3),
    ceiling: int = 3,
    block_words: int = 16,
    shard_words: int = 1 << 17,
    seed: int = 0,
) -> DataFrame:
    """`docs` with `source_size`, `target` (both of its source), `taken` and `copies`.

    `taken` is the number of the document's words in the mix, repeats counted.  `copies`
    is for users who want whole documents: how often to take it.  A source's copies miss its
    target by less than one document, and a source with a target has one document at least.
    """
    hashed = F.xxhash64(F.lit(seed), F.col(key), F.col(size))
    rows = docs.drop("source_size", "target", "taken", "copies").withColumns({"_order": hashed, "_bucket": F.pmod(F.xxhash64(F.lit(seed + 1), hashed), F.lit(BUCKETS))})
    buckets = rows.groupBy(F.col(source).alias("source"), "_bucket").agg(F.sum(size).alias("bucket_size"))
    sources = with_targets(buckets.groupBy("source").agg(F.sum("bucket_size").alias("source_size")), weights, ceiling)
    blocks = lambda words: F.ceil(F.col(words) / F.lit(block_words)).cast("long")
    sources = sources.withColumns(
        {"_blocks": F.round(F.sum("source_size").over(Window.partitionBy()) / F.lit(block_words)).cast("long"), "_most": ceiling * blocks("source_size")}
    )
    sources = apportioned(sources, "target", "_blocks", "_most", [], ["source"], "source_quota")
    sources = sources.select(
        F.col("source").alias("_source"), "source_size", "target", "source_quota",
        F.least(F.ceil(F.col("source_size") / F.lit(shard_words)), F.lit(BUCKETS)).alias("_shards"),
    )
    sharded = buckets.join(sources, F.col("source").eqNullSafe(F.col("_source"))).withColumn("_shard", F.floor(F.col("_bucket") * F.col("_shards") / BUCKETS))
    shards = sharded.groupBy("source", "_shard", "source_size", "target", "source_quota").agg(
        F.sum("bucket_size").alias("_shard_size"), F.collect_set("_bucket").alias("_buckets")
    )
    shards = apportioned(shards.withColumn("_most", ceiling * blocks("_shard_size")), "_shard_size", "source_quota", "_most", ["source"], ["_shard"], "_quota")
    ahead = Window.partitionBy("source").orderBy("_shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = shards.withColumn("_ahead", F.coalesce(F.sum("_shard_size").over(ahead), F.lit(0)))
    plan = shards.select(
        F.col("source").alias("_source"), F.explode("_buckets").alias("_in"), "_shard", "source_size", "target", "_quota", "_shard_size", "_ahead"
    )
    lined_up = Window.partitionBy("_source", "_shard").orderBy("_order", key, size)
    n = blocks("_shard_size")
    first = F.pmod(F.xxhash64(F.lit(seed + 2), "_source", "_shard"), n)
    last = first + F.pmod(F.col("_quota"), n)
    begin, end = F.col("_end") - F.col(size), F.col("_end")
    overlap = lambda a, b: F.greatest(F.least(end, b * block_words) - F.greatest(begin, a * block_words), F.lit(0))
    rounds = F.floor(F.col("_quota") / n)
    some = F.col(size) > 0
    whole = F.floor(F.try_divide("target", "source_size"))
    rest = F.col("target") - whole * F.col("source_size")
    place = F.col("_ahead") + begin
    once_more = (place + F.col(size) / 2 < rest) | ((place == 0) & (whole == 0) & (rest > 0))
    return (
        rows.join(broadcast_if_small(plan), F.col(source).eqNullSafe(F.col("_source")) & (F.col("_bucket") == F.col("_in")))
        .withColumn("_end", F.sum(size).over(lined_up.rowsBetween(Window.unboundedPreceding, 0)))
        .withColumns(
            {
                "taken": F.when(some, rounds * F.col(size) + overlap(first, last) + overlap(F.lit(0), last - n)).otherwise(0).cast("long"),
                "copies": F.when(some, whole + once_more.cast("long")).otherwise(0).cast("long"),
            }
        )
        .drop("_order", "_bucket", "_source", "_in", "_shard", "_quota", "_shard_size", "_ahead", "_end")
    )
