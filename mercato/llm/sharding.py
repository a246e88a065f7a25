"""Shuffle records into training shards by a two-pass external shuffle.

Pass one scatters the records of every shard over buckets that fit in memory,
with a seeded hash. Pass two draws a Fisher-Yates permutation of each bucket
(Spark's ``shuffle``) and numbers the records from the bucket's offset, so that
a shard read by ``slot`` is a uniform shuffle of its records. Built-in
expressions do all of it.

The key alone decides a record's shard, by highest-random-weight hashing:
every shard number draws a weight for the key and the highest wins. One more
shard therefore takes records only into itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET_BYTES = 32 << 20
_NUMBER_BITS = 20


def shard_of(key: Column, shards: int, seed: int = 0) -> Column:
    """Shard 0 to ``shards`` - 1 of a key; null keys share one shard."""
    low = (1 << _NUMBER_BITS) - 1
    weight = lambda k: F.xxhash64(F.lit(seed), key, k).bitwiseAND(F.lit(~low)).bitwiseOR(k)
    numbers = F.sequence(F.lit(0).cast("bigint"), F.lit(shards - 1).cast("bigint"))
    return F.array_max(F.transform(numbers, weight)).bitwiseAND(F.lit(low)).cast("int")


def shuffle_into_shards(records: DataFrame, key: str, shards: int, size: Column, seed: int = 0,
                        bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """All rows and columns of ``records`` plus ``shard`` and ``slot`` (gapless from 0 in each shard).

    ``size`` gives a record's bytes and decides how many buckets a shard needs, so a shard with a hot key gets
    more buckets instead of larger ones; equal rows are scattered like others. Columns named shard or slot are
    replaced. The scatter is by row position: it repeats exactly for input read from files.
    """
    record = records.drop("shard", "slot")
    placed = record.select(
        F.struct(*[F.col(f"`{c}`") for c in record.columns]).alias("record"),
        shard_of(F.col(key), shards, seed).alias("shard"),
        size.alias("size"),
        F.xxhash64(F.lit(seed), F.monotonically_increasing_id()).alias("draw"),
    )
    # One row per shard: its bytes tell the number of buckets.
    sizes = placed.groupBy("shard").agg(
        F.greatest(F.lit(1), F.ceil(F.sum("size") / bucket_bytes)).cast("bigint").alias("buckets")
    )
    scattered = placed.join(F.broadcast(sizes), "shard").select(
        "shard", F.pmod("draw", "buckets").alias("bucket"), "record"
    )
    # One small row per memory-sized bucket; they grow with the input and meet the buckets where those already lie.
    counts = scattered.groupBy("shard", "bucket").agg(F.count(F.lit(1)).alias("n"))
    before = Window.partitionBy("shard").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("shard", "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("offset"))
    drawn = scattered.groupBy("shard", "bucket").agg(F.shuffle(F.collect_list("record"), seed).alias("records"))
    return drawn.join(offsets.hint("shuffle_hash"), ["shard", "bucket"]).select(
        "shard", "offset", F.posexplode("records").alias("position", "record")
    ).select("record.*", "shard", (F.col("offset") + F.col("position")).alias("slot"))


def write_shards(sharded: DataFrame, path: str) -> None:
    """Write the result of ``shuffle_into_shards`` as Parquet, one folder per shard, with ``slot`` as the order."""
    sharded.write.partitionBy("shard").parquet(path)
