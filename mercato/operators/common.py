"""Generic building blocks: latest version per key, top k per group, global ranks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, keys: Sequence[str], newest_first: Sequence[Column]) -> DataFrame:
    """One row per key: the first row under ``newest_first`` ordering.

    Versions of one key are few (re-fetches and re-landings), so a window that
    shuffles on the key and keeps row 1 is cheap; Spark plans it with a
    WindowGroupLimit.
    """
    w = Window.partitionBy(*keys).orderBy(*newest_first)
    return df.withColumn("_rn", F.row_number().over(w)).where(F.col("_rn") == 1).drop("_rn")


def top_k_per_group(df: DataFrame, groups: Sequence[str], order: Sequence[Column], k: int | None,
                    rank_col: str = "rank") -> DataFrame:
    """Rank rows within each group (1-based, no ties) and keep the first ``k`` (all when None)."""
    w = Window.partitionBy(*groups).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    return out.where(F.col(rank_col) <= k) if k is not None else out


def global_rank(df: DataFrame, order: Sequence[Column], rank_col: str = "rank", parts: int | None = None) -> DataFrame:
    """Number all rows 1..n in ``order`` without pulling them into one partition.

    The rows are sorted in ``parts`` ranges (by default as many as Spark's
    shuffles have), tagged with their partition and position, and checkpointed so
    the numbering is computed on one fixed materialisation. The number is given
    explicitly, since Spark would else merge ranges by their compressed size, and
    one task might have to sort far more than it can hold. Per-partition counts
    (one row per partition) give each partition's offset.
    """
    spark = df.sparkSession
    from mercato.session import shared_dir

    shared_dir(spark)
    tagged = (
        df.repartitionByRange(parts or int(spark.conf.get("spark.sql.shuffle.partitions")), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_pid").agg(F.min("_mid"), F.count(F.lit(1))).collect()
    shifts, before = [0] * (1 + max((row[0] for row in counts), default=0)), 0
    for pid, first, count in sorted(counts):
        shifts[pid] = before - first + 1
        before += count
    # Looked up, not joined: a task that reads many partitions would hold the joined table once for each.
    shift = F.get(F.lit(shifts).cast("array<bigint>"), F.col("_pid"))
    return tagged.withColumn(rank_col, F.col("_mid") + shift).drop("_pid", "_mid")
