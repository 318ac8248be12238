"""Top-k rows per group without sending a whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", shard_by: Sequence[str] = (), shards: int = 128) -> DataFrame:
    """Keep the first `k` rows of each group under `order`, numbered 1..k in `rank_col`.

    `order` must be a total order within a group. With `shard_by` columns the
    ranking runs in two phases: each group is first cut to its top k within
    `shards` hash shards, then the at most shards * k survivors are ranked.
    The result is exact (a group's top k lies within the union of its shards'
    top k) and no task ever holds more than one shard of a large group.
    """
    group_cols = [F.col(c) for c in group]
    if shard_by:
        shard = F.pmod(F.xxhash64(*[F.col(c) for c in shard_by]), F.lit(shards))
        w1 = Window.partitionBy(*group_cols, shard).orderBy(*order)
        df = df.withColumn("_shard_rank", F.row_number().over(w1)).where(F.col("_shard_rank") <= k).drop("_shard_rank")
    w2 = Window.partitionBy(*group_cols).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w2)).where(F.col(rank_col) <= k)
