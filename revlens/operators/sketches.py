"""One-pass summaries with stated error bounds.

- Frequent terms: Misra-Gries summaries (mergeable, Agarwal et al. 2012).
  Each Arrow batch stream (one per task) keeps at most k counters per key;
  summaries are merged by adding counters and subtracting the (k+1)-th
  largest. Estimates lie in [n - N/(k+1), n].
- Mention frequency: a count-min sketch (Cormode & Muthukrishnan 2005) of
  depth x width counters, built as one partial aggregate; estimates lie in
  [m, m + eps M] with probability 1 - delta per key.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.operators.topk import top_k_per_group
from revlens.session import work_path


def _misra_gries_batches(k: int, key: str, items: str):
    import pyarrow as pa

    schema = pa.schema([(key, pa.int64()), ("item", pa.string()), ("cnt", pa.int64())])

    def prune(counters: dict) -> dict:
        if len(counters) <= k:
            return counters
        cut = sorted(counters.values(), reverse=True)[k]
        return {t: c - cut for t, c in counters.items() if c > cut}

    def run(batches):
        summaries: dict = {}
        totals: dict = {}
        for batch in batches:
            frame = batch.to_pandas()
            exploded = frame[[key, items]].explode(items).dropna()
            if exploded.empty:
                continue
            for label, counts in exploded.groupby(key)[items].value_counts().groupby(level=0):
                merged = summaries.setdefault(int(label), {})
                totals[int(label)] = totals.get(int(label), 0) + int(counts.sum())
                for (_, term), c in counts.items():
                    merged[term] = merged.get(term, 0) + int(c)
                summaries[int(label)] = prune(merged)
        for label, counters in summaries.items():
            # The row without an item carries the task's number of items.
            yield pa.RecordBatch.from_arrays(
                [pa.array([label] * (len(counters) + 1), pa.int64()), pa.array([None, *counters], pa.string()),
                 pa.array([totals[label], *counters.values()], pa.int64())], schema=schema)

    return run


def frequent_items(df: DataFrame, key: str, items: str, phi: float, eps: float) -> DataFrame:
    """(key, item, n) for items with frequency >= phi of their key's total, within eps.

    Returns every item with n >= phi N, no item with n < (phi - eps) N, and
    an estimate n in [true - eps N, true]; each task keeps O(1/eps) counters.
    The summed counters are saved, so `df` is read once.
    """
    k = math.ceil(1.0 / eps)
    partial = df.select(F.col(key).cast("long").alias(key), items).mapInArrow(
        _misra_gries_batches(k, key, items), f"{key} long, item string, cnt long")
    path = work_path(df.sparkSession, "frequent_items")
    partial.groupBy(key, "item").agg(F.sum("cnt").alias("cnt")).write.parquet(path)
    saved = df.sparkSession.read.schema(f"{key} bigint, item string, cnt bigint").parquet(path)
    summed = saved.where("item is not null")
    kth = (top_k_per_group(summed, [key], [F.col("cnt").desc(), F.col("item").asc()], k + 1, "_r", shard_by=["item"])
           .where(F.col("_r") == k + 1).select(key, F.col("cnt").alias("_cut")))
    totals = saved.where("item is null").select(key, F.col("cnt").alias("_total"))
    estimated = (summed.join(kth, key, "left")
                 .withColumn("n", F.col("cnt") - F.coalesce(F.col("_cut"), F.lit(0)))
                 .join(totals, key))
    return estimated.where((F.col("n") > 0) & (F.col("n") >= F.lit(phi - eps) * F.col("_total"))).select(
        F.col(key).cast("int").alias(key), F.col("item"), F.col("n").cast("bigint"))


def count_min(df: DataFrame, keys: Sequence[str], eps: float, delta: float, seed: int = 7) -> DataFrame:
    """Estimated occurrences per distinct key from a count-min sketch.

    The sketch has ceil(ln(1/delta)) rows of ceil(e/eps) counters, a size set
    by the error parameters rather than the data, so it is broadcast to
    estimate every distinct key. Estimates never undercount.
    """
    depth = math.ceil(math.log(1.0 / delta))
    width = math.ceil(math.e / eps)
    key_cols = [F.col(c) for c in keys]

    def cells():
        return F.array(*[F.struct(F.lit(d).alias("d"),
                                  F.pmod(F.xxhash64(*key_cols, F.lit(seed + d)), F.lit(width)).alias("b"))
                         for d in range(depth)])

    sketch = (df.select(F.explode(cells()).alias("c")).groupBy("c.d", "c.b")
              .agg(F.count(F.lit(1)).alias("cnt")))
    distinct_keys = df.select(*keys).distinct()
    probes = distinct_keys.select(*keys, F.explode(cells()).alias("c")).select(*keys, "c.d", "c.b")
    return (probes.join(F.broadcast(sketch), ["d", "b"], "left")
            .groupBy(*keys).agg(F.min(F.coalesce("cnt", F.lit(0))).cast("bigint").alias("estimate")))
