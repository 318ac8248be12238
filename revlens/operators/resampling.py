"""How likely a sum would pass a threshold again if other reviews had been written."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

# With 2,000 repetitions a share is off by more than 0.05 in one of 100,000 cases at most.
REPETITIONS = 2000
# Amounts are summed as whole billionths, so that the order of rows cannot matter.
UNIT = 1_000_000_000
# Reviews of one sum that a task draws for; a larger sum is dealt to several.
MAX_REVIEWS = 100_000
_BLOCK = 256


def _poisson_levels() -> np.ndarray:
    """64-bit numbers that part the draws 0, 1, 2, ... of a Poisson distribution with mean 1."""
    levels, total = [], 0.0
    for k in range(16):
        total += math.exp(-1) / math.factorial(k)
        levels.append(int(total * 2.0**64))
    return np.array(levels, np.uint64)


def poisson_draws(seeds: np.ndarray, repetitions: int = REPETITIONS) -> np.ndarray:
    """A draw for each seed (row) and repetition (column); equal seeds give equal draws."""
    steps = np.arange(1, repetitions + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    bits = seeds.astype(np.uint64)[:, None] + steps
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        bits = (bits ^ bits >> np.uint64(shift)) * np.uint64(factor)
    return np.searchsorted(_poisson_levels(), bits ^ bits >> np.uint64(31), side="right")


def _repeated_sums(reviews: pa.Array) -> pa.Array:
    """For each list of (seed, amount): its sum in every repetition."""
    sums = np.zeros((len(reviews), REPETITIONS), np.int64)
    for i, group in enumerate(reviews):
        seeds, amounts = (group.values.field(name).to_numpy() for name in ("seed", "amount"))
        for at in range(0, len(seeds), _BLOCK):
            sums[i] += amounts[at:at + _BLOCK] @ poisson_draws(seeds[at:at + _BLOCK])
    return pa.ListArray.from_arrays(np.arange(len(reviews) + 1, dtype=np.int32) * REPETITIONS, sums.ravel())


def sum_stability(amounts: DataFrame, sums: DataFrame, threshold: float) -> DataFrame:
    """Add `stability` to `sums`: how often each would lie beyond the threshold again, on the same side.

    `amounts` has business_id, noun, review_id and amount, one row for each review; `sums` has business_id, noun,
    score and reviews. Each repetition counts every review k times, k being drawn from a Poisson distribution
    with mean 1 (a bootstrap that needs no fixed sample size). The draws follow from the review's id. So
    they agree wherever it is counted, and a rerun gives the same result. A very large sum is dealt to several
    tasks whose partial results are added.
    """
    chunk = F.pmod(F.xxhash64("review_id", F.lit("chunk")), F.ceil(F.col("reviews") / MAX_REVIEWS))
    draws = F.struct(F.xxhash64("review_id").alias("seed"), F.round(F.col("amount") * UNIT).cast("bigint").alias("amount"))
    dealt = amounts.join(sums, ["business_id", "noun"]).groupBy("business_id", "noun", "score", "reviews", chunk.alias("chunk"))
    drawn = dealt.agg(F.collect_list(draws).alias("drawn")).withColumn(
        "drawn", F.arrow_udf(_repeated_sums, ArrayType(LongType()))("drawn"))
    total = F.aggregate(F.slice("parts", 2, F.greatest(F.size("parts") - 1, F.lit(0))), F.col("parts")[0],
                        lambda a, b: F.zip_with(a, b, lambda x, y: x + y))
    added = drawn.groupBy("business_id", "noun", "score", "reviews").agg(F.collect_list("drawn").alias("parts")).withColumn("total", total)
    passed = F.size(F.filter("total", lambda s: s * F.signum("score") > threshold * UNIT))
    return added.select("business_id", "noun", "score", "reviews", (passed / REPETITIONS).alias("stability"))
