"""Mix sources to target weights by balanced sampling with the cube method."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import cycle

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.store import stored

# Weights of the sources in code-point order, repeating.
SOURCE_WEIGHTS = (5.0, 2.0, 1.0)
MAX_REPEATS = 3
# Documents that one task balances at once.
BLOCK_DOCUMENTS = 20_000
WHITESPACE_WORD = r"[^\x20\x09-\x0D]+"


def n_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WHITESPACE_WORD)), F.lit(0)).cast("bigint")


def target_sizes(sizes: Sequence[int], weights: Sequence[float], max_repeats: float = MAX_REPEATS) -> list[float]:
    """Share the total size by weight, stop each target at `max_repeats` times its size, reshare the excess."""
    targets, left, active = [0.0] * len(sizes), float(sum(sizes)), [i for i, size in enumerate(sizes) if size > 0]
    while active:
        share = left / sum(weights[i] for i in active)
        full = [i for i in active if share * weights[i] > max_repeats * sizes[i]]
        for i in full or active:
            targets[i] = float(max_repeats * sizes[i]) if full else share * weights[i]
            left -= targets[i]
        active = [i for i in active if i not in full] if full else []
    return targets


def balance(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move `chances` to 0 or 1 while their sum and their size-weighted sum stay as they are.

    Three undecided documents at a time are moved along the one direction that
    changes neither sum, until one of them is decided. At most two stay undecided.
    """
    chances, draws = chances.astype(float).copy(), rng.random(len(chances) + 1)
    active: list[int] = []
    for at in [*np.flatnonzero((chances > 0) & (chances < 1)).tolist()]:
        active.append(at)
        if len(active) < 3:
            continue
        a, b, c = (float(sizes[i]) for i in active)
        step = (b - c, c - a, a - b) if (a != b or b != c) else (1.0, -1.0, 0.0)
        moves = [(i, d) for i, d in zip(active, step) if d]
        up = min(((1 - chances[i]) if d > 0 else chances[i]) / abs(d) for i, d in moves)
        down = min((chances[i] if d > 0 else (1 - chances[i])) / abs(d) for i, d in moves)
        by = up if draws[at] * (up + down) < down else -down
        for i, d in moves:
            moved = chances[i] + by * d
            chances[i] = 0.0 if moved < 1e-9 else 1.0 if moved > 1 - 1e-9 else moved
        active = [i for i in active if 0 < chances[i] < 1]
    return chances


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide the last documents so that the size taken stays closest to its expectation."""
    open_, chances = np.flatnonzero((chances > 0) & (chances < 1)), chances.copy()
    expected = float((chances[open_] * sizes[open_]).sum())
    options = [[(k >> j) & 1 for j in range(len(open_))] for k in range(1 << len(open_))]
    chances[open_] = min(options, key=lambda o: abs(float(np.dot(o, sizes[open_])) - expected))
    return chances


def _decide(rows: DataFrame, blocks: Column, last: bool, level: int) -> DataFrame:
    """One balancing pass: every source's undecided documents, in blocks of bounded size."""

    def run(key: tuple, frame: pd.DataFrame) -> pd.DataFrame:
        # Large documents first: those left for the closest fit are then small.
        frame = frame.sort_values(["size", "doc_id"], ascending=False, kind="stable")
        sizes, chances = frame["size"].to_numpy(), frame["chance"].to_numpy()
        chances = balance(sizes, chances, np.random.default_rng([level, *(int(k) for k in key)]))
        frame["chance"] = land(sizes, chances) if last else chances
        return frame

    placed = rows.withColumn("block", F.pmod(F.xxhash64("doc_id", "size"), blocks))
    schema = "doc_id bigint, size bigint, src int, chance double"
    return placed.groupBy("src", "block").applyInPandas(
        lambda key, frame: run(key, frame)[["doc_id", "size", "src", "chance"]], schema)


def mix(docs: DataFrame, weights: Sequence[float] = SOURCE_WEIGHTS, max_repeats: int = MAX_REPEATS,
        block_documents: int = BLOCK_DOCUMENTS) -> DataFrame:
    """Choose how often each document enters a mix of the same total size.

    Sources sorted by code point, null last, get the repeating `weights`. A source
    whose target is m times its size gives each document floor(m) copies, and one
    more to a sample with inclusion chance m - floor(m). The cube method draws that
    sample: it keeps the number of documents and the number of words at their
    expectation, block by block; the few documents left undecided are pooled and
    balanced again, and the last two or less of a source are decided by the closest fit.

    Returns doc_id, size (words), source_size, target (both of its source) and
    taken (size times copies), one row per input row. Reruns agree. Null and blank
    texts have size 0. One row per source reaches Spark's driver.
    """
    sized = stored(docs.select(F.col("doc_id").cast("bigint"), F.col("source").cast("string"), n_words(F.col("text")).alias("size")), "sizes")
    spark = docs.sparkSession
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")).collect()
    sources.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode()))
    targets = target_sizes([r["source_size"] for r in sources], [w for w, _ in zip(cycle(weights), sources)], max_repeats)
    plan = []
    for i, (row, target) in enumerate(zip(sources, targets)):
        repeats = target / row["source_size"] if row["source_size"] else 0.0
        whole = int(repeats + 1e-12)
        plan.append((i, row["source"], row["source_size"], target, whole, max(0.0, repeats - whole), -(-row["n"] // block_documents)))
    plan = spark.createDataFrame(plan, "src int, source string, source_size bigint, target double, whole int, chance double, blocks int")
    named = F.broadcast(plan.select(F.col("source").alias("name"), "src", "chance", "blocks"))
    rows = sized.join(named, F.col("source").eqNullSafe(F.col("name")))

    most, level, decided = max((-(-r["n"] // block_documents) for r in sources), default=1), 0, []
    while True:
        done = stored(_decide(rows, F.col("blocks"), most == 1, level), "balanced")
        decided.append(done.where("chance in (0, 1)"))
        if most == 1:
            break
        # Each block leaves two documents at most.
        most, level = -(-2 * most // block_documents), level + 1
        rows = done.where("chance not in (0, 1)").withColumn("blocks", F.lit(most))
    result = decided[0]
    for more in decided[1:]:
        result = result.union(more)
    return result.join(F.broadcast(plan.drop("chance", "blocks", "source")), "src").select(
        "doc_id", "size", "source_size", "target",
        (F.col("size") * (F.col("whole") + F.col("chance").cast("int"))).alias("taken"),
        (F.col("whole") + F.col("chance").cast("int")).alias("copies"))


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of the whole documents table."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
