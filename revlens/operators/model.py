"""Logistic sentiment model over sparse term features.

Training follows full-batch gradient descent from w = 0 without intercept:
for t = 1..steps, eta = step / sqrt(t) and

    w' = w (1 - reg * eta) - eta * mean((sigmoid(x . w) - y) x)

stopping after a step t > 1 once |w' - w| < tol * max(|w'|, 1).

Rows are first collapsed to distinct (label, feature set) patterns with a
count, and that table is checkpointed to the shared folder. Before the first
step the patterns are packed into blocks of plain arrays, so each step is one
pass over blocks that need no conversion. Only the weight vector, whose size is
the vocabulary size, lives on the driver.
"""

from __future__ import annotations

import math
import pickle
import uuid

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import settings
from revlens.session import checkpoint_root


def weights_literal(weights) -> str:
    """The weight vector as one SQL array literal (parsed once, not built term by term)."""
    return "array(" + ",".join(f"{float(x)!r}D" for x in weights) + ")" if len(weights) else "array()"


def weights_column(weights) -> Column:
    return F.expr(f"CAST({weights_literal(weights)} AS ARRAY<DOUBLE>)")


def margin_of(feature_idx: Column, weights: Column) -> Column:
    """Sum of weights over the feature indices (presence features)."""
    return F.aggregate(feature_idx, F.lit(0.0).cast("double"), lambda acc, i: acc + F.get(weights, i))


def margin_of_counts(features: Column, weights: Column) -> Column:
    """Sum of weight * count over (idx, n) features."""
    return F.aggregate(features, F.lit(0.0).cast("double"),
                       lambda acc, e: acc + F.get(weights, e["idx"]) * e["n"])


def compress(examples: DataFrame, features: str = "feature_idx") -> DataFrame:
    """Distinct (label, features) patterns with their row count, checkpointed.

    The count is a partial aggregate: even a very common pattern (such as
    no features at all) is combined map-side.
    """
    checkpoint_root(examples.sparkSession)
    compressed = examples.groupBy("label", features).agg(F.count(F.lit(1)).alias("cnt"))
    return compressed.checkpoint(eager=True)


def _small(values) -> np.ndarray:
    """Whole numbers from 0 up, in the smallest type that holds them."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))))


def pack(patterns: DataFrame, counts: bool = False) -> DataFrame:
    """The patterns that have features, as blocks of arrays: one row for each batch of them, cached.

    Every gradient step reads all patterns. Blocks spare it the conversion of each feature list.
    """
    import pyarrow as pa
    import pyarrow.compute as pc

    column = "features" if counts else "feature_idx"

    def run(batches):
        for batch in batches:
            batch = batch.filter(pc.greater(pc.list_value_length(batch.column(column)), 0))
            if batch.num_rows == 0:
                continue
            label, cnt = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("label", "cnt"))
            sizes = pc.list_value_length(batch.column(column)).to_numpy(zero_copy_only=False)
            flat = pc.list_flatten(batch.column(column))
            idx, n = (flat.field(c).to_numpy(zero_copy_only=False) for c in ("idx", "n")) if counts else (
                flat.to_numpy(zero_copy_only=False), None)
            block = (_small(label), _small(cnt), _small(sizes), _small(idx), None if n is None else _small(n))
            yield pa.RecordBatch.from_arrays([pa.array([pickle.dumps(block, protocol=5)], pa.binary())], names=["block"])

    return patterns.select("label", "cnt", column).mapInArrow(run, "block binary").persist()


def _block_gradients(weights: np.ndarray):
    """Per task: sum of (sigmoid(x . w) - y) * cnt * x over all its patterns, as (idx, g) rows."""
    import pyarrow as pa

    w = np.asarray(weights, dtype=float)
    size = len(w)
    schema = pa.schema([("idx", pa.int32()), ("g", pa.float64())])

    def run(batches):
        total = np.zeros(size)
        for batch in batches:
            for block in batch.column("block"):
                label, cnt, sizes, idx, n = pickle.loads(block.as_buffer())
                rows = np.repeat(np.arange(len(sizes)), sizes)
                margin = np.bincount(rows, weights=w[idx] if n is None else w[idx] * n)
                with np.errstate(over="ignore"):
                    err = ((1.0 / (1.0 + np.exp(-margin)) - label) * cnt)[rows]
                total += np.bincount(idx, weights=err if n is None else err * n, minlength=size)
        nz = np.nonzero(total)[0]
        yield pa.RecordBatch.from_arrays([pa.array(nz.astype(np.int32)), pa.array(total[nz])], schema=schema)

    return run


def gradient(blocks: DataFrame, weights: np.ndarray) -> np.ndarray:
    """Sum over the rows behind packed patterns of (sigmoid(x . w) - y) x as a dense vector.

    Each task adds up all its patterns and yields one partial sum per feature
    index. What reaches the driver is bounded by the number of shuffle partitions
    times the vocabulary, however many rows there are.
    """
    g = np.zeros(len(weights))
    table = blocks.mapInArrow(_block_gradients(weights), "idx int, g double").toArrow()
    np.add.at(g, table.column("idx").to_numpy().astype(np.int64), table.column("g").to_numpy())
    return g


def fit_gd(patterns: DataFrame, n_features: int, steps: int = settings.GD_STEPS,
           step_size: float = settings.GD_STEP_SIZE, reg: float = settings.GD_REG,
           tol: float = settings.GD_TOL, counts: bool = False,
           state_path: str | None = None, stop_after: int | None = None) -> tuple[np.ndarray, int]:
    """Run gradient descent over compressed patterns; returns (weights, last step).

    With `state_path`, the weights and step number are saved after every
    step and a restarted run continues from the last saved step, ending with
    the same weights as an unbroken run. `stop_after` ends the run after that
    step, as an interruption would.
    """
    spark = patterns.sparkSession
    n_rows = patterns.agg(F.sum("cnt")).first()[0] or 0
    w = np.zeros(n_features)
    t0, done = 1, False
    if state_path:
        saved = load_state(spark, state_path)
        if saved is not None:
            last_step, w, done = saved
            t0 = last_step + 1
    if done or n_rows == 0:
        return w, t0 - 1
    t = t0 - 1
    blocks = pack(patterns, counts)
    for t in range(t0, steps + 1):
        g = gradient(blocks, w)
        eta = step_size / math.sqrt(t)
        new_w = w * (1.0 - reg * eta) - eta * (g / n_rows)
        converged = t > 1 and np.linalg.norm(new_w - w) < tol * max(np.linalg.norm(new_w), 1.0)
        w = new_w
        finished = converged or t == steps
        if state_path:
            save_state(spark, state_path, t, w, finished)
        if finished or (stop_after is not None and t >= stop_after):
            break
    blocks.unpersist()
    return w, t


def fit_gd_groups(patterns: DataFrame, group_of: np.ndarray, rows: np.ndarray, steps: int = settings.GD_STEPS,
                  step_size: float = settings.GD_STEP_SIZE, reg: float = settings.GD_REG,
                  tol: float = settings.GD_TOL) -> np.ndarray:
    """Train many models in the same passes over the patterns, each by the rule of fit_gd.

    The models share no feature: feature i belongs to model group_of[i], which has
    rows[group_of[i]] training rows. A model that has converged keeps its weights.
    """
    w, running = np.zeros(len(group_of)), np.ones(len(rows), bool)
    blocks = pack(patterns)
    for t in range(1, steps + 1):
        eta = step_size / math.sqrt(t)
        new_w = w * (1.0 - reg * eta) - eta * gradient(blocks, w) / np.maximum(rows, 1)[group_of]
        new_w = np.where(running[group_of], new_w, w)
        moved, size = (np.sqrt(np.bincount(group_of, x * x, len(rows))) for x in (new_w - w, new_w))
        w = new_w
        if t > 1:
            running &= moved >= tol * np.maximum(size, 1.0)
        if not running.any():
            break
    blocks.unpersist()
    return w


def save_state(spark: SparkSession, state_path: str, step: int, weights: np.ndarray, done: bool) -> None:
    """Write one record per completed step; a step's record is written whole or not at all."""
    row = [(int(step), [float(x) for x in weights], bool(done), uuid.uuid4().hex)]
    (spark.createDataFrame(row, "step int, weights array<double>, done boolean, writer string")
     .coalesce(1).write.mode("overwrite").parquet(f"{state_path}/step={step:06d}"))


def load_state(spark: SparkSession, state_path: str):
    """The latest saved (step, weights, done), or None when nothing was saved yet."""
    try:
        saved = spark.read.parquet(state_path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None
    latest = saved.orderBy(F.col("step").desc()).select("step", "weights", "done").first()
    if latest is None:
        return None
    return int(latest["step"]), np.array(latest["weights"], dtype=float), bool(latest["done"])


def sparse_vectors(df: DataFrame, size: int, idx: str = "feature_idx", out: str = "features") -> DataFrame:
    """Replace sorted index arrays by sparse 0/1 ML vectors of length `size`.

    Indices are named by their decimal string, so Spark ML's CountVectorizer
    model builds the sparse vectors in the JVM without a Python UDF.
    """
    from pyspark.ml.feature import CountVectorizerModel

    names = F.transform(F.col(idx), lambda i: i.cast("string"))
    encoder = CountVectorizerModel.from_vocabulary([str(i) for i in range(size)], inputCol="_names",
                                                   outputCol=out, binary=True)
    return encoder.transform(df.withColumn("_names", names)).drop("_names", idx)


def weights_frame(spark: SparkSession, weights: np.ndarray) -> DataFrame:
    """(idx, weight) rows; as many as the vocabulary has terms."""
    return spark.createDataFrame([(i, float(x)) for i, x in enumerate(weights)], "idx int, weight double")


def predictions(df: DataFrame, weights: np.ndarray, counts: bool = False) -> DataFrame:
    """Add margin (no intercept) and prediction = 1 when margin > 0."""
    w = weights_column(weights)
    m = margin_of_counts(F.col("features"), w) if counts else margin_of(F.col("feature_idx"), w)
    return df.withColumn("margin", m).withColumn("prediction", (F.col("margin") > 0).cast("int"))


def explain(vocabulary: DataFrame, weights: np.ndarray) -> DataFrame:
    """Vocabulary with weight and influence = occurrences * weight."""
    w = weights_frame(vocabulary.sparkSession, weights)
    return (vocabulary.join(F.broadcast(w), "idx")
            .select("idx", "term", "occurrences", "weight",
                    (F.col("occurrences") * F.col("weight")).alias("influence")))
