"""Classification metrics from (label, prediction) rows, computed in one pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def confusion_counts(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """tp, tn, fp, fn (label 1 positive) per key, as one aggregate."""
    label, pred = F.col("label"), F.col("prediction")
    return df.groupBy(*keys).agg(
        F.count_if((label == 1) & (pred == 1)).cast("bigint").alias("tp"),
        F.count_if((label == 0) & (pred == 0)).cast("bigint").alias("tn"),
        F.count_if((label == 0) & (pred == 1)).cast("bigint").alias("fp"),
        F.count_if((label == 1) & (pred == 0)).cast("bigint").alias("fn"),
    )


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den.isNull() | (den == 0), F.lit(None).cast("double")).otherwise(num.cast("double") / den)


def with_rates(counts: DataFrame) -> DataFrame:
    """error, precision, recall and F1; a zero or null denominator gives null."""
    tp, tn, fp, fn = (F.col(c) for c in ("tp", "tn", "fp", "fn"))
    precision = _ratio(tp, tp + fp)
    recall = _ratio(tp, tp + fn)
    return (counts.withColumn("error", _ratio(fp + fn, tp + tn + fp + fn))
            .withColumn("precision", precision).withColumn("recall", recall)
            .withColumn("f1", _ratio(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))))


def classification_metrics(df: DataFrame) -> DataFrame:
    """One row: tp, tn, fp, fn, error, precision, recall, f1."""
    counts = confusion_counts(df)
    return with_rates(counts).select("tp", "tn", "fp", "fn", "error", "precision", "recall", "f1")


def error_rates(df: DataFrame, key: str = "set") -> DataFrame:
    """rows, errors and error = errors / rows per key."""
    return (df.groupBy(key).agg(F.count(F.lit(1)).alias("rows"),
                                F.count_if(F.col("label") != F.col("prediction")).cast("bigint").alias("errors"))
            .withColumn("error", _ratio(F.col("errors"), F.col("rows"))))
