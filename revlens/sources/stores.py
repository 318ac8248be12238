"""Saved results: splits, top-term lists, vocabulary, model and keywords.

Every writer replaces earlier output at its path (a rerun never appends
twice) and every reader returns the same rows whatever the file layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import settings

SPLIT_SCHEMA = "review_id string, business_id string, stars double, text string, bucket int, split string"
SPLIT_COLUMNS = ("review_id", "business_id", "stars", "text", "bucket", "split")


def write_splits(corpus: DataFrame, path: str) -> None:
    """One folder partitioned by split, so readers prune to the splits they need."""
    corpus.select(*SPLIT_COLUMNS).write.mode("overwrite").partitionBy("split").parquet(path)


def read_splits(spark: SparkSession, path: str, splits: Sequence[str] = settings.TRAINING_SPLITS) -> DataFrame:
    """Rows of the chosen splits; only their folders are listed and read."""
    df = spark.read.schema(SPLIT_SCHEMA).parquet(path).where(F.col("split").isin(*splits))
    return df.select(*SPLIT_COLUMNS)


def write_top_terms(top: DataFrame, path: str) -> None:
    top.select("label", "rank", "term", "n").write.mode("overwrite").partitionBy("label").parquet(path)


def read_top_terms(spark: SparkSession, path: str) -> DataFrame:
    schema = "label int, rank int, term string, n bigint"
    return spark.read.schema(schema).parquet(path).select("label", "rank", "term", "n")


def write_vocabulary(vocabulary: DataFrame, path: str) -> None:
    vocabulary.select("idx", "term", "occurrences").write.mode("overwrite").parquet(path)


def read_vocabulary(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(F.col("idx").cast("int"), "term", F.col("occurrences").cast("bigint"))


def write_model(model: DataFrame, metadata: DataFrame, path: str) -> None:
    """Weights in `<path>/weights`, one settings record in `<path>/metadata`."""
    model.select("idx", "term", "occurrences", "weight", "influence").write.mode("overwrite").parquet(f"{path}/weights")
    metadata.coalesce(1).write.mode("overwrite").json(f"{path}/metadata")


def read_model_weights(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(f"{path}/weights").select(
        F.col("idx").cast("int"), "term", F.col("occurrences").cast("bigint"), "weight", "influence")


def read_model_metadata(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.json(f"{path}/metadata")


def model_metadata(spark: SparkSession, intercept: float = 0.0, steps: int | None = None,
                   kept_tags: Sequence[str] = settings.KEPT_TAGS,
                   pairs: Sequence[tuple[str, str]] = settings.BIGRAM_TAG_PAIRS) -> DataFrame:
    """The settings a saved model needs to be reused: intercept and text settings."""
    return spark.createDataFrame(
        [(float(intercept), steps, list(kept_tags), [f"{a}+{b}" for a, b in pairs])],
        "intercept double, steps int, kept_tags array<string>, bigram_tag_pairs array<string>",
    )


def write_tagger(tables: dict[str, DataFrame], path: str) -> None:
    """One folder per lookup table of a learned tagger."""
    for name, frame in tables.items():
        frame.write.mode("overwrite").parquet(f"{path}/{name}")


def read_tagger(spark: SparkSession, path: str) -> dict[str, DataFrame]:
    return {name: spark.read.parquet(f"{path}/{name}") for name in ("pair", "word", "suffix")}


def term_model(term_weights: DataFrame) -> DataFrame:
    """A saved term model as (term, weight), terms kept byte for byte."""
    return term_weights.select("term", "weight")


def write_keywords(keywords: DataFrame, path: str) -> None:
    keywords.write.mode("overwrite").parquet(path)


def read_keywords(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def write_json_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one text line per row from a JSON string column."""
    df.select(column).write.mode("overwrite").text(path)
