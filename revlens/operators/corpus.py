"""Review corpus: category membership, splits, labels and current versions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens import settings
from revlens.functions.labels import sentiment_label, split_bucket, split_name

REVIEW_COLUMNS = ("review_id", "business_id", "stars", "text")


def category_businesses(businesses: DataFrame, category: str = settings.DEFAULT_CATEGORY) -> DataFrame:
    """Distinct businesses whose categories hold `category` exactly (case and blanks matter)."""
    return (
        businesses.where(F.array_contains("categories", category))
        .select("business_id", "categories")
        .dropDuplicates(["business_id"])
    )


def dedupe_businesses(businesses: DataFrame) -> DataFrame:
    """One row per business_id; repeated profiles are identical copies."""
    return businesses.dropDuplicates(["business_id"])


def category_reviews(reviews: DataFrame, businesses: DataFrame,
                     category: str = settings.DEFAULT_CATEGORY) -> DataFrame:
    """Reviews of businesses in `category`.

    A semi join: a business listed twice never doubles its reviews, and only
    the ids of matching businesses cross the shuffle. Adaptive execution
    broadcasts the id side when it is measured small and splits the
    partitions of very busy businesses otherwise.
    """
    ids = businesses.where(F.array_contains("categories", category)).select("business_id")
    return reviews.join(ids, "business_id", "left_semi").select(*reviews.columns)


def with_split(reviews: DataFrame, seed: int = settings.SPLIT_SEED) -> DataFrame:
    """Add the repeatable bucket (0-9) and split name derived from review_id."""
    bucket = split_bucket(F.col("review_id"), seed)
    return reviews.withColumn("bucket", bucket).withColumn("split", split_name(F.col("bucket")))


def rated_reviews(reviews: DataFrame) -> DataFrame:
    """Reviews with both stars and text present."""
    return reviews.where(F.col("stars").isNotNull() & F.col("text").isNotNull())


def split_corpus(reviews: DataFrame, businesses: DataFrame,
                 category: str = settings.DEFAULT_CATEGORY, seed: int = settings.SPLIT_SEED) -> DataFrame:
    """Rated reviews of the category with bucket and split: the saved corpus."""
    kept = rated_reviews(category_reviews(reviews, businesses, category)).select(*REVIEW_COLUMNS)
    return with_split(kept, seed)


def choose_splits(corpus: DataFrame, splits: Sequence[str] = settings.TRAINING_SPLITS) -> DataFrame:
    return corpus.where(F.col("split").isin(*splits))


def with_label(df: DataFrame) -> DataFrame:
    return df.withColumn("label", sentiment_label(F.col("stars")))


def latest_versions(deliveries: DataFrame, key: str = "review_id") -> DataFrame:
    """One row per key from its latest delivery.

    Latest = greatest posted_at, then greatest text, stars and useful, nulls
    lowest. Struct comparison gives exactly this order, and max() over it is
    a partial aggregate, so a hot key is combined map-side.
    """
    ordered = ["posted_at", "text", "stars", "useful"]
    rest = [c for c in deliveries.columns if c not in ordered and c != key]
    winner = F.max(F.struct(*[F.col(c) for c in ordered + rest])).alias("w")
    return deliveries.groupBy(key).agg(winner).select(key, *[F.col(f"w.{c}").alias(c) for c in ordered + rest])
