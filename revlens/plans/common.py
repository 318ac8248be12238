"""Corpus building blocks shared by the jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import settings
from revlens.operators import corpus
from revlens.sources.tables import table


def review_corpus(spark: SparkSession, tables_dir: str, category: str = settings.DEFAULT_CATEGORY,
                  source: str = "reviews") -> DataFrame:
    """Rated reviews of the category with bucket and split (repeats and edits included), from table `source`."""
    return corpus.split_corpus(table(spark, tables_dir, source), table(spark, tables_dir, "businesses"), category)


def labelled_reviews(spark: SparkSession, tables_dir: str,
                     splits: Sequence[str] = settings.TRAINING_SPLITS,
                     category: str = settings.DEFAULT_CATEGORY, source: str = "reviews") -> DataFrame:
    """Rated category reviews of the chosen splits, with label."""
    return corpus.with_label(corpus.choose_splits(review_corpus(spark, tables_dir, category, source), splits))


def tagged_reviews(spark: SparkSession, tables_dir: str, source: str = "tagged_reviews") -> DataFrame:
    """Tagged reviews of table `source`; tokens without text or tag are left out."""
    whole = F.filter("tokens", lambda t: t["token"].isNotNull() & t["tag"].isNotNull())
    return table(spark, tables_dir, source).select("review_id", "business_id", "stars", whole.alias("tokens"))


def tagged_corpus(spark: SparkSession, tables_dir: str, category: str = settings.DEFAULT_CATEGORY,
                  source: str = "tagged_reviews") -> DataFrame:
    """Tagged reviews of the category with bucket and split (stars may be null)."""
    tagged = tagged_reviews(spark, tables_dir, source)
    restaurants = corpus.category_reviews(tagged, table(spark, tables_dir, "businesses"), category)
    return corpus.with_split(restaurants)


def labelled_tagged(spark: SparkSession, tables_dir: str,
                    splits: Sequence[str] = settings.TRAINING_SPLITS,
                    category: str = settings.DEFAULT_CATEGORY, source: str = "tagged_reviews") -> DataFrame:
    """Tagged category reviews with non-null stars in the chosen splits, with label."""
    rows = tagged_corpus(spark, tables_dir, category, source).where(F.col("stars").isNotNull())
    return corpus.with_label(corpus.choose_splits(rows, splits))
