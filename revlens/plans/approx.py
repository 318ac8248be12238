"""Approximate answers in bounded memory: frequent words, distinct words, noun mention counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import settings
from revlens.functions.labels import sentiment_label
from revlens.functions.text import alpha_words
from revlens.operators import corpus, sketches
from revlens.plans.common import tagged_corpus
from revlens.sources.tables import table


def _labelled_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    reviews = corpus.rated_reviews(table(spark, tables_dir, "reviews").select("stars", "text"))
    return reviews.select(sentiment_label(F.col("stars")).alias("label"), alpha_words(F.col("text")).alias("words"))


def approx_top_terms(spark: SparkSession, tables_dir: str, phi: float = 0.001, eps: float = 0.0001) -> DataFrame:
    """Per label, words with frequency >= phi (within eps) and their estimated counts, in one pass."""
    found = sketches.frequent_items(_labelled_words(spark, tables_dir), "label", "words", phi, eps)
    return found.select("label", F.col("item").alias("term"), "n")


def approx_distinct_terms(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct words per label (HyperLogLog++)."""
    words = _labelled_words(spark, tables_dir).select("label", F.explode("words").alias("term"))
    return words.groupBy("label").agg(F.approx_count_distinct("term", rsd).cast("bigint").alias("terms"))


def approx_noun_frequency(spark: SparkSession, tables_dir: str, eps: float = 0.0001,
                          delta: float = 0.01) -> DataFrame:
    """Estimated mentions per (restaurant, noun) from a count-min sketch; never below the true count."""
    tagged = tagged_corpus(spark, tables_dir).select("business_id", F.explode("tokens").alias("t"))
    mentions = tagged.where(F.col("t.tag").isin(*settings.NOUN_TAGS)).select(
        "business_id", F.lower("t.token").alias("noun"))
    return sketches.count_min(mentions, ["business_id", "noun"], eps, delta).select(
        "business_id", "noun", F.col("estimate").alias("mentions"))
