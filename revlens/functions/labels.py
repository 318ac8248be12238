"""Sentiment labels and repeatable split buckets."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from revlens import settings


def sentiment_label(stars: Column) -> Column:
    """1 for more than 3 stars, else 0 (3 stars is negative); null stays null."""
    return (stars > 3).cast("int")


def split_bucket(review_id: Column, seed: int = settings.SPLIT_SEED, buckets: int = 10) -> Column:
    """First 8 hex digits of md5('<seed>:' + review_id) as an unsigned integer, mod `buckets`.

    Depends on the id alone, so it is the same on every run, partitioning and
    row order, and every copy of a review lands in the same split.
    """
    digest = F.md5(F.concat(F.lit(f"{seed}:"), review_id))
    return F.pmod(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"), F.lit(buckets)).cast("int")


def split_name(bucket: Column,
               train_buckets: int = settings.TRAIN_BUCKETS,
               validate_buckets: int = settings.VALIDATE_BUCKETS) -> Column:
    return (
        F.when(bucket < train_buckets, F.lit("train"))
        .when(bucket < train_buckets + validate_buckets, F.lit("validate"))
        .otherwise(F.lit("test"))
    )
