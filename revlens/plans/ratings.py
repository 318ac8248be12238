"""Changes in how businesses are rated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.operators.corpus import latest_versions
from revlens.sources.tables import table

MIN_REVIEWS = 10
MIN_CHANGE = 1.0

RATING_SHIFTS_SQL = """
WITH latest AS (
  SELECT * FROM reviews QUALIFY row_number() OVER (PARTITION BY review_id
    ORDER BY posted_at DESC, text DESC NULLS LAST, stars DESC NULLS LAST, useful DESC NULLS LAST) = 1
), days AS (
  SELECT business_id, posted_at::DATE AS day, count(*) AS n, sum(stars) AS total FROM latest WHERE stars IS NOT NULL GROUP BY ALL
), cuts AS (
  SELECT e.business_id, e.day, sum(d.n) FILTER (d.day < e.day) AS a, sum(d.n) FILTER (d.day >= e.day) AS b,
    sum(d.total) FILTER (d.day < e.day) / a AS before, sum(d.total) FILTER (d.day >= e.day) / b AS after
  FROM days e JOIN days d USING (business_id) GROUP BY ALL
), best AS (
  SELECT * FROM cuts WHERE a >= 10 AND b >= 10
  QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY round(a * b / (a + b) * (after - before) ** 2, 6) DESC, day) = 1
)
SELECT business_id, day AS turned_on, a::BIGINT AS reviews_before, before AS mean_before, b::BIGINT AS reviews_after, after AS mean_after
FROM best WHERE abs(round(after - before, 6)) >= 1
"""


def rating_shifts(reviews: DataFrame, min_reviews: int = MIN_REVIEWS, min_change: float = MIN_CHANGE) -> DataFrame:
    """Businesses whose ratings turned, with the day that parts their reviews best.

    `reviews` has one row per review. Every day with at least `min_reviews` before it and from it on is a
    possible turn; the one that explains most of the ratings' variance is taken, the earliest on a tie. It counts when
    the means on both sides differ by `min_change` stars. Reviews are first summed by day, so the window over a
    business holds a row for each calendar day at most. Reviews without stars do not count.
    """
    days = reviews.where(F.col("stars").isNotNull()).groupBy("business_id", F.to_date("posted_at").alias("day")).agg(
        F.count("*").alias("n"), F.sum("stars").alias("total"))
    earlier = Window.partitionBy("business_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    later = Window.partitionBy("business_id").orderBy("day").rowsBetween(0, Window.unboundedFollowing)
    cuts = days.select("business_id", F.col("day").alias("turned_on"),
                       F.sum("n").over(earlier).alias("reviews_before"), (F.sum("total").over(earlier) / F.sum("n").over(earlier)).alias("mean_before"),
                       F.sum("n").over(later).alias("reviews_after"), (F.sum("total").over(later) / F.sum("n").over(later)).alias("mean_after"))
    cuts = cuts.where((F.col("reviews_before") >= min_reviews) & (F.col("reviews_after") >= min_reviews))
    change = F.col("mean_after") - F.col("mean_before")
    weight = F.col("reviews_before") * F.col("reviews_after") / (F.col("reviews_before") + F.col("reviews_after"))
    order = F.struct(F.round(weight * change * change, 6), -F.unix_date("turned_on"))
    columns = cuts.columns[1:]
    best = cuts.groupBy("business_id").agg(F.max_by(F.struct(*columns), order).alias("turn")).select("business_id", "turn.*")
    return best.where(F.abs(F.round(change, 6)) >= min_change)


def current_rating_shifts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating shifts over the current version of every review."""
    return rating_shifts(latest_versions(table(spark, tables_dir, "reviews")))
