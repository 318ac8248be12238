"""From raw exports to the saved, split restaurant corpus, and corpus-level views."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import settings
from revlens.functions.labels import sentiment_label as label_of
from revlens.functions.text import alpha_words, clean_text, words_and_pairs
from revlens.operators import aspects, corpus
from revlens.plans.common import review_corpus
from revlens.plans.tagging import text_aspect_scores
from revlens.session import stable_path, work_path
from revlens.sources import json_lines, stores
from revlens.sources.tables import table
from revlens.streaming.tables import merge_latest, publish

# Reference SQL (DuckDB) for the corpus views.
CATEGORY_FILTER_SQL = """
SELECT business_id, any_value(categories) AS categories FROM businesses
WHERE list_contains(categories, 'Restaurants') GROUP BY business_id
"""

CATEGORY_REVIEWS_SQL = """
SELECT review_id, business_id, stars, text FROM reviews
WHERE business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
"""

ASSIGN_SPLITS_SQL = """
SELECT review_id, CAST(CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 AS INTEGER) AS bucket,
       CASE WHEN CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 < 8 THEN 'train'
            WHEN CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 = 8 THEN 'validate'
            ELSE 'test' END AS split
FROM reviews
"""

WRITE_SPLITS_SQL = """
SELECT review_id, business_id, stars, text,
       CAST(CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 AS INTEGER) AS bucket,
       CASE WHEN CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 < 8 THEN 'train'
            WHEN CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 = 8 THEN 'validate'
            ELSE 'test' END AS split
FROM reviews
WHERE stars IS NOT NULL AND text IS NOT NULL
  AND business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
"""

SENTIMENT_LABEL_SQL = """
SELECT review_id, stars, CAST(stars > 3 AS INTEGER) AS label FROM reviews WHERE stars IS NOT NULL
"""

NORMALIZE_TEXT_SQL = """
SELECT review_id, regexp_replace(lower(text), '[^a-z]', ' ', 'g') AS clean FROM reviews
"""

DEDUPE_BUSINESSES_SQL = """
SELECT DISTINCT business_id, name, city, state, categories, stars, review_count, is_open FROM businesses
"""

# Authors with at least 10 reviews, each review in its current version.
REVIEWER_BIAS_SQL = """
WITH latest AS (
  SELECT user_id, business_id, stars FROM reviews
  QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY posted_at DESC, text DESC NULLS LAST,
                             stars DESC NULLS LAST, useful DESC NULLS LAST) = 1
), rated AS (SELECT * FROM latest WHERE stars IS NOT NULL),
usual AS (SELECT business_id, avg(stars) AS usual FROM rated GROUP BY business_id)
SELECT user_id, count(*) AS reviews, avg(stars) AS mean_stars, avg(usual) AS business_mean, avg(stars) - avg(usual) AS bias
FROM rated JOIN usual USING (business_id) GROUP BY user_id HAVING count(*) >= 10
"""


# ---------------------------------------------------------------- raw lines

def _review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_lines.classify_review_lines(table(spark, tables_dir, "review_lines").select("line_id", "line"))


def _business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return json_lines.classify_business_lines(table(spark, tables_dir, "business_lines").select("line_id", "line"))


def read_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid review lines with the declared schema; rejected lines go to quarantine."""
    classified = _classified(spark, _review_lines(spark, tables_dir), "review_lines", tables_dir)
    return json_lines.valid_rows(classified, json_lines.REVIEW_SCHEMA)


def read_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid business lines (business_id, categories); rejected lines go to quarantine."""
    classified = _classified(spark, _business_lines(spark, tables_dir), "business_lines", tables_dir)
    return json_lines.valid_rows(classified, json_lines.BUSINESS_SCHEMA)


def reject_review_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review lines that cannot be used, each with the first reason that applies."""
    return json_lines.rejected_rows(_classified(spark, _review_lines(spark, tables_dir), "review_lines", tables_dir))


def reject_business_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business lines that cannot be used, each with the first reason that applies."""
    return json_lines.rejected_rows(_classified(spark, _business_lines(spark, tables_dir), "business_lines", tables_dir))


def _classified(spark: SparkSession, lines: DataFrame, name: str, tables_dir: str) -> DataFrame:
    """Save the classified lines, so that each is parsed once, with the counts per outcome; return them as saved.

    The folder `outcome=rejected` is the quarantine: line_id, line and reason of each rejected line.
    """
    path = work_path(spark, f"lines/{name}", tables_dir)
    outcome = F.when(F.col("reason").isNull(), "valid").otherwise("rejected")
    kept = F.when(F.col("reason").isNotNull(), F.col("line"))
    lines.withColumn("line", kept).withColumn("outcome", outcome).write.partitionBy("outcome").parquet(f"{path}/lines")
    saved = spark.read.schema(lines.schema).parquet(f"{path}/lines")
    json_lines.reason_counts(saved).write.parquet(f"{path}/counts")
    return saved


def prepare_corpus(spark: SparkSession, tables_dir: str, category: str = settings.DEFAULT_CATEGORY) -> DataFrame:
    """Raw lines to the saved split corpus of restaurant reviews, as read back."""
    return _prepared(spark, tables_dir, read_businesses(spark, tables_dir), category)


def _prepared(spark: SparkSession, tables_dir: str, businesses: DataFrame, category: str) -> DataFrame:
    reviews = read_reviews(spark, tables_dir).drop("line_id")
    kept = corpus.with_split(corpus.category_reviews(reviews, businesses, category))
    path = work_path(spark, "prepared_splits", tables_dir)
    stores.write_splits(kept, path)
    return stores.read_splits(spark, path, settings.SPLITS)


def restaurant_pages(spark: SparkSession, tables_dir: str, category: str = settings.DEFAULT_CATEGORY) -> DataFrame:
    """From raw lines to one page record per restaurant with reviews.

    A record holds the name, the number of reviews, the share of good ones and the most
    blamed and praised nouns. It is published as the current version of the pages table.
    """
    lines = _classified(spark, _business_lines(spark, tables_dir), "business_lines", tables_dir)
    businesses = lines.where(F.col("reason").isNull())
    reviews = _prepared(spark, tables_dir, businesses, category)
    scores = text_aspect_scores(spark, reviews, tables_dir).withColumn("score", F.round("score", 6))
    keywords = aspects.keyword_records(aspects.keyword_sides(aspects.strong_aspects(scores)))
    names = businesses.groupBy("business_id").agg(F.max("name").alias("name"))
    pages = reviews.groupBy("business_id").agg(
        F.count("*").alias("reviews"), F.avg(label_of(F.col("stars"))).alias("positive_share"))
    empty = F.array().cast(keywords.schema["lowest"].dataType)
    pages = pages.join(names, "business_id", "left").join(keywords, "business_id", "left").select(
        "business_id", "name", "reviews", "positive_share",
        F.coalesce("lowest", empty).alias("lowest"), F.coalesce("highest", empty).alias("highest"))
    return publish(pages, stable_path(spark, "restaurant_pages", tables_dir))


# ---------------------------------------------------------------- corpus views

def category_filter(spark: SparkSession, tables_dir: str, category: str = settings.DEFAULT_CATEGORY) -> DataFrame:
    """Distinct businesses whose categories hold `category` exactly."""
    return corpus.category_businesses(table(spark, tables_dir, "businesses"), category)


def category_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews of restaurants, never doubled by repeated business rows."""
    reviews = table(spark, tables_dir, "reviews").select(*corpus.REVIEW_COLUMNS)
    return corpus.category_reviews(reviews, table(spark, tables_dir, "businesses"))


def dedupe_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per business, written as a table and read back."""
    path = work_path(spark, "businesses_deduped", tables_dir)
    corpus.dedupe_businesses(table(spark, tables_dir, "businesses")).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path).select("business_id", "name", "city", "state", "categories", "stars",
                                           "review_count", "is_open")


def assign_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repeatable bucket and split for every review row."""
    return corpus.with_split(table(spark, tables_dir, "reviews").select("review_id")).select(
        "review_id", "bucket", "split")


def sentiment_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Positive (more than 3 stars) or negative label for every rated review."""
    rated = table(spark, tables_dir, "reviews").where(F.col("stars").isNotNull())
    return rated.select("review_id", "stars", label_of(F.col("stars")).alias("label"))


def write_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the restaurant corpus partitioned by split; return it as read back."""
    return stores.read_splits(spark, _saved_splits(spark, tables_dir), settings.SPLITS)


def _saved_splits(spark: SparkSession, tables_dir: str) -> str:
    path = work_path(spark, "splits", tables_dir)
    stores.write_splits(review_corpus(spark, tables_dir), path)
    return path


def read_splits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reload the train and test splits saved by write_splits (validate is not read)."""
    return stores.read_splits(spark, _saved_splits(spark, tables_dir), settings.TRAINING_SPLITS)


def training_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and test splits together, with label; validation held out."""
    rows = read_splits(spark, tables_dir)
    return rows.select("review_id", "business_id", "stars", "text", "split",
                       label_of(F.col("stars")).alias("label"))


def full_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All three saved splits, each row once."""
    return write_splits(spark, tables_dir).select("review_id", "business_id", "stars", "text", "split")


def reviewer_bias(spark: SparkSession, tables_dir: str, min_reviews: int = 10) -> DataFrame:
    """Prolific authors whose stars lie above or below what the businesses they review usually get.

    Reviews are first summed per author and business, so a busy business joins one row per
    author. Each review counts once, in its current version.
    """
    current = corpus.latest_versions(table(spark, tables_dir, "reviews")).where(F.col("stars").isNotNull())
    pairs = current.groupBy("user_id", "business_id").agg(F.count("*").alias("n"), F.sum("stars").alias("stars"))
    usual = pairs.groupBy("business_id").agg((F.sum("stars") / F.sum("n")).alias("usual"))
    authors = pairs.join(usual, "business_id").groupBy("user_id").agg(
        F.sum("n").alias("reviews"), (F.sum("stars") / F.sum("n")).alias("mean_stars"),
        (F.sum(F.col("usual") * F.col("n")) / F.sum("n")).alias("business_mean"))
    return authors.where(F.col("reviews") >= min_reviews).withColumn("bias", F.col("mean_stars") - F.col("business_mean"))


def upsert_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge all deliveries into the current review table (one row per review, latest wins).

    The table is kept under the shared folder. Each merge publishes a complete
    new version, so a stopped run leaves the last one current and a rerun
    produces the same table.
    """
    deliveries = table(spark, tables_dir, "reviews").select(
        "review_id", "user_id", "business_id", "stars", "text", "posted_at", "useful")
    return merge_latest(spark, stable_path(spark, "current_reviews", tables_dir), deliveries)


# ---------------------------------------------------------------- text views

def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased text with every character other than a-z replaced by one blank."""
    return table(spark, tables_dir, "reviews").select("review_id", clean_text(F.col("text")).alias("clean"))


def alpha_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-case a-z words of each review, in order."""
    return table(spark, tables_dir, "reviews").select("review_id", alpha_words(F.col("text")).alias("words"))


def plain_ngrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words followed by adjacent word pairs, for reviews with text."""
    words = table(spark, tables_dir, "reviews").where(F.col("text").isNotNull()).select(
        "review_id", alpha_words(F.col("text")).alias("words"))
    return words.select("review_id", words_and_pairs(F.col("words")).alias("terms"))


def split_clauses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw-text clauses (cut at ',' and '.') of restaurant reviews holding an ASCII letter."""
    rows = review_corpus(spark, tables_dir).select("review_id", "business_id", "text")
    pieces = rows.select("review_id", "business_id", F.posexplode(F.split("text", "[,.]", -1)).alias("clause_pos", "clause"))
    return pieces.where(F.col("clause").rlike("[A-Za-z]")).select(
        "review_id", "business_id", F.col("clause_pos").cast("int"), "clause")
