"""Scoring and evaluating reviews with a saved term model.

A review's terms are its plain words and adjacent word pairs; its margin is
the sum of the model weights of the distinct model terms it contains, and
it is predicted positive when the margin is above 0.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import settings
from revlens.functions.labels import sentiment_label
from revlens.functions.text import alpha_words, words_and_pairs
from revlens.operators import features as feats
from revlens.operators import metrics
from revlens.operators.lookup import small_side, with_summed_weights
from revlens.plans.common import review_corpus
from revlens.sources import stores
from revlens.sources.tables import table

# Reference SQL (DuckDB): margin of every review under the saved model.
_SCORED_REVIEWS_CTE = """
WITH w AS (
  SELECT row_number() OVER () AS rid, review_id, business_id, stars, text,
         regexp_extract_all(lower(coalesce(text, '')), '[a-z]+') AS words FROM reviews
), t AS (
  SELECT rid, words[i] AS term FROM w, range(1, len(words) + 1) r(i)
  UNION
  SELECT rid, words[i - 1] || ' ' || words[i] FROM w, range(2, len(words) + 1) r(i)
), m AS (
  SELECT rid, sum(weight) AS margin FROM t JOIN term_weights USING (term) GROUP BY rid
), scored AS (
  SELECT w.*, coalesce(m.margin, 0) AS margin, CAST(coalesce(m.margin, 0) > 0 AS INTEGER) AS prediction
  FROM w LEFT JOIN m USING (rid)
)
"""

SCORE_REVIEWS_SQL = _SCORED_REVIEWS_CTE + "SELECT review_id, margin, prediction FROM scored"

EVALUATE_SAVED_MODEL_SQL = _SCORED_REVIEWS_CTE + """
, v AS (
  SELECT CAST(stars > 3 AS INTEGER) AS label, prediction FROM scored
  WHERE stars IS NOT NULL AND text IS NOT NULL
    AND business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
    AND CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 = 8
), c AS (
  SELECT count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
         count(*) FILTER (WHERE label = 0 AND prediction = 0) AS tn,
         count(*) FILTER (WHERE label = 0 AND prediction = 1) AS fp,
         count(*) FILTER (WHERE label = 1 AND prediction = 0) AS fn FROM v
)
SELECT tp, tn, fp, fn,
       CASE WHEN tp + tn + fp + fn = 0 THEN NULL ELSE (fp + fn) / (tp + tn + fp + fn) END AS error,
       CASE WHEN tp + fp = 0 THEN NULL ELSE tp / (tp + fp) END AS precision,
       CASE WHEN tp + fn = 0 THEN NULL ELSE tp / (tp + fn) END AS recall,
       CASE WHEN tp + fp = 0 OR tp + fn = 0 OR tp = 0 THEN NULL
            ELSE 2 * (tp / (tp + fp)) * (tp / (tp + fn)) / ((tp / (tp + fp)) + (tp / (tp + fn))) END AS f1
FROM c
"""

READ_MODEL_SQL = "SELECT term, weight FROM term_weights"


def score_rows(rows: DataFrame, model: DataFrame, carry: tuple[str, ...] = ("review_id",)) -> DataFrame:
    """Margin and prediction per row of `rows` (which has `text`), keeping the `carry` columns.

    The margin sums the weights of the distinct words and word pairs; null and empty
    texts have margin 0.
    """
    words = rows.select(*carry, alpha_words(F.col("text")).alias("_words"))
    bags = words.select(*carry, F.array_distinct(words_and_pairs(F.col("_words"))).alias("_terms"))
    return with_summed_weights(bags, "_terms", model, "margin").select(
        *carry, "margin", (F.col("margin") > 0).cast("int").alias("prediction"))


def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.term_model(table(spark, tables_dir, "term_weights"))


def read_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The saved model as a term -> weight lookup table."""
    return _model(spark, tables_dir)


def score_reviews_with_saved_model(spark: SparkSession, tables_dir: str, model: DataFrame | None = None) -> DataFrame:
    """Margin and prediction of every review row under the saved model, or under `model` (term, weight) if given."""
    rows = table(spark, tables_dir, "reviews").select("review_id", "text")
    return score_rows(rows, _model(spark, tables_dir) if model is None else model)


def _scored_corpus(spark: SparkSession, tables_dir: str, model: DataFrame | None = None) -> DataFrame:
    rows = review_corpus(spark, tables_dir).withColumn("label", sentiment_label(F.col("stars")))
    return score_rows(rows, _model(spark, tables_dir) if model is None else model, carry=("review_id", "split", "label"))


def evaluate_saved_model(spark: SparkSession, tables_dir: str, model: DataFrame | None = None) -> DataFrame:
    """Validation confusion counts, error, precision, recall and F1 of the saved model, or of `model` if given."""
    return metrics.classification_metrics(_scored_corpus(spark, tables_dir, model).where(F.col("split") == "validate"))


def error_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error of the saved model on training (train + test) and validation rows."""
    scored = _scored_corpus(spark, tables_dir).withColumn(
        "set", F.when(F.col("split") == "validate", F.lit("validation")).otherwise(F.lit("training")))
    return metrics.error_rates(scored).select("set", "rows", "errors", "error")


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """tp, tn, fp, fn of the saved model per split."""
    return metrics.confusion_counts(_scored_corpus(spark, tables_dir), keys=["split"])


def feature_influence(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each saved term's occurrences in restaurant training reviews times its weight."""
    model = _model(spark, tables_dir)
    rows = review_corpus(spark, tables_dir).where(F.col("split").isin(*settings.TRAINING_SPLITS))
    words = rows.select(alpha_words(F.col("text")).alias("_words"))
    terms = words.select(F.explode(words_and_pairs(F.col("_words"))).alias("term"))
    counts = (terms.join(small_side(model.select("term")), "term", "left_semi")
              .groupBy("term").agg(F.count(F.lit(1)).alias("occurrences")))
    return (model.join(counts, "term", "left")
            .select("term", "weight", F.coalesce("occurrences", F.lit(0)).cast("bigint").alias("occurrences"))
            .withColumn("influence", F.col("occurrences") * F.col("weight")))


def _saved_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    from pyspark.sql import Window

    return _model(spark, tables_dir).select(
        (F.row_number().over(Window.orderBy("term")) - 1).cast("int").alias("idx"), "term")


def substring_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review, indices of saved terms found as substrings of its spaced word string."""
    rows = table(spark, tables_dir, "reviews").where(F.col("text").isNotNull()).select(
        "review_id", alpha_words(F.col("text")).alias("words"))
    vocabulary = _saved_vocabulary(spark, tables_dir)
    feats.check_vocabulary(vocabulary)
    return feats.substring_features(rows, vocabulary).select("review_id", "feature_idx")


def count_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per review, non-overlapping occurrence counts of saved terms in its spaced word string."""
    rows = table(spark, tables_dir, "reviews").where(F.col("text").isNotNull()).select(
        "review_id", alpha_words(F.col("text")).alias("words"))
    vocabulary = _saved_vocabulary(spark, tables_dir)
    feats.check_vocabulary(vocabulary)
    return feats.count_features(rows, vocabulary).select("review_id", "features")
