"""Term-presence sentiment classifiers: vocabulary, training, explanation, evaluation.

The tagged model uses the distinctive tagged terms as vocabulary; the plain
models use plain a-z words (exclusive or union vocabulary, presence,
substring or substring-count features). All share the gradient-descent
trainer of revlens.operators.model.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import settings
from revlens.functions.text import alpha_words, words_and_pairs
from revlens.operators import features as feats
from revlens.operators import metrics, model, terms
from revlens.plans import contrast
from revlens.plans.common import labelled_reviews
from revlens.session import stable_path, work_path
from revlens.sources import stores


@dataclass
class TrainedModel:
    """A trained model and the frames that explain and evaluate it."""

    vocabulary: DataFrame
    weights: np.ndarray
    steps: int
    model: DataFrame
    training: DataFrame      # training rows with label, features, margin, prediction
    validation: DataFrame    # validation rows with label, features, margin, prediction
    patterns: DataFrame      # distinct training rows with their number cnt, margin, prediction


# ---------------------------------------------------------------- vocabulary

def _saved_vocabulary(spark: SparkSession, vocabulary: DataFrame, job: str, tables_dir: str) -> DataFrame:
    path = work_path(spark, job, tables_dir)
    stores.write_vocabulary(vocabulary, path)
    return stores.read_vocabulary(spark, path)


def write_vocabulary(spark: SparkSession, tables_dir: str, **corpus) -> DataFrame:
    """Distinctive tagged terms as the model vocabulary, saved and read back."""
    top = contrast.write_top_terms(spark, tables_dir, **corpus)
    return _saved_vocabulary(spark, terms.exclusive_vocabulary(terms.distinctive_terms(top), top), "vocabulary", tables_dir)


def read_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the vocabulary and reload it from its files."""
    return write_vocabulary(spark, tables_dir)


def presence_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tagged training reviews as (review_id, label, feature_idx) over the saved vocabulary."""
    vocabulary = write_vocabulary(spark, tables_dir)
    feats.check_vocabulary(vocabulary)
    return feats.presence_features(contrast.tagged_bags(spark, tables_dir), vocabulary)


# ---------------------------------------------------------------- training

def _train(vocabulary: DataFrame, training: DataFrame, validation: DataFrame, counts: bool = False, **descent) -> TrainedModel:
    size = feats.check_vocabulary(vocabulary)
    column = "features" if counts else "feature_idx"
    patterns = model.compress(training.select("label", column), column)
    weights, steps = model.fit_gd(patterns, size, counts=counts, **descent)
    return TrainedModel(
        vocabulary=vocabulary, weights=weights, steps=steps,
        model=model.explain(vocabulary, weights),
        training=model.predictions(training, weights, counts),
        validation=model.predictions(validation, weights, counts),
        patterns=model.predictions(patterns, weights, counts),
    )


def train_tagged(spark: SparkSession, tables_dir: str, state_path: str | None = None,
                 source: str = "tagged_reviews", category: str = settings.DEFAULT_CATEGORY, **descent) -> TrainedModel:
    """Train on the tagged reviews of one category; `descent` takes steps, step_size and more, as in model.fit_gd."""
    corpus = {"source": source, "category": category}
    vocabulary = write_vocabulary(spark, tables_dir, **corpus)
    if state_path:
        # Saved steps belong to one vocabulary; another one starts its own.
        digest = vocabulary.agg(F.sum(F.xxhash64("idx", "term", "occurrences").cast("decimal(38,0)"))).first()[0]
        state_path = f"{state_path}/{digest}"
    training = feats.presence_features(contrast.tagged_bags(spark, tables_dir, **corpus), vocabulary)
    validation = feats.presence_features(
        contrast.tagged_bags(spark, tables_dir, splits=("validate",), **corpus), vocabulary)
    return _train(vocabulary, training, validation, state_path=state_path, **descent)


def _save(spark: SparkSession, trained: TrainedModel, job: str, tables_dir: str) -> DataFrame:
    path = work_path(spark, job, tables_dir)
    stores.write_model(trained.model, stores.model_metadata(spark, steps=trained.steps), path)
    return stores.read_model_weights(spark, path)


def sentiment_model(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Train the tagged-term model; save vocabulary, weights and metadata; return the saved weights.

    `options` are those of train_tagged. The result can be passed as `model` to the
    aspect and scoring jobs.
    """
    return _save_with_metrics(spark, train_tagged(spark, tables_dir, **options), "sentiment_model", tables_dir)


def write_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged model as read back from its saved weights table."""
    return sentiment_model(spark, tables_dir)


def resume_sentiment_training(spark: SparkSession, tables_dir: str, stop_after: int = 37) -> DataFrame:
    """Train with per-step saved state, stop after `stop_after` steps, then restart and finish.

    Each step saves weights and step number under a folder that belongs to the
    input and its vocabulary. A later call, after a real stop as well, continues
    from the last saved step.
    """
    state = stable_path(spark, "resume_training", tables_dir)
    train_tagged(spark, tables_dir, state_path=state, stop_after=stop_after)
    trained = train_tagged(spark, tables_dir, state_path=state)
    return trained.model


def evaluation_report(trained: TrainedModel) -> DataFrame:
    """Validation confusion counts and rates, plus training error, in one row.

    Equal training rows are judged once, as the patterns that the model was trained on.
    """
    val = metrics.classification_metrics(trained.validation)
    wrong = F.when(F.col("label") != F.col("prediction"), F.col("cnt")).otherwise(0)
    train_error = trained.patterns.agg((F.sum(wrong) / F.sum("cnt")).alias("error"))
    return val.withColumn("train_error", train_error.scalar())


def predict_sentiment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation tagged reviews with margin and prediction of the tagged model."""
    trained = train_tagged(spark, tables_dir)
    return trained.validation.select("review_id", "label", "margin", "prediction")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation tp, tn, fp, fn, error, precision, recall, F1 and training error."""
    return evaluation_report(train_tagged(spark, tables_dir))


def top_coefficients(spark: SparkSession, tables_dir: str, k: int = settings.REPORTED_FEATURES) -> DataFrame:
    """The k model terms with the largest |weight|, ties by term."""
    m = train_tagged(spark, tables_dir).model
    ranked = m.orderBy(F.abs("weight").desc(), F.col("term").asc()).limit(k)
    return ranked.select(F.row_number().over(_rank_window("weight")).cast("int").alias("rank"),
                         "term", "weight", "influence")


def top_influence(spark: SparkSession, tables_dir: str, k: int = settings.REPORTED_FEATURES) -> DataFrame:
    """The k model terms with the largest |influence|, ties by term."""
    m = train_tagged(spark, tables_dir).model
    ranked = m.orderBy(F.abs("influence").desc(), F.col("term").asc()).limit(k)
    return ranked.select(F.row_number().over(_rank_window("influence")).cast("int").alias("rank"),
                         "term", "occurrences", "weight", "influence")


def _rank_window(column: str):
    from pyspark.sql import Window
    return Window.orderBy(F.abs(column).desc(), F.col("term").asc())


def converged_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The tagged model fitted to its optimum with L-BFGS (Spark ML).

    Minimises mean log-loss + 0.005 |w|^2 without intercept: Spark ML's
    objective with regParam = 0.01 and no standardization. Rows are
    compressed to patterns first and weighted by their count.
    """
    from pyspark.ml.classification import LogisticRegression

    vocabulary = write_vocabulary(spark, tables_dir)
    size = feats.check_vocabulary(vocabulary)
    training = feats.presence_features(contrast.tagged_bags(spark, tables_dir), vocabulary)
    patterns = model.compress(training.select("label", "feature_idx"))
    vectors = model.sparse_vectors(
        patterns.select(F.col("label").cast("double").alias("label"), F.col("cnt").cast("double").alias("cnt"),
                        "feature_idx"), size)
    lr = LogisticRegression(regParam=0.01, elasticNetParam=0.0, fitIntercept=False, standardization=False,
                            maxIter=1000, tol=1e-12, weightCol="cnt")
    fitted = lr.fit(vectors)
    weights = np.array(fitted.coefficients.toArray(), dtype=float)
    trained_model = model.explain(vocabulary, weights)
    path = work_path(spark, "converged_sentiment_model", tables_dir)
    stores.write_model(trained_model, stores.model_metadata(spark, steps=fitted.summary.totalIterations), path)
    validation = feats.presence_features(
        contrast.tagged_bags(spark, tables_dir, splits=("validate",)), vocabulary)
    report = metrics.classification_metrics(model.predictions(validation, weights))
    report.write.mode("overwrite").parquet(work_path(spark, "converged_sentiment_model_metrics", tables_dir))
    return stores.read_model_weights(spark, path)


# ---------------------------------------------------------------- plain-word models

def _plain_rows(spark: SparkSession, tables_dir: str, splits, source: str = "reviews") -> DataFrame:
    reviews = labelled_reviews(spark, tables_dir, splits=splits, source=source)
    return reviews.select("review_id", "label", alpha_words(F.col("text")).alias("words"))


def _plain_model(spark: SparkSession, tables_dir: str, vocabulary: DataFrame, kind: str,
                 source: str = "reviews") -> TrainedModel:
    """Save the vocabulary and train a plain-word model with presence, substring or count features."""
    vocabulary = _saved_vocabulary(spark, vocabulary, "plain_vocabulary", tables_dir)
    feats.check_vocabulary(vocabulary)
    train_rows = _plain_rows(spark, tables_dir, settings.TRAINING_SPLITS, source)
    val_rows = _plain_rows(spark, tables_dir, ("validate",), source)

    def encode(df: DataFrame) -> DataFrame:
        if kind == "presence":
            return feats.presence_features(df, vocabulary, terms="words")
        if kind == "substring":
            return feats.substring_features(df, vocabulary).drop("words")
        return feats.count_features(df, vocabulary).drop("words")

    return _train(vocabulary, encode(train_rows), encode(val_rows), counts=(kind == "count"))


def plain_exclusive_vocabulary(spark: SparkSession, tables_dir: str, source: str = "reviews") -> DataFrame:
    top = contrast.top_plain_terms(spark, tables_dir, source=source)
    return terms.exclusive_vocabulary(terms.distinctive_terms(top), top)


def plain_union_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return terms.union_vocabulary(contrast.top_plain_terms(spark, tables_dir))


def _plain_pair_rows(spark: SparkSession, tables_dir: str, splits) -> DataFrame:
    """(review_id, label, terms): plain words followed by their adjacent word pairs."""
    rows = _plain_rows(spark, tables_dir, splits)
    return rows.select("review_id", "label", words_and_pairs(F.col("words")).alias("terms"))


def plain_bigram_vocabulary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exclusive vocabulary over plain words and word pairs, saved and read back."""
    top = terms.top_terms(terms.term_counts(_plain_pair_rows(spark, tables_dir, settings.TRAINING_SPLITS)))
    vocabulary = terms.exclusive_vocabulary(terms.distinctive_terms(top), top)
    return _saved_vocabulary(spark, vocabulary, "plain_bigram_vocabulary", tables_dir)


def plain_bigram_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Untagged model over words and adjacent word pairs with the exclusive vocabulary.

    Terms are counted per label over plain words and word pairs, each
    label's distinctive terms form the vocabulary, and the presence model is
    trained and evaluated like the tagged one; saves model and metrics.
    """
    vocabulary = plain_bigram_vocabulary(spark, tables_dir)
    training = feats.presence_features(_plain_pair_rows(spark, tables_dir, settings.TRAINING_SPLITS), vocabulary)
    validation = feats.presence_features(_plain_pair_rows(spark, tables_dir, ("validate",)), vocabulary)
    trained = _train(vocabulary, training, validation)
    return _save_with_metrics(spark, trained, "plain_bigram_sentiment_model", tables_dir)


def train_classifier(spark: SparkSession, tables_dir: str, source: str = "archive_reviews") -> DataFrame:
    """Plain-word presence model over the exclusive plain vocabulary: (idx, term, weight).

    It needs reviews whose labels have frequent words of their own, which the archive has.
    """
    trained = _plain_model(spark, tables_dir, plain_exclusive_vocabulary(spark, tables_dir, source), "presence", source)
    return trained.model.select("idx", "term", "weight")


def plain_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain-word presence model over the union vocabulary; saves model and metrics."""
    trained = _plain_model(spark, tables_dir, plain_union_vocabulary(spark, tables_dir), "presence")
    return _save_with_metrics(spark, trained, "plain_sentiment_model", tables_dir)


def substring_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain model whose features test substring presence in the spaced word string."""
    trained = _plain_model(spark, tables_dir, plain_union_vocabulary(spark, tables_dir), "substring")
    return _save_with_metrics(spark, trained, "substring_sentiment_model", tables_dir)


def count_sentiment_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain model whose features count non-overlapping substring occurrences."""
    trained = _plain_model(spark, tables_dir, plain_union_vocabulary(spark, tables_dir), "count")
    return _save_with_metrics(spark, trained, "count_sentiment_model", tables_dir)


def _save_with_metrics(spark: SparkSession, trained: TrainedModel, job: str, tables_dir: str) -> DataFrame:
    saved = _save(spark, trained, job, tables_dir)
    evaluation_report(trained).write.mode("overwrite").parquet(work_path(spark, f"{job}_metrics", tables_dir))
    return saved


def dataset_sizes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows per split, training rows, vocabulary size and featureless training rows.

    The split and featureless counts come from one aggregate over the corpus.
    """
    from revlens.plans.common import review_corpus

    # Contrast terms are exclusive to one label, so each is one vocabulary row.
    vocabulary = _saved_vocabulary(
        spark, terms.union_vocabulary(contrast.plain_contrast_terms(spark, tables_dir)), "plain_vocabulary", tables_dir)
    rows = review_corpus(spark, tables_dir).select("split", alpha_words(F.col("text")).alias("words"))
    encoded = feats.presence_features(rows, vocabulary, terms="words")
    training = F.col("split").isin(*settings.TRAINING_SPLITS)
    counts = encoded.agg(
        F.count_if(F.col("split") == "train").alias("train"),
        F.count_if(F.col("split") == "validate").alias("validate"),
        F.count_if(F.col("split") == "test").alias("test"),
        F.count_if(training).alias("training_rows"),
        F.count_if(training & (F.size("feature_idx") == 0)).alias("featureless_rows"),
    )
    n_features = vocabulary.agg(F.count(F.lit(1))).scalar()
    measures = ["train", "validate", "test", "training_rows", "features", "featureless_rows"]
    stacked = counts.withColumn("features", n_features).select(F.explode(F.array(*[
        F.struct(F.lit(m).alias("measure"), F.col(m).cast("bigint").alias("value")) for m in measures])).alias("m"))
    return stacked.select("m.measure", "m.value")
