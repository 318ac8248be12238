"""Streaming versions of the analyses.

Sources are file streams with explicit schemas; every job runs until the
available input is processed (trigger availableNow) and keeps its progress
in a checkpoint under the shared folder, so a restart resumes where the
last committed batch ended. Appended outputs are written one folder per
batch id, so a replayed batch replaces its own output instead of adding it
twice; aggregated outputs keep their running values in the state store and
write the current result after each batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (ArrayType, DoubleType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)

from revlens import settings
from revlens.functions.labels import sentiment_label
from revlens.functions.text import alpha_words
from revlens.operators import aspects, corpus, metrics
from revlens.plans.ratings import rating_shifts
from revlens.session import stable_path
from revlens.sources import json_lines, stores
from revlens.sources.tables import stream_table, table
from revlens.streaming.tables import merge_latest, publish, read_current

REVIEWS_SCHEMA = StructType([
    StructField("review_id", StringType()), StructField("user_id", StringType()),
    StructField("business_id", StringType()), StructField("stars", DoubleType()),
    StructField("text", StringType()), StructField("posted_at", TimestampType()),
    StructField("useful", IntegerType()),
])
LINES_SCHEMA = StructType([StructField("line_id", LongType()), StructField("line", StringType())])
TAGGED_SCHEMA = StructType([
    StructField("review_id", StringType()), StructField("business_id", StringType()),
    StructField("stars", DoubleType()),
    StructField("tokens", ArrayType(StructType([StructField("token", StringType()), StructField("tag", StringType())]))),
])


def _paths(spark: SparkSession, job: str, tables_dir: str, source_dir: str) -> tuple[str, str]:
    base = stable_path(spark, f"streams/{job}", tables_dir, source_dir)
    return f"{base}/checkpoint", f"{base}/table"


def _run(writer, checkpoint: str) -> None:
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


def _append_batches(path: str, partition_by: tuple[str, ...] = ()):
    """foreachBatch sink: each batch replaces its own folder, so replays never duplicate rows."""
    def write(batch: DataFrame, batch_id: int) -> None:
        writer = batch.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{path}/batch={batch_id:012d}")
    return write


def _replace_table(path: str):
    """foreachBatch sink for aggregated results: publish the current result as the table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        publish(batch, path)
    return write


def _restaurants(spark: SparkSession, tables_dir: str) -> DataFrame:
    return (table(spark, tables_dir, "businesses")
            .where(F.array_contains("categories", settings.DEFAULT_CATEGORY)).select("business_id").distinct())


def streaming_term_counts(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                          max_files: int | None = None) -> DataFrame:
    """Per-label plain word counts over all rated reviews, kept current as reviews arrive."""
    source_dir = source_dir or tables_dir
    checkpoint, out = _paths(spark, "term_counts", tables_dir, source_dir)
    reviews = stream_table(spark, source_dir, "reviews", REVIEWS_SCHEMA, max_files)
    words = corpus.rated_reviews(reviews).select(sentiment_label(F.col("stars")).alias("label"),
                                                 F.explode(alpha_words(F.col("text"))).alias("term"))
    counts = words.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))
    _run(counts.writeStream.outputMode("complete").foreachBatch(_replace_table(out)), checkpoint)
    return read_current(spark, out).select("label", "term", "n")


def streaming_latest_reviews(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """The current review table (latest delivery per review), merged batch by batch."""
    source_dir = source_dir or tables_dir
    checkpoint, out = _paths(spark, "latest_reviews", tables_dir, source_dir)
    reviews = stream_table(spark, source_dir, "reviews", REVIEWS_SCHEMA, max_files)

    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_latest(batch.sparkSession, out, batch)

    _run(reviews.writeStream.foreachBatch(merge), checkpoint)
    return read_current(spark, out)


def rating_shift_alerts(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                        max_files: int | None = None) -> DataFrame:
    """Alerts about businesses whose ratings have turned, kept up to date while reviews arrive.

    Each batch is merged into a table of current reviews, and the alerts are published anew from
    it. Late or edited reviews so move or withdraw an alert, and a repeated batch changes nothing.
    """
    source_dir = source_dir or tables_dir
    checkpoint, out = _paths(spark, "rating_shifts", tables_dir, source_dir)
    reviews = stream_table(spark, source_dir, "reviews", REVIEWS_SCHEMA, max_files)

    def update(batch: DataFrame, batch_id: int) -> None:
        publish(rating_shifts(merge_latest(batch.sparkSession, f"{out}/reviews", batch)), f"{out}/alerts")

    _run(reviews.writeStream.foreachBatch(update), checkpoint)
    return read_current(spark, f"{out}/alerts")


def streaming_prepare_corpus(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Validate arriving review lines, keep restaurant reviews with their split, append by split."""
    source_dir = source_dir or tables_dir
    checkpoint, out = _paths(spark, "prepare_corpus", tables_dir, source_dir)
    businesses = json_lines.valid_rows(
        json_lines.classify_business_lines(table(spark, tables_dir, "business_lines").select("line_id", "line")),
        json_lines.BUSINESS_SCHEMA)
    lines = json_lines.classify_review_lines(stream_table(spark, source_dir, "review_lines", LINES_SCHEMA, max_files))
    restaurants = businesses.where(F.array_contains("categories", settings.DEFAULT_CATEGORY)).select("business_id")

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        rows = batch.where(F.col("reason").isNull())
        _append_batches(f"{out}/rows", ("split",))(kept_of(rows), batch_id)
        _append_batches(f"{out}/quarantine")(json_lines.rejected_rows(batch), batch_id)
        batch.unpersist()

    def kept_of(rows: DataFrame) -> DataFrame:
        valid_rows = rows.select(*[f.name for f in json_lines.REVIEW_SCHEMA])
        return corpus.with_split(valid_rows.join(restaurants.distinct(), "business_id", "left_semi").select(
            *[f.name for f in json_lines.REVIEW_SCHEMA]))

    _run(lines.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(f"{out}/rows").select(*stores.SPLIT_COLUMNS)


def streaming_review_scoring(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                             max_files: int | None = None) -> DataFrame:
    """Margin and prediction of each arriving review under the saved model, appended once per review.

    Each micro-batch is scored like a batch, each review by itself, so no
    state is kept.
    """
    from revlens.plans.scoring import score_rows

    source_dir = source_dir or tables_dir
    checkpoint, out = _paths(spark, "review_scoring", tables_dir, source_dir)
    model = stores.term_model(table(spark, tables_dir, "term_weights"))
    reviews = stream_table(spark, source_dir, "reviews", REVIEWS_SCHEMA, max_files)
    append = _append_batches(out)

    def write(batch: DataFrame, batch_id: int) -> None:
        append(score_rows(batch.select("review_id", "text"), model), batch_id)

    _run(reviews.writeStream.foreachBatch(write), checkpoint)
    return spark.read.parquet(out).select("review_id", "margin", "prediction")


def streaming_validation_metrics(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                                 max_files: int | None = None) -> DataFrame:
    """Validation confusion counts and rates of the saved model, kept current as reviews arrive.

    Each micro-batch adds one row of confusion counts, stored under its
    batch id (a replayed batch rewrites its own row); the current metrics
    are the sum of those rows.
    """
    from revlens.plans.scoring import score_rows

    source_dir = source_dir or tables_dir
    checkpoint, out = _paths(spark, "validation_metrics", tables_dir, source_dir)
    model = stores.term_model(table(spark, tables_dir, "term_weights"))
    restaurants = _restaurants(spark, tables_dir)
    reviews = stream_table(spark, source_dir, "reviews", REVIEWS_SCHEMA, max_files)
    rows = corpus.with_split(corpus.rated_reviews(reviews)).where(F.col("split") == "validate").withColumn(
        "label", sentiment_label(F.col("stars")))
    append = _append_batches(f"{out}/counts")

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.join(restaurants, "business_id", "left_semi")
        scored = score_rows(kept.select("review_id", "label", "text"), model, carry=("review_id", "label"))
        append(metrics.confusion_counts(scored), batch_id)

    _run(rows.writeStream.foreachBatch(write), checkpoint)
    totals = spark.read.parquet(f"{out}/counts").agg(*[F.sum(c).cast("bigint").alias(c) for c in ("tp", "tn", "fp", "fn")])
    return metrics.with_rates(totals).select("tp", "tn", "fp", "fn", "error", "precision", "recall", "f1")


def streaming_aspect_scores(spark: SparkSession, tables_dir: str, source_dir: str | None = None,
                            max_files: int | None = None) -> DataFrame:
    """Per-restaurant noun scores (sum of clause scores), kept current as tagged reviews arrive.

    Each micro-batch is scored like a batch, whatever the model's size, and its sums
    are stored under its batch id; the current scores are the sums of those.
    """
    source_dir = source_dir or tables_dir
    checkpoint, out = _paths(spark, "aspect_scores", tables_dir, source_dir)
    model = stores.term_model(table(spark, tables_dir, "term_weights"))
    restaurants, append = _restaurants(spark, tables_dir), _append_batches(out)
    tagged = stream_table(spark, source_dir, "tagged_reviews", TAGGED_SCHEMA, max_files)

    def write(batch: DataFrame, batch_id: int) -> None:
        kept = batch.join(restaurants, "business_id", "left_semi").select("review_id", "business_id", "tokens")
        clauses = aspects.with_clause_terms(aspects.token_clauses(kept))
        append(aspects.aspect_scores(aspects.noun_mentions(aspects.score_clauses(clauses, model))), batch_id)

    _run(tagged.writeStream.foreachBatch(write), checkpoint)
    return aspects.aspect_scores(spark.read.parquet(out).select("business_id", "noun", "score"))
