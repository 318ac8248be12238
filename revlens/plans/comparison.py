"""Sentiment models side by side: one per business category, or one per choice of vocabulary.

All models of a comparison are trained together. Each row belongs to one model, its
`variant`, and its terms are looked up under that name, so every gradient step is a
single pass over the patterns of all variants.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import settings
from revlens.operators import corpus, features, model, terms
from revlens.operators.lookup import with_summed_weights
from revlens.plans.common import labelled_tagged, tagged_reviews
from revlens.session import work_path
from revlens.sources import stores
from revlens.sources.tables import table

LIST_SIZES = (500, 1000, 2000)
TERMS_PER_LABEL = (50, 100, 200)
# Reviews are dealt to so many buckets by their id.
BUCKETS = 10


def _named(variant: Column, term: Column) -> Column:
    return F.concat(variant, F.lit("\n"), term)


def _train_variants(rows: DataFrame, vocabulary: DataFrame, splits: Sequence[str]) -> tuple[DataFrame, DataFrame]:
    """Train each variant on its rows in `splits`.

    `rows` has variant, split, label and terms; `vocabulary` has variant and term. Returns
    the weights (variant, term, weight) and, per variant and split, rows and errors.
    """
    spark = rows.sparkSession
    listed = sorted((r["variant"], r["term"]) for r in vocabulary.select("variant", "term").collect())
    keys = spark.createDataFrame([(f"{v}\n{t}", i) for i, (v, t) in enumerate(listed)], "term string, idx int")
    named = rows.withColumn("terms", F.transform("terms", lambda t: _named(F.col("variant"), t)))
    patterns = features.presence_features(named, keys).groupBy("variant", "split", "label", "feature_idx").agg(
        F.count(F.lit(1)).alias("cnt")).checkpoint()
    training = patterns.where(F.col("split").isin(*splits))

    sizes = {r["variant"]: r["n"] for r in training.groupBy("variant").agg(F.sum("cnt").alias("n")).collect()}
    variants = sorted({v for v, _ in listed})
    place = {v: i for i, v in enumerate(variants)}
    group_of = np.array([place[v] for v, _ in listed], dtype=int)
    weights = model.fit_gd_groups(training, group_of, np.array([sizes.get(v, 0) for v in variants])) if listed else np.zeros(0)

    errors = F.sum(F.when(F.col("prediction") != F.col("label"), F.col("cnt")).otherwise(0))
    outcome = model.predictions(patterns, weights).groupBy("variant", "split").agg(
        F.sum("cnt").alias("rows"), errors.alias("errors")).checkpoint()
    table_ = [(v, t, float(w)) for (v, t), w in zip(listed, weights)]
    return spark.createDataFrame(table_, "variant string, term string, weight double"), outcome


def category_sentiment_report(spark: SparkSession, tables_dir: str, source: str = "archive_reviews") -> DataFrame:
    """How well the tagged sentiment method carries to each business category.

    A review counts towards each category of its business. Each category has a vocabulary
    and a model of its own. Without a vocabulary there is no model and no error.
    """
    rated = tagged_reviews(spark, tables_dir, source).where(F.col("stars").isNotNull())
    labelled = terms.with_tagged_terms(corpus.with_label(corpus.with_split(rated)))
    categories = (table(spark, tables_dir, "businesses").select("business_id", F.explode("categories").alias("variant"))
                  .where(F.col("variant").isNotNull()).distinct())
    training = corpus.choose_splits(labelled)
    counts = (terms.term_counts(training, keys=("business_id", "label")).join(categories, "business_id")
              .groupBy("variant", "label", "term").agg(F.sum("n").alias("n")))
    top = terms.top_terms(counts, keys=("variant", "label"))
    vocabulary = terms.distinctive_terms(top, keys=("variant",)).select("variant", "term").checkpoint()
    rows = labelled.join(categories, "business_id").select("variant", "split", "label", "terms")
    _, outcome = _train_variants(rows, vocabulary, settings.TRAINING_SPLITS)

    held_out = F.col("split") == "validate"
    sizes = vocabulary.groupBy("variant").agg(F.count("*").alias("features"))
    report = outcome.groupBy("variant").agg(
        F.coalesce(F.sum(F.when(~held_out, F.col("rows"))), F.lit(0)).alias("training_rows"),
        F.coalesce(F.sum(F.when(held_out, F.col("rows"))), F.lit(0)).alias("validation_rows"),
        F.sum(F.when(held_out, F.col("errors"))).alias("errors"))
    report = report.where("training_rows > 0").join(sizes, "variant", "left")
    error = F.when(F.col("features").isNotNull() & (F.col("validation_rows") > 0), F.col("errors") / F.col("validation_rows"))
    return report.select(F.col("variant").alias("category"), "training_rows",
                         F.coalesce("features", F.lit(0)).cast("bigint").alias("features"), "validation_rows",
                         error.alias("validation_error"))


def tune_sentiment_model(spark: SparkSession, tables_dir: str, source: str = "archive_reviews",
                         list_sizes: Sequence[int] = LIST_SIZES, terms_per_label: Sequence[int] = TERMS_PER_LABEL) -> DataFrame:
    """Try vocabulary settings on the train split, choose one on validate and measure it on test.

    The lowest validation error wins, ties going to fewer terms per label, then to the shorter
    list. The chosen model is saved with its settings.
    """
    rated = labelled_tagged(spark, tables_dir, settings.SPLITS, source=source)
    bags = terms.with_tagged_terms(rated).select("split", "label", "terms")
    counts = terms.term_counts(bags.where(F.col("split") == "train"))
    top = terms.top_terms(counts, max(list_sizes)).checkpoint()
    vocabularies = {}
    for size in list_sizes:
        for count in terms_per_label:
            listed = top.where(F.col("rank") <= size)
            vocabularies[f"{size} {count}"] = terms.exclusive_vocabulary(terms.distinctive_terms(listed, count), listed)
    every = None
    for name, vocabulary in vocabularies.items():
        named = vocabulary.select(F.lit(name).alias("variant"), "term")
        every = named if every is None else every.union(named)
    every = every.checkpoint()
    rows = bags.withColumn("variant", F.explode(F.array(*[F.lit(name) for name in vocabularies])))
    weights, outcome = _train_variants(rows, every, ("train",))

    names = spark.createDataFrame([(f"{s} {c}", s, c) for s in list_sizes for c in terms_per_label],
                                  "variant string, list_size int, terms_per_label int")
    sizes = every.groupBy("variant").agg(F.count("*").alias("features"))
    error = F.col("errors") / F.col("rows")
    errors = outcome.groupBy("variant").agg(*[
        F.max(F.when(F.col("split") == split, error)).alias(name)
        for split, name in (("train", "training_error"), ("validate", "validation_error"), ("test", "test_error"))])
    report = names.join(sizes, "variant", "left").join(errors, "variant", "left")
    known = F.col("features").isNotNull()
    report = report.select("variant", "list_size", "terms_per_label", F.coalesce("features", F.lit(0)).alias("features"),
                           *[F.when(known, F.col(c)).alias(c) for c in ("training_error", "validation_error", "test_error")])
    order = Window.orderBy(F.col("validation_error").asc_nulls_last(), "terms_per_label", "list_size")
    chosen = (F.row_number().over(order) == 1) & F.col("validation_error").isNotNull()
    report = report.withColumn("chosen", chosen).withColumn("test_error", F.when(F.col("chosen"), F.col("test_error"))).checkpoint()

    best = report.where("chosen").first()
    if best is not None:
        won = vocabularies[best["variant"]].join(weights.where(F.col("variant") == best["variant"]), "term")
        metadata = stores.model_metadata(spark).withColumns(
            {"list_size": F.lit(best["list_size"]), "terms_per_label": F.lit(best["terms_per_label"])})
        stores.write_model(won.withColumn("influence", F.col("occurrences") * F.col("weight")), metadata,
                           work_path(spark, "tuned_sentiment_model", tables_dir))
    return report.select("list_size", "terms_per_label", "features", "training_error", "validation_error", "chosen", "test_error")


def contradictory_reviews(spark: SparkSession, tables_dir: str, source: str = "archive_reviews") -> DataFrame:
    """Reviews whose words speak against their stars, judged by a model that never saw them.

    Each of the ten buckets of reviews is judged by a model of its own, trained on the other nine. A
    bucket's vocabulary comes from the counts of all reviews less its own, so terms are counted once.
    """
    rated = labelled_tagged(spark, tables_dir, settings.SPLITS, source=source)
    bags = terms.with_tagged_terms(rated).select("review_id", "business_id", "stars", "bucket", "label", "terms").checkpoint()
    buckets = F.array(*[F.lit(b) for b in range(BUCKETS)])

    counted = terms.term_counts(bags, keys=("bucket", "label")).groupBy("label", "term").agg(
        F.sum("n").alias("total"), F.map_from_entries(F.collect_list(F.struct("bucket", "n"))).alias("own"))
    others = counted.select(F.explode(buckets).alias("bucket"), "label", "term", "total", "own").select(
        F.col("bucket").cast("string").alias("variant"), "label", "term",
        (F.col("total") - F.coalesce(F.try_element_at("own", "bucket"), F.lit(0))).alias("n"))
    top = terms.top_terms(others.where("n > 0"), keys=("variant", "label"))
    vocabulary = terms.distinctive_terms(top, keys=("variant",)).select("variant", "term").checkpoint()

    seen = bags.select(F.explode(F.array_remove(buckets, F.col("bucket")).cast("array<string>")).alias("variant"),
                       F.lit("train").alias("split"), "label", "terms")
    weights, _ = _train_variants(seen, vocabulary, ("train",))
    named = weights.select(_named(F.col("variant"), F.col("term")).alias("term"), "weight")
    own = F.transform(F.array_distinct("terms"), lambda t: _named(F.col("bucket").cast("string"), t))
    judged = with_summed_weights(bags.withColumn("terms", own), "terms", named, "margin")
    margin = F.round("margin", 6)
    against = F.when(F.col("label") == 1, margin < 0).otherwise(margin > 0)
    return judged.where(against).select("review_id", "business_id", "stars", "margin")
