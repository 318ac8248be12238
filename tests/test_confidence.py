"""Stability of keyword sums against exact probabilities, and reviews judged by models that never saw them."""

from __future__ import annotations

from itertools import product
from math import exp, factorial

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens import settings
from revlens.operators import corpus, features, model, resampling, terms
from revlens.plans import aspects, comparison
from revlens.plans.common import labelled_tagged


def exact_stability(amounts, threshold=5.0):
    """The probability summed over all ways to count each review up to seven times."""
    sign = np.sign(sum(amounts))
    share = [exp(-1) / factorial(k) for k in range(8)]
    return sum(np.prod([share[k] for k in counts]) for counts in product(range(8), repeat=len(amounts))
               if sign * sum(k * a for k, a in zip(counts, amounts)) > threshold)


def test_draws_follow_the_distribution():
    draws = resampling.poisson_draws(np.arange(500, dtype=np.int64) - 250, 2000)
    shares = np.bincount(draws.ravel(), minlength=5)[:5] / draws.size
    assert shares == pytest.approx([exp(-1) / factorial(k) for k in range(5)], abs=0.002)
    assert abs(np.corrcoef(draws[:50]) - np.eye(50)).max() < 0.12


def test_stability_is_close_to_the_exact_probability(spark, monkeypatch):
    # Made-up sums: one review alone, several that agree, and a praised noun with one harsh review.
    groups = {"one": [5.5], "many": [2.0, 1.5, 1.0, 1.5, 0.5], "mixed": [4.0, 4.5, -3.0], "blamed": [-3.0, -3.0]}
    amounts = spark.createDataFrame([("b", noun, f"{noun}{i}", a) for noun, list_ in groups.items() for i, a in enumerate(list_)],
                                    "business_id string, noun string, review_id string, amount double")
    sums = amounts.groupBy("business_id", "noun").agg(F.sum("amount").alias("score"), F.count("*").alias("reviews"))
    found = {r.noun: r.stability for r in resampling.sum_stability(amounts, sums, 5.0).collect()}
    assert found == pytest.approx({noun: exact_stability(list_) for noun, list_ in groups.items()}, abs=0.04)
    monkeypatch.setattr(resampling, "MAX_REVIEWS", 2)
    assert {r.noun: r.stability for r in resampling.sum_stability(amounts.repartition(5), sums, 5.0).collect()} == found


def test_confidence_has_a_row_for_each_strong_aspect(spark, sf01):
    found = aspects.keyword_confidence(spark, sf01).collect()
    strong = {(r.business_id, r.noun): r.score for r in aspects.strong_aspects(spark, sf01).collect()}
    assert strong and {(r.business_id, r.noun): r.score for r in found} == pytest.approx(strong, abs=1e-6)
    assert all(0 <= r.stability <= 1 and r.reviews >= 1 for r in found)


def test_contradictions_equal_one_separate_model(spark, odd):
    """One bucket is judged anew by a model that is trained alone on the other buckets."""
    found = corpus.with_split(comparison.contradictory_reviews(spark, odd)).collect()
    bucket = found[0].bucket
    rated = terms.with_tagged_terms(labelled_tagged(spark, odd, settings.SPLITS, source="archive_reviews"))
    others, own = rated.where(F.col("bucket") != bucket), rated.where(F.col("bucket") == bucket)
    top = terms.top_terms(terms.term_counts(others))
    vocabulary = terms.exclusive_vocabulary(terms.distinctive_terms(top), top)
    patterns = model.compress(features.presence_features(others, vocabulary))
    words = [r.term for r in vocabulary.orderBy("idx").collect()]
    weights = dict(zip(words, model.fit_gd(patterns, len(words))[0]))
    expected = {}
    for row in own.collect():
        margin = sum(weights.get(t, 0.0) for t in set(row.terms))
        if round(margin, 6) and (margin > 0) != (row.stars > 3):
            expected[row.review_id] = margin
    assert {r.review_id: r.margin for r in found if r.bucket == bucket} == pytest.approx(expected, abs=1e-6)
