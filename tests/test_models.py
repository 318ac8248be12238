"""Trained models agree with each other where they see the same reviews, and can be reused."""

from __future__ import annotations

import json

import pytest

from revlens.operators import metrics
from revlens.plans import aspects, comparison, ingest, scoring, sentiment, tagging


def test_restaurants_in_the_category_report_equal_their_own_model(spark, odd):
    report = {r.category: r for r in comparison.category_sentiment_report(spark, odd).collect()}
    own = sentiment.train_tagged(spark, odd, source="archive_reviews")
    expected = metrics.classification_metrics(own.validation).first()
    found = report["Restaurants"]
    assert (found.features, found.training_rows) == (own.vocabulary.count(), own.training.count())
    assert found.validation_rows == own.validation.count() and found.validation_error == pytest.approx(expected.error)


def test_tuning_chooses_the_lowest_validation_error(spark, odd):
    rows = comparison.tune_sentiment_model(spark, odd, list_sizes=(50, 500), terms_per_label=(5, 50)).collect()
    best = min(rows, key=lambda r: (r.validation_error if r.features else 2, r.terms_per_label, r.list_size))
    assert len(rows) == 4 and [r for r in rows if r.chosen] == [best]
    assert all((r.test_error is not None) == r.chosen for r in rows)


def test_plain_classifier_finds_words_of_each_label(spark, odd):
    weights = sentiment.train_classifier(spark, odd).collect()
    assert weights and min(r.weight for r in weights) < 0 < max(r.weight for r in weights)


def test_keywords_follow_the_trained_model(spark, odd):
    found = aspects.trained_aspect_keywords(spark, odd)
    assert found.where("abs(score) <= 5").isEmpty()


def test_saved_tagger_tags_equal_texts_equally(spark, sf001):
    tagged = tagging.tag_reviews_with_learned_tagger(spark, sf001)
    assert tagged.where("tag is null").isEmpty()
    tokens = tagging.tokenize_corpus(spark, sf001)
    assert tagged.select("review_id", "pos", "token").exceptAll(tokens).isEmpty() and tagged.count() == tokens.count()


def test_features_of_the_saved_model_match_a_plain_search(spark, sf001):
    model = sorted(r.term for r in scoring.read_model(spark, sf001).collect())
    texts = {r.review_id: "".join(w + " " for w in r.words) for r in ingest.alpha_tokens(spark, sf001).collect() if r.words is not None}
    repeated = ingest.alpha_tokens(spark, sf001).groupBy("review_id").count().where("count > 1").select("review_id")
    counted = scoring.count_features(spark, sf001).join(repeated, "review_id", "left_anti").collect()
    assert counted
    for row in counted:
        expected = [(i, texts[row.review_id].count(t)) for i, t in enumerate(model) if t in texts[row.review_id]]
        assert [(e.idx, e.n) for e in row.features] == expected


def test_restaurant_pages_from_raw_lines(spark, tmp_path):
    # Invented lines: two good reviews and a bad one of a restaurant that is listed twice.
    reviews = [json.dumps({"review_id": f"r{i}", "business_id": b, "stars": s, "text": "good soup, good soup."})
               for i, (b, s) in enumerate([("b1", 5), ("b1", 4), ("b1", 1), ("b2", 5)])] + ["{"]
    businesses = [json.dumps({"business_id": b, "name": n, "categories": [c]})
                  for b, n, c in [("b1", "Old Name", "Restaurants"), ("b1", "The Spoon", "Restaurants"), ("b2", "Bank", "Banks")]]
    for name, lines in (("review_lines", reviews), ("business_lines", businesses)):
        spark.createDataFrame(list(enumerate(lines)), "line_id bigint, line string").write.parquet(str(tmp_path / f"{name}.parquet"))
    spark.createDataFrame([("good", "JJ"), ("soup", "NN")], "word string, tag string").write.parquet(str(tmp_path / "tag_lexicon.parquet"))
    spark.createDataFrame([("good", 1.0)], "term string, weight double").write.parquet(str(tmp_path / "term_weights.parquet"))
    page, = ingest.restaurant_pages(spark, str(tmp_path)).collect()
    assert (page["business_id"], page["name"], page["reviews"]) == ("b1", "The Spoon", 3)
    assert page["positive_share"] == pytest.approx(2 / 3)
    assert [(e["score"], e["noun"]) for e in page["lowest"]] == [(6.0, "soup")] and page["highest"] == page["lowest"]
    assert ingest.reject_review_lines(spark, str(tmp_path)).select("line_id", "reason").collect() == [(4, "bad_json")]
