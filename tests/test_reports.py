"""Reports and lookups against plain recomputations from the rows that they are about."""

from __future__ import annotations

import re
from collections import Counter
from types import SimpleNamespace

import pytest

from revlens.plans import aspects, contrast, ingest, scoring, sentiment


def bag(text):
    """Lower-case words and adjacent word pairs."""
    words = re.findall("[a-z]+", text.lower())
    return words + [f"{a} {b}" for a, b in zip(words, words[1:])]


@pytest.fixture(scope="module")
def corpus(spark, sf001):
    return ingest.write_splits(spark, sf001).collect()


@pytest.fixture(scope="module")
def weights(spark, sf001):
    return {r.term: r.weight for r in spark.read.parquet(f"{sf001}/term_weights.parquet").collect()}


def test_training_and_validation_rows_make_up_the_corpus(spark, sf001, corpus):
    key = lambda r: (r.review_id, r.business_id, r.stars, r.text, r.split)
    training = ingest.training_corpus(spark, sf001).collect()
    assert {r.split for r in training} == {"train", "test"}
    assert all(r.label == int(r.stars > 3) for r in training)
    assert Counter(map(key, training)) == Counter(key(r) for r in corpus if r.split != "validate")
    assert Counter(map(key, ingest.full_corpus(spark, sf001).collect())) == Counter(map(key, corpus))


def test_clauses_are_cut_at_commas_and_full_stops(spark, sf001, corpus):
    expected = Counter((r.review_id, r.business_id, i, piece) for r in corpus
                       for i, piece in enumerate(re.split("[,.]", r.text)) if re.search("[A-Za-z]", piece))
    assert Counter(map(tuple, ingest.split_clauses(spark, sf001).collect())) == expected


def test_dataset_sizes(spark, sf001, corpus):
    terms = {r.term for r in contrast.plain_contrast_terms(spark, sf001).collect()}
    training = [r for r in corpus if r.split != "validate"]
    splits = Counter(r.split for r in corpus)
    assert dict(map(tuple, sentiment.dataset_sizes(spark, sf001).collect())) == {
        **{s: splits[s] for s in ("train", "validate", "test")}, "training_rows": len(training), "features": len(terms),
        "featureless_rows": sum(terms.isdisjoint(bag(r.text)) for r in training)}


def test_feature_influence_counts_every_occurrence(spark, sf001, corpus, weights):
    counts = Counter(term for r in corpus if r.split != "validate" for term in bag(r.text))
    found = {r.term: (r.occurrences, r.influence) for r in scoring.feature_influence(spark, sf001).collect()}
    assert found == {t: (counts[t], pytest.approx(counts[t] * w)) for t, w in weights.items()}


def test_error_rate_and_scores_of_a_given_model(spark, sf001, corpus, weights):
    margin = lambda text, model: sum(model.get(t, 0.0) for t in sorted(set(bag(text or ""))))
    wrong = {name: [int(margin(r.text, weights) > 0) != int(r.stars > 3) for r in corpus if (r.split == "validate") == (name == "validation")]
             for name in ("training", "validation")}
    found = {r["set"]: (r.rows, r.errors, r.error) for r in scoring.error_rate(spark, sf001).collect()}
    assert found == {name: (len(w), sum(w), pytest.approx(sum(w) / len(w))) for name, w in wrong.items()}

    own = {"the": -1.0, "food": 2.5, "the food": 0.25}
    model = spark.createDataFrame(list(own.items()), "term string, weight double")
    texts = {r.review_id + str(r.text): r.text for r in spark.read.parquet(f"{sf001}/reviews.parquet").select("review_id", "text").collect()}
    expected = sorted({(k[:22], margin(t, own)) for k, t in texts.items()})
    assert sorted({(r.review_id, r.margin) for r in scoring.score_reviews_with_saved_model(spark, sf001, model).collect()}) == expected


def test_clause_terms_get_their_weights(spark, sf001, weights):
    expected = Counter((r.review_id, r.clause_pos, term, weights[term]) for r in aspects.clause_terms(spark, sf001).collect()
                       for term in r.terms if term in weights)
    found = aspects.clause_term_weights(spark, sf001).select("review_id", "clause_pos", "term", "weight").collect()
    assert found and Counter(map(tuple, found)) == expected


def test_aspect_lists_hold_all_strong_nouns_in_order(spark, sf01):
    nouns = {}
    for r in aspects.strong_aspects(spark, sf01).collect():
        nouns.setdefault(r.business_id, []).append((round(r.score, 9), r.noun))
    found = {r.business_id: (r.n, [(round(x.score, 9), x.noun) for x in r.nouns]) for r in aspects.aspect_lists(spark, sf01).collect()}
    assert found and found == {b: (len(x), sorted(x)) for b, x in nouns.items()}


def test_top_terms_of_a_model_are_ranked_by_size_then_name(spark, monkeypatch):
    rows = [("b", -2.0, 3, -6.0), ("a", 2.0, 1, 2.0), ("c", 0.5, 12, 6.0), ("d", 0.1, 1, 0.1)]
    model = spark.createDataFrame(rows, "term string, weight double, occurrences bigint, influence double")
    monkeypatch.setattr(sentiment, "train_tagged", lambda *_: SimpleNamespace(model=model))
    assert [(r["rank"], r.term) for r in sentiment.top_coefficients(spark, "", k=3).orderBy("rank").collect()] == [(1, "a"), (2, "b"), (3, "c")]
    assert [(r["rank"], r.term) for r in sentiment.top_influence(spark, "", k=3).orderBy("rank").collect()] == [(1, "b"), (2, "c"), (3, "a")]
