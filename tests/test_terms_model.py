"""Vocabulary, features, trainer and metrics on hand-worked cases."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from revlens.operators import features, metrics, model, terms
from revlens.operators.features import EmptyVocabularyError


def _counts(spark):
    rows = [(1, "food", 9), (1, "great", 7), (1, "fresh", 4), (1, "tasty", 4), (1, "slow", 1),
            (0, "food", 8), (0, "slow", 5), (0, "rude", 3), (0, "great", 2)]
    return spark.createDataFrame(rows, "label int, term string, n bigint")


def test_top_exclusive_and_vocabularies(spark):
    top = terms.top_terms(_counts(spark), k=3)
    got = sorted((r["label"], r["rank"], r["term"]) for r in top.collect())
    assert got == [(0, 1, "food"), (0, 2, "slow"), (0, 3, "rude"), (1, 1, "food"), (1, 2, "great"), (1, 3, "fresh")]
    vocab = terms.exclusive_vocabulary(terms.distinctive_terms(top, 100), top)
    assert [(r["idx"], r["term"], r["occurrences"]) for r in vocab.orderBy("idx").collect()] == [
        (0, "great", 7), (1, "fresh", 4), (2, "slow", 5), (3, "rude", 3)]
    union = terms.union_vocabulary(top).orderBy("idx").collect()
    assert [(r["term"], r["occurrences"]) for r in union] == [("food", 17), ("fresh", 4), ("great", 7),
                                                              ("rude", 3), ("slow", 5)]


def test_top_terms_two_phase_matches_full_sort(spark):
    rows = [(i % 2, f"t{i % 997:04d}", (i * 7919) % 13) for i in range(20000)]
    counts = spark.createDataFrame(rows, "label int, term string, n bigint").groupBy("label", "term").agg(
        F.sum("n").alias("n"))
    top = terms.top_terms(counts, k=50)
    local = {}
    for r in counts.collect():
        local.setdefault(r["label"], []).append((-r["n"], r["term"]))
    for label, items in local.items():
        expected = [t for _, t in sorted(items)[:50]]
        got = [r["term"] for r in top.where(F.col("label") == label).orderBy("rank").collect()]
        assert got == expected


def test_feature_encodings(spark):
    vocab = spark.createDataFrame([(0, "ok"), (1, "n t"), (2, "bad")], "idx int, term string")
    rows = spark.createDataFrame([("r1", ["broken", "token"], ["broken", "token"])],
                                 "review_id string, words array<string>, terms array<string>")
    presence = features.presence_features(rows.select("review_id", "terms"), vocab).first()
    assert presence["feature_idx"] == []
    sub = features.substring_features(rows.select("review_id", "words"), vocab).first()
    assert sub["feature_idx"] == [0, 1]
    cnt = features.count_features(rows.select("review_id", "words"), vocab).first()
    assert [(e["idx"], e["n"]) for e in cnt["features"]] == [(0, 2), (1, 1)]
    aaa = spark.createDataFrame([("r", ["aaa"])], "review_id string, words array<string>")
    one = spark.createDataFrame([(0, "aa")], "idx int, term string")
    assert features.count_features(aaa, one).first()["features"][0]["n"] == 1


def test_empty_vocabulary_fails_clearly(spark):
    empty = spark.createDataFrame([], "idx int, term string")
    with pytest.raises(EmptyVocabularyError):
        features.check_vocabulary(empty)


def _examples(spark):
    rows = [(1, [0]), (1, [0, 1]), (0, [1]), (0, [])]
    return spark.createDataFrame(rows, "label int, feature_idx array<int>")


def test_one_gradient_step(spark):
    patterns = model.compress(_examples(spark))
    w, steps = model.fit_gd(patterns, 2, steps=1)
    assert steps == 1
    assert np.allclose(w, [0.25, 0.0])
    preds = model.predictions(_examples(spark), w).orderBy(F.desc("label"), F.size("feature_idx").desc())
    assert [r["prediction"] for r in preds.collect()] == [1, 1, 0, 0]
    vocab = spark.createDataFrame([(0, "a", 8), (1, "b", 3)], "idx int, term string, occurrences bigint")
    infl = {r["term"]: r["influence"] for r in model.explain(vocab, w).collect()}
    assert infl == {"a": 2.0, "b": 0.0}


def _brute_force(rows, size, steps=100, reg=0.01, tol=0.001):
    w = np.zeros(size)
    for t in range(1, steps + 1):
        g = np.zeros(size)
        for y, idx in rows:
            e = 1 / (1 + np.exp(-sum(w[i] for i in idx))) - y
            for i in idx:
                g[i] += e
        eta = 1 / np.sqrt(t)
        new = w * (1 - reg * eta) - eta * g / len(rows)
        done = t > 1 and np.linalg.norm(new - w) < tol * max(np.linalg.norm(new), 1)
        w = new
        if done:
            break
    return w


def test_trainer_matches_brute_force_and_resumes(spark, tmp_path):
    rng = np.random.default_rng(3)
    rows = []
    for i in range(300):
        idx = sorted(set(rng.integers(0, 6, size=rng.integers(0, 4)).tolist()))
        y = int(rng.random() < (0.8 if 0 in idx else 0.3))
        rows.append((y, idx))
    df = spark.createDataFrame(rows, "label int, feature_idx array<int>")
    patterns = model.compress(df)
    w, _ = model.fit_gd(patterns, 6)
    assert np.allclose(w, _brute_force(rows, 6), atol=1e-12)
    state = str(tmp_path / "state")
    model.fit_gd(patterns, 6, state_path=state, stop_after=7)
    resumed, _ = model.fit_gd(patterns, 6, state_path=state)
    assert np.allclose(resumed, w, atol=1e-12)


def test_metrics_from_logged_counts(spark):
    bounds = [(100021, 1, 1), (35478, 0, 0), (19240, 0, 1), (8819, 1, 0)]
    parts = [spark.range(n).select(F.lit(y).alias("label"), F.lit(p).alias("prediction")) for n, y, p in bounds]
    df = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    m = metrics.classification_metrics(df).first()
    assert (m["tp"], m["tn"], m["fp"], m["fn"]) == (100021, 35478, 19240, 8819)
    assert m["error"] == pytest.approx(0.171553821886)
    assert m["precision"] == pytest.approx(0.838673162224)
    assert m["recall"] == pytest.approx(0.918972804116)
    assert m["f1"] == pytest.approx(0.876988702373)
    none_positive = metrics.classification_metrics(spark.createDataFrame([(1, 0), (0, 0)], "label int, prediction int")).first()
    assert none_positive["precision"] is None and none_positive["f1"] is None and none_positive["recall"] == 0.0


def test_early_cut_keeps_the_most_frequent_terms(spark):
    rows = [(label, f"t{i}", 1 + 5000 // (i + 1) ** (1 + (label or 0))) for label in (0, 1, None) for i in range(400)]
    counts = spark.createDataFrame(rows, "label int, term string, n bigint")
    for k in (1, 30, 150, 1000):
        expected = {(label, rank, term) for want in (0, 1, None) for rank, (label, term, _) in enumerate(
            sorted((r for r in rows if r[0] == want), key=lambda r: (-r[2], r[1]))[:k], 1)}
        assert {tuple(r)[:3] for r in terms.top_terms(counts, k).collect()} == expected
    assert terms.frequent_terms(counts, 30).count() < 150


def test_patterns_are_packed_before_the_first_step(spark):
    rows = [(i % 2, [i % 7, 10 + i % 3], 1 + i % 300) for i in range(500)] + [(1, [], 40)]
    patterns = spark.createDataFrame(rows, "label int, feature_idx array<int>, cnt bigint").repartition(3)
    blocks = model.pack(patterns)
    assert blocks.count() <= 3
    w = np.linspace(-1, 1, 13)
    expected = np.zeros(13)
    for label, idx, cnt in rows:
        expected[idx] += cnt * (1 / (1 + np.exp(-w[idx].sum())) - label)
    assert np.allclose(model.gradient(blocks, w), expected)


def test_terms_are_built_once_for_counting(spark):
    reviews = spark.createDataFrame([("r1", 1, "good good food"), ("r2", 0, "")], "review_id string, label int, text string")
    counts = terms.term_counts(terms.plain_bags(reviews))
    assert counts._jdf.queryExecution().optimizedPlan().toString().count("regexp_extract_all") == 1
    assert {tuple(r) for r in counts.collect()} == {(1, "good", 2), (1, "food", 1)}


def test_terms_that_overlap_themselves_count_once(spark):
    rows = spark.createDataFrame([(["dadad", "aaa"],), ([],), (None,), (["dad", "dad"],)], "words array<string>")
    vocabulary = spark.createDataFrame([(0, "dad"), (1, "aa"), (2, "d a")], "idx int, term string")
    found = [[tuple(e) for e in r["features"]] for r in features.count_features(rows, vocabulary).collect()]
    assert found == [[(0, 1), (1, 1), (2, 1)], [], [], [(0, 2)]]
