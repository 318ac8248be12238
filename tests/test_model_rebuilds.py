"""Trained weights against an independent rebuild in numpy, and the optimum by its own condition."""

from __future__ import annotations

import re

import numpy as np
import pytest

from revlens.plans import contrast, sentiment
from tests.conftest import duck
from tests.test_plain_bigram_model import _gd, _split

RESTAURANT_REVIEWS_SQL = """
SELECT review_id, stars, text FROM reviews WHERE stars IS NOT NULL AND text IS NOT NULL
  AND business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
"""


@pytest.mark.parametrize("job, value", [
    (sentiment.plain_sentiment_model, lambda term, words: term in words.split()),
    (sentiment.substring_sentiment_model, lambda term, words: term in words),
    (sentiment.count_sentiment_model, lambda term, words: words.count(term)),
], ids=["words", "substrings", "counts"])
def test_plain_models_match_a_rebuild(spark, sf001, job, value):
    con = duck(sf001)
    top = con.execute(contrast.TOP_PLAIN_TERMS_SQL).df().groupby("term")["n"].sum().sort_index()
    found = job(spark, sf001).orderBy("idx").toPandas()
    assert list(found["term"]) == list(top.index) and list(found["occurrences"]) == list(top)

    rows = [(stars > 3, "".join(f"{w} " for w in re.findall("[a-z]+", text.lower())))
            for review_id, stars, text in con.execute(RESTAURANT_REVIEWS_SQL).fetchall() if _split(review_id) != "validate"]
    x = np.array([[float(value(term, words)) for term in top.index] for _, words in rows])
    expected = _gd(x, np.array([float(label) for label, _ in rows]))
    assert np.allclose(found["weight"], expected, atol=1e-9)


def test_converged_model_has_no_slope_left(spark, sf001):
    weights = sentiment.converged_sentiment_model(spark, sf001).orderBy("idx").toPandas()["weight"].to_numpy()
    rows = sentiment.presence_features(spark, sf001).collect()
    x = np.zeros((len(rows), len(weights)))
    for i, row in enumerate(rows):
        x[i, row.feature_idx] = 1.0
    y = np.array([row.label for row in rows], float)
    slope = x.T @ (1 / (1 + np.exp(-x @ weights)) - y) / len(y) + 0.01 * weights
    # The objective curves by 0.01 at least, so this bounds every weight's error by 1e-4.
    assert len(weights) and np.linalg.norm(slope) < 1e-6
