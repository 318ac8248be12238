"""The plain word-and-pair model against an independent rebuild in DuckDB and numpy."""

from __future__ import annotations

import hashlib
import math
import re

import numpy as np

from revlens.plans import sentiment
from tests.conftest import duck

# Top 2,000 plain words and adjacent word pairs per label over restaurant
# training reviews; terms in both lists dropped; first 100 per label; label 1
# first, each label by rank; occurrences summed over both top lists.
BIGRAM_VOCABULARY_SQL = """
WITH r AS (
  SELECT CAST(stars > 3 AS INTEGER) AS label, regexp_extract_all(lower(text), '[a-z]+') AS w FROM reviews
  WHERE stars IS NOT NULL AND text IS NOT NULL
    AND business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
    AND CAST('0x' || substr(md5('42:' || review_id), 1, 8) AS BIGINT) % 10 <> 8
), u AS (
  SELECT label, unnest(w) AS term FROM r
  UNION ALL
  SELECT label, w[i] || ' ' || w[i + 1] FROM (SELECT label, w, unnest(range(1, len(w))) AS i FROM r)
), c AS (SELECT label, term, count(*) AS n FROM u GROUP BY label, term),
top AS (SELECT *, row_number() OVER (PARTITION BY label ORDER BY n DESC, term) AS rk FROM c QUALIFY rk <= 2000),
ex AS (SELECT * FROM top t WHERE NOT EXISTS (SELECT 1 FROM top o WHERE o.term = t.term AND o.label <> t.label)),
d AS (SELECT label, term, row_number() OVER (PARTITION BY label ORDER BY rk) AS rank FROM ex QUALIFY rank <= 100),
occ AS (SELECT term, sum(n) AS occurrences FROM top GROUP BY term)
SELECT CAST(row_number() OVER (ORDER BY d.label DESC, d.rank) - 1 AS INTEGER) AS idx, d.term, occ.occurrences
FROM d JOIN occ USING (term)
"""


def _split(review_id: str) -> str:
    bucket = int(hashlib.md5(f"42:{review_id}".encode()).hexdigest()[:8], 16) % 10
    return "train" if bucket < 8 else ("validate" if bucket == 8 else "test")


def _terms(text: str) -> set[str]:
    words = re.findall("[a-z]+", text.lower())
    return set(words) | {f"{a} {b}" for a, b in zip(words, words[1:])}


def _gd(x: np.ndarray, y: np.ndarray, steps=100, step=1.0, reg=0.01, tol=0.001) -> np.ndarray:
    w = np.zeros(x.shape[1])
    for t in range(1, steps + 1):
        eta = step / math.sqrt(t)
        g = x.T @ (1.0 / (1.0 + np.exp(-(x @ w))) - y) / len(y)
        new_w = w * (1.0 - reg * eta) - eta * g
        done = t > 1 and np.linalg.norm(new_w - w) < tol * max(np.linalg.norm(new_w), 1.0)
        w = new_w
        if done:
            break
    return w


def test_plain_bigram_model_matches_independent_rebuild(spark, sf001):
    got = sentiment.plain_bigram_sentiment_model(spark, sf001).orderBy("idx").toPandas()
    con = duck(sf001)
    vocab = con.execute(BIGRAM_VOCABULARY_SQL).df().sort_values("idx").reset_index(drop=True)
    assert len(vocab) > 0
    assert list(got["term"]) == list(vocab["term"])
    assert list(got["occurrences"]) == list(vocab["occurrences"])

    reviews = con.execute(
        "SELECT review_id, stars, text FROM reviews WHERE stars IS NOT NULL AND text IS NOT NULL AND business_id IN "
        "(SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))").fetchall()
    index = {t: i for i, t in enumerate(vocab["term"])}
    rows = [(stars > 3, _terms(text)) for rid, stars, text in reviews if _split(rid) != "validate"]
    x = np.zeros((len(rows), len(index)))
    for r, (_, found) in enumerate(rows):
        for t in found & index.keys():
            x[r, index[t]] = 1.0
    y = np.array([float(label) for label, _ in rows])
    expected = _gd(x, y)
    assert np.allclose(got["weight"].to_numpy(), expected, atol=1e-9)
    assert np.allclose(got["influence"].to_numpy(), expected * vocab["occurrences"].to_numpy(), atol=1e-6)
