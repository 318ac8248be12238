"""Jobs on text tagged with the word list, and the summaries with an error bound, against hand-made or exact results."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from revlens.plans import approx, contrast, tagging
from tests.conftest import duck

NOUN_COUNTS_SQL = """
WITH t AS (
  SELECT business_id, unnest(tokens) AS t FROM tagged_reviews
  WHERE business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
)
SELECT business_id, lower(t.token), count(*) FROM t WHERE t.tag IN ('NN', 'NNS', 'NNP', 'NNPS') GROUP BY ALL
"""


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Two invented reviews of a restaurant that is listed twice, and one of a bank."""
    root = tmp_path_factory.mktemp("tables")
    frames = {
        "reviews": spark.createDataFrame(
            [("r1", "b1", 5.0, "The soup was really good!"), ("r2", "b1", 1.0, "The soup WAS bad"), ("r3", "b2", 5.0, "fast"),
             ("r4", "b1", None, None)],
            "review_id string, business_id string, stars double, text string"),
        "businesses": spark.createDataFrame(
            [("b1", ["Restaurants", "Food", "Food"]), ("b1", ["Restaurants", "Food", "Food"]), ("b2", ["Banks"]), ("b3", None)],
            "business_id string, categories array<string>"),
        "tag_lexicon": spark.createDataFrame(
            [("the", "DT"), ("soup", "NN"), ("was", "VBD"), ("really", "RB"), ("good", "JJ"), ("bad", "JJ"), ("fast", "JJ")],
            "word string, tag string"),
        "term_weights": spark.createDataFrame([("good", 4.0), ("really good", 3.0), ("bad", -1.0)], "term string, weight double"),
        "tagged_reviews": spark.createDataFrame(
            [("r1", [("Soup", "NN"), ("soup", "NNP"), ("good", "JJ"), (",", ",")]), ("r2", [])],
            "review_id string, tokens array<struct<token:string,tag:string>>"),
    }
    for name, frame in frames.items():
        frame.write.parquet(str(root / f"{name}.parquet"))
    return str(root)


def test_contrast_terms_of_text_tagged_with_the_word_list(spark, tables):
    found = {tuple(r) for r in tagging.lexicon_contrast_terms(spark, tables).collect()}
    assert found == {(0, 1, "bad", 1), (1, 1, "good", 1), (1, 2, "really", 1), (1, 3, "really good", 1)}


def test_keywords_of_text_tagged_with_the_word_list(spark, tables):
    found = tagging.lexicon_aspect_keywords(spark, tables).collect()
    assert len({r.side for r in found}) == len(found) == 2
    assert {(r.business_id, r.pos, r.noun, r.score) for r in found} == {("b1", 1, "soup", 6.0)}


def test_every_category_has_its_own_contrast(spark, tables):
    found = {}
    for r in contrast.category_contrast_terms(spark, tables).collect():
        found.setdefault(r.category, set()).add(tuple(r)[1:])
    own = {tuple(r) for r in contrast.plain_contrast_terms(spark, tables).collect()}
    assert own == {(0, 1, "bad", 1), (1, 1, "good", 1), (1, 2, "really", 1)}
    assert found == {"Restaurants": own, "Food": own, "Banks": {(1, 1, "fast", 1)}}


def test_agreement_counts_tokens_by_their_given_tag(spark, tables):
    found = {r.tag: (r.tokens, r.agree, r.share) for r in tagging.tag_agreement(spark, tables).collect()}
    assert found == {"NN": (1, 1, 1.0), "NNP": (1, 0, 0.0), "JJ": (1, 1, 1.0), ",": (1, 1, 1.0)}


def test_learned_tagger_beats_the_word_list_on_held_out_reviews(spark, sf01):
    predicted = tagging.train_tagger(spark, sf01)
    given = spark.read.parquet(f"{sf01}/tagged_reviews.parquet").select("review_id", F.posexplode("tokens").alias("pos", "t"))
    right = predicted.join(given, ["review_id", "pos"]).agg(F.avg((F.col("tag") == F.col("t.tag")).cast("int"))).first()[0]
    whole = tagging.tag_agreement(spark, sf01).agg(F.sum("agree") / F.sum("tokens")).first()[0]
    assert right > 0.95 and right > whole


def test_distinct_words_are_estimated_within_five_percent(spark, sf01):
    reviews = spark.read.parquet(f"{sf01}/reviews.parquet").where("stars is not null and text is not null")
    words = reviews.selectExpr("cast(stars > 3 as int) label", "explode(regexp_extract_all(lower(text), '[a-z]+', 0)) term")
    exact = {r.label: r.n for r in words.groupBy("label").agg(F.count_distinct("term").alias("n")).collect()}
    found = {r.label: r.terms for r in approx.approx_distinct_terms(spark, sf01).collect()}
    assert found.keys() == exact.keys() and all(abs(found[k] - n) <= 0.05 * n for k, n in exact.items())


def test_noun_estimates_never_fall_short(spark, sf001):
    exact = {(business, noun): n for business, noun, n in duck(sf001).execute(NOUN_COUNTS_SQL).fetchall()}
    found = {(r.business_id, r.noun): r.mentions for r in approx.approx_noun_frequency(spark, sf001).collect()}
    bound = 0.0001 * sum(exact.values())
    assert found.keys() == exact.keys() and all(found[k] >= n for k, n in exact.items())
    assert sum(found[k] <= n + bound for k, n in exact.items()) >= 0.99 * len(exact)
