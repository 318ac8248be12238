"""What each restaurant is praised and blamed for.

Every tagged review of a restaurant (all splits) is cut into clauses; each
clause is scored with a saved term model, every noun in it carries that
score, scores are summed per (business, noun), weak aspects are dropped and
each business's lowest and highest nouns are reported.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens import settings
from revlens.operators import aspects, corpus
from revlens.operators.resampling import sum_stability
from revlens.plans import sentiment
from revlens.plans.common import tagged_corpus, tagged_reviews
from revlens.session import work_path
from revlens.sources import stores
from revlens.sources.tables import table

# Reference SQL (DuckDB) for clause scores, noun mentions and aspect sums of
# tagged restaurant reviews scored with the saved term model.
_SCORED_CLAUSES_CTE = """
WITH r AS (
  SELECT review_id, business_id, tokens FROM tagged_reviews
  WHERE business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))
), t AS (
  SELECT review_id, business_id, unnest(tokens) AS tok, generate_subscripts(tokens, 1) AS i FROM r
), c AS (
  SELECT *, CAST(sum(CASE WHEN regexp_full_match(tok.token, '[.,]+') THEN 1 ELSE 0 END)
             OVER (PARTITION BY review_id ORDER BY i) AS INTEGER) AS clause_pos,
         regexp_full_match(tok.token, '[.,]+') AS is_sep
  FROM t
), kept AS (
  SELECT review_id, business_id, clause_pos, i, lower(tok.token) AS w,
         row_number() OVER (PARTITION BY review_id, clause_pos ORDER BY i) AS k
  FROM c WHERE NOT is_sep
    AND tok.tag IN ('CC','CD','DT','JJ','JJR','JJS','MD','NN','RB','RBR','RBS','VB','VBD','VBG','VBN','VBP','VBZ')
), terms AS (
  SELECT review_id, clause_pos, w AS term FROM kept
  UNION ALL
  SELECT a.review_id, a.clause_pos, a.w || ' ' || b.w FROM kept a JOIN kept b
    ON a.review_id = b.review_id AND a.clause_pos = b.clause_pos AND b.k = a.k + 1
), lettered AS (
  SELECT DISTINCT review_id, business_id, clause_pos FROM c
  WHERE NOT is_sep AND regexp_matches(tok.token, '[A-Za-z]')
), scores AS (
  SELECT l.review_id, l.business_id, l.clause_pos, coalesce(sum(m.weight), 0) AS score
  FROM lettered l LEFT JOIN terms USING (review_id, clause_pos)
  LEFT JOIN term_weights m ON m.term = terms.term
  GROUP BY ALL
), mentions AS (
  SELECT s.review_id, s.business_id, lower(c.tok.token) AS noun, s.score FROM scores s
  JOIN c USING (review_id, clause_pos)
  WHERE c.tok.tag IN ('NN', 'NNS', 'NNP', 'NNPS') AND NOT c.is_sep
)
"""

ASPECT_SCORES_SQL = _SCORED_CLAUSES_CTE + """
SELECT business_id, noun, sum(score) AS score FROM mentions GROUP BY business_id, noun
"""

STRONG_ASPECTS_SQL = _SCORED_CLAUSES_CTE + """
SELECT business_id, noun, sum(score) AS score FROM mentions GROUP BY business_id, noun HAVING abs(sum(score)) > 5
"""

ASPECT_KEYWORDS_SQL = _SCORED_CLAUSES_CTE + """
, strong AS (
  SELECT business_id, noun, sum(score) AS score FROM mentions GROUP BY business_id, noun HAVING abs(sum(score)) > 5
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY score, noun) AS p,
         count(*) OVER (PARTITION BY business_id) AS cnt FROM strong
)
SELECT business_id, 'lowest' AS side, CAST(p AS INTEGER) AS pos, noun, score FROM ranked WHERE cnt <= 30 OR p <= 15
UNION ALL
SELECT business_id, 'highest', CAST(CASE WHEN cnt <= 30 THEN p ELSE p - (cnt - 15) END AS INTEGER), noun, score
FROM ranked WHERE cnt <= 30 OR p > cnt - 15
"""

CLAUSE_SCORES_SQL = _SCORED_CLAUSES_CTE.replace(
    "WHERE business_id IN (SELECT business_id FROM businesses WHERE list_contains(categories, 'Restaurants'))", ""
) + "SELECT review_id, business_id, clause_pos, score FROM scores"


# Mean clause score per restaurant, noun and year of the review's first delivery.
ASPECT_TRENDS_SQL = _SCORED_CLAUSES_CTE + """
, posted AS (SELECT review_id, year(min(posted_at)) AS year FROM reviews GROUP BY review_id),
yearly AS (
  SELECT business_id, noun, CAST(year AS INTEGER) AS year, count(*) AS mentions, avg(score) AS score
  FROM mentions JOIN posted USING (review_id) GROUP BY business_id, noun, year
)
SELECT *, score - lag(score) OVER (PARTITION BY business_id, noun ORDER BY year) AS change FROM yearly
"""

# Each mention of the noun by another restaurant of the same city is one peer row.
LOCAL_ASPECT_COMPARISON_SQL = _SCORED_CLAUSES_CTE + """
, places AS (SELECT DISTINCT business_id, lower(trim(city)) AS city, state FROM businesses),
placed AS (SELECT * FROM mentions JOIN places USING (business_id)),
own AS (
  SELECT business_id, noun, city, state, count(*) AS mentions, avg(score) AS score FROM placed GROUP BY ALL
), peers AS (
  SELECT o.business_id, o.noun, count(p.noun) AS peer_mentions, avg(p.score) AS peer_score
  FROM own o LEFT JOIN placed p
    ON p.city = o.city AND p.state = o.state AND p.noun = o.noun AND p.business_id <> o.business_id
  GROUP BY o.business_id, o.noun
)
SELECT business_id, noun, city, state, mentions, score, peer_mentions, peer_score, score - peer_score AS lead
FROM own JOIN peers USING (business_id, noun)
"""


def _model(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stores.term_model(table(spark, tables_dir, "term_weights"))


def clause_rows(spark: SparkSession, tables_dir: str, restaurants_only: bool = True,
                keep_case: bool = False, source: str = "tagged_reviews") -> DataFrame:
    """Clauses of tagged reviews with terms and nouns: (review_id, business_id, clause_pos, terms, nouns)."""
    rows = tagged_corpus if restaurants_only else tagged_reviews
    reviews = rows(spark, tables_dir, source=source).select("review_id", "business_id", "tokens")
    return aspects.with_clause_terms(aspects.token_clauses(reviews), keep_case)


def scored_clauses(spark: SparkSession, tables_dir: str, restaurants_only: bool = True,
                   keep_case: bool = False, source: str = "tagged_reviews", model: DataFrame | None = None) -> DataFrame:
    """Clauses with their score under `model`, a frame with term and weight; the saved term model by default."""
    clauses = clause_rows(spark, tables_dir, restaurants_only, keep_case, source)
    return aspects.score_clauses(clauses, _model(spark, tables_dir) if model is None else model)


def clause_terms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per clause of every tagged review: lower-cased kept words, then every adjacent pair."""
    return clause_rows(spark, tables_dir, restaurants_only=False).select("review_id", "clause_pos", "terms")


def clause_term_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clause term of the tagged reviews found in the saved model, with its weight."""
    return aspects.clause_term_weights(clause_rows(spark, tables_dir, restaurants_only=False),
                                       _model(spark, tables_dir))


def clause_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score of each clause of every tagged review under the saved model."""
    return scored_clauses(spark, tables_dir, restaurants_only=False).select(
        "review_id", "business_id", "clause_pos", "score")


def noun_mentions(spark: SparkSession, tables_dir: str, source: str = "tagged_reviews",
                  model: DataFrame | None = None) -> DataFrame:
    """Every noun occurrence in tagged restaurant reviews with its clause's score."""
    return aspects.noun_mentions(scored_clauses(spark, tables_dir, source=source, model=model))


def aspect_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summed clause score per (restaurant, noun), before any threshold."""
    return aspects.aspect_scores(noun_mentions(spark, tables_dir))


def strong_aspects(spark: SparkSession, tables_dir: str, threshold: float = settings.ASPECT_THRESHOLD) -> DataFrame:
    """Restaurant-noun pairs whose summed score lies strictly beyond +-threshold."""
    return aspects.strong_aspects(aspect_scores(spark, tables_dir), threshold)


def keyword_confidence(spark: SparkSession, tables_dir: str, threshold: float = settings.ASPECT_THRESHOLD) -> DataFrame:
    """Strong restaurant-noun pairs with the number of reviews behind each and how surely it would be strong again.

    Both inputs of the last join are read from files, so that adaptive execution can split a restaurant that
    holds a large share of all reviews.
    """
    mentions = noun_mentions(spark, tables_dir)
    path = work_path(spark, "keyword_confidence", tables_dir)
    mentions.groupBy("business_id", "noun", "review_id").agg(F.sum("score").alias("amount")).write.parquet(f"{path}/amounts")
    amounts = spark.read.parquet(f"{path}/amounts")
    sums = amounts.groupBy("business_id", "noun").agg(F.round(F.sum("amount"), 6).alias("score"), F.count("*").alias("reviews"))
    aspects.strong_aspects(sums, threshold).write.parquet(f"{path}/strong")
    return sum_stability(amounts, spark.read.parquet(f"{path}/strong"), threshold)


def aspect_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restaurant's strong nouns in one list ordered by score."""
    return aspects.aspect_lists(strong_aspects(spark, tables_dir))


def aspect_keywords(spark: SparkSession, tables_dir: str, per_side: int = settings.KEYWORDS_PER_SIDE) -> DataFrame:
    """Per restaurant, the lowest and highest scoring nouns; also saves one keyword record per business."""
    sides = aspects.keyword_sides(strong_aspects(spark, tables_dir), per_side)
    stores.write_keywords(aspects.keyword_records(sides), work_path(spark, "keywords", tables_dir))
    return sides


def trained_aspect_keywords(spark: SparkSession, tables_dir: str, source: str = "archive_reviews",
                            per_side: int = settings.KEYWORDS_PER_SIDE) -> DataFrame:
    """Train and save the sentiment model on `source`, then rank each restaurant's nouns there with it."""
    model = sentiment.sentiment_model(spark, tables_dir, source=source)
    scores = aspects.aspect_scores(noun_mentions(spark, tables_dir, source, model))
    strong = aspects.strong_aspects(scores.withColumn("score", F.round("score", 6)))
    sides = aspects.keyword_sides(strong, per_side)
    stores.write_keywords(aspects.keyword_records(sides), work_path(spark, "trained_keywords", tables_dir))
    return sides


def aspect_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean clause score per restaurant, noun and year, and its change since the latest earlier year.

    A review counts in the year of its first delivery; edits and repeats add nothing.
    """
    posted = table(spark, tables_dir, "reviews").groupBy("review_id").agg(F.year(F.min("posted_at")).alias("year"))
    yearly = (noun_mentions(spark, tables_dir).join(posted, "review_id").groupBy("business_id", "noun", "year")
              .agg(F.count("*").alias("mentions"), F.avg("score").alias("score")))
    earlier = F.lag("score").over(Window.partitionBy("business_id", "noun").orderBy("year"))
    return yearly.withColumn("change", F.col("score") - earlier)


def local_aspect_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each restaurant's mean clause score per noun beside that of the other restaurants of its city."""
    places = corpus.dedupe_businesses(table(spark, tables_dir, "businesses")).select(
        "business_id", F.lower(F.trim("city")).alias("city"), "state")
    own = (noun_mentions(spark, tables_dir).groupBy("business_id", "noun")
           .agg(F.count("*").alias("mentions"), F.sum("score").alias("total")).join(places, "business_id"))
    town = own.groupBy("city", "state", "noun").agg(F.sum("mentions").alias("all_mentions"), F.sum("total").alias("all_total"))
    peers = F.col("all_mentions") - F.col("mentions")
    compared = own.join(town, ["city", "state", "noun"]).select(
        "business_id", "noun", "city", "state", "mentions", (F.col("total") / F.col("mentions")).alias("score"),
        peers.alias("peer_mentions"), F.when(peers > 0, (F.col("all_total") - F.col("total")) / peers).alias("peer_score"))
    return compared.withColumn("lead", F.col("score") - F.col("peer_score"))


def business_keywords_compat(spark: SparkSession, tables_dir: str,
                             per_side: int = settings.KEYWORDS_PER_SIDE) -> DataFrame:
    """Keywords as the original code computed them: case kept, the top noun left out of highest."""
    mentions = aspects.noun_mentions(scored_clauses(spark, tables_dir, keep_case=True))
    strong = aspects.strong_aspects(aspects.aspect_scores(mentions))
    return aspects.keyword_sides(strong, per_side, compat=True)


def write_keywords(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One keyword record per restaurant, as read back from the saved folder."""
    sides = aspects.keyword_sides(strong_aspects(spark, tables_dir))
    path = work_path(spark, "keywords", tables_dir)
    stores.write_keywords(aspects.keyword_records(sides), path)
    return stores.read_keywords(spark, path)


def business_reports(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One JSON report per restaurant, also written as JSON lines for publishing."""
    reports = aspects.report_json(write_keywords(spark, tables_dir))
    stores.write_json_lines(reports, "report", work_path(spark, "reports", tables_dir))
    return reports


def keyword_cloud_weights(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-cloud polarity and relative weight of each restaurant's keyword nouns."""
    return aspects.cloud_weights(aspects.keyword_sides(strong_aspects(spark, tables_dir)))


def keyword_word_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per restaurant, the word-frequency text that word clouds and reports consume."""
    return aspects.word_text(aspects.keyword_sides(strong_aspects(spark, tables_dir)))
