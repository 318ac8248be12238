"""Tokens and part-of-speech tags for raw review text, and the analyses built on them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens import settings
from revlens.functions.labels import sentiment_label
from revlens.functions.text import word_tokens
from revlens.operators import aspects, corpus, tagger, terms
from revlens.plans.common import labelled_reviews
from revlens.session import checkpoint_root, work_path
from revlens.sources import stores
from revlens.sources.tables import table


def tokenize_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per word or punctuation token of every review with text: (review_id, pos, token)."""
    rows = table(spark, tables_dir, "reviews").select("review_id", "text")
    return tagger.token_table(rows, ["review_id"]).select("review_id", F.col("pos").cast("int"), "token")


def tag_corpus(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every token of every review with its word-list tag."""
    tokens = tokenize_corpus(spark, tables_dir)
    return tagger.lexicon_tags(tokens, table(spark, tables_dir, "tag_lexicon")).select(
        "review_id", "pos", "token", "tag")


def tag_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often the word-list tagger agrees with the supplied tags, per supplied tag."""
    return tagger.tag_agreement(table(spark, tables_dir, "tagged_reviews"), table(spark, tables_dir, "tag_lexicon"))


def lexicon_contrast_terms(spark: SparkSession, tables_dir: str, k: int = settings.TOP_TERMS,
                           count: int = settings.DISTINCTIVE_TERMS) -> DataFrame:
    """Contrast terms of restaurant training reviews tagged with the word list; saves both top lists."""
    rows = labelled_reviews(spark, tables_dir).select("label", "text")
    tagged = tagger.with_tagged_tokens(rows, table(spark, tables_dir, "tag_lexicon"))
    bags = terms.with_tagged_terms(tagged).select("label", "terms")
    top = terms.top_terms(terms.term_counts(bags), k)
    path = work_path(spark, "lexicon_top_terms", tables_dir)
    stores.write_top_terms(top, path)
    return terms.distinctive_terms(stores.read_top_terms(spark, path), count)


def text_aspect_scores(spark: SparkSession, reviews: DataFrame, tables_dir: str) -> DataFrame:
    """Summed clause score per (business_id, noun) of reviews with text, tagged with the word list."""
    rows = reviews.where(F.col("text").isNotNull()).select("business_id", "text")
    tagged = tagger.with_tagged_tokens(rows, table(spark, tables_dir, "tag_lexicon"))
    clauses = aspects.with_clause_terms(aspects.token_clauses(tagged))
    scored = aspects.score_clauses(clauses, stores.term_model(table(spark, tables_dir, "term_weights")))
    return aspects.aspect_scores(scored.select("business_id", F.explode("nouns").alias("noun"), "score"))


def lexicon_aspect_keywords(spark: SparkSession, tables_dir: str,
                            per_side: int = settings.KEYWORDS_PER_SIDE) -> DataFrame:
    """Per restaurant keywords from all its reviews with text, tagged with the word list."""
    reviews = corpus.category_reviews(
        table(spark, tables_dir, "reviews").select("business_id", "text"), table(spark, tables_dir, "businesses"))
    # Tagging and scoring all text is the costly part; both results below start from what it found.
    checkpoint_root(spark)
    strong = aspects.strong_aspects(text_aspect_scores(spark, reviews, tables_dir)).checkpoint()
    sides = aspects.keyword_sides(strong, per_side)
    stores.write_keywords(aspects.keyword_records(sides), work_path(spark, "lexicon_keywords", tables_dir))
    return sides


def _learned_tagger(spark: SparkSession, tables_dir: str) -> str:
    """Learn a tagger from the tagged reviews of buckets 0-7 and save it; returns its folder."""
    tagged = corpus.with_split(table(spark, tables_dir, "tagged_reviews").select("review_id", "tokens"))
    path = work_path(spark, "tagger", tables_dir)
    stores.write_tagger(tagger.learn_tagger(tagged.where(F.col("bucket") < settings.TRAIN_BUCKETS)), path)
    return path


def train_tagger(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Learn a tagger on tagged reviews of buckets 0-7 and tag those of buckets 8-9.

    The learned tables are saved for reuse, and held-out accuracy (overall
    and per tag) is written beside them.
    """
    path = _learned_tagger(spark, tables_dir)
    tagged = corpus.with_split(table(spark, tables_dir, "tagged_reviews").select("review_id", "tokens"))
    held_out = tagged.where(F.col("bucket") >= settings.TRAIN_BUCKETS)
    predicted = tagger.apply_tagger(stores.read_tagger(spark, path), held_out)
    truth = held_out.select("review_id", F.posexplode("tokens").alias("pos", "t")).select(
        "review_id", F.col("pos").cast("int").alias("pos"), F.col("t.tag").alias("given"))
    scored = predicted.join(truth, ["review_id", "pos"])
    per_tag = scored.groupBy(F.col("given").alias("tag")).agg(
        F.count(F.lit(1)).alias("tokens"), F.count_if(F.col("tag") == F.col("given")).alias("correct"))
    overall = per_tag.agg(F.lit("ALL").alias("tag"), F.sum("tokens").alias("tokens"), F.sum("correct").alias("correct"))
    per_tag.unionByName(overall).withColumn("accuracy", F.col("correct") / F.col("tokens")).write.parquet(f"{path}/accuracy")
    return predicted


def tag_reviews_with_learned_tagger(spark: SparkSession, tables_dir: str, tagger_path: str | None = None) -> DataFrame:
    """Every token of every review, tagged by a saved tagger; without `tagger_path` one is learned and saved first."""
    saved = stores.read_tagger(spark, tagger_path or _learned_tagger(spark, tables_dir))
    reviews = table(spark, tables_dir, "reviews").where(F.col("text").isNotNull())
    untagged = F.transform(word_tokens(F.col("text")), lambda t: F.struct(t.alias("token"), F.lit(None).cast("string").alias("tag")))
    return tagger.apply_tagger(saved, reviews.select("review_id", untagged.alias("tokens")))


# Reference SQL (DuckDB) for the allow-listed tokens of every tagged review.
POS_FILTER_SQL = """
SELECT review_id,
       coalesce(list_filter(tokens, lambda t: t.tag IN ('CC','CD','DT','JJ','JJR','JJS','MD','NN',
                'RB','RBR','RBS','VB','VBD','VBG','VBN','VBP','VBZ')), []) AS kept
FROM tagged_reviews
"""

# Reference SQL for the lower-cased allow-listed words of every rated tagged review.
POS_UNIGRAMS_SQL = """
SELECT review_id, CAST(stars > 3 AS INTEGER) AS label,
       coalesce(list_transform(list_filter(tokens, lambda t: t.tag IN ('CC','CD','DT','JJ','JJR','JJS','MD','NN',
                'RB','RBR','RBS','VB','VBD','VBG','VBN','VBP','VBZ')), lambda t: lower(t.token)), []) AS terms
FROM tagged_reviews WHERE stars IS NOT NULL
"""

# Reference SQL for the words plus RB+VB / RB+JJ phrases of every rated tagged review.
POS_BIGRAMS_SQL = """
WITH k AS (
  SELECT review_id, CAST(stars > 3 AS INTEGER) AS label,
         coalesce(list_filter(tokens, lambda t: t.tag IN ('CC','CD','DT','JJ','JJR','JJS','MD','NN',
                  'RB','RBR','RBS','VB','VBD','VBG','VBN','VBP','VBZ')), []) AS kept
  FROM tagged_reviews WHERE stars IS NOT NULL
)
SELECT review_id, label,
       flatten(list_transform(generate_series(1, len(kept)), lambda i:
         CASE WHEN i > 1 AND kept[i - 1].tag = 'RB' AND kept[i].tag IN ('VB', 'JJ')
              THEN [lower(kept[i].token), lower(kept[i - 1].token) || ' ' || lower(kept[i].token)]
              ELSE [lower(kept[i].token)] END)) AS terms
FROM k
"""


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every tagged review with its allow-listed tokens (empty when there are none or no tokens)."""
    tagged = table(spark, tables_dir, "tagged_reviews").select("review_id", "stars", "tokens")
    empty = F.array().cast("array<struct<token:string,tag:string>>")
    return tagged.select("review_id", "stars", F.coalesce(terms.kept_tokens(F.col("tokens")), empty).alias("kept"))


def pos_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per tagged review, only the tokens whose tag is on the analysis allow-list, in order."""
    return _kept(spark, tables_dir).select("review_id", "kept")


def pos_unigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per rated tagged review, its sentiment label and lower-cased allow-listed words."""
    kept = _kept(spark, tables_dir).where(F.col("stars").isNotNull())
    return kept.select("review_id", sentiment_label(F.col("stars")).alias("label"),
                       F.transform("kept", lambda t: F.lower(t["token"])).alias("terms"))


def pos_bigrams(spark: SparkSession, tables_dir: str) -> DataFrame:
    """As pos_unigrams, with 'adverb verb' and 'adverb adjective' phrases after their second word."""
    kept = _kept(spark, tables_dir).where(F.col("stars").isNotNull())
    return kept.select("review_id", sentiment_label(F.col("stars")).alias("label"),
                       terms.tagged_terms(F.col("kept")).alias("terms"))
