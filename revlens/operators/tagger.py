"""Part-of-speech tagging on Spark: the word-list tagger and a learned tagger.

Token tables have one row per token, with a row key and its position. Steps that
need whole reviews tag the tokens inside their row instead.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from revlens.functions.tags import rule_tag
from revlens.functions.text import word_tokens
from revlens.operators.lookup import small_side, with_lookup


def token_table(rows: DataFrame, keys: Sequence[str], text: str = "text") -> DataFrame:
    """(keys..., pos, token) for every token of every row with non-null text."""
    return rows.where(F.col(text).isNotNull()).select(
        *keys, F.posexplode(word_tokens(F.col(text))).alias("pos", "token"))


def lexicon_tags(tokens: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Add tag: the word list's tag of the lower-cased token, else the digit, punctuation and suffix rules."""
    lex = small_side(lexicon.select(F.col("word").alias("_lower"), F.col("tag").alias("_lex_tag")))
    joined = tokens.withColumn("_lower", F.lower("token")).join(lex, "_lower", "left")
    return joined.withColumn("tag", rule_tag(F.col("_lower"), F.col("_lex_tag"))).drop("_lower", "_lex_tag")


def with_tagged_tokens(rows: DataFrame, lexicon: DataFrame, text: str = "text") -> DataFrame:
    """Replace `text` by tokens: its ordered array<struct<token, tag>>, tagged with the word list."""
    words = rows.withColumn("_tokens", word_tokens(F.col(text))).drop(text)
    words = words.withColumn("_lower", F.transform("_tokens", F.lower))
    found = with_lookup(words, "_lower", lexicon.select("word", "tag"), "_tags")
    tags = F.zip_with("_lower", "_tags", rule_tag)
    pairs = F.zip_with("_tokens", tags, lambda token, tag: F.struct(token.alias("token"), tag.alias("tag")))
    return found.withColumn("tokens", pairs).drop("_tokens", "_lower", "_tags")


def tag_agreement(tagged_reviews: DataFrame, lexicon: DataFrame) -> DataFrame:
    """Per reference tag: tokens, tokens the word-list tagger tags the same, and their share."""
    tokens = tagged_reviews.select(F.explode("tokens").alias("t")).select(
        F.col("t.token").alias("token"), F.col("t.tag").alias("ref"))
    own = lexicon_tags(tokens, lexicon)
    return (own.groupBy(F.col("ref").alias("tag"))
            .agg(F.count(F.lit(1)).alias("tokens"), F.count_if(F.col("tag") == F.col("ref")).alias("agree"))
            .withColumn("share", F.col("agree") / F.col("tokens")))


# ---------------------------------------------------------------- learned tagger

def _context(tagged_reviews: DataFrame) -> DataFrame:
    """(review_id, pos, token, tag, word, prev, suffix) for every token of every row."""
    exploded = tagged_reviews.select("review_id", "tokens", F.posexplode("tokens").alias("pos", "t"))
    prev = F.when(F.col("pos") > 0, F.lower(F.get(F.col("tokens"), F.col("pos") - 1)["token"])).otherwise(F.lit("<s>"))
    return exploded.select(
        "review_id", F.col("pos").cast("int").alias("pos"), F.col("t.token").alias("token"), F.col("t.tag").alias("tag"),
        F.lower("t.token").alias("word"), prev.alias("prev"),
        F.substring(F.lower("t.token"), -3, 3).alias("suffix"))


def _majority(ctx: DataFrame, keys: Sequence[str], min_count: int = 1) -> DataFrame:
    """Most frequent tag per key (ties by tag), with its support."""
    counts = ctx.groupBy(*keys, "tag").agg(F.count(F.lit(1)).alias("cnt"))
    w = Window.partitionBy(*keys).orderBy(F.col("cnt").desc(), F.col("tag").asc())
    best = counts.withColumn("_r", F.row_number().over(w)).where((F.col("_r") == 1) & (F.col("cnt") >= min_count))
    return best.select(*keys, "tag", "cnt")


def learn_tagger(training: DataFrame) -> dict[str, DataFrame]:
    """Backoff tables learned from tagged training reviews: (prev, word), word and 3-letter suffix."""
    ctx = _context(training)
    return {
        "pair": _majority(ctx, ["prev", "word"], min_count=2),
        "word": _majority(ctx, ["word"]),
        "suffix": _majority(ctx, ["suffix"], min_count=2),
    }


def apply_tagger(tables: dict[str, DataFrame], reviews: DataFrame) -> DataFrame:
    """(review_id, pos, token, tag) predicted from token text and the previous token only."""
    ctx = _context(reviews.select("review_id", "tokens")).drop("tag")
    pair = small_side(tables["pair"].select("prev", "word", F.col("tag").alias("_pair_tag")))
    word = small_side(tables["word"].select("word", F.col("tag").alias("_word_tag")))
    suffix = small_side(tables["suffix"].select("suffix", F.col("tag").alias("_suffix_tag")))
    joined = ctx.join(pair, ["prev", "word"], "left").join(word, "word", "left").join(suffix, "suffix", "left")
    tag = F.coalesce("_pair_tag", "_word_tag", "_suffix_tag", rule_tag(F.col("word"), F.lit(None).cast("string")))
    return joined.select("review_id", "pos", "token", tag.alias("tag"))
