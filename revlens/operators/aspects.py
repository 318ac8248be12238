"""Aspect mining: clause scores, noun mentions and per-business keywords."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import settings
from revlens.functions.text import adjacent_pairs
from revlens.operators.lookup import small_side, with_summed_weights
from revlens.operators.topk import top_k_per_group

SEPARATOR = "^[.,]+$"


def token_clauses(df: DataFrame, tokens: str = "tokens") -> DataFrame:
    """One row per clause of a token array: (..., clause_pos, clause_tokens).

    Clauses are cut at tokens made only of '.' and ','; pieces are numbered
    from 0 with empty ones counted, and pieces without an ASCII letter are
    dropped. The separator positions are found once, and each clause is a
    slice between two of them, so the work is linear in the review length.
    """
    toks = F.col(tokens)
    sep = F.filter(F.transform(toks, lambda t, i: F.when(t["token"].rlike(SEPARATOR), i)), lambda i: i.isNotNull())
    staged = df.withColumn("_sep", sep).withColumn("_n", F.size(toks)).withColumn("_m", F.size("_sep"))

    def clause(j: Column) -> Column:
        start = F.when(j == 0, F.lit(-1)).otherwise(F.get(F.col("_sep"), j - 1))
        end = F.when(j == F.col("_m"), F.col("_n")).otherwise(F.get(F.col("_sep"), j))
        length = F.greatest(end - start - 1, F.lit(0))
        piece = F.when(length > 0, F.slice(toks, start + 2, length)).otherwise(F.slice(toks, 1, 0))
        return F.struct(j.alias("clause_pos"), piece.alias("clause_tokens"))

    clauses = F.transform(F.sequence(F.lit(0), F.col("_m")), clause)
    lettered = F.filter(clauses, lambda c: F.exists(c["clause_tokens"], lambda t: t["token"].rlike("[A-Za-z]")))
    rest = [c for c in df.columns if c != tokens]
    return (staged.select(*rest, F.explode(lettered).alias("_c"))
            .select(*rest, F.col("_c.clause_pos").cast("int").alias("clause_pos"),
                    F.col("_c.clause_tokens").alias("clause_tokens")))


def with_clause_terms(clauses: DataFrame, keep_case: bool = False) -> DataFrame:
    """Add terms (kept words, then every adjacent pair) and nouns of each clause."""
    def norm(c: Column) -> Column:
        return c if keep_case else F.lower(c)

    kept = F.filter("clause_tokens", lambda t: t["tag"].isin(*settings.KEPT_TAGS))
    nouns = F.transform(F.filter("clause_tokens", lambda t: t["tag"].isin(*settings.NOUN_TAGS)),
                        lambda t: norm(t["token"]))
    return (clauses.withColumn("_words", F.transform(kept, lambda t: norm(t["token"])))
            .withColumn("terms", F.concat(F.col("_words"), adjacent_pairs(F.col("_words"))))
            .withColumn("nouns", nouns)
            .drop("_words", "clause_tokens"))


def score_clauses(clauses: DataFrame, model: DataFrame) -> DataFrame:
    """Replace a clause's terms by score, the sum of their model weights: repeats counted, 0 if none."""
    return with_summed_weights(clauses, "terms", model, "score")


def clause_term_weights(clauses: DataFrame, model: DataFrame) -> DataFrame:
    """One row per clause-term occurrence found in the model, with its weight."""
    return (clauses.select("review_id", "clause_pos", F.explode("terms").alias("term"))
            .join(small_side(model.select("term", "weight")), "term")
            .select("review_id", "clause_pos", "term", "weight"))


def noun_mentions(scored: DataFrame) -> DataFrame:
    """One row per noun occurrence in a clause, carrying the clause score."""
    return scored.select("review_id", "business_id", F.explode("nouns").alias("noun"), "score")


def aspect_scores(mentions: DataFrame) -> DataFrame:
    """Sum (not mean) of clause scores per (business_id, noun); a partial aggregate."""
    return mentions.groupBy("business_id", "noun").agg(F.sum("score").alias("score"))


def strong_aspects(scores: DataFrame, threshold: float = settings.ASPECT_THRESHOLD) -> DataFrame:
    """Aspects whose summed score lies strictly beyond +-threshold."""
    return scores.where(F.abs("score") > threshold)


def aspect_lists(strong: DataFrame) -> DataFrame:
    """Each business's strong (score, noun) pairs by score then noun, with their number."""
    return (strong.groupBy("business_id")
            .agg(F.sort_array(F.collect_list(F.struct("score", "noun"))).alias("nouns"))
            .select("business_id", F.size("nouns").alias("n"), "nouns"))


def keyword_sides(strong: DataFrame, per_side: int = settings.KEYWORDS_PER_SIDE, compat: bool = False) -> DataFrame:
    """Per business, the lowest and highest scoring nouns: (business_id, side, pos, noun, score).

    Nouns are ordered by score ascending, ties by noun. With at most
    2 * per_side nouns both sides hold the whole list; otherwise lowest is
    the first per_side and highest the last per_side (compat: the last
    per_side but the top noun). Only each business's top and bottom
    per_side nouns and its noun count are computed, so no business's whole
    noun list is gathered in one task.
    """
    asc = [F.col("score").asc(), F.col("noun").asc()]
    desc = [F.col("score").desc(), F.col("noun").desc()]
    low = top_k_per_group(strong, ["business_id"], asc, per_side, "asc_rank", shard_by=["noun"])
    high = top_k_per_group(strong, ["business_id"], desc, per_side, "desc_rank", shard_by=["noun"])
    counts = strong.groupBy("business_id").agg(F.count(F.lit(1)).alias("cnt"))
    both = (low.select("business_id", "noun", F.col("score").alias("_low_score"), "asc_rank")
            .join(high.select("business_id", "noun", F.col("score").alias("_high_score"), "desc_rank"),
                  ["business_id", "noun"], "full")
            .withColumn("score", F.coalesce("_low_score", "_high_score"))
            .join(counts, "business_id"))
    asc_rank = F.coalesce(F.col("asc_rank"), F.col("cnt") + 1 - F.col("desc_rank"))
    both = both.withColumn("asc_pos", asc_rank)
    small = F.col("cnt") <= 2 * per_side
    lowest = both.where(small | F.col("asc_rank").isNotNull()).select(
        "business_id", F.lit("lowest").alias("side"), F.col("asc_pos").alias("pos"), "noun", "score")
    top_cut = F.col("desc_rank") >= (2 if compat else 1)
    highest = both.where(small | (F.col("desc_rank").isNotNull() & top_cut)).select(
        "business_id", F.lit("highest").alias("side"),
        F.when(small, F.col("asc_pos")).otherwise(F.lit(per_side + 1) - F.col("desc_rank")).alias("pos"),
        "noun", "score")
    return lowest.unionByName(highest).select("business_id", "side", F.col("pos").cast("int"), "noun", "score")


def keyword_records(sides: DataFrame) -> DataFrame:
    """One record per business: lowest and highest as (score, noun) arrays in pos order.

    Each side has at most 2 * per_side entries, so gathering them is bounded.
    """
    entry = F.struct(F.col("pos"), F.struct("score", "noun").alias("e"))
    grouped = sides.groupBy("business_id").agg(
        F.sort_array(F.collect_list(F.when(F.col("side") == "lowest", entry))).alias("lo"),
        F.sort_array(F.collect_list(F.when(F.col("side") == "highest", entry))).alias("hi"))
    return grouped.select("business_id",
                          F.transform("lo", lambda x: x["e"]).alias("lowest"),
                          F.transform("hi", lambda x: x["e"]).alias("highest"))


def report_json(records: DataFrame) -> DataFrame:
    """(business_id, report): one JSON object per business with its two noun lists."""
    def flip(side: Column) -> Column:
        return F.transform(side, lambda e: F.struct(e["noun"].alias("noun"), e["score"].alias("score")))

    return records.select("business_id", F.to_json(F.struct(
        "business_id", flip(F.col("lowest")).alias("lowest"), flip(F.col("highest")).alias("highest"))).alias("report"))


def cloud_weights(sides: DataFrame) -> DataFrame:
    """Per business keyword noun: polarity (sign of score) and |score| / the business's largest |score|."""
    nouns = sides.select("business_id", "noun", "score").distinct()
    w = Window.partitionBy("business_id")
    return nouns.select("business_id", "noun", F.signum("score").cast("int").alias("polarity"),
                        (F.abs("score") / F.max(F.abs("score")).over(w)).alias("weight"))


def word_text(sides: DataFrame) -> DataFrame:
    """Per business, the word-frequency text a word-cloud renderer reads.

    One line per keyword noun, 'noun<TAB>weight', with weight = round(|score|)
    at least 1, strongest first.
    """
    nouns = sides.select("business_id", "noun", "score").distinct()
    line = F.struct(F.abs("score").alias("a"), F.col("noun").alias("noun"),
                    F.concat(F.col("noun"), F.lit("\t"),
                             F.greatest(F.round(F.abs("score")), F.lit(1.0)).cast("long").cast("string")).alias("line"))
    grouped = nouns.groupBy("business_id").agg(F.sort_array(F.collect_list(line), asc=False).alias("lines"))
    return grouped.select("business_id", F.array_join(F.transform("lines", lambda x: x["line"]), "\n").alias("word_text"))
