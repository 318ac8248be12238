"""Quality rules: repetition and length, then divergence from language references."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.store import stored
from revlens.operators.lookup import small_side

WHITESPACE_WORD = r"[^\x20\x09-\x0D]+"
NOT_SYMBOL = "[^#*$%&|<>]"
# The histogram counts upper-case letters, digits, punctuation, symbols, white space and the rest,
# which is mostly lower-case letters. These are the complements of its first three classes.
NOT_IN_CLASS = (r"\P{Lu}", r"\P{Nd}", r"[^.,;:!?'\"()\-]")
REPEAT_WINDOW = 8
MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
COMMON_WORDS = 50
# Texts below these sizes are too short for their histograms to mean anything.
MIN_JUDGED_CHARS = 200
MIN_JUDGED_WORDS = 50
MAX_CHARACTER_DISTANCE = 0.28
MAX_WORD_DISTANCE = 0.50


def _words(text: Column) -> Column:
    return F.coalesce(F.regexp_extract_all(text, F.lit(WHITESPACE_WORD), F.lit(0)), F.array().cast("array<string>"))


def _pairwise(hashes: Column, step: int) -> Column:
    """Hash of each entry with the one `step` places later; entries without one are dropped."""
    later = F.slice(hashes, F.lit(1 + step), F.greatest(F.size(hashes) - step, F.lit(0)))
    first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - step, F.lit(0)))
    return F.zip_with(first, later, lambda a, b: F.xxhash64(a, b))


def _neighbours(order: Column) -> Column:
    """Positions whose hash equals that of the entry before or after, from (hash, position) pairs sorted by hash."""
    edge = F.array(F.struct(F.lit(None).cast("bigint").alias("h"), F.lit(-1).alias("i")))
    equal = F.zip_with(order, F.concat(edge, order), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"])))
    return F.sort_array(F.array_distinct(F.flatten(F.array_compact(equal))))


def _covered(at: Column) -> Column:
    """Words covered by windows that start at the sorted positions: up to the next start, 8 at most."""
    spans = F.zip_with(at, F.slice(at, F.lit(2), F.greatest(F.size(at), F.lit(1))),
                       lambda a, b: F.least(F.coalesce(b - a, F.lit(REPEAT_WINDOW)), F.lit(REPEAT_WINDOW)))
    return F.aggregate(spans, F.lit(0), lambda total, n: total + n)


def _count(characters: str) -> Column:
    """Characters of `text` outside the negated class `characters`."""
    return F.length(F.regexp_replace("text", F.lit(f"{characters}+"), F.lit("")))


def base_measures(docs: DataFrame) -> DataFrame:
    """Counts of words, symbols, repeated lines and repeated words, and the character histogram."""
    rows = docs.select("doc_id", "lang", F.coalesce("text", F.lit("")).alias("text"), _words(F.col("text")).alias("words"))
    rows = rows.withColumn("h", F.transform("words", lambda w: F.xxhash64(w)))
    for step in (1, 2, 4):
        rows = rows.withColumn("h", _pairwise(F.col("h"), step))
    # Each step is a projection of its own, so that Spark evaluates it once per row.
    pairs = F.transform("h", lambda h, i: F.struct(h.alias("h"), i.alias("i")))
    rows = rows.withColumn("order", F.when(F.size(F.array_distinct("h")) < F.size("h"), F.sort_array(pairs)))
    rows = rows.withColumn("at", _neighbours(F.col("order")))
    lines = F.filter(F.split("text", "\n"), lambda line: line.rlike(WHITESPACE_WORD))
    rows = rows.select(
        "doc_id", "lang", F.size("words").cast("bigint").alias("n_words"),
        F.length(F.array_join("words", "")).cast("bigint").alias("word_chars"), F.length("text").alias("chars"),
        _count(NOT_SYMBOL).cast("bigint").alias("n_symbols"), lines.alias("lines"),
        F.coalesce(_covered(F.col("at")), F.lit(0)).cast("bigint").alias("n_repeat_words"),
        *[_count(c).alias(f"class{i}") for i, c in enumerate(NOT_IN_CLASS)])
    counts = [*[F.col(f"class{i}") for i in range(len(NOT_IN_CLASS))], F.col("n_symbols"), F.col("chars") - F.col("word_chars")]
    return rows.select(
        "doc_id", "lang", "n_words", "word_chars", "n_symbols", "n_repeat_words", "chars",
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint").alias("n_dup_lines"),
        F.array(*[c.cast("double") for c in counts]).alias("classes"))


def _plogp(p: Column, q: Column) -> Column:
    """p * log2(2p / (p + q)), 0 where p is 0."""
    return F.when(p > 0, p * F.log2(2 * p / (p + q))).otherwise(0.0)


def divergence(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance, 0 to 1, of two arrays that each sum to 1."""
    parts = F.zip_with(p, q, lambda a, b: (_plogp(a, b) + _plogp(b, a)) / 2)
    return F.sqrt(F.greatest(F.aggregate(parts, F.lit(0.0), lambda total, x: total + x), F.lit(0.0)))


def _shares(classes: Column, chars: Column) -> Column:
    known = F.aggregate(classes, F.lit(0.0), lambda total, x: total + x)
    return F.transform(F.concat(classes, F.array(F.greatest(chars - known, F.lit(0.0)))), lambda x: x / F.greatest(chars, F.lit(1)))


def common_words(docs: DataFrame, top: int = COMMON_WORDS) -> DataFrame:
    """(lang, word, share): the most frequent words of each language and their share of its words."""
    words = docs.where("lang is not null").select("lang", F.explode(_words(F.col("text"))).alias("word"))
    counts = stored(words.groupBy("lang", "word").agg(F.count("*").alias("n")), "word-counts")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    ranked = counts.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("n"), "word")))
    return ranked.where(F.col("rank") <= top).join(small_side(totals), "lang").select(
        "lang", "word", (F.col("n") / F.col("total")).alias("share"))


def word_distances(docs: DataFrame, reference: DataFrame) -> DataFrame:
    """(doc_id, language, word_distance): each document's nearest language by its common words.

    The histogram has a class per common word and one for all other words.
    Documents without any common word have no row; rows that share a doc_id are
    compared by their joint words.
    """
    words = docs.select("doc_id", _words(F.col("text")).alias("words"))
    # The empty word, one per row, carries the number of words.
    words = words.select("doc_id", F.size("words").alias("size"), F.explode(F.concat("words", F.array(F.lit("")))).alias("word"))
    kept = reference.select("word").union(docs.sparkSession.range(1).select(F.lit("").alias("word"))).distinct()
    counts = words.join(small_side(kept), "word", "left_semi").groupBy("doc_id", "word").agg(
        F.count("*").alias("n"), F.sum("size").alias("total"))
    total = F.max(F.when(F.col("word") == "", F.col("total"))).over(Window.partitionBy("doc_id"))
    counts = counts.withColumn("p", F.col("n") / total).join(small_side(reference), "word")
    q = F.col("share")
    sums = counts.groupBy("doc_id", "lang").agg(
        F.sum("p").alias("p"), F.sum("share").alias("q"), F.sum((_plogp(F.col("p"), q) + _plogp(q, F.col("p"))) / 2).alias("both"))
    whole = small_side(reference.groupBy("lang").agg(F.sum("share").alias("all")))
    other_p, other_q = F.greatest(1 - F.col("p"), F.lit(0.0)), F.greatest(1 - F.col("all"), F.lit(0.0))
    distance = F.col("both") + (F.col("all") - F.col("q")) / 2 + (_plogp(other_p, other_q) + _plogp(other_q, other_p)) / 2
    nearest = F.min(F.struct(F.sqrt(F.greatest(distance, F.lit(0.0))).alias("distance"), "lang"))
    return sums.join(whole, "lang").groupBy("doc_id").agg(nearest.alias("nearest")).select(
        "doc_id", F.col("nearest.lang").alias("language"), F.col("nearest.distance").alias("word_distance"))


def judge(docs: DataFrame) -> DataFrame:
    """Measure every document and keep those that read like text in one of the collection's languages.

    A document fails the base rules with fewer than 20 words, or with more than 30%
    of its words in repeated 8-word windows. The others are compared with references
    learned from all rows with a `lang`: the character classes of its nearest
    language, and that language's common words. A document is dropped when either
    Jensen-Shannon distance is above its bound, but only where it is long enough for
    that histogram. Null texts have no words and fail. Without any reference, the base
    rules decide alone. Returns one row per input row.
    """
    docs = docs.select("doc_id", "text", "lang")
    base = stored(base_measures(docs), "measures")
    base = base.withColumn("shares", _shares(F.col("classes"), F.col("chars")))
    size = len(NOT_IN_CLASS) + 3
    usual = base.where("lang is not null and chars > 0").groupBy(F.col("lang").alias("language")).agg(
        F.array(*[F.avg(F.col("shares")[i]) for i in range(size)]).alias("usual"))
    reference = stored(common_words(docs), "common-words")
    nearest = word_distances(docs, reference)
    rows = base.join(nearest.withColumnRenamed("doc_id", "d"), F.col("doc_id").eqNullSafe(F.col("d")), "left")
    rows = rows.withColumn("language", F.coalesce("language", "lang")).join(small_side(usual), "language", "left")
    rows = rows.withColumn("character_distance", divergence(F.col("shares"), F.col("usual")))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    strange = ((F.col("chars") >= MIN_JUDGED_CHARS) & (F.col("character_distance") > MAX_CHARACTER_DISTANCE)) | (
        (F.col("n_words") >= MIN_JUDGED_WORDS) & (F.coalesce("word_distance", F.lit(1.0)) > MAX_WORD_DISTANCE)
        & F.lit(not reference.isEmpty()))
    return rows.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), (~failed & ~F.coalesce(strange, F.lit(False))).alias("kept"),
        "language", "character_distance", "word_distance")


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality measures and verdict for the whole documents table."""
    return judge(spark.read.parquet(f"{tables_dir}/documents.parquet"))
