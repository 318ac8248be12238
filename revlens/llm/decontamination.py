"""Benchmark passages in training documents, found through a positional inverted index."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.store import stored
from revlens.operators.lookup import small_side

WINDOW_WORDS = 10
# A word is a run of ASCII letters, digits and any non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
# Rows of a lookup side that may be broadcast; beyond it the join is shuffled.
MAX_BROADCAST_ROWS = 1_000_000


def word_array(text: Column) -> Column:
    """The words of a text with A-Z lower-cased; none for null."""
    words = F.regexp_extract_all(F.translate(text, ascii_uppercase, ascii_lowercase), F.lit(WORD), F.lit(0))
    return F.coalesce(words, F.array().cast("array<string>"))


def _term(word: Column) -> Column:
    return F.xxhash64(word)


def phrase_windows(items: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, window, off, term, n): the words of every run of `window_words` words of each item.

    A shorter item with at least one word is a single window. Equal runs share
    the same `window` value.
    """
    words = items.select("item_id", word_array(F.col("text")).alias("words")).where(F.size("words") > 0)
    last = F.greatest(F.size("words") - window_words, F.lit(0))
    runs = words.select("item_id", F.explode(F.transform(
        F.sequence(F.lit(0), last), lambda i: F.slice("words", i + 1, window_words))).alias("run"))
    runs = runs.select("item_id", F.xxhash64("run").alias("window"), F.size("run").alias("n"), "run")
    return runs.select("item_id", "window", "n", F.posexplode("run").alias("off", "word")).select(
        "item_id", "window", "n", "off", _term(F.col("word")).alias("term"))


def positional_index(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Postings (doc_id, pos, term) of the given terms in every document.

    Each document also has one posting of the empty word, whose position is its
    number of words.
    """
    words = docs.select("doc_id", F.posexplode(F.concat(word_array(F.col("text")), F.array(F.lit("")))).alias("pos", "word"))
    postings = words.select("doc_id", "pos", _term(F.col("word")).alias("term"))
    end = docs.sparkSession.range(1).select(_term(F.lit("")).alias("term"))
    return postings.join(small_side(terms.union(end).distinct(), MAX_BROADCAST_ROWS), "term", "left_semi").select(
        "doc_id", "pos", "term")


def _confirmed(expected: DataFrame, postings: DataFrame, slop: int) -> DataFrame:
    """Rows of `expected` whose term stands within `slop` words of position `at` in the same document."""
    width = slop + 1
    blocks = F.sequence(F.floor((F.col("at") - slop) / width), F.floor((F.col("at") + slop) / width))
    left = expected.withColumn("block", F.explode(blocks))
    right = postings.select(F.col("doc_id").alias("d"), F.col("term").alias("t"), "pos", F.floor(F.col("pos") / width).alias("b"))
    same = F.col("doc_id").eqNullSafe(F.col("d")) & (F.col("term") == F.col("t")) & (F.col("block") == F.col("b"))
    return left.join(right, same & (F.abs(F.col("pos") - F.col("at")) <= slop), "left_semi").drop("block")


def phrase_matches(postings: DataFrame, windows: DataFrame, slop: int = 0) -> DataFrame:
    """(doc_id, window, start, n) for every place where all words of a window stand together.

    The posting list of a window's rarest term gives the possible starts. They
    are intersected with the list of its second rarest term, each shifted by the
    term's offset, then with those of all other terms. With `slop` 0 the words must
    follow each other exactly; otherwise each may stand up to `slop` words from
    its place relative to the rarest one.
    """
    counts = postings.groupBy("term").agg(F.count("*").alias("df"))
    terms = windows.select("window", "n", "off", "term").distinct().join(counts, "term")
    by_rarity = Window.partitionBy("window").orderBy("df", "off")
    terms = terms.withColumn("rank", F.row_number().over(by_rarity)).withColumn(
        "known", F.count("*").over(Window.partitionBy("window"))).where("known = n")
    terms = stored(terms.select("window", "n", "off", "term", "rank"), "window-terms")

    rarest = small_side(terms.where("rank = 1"), MAX_BROADCAST_ROWS)
    starts = postings.join(rarest, "term").select("doc_id", "window", "n", (F.col("pos") - F.col("off")).alias("start"))
    starts = starts.where("start >= 0" if slop == 0 else f"start >= -{slop}")

    second = terms.where("rank = 2")
    pairs = starts.where("n > 1").join(small_side(second.select("window", "off", "term"), MAX_BROADCAST_ROWS), "window")
    rare = postings.join(small_side(second.select("term").distinct(), MAX_BROADCAST_ROWS), "term", "left_semi")
    likely = _confirmed(pairs.withColumn("at", F.col("start") + F.col("off")), rare, slop)
    likely = stored(likely.select("doc_id", "window", "n", "start").union(
        starts.where("n = 1").select("doc_id", "window", "n", "start")).distinct(), "likely-matches")

    documents = small_side(likely.select(F.col("doc_id").alias("d")).distinct(), MAX_BROADCAST_ROWS)
    inside = postings.join(documents, F.col("doc_id").eqNullSafe(F.col("d")), "left_semi")
    places = likely.join(small_side(terms.select("window", "off", "term"), MAX_BROADCAST_ROWS), "window")
    places = _confirmed(places.withColumn("at", F.col("start") + F.col("off")), inside, slop)
    found = places.groupBy("doc_id", "window", "start", "n").agg(F.size(F.collect_set("off")).alias("present"))
    return found.where("present = n").select("doc_id", "window", "start", "n")


def contamination(docs: DataFrame, items: DataFrame, window_words: int = WINDOW_WORDS, slop: int = 0) -> DataFrame:
    """Report, per document, how much of it stands in benchmark items.

    A word is hit when it lies inside an occurrence of any run of
    `window_words` consecutive item words. Returns doc_id, n_words, n_hit, n_items
    (items with occurring runs), items_sha256 (of those item ids as sorted strings,
    comma-joined) and contaminated. Null and empty texts have no words and are
    clean; so is every document when `items` is empty. Items with a null id count
    their hits but name no item. Rows that share a doc_id are judged together.
    """
    docs = docs.select("doc_id", "text")
    windows = stored(phrase_windows(items.select("item_id", "text"), window_words), "windows")
    postings = stored(positional_index(docs, windows.select("term")), "postings")
    matches = phrase_matches(postings, windows, slop)

    ids = windows.groupBy("window").agg(F.collect_set(F.col("item_id").cast("string")).alias("ids"))
    matches = matches.join(small_side(ids, MAX_BROADCAST_ROWS), "window")
    hits = matches.groupBy(F.col("doc_id").alias("d")).agg(
        F.collect_set(F.struct("start", "n")).alias("runs"), F.collect_set("ids").alias("ids"))
    covered = F.flatten(F.transform("runs", lambda r: F.sequence(r["start"], r["start"] + r["n"] - 1)))
    hits = hits.select("d", F.size(F.array_distinct(covered)).cast("bigint").alias("n_hit"),
                       F.sort_array(F.array_distinct(F.flatten("ids"))).alias("ids"))

    lengths = postings.where(F.col("term") == _term(F.lit(""))).select("doc_id", F.col("pos").cast("bigint").alias("n_words"))
    joined = lengths.join(hits, F.col("doc_id").eqNullSafe(F.col("d")), "left")
    ids = F.coalesce("ids", F.array().cast("array<string>"))
    return joined.select(
        "doc_id", "n_words", F.coalesce("n_hit", F.lit(0).cast("bigint")).alias("n_hit"),
        F.size(ids).cast("bigint").alias("n_items"), F.sha2(F.array_join(ids, ","), 256).alias("items_sha256"),
        F.coalesce(F.col("n_hit") > 0, F.lit(False)).alias("contaminated"))


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contamination of the whole documents table by the whole benchmark table."""
    return contamination(spark.read.parquet(f"{tables_dir}/documents.parquet"),
                         spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
