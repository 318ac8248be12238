"""Term bags, term counts and the contrast between positive and negative terms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens import settings
from revlens.functions.text import alpha_words
from revlens.operators.topk import top_k_per_group


def kept_tokens(tokens: Column, tags: Sequence[str] = settings.KEPT_TAGS) -> Column:
    """Tokens whose tag is on the allow-list, in order, case kept."""
    return F.filter(tokens, lambda t: t["tag"].isin(*tags))


def tagged_unigrams(tokens: Column, tags: Sequence[str] = settings.KEPT_TAGS) -> Column:
    """Lower-cased allow-listed tokens, in order."""
    return F.transform(kept_tokens(tokens, tags), lambda t: F.lower(t["token"]))


def tagged_terms(kept: Column, pairs: Sequence[tuple[str, str]] = settings.BIGRAM_TAG_PAIRS) -> Column:
    """Allow-listed words plus adverb phrases, from a column of kept tokens.

    After each kept token whose previous kept token forms an allowed tag pair
    with it, the phrase 'prev cur' follows the word. Dropped tokens are
    skipped when looking back, so phrases may cross sentence ends. Each token
    is zipped with a copy of the array shifted by one, so every row builds
    its arrays once instead of indexing into them per element.
    """
    previous = F.slice(F.concat(F.array(F.lit(None)), kept), 1, F.size(kept))

    def expand(t: Column, prev: Column) -> Column:
        word = F.lower(t["token"])
        pair_ok = F.lit(False)
        for a, b in pairs:
            pair_ok = pair_ok | ((prev["tag"] == a) & (t["tag"] == b))
        phrase = F.concat(F.lower(prev["token"]), F.lit(" "), word)
        return F.when(prev.isNotNull() & pair_ok, F.array(word, phrase)).otherwise(F.array(word))

    return F.flatten(F.zip_with(kept, previous, expand))


def with_tagged_terms(df: DataFrame, tokens: str = "tokens", out: str = "terms") -> DataFrame:
    """Add `out` = allow-listed words and adverb phrases of the `tokens` array."""
    return (df.withColumn("_kept", kept_tokens(F.col(tokens)))
            .withColumn(out, tagged_terms(F.col("_kept"))).drop("_kept"))


def plain_bags(labelled_reviews: DataFrame) -> DataFrame:
    """(review_id, label, terms) with terms = lower-case a-z runs of the text."""
    return labelled_reviews.select("review_id", "label", alpha_words(F.col("text")).alias("terms"))


def tagged_bags(labelled_tagged: DataFrame) -> DataFrame:
    """(review_id, label, terms) with allow-listed words and adverb phrases."""
    return with_tagged_terms(labelled_tagged.select("review_id", "label", "tokens")).select("review_id", "label", "terms")


def term_counts(bags: DataFrame, keys: Sequence[str] = ("label",)) -> DataFrame:
    """Occurrences (not documents) of each term per key.

    explode is narrow and the count is a partial aggregate, so each task
    ships one row per distinct (key, term) it saw, however hot a term is.
    """
    # Of a plain column Spark would first ask whether it is empty, and build the terms of each row twice for that.
    each = F.transform("terms", lambda term: term)
    return (
        bags.select(*keys, F.explode(each).alias("term"))
        .groupBy(*keys, "term")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def _size_class(n: Column) -> Column:
    """Counts in steps of about 4%: a thousand classes at most, however large the counts."""
    return F.floor(16 * F.log2(n)).cast("int")


def frequent_terms(counts: DataFrame, k: int) -> DataFrame:
    """`counts` without terms that are too rare to be among the k most frequent ones of their label.

    Terms are counted per label and size class first. Whole classes are kept from the top until they hold k
    terms, so none of the k is lost, ties included, and the rest stays where it was counted.
    """
    sizes = counts.groupBy("label", _size_class(F.col("n")).alias("size")).agg(F.count("*").alias("terms"))
    larger = Window.partitionBy("label").orderBy(F.col("size").desc()).rowsBetween(Window.unboundedPreceding, -1)
    needed = sizes.withColumn("above", F.coalesce(F.sum("terms").over(larger), F.lit(0))).where(F.col("above") < k)
    # One row for each label.
    lowest = needed.groupBy(F.col("label").alias("_label")).agg(F.min("size").alias("_lowest"))
    enough = F.col("label").eqNullSafe(F.col("_label")) & (_size_class(F.col("n")) >= F.col("_lowest"))
    return counts.join(F.broadcast(lowest), enough, "left_semi")


def top_terms(counts: DataFrame, k: int = settings.TOP_TERMS, keys: Sequence[str] = ("label",)) -> DataFrame:
    """The k most frequent terms per key, ties by term in code point order; rank is 1-based."""
    if tuple(keys) == ("label",):
        counts = frequent_terms(counts, k)
    ranked = top_k_per_group(counts, keys, [F.col("n").desc(), F.col("term").asc()], k, shard_by=["term"])
    return ranked.select(*keys, F.col("rank").cast("int").alias("rank"), "term", "n")


def exclusive_terms(top: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Rows of one label's list whose term is absent from the other label's list.

    Both sides are top-k lists, so their size is bounded by k per key.
    """
    other = top.select(*keys, F.col("label").alias("o_label"), F.col("term").alias("o_term")).alias("other")
    cond = [F.col(f"mine.{c}") == F.col(f"other.{c}") for c in keys]
    cond += [F.col("mine.term") == F.col("other.o_term"), F.col("mine.label") != F.col("other.o_label")]
    return top.alias("mine").join(other, cond, "left_anti")


def distinctive_terms(top: DataFrame, count: int = settings.DISTINCTIVE_TERMS, keys: Sequence[str] = ()) -> DataFrame:
    """The first `count` exclusive terms per label, renumbered 1..count by their rank."""
    survivors = exclusive_terms(top, keys)
    w = Window.partitionBy(*keys, "label").orderBy("rank")
    return (
        survivors.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= count)
        .select(*keys, "label", F.col("rank").cast("int").alias("rank"), "term", "n")
    )


def exclusive_vocabulary(distinctive: DataFrame, top: DataFrame) -> DataFrame:
    """Vocabulary from distinctive terms: label 1 first, each label by rank; idx 0-based.

    occurrences = the term's n summed over both labels' top lists (absent = 0).
    """
    occ = top.groupBy("term").agg(F.sum("n").alias("occurrences"))
    w = Window.orderBy(F.col("label").desc(), F.col("rank").asc())
    return (
        distinctive.select("label", "rank", "term")
        .join(occ, "term", "left")
        .select((F.row_number().over(w) - 1).cast("int").alias("idx"), "term",
                F.coalesce(F.col("occurrences"), F.lit(0)).cast("bigint").alias("occurrences"))
    )


def union_vocabulary(top: DataFrame) -> DataFrame:
    """Distinct terms of both labels' top lists, idx by term ascending; occurrences summed."""
    w = Window.orderBy("term")
    return (
        top.groupBy("term").agg(F.sum("n").cast("bigint").alias("occurrences"))
        .select((F.row_number().over(w) - 1).cast("int").alias("idx"), "term", "occurrences")
    )
