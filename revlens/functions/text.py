"""Text column expressions.

Each function maps Column -> Column with built-in Spark functions only, so
the work stays in the JVM and needs no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Maximal runs of ASCII letters in lower-cased text.
ASCII_WORD = "[a-z]+"

# Word and punctuation tokens: runs of Unicode letters and digits, and each
# other single character that is not a blank, tab, CR or LF. A run ending in
# n/N directly before an apostrophe and a closing t/T splits off "n't"
# ("wasn't" -> was, n't).
TOKEN_PATTERN = (
    r"[\p{L}\p{N}]+?(?=[nN]'[tT](?![\p{L}\p{N}]))"
    r"|[nN]'[tT](?![\p{L}\p{N}])"
    r"|[\p{L}\p{N}]+"
    r"|[^\p{L}\p{N} \t\r\n]"
)

# Raw-text clause boundaries.
CLAUSE_BREAK = "[,.]"


def clean_text(text: Column) -> Column:
    """Lower-case, then replace every character other than a-z by one blank."""
    return F.regexp_replace(F.lower(text), "[^a-z]", " ")


def alpha_words(text: Column) -> Column:
    """The maximal a-z runs of the lower-cased text, in order; null stays null."""
    return F.regexp_extract_all(F.lower(text), F.lit(ASCII_WORD), 0)


def adjacent_pairs(words: Column) -> Column:
    """'w1 w2' for every adjacent pair of an array of words, in order.

    The array without its last word is zipped with the array without its
    first, so the work is linear in the number of words.
    """
    n = F.greatest(F.size(words) - 1, F.lit(0))
    pairs = F.zip_with(F.slice(words, 1, n), F.slice(words, 2, n),
                       lambda a, b: F.concat(a, F.lit(" "), b))
    return F.filter(pairs, lambda p: p.isNotNull())


def words_and_pairs(words: Column) -> Column:
    """Words followed by their adjacent pairs."""
    return F.concat(words, adjacent_pairs(words))


def spaced_words(words: Column) -> Column:
    """Each word followed by one blank, concatenated: the string substring features search."""
    return F.concat(F.array_join(words, " "), F.when(F.size(words) > 0, F.lit(" ")).otherwise(F.lit("")))


def word_tokens(text: Column) -> Column:
    """Ordered word and punctuation tokens with case kept (TOKEN_PATTERN)."""
    return F.regexp_extract_all(text, F.lit(TOKEN_PATTERN), 0)


def has_ascii_letter(text: Column) -> Column:
    return text.rlike("[A-Za-z]")


def count_occurrences(haystack: Column, needle: Column) -> Column:
    """Non-overlapping occurrences of `needle` in `haystack`, scanning left to right."""
    removed = F.length(haystack) - F.length(F.replace(haystack, needle, F.lit("")))
    return (removed / F.length(needle)).cast("int")
