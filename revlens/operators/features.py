"""Feature encodings of term bags against a vocabulary."""

from __future__ import annotations

from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from revlens.functions.text import spaced_words
from revlens.operators.lookup import with_lookup


class EmptyVocabularyError(ValueError):
    """The vocabulary has no terms, so no model can be trained."""


def check_vocabulary(vocabulary: DataFrame) -> int:
    """Number of vocabulary terms; fails clearly when there are none."""
    size = vocabulary.count()
    if size == 0:
        raise EmptyVocabularyError("the vocabulary is empty: both labels' frequent terms coincide")
    return size


def presence_features(bags: DataFrame, vocabulary: DataFrame, terms: str = "terms") -> DataFrame:
    """Replace `terms` by feature_idx: the distinct vocabulary indices present, ascending.

    Rows with no vocabulary term get an empty array.
    """
    found = with_lookup(bags, terms, vocabulary.select("term", "idx"), "_idx")
    present = F.array_sort(F.array_distinct(F.array_compact("_idx"))).cast("array<int>")
    return found.withColumn("feature_idx", F.coalesce(present, F.array().cast("array<int>"))).drop("_idx", terms)


def count_features(df: DataFrame, vocabulary: DataFrame, words: str = "words") -> DataFrame:
    """features = (idx, n) for vocabulary terms with n > 0 non-overlapping occurrences, by idx.

    Terms are searched for as substrings of the spaced word string, all in one pass over
    it, so the work grows with the text and not with the vocabulary. The vocabulary is
    as long as the weight vector that its model keeps in one piece.
    """
    terms = {row["idx"]: row["term"] for row in vocabulary.select("term", "idx").collect()}
    # Terms that end as they begin, such as 'dad', can overlap themselves.
    overlapping = [idx for idx, t in terms.items() if any(t.startswith(t[i:]) for i in range(1, len(t)))]
    size = max(terms, default=0) + 1

    def count(texts: pa.Array) -> pa.Array:
        automaton = ahocorasick.Automaton()
        for idx, term in terms.items():
            automaton.add_word(term, idx)
        automaton.make_automaton()
        texts = [text or "" for text in texts.to_pylist()]
        found = [[idx for _, idx in automaton.iter(text)] if terms else [] for text in texts]
        rows = np.repeat(np.arange(len(texts)), [len(hits) for hits in found])
        hits = np.fromiter(chain.from_iterable(found), np.int64, len(rows))
        places, n = np.unique(rows * size + hits, return_counts=True)
        rows, idx = np.divmod(places, size)
        for i in np.flatnonzero(np.isin(idx, overlapping) & (n > 1)):
            n[i] = texts[rows[i]].count(terms[idx[i]])
        offsets = np.searchsorted(rows, np.arange(len(texts) + 1))
        entries = pa.StructArray.from_arrays([pa.array(idx, pa.int32()), pa.array(n, pa.int32())], ["idx", "n"])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), entries)

    counted = F.arrow_udf(count, "array<struct<idx:int,n:int>>")
    return df.withColumn("features", counted(spaced_words(F.col(words))))


def substring_features(df: DataFrame, vocabulary: DataFrame, words: str = "words") -> DataFrame:
    """feature_idx = ascending idx of vocabulary terms found as substrings of the spaced word string."""
    counted = count_features(df, vocabulary, words)
    return counted.withColumn("feature_idx", F.transform("features", lambda e: e["idx"])).drop("features")
