"""Remove passages that repeat across documents, found as runs of consecutive sentences."""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.store import stored

# A run has at least so many sentences, and as many more as it takes to reach so many words:
# shorter ones, such as a common opening line, recur rightly or by chance.
RUN_SENTENCES = 2
MIN_RUN_WORDS = 25
# Longer sentences are cut into pieces of so many words, so that one long sentence can be a run.
MAX_PIECE_WORDS = 13
_BOUNDARY = re.compile(r"(?<=[.!?])\s+|\s*\n\s*")
_PIECE = re.compile(rf"\s*+(?:\S++\s*+){{1,{MAX_PIECE_WORDS}}}")


def split_sentences(text: str) -> list[str]:
    """Cut a text after sentence ends and line breaks; the pieces joined give the text again."""
    cuts = [0, *(m.end() for m in _BOUNDARY.finditer(text)), len(text)]
    return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]


def split_pieces(text: str) -> tuple[list[str], list[int]]:
    """The sentences of a text, long ones cut into pieces, and the number of each piece's sentence."""
    pieces, owners = [], []
    for i, sentence in enumerate(split_sentences(text)):
        # A sentence of so few characters has no more words than a piece.
        cut = _PIECE.findall(sentence) if len(sentence) > 2 * MAX_PIECE_WORDS else None
        pieces += cut or [sentence]
        owners += [i] * len(cut or [sentence])
    return pieces, owners


def sentence_runs(sentences: list[str], run: int = RUN_SENTENCES, min_words: int = MIN_RUN_WORDS) -> list[tuple[int, int, int]]:
    """(start, end, hash) of the shortest runs that start at each sentence and that end at each one.

    A run has at least `run` sentences and `min_words` words. Together these runs cover every
    sentence of any longer stretch without reaching beyond it. Case and white space do not count.
    """
    words = [s.lower().split() for s in sentences]
    hashes = b"".join(xxhash.xxh64_digest(" ".join(w)) for w in words)
    before, at = np.cumsum([0, *(len(w) for w in words)]), np.arange(len(words))
    ends = np.maximum(np.searchsorted(before, before[:-1] + min_words), at + run)
    starts = np.minimum(np.searchsorted(before, before[1:] - min_words, side="right") - 1, at + 1 - run)
    places = [(start, end) for start, end in enumerate(ends.tolist()) if end <= len(words)]
    places += [(start, end) for end, start in enumerate(starts.tolist(), 1) if start >= 0 and ends[start] != end]
    return [(start, end, xxhash.xxh64_intdigest(hashes[8 * start:8 * end]) - (1 << 63)) for start, end in places]


def _without(text: str, foreign: set[int], run: int, min_words: int) -> tuple[str, int, int]:
    """The text without sentences in runs that are `foreign` or occurred before in it."""
    pieces, owners = split_pieces(text)
    drop, seen = np.zeros(len(pieces), bool), set()
    for start, end, key in sentence_runs(pieces, run, min_words):
        if key in foreign or key in seen:
            drop[start:end] = True
        seen.add(key)
    n_sentences = owners[-1] + 1 if owners else 0
    if not drop.any():
        return text, n_sentences, 0
    return "".join(s for s, d in zip(pieces, drop) if not d).rstrip(), n_sentences, len({i for i, d in zip(owners, drop) if d})


def remove_repeats(docs: DataFrame, run: int = RUN_SENTENCES, min_words: int = MIN_RUN_WORDS) -> DataFrame:
    """Delete every sentence that a repeated run covers, but for the run's first occurrence.

    Of sentences over MAX_PIECE_WORDS words, single pieces of so many words can go.
    The first occurrence is the earliest one in the document with the smallest doc_id.
    Returns doc_id, text (what is left), n_sentences and n_removed (sentences deleted in whole or
    in part), one row per input row. A null text stays null with no sentences. Texts shorter than
    a run are unchanged. Rows that share a doc_id keep the same first occurrences.
    """
    docs = docs.select(F.col("doc_id").cast("bigint"), "text")

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [{key for _, _, key in sentence_runs(split_pieces(t.as_py() or "")[0], run, min_words)} for t in batch.column(1)]
            ids = batch.column(0).take(pa.array(np.repeat(np.arange(len(keys)), [len(k) for k in keys])))
            yield pa.RecordBatch.from_arrays([ids, pa.array([k for each in keys for k in each], pa.int64())], ["doc_id", "run"])

    found = stored(docs.mapInArrow(runs, "doc_id bigint, run bigint"), "runs")
    repeated = found.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"), F.count("*").alias("n"))
    # Read from files, this is a plain join of two tables: Spark splits a very common passage over tasks.
    repeated = stored(repeated.where("n > 1 and (first_id <> last_id or first_id is null)").select("run", "first_id"), "repeated-runs")
    foreign = found.join(repeated, "run").where(~F.col("doc_id").eqNullSafe(F.col("first_id")))
    foreign = foreign.groupBy(F.col("doc_id").alias("d")).agg(F.collect_set("run").alias("foreign"))

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [(None, 0, 0) if t is None else _without(t, set(f or ()), run, min_words)
                    for t, f in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist())]
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.string(), pa.int32(), pa.int32()))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "text", "n_sentences", "n_removed"])

    joined = docs.join(foreign, F.col("doc_id").eqNullSafe(F.col("d")), "left").select("doc_id", "text", "foreign")
    return joined.mapInArrow(clean, "doc_id bigint, text string, n_sentences int, n_removed int")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table without its repeated passages."""
    return remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
