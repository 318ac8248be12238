"""Toxicity scores from a learned, weighted lexicon matched by Aho-Corasick."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.samples import id_bucket, labelled_sample

SAMPLE_PER_LABEL = 3000
MAX_SAMPLE_CHARS = 20_000
STEM_CHARS = range(4, 11)
MIN_TOXIC_TEXTS = 4
MIN_WEIGHT = 1.0
THRESHOLD = 0.7
# Cyrillic and Greek letters that look like Latin ones, then digits and signs written for letters.
HOMOGLYPHS = {"а": "a", "е": "e", "о": "o", "р": "p", "с": "c", "у": "y", "х": "x", "і": "i", "ѕ": "s", "ј": "j",
              "к": "k", "м": "m", "т": "t", "в": "b", "н": "h", "α": "a", "ο": "o", "ρ": "p", "ν": "v", "ι": "i",
              "κ": "k", "τ": "t", "υ": "u", "ε": "e"}
SUBSTITUTIONS = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
_FOLD = str.maketrans(HOMOGLYPHS | SUBSTITUTIONS)
_WORD = re.compile(r"[^\W\d_]+")


def folded_words(text: str | None) -> list[str]:
    """Lower-case words after look-alike letters, digits and signs are read as the letters they stand for."""
    return _WORD.findall((text or "").lower().translate(_FOLD))


@dataclass
class Lexicon:
    """Weights of word stems (` stem`), whole words (` word `) and phrases, and a length-aware logistic score.

    Where several entries start at the same word the longest counts. Entries of weight
    0 are the exceptions: a word or phrase that contains a stem but is harmless.
    """

    weights: dict[str, float]
    coefficients: np.ndarray = field(default_factory=lambda: np.array([0.0, 0.0, 0.0]))

    def automaton(self) -> ahocorasick.Automaton:
        automaton = ahocorasick.Automaton()
        for entry, weight in self.weights.items():
            automaton.add_word(entry, (len(entry), weight))
        if self.weights:
            automaton.make_automaton()
        return automaton

    def features(self, words: list[str], automaton: ahocorasick.Automaton) -> tuple[float, float, float]:
        """1, log of the summed weight, log of the number of words."""
        longest: dict[int, tuple[int, float]] = {}
        if self.weights:
            for end, (size, weight) in automaton.iter(f" {' '.join(words)} "):
                start = end - size
                if longest.get(start, (0, 0.0))[0] < size:
                    longest[start] = size, weight
        return 1.0, float(np.log1p(sum(w for _, w in longest.values()))), float(np.log1p(len(words)))


def _entries(words: list[str]) -> set[str]:
    """Lexicon candidates of a text: stems, whole words, and each word with the next one."""
    found = {f" {w[:n]}" for w in set(words) for n in STEM_CHARS if len(w) >= n}
    return found | {f" {w} " for w in set(words) if len(w) > 2}


def _log_odds(toxic: int, clean: int, n_toxic: int, n_clean: int) -> float:
    return float(np.log((toxic + 0.5) / (n_toxic + 1)) - np.log((clean + 0.5) / (n_clean + 1)))


def learn(examples: Sequence[tuple[str, int]], toxic_share: float | None = None) -> Lexicon:
    """Choose and weigh lexicon entries, then fit the score.

    An entry enters with a weight of `MIN_WEIGHT` or more when it stands in enough toxic
    texts and clearly oftener than in clean ones. A longer entry is added only where
    its weight departs from that of the entry it extends; common harmless words and
    phrases around a listed stem become exceptions that way. `toxic_share` is the
    share of toxic texts outside the sample.
    """
    texts = [(folded_words(t), int(label)) for t, label in examples]
    n = [sum(1 for _, label in texts if label == k) for k in (0, 1)]
    counts = Counter[str](), Counter[str]()
    for words, label in texts:
        counts[label].update(_entries(words))
    weights: dict[str, float] = {}

    def above(entry: str) -> float:
        return next((weights[entry[:k]] for k in range(len(entry) - 1, 3, -1) if entry[:k] in weights), 0.0)

    def consider(candidates: Sequence[str], toxic: Counter[str], clean: Counter[str]) -> None:
        for entry in sorted(candidates, key=lambda e: (len(e), e)):
            t, c, inherited = toxic[entry], clean[entry], above(entry)
            weight = _log_odds(t, c, *n[::-1])
            spread = ((t + 1) / max(1, n[1]) ** 2 + (c + 1) / max(1, n[0]) ** 2) ** 0.5
            listed = t >= MIN_TOXIC_TEXTS and weight >= MIN_WEIGHT and t / max(1, n[1]) - c / max(1, n[0]) > 3 * spread
            if listed and abs(weight - inherited) > 0.7:
                weights[entry] = weight
            elif inherited and c >= MIN_TOXIC_TEXTS and weight < MIN_WEIGHT:
                weights[entry] = 0.0

    # Of stems that stand in the same toxic texts only the longest is a candidate: ` pathetic`, not ` path`.
    same = {e[:-1] for e, t in counts[1].items() if e[-1] != " " and counts[1][e[:-1]] == t}
    consider([e for e, t in counts[1].items() if t >= MIN_TOXIC_TEXTS and e not in same], *counts[::-1])
    consider([e for e, c in counts[0].items() if c >= MIN_TOXIC_TEXTS and e not in weights and above(e)], *counts[::-1])
    # Phrases that start with a listed word and stand in clean texts only.
    phrases = Counter[str](), Counter[str]()
    for words, label in texts:
        phrases[label].update({f" {a} {b} " for a, b in zip(words, words[1:]) if above(f" {a} ")})
    weights |= {p: 0.0 for p, c in phrases[0].items() if c >= MIN_TOXIC_TEXTS and not phrases[1][p]}

    lexicon = Lexicon(weights)
    automaton = lexicon.automaton()
    x = np.array([lexicon.features(words, automaton) for words, _ in texts]).reshape(-1, 3)
    y = np.array([label for _, label in texts], float)
    share = n[1] / max(1, len(texts)) if toxic_share is None else toxic_share
    importance = np.where(y == 1, share / max(1, n[1]), (1 - share) / max(1, n[0])) * len(texts)
    beta, prior = np.zeros(3), np.diag([1e-3, 1e-2, 1e-2])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        gradient = x.T @ (importance * (p - y)) + prior @ beta
        beta -= np.linalg.solve((x * (importance * p * (1 - p) + 1e-9)[:, None]).T @ x + prior, gradient)
    lexicon.coefficients = beta
    return lexicon


def _scores(texts: pa.Array, lexicon: Lexicon, automaton: ahocorasick.Automaton) -> np.ndarray:
    x = np.array([lexicon.features(folded_words(t.as_py()), automaton) for t in texts]).reshape(-1, 3)
    return 1 / (1 + np.exp(-np.clip(x @ lexicon.coefficients, -30, 30)))


def score(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """Score every whole text: doc_id, score (0 to 1, higher is likelier toxic) and predicted (0 or 1).

    The summed weight of the matched entries is set against the text's length. Null and
    empty texts have no match and get the score of an empty text. One row per input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            scores = _scores(batch.column(1), lexicon, automaton)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(scores), pa.array((scores >= threshold).astype(np.int32))], ["doc_id", "score", "predicted"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double, predicted int")


def without_toxic(docs: DataFrame, lexicon: Lexicon, threshold: float = THRESHOLD) -> DataFrame:
    """The rows of `docs` whose text scores below `threshold`, with all their columns."""
    text = docs.columns.index("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch.column(text), lexicon, automaton) < threshold))

    return docs.mapInArrow(run, docs.schema)


def learn_from(docs: DataFrame, labels: DataFrame) -> Lexicon:
    """Learn the lexicon from a bounded sample of the labelled documents outside the held-out third."""
    used = labels.where(F.col("toxic").isNotNull() & (id_bucket(F.col("doc_id"), 3) != 1)).select("doc_id", "toxic")
    labelled = docs.select("doc_id", "text").join(used, "doc_id")
    share = used.agg(F.avg("toxic")).first()[0]
    return learn(labelled_sample(labelled, "toxic", SAMPLE_PER_LABEL, MAX_SAMPLE_CHARS), share or 0.0)


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of the whole documents table, learned from two thirds of the labels."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    lexicon = learn_from(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 3) == 1, F.lit(False))
    return score(docs, lexicon).select("doc_id", held_out.alias("held_out"), "score", "predicted")
