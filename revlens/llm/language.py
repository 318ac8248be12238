"""Language identification with averaged subword embeddings and a linear softmax."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.samples import id_bucket, labelled_sample

BUCKETS = 1 << 15
DIMENSIONS = 16
GRAM_SIZES = (2, 3, 4)
EPOCHS = 4
LEARNING_RATE = 0.5
SAMPLE_PER_LANGUAGE = 1000
MAX_SAMPLE_CHARS = 20_000
# Share of accepted predictions that must be right on rows kept out of training.
ACCEPTED_PRECISION = 0.99
UNDETERMINED = "und"


@cache
def _letters() -> np.ndarray:
    return np.array([chr(c).isalpha() for c in range(0x10000)])


def subwords(text: str | None) -> np.ndarray:
    """Hash buckets of the letter runs' character 2-, 3- and 4-grams; empty without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "surrogatepass"), np.uint32)
    letter = _letters()[np.minimum(codes, 0xFFFF)]
    high = codes > 0xFFFF
    if high.any():
        letter[high] = [chr(c).isalpha() for c in codes[high]]
    if not letter.any():
        return np.empty(0, np.int64)
    # One mark stands for everything between two words.
    codes = np.where(letter, codes, 0)[letter | np.r_[True, letter[:-1]]]
    codes = np.r_[np.uint32(0), codes, np.uint32(0)].astype(np.uint32)
    grams = []
    for size in GRAM_SIZES:
        mixed = np.full(max(0, len(codes) - size + 1), size, np.uint32)
        for at in range(size):
            mixed = (mixed ^ codes[at:at + len(mixed)]) * np.uint32(0x9E3779B1)
            mixed ^= mixed >> np.uint32(15)
        grams.append(mixed % np.uint32(BUCKETS))
    return np.concatenate(grams).astype(np.int64)


@dataclass
class LanguageModel:
    """Per-bucket class scores, the softmax temperature and the lowest accepted confidence."""

    languages: list[str]
    scores: np.ndarray
    temperature: float = 1.0
    threshold: float = 0.0

    def probabilities(self, grams: np.ndarray) -> np.ndarray:
        total = np.zeros(len(self.languages))
        for at in range(0, len(grams), 1 << 18):
            total += self.scores[grams[at:at + (1 << 18)]].sum(axis=0, dtype=float)
        return _softmax(total / len(grams) / self.temperature)


# Every text is undetermined where no labelled text is at hand.
NO_LANGUAGES = LanguageModel([], np.zeros((BUCKETS, 0), np.float32))


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def train(examples: Sequence[tuple[str, str]], seed: int = 0) -> LanguageModel:
    """Fit embeddings and softmax by stochastic gradient descent, then calibrate both on a fifth of the rows.

    Each step sees a random stretch of a text, so short texts are learned too. The
    temperature is the one that makes the kept-out rows likeliest; the rejection
    threshold is the lowest confidence from which on predictions are right in
    `ACCEPTED_PRECISION` of them.
    """
    languages = sorted({lang for _, lang in examples})
    if not languages:
        raise ValueError("no labelled text to learn a language from")
    rng = np.random.default_rng(seed)
    data = [(t, languages.index(lang)) for t, lang in examples if len(subwords(t))]
    order = rng.permutation(len(data))
    kept_out, rows = order[: len(data) // 5], order[len(data) // 5:]
    inner = rng.normal(0, 0.1, (BUCKETS, DIMENSIONS))
    outer = np.zeros((DIMENSIONS, len(languages)))
    steps, done = max(1, EPOCHS * len(rows)), 0
    for _ in range(EPOCHS):
        for i in rng.permutation(rows):
            text, label = data[i]
            size = int(rng.integers(20, 400))
            start = int(rng.integers(0, max(1, len(text) - size)))
            grams = subwords(text[start:start + size])
            done += 1
            if not len(grams):
                continue
            rate = LEARNING_RATE * (1 - done / (steps + 1))
            used, counts = np.unique(grams, return_counts=True)
            share = (counts / len(grams))[:, None]
            hidden = (inner[used] * share).sum(axis=0)
            error = _softmax(hidden @ outer)
            error[label] -= 1
            inner[used] -= rate * share * (outer @ error) * len(used) ** 0.5
            outer -= rate * np.outer(hidden, error)
    model = LanguageModel(languages, (inner @ outer).astype(np.float32))
    if len(kept_out):
        truth = np.array([data[i][1] for i in kept_out])
        logits = np.log(np.array([model.probabilities(subwords(data[i][0])) for i in kept_out]) + 1e-30)
        right = np.arange(len(truth)), truth
        model.temperature = float(min(np.geomspace(0.05, 5, 40), key=lambda t: -np.log(_softmax(logits / t)[right] + 1e-30).sum()))
        chances = _softmax(logits / model.temperature)
        confidence, hit = chances.max(axis=1), chances.argmax(axis=1) == truth
        by = np.argsort(-confidence, kind="stable")
        good = np.flatnonzero(np.cumsum(hit[by]) >= ACCEPTED_PRECISION * np.arange(1, len(by) + 1))
        model.threshold = float(confidence[by[good[-1]]]) if len(good) else 1.0
    return model


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every whole text.

    Returns doc_id, lang_pred (the likeliest learned language; `und` for a text that
    is null or has no letter, or if the model knows no language), score (its calibrated probability; 0 for `und`) and
    rejected (true below the model's threshold). One row per input row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names, scores = [], []
            for text in batch.column(1):
                grams = subwords(text.as_py()) if model.languages else ()
                chances = model.probabilities(grams) if len(grams) else np.zeros(1)
                names.append(model.languages[int(chances.argmax())] if len(grams) else UNDETERMINED)
                scores.append(float(chances.max()))
            rejected = [s < model.threshold or n == UNDETERMINED for s, n in zip(scores, names)]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(names, pa.string()), pa.array(scores, pa.float64()), pa.array(rejected, pa.bool_())],
                ["doc_id", "lang_pred", "score", "rejected"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        run, "doc_id bigint, lang_pred string, score double, rejected boolean")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Languages of the whole documents table, learned from four fifths of its labelled rows; `und` if there are none."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    held_out = F.coalesce(id_bucket(F.col("doc_id"), 5) == 0, F.lit(False))
    examples = labelled_sample(docs.where(~held_out), "lang", SAMPLE_PER_LANGUAGE, MAX_SAMPLE_CHARS)
    model = train(examples) if examples else NO_LANGUAGES
    return identify(docs, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected")
