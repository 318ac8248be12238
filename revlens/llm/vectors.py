"""Compress embedding vectors to short codes: one codebook entry for each part of a vector."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.store import stored
from revlens.operators.lookup import small_side

PARTS = 16
ENTRIES = 64
ROUNDS = 2
SCALE = 256
# Larger components count as broken: sums of their squares would leave the range of 64-bit integers.
MAX_COMPONENT = 1 << 15
MAX_BROADCAST_ROWS = 1_000_000


def nearest_entries(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Index and squared distance of the entry nearest to each point; ties go to the lower index.

    Entries are visited in the order of how far their component sum is from the point's. By
    Cauchy-Schwarz a squared distance is at least the squared gap of the sums over the
    dimension, so the search ends when that bound exceeds the best distance.
    """
    width, n = max(1, points.shape[1]), len(entries)
    order = np.argsort(entries.sum(axis=1), kind="stable")
    far = np.int64(1) << 40
    # A sentinel at both ends stands for "no entry left on this side".
    sums = np.concatenate([[-far], entries.sum(axis=1)[order], [far]])
    own = points.sum(axis=1)
    best, chosen = np.full(len(points), np.int64(1) << 60), np.full(len(points), n)
    active = np.arange(len(points))
    high = np.searchsorted(sums, own)
    low = high - 1
    while True:
        below, above = own[active] - sums[low], sums[high] - own[active]
        gap = np.minimum(below, above)
        go = (gap < far >> 1) & (gap * gap // width + (gap * gap % width > 0) <= best[active])
        if not go.any():
            return chosen, best
        active, low, high, up = active[go], low[go], high[go], (above < below)[go]
        entry = order[np.where(up, high, low) - 1]
        distance = ((points[active] - entries[entry]) ** 2).sum(axis=1)
        better = (distance < best[active]) | ((distance == best[active]) & (entry < chosen[active]))
        best[active[better]], chosen[active[better]] = distance[better], entry[better]
        low, high = low - ~up, high + up


def _parts(column: pa.Array, parts: int) -> np.ndarray:
    """(rows, parts, width) of a column of equally long integer arrays; zeros fill up the last part."""
    rows = len(column)
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(rows, -1)
    return np.pad(flat, ((0, 0), (0, -flat.shape[1] % parts))).reshape(rows, parts, -1)


def whole_numbers(vectors: DataFrame) -> DataFrame:
    """(vec_id, label, numbers): each component x as floor(SCALE * x), without the broken vectors.

    Broken are vectors that are null or empty, hold a null, a NaN, an infinite or an oversized component, or
    have another length than most vectors have (the longest such length, on a tie).
    """
    label = vectors.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(2)
            sizes = np.diff(column.offsets.to_numpy())
            values = column.flatten().to_numpy(zero_copy_only=False)
            with np.errstate(invalid="ignore"):
                bad = np.cumsum(np.r_[0, ~(np.abs(values) <= MAX_COMPONENT)])
            ends = np.cumsum(sizes)
            good = (sizes > 0) & (bad[ends] == bad[ends - sizes])
            numbers = pa.array(np.floor(values[np.repeat(good, sizes)] * SCALE).astype(np.int32))
            offsets = pa.array(np.r_[0, np.cumsum(sizes[good])].astype(np.int32))
            kept = batch.filter(pa.array(good))
            yield pa.RecordBatch.from_arrays(
                [kept.column(0), kept.column(1), pa.ListArray.from_arrays(offsets, numbers)], ["vec_id", "label", "numbers"])

    whole = vectors.where("embedding is not null").select(F.col("vec_id").cast("bigint"), "label", F.col("embedding").cast("array<double>"))
    whole = stored(whole.mapInArrow(run, f"vec_id bigint, label {label}, numbers array<int>"), "whole-numbers")
    length = whole.groupBy(F.size("numbers").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).first()
    return whole.where(F.size("numbers") == (length["length"] if length else 0))


def learn_codebooks(numbers: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks of shape (parts, entries, width), fitted to all vectors.

    They start as the parts of the vectors with the smallest ids, so fewer vectors than `entries` give fewer
    entries. Each round moves an entry to the floored mean of the parts nearest to it.
    Tasks return sums for each entry; only those, added up, reach Spark's driver.
    """
    first = numbers.orderBy(F.asc_nulls_last("vec_id"), "numbers").limit(entries).select("numbers").toArrow()
    books = np.swapaxes(_parts(first.column(0).combine_chunks(), parts), 0, 1) if first.num_rows else np.empty((parts, 0, 0), np.int64)
    for _ in range(rounds if first.num_rows else 0):

        def sums(batches: Iterator[pa.RecordBatch], books: np.ndarray = books) -> Iterator[pa.RecordBatch]:
            # The last column counts the parts.
            total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
            for batch in batches:
                cut = _parts(batch.column(0), parts)
                for part, book in enumerate(books):
                    chosen, _ = nearest_entries(cut[:, part], book)
                    np.add.at(total[part], chosen, np.c_[cut[:, part], np.ones(len(chosen), np.int64)])
            flat = total.ravel()
            used = np.flatnonzero(flat)
            yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(flat[used])], ["slot", "value"])

        found = numbers.select("numbers").mapInArrow(sums, "slot bigint, value bigint").groupBy("slot").agg(F.sum("value").alias("value"))
        total = np.zeros((*books.shape[:2], books.shape[2] + 1), np.int64)
        for slot, value in found.collect():
            total.flat[slot] = value
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)
    return books


def encode(numbers: DataFrame, books: np.ndarray) -> DataFrame:
    """(vec_id, label, code, error): two hex digits for the entry of each part, and the squared distance left."""
    label = numbers.schema["label"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            cut = _parts(batch.column(2), len(books))
            found = [nearest_entries(cut[:, part], book) for part, book in enumerate(books)]
            codes = np.stack([chosen for chosen, _ in found], axis=1).astype(np.uint8)
            error = sum(distance for _, distance in found)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array([c.tobytes().hex() for c in codes], pa.string()), pa.array(error)],
                ["vec_id", "label", "code", "error"])

    return numbers.select("vec_id", "label", "numbers").mapInArrow(run, f"vec_id bigint, label {label}, code string, error bigint")


def decode(code: str, books: np.ndarray) -> np.ndarray:
    """The vector that a code stands for, in the scale of the original components."""
    return np.concatenate([book[entry] for book, entry in zip(books, bytes.fromhex(code))]) / SCALE


def codebooks_digest(books: np.ndarray) -> str:
    """SHA-256 of all components as decimal integers, by part, entry and position."""
    return hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()


def compress(vectors: DataFrame, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> DataFrame:
    """Learn codebooks from all vectors and encode each of them.

    `vectors` has vec_id, embedding and label; further columns are ignored. Returns vec_id, label,
    code, error, label_error (the error summed over the vectors with the same label,
    nulls together) and codebooks_sha256. Broken vectors (see `whole_numbers`) are left out;
    repeated rows and rows with a null id return as often as they came. An empty table gives no rows.
    """
    numbers = whole_numbers(vectors)
    books = learn_codebooks(numbers, parts, entries, rounds)
    coded = stored(encode(numbers, books), "vector-codes")
    totals = coded.groupBy(F.col("label").alias("l")).agg(F.sum("error").alias("label_error"))
    return coded.join(small_side(totals, MAX_BROADCAST_ROWS), F.col("label").eqNullSafe(F.col("l"))).select(
        "vec_id", "label", "code", "error", "label_error", F.lit(codebooks_digest(books)).alias("codebooks_sha256"))


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of the whole embeddings table."""
    return compress(spark.read.parquet(f"{tables_dir}/embeddings.parquet"))
