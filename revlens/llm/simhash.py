"""Near-duplicate documents by 64-bit fingerprints and covering bit masks."""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.store import stored

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
# Distinct fingerprints that one task compares; a larger bucket is split by further masks.
MAX_BUCKET = 4096
# Bytes of text that are split into words at once.
BLOCK_BYTES = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _word_blocks(text: bytes, size: int, width: int) -> Iterator[list[bytes]]:
    """The words of a text from about `size` bytes at a time, after the last width - 1 words of the block before."""
    at, before = 0, []
    while at < len(text):
        space = _SPACE.search(text, min(len(text), at + size))
        end = space.start() if space else len(text)
        words = before + text[at:end].lower().split()
        yield words
        at, before = end + 1, words[len(words) - min(len(words), width - 1):]


def text_fingerprint(text: bytes | None, shingle_words: int = SHINGLE_WORDS, block_bytes: int = BLOCK_BYTES) -> int:
    """Bit j is set when more than half of the text's shingle hashes have bit j set; 0 without words."""
    digest, total, ones, words = xxhash.xxh64_intdigest, 0, np.zeros(64, np.int64), []
    for words in _word_blocks(text or b"", block_bytes, shingle_words):
        joined = b" ".join(words)
        ends = list(accumulate((len(w) + 1 for w in words), initial=0))
        hashes = np.array([digest(joined[a:b - 1], HASH_SEED) for a, b in zip(ends, ends[shingle_words:])], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(hashes)
    if not total:
        return digest(b" ".join(words), HASH_SEED) if words else 0
    return sum(1 << int(j) for j in np.flatnonzero(2 * ones > total))


def fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(doc_id, fingerprint as signed bigint) for every row of `docs`."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [text_fingerprint(t.as_py(), shingle_words) for t in batch.column(1)]
            prints = np.array(values, np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(prints)], ["doc_id", "fingerprint"])

    columns = docs.select(F.col("doc_id").cast("bigint"), F.col("text").cast("binary"))
    return columns.mapInArrow(run, "doc_id bigint, fingerprint bigint")


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """2^(radius+1) - 1 masks, one of which misses any `radius` given bit positions.

    Every position gets a non-zero vector of radius + 1 bits. The mask of a
    vector v keeps the positions whose vector has an odd overlap with v. Any
    `radius` positions span fewer than radius + 1 dimensions, so some v is
    orthogonal to all of them: its mask drops them all, and two fingerprints that
    differ only there agree under it. `level` varies the assignment.
    """
    vectors = (1 << (radius + 1)) - 1
    shuffled = np.random.default_rng(level).permutation(64)
    given = [int(shuffled[bit]) % vectors + 1 for bit in range(64)]
    return [sum(1 << bit for bit in range(64) if (given[bit] & v).bit_count() % 2) for v in range(1, vectors + 1)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _spanning_links(points: np.ndarray, max_bits: int) -> list[tuple[int, int]]:
    """Links that connect all points joined by chains of steps of at most `max_bits` bits."""
    left, links = points, []
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            near = np.bitwise_count((left ^ at).view(np.uint64)) <= max_bits
            links += [(int(at), int(x)) for x in left[near]]
            frontier += list(left[near])
            left = left[~near]
    return links


def fingerprint_links(prints: DataFrame, max_bits: int = MAX_BITS, max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Links (u, v) that connect the same distinct fingerprints as all pairs within `max_bits` do.

    Fingerprints that agree under a covering mask share a bucket. A bucket of
    up to `max_bucket` fingerprints is linked by one task, without listing its
    pairs. A larger one is split: a second set of masks is laid over the bits still
    free, which halves them, until buckets fit. No pair within the radius is lost,
    since each set of masks covers it again.
    """
    nodes = prints.select("fingerprint").where("fingerprint is not null").distinct()
    rows = nodes.select(F.lit(0).cast("bigint").alias("mask"), "fingerprint")
    found, level = None, 0
    partitions = int(nodes.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = [x for group in batch.column(0)
                     for x in _spanning_links(np.array(group.as_py(), np.int64), max_bits)]
            yield pa.RecordBatch.from_arrays(
                [pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["u", "v"])

    while True:
        masks = F.array(*[F.lit(_signed(m)).cast("bigint") for m in covering_masks(max_bits, level)])
        # Few small files hold the fingerprints: spread them, as each one becomes a row for every mask.
        rows = rows.repartition(partitions).select(F.explode(F.transform(masks, lambda m: m.bitwiseOR(F.col("mask")))).alias("mask"), "fingerprint")
        rows = (rows.distinct() if level else rows).withColumn("key", F.col("fingerprint").bitwiseAND(F.col("mask")))
        sizes = stored(
            rows.groupBy("mask", "key").agg(F.count("*").alias("n"), F.min("fingerprint").alias("u"),
                                            F.max("fingerprint").alias("v")).where("n > 1"), "buckets")
        pairs = sizes.where((F.col("n") == 2) & (F.bit_count(F.col("u").bitwiseXOR(F.col("v"))) <= max_bits))
        groups = rows.join(sizes.where(F.col("n").between(3, max_bucket)).select("mask", "key"), ["mask", "key"])
        groups = groups.groupBy("mask", "key").agg(F.collect_list("fingerprint").alias("points"))
        links = pairs.select("u", "v").union(groups.select("points").mapInArrow(link, "u bigint, v bigint"))
        found = links if found is None else found.union(links)
        large = sizes.where(F.col("n") > max_bucket).select("mask", "key")
        if large.isEmpty():
            return found.distinct()
        rows = stored(rows.join(large, ["mask", "key"]).select("mask", "fingerprint"), "split")
        level += 1


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS,
                    max_bucket: int = MAX_BUCKET) -> DataFrame:
    """Fingerprint every document and group those linked by at most `max_bits` differing bits.

    Returns doc_id, fingerprint (16 hex digits) and component_id, the smallest
    doc_id that a chain of links reaches, the document itself included. Null,
    empty and blank texts have fingerprint zero and are linked like any other.
    Rows with a null doc_id get the smallest other id of their group, or null.
    Repeated rows return as often as they came; further columns are ignored.
    """
    prints = stored(fingerprints(docs, shingle_words), "fingerprints")
    first = stored(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "distinct")
    groups = connected_components(fingerprint_links(first, max_bits, max_bucket))
    groups = groups.withColumnRenamed("node", "fingerprint").join(first, "fingerprint")
    lowest = groups.groupBy("component").agg(F.min("first_id").alias("lowest"))
    joined = groups.join(lowest, "component").select("fingerprint", "lowest")
    # Read from files, the last join is a plain one of two tables: Spark splits a very common fingerprint over tasks.
    classes = stored(first.join(joined, "fingerprint", "left").select(
        "fingerprint", F.coalesce("lowest", "first_id").alias("component_id")), "classes")
    return prints.join(classes, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of the whole documents table."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
