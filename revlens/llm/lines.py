"""Near-duplicate lines by a segment-partition edit join, and documents without them."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import lru_cache, reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.store import stored
from revlens.operators.lookup import small_side

MAX_EDITS = 2
# A line may differ by one edit for so many characters: in short lines an edit can make another word.
CHARS_PER_EDIT = 10
# Distinct lines with a common segment that one task compares; more are told apart by further segments.
MAX_BUCKET = 4096
MAX_SPLITS = 3
MAX_BROADCAST_ROWS = 1_000_000


def _segments(length: int, max_edits: int) -> list[tuple[int, int]]:
    """(start, size) of max_edits + 1 nearly equal segments."""
    cuts = [length * i // (max_edits + 1) for i in range(max_edits + 2)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def allowed_edits(length: int, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT) -> int:
    """Edits by which a line may differ from a shorter one of `length` characters."""
    return min(max_edits, length // chars_per_edit) if chars_per_edit else max_edits


@lru_cache(maxsize=1 << 16)
def _places(size: int, max_edits: int, chars_per_edit: int) -> tuple[tuple[int, int, int, bool], ...]:
    """(start, end, hash seed, own) of the parts of a line of `size` characters that stand for it in the index.

    `own` marks the segments of the line itself; the others are places for those of a line of its length or shorter.
    """
    places = set()
    for shorter in range(min(max_edits, size) + 1):
        length = size - shorter
        edits = allowed_edits(length, max_edits, chars_per_edit)
        for i, (start, width) in enumerate(_segments(length, edits) if edits else ()):
            for shift in range(-i, i + 1):
                if abs(shorter - shift) <= edits - i and 0 <= start + shift <= size - width:
                    places.add((start + shift, start + shift + width, length * (max_edits + 1) + i, not (shorter or shift)))
    return tuple(sorted(places))


def _characters(line: bytes) -> str:
    """A UTF-8 line as text; each byte that is not UTF-8 counts as a character of its own."""
    return line.decode("utf-8", "surrogateescape")


def segment_keys(line: bytes, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT, within: int = 0) -> list[int]:
    """Hashes under which a line meets every line within the edits allowed.

    Split the shorter of two such lines into one segment more than there are edits: one of them stands
    unchanged in the other line, close to its old place. A line has a key for each
    segment of its own, and for each place where a segment of a line up to `max_edits`
    shorter could stand. A segment with i others before it is only looked for where i edits
    before it and the remaining ones after it can account for the shift. The lowest bit of a key is set for the line's
    own segments; lines meet when the other bits agree. `within` is the bucket that the keys divide further.
    """
    digest, coded = xxhash.xxh64_intdigest, line.isascii()
    text = line if coded else _characters(line)
    keys = []
    for a, b, seed, own in _places(len(text), max_edits, chars_per_edit):
        part = text[a:b] if coded else text[a:b].encode("utf-8", "surrogateescape")
        keys.append((digest(part, seed + within & (1 << 64) - 1) | 1) - (not own) - (1 << 63))
    return keys


def _remainders(line: bytes, max_edits: int, chars_per_edit: int) -> list[bytes]:
    """What is left of a line without the segment of each of its keys."""
    text = _characters(line)
    return [(text[:a] + text[b:]).encode("utf-8", "surrogateescape") for a, b, *_ in _places(len(text), max_edits, chars_per_edit)]


def _common(a: bytes | str, b: bytes | str) -> int:
    """Length of the common prefix, by halving."""
    low, high = 0, min(len(a), len(b))
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[low:middle] == b[low:middle] else (low, middle - 1)
    return low


def within_edits(a: bytes | str, b: bytes | str, max_edits: int) -> bool:
    """Whether the edit distance is at most `max_edits`, in characters for two texts.

    Only the diagonals within `max_edits` of the main one can matter. reached[e]
    holds them as bits: diagonal d is set when the text read so far is within e edits of
    the pattern read d characters further. Each character of `b` moves all diagonals at once.
    """
    if abs(len(a) - len(b)) > max_edits:
        return False
    same = _common(a, b)
    a, b = a[same:], b[same:]
    same = _common(a[::-1], b[::-1])
    a, b = a[:len(a) - same], b[:len(b) - same]
    band = (1 << (2 * max_edits + 1)) - 1
    places: dict[int | str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << (i + max_edits)
    reached = [((1 << (e + 1)) - 1) << max_edits & band for e in range(max_edits + 1)]
    for j, c in enumerate(b):
        match = places.get(c, 0) >> j & band
        before, reached = reached, []
        for e, row in enumerate(before):
            now = row & match
            if e:
                now |= before[e - 1] | before[e - 1] >> 1 | reached[e - 1] << 1
            reached.append(now & band)
        if not reached[-1]:
            return False
    return bool(reached[-1] >> (len(a) - len(b) + max_edits) & 1)


def _spanning_links(ids: list[int], lines: list[bytes], max_edits: int, chars_per_edit: int) -> Iterator[tuple[int, int]]:
    """Links that connect all lines joined by chains of steps within the allowed edits."""
    # An edit changes the character counts by two at most.
    counts, kind = np.zeros((len(lines), 64), np.int32), np.uint8
    codes = lines
    if not all(line.isascii() for line in lines):
        lines = [_characters(line) for line in lines]
        codes, kind = [line.encode("utf-32-le", "surrogatepass") for line in lines], np.dtype("<u4")
    for i, code in enumerate(codes):
        counts[i] = np.bincount(np.frombuffer(code, kind) % 64, minlength=64)
    left = np.arange(len(lines))
    while len(left):
        frontier, left = [left[0]], left[1:]
        while frontier and len(left):
            at = frontier.pop()
            close = np.flatnonzero(np.abs(counts[left] - counts[at]).sum(axis=1) <= 2 * max_edits)
            near = [k for k in close if within_edits(lines[at], lines[left[k]], allowed_edits(
                min(len(lines[at]), len(lines[left[k]])), max_edits, chars_per_edit))]
            yield from ((ids[at], ids[left[k]]) for k in near)
            frontier += [left[k] for k in near]
            left = np.delete(left, near)


def _entries(keyed: DataFrame) -> DataFrame:
    """The bucket that each key stands for, and whether the line's own segment put it there."""
    return keyed.withColumns({"own": F.col("key").bitwiseAND(1) == 1, "key": F.shiftright("key", 1)})


def _shared(entries: DataFrame) -> DataFrame:
    """Buckets in which two lines can be a pair: different ones, one of them with its own segment."""
    found = entries.groupBy("key").agg(F.min("line_hash").alias("u"), F.max("line_hash").alias("v"), F.bool_or("own").alias("own"))
    return found.where("u <> v and own").select("key")


def _split(members: DataFrame, large: DataFrame, texts: DataFrame, max_edits: int, max_bucket: int, chars_per_edit: int) -> DataFrame:
    """The members, those of `large` buckets dealt to smaller ones that still bring every pair together.

    Two lines that share a segment differ by as few edits in what is left of them. So the rest of each line is
    split into segments again, and lines must share one of these too. Such a common opening costs a few rows a line,
    not a comparison of all lines that have it. After MAX_SPLITS rounds a large bucket holds lines that agree in most of their text.
    """

    def cut(batches: Iterator[pa.RecordBatch], scale: int) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for key, line_hash, rest in zip(*(column.to_pylist() for column in batch.columns)):
                keys = segment_keys(rest, max_edits, scale, key)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, pa.int64()), pa.array([line_hash] * len(keys), pa.int64()),
                    pa.array(_remainders(rest, max_edits, scale), pa.binary())], ["key", "line_hash", "rest"])

    def divided(rows: DataFrame, scale: int) -> DataFrame:
        return _entries(rows.mapInArrow(lambda batches: cut(batches, scale), "key bigint, line_hash bigint, rest binary"))

    hot = small_side(large, MAX_BROADCAST_ROWS)
    settled = [members.join(hot, "key", "left_anti")]
    wanted = stored(members.join(hot, "key", "left_semi").select("line_hash").distinct(), "lines-to-split")
    rows = texts.join(small_side(wanted, MAX_BROADCAST_ROWS), "line_hash", "left_semi")
    rows = rows.select(F.lit(0).cast("bigint").alias("key"), "line_hash", F.col("line").cast("binary").alias("rest"))
    rows = divided(rows, chars_per_edit).join(hot, "key", "left_semi").select("key", "line_hash", "rest")
    for _ in range(MAX_SPLITS):
        # What is left of a line is short, but may hold all the edits allowed to the whole one.
        rows = stored(divided(rows, 0), "split-lines")
        shared = stored(_shared(rows), "split-segments")
        rows = stored(rows.join(small_side(shared, MAX_BROADCAST_ROWS), "key", "left_semi").select("key", "line_hash", "rest").distinct(), "split-members")
        large = stored(_large(rows, max_bucket), "large-buckets")
        hot = small_side(large.select("key"), MAX_BROADCAST_ROWS)
        settled.append(rows.join(hot, "key", "left_anti").select("key", "line_hash"))
        rows = rows.join(hot, "key", "left_semi")
        if large.isEmpty():
            break
    settled.append(rows.select("key", "line_hash"))
    return stored(reduce(DataFrame.unionByName, settled).distinct(), "members")


def _large(members: DataFrame, max_bucket: int) -> DataFrame:
    return members.groupBy("key").agg(F.count("*").alias("n")).where(F.col("n") > max_bucket)


def line_links(lines: DataFrame, max_edits: int = MAX_EDITS, max_bucket: int = MAX_BUCKET, chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Links (u, v) between the hashes of distinct lines that chains of allowed edits join.

    `lines` has columns line and line_hash. Only segment hashes move through the join;
    texts are fetched for lines that share a segment with another one. Where more than `max_bucket` distinct
    lines share a segment, they must share further ones. Lines that agree in nearly everything can still be
    more than that: they are dealt to blocks, each pair of blocks being one bounded piece of work.
    """

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = [segment_keys(line, max_edits, chars_per_edit) for line in batch.column(1).to_pylist()]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.list_(pa.int64()))], ["line_hash", "keys"])

    indexed = lines.select("line_hash", F.col("line").cast("binary")).mapInArrow(index, "line_hash bigint, keys array<bigint>")
    entries = _entries(stored(indexed, "segment-keys").select(F.explode("keys").alias("key"), "line_hash"))
    shared = small_side(stored(_shared(entries), "segments"), MAX_BROADCAST_ROWS)
    members = stored(entries.join(shared, "key", "left_semi").select("key", "line_hash").distinct(), "members")
    wanted = members.select("line_hash").distinct()
    texts = lines.join(small_side(wanted, MAX_BROADCAST_ROWS), "line_hash", "left_semi").select("line_hash", "line")
    texts = stored(texts.dropDuplicates(["line_hash"]), "line-texts")

    large = stored(_large(members, max_bucket), "large-buckets")
    if not large.isEmpty():
        members = _split(members, large.select("key"), texts, max_edits, max_bucket, chars_per_edit)
        large = stored(_large(members, max_bucket), "large-buckets")
    sizes = small_side(large.select("key", F.ceil(F.col("n") * 2 / max_bucket).cast("int").alias("blocks")), MAX_BROADCAST_ROWS)
    dealt = members.join(sizes, "key", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    dealt = dealt.withColumn("block", F.pmod(F.xxhash64("line_hash"), "blocks").cast("int"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("blocks") - 1), lambda b: F.struct(
        F.least(b, F.col("block")).alias("i"), F.greatest(b, F.col("block")).alias("j")))
    dealt = dealt.select("key", F.explode(pairs).alias("piece"), "line_hash").join(texts, "line_hash")
    groups = dealt.groupBy("key", "piece").agg(F.collect_list(F.struct("line_hash", F.col("line").cast("binary").alias("line"))).alias("lines"))

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for group in batch.column(0):
                rows = group.as_py()
                links = list(_spanning_links([r["line_hash"] for r in rows], [r["line"] for r in rows], max_edits, chars_per_edit))
                yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], ["u", "v"])

    return groups.where(F.size("lines") > 1).select("lines").mapInArrow(link, "u bigint, v bigint").distinct()


def deduplicate_lines(docs: DataFrame, max_edits: int = MAX_EDITS, chars_per_edit: int = CHARS_PER_EDIT,
                      max_bucket: int = MAX_BUCKET, carried: Sequence[str] = ()) -> DataFrame:
    """Keep one line of every class of equal and nearly equal lines.

    Lines are classed together when chains of small steps join them: one edit for every `chars_per_edit`
    characters of the shorter line, `max_edits` at most. So the shortest lines are classed with equal ones only. The
    line kept is the first one in the document with the smallest doc_id. Returns
    doc_id, text (without the other lines), n_lines, n_removed and classes (position,
    class and whether removed, of each line whose class has several members), then the `carried` columns; one row per input
    row. Blank lines
    hold no text and stay, since they part paragraphs. A null text stays null with no lines. Rows that share
    a doc_id and their text do not count as copies of each other. Lines are told apart by 64-bit hashes.
    """
    rest = F.struct(F.lit(0).alias("_"), *carried).alias("rest")
    docs = docs.select(F.col("doc_id").cast("bigint"), "text", rest)
    row = F.xxhash64("doc_id", "text")
    lines = docs.select("doc_id", row.alias("row"), F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    lines = lines.where(F.col("line").rlike(r"\S")).withColumn("line_hash", F.xxhash64("line"))

    near = stored(connected_components(line_links(lines, max_edits, max_bucket, chars_per_edit)), "line-classes")
    places = lines.groupBy("line_hash").agg(F.min("doc_id").alias("first_id"), F.count("*").alias("n"))
    places = places.join(near.withColumnRenamed("node", "line_hash"), "line_hash", "left")
    places = stored(places.where("n > 1 or component is not null").select(
        "line_hash", F.coalesce("component", "line_hash").alias("class"), "first_id"), "repeated-lines")
    owners = places.groupBy("class").agg(F.min("first_id").alias("owner"))
    classes = places.join(owners, "class").select("line_hash", "class", "owner")

    found = lines.select("doc_id", "row", "pos", "line_hash").join(classes, "line_hash")
    found = found.groupBy("row", "doc_id", "owner", "class").agg(F.sort_array(F.collect_set("pos")).alias("at"))
    first = F.when(F.col("doc_id").eqNullSafe(F.col("owner")), F.col("at")[0])
    marked = F.transform("at", lambda p: F.struct(p.alias("line"), F.col("class"), (~p.eqNullSafe(first)).alias("removed")))
    found = found.groupBy(F.col("row").alias("r")).agg(F.array_sort(F.flatten(F.collect_list(marked))).alias("classes"))

    joined = docs.withColumn("row", row).join(found, F.col("row") == F.col("r"), "left")
    gone = F.transform(F.filter("classes", lambda c: c["removed"]), lambda c: c["line"])
    joined = joined.select("doc_id", "text", "rest", "classes", F.coalesce(gone, F.array().cast("array<int>")).alias("gone"))
    kept = F.filter(F.split("text", "\n"), lambda line, i: ~F.array_contains("gone", i))
    return joined.select(
        "doc_id", F.when(F.size("gone") > 0, F.array_join(kept, "\n")).otherwise(F.col("text")).alias("text"),
        F.coalesce(F.size(F.split("text", "\n")), F.lit(0)).alias("n_lines"), F.size("gone").alias("n_removed"), "classes",
        *[F.col("rest")[c].alias(c) for c in carried])


def documents_without_repeated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole documents table with one line left of each class."""
    return deduplicate_lines(spark.read.parquet(f"{tables_dir}/documents.parquet"))
