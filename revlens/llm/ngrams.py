"""Documents whose sets of word n-grams are nearly equal, by an R-tree over token counts."""

from __future__ import annotations

import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from revlens.llm.components import connected_components
from revlens.llm.store import stored
from revlens.operators.lookup import small_side

SHINGLE_WORDS = 3
# Two sets link when 100 * intersection >= MIN_PERCENT * union.
MIN_PERCENT = 90
# Groups of tokens beyond those needed: linked sets agree in one more for each, so as many empty groups can be left out.
SPARE_GROUPS = 2
# Coordinates of the points in the tree.
GROUPS = 128
LEAF_POINTS = 16
FANOUT = 8
# Points of one box that a task searches at once; more are dealt to several pieces.
MAX_POINTS = 4096
MAX_BROADCAST_ROWS = 100_000
# Keys of texts that are sent to every task, so that only these texts are read for their sets.
MAX_TEXT_KEYS = 1_000_000
# Documents whose sets a task holds at once.
SLICE_ROWS = 1000
# Bytes of text that are split into words at once.
TEXT_CHUNK = 1 << 20
_SPACE = re.compile(rb"[\x20\x09-\x0D]")


def _mixed(hashes: np.ndarray) -> np.ndarray:
    hashes = (hashes ^ (hashes >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return hashes ^ (hashes >> np.uint64(29))


def shingle_set(text: bytes | None, width: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of `width` words; of the whole text if it has fewer words."""
    words, at, text = [np.empty(0, np.uint64)], 0, text or b""
    while at < len(text):
        space = _SPACE.search(text, min(len(text), at + TEXT_CHUNK))
        end = space.start() if space else len(text)
        words.append(np.fromiter(map(xxhash.xxh64_intdigest, text[at:end].lower().split()), np.uint64))
        at = end + 1
    hashes = np.concatenate(words)
    width = min(width, len(hashes))
    if not width:
        return hashes
    runs = np.full(len(hashes) - width + 1, width, np.uint64)
    for i in range(width):
        runs = _mixed(runs ^ hashes[i:i + len(runs)])
    return np.unique(runs)


@cache
def _bands(percent: int) -> list[int]:
    """Smallest set size of each band. A set links with sets of its own band and of the next ones on both sides.

    Bands are half as wide again as their start, or wider: then few sets come near the band below, and have boxes for both.
    """
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(max(starts[-1] * 3 // 2, starts[-1] * 100 // percent) + 1)
    return starts


def boxes(tokens: np.ndarray, percent: int = MIN_PERCENT) -> np.ndarray:
    """Keys of the boxes in which a set meets every other set that it links with.

    Linked sets differ in r tokens at most, r following from the smaller set's size. Deal all tokens
    to r + 1 + SPARE_GROUPS groups by their hash: the two sets agree in 1 + SPARE_GROUPS groups at least. A box stands
    for the exact content of one group. Empty groups, in which unrelated sets agree too, have a box only in sets with more
    than SPARE_GROUPS of them; else a linked set shares another box. r is taken from a band of sizes; the larger set may be one band higher, so each set is
    dealt for its own band, and for the one below if it can link with a set there. A band of sets too small to link with
    different ones has no box.
    """
    starts, found = _bands(percent), []
    own = bisect_right(starts, len(tokens)) - 1
    for band in range(max(0, own - 1), own + 1) if len(tokens) else ():
        largest = starts[band + 1] - 1
        most = (100 - percent) * largest // percent
        if not most or percent * len(tokens) > 100 * largest:
            continue
        groups = most + 1 + SPARE_GROUPS
        group = (tokens % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        sums = np.concatenate([[np.uint64(0)], np.cumsum(_mixed(tokens[order]), dtype=np.uint64)])
        sizes = np.bincount(group, minlength=groups)
        content = np.diff(sums[np.concatenate([[0], np.cumsum(sizes)])])
        keys = _mixed(_mixed(content) ^ (np.arange(groups, dtype=np.uint64) + np.uint64(band << 40)))
        found.append(keys if np.count_nonzero(sizes == 0) > SPARE_GROUPS else keys[sizes > 0])
    return np.concatenate(found).view(np.int64) if found else np.empty(0, np.int64)


def _needed(a: np.ndarray | int, b: np.ndarray | int, percent: int) -> np.ndarray | int:
    """Smallest intersection with which sets of a and b tokens link."""
    return -(-percent * (a + b) // (100 + percent))


class CountTree:
    """A packed R-tree over count vectors: how many tokens a set has in each group of tokens.

    The intersection of two sets is at most the sum of the smaller counts. A node keeps the largest count of
    each coordinate and the range of set sizes below it, so one sum bounds all sets in it.
    """

    def __init__(self, counts: np.ndarray, sizes: np.ndarray, percent: int = MIN_PERCENT) -> None:
        self.order, self.percent = self._packed(counts), percent
        top, low, high = counts[self.order], sizes[self.order], sizes[self.order]
        self.levels = [(top, low, high)]
        step = LEAF_POINTS
        while len(top) > 1:
            at = np.arange(0, len(top), step)
            top, low, high = np.maximum.reduceat(top, at), np.minimum.reduceat(low, at), np.maximum.reduceat(high, at)
            self.levels.append((top, low, high))
            step = FANOUT

    @staticmethod
    def _packed(counts: np.ndarray) -> np.ndarray:
        """Order the points by halving them along their widest coordinate, down to one leaf."""
        done, left = [], [np.arange(len(counts))]
        while left:
            part = left.pop()
            if len(part) <= LEAF_POINTS:
                done.append(part)
                continue
            inside = counts[part]
            part = part[np.argsort(inside[:, np.argmax(np.ptp(inside, axis=0))], kind="stable")]
            # Whole leaves on the left keep the leaves of the packed tree full.
            cut = -(-len(part) // (2 * LEAF_POINTS)) * LEAF_POINTS
            left += [part[cut:], part[:cut]]
        return np.concatenate(done) if done else np.empty(0, np.int64)

    def search(self, counts: np.ndarray, size: int) -> np.ndarray:
        """Numbers of all points that may link with the given one."""
        least = -(-self.percent * size // 100)
        nodes = np.arange(len(self.levels[-1][0]))
        for level in range(len(self.levels) - 1, -1, -1):
            top, low, high = (column[nodes] for column in self.levels[level])
            bound = np.minimum(top, counts).sum(axis=1)
            fits = (high >= least) & (low * self.percent <= 100 * size) & (bound >= _needed(size, np.maximum(low, least), self.percent))
            nodes = nodes[fits]
            if level:
                step = LEAF_POINTS if level == 1 else FANOUT
                nodes = (nodes[:, None] * step + np.arange(step)).ravel()
                nodes = nodes[nodes < len(self.levels[level - 1][0])]
        return self.order[nodes]


def _node(tokens: np.ndarray) -> int | None:
    """The number of a set; an empty one has none."""
    return xxhash.xxh64_intdigest(tokens.tobytes()) - (1 << 63) if len(tokens) else None


def _texts(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("binary")
    return docs.select(F.col("doc_id").cast("bigint"), text.alias("text"), F.xxhash64(text).alias("text_key"))


def _sets(docs: DataFrame, width: int, percent: int) -> DataFrame:
    """(doc_id, text_key, node, n, boxes) of every row; equal sets have the same node, a text without words has none.

    The tokens are left out, since they take more room than the texts. Of equal sets in one task, the first has the boxes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {None}
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, len(b), SLICE_ROWS)):
            nodes, sizes, found = [], [], []
            for text in batch.column(1):
                tokens = shingle_set(text.as_py(), width)
                nodes.append(_node(tokens))
                sizes.append(len(tokens))
                found.append(boxes(tokens if nodes[-1] not in seen else tokens[:0], percent))
                seen.add(nodes[-1])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(2), pa.array(nodes, pa.int64()), pa.array(sizes, pa.int64()), _lists(found)],
                ["doc_id", "text_key", "node", "n", "boxes"])

    return _texts(docs).mapInArrow(run, "doc_id bigint, text_key bigint, node bigint, n bigint, boxes array<bigint>")


def _lists(arrays: list[np.ndarray]) -> pa.Array:
    offsets = np.cumsum([0, *map(len, arrays)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate([np.empty(0, np.int64), *arrays])))


def _box_members(sets: DataFrame) -> DataFrame:
    """(box, node, hub) for every box that different sets share, each node once; the hub is the smallest node."""
    inside = Window.partitionBy("box").orderBy("node")
    whole = inside.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    entries = sets.select(F.explode("boxes").alias("box"), "node").select(
        "box", "node", F.min("node").over(whole).alias("hub"), F.max("node").over(whole).alias("last"), F.lag("node").over(inside).alias("before"))
    return entries.where("hub <> last and (before is null or before <> node)").select("box", "node", "hub")


def _tokens_of(docs: DataFrame, keys: DataFrame, width: int) -> DataFrame:
    """(node, tokens), once for each set of the texts with the given keys."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = {None}
        for batch in (b.slice(at, SLICE_ROWS) for b in batches for at in range(0, len(b), SLICE_ROWS)):
            sets = {}
            for text in batch.column(0):
                tokens = shingle_set(text.as_py(), width)
                if (node := _node(tokens)) not in seen:
                    sets[node] = tokens.view(np.int64)
                    seen.add(node)
            yield pa.RecordBatch.from_arrays([pa.array(sets, pa.int64()), _lists([*sets.values()])], ["node", "tokens"])

    texts = _texts(docs).join(small_side(keys, MAX_TEXT_KEYS), "text_key", "left_semi").select("text")
    found = texts.mapInArrow(run, "node bigint, tokens array<bigint>")
    return stored(found.groupBy("node").agg(F.first("tokens").alias("tokens")), "token-sets")


def _linked(pairs: DataFrame, tokens: DataFrame, percent: int) -> DataFrame:
    """The pairs (u, v) whose sets link."""
    pairs = stored(pairs, "pairs")
    wanted = small_side(pairs.select(F.explode(F.array("u", "v")).alias("node")).distinct(), MAX_BROADCAST_ROWS)
    tokens = tokens.join(wanted, "node", "left_semi")
    left, right = (tokens.select(F.col("node").alias(n), F.col("tokens").alias(t)) for n, t in (("u", "a"), ("v", "b")))
    common = F.size(F.array_intersect("a", "b"))
    joined = pairs.join(left, "u").join(right, "v")
    return joined.where(common * (100 + percent) >= percent * (F.size("a") + F.size("b"))).select("u", "v")


def _candidates(members: DataFrame, tokens: DataFrame, percent: int, max_points: int) -> DataFrame:
    """Pairs (u, v) that share a box, are not connected yet and pass the bound of the count vectors.

    `members` has box, node, component and main. Two members of the main component need no search. The others are searched for in the tree of all members. Both sides
    are dealt to pieces of at most about `max_points`, so that a box of any size is bounded work for each task.
    """

    def points(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            counts = [np.bincount(np.array(t.as_py(), np.int64).view(np.uint64) >> np.uint64(57), minlength=GROUPS) for t in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), _lists(counts).cast(pa.list_(pa.int32()))], ["node", "counts"])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in batch.column(0):
                rows = piece.as_py()
                counts, parts = np.array([r["counts"] for r in rows]), np.array([r["component"] for r in rows])
                nodes, asks = np.array([r["node"] for r in rows]), np.array([r["asks"] for r in rows])
                index = np.flatnonzero(~asks)
                tree = CountTree(counts[index], counts[index].sum(axis=1), percent)
                for i in np.flatnonzero(asks):
                    near = index[tree.search(counts[i], int(counts[i].sum()))]
                    near = near[parts[near] != parts[i]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.minimum(nodes[near], nodes[i])), pa.array(np.maximum(nodes[near], nodes[i]))], ["u", "v"])

    apart = F.col("component") != F.col("main")
    sizes = members.groupBy("box").agg(F.count("*").alias("n"), F.count_if(apart).alias("n_apart")).where("n_apart > 0")
    blocks = [F.ceil(F.col(c) / max_points).cast("int") for c in ("n", "n_apart")]
    open_ = stored(members.join(sizes.select("box", blocks[0].alias("rows"), blocks[1].alias("columns")), "box"), "open-boxes")
    found = tokens.join(small_side(open_.select("node").distinct(), MAX_BROADCAST_ROWS), "node", "left_semi")
    found = stored(found.mapInArrow(points, "node bigint, counts array<int>"), "count-vectors")

    deal = F.xxhash64("node")
    every = F.lit(0), F.pmod(deal, "rows").cast("int"), F.explode(F.sequence(F.lit(0), F.col("columns") - 1))
    indexed = open_.select("box", "node", "component", F.lit(False).alias("asks"), every[1].alias("i"), every[2].alias("j"))
    asking = open_.where(apart).select("box", "node", "component", F.lit(True).alias("asks"), F.pmod(deal, "columns").cast("int").alias("j"),
                                       F.explode(F.sequence(F.lit(0), F.col("rows") - 1)).alias("i"))
    pieces = indexed.unionByName(asking).join(found, "node").groupBy("box", "i", "j")
    pieces = pieces.agg(F.collect_list(F.struct("node", "component", "asks", "counts")).alias("points"))
    return pieces.select("points").mapInArrow(search, "u bigint, v bigint").distinct()


def set_links(members: DataFrame, tokens: DataFrame, percent: int = MIN_PERCENT, max_points: int = MAX_POINTS) -> DataFrame:
    """Links (u, v) that connect the same nodes as all linked pairs do.

    Every set is first compared with one set of each of its boxes only, the hub: once with the first set, then with
    the one that has the most links, unless both link with the first. That connects groups of near copies without
    listing their pairs. What is left are boxes with several components, which the tree searches.
    """

    def to_hubs(rows: DataFrame) -> DataFrame:
        pairs = rows.where("node <> hub").select(F.least("node", "hub").alias("u"), F.greatest("node", "hub").alias("v"))
        return stored(_linked(pairs.distinct(), tokens, percent), "hub-links")

    links = to_hubs(members)
    degrees = stored(links.select(F.explode(F.array("u", "v")).alias("node")).groupBy("node").agg(F.count("*").alias("degree")), "degrees")
    # The hub is the smallest node of its box.
    tied = links.select(F.col("u").alias("hub"), F.col("v").alias("node"), F.lit(True).alias("tied"))
    members = members.join(small_side(tied, MAX_BROADCAST_ROWS), ["hub", "node"], "left").withColumn("tied", F.expr("tied is not null or node = hub"))
    hubs = members.join(small_side(degrees, MAX_BROADCAST_ROWS), "node").groupBy("box").agg(
        F.max(F.struct("degree", "node", "tied")).alias("most")).select("box", F.col("most.node").alias("central"), F.col("most.tied").alias("central_tied"))
    members = members.join(small_side(stored(hubs, "box-hubs"), MAX_BROADCAST_ROWS), "box", "left")
    others = members.where("central <> hub and not (tied and central_tied)").select("node", F.col("central").alias("hub"))
    links = links.union(to_hubs(others)).distinct()
    members = members.select("box", "node", F.coalesce("central", "hub").alias("hub"))

    groups = small_side(stored(connected_components(links), "link-groups"), MAX_BROADCAST_ROWS)
    members = members.join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    members = members.join(groups.withColumnsRenamed({"node": "hub", "component": "main"}), "hub", "left")
    members = members.withColumn("main", F.coalesce("main", "hub"))
    return links.union(_linked(_candidates(members, tokens, percent, max_points), tokens, percent))


def near_equal_documents(docs: DataFrame, width: int = SHINGLE_WORDS, percent: int = MIN_PERCENT, max_points: int = MAX_POINTS) -> DataFrame:
    """Group documents whose sets of `width`-word runs have a Jaccard similarity of `percent` / 100 or more.

    Returns doc_id, n_shingles (size of the set) and component_id, the smallest doc_id that a chain of links reaches,
    the document itself included. A text with fewer words counts as one run. Null texts and texts without
    words have an empty set and link with nothing. Rows with a null doc_id get the smallest other id of their
    group, or null. Repeated rows return as often as they came; further columns are ignored. Tokens are told apart by 64-bit hashes.
    `docs` is read twice: the second time only for texts that may link with others.
    """
    sets = stored(_sets(docs, width, percent), "shingle-sets")
    first = stored(sets.where("node is not null").groupBy("node").agg(F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key")), "distinct-sets")
    members = stored(_box_members(sets), "box-members")
    inside = small_side(members.select("node").distinct(), MAX_BROADCAST_ROWS)
    tokens = _tokens_of(docs, stored(first.join(inside, "node", "left_semi").select("text_key"), "text-keys"), width)
    groups = stored(connected_components(set_links(members, tokens, percent, max_points)), "set-groups")
    labelled = groups.join(first, "node")
    lowest = labelled.groupBy("component").agg(F.min("first_id").alias("lowest"))
    lowest = labelled.join(lowest, "component").select("node", "lowest")
    classes = first.join(lowest, "node", "left").select("node", F.coalesce("lowest", "first_id").alias("group_id"))
    return sets.select("doc_id", "node", "n").join(classes, "node", "left").select(
        "doc_id", F.col("n").alias("n_shingles"), F.coalesce("group_id", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of nearly equal documents of the whole documents table."""
    return near_equal_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
