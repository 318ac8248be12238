"""Merkle manifest of a document collection: one digest that vouches for every row.

Documents are leaves, ordered by doc_id within their language. A bitmap of the ids gives
each leaf its place without sorting. Runs of FANOUT neighbours are hashed level by level up to one
subroot for each language, and the subroots up to one root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.store import stored
from revlens.operators.lookup import small_side

FANOUT = 8
# Bitmap words whose popcounts are added up in one window, as a power of two.
BLOCK_BITS = 12
MAX_BROADCAST_ROWS = 1_000_000
LEAF_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


@dataclass
class Manifest:
    """The id bitmaps, the lowest runs with their paths, and each language's subroot, root and path between them."""

    languages: DataFrame
    words: DataFrame
    runs: DataFrame


def _sha(*texts: Column) -> Column:
    return F.sha2(F.concat(*texts), 256)


def leaves(docs: DataFrame) -> DataFrame:
    """(doc_id, lang, leaf) of every row.

    A leaf is the SHA-256 of the row's fields, each written as its byte count, a colon and its value, or as `-` if null.
    """
    texts = [F.col(c).cast("string") for c in LEAF_FIELDS]
    fields = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return docs.select(F.col("doc_id").cast("bigint"), F.col("lang").cast("string"), _sha(*fields).alias("leaf"))


def _word_and_bit() -> tuple[Column, Column]:
    """The 64-bit word of the bitmap that holds doc_id, and its bit there. Null counts as the smallest id."""
    # With the sign bit flipped, words are never negative and ascend with the ids.
    key = F.coalesce(F.col("doc_id").bitwiseXOR(F.lit(-(1 << 63))), F.lit(0))
    return F.shiftrightunsigned(key, 6), key.bitwiseAND(F.lit(63)).cast("int")


def _shifted(value: int, bit: Column) -> Column:
    return F.call_function("shiftleft", F.lit(value).cast("bigint"), bit)


def _with_ranks(counts: DataFrame) -> DataFrame:
    """Add `before` to (tree, word, n): the sum of n over the tree's smaller words.

    The sums run inside blocks of bounded size; what comes before a block is found the same way.
    """
    block = F.shiftright("word", BLOCK_BITS)
    inside = Window.partitionBy("tree", block).orderBy("word").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("before", F.coalesce(F.sum("n").over(inside), F.lit(0)))
    blocks = stored(counts.groupBy("tree", block.alias("word")).agg(F.sum("n").alias("n")), "id-blocks")
    if blocks.groupBy("tree").count().where("count > 1").isEmpty():
        return counts
    above = _with_ranks(blocks).select(F.col("tree").alias("t"), F.col("word").alias("block"), F.col("before").alias("base"))
    joined = counts.join(above, (F.col("tree") == F.col("t")) & (block == F.col("block")))
    return joined.select("tree", "word", *[c for c in counts.columns if c not in ("tree", "word", "before")],
                         (F.col("before") + F.col("base")).alias("before"))


def _placed(rows: DataFrame, languages: DataFrame, words: DataFrame) -> DataFrame:
    """Add tree and place (the rank of doc_id in its language) to (doc_id, lang, leaf); null where the bitmap lacks the id."""
    names = small_side(languages.select(F.col("lang").alias("name"), "tree"), MAX_BROADCAST_ROWS)
    rows = rows.join(names, F.col("lang").eqNullSafe(F.col("name")), "left")
    word, bit = _word_and_bit()
    found = words.withColumnRenamed("tree", "t")
    rows = rows.join(found, (F.col("tree") == F.col("t")) & (word == F.col("word")), "left")
    smaller = F.bit_count(F.col("bits").bitwiseAND(F.bitwise_not(_shifted(-1, bit))))
    place = F.when(F.col("bits").bitwiseAND(_shifted(1, bit)) != 0, F.col("before") + smaller)
    return rows.select("doc_id", "lang", "leaf", "tree", place.alias("place"))


def _levels(nodes: DataFrame, most: int) -> tuple[list[DataFrame], DataFrame]:
    """Hash runs of neighbours until each tree has one node left. Returns the runs of every level, and the roots.

    `nodes` has tree, place, digest and size (the tree's number of nodes, at most `most`). A run has a slot
    for each node, keyed by its place. Of several digests for one place the smallest counts.
    """
    levels, roots = [], nodes.where("size = 1").groupBy("tree").agg(F.min("digest").alias("digest"))
    while most > 1:
        slots = [F.min(F.when(F.col("place") % FANOUT == i, F.col("digest"))) for i in range(FANOUT)]
        runs = nodes.where("size > 1").groupBy("tree", F.expr(f"place div {FANOUT}").alias("run"), "size")
        levels.append(stored(runs.agg(F.array_compact(F.array(*slots)).alias("digests")), "digest-runs"))
        most = -(-most // FANOUT)
        nodes = levels[-1].select("tree", F.col("run").alias("place"), _sha(F.concat_ws("", "digests")).alias("digest"),
                                  F.expr(f"(size + {FANOUT - 1}) div {FANOUT}").alias("size"))
        roots = roots.union(nodes.where("size = 1").select("tree", "digest"))
    return levels, roots


def _step(slot: Column) -> Column:
    """What stands before and after a slot in its run."""
    return F.struct(F.concat_ws("", F.slice("digests", F.lit(1), slot)).alias("before"),
                    F.concat_ws("", F.slice("digests", slot + 2, F.lit(FANOUT))).alias("after"))


def _no_path() -> Column:
    return F.array().cast("array<struct<before:string,after:string>>")


def _node_paths(runs: DataFrame) -> DataFrame:
    """(t, place, node_path) for each node of runs that know the path above them."""
    nodes = runs.withColumn("slot", F.explode(F.sequence(F.lit(0), F.size("digests") - 1)))
    return nodes.select(F.col("tree").alias("t"), (F.col("run") * FANOUT + F.col("slot")).alias("place"),
                        F.concat(F.array(_step(F.col("slot"))), "path").alias("node_path"))


def _with_paths(levels: list[DataFrame]) -> DataFrame:
    """The lowest runs, each with the steps from its own node up to the tree's root."""
    runs = levels[-1].withColumn("path", _no_path())
    for below in levels[-2::-1]:
        joined = below.join(_node_paths(runs), (F.col("tree") == F.col("t")) & (F.col("run") == F.col("place")), "left")
        runs = joined.select("tree", "run", "digests", F.coalesce("node_path", _no_path()).alias("path"))
    return runs.select("tree", "run", "digests", "path")


def build(docs: DataFrame) -> Manifest:
    """Hash every row of `docs` into a manifest.

    `docs` has doc_id, source, lang, n_chars and text; further columns do not count. Rows with the same
    language and id share one place, which the smallest of their leaf digests takes. A null id comes before all
    others. An empty table gives a manifest without languages. One row for each language passes through one task.
    """
    rows = stored(leaves(docs), "leaves")
    order = Window.orderBy(F.asc_nulls_first("lang"))
    names = stored(rows.select("lang").distinct().select("lang", (F.row_number().over(order) - 1).cast("bigint").alias("tree")), "languages")
    named = rows.join(small_side(names.withColumnRenamed("lang", "name"), MAX_BROADCAST_ROWS), F.col("lang").eqNullSafe(F.col("name")))
    word, bit = _word_and_bit()
    words = named.groupBy("tree", word.alias("word")).agg(F.bit_or(_shifted(1, bit)).alias("bits"))
    words = stored(words.withColumn("n", F.bit_count("bits").cast("bigint")), "id-bitmaps")
    words = stored(_with_ranks(words).drop("n"), "id-ranks")

    sizes = stored(words.groupBy("tree").agg(F.sum(F.bit_count("bits")).alias("size")), "tree-sizes")
    counted = small_side(sizes.withColumnRenamed("tree", "t"), MAX_BROADCAST_ROWS)
    nodes = _placed(rows, names, words).join(counted, F.col("tree") == F.col("t")).select("tree", "place", F.col("leaf").alias("digest"), "size")
    levels, subroots = _levels(nodes, sizes.agg(F.max("size")).first()[0] or 0)
    if levels:
        runs = _with_paths(levels)
    else:
        runs = nodes.where("false").select("tree", F.col("place").alias("run"), F.array("digest").alias("digests"), _no_path().alias("path"))

    subroots = stored(subroots, "subroots")
    count = subroots.count()
    tops = subroots.select(F.lit(0).cast("bigint").alias("tree"), F.col("tree").alias("place"), "digest", F.lit(count).cast("bigint").alias("size"))
    levels, root = _levels(tops, count)
    languages = names.join(subroots.select(F.col("tree").alias("n"), F.col("digest").alias("subroot")), F.col("tree") == F.col("n"))
    if levels:
        languages = languages.join(_node_paths(_with_paths(levels)), F.col("tree") == F.col("place"))
    else:
        languages = languages.withColumn("node_path", _no_path())
    top = root.first()
    languages = languages.select("lang", "tree", "subroot", F.lit(top["digest"] if top else None).cast("string").alias("root"),
                                 F.col("node_path").alias("language_path"))
    return Manifest(stored(languages, "language-roots"), words, runs)


def verify(received: DataFrame, manifest: Manifest) -> DataFrame:
    """Check every row of a delivered copy against the manifest of the original.

    The row's own digest is hashed with the original's other digests, run by run, up to a root. The row is
    unchanged when that root is the manifest's. Returns doc_id, leaf (the original's), received_leaf, subroot, root,
    proof_sha256 (digest of all those other digests), folded_root and verified, one row per received row. Rows whose
    language and id the original lacks are not verified; their language's roots are given if it is known, the rest is null.
    """
    rows = _placed(leaves(received), manifest.languages, manifest.words)
    rows = rows.withColumnsRenamed({"tree": "own_tree", "leaf": "received_leaf"})
    languages = small_side(manifest.languages.drop("lang"), MAX_BROADCAST_ROWS)
    rows = rows.join(languages, F.col("own_tree") == F.col("tree"), "left").drop("tree")
    run = F.expr(f"place div {FANOUT}")
    rows = rows.join(manifest.runs, (F.col("own_tree") == F.col("tree")) & (run == F.col("run")), "left")

    slot = (F.col("place") % FANOUT).cast("int")
    in_run = F.when(F.col("digests").isNotNull(), F.concat(F.array(_step(slot)), "path")).otherwise(_no_path())
    original = F.when(F.col("digests").isNotNull(), F.get("digests", slot)).otherwise(F.col("subroot"))
    known = F.col("place").isNotNull()
    rows = rows.select("doc_id", F.when(known, original).alias("leaf"), "received_leaf", "subroot", "root",
                       F.when(known, F.concat(in_run, "language_path")).alias("whole_path"))
    proof = F.sha2(F.concat_ws("", F.transform("whole_path", lambda s: F.concat(s["before"], s["after"]))), 256)
    folded = F.aggregate("whole_path", F.col("received_leaf"), lambda digest, s: _sha(s["before"], digest, s["after"]))
    rows = rows.withColumn("folded_root", folded)
    return rows.select("doc_id", "leaf", "received_leaf", "subroot", "root", F.when(F.col("whole_path").isNotNull(), proof).alias("proof_sha256"),
                       "folded_root", F.coalesce(F.col("folded_root") == F.col("root"), F.lit(False)).alias("verified"))
