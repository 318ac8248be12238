"""From raw documents to a training mix, in five stages that each read what the last one wrote."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from revlens.llm import decontamination, lines, mixing, simhash, toxicity
from revlens.llm.store import stored
from revlens.operators.lookup import small_side

MAX_BROADCAST_ROWS = 1_000_000


def _keyed(docs: DataFrame) -> DataFrame:
    """(key, place, row): each row as a struct, so that no column name clashes, with a key that no other row has.

    That key is the doc_id. Only rows whose doc_id is null or repeated are written to a table of their own,
    where their place in the files tells them apart; all others are read from `docs` again whenever they are needed.
    """
    unclear = stored(docs.groupBy("doc_id").count().where("count > 1 or doc_id is null").select(F.col("doc_id").alias("unclear_id")), "unclear-ids")
    unclear, same = small_side(unclear, MAX_BROADCAST_ROWS), F.col("id").eqNullSafe(F.col("unclear_id"))
    rows = docs.select(F.col("doc_id").alias("id"), F.struct(*docs.columns).alias("row"))
    placed = rows.withColumn("place", F.monotonically_increasing_id()).join(unclear, same, "left_semi")
    placed = stored(placed.select(F.xxhash64("place", F.lit("row")).alias("key"), "place", "row"), "unclear-rows")
    clear = rows.join(unclear, same, "left_anti")
    return clear.select(F.col("id").cast("bigint").alias("key"), F.lit(None).cast("bigint").alias("place"), "row").union(placed)


def _by_key(keyed: DataFrame) -> DataFrame:
    return keyed.select(F.col("key").alias("doc_id"), "row.text")


def _without(keyed: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of `keyed` but for the given keys."""
    return keyed.join(small_side(stored(keys, "dropped-rows"), MAX_BROADCAST_ROWS), "key", "left_anti").select("row.*")


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the lexicon learned from the labels table scores as toxic."""
    return toxicity.without_toxic(docs, toxicity.learn_from(docs, spark.read.parquet(f"{sf_dir}/labels.parquet")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave one line of each class of nearly equal lines; documents stay, even when emptied."""
    rows = docs.select("doc_id", "text", F.struct(*docs.columns).alias("row"))
    changed = {"text": F.col("text"), "n_chars": F.length("text").cast("bigint")}
    kept = lines.deduplicate_lines(rows, carried=["row"])
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row of each near-duplicate group: the one with the smallest id, null ids last."""
    keyed = _keyed(docs)
    groups = simhash.near_duplicates(_by_key(keyed)).select(F.col("doc_id").alias("key"), "component_id")
    rank = F.struct(F.col("doc_id").isNull(), "doc_id", "place", "key")
    groups = stored(groups.join(keyed.select("key", "place", "row.doc_id"), "key"), "groups")
    first = groups.groupBy("component_id").agg(F.min(rank)["key"].alias("key"))
    return _without(keyed, groups.select("key").join(first, "key", "left_anti"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark item."""
    keyed = _keyed(docs)
    report = decontamination.contamination(_by_key(keyed), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return _without(keyed, report.where("contaminated").select(F.col("doc_id").alias("key")))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source's share of the mix: the documents taken, with their number in the last column, `copies`.

    Reruns agree. Rows that have no doc_id of their own are told apart by their order in the files.
    """
    keyed = _keyed(docs)
    taken = mixing.mix(keyed.select(F.col("key").alias("doc_id"), "row.source", "row.text")).where("copies > 0")
    joined = keyed.join(taken.select(F.col("doc_id").alias("key"), "copies"), "key")
    return joined.select(*[F.col("row")[c].alias(c) for c in docs.columns if c != "copies"], "copies")


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("SimHash near-dedup", drop_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("mixing sources", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table, writing and rereading the rows between them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
