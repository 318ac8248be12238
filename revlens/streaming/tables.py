"""Tables that are replaced or merged into while others read them.

A table consists of parts. Each change writes the parts it touches into a
folder of its own and then publishes them by appending rows to a small commit
table. Readers take the last published version of every part. A stopped write
publishes nothing, so its folder is never read, and a repeated one starts from
the last whole version.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from revlens.operators.corpus import latest_versions

REVIEW_COLUMNS = ("review_id", "user_id", "business_id", "stars", "text", "posted_at", "useful")
# Parts of a merged table: a batch rewrites those that hold its reviews. Choose more for a larger table.
PARTS = 32
# The part that replaces all earlier ones. In a merged table it is empty and keeps the columns.
BASE = -1
_COMMIT = "number bigint, part int, parts int, folder string"


def _commits(spark: SparkSession, path: str) -> DataFrame | None:
    """All commits; None only when nothing was ever published."""
    try:
        return spark.read.schema(_COMMIT).parquet(f"{path}/commits")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def _current(commits: DataFrame | None) -> list[Row]:
    """The last commit of each part since the table was last replaced; one row for each part."""
    if commits is None:
        return []
    last = commits.groupBy("part").agg(F.max(F.struct("number", "parts", "folder")).alias("last")).select("part", "last.*").collect()
    since = max((r.number for r in last if r.part == BASE), default=0)
    return [r for r in last if r.number >= since]


def _commit(spark: SparkSession, path: str, current: Sequence[Row], parts: int, folders: dict[int, str]) -> None:
    """Publish the new folders of some parts together, in one file."""
    number = max((r.number for r in current), default=0) + 1
    rows = [(number, part, parts, folder) for part, folder in folders.items()]
    spark.createDataFrame(rows, _COMMIT).coalesce(1).write.mode("append").parquet(f"{path}/commits")


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Make `rows` the current version of the table at `path`."""
    spark, folder = rows.sparkSession, f"{path}/versions/{uuid.uuid4().hex}"
    rows.write.parquet(folder)
    _commit(spark, path, _current(_commits(spark, path)), 1, {BASE: folder})
    return spark.read.schema(rows.schema).parquet(folder)


def read_current(spark: SparkSession, path: str) -> DataFrame:
    """The last published version."""
    current = _current(_commits(spark, path))
    if not current:
        raise FileNotFoundError(f"nothing was published under {path}")
    base = next(r.folder for r in current if r.part == BASE)
    return spark.read.schema(spark.read.parquet(base).schema).parquet(*[r.folder for r in current])


def replaced_folders(spark: SparkSession, path: str) -> list[str]:
    """Folders that no new reader of the table opens: delete them once running readers are done."""
    commits = _commits(spark, path)
    used = {r.folder for r in _current(commits)}
    return [] if commits is None else sorted({r.folder for r in commits.select("folder").toLocalIterator()} - used)


def merge_latest(spark: SparkSession, path: str, deliveries: DataFrame, parts: int = PARTS) -> DataFrame:
    """Fold `deliveries` into the keyed review table at `path`; the latest version of a review wins.

    Reviews are dealt to parts by their id, and only the parts that `deliveries` touches are read
    and written. The first merge fixes their number. Merging is a max over (posted_at, text, stars,
    useful), so merging the same rows again, or in another order, gives the same table.
    """
    rows, folder = deliveries.select(*REVIEW_COLUMNS), f"{path}/versions/{uuid.uuid4().hex}"
    current, folders = _current(_commits(spark, path)), {}
    known = {r.part: r.folder for r in current if r.part != BASE}
    if current and current[0].parts > 1:
        parts = current[0].parts
    else:
        if current:
            rows = read_current(spark, path).select(*REVIEW_COLUMNS).unionByName(rows)
        folders[BASE] = f"{folder}/base"
        rows.limit(0).write.parquet(folders[BASE])

    part = F.pmod(F.xxhash64("review_id"), F.lit(parts)).cast("int")
    touched = [r.part for r in rows.select(part.alias("part")).distinct().collect()]
    earlier = [known[p] for p in touched if p in known]
    if earlier:
        rows = rows.unionByName(spark.read.schema(rows.schema).parquet(*earlier))
    if touched:
        latest = latest_versions(rows).select(*REVIEW_COLUMNS, part.alias("part"))
        latest.hint("rebalance", "part").write.partitionBy("part").parquet(f"{folder}/parts")
        folders |= {p: f"{folder}/parts/part={p}" for p in touched}
    if folders:
        _commit(spark, path, current, parts, folders)
    return read_current(spark, path)
