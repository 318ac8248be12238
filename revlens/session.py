"""Session settings and the shared work folder."""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution re-plans joins by their
# measured size and splits skewed join partitions; UTC keeps timestamps stable.
# Case mapping through the JVM instead of ICU gives the same lower-case words
# and spares each executor a long ICU start-up on its first lower().
RECOMMENDED_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "revlens", **conf: str) -> SparkSession:
    """Create (or reuse) a session with the recommended settings."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **conf}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by spark.checkpoint.dir.

    Jobs write their tables and reliable checkpoints below it, so every
    executor can reach them. The setting must be present; set it for the
    cluster (or, in tests, to a scratch folder). A folder given to
    SparkContext.setCheckpointDir serves when the setting is absent.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    return root.rstrip("/")


# Version of the on-disk layout of job outputs and checkpoints; a change of
# layout gets fresh folders instead of resuming from incompatible state.
LAYOUT_VERSION = "v3"


def stable_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """The folder that holds what `job` keeps between runs over the same inputs, such as stream progress."""
    digest = hashlib.sha1("\0".join(inputs).encode("utf-8")).hexdigest()[:12]
    return f"{checkpoint_root(spark)}/revlens/{LAYOUT_VERSION}/{job}/{digest}"


def work_path(spark: SparkSession, job: str, *inputs: str) -> str:
    """A fresh output folder for one run of a job.

    No run writes where another one wrote, so results that are still being
    read stay whole when the same job runs again.
    """
    return f"{stable_path(spark, job, *inputs)}/{uuid.uuid4().hex}"
