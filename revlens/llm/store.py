"""Intermediate tables kept in the shared folder, so lost executors cost no recomputation."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame

from revlens.session import checkpoint_root


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write `df` to a fresh Parquet folder below spark.checkpoint.dir and read it back.

    The returned frame starts from the files: later steps neither repeat the
    work above it nor depend on the executors that did it.
    """
    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/revlens-llm/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)

