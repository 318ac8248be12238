"""Input tables stored as one Parquet dataset per name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read table `name` from `tables_dir`; column pruning and filters reach the scan."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema, max_files: int | None = None) -> DataFrame:
    """Read table `name` as a file stream with an explicit schema.

    The table may be a single file or a folder of files; new files that
    appear under it are picked up as they arrive.
    """
    reader = spark.readStream.schema(schema)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet*")
