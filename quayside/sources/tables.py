"""Readers for the input tables: one Parquet file or folder per table, named `<table>.parquet`."""

import re

from pyspark.sql import DataFrame, SparkSession

# Micro-batch input limit per core, so that a backlog is processed incrementally.
_BATCH_BYTES_PER_CORE = 256 * 1024**2


def table_path(data_dir: str, name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a batch DataFrame."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table as a stream of its existing files and any added later."""
    # Spark's file stream source treats a plain path as a directory, whereas a glob can also match a single file.
    escaped_dir = re.sub(r"([*?\[\]{}\\])", r"\\\1", data_dir)
    return (
        spark.readStream.schema(load_table(spark, data_dir, name).schema)
        .option(
            "maxBytesPerTrigger",
            _BATCH_BYTES_PER_CORE * spark.sparkContext.defaultParallelism,
        )
        .parquet(table_path(escaped_dir, "{" + name + "}"))
    )
