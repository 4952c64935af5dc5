"""DataFrame helpers for document keys, scratch tables and Arrow batch processing."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, crc32, lit

from quayside.llm.common.batches import Batches, split_batches, rebatch_by_group
from quayside.sources.scratch import Scratch

# Composite key that distinguishes documents even with null or duplicate ids. Sorts by id, with nulls last.
DOCUMENT_KEY = ["doc", "variant"]

_MAX_ID = 2**63 - 1
_SPARK_CONF = {
    # Every step writes its result to a table, so its shuffle files can be cleaned up.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
    "spark.sql.parquet.compression.codec": "zstd",
}


def scratch_workspace(spark: SparkSession, reader_batch_size: int = 1024) -> Scratch:
    """Create a workspace for one operator's scratch tables. Use a small `reader_batch_size` for large rows."""
    return Scratch(
        spark,
        {
            **_SPARK_CONF,
            "spark.sql.parquet.columnarReaderBatchSize": str(reader_batch_size),
        },
    )


def select_texts(docs: DataFrame) -> DataFrame:
    """Select only `doc_id` and `text` to avoid name collisions with internal columns. Null text becomes empty."""
    return docs.select(col("doc_id").cast("long"), text_or_empty("text").alias("text"))


def text_or_empty(name: str) -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def document_key() -> list[Column]:
    """Derive the `DOCUMENT_KEY` columns from `doc_id` and `text`."""
    return [
        coalesce(col("doc_id").cast("long"), lit(_MAX_ID)).alias("doc"),
        crc32(text_or_empty("text")).alias("variant"),
    ]


def per_key(rows: DataFrame, key: str, **figures: Column) -> DataFrame:
    """Compute per-key aggregates for joining back to rows with potentially skewed keys.

    The key is also emitted as an aggregate. Otherwise the join would reuse the aggregation's partitioning, and
    adaptive query execution (AQE) would not split a hot key across tasks.
    """
    agg_exprs = [
        expr.alias(name) for name, expr in {key: F.max(key), **figures}.items()
    ]
    return rows.groupBy(col(key).alias("grouped_by")).agg(*agg_exprs).drop("grouped_by")


def create_broadcast_table(
    spark: SparkSession, rows: Iterable[tuple[int, ...]], names: str
) -> DataFrame:
    """Create a broadcast-hinted DataFrame from a bounded list of integer rows. Column `names` are space-separated."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(names.split())).T
    return broadcast(spark.createDataFrame(pa.table(list(columns), names.split())))


def map_text_batches(
    rows: DataFrame,
    func: Callable[[pa.RecordBatch], dict],
    schema: str,
    column: str = "text",
    max_bytes: int = 1 << 19,
) -> DataFrame:
    """Apply `func` to each batch from `split_batches`. `func` must return the columns of `schema`, keyed by name."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(func(batch))
            for batch in split_batches(batches, column, max_bytes)
        )

    return rows.mapInArrow(process_partition, schema)


def map_groups(
    rows: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], Iterator[dict]],
    schema: str,
    max_rows: int = 1 << 14,
) -> DataFrame:
    """Repartition by an integer `key` and apply `func` to each `rebatch_by_group` batch. Group sizes must be bounded."""

    def process_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return (
            pa.record_batch(columns)
            for batch in rebatch_by_group(batches, key, max_rows)
            for columns in func(batch)
        )

    return (
        rows.repartition(key)
        .sortWithinPartitions(key)
        .mapInArrow(process_partition, schema)
    )
