"""Materialization of intermediate results in the shared folder.

A DataFrame used by several steps is computed only once. Unlike a cache, a materialized table survives executor
loss, truncates the query plan, and gives the optimizer a known size for downstream steps.
"""

import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import DataFrame, SparkSession

from quayside.session import (
    default_settings,
    wide_table_codegen,
    resolve_run_folder,
    get_shared_folder,
)
from quayside.sources.storage import Location


def materialize(rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
    """Write `rows` to a new folder and read them back. The folder is retained, so a job's result can depend on it.

    With `bucket_by`, downstream joins and aggregations on that column do not shuffle these rows.
    """
    return _write_and_reload(
        rows, resolve_run_folder(rows.sparkSession), rows.sparkSession, bucket_by
    )


@contextmanager
def written(
    rows: DataFrame, spark: SparkSession | None = None, bucket_by: str | None = None
) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files if the block succeeds. `spark` overrides the session used to read."""
    spark = spark or rows.sparkSession
    with Location(spark, get_shared_folder(spark)).scratch("quayside-step-") as folder:
        yield _write_and_reload(rows, folder.path, spark, bucket_by)


class Scratch(ExitStack):
    """Manages a multi-step job's temporary tables (see `written`). Each lasts until released or the block exits.

    `settings` are applied within the block as defaults and do not override values set on the session.
    """

    def __init__(
        self, spark: SparkSession, settings: Mapping[str, str] | None = None
    ) -> None:
        super().__init__()
        self._tables: dict[DataFrame, ExitStack] = {}
        self.enter_context(default_settings(spark, settings or {}))

    def table(self, rows: DataFrame, bucket_by: str | None = None) -> DataFrame:
        """Materialize `rows` as a temporary table and return it."""
        cleanup_stack = self.enter_context(ExitStack())
        table = cleanup_stack.enter_context(written(rows, bucket_by=bucket_by))
        self._tables[table] = cleanup_stack
        return table

    def release(self, *tables: DataFrame) -> None:
        """Delete temporary tables created in this block that are no longer needed."""
        for table in tables:
            self._tables.pop(table).close()

    def replace(self, table: DataFrame, rows: DataFrame) -> DataFrame:
        """Materialize `rows` for the next loop iteration, then release the previous iteration's `table`."""
        new_table = self.table(rows)
        self.release(table)
        return new_table


def _write_and_reload(
    rows: DataFrame, folder: str, spark: SparkSession, bucket_by: str | None
) -> DataFrame:
    if bucket_by:
        return _write_and_reload_bucketed(rows, folder, spark, bucket_by)
    with wide_table_codegen(rows.sparkSession):
        rows.write.parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def _write_and_reload_bucketed(
    rows: DataFrame, folder: str, spark: SparkSession, key: str
) -> DataFrame:
    """Write `rows` bucketed by `key` and read them back.

    Bucketing requires a catalog table. The DataFrame retains the bucket spec, so the catalog entry is dropped
    after loading; the data files remain.
    """
    name = f"quayside_{uuid.uuid4().hex}"
    num_buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows.repartition(num_buckets, key).write.bucketBy(num_buckets, key).saveAsTable(
        name, format="parquet", path=folder
    )
    table = spark.table(name)
    spark.sql(f"DROP TABLE {name}")
    return table
