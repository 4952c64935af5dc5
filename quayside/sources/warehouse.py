"""Warehouse tables: stored tables registered in the session catalog."""

import hashlib

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.text import sql_text
from quayside.sources.storage import Location
from quayside.sources.stored import StoredTable, store


class Warehouse:
    """The model tables under `<output>/warehouse`, exposed as a database in the session catalog.

    `database` defaults to a name derived from the folder path, so that two outputs never share a database.
    """

    def __init__(
        self, spark: SparkSession, output: str, database: str | None = None
    ) -> None:
        self.spark = spark
        # Use the fully qualified path, because the catalog would resolve a relative one against its own directory.
        self.folder = Location(spark, output).prefix + "warehouse"
        self.database = (
            database
            or f"quayside_{hashlib.sha256(self.folder.encode()).hexdigest()[:12]}"
        )

    def table(self, name: str, partition_by: tuple[str, ...] = ()) -> StoredTable:
        """Return the `StoredTable` backing a warehouse table. Call `register` after writing to it."""
        return StoredTable(
            self.spark, f"{self.folder}/{name}", partition_by=partition_by
        )

    def register(self, table: StoredTable) -> str:
        """Sync the catalog with a table's files and return the table's qualified name."""
        name = f"{self.database}.{table.path.rpartition('/')[2]}"
        partition_clause = (
            f"PARTITIONED BY ({', '.join(table.partition_by)})"
            if table.partition_by
            else ""
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {self.database} LOCATION {sql_text(self.folder)}"
        )
        schema_ddl = table.schema().toDDL()
        comment = f"Built by Quayside in {table.path}"
        if self.spark.catalog.tableExists(name):
            if self.spark.catalog.getTable(name).description != comment:
                raise FileExistsError(f"{name} is not a table of this warehouse.")
            if self.spark.table(name).schema.toDDL() != schema_ddl:
                # The table is external, so this drops only the catalog entry, not the data.
                self.spark.sql(f"DROP TABLE {name}")
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({schema_ddl}) USING parquet {partition_clause} "
            f"COMMENT {sql_text(comment)} LOCATION {sql_text(table.path)}"
        )
        if table.partition_by:
            self.spark.sql(f"REPAIR TABLE {name} SYNC PARTITIONS")
        self.spark.catalog.refreshTable(name)
        return name

    def save(self, name: str, df: DataFrame) -> str:
        """Overwrite an entire warehouse table and return its qualified name."""
        table = self.table(name)
        table.replace(df)
        return self.register(table)


def export_table(spark: SparkSession, name: str, folder: str) -> DataFrame:
    """Export a catalog table as Parquet to `<folder>/<table>`, overwriting any previous export, and read it back.

    `name` is a one-, two- or three-part identifier. An unknown name raises `LookupError` and leaves the
    previous export in place.
    """
    if not spark.catalog.tableExists(name):
        raise LookupError(f"There is no table named {name}.")
    return store(spark.table(name), folder, name.rpartition(".")[2].strip("`"))
