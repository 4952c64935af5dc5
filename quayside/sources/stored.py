"""Job output tables, stored as plain Spark folders that can be overwritten without risk of data loss."""

import json
from collections.abc import Callable, Iterable, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, lit
from pyspark.sql.types import StructType

from quayside.functions.text import NULL_PARTITION, partition_folder, sql_text
from quayside.session import (
    default_setting,
    wide_table_codegen,
    full_parallelism,
    resolve_run_folder,
)
from quayside.sources.formats import PARQUET, FileFormat
from quayside.sources.storage import Location
from quayside.sources.swap import PREFIX, Swap

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_DEFAULT_MAX_COLUMNS = 20_480

WriteTransform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class StoredTable:
    """A folder of data files, with Hive-style `column=value` partitions if `partition_by` is set.

    Any tool can read the folder. A sibling folder, `<path>.meta`, holds:

    * The schema, which cannot be recovered from CSV files or an empty table.
    * Staged files during a swap. If a run is interrupted at any point, `read` returns either the complete old
      table or the complete new one, and the next write finishes the swap.
    * Replaced files, under `retired`. These are never deleted.

    Concurrent writers are not supported. A folder containing unrelated files is never written to. Rows with the
    same `cluster_by` values are colocated in a few files to limit write amplification when they change.
    """

    spark: SparkSession
    path: str
    file_format: FileFormat = PARQUET
    partition_by: tuple[str, ...] = ()
    cluster_by: tuple[str, ...] = ()

    def schema(self) -> StructType | None:
        """Return the schema with partition columns last, or None if the table has never been written."""
        versions = self._schema_notes()
        return (
            StructType.fromJson(json.loads((self._meta / versions[-1]).read_note()))
            if versions
            else None
        )

    def exists(self) -> bool:
        """Return whether the table has been written, even if it is empty."""
        return bool(self._schema_notes())

    def has_files(self) -> bool:
        """Return whether the table has any data files."""
        return any(folder.data_names() for folder in self._folders())

    def partitions(self) -> list[str]:
        """List the first partition column's values from the folder names, as strings such as `2025-02-01`.

        This method and those that accept its result are meant for low-cardinality columns such as days or weeks.
        """
        prefix = f"{self.partition_by[0]}="
        names = {name for folder in self._folders() for name in folder.names()}
        return sorted(
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        )

    def partitions_of(self, rows: DataFrame) -> list[str]:
        """Return the distinct values of the first partition column in `rows`, as strings."""
        return sorted(
            str(value)
            for (value,) in rows.select(self.partition_by[0]).distinct().collect()
        )

    def only(self, rows: DataFrame, partitions: Iterable[str]) -> DataFrame:
        """Filter `rows` to the given `partitions`. For a stored table, all other partitions are pruned."""
        values = ", ".join(["NULL", *map(sql_text, partitions)])
        return rows.filter(f"string({self.partition_by[0]}) IN ({values})")

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the whole table, or only the given `partitions` without listing files in the others."""
        partition_names = (
            None
            if partitions is None
            else {f"{self.partition_by[0]}={value}" for value in partitions}
        )
        dfs = [
            self._load(
                folder,
                (
                    [""]
                    if partition_names is None
                    else sorted(partition_names.intersection(folder.names()))
                ),
            )
            for folder in self._folders()
        ]
        return reduce(DataFrame.union, dfs)

    def located(self, keys: DataFrame) -> DataFrame:
        """Read the partitions referenced by `keys`, adding each row's relative file path as `stored_file`."""
        self.recover()
        rows = self.read(self.partitions_of(keys) if self.partition_by else None)
        path = concat_ws(
            "/", *map(partition_folder, self.partition_by), "_metadata.file_name"
        )
        return rows.withColumn(
            "stored_file", path if rows.inputFiles() else lit(None).cast("string")
        )

    def files_holding(self, keys: DataFrame) -> list[str]:
        """Return the relative paths of files with rows matching `keys`, which must include any partition columns."""
        matches = self.located(keys).join(keys.distinct(), keys.columns, "left_semi")
        return sorted(
            path for (path,) in matches.select("stored_file").distinct().collect()
        )

    def read_files(self, paths: Sequence[str]) -> DataFrame:
        """Read the data files at the given relative paths."""
        return self._load(self._folder, paths)

    def declare(self, schema: StructType) -> None:
        """Register a schema before committing files that use it, so all files are readable with the latest version."""
        data_fields = [field for field in schema if field.name not in self.partition_by]
        schema = StructType(
            data_fields + [schema[name] for name in self.partition_by]
        ).toNullable()
        current_schema = self.schema()
        if current_schema is None and any(self._folder.names()):
            raise FileExistsError(
                f"{self.path} holds files that were not written as this table."
            )
        self._folder.make_folder()
        if schema != current_schema:
            (self._meta / f"schema-{len(self._schema_notes()):06d}.json").write_note(
                schema.json()
            )

    def append(self, rows: DataFrame) -> None:
        """Append `rows` as new files."""
        self.replace_files(rows, [])

    def write_partitions(
        self,
        rows: DataFrame,
        arrange: WriteTransform | None = None,
        nulls_to: "StoredTable | None" = None,
    ) -> None:
        """Overwrite only the partitions present in `rows` (dynamic partition overwrite).

        `nulls_to` must be a new table with the same format and layout on the same file system. Rows whose first
        partition column is null are routed there instead of to this table, without a second pass over the data.
        """
        if nulls_to is None:
            self._swap_in(rows, Location.data_names, arrange)
            return

        def move_null_partition(staging_folder: Location) -> list[str]:
            name = f"{self.partition_by[0]}={NULL_PARTITION}"
            if (staging_folder / name).exists():
                (staging_folder / name).move_to(nulls_to._folder / name)
            return staging_folder.data_names()

        # Register the schema first so that even the initial write is staged through a swap.
        if not self.exists():
            self.declare(rows.schema)
        nulls_to.declare(rows.schema)
        self._swap_in(rows, move_null_partition, arrange)

    def replace(
        self,
        rows: DataFrame,
        partitions: Sequence[str] | None = None,
        arrange: WriteTransform | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with `rows`.

        `rows` may be derived from this table. A specified partition with no matching rows ends up empty.
        `arrange` distributes the rows across write tasks, which determines the number of output files.
        """
        names = (
            None
            if partitions is None
            else [f"{self.partition_by[0]}={value}" for value in partitions]
        )
        self._swap_in(
            rows,
            lambda _: self._folder.data_names() if names is None else names,
            arrange,
        )

    def replace_files(self, rows: DataFrame, paths: Sequence[str]) -> None:
        """Replace the files at the given relative paths with `rows`, leaving all other files unchanged."""
        self._swap_in(rows, lambda _: paths)

    def recover(self) -> None:
        """Finish any swap left by an interrupted run. Call this before a read-modify-write."""
        for swap in Swap.unfinished(self._folder, self._meta):
            swap.finish()

    @cached_property
    def _folder(self) -> Location:
        return Location(self.spark, self.path)

    @cached_property
    def _meta(self) -> Location:
        return Location(self.spark, f"{self.path.rstrip('/')}.meta")

    def _folders(self) -> list[Location]:
        swap_folders = (
            swap.rest_of_table() for swap in Swap.unfinished(self._folder, self._meta)
        )
        return [self._folder, *filter(Location.exists, swap_folders)]

    def _schema_notes(self) -> list[str]:
        return sorted(
            name
            for name in self._meta.names()
            if name.startswith("schema-") and name.endswith(".json")
        )

    def _load(self, folder: Location, paths: Sequence[str]) -> DataFrame:
        schema = self.schema()
        if schema is None:
            raise FileNotFoundError(f"No table has been written to {self.path}.")
        if not paths:
            return empty_dataframe(self.spark, schema)
        reader = (
            self.file_format.reader(self.spark)
            .schema(schema)
            .option("basePath", folder.path)
        )
        reader = reader.option("maxColumns", max(len(schema), _DEFAULT_MAX_COLUMNS))
        # Cap listing parallelism; by default Spark launches one task per folder.
        with default_setting(
            self.spark,
            _LISTING_PARALLELISM_KEY,
            str(self.spark.sparkContext.defaultParallelism),
        ):
            return reader.load([f"{folder.path}/{path}" for path in paths])

    def _swap_in(
        self,
        rows: DataFrame,
        get_old_paths: Callable[[Location], Sequence[str]],
        arrange: WriteTransform | None = None,
    ) -> None:
        """Write `rows` once, in the table's format, and swap them into the table.

        `get_old_paths` takes the staging folder and returns the paths to replace.
        """
        self.recover()
        # Only the first write skips staging. On a retry, Spark would also commit the output left by a killed write.
        if not self.exists():
            self.declare(rows.schema)
            self._write(rows, self._folder, arrange)
            return
        with self._meta.scratch(PREFIX) as swap_folder:
            swap = Swap(self._folder, self._meta, swap_folder.path.rpartition("/")[2])
            self._write(rows, swap.incoming, arrange)
            self.declare(rows.schema)
            # For an unpartitioned table, Spark writes a file even when there are no rows.
            if (
                (paths := get_old_paths(swap.incoming))
                or self.partition_by
                or not self._load(swap.incoming, [""]).isEmpty()
            ):
                swap.begin(paths)
                swap.finish()

    def _write(
        self, rows: DataFrame, folder: Location, arrange: WriteTransform | None = None
    ) -> None:
        if arrange:
            rows = arrange(rows)
        elif keys := self.partition_by or self.cluster_by:
            # Rebalancing keeps a typical key in one file and splits a skewed key across several tasks.
            rows = rows.hint("rebalance", *keys)
        with wide_table_codegen(self.spark), (
            full_parallelism(self.spark) if self.partition_by else nullcontext()
        ):
            self.file_format.writer(rows).partitionBy(*self.partition_by).save(
                folder.path, mode="append"
            )


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame with the given schema that the optimizer recognizes as empty."""
    columns = [
        lit(None).cast(field.dataType).alias(field.name, metadata=field.metadata)
        for field in schema
    ]
    return spark.range(1).filter(lit(False)).select(*columns)


def store(
    rows: DataFrame, output: str | None, name: str, file_format: FileFormat = PARQUET
) -> DataFrame:
    """Overwrite the table `name` in the `output` folder with `rows` and read it back."""
    spark = rows.sparkSession
    table = StoredTable(
        spark, f"{resolve_run_folder(spark, output)}/{name}", file_format
    )
    table.replace(rows)
    return table.read()


def report(rows: DataFrame, output: str, name: str) -> None:
    """Like `store`, but skip the write if the table already contains exactly these rows, leaving its files as is."""
    table = StoredTable(rows.sparkSession, f"{output}/{name}")
    if (
        not table.exists()
        or not rows.exceptAll(table.read())
        .union(table.read().exceptAll(rows))
        .isEmpty()
    ):
        table.replace(rows)
