"""Distributed listing, reading and writing of individual files, represented as DataFrame rows.

Spark's built-in data sources do not cover these needs. Its writers choose the file names and commit each folder
from a single machine. Its `binaryFile` reader also lists on a single machine, reads only whole files, and skips
empty files, which must be reported.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager
from functools import partial
from itertools import chain, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    explode_outer,
    length,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    substring,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType

from quayside.functions.arrays import let
from quayside.session import default_setting, full_parallelism
from quayside.sources.blobs import (
    BlobFolder,
    batch_by_size,
    prefetch_ordered,
    joined_lines,
)
from quayside.sources.storage import Location

Batches = Iterator[pa.RecordBatch]

# Object stores have high latency but handle concurrency well, so each task keeps several requests in flight.
_REQUESTS_PER_TASK = 8
_BYTES_PER_TASK = 128 * 1024**2
_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 2 * 1024**2
_BYTES_PER_PART = 1024**2


def is_hidden(path: Column) -> Column:
    """Return whether any path segment starts with `.` or `_`, as marker, checksum and temporary files do."""
    return path.rlike("(^|/)[._]")


def small_arrow_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the Arrow batch size within the block. Use when evaluating `writing_files` or `writing_lines`."""
    return default_setting(
        spark, "spark.sql.execution.arrow.maxBytesPerBatch", str(_BYTES_PER_BATCH)
    )


def list_files(spark: SparkSession, root: str, recursive: bool = True) -> DataFrame:
    """List the files in `root` with their relative `path`, `size` and `modified_at` (UTC).

    The first two levels of subfolders are distributed across tasks, so a single large subfolder is listed in parallel.
    Returns no rows if `root` does not exist.
    """
    uri = Location(spark, root).uri
    entries = spark.sql(
        "SELECT '' AS path, NULL::bigint AS size, NULL::timestamp_ntz AS modified_at"
    )
    arrow_schema = to_arrow_schema(entries.schema)

    def expand_folders(batches: Batches, recurse: bool = False) -> Batches:
        list_entries = partial(BlobFolder(uri).entries, recursive=recurse)
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for batch in batches:
                batch_entries = batch.to_pylist()
                listings = pool.map(
                    list_entries,
                    [entry["path"] for entry in batch_entries if entry["size"] is None],
                )
                files = [entry for entry in batch_entries if entry["size"] is not None]
                rows = chain(files, chain.from_iterable(listings))
                while output_rows := list(islice(rows, _ROWS_PER_BATCH)):
                    yield pa.RecordBatch.from_pylist(output_rows, arrow_schema)

    entries = entries.mapInArrow(expand_folders, entries.schema)
    for recurse in (False, True) if recursive else ():
        repartitioned = entries.repartition(
            spark.sparkContext.defaultParallelism, "path"
        )
        entries = repartitioned.mapInArrow(
            partial(expand_folders, recurse=recurse), entries.schema
        )
    return entries.where(col("size").isNotNull())


def read_files(files: DataFrame, root: str) -> DataFrame:
    """Add the `content` of the small file at each relative `path`, or null if it is missing. No folder is listed."""
    return _map_blob_action(
        _repartition_by_size(files), root, BlobFolder.read, ["path"], "content binary"
    )


def read_orc_files(files: DataFrame, root: str, names: Sequence[str]) -> DataFrame:
    """Like `read_files` for string-only ORC files: repeat each input row per record and append the named columns."""
    uri = Location(files.sparkSession, root).uri

    def read_partition(batches: Batches) -> Batches:
        read_file = partial(BlobFolder(uri).read_orc, names=names)
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for batch in batches:
                tables = list(pool.map(read_file, batch["path"].to_pylist()))
                rows = batch.take(
                    np.repeat(np.arange(len(batch)), [len(table) for table in tables])
                )
                records = pa.concat_tables(tables).combine_chunks()
                yield from pa.table(
                    rows.columns + records.columns, [*rows.schema.names, *names]
                ).to_batches()

    schema = StructType(
        files.schema.fields + [StructField(name, StringType()) for name in names]
    )
    return _repartition_by_size(files).mapInArrow(read_partition, schema)


def read_ranges(ranges: DataFrame, root: str, total_bytes: int) -> DataFrame:
    """Add a `content` column with each file's first `head` bytes, followed by the byte range `start` to `end`."""
    arg_cols = ["path", "size", "head", "start", "end"]
    return _map_blob_action(
        _repartition_by_size(ranges, total_bytes),
        root,
        BlobFolder.read_range,
        arg_cols,
        "content binary",
    )


def read_lines(
    ranges: DataFrame, root: str, total_bytes: int, max_bytes: int
) -> DataFrame:
    """Call `BlobFolder.read_lines` with each row's `path`, `start` and `end`, and add the result columns."""
    read = partial(BlobFolder.read_lines, max_bytes=max_bytes)
    result_ddl = "start bigint, unit_bytes int, oversized boolean, content binary"
    return _map_blob_action(
        _repartition_by_size(ranges, total_bytes),
        root,
        read,
        ["path", "start", "end"],
        result_ddl,
    )


def writing_files(files: DataFrame, root: str) -> DataFrame:
    """Lazily write each row's `content` to its relative `path`, replacing `content` with the file's `size`.

    A row is emitted only after its file is committed, and a retried task rewrites the same files.
    Large values are sent to Python in chunks.
    """
    uri = Location(files.sparkSession, root).uri

    def split_content(content: Column) -> Column:
        offsets = sequence(lit(0), length(content), lit(_BYTES_PER_PART))
        return transform(
            offsets, lambda offset: substring(content, offset + 1, _BYTES_PER_PART)
        )

    def write_partition(batches: Batches) -> Batches:
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            yield from BlobFolder(uri).write_cut(batches, _BYTES_PER_PART, pool)

    chunks = files.drop("size").withColumn(
        "content", explode_outer(let(col("content").cast("binary"), split_content))
    )
    return chunks.mapInArrow(
        write_partition,
        StructType([*chunks.drop("content").schema, StructField("size", LongType())]),
    )


def writing_lines(lines: DataFrame, root: str, *order: str) -> DataFrame:
    """Like `writing_files`, but each row holds a `path` and one `line` of that file. Files can be of any size.

    Lines are sorted and concatenated into parts in parallel, so the task that writes a file only appends its parts.
    """
    uri = Location(lines.sparkSession, root).uri

    def write_partition(batches: Batches) -> Batches:
        files = BlobFolder(uri).write_lines(batches)
        while output_rows := list(islice(files, _ROWS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(output_rows)

    line_col = concat("line", lit("\n")).cast("binary").alias("line")
    sorted_lines = (
        lines.repartitionByRange("path", *order)
        .sortWithinPartitions("path", *order)
        .select("path", line_col)
    )
    concatenated = sorted_lines.mapInArrow(
        partial(joined_lines, part_bytes=_BYTES_PER_PART), sorted_lines.schema
    )
    parts = concatenated.withColumn("part", monotonically_increasing_id())
    sorted_parts = (
        parts.repartition("path").sortWithinPartitions("path", "part").drop("part")
    )
    return sorted_parts.mapInArrow(write_partition, "path string, size bigint")


def copying_files(files: DataFrame, source_root: str, root: str) -> DataFrame:
    """Like `writing_files`, but copy each file from the row's `source_path` under `source_root`."""
    source_uri = Location(files.sparkSession, source_root).uri

    def copy_file(target_folder: BlobFolder, path: str, source_path: str) -> dict:
        return target_folder.copy(path, source_path, BlobFolder(source_uri))

    return _map_blob_action(
        files, root, copy_file, ["path", "source_path"], "size bigint"
    )


def write_files(files: DataFrame, root: str) -> None:
    """Write each row's `content` to its relative `path`, overwriting any existing file. Text is encoded as UTF-8."""
    _execute_writes(writing_files(files.select("path", "content"), root), root)


def write_orc_files(files: DataFrame, root: str, names: Sequence[str]) -> None:
    """Like `write_files` for ORC: `content` is an array of records, each an array of one string per named column."""
    write = partial(BlobFolder.write_orc, names=names)
    records = transform(
        "content", lambda values: struct(*[values[i] for i in range(len(names))])
    )
    files = files.select("path", records.alias("content"))
    _execute_writes(
        _map_blob_action(files, root, write, ["path", "content"], "size bigint"), root
    )


def _execute_writes(writes: DataFrame, root: str) -> None:
    spark = writes.sparkSession
    Location(spark, root).make_folder()
    with full_parallelism(spark), small_arrow_batches(spark):
        writes.write.format("noop").mode("append").save()


def _repartition_by_size(df: DataFrame, total_bytes: int = 0) -> DataFrame:
    # A listing is much smaller than the files it describes, so Spark cannot infer a suitable partition count.
    num_partitions = max(
        df.sparkSession.sparkContext.defaultParallelism, total_bytes // _BYTES_PER_TASK
    )
    return df.repartition(num_partitions)


def _map_blob_action(
    df: DataFrame,
    root: str,
    action: Callable[..., dict],
    arg_cols: list[str],
    result_ddl: str,
) -> DataFrame:
    """Call a `BlobFolder` method with each row's `arg_cols`, replacing `content` with the columns in `result_ddl`.

    A small input batch can reference any amount of data, so results are streamed in size-limited batches.
    Only small reads are prefetched.
    """
    uri = Location(df.sparkSession, root).uri
    result_schema = StructType.fromDDL(result_ddl)
    other_cols = [
        name for name in df.columns if name not in ("content", *result_schema.names)
    ]
    arrow_schema = to_arrow_schema(result_schema)

    def get_values(column: pa.Array) -> Iterable:
        # Keep list values as Arrow slices of the batch instead of converting them to Python.
        return (
            (scalar.values for scalar in column)
            if pa.types.is_list(column.type)
            else column.to_pylist()
        )

    def process_partition(batches: Batches) -> Batches:
        prefetch = partial(action, BlobFolder(uri, _BYTES_PER_PART))
        fallback = partial(action, BlobFolder(uri))
        with ThreadPoolExecutor(_REQUESTS_PER_TASK) as pool:
            for batch in batches:
                call_args = zip(*[get_values(batch[name]) for name in arg_cols])
                results = prefetch_ordered(
                    call_args, prefetch, fallback, pool, _REQUESTS_PER_TASK
                )
                remaining = batch.select(other_cols)
                for result_batch in batch_by_size(
                    results, arrow_schema, _BYTES_PER_BATCH
                ):
                    input_slice, remaining = (
                        remaining[: len(result_batch)],
                        remaining[len(result_batch) :],
                    )
                    yield pa.record_batch(
                        input_slice.columns + result_batch.columns,
                        other_cols + arrow_schema.names,
                    )

    return df.mapInArrow(
        process_partition,
        StructType([df.schema[name] for name in other_cols] + result_schema.fields),
    )
