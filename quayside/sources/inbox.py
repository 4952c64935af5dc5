"""The inbox: a folder for incoming files, with one subfolder per clinic, named by clinic ID.

A file can keep its original download name, as in `7/Vendas.csv`, in which case its modification time is used as
the export time. It can also be prefixed with the export time and a file ID, as in
`7/2025-03-01T18-30-00_42_Vendas.csv`, which lets multiple deliveries coexist and preserves that metadata when the
file is copied. A clinic's folder can be partitioned further, for example by day, so it can be listed in parallel.
A single-clinic inbox does not need a clinic subfolder.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    regexp_extract,
    regexp_replace,
    substring_index,
    translate,
    when,
    xxhash64,
)

from quayside.functions.text import escape_path_segment
from quayside.sources.files import is_hidden, list_files, write_files
from quayside.sources.scratch import materialize

_FILE_PREFIX_PATTERN = (
    r"\A([0-9]{4}-[0-9]{2}-[0-9]{2})T([0-9]{2}-[0-9]{2}-[0-9.]+)_(-?[0-9]+)_"
)


def deliver(files: DataFrame, inbox: str) -> None:
    """Write files to an inbox from rows of `clinic_id`, `exported_at`, `file_id`, `file_name` and `content`."""
    timestamp = translate(col("exported_at").cast("string"), " :", "T-")
    basename = concat_ws(
        "_", timestamp, "file_id", escape_path_segment(col("file_name"))
    )
    path = concat_ws("/", "clinic_id", col("exported_at").cast("date"), basename)
    write_files(files.withColumn("path", path), inbox)


def list_inbox_files(
    spark: SparkSession, inbox: str, clinic_id: int | None = None
) -> DataFrame:
    """List an inbox and apply `parse_deliveries`. If given, `clinic_id` applies to all files regardless of folder.

    Materialize the listing before use so that a retried task sees the same files as its first attempt.
    """
    clinic_folder = regexp_extract("path", "^([^/]*)/", 1)
    return parse_deliveries(
        list_files(spark, inbox), clinic_folder if clinic_id is None else lit(clinic_id)
    )


def scan_inbox(
    spark: SparkSession, inbox: str, clinic_id: int | None = None
) -> DataFrame:
    """Materialize the current result of `list_inbox_files` as a permanent snapshot."""
    return materialize(list_inbox_files(spark, inbox, clinic_id))


def parse_deliveries(files: DataFrame, clinic_col: Column) -> DataFrame:
    """Parse a file listing into `file_id`, `clinic_id`, `file_name`, `exported_at`, `path` and `size`.

    `clinic_id` is null if the file is hidden or `clinic_col` is not numeric.
    """
    basename = substring_index("path", "/", -1)

    def extract_group(index: int) -> Column:
        return regexp_extract(basename, _FILE_PREFIX_PATTERN, index)

    prefix_timestamp = concat_ws(
        " ", extract_group(1), translate(extract_group(2), "-", ":")
    )
    return files.select(
        coalesce(
            extract_group(3).try_cast("bigint"), xxhash64("path", "modified_at", "size")
        ).alias("file_id"),
        when(~is_hidden(col("path")), clinic_col.try_cast("bigint")).alias("clinic_id"),
        regexp_replace(basename, _FILE_PREFIX_PATTERN, "").alias("file_name"),
        coalesce(prefix_timestamp.try_cast("timestamp_ntz"), "modified_at").alias(
            "exported_at"
        ),
        "path",
        "size",
    )
