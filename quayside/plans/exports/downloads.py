"""Normalize, split and publish the exports in the clinics' flat download folders.

Each dataset has a fixed file name, so a new export overwrites the previous one. A run detects new files by timestamp
and size. It writes staging files such as `staging/<clinic_id>/sales_2025-03-01.csv`, preserving the export's columns
and record order, and copies them to `published/<clinic_id>/sales/date=2025-03-01/`.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, concat, explode_outer, lit, regexp_extract, when

from quayside.datasets import CLIENTS, DATASETS
from quayside.functions.delimited import landing_line, values_at
from quayside.functions.headers import unique_names
from quayside.operators.frames import union_all
from quayside.operators.landing import strays
from quayside.operators.parts import compute_byte_ranges, parts_at
from quayside.operators.records import (
    FILE_LINEAGE,
    explode_dated_records,
    header_positions,
    validate_files,
    parse_exports,
    record_fields,
)
from quayside.operators.transfer import transfer_files, read_transferred_files
from quayside.operators.versions import newest_row
from quayside.plans.exports.staging import ROUTES, SNAPSHOT_FILE
from quayside.session import full_parallelism
from quayside.sources.files import small_arrow_batches, list_files, writing_lines
from quayside.sources.inbox import parse_deliveries
from quayside.sources.scratch import Scratch
from quayside.sources.stored import StoredTable, report


def run_download_folders(
    folders: DataFrame, root: str, output: str, run_id: str
) -> DataFrame:
    """Publish new files from the download folders. `folders` maps each `folder` under `root` to its `clinic_id`.

    Source files are never modified. Once published, valid files are recorded in the ledger under `run_id`. Invalid
    files are reported in `unsound_downloads`, and unrecognized files in `strays`. Returns the `clinic_id`,
    `target` and originating `run` of every published file.
    """
    spark = folders.sparkSession
    ledger = StoredTable(spark, f"{output}/ledger/downloads")
    with Scratch(spark) as scratch:
        file_listing = list_files(spark, root).withColumn(
            "folder", regexp_extract("path", "^(.*)/", 1)
        )
        files = scratch.table(
            parse_deliveries(
                file_listing.join(folders, "folder", "left"), col("clinic_id")
            )
        )
        pending_files = newest_row(
            files.dropna(subset="clinic_id"),
            ["clinic_id", "file_name"],
            ["exported_at", "file_id"],
        )
        if ledger.exists():
            pending_files = pending_files.join(
                ledger.read(), list(FILE_LINEAGE), "left_anti"
            )
        parsed_exports = _opened(pending_files, root, scratch)
        validation_results = scratch.table(validate_files(parsed_exports))
        report(strays(files), output, "strays")
        report(validation_results.filter("NOT sound"), output, "unsound_downloads")

        valid_files = validation_results.filter("sound").select(*FILE_LINEAGE)
        if not (ledger.exists() and valid_files.isEmpty()):
            staged_files = _stage_exports(
                parsed_exports.join(valid_files, list(FILE_LINEAGE), "left_semi"),
                validation_results,
                f"{output}/staging",
                scratch,
            )
            transfer_files(staged_files, ROUTES, output, f"{output}/staging")
            ledger.append(
                validation_results.filter("sound").withColumn("run", lit(run_id))
            )
    file_runs = ledger.read().select("clinic_id", "file_id", "run")
    return (
        read_transferred_files(spark, output)
        .join(file_runs, ["clinic_id", "file_id"])
        .select("clinic_id", "target", "run")
    )


def _opened(pending_files: DataFrame, root: str, scratch: Scratch) -> DataFrame:
    def filter_by_separator(separator: str) -> DataFrame:
        file_names = [
            dataset.file_name for dataset in DATASETS if dataset.separator == separator
        ]
        return pending_files.filter(col("file_name").isin(file_names))

    separators = sorted({dataset.separator for dataset in DATASETS})
    byte_ranges, sizes = zip(
        *(
            compute_byte_ranges(filter_by_separator(separator), root, separator)
            for separator in separators
        )
    )
    return parse_exports(
        parts_at(scratch.table(union_all(byte_ranges)), root, sum(sizes))
    )


def _stage_exports(
    parsed_exports: DataFrame,
    validation_results: DataFrame,
    staging_dir: str,
    scratch: Scratch,
) -> DataFrame:
    """Write staging files for valid exports and return a file listing for `transfer_files`."""
    is_snapshot = col("dataset") == CLIENTS.name
    file_name = when(is_snapshot, SNAPSHOT_FILE).otherwise(
        concat("dataset", lit("_"), "date", lit(".csv"))
    )
    path = concat("clinic_id", lit("/"), file_name).alias("path")
    files = (
        validation_results.filter("sound")
        .withColumn("date", explode_outer("days"))
        .select(*FILE_LINEAGE, file_name.alias("file_name"), path)
        .dropna()
    )
    header_line = landing_line(unique_names(col("header"))).alias("line")
    headers = files.join(
        parsed_exports.select(*FILE_LINEAGE, header_line).distinct(), list(FILE_LINEAGE)
    )
    records = explode_dated_records(
        parsed_exports, "clinic_id", header_positions().alias("places")
    ).filter("record IS NOT NULL")
    lines = records.select(
        path,
        "record_no",
        landing_line(values_at(record_fields(), col("places"))).alias("line"),
    )
    lines = lines.dropna(subset="path").union(headers.select("path", lit(0), "line"))
    with full_parallelism(parsed_exports.sparkSession), small_arrow_batches(
        parsed_exports.sparkSession
    ):
        written_files = scratch.table(writing_lines(lines, staging_dir, "record_no"))
    return files.join(written_files, "path").withColumnRenamed(
        "exported_at", "modified_at"
    )
