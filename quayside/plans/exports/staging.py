"""Jobs for the clinics' staging folders, which hold landing-format files before publishing."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_size,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_if,
    explode,
    format_string,
    lit,
    sort_array,
    struct,
    substring_index,
    when,
)

from quayside.datasets import CLIENTS, DAILY_DATASETS, lookup_by_dataset
from quayside.functions.delimited import build_file_text, landing_line, values_at
from quayside.functions.headers import unique_names
from quayside.operators.current import CLINIC_DAY_KEY
from quayside.operators.parts import as_single_parts
from quayside.operators.records import (
    FILE_VERSION,
    explode_dated_records,
    header_positions,
    validate_files,
    load_exports,
    parse_text_parts,
    record_fields,
)
from quayside.operators.transfer import (
    NameFilter,
    Route,
    parse_file_name_date,
    transfer_files,
)
from quayside.operators.versions import newest_versions
from quayside.session import full_parallelism, resolve_run_folder
from quayside.sources.files import small_arrow_batches, writing_files
from quayside.sources.inbox import scan_inbox
from quayside.sources.scratch import written
from quayside.sources.stored import store
from quayside.sources.tables import load_table

SNAPSHOT_FILE = "clients_animals_full.csv"
_SNAPSHOT_FILES = NameFilter(suffix=SNAPSHOT_FILE)

ROUTES = (
    Route(_SNAPSHOT_FILES, CLIENTS.folder),
    *(
        Route(NameFilter(prefix=f"{dataset.name}_"), dataset.folder, by_day=True)
        for dataset in DAILY_DATASETS
    ),
)

SELECTIONS = {
    "suffix": _SNAPSHOT_FILES,
    "prefix": NameFilter(prefix="sales_"),
    "both": NameFilter(prefix="sales_", suffix=".tmp"),
    "other": NameFilter(prefix="stock_"),
}


def export_day_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Split the sound sales and debts exports into files such as `staging/<clinic_id>/sales_2025-03-01.csv`.

    A day's file has the columns and the record order of the newest export that holds the day. Returns one row
    per written file, with the `file_id` of that export.
    """
    output = resolve_run_folder(spark, output)
    is_daily = col("file_name").isin([dataset.file_name for dataset in DAILY_DATASETS])
    daily_file_key = ["dataset", *CLINIC_DAY_KEY, "file_id"]
    with written(
        load_exports(spark, data_dir).filter(is_daily)
    ) as exports, full_parallelism(spark):
        export_dates = (
            validate_files(exports).filter("sound").withColumn("date", explode("days"))
        )
        latest_per_date = newest_versions(
            export_dates, ["dataset", *CLINIC_DAY_KEY], FILE_VERSION
        )
        selected_dates = latest_per_date.groupBy("file_id").agg(
            collect_set("date").alias("days")
        )
        header_line = landing_line(unique_names(col("header"))).alias("header_line")
        file_cols = [
            "clinic_id",
            "file_id",
            "days",
            header_line,
            header_positions().alias("places"),
        ]
        line = landing_line(values_at(record_fields(), col("places"))).alias("line")
        # collect_list is bounded: a daily file is a subset of one export, which already fit in a single value.
        daily_lines = (
            explode_dated_records(exports.join(selected_dates, "file_id"), *file_cols)
            .filter(array_contains("days", col("date")))
            .groupBy(*daily_file_key, "header_line")
            .agg(
                sort_array(collect_list(struct("record_no", line)))["line"].alias(
                    "lines"
                )
            )
        )
        file_name = format_string("%s_%s.csv", "dataset", col("date").cast("string"))
        files = daily_lines.select(
            "clinic_id",
            file_name.alias("file_name"),
            "file_id",
            array_size("lines").cast("bigint").alias("record_count"),
            concat_ws("/", "clinic_id", file_name).alias("path"),
            build_file_text(col("header_line"), col("lines")).alias("content"),
        )
        with small_arrow_batches(spark):
            return store(writing_files(files, f"{output}/staging"), output, "day_files")


def transfer_staging(
    spark: SparkSession, staging: str, output: str, routes: Sequence[Route] = ROUTES
) -> DataFrame:
    """Run `transfer_files` on a staging folder laid out like an inbox, with one subfolder per clinic."""
    files = scan_inbox(spark, staging).withColumnRenamed("exported_at", "modified_at")
    return transfer_files(files, routes, output, staging)


def staged_files_transfer(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Copy snapshots to their folder and daily files to their `date=` partition, and return each file's outcome."""
    return transfer_files(
        load_table(spark, data_dir, "staged_files"),
        ROUTES,
        resolve_run_folder(spark, output),
    )


def staged_files_select(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the files matching each filter in `SELECTIONS`, with record counts. Only matching files are parsed."""
    match_labels = [
        when(name_filter.chooses(col("file_name")), label)
        for label, name_filter in SELECTIONS.items()
    ]
    matched_files = load_table(spark, data_dir, "staged_files").filter(
        coalesce(*match_labels).isNotNull()
    )
    files_with_counts = _opened(matched_files).withColumn(
        "record_count", array_size("records").cast("bigint")
    )
    selection = explode(array_compact(array(*match_labels))).alias("selection")
    return files_with_counts.select(selection, "file_id", "file_name", "record_count")


def staged_day_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each daily file, count records with no valid date and records whose date does not match the file name."""
    file_name = col("file_name")
    file_date = lookup_by_dataset(
        lambda dataset: parse_file_name_date(file_name, f"{dataset.name}_"),
        DAILY_DATASETS,
    )
    daily_files = (
        load_table(spark, data_dir, "staged_files")
        .withColumn("dataset", substring_index(file_name, "_", 1))
        .withColumn("file_date", file_date)
        .filter(col("file_date").isNotNull())
    )
    record_date = col("date")
    return (
        explode_dated_records(
            _opened(daily_files).withColumnRenamed("header", "names"),
            "file_id",
            "file_date",
        )
        .groupBy("file_id", "dataset", "file_date")
        .agg(
            count("record_no").alias("record_count"),
            (count("record_no") - count(record_date)).alias("undated_count"),
            count_if(record_date != col("file_date")).alias("misfiled_count"),
        )
    )


def _opened(staged_files: DataFrame) -> DataFrame:
    return parse_text_parts(as_single_parts(staged_files, col("content")), lit("|"))
