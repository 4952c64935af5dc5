"""Parse the parts of export files into headers and records, and validate each file."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    exists,
    expr,
    first,
    lit,
    posexplode_outer,
    sequence,
    transform,
    when,
)

from quayside.datasets import (
    DAILY_DATASETS,
    DATASETS,
    dataset_name_for_file,
    lookup_by_dataset,
)
from quayside.functions.arrays import index_of, let, drop_first
from quayside.functions.delimited import (
    field_at,
    first_record,
    is_long,
    split_fields,
    split_records,
    unquote,
    values_at,
)
from quayside.functions.headers import clean_name
from quayside.functions.missing import normalize_nulls
from quayside.operators.frames import with_columns_no_pushdown
from quayside.operators.parts import decoded_parts
from quayside.sources.tables import load_table

FILE_VERSION = ("exported_at", "file_id")
FILE_LINEAGE = ("clinic_id", *FILE_VERSION)


def filter_dataset_files(files: DataFrame) -> DataFrame:
    """Keep the files that exactly match a dataset's file name, and add the `dataset` column."""
    matched = files.filter(
        col("file_name").isin([dataset.file_name for dataset in DATASETS])
    )
    return matched.withColumn("dataset", dataset_name_for_file(col("file_name")))


def parse_text_parts(parts: DataFrame, separator: Column) -> DataFrame:
    """Parse each part, replacing `text` with `separator`, `header` and `records`.

    `header` is an array of unquoted fields, or null if there is no header. `records` is an array with the raw
    text of each record after the header, and is empty if there are none.
    """
    decoded = with_columns_no_pushdown(
        parts, csv=coalesce("text", lit("")), separator=separator
    )
    csv, separator = col("csv"), col("separator")
    header = let(
        first_record(csv, separator),
        lambda record: transform(split_fields(record, separator), unquote),
    )
    with_header = with_columns_no_pushdown(decoded, header=header)
    return with_header.withColumn(
        "records", drop_first(split_records(csv, separator))
    ).drop("text", "csv")


def parse_exports(parts: DataFrame) -> DataFrame:
    """Apply `parse_text_parts` to the parts of dataset files and add the normalized header fields as `names`."""
    parsed = parse_text_parts(
        filter_dataset_files(parts),
        lookup_by_dataset(lambda dataset: dataset.separator),
    )
    return with_columns_no_pushdown(parsed, names=transform("header", clean_name))


def load_exports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the `export_files` input table and apply `parse_exports`, treating each file as a single part."""
    return parse_exports(decoded_parts(load_table(spark, data_dir, "export_files")))


def explode_records(
    parsed: DataFrame, *passthrough_columns: str | Column, keep_empty: bool = False
) -> DataFrame:
    """Return one row per record with the `passthrough_columns`, 1-based `record_no`, raw `record` and `separator`.

    With `keep_empty`, a part without records produces one row with a null `record`.
    """
    parts = parsed.select(
        *passthrough_columns, "separator", "records_before", "records"
    )
    # Always use posexplode_outer: with posexplode, Spark splits each text twice more just to check for records.
    records = parts.select("*", posexplode_outer("records").alias("place", "record"))
    if not keep_empty:
        records = records.filter("record IS NOT NULL")
    record_no = expr("records_before + place + 1")
    return records.withColumn("record_no", record_no).drop(
        "records_before", "records", "place"
    )


def record_fields() -> Column:
    """Split a record from `explode_records` into fields, preserving their quotes."""
    return split_fields(col("record"), col("separator"))


def header_positions() -> Column:
    """Return the 0-based positions of all fields in the row's header."""
    return sequence(lit(0), array_size("header") - 1)


def record_values(positions: Column) -> Column:
    """Return an array of the values at `positions` for each record in a part. See `values_at`."""
    separator = col("separator")
    return let(
        positions,
        lambda indices: transform(
            "records",
            lambda record: values_at(split_fields(record, separator), indices),
        ),
    )


def with_structure_error(parsed: DataFrame) -> DataFrame:
    """Add each part's structural error as `fault`: `oversized`, `empty`, `long_record`, or null if there is none."""
    has_long_record = exists(
        "records",
        lambda record: is_long(record, col("separator"), array_size("header")),
    )
    error = (
        when(col("oversized"), "oversized")
        .when(col("header").isNull(), "empty")
        .when(has_long_record, "long_record")
    )
    return with_columns_no_pushdown(parsed, fault=error)


def explode_dated_records(
    parsed: DataFrame, *passthrough_columns: str | Column
) -> DataFrame:
    """Explode records, keeping empty parts, and add the date field's index (`date_place`), `date_text` and `date`."""
    date_index = lookup_by_dataset(
        lambda dataset: index_of(col("names"), dataset.date_field), DAILY_DATASETS
    )
    records = explode_records(
        parsed,
        *passthrough_columns,
        "dataset",
        date_index.alias("date_place"),
        keep_empty=True,
    )
    date_field = field_at(col("record"), col("separator"), col("date_place"))
    with_date_text = records.withColumn("date_text", date_field).withColumn(
        "date_text", unquote(col("date_text"))
    )
    day = lookup_by_dataset(
        lambda dataset: dataset.date_format.day(col("date_text")), DAILY_DATASETS
    )
    return with_columns_no_pushdown(
        normalize_nulls(with_date_text, "date_text"), date=day
    )


def validate_files(parsed: DataFrame, with_names: bool = False) -> DataFrame:
    """Validate parsed exports under the strict rules, one row per file. Only aggregates are shuffled, not records.

    `verdict` is the first match among `oversized`, `empty`, `long_record`, `no_date_column`, `bad_date`,
    `no_dates` and `ok`. The result also has `first_bad_record`, `record_count`, `undated_count`, the file's distinct
    dates as `days`, and `sound`, which is true if the file can be published. A `no_dates` file can be published but
    covers no dates. `with_names` adds the header's column `names`.
    """
    day = col("date")
    width = col("width")
    record_no = col("record_no")
    extra_columns = ["names"] if with_names else []
    file_stats = (
        explode_dated_records(
            parsed,
            *FILE_LINEAGE,
            *extra_columns,
            "oversized",
            array_size("header").alias("width"),
        )
        .withColumn("is_long", is_long(col("record"), col("separator"), width))
        .groupBy(*FILE_LINEAGE, "dataset", "oversized", "width", "date_place")
        .agg(
            count(record_no).alias("record_count"),
            count_if(
                record_no.isNotNull() & col("date_place").isNotNull() & day.isNull()
            ).alias("undated_count"),
            F.min(when(col("is_long"), record_no)).alias("first_long"),
            F.min(when(col("date_text").isNotNull() & day.isNull(), record_no)).alias(
                "first_bad_date"
            ),
            # The size of this set is bounded by the number of calendar dates.
            collect_set(day).alias("days"),
            *[first(name).alias(name) for name in extra_columns],
        )
    )
    status = (
        when(col("oversized"), "oversized")
        .when(width.isNull(), "empty")
        .when(col("first_long").isNotNull(), "long_record")
        .when(col("date_place") < 0, "no_date_column")
        .when(col("first_bad_date").isNotNull(), "bad_date")
        .when(
            (col("record_count") > 0) & (col("undated_count") == col("record_count")),
            "no_dates",
        )
        .otherwise("ok")
    )
    return file_stats.select(
        *FILE_LINEAGE,
        "dataset",
        "record_count",
        "undated_count",
        "days",
        *extra_columns,
        status.alias("verdict"),
        coalesce("first_long", "first_bad_date").alias("first_bad_record"),
    ).withColumn("sound", col("verdict").isin("ok", "no_dates"))
