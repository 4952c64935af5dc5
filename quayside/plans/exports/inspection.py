"""Inspection jobs that run on delivered files before publishing."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    array_size,
    array_union,
    arrays_zip,
    col,
    count_if,
    explode,
    inline,
    length,
    lit,
    md5,
    posexplode,
    sha2,
    struct,
    when,
    zeroifnull,
)

from quayside.datasets import DATASETS, Dataset
from quayside.functions.arrays import index_of
from quayside.functions.delimited import unquote
from quayside.functions.encoding import LEGACY_ENCODING, decode_text, detect_encoding
from quayside.functions.headers import unique_names
from quayside.functions.missing import normalize_nulls
from quayside.operators.code_pages import guess_code_pages
from quayside.operators.frames import (
    union_all,
    with_columns_no_pushdown,
    with_group_min,
)
from quayside.operators.layout import build_dataset_table
from quayside.operators.records import (
    filter_dataset_files,
    explode_records,
    validate_files,
    load_exports,
    record_fields,
)
from quayside.operators.versions import pair_with_previous
from quayside.sources.scratch import materialize
from quayside.sources.stored import store
from quayside.sources.tables import load_table


def file_encoding_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect each file's encoding from its full content, and return it with the decoded text's length and MD5."""
    content = col("content")
    return (
        load_table(spark, data_dir, "export_files")
        .withColumn("text", decode_text(content))
        .select(
            "file_id",
            detect_encoding(content).alias("encoding"),
            length(content).cast("bigint").alias("byte_count"),
            length("text").cast("bigint").alias("char_count"),
            md5("text").alias("text_md5"),
        )
    )


def file_legacy_encoding_guess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most likely code page of each non-Unicode file, with a confidence score.

    Landing decodes all such files as Windows-1252, so any other result suggests garbled accented characters.
    """
    files = load_table(spark, data_dir, "export_files")
    return guess_code_pages(
        files.filter(detect_encoding(col("content")) == LEGACY_ENCODING)
    )


def file_header_normalize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each export's raw header fields to unique ASCII column names."""
    exports = load_exports(spark, data_dir)
    name_pairs = arrays_zip(
        col("header").alias("raw_name"),
        unique_names(col("header")).alias("column_name"),
    )
    fields = exports.select(
        "file_id", posexplode(name_pairs).alias("field_no", "field")
    )
    return fields.select("file_id", "field_no", "field.*")


def file_header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect schema drift: columns `added`, `removed` or `moved` since the clinic's previous export of the dataset."""
    exports = load_exports(spark, data_dir).filter(col("header").isNotNull())
    headers = materialize(
        exports.select("clinic_id", "dataset", "exported_at", "file_id", "names")
    )
    header_pairs = pair_with_previous(
        headers, ["clinic_id", "dataset"], ["exported_at", "file_id"]
    )

    def find_position(names_col: str) -> Column:
        position = index_of(col(names_col), col("column_name"))
        return when(position >= 0, position)

    old, new = col("old_place"), col("new_place")
    return (
        header_pairs.withColumn(
            "column_name",
            explode(array_remove(array_union("previous.names", "current.names"), "")),
        )
        .withColumns(
            {
                "old_place": find_position("previous.names"),
                "new_place": find_position("current.names"),
            }
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "current.file_id",
            "column_name",
            col("previous.file_id").alias("previous_file_id"),
            when(old.isNull(), "added")
            .when(new.isNull(), "removed")
            .otherwise("moved")
            .alias("change"),
            old,
            new,
        )
    )


def file_strict_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate each export against the strict rules, reporting the reason and first bad record on failure."""
    validation_results = validate_files(load_exports(spark, data_dir))
    return validation_results.select(
        "file_id", "dataset", "record_count", "verdict", "first_bad_record"
    )


def file_ragged_records(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine records whose field count differs from their header's, storing their full text for repair."""
    exports = load_exports(spark, data_dir)
    records = explode_records(
        exports, "file_id", array_size("header").alias("header_count")
    )
    field_count = array_size("fields")
    ragged = (
        with_columns_no_pushdown(records, fields=record_fields())
        .filter(field_count != col("header_count"))
        .select(
            "file_id",
            "record_no",
            when(field_count > col("header_count"), "long")
            .otherwise("short")
            .alias("kind"),
            field_count.alias("field_count"),
            "header_count",
            unquote(col("fields")[0]).alias("first_field"),
            "record",
        )
    )
    return store(
        normalize_nulls(ragged, "first_field"), output, "quarantine/ragged_records"
    ).drop("record")


def file_input_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input as `present`, `empty` or `missing` for every day on which a clinic delivered files.

    Inputs are read with `build_dataset_table`, so a missing input yields an empty table and does not block the others.
    """

    def summarize_deliveries(dataset: Dataset) -> Column:
        matches_dataset = col("dataset") == dataset.name
        return struct(
            lit(dataset.name).alias("dataset"),
            count_if(matches_dataset).alias("file_count"),
            F.max(when(matches_dataset, struct("exported_at", "file_id")))[
                "file_id"
            ].alias("file_id"),
        )

    inputs = (
        filter_dataset_files(load_table(spark, data_dir, "export_files"))
        .groupBy("clinic_id", col("exported_at").cast("date").alias("run_date"))
        .agg(array(*map(summarize_deliveries, DATASETS)).alias("inputs"))
        .select("clinic_id", "run_date", inline("inputs"))
    )
    exports = load_exports(spark, data_dir)
    records = union_all(
        build_dataset_table(exports, dataset).select("file_id") for dataset in DATASETS
    )
    status = (
        when(col("file_count") == 0, "missing")
        .when(col("count").isNull(), "empty")
        .otherwise("present")
    )
    return inputs.join(records.groupBy("file_id").count(), "file_id", "left").select(
        *inputs.columns,
        zeroifnull("count").alias("record_count"),
        status.alias("status")
    )


def file_repeat_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag duplicates by mapping each file to the clinic's first identical file. Only SHA-256 digests are shuffled."""
    files = load_table(spark, data_dir, "export_files").select(
        "clinic_id",
        sha2("content", 256).alias("digest"),
        struct("exported_at", "file_id").alias("delivery"),
    )
    return with_group_min(files, ["clinic_id", "digest"], "delivery").select(
        "delivery.file_id",
        col("least.file_id").alias("first_file_id"),
        (col("delivery") != col("least")).alias("is_repeat"),
        col("group_size").alias("copies"),
    )
