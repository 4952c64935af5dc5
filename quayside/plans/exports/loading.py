"""Jobs that load delivered files without newer files superseding older ones."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    array_size,
    col,
    count,
    explode,
    expr,
    format_string,
    inline,
    lit,
    lower,
    posexplode,
    regexp_extract,
    transform,
    when,
)

from quayside.datasets import DATASETS, SALES, Dataset
from quayside.functions.dates import TIME_FORMAT
from quayside.functions.delimited import (
    build_file_text,
    is_long,
    landing_line,
    split_records,
)
from quayside.functions.headers import unique_names
from quayside.functions.numbers import parse_amount
from quayside.functions.text import sql_text
from quayside.operators.frames import union_all
from quayside.operators.layout import (
    resolve_layout,
    apply_layout,
    layout_positions,
    build_text_table,
)
from quayside.operators.parts import decoded_parts
from quayside.operators.records import (
    explode_records,
    header_positions,
    load_exports,
    parse_exports,
    record_values,
    with_structure_error,
)
from quayside.session import run_concurrently, resolve_run_folder
from quayside.sources.files import write_files
from quayside.sources.scratch import written
from quayside.sources.stored import store
from quayside.sources.tables import load_table


def rewrite_exports(
    files: DataFrame, output: str, code_pages: Sequence[str] = ()
) -> DataFrame:
    """Rewrite each export in the landing format, as `landing/<dataset>_<file_id>.csv`, and read its `text` back.

    Each file keeps its columns and their order, with normalized names. Files with no header or with a record that
    has too many fields are skipped and listed in `skipped_files`. If `code_pages` is given, a file is decoded with
    the candidate named in its `code_page` column, falling back to the most likely one.
    """
    lines = transform(record_values(header_positions()), landing_line)
    with written(
        with_structure_error(parse_exports(decoded_parts(files, code_pages)))
    ) as exports:
        rewritten = exports.filter(col("fault").isNull()).select(
            format_string("%s_%d.csv", "dataset", "file_id").alias("path"),
            build_file_text(landing_line(unique_names(col("header"))), lines).alias(
                "content"
            ),
        )
        write_files(rewritten, f"{output}/landing")
        store(
            exports.filter(col("fault").isNotNull()).select(
                "file_id", "clinic_id", "fault"
            ),
            output,
            "skipped_files",
        )

    file_id = (
        regexp_extract("_metadata.file_name", r"_(-?[0-9]+)\.csv", 1)
        .cast("bigint")
        .alias("file_id")
    )
    landed_files = files.sparkSession.read.text(f"{output}/landing", wholetext=True)
    return landed_files.select(file_id, col("value").alias("text"))


def file_landing_rewrite(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert each file in `export_files` to the landing format with `rewrite_exports`, and return its data lines."""
    return (
        rewrite_exports(
            load_table(spark, data_dir, "export_files"),
            resolve_run_folder(spark, output),
        )
        .select(
            "file_id",
            posexplode(split_records(col("text"), lit("|"))).alias("place", "line"),
        )
        .filter("place > 0")
        .select("file_id", col("place").cast("bigint").alias("record_no"), "line")
    )


def sales_files_lenient_load(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Load sales with record-level validation, so that one bad record does not reject the whole file.

    Valid records are written to `sales_loaded` with all their columns. Records marked `long`, `undated` or
    `bad_time` are quarantined with their raw text. Returns the outcome of every record.
    """
    output = resolve_run_folder(spark, output)
    audit_cols = ["clinic_id", "file_id", "record_no", "outcome"]
    exports = load_exports(spark, data_dir).filter(col("file_name") == SALES.file_name)
    layout = resolve_layout(
        exports, [*audit_cols, "record", "width", "sale_time", "amount"], SALES.fields
    )
    file_cols = [
        "clinic_id",
        "file_id",
        array_size("header").alias("width"),
        layout_positions(layout).alias("places"),
    ]
    raw_time = col(SALES.date_field)
    outcome = (
        when(is_long(col("record"), lit(SALES.separator), col("width")), "long")
        .when(raw_time.isNull(), "undated")
        .when(col("sale_time").isNull(), "bad_time")
        .otherwise("loaded")
    )
    is_loaded = col("outcome") == "loaded"
    records = (
        apply_layout(
            explode_records(exports, *file_cols),
            layout,
            "clinic_id",
            "file_id",
            "record_no",
            "record",
            "width",
        )
        .withColumns(
            {
                "sale_time": TIME_FORMAT.time(raw_time),
                "amount": parse_amount(col(SALES.amount_field)),
            }
        )
        .withColumn("outcome", outcome)
        .withColumn("record", when(~is_loaded, col("record")))
    )
    with written(records) as classified:
        loaded = store(
            classified.filter(is_loaded).drop("record", "width"), output, "sales_loaded"
        )
        quarantined = store(
            classified.filter(~is_loaded).select(*audit_cols, "record"),
            output,
            "quarantine/sales_records",
        )
    typed = loaded.select(
        *audit_cols, "sale_time", col("Cod_Venda").alias("cod_venda"), "amount"
    )
    return union_all([typed, quarantined]).drop("clinic_id", "record")


def export_files_union_by_name(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Union each dataset's files into one text table, `combined/<dataset>`, and profile its columns.

    Columns are matched by lowercase normalized name. Returns each column's file count, non-null count and total
    character count. Files with no header or with a record that has too many fields are skipped.
    """
    output = resolve_run_folder(spark, output)
    exports = with_structure_error(load_exports(spark, data_dir)).filter(
        col("fault").isNull()
    )
    with written(
        exports.withColumn("names", transform("names", lower))
    ) as valid_exports:
        column_stats = run_concurrently(
            spark,
            *[
                partial(_write_combined_table, valid_exports, dataset, output)
                for dataset in DATASETS
            ],
        )
        column_name = explode(array_remove(array_distinct("names"), "")).alias(
            "column_name"
        )
        join_keys = ["dataset", "column_name"]
        file_counts = (
            valid_exports.select("dataset", column_name)
            .groupBy(join_keys)
            .agg(count("*").alias("file_count"))
        )
        return store(
            file_counts.join(union_all(column_stats), join_keys),
            output,
            "combined_columns",
        )


def _write_combined_table(
    opened: DataFrame, dataset: Dataset, output: str
) -> DataFrame:
    """Write one dataset's table, and return the `filled_count` and `char_total` of each `column_name`."""
    files = opened.filter(col("dataset") == dataset.name)
    layout = resolve_layout(
        files, reserved=["file_id", "record_no"], keep_repeats=False
    )
    combined = store(
        build_text_table(files, layout, "file_id"), output, f"combined/{dataset.name}"
    )
    renamed = combined.toDF(
        "file_id", "record_no", *[f"c{index}" for index in range(len(layout))]
    )
    stats_sql = ", ".join(
        f"({sql_text(key)}, count(c{index}), zeroifnull(sum(length(c{index}))))"
        for index, key in enumerate(layout)
    )
    stats_type = (
        "array<struct<column_name string, filled_count bigint, char_total bigint>>"
    )
    column_stats = expr(f"array({stats_sql})").cast(stats_type).alias("figures")
    return renamed.agg(column_stats).select(
        lit(dataset.name).alias("dataset"), inline("figures")
    )
