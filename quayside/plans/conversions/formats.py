"""File format conversions. Each writes a table in the target format, then reads it back and returns the result."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    arrays_zip,
    col,
    inline,
    transform,
)

from quayside.datasets import SALES
from quayside.functions.arrays import index_of
from quayside.functions.delimited import values_at
from quayside.functions.missing import normalize_nulls
from quayside.functions.numbers import parse_number
from quayside.operators.convert import convert, convert_rows, infer_column_types
from quayside.operators.layout import resolve_layout, build_text_table
from quayside.operators.records import explode_records, record_fields
from quayside.operators.weather import (
    CONDITION_FIELDS,
    RESPONSE_FIELDS,
    parse_responses,
    filter_valid_responses,
)
from quayside.session import resolve_run_folder
from quayside.sources.formats import LANDING_CSV
from quayside.sources.stored import store
from quayside.sources.tables import load_table, table_path

_MEASURES = ("tempmin", "temp", "tempmax", "humidity", "precip", "uvindex")


def _load_valid_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_responses(
        parse_responses(load_table(spark, data_dir, "weather_files"))
    ).drop("body")


def _convert_responses(
    spark: SparkSession, data_dir: str, target_format: str, output: str | None
) -> DataFrame:
    target_path = f"{resolve_run_folder(spark, output)}/weather_records.{target_format}"
    responses = _load_valid_responses(spark, data_dir)
    layout = resolve_layout(
        responses, reserved=["fetch_id", "record_no"], usual=RESPONSE_FIELDS
    )
    return convert_rows(
        build_text_table(responses, layout, "fetch_id"),
        "csv",
        target_format,
        target_path,
        CONDITION_FIELDS,
    )


def convert_csv_parquet(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert all valid weather responses to a single Parquet table with an inferred schema.

    Date, description and icon remain strings. A measure with non-numeric values is also stored as a string, and parsed here.
    """
    converted = _convert_responses(spark, data_dir, "parquet", output)
    column_types = dict(converted.dtypes)
    measures = [
        (
            parse_number(col(name))
            if column_types[name] == "string"
            else col(name).cast("double")
        ).alias(name)
        for name in _MEASURES
    ]
    return converted.select("fetch_id", "datetime", *measures, "description", "icon")


def convert_csv_orc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert all valid weather responses to a single ORC table, preserving every value as its original string."""
    return _convert_responses(spark, data_dir, "orc", output).select(
        "fetch_id", "record_no", *RESPONSE_FIELDS
    )


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of each weather response, as if it were read on its own without a schema."""
    responses = _load_valid_responses(spark, data_dir).withColumn(
        "columns", array_remove(array_distinct("names"), "")
    )
    column_positions = transform(
        "columns", lambda name: index_of(col("names"), name)
    ).alias("places")
    values = values_at(record_fields(), col("places"))
    cells = explode_records(responses, "fetch_id", "columns", column_positions).select(
        "fetch_id",
        inline(arrays_zip(col("columns").alias("column_name"), values.alias("value"))),
    )
    return infer_column_types(cells, by=["fetch_id"])


def convert_parquet_csv(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the typed `weather_days` table to CSV that round-trips without loss."""
    target_path = f"{resolve_run_folder(spark, output)}/weather_days.csv"
    return convert(
        spark, table_path(data_dir, "weather_days"), "parquet", "csv", target_path
    )


def convert_parquet_orc(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the large `lineitem` table to ORC without a shuffle, preserving its column types."""
    target_path = f"{resolve_run_folder(spark, output)}/lineitem.orc"
    return convert(
        spark, table_path(data_dir, "lineitem"), "parquet", "orc", target_path
    )


def landing_roundtrip(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Round-trip all sales rows through the landing format. Missing values become null; all others are unchanged."""
    sales = normalize_nulls(load_table(spark, data_dir, SALES.row_table))
    landed_sales = store(sales, output, "sales_landed", LANDING_CSV)
    return landed_sales.select(
        "row_id", "dataehora", "client_code", "product", "amount", "note"
    )
