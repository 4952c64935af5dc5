"""Table conversion between CSV, Parquet and ORC."""

import posixpath
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, when

from quayside.functions.missing import normalize_nulls
from quayside.functions.numbers import is_number, is_whole_number
from quayside.functions.text import column_named
from quayside.operators.profile import text_cells, text_columns
from quayside.operators.text_files import TextFiles
from quayside.sources.formats import ORC, PARQUET, PLAIN_CSV
from quayside.sources.storage import Location
from quayside.sources.stored import StoredTable

SUPPORTED_CONVERSIONS = (
    ("csv", "parquet"),
    ("csv", "orc"),
    ("parquet", "csv"),
    ("parquet", "orc"),
)

_FORMATS = {"csv": PLAIN_CSV, "parquet": PARQUET, "orc": ORC}


def convert(
    spark: SparkSession,
    source: str,
    source_format: str,
    target_format: str,
    target: str | None = None,
) -> DataFrame:
    """Convert a file or folder and return the result. `target` defaults to the source path with the new extension.

    CSV is comma-separated and is read with `TextFiles`, leaving header names unchanged.
    """
    _validate_conversion(source_format, target_format)
    target = target or f"{posixpath.splitext(source.rstrip('/'))[0]}.{target_format}"
    if Location(spark, source).overlaps(Location(spark, target)):
        raise ValueError(f"The target {target} overlaps the source {source}.")
    if source_format == "csv":
        df = TextFiles(spark, source, ",", clean=lambda field: field).read()
        if not df.columns:
            raise FileNotFoundError(f"There is no file at {source}.")
    else:
        df = spark.read.parquet(source)
    return convert_rows(df, source_format, target_format, target)


def convert_rows(
    df: DataFrame,
    source_format: str,
    target_format: str,
    target: str,
    keep_text: Sequence[str] = (),
) -> DataFrame:
    """Write `df` in the target format, overwriting any previous conversion, and read it back.

    CSV input has nullable string columns. They stay strings in ORC and are cast by `with_inferred_types` for Parquet.
    Parquet input keeps its types; in CSV output, NaN is written as an empty field.
    """
    _validate_conversion(source_format, target_format)
    if target_format == "parquet":
        df = with_inferred_types(df, keep_text)
    elif target_format == "csv":
        float_columns = [
            name for name, dtype in df.dtypes if dtype in ("float", "double")
        ]
        df = normalize_nulls(df, *float_columns) if float_columns else df
    table = StoredTable(df.sparkSession, target, _FORMATS[target_format])
    table.replace(df)
    return table.read()


def infer_column_types(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return the `inferred_type` and `missing_count` of each `column_name`, from cells with a nullable string `value`.

    A column is `bigint` if all its values are non-null integers, `double` if all its non-null values are
    numeric, and `string` otherwise. Dates remain strings.
    """
    value = col("value")
    inferred_type = (
        when(count_if(is_whole_number(value)) == count("*"), "bigint")
        .when(count_if(is_number(value)) == count(value), "double")
        .otherwise("string")
    )
    return cells.groupBy(*by, "column_name").agg(
        inferred_type.alias("inferred_type"),
        count_if(value.isNull()).alias("missing_count"),
    )


def with_inferred_types(df: DataFrame, keep_text: Sequence[str] = ()) -> DataFrame:
    """Cast string columns, except `keep_text`, using `infer_column_types` over all rows. No value is lost."""
    candidates = df.drop(*keep_text)
    if not text_columns(candidates):
        return df
    types_df = infer_column_types(text_cells(candidates)).filter(
        col("inferred_type") != "string"
    )
    numeric_types = sorted(types_df.select("column_name", "inferred_type").collect())
    return df.withColumns(
        {name: column_named(name).cast(dtype) for name, dtype in numeric_types}
    )


def _validate_conversion(source_format: str, target_format: str) -> None:
    if (source_format, target_format) not in SUPPORTED_CONVERSIONS:
        supported = ", ".join(" to ".join(pair) for pair in SUPPORTED_CONVERSIONS)
        raise ValueError(
            f"Cannot convert {source_format} to {target_format}. Supported: {supported}."
        )
