"""Profile the string columns of any table. Each profile takes a single scan."""

from collections.abc import Mapping

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    length,
    lit,
    struct,
    when,
)

from quayside.functions.missing import is_missing, normalize_nulls
from quayside.functions.text import column_named
from quayside.operators.frames import union_with_label

# HyperLogLog sketches with 2^14 registers: at most 16 KB each, with a standard error below one percent.
SKETCH_PRECISION = 14


def text_columns(df: DataFrame) -> list[str]:
    """Return the names of the string columns."""
    return [name for name, dtype in df.dtypes if dtype == "string"]


def text_cells(df: DataFrame, *id_columns: str) -> DataFrame:
    """Unpivot the string columns to one row per value, with the `id_columns`, `column_name` and `value`."""
    return df.unpivot(
        list(id_columns),
        [column_named(name) for name in text_columns(df)],
        "column_name",
        "value",
    )


def profile_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per string column with its table, ordinal, type, exact counts, min, max and maximum length.

    Aggregating by column and value first spreads each column across all tasks, which avoids skew even with
    few columns or a very frequent value.
    """
    key_columns = ["table_name", "column_name"]
    value = col("value")
    cells = union_with_label(
        "table_name", {name: text_cells(df) for name, df in tables.items()}
    )
    stats = (
        normalize_nulls(cells.groupBy(*key_columns, "value").count(), "value")
        .groupBy(key_columns)
        .agg(
            F.sum("count").alias("row_count"),
            F.sum(when(value.isNull(), col("count"))).alias("missing_count"),
            count(value).alias("distinct_count"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
            F.max(length(value)).cast("bigint").alias("max_length"),
        )
    )
    profile = _build_column_metadata(cells.sparkSession, tables).join(
        stats, key_columns, "left"
    )
    return profile.fillna(0, ["row_count", "missing_count", "distinct_count"])


def sketch_tables(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Like `profile_tables`, with a HyperLogLog `distinct_estimate`. Shuffles only one row per column and task."""
    key_columns = ["table_name", "column_name"]
    value = col("value")
    cells = normalize_nulls(
        union_with_label(
            "table_name", {name: text_cells(df) for name, df in tables.items()}
        ),
        "value",
    )
    stats = cells.groupBy(key_columns).agg(
        count("*").alias("row_count"),
        count_if(value.isNull()).alias("missing_count"),
        hll_sketch_estimate(hll_sketch_agg(value, SKETCH_PRECISION)).alias(
            "distinct_estimate"
        ),
        F.min(value).alias("min_value"),
        F.max(value).alias("max_value"),
        F.max(length(value)).cast("bigint").alias("max_length"),
    )
    profile = _build_column_metadata(cells.sparkSession, tables).join(
        stats, key_columns, "left"
    )
    return profile.fillna(0, ["row_count", "missing_count", "distinct_estimate"])


def _build_column_metadata(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    columns = [
        {
            "table_name": table,
            "column_name": name,
            "ordinal": ordinal,
            "data_type": dtype,
        }
        for table, df in tables.items()
        for ordinal, (name, dtype) in enumerate(df.dtypes, 1)
        if dtype == "string"
    ]
    schema = "table_name string, column_name string, ordinal int, data_type string"
    return spark.createDataFrame(pa.Table.from_pylist(columns), schema)


def estimate_distinct(df: DataFrame, by: str) -> DataFrame:
    """Return the exact `filled_count` and a HyperLogLog `distinct_estimate` per `by` group and string column."""

    def build_column_stats(name: str) -> Column:
        column = column_named(name)
        return struct(
            lit(name).alias("column_name"),
            count(column).alias("filled_count"),
            hll_sketch_estimate(hll_sketch_agg(column, SKETCH_PRECISION)).alias(
                "distinct_estimate"
            ),
        )

    column_stats = array(*map(build_column_stats, text_columns(df))).alias("figures")
    return (
        normalize_nulls(df).groupBy(by).agg(column_stats).select(by, inline("figures"))
    )


def count_null_markers(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows and clinics in which each null `marker` occurs, per table and string column."""
    value = col("value")
    marker = (
        when(value.isNull(), "(null)").when(value == "", "(empty)").otherwise(value)
    )
    return (
        union_with_label(
            "table_name",
            {name: text_cells(df, "clinic_id") for name, df in tables.items()},
        )
        .filter(is_missing(value))
        .groupBy("table_name", "column_name", marker.alias("marker"))
        .agg(
            count("*").alias("row_count"),
            count_distinct("clinic_id").alias("clinic_count"),
        )
    )
