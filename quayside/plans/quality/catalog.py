"""Profiling and catalog jobs for the landed clinic tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    percentile_approx,
)

from quayside.datasets import DATASETS, SALES
from quayside.functions.dates import month_start
from quayside.functions.numbers import AMOUNT_TYPE, parse_amount
from quayside.operators.current import load_current
from quayside.operators.frames import union_with_label
from quayside.operators.profile import (
    count_null_markers,
    estimate_distinct,
    profile_tables,
)
from quayside.sources.stored import store
from quayside.sources.tables import load_table

PERCENTILES = (25, 50, 75, 99)

# A quantile's rank error is at most the number of amounts divided by this value.
_QUANTILE_ACCURACY = 1000


def _load_row_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    return {
        dataset.row_table: load_table(spark, data_dir, dataset.row_table)
        for dataset in DATASETS
    }


def source_catalog(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the catalog with an exact profile of every text column: type, counts, min, max and maximum length."""
    return store(
        profile_tables(_load_row_tables(spark, data_dir)), output, "source_catalog"
    ).drop("data_type")


def source_catalog_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct count of every text column per load month. Only sketches are shuffled, not values."""
    load_month = month_start(col("exported_at").cast("date"))
    estimates = {
        name: estimate_distinct(
            df.withColumn("load_month", load_month), by="load_month"
        )
        for name, df in _load_row_tables(spark, data_dir).items()
    }
    columns = [
        "table_name",
        "column_name",
        "load_month",
        "filled_count",
        "distinct_estimate",
    ]
    return union_with_label("table_name", estimates).select(columns)


def null_marker_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the values that landing converts to null, to reveal false positives such as a pet named NA."""
    return count_null_markers(_load_row_tables(spark, data_dir))


def sale_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each clinic's quartiles and 99th percentile of sale amounts, as bounds for validating new exports."""
    estimates = percentile_approx(
        "cents", [percentile / 100 for percentile in PERCENTILES], _QUANTILE_ACCURACY
    )
    quantiles = map_from_arrays(lit(list(PERCENTILES)), estimates)
    return (
        load_current(spark, data_dir, SALES)
        .withColumn("cents", (parse_amount(col("amount")) * 100).cast("bigint"))
        .groupBy("clinic_id")
        .agg(count("cents").alias("value_count"), quantiles.alias("quantiles"))
        .select(
            "clinic_id", explode("quantiles").alias("percent", "cents"), "value_count"
        )
        .withColumn(
            "amount_estimate",
            (col("cents").cast("decimal(14,0)") / 100).cast(AMOUNT_TYPE),
        )
        .drop("cents")
    )
