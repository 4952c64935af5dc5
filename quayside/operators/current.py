"""Selection of the current rows from overlapping exports.

Clinics export manually, so exports overlap. For sales and debts, each clinic and date uses the latest export
with a row on that date. For clients, a clinic's latest export is a full snapshot. Duplicate lines are always kept.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col

from quayside.datasets import DailyDataset, Dataset
from quayside.functions.missing import normalize_nulls
from quayside.operators.frames import with_columns_no_pushdown
from quayside.operators.versions import keep_latest_version, newest_row
from quayside.sources.tables import load_table

CLINIC_DAY_KEY = ("clinic_id", "date")
EXPORT_KEY = ("clinic_id", "exported_at")
SALE_LINE_KEY = ("clinic_id", "sale_code", "line_code")


def with_date(df: DataFrame, dataset: DailyDataset) -> DataFrame:
    """Parse the dataset's date column into `date`, which is null if the value is missing or invalid."""
    return with_columns_no_pushdown(
        df, date=dataset.date_format.day(col(dataset.date_column))
    )


def clean_dated_rows(
    df: DataFrame, dataset: DailyDataset, keep_undated: bool = False
) -> DataFrame:
    """Add `date`, drop rows without a valid date, and normalize missing values to null.

    With `keep_undated`, those rows are kept with a null `date` for the caller to handle.
    """
    df = with_date(df, dataset)
    return normalize_nulls(df if keep_undated else df.filter(col("date").isNotNull()))


def current_rows(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Return the rows not superseded by a newer export, with missing values normalized to null."""
    if isinstance(dataset, DailyDataset):
        return keep_latest_version(
            clean_dated_rows(df, dataset), CLINIC_DAY_KEY, ["exported_at"]
        )
    return normalize_nulls(keep_latest_version(df, ["clinic_id"], ["exported_at"]))


def aggregate_current_days(dated_df: DataFrame, **metrics: Column) -> DataFrame:
    """Aggregate the current rows by `clinic_id` and `date`, keeping their `exported_at`.

    Aggregating each export before selecting the latest avoids shuffling the input rows.
    """
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    return newest_row(
        dated_df.groupBy(*CLINIC_DAY_KEY, "exported_at").agg(*aggregates),
        CLINIC_DAY_KEY,
        ["exported_at"],
    )


def load_dated(spark: SparkSession, data_dir: str, dataset: DailyDataset) -> DataFrame:
    """Load a dataset's input table and apply `clean_dated_rows`."""
    return clean_dated_rows(load_table(spark, data_dir, dataset.row_table), dataset)


def load_current(spark: SparkSession, data_dir: str, dataset: Dataset) -> DataFrame:
    """Load a dataset's input table and apply `current_rows`."""
    return current_rows(load_table(spark, data_dir, dataset.row_table), dataset)
