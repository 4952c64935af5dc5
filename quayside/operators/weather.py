"""Weather operators: weekly windows, API response parsing and weekly summaries."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_size,
    avg,
    col,
    collect_set,
    count,
    date_add,
    explode,
    lit,
    mode,
    struct,
    when,
)

from quayside.functions.arrays import string_array_literal
from quayside.functions.missing import normalize_nulls
from quayside.functions.numbers import parse_number
from quayside.operators.parts import as_single_parts
from quayside.operators.publish import upsert
from quayside.operators.records import parse_text_parts, with_structure_error
from quayside.operators.versions import keep_latest_version, newest_row, newest_versions
from quayside.session import full_parallelism
from quayside.sources.scratch import written
from quayside.sources.stored import StoredTable
from quayside.sources.tables import load_table

WINDOW_DAYS = 7

CITY_WEEK_KEY = ("city", "semana")
CITY_DAY_KEY = ("city", "datetime")
FETCH_VERSION = ("fetched_at", "fetch_id")
SUMMARY_METRICS = ("days", "tempmin", "temp", "tempmax", "icon")

# The columns of a standard response and of its two extracts, and the icon values that the API returns.
RESPONSE_FIELDS = (
    "name",
    "datetime",
    "tempmax",
    "tempmin",
    "temp",
    "humidity",
    "precip",
    "windspeed",
    "uvindex",
    "description",
    "icon",
    "stations",
)
TEMPERATURE_FIELDS = ("datetime", "tempmin", "temp", "tempmax")
CONDITION_FIELDS = ("datetime", "description", "icon")
ICONS = ("clear-day", "partly-cloudy-day", "cloudy", "rain", "snow", "fog", "wind")


def week_table(spark: SparkSession, path: str) -> StoredTable:
    """Return a table partitioned by week, so that rerunning a week overwrites only its partition."""
    return StoredTable(spark, path, partition_by=("semana",))


def window_end(window_days: int = WINDOW_DAYS) -> Column:
    """Return the last day of the window starting on `semana`, aliased as `end_date`."""
    if window_days < 1:
        raise ValueError("A window has at least one day.")
    return date_add("semana", window_days - 1).alias("end_date")


def in_weeks(weeks: Sequence[date]) -> Column:
    """Return a predicate matching rows whose `semana` is one of the given Mondays."""
    return col("semana").isin(list(weeks))


def build_city_weeks(
    cities: DataFrame, weeks: Sequence[date], window_days: int = WINDOW_DAYS
) -> DataFrame:
    """Build one row per `city` and week, with `semana` (the week's Monday) and `end_date`."""
    week_starts = (string_array_literal(map(str, weeks)) if weeks else array()).cast(
        "array<date>"
    )
    return cities.select("city", explode(week_starts).alias("semana")).select(
        *CITY_WEEK_KEY, window_end(window_days)
    )


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse each response `body` with `parse_text_parts` and record any validation error in `problem`.

    `problem` is `empty`, `missing_columns` (e.g. the body is an error message), `long_record`, or null if valid.
    """
    parsed = with_structure_error(
        parse_text_parts(as_single_parts(responses, col("body")), lit(","))
    )
    missing_columns = array_except(
        string_array_literal(TEMPERATURE_FIELDS + CONDITION_FIELDS), col("header")
    )
    validation_error = when(
        array_size(missing_columns) > 0, "missing_columns"
    ).otherwise(col("fault"))
    return (
        parsed.withColumn("problem", validation_error)
        .withColumnRenamed("header", "names")
        .drop("fault")
    )


def filter_valid_responses(opened: DataFrame) -> DataFrame:
    """Return the parsed responses that passed validation."""
    return opened.filter(col("problem").isNull()).drop("problem")


def get_latest_valid_responses(opened: DataFrame) -> DataFrame:
    """Return the latest valid response for each city and week."""
    return newest_row(filter_valid_responses(opened), CITY_WEEK_KEY, FETCH_VERSION)


def version_table(spark: SparkSession, output: str) -> StoredTable:
    """Return the ledger that tracks, per city and week, which `FETCH_VERSION` produced the files in `output`."""
    return StoredTable(spark, f"{output}/ledger/weather", cluster_by=("semana",))


@contextmanager
def standing_responses(opened: DataFrame, output: str) -> Iterator[DataFrame]:
    """Yield the latest valid responses, excluding those superseded by a newer version in `output`.

    Versions are upserted into the ledger before any file is written, so stale responses are rejected even after an
    interrupted run. The responses are materialized with enough partitions to write the files on all cores.
    """
    ledger = version_table(opened.sparkSession, output)
    latest_responses = get_latest_valid_responses(opened)
    if ledger.exists():
        stored_versions = ledger.read().select(
            *CITY_WEEK_KEY, struct(*FETCH_VERSION).alias("stored")
        )
        is_current = col("stored").isNull() | (col("stored") <= struct(*FETCH_VERSION))
        latest_responses = (
            latest_responses.join(stored_versions, list(CITY_WEEK_KEY), "left")
            .filter(is_current)
            .drop("stored")
        )
    with full_parallelism(opened.sparkSession), written(
        latest_responses
    ) as current_responses:
        deduplicate = partial(
            newest_versions, scope=CITY_WEEK_KEY, version=FETCH_VERSION
        )
        upsert(
            ledger,
            current_responses.select(*CITY_WEEK_KEY, *FETCH_VERSION),
            CITY_WEEK_KEY,
            deduplicate,
        )
        yield current_responses


def with_temperatures(records: DataFrame) -> DataFrame:
    """Parse the three temperature columns from strings to numbers; non-numeric values become null."""
    return records.withColumns(
        {name: parse_number(col(name)) for name in ("tempmin", "temp", "tempmax")}
    )


def clean_days(daily_records: DataFrame) -> DataFrame:
    """Normalize missing values to null in every column except `city`, where `NA` may be a real name."""
    return normalize_nulls(
        daily_records, *[name for name in daily_records.columns if name != "city"]
    )


def load_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily weather records of all fetches and apply `clean_days`."""
    return clean_days(load_table(spark, data_dir, "weather_days"))


def get_current_days(daily_records: DataFrame) -> DataFrame:
    """Return the rows of the latest fetch for each city and week, including duplicates."""
    return keep_latest_version(daily_records, CITY_WEEK_KEY, ["fetched_at"])


def temperature_aggregates() -> list[Column]:
    """Return aggregates for minimum `tempmin`, mean `temp` (rounded to six decimals) and maximum `tempmax`."""
    return [
        F.min("tempmin").alias("tempmin"),
        F.round(avg("temp"), 6).alias("temp"),
        F.max("tempmax").alias("tempmax"),
    ]


def summary_aggregates() -> list[Column]:
    """Return the distinct `days` count, `temperature_aggregates` and the mode of `icon` (lowest value on ties)."""
    # The set is bounded by the number of calendar days. A distinct count adds a shuffle and is unsupported in streaming.
    day_count = array_size(collect_set("datetime")).cast("bigint").alias("days")
    return [
        day_count,
        *temperature_aggregates(),
        mode("icon", deterministic=True).alias("icon"),
    ]


def summarize(daily_records: DataFrame, *keys: str) -> DataFrame:
    """Group by `keys` and compute `summary_aggregates`."""
    return daily_records.groupBy(*keys).agg(*summary_aggregates())


def build_daily_series(daily_records: DataFrame) -> DataFrame:
    """Build one row per city and day from the latest fetch containing that day, regardless of the week requested."""
    fetch_aggregates = (
        daily_records.filter(col("datetime").isNotNull())
        .groupBy(*CITY_DAY_KEY, "fetched_at")
        .agg(
            count("*").alias("row_count"),
            *temperature_aggregates(),
            F.min("icon").alias("icon"),
        )
    )
    return newest_row(fetch_aggregates, CITY_DAY_KEY, ["fetched_at"])


def build_weekly_summary(daily_records: DataFrame) -> DataFrame:
    """Build one summary row per city and week from its latest fetch."""
    return newest_row(
        summarize(daily_records, *CITY_WEEK_KEY, "fetched_at"),
        CITY_WEEK_KEY,
        ["fetched_at"],
    ).drop("fetched_at")
