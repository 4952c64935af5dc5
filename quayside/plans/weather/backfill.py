"""Identify, fetch and backfill the weeks of weather data that are due."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_size, col, concat_ws, lit, when, xxhash64

from quayside.functions.dates import mondays_between, timestamp_ntz_literal
from quayside.operators.weather import (
    CITY_WEEK_KEY,
    WINDOW_DAYS,
    build_city_weeks,
    in_weeks,
    parse_responses,
    standing_responses,
    filter_valid_responses,
    week_table,
)
from quayside.plans.defaults import WEATHER_RUN_DATE, WEATHER_START
from quayside.plans.weather.publishing import publish_raw
from quayside.session import resolve_run_folder
from quayside.sources.stored import StoredTable
from quayside.sources.tables import load_table
from quayside.sources.weather_service import WeatherService


def get_due_weeks(start: date, run_date: date) -> list[date]:
    """Return the Mondays on or after `start` whose week ended before `run_date`."""
    return mondays_between(start, run_date - timedelta(days=7))


def find_pending_windows(windows: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return windows that were never fetched (`never_landed`) or only fetched before they ended (`forecast_only`)."""
    latest_fetches = fetches.groupBy(*CITY_WEEK_KEY).agg(
        F.max("fetched_at").alias("last_fetched_at")
    )
    fetch_date = col("last_fetched_at").cast("date")
    reason = when(fetch_date.isNull(), "never_landed").when(
        fetch_date <= col("end_date"), "forecast_only"
    )
    return (
        windows.join(latest_fetches, list(CITY_WEEK_KEY), "left")
        .select(*CITY_WEEK_KEY, "end_date", reason.alias("reason"), "last_fetched_at")
        .filter(col("reason").isNotNull())
    )


def weather_backfill_windows(
    spark: SparkSession,
    data_dir: str,
    start: date = WEATHER_START,
    run_date: date = WEATHER_RUN_DATE,
) -> DataFrame:
    """Build the backfill request path for each city and due week, excluding the host and API key."""
    windows = build_city_weeks(
        load_table(spark, data_dir, "weather_cities"), get_due_weeks(start, run_date)
    )
    return windows.withColumn(
        "request_path", concat_ws("/", "city", "semana", "end_date")
    )


def weather_missing_windows(
    spark: SparkSession,
    data_dir: str,
    start: date = WEATHER_START,
    run_date: date = WEATHER_RUN_DATE,
) -> DataFrame:
    """Return the due city-weeks that still need to be fetched, with the reason for each."""
    windows = build_city_weeks(
        load_table(spark, data_dir, "weather_cities"), get_due_weeks(start, run_date)
    )
    return find_pending_windows(windows, load_table(spark, data_dir, "weather_days"))


def fetch_weeks(
    cities: DataFrame,
    weeks: Sequence[date],
    service: WeatherService,
    responses_path: str,
    fetched_at: datetime,
    window_days: int = WINDOW_DAYS,
) -> DataFrame:
    """Fetch `weeks` for each `city`, append the responses to the table at `responses_path`, and return that table.

    City-weeks that already have a valid response fetched after the week ended are skipped. A failed request is
    stored with its `error` and no body, so it does not block other requests and is retried on the next run.
    """
    table = StoredTable(cities.sparkSession, responses_path)
    windows = build_city_weeks(cities, weeks, window_days)
    if table.exists():
        windows = find_pending_windows(
            windows,
            filter_valid_responses(
                parse_responses(table.read().filter(in_weeks(weeks)))
            ),
        )
    responses = service.fetch(windows).withColumn(
        "fetched_at", timestamp_ntz_literal(fetched_at)
    )
    fetch_id = xxhash64(*CITY_WEEK_KEY, "fetched_at").alias("fetch_id")
    table.append(
        responses.select(fetch_id, *CITY_WEEK_KEY, "fetched_at", "body", "error")
    )
    return table.read()


def backfill_weeks(
    responses: DataFrame,
    output: str,
    start: date,
    run_date: date,
    weeks_per_batch: int = 26,
) -> DataFrame:
    """Publish all due weeks not yet marked complete in the `weather_runs` run log, and return the log.

    Weeks are published in batches and logged after each one, so an interruption loses at most the current batch.
    For each city-week, the log records the `attempt` that processed it and the outcome: `published`,
    `unusable` (all responses were invalid) or `absent` (no response).
    """
    run_log = week_table(responses.sparkSession, f"{output}/weather_runs")
    completed_weeks = set(run_log.partitions())
    weeks = [
        week
        for week in get_due_weeks(start, run_date)
        if str(week) not in completed_weeks
    ]
    attempt = (
        run_log.read().agg(F.max("attempt")).first()[0] + 1 if completed_weeks else 1
    )
    batches = [
        weeks[offset : offset + weeks_per_batch]
        for offset in range(0, len(weeks), weeks_per_batch)
    ]
    # If nothing is due yet, run one empty batch so the run log is still created.
    for batch in batches if batches or run_log.exists() else [[]]:
        _run_weeks(responses, batch, attempt, output, run_log)
    return run_log.read().select(
        *CITY_WEEK_KEY, "end_date", "attempt", "outcome", "fetch_id", "record_count"
    )


def _run_weeks(
    responses: DataFrame,
    weeks: Sequence[date],
    attempt: int,
    output: str,
    run_log: StoredTable,
) -> None:
    batch_responses = responses.filter(in_weeks(weeks))
    outcome = when(col("fetch_id").isNotNull(), "published").when(
        col("count") > 0, "unusable"
    )
    record_count = array_size("records").cast("bigint").alias("record_count")
    with standing_responses(
        parse_responses(batch_responses).drop("body"), output
    ) as latest_responses:
        publish_raw(latest_responses, output)
        run_log.write_partitions(
            build_city_weeks(responses.select("city").distinct(), weeks)
            .join(
                batch_responses.groupBy(*CITY_WEEK_KEY).count(),
                list(CITY_WEEK_KEY),
                "left",
            )
            .join(
                latest_responses.select(*CITY_WEEK_KEY, "fetch_id", record_count),
                list(CITY_WEEK_KEY),
                "left",
            )
            .withColumns(
                {"attempt": lit(attempt), "outcome": outcome.otherwise("absent")}
            )
            .fillna(0, ["record_count"])
            .drop("count")
        )


def weather_catchup_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = WEATHER_START,
    stop_after: date = date(2025, 4, 14),
    run_date: date = WEATHER_RUN_DATE,
) -> DataFrame:
    """Backfill `weather_files` in two attempts: through the week of `stop_after`, then the remaining weeks."""
    output = resolve_run_folder(spark, output)
    responses = load_table(spark, data_dir, "weather_files")
    backfill_weeks(
        responses, output, start, min(stop_after + timedelta(days=7), run_date)
    )
    return backfill_weeks(responses, output, start, run_date)
