"""End-to-end weather pipeline: archive files, publish and validate records, then build and export the summary."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, when

from quayside.functions.dates import parse_iso_day
from quayside.operators.checks import RowCheck, run_checks, unique
from quayside.operators.layout import build_text_table
from quayside.operators.publish import overwrite_scopes
from quayside.operators.weather import (
    CITY_WEEK_KEY,
    RESPONSE_FIELDS,
    SUMMARY_METRICS,
    WINDOW_DAYS,
    in_weeks,
    parse_responses,
    standing_responses,
    summarize,
    week_table,
    window_end,
    with_temperatures,
)
from quayside.plans.weather.publishing import (
    RAW_FILE,
    publish_raw,
    read_raw,
    report_unusable,
    write_csv_files,
)
from quayside.session import run_concurrently, resolve_run_folder
from quayside.sources.scratch import written
from quayside.sources.stored import store
from quayside.sources.tables import table_path
from quayside.sources.warehouse import Warehouse, export_table
from quayside.sources.weather_folder import list_raw_folder, read_raw_files

RAW_CHECKS = (
    RowCheck("iso_day", "datetime", lambda text: parse_iso_day(text).isNull()),
    unique("datetime"),
)


def run_weather_flow(
    spark: SparkSession,
    responses: str,
    output: str,
    weeks: Sequence[date] | None = None,
    database: str | None = None,
) -> DataFrame:
    """Process the landed `responses` for the given weeks (all by default) and export `weather_summary`.

    A city-week that fails a quality check stays published but is excluded from the summary. Other weeks are
    left unchanged, and an older response never overwrites a newer one. Returns the full export.
    """
    landed = spark.read.parquet(responses)
    parsed = parse_responses(
        landed if weeks is None else landed.filter(in_weeks(weeks))
    )
    with standing_responses(parsed, output) as latest_responses:
        _publish_responses(
            parsed,
            latest_responses,
            output,
            partial(write_csv_files, latest_responses, output),
        )
        return _test_and_build(latest_responses, output, database)


def run_raw_folder(
    spark: SparkSession,
    folder: str,
    output: str,
    raw_name: str = RAW_FILE,
    window_days: int = WINDOW_DAYS,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the published weather data and summary from a tree of raw CSV files, and return a per-file report.

    Each file's outcome is `unusable`, `no_records`, `failed` (a quality check) or `built` (included in the summary).
    `outside_count` is the number of its records dated outside the window. The report is stored as `raw_files`.
    Non-raw files in the tree, such as the extracts, are listed in `other_files`.
    """
    with written(list_raw_folder(spark, folder, raw_name)) as listing, written(
        read_raw_files(listing, folder)
    ) as raw:
        parsed = parse_responses(raw).drop("body")
        with standing_responses(parsed, output) as latest_responses:
            other_files = listing.filter("NOT is_raw").select("path", "size")
            _publish_responses(
                parsed,
                latest_responses,
                output,
                partial(store, other_files, output, "other_files"),
            )
            summary = _test_and_build(latest_responses, output, database)

        is_outside_window = ~parse_iso_day(col("datetime")).between(
            col("semana"), window_end(window_days)
        )
        counts = (
            read_raw(
                parsed.filter(col("problem").isNull())
                .select(*CITY_WEEK_KEY)
                .distinct(),
                output,
                ["datetime"],
            )
            .groupBy(*CITY_WEEK_KEY)
            .agg(
                count("*").alias("record_count"),
                count_if(is_outside_window).alias("outside_count"),
            )
            .join(summary, list(CITY_WEEK_KEY), "left")
            .withColumn("is_usable", lit(True))
        )
        outcome = (
            when(~col("is_usable"), "unusable")
            .when(col("record_count").isNull(), "no_records")
            .when(col("days").isNull(), "failed")
            .otherwise("built")
        )
        file_report = (
            parsed.select(*CITY_WEEK_KEY, col("problem").isNull().alias("is_usable"))
            .join(counts, [*CITY_WEEK_KEY, "is_usable"], "left")
            .select(
                *CITY_WEEK_KEY,
                outcome.alias("outcome"),
                "record_count",
                "outside_count",
                *SUMMARY_METRICS[1:],
            )
        )
        return store(
            file_report.fillna(0, ["record_count", "outside_count"]),
            output,
            "raw_files",
        )


def _publish_responses(
    parsed: DataFrame,
    latest_responses: DataFrame,
    output: str,
    concurrent_step: Callable[[], object],
) -> None:
    steps = (
        partial(report_unusable, parsed, output),
        partial(publish_raw, latest_responses, output),
        concurrent_step,
    )
    run_concurrently(parsed.sparkSession, *steps)


def _test_and_build(
    latest_responses: DataFrame, output: str, database: str | None
) -> DataFrame:
    """Overwrite check results and summaries for the city-weeks in `latest_responses`, then export the summary."""
    spark = latest_responses.sparkSession
    scopes = latest_responses.select(*CITY_WEEK_KEY)
    warehouse = Warehouse(spark, output, database)
    results = week_table(spark, f"{output}/weather_test_results")
    # Derive the same records as in the ORC files, to avoid opening one file per city-week.
    published = build_text_table(
        latest_responses, {field: field for field in RESPONSE_FIELDS}, *CITY_WEEK_KEY
    )
    overwrite_scopes(
        results, run_checks(published, RAW_CHECKS, by=CITY_WEEK_KEY), scopes
    )

    failed = results.read(results.partitions_of(scopes)).filter(~col("passed"))
    summaries = summarize(with_temperatures(published), *CITY_WEEK_KEY).join(
        failed, list(CITY_WEEK_KEY), "left_anti"
    )
    summary_table = warehouse.table("weather_summary", partition_by=("semana",))
    overwrite_scopes(summary_table, summaries, scopes)
    return export_table(
        spark, warehouse.register(summary_table), f"{output}/exports"
    ).select(*CITY_WEEK_KEY, *SUMMARY_METRICS)


def weather_weekly_run(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish, validate, summarize and export every week of `weather_files` using `run_weather_flow`."""
    return run_weather_flow(
        spark, table_path(data_dir, "weather_files"), resolve_run_folder(spark, output)
    )
