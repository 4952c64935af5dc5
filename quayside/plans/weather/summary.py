"""Build, upsert and export the weekly weather summary, and apply its data quality gate."""

import logging
from collections.abc import Mapping
from datetime import datetime
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when

from quayside.functions.dates import timestamp_ntz_literal
from quayside.operators.checks import (
    accepted_values,
    exceeds_tolerance,
    get_failed_tests,
    not_null,
    run_checks,
    unique,
)
from quayside.operators.frames import union_with_label
from quayside.operators.publish import upsert
from quayside.operators.versions import newest_row, split_at_cutoff
from quayside.operators.weather import (
    CITY_WEEK_KEY,
    ICONS,
    SUMMARY_METRICS,
    get_current_days,
    load_days,
    summarize,
    week_table,
    build_weekly_summary,
)
from quayside.plans.defaults import SECOND_WEATHER_LOAD
from quayside.session import resolve_run_folder
from quayside.sources.stored import store
from quayside.sources.warehouse import Warehouse, export_table

_log = logging.getLogger(__name__)

DAY_CHECKS = (
    not_null("datetime", name="not_null_datetime"),
    not_null("temp", name="not_null_temp"),
    unique("datetime", within=["city"], name="unique_city_datetime"),
    accepted_values("icon", ICONS, name="accepted_icon"),
)

# Maximum fraction of tested rows allowed to fail any single check.
POLICIES = {"strict": Fraction(0), "tolerant": Fraction(1, 20)}


def build_and_export(
    days: DataFrame, output: str, database: str | None = None
) -> DataFrame:
    """Overwrite the `weather_summary` warehouse table, export it by name to `exports`, and read the export back."""
    spark = days.sparkSession
    table_name = Warehouse(spark, output, database).save(
        "weather_summary", build_weekly_summary(days)
    )
    return export_table(spark, table_name, f"{output}/exports")


def weather_summary_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Build the weekly summary of `weather_days` as a warehouse table, and export it to Parquet."""
    return build_and_export(
        load_days(spark, data_dir), resolve_run_folder(spark, output), database
    )


def latest_summaries(summaries: DataFrame) -> DataFrame:
    """Return the summary of the latest fetch for each city-week, preserving the earliest `first_fetched_at`."""
    return newest_row(
        summaries,
        CITY_WEEK_KEY,
        ["fetched_at"],
        first_fetched_at=F.min("first_fetched_at"),
    )


def weather_summary_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load: datetime = SECOND_WEATHER_LOAD,
) -> DataFrame:
    """Upsert the summaries of two successive loads, and label each city-week `kept`, `inserted` or `updated`."""
    table = week_table(
        spark, f"{resolve_run_folder(spark, output)}/weather_summary_merged"
    )
    for batch in split_at_cutoff(load_days(spark, data_dir), "fetched_at", second_load):
        summaries = summarize(batch, *CITY_WEEK_KEY, "fetched_at").withColumn(
            "first_fetched_at", col("fetched_at")
        )
        upsert(table, summaries, CITY_WEEK_KEY, latest_summaries)
    cutoff = timestamp_ntz_literal(second_load)
    change_type = (
        when(col("fetched_at") < cutoff, "kept")
        .when(col("first_fetched_at") < cutoff, "updated")
        .otherwise("inserted")
    )
    return table.read().select(
        *CITY_WEEK_KEY, *SUMMARY_METRICS, change_type.alias("change")
    )


def weather_quality_gate(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    policies: Mapping[str, Fraction] = POLICIES,
) -> DataFrame:
    """Run quality checks once on the current weather data, then build a summary for each policy whose gate passes.

    If the gate passes, the summary is built and exported under `<output>/<policy>`. If it fails, nothing is
    written there and any existing summary is preserved. Returns the result of each check under each policy.
    """
    output = resolve_run_folder(spark, output)
    days = load_days(spark, data_dir)
    results = store(
        run_checks(get_current_days(days), DAY_CHECKS), output, "weather_day_tests"
    )

    def apply_policy(policy: str, tolerance: Fraction) -> DataFrame:
        failed_tests = get_failed_tests(results, tolerance)
        if failed_tests:
            _log.warning("The %s gate is shut by %s.", policy, ", ".join(failed_tests))
        built_rows = (
            0 if failed_tests else build_and_export(days, f"{output}/{policy}").count()
        )
        return results.select(
            "test",
            "tested_rows",
            "failures",
            exceeds_tolerance(tolerance).alias("failed"),
            lit(not failed_tests).alias("gate_open"),
            lit(built_rows).cast("bigint").alias("built_rows"),
        )

    return union_with_label(
        "policy",
        {
            policy: apply_policy(policy, tolerance)
            for policy, tolerance in policies.items()
        },
    )
