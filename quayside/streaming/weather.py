"""Streaming job for fetched daily weather records."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.streaming import StreamingQuery

from quayside.operators.publish import upsert
from quayside.operators.versions import newest_row
from quayside.operators.weather import (
    CITY_WEEK_KEY,
    SUMMARY_METRICS,
    clean_days,
    summary_aggregates,
    week_table,
)
from quayside.session import resolve_run_folder
from quayside.sources.stored import StoredTable
from quayside.sources.tables import stream_table
from quayside.streaming.runner import start_stream


def start_weather_summary(
    daily_df: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert weekly summaries into a `week_table`, keeping the latest fetch per city and week.

    Each fetch is aggregated in streaming state, since its rows may span several micro-batches.
    """
    summary_df = (
        clean_days(daily_df)
        .groupBy(*CITY_WEEK_KEY, "fetched_at")
        .agg(*summary_aggregates(), count("*").alias("rows"))
    )
    keep_latest = partial(newest_row, key=CITY_WEEK_KEY, version=["fetched_at", "rows"])
    return start_stream(
        summary_df,
        table.path,
        lambda batch_df, _: upsert(table, batch_df, CITY_WEEK_KEY, keep_latest),
        interval,
    )


def stream_weather_summary(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `weather_days` into the summary table and return the summary."""
    table = week_table(
        spark, f"{resolve_run_folder(spark, output)}/weather_summary_live"
    )
    start_weather_summary(
        stream_table(spark, data_dir, "weather_days"), table
    ).awaitTermination()
    return table.read().select(*CITY_WEEK_KEY, "fetched_at", *SUMMARY_METRICS)
