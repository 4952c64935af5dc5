"""Command-line interface: `python -m quayside <command> ...`. Each command prints the first rows of its result."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from quayside.jobs import discover_jobs
from quayside.operators.convert import convert
from quayside.operators.landing import LandingZone
from quayside.operators.text_files import TextFiles
from quayside.operators.transfer import NameFilter, Route, copy_folder
from quayside.operators.weather import WINDOW_DAYS
from quayside.plans.defaults import WEATHER_START
from quayside.plans.exports.downloads import run_download_folders
from quayside.plans.exports.flow import rebuild_daily_sales, run_clinic_flow
from quayside.plans.weather.backfill import get_due_weeks, fetch_weeks
from quayside.plans.weather.flow import run_raw_folder, run_weather_flow
from quayside.plans.weather.publishing import RAW_FILE
from quayside.session import get_session
from quayside.sources.warehouse import export_table
from quayside.sources.weather_service import WeatherService
from quayside.streaming.clinic import watch_inbox

API_KEY_ENV_VAR = "QUAYSIDE_WEATHER_KEY"


def _run_job(
    spark: SparkSession, name: str, data_dir: str, output: str | None
) -> DataFrame:
    """Run a job on a directory of input tables."""
    job = discover_jobs()[name]
    accepts_output = "output" in inspect.signature(job).parameters
    return (
        job(spark, data_dir, output=output) if accepts_output else job(spark, data_dir)
    )


def _watch_inbox(
    spark: SparkSession,
    inbox: str,
    output: str,
    every: str | None,
    clinic_id: int | None,
    code_pages: list[str],
) -> None:
    """Publish export files as they arrive in an inbox."""
    watch_inbox(
        LandingZone(spark, output, inbox, code_pages=code_pages), every, clinic_id
    ).awaitTermination()


def _publish_downloads(
    spark: SparkSession, folder: str, output: str, clinic_id: int
) -> DataFrame:
    """Publish the exports in one clinic's download folder as named files."""
    folders_df = spark.createDataFrame(
        [("", clinic_id)], "folder string, clinic_id bigint"
    )
    return run_download_folders(
        folders_df, folder, output, datetime.now(UTC).isoformat(timespec="seconds")
    )


def _fetch_weather(
    spark: SparkSession,
    cities: str,
    responses: str,
    host: str,
    start: date,
    window_days: int,
) -> DataFrame:
    """Fetch weather data for every completed week that has not been ingested yet."""
    if not (api_key := os.environ.get(API_KEY_ENV_VAR)):
        raise SystemExit(
            f"Put the service's key in the environment variable {API_KEY_ENV_VAR}."
        )
    now = datetime.now(UTC).replace(tzinfo=None)
    weeks = get_due_weeks(start, now.date())
    responses_df = fetch_weeks(
        spark.read.parquet(cities),
        weeks,
        WeatherService(host, api_key),
        responses,
        now,
        window_days,
    )
    return responses_df.groupBy("fetched_at", "error").count()


def _normalize_files(
    spark: SparkSession, source: str, target: str, one_file: bool, **reading
) -> DataFrame | None:
    """Convert delimited files of any encoding to the landing format with normalized headers."""
    files = TextFiles(spark, source, **reading)
    return files.normalize_to_file(target) if one_file else files.normalize(target)


def _split(
    spark: SparkSession, source: str, separator: str, code_pages: list[str], **options
) -> dict[str, int]:
    """Split delimited files into one folder or named file per day."""
    return TextFiles(spark, source, separator, code_pages=code_pages).split(**options)


def _transfer_files(
    spark: SparkSession,
    source: str,
    target: str,
    folder: str,
    suffix: str | None,
    prefix: str | None,
    by_day: bool,
) -> DataFrame:
    """Copy files matching a suffix or prefix to a folder under the target path."""
    return copy_folder(
        spark, source, target, Route(NameFilter(suffix, prefix), folder, by_day)
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="quayside")
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *positional_args: str
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(name, help=action.__doc__.splitlines()[0])
        subparser.set_defaults(action=action)
        for arg_name in positional_args:
            subparser.add_argument(arg_name)
        return subparser

    job_parser = add_command("job", _run_job)
    job_parser.add_argument("name", choices=sorted(discover_jobs()))
    job_parser.add_argument("data_dir")
    job_parser.add_argument("--output")

    clinic_parser = add_command("clinic", run_clinic_flow, "inbox", "output")
    clinic_parser.add_argument(
        "--run-date", type=date.fromisoformat, default=date.today()
    )
    clinic_parser.add_argument("--database")
    add_command("rebuild", rebuild_daily_sales, "output").add_argument("--database")
    watch_parser = add_command("watch", _watch_inbox, "inbox", "output")
    watch_parser.add_argument("--every", help="such as '5 minutes'; else run once")
    for flow_parser in (clinic_parser, watch_parser):
        flow_parser.add_argument(
            "--clinic-id",
            type=int,
            help="the inbox is this one clinic's and needs no subfolders",
        )
    add_command("downloads", _publish_downloads, "folder", "output").add_argument(
        "clinic_id", type=int
    )

    fetch_parser = add_command("fetch", _fetch_weather, "cities", "responses", "host")
    fetch_parser.add_argument("--start", type=date.fromisoformat, default=WEATHER_START)
    weather_parser = add_command("weather", run_weather_flow, "responses", "output")
    weather_parser.add_argument(
        "--weeks",
        type=date.fromisoformat,
        nargs="+",
        help="Mondays; by default all that landed",
    )
    weather_parser.add_argument("--database")

    raw_folder_parser = add_command(
        "weather-folder", run_raw_folder, "folder", "output"
    )
    raw_folder_parser.add_argument("--raw-name", default=RAW_FILE)
    raw_folder_parser.add_argument("--database")
    for windowed_parser in (fetch_parser, raw_folder_parser):
        windowed_parser.add_argument("--window-days", type=int, default=WINDOW_DAYS)

    normalize_parser = add_command("normalize", _normalize_files, "source", "target")
    normalize_parser.add_argument("--separator", default=";")
    normalize_parser.add_argument(
        "--one-file",
        action="store_true",
        help="the target is a file, not a folder of parts",
    )
    split_parser = add_command("split", _split, "source", "target", "column", "pattern")
    split_parser.add_argument("--separator", default=";")
    split_parser.add_argument("--lenient", dest="strict", action="store_false")
    split_parser.add_argument("--full-refresh", action="store_true")
    split_parser.add_argument("--stem", help="write files named STEM_YYYY-MM-DD.csv")
    for reader_parser in (clinic_parser, watch_parser, normalize_parser, split_parser):
        reader_parser.add_argument(
            "--code-pages",
            nargs="+",
            default=[],
            help="such as cp850; of several, the likeliest",
        )

    add_command(
        "convert", convert, "source", "source_format", "target_format"
    ).add_argument("--target")
    transfer_parser = add_command(
        "transfer", _transfer_files, "source", "target", "folder"
    )
    transfer_parser.add_argument("--suffix")
    transfer_parser.add_argument("--prefix")
    transfer_parser.add_argument("--by-day", action="store_true")
    add_command("export", export_table, "name", "folder")
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command in the active Spark session, creating one if needed."""
    options = vars(_parser().parse_args(argv))
    logging.basicConfig()
    logging.getLogger("quayside").setLevel(logging.INFO)
    result = options.pop("action")(get_session(), **options)
    if isinstance(result, DataFrame):
        result.show(truncate=40)
    elif result is not None:
        print(result)
