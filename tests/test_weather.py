"""Tests for the weather pipeline across multiple runs. The service, API key and responses are all fake."""

from datetime import date, datetime, timedelta
from fractions import Fraction
from urllib.error import HTTPError

import pytest

from quayside.plans.weather import backfill
from quayside.plans.weather.backfill import backfill_weeks, get_due_weeks, fetch_weeks
from quayside.plans.weather.flow import run_raw_folder, run_weather_flow
from quayside.plans.weather.publishing import raw_table
from quayside.plans.weather.summary import weather_quality_gate
from quayside.sources.weather_service import WeatherService
from tests.helpers import (
    Stop,
    get_data_file_mtimes,
    to_sorted_rows,
    stop,
    write_rows,
    write_tables,
)

FIRST = date(2025, 1, 6)
SECOND = date(2025, 1, 13)
HEADER = "datetime,tempmin,temp,tempmax,description,icon\n"
API_KEY = "made-up/key"


def land(base_dir, fetch_id, city, week, body):
    fetched_at = datetime(2025, 2, 1) + timedelta(hours=fetch_id)
    response = {
        "fetch_id": fetch_id,
        "city": city,
        "semana": week,
        "fetched_at": fetched_at,
        "body": body,
    }
    write_rows(
        base_dir / "responses" / f"{fetch_id}.parquet", "weather_files", [response]
    )
    return str(base_dir / "responses")


def test_week_is_due_once_it_has_ended():
    assert get_due_weeks(date(2025, 1, 1), date(2025, 1, 19)) == [FIRST]
    assert get_due_weeks(date(2025, 1, 1), date(2025, 1, 20)) == [FIRST, SECOND]


def test_rerun_overwrites_only_requested_week(spark, tmp_path):
    body = HEADER + '2025-01-07,1,2.50,3,"Wet, cold",rain\n2025-01-06,NA,4.5,5\n'
    land(tmp_path, 1, "Lima", FIRST, body)
    land(tmp_path, 2, "Lima", SECOND, body)
    responses_dir = land(tmp_path, 3, "Oslo", SECOND, body)
    output_dir = tmp_path / "out"
    run_weather_flow(spark, responses_dir, str(output_dir))
    assert {
        path.name: path.read_text()
        for path in (output_dir / "csv/city=Lima/semana=2025-01-06").iterdir()
    } == {
        "raw.csv": body,
        "temperatures.csv": ",datetime,tempmin,temp,tempmax\n0,2025-01-07,1,2.50,3\n1,2025-01-06,,4.5,5\n",
        "conditions.csv": ',datetime,description,icon\n0,2025-01-07,"Wet, cold",rain\n1,2025-01-06,,\n',
    }

    def get_first_week_mtimes():
        return {
            path: mtime
            for path, mtime in get_data_file_mtimes(output_dir).items()
            if f"semana={FIRST}" in path
        }

    mtimes_before = get_first_week_mtimes()
    land(tmp_path, 4, "Lima", FIRST, HEADER)
    land(tmp_path, 5, "Lima", SECOND, HEADER)
    land(
        tmp_path,
        6,
        "Oslo",
        SECOND,
        "snow," + HEADER + "deep,2025-01-13,-9,-8,-7,,snow\n",
    )
    land(tmp_path, 7, "Oslo", SECOND, "Too many requests")
    summary_df = run_weather_flow(spark, responses_dir, str(output_dir), weeks=[SECOND])

    assert to_sorted_rows(summary_df) == [
        ("Lima", FIRST, 2, 1, 3.5, 5, "rain"),
        ("Oslo", SECOND, 1, -9, -8, -7, "snow"),
    ]
    assert get_first_week_mtimes() == mtimes_before
    published_df = (
        raw_table(spark, str(output_dir)).read().select("city", "semana", "snow")
    )
    assert to_sorted_rows(published_df) == [
        ("Lima", FIRST, None),
        ("Lima", FIRST, None),
        ("Oslo", SECOND, "deep"),
    ]
    unusable_df = spark.read.parquet(str(output_dir / "unusable_responses"))
    assert to_sorted_rows(unusable_df.select("fetch_id", "problem")) == [
        (7, "missing_columns")
    ]


def test_late_arriving_response_does_not_overwrite_newer_data(spark, tmp_path):
    output_dir = str(tmp_path / "out")
    run_weather_flow(
        spark,
        land(tmp_path / "new", 2, "Lima", FIRST, HEADER + "2025-01-06,1,2,3,,rain\n"),
        output_dir,
    )
    late_responses_dir = land(
        tmp_path / "old", 1, "Lima", FIRST, HEADER + "2025-01-06,7,8,9,,fog\n"
    )
    assert to_sorted_rows(run_weather_flow(spark, late_responses_dir, output_dir)) == [
        ("Lima", FIRST, 1, 1, 2, 3, "rain")
    ]
    assert to_sorted_rows(raw_table(spark, output_dir).read().select("icon")) == [
        ("rain",)
    ]


def test_reprocessing_published_raw_files_reproduces_summary(spark, tmp_path):
    land(
        tmp_path,
        1,
        "A/B 100%",
        FIRST,
        HEADER + "2025-01-06,1,2,3,,rain\n2025-01-09,0,3,5,,rain\n",
    )
    responses_dir = land(
        tmp_path, 2, "_Oslo", SECOND, HEADER + "2025-01-13\n2025-01-13\n"
    )
    summary_df = run_weather_flow(spark, responses_dir, str(tmp_path / "first"))
    report_df = run_raw_folder(
        spark, str(tmp_path / "first" / "csv"), str(tmp_path / "second"), window_days=3
    )
    expected = [("A/B 100%", FIRST, "built", 2, 1), ("_Oslo", SECOND, "failed", 2, 0)]
    assert [row[:5] for row in to_sorted_rows(report_df)] == expected
    rebuilt_df = spark.read.parquet(
        str(tmp_path / "second" / "exports" / "weather_summary")
    )
    assert to_sorted_rows(rebuilt_df.select(summary_df.columns)) == to_sorted_rows(
        summary_df
    )
    assert spark.read.parquet(str(tmp_path / "second" / "other_files")).count() == 4


def test_failed_backfill_retries_only_incomplete_weeks(spark, tmp_path, monkeypatch):
    land(tmp_path, 1, "Lima", FIRST, HEADER + "2025-01-06\n")
    responses_df = spark.read.parquet(
        land(tmp_path, 2, "Lima", SECOND, HEADER + "2025-01-13\n")
    )
    output_dir = str(tmp_path)
    backfill_weeks(responses_df, output_dir, FIRST, SECOND)
    mtimes_before = get_data_file_mtimes(tmp_path / "weather")
    with monkeypatch.context() as patched, pytest.raises(Stop):
        patched.setattr(backfill, "publish_raw", stop)
        backfill_weeks(responses_df, output_dir, FIRST, date(2025, 1, 27))

    run_log_df = backfill_weeks(responses_df, output_dir, FIRST, date(2025, 1, 27))
    assert to_sorted_rows(run_log_df.select("attempt", "outcome")) == [
        (1, "published"),
        (2, "absent"),
        (2, "published"),
    ]
    assert mtimes_before.items() < get_data_file_mtimes(tmp_path / "weather").items()


def test_failed_quality_gate_preserves_previous_summary(spark, tmp_path, caplog):
    row = {
        "city": "Lima",
        "semana": FIRST,
        "fetched_at": datetime(2025, 2, 1),
        "datetime": FIRST,
        "temp": 1.0,
    }

    def run_quality_gate(*rows):
        input_dir = write_tables(tmp_path / f"in_{len(rows)}", weather_days=rows)
        result_df = weather_quality_gate(
            spark, input_dir, str(tmp_path), {"strict": Fraction(0)}
        )
        return to_sorted_rows(result_df.select("gate_open", "built_rows").distinct())

    assert run_quality_gate(row) == [(True, 1)]
    mtimes_before = get_data_file_mtimes(tmp_path / "strict")
    assert run_quality_gate(row, row) == [(False, 0)]
    assert get_data_file_mtimes(tmp_path / "strict") == mtimes_before
    assert "unique_city_datetime" in caplog.text


def test_fetch_weeks_retries_only_failed_requests_and_redacts_api_key(spark, tmp_path):
    def fake_transport(url):
        if "/Nowhere/" in url:
            raise HTTPError(url, 400, f"Bad request {url}", None, None)
        return HEADER + f"2025-01-06,,,,{url} {API_KEY}\n"

    service = WeatherService(
        "https://weather.invalid/", API_KEY, fake_transport, connections=2
    )
    cities_df = spark.createDataFrame([("São Paulo",), ("Nowhere",)], "city string")
    for day in (1, 2):
        responses_df = fetch_weeks(
            cities_df,
            [FIRST],
            service,
            str(tmp_path / "responses"),
            datetime(2025, 2, day),
        )

    url = "https://weather.invalid/S%C3%A3o%20Paulo/2025-01-06/2025-01-12?unitGroup=metric&include=days"
    assert to_sorted_rows(responses_df.select("city", "error", "body")) == [
        ("Nowhere", "HTTP 400", None),
        ("Nowhere", "HTTP 400", None),
        (
            "São Paulo",
            None,
            HEADER + f"2025-01-06,,,,{url}&key=<key>&contentType=csv <key>\n",
        ),
    ]
    assert API_KEY not in repr(service)


def test_request_is_retried_after_transient_failure(spark):
    error_statuses = [503, 429]

    def flaky_transport(url):
        if error_statuses:
            raise HTTPError(url, error_statuses.pop(), "Try later", None, None)
        return "third time"

    service = WeatherService(
        "https://weather.invalid", API_KEY, flaky_transport, pause_seconds=0
    )
    windows_df = spark.createDataFrame(
        [("Lima", FIRST, FIRST)], "city string, semana date, end_date date"
    )
    assert to_sorted_rows(service.fetch(windows_df)) == [
        ("Lima", FIRST, "third time", None)
    ]
