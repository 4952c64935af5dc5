"""Brute-force reference implementations of the jobs that process weather API responses."""

import re
from datetime import date, timedelta
from statistics import fmean, multimode

from tests.brute_force.values import ParsedCsv, parse_iso_date, number_of


def _get_valid_responses(tables):
    """Yield the well-formed responses that have all required columns, oldest first."""
    for row in sorted(
        tables["weather_files"], key=lambda row: (row["fetched_at"], row["fetch_id"])
    ):
        response = ParsedCsv(row["body"], ",")
        if response.is_table and {
            "datetime",
            "tempmin",
            "temp",
            "tempmax",
            "description",
            "icon",
        } <= set(response.names):
            response.id, response.week = row["fetch_id"], (row["city"], row["semana"])
            yield response


def _get_latest_response_by_week(tables):
    return {response.week: response for response in _get_valid_responses(tables)}


def weather_raw_orc_publish(tables):
    columns = (
        "datetime tempmin temp tempmax windspeed uvindex description icon stations"
    )
    for city_week, response in _get_latest_response_by_week(tables).items():
        for record in response.records:
            yield *city_week, *response.values(record, columns)


def weather_temperatures_file(tables):
    for city_week, response in _get_latest_response_by_week(tables).items():
        for index, record in enumerate(response.records):
            day, *temperatures = response.values(
                record, "datetime tempmin temp tempmax"
            )
            yield *city_week, index, day, *map(number_of, temperatures)


def weather_conditions_file(tables):
    for city_week, response in _get_latest_response_by_week(tables).items():
        for index, record in enumerate(response.records):
            yield *city_week, index, *response.values(
                record, "datetime description icon"
            )


def weather_weekly_run(tables):
    for city_week, response in _get_latest_response_by_week(tables).items():
        days = [parse_iso_date(text) for text in response.column("datetime")]
        if days and all(days) and len(set(days)) == len(days):
            lows, means, highs = (
                [
                    value
                    for value in map(number_of, response.column(name))
                    if value is not None
                ]
                for name in ("tempmin", "temp", "tempmax")
            )
            icon = min(multimode(filter(None, response.column("icon"))), default=None)
            mean_temp = round(fmean(means), 6) if means else None
            yield *city_week, len(days), min(lows, default=None), mean_temp, max(
                highs, default=None
            ), icon


def weather_catchup_run(tables):
    latest_responses = _get_latest_response_by_week(tables)
    fetched_weeks = {(row["city"], row["semana"]) for row in tables["weather_files"]}
    for city in {city for city, _ in fetched_weeks}:
        for week_start in (
            date(2025, 1, 6) + timedelta(weeks=offset) for offset in range(30)
        ):
            if response := latest_responses.get((city, week_start)):
                outcome = "published", response.id, len(response.records)
            else:
                outcome = (
                    "unusable" if (city, week_start) in fetched_weeks else "absent",
                    None,
                    0,
                )
            yield city, week_start, week_start + timedelta(days=6), (
                1 if week_start <= date(2025, 4, 14) else 2
            ), *outcome


def convert_csv_parquet(tables):
    for response in _get_valid_responses(tables):
        for record in response.records:
            metrics = map(
                number_of,
                response.values(record, "tempmin temp tempmax humidity precip uvindex"),
            )
            yield response.id, response.value(
                record, "datetime"
            ), *metrics, *response.values(record, "description icon")


def convert_csv_orc(tables):
    columns = "name datetime tempmax tempmin temp humidity precip windspeed uvindex description icon stations"
    for response in _get_valid_responses(tables):
        for record_number, record in enumerate(response.records, 1):
            yield response.id, record_number, *response.values(record, columns)


def csv_type_inference(tables):
    for response in _get_valid_responses(tables):
        for name in set(response.names) - {""} if response.records else []:
            values = response.column(name)
            if all(value and re.fullmatch(r"-?[0-9]{1,18}", value) for value in values):
                data_type = "bigint"
            else:
                data_type = (
                    "double"
                    if all(number_of(value) is not None for value in values if value)
                    else "string"
                )
            yield response.id, name, data_type, values.count(None)
