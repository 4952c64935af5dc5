"""Tests for the accuracy of estimates and predictions, and for leakage of held-out data."""

from datetime import date, datetime, timedelta

import pytest

from quayside.operators.code_pages import guess_code_pages
from quayside.plans.models.sales import client_reach
from quayside.plans.quality.catalog import (
    sale_amount_quantiles,
    source_catalog_distinct,
)
from quayside.plans.quality.volumes import sales_daily_forecast
from quayside.plans.weather.series import weather_temp_fill
from tests import promises
from tests.helpers import to_sorted_rows, write_tables

# Synthetic sentences, each mapped to code pages used for its language.
SENTENCES = {
    "A vacinação do cão não está incluída no preço; vá à recepção às três.": [
        "windows-1252",
        "cp850",
        "mac-roman",
    ],
    "Le vétérinaire a reçu la chèvre à côté de l'hôpital, après l'été.": [
        "windows-1252",
        "cp850",
        "mac-roman",
    ],
    "Właściciel zapłacił za ważną szczepionkę, a źrebię śpi na łące.": [
        "windows-1250",
        "iso-8859-2",
        "cp852",
    ],
    "Köpeğin aşısı yapıldı ve sahibi ödemeyi öğleden önce tamamladı.": ["windows-1254"],
    "Собака получила прививку, и хозяин оплатил приём.": [
        "windows-1251",
        "koi8-r",
        "cp866",
    ],
    "Ο σκύλος έκανε το εμβόλιο και ο ιδιοκτήτης πλήρωσε.": ["windows-1253"],
}


@pytest.mark.parametrize(
    "job",
    [
        client_reach,
        sale_amount_quantiles,
        source_catalog_distinct,
        sales_daily_forecast,
        weather_temp_fill,
    ],
)
def test_estimates_meet_accuracy_bounds_on_larger_tables(spark, samples, job):
    folder = f"{samples}/sf0.01"
    getattr(promises, job.__name__)(to_sorted_rows(job(spark, folder)), folder)


def test_detects_code_page_from_single_sentence(spark):
    cases = [
        (text.encode(encoding), encoding)
        for text, encodings in SENTENCES.items()
        for encoding in encodings
    ]
    contents = [*(content for content, _ in cases), b"caf\xe9"]
    files = spark.createDataFrame(enumerate(contents), "file_id int, content binary")
    *guesses, ambiguous_guess = to_sorted_rows(guess_code_pages(files))
    assert [guess[1] for guess in guesses] == [encoding for _, encoding in cases]
    assert min(guess[2] for guess in guesses) > 0.9 > ambiguous_guess[2]


def test_held_out_sales_do_not_leak_into_forecast(spark, tmp_path):
    def run_forecast(lines_in_july):
        mondays = [date(2025, 2, 3) + timedelta(weeks=week) for week in range(26)]
        days = [
            day
            for day in mondays
            for _ in range(lines_in_july if day.month == 7 else 3)
        ]
        base_row = {"clinic_id": 1, "exported_at": datetime(2025, 8, 1)}
        rows = [
            {**base_row, "row_id": row_id, "dataehora": f"{day:%d/%m/%Y} 9:00"}
            for row_id, day in enumerate(days)
        ]
        folder = write_tables(tmp_path / str(lines_in_july), sale_rows=rows)
        return to_sorted_rows(
            sales_daily_forecast(spark, folder).select("sale_date", "forecast")
        )

    assert (baseline := run_forecast(3)) == run_forecast(50)
    assert all(
        forecast == (3 if day.weekday() == 0 else 0) for day, forecast in baseline
    )


def test_held_out_temperatures_do_not_leak_into_predictions(spark, tmp_path):
    def predict_temperatures(held_out_temp):
        base_row = {
            "city": "Lima",
            "semana": date(2025, 1, 6),
            "fetched_at": datetime(2025, 2, 1),
            "tempmin": 0.0,
        }
        days = [
            {
                **base_row,
                "datetime": date(2025, 1, day),
                "tempmax": 10.0,
                "temp": 3.0 if day % 5 else held_out_temp,
            }
            for day in range(1, 11)
        ]
        folder = write_tables(tmp_path / str(held_out_temp), weather_days=days)
        return [row.predicted for row in weather_temp_fill(spark, folder).collect()]

    assert (
        predict_temperatures(1.0)
        == predict_temperatures(9.0)
        == pytest.approx([3.0, 3.0])
    )
