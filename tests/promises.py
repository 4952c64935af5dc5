"""Accuracy checks for jobs that return estimates. Each check is named after the job it validates."""

from bisect import bisect_left, bisect_right
from math import isfinite
from statistics import fmean

from quayside.jobs import discover_jobs
from quayside.statements import load_statement
from tests.brute_force.values import decode, group_by
from tests.helpers import Tables, assert_same_rows, to_sorted_rows, run_sql

# Minimum number of held-out rows needed for a meaningful error metric.
MIN_ROWS = 200


def _get_exact_rows(folder, job_name, statement_name):
    return to_sorted_rows(
        run_sql(folder, load_statement(discover_jobs()[job_name], statement_name))
    )


def _assert_close_counts(rows, exact_rows):
    assert [row[:-1] for row in rows] == [row[:-1] for row in exact_rows]
    for (*_, estimate), (*_, exact) in zip(rows, exact_rows):
        assert abs(estimate - exact) <= max(2, exact * 0.05)
        assert (estimate == 0) == (exact == 0)


def _assert_beats_baseline(rows, max_error_ratio):
    """Assert that model MAE is at most `max_error_ratio` times baseline MAE on (actual, baseline, predicted) rows."""
    if len(rows) >= MIN_ROWS:
        baseline_mae = fmean(abs(actual - baseline) for actual, baseline, _ in rows)
        assert (
            fmean(abs(actual - predicted) for actual, _, predicted in rows)
            <= max_error_ratio * baseline_mae
        )


def source_catalog_distinct(rows, folder):
    _assert_close_counts(
        rows,
        _get_exact_rows(folder, "source_catalog_distinct", "exact_distinct_counts"),
    )


def client_reach(rows, folder):
    _assert_close_counts(
        rows, _get_exact_rows(folder, "client_reach", "exact_client_reach")
    )


def sale_amount_quantiles(rows, folder):
    sales = _get_exact_rows(folder, "sale_amount_quantiles", "sale_amounts")
    amounts = {
        clinic: [amount for _, amount in group]
        for clinic, group in group_by(sales, lambda sale: sale[0]).items()
    }
    expected = [
        (clinic, percentile, len(amounts[clinic]))
        for clinic in amounts
        for percentile in (25, 50, 75, 99)
    ]
    assert [row[:3] for row in rows] == expected
    for clinic, percentile, count, estimate in rows:
        first_rank = bisect_left(amounts[clinic], estimate) + 1
        last_rank = bisect_right(amounts[clinic], estimate)
        rank_tolerance = count / 100 + 1
        assert first_rank <= last_rank
        assert (
            first_rank - rank_tolerance
            <= count * percentile / 100
            <= last_rank + rank_tolerance
        )
    assert [(row[0], row[3]) for row in rows] == sorted(
        (row[0], row[3]) for row in rows
    )


def sales_daily_forecast(rows, folder):
    assert_same_rows(
        [row[:-1] for row in rows],
        _get_exact_rows(folder, "sales_daily_forecast", "held_out_sales_days"),
    )
    assert all(isfinite(forecast) and forecast >= 0 for *_, forecast in rows)
    _assert_beats_baseline([row[2:] for row in rows], 0.9)


def weather_temp_fill(rows, folder):
    days = _get_exact_rows(folder, "weather_temp_fill", "days_to_predict")
    assert_same_rows([row[:-1] for row in rows], [day[:-2] for day in days])
    assert all(
        low <= predicted <= high for (*_, predicted), (*_, low, high) in zip(rows, days)
    )
    _assert_beats_baseline([row[3:] for row in rows if row[2] == "test"], 0.75)


def file_legacy_encoding_guess(rows, folder):
    legacy_ids = [
        row["file_id"]
        for row in Tables(folder)["export_files"]
        if decode(row["content"])[0] == "windows-1252"
    ]
    assert [row[0] for row in rows] == sorted(legacy_ids)
    assert all(0 < confidence <= 1 for _, _, confidence, *_ in rows)
