"""Tests for change detection between successive exports of a day: edge cases, data skew and shuffle count."""

import re
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from quayside.operators.frames import split_skewed
from quayside.plans.days.audits import sales_export_changes
from quayside.statements import load_statement
from tests.helpers import assert_same_rows, run_sql, write_tables

DAY = date(2025, 3, 1)
FIRST, SECOND, THIRD = (datetime(2025, 6, day) for day in (1, 2, 3))


def line(exported_at, **overrides):
    """Build a synthetic sale line. All lines share the same `row_id`."""
    defaults = {
        "row_id": 1,
        "clinic_id": 1,
        "dataehora": "1/3/2025 9:00",
        "sale_code": "1",
        "amount": "2,00",
    }
    return {**defaults, "exported_at": exported_at, **overrides}


def test_non_skewed_lines_are_shuffled_once(spark, tmp_path, capsys):
    sales_export_changes(
        spark, write_tables(tmp_path, sale_rows=[line(FIRST), line(SECOND)])
    ).explain("formatted")
    assert (
        len(re.findall(r"hashpartitioning\(.*dataehora", capsys.readouterr().out)) == 1
    )


def test_handles_duplicates_missing_values_and_null_keys(spark, tmp_path):
    rows = [
        *[line(ts) for ts in (FIRST, SECOND, SECOND, SECOND, THIRD, THIRD)],
        *[
            line(FIRST, clinic_id=2),
            line(SECOND, clinic_id=2, amount="free"),
            line(THIRD, clinic_id=2),
        ],
        *[
            line(ts, clinic_id=3, sale_code=code)
            for ts, code in [(FIRST, None), (SECOND, "NA"), (THIRD, "")]
        ],
        *[line(ts, clinic_id=None) for ts in (FIRST, FIRST, SECOND)],
        *[line(ts, clinic_id=4) for ts in (None, None, FIRST)],
        *[line(SECOND, dataehora=None), line(THIRD, dataehora="31/2/2025 9:00")],
    ]
    expected = [
        (1, DAY, SECOND, FIRST, 2, 0, Decimal(4)),
        (1, DAY, THIRD, SECOND, 0, 1, Decimal(-2)),
        (2, DAY, SECOND, FIRST, 1, 1, Decimal(-2)),
        (2, DAY, THIRD, SECOND, 1, 1, Decimal(2)),
        (None, DAY, SECOND, FIRST, 0, 1, Decimal(-2)),
        (4, DAY, FIRST, None, 1, 2, Decimal(-2)),
    ]
    assert_same_rows(
        sales_export_changes(spark, write_tables(tmp_path, sale_rows=rows)), expected
    )


@pytest.mark.parametrize("different_lines", [1, 20_000])
def test_daily_changes_combine_skewed_and_non_skewed_sales(
    spark, tmp_path, capsys, different_lines
):
    export_times = [FIRST, SECOND, SECOND, THIRD, THIRD, THIRD, FIRST]
    skewed_rows = [
        line(export_times[i % 7], line_code=str(i % different_lines))
        for i in range(50_000)
    ]
    non_skewed_rows = [
        line(export_times[i % 7], sale_code=str(i % 400)) for i in range(1_000)
    ]
    folder = write_tables(tmp_path, sale_rows=skewed_rows + non_skewed_rows)
    changes = sales_export_changes(spark, folder)
    changes.explain()
    assert "Union" in capsys.readouterr().out
    assert_same_rows(changes, run_sql(folder, load_statement(sales_export_changes)))


@pytest.mark.parametrize("hot_key", [-1, None])
def test_split_skewed_isolates_only_the_hot_key_partition(spark, hot_key):
    df = spark.range(200_000).select(
        when(col("id") % 5 == 0, hot_key).otherwise(col("id")).alias("key")
    )
    non_skewed_df, skewed_df = split_skewed(df, ["key"])
    assert non_skewed_df.filter(col("key").eqNullSafe(hot_key)).isEmpty()
    assert 110_000 < non_skewed_df.count() == 200_000 - skewed_df.count()
