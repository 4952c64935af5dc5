"""Loads into date-partitioned tables are order-independent, idempotent and leave other partitions untouched."""

from datetime import date, datetime

import pytest
from pyspark.sql.functions import udf

from quayside.datasets import SALES
from quayside.operators.compaction import compact_days, exported_in_month
from quayside.operators.current import load_dated
from quayside.operators.publish import (
    day_table,
    publish_newest,
    overwrite_date_ranges,
    roll_back_exports,
)
from quayside.plans.days.publishing import (
    sales_day_compaction,
    sales_day_split,
    sales_line_upsert,
    sales_range_read,
)
from quayside.sources.swap import Swap
from quayside.sources.tables import load_table
from tests.helpers import Stop, get_data_file_mtimes, to_sorted_rows, stop, write_tables


@pytest.fixture
def table(spark, tmp_path):
    return day_table(spark, str(tmp_path / "table"))


@pytest.fixture
def load(spark):
    """Return a DataFrame factory that takes (row ID, clinic ID, export day in June, record day in March) tuples."""

    def make_df(*rows):
        typed_rows = [
            (row_id, clinic_id, datetime(2025, 6, export_day), date(2025, 3, day))
            for row_id, clinic_id, export_day, day in rows
        ]
        return spark.createDataFrame(
            typed_rows,
            "row_id bigint, clinic_id bigint, exported_at timestamp_ntz, date date",
        )

    return make_df


def row_ids(table):
    return [row_id for (row_id,) in to_sorted_rows(table.read().select("row_id"))]


def sales(folder, *timestamps):
    base_row = {
        "clinic_id": 1,
        "exported_at": datetime(2025, 6, 2),
        "sale_code": "1",
        "line_code": "1",
    }
    rows = [
        {**base_row, "row_id": row_id, "dataehora": timestamp}
        for row_id, timestamp in enumerate(timestamps)
    ]
    return write_tables(folder, sale_rows=rows)


def test_newer_export_overwrites_only_matching_clinic_and_dates(table, load, tmp_path):
    publish_newest(table, load((1, 7, 5, 1), (2, 7, 5, 2), (3, 8, 5, 2)))
    first_day_mtimes = get_data_file_mtimes(tmp_path / "table" / "date=2025-03-01")
    publish_newest(table, load((4, 7, 6, 2), (5, 7, 4, 1), (6, 7, 4, 3)))
    assert row_ids(table) == [1, 3, 4, 6]
    assert (
        get_data_file_mtimes(tmp_path / "table" / "date=2025-03-01") == first_day_mtimes
    )


def test_rows_from_same_export_are_merged_and_reload_is_noop(table, load, tmp_path):
    publish_newest(table, load((1, 7, 5, 1)))
    publish_newest(table, load((1, 7, 5, 1), (2, 7, 5, 1)))
    mtimes_before = get_data_file_mtimes(tmp_path / "table")
    publish_newest(table, load((2, 7, 5, 1)))
    assert row_ids(table) == [1, 2]
    assert get_data_file_mtimes(tmp_path / "table") == mtimes_before


def test_range_overwrite_deletes_missing_dates_and_late_export_does_not_restore_them(
    table, load
):
    overwrite_date_ranges(
        table, load((1, 7, 5, 2), (2, 7, 5, 3), (3, 8, 5, 3), (4, 7, 5, 9))
    )
    overwrite_date_ranges(table, load((5, 7, 6, 1), (6, 7, 6, 4)))
    assert row_ids(table) == [3, 4, 5, 6]
    overwrite_date_ranges(table, load((7, 7, 4, 2), (8, 7, 4, 10)))
    assert row_ids(table) == [3, 4, 5, 6, 8]


def test_rollback_restores_older_exports_only_in_affected_partitions(
    table, load, tmp_path
):
    df = load(
        (1, 7, 4, 1),
        (2, 7, 4, 2),
        (3, 7, 5, 2),
        (4, 7, 6, 2),
        (5, 7, 6, 3),
        (6, 8, 6, 2),
    )
    publish_newest(table, df)
    first_day_mtimes = get_data_file_mtimes(tmp_path / "table" / "date=2025-03-01")
    roll_back_exports(table, df, df.filter("row_id = 3"))
    roll_back_exports(table, df, df.filter("row_id = 4"))
    assert row_ids(table) == [1, 2, 6]
    assert (
        get_data_file_mtimes(tmp_path / "table" / "date=2025-03-01") == first_day_mtimes
    )

    mtimes_before = get_data_file_mtimes(tmp_path / "table")
    roll_back_exports(table, df, df.filter("row_id = 4"))
    assert get_data_file_mtimes(tmp_path / "table") == mtimes_before


def test_compaction_rerun_is_noop(spark, samples, tmp_path):
    sales_day_compaction(spark, f"{samples}/sf0.001", str(tmp_path))
    mtimes_before = get_data_file_mtimes(tmp_path)
    sales_day_compaction(spark, f"{samples}/sf0.001", str(tmp_path))
    assert get_data_file_mtimes(tmp_path) == mtimes_before


def test_export_month_filter_is_pushed_down(spark, samples, capsys):
    load_dated(spark, f"{samples}/sf0.001", SALES).filter(
        exported_in_month(date(2025, 3, 1))
    ).explain("formatted")
    (pushed_filters,) = (
        line
        for line in capsys.readouterr().out.splitlines()
        if line.startswith("PushedFilters")
    )
    assert (
        "GreaterThanOrEqual(exported_at,2025-03-01" in pushed_filters
        and "LessThan(exported_at,2025-04-01" in pushed_filters
    )


def test_compaction_keeps_current_rows_and_splits_only_large_partitions(
    table, load, tmp_path
):
    table.append(
        load(
            (0, 7, 4, 1), (1, 8, 4, 1), *[(row_id, 7, 4, 2) for row_id in range(10, 60)]
        )
    )
    table.append(load((2, 7, 5, 1), *[(row_id, 7, 5, 2) for row_id in range(100, 200)]))
    stats_df = compact_days(table, rows_per_file=30)
    assert to_sorted_rows(stats_df) == [
        (date(2025, 3, 1), 3, 2, 2, 1),
        (date(2025, 3, 2), 150, 2, 100, 4),
    ]
    assert row_ids(table) == [1, 2, *range(100, 200)]
    assert len(get_data_file_mtimes(tmp_path / "table" / "date=2025-03-01")) == 1

    mtimes_before = get_data_file_mtimes(tmp_path / "table")
    compact_days(table, rows_per_file=30)
    assert get_data_file_mtimes(tmp_path / "table") == mtimes_before


@pytest.mark.parametrize("job", [sales_day_compaction, sales_line_upsert])
def test_job_is_idempotent(spark, tmp_path, job):
    input_dir = sales(tmp_path / "in", "1/3/2025 9:00", "1/3/2025 9:00")
    output_dir = str(tmp_path / "out")
    assert to_sorted_rows(job(spark, input_dir, output_dir)) == to_sorted_rows(
        job(spark, input_dir, output_dir)
    )


def test_split_counts_undated_rows_without_writing_a_partition(spark, tmp_path):
    assert sales_day_split(
        spark, sales(tmp_path / "in", None, "31/02/2025 9:00"), str(tmp_path)
    ).isEmpty()
    assert get_data_file_mtimes(tmp_path / "sales_split") == {}
    assert to_sorted_rows(
        spark.read.parquet(str(tmp_path / "sales_split_dropped"))
    ) == [(1, datetime(2025, 6, 2), 2)]


def test_split_reads_each_input_row_once(spark, tmp_path, monkeypatch):
    input_dir = sales(tmp_path / "in", "1/3/2025 9:00", "2/3/2025 9:00", None)
    rows_read = spark.sparkContext.accumulator(0)
    count_reads_udf = udf(
        lambda: rows_read.add(1) is None, "boolean"
    ).asNondeterministic()
    df = load_table(spark, input_dir, SALES.row_table).filter(count_reads_udf())
    monkeypatch.setattr("quayside.plans.days.publishing.load_table", lambda *_: df)
    assert sales_day_split(spark, input_dir).count() == 2
    assert rows_read.value == 3


def test_split_counts_undated_edge_cases_and_leaves_no_temporary_output(
    spark, tmp_path
):
    exported_at = datetime(2025, 6, 2, 3, 4, 5, 6)
    sold_at = datetime(2025, 3, 1, 9)
    output_dir = tmp_path / "out"
    # Synthetic edge cases: a duplicate ID, null keys, and text that could break a CSV record.
    base_row = {
        "row_id": 1,
        "clinic_id": 1,
        "exported_at": exported_at,
        "note": 'a|"b"\r\n\\"\n\x00',
    }
    edge_cases = [
        {},
        {},
        {"dataehora": "NA"},
        {"dataehora": '"\n'},
        {"clinic_id": None},
        {"exported_at": None},
    ]
    rows = [
        {**base_row, **overrides}
        for overrides in [*edge_cases, {"dataehora": "1/3/2025 9:00"}]
    ]
    input_dir = write_tables(tmp_path / "in", sale_rows=[*rows, {}])
    for _ in range(2):
        assert to_sorted_rows(sales_day_split(spark, input_dir, str(output_dir))) == [
            (1, exported_at, sold_at.date(), 1, sold_at, sold_at)
        ]
        dropped_df = spark.read.parquet(str(output_dir / "sales_split_dropped"))
        assert to_sorted_rows(dropped_df) == [
            (None, None, 1),
            (None, exported_at, 1),
            (1, None, 1),
            (1, exported_at, 4),
        ]
        assert {path.stem for path in output_dir.iterdir()} == {
            "sales_split",
            "sales_split_dropped",
        }
        assert {path.name for path in output_dir.rglob("date=*")} == {"date=2025-03-01"}


@pytest.mark.parametrize("step", ["begin", "finish"])
def test_interrupted_split_does_not_publish_undated_rows(
    spark, tmp_path, monkeypatch, step
):
    input_dir = sales(tmp_path / "in", "1/3/2025 9:00", None)
    with monkeypatch.context() as patch, pytest.raises(Stop):
        patch.setattr(Swap, step, stop)
        sales_day_split(spark, input_dir, str(tmp_path))
    assert get_data_file_mtimes(tmp_path / "sales_split") == {}
    assert [
        row.row_count
        for row in sales_day_split(spark, input_dir, str(tmp_path)).collect()
    ] == [1]


def test_range_read_prunes_partitions(spark, tmp_path):
    input_dir = sales(tmp_path / "in", "1/3/2025 23:59", "2/3/2025 0:00")
    result_df = sales_range_read(
        spark,
        input_dir,
        str(tmp_path),
        start=date(2025, 3, 1),
        run_date=date(2025, 3, 1),
    )
    # Corrupt the out-of-range partition so the read fails unless it is pruned.
    for path in (tmp_path / "sales_by_day" / "date=2025-03-02").glob("*.parquet"):
        path.write_bytes(b"damaged")
    assert [row.row_id for row in result_df.collect()] == [0]
