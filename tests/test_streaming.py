"""Tests that each streaming job produces the same table regardless of micro-batch boundaries or replayed batches."""

import random

import pytest
from pyspark.errors import StreamingQueryException

from quayside.statements import load_statement, statement_path
from quayside.streaming import clinic, runner, weather
from tests.awkward import generate_edge_case_tables
from tests.brute_force import exports
from tests.helpers import (
    Stop,
    Tables,
    assert_same_rows,
    run_sql,
    write_rows,
    write_tables,
)

STREAMS = {
    clinic.stream_export_files_publish: "export_files",
    clinic.stream_sales_day_publish: "sale_rows",
    clinic.stream_clients_snapshot: "client_rows",
    clinic.stream_debts_upsert: "debt_rows",
    clinic.stream_landing_monitor: "sale_rows",
    weather.stream_weather_summary: "weather_days",
}


def start_stream_that_stops(rows, table_path, apply_batch, every):
    """Start a stream that applies a micro-batch, then fails before Spark commits it to the checkpoint."""

    def apply_then_fail(batch_df, batch_id):
        apply_batch(batch_df, batch_id)
        raise Stop

    return runner.start_stream(rows, table_path, apply_then_fail, every)


@pytest.mark.parametrize("job", STREAMS, ids=lambda job: job.__name__)
def test_stream_resumes_without_data_loss_or_duplicates(
    spark, tmp_path, monkeypatch, job
):
    table_name = STREAMS[job]
    rows = generate_edge_case_tables(seed=2)[table_name]
    random.Random(0).shuffle(rows)
    input_dir = tmp_path / "arriving"
    output_dir = str(tmp_path / "out")

    write_rows(input_dir / f"{table_name}.parquet" / "0.parquet", table_name, rows[::2])
    job(spark, str(input_dir), output_dir)
    write_rows(
        input_dir / f"{table_name}.parquet" / "1.parquet", table_name, rows[1::2]
    )
    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="Stop"
    ):
        patched.setattr(f"{job.__module__}.start_stream", start_stream_that_stops)
        job(spark, str(input_dir), output_dir)
    result_df = job(spark, str(input_dir), output_dir)

    full_input_dir = write_tables(tmp_path / "whole", **{table_name: rows})
    if statement_path(job).exists():
        assert_same_rows(result_df, run_sql(full_input_dir, load_statement(job)))
    else:
        assert_same_rows(
            result_df, getattr(exports, job.__name__)(Tables(full_input_dir))
        )
