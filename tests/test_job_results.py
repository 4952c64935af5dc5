"""Run every job on sample, edge-case and empty tables.

Each result is compared with the job's SQL statement if it has one, otherwise with its brute-force reference
implementation. Jobs with neither are checked against the invariants in `tests.promises`.
The output schema must match `result_columns.txt`.
"""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from quayside.jobs import discover_jobs
from quayside.statements import load_statement, statement_path
from tests import promises
from tests.awkward import generate_edge_case_tables
from tests.brute_force import clients, exports, weather
from tests.helpers import (
    Tables,
    assert_same_rows,
    to_sorted_rows,
    run_sql,
    write_tables,
)

JOBS = discover_jobs()
REFERENCE_IMPLEMENTATIONS = {**vars(clients), **vars(exports), **vars(weather)}
EXPECTED_COLUMNS = dict(
    line.split(": ")
    for line in Path(__file__).with_name("result_columns.txt").read_text().splitlines()
)


@pytest.fixture(scope="module")
def folders(samples, tmp_path_factory):
    return {
        "sample": f"{samples}/sf0.001",
        "awkward": write_tables(
            tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables()
        ),
        "empty": write_tables(tmp_path_factory.mktemp("empty")),
    }


@pytest.fixture(scope="module")
def results(spark, folders, request):
    """Yield a future per selected case. Jobs run concurrently, as one job on such small tables leaves cores idle."""

    def run_job(name, tables):
        result_df = JOBS[name](spark, folders[tables])
        return result_df.dtypes, result_df.toArrow()

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
def test_job_returns_expected_schema_and_rows(results, folders, name, tables):
    (dtypes, result), folder = results[name, tables].result(), folders[tables]
    assert ", ".join(map(" ".join, dtypes)) == EXPECTED_COLUMNS[name]
    if statement_path(JOBS[name]).exists():
        expected = run_sql(folder, load_statement(JOBS[name]))
        assert result.column_names == expected.column_names
        assert_same_rows(result, expected)
    elif name in REFERENCE_IMPLEMENTATIONS:
        assert_same_rows(result, REFERENCE_IMPLEMENTATIONS[name](Tables(folder)))
    else:
        getattr(promises, name)(to_sorted_rows(result), folder)
