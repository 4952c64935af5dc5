"""Test helpers for comparing results and building small input tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

_ID = pa.int64()
_TEXT = pa.string()
_TIME = pa.timestamp("us")
_DAY = pa.date32()
_NUMBER = pa.float64()
_FILE_FIELDS = {"file_id": _ID, "clinic_id": _ID, "file_name": _TEXT}


def _build_export_schema(names):
    return {
        "row_id": _ID,
        "clinic_id": _ID,
        "exported_at": _TIME,
        **dict.fromkeys(names.split(), _TEXT),
    }


SCHEMAS = {
    "clinics": {"clinic_id": _ID, "clinic_name": _TEXT, "city": _TEXT},
    "export_files": {**_FILE_FIELDS, "exported_at": _TIME, "content": pa.binary()},
    "load_log": {"file_id": _ID, "logged_at": _TIME, "state": _TEXT},
    "staged_files": {**_FILE_FIELDS, "modified_at": _TIME, "content": _TEXT},
    "sale_rows": _build_export_schema(
        "dataehora sale_code line_code client_code pet_code product quantity amount status note"
    ),
    "debt_rows": _build_export_schema(
        "data bill_code supplier category amount paid_on note"
    ),
    "client_rows": _build_export_schema(
        "client_code client_name phone email pet_code pet_name species birth_date"
    ),
    "weather_cities": {"city": _TEXT, "latitude": _NUMBER},
    "weather_files": {
        "fetch_id": _ID,
        "city": _TEXT,
        "semana": _DAY,
        "fetched_at": _TIME,
        "body": _TEXT,
    },
    "weather_days": {
        **{"city": _TEXT, "semana": _DAY, "fetched_at": _TIME, "datetime": _DAY},
        **dict.fromkeys(["tempmin", "temp", "tempmax", "humidity", "precip"], _NUMBER),
        **{"description": _TEXT, "icon": _TEXT},
    },
    "lineitem": {
        **{
            "l_orderkey": _ID,
            "l_partkey": _ID,
            "l_suppkey": _ID,
            "l_linenumber": pa.int32(),
        },
        **dict.fromkeys(
            ["l_quantity", "l_extendedprice", "l_discount", "l_tax"], _NUMBER
        ),
        **{"l_returnflag": _TEXT, "l_linestatus": _TEXT, "l_shipdate": _TIME},
    },
}


def write_rows(path: Path, table_name: str, rows) -> None:
    """Write dict rows to a Parquet file using the input table's schema; missing columns are null."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(list(rows), pa.schema(SCHEMAS[table_name])), path
    )


def write_tables(folder: Path, **tables) -> str:
    """Write every input table to `folder`; omitted tables are written empty."""
    for name in SCHEMAS:
        write_rows(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


class Tables(dict):
    """Mapping of input table names to lists of dict rows, lazily loaded from `folder`."""

    def __init__(self, folder: str) -> None:
        super().__init__()
        self.folder = folder

    def __missing__(self, name: str) -> list[dict]:
        return self.setdefault(
            name, pq.read_table(f"{self.folder}/{name}.parquet").to_pylist()
        )


def run_sql(folder: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `folder`."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(query).to_arrow_table()


def _order(row: tuple) -> list:
    return [
        (
            ()
            if value is None
            else (round(value, 4) if isinstance(value, float) else value,)
        )
        for value in row
    ]


def to_sorted_rows(result) -> list[tuple]:
    """Convert a DataFrame, Arrow table or iterable of rows to sorted tuples, nulls first."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns))
    return sorted(map(tuple, result), key=_order)


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-12, abs_tol=1e-9)
    return left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both inputs contain the same rows, including duplicates, in any order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row!r:.600} != {expected_row!r:.600}"
    assert len(actual) == len(expected)


def put_files(folder: Path, contents: dict[str, str | bytes]) -> str:
    """Write files at paths relative to `folder`, encoding text as UTF-8."""
    for name, content in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(
            content.encode() if isinstance(content, str) else content
        )
    return str(folder)


class Stop(Exception):
    """Raised to simulate a failure partway through a run."""


def stop(*_):
    raise Stop


def get_data_file_mtimes(folder: Path) -> dict[str, int]:
    """Return the modification time of each data file under `folder`, for detecting rewrites."""
    files = [
        path
        for path in folder.rglob("*")
        if path.is_file() and path.name[0] not in "._"
    ]
    return {str(path.relative_to(folder)): path.stat().st_mtime_ns for path in files}
