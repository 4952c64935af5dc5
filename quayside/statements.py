"""Reference implementations of the jobs in plain DuckDB SQL over the same tables.

A job that can be expressed in SQL has a `<job>.sql` file next to its module. It defines the expected result
without regard to scale, so it is the best place to start reading and the baseline that tests compare against.
For an approximate job, the SQL computes the exact values that its estimates are checked against.
"""

import inspect
import re
from collections.abc import Callable
from pathlib import Path

from quayside.functions.missing import MISSING_MARKERS

_MISSING_MARKERS_SQL = ", ".join(f"'{marker}'" for marker in ("", *MISSING_MARKERS))
_DATE_PATTERN = "[0-9]{1,2}/[0-9]{1,2}/(19|20)[0-9]{2}"
_TIMESTAMP_PATTERN = _DATE_PATTERN + " ([01]?[0-9]|2[0-3]):[0-5][0-9]"
_AMOUNT_SQL = r"""CASE WHEN regexp_full_match(amount, '-?([0-9]{1,12}|[0-9]{1,3}(\.[0-9]{3}){1,3}),[0-9]{2}')
    THEN try_cast(replace(replace(amount, '.', ''), ',', '.') AS DECIMAL(14, 2)) END AS money"""


def _texts(*names: str) -> str:
    return ", ".join(
        f"CASE WHEN {name} NOT IN ({_MISSING_MARKERS_SQL}) THEN {name} END AS {name}"
        for name in names
    )


def _nan_to_null_sql(*names: str) -> str:
    return ", ".join(
        f'CASE WHEN NOT isnan("{name}") THEN "{name}" END AS "{name}"' for name in names
    )


def _parse_timestamp_sql(name: str, pattern: str, time_format: str) -> str:
    return f"CASE WHEN regexp_full_match({name}, '{pattern}') THEN try_strptime({name}, '{time_format}') END"


# Views shared by the SQL statements, in dependency order: a view may reference those above it.
SHARED_VIEWS = {
    "all_sales": f"""
        SELECT row_id, clinic_id, exported_at, {_AMOUNT_SQL},
            {_texts("dataehora", "sale_code", "line_code", "client_code", "pet_code")},
            {_texts("product", "quantity", "amount", "status", "note")},
            {_parse_timestamp_sql("dataehora", _TIMESTAMP_PATTERN, "%d/%m/%Y %H:%M")} AS sale_time,
            CAST(sale_time AS DATE) AS sale_date
        FROM sale_rows""",
    "dated_sales": "SELECT * FROM all_sales WHERE sale_date IS NOT NULL",
    "current_sales": """
        SELECT * FROM dated_sales QUALIFY exported_at = max(exported_at) OVER (PARTITION BY clinic_id, sale_date)""",
    "all_debts": f"""
        SELECT row_id, clinic_id, exported_at, {_AMOUNT_SQL}, {_texts("data", "bill_code", "amount")},
            CAST({_parse_timestamp_sql("data", _DATE_PATTERN, "%d/%m/%Y")} AS DATE) AS due_date,
            CAST({_parse_timestamp_sql("paid_on", _DATE_PATTERN, "%d/%m/%Y")} AS DATE) AS paid_date
        FROM debt_rows""",
    "dated_debts": "SELECT * FROM all_debts WHERE due_date IS NOT NULL",
    "current_debts": """
        SELECT * FROM dated_debts QUALIFY exported_at = max(exported_at) OVER (PARTITION BY clinic_id, due_date)""",
    "all_clients": f"""
        SELECT row_id, clinic_id, exported_at,
            {_texts("client_code", "client_name", "phone", "email", "pet_code", "species")}
        FROM client_rows""",
    "current_clients": """
        SELECT * FROM all_clients QUALIFY exported_at = max(exported_at) OVER (PARTITION BY clinic_id)""",
    "all_weather": f"""
        SELECT city, semana, fetched_at, datetime, {_nan_to_null_sql("tempmin", "temp", "tempmax")}, {_texts("icon")}
        FROM weather_days""",
    "current_weather": """
        SELECT * FROM all_weather QUALIFY fetched_at = max(fetched_at) OVER (PARTITION BY city, semana)""",
    "week_summaries": """
        SELECT city, semana, fetched_at, count(DISTINCT datetime) AS days, min(tempmin) AS tempmin,
            round(avg("temp"), 6) AS "temp", max(tempmax) AS tempmax, first(icon ORDER BY icon_rows DESC, icon) AS icon
        FROM (SELECT *, count(icon) OVER (PARTITION BY city, semana, icon) AS icon_rows FROM current_weather)
        GROUP BY city, semana, fetched_at""",
    "text_cells": " UNION ALL ".join(
        f"""
        SELECT '{table}' AS table_name, clinic_id, exported_at, column_name, cell,
            coalesce(cell IN ({_MISSING_MARKERS_SQL}), true) AS is_missing
        FROM {table}
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (row_id, clinic_id, exported_at))))"""
        for table in ("sale_rows", "debt_rows", "client_rows")
    ),
}


def with_shared_views(statement: str) -> str:
    """Prepend the `SHARED_VIEWS` that the statement depends on as CTEs."""
    ctes: list[str] = []
    for name, view in reversed(SHARED_VIEWS.items()):
        if any(re.search(rf"\b{name}\b", sql) for sql in (statement, *ctes)):
            ctes.insert(0, f"{name} AS ({view})")
    return (
        "WITH " + ",\n".join(ctes) + f"\nSELECT * FROM (\n{statement}\n)"
        if ctes
        else statement
    )


def statement_path(job: Callable, name: str | None = None) -> Path:
    """Return the path of the job's SQL file, or of `<name>.sql` in the same directory. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{name or job.__name__}.sql")


def load_statement(job: Callable, name: str | None = None) -> str:
    """Load a statement with its shared views. A job's own statement matches its output with default arguments."""
    return with_shared_views(statement_path(job, name).read_text(encoding="utf-8"))
