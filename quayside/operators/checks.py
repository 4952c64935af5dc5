"""Declarative data tests, source freshness checks, and the quality gate that keeps bad data out of a build.

Tests expect missing values to be null already; see `normalize_nulls`.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime, timedelta
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    floor,
    inline,
    isnull,
    lit,
    struct,
    when,
)

from quayside.functions.dates import timestamp_ntz_literal
from quayside.functions.text import column_named
from quayside.operators.frames import union_all


@dataclass(frozen=True)
class RowCheck:
    """A test that counts the rows where `column` matches the `fails` predicate."""

    name: str
    column: str
    fails: Callable[[Column], Column]


@dataclass(frozen=True)
class UniqueCheck:
    """A test that counts the duplicated values of `column` in each group of the `within` columns."""

    name: str
    column: str
    within: tuple[str, ...]


Check = RowCheck | UniqueCheck


def not_null(column: str, name: str = "not_null") -> Check:
    """Build a check that `column` has no nulls."""
    return RowCheck(name, column, isnull)


def accepted_values(
    column: str, values: Sequence[str], name: str = "accepted_values"
) -> Check:
    """Build a check that every non-null value exactly matches one of `values`."""
    return RowCheck(name, column, lambda value: ~value.isin(list(values)))


def unique(column: str, within: Sequence[str] = (), name: str = "unique") -> Check:
    """Build a check that non-null values are unique in each group of the `within` columns."""
    return UniqueCheck(name, column, tuple(within))


def run_checks(
    df: DataFrame, checks: Sequence[Check], by: Sequence[str] = ()
) -> DataFrame:
    """Return one row per check and `by` group: `test`, `column_name`, `tested_rows`, `failures` and `passed`.

    All row checks share one scan with the first uniqueness check. Without `by`, an empty table
    passes every check.
    """
    row_checks = [check for check in checks if isinstance(check, RowCheck)]
    first, *others = [check for check in checks if isinstance(check, UniqueCheck)] or [
        None
    ]
    results = [
        _run_in_single_scan(df, row_checks, first, by),
        *[_run_in_single_scan(df, [], check, by) for check in others],
    ]
    return union_all(results).withColumn("passed", col("failures") == 0)


def _run_in_single_scan(
    df: DataFrame,
    row_checks: Sequence[RowCheck],
    unique_check: UniqueCheck | None,
    by: Sequence[str],
) -> DataFrame:
    partial_counts = [
        count_if(check.fails(column_named(check.column))).alias(f"failures_{index}")
        for index, check in enumerate(row_checks)
    ]
    failure_counts: list[tuple[Check, Column]] = [
        (check, F.sum(f"failures_{index}")) for index, check in enumerate(row_checks)
    ]
    keys: list[str | Column] = list(by)
    if unique_check:
        keys += [
            *(name for name in unique_check.within if name not in by),
            column_named(unique_check.column).alias("key"),
        ]
        failure_counts.append(
            (unique_check, count_if(col("key").isNotNull() & (col("rows") > 1)))
        )
    results = [
        struct(
            lit(check.name).alias("test"),
            lit(check.column).alias("column_name"),
            count.alias("failures"),
        )
        for check, count in failure_counts
    ]
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("rows"), *partial_counts)
        .groupBy(*by)
        .agg(F.sum("rows").alias("tested_rows"), array(*results).alias("results"))
        .select(*by, "tested_rows", inline("results"))
        .select(*by, "test", "column_name", "tested_rows", "failures")
        .fillna(0, ["tested_rows", "failures"])
    )


def find_orphan_keys(
    child_df: DataFrame, parent_df: DataFrame, key: Sequence[str], **metrics: Column
) -> DataFrame:
    """Check referential integrity: return each fully non-null child `key` with no parent, and its `row_count`.

    `metrics` names additional aggregates over the orphaned rows. Both sides are reduced to one row per key
    before the join, so a hot key cannot skew it.
    """
    aggregates = [metric.alias(name) for name, metric in metrics.items()]
    child_keys = (
        child_df.dropna(subset=key)
        .groupBy(*key)
        .agg(F.count("*").alias("row_count"), *aggregates)
    )
    return child_keys.join(parent_df.select(*key).distinct(), list(key), "left_anti")


def exceeds_tolerance(tolerance: Fraction) -> Column:
    """Return a predicate for `run_checks` results whose failure rate is above `tolerance`."""
    return (
        col("failures") * tolerance.denominator
        > col("tested_rows") * tolerance.numerator
    )


def get_failed_tests(
    results: DataFrame, tolerance: Fraction = Fraction(0)
) -> list[str]:
    """Return the tests whose `run_checks` result exceeds the tolerance, formatted as `test(column)`."""
    failed = (
        results.filter(exceeds_tolerance(tolerance))
        .select("test", "column_name")
        .distinct()
    )
    return sorted(f"{test}({column})" for test, column in failed.collect())


def with_freshness(
    sources: DataFrame,
    loaded_at: str,
    as_of: date | datetime,
    warn_after: timedelta,
    error_after: timedelta,
) -> DataFrame:
    """Add the `age_seconds` of `loaded_at`, and a `status` of `pass`, `warn` or `error`.

    An age equal to a threshold gets the less severe status. A source that was never loaded is an error.
    """
    age = timestamp_ntz_literal(as_of) - col(loaded_at).cast("timestamp_ntz")
    age_seconds = col("age_seconds")
    status = (
        when(
            age_seconds.isNull() | (age_seconds > error_after.total_seconds()), "error"
        )
        .when(age_seconds > warn_after.total_seconds(), "warn")
        .otherwise("pass")
    )
    sources_with_age = sources.withColumn(
        "age_seconds", floor(age.cast("decimal(24,6)")).cast("bigint")
    )
    return sources_with_age.withColumn("status", status)
