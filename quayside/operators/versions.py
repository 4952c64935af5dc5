"""Version selection and deduplication for data that was delivered more than once.

None of these operators sorts a whole group in one task, so they tolerate skew by clinic or city.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lag, max_by, struct

from quayside.functions.dates import timestamp_ntz_literal


def newest_versions(
    rows: DataFrame, scope: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return the maximum `version` per `scope`, comparing the version columns from left to right."""
    if len(version) == 1:
        # A primitive column allows hash aggregation; a struct would force sort aggregation.
        return rows.groupBy(*scope).agg(F.max(version[0]).alias(version[0]))
    return (
        rows.groupBy(*scope)
        .agg(F.max(struct(*version)).alias("newest"))
        .select(*scope, "newest.*")
    )


def keep_latest_version(
    rows: DataFrame, scope: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Return all rows with the latest `version` in their `scope`, including duplicates.

    Versions are pre-aggregated before the shuffle. Adaptive query execution then broadcasts them if they
    are small enough, and otherwise splits skewed join partitions across several tasks.
    """
    return rows.join(
        newest_versions(rows, scope, version), [*scope, *version], "left_semi"
    )


def newest_row(
    rows: DataFrame, key: Sequence[str], version: Sequence[str], **overall: Column
) -> DataFrame:
    """Deduplicate by `key`, keeping the row with the latest `version`. Nulls are never filled from older rows.

    `overall` maps column names to aggregates over all rows of the key, which replace or add output columns.
    """
    value_columns = [
        name for name in rows.columns if name not in key and name not in overall
    ]
    aggregates = [aggregate.alias(name) for name, aggregate in overall.items()]
    if len(version) == 1:
        # As in `newest_versions`, avoid structs to allow hash aggregation.
        return rows.groupBy(*key).agg(
            *[max_by(name, version[0]).alias(name) for name in value_columns],
            *aggregates
        )
    latest_row = max_by(struct(*value_columns), struct(*version)).alias("newest")
    return (
        rows.groupBy(*key)
        .agg(latest_row, *aggregates)
        .select(*key, "newest.*", *overall)
    )


def pair_with_previous(
    rows: DataFrame, key: Sequence[str], version: Sequence[str]
) -> DataFrame:
    """Pair each row with the preceding row of the same `key`, as the structs `current` and `previous`.

    The first `version` column must be a timestamp. Rows are sorted within each day, and a day's last row carries
    over to the next, so no task sorts more than one day of a key. The first row of a key produces no pair.
    """
    value_columns = [
        name for name in rows.columns if name not in key and name not in version
    ]
    partition_key = [*key, "day"]
    partitioned = rows.select(
        *key,
        col(version[0]).cast("date").alias("day"),
        struct(*version, *value_columns).alias("current")
    ).repartition(*partition_key)
    previous_day_last_rows = (
        partitioned.groupBy(*partition_key)
        .agg(F.max("current").alias("last"))
        .select(
            *partition_key,
            lag("last").over(Window.partitionBy(*key).orderBy("day")).alias("handed_on")
        )
    )
    previous_in_day = lag("current").over(
        Window.partitionBy(*partition_key).orderBy("current")
    )
    return (
        partitioned.join(previous_day_last_rows, partition_key)
        .select("current", coalesce(previous_in_day, "handed_on").alias("previous"))
        .filter(col("previous").isNotNull())
    )


def split_at_cutoff(
    rows: DataFrame, time_column: str, cutoff: datetime
) -> tuple[DataFrame, DataFrame]:
    """Split rows into two batches: those before `cutoff`, and those at or after it."""
    is_before_cutoff = col(time_column) < timestamp_ntz_literal(cutoff)
    return rows.filter(is_before_cutoff), rows.filter(~is_before_cutoff)
