"""Apply a load to a stored table.

Every publish strategy is idempotent, produces the same table regardless of load order, and rewrites only
the files that contain rows changed by the load.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, collect_set, explode, sequence, year

from quayside.operators.current import CLINIC_DAY_KEY, EXPORT_KEY
from quayside.operators.frames import union_all
from quayside.operators.versions import keep_latest_version, newest_versions
from quayside.sources.formats import PARQUET, FileFormat
from quayside.sources.scratch import written
from quayside.sources.stored import StoredTable


def day_table(
    spark: SparkSession, path: str, file_format: FileFormat = PARQUET
) -> StoredTable:
    """Return a table partitioned by date, with each `date=YYYY-MM-DD` partition shared by all clinics."""
    return StoredTable(spark, path, file_format, ("date",))


def clinic_table(
    spark: SparkSession, path: str, file_format: FileFormat = PARQUET
) -> StoredTable:
    """Return a table clustered by `clinic_id`, so that loading one clinic rewrites only a few files."""
    return StoredTable(spark, path, file_format, cluster_by=("clinic_id",))


def overwrite_scopes(table: StoredTable, rows: DataFrame, scopes: DataFrame) -> None:
    """Replace the stored rows that match `scopes` with `rows`. A scope with no new rows is cleared.

    `scopes` must include the table's partition column, if it has one.
    """
    if not table.has_files():
        table.replace(rows)
    elif not scopes.isEmpty():
        files = table.files_holding(scopes)
        table.replace_files(
            union_all(
                [
                    rows,
                    table.read_files(files).join(scopes, scopes.columns, "left_anti"),
                ]
            ),
            files,
        )


def upsert(
    table: StoredTable,
    rows: DataFrame,
    key: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
) -> None:
    """Upsert rows into a table that is unique on `key`. The key must include any partition column.

    `merge` reduces its input to one row per key. Its result must not depend on row order or duplicates.
    """
    if not table.has_files():
        table.replace(merge(rows))
        return
    files = table.files_holding(rows.select(*key))
    table.replace_files(merge(table.read_files(files).unionByName(rows)), files)


def publish_newest(table: StoredTable, rows: DataFrame) -> None:
    """Keep all rows of the latest export, stored or incoming, for each clinic and partition.

    Incoming rows that belong to the stored export are appended unless their `row_id` already exists. Rows from
    older exports are ignored.
    """
    scope = ["clinic_id", *table.partition_by]
    if not table.has_files():
        table.replace(keep_latest_version(rows, scope, ["exported_at"]))
        return
    with written(newest_versions(rows, scope, ["exported_at"])) as incoming:
        stored = table.located(incoming)
        # Each window partition has at most two rows: the stored export and the incoming one.
        is_latest = col("exported_at") == F.max("exported_at").over(
            Window.partitionBy(*scope)
        )
        _write_active_slices(
            table,
            stored,
            rows,
            _list_slices(stored, incoming).withColumn("stands", is_latest),
        )


def roll_back_exports(
    table: StoredTable, dated_rows: DataFrame, exports: DataFrame
) -> None:
    """Roll back `exports` in a date-partitioned table, rebuilding from the full load history in `dated_rows`.

    Withdrawn exports are recorded in `<table>_withdrawn` so that a later rollback does not restore them.
    """
    withdrawn = StoredTable(table.spark, f"{table.path}_withdrawn")
    upsert(withdrawn, exports.select(*EXPORT_KEY), EXPORT_KEY, DataFrame.distinct)
    table.recover()
    slices = table.read().select(*CLINIC_DAY_KEY, "exported_at").distinct()
    with written(
        slices.join(withdrawn.read(), list(EXPORT_KEY), "left_semi").select(
            *CLINIC_DAY_KEY
        )
    ) as affected_days:
        remaining = dated_rows.join(
            affected_days, list(CLINIC_DAY_KEY), "left_semi"
        ).join(withdrawn.read(), list(EXPORT_KEY), "left_anti")
        overwrite_scopes(
            table,
            keep_latest_version(remaining, CLINIC_DAY_KEY, ["exported_at"]),
            affected_days,
        )


def overwrite_date_ranges(table: StoredTable, dated_rows: DataFrame) -> None:
    """Publish exports so that each overwrites its clinic's rows across its full date range, including gaps.

    The ranges are stored in `<table>_spans` so that a late-arriving older export cannot refill a gap.
    """
    with written(
        dated_rows.select(*CLINIC_DAY_KEY, "exported_at").distinct()
    ) as incoming:
        ranges_table = StoredTable(table.spark, f"{table.path}_spans")
        ranges_table.append(_spans(incoming, "date", "date"))
        # Re-aggregate the ranges because one export may have arrived in several loads.
        date_ranges = _spans(ranges_table.read(), "first_day", "last_day")
        if not table.has_files():
            table.replace(
                dated_rows.join(
                    _flag_active_slices(incoming, date_ranges).filter("stands"),
                    incoming.columns,
                    "left_semi",
                )
            )
            return
        calendar = incoming.agg(sequence(F.min("date"), F.max("date")).alias("days"))
        stored = table.located(calendar.select(explode("days").alias("date")))
        _write_active_slices(
            table,
            stored,
            dated_rows,
            _flag_active_slices(_list_slices(stored, incoming), date_ranges),
        )


def _list_slices(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """List each slice (one export's rows in one partition) with its stored `files`; `is_offered` marks incoming ones."""
    combined = union_all([stored.select(*incoming.columns, "stored_file"), incoming])
    return combined.groupBy(incoming.columns).agg(
        collect_set("stored_file").alias("files"),
        bool_or(col("stored_file").isNull()).alias("is_offered"),
    )


def _write_active_slices(
    table: StoredTable, stored: DataFrame, rows: DataFrame, slices: DataFrame
) -> None:
    """Append the new rows of active slices (flagged `stands`) and rewrite files that contain superseded slices."""
    key = ["clinic_id", *table.partition_by, "exported_at"]
    with written(slices) as slices:
        affected_files = (
            slices.filter("is_offered OR NOT stands")
            .select("stands", explode("files"))
            .distinct()
            .collect()
        )
        if any(is_active for is_active, _ in affected_files):
            active_incoming = slices.filter("stands AND is_offered")
            rows = rows.join(
                stored.join(active_incoming, key, "left_semi"), "row_id", "left_anti"
            )
        stale_files = [path for is_active, path in affected_files if not is_active]
        combined = union_all([table.read_files(stale_files), rows])
        table.replace_files(
            combined.join(slices.filter("stands"), key, "left_semi").select(
                combined.columns
            ),
            stale_files,
        )


def _spans(rows: DataFrame, start_column: str, end_column: str) -> DataFrame:
    return rows.groupBy(*EXPORT_KEY).agg(
        F.min(start_column).alias("first_day"), F.max(end_column).alias("last_day")
    )


def _flag_active_slices(slices: DataFrame, date_ranges: DataFrame) -> DataFrame:
    """Flag each slice as active (`stands`) unless its date falls within the date range of a newer export.

    A single placeholder date can stretch a range over decades, so ranges are exploded by year rather than by
    day. Each year is then joined to the clinic's array of at most 366 dates in that year.
    """
    dates_by_year = slices.groupBy("clinic_id", year("date").alias("year")).agg(
        collect_set("date").alias("days")
    )
    ranges_by_year = date_ranges.withColumn(
        "year", explode(sequence(year("first_day"), year("last_day")))
    )
    dates_in_range = F.filter(
        "days", lambda day: day.between(col("first_day"), col("last_day"))
    )
    latest_coverage = (
        ranges_by_year.join(dates_by_year, ["clinic_id", "year"])
        .withColumn("date", explode(dates_in_range))
        .groupBy(*CLINIC_DAY_KEY)
        .agg(F.max("exported_at").alias("covered_at"))
    )
    flagged = slices.join(latest_coverage, list(CLINIC_DAY_KEY)).withColumn(
        "stands", col("exported_at") == col("covered_at")
    )
    return flagged.drop("covered_at")
