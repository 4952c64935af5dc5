"""Append-only loads into date partitions, and compaction of those partitions."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    ceil,
    col,
    count,
    count_if,
    lit,
    pmod,
    xxhash64,
)

from quayside.functions.dates import month_start
from quayside.operators.current import CLINIC_DAY_KEY
from quayside.operators.versions import newest_row
from quayside.sources.scratch import materialize, written
from quayside.sources.stored import StoredTable

ROWS_PER_FILE = 2_000_000


def file_count() -> Column:
    """Return an aggregate that counts files by their first rows. Rows must be read directly from a Parquet table."""
    return count_if(col("_metadata.row_index") == 0)


def exported_in_month(month: date) -> Column:
    """Return a predicate for `exported_at` in the month starting on `month`. Supports Parquet predicate pushdown."""
    start, end = (
        day.cast("timestamp_ntz") for day in (lit(month), add_months(lit(month), 1))
    )
    return (col("exported_at") >= start) & (col("exported_at") < end)


def append_by_month(table: StoredTable, dated_df: DataFrame) -> DataFrame:
    """Append rows to their date partitions, one load per export month, and return each load's `row_count` by `date`.

    Completed loads are recorded in `<table>_loads` and skipped on reruns, so rows removed by compaction are not reloaded.
    """
    table.recover()
    completed_loads = StoredTable(table.spark, f"{table.path}_loads")
    month = month_start(col("exported_at").cast("date")).alias("month")
    with written(
        dated_df.groupBy(month, "date").agg(count("*").alias("row_count"))
    ) as loads:
        pending_loads = (
            loads.subtract(completed_loads.read())
            if completed_loads.exists()
            else loads
        )
        months = sorted(
            month for (month,) in pending_loads.select("month").distinct().collect()
        )
        if table.has_files():
            # A load that was interrupted or has gained rows may already be partially stored.
            dated_df = dated_df.join(
                table.read().select("row_id"), "row_id", "left_anti"
            )
        table.declare(dated_df.schema)
        for first_day in months:
            table.append(dated_df.filter(exported_in_month(first_day)))
        if months or not completed_loads.exists():
            completed_loads.replace(loads)
    return completed_loads.read()


def compact_days(table: StoredTable, rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Rewrite only the date partitions of a Parquet table that have superseded rows or too many files.

    Each partition's current rows are written to at most one file per `rows_per_file`, so a very large one is written
    by many tasks. Returns partition statistics: `date`, `rows_before`, `files_before`, `current_rows`, `files_needed`.
    """
    table.recover()
    stored_df = table.read()
    exports = stored_df.groupBy(*CLINIC_DAY_KEY, "exported_at").agg(
        count("*").alias("rows"), file_count().alias("files")
    )
    latest_exports = materialize(
        newest_row(
            exports,
            CLINIC_DAY_KEY,
            ["exported_at"],
            all_rows=F.sum("rows"),
            files=F.sum("files"),
        )
    )
    partition_stats = latest_exports.groupBy("date").agg(
        F.sum("all_rows").alias("rows_before"),
        F.sum("files").alias("files_before"),
        F.sum("rows").alias("current_rows"),
        ceil(F.sum("rows") / rows_per_file).alias("files_needed"),
    )
    # Safe to collect and broadcast: at most one row for each of the 73,049 valid calendar days.
    to_compact = partition_stats.filter(
        "current_rows < rows_before OR files_needed < files_before"
    ).toArrow()
    if not to_compact.num_rows:
        return partition_stats
    partitions = [str(day) for day in to_compact["date"].to_pylist()]
    num_tasks = max(
        table.spark.sparkContext.defaultParallelism,
        sum(to_compact["current_rows"].to_pylist()) // rows_per_file,
    )

    def repartition_for_write(df: DataFrame) -> DataFrame:
        with_file_counts = df.join(
            broadcast(
                table.spark.createDataFrame(to_compact.select(["date", "files_needed"]))
            ),
            "date",
        )
        return with_file_counts.repartition(
            num_tasks, "date", pmod(xxhash64("row_id"), "files_needed")
        ).select(df.columns)

    current_df = table.only(stored_df, partitions).join(
        latest_exports, [*CLINIC_DAY_KEY, "exported_at"], "left_semi"
    )
    table.replace(
        current_df.select(stored_df.columns), partitions, repartition_for_write
    )
    return partition_stats
