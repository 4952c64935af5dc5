"""Jobs that publish sales and debts, resolving overlapping exports to a single version of each record."""

from datetime import date, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_distinct, when

from quayside.datasets import DEBTS, SALES, DailyDataset
from quayside.functions.dates import TIME_FORMAT, format_day, timestamp_ntz_literal
from quayside.functions.numbers import parse_amount, total
from quayside.operators.compaction import append_by_month, compact_days, file_count
from quayside.operators.current import (
    CLINIC_DAY_KEY,
    EXPORT_KEY,
    SALE_LINE_KEY,
    clean_dated_rows,
    load_dated,
)
from quayside.operators.publish import (
    clinic_table,
    day_table,
    publish_newest,
    overwrite_date_ranges,
    upsert,
    roll_back_exports,
)
from quayside.operators.versions import newest_row, split_at_cutoff
from quayside.plans.defaults import FIRST_SALES_DAY, SECOND_CLINIC_LOAD
from quayside.session import run_concurrently, resolve_run_folder
from quayside.sources.formats import LANDING_CSV
from quayside.sources.scratch import materialize
from quayside.sources.storage import Location
from quayside.sources.stored import store
from quayside.sources.tables import load_table


def sales_day_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition all sales exports by date, keeping every version, and summarize the rows per export and date."""
    sale_time = TIME_FORMAT.time(col("dataehora"))
    return (
        _split(spark, data_dir, SALES, output)
        .groupBy(*EXPORT_KEY, col("date").alias("sale_date"))
        .agg(
            count("*").alias("row_count"),
            F.min(sale_time).alias("first_time"),
            F.max(sale_time).alias("last_time"),
        )
    )


def debts_day_split(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Partition all debts exports by due date, keeping every version, and summarize the rows per export and date."""
    return (
        _split(spark, data_dir, DEBTS, output)
        .groupBy(*EXPORT_KEY, col("date").alias("due_date"))
        .agg(
            count("*").alias("row_count"),
            total(parse_amount(col("amount"))).alias("amount_total"),
        )
    )


def _split(
    spark: SparkSession, data_dir: str, dataset: DailyDataset, output: str | None
) -> DataFrame:
    """Write the date partitions and read them back. Undated rows are counted per export in `<table>_dropped`."""
    output = resolve_run_folder(spark, output)
    table_name = f"{dataset.name}_split"
    table = day_table(spark, f"{output}/{table_name}", LANDING_CSV)
    rows = load_table(spark, data_dir, dataset.row_table)
    # The write routes undated rows to a separate table, so counting them avoids a second scan of the input.
    with Location(spark, output).scratch("quayside-step-") as scratch:
        undated_table = day_table(spark, f"{scratch.path}/undated", LANDING_CSV)
        table.write_partitions(
            clean_dated_rows(rows, dataset, keep_undated=True), nulls_to=undated_table
        )
        dropped_counts = undated_table.read().groupBy(*EXPORT_KEY).count()
        dated_rows, _ = run_concurrently(
            spark,
            table.read,
            partial(store, dropped_counts, output, f"{table_name}_dropped"),
        )
    return dated_rows


def sales_day_republish(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load: datetime = SECOND_CLINIC_LOAD,
) -> DataFrame:
    """Publish two sales batches to a date-partitioned table. A newer export overwrites only the dates it contains."""
    table = day_table(spark, f"{resolve_run_folder(spark, output)}/sales_by_day")
    for batch in split_at_cutoff(
        load_dated(spark, data_dir, SALES), "exported_at", second_load
    ):
        publish_newest(table, batch)
    return table.read().select(
        "row_id",
        *EXPORT_KEY,
        col("date").alias("sale_date"),
        "dataehora",
        "sale_code",
        "line_code",
        "amount",
    )


def sales_export_rollback(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    rollback_start: datetime = datetime(2025, 6, 1),
    rollback_end: datetime = datetime(2025, 7, 1),
) -> DataFrame:
    """Publish sales, then roll back the exports in a time range, restoring the data they overwrote.

    Reports whether each clinic and date was `kept`, `restored` from an older export, or `removed`.
    """
    table = day_table(spark, f"{resolve_run_folder(spark, output)}/sales_by_day")
    sales = load_dated(spark, data_dir, SALES)
    exported_at = col("exported_at")
    in_rollback_range = (exported_at >= timestamp_ntz_literal(rollback_start)) & (
        exported_at < timestamp_ntz_literal(rollback_end)
    )
    publish_newest(table, sales)
    stats_before = materialize(
        table.read()
        .groupBy(*CLINIC_DAY_KEY)
        .agg(count("*").alias("rows_before"), bool_or(in_rollback_range).alias("lost"))
    )
    roll_back_exports(
        table,
        sales,
        load_table(spark, data_dir, SALES.row_table).filter(in_rollback_range),
    )
    stats_after = (
        table.read()
        .groupBy(*CLINIC_DAY_KEY, "exported_at")
        .agg(
            count("*").alias("rows_after"),
            total(parse_amount(col("amount"))).alias("amount_total"),
        )
    )
    outcome = (
        when(~col("lost"), "kept")
        .when(exported_at.isNotNull(), "restored")
        .otherwise("removed")
    )
    return (
        stats_before.join(stats_after, list(CLINIC_DAY_KEY), "left")
        .select(
            *CLINIC_DAY_KEY,
            outcome.alias("outcome"),
            "rows_before",
            "rows_after",
            "exported_at",
            "amount_total",
        )
        .withColumnRenamed("date", "sale_date")
        .fillna(0, ["rows_after", "amount_total"])
    )


def debts_full_refresh(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load: datetime = SECOND_CLINIC_LOAD,
) -> DataFrame:
    """Publish two batches of bills, with each newer export overwriting its entire date range.

    Unlike a per-date overwrite, this leaves no stale row on the old due date of a postponed or cancelled bill.
    """
    table = day_table(spark, f"{resolve_run_folder(spark, output)}/debts_by_day")
    for batch in split_at_cutoff(
        load_dated(spark, data_dir, DEBTS), "exported_at", second_load
    ):
        overwrite_date_ranges(table, batch)
    return table.read().select(
        "row_id", *EXPORT_KEY, col("date").alias("due_date"), "bill_code", "amount"
    )


def sales_range_read(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: date = FIRST_SALES_DAY,
    run_date: date = date(2025, 4, 15),
) -> DataFrame:
    """Publish sales by date, then read from `start` through `run_date`. All other partitions are pruned."""
    table = day_table(spark, f"{resolve_run_folder(spark, output)}/sales_by_day")
    publish_newest(table, load_dated(spark, data_dir, SALES))
    return (
        table.read()
        .filter(col("date").between(start, run_date))
        .select(
            "row_id",
            "clinic_id",
            TIME_FORMAT.time(col("dataehora")).alias("sale_time"),
            format_day(col("date")).alias("day_text"),
            "product",
            "amount",
        )
    )


def sales_day_compaction(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Append sales to date partitions in monthly batches, then compact each partition, keeping only current rows."""
    table = day_table(spark, f"{resolve_run_folder(spark, output)}/sales_appended")
    batch_counts = append_by_month(table, load_dated(spark, data_dir, SALES))
    stats_before = batch_counts.groupBy("date").agg(
        F.sum("row_count").alias("rows_before")
    )
    compact_days(table)
    stats_after = (
        table.read()
        .groupBy("date")
        .agg(
            count("*").alias("rows_after"),
            count_distinct("clinic_id").alias("clinic_count"),
            total(parse_amount(col("amount"))).alias("amount_total"),
            file_count().alias("files_after"),
        )
    )
    return stats_before.join(stats_after, "date").withColumnRenamed("date", "sale_date")


def latest_sale_lines(versions: DataFrame) -> DataFrame:
    """Return the latest version of each sale line, with the timestamp of its first export."""
    return newest_row(
        versions,
        SALE_LINE_KEY,
        ["exported_at", "row_id"],
        first_exported_at=F.min("first_exported_at"),
    )


def sales_line_upsert(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    second_load: datetime = SECOND_CLINIC_LOAD,
) -> DataFrame:
    """Upsert two sales batches, keeping the latest version of each sale line even if its date changed."""
    line_versions = (
        load_dated(spark, data_dir, SALES)
        .dropna(subset=SALE_LINE_KEY)
        .select(
            *SALE_LINE_KEY,
            "row_id",
            "exported_at",
            col("exported_at").alias("first_exported_at"),
            TIME_FORMAT.time(col("dataehora")).alias("sale_time"),
            parse_amount(col("amount")).alias("amount"),
            "status",
        )
    )
    table = clinic_table(spark, f"{resolve_run_folder(spark, output)}/sale_lines")
    for batch in split_at_cutoff(line_versions, "exported_at", second_load):
        upsert(table, batch, SALE_LINE_KEY, latest_sale_lines)
    return table.read().select(line_versions.columns)
