"""Audits of the rows that date-partitioned publishing retains, overwrites and drops."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    count,
    count_if,
    explode,
    lag,
    least,
    max_by,
    rank,
    row_number,
    sequence,
    when,
)

from quayside.datasets import DAILY_DATASETS, SALES, DailyDataset
from quayside.functions.dates import format_day, previous_month_start
from quayside.functions.missing import is_missing
from quayside.functions.numbers import TOTAL_TYPE, parse_amount, total
from quayside.operators.current import (
    CLINIC_DAY_KEY,
    EXPORT_KEY,
    aggregate_current_days,
    clean_dated_rows,
    load_dated,
    with_date,
)
from quayside.operators.frames import split_skewed, union_with_label, union_all
from quayside.session import resolve_run_folder
from quayside.sources.stored import store
from quayside.sources.tables import load_table


def date_quarantine(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Quarantine sales and debts rows with a missing or invalid date, storing each full row with a `reason`."""
    output = resolve_run_folder(spark, output)

    def quarantine_undated_rows(dataset: DailyDataset) -> DataFrame:
        raw_date = col(dataset.date_column)
        undated_rows = load_table(spark, data_dir, dataset.row_table).filter(
            dataset.date_format.day(raw_date).isNull()
        )
        rows_with_reason = undated_rows.withColumn(
            "reason", dataset.date_format.fault(raw_date)
        )
        quarantined_rows = store(
            rows_with_reason, output, f"quarantine/{dataset.row_table}"
        )
        return quarantined_rows.select(
            "row_id", "clinic_id", raw_date.alias("raw_value"), "reason"
        )

    return union_with_label(
        "dataset",
        {dataset.name: quarantine_undated_rows(dataset) for dataset in DAILY_DATASETS},
    )


def run_manifest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Reconcile each sales and debts export, counting every row as undated, invalid, published or replaced.

    A new export changes the counts of older ones, so each run fully overwrites the `manifest` table.
    """
    counts_by_dataset = {
        dataset.name: _reconcile_row_counts(
            load_table(spark, data_dir, dataset.row_table), dataset
        )
        for dataset in DAILY_DATASETS
    }
    return store(union_with_label("dataset", counts_by_dataset), output, "manifest")


def _reconcile_row_counts(rows: DataFrame, dataset: DailyDataset) -> DataFrame:
    daily_counts = (
        with_date(rows, dataset)
        .groupBy(*EXPORT_KEY, "date")
        .agg(
            count("*").alias("rows"),
            count_if(is_missing(col(dataset.date_column))).alias("undated"),
        )
        .withColumn(
            "is_newest",
            col("exported_at")
            == F.max("exported_at").over(Window.partitionBy(*CLINIC_DAY_KEY)),
        )
    )
    has_date = col("date").isNotNull()
    is_latest = col("is_newest")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("rows")).otherwise(0))

    status = when(col("day_count") == 0, "refused").when(
        col("rows_published") == 0, "replaced"
    )
    return (
        daily_counts.groupBy(*EXPORT_KEY)
        .agg(
            F.sum("rows").alias("rows_in"),
            F.sum("undated").alias("rows_undated"),
            (count_rows_where(~has_date) - F.sum("undated")).alias("rows_invalid"),
            count_rows_where(has_date & is_latest).alias("rows_published"),
            count_rows_where(has_date & ~is_latest).alias("rows_replaced"),
            count("date").alias("day_count"),
        )
        .withColumn("status", status.otherwise("published"))
    )


def _with_default_range(rows: DataFrame) -> DataFrame:
    """Add each export's requested date range: the first of the previous month through the export date."""
    export_date = col("exported_at").cast("date")
    return rows.withColumns(
        {"range_start": previous_month_start(export_date), "range_end": export_date}
    )


def sales_default_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sales export's default date range, with row counts before, within and after it."""
    sale_date = col("date")
    range_start = col("range_start")
    range_end = col("range_end")
    return (
        _with_default_range(
            with_date(load_table(spark, data_dir, SALES.row_table), SALES)
        )
        .groupBy(*EXPORT_KEY, range_start, range_end)
        .agg(
            concat_ws("-", format_day(range_start), format_day(range_end)).alias(
                "range_text"
            ),
            count_if(sale_date < range_start).alias("rows_before"),
            count_if(sale_date.between(range_start, range_end)).alias("rows_inside"),
            count_if(sale_date > range_end).alias("rows_after"),
        )
    )


def sales_stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find dates still published from an old export although a newer export requested them and returned no rows for them."""
    sales = load_table(spark, data_dir, SALES.row_table)
    published_dates = aggregate_current_days(
        clean_dated_rows(sales, SALES), row_count=count("*")
    )
    # Fan-out is bounded: a default range spans at most 62 dates, each matching at most one published date.
    requested_dates = _with_default_range(sales.select(*EXPORT_KEY).distinct()).select(
        "clinic_id",
        col("exported_at").alias("asked_at"),
        explode(sequence("range_start", "range_end")).alias("date"),
    )
    return (
        published_dates.join(requested_dates, list(CLINIC_DAY_KEY))
        .filter(col("asked_at") > col("exported_at"))
        .groupBy(*CLINIC_DAY_KEY, "exported_at", "row_count")
        .agg(F.min("asked_at").alias("first_dropped_at"))
        .withColumnsRenamed({"date": "sale_date", "exported_at": "published_from"})
    )


def sales_export_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dates on which a sales export differs from the one it replaced, with row and amount deltas.

    To avoid a self-join, each distinct line uses `lag` to find the previous export that contained it. If that is
    the export replaced for that date, occurrences common to both are unchanged and the rest count as changes.
    """
    line_columns = ["dataehora", "sale_code", "line_code", "amount", "status"]
    line_window = Window.partitionBy(*CLINIC_DAY_KEY, *line_columns).orderBy(
        "exported_at"
    )
    day_window = Window.partitionBy(*CLINIC_DAY_KEY).orderBy("exported_at")
    occurrences = col("count")
    # The count and the lag share one shuffle by sale, and each sale's lines are pre-aggregated before the next shuffle.
    non_skewed_rows, skewed_rows = split_skewed(
        load_dated(spark, data_dir, SALES), ["clinic_id", "dataehora", "sale_code"]
    )
    # Pre-aggregate skewed rows. This costs an extra shuffle, but no single task receives all duplicates of a line.
    line_counts = [
        _deduplicate_with_count(non_skewed_rows, line_window),
        skewed_rows.groupBy(*CLINIC_DAY_KEY, *line_columns, "exported_at").count(),
    ]
    lag_columns = {
        "seen_at": lag("exported_at").over(line_window),
        "seen_copies": lag(occurrences).over(line_window),
    }
    lines = union_all(df.withColumns(lag_columns) for df in line_counts)
    export_totals = (
        lines.groupBy(*CLINIC_DAY_KEY, "exported_at", "seen_at")
        .agg(
            F.sum(occurrences).alias("rows"),
            F.sum(least(occurrences, "seen_copies")).alias("shared"),
            total(parse_amount(col("amount")) * occurrences).alias("amount"),
        )
        # Only a few subtotals per export remain, and the aggregation and window below share this shuffle.
        .repartition(*CLINIC_DAY_KEY)
        .groupBy(*CLINIC_DAY_KEY, "exported_at")
        .agg(
            F.sum("rows").alias("rows"),
            total("amount").alias("amount"),
            F.max("seen_at").alias("seen_at"),
            max_by("shared", "seen_at").alias("shared"),
        )
    )
    previous_exported_at = lag("exported_at").over(day_window)
    unchanged_count = when(
        col("seen_at") == previous_exported_at, col("shared")
    ).otherwise(0)
    changes = export_totals.select(
        "clinic_id",
        col("date").alias("sale_date"),
        "exported_at",
        previous_exported_at.alias("replaced_at"),
        (col("rows") - unchanged_count).alias("rows_added"),
        (lag("rows").over(day_window) - unchanged_count).alias("rows_removed"),
        (col("amount") - lag("amount").over(day_window))
        .cast(TOTAL_TYPE)
        .alias("amount_change"),
    )
    return changes.filter(col("rows_added") + col("rows_removed") > 0)


def _deduplicate_with_count(rows: DataFrame, window: WindowSpec) -> DataFrame:
    """Keep the first row of each group that ties in the window ordering, with the group size as `count`."""
    first_position = rank().over(window)
    last_position = count("*").over(window)
    is_first = row_number().over(window) == first_position
    flagged_rows = rows.withColumns(
        {"count": last_position - first_position + 1, "is_first": is_first}
    )
    return flagged_rows.filter("is_first").drop("is_first")
