"""Streaming jobs for clinic export files and rows."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, struct
from pyspark.sql.streaming import StreamingQuery

from quayside.datasets import CLIENTS, DAILY_DATASETS, DEBTS, SALES, DailyDataset
from quayside.functions.dates import DAY_FORMAT, TIME_FORMAT, week_start
from quayside.functions.missing import normalize_nulls
from quayside.functions.numbers import is_amount, parse_amount, total
from quayside.functions.text import column_named
from quayside.operators.current import EXPORT_KEY, clean_dated_rows, with_date
from quayside.operators.frames import union_with_label
from quayside.operators.landing import LandingZone
from quayside.operators.publish import clinic_table, day_table, publish_newest, upsert
from quayside.operators.versions import newest_row
from quayside.session import run_concurrently, resolve_run_folder
from quayside.sources.inbox import list_inbox_files
from quayside.sources.scratch import written
from quayside.sources.stored import StoredTable
from quayside.sources.tables import stream_table
from quayside.streaming.runner import start_stream

BILL_KEY = ("clinic_id", "bill_code")
CLINIC_WEEK_KEY = ("clinic_id", "week_start")

# Alert when more than 1 in N of a week's rows has a missing or unparseable timestamp.
UNREADABLE_ONE_IN = 50


def watch_inbox(
    zone: LandingZone, interval: str | None = None, clinic_id: int | None = None
) -> StreamingQuery:
    """Poll the landing zone's inbox on each trigger and ingest files that are not yet in the ledger.

    Spark's file stream source tracks files by path, so it would miss an export that overwrites an older one. The
    ledger also tracks modification time and size. It holds all the state, so the stream only acts as a timer.
    """

    def ingest_new_files(_: DataFrame, batch_id: int) -> None:
        with written(list_inbox_files(zone.spark, zone.inbox, clinic_id)) as files_df:
            zone.land_all(files_df, f"batch {batch_id}")

    trigger_df = (
        zone.spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start_stream(
        trigger_df, resolve_run_folder(zone.spark), ingest_new_files, interval
    )


def start_file_publishing(
    files_df: DataFrame, zone: LandingZone, interval: str | None = None
) -> StreamingQuery:
    """Ingest incoming sales and debts files as a batch run would. Invalid files are recorded in the ledger."""

    def ingest_batch(batch_df: DataFrame, batch_id: int) -> None:
        run_concurrently(
            zone.spark,
            *[
                partial(zone.land, batch_df, dataset, f"batch {batch_id}")
                for dataset in DAILY_DATASETS
            ],
        )

    daily_files_df = files_df.filter(
        col("file_name").isin([dataset.file_name for dataset in DAILY_DATASETS])
    )
    return start_stream(daily_files_df, f"{zone.output}/ledger", ingest_batch, interval)


def stream_export_files_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `export_files` into the daily tables and return the final source file and totals per clinic and day."""
    zone = LandingZone(spark, resolve_run_folder(spark, output))
    start_file_publishing(
        stream_table(spark, data_dir, "export_files"), zone
    ).awaitTermination()

    def summarize_by_day(dataset: DailyDataset) -> DataFrame:
        amount = parse_amount(column_named(dataset.amount_field))
        return (
            zone.table(dataset)
            .read()
            .groupBy("clinic_id", col("date").alias("row_date"), "file_id")
            .agg(count("*").alias("record_count"), total(amount).alias("amount_total"))
        )

    return union_with_label(
        "dataset",
        {dataset.name: summarize_by_day(dataset) for dataset in DAILY_DATASETS},
    )


def start_sales_publishing(
    sales_df: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Publish incoming sale rows to a `day_table`. Rows from the same export accumulate across micro-batches.

    Rows without a valid timestamp are dropped, and counted per batch and export in `<table>_dropped`.
    """
    dropped_table = StoredTable(
        table.spark, f"{table.path}_dropped", partition_by=("batch",)
    )

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        has_date = col("date").isNotNull()
        dropped_counts_df = (
            batch_df.filter(~has_date)
            .groupBy(*EXPORT_KEY)
            .count()
            .withColumn("batch", lit(batch_id))
        )
        run_concurrently(
            table.spark,
            partial(publish_newest, table, batch_df.filter(has_date)),
            partial(dropped_table.write_partitions, dropped_counts_df),
        )

    return start_stream(
        normalize_nulls(with_date(sales_df, SALES)), table.path, publish_batch, interval
    )


def stream_sales_day_publish(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `sale_rows` into a daily table and return the final totals per clinic and day."""
    table = day_table(spark, f"{resolve_run_folder(spark, output)}/sales_by_day")
    start_sales_publishing(
        stream_table(spark, data_dir, SALES.row_table), table
    ).awaitTermination()
    return (
        table.read()
        .groupBy("clinic_id", col("date").alias("sale_date"), "exported_at")
        .agg(
            count("*").alias("row_count"),
            F.max(TIME_FORMAT.time(col("dataehora"))).alias("last_time"),
            total(parse_amount(col("amount"))).alias("amount_total"),
        )
    )


def start_clients_snapshot(
    clients_df: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain each clinic's latest client list in a `clinic_table` as client rows arrive."""
    return start_stream(
        normalize_nulls(clients_df),
        table.path,
        lambda batch_df, _: publish_newest(table, batch_df),
        interval,
    )


def stream_clients_snapshot(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `client_rows` into the snapshot table and return the snapshot."""
    table = clinic_table(spark, f"{resolve_run_folder(spark, output)}/clients_snapshot")
    start_clients_snapshot(
        stream_table(spark, data_dir, CLIENTS.row_table), table
    ).awaitTermination()
    return table.read().select(
        "row_id", *EXPORT_KEY, "client_code", "client_name", "pet_code", "species"
    )


def start_debts_upsert(
    debts_df: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Upsert the latest row per bill into a `clinic_table`, capturing payments and postponed due dates."""
    versions_df = (
        clean_dated_rows(debts_df, DEBTS)
        .dropna(subset=BILL_KEY)
        .select(
            *BILL_KEY,
            "row_id",
            "exported_at",
            col("date").alias("due_date"),
            parse_amount(col("amount")).alias("amount"),
            DAY_FORMAT.day(col("paid_on")).alias("paid_date"),
            struct("exported_at", "row_id", "date").alias("first_seen"),
        )
    )
    keep_latest = partial(
        newest_row,
        key=BILL_KEY,
        version=["exported_at", "row_id"],
        first_seen=F.min("first_seen"),
    )
    return start_stream(
        versions_df,
        table.path,
        lambda batch_df, _: upsert(table, batch_df, BILL_KEY, keep_latest),
        interval,
    )


def stream_debts_upsert(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `debt_rows` into the bills table and return each bill with its original due date."""
    table = clinic_table(spark, f"{resolve_run_folder(spark, output)}/bills")
    start_debts_upsert(
        stream_table(spark, data_dir, DEBTS.row_table), table
    ).awaitTermination()
    first_due_date = col("first_seen.date").alias("first_due_date")
    return table.read().select(
        *BILL_KEY,
        "row_id",
        "exported_at",
        "due_date",
        first_due_date,
        "amount",
        "paid_date",
    )


def start_landing_monitor(
    sales_df: DataFrame, table: StoredTable, interval: str | None = None
) -> StreamingQuery:
    """Maintain counts of invalid sale rows per clinic and export week in a table partitioned by `week_start`."""
    raw_time = col("dataehora")
    invalid_count = col("undated_count") + col("bad_time_count")
    counts_df = (
        normalize_nulls(sales_df, "dataehora", "amount")
        .groupBy(
            "clinic_id", week_start(col("exported_at").cast("date")).alias("week_start")
        )
        .agg(
            count("*").alias("row_count"),
            count_if(raw_time.isNull()).alias("undated_count"),
            count_if(raw_time.isNotNull() & TIME_FORMAT.time(raw_time).isNull()).alias(
                "bad_time_count"
            ),
            count_if(~is_amount(col("amount"))).alias("bad_amount_count"),
            F.max("exported_at").alias("last_exported_at"),
        )
        .withColumn("alert", invalid_count * UNREADABLE_ONE_IN > col("row_count"))
    )
    # Counts increase monotonically, so the highest `row_count` identifies the latest version.
    keep_latest = partial(newest_row, key=CLINIC_WEEK_KEY, version=["row_count"])
    return start_stream(
        counts_df,
        table.path,
        lambda batch_df, _: upsert(table, batch_df, CLINIC_WEEK_KEY, keep_latest),
        interval,
    )


def stream_landing_monitor(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream `sale_rows` through the monitor and return each clinic's weekly counts and `alert` flag."""
    table = StoredTable(
        spark,
        f"{resolve_run_folder(spark, output)}/landing_monitor",
        partition_by=("week_start",),
    )
    start_landing_monitor(
        stream_table(spark, data_dir, SALES.row_table), table
    ).awaitTermination()
    return table.read().select(
        *CLINIC_WEEK_KEY,
        "row_count",
        "undated_count",
        "bad_time_count",
        "bad_amount_count",
        "last_exported_at",
        "alert",
    )
