"""End-to-end clinic ELT pipeline: ingestion, freshness checks, data quality tests, catalog and model build."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, every, when

from quayside.datasets import CLIENTS, DATASETS, DEBTS, SALES, Dataset
from quayside.functions.numbers import parse_amount, total
from quayside.operators.checks import not_null, run_checks, with_freshness
from quayside.operators.current import CLINIC_DAY_KEY
from quayside.operators.frames import union_all
from quayside.operators.landing import LandingZone
from quayside.operators.profile import sketch_tables
from quayside.plans.defaults import ERROR_AFTER, RUN_DATE, WARN_AFTER
from quayside.session import resolve_run_folder
from quayside.sources.inbox import deliver, list_inbox_files
from quayside.sources.scratch import Scratch
from quayside.sources.stored import store
from quayside.sources.tables import load_table
from quayside.sources.warehouse import Warehouse

MODEL = "daily_sales"
SALES_CHECKS = (not_null("Cod_Venda"),)

# Materialized once so the freshness check, tests and model don't each rescan the published text files.
_REQUIRED_SALES_FIELDS = sorted(
    {SALES.amount_field, *(check.column for check in SALES_CHECKS)}
)


def run_clinic_flow(
    spark: SparkSession,
    inbox: str,
    output: str,
    run_date: date,
    database: str | None = None,
    clinic_id: int | None = None,
    code_pages: Sequence[str] = (),
) -> DataFrame:
    """Ingest clinic files from `inbox`, build the `daily_sales` warehouse table and return a per-clinic report.

    A clinic is marked `stale` if its last sale is over 30 days before `run_date`, or `failed` if its sales fail a
    test. In both cases its data stays published but is excluded from the model, without blocking `built` clinics.

    If `clinic_id` is set, `inbox` is that clinic's download folder. See `LandingZone` for `code_pages`. Writes the
    published tables, their ledger, `strays`, `freshness`, `test_results` and `catalog` to `output`.
    """
    landing_zone = LandingZone(spark, output, inbox, code_pages=code_pages)
    with Scratch(spark) as scratch:
        files = scratch.table(list_inbox_files(spark, inbox, clinic_id))
        landing_zone.land_all(files, run_date.isoformat())
        published = {
            dataset: landing_zone.table(dataset).read() for dataset in DATASETS
        }
        sales = scratch.table(
            published[SALES].select(*CLINIC_DAY_KEY, *_REQUIRED_SALES_FIELDS)
        )
        freshness = store(
            _compute_freshness(files, {**published, SALES: sales}, run_date),
            output,
            "freshness",
        )
        check_results = store(
            run_checks(sales, SALES_CHECKS, by=["clinic_id"]), output, "test_results"
        )
        store(
            sketch_tables(
                {dataset.folder: rows for dataset, rows in published.items()}
            ),
            output,
            "catalog",
        )

        clinic_outcomes = _with_outcome(freshness, check_results)
        daily_sales = _aggregate_daily_sales(sales).join(
            clinic_outcomes.filter(col("outcome") == "built"), "clinic_id", "left_semi"
        )
        model_table = spark.table(
            Warehouse(spark, output, database).save(MODEL, daily_sales)
        )
    totals = model_table.groupBy("clinic_id").agg(
        count("*").alias("model_days"), total("amount").alias("model_amount")
    )
    return clinic_outcomes.join(totals, "clinic_id", "left")


def rebuild_daily_sales(
    spark: SparkSession, output: str, database: str | None = None
) -> DataFrame:
    """Rebuild `daily_sales` for all clinics from published data, skipping ingestion and checks."""
    daily_sales = _aggregate_daily_sales(LandingZone(spark, output).table(SALES).read())
    return spark.table(Warehouse(spark, output, database).save(MODEL, daily_sales))


def clinic_elt_run(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Populate an inbox from the `export_files` table and run `run_clinic_flow` on it."""
    output = resolve_run_folder(spark, output)
    deliver(load_table(spark, data_dir, "export_files"), f"{output}/inbox")
    return run_clinic_flow(spark, f"{output}/inbox", output, run_date)


def _compute_freshness(
    files: DataFrame, published: dict[Dataset, DataFrame], run_date: date
) -> DataFrame:
    """Compute published record counts and sales freshness for each clinic that has delivered a file."""
    records = union_all(
        [
            files.select("clinic_id").dropna(),
            published[CLIENTS].select("clinic_id", col("record_no").alias("client")),
            published[SALES].select("clinic_id", col("date").alias("sale_date")),
            published[DEBTS].select("clinic_id", col("date").alias("due_date")),
        ]
    )
    clinic_stats = records.groupBy("clinic_id").agg(
        count("client").alias("client_records"),
        count("sale_date").alias("sale_records"),
        count("due_date").alias("debt_records"),
        F.max("sale_date").alias("last_sale_date"),
    )
    return with_freshness(
        clinic_stats, "last_sale_date", run_date, WARN_AFTER, ERROR_AFTER
    )


def _with_outcome(freshness: DataFrame, check_results: DataFrame) -> DataFrame:
    check_summary = check_results.groupBy("clinic_id").agg(
        every("passed").alias("passed")
    )
    outcome = (
        when(col("status") == "error", "stale")
        .when(col("passed"), "built")
        .otherwise("failed")
    )
    clinic_outcomes = freshness.join(check_summary, "clinic_id", "left").withColumn(
        "outcome", outcome
    )
    return clinic_outcomes.drop("age_seconds", "status", "passed")


def _aggregate_daily_sales(sales: DataFrame) -> DataFrame:
    return sales.groupBy(*CLINIC_DAY_KEY).agg(
        total(parse_amount(col(SALES.amount_field))).alias("amount")
    )
