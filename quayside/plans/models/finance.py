"""Models that compare a clinic's sales and bills. Amounts are summed exactly; unparseable amounts are ignored."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    lit,
    when,
)

from quayside.datasets import DEBTS, SALES
from quayside.functions.dates import DAY_FORMAT, month_start
from quayside.functions.numbers import TOTAL_TYPE, parse_amount, total
from quayside.operators.current import aggregate_current_days, load_current, load_dated
from quayside.operators.frames import union_all
from quayside.plans.defaults import RUN_DATE
from quayside.session import resolve_run_folder
from quayside.sources.warehouse import Warehouse


def clinic_models_rebuild(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    database: str | None = None,
) -> DataFrame:
    """Rebuild the warehouse table `clinic_months` from the landed tables, without freshness checks or data tests."""
    amount = parse_amount(col("amount"))
    month = month_start(col("date")).alias("month_start")
    sales = (
        load_current(spark, data_dir, SALES)
        .groupBy("clinic_id", month, "sale_code")
        .agg(count("*").alias("lines"), total(amount).alias("sold"))
    )
    bills = aggregate_current_days(
        load_dated(spark, data_dir, DEBTS), bills=count("*"), owed=total(amount)
    )
    monthly_totals = (
        union_all([sales, bills.select("clinic_id", month, "bills", "owed")])
        .fillna(0, ["lines", "bills"])
        .groupBy("clinic_id", "month_start")
        .agg(
            F.sum("lines").alias("line_count"),
            count("sale_code").alias("sale_count"),
            total("sold").alias("sales_amount"),
            F.sum("bills").alias("bill_count"),
            total("owed").alias("bills_amount"),
        )
    )
    return spark.table(
        Warehouse(spark, resolve_run_folder(spark, output), database).save(
            "clinic_months", monthly_totals
        )
    )


def clinic_cash_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each clinic's daily revenue (excluding cancelled sales), bills due and running balance."""
    amount = parse_amount(col("amount"))
    not_cancelled = ~col("status").eqNullSafe("Cancelado")
    # Exclude cancelled lines only in the aggregates: a date with only cancelled lines still supersedes older exports.
    sales = aggregate_current_days(
        load_dated(spark, data_dir, SALES),
        has_sales=bool_or(not_cancelled),
        inflow=total(when(not_cancelled, amount)),
    )
    bills = aggregate_current_days(
        load_dated(spark, data_dir, DEBTS), outflow=total(amount)
    )
    # Each window partition has one row per day, so its size is bounded by the date range.
    running_window = Window.partitionBy("clinic_id").orderBy("flow_date")
    return (
        union_all([sales.filter("has_sales"), bills])
        .groupBy("clinic_id", col("date").alias("flow_date"))
        .agg(total("inflow").alias("inflow"), total("outflow").alias("outflow"))
        .withColumn(
            "balance",
            F.sum(col("inflow") - col("outflow")).over(running_window).cast(TOTAL_TYPE),
        )
    )


def debts_aging(
    spark: SparkSession, data_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Group each clinic's unpaid bills as of `run_date` into aging buckets by days overdue."""
    is_unpaid = coalesce(DAY_FORMAT.day(col("paid_on")) > run_date, lit(True))
    unpaid_by_due_date = aggregate_current_days(
        load_dated(spark, data_dir, DEBTS),
        bills=count_if(is_unpaid),
        amount=total(when(is_unpaid, parse_amount(col("amount")))),
    )
    days_overdue = datediff(lit(run_date), "date")
    bucket = (
        when(days_overdue <= 0, "not_due")
        .when(days_overdue <= 30, "1_30")
        .when(days_overdue <= 60, "31_60")
        .when(days_overdue <= 90, "61_90")
        .otherwise("over_90")
    )
    return (
        unpaid_by_due_date.filter(col("bills") > 0)
        .groupBy("clinic_id", bucket.alias("bucket"))
        .agg(
            F.sum("bills").alias("bill_count"),
            total("amount").alias("amount_total"),
            F.min("date").alias("oldest_due"),
        )
    )
