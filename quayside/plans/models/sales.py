"""Models built from current sales, including joins with client and weather data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    date_add,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    sequence,
)

from quayside.datasets import CLIENTS, SALES
from quayside.functions.dates import TIME_FORMAT, month_start
from quayside.functions.numbers import parse_amount, parse_int, total
from quayside.operators.current import aggregate_current_days, load_current, load_dated
from quayside.operators.frames import union_all
from quayside.operators.profile import SKETCH_PRECISION
from quayside.operators.versions import newest_row
from quayside.operators.weather import build_daily_series, load_days
from quayside.plans.defaults import LAST_SALES_DAY
from quayside.session import prefer_hash_joins, resolve_run_folder
from quayside.sources.stored import store
from quayside.sources.tables import load_table


def sales_typed_model(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write current sales to the text table `sales_text`, and the result of `cast_sales_columns` to `sales_typed`."""
    output = resolve_run_folder(spark, output)
    # Wide rows are joined to one narrow row per clinic and day, so a hash join is cheaper than a sort-merge join.
    with prefer_hash_joins(spark):
        sales_text = store(load_current(spark, data_dir, SALES), output, "sales_text")
    return store(cast_sales_columns(sales_text), output, "sales_typed")


def cast_sales_columns(sales: DataFrame) -> DataFrame:
    """Parse timestamps, integer quantities and decimal amounts. Unparseable values become null; no rows are dropped."""
    amount = parse_amount(col("amount"))
    return sales.select(
        "row_id",
        "clinic_id",
        TIME_FORMAT.time(col("dataehora")).alias("sale_time"),
        "sale_code",
        "client_code",
        "product",
        "status",
        parse_int(col("quantity")).alias("quantity"),
        amount.alias("amount"),
        (col("amount").isNotNull() & amount.isNull()).alias("amount_unreadable"),
    )


def sales_by_species(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each clinic's monthly sales by species, using `unknown` if its current client snapshot gives none."""
    pet_key = ["clinic_id", "pet_code"]
    pets = (
        load_current(spark, data_dir, CLIENTS)
        .select(*pet_key, "row_id", "species")
        .dropna(subset=pet_key)
    )
    # Pre-aggregate by pet and month so that the many sales with a null pet code do not skew the join.
    monthly_pet_sales = (
        load_current(spark, data_dir, SALES)
        .groupBy(*pet_key, month_start(col("date")).alias("month_start"))
        .agg(
            count("*").alias("lines"),
            total(parse_amount(col("amount"))).alias("amount"),
        )
    )
    return (
        monthly_pet_sales.join(newest_row(pets, pet_key, ["row_id"]), pet_key, "left")
        .groupBy(
            "clinic_id",
            "month_start",
            coalesce("species", lit("unknown")).alias("species"),
        )
        .agg(
            F.sum("lines").alias("line_count"),
            count("pet_code").alias("pet_count"),
            total("amount").alias("amount_total"),
        )
    )


def sales_by_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each clinic's days with sales, line count and revenue by the weather condition in its city."""
    daily_sales = aggregate_current_days(
        load_dated(spark, data_dir, SALES),
        lines=count("*"),
        amount=total(parse_amount(col("amount"))),
    )
    cities = load_table(spark, data_dir, "clinics").select("clinic_id", "city")
    daily_weather = build_daily_series(load_days(spark, data_dir)).select(
        "city", col("datetime").alias("date"), "icon"
    )
    return (
        daily_sales.join(cities, "clinic_id", "left")
        .join(daily_weather, ["city", "date"], "left")
        .groupBy("clinic_id", coalesce("icon", lit("unknown")).alias("icon"))
        .agg(
            count("*").alias("day_count"),
            F.sum("lines").alias("line_count"),
            total("amount").alias("amount_total"),
        )
    )


def client_reach(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 2),
    last_day: date = LAST_SALES_DAY,
    period_days: int = 30,
) -> DataFrame:
    """Estimate the distinct clients served across all clinics in the rolling window ending on each day.

    Sales are pre-aggregated into one HyperLogLog sketch per day, so only the sketches are replicated across windows.
    """
    client_key = concat_ws(":", "clinic_id", "client_code")
    daily_sketches = (
        load_current(spark, data_dir, SALES)
        .filter(col("client_code").isNotNull())
        .groupBy("date")
        .agg(
            count("*").alias("lines"),
            hll_sketch_agg(client_key, SKETCH_PRECISION).alias("clients"),
        )
    )
    window_sketches = daily_sketches.withColumn(
        "as_of_date", explode(sequence("date", date_add("date", period_days - 1)))
    )
    date_spine = spark.range((last_day - first_day).days + 1, numPartitions=1).select(
        date_add(lit(first_day), col("id").cast("int")).alias("as_of_date"),
        lit(0).alias("lines"),
    )
    clients_estimate = hll_sketch_estimate(hll_union_agg("clients"))
    return (
        union_all(
            [
                window_sketches.filter(col("as_of_date").between(first_day, last_day)),
                date_spine,
            ]
        )
        .groupBy("as_of_date")
        .agg(
            F.sum("lines").alias("line_count"),
            clients_estimate.alias("clients_estimate"),
        )
    )
