"""Daily sale line counts per clinic: gap detection, anomaly detection and forecasting."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_prepend,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    date_add,
    date_sub,
    datediff,
    explode,
    get,
    inline,
    lit,
    map_from_entries,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

from quayside.datasets import SALES
from quayside.functions.arrays import array_median
from quayside.operators.current import (
    aggregate_current_days,
    clean_dated_rows,
    with_date,
)
from quayside.plans.defaults import FIRST_SALES_DAY, LAST_SALES_DAY
from quayside.sources.tables import load_table

_BASELINE_WEEKS = 4
_MIN_ANOMALY_COUNT = 10
_ANOMALY_FACTOR = 3


def _count_daily_lines(sales: DataFrame) -> DataFrame:
    return aggregate_current_days(clean_dated_rows(sales, SALES), lines=count("*"))


def sales_missing_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_SALES_DAY,
    last_day: date = LAST_SALES_DAY,
    min_gap_days: int = 4,
) -> DataFrame:
    """Find consecutive days without sales for each clinic, which indicate a date range that needs re-exporting."""
    day = col("date")
    # The collected set is bounded by the number of days in the date range.
    clinic_sale_days = (
        with_date(load_table(spark, data_dir, SALES.row_table), SALES)
        .groupBy("clinic_id")
        .agg(
            sort_array(collect_set(when(day.between(first_day, last_day), day))).alias(
                "days"
            )
        )
    )
    starts = array_prepend(
        transform("days", lambda sale_day: date_add(sale_day, 1)), lit(first_day)
    )
    ends = array_append(
        transform("days", lambda sale_day: date_sub(sale_day, 1)), lit(last_day)
    )
    return (
        clinic_sale_days.select(
            "clinic_id",
            inline(arrays_zip(starts.alias("gap_start"), ends.alias("gap_end"))),
        )
        .withColumn("gap_days", datediff("gap_end", "gap_start") + 1)
        .filter(col("gap_days") >= min_gap_days)
    )


def sales_volume_anomalies(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 3, 1),
    last_day: date = LAST_SALES_DAY,
) -> DataFrame:
    """Flag daily line counts as a `spike` or `drop` against the same weekday's mean over the previous four weeks.

    These anomalies indicate a duplicated or truncated export. Each day's count is exploded onto the later dates
    whose baseline includes it, so days with no rows are also evaluated.
    """
    is_current_week = col("weeks_on") == 0
    row_count = col("row_count")
    baseline = col("baseline")

    def exceeds_threshold(larger: Column, smaller: Column) -> Column:
        return (larger >= _MIN_ANOMALY_COUNT) & (larger > _ANOMALY_FACTOR * smaller)

    return (
        _count_daily_lines(load_table(spark, data_dir, SALES.row_table))
        .withColumn("weeks_on", explode(sequence(lit(0), lit(_BASELINE_WEEKS))))
        .withColumn("sale_date", date_add("date", 7 * col("weeks_on")))
        .filter(col("sale_date").between(first_day, last_day))
        .groupBy("clinic_id", "sale_date")
        .agg(
            F.sum(when(is_current_week, col("lines")).otherwise(0)).alias("row_count"),
            (
                F.sum(when(~is_current_week, col("lines")).otherwise(0))
                / _BASELINE_WEEKS
            ).alias("baseline"),
        )
        .withColumn(
            "kind",
            when(exceeds_threshold(row_count, baseline), "spike").when(
                exceeds_threshold(baseline, row_count), "drop"
            ),
        )
        .filter(col("kind").isNotNull())
    )


def sales_daily_forecast(
    spark: SparkSession,
    data_dir: str,
    first_day: date = FIRST_SALES_DAY,
    last_day: date = LAST_SALES_DAY,
    held_out_days: int = 28,
) -> DataFrame:
    """Forecast each clinic's daily sale line count for the last `held_out_days`, training on the preceding days.

    Opening days and peak days vary by clinic, so the forecast is the median per clinic and weekday. The median
    minimizes absolute error and is robust to duplicated or missing exports. The result also includes the
    `actual` count and the daily training mean as `baseline`. A day is evaluated only if the clinic has a
    later export.
    """
    holdout_start = last_day - timedelta(days=held_out_days - 1)
    num_training_days = (holdout_start - first_day).days
    if num_training_days < 7:
        raise ValueError("The span must leave at least a week to train on.")

    sales = load_table(spark, data_dir, SALES.row_table)
    # The collected map is bounded by the number of days in the date range.
    histories = (
        _count_daily_lines(sales)
        .filter(col("date").between(first_day, last_day))
        .groupBy("clinic_id")
        .agg(
            map_from_entries(collect_list(struct("date", "lines"))).alias("lines"),
            (
                F.sum(when(col("date") < holdout_start, col("lines")))
                / num_training_days
            ).alias("baseline"),
        )
        .filter(col("baseline").isNotNull())
    )
    last_exports = sales.groupBy("clinic_id").agg(
        F.max("exported_at").cast("date").alias("last_export")
    )

    def get_line_count(day: Column) -> Column:
        return coalesce(try_element_at("lines", day), lit(0))

    training_dates = sequence(lit(first_day), lit(holdout_start - timedelta(days=1)))

    def compute_weekday_median(weekday: Column) -> Column:
        return array_median(
            transform(
                F.filter(training_dates, lambda day: F.weekday(day) == weekday),
                get_line_count,
            )
        )

    medians = transform(sequence(lit(0), lit(6)), compute_weekday_median)
    return (
        histories.withColumn("medians", medians)
        .join(last_exports, "clinic_id")
        .withColumn("sale_date", explode(sequence(lit(holdout_start), lit(last_day))))
        .filter(col("sale_date") < col("last_export"))
        .select(
            "clinic_id",
            "sale_date",
            get_line_count(col("sale_date")).alias("actual"),
            "baseline",
            get("medians", F.weekday("sale_date")).alias("forecast"),
        )
    )
