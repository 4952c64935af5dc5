"""Build and validate the daily weather time series, and impute missing temperatures."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    avg,
    bit_count,
    bit_get,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    dayofmonth,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    regr_sxx,
    regr_sxy,
    sequence,
    try_divide,
    when,
)

from quayside.functions.dates import week_start
from quayside.operators.versions import newest_row
from quayside.operators.weather import (
    CITY_DAY_KEY,
    CITY_WEEK_KEY,
    get_current_days,
    build_daily_series,
    load_days,
)
from quayside.sources.stored import store
from quayside.sources.tables import load_table

# Weight of the prior, in days. Shrinks estimates for cities with little training data towards the global mean.
_PRIOR_DAYS = 2


def weather_daily_series(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write `weather_daily`: one row per city and day from its latest fetch, with its Monday `week_start`."""
    series = build_daily_series(load_days(spark, data_dir))
    value_columns = [name for name in series.columns if name not in CITY_DAY_KEY]
    series_with_week = series.select(
        *CITY_DAY_KEY, week_start(col("datetime")).alias("week_start"), *value_columns
    )
    return store(series_with_week, output, "weather_daily")


def weather_window_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the latest fetch of each city-week contains exactly its seven days, and report discrepancies."""
    day_offset = datediff("datetime", "semana")
    is_in_window = day_offset.between(0, 6)
    day_bit = when(
        is_in_window, call_function("shiftleft", lit(1), day_offset)
    ).otherwise(0)
    fetch_stats = (
        load_table(spark, data_dir, "weather_days")
        .groupBy(*CITY_WEEK_KEY, "fetched_at")
        .agg(
            count("*").alias("row_count"),
            count_if(day_offset.isNull()).alias("undated_rows"),
            count_if(~is_in_window).alias("outside_rows"),
            count_if(is_in_window).alias("inside_rows"),
            bit_or(day_bit).alias("day_bits"),
        )
    )
    days_present = bit_count("day_bits").cast("bigint")
    missing_offsets = F.filter(
        sequence(lit(0), lit(6)), lambda offset: bit_get("day_bits", offset) == 0
    )
    return newest_row(fetch_stats, CITY_WEEK_KEY, ["fetched_at"]).select(
        *CITY_WEEK_KEY,
        "row_count",
        "undated_rows",
        "outside_rows",
        days_present.alias("days_present"),
        (col("inside_rows") - days_present).alias("repeated_rows"),
        date_add("semana", array_min(missing_offsets)).alias("first_absent"),
        ((col("row_count") == 7) & (days_present == 7)).alias("complete"),
    )


def weather_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the change in each day's temperature between the first and last fetch of its week."""
    days = load_days(spark, data_dir)
    fetch_bounds = [
        F.min("fetched_at").alias("first_fetch"),
        F.max("fetched_at").alias("last_fetch"),
    ]
    refetched_weeks = (
        days.groupBy(*CITY_WEEK_KEY)
        .agg(*fetch_bounds, count_distinct("fetched_at").alias("fetch_count"))
        .filter(col("fetch_count") > 1)
    )
    readings = (
        days.dropna(subset=["datetime", "temp"])
        .groupBy(*CITY_WEEK_KEY, "datetime", "fetched_at")
        .agg(avg("temp").alias("temp"))
        .groupBy(*CITY_WEEK_KEY, "datetime")
        .agg(
            *fetch_bounds,
            min_by("temp", "fetched_at").alias("first"),
            max_by("temp", "fetched_at").alias("last"),
        )
    )
    # A day is compared only if its first and last readings come from the week's first and last fetches.
    return readings.join(
        refetched_weeks, [*CITY_WEEK_KEY, "first_fetch", "last_fetch"]
    ).select(
        *CITY_WEEK_KEY,
        "datetime",
        F.round("first", 6).alias("first_temp"),
        F.round("last", 6).alias("last_temp"),
        F.round(col("last") - col("first"), 6).alias("revision"),
        "fetch_count",
    )


def weather_temp_fill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Predict the mean temperature for days missing one (`fill`) and for a holdout of every fifth day (`test`).

    The model predicts the mean's relative position (`share`) between the daily minimum and maximum, using a
    per-city intercept and a common slope for its decrease with humidity. The least-squares fit needs only
    per-city sufficient statistics, which are stored as `temp_fill_model`.
    """
    days = _filter_valid_unique_days(load_days(spark, data_dir))
    low = col("tempmin")
    high = col("tempmax")
    temp = col("temp")
    is_training = temp.isNotNull() & (dayofmonth("datetime") % 5 != 0)
    training = days.filter(is_training & (low < high)).withColumn(
        "share", _clamp((temp - low) / (high - low), 0, 1)
    )
    city_stats = store(_aggregate_city_stats(training), output, "temp_fill_model")
    global_mean_share, slope = city_stats.agg(
        coalesce(try_divide(F.sum("share_sum"), F.sum("day_count")), lit(0.5)),
        coalesce(
            try_divide(F.sum("covariation"), F.sum("humidity_variation")), lit(0.0)
        ),
    ).first()

    city_share = (col("share_sum") + _PRIOR_DAYS * global_mean_share) / (
        col("day_count") + _PRIOR_DAYS
    )
    humidity_effect = slope * (col("humidity") - col("usual_humidity"))
    share = coalesce(city_share, lit(global_mean_share)) + coalesce(
        humidity_effect, lit(0.0)
    )
    return (
        days.filter(~is_training)
        .join(city_stats, "city", "left")
        .select(
            *CITY_DAY_KEY,
            when(temp.isNull(), "fill").otherwise("test").alias("kind"),
            temp.alias("actual"),
            ((low + high) / 2).alias("midpoint"),
            _clamp(low + share * (high - low), low, high).alias("predicted"),
        )
    )


def _filter_valid_unique_days(days: DataFrame) -> DataFrame:
    """Return the current city-days that have exactly one row with a valid temperature range."""
    measures = [
        F.max(name).alias(name) for name in ("tempmin", "temp", "tempmax", "humidity")
    ]
    return (
        get_current_days(days)
        .filter(col("datetime").isNotNull() & (col("tempmin") <= col("tempmax")))
        .groupBy(*CITY_DAY_KEY)
        .agg(count("*").alias("rows"), *measures)
        .filter(col("rows") == 1)
    )


def _aggregate_city_stats(training: DataFrame) -> DataFrame:
    return training.groupBy("city").agg(
        count("*").alias("day_count"),
        F.sum("share").alias("share_sum"),
        avg("humidity").alias("usual_humidity"),
        regr_sxx("share", "humidity").alias("humidity_variation"),
        regr_sxy("share", "humidity").alias("covariation"),
    )


def _clamp(value: Column, low: Column | float, high: Column | float) -> Column:
    return greatest(lit(low), least(value, lit(high)))
