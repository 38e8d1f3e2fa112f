"""Forecast each source's hourly registrations from daily and weekly seasonality.

Inputs are pre-aggregated by hour, so a window partitioned by source holds at most one row per hour.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode,
    expr,
    floor,
    hour,
    inline,
    least,
    lit,
    percentile,
    sequence,
    struct,
    timestamp_add,
    timestamp_diff,
    try_divide,
    weekday,
    zeroifnull,
)

from rangefold.functions.buckets import timestamp_ntz_literal
from rangefold.registrations.models import accepted, bucket, count_distinct_users
from rangefold.scratch import materialize, settled
from rangefold.sources.tables import read_table

# A source needs about this many registrations before its seasonality outweighs the global prior.
PRIOR_REGISTRATIONS = 200
# Weight of each week of history relative to the following week.
WEEKLY_DECAY = 0.7
# A day below this fraction of the typical daily volume is treated as only partially logged.
FULL_DAY_THRESHOLD = 0.5


def _expand_to_hourly_grid(
    df: DataFrame, hour_offsets: Column, hourly_df: DataFrame, start: datetime
) -> DataFrame:
    """Explode each row over `hour_offsets` from `start` and join its source's `actual` count."""
    exploded_df = df.withColumn("step", explode(hour_offsets))
    grid_df = exploded_df.withColumn(
        "hour_start", timestamp_add("HOUR", "step", timestamp_ntz_literal(start))
    )
    return grid_df.join(hourly_df, ["source", "hour_start"], "left").withColumns(
        {
            "actual": zeroifnull("total"),
            "hour": hour("hour_start"),
            "weekday": weekday("hour_start"),
        }
    )


def _compute_day_weights(
    training_df: DataFrame, start: datetime, decay: float
) -> DataFrame:
    """Compute the `age` in days, `weight` and `coverage` of every day that has data.

    Coverage prevents a partial day, such as the log's first day or one that appears only through
    clock skew, from being treated as a low-traffic day. `votes` is weight times coverage, scaled
    to an integer frequency.
    """
    hours_before = timestamp_diff("HOUR", "hour_start", timestamp_ntz_literal(start))
    daily_df = training_df.groupBy(ceil(hours_before / 24).alias("age")).agg(
        F.sum("total").alias("volume"), count_distinct("hour_start").alias("hours")
    )
    global_window = Window.partitionBy()
    age_weeks = floor((col("age") - F.min("age").over(global_window)) / 7)
    daily_df = daily_df.withColumn("weight", F.pow(lit(decay), age_weeks))
    median_volume = percentile("volume", 0.5, expr("ceil(100 * weight * hours)")).over(
        global_window
    )
    coverage = least(try_divide("volume", FULL_DAY_THRESHOLD * median_volume), lit(1.0))
    return daily_df.withColumn("coverage", coverage).selectExpr(
        "age",
        "weight",
        "coverage",
        "greatest(ceil(1000 * weight * coverage), 1) AS votes",
    )


def _replace_outliers(history_df: DataFrame) -> DataFrame:
    """Add `usual`: the count, or the hour-of-day median if it far exceeds the 90th percentile."""
    percentiles = percentile("actual", [0.5, 0.9], col("votes"))
    cleaned_count_sql = (
        "IF(actual > 2 * levels[1] + 3 * sqrt(levels[1] + 1), levels[0], actual)"
    )
    hour_window = Window.partitionBy("source", "hour")
    return history_df.withColumn("levels", percentiles.over(hour_window)).withColumn(
        "usual", expr(cleaned_count_sql)
    )


def _weighted_sums(history_df: DataFrame, *group_columns: str) -> DataFrame:
    """Sum registrations (`seen`) and exposure hours (`watched`), applying each day's weight."""
    return history_df.groupBy(*group_columns).agg(
        expr("sum(weight * usual) AS seen"), expr("sum(weight * coverage) AS watched")
    )


def _compute_seasonal_factors(
    history_df: DataFrame, period_column: str, season_length: int
) -> DataFrame:
    """Compute the rate of each `period_column` value relative to the mean, across all sources.

    The result has at most 24 rows for hours and 7 for weekdays, so it is broadcast.
    """
    global_window = Window.partitionBy()
    prior = PRIOR_REGISTRATIONS / season_length
    mean_rate = try_divide(
        F.sum("seen").over(global_window), F.sum("watched").over(global_window)
    )
    factor = (col("seen") + prior) / (zeroifnull(mean_rate) * col("watched") + prior)
    sums_df = _weighted_sums(history_df, period_column)
    return broadcast(
        sums_df.select(period_column, factor.alias(f"{period_column}_factor"))
    )


def forecast_hours(
    hourly_df: DataFrame, start: datetime, hours: int, decay: float = WEEKLY_DECAY
) -> DataFrame:
    """Forecast `hours` hours from `start` for every source seen before it, using all earlier data.

    The rate is the product of the source's daily level, its hour-of-day profile and the global
    weekday factor. Each week of history has `decay` times the weight of the next, and low-volume
    sources are shrunk towards the global profile. The forecast is the median of a Poisson count
    at that rate, since the median minimises absolute error.
    """
    training_df = hourly_df.filter(col("hour_start") < timestamp_ntz_literal(start))
    sources_df = training_df.select("source").distinct()
    day_weights = (
        _compute_day_weights(training_df, start, decay)
        .select(collect_list(struct("*")))
        .scalar()
    )
    hour_offsets = expr("sequence(-24 * age, 23 - 24 * age)")
    history_df = _expand_to_hourly_grid(
        sources_df.select("source", inline(day_weights)),
        hour_offsets,
        training_df,
        start,
    )
    history_df = materialize(_replace_outliers(history_df))

    prior = PRIOR_REGISTRATIONS
    rates_df = (
        _weighted_sums(history_df, "source", "hour")
        .withColumn("volume", F.sum("seen").over(Window.partitionBy("source")))
        .join(_compute_seasonal_factors(history_df, "hour", 24), "hour")
        .selectExpr(
            "source",
            "hour",
            "zeroifnull(try_divide(volume, watched)) AS per_day",
            f"(seen + {prior} * hour_factor / 24) / (volume + {prior}) AS share",
        )
    )
    return (
        _expand_to_hourly_grid(
            sources_df, sequence(lit(0), lit(hours - 1)), hourly_df, start
        )
        .join(rates_df, ["source", "hour"])
        .join(_compute_seasonal_factors(history_df, "weekday", 7), "weekday", "left")
        .selectExpr(
            "source",
            "hour_start",
            "actual",
            "double(floor(per_day * share * coalesce(weekday_factor, 1) + 1 / 3)) AS forecast",
        )
    )


@settled
def forecast_registrations(
    spark: SparkSession,
    data_dir: str,
    start: datetime = datetime(2025, 4, 7),
    hours: int = 144,
    decay: float = WEEKLY_DECAY,
) -> DataFrame:
    """Return the forecast and actual number of distinct registering users per source and hour."""
    registrations_df = accepted(read_table(spark, data_dir, "domain_events"))
    return forecast_hours(
        materialize(count_distinct_users(registrations_df, bucket("hour"))),
        start,
        hours,
        decay,
    )
