"""Approximate aggregates over the view log, which shuffle small sketches instead of user rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    timestamp_seconds,
    unix_seconds,
    when,
)

from rangefold.functions.buckets import utc_bucket
from rangefold.functions.sketches import distinct_sketch
from rangefold.sources.tables import read_table
from rangefold.views.counts import with_day

# The relative rank error of an approximate percentile is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000
# Per-partition frequent-items sketches are merged into this many groups before the final merge.
MERGE_GROUPS = 512


def approx_active_users(
    spark: SparkSession, data_dir: str, window_days: int = 7
) -> DataFrame:
    """Estimate distinct viewers for each day and for the trailing window ending on it.

    The log is scanned once. Each daily HLL sketch is then replicated to every window containing it.
    """
    views = with_day(read_table(spark, data_dir, "view_events"))
    daily_sketches = views.groupBy("day").agg(
        count("*").alias("views"), distinct_sketch("user_id").alias("users")
    )
    exploded = daily_sketches.withColumn(
        "age", explode(sequence(lit(0), lit(window_days - 1)))
    )
    window_end = timestamp_seconds(unix_seconds("day") + col("age") * 86_400)
    is_same_day = col("age") == 0
    return (
        exploded.groupBy(window_end.alias("day"))
        .agg(
            F.max(when(is_same_day, col("views"))).alias("views"),
            F.max(when(is_same_day, hll_sketch_estimate("users"))).alias("day_users"),
            hll_sketch_estimate(hll_union_agg("users")).alias("week_users"),
        )
        .dropna(subset=["views"])
    )


def approx_top_users(
    spark: SparkSession, data_dir: str, share_denominator: int = 1_000
) -> DataFrame:
    """Find heavy hitters: users with at least 1 / `share_denominator` of all views.

    Runs in one pass with bounded memory. The frequent-items sketch never underestimates, so there
    are no false negatives. It overestimates by less than 3.5 / num_counters of all views, so no
    user below half the threshold is reported.
    """
    num_counters = 8 * share_denominator
    num_candidates = 2 * share_denominator
    views = read_table(spark, data_dir, "view_events").dropna(subset=["user_id"])
    partial_sketches = views.groupBy(spark_partition_id() % MERGE_GROUPS).agg(
        expr(f"approx_top_k_accumulate(user_id, {num_counters}) AS sketch"),
        count("*").alias("views"),
    )
    # Without a grouping key, an empty partition would emit an untyped sketch and fail.
    merged_sketch = partial_sketches.groupBy(lit("all")).agg(
        expr(f"approx_top_k_combine(sketch, {num_counters}) AS sketch"),
        F.sum("views").alias("all_views"),
    )
    return (
        merged_sketch.selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_candidates}))", "all_views"
        )
        .filter(col("count") * share_denominator >= col("all_views"))
        .toDF("user_id", "approx_views", "all_views")
    )


def approx_response_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily p50, p95 and p99 response times, ignoring non-finite values."""
    views = read_table(spark, data_dir, "view_events")
    valid_views = views.filter(
        "event_time IS NOT NULL AND abs(response_time) < double('Infinity')"
    )
    daily = valid_views.groupBy(utc_bucket("event_time", "day").alias("day")).agg(
        count("*").alias("timed_views"),
        percentile_approx(
            "response_time", [0.5, 0.95, 0.99], PERCENTILE_ACCURACY
        ).alias("at"),
    )
    return daily.selectExpr(
        "day", "timed_views", "at[0] AS p50", "at[1] AS p95", "at[2] AS p99"
    )
