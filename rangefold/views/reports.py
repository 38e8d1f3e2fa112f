"""Reports on the view log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, desc

from rangefold.functions.buckets import local_date, local_midnight, utc_bucket
from rangefold.operators.ranking import top_per_group
from rangefold.sources.tables import read_table
from rangefold.views.counts import TOP_USERS, with_day


def top_users_per_day(
    spark: SparkSession, data_dir: str, k: int = TOP_USERS
) -> DataFrame:
    """Return each day's top `k` users and total views, combining opening counts with the log."""
    opening_df = read_table(spark, data_dir, "opening_view_counts").dropna(
        subset=["count"]
    )
    views_df = with_day(read_table(spark, data_dir, "view_events"))
    user_totals_df = (
        opening_df.unionByName(views_df.selectExpr("day", "user_id", "1L AS count"))
        .groupBy(utc_bucket("day", "day").alias("day"), "user_id")
        .agg(F.sum("count").alias("total"))
    )
    ranked_df = top_per_group(
        user_totals_df, k, ["day"], [desc("total"), asc("user_id")]
    )
    day_totals_df = user_totals_df.groupBy("day").agg(F.sum("total").alias("day_total"))
    return ranked_df.join(day_totals_df, "day").select(
        "day", "place", "user_id", "total", "day_total"
    )


def view_counts_local_days(
    spark: SparkSession, data_dir: str, time_zone: str = "Europe/Berlin"
) -> DataFrame:
    """Count views per user and calendar day in `time_zone`; DST can make a day 23 or 25 hours."""
    views_df = with_day(read_table(spark, data_dir, "view_events"))
    counts_df = views_df.groupBy(
        local_date("event_time", time_zone).alias("local_day"), "user_id"
    ).count()
    day_start = local_midnight("local_day", time_zone).alias("day_start")
    return counts_df.select("local_day", "user_id", day_start, "count")
