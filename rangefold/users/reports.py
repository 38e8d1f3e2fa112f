"""User reports: status history, user counts and view activity."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, date_sub, expr, lead

from rangefold.eventlog.events import IS_REGISTRATION
from rangefold.functions.buckets import (
    seconds_between,
    utc_date,
    timestamp_ntz_literal,
    week_start,
)
from rangefold.operators.ordered import (
    highest,
    running_min,
    with_running_aggregates,
    with_running_aggregates_in_blocks,
    total,
)
from rangefold.operators.ranking import exact_median
from rangefold.scratch import cache_in_scope, materialize, settled
from rangefold.sources.tables import read_table
from rangefold.users.changes import build_user_lifetimes, status_requests
from rangefold.users.status import replay_user_events, parse_user_events
from rangefold.views.counts import count_daily_views, with_day


def user_status_as_of(
    spark: SparkSession, data_dir: str, as_of: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Return each user's status as of a business time, applying the events up to it in id order."""
    events = read_table(spark, data_dir, "domain_events")
    with_effective_time = events.withColumn(
        "registered_from", coalesce("valid_at", "created_at")
    )
    effective_events = with_effective_time.filter(
        col("registered_from") <= timestamp_ntz_literal(as_of)
    )
    return replay_user_events(
        parse_user_events(effective_events), "registered_from"
    ).drop("created_by")


@settled
def user_status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's status periods (SCD Type 2), allowing re-registration."""
    requests = materialize(
        status_requests(read_table(spark, data_dir, "domain_events"))
    )
    previous = highest("struct(log_id, new_status)", frame="before")
    # A request changes the status if and only if it differs from the user's previous request.
    changes = with_running_aggregates_in_blocks(
        requests, ["log_id"], by=["user_id"], previous=previous
    ).filter("new_status != coalesce(previous.new_status, 'unregistered')")
    periods = with_running_aggregates(
        cache_in_scope(changes.drop("previous")),
        ["log_id"],
        by=["user_id"],
        period_no=total("1"),
        following=running_min("struct(log_id, changed_at)", frame="after"),
    )
    return periods.selectExpr(
        "user_id",
        "period_no",
        "new_status AS status",
        "log_id AS from_id",
        "changed_at AS from_time",
        "following.log_id AS to_id",
        "following.changed_at AS to_time",
    )


@settled
def registered_users_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count joined, departed and registered users per day, including days with no activity."""
    lifetimes = build_user_lifetimes(
        materialize(status_requests(read_table(spark, data_dir, "domain_events")))
    )
    transitions = lifetimes.selectExpr(
        "stack(2, to_date(joined_at), 1, 0, to_date(left_at), 0, 1) AS (day, joined, departed)"
    )
    daily_counts = (
        transitions.dropna()
        .groupBy("day")
        .agg(F.sum("joined").alias("joined"), F.sum("departed").alias("departed"))
    )
    # The unpartitioned window is safe: it has at most one row per day, regardless of user count.
    day_window = Window.orderBy("day")
    fill_until = coalesce(date_sub(lead("day").over(day_window), 1), "day")
    date_ranges = daily_counts.withColumns(
        {
            "registered": F.sum(expr("joined - departed")).over(day_window),
            "until": fill_until,
        }
    )
    gap_filled = date_ranges.withColumn(
        "age", expr("explode(sequence(0, datediff(until, day)))")
    )
    return gap_filled.selectExpr(
        "date_add(day, age) AS day",
        "IF(age = 0, joined, 0) AS joined",
        "IF(age = 0, departed, 0) AS departed",
        "registered",
    )


@settled
def unregistration_by_source(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the churn rate and churned users' median tenure in seconds, per sign-up source."""
    requests = materialize(
        status_requests(read_table(spark, data_dir, "domain_events"), "source")
    )
    lifetimes = build_user_lifetimes(requests, "source").filter("source IS NOT NULL")
    tenure_seconds = (
        seconds_between("joined_at", "left_at").cast("double").alias("stay")
    )
    tenures = materialize(lifetimes.select("user_id", "source", tenure_seconds))
    source_counts = tenures.groupBy("source").agg(
        count("*").alias("users"), count("stay").alias("unregistered")
    )
    medians = exact_median(tenures, "stay", by=["source"], tie_break="user_id")
    return source_counts.join(medians, "source", "left").selectExpr(
        "source",
        "users",
        "unregistered",
        "unregistered / users AS share",
        "median AS median_stay",
    )


def daily_views_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily viewers and views by the viewer's current status, defaulting to 'unknown'."""
    users = replay_user_events(
        parse_user_events(read_table(spark, data_dir, "domain_events"))
    )
    # Aggregate to one row per user and day before the join, so a hot key cannot skew it.
    counts = count_daily_views(read_table(spark, data_dir, "view_events"))
    return (
        counts.join(users.selectExpr("id AS user_id", "status"), "user_id", "left")
        .fillna({"status": "unknown"})
        .groupBy("day", "status")
        .agg(count("*").alias("users"), F.sum("count").alias("views"))
    )


def cohort_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each weekly cohort's active users and views in its sign-up week and later weeks."""
    registrations = parse_user_events(
        read_table(spark, data_dir, "domain_events").filter(IS_REGISTRATION)
    )
    user_cohorts = replay_user_events(registrations, "created_at").select(
        col("id").alias("user_id"), week_start("created_at").alias("cohort_week")
    )
    views = with_day(read_table(spark, data_dir, "view_events"))
    weekly_counts = views.groupBy(
        "user_id", week_start(utc_date("event_time")).alias("week")
    ).count()
    activity = (
        weekly_counts.join(user_cohorts, "user_id")
        .filter("week >= cohort_week")
        .groupBy("cohort_week", expr("int(datediff(week, cohort_week) / 7) AS week_no"))
        .agg(count("*").alias("active_users"), F.sum("count").alias("views"))
    )
    cohort_sizes = user_cohorts.groupBy("cohort_week").agg(
        count("*").alias("cohort_users")
    )
    return activity.join(cohort_sizes, "cohort_week").select(
        "cohort_week", "week_no", "cohort_users", "active_users", "views"
    )
