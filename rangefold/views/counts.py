"""The view-count model: views per UTC day and user."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, col, desc, lit

from rangefold.functions.buckets import instant, utc_bucket
from rangefold.operators.constraints import any_null
from rangefold.operators.ranking import top
from rangefold.plans.model import Changes, Increment, Model, counter_table

# Default as-of time for the built-in reports.
REPORT_TIME = datetime(2025, 4, 13, 18, tzinfo=timezone.utc)
TOP_USERS = 3

VIEW_COUNTS = counter_table(
    "view_counts",
    key={"day": "timestamp", "user_id": "bigint"},
    counters={"count": "bigint"},
)
_REQUIRED_COLUMNS = ("event_time", "user_id")


def with_day(views: DataFrame) -> DataFrame:
    """Drop views with a null time or user, and add `day`, the time truncated to UTC midnight."""
    return views.filter(~any_null(_REQUIRED_COLUMNS)).withColumn(
        "day", utc_bucket("event_time", "day")
    )


def count_daily_views(views: DataFrame) -> DataFrame:
    """Count views per `day` and `user_id`. Partial aggregation avoids skew from hot keys."""
    return with_day(views).groupBy("day", "user_id").count()


@dataclass(frozen=True)
class ViewCounts(Model):
    """Accumulates each range's counts. Late views count toward their event day, with no cutoff."""

    table = VIEW_COUNTS
    reads_stored = False

    def changes(self, increment: Increment) -> Changes:
        null_key_rows = increment.rows.filter(any_null(_REQUIRED_COLUMNS))
        return Changes(
            added={self.table: count_daily_views(increment.rows)},
            rejected=null_key_rows.withColumn("reason", lit("null_key")),
        )


def model_size(counts: DataFrame) -> DataFrame:
    """Return one row with the number of keys (`model_rows`) and total count (`model_total`)."""
    return counts.selectExpr(
        "count(*) AS model_rows", "coalesce(sum(count), 0) AS model_total"
    )


def get_top_users(totals: DataFrame, k: int = TOP_USERS) -> DataFrame:
    """Return the `k` users with the highest `total`, breaking ties by lowest `user_id`."""
    return top(totals, k, [desc("total"), asc("user_id")])


def get_top_users_today(
    counts: DataFrame, as_of: datetime | None = None, k: int = TOP_USERS
) -> DataFrame:
    """Return the most active users on the UTC day of `as_of` (default: the current time)."""
    today_counts = counts.filter(col("day") == utc_bucket(instant(as_of), "day"))
    return get_top_users(
        today_counts.groupBy("user_id").agg(F.sum("count").alias("total")), k
    )
