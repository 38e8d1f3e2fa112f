"""A streaming leaderboard of the day's most active users."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime, timezone
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count
from pyspark.sql.streaming import StreamingQuery

from rangefold.functions.buckets import instant, utc_bucket
from rangefold.plans.job import Job
from rangefold.sources.log import Log
from rangefold.sources.store import Store, Table
from rangefold.streaming import runner
from rangefold.streaming.position import StreamPosition
from rangefold.views.counts import (
    TOP_USERS,
    ViewCounts,
    get_top_users,
    get_top_users_today,
    with_day,
)

LEADERBOARD = Table("board", "place int, user_id bigint, total bigint", key=("place",))
DAILY_LEADERBOARD = Table(
    "board", f"day timestamp, {LEADERBOARD.schema}", key=("place",)
)


def running_totals(views: DataFrame, as_of: datetime) -> DataFrame:
    """Count views per user on the UTC day of `as_of`, as a stateful streaming aggregation."""
    day_views_df = with_day(views).filter(
        col("day") == utc_bucket(instant(as_of), "day")
    )
    return day_views_df.groupBy("user_id").agg(count("*").alias("total"))


class LeaderboardSink:
    """A sink for `running_totals` that overwrites a fixed day's leaderboard on each micro-batch.

    Totals only increase, so the new top k come from the previous top k and the updated users.
    The cost of a batch therefore depends only on the number of users it updates.
    """

    def __init__(self, spark: SparkSession, path: str, k: int = TOP_USERS):
        self.store = Store(spark, path)
        self.checkpoint = f"{path}/stream"
        self.k = k

    def read(self) -> DataFrame:
        return self.store.latest().read(LEADERBOARD)

    def take_batch(self, batch_df: DataFrame, position: StreamPosition) -> None:
        snapshot = self.store.latest()
        if position.is_applied(snapshot.progress):
            # Force evaluation: Spark only updates the state store when the batch is computed.
            batch_df.write.format("noop").mode("append").save()
            return
        candidates_df = batch_df.unionByName(snapshot.read(LEADERBOARD).drop("place"))
        leaderboard_df = get_top_users(
            candidates_df.groupBy("user_id").agg(F.max("total").alias("total")), self.k
        )
        snapshot.replacing(self.store.write_all({LEADERBOARD: leaderboard_df})).commit(
            **position.as_progress()
        )


def _now() -> datetime:
    return datetime.now(timezone.utc)


class LiveLeaderboardSink:
    """A sink for view events that maintains the current UTC day's leaderboard, based on `clock`.

    Counts are stored for every day, so the midnight rollover needs no reprocessing and
    future-dated views are already counted.
    """

    def __init__(
        self,
        path: str,
        views: Log,
        clock: Callable[[], datetime] = _now,
        k: int = TOP_USERS,
    ):
        self._counts = Job(f"{path}/counts", views, ViewCounts()).create()
        self._store = Store(views.spark, f"{path}/board")
        self._clock = clock
        self._k = k
        self._refreshing = Lock()
        self.checkpoint = self._counts.checkpoint

    def read(self) -> DataFrame:
        """Return the latest leaderboard snapshot. Later refreshes do not affect the result."""
        return self._store.latest().read(DAILY_LEADERBOARD)

    def refresh(self) -> None:
        """Overwrite the stored leaderboard with today's, even if it is empty."""
        with self._refreshing:
            now = self._clock()
            leaderboard_df = get_top_users_today(self._counts.read(), now, self._k)
            self._store.load(
                DAILY_LEADERBOARD,
                leaderboard_df.withColumn("day", utc_bucket(instant(now), "day")),
            )

    def take_batch(self, batch_df: DataFrame, position: StreamPosition) -> None:
        self._counts.take_batch(batch_df, position)
        self.refresh()

    def start(
        self, stream: DataFrame, interval: str = runner.REFRESH_INTERVAL
    ) -> list[StreamingQuery]:
        """Start the query along with a refresh timer, since an idle stream triggers no batches."""
        timer = runner.repeat(stream.sparkSession, self.refresh, interval)
        return [runner.start(stream, [self], interval), timer]
