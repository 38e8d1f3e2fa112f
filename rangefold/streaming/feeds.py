"""Streaming pipelines for the models.

Each function replays a stored table as micro-batches through a query triggered every `interval`,
restarts the query from its checkpoint for every batch, and returns the stored output. To run the
same sinks continuously, pass them to `rangefold.streaming.runner.start`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime, timedelta, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod

from rangefold.eventlog.events import IS_USER_EVENT, PUBLISH_ORDER
from rangefold.eventlog.ingest import DELIVERY_COUNTS, EventIngest
from rangefold.eventlog.tally import EventTally
from rangefold.plans.history import prepend_literal_columns
from rangefold.plans.job import make_temp_job
from rangefold.plans.model import Model
from rangefold.plans.ranges import DEFAULT_RUN_COUNT
from rangefold.registrations.models import ExactRegistrations, Registrations
from rangefold.scratch import new_scratch_path
from rangefold.sources.log import Log, event_log, view_log
from rangefold.sources.stored_log import create_working_copy
from rangefold.sources.tables import SCHEMAS, read_table, union_all
from rangefold.streaming.board import (
    LeaderboardSink,
    LiveLeaderboardSink,
    running_totals,
)
from rangefold.streaming.replay import StreamReplay
from rangefold.streaming.runner import REFRESH_INTERVAL, run_one_batch
from rangefold.streaming.shared import EventFanOutSink
from rangefold.users.changes import StatusChanges
from rangefold.users.status import UserStatus, UserStatusAnyOrder
from rangefold.views.counts import REPORT_TIME, ViewCounts

PRE_MIDNIGHT_ARRIVALS = tuple(
    datetime(2025, month, day, 23, 59, tzinfo=timezone.utc)
    for month, day in ((3, 24), (3, 25), (4, 6), (4, 13))
)


def _run_streaming_job(
    log: Log, model: Model, batches: int, interval: str
) -> DataFrame:
    job = make_temp_job(log, model).create()
    StreamReplay.in_id_order(log, batches).feed([job], interval=interval)
    return job.read()


def streaming_view_counts(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_RUN_COUNT,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Count daily views per user from a stream, without dropping late data."""
    return _run_streaming_job(
        view_log(spark, data_dir), ViewCounts(), batches, interval
    )


def streaming_registrations(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_RUN_COUNT,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Count registering users per minute and source by summing per-batch distinct counts."""
    return _run_streaming_job(
        event_log(spark, data_dir), Registrations(), batches, interval
    )


def streaming_registrations_exact(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_RUN_COUNT,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Count registering users per minute and source, deduplicating across batches."""
    return _run_streaming_job(
        event_log(spark, data_dir), ExactRegistrations(), batches, interval
    )


def streaming_user_status(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_RUN_COUNT,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Compute each user's status from a stream whose batches arrive in id order."""
    return _run_streaming_job(
        event_log(spark, data_dir), UserStatus(), batches, interval
    )


def streaming_status_changes(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_RUN_COUNT,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Build the status change feed from a stream, emitting each change exactly once."""
    return _run_streaming_job(
        event_log(spark, data_dir), StatusChanges(), batches, interval
    )


def streaming_status_any_order(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_RUN_COUNT,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Compute each user's status from an out-of-order stream, batched round-robin by id."""
    log = event_log(spark, data_dir)
    job = make_temp_job(log, UserStatusAnyOrder()).create()
    replay = StreamReplay(log.read(), log.schema, pmod("id", lit(batches)) + 1, batches)
    replay.feed([job], interval=interval)
    return job.read()


def streaming_top_users(
    spark: SparkSession,
    data_dir: str,
    as_of: datetime = REPORT_TIME,
    batches: int = DEFAULT_RUN_COUNT,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Stream all views and return the three most active users on the UTC day of `as_of`."""
    replay = StreamReplay.in_id_order(view_log(spark, data_dir), batches)
    sink = LeaderboardSink(spark, new_scratch_path(spark, "board"))
    replay.feed([sink], running_totals(replay.stream, as_of), interval)
    return sink.read()


def streaming_board_rollover(
    spark: SparkSession,
    data_dir: str,
    arrival_times: Sequence[datetime] = PRE_MIDNIGHT_ARRIVALS,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Return live leaderboard snapshots taken at each batch's arrival and one minute later."""
    log, now, snapshots = view_log(spark, data_dir), arrival_times[0], []
    replay = StreamReplay.in_id_order(log, len(arrival_times))
    sink = LiveLeaderboardSink(
        new_scratch_path(spark, "live-board"), log, clock=lambda: now
    )
    for batch_no, now in enumerate(arrival_times, 1):
        if replay.deliver(batch_no):
            run_one_batch(replay.stream, [sink], interval)
        else:
            sink.refresh()
        snapshots.append(sink.read())
        now += timedelta(minutes=1)
        sink.refresh()
        snapshots.append(sink.read())
    return union_all(
        prepend_literal_columns(df, refresh_no=refresh_no)
        for refresh_no, df in enumerate(snapshots, 1)
    )


def streaming_event_ingest(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_RUN_COUNT,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Stream incoming event envelopes into a copy of the log and return the appended events."""
    log = create_working_copy(event_log(spark, data_dir))
    previous_last_id = log.last_id()
    envelopes_df = read_table(spark, data_dir, "incoming_events")
    batch_no = pmod(F.hash(*PUBLISH_ORDER), lit(batches)) + 1
    replay = StreamReplay(envelopes_df, SCHEMAS["incoming_events"], batch_no, batches)
    replay.feed([EventIngest(log)], interval=interval)
    appended_df = (
        log.store.latest()
        .read(DELIVERY_COUNTS)
        .join(log.read(after=previous_last_id), "event_id")
    )
    return appended_df.select(
        "event_id", "deliveries", "id", "event_type", "created_at"
    )


def streaming_shared_log(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_RUN_COUNT,
    interval: str = REFRESH_INTERVAL,
) -> DataFrame:
    """Fan out one event stream to several models and return their totals with the event count."""
    log = event_log(spark, data_dir)
    models = (EventTally(), Registrations(), UserStatus())
    jobs = [make_temp_job(log, model).create() for model in models]
    StreamReplay.in_id_order(log, batches).feed(
        [EventFanOutSink(jobs)], interval=interval
    )
    return union_all(job.read() for job in jobs).selectExpr(
        "zeroifnull(sum(events)) AS log_total",
        "zeroifnull(sum(total)) AS registrations_total",
        "count_if(status = 'registered') AS registered",
        "count_if(status = 'unregistered') AS unregistered",
        f"zeroifnull(sum(events) FILTER (WHERE NOT {IS_USER_EVENT})) AS unexpected",
    )
