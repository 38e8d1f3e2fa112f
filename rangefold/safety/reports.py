"""Refresh schedule reports: safe ranges, backlog, and data loss caused by an unsafe cursor."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    struct,
    to_date,
    try_divide,
    when,
)

from rangefold.functions.buckets import seconds_between
from rangefold.operators.asof import asof_join_forward
from rangefold.operators.ordered import highest, with_running_aggregates, total
from rangefold.registrations.models import accepted, bucket, count_distinct_users
from rangefold.safety.ticks import (
    aggregate_as_of_ticks,
    get_range_ends,
    compute_safe_watermarks,
)
from rangefold.scratch import materialize, settled
from rangefold.sources.tables import read_table, union_all


def _read_schedule_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    table_names = ("refresh_ticks", "log_writes", "domain_events")
    return [read_table(spark, data_dir, name) for name in table_names]


@settled
def safe_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the id range each tick can process without skipping an id that may still commit."""
    ticks, writes, events = _read_schedule_tables(spark, data_dir)
    ranges = aggregate_as_of_ticks(
        ticks,
        compute_safe_watermarks(writes, events),
        after_id=highest("safe_id", frame="before"),
        safe_id=highest("safe_id"),
        done=highest("safe_count", frame="before"),
        safe=highest("safe_count"),
    )
    return ranges.selectExpr(
        "tick_id",
        "after_id",
        "safe_id",
        "zeroifnull(safe) - zeroifnull(done) AS events",
    )


@settled
def scheduled_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the schedule's registration totals and the number of ranges contributing to each."""
    ticks, writes, events = _read_schedule_tables(spark, data_dir)
    registrations = accepted(events).select("id", bucket("minute"), "source", "user_id")
    with_range_end = asof_join_forward(
        registrations, get_range_ends(ticks, writes), on="id"
    )
    return (
        count_distinct_users(
            with_range_end.filter("mark IS NOT NULL"), "mark.id", "minute"
        )
        .groupBy("minute", "source")
        .agg(F.sum("total").alias("total"), count("*").alias("ranges"))
    )


@settled
def backlog_by_tick(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count visible, processed and backlogged events, and in-flight writes, at each tick."""
    ticks, writes, events = _read_schedule_tables(spark, data_dir)
    committed = materialize(
        writes.select("id", "ended_at").dropna().join(events, "id", "left_semi")
    )
    # A write whose end timestamp is not after its start timestamp never counts as in flight.
    valid_intervals = writes.filter("ended_at IS NULL OR ended_at > taken_at")
    update_dfs = [
        compute_safe_watermarks(writes, committed),
        committed.selectExpr("ended_at AS at", "1 AS shown"),
        valid_intervals.selectExpr(
            "stack(2, taken_at, 1, ended_at, -1) AS (at, opened)"
        ).dropna(),
    ]
    counts = aggregate_as_of_ticks(
        ticks,
        union_all(update_dfs),
        visible=total("shown"),
        processed=highest("safe_count"),
        in_flight=total("opened"),
    )
    return counts.fillna({"processed": 0}).selectExpr(
        "tick_id", "visible", "processed", "visible - processed AS backlog", "in_flight"
    )


@settled
def unsafe_cursor_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events a reader would permanently skip by advancing to the highest visible id."""
    ticks, writes, events = _read_schedule_tables(spark, data_dir)
    ended_writes = writes.select("id", "writer", "ended_at").dropna(subset=["ended_at"])
    committed = materialize(events.select("id", "event_type").join(ended_writes, "id"))
    cursors = aggregate_as_of_ticks(
        ticks, committed.selectExpr("ended_at AS at", "id"), id=highest("id")
    )
    first_tick = F.min(struct("fired_at", "tick_id")).alias("tick")
    cursor_advances = cursors.dropna().groupBy("id").agg(first_tick)
    # The cursor never decreases, so only the first tick that passes an id needs checking.
    with_cursor = asof_join_forward(
        committed, cursor_advances, on="id", inclusive=False
    )
    return with_cursor.filter("mark.tick.fired_at < ended_at").selectExpr(
        "id", "event_type", "writer", "mark.tick.tick_id", "mark.id AS cursor_id"
    )


@settled
def refresh_latency(
    spark: SparkSession, data_dir: str, target_seconds: float = 120
) -> DataFrame:
    """Summarize, per commit date, the latency until the first tick that can process each event.

    An event is `late` if its latency exceeds the target, and `unprocessed` if no tick reached it.
    """
    ticks, writes, events = _read_schedule_tables(spark, data_dir)
    committed = writes.select("id", "ended_at").dropna().join(events, "id", "left_semi")
    latencies = asof_join_forward(
        committed, get_range_ends(ticks, writes), on="id"
    ).select(
        to_date("ended_at").alias("day"),
        seconds_between("ended_at", "mark.fired_at").alias("wait"),
    )
    return latencies.groupBy("day").agg(
        count("*").alias("events"),
        count_if(isnull("wait")).alias("unprocessed"),
        count_if(col("wait") > target_seconds).alias("late"),
        try_divide(F.sum("wait").cast("double"), count("wait")).alias("mean_wait"),
        F.max("wait").cast("double").alias("max_wait"),
    )


@settled
def writer_stalls(
    spark: SparkSession, data_dir: str, stall_seconds: float = 60
) -> DataFrame:
    """Report how long each writer blocked all jobs by owning the open write with the lowest id.

    Blocking for at least `stall_seconds` counts as a stall. Writes still open add no duration.
    """
    writes = read_table(spark, data_dir, "log_writes").drop("txn_id", "outcome")
    cumulative = with_running_aggregates(
        writes,
        ["id"],
        lower_ended=highest("ended_at", frame="before"),
        open_so_far=total("int(ended_at IS NULL)"),
    )
    with_blocking_start = cumulative.withColumn(
        "since", greatest("taken_at", "lower_ended")
    )
    was_blocking = expr("open_so_far = 0 AND ended_at > since")
    blocking_seconds = when(
        was_blocking, seconds_between("since", "ended_at")
    ).otherwise(0)
    return with_blocking_start.groupBy("writer").agg(
        count("*").alias("writes"),
        count_if(isnull("ended_at")).alias("still_open"),
        count_if(blocking_seconds >= stall_seconds).alias("stalls"),
        F.sum(blocking_seconds).cast("double").alias("held_seconds"),
        F.max(blocking_seconds).cast("double").alias("longest_hold"),
    )


@settled
def sequence_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps in the event id sequence and count each gap's rolled-back, open and unexplained ids."""
    _, writes, events = _read_schedule_tables(spark, data_dir)
    uncommitted = writes.filter("outcome IN ('rolled_back', 'open')").select(
        "id", "outcome"
    )
    # A null outcome marks a stored event. Tag each row with the id of the previous stored event.
    with_previous_id = with_running_aggregates(
        union_all([events.select("id"), uncommitted]),
        ["id", "outcome"],
        stored_id=highest("IF(outcome IS NULL, id, NULL)", frame="before"),
    )
    gaps = (
        with_previous_id.filter("stored_id < id - int(outcome IS NULL)")
        .groupBy(expr("stored_id + 1 AS gap_first"))
        .agg(
            expr("max(IF(outcome IS NULL, id - 1, NULL)) AS gap_last"),
            expr("count_if(outcome = 'rolled_back') AS rolled_back"),
            expr("count_if(outcome = 'open') AS still_open"),
        )
    )
    return gaps.dropna().selectExpr(
        "gap_first",
        "gap_last",
        "gap_last - gap_first + 1 AS missing",
        "rolled_back",
        "still_open",
        "missing - rolled_back - still_open AS unexplained",
    )
