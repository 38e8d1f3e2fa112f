"""Data quality checks that find invalid rows before they fail a job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, lit

from rangefold.eventlog.events import IS_REGISTRATION, IS_USER_EVENT, PUBLISH_ORDER
from rangefold.eventlog.ingest import REQUIRED_EVENT_COLUMNS, normalise_event_ids
from rangefold.functions.buckets import utc_bucket
from rangefold.operators.constraints import (
    count_nulls,
    find_primary_key_violations,
    find_unique_key_collisions,
)
from rangefold.plans.history import prepend_literal_columns
from rangefold.plans.ranges import (
    DEFAULT_RUN_COUNT,
    equal_width_range_ends,
    range_number,
)
from rangefold.registrations.models import REJECTION_REASON
from rangefold.scratch import (
    cache_in_scope,
    new_scratch_path,
    materialize,
    working_scope,
)
from rangefold.sources.log import event_log
from rangefold.sources.store import Store, Table
from rangefold.sources.tables import SCHEMAS, read_table, union_all
from rangefold.users.status import (
    join_raw_events,
    aggregate_lifecycle_ids,
    find_rejected_events,
    user_keys,
)

REQUIRED_COLUMNS = {
    "incoming_events": (*REQUIRED_EVENT_COLUMNS, "stream"),
    "incoming_views": ("event_time", "user_id"),
    "view_events": ("event_time", "user_id"),
    "user_actions": ("kind", "user_id"),
}

# Unique constraints on the event log and its stream links: name -> (table, key columns).
UNIQUE_KEYS = {
    "event_id": ("domain_events", ("event_id",)),
    "stream_event": ("stream_links", ("stream", "event_id")),
    "stream_position": ("stream_links", ("stream", "position")),
}

FAILING_EVENTS = Table(
    "failing_events",
    f"job_name string, {SCHEMAS['domain_events']}, reason string",
    key=("job_name", "id"),
)


def not_null_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in every input column required by a log, stream link or model."""
    null_counts_df = union_all(
        prepend_literal_columns(
            count_nulls(read_table(spark, data_dir, name), columns), table_name=name
        )
        for name, columns in REQUIRED_COLUMNS.items()
    )
    return null_counts_df.withColumn("passes", col("null_rows") == 0)


def primary_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the null and duplicate keys that plain inserts would add to users and view counts."""
    registrations_df = read_table(spark, data_dir, "user_actions").filter(
        "kind = 'register'"
    )
    stored_users_df = read_table(spark, data_dir, "opening_users").select("id")
    user_keys_df = registrations_df.select("user_id").union(stored_users_df)

    day = utc_bucket("event_time", "day").alias("day")
    new_view_keys_df = (
        read_table(spark, data_dir, "view_events").select(day, "user_id").distinct()
    )
    stored_view_keys_df = read_table(spark, data_dir, "opening_view_counts").select(
        "day", "user_id"
    )
    view_keys_df = new_view_keys_df.union(stored_view_keys_df)

    return union_all(
        prepend_literal_columns(
            find_primary_key_violations(keys_df, keys_df.columns), target_name=name
        )
        for name, keys_df in {
            "view_counts": view_keys_df,
            "users": user_keys_df,
        }.items()
    )


def unique_key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming events that collide on a unique key with stored rows or with each other."""
    incoming_df = normalise_event_ids(read_table(spark, data_dir, "incoming_events"))
    keys_df = materialize(
        incoming_df.select(*PUBLISH_ORDER, "event_id", "stream", "position").distinct()
    )
    return union_all(
        prepend_literal_columns(
            find_unique_key_collisions(
                keys_df, read_table(spark, data_dir, table), columns, PUBLISH_ORDER
            ),
            key_name=name,
        )
        for name, (table, columns) in UNIQUE_KEYS.items()
    )


def failing_events(events_df: DataFrame) -> DataFrame:
    """Return events rejected by the registration or status job, with `job_name` and `reason`."""
    parsed_df = cache_in_scope(user_keys(events_df, "source"))
    reasons_by_job = {
        "registrations": parsed_df.filter(IS_REGISTRATION).selectExpr(
            "id", f"{REJECTION_REASON} AS reason"
        ),
        "user_status": find_rejected_events(
            parsed_df, aggregate_lifecycle_ids(parsed_df).selectExpr("first_in AS id")
        ),
    }
    rejected_df = union_all(
        prepend_literal_columns(df.dropna(), job_name=name)
        for name, df in reasons_by_job.items()
    )
    return join_raw_events(
        rejected_df, events_df, at_most=len(reasons_by_job) * parsed_df.count()
    )


def rejected_user_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store an unmodified copy of each event that would fail a job, and list its job and reason."""
    store = Store(spark, new_scratch_path(spark, "failing-events"))
    with working_scope():
        store.load(
            FAILING_EVENTS, failing_events(read_table(spark, data_dir, "domain_events"))
        )
    return (
        store.latest()
        .read(FAILING_EVENTS)
        .select("job_name", "id", "event_type", "reason")
    )


def unexpected_event_types(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Report, per run, every event type that the status job does not recognise."""
    log = event_log(spark, data_dir)
    return (
        log.read()
        .filter(f"NOT {IS_USER_EVENT}")
        .groupBy(
            range_number("id", equal_width_range_ends(log, runs)).alias("run_no"),
            "event_type",
        )
        .agg(count("*").alias("events"), F.min("id").alias("first_id"))
        .withColumn("notice", concat(lit("Unexpected event type: "), "event_type"))
    )
