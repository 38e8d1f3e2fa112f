"""The registration models: distinct registering users per time bucket and source."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    struct,
    to_date,
    when,
)

from rangefold.eventlog.events import IS_REGISTRATION, with_user
from rangefold.functions.buckets import ntz_bucket
from rangefold.functions.sketches import distinct_sketch
from rangefold.plans.model import Changes, Increment, Model, counter_table
from rangefold.scratch import materialize
from rangefold.sources.store import Snapshot, Table
from rangefold.sources.tables import union_all

BUCKET_COLUMNS = {"minute": "minute", "hour": "hour_start", "day": "day_start"}
REJECTION_REASON = (
    "CASE WHEN bad_user THEN 'bad_user' WHEN source IS NULL THEN 'no_source' END"
)


def with_rejection_reason(events_df: DataFrame) -> DataFrame:
    """Return registrations with `user_id`, `source` and a rejection `reason` (null if valid)."""
    return with_user(events_df.filter(IS_REGISTRATION), "source").withColumn(
        "reason", expr(REJECTION_REASON)
    )


def accepted(events_df: DataFrame) -> DataFrame:
    """Return valid registrations. Those without a user are valid but do not add to user counts."""
    return with_rejection_reason(events_df).filter("reason IS NULL")


def bucket(grain: str) -> Column:
    return ntz_bucket("created_at", grain).alias(BUCKET_COLUMNS[grain])


def count_distinct_users(
    registrations_df: DataFrame, *group_columns: str | Column
) -> DataFrame:
    """Count distinct users as `total`, grouped by `group_columns` and source.

    Spark includes the user id in the first shuffle key, so a hot source and minute causes no skew.
    """
    return registrations_df.groupBy(*group_columns, "source").agg(
        count_distinct("user_id").alias("total")
    )


def build_totals_table(grain: str) -> Table:
    key = {BUCKET_COLUMNS[grain]: "timestamp_ntz", "source": "string"}
    return counter_table("registrations", key, counters={"total": "bigint"})


REGISTRATIONS = build_totals_table("minute")
COUNTED_USERS = Table(
    "counted_users",
    "minute timestamp_ntz, source string, user_id bigint",
    key=("minute", "source", "user_id"),
)


def _split(increment: Increment) -> tuple[DataFrame, DataFrame]:
    """Parse once and return (valid, rejected) registrations. Only rejected rows keep all columns."""

    def parse(events_df: DataFrame) -> DataFrame:
        rejected_record = when(
            isnotnull("reason"), struct(*events_df.columns, "reason")
        )
        registrations_df = with_rejection_reason(events_df).withColumn(
            "refused", rejected_record
        )
        return registrations_df.select("created_at", "source", "user_id", "refused")

    parsed_df = increment.parsed(parse)
    return parsed_df.filter("refused IS NULL"), parsed_df.filter(
        "refused IS NOT NULL"
    ).select("refused.*")


@dataclass(frozen=True)
class Registrations(Model):
    """Sums per-range distinct counts. Stateless, so users are deduplicated only within a range."""

    grain: str = "minute"
    reads_stored = False

    @property
    def table(self) -> Table:
        return build_totals_table(self.grain)

    def changes(self, increment: Increment) -> Changes:
        valid_df, rejected_df = _split(increment)
        return Changes(
            added={self.table: count_distinct_users(valid_df, bucket(self.grain))},
            rejected=rejected_df,
        )


@dataclass(frozen=True)
class ExactRegistrations(Model):
    """Counts each user once per minute and source, deduplicating across runs with a state table."""

    table = REGISTRATIONS

    def changes(self, increment: Increment) -> Changes:
        valid_df, rejected_df = _split(increment)
        incoming_df = valid_df.select(bucket("minute"), "source", "user_id")
        # The state table is sorted by minute, so data before the range's earliest event is skipped.
        min_minute = incoming_df.select(F.min("minute")).scalar()
        existing_df = increment.prior(COUNTED_USERS, incoming_df).filter(
            col("minute") >= min_minute
        )
        combined_df = union_all(
            [incoming_df, existing_df.withColumn("known", lit(True))]
        )
        users_df = combined_df.groupBy(*COUNTED_USERS.key).agg(
            F.max("known").alias("known")
        )
        new_users_df = materialize(users_df.filter("known IS NULL").drop("known"))
        totals_df = new_users_df.groupBy(*self.table.key).agg(
            count("user_id").alias("total")
        )
        return Changes(
            added={self.table: totals_df, COUNTED_USERS: new_users_df.dropna()},
            rejected=rejected_df,
        )


@dataclass(frozen=True)
class SketchedRegistrations(Model):
    """Estimates distinct users per day and source with a bounded-size HyperLogLog sketch."""

    table = Table(
        "registration_sketches",
        "day date, source string, events bigint, users binary",
        key=("day", "source"),
        merge={"events": F.sum, "users": hll_union_agg},
    )
    reads_stored = False

    def changes(self, increment: Increment) -> Changes:
        valid_df, rejected_df = _split(increment)
        sketches_df = valid_df.groupBy(
            to_date("created_at").alias("day"), "source"
        ).agg(count("*").alias("events"), distinct_sketch("user_id").alias("users"))
        return Changes(added={self.table: sketches_df}, rejected=rejected_df)

    def read(self, snapshot: Snapshot) -> DataFrame:
        estimate = hll_sketch_estimate("users").alias("approx_users")
        return snapshot.read(self.table).select("day", "source", "events", estimate)
