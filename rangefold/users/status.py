"""User-status models.

A user's first registration creates them as 'registered', and any later unregistration makes them
'unregistered'. This is not last-write-wins: an unregistration never creates a user, and a second
registration is a key conflict. The rule only compares ids, so it needs no ordered replay, just a
few min/max values per user. These are partially aggregated before the shuffle, even for hot keys.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from rangefold.eventlog.events import (
    IS_REGISTRATION,
    IS_UNREGISTRATION,
    IS_USER_EVENT,
    with_user,
)
from rangefold.operators.merge import latest_by
from rangefold.operators.prefilter import prefilter
from rangefold.plans.model import Changes, Increment, Model
from rangefold.scratch import cache_in_scope
from rangefold.sources.store import Snapshot, Table, id_range_partition_expr
from rangefold.sources.tables import union_all

USERS = Table(
    "users",
    "id bigint, status string, as_of_id bigint",
    key=("id",),
    merge={"status": latest_by("as_of_id"), "as_of_id": F.max},
    folder=id_range_partition_expr("id"),
)
# Each finding is only an id and a few short strings, so this many are safe to broadcast.
MAX_BROADCAST_FINDINGS = 1_000_000

_REGISTRATION_ID = f"IF({IS_REGISTRATION}, id, NULL)"


def parse_user_events(events: DataFrame, *fields: str) -> DataFrame:
    """Filter to registrations and unregistrations, and parse their user and payload `fields`."""
    return with_user(events.filter(IS_USER_EVENT), *fields)


def user_keys(events: DataFrame, *fields: str) -> DataFrame:
    """Prune user events to the columns that determine status, to cache and shuffle less data."""
    return parse_user_events(events, *fields).select(
        "id", "event_type", "user_id", "bad_user", *fields
    )


def join_raw_events(findings: DataFrame, events: DataFrame, at_most: int) -> DataFrame:
    """Join `findings`, which has up to `at_most` rows, back to the raw user events on `id`.

    To avoid shuffling the payloads of unmatched events, either the findings are broadcast or the
    events are prefiltered by the findings' ids before the join.
    """
    events = events.filter(IS_USER_EVENT)
    if at_most <= MAX_BROADCAST_FINDINGS:
        return events.join(broadcast(findings), "id")
    findings = cache_in_scope(findings)
    return prefilter(events, findings.select("id"), findings.count()).join(
        findings, "id"
    )


def aggregate_lifecycle_ids(parsed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the ids of each user's first and last registration and last unregistration."""
    return (
        parsed.filter("user_id IS NOT NULL")
        .groupBy("user_id")
        .agg(
            expr(f"min({_REGISTRATION_ID}) AS first_in"),
            expr(f"max({_REGISTRATION_ID}) AS last_in"),
            expr(f"max(IF({IS_UNREGISTRATION}, id, NULL)) AS last_out"),
            *extra_aggs,
        )
    )


def find_rejected_events(
    parsed: DataFrame, creating_ids: DataFrame | None
) -> DataFrame:
    """Return the `id` and rejection `reason` of each user event that cannot be applied.

    A registration whose `id` is not in `creating_ids` is a duplicate; None allows duplicates.
    Joining on the event id rather than the user id avoids skew from hot keys.
    """
    if creating_ids is None:
        flagged = parsed.withColumn("allowed", lit(True))
    else:
        flagged = parsed.join(
            creating_ids.withColumn("allowed", lit(True)), "id", "left"
        )
    reason_expr = f"""
        CASE WHEN bad_user THEN 'bad_user'
             WHEN {IS_REGISTRATION} AND user_id IS NULL THEN 'no_user'
             WHEN {IS_REGISTRATION} AND allowed IS NULL THEN 'duplicate_user'
        END"""
    return flagged.selectExpr("id", f"{reason_expr} AS reason").filter(
        "reason IS NOT NULL"
    )


def _build_quarantine_rows(
    increment: Increment, parsed: DataFrame, creating_ids: DataFrame | None
) -> DataFrame:
    return join_raw_events(
        find_rejected_events(parsed, creating_ids),
        increment.rows,
        increment.extent.rows,
    )


@dataclass(frozen=True)
class UserStatus(Model):
    """Each user's current status. With `may_return`, re-registering reactivates a user."""

    may_return: bool = False
    table = USERS
    needs_id_order = True

    def changes(self, increment: Increment) -> Changes:
        parsed = increment.parsed(user_keys)
        # The only prior state needed is whether a user exists, so only the ids are read.
        existing_users = increment.prior(USERS, parsed.selectExpr("user_id AS id"))
        combined = union_all(
            [parsed, existing_users.selectExpr("id AS user_id", "true AS stored")]
        )
        users = cache_in_scope(
            aggregate_lifecycle_ids(combined, expr("count(stored) > 0 AS stored"))
        )

        registration_id_expr = (
            "last_in" if self.may_return else "IF(stored, NULL, first_in)"
        )
        status_expr = f"""
            CASE WHEN last_out > {registration_id_expr} THEN 'unregistered'
                 WHEN {registration_id_expr} IS NOT NULL THEN 'registered'
                 WHEN last_out IS NOT NULL AND stored THEN 'unregistered'
            END"""
        upserts = users.selectExpr(
            "user_id AS id",
            f"{status_expr} AS status",
            "greatest(last_in, last_out) AS as_of_id",
        ).filter("status IS NOT NULL")
        creating_ids = (
            None
            if self.may_return
            else users.selectExpr(f"{registration_id_expr} AS id")
        )
        return Changes(
            added={USERS: upserts},
            rejected=_build_quarantine_rows(increment, parsed, creating_ids),
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        return snapshot.read(USERS).select("id", "status")


@dataclass(frozen=True)
class UserStatusAnyOrder(Model):
    """Computes the same status as an ordered replay from events that may arrive out of order.

    Only a min and a max id are stored per user, so a late-arriving event corrects the status and a
    refresh never reads the stored state. The trade-off is that duplicate registrations cannot be
    detected on arrival, so only invalid events are quarantined.
    """

    table = Table(
        "user_milestones",
        "user_id bigint, first_in bigint, last_out bigint",
        key=("user_id",),
        merge={"first_in": F.min, "last_out": F.max},
    )
    reads_stored = False

    def changes(self, increment: Increment) -> Changes:
        parsed = increment.parsed(user_keys)
        return Changes(
            added={self.table: aggregate_lifecycle_ids(parsed).drop("last_in")},
            rejected=_build_quarantine_rows(increment, parsed, creating_ids=None),
        )

    def read(self, snapshot: Snapshot) -> DataFrame:
        return derive_final_status(snapshot.read(self.table))


def derive_final_status(lifecycle_ids: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each user's `id`, `status` and `created_by` event, as if replayed from empty state."""
    return lifecycle_ids.filter("first_in IS NOT NULL").selectExpr(
        "user_id AS id",
        "IF(last_out > first_in, 'unregistered', 'registered') AS status",
        "first_in AS created_by",
        *extra_cols,
    )


def replay_user_events(parsed: DataFrame, *extra_cols: str) -> DataFrame:
    """Derive each user's final status from events, with their first registration's `extra_cols`."""
    extra_aggs = [
        expr(f"min_by({name}, {_REGISTRATION_ID}) AS {name}") for name in extra_cols
    ]
    return derive_final_status(
        aggregate_lifecycle_ids(parsed, *extra_aggs), *extra_cols
    )
