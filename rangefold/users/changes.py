"""Change feed of the events that change a user's status."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import min_by

from rangefold.eventlog.events import IS_REGISTRATION
from rangefold.operators.joins import salted_join
from rangefold.plans.model import Changes, Increment, Model
from rangefold.scratch import cache_in_scope
from rangefold.sources.store import Table
from rangefold.users.status import parse_user_events


def status_requests(events: DataFrame, *fields: str) -> DataFrame:
    """Map valid user events to status requests: `log_id`, `user_id`, `new_status`, `changed_at`."""
    return (
        parse_user_events(events, *fields)
        .filter("user_id IS NOT NULL")
        .selectExpr(
            "id AS log_id",
            "user_id",
            f"IF({IS_REGISTRATION}, 'registered', 'unregistered') AS new_status",
            "created_at AS changed_at",
            *fields,
        )
    )


def build_user_lifetimes(requests: DataFrame, *extra_cols: str) -> DataFrame:
    """Return one row per created user, with the log id and time they `joined` and `left`.

    A user leaves at the first unregistration after their first registration. `extra_cols` are
    taken from that registration. `requests` is read several times, so materialize or cache it.
    """

    def get_first_per_user(df: DataFrame, prefix: str, *columns: str) -> DataFrame:
        return df.groupBy("user_id").agg(
            F.min("log_id").alias(f"{prefix}_by"),
            min_by("changed_at", "log_id").alias(f"{prefix}_at"),
            *(min_by(column, "log_id").alias(column) for column in columns),
        )

    first_registrations = get_first_per_user(
        requests.filter("new_status = 'registered'"), "joined", *extra_cols
    )
    unregistrations = requests.filter("new_status = 'unregistered'")
    matched = salted_join(
        unregistrations,
        first_registrations.select("user_id", "joined_by"),
        ["user_id"],
        ["log_id"],
    )
    return first_registrations.join(
        get_first_per_user(matched.filter("log_id > joined_by"), "left"),
        "user_id",
        "left",
    )


@dataclass(frozen=True)
class StatusChanges(Model):
    """An append-only change feed with one row per event that changed a status.

    The feed also serves as the model's state: a user's existing rows (at most two) are replayed
    before the new events.
    """

    table = Table(
        "status_changes",
        "log_id bigint, user_id bigint, old_status string, new_status string, "
        "changed_at timestamp_ntz",
        key=("log_id",),
    )
    needs_id_order = True

    def changes(self, increment: Increment) -> Changes:
        requests = increment.parsed(status_requests)
        prior_changes = cache_in_scope(
            increment.prior(self.table, requests.select("user_id"))
        )
        lifetimes = build_user_lifetimes(
            requests.unionByName(prior_changes.drop("old_status"))
        )
        feed = lifetimes.selectExpr(
            "user_id",
            """stack(2, joined_by, NULL, 'registered', joined_at,
                        left_by, 'registered', 'unregistered', left_at)
               AS (log_id, old_status, new_status, changed_at)""",
        )
        cursor = increment.stored.progress["cursor"]
        is_new = "log_id IS NOT NULL" if cursor is None else f"log_id > {cursor}"
        return Changes(added={self.table: feed.filter(is_new)})
