"""A built-in reducer that also serves as a template for custom reducers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, struct, when

from rangefold.eventlog.events import REGISTERED, UNREGISTERED
from rangefold.operators.fold import Phases, Reducer


def _apply_event(state: Column, event: Column) -> Column:
    event_type = event["event_type"]
    old_status = state["status"]
    new_status = when(event_type == REGISTERED, "registered").when(
        (event_type == UNREGISTERED) & old_status.isNotNull(), "unregistered"
    )
    changed_state = struct(
        new_status.alias("status"),
        (state["changes"] + 1).alias("changes"),
        state["ignored"].alias("ignored"),
        event["event_id"].alias("last_change_event"),
    )
    ignored_state = state.withField("ignored", state["ignored"] + 1)
    return when(
        new_status.isNull() | new_status.eqNullSafe(old_status), ignored_state
    ).otherwise(changed_state)


def _merge_states(earlier: Column, later: Column) -> Column:
    return struct(
        later["status"],
        earlier["changes"] + later["changes"],
        earlier["ignored"] + later["ignored"],
        coalesce(later["last_change_event"], earlier["last_change_event"]),
    )


# Tracks each user's status, allowing re-registration, and counts status changes and ignored events.
STATUS_TALLY = Reducer(
    name="status_tally",
    state_schema="status string, changes bigint, ignored bigint, last_change_event string",
    initial={"status": None, "changes": 0, "ignored": 0, "last_change_event": None},
    step=_apply_event,
    phases=Phases("status", [None, "registered", "unregistered"], _merge_states),
)
