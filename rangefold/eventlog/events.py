"""User event types and user id extraction from event payloads."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rangefold.functions.payload import parse_int32, with_json_fields

REGISTERED = "UserRegistered"
UNREGISTERED = "UserUnregistered"

# SQL predicates. Event type matching is case- and whitespace-sensitive.
IS_REGISTRATION = f"event_type = '{REGISTERED}'"
IS_UNREGISTRATION = f"event_type = '{UNREGISTERED}'"
IS_USER_EVENT = f"event_type IN ('{REGISTERED}', '{UNREGISTERED}')"

PUBLISH_ORDER = ("txn_id", "step")


def with_user(events: DataFrame, *fields: str) -> DataFrame:
    """Extract `user_id` and any additional `fields` as columns, parsing the payload once.

    `user_id` is parsed as a 32-bit integer, so 7, "7" and " +007 " identify the same user.
    `bad_user` distinguishes an invalid id, such as 7.5, from a missing one.
    Parsing is skipped if an earlier call already added all of these columns.
    """
    if {"user_id", "bad_user", *fields} <= set(events.columns):
        return events
    parsed = with_json_fields(
        events, "data", _user="user_id", **{name: name for name in fields}
    )
    return parsed.withColumn("user_id", parse_int32("_user").cast("bigint")).selectExpr(
        "* EXCEPT (_user)", "_user IS NOT NULL AND user_id IS NULL AS bad_user"
    )
