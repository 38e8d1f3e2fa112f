"""DuckDB reference SQL for the data quality checks, used to test the Spark jobs."""

from rangefold.plans.sql import with_run_no
from rangefold.registrations.sql import VALIDATED_REGISTRATIONS
from rangefold.users.sql import REJECTED_EVENTS
from rangefold.views.sql import utc_trunc_sql

NULL_COUNTS = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name,
               count(*) - count({column}) AS null_rows, count(*) AS total_rows,
               null_rows = 0 AS passes
        FROM {table}"""
    for table, columns in {
        "incoming_events": "event_id event_type data created_at stream",
        "incoming_views": "event_time user_id",
        "view_events": "event_time user_id",
        "user_actions": "kind user_id",
    }.items()
    for column in columns.split()
)

PRIMARY_KEY_VIOLATIONS = f"""
    WITH candidates AS (
        SELECT 'view_counts' AS target_name, day, user_id FROM opening_view_counts
        UNION ALL SELECT DISTINCT 'view_counts', {utc_trunc_sql("day")}, user_id FROM view_events
        UNION ALL SELECT 'users', NULL, id FROM opening_users
        UNION ALL SELECT 'users', NULL, user_id FROM user_actions WHERE kind = 'register')
    SELECT target_name, day, user_id,
           CASE WHEN user_id IS NULL OR (day IS NULL AND target_name != 'users') THEN 'null_key'
                WHEN count(*) > 1 THEN 'duplicate' END AS fault,
           count(*) AS row_count
    FROM candidates GROUP BY 1, 2, 3 HAVING fault IS NOT NULL"""


def _key_collisions_sql(key_name: str, table: str, *key_columns: str) -> str:
    join_condition = " AND ".join(
        f"other.{column} = e.{column}" for column in key_columns
    )
    return f"""
        SELECT '{key_name}' AS key_name, txn_id, step,
               (SELECT count(*) FROM {table} other WHERE {join_condition}) AS stored_matches,
               (SELECT count(*) - 1 FROM envelopes other WHERE {join_condition}) AS incoming_matches
        FROM envelopes e"""


UNIQUE_KEY_COLLISIONS = f"""
    WITH envelopes AS (SELECT DISTINCT * REPLACE (lower(event_id) AS event_id) FROM incoming_events)
    FROM ({_key_collisions_sql("event_id", "domain_events", "event_id")}
          UNION ALL {_key_collisions_sql("stream_event", "stream_links", "stream", "event_id")}
          UNION ALL {_key_collisions_sql("stream_position", "stream_links", "stream", "position")})
    WHERE stored_matches > 0 OR incoming_matches > 0"""

FAILING_EVENTS = f"""
    WITH {VALIDATED_REGISTRATIONS}
    SELECT 'registrations' AS job_name, id, event_type,
           if(user_text IS NOT NULL AND user_id IS NULL, 'bad_user', 'no_source') AS reason
    FROM bad
    UNION ALL
    SELECT 'user_status', id, event_type, reason FROM ({REJECTED_EVENTS})"""

UNEXPECTED_TYPES = f"""
    SELECT run_no, event_type, count(*) AS events, min(id) AS first_id,
           'Unexpected event type: ' || event_type AS notice
    FROM ({with_run_no("domain_events", "id")})
    WHERE event_type NOT IN ('UserRegistered', 'UserUnregistered') GROUP BY run_no, event_type"""
