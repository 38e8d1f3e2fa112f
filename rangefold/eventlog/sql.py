"""DuckDB reference queries for the event log, used in tests to verify the Spark results."""

from rangefold.plans.sql import with_run_no

_UUID_PATTERN = "[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}"
_FIRST_EVENT_PER_UUID = (
    "FROM domain_events QUALIFY id = min(id) OVER (PARTITION BY event_id)"
)


def _is_json_sql(column: str) -> str:
    """Build a SQL predicate for strict JSON validation.

    DuckDB accepts trailing commas, NaN and Infinity, so check for those outside string literals.
    """
    stripped = rf"""regexp_replace({column}, '"(\\.|[^"\\])*"', '""', 'g')"""
    return rf"(json_valid({column}) AND NOT regexp_matches({stripped}, ',\s*[}}\]]|nan|inf', 'i'))"


def _json_fields_sql(column: str) -> str:
    """Build SQL to extract each event's top-level JSON fields, keeping the last value per key."""
    return f"""
        SELECT e.id, e.event_type, f.key, f.type, f.value ->> '$' AS text
        FROM (SELECT id, event_type,
                     CASE WHEN {_is_json_sql(column)} AND regexp_matches({column}, '^\\s*\\{{')
                          THEN {column} ELSE '{{}}' END AS object
              FROM domain_events) e, json_each(e.object) f
        QUALIFY row_number() OVER (PARTITION BY e.id, f.key ORDER BY f.id DESC) = 1"""


# CTEs ending in `log`, which holds the events with their run number and parsed payload fields.
PARSED_LOG = f"""
    payloads AS (
        SELECT id, max(text) FILTER (key = 'user_id') AS user_text,
               max(text) FILTER (key = 'name') AS name, max(text) FILTER (key = 'source') AS source
        FROM ({_json_fields_sql("data")}) GROUP BY id),
    log AS MATERIALIZED (
        SELECT *, CASE WHEN regexp_full_match(user_text, ' *[+-]?[0-9]+ *')
                       THEN try_cast(user_text AS INT) END::BIGINT AS user_id
        FROM ({with_run_no("domain_events", "id")}) LEFT JOIN payloads USING (id))"""

PAYLOAD_FIELDS = f"""
    WITH {PARSED_LOG}
    SELECT id, event_type, name, source, user_id::INT AS user_id,
           CASE WHEN user_text IS NULL THEN 'missing' WHEN user_id IS NULL THEN 'invalid'
                ELSE 'valid' END AS user_state
    FROM log"""

PAYLOAD_SHAPES = f"""
    SELECT event_type, key AS field_name,
           CASE WHEN type = 'VARCHAR' THEN 'string'
                WHEN type IN ('BIGINT', 'UBIGINT', 'DOUBLE') THEN 'number'
                ELSE lower(type) END AS json_type,
           count(*) AS events, min(id) AS first_id, max(id) AS last_id
    FROM ({_json_fields_sql("data")}) GROUP BY ALL"""

CAUSATION_ROOTS = f"""
    WITH RECURSIVE
    edges AS MATERIALIZED (
        SELECT f.id, cause.id AS parent
        FROM ({_json_fields_sql("metadata")}) f JOIN ({_FIRST_EVENT_PER_UUID}) cause ON cause.event_id = f.text
        WHERE f.key = 'causation_id' AND f.type = 'VARCHAR'),
    reached(id, root_id, depth) AS (
        SELECT id, id, 0::BIGINT FROM domain_events ANTI JOIN edges USING (id)
        UNION ALL
        SELECT edges.id, root_id, depth + 1 FROM edges JOIN reached ON edges.parent = reached.id)
    SELECT id, root_id, depth FROM domain_events LEFT JOIN reached USING (id)"""

VALIDATED_ENVELOPES = f"""
    SELECT * REPLACE (lower(event_id) AS event_id),
           CASE WHEN event_id IS NULL OR event_type IS NULL OR data IS NULL OR created_at IS NULL
                     THEN 'missing'
                WHEN NOT regexp_full_match(lower(event_id), '{_UUID_PATTERN}') THEN 'bad_uuid'
                WHEN NOT {_is_json_sql("data")} OR NOT {_is_json_sql("metadata")} THEN 'bad_json'
           END AS fault
    FROM incoming_events"""

APPEND_OUTCOMES = f"""
    WITH faults AS (
        SELECT txn_id, step,
               CASE WHEN fault IS NOT NULL THEN fault
                    WHEN event_id IN (SELECT event_id FROM domain_events) THEN 'stored'
                    WHEN row_number() OVER (PARTITION BY event_id ORDER BY txn_id, step) > 1
                         THEN 'repeated' END AS fault
        FROM (SELECT DISTINCT * FROM ({VALIDATED_ENVELOPES}))),
    outcomes AS (
        SELECT txn_id, step,
               coalesce(fault, if(count(fault) OVER (PARTITION BY txn_id) > 0, 'rolled_back',
                                  'appended')) AS outcome
        FROM faults)
    SELECT *, CASE WHEN outcome = 'appended'
                   THEN (SELECT coalesce(max(id), 0) FROM domain_events)
                        + row_number() OVER (PARTITION BY outcome ORDER BY txn_id, step) END AS id
    FROM outcomes"""

NEW_LINKS = f"""
    WITH wanted AS (
        SELECT txn_id, step, stream, lower(event_id) AS event_id, created_at
        FROM incoming_events
        WHERE stream IS NOT NULL AND created_at IS NOT NULL
          AND regexp_full_match(lower(event_id), '{_UUID_PATTERN}')
        QUALIFY row_number() OVER (PARTITION BY stream, lower(event_id) ORDER BY txn_id, step) = 1)
    SELECT (SELECT coalesce(max(id), 0) FROM stream_links)
               + row_number() OVER (ORDER BY txn_id, step) AS id,
           stream,
           ((SELECT coalesce(max(position), -1) FROM stream_links l WHERE l.stream = w.stream)
               + row_number() OVER (PARTITION BY stream ORDER BY txn_id, step))::INT AS position,
           event_id, created_at
    FROM wanted w ANTI JOIN stream_links USING (stream, event_id)"""

SEEDED_EVENTS = """
    SELECT row_number() OVER (ORDER BY user_id, event_type) AS id, event_type,
           TIMESTAMP '2025-03-17 09:30:00' AS created_at, user_id, name, source
    FROM (SELECT 'UserRegistered' AS event_type, id AS user_id, 'User ' || id AS name,
                 ['import-a', 'import-b', 'import-c'][1 + (id % 3 + 3) % 3] AS source
          FROM opening_users
          UNION ALL
          SELECT 'UserUnregistered', id, NULL, NULL
          FROM opening_users WHERE status = 'unregistered')"""

STREAMS_IN_ORDER = f"""
    SELECT stream, row_number() OVER (PARTITION BY stream ORDER BY l.id) AS seq_no, position,
           e.id AS log_id, event_type, data
    FROM stream_links l JOIN ({_FIRST_EVENT_PER_UUID}) e USING (event_id)"""

LINK_AUDIT = """
    SELECT stream, count(*) AS links, count(*) - count(position) AS unplaced,
           max(position) AS last_position,
           coalesce(max(position)::BIGINT - min(position) + 1, 0)
               - count(DISTINCT position) AS holes,
           count(*) FILTER (orphan) AS orphans, holes = 0 AND orphans = 0 AS is_sound
    FROM (SELECT *, event_id NOT IN (SELECT event_id FROM domain_events) AS orphan
          FROM stream_links)
    GROUP BY stream"""

EVENTS_BY_UUID = """
    SELECT event_id, id IS NOT NULL AS is_stored, id, event_type, created_at,
           (SELECT count(*) FROM stream_links l WHERE l.event_id = k.event_id) AS streams
    FROM (SELECT DISTINCT lower(event_id) AS event_id FROM incoming_events
          WHERE event_id IS NOT NULL) k
    LEFT JOIN domain_events USING (event_id)"""

WEEK_OF_USER_EVENTS = """
    SELECT * FROM domain_events
    WHERE event_type IN ('UserRegistered', 'UserUnregistered')
      AND created_at >= TIMESTAMP '2025-03-31' AND created_at < TIMESTAMP '2025-04-07'"""

SECOND_QUARTER_OF_VIEWS = """
    SELECT * FROM view_events
    QUALIFY event_id - min(event_id) OVER ()
            BETWEEN (max(event_id) OVER () - min(event_id) OVER ()) // 4
                AND (max(event_id) OVER () - min(event_id) OVER ()) // 2"""

EVENT_STORE_LOOKUPS = """
    SELECT 'uuid' AS lookup_by, * FROM domain_events
    WHERE event_id IN (SELECT event_id FROM stream_links ORDER BY id DESC LIMIT 5)
    UNION ALL
    SELECT 'stream', * FROM domain_events
    WHERE event_id IN (SELECT event_id FROM stream_links WHERE stream = 'signups-fennlow')
    UNION ALL
    SELECT 'valid_at', * FROM domain_events
    WHERE valid_at >= '2025-03-31' AND valid_at < '2025-04-07'"""

ARCHIVED_BY_DAY = f"""
    SELECT created_at::DATE AS day,
           count(*) FILTER (created_at < '2025-03-28' AND run_no <= 2) AS archived,
           count(*) - archived AS kept,
           count(*) FILTER (created_at < '2025-03-28') - archived AS held_back,
           count(*) AS fast_total, count(*) AS slow_total
    FROM ({with_run_no("domain_events", "id")}) GROUP BY day"""
