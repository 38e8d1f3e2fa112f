"""DuckDB reference queries that tests compare with the results of the Spark user jobs."""

from rangefold.eventlog.sql import PARSED_LOG
from rangefold.plans.sql import strict_outcomes
from rangefold.views.sql import DAILY_COUNTS


def _replay_sql(events: str) -> str:
    """Build SQL for each user's first registration and the first unregistration after it, if any."""
    return f"""
        SELECT j.user_id AS id, if(l.id IS NULL, 'registered', 'unregistered') AS status,
               j AS joining, l.id AS left_by, l.created_at AS left_at
        FROM (SELECT * FROM {events} WHERE event_type = 'UserRegistered' AND user_id IS NOT NULL
              QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY id) = 1) j
        LEFT JOIN (SELECT * FROM {events} WHERE event_type = 'UserUnregistered') l
               ON l.user_id = j.user_id AND l.id > j.id
        QUALIFY row_number() OVER (PARTITION BY j.user_id ORDER BY l.id) = 1"""


_USERS = f"{PARSED_LOG}, users AS ({_replay_sql('log')})"

# The events that change a user's status when re-registration is allowed.
_CHANGES = f"""
    {PARSED_LOG},
    states AS (
        SELECT *, CASE WHEN event_type = 'UserRegistered' THEN 'registered'
                       WHEN bool_or(event_type = 'UserRegistered')
                            OVER (PARTITION BY user_id ORDER BY id) THEN 'unregistered'
                  END AS status
        FROM log
        WHERE user_id IS NOT NULL AND event_type IN ('UserRegistered', 'UserUnregistered')),
    changes AS (
        SELECT * FROM states
        QUALIFY status IS DISTINCT FROM lag(status) OVER (PARTITION BY user_id ORDER BY id))"""

# The events that the status job rejects. Requires a `log` CTE.
REJECTED_EVENTS = """
    SELECT *, CASE WHEN user_text IS NOT NULL AND user_id IS NULL THEN 'bad_user'
                   WHEN event_type = 'UserUnregistered' THEN NULL
                   WHEN user_id IS NULL THEN 'no_user'
                   WHEN id > min(id) OVER (PARTITION BY event_type, user_id) THEN 'duplicate_user'
              END AS reason
    FROM log WHERE event_type IN ('UserRegistered', 'UserUnregistered')
    QUALIFY reason IS NOT NULL"""

STATUS = f"WITH {_USERS} SELECT id, status FROM users"

STATUS_AND_CREATION = (
    f"WITH {_USERS} SELECT id, status, joining.id AS created_by FROM users"
)

STATUS_AT_FAILURE = f"""
    WITH {_USERS}
    SELECT id, early.status AS status_at_stop, users.status
    FROM users LEFT JOIN ({_replay_sql("(FROM log WHERE run_no <= 2)")}) early USING (id)"""

STATUS_AS_OF = f"""
    WITH {PARSED_LOG},
    in_effect AS (SELECT *, coalesce(valid_at, created_at) AS since FROM log
                  WHERE since <= TIMESTAMP '2025-04-01')
    SELECT id, status, joining.since AS registered_from FROM ({_replay_sql("in_effect")})"""

STATUS_CHANGES = f"""
    WITH {_USERS}
    SELECT joining.id AS log_id, id AS user_id, NULL AS old_status, 'registered' AS new_status,
           joining.created_at AS changed_at
    FROM users
    UNION ALL
    SELECT left_by, id, 'registered', 'unregistered', left_at
    FROM users WHERE left_by IS NOT NULL"""

MERGED_STATUS = f"""
    WITH {_USERS},
    asked AS (SELECT user_id AS id, count(*) FILTER (event_type = 'UserRegistered') AS ins,
                     count(*) FILTER (event_type = 'UserUnregistered') AS outs
              FROM log GROUP BY user_id)
    SELECT id, o.status AS old_status,
           CASE WHEN o.status IS NULL THEN users.status WHEN outs > 0 THEN 'unregistered'
                ELSE o.status END AS status,
           coalesce(ins, 0) - (o.status IS NULL)::INT AS conflicts
    FROM opening_users o FULL JOIN users USING (id) LEFT JOIN asked USING (id)"""

STRICT_RUNS = f"""
    WITH {_USERS}, bad AS ({REJECTED_EVENTS})
    SELECT * EXCLUDE (done),
           (SELECT count(*) FROM users WHERE joining.id <= cursor_id) AS users,
           (SELECT count(*) FROM users WHERE left_by <= cursor_id) AS unregistered
    FROM ({strict_outcomes("id")})"""

STATUS_UNDER_BOTH_RULES = f"""
    WITH {_CHANGES}
    SELECT id, status AS old_status, new_status, status != new_status AS differs
    FROM ({_replay_sql("log")})
    JOIN (SELECT user_id AS id, arg_max(status, changes.id) AS new_status FROM changes GROUP BY 1)
         USING (id)"""

STATUS_TALLY = f"""
    WITH {_CHANGES}
    SELECT log.user_id, arg_max(c.status, c.id) AS status, count(c.id) AS changes,
           count(*) - count(c.id) AS ignored, arg_max(c.event_id, c.id) AS last_change_event
    FROM log LEFT JOIN changes c ON c.id = log.id WHERE log.user_id IS NOT NULL GROUP BY 1"""

STATUS_PERIODS = f"""
    WITH {_CHANGES}
    SELECT user_id, row_number() OVER in_order AS period_no, status, id AS from_id,
           created_at AS from_time, lead(id) OVER in_order AS to_id,
           lead(created_at) OVER in_order AS to_time
    FROM changes WINDOW in_order AS (PARTITION BY user_id ORDER BY id)"""

NEWEST_USERS = f"""
    WITH {PARSED_LOG},
    grown AS (
        SELECT id, event_type, user_id, created_at FROM log
        UNION ALL
        SELECT (SELECT coalesce(max(id), 0) FROM log) + row_number() OVER (ORDER BY txn_id, step),
               if(kind = 'register', 'UserRegistered', 'UserUnregistered'),
               try_cast(user_id AS INT), acted_at
        FROM (SELECT DISTINCT * FROM user_actions WHERE kind IN ('register', 'unregister')))
    SELECT row_number() OVER (ORDER BY id DESC)::INT AS place, id, status
    FROM ({_replay_sql("grown")}) QUALIFY place <= 10"""

INSERT_OUTCOMES = """
    SELECT txn_id, step, user_id,
           CASE WHEN user_id IS NULL THEN 'null_key'
                WHEN user_id IN (SELECT id FROM opening_users) THEN 'stored'
                WHEN row_number() OVER (PARTITION BY user_id ORDER BY txn_id, step) > 1
                     THEN 'repeated'
                ELSE 'inserted' END AS outcome
    FROM (SELECT DISTINCT * FROM user_actions WHERE kind = 'register')"""

UPDATED_USERS = """
    SELECT id, status AS old_status, if(matches > 0, 'unregistered', status) AS status, matches
    FROM (SELECT *, (SELECT count(DISTINCT (txn_id, step)) FROM user_actions
                     WHERE kind = 'unregister' AND user_id = id) AS matches
          FROM opening_users)"""

DAILY_USER_COUNT = f"""
    WITH {_USERS},
    moves AS (SELECT joining.created_at::DATE AS day, 1 AS step FROM users
              UNION ALL SELECT left_at::DATE, -1 FROM users WHERE left_at IS NOT NULL),
    days AS (SELECT unnest(generate_series(min(day), max(day), INTERVAL 1 DAY))::DATE AS day
             FROM moves)
    SELECT day, count(*) FILTER (step = 1) AS joined, count(*) FILTER (step = -1) AS departed,
           sum(sum(step)) OVER (ORDER BY day)::BIGINT AS registered
    FROM days LEFT JOIN moves USING (day) GROUP BY day"""

CHURN_BY_SOURCE = f"""
    WITH {_USERS}
    SELECT joining.source AS source, count(*) AS users, count(left_by) AS unregistered,
           count(left_by) / count(*) AS share,
           median((epoch_us(left_at) - epoch_us(joining.created_at)) / 1e6) AS median_stay
    FROM users WHERE joining.source IS NOT NULL GROUP BY 1"""

VIEWS_BY_STATUS = f"""
    WITH {_USERS}
    SELECT day, coalesce(status, 'unknown') AS status, count(*) AS users,
           sum(count)::BIGINT AS views
    FROM ({DAILY_COUNTS}) LEFT JOIN users ON id = user_id GROUP BY 1, 2"""

COHORT_ACTIVITY = f"""
    WITH {_USERS},
    members AS (SELECT id, date_trunc('week', joining.created_at)::DATE AS cohort_week,
                       count(*) OVER (PARTITION BY cohort_week) AS cohort_users FROM users)
    SELECT cohort_week, ((timezone('UTC', event_time)::DATE - cohort_week) // 7)::INT AS week_no,
           cohort_users, count(DISTINCT user_id) AS active_users, count(*) AS views
    FROM view_events JOIN members ON id = user_id
    WHERE timezone('UTC', event_time)::DATE >= cohort_week GROUP BY ALL"""
