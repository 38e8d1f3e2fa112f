"""DuckDB reference queries for two streaming pipelines; the others match their batch jobs."""

from rangefold.plans.sql import with_run_no
from rangefold.registrations.sql import ADDITIVE_TOTALS
from rangefold.users.sql import STATUS

SHARED_LOG_TOTALS = f"""
    SELECT (SELECT count(*) FROM domain_events) AS log_total,
           (SELECT coalesce(sum(total), 0)::BIGINT FROM ({ADDITIVE_TOTALS})) AS registrations_total,
           count(*) FILTER (status = 'registered') AS registered,
           count(*) FILTER (status = 'unregistered') AS unregistered,
           (SELECT count(*) FROM domain_events
            WHERE event_type NOT IN ('UserRegistered', 'UserUnregistered')) AS unexpected
    FROM ({STATUS})"""

LEADERBOARD_ROLLOVER = f"""
    WITH arrivals(batch, date) AS (
        VALUES (1, DATE '2025-03-24'), (2, '2025-03-25'), (3, '2025-04-06'), (4, '2025-04-13')),
    refreshes AS (
        SELECT batch, unnest([2 * batch - 1, 2 * batch]) AS refresh_no,
               unnest([date, date + 1])::TIMESTAMPTZ AS day
        FROM arrivals)
    SELECT refresh_no, day,
           rank() OVER (PARTITION BY refresh_no ORDER BY count(*) DESC, user_id)::INT AS place,
           user_id, count(*) AS total
    FROM ({with_run_no("view_events", "event_id")})
    JOIN refreshes ON date_trunc('day', event_time) = day AND run_no <= batch
    WHERE user_id IS NOT NULL GROUP BY refresh_no, day, user_id QUALIFY place <= 3"""
