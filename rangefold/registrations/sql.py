"""DuckDB reference queries that tests use to verify the Spark registration jobs."""

from rangefold.eventlog.sql import PARSED_LOG
from rangefold.plans.sql import run_numbers, strict_outcomes

# Common table expressions that split the log's registrations into `bad` and `accepted`.
VALIDATED_REGISTRATIONS = f"""
    {PARSED_LOG},
    bad AS (SELECT * FROM log WHERE event_type = 'UserRegistered'
            AND (source IS NULL OR (user_text IS NOT NULL AND user_id IS NULL))),
    accepted AS (SELECT *, date_trunc('minute', created_at) AS minute
                 FROM log ANTI JOIN bad USING (id) WHERE event_type = 'UserRegistered'),
    per_run AS (SELECT run_no, minute, source, count(DISTINCT user_id) AS total, count(*) AS events
                FROM accepted GROUP BY ALL),
    per_minute AS (SELECT minute, source, count(DISTINCT user_id) AS total
                   FROM accepted GROUP BY ALL)"""

ADDITIVE_TOTALS = f"""
    WITH {VALIDATED_REGISTRATIONS}
    SELECT minute, source, sum(total)::BIGINT AS total FROM per_run GROUP BY ALL"""

EXACT_TOTALS = f"WITH {VALIDATED_REGISTRATIONS} FROM per_minute"

HOURLY_TOTALS = f"""
    WITH {VALIDATED_REGISTRATIONS}
    SELECT date_trunc('hour', created_at) AS hour_start, source, count(DISTINCT user_id) AS total
    FROM accepted GROUP BY ALL"""

MERGED_TOTALS = f"""
    WITH {VALIDATED_REGISTRATIONS}
    SELECT minute, source, coalesce(o.total, 0) + coalesce(n.total, 0) AS total,
           CASE WHEN o.total IS NULL THEN 'inserted' WHEN n.total IS NULL THEN 'untouched'
                ELSE 'updated' END AS effect
    FROM opening_registrations o FULL JOIN per_minute n USING (minute, source)"""

STRICT_RUNS = f"""
    WITH {VALIDATED_REGISTRATIONS}
    SELECT * EXCLUDE (done),
           (SELECT coalesce(sum(total), 0)::BIGINT FROM per_run WHERE run_no <= done) AS model_total
    FROM ({strict_outcomes("id")})"""

RECONCILIATION = f"""
    WITH {VALIDATED_REGISTRATIONS}
    SELECT run_no,
           (SELECT coalesce(sum(total), 0)::BIGINT FROM per_run WHERE run_no <= r.run_no)
               AS model_total,
           (SELECT count(*) FROM log) AS log_total,
           (SELECT count(*) FROM log WHERE run_no > r.run_no) AS pending,
           (SELECT count(*) FROM log WHERE run_no <= r.run_no AND event_type != 'UserRegistered')
               AS other_types,
           (SELECT count(*) FROM bad WHERE run_no <= r.run_no) AS rejected,
           (SELECT coalesce(sum(events - total), 0)::BIGINT FROM per_run WHERE run_no <= r.run_no)
               AS uncounted
    FROM ({run_numbers()}) r"""

OVERCOUNT = f"""
    WITH {VALIDATED_REGISTRATIONS}
    SELECT created_at::DATE AS day, source, count(*) AS events,
           count(DISTINCT (run_no, user_id)) FILTER (user_id IS NOT NULL) AS added_total,
           count(DISTINCT user_id) AS exact_total, added_total - exact_total AS overcount
    FROM accepted GROUP BY 1, 2"""

ROLLUP = f"""
    WITH {VALIDATED_REGISTRATIONS},
    periods AS (
        SELECT grain, date_trunc(grain, minute) AS period_start, source, sum(total)::BIGINT AS total
        FROM (SELECT *, unnest(['hour', 'day']) AS grain FROM per_minute) GROUP BY ALL)
    SELECT *, total / nullif(sum(total) OVER (PARTITION BY grain, period_start), 0) AS share
    FROM periods"""

PUBLISHED_LISTING = """
    WITH published AS (SELECT DISTINCT * FROM user_actions WHERE kind = 'register'),
    totals AS (
        SELECT date_trunc('minute', acted_at) AS minute, source, count(DISTINCT user_id) AS total
        FROM published
        WHERE source IS NOT NULL AND coalesce(user_id, 0) BETWEEN -2147483648 AND 2147483647
        GROUP BY ALL)
    SELECT *, row_number() OVER (ORDER BY minute DESC, source) AS line_no,
           sum(total) OVER ()::BIGINT AS model_total, (SELECT count(*) FROM published) AS log_total
    FROM totals"""

TOTALS_AFTER_BACKFILL = f"""
    WITH {VALIDATED_REGISTRATIONS}
    SELECT minute, source, (sum(users) FILTER (run = 2))::BIGINT AS backfilled,
           sum(users)::BIGINT AS total
    FROM (SELECT greatest(run_no, 2) AS run, minute, source, count(DISTINCT user_id) AS users
          FROM accepted GROUP BY ALL)
    GROUP BY ALL"""

RECOVERED_TOTALS = f"""
    WITH {VALIDATED_REGISTRATIONS},
    mended AS (SELECT date_trunc('minute', created_at) AS minute, 'unknown' AS source,
                      count(*) AS events, count(DISTINCT user_id) AS users
               FROM bad WHERE user_text IS NULL OR user_id IS NOT NULL GROUP BY 1)
    SELECT minute, source, p.total AS total_before, coalesce(events, 0) AS recovered,
           coalesce(p.total, 0) + coalesce(users, 0) AS total
    FROM per_minute p FULL JOIN mended USING (minute, source)"""
