"""DuckDB reference queries that tests use to verify the Spark view jobs."""

from rangefold.plans.sql import strict_outcomes, with_run_no


def utc_trunc_sql(grain: str, timestamp_col: str = "event_time") -> str:
    return f"timezone('UTC', date_trunc('{grain}', timezone('UTC', {timestamp_col})))"


def counted_views_ctes(num_runs: int = 4) -> str:
    """Build the CTEs `log` (all views with a run number) and `counted` (non-null keys only)."""
    return f"""
        log AS ({with_run_no("view_events", "event_id", num_runs)}),
        counted AS (SELECT *, {utc_trunc_sql("day")} AS day FROM log
                    WHERE event_time IS NOT NULL AND user_id IS NOT NULL)"""


def _model_size_sql(condition: str) -> str:
    return f"""
        (SELECT count(DISTINCT (day, user_id)) FROM counted c WHERE {condition}) AS model_rows,
        (SELECT count(*) FROM counted c WHERE {condition}) AS model_total"""


DAILY_COUNTS = f"""
    SELECT {utc_trunc_sql("day")} AS day, user_id, count(*) AS count
    FROM view_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY ALL"""

MERGED_COUNTS = f"""
    SELECT day, user_id,
           CASE WHEN o.day IS NULL THEN n.count ELSE o.count + coalesce(n.count, 0) END AS count,
           CASE WHEN o.day IS NULL THEN 'inserted' WHEN n.day IS NULL THEN 'untouched'
                ELSE 'updated' END AS effect
    FROM opening_view_counts o FULL JOIN ({DAILY_COUNTS}) n USING (day, user_id)"""

COUNTS_AT_FAILURE = f"""
    WITH {counted_views_ctes()}
    SELECT day, user_id, count(*) FILTER (run_no <= 2) AS count_at_stop, count(*) AS count
    FROM counted GROUP BY ALL"""

COUNTS_AT_COMPACTION = f"""
    WITH {counted_views_ctes(16)}
    SELECT day, user_id, count(*) FILTER (run_no <= 12) AS compacted_count, count(*) AS count
    FROM counted GROUP BY ALL"""

BACKFILL_RUNS = f"""
    WITH {counted_views_ctes(100)},
    runs(run_no, low, high) AS (VALUES (1, 1, 99), (2, 100, 100), (3, 101, 101)),
    keys AS (SELECT min(run_no) AS first_in, max(run_no) AS last_in
             FROM counted GROUP BY day, user_id)
    SELECT run_no,
           (SELECT count(*) FROM log WHERE log.run_no BETWEEN low AND high) AS range_rows,
           (SELECT max(event_id) FROM log WHERE log.run_no <= high) AS cursor_id,
           (SELECT count(*) FROM keys WHERE first_in BETWEEN low AND high) AS keys_inserted,
           (SELECT count(*) FROM keys WHERE first_in < low AND last_in >= low) AS keys_updated,
           {_model_size_sql("c.run_no <= high")}
    FROM runs"""

CATCH_UP_STEPS = f"""
    WITH {counted_views_ctes()},
    steps AS (
        SELECT step_no, min(event_id) AS first_id, max(event_id) AS last_id, count(*) AS range_rows
        FROM (SELECT event_id, (1 + (row_number() OVER (ORDER BY event_id) - 1)
                                    // ((count(*) OVER () + 9) // 10))::INT AS step_no
              FROM view_events)
        GROUP BY step_no)
    SELECT *, (SELECT count(*) FROM view_events WHERE event_id > last_id) AS rows_left,
           {_model_size_sql("event_id <= last_id")}
    FROM steps"""

STRICT_RUNS = f"""
    WITH {counted_views_ctes()},
    bad AS (SELECT * FROM log WHERE event_time IS NULL OR user_id IS NULL)
    SELECT * EXCLUDE (done), {_model_size_sql("c.run_no <= done")}
    FROM ({strict_outcomes("event_id")})"""

DAILY_REVISIONS = f"""
    WITH {counted_views_ctes()}
    SELECT run_no, day,
           (sum(count(*)) OVER (PARTITION BY day ORDER BY run_no) - count(*))::BIGINT
               AS views_before,
           count(*) AS views_added,
           count(DISTINCT user_id) FILTER (run_no = first_in) AS users_inserted,
           count(DISTINCT user_id) FILTER (run_no > first_in) AS users_updated
    FROM (SELECT *, min(run_no) OVER (PARTITION BY day, user_id) AS first_in FROM counted)
    GROUP BY run_no, day"""

HOURLY_TRAFFIC = f"""
    SELECT {utc_trunc_sql("hour")} AS hour_start, count(*) AS views,
           count(*) FILTER (isfinite(response_time)) AS timed_views,
           coalesce(sum(response_time) FILTER (isfinite(response_time)), 0) AS response_sum
    FROM view_events WHERE event_time IS NOT NULL GROUP BY ALL"""


def _top_three_today_sql(source_sql: str) -> str:
    return f"""
        SELECT row_number() OVER (ORDER BY count(*) DESC, user_id)::INT AS place, user_id,
               count(*) AS total
        FROM {source_sql}
        WHERE user_id IS NOT NULL AND timezone('UTC', event_time)::DATE = DATE '2025-04-13'
        GROUP BY user_id QUALIFY place <= 3"""


TOP_USERS_TODAY = _top_three_today_sql("view_events")

TOP_USERS_AFTER_LOAD = _top_three_today_sql(
    "(FROM view_events UNION ALL BY NAME FROM incoming_views)"
)

TOP_USERS_PER_DAY = f"""
    WITH totals AS (
        SELECT {utc_trunc_sql("day", "day")} AS day, user_id, sum(count)::BIGINT AS total
        FROM (FROM opening_view_counts WHERE count IS NOT NULL UNION ALL BY NAME {DAILY_COUNTS})
        GROUP BY 1, 2)
    SELECT day, row_number() OVER (PARTITION BY day ORDER BY total DESC, user_id)::INT AS place,
           user_id, total, sum(total) OVER (PARTITION BY day)::BIGINT AS day_total
    FROM totals QUALIFY place <= 3"""

LOCAL_DAY_COUNTS = """
    SELECT timezone('Europe/Berlin', event_time)::DATE AS local_day, user_id,
           timezone('Europe/Berlin', local_day::TIMESTAMP) AS day_start, count(*) AS count
    FROM view_events WHERE event_time IS NOT NULL AND user_id IS NOT NULL GROUP BY 1, 2"""
