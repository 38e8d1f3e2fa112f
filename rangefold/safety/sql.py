"""DuckDB reference queries that tests use to verify the Spark refresh schedule reports."""

from rangefold.registrations.sql import VALIDATED_REGISTRATIONS

_SAFE_TICKS = """
    settled AS (
        SELECT safe_at, max(id) AS safe_id
        FROM (SELECT id, max(coalesce(ended_at, 'infinity')) OVER (ORDER BY id) AS safe_at
              FROM log_writes)
        WHERE isfinite(safe_at) GROUP BY safe_at),
    ticks AS (SELECT tick_id, fired_at, safe_id
              FROM refresh_ticks ASOF LEFT JOIN settled ON fired_at >= safe_at)"""

SAFE_RANGES = f"""
    WITH {_SAFE_TICKS},
    ranked AS (SELECT id, row_number() OVER (ORDER BY id) AS place FROM domain_events)
    SELECT tick_id, lag(safe_id) OVER in_order AS after_id, safe_id,
           coalesce(place, 0) - coalesce(lag(place) OVER in_order, 0) AS events
    FROM ticks ASOF LEFT JOIN ranked ON safe_id >= id
    WINDOW in_order AS (ORDER BY fired_at, tick_id)"""

SCHEDULED_TOTALS = f"""
    WITH {VALIDATED_REGISTRATIONS}, {_SAFE_TICKS}
    SELECT minute, source, count(DISTINCT (safe_id, user_id)) FILTER (user_id IS NOT NULL) AS total,
           count(DISTINCT safe_id) AS ranges
    FROM accepted ASOF JOIN (SELECT DISTINCT safe_id FROM ticks) ends ON id <= safe_id
    GROUP BY ALL"""

BACKLOG_BY_TICK = f"""
    WITH {_SAFE_TICKS},
    shown AS (SELECT id, ended_at, count(*) OVER (ORDER BY ended_at) AS by_time,
                     count(*) OVER (ORDER BY id) AS by_id
              FROM log_writes SEMI JOIN domain_events USING (id) WHERE ended_at IS NOT NULL),
    flying AS (SELECT tick_id, count(*) AS writes
               FROM refresh_ticks JOIN log_writes
                    ON taken_at <= fired_at AND coalesce(ended_at, 'infinity') > fired_at
               GROUP BY tick_id)
    SELECT tick_id, coalesce(seen.by_time, 0) AS visible, coalesce(done.by_id, 0) AS processed,
           visible - processed AS backlog, coalesce(writes, 0) AS in_flight
    FROM ticks
    ASOF LEFT JOIN shown seen ON fired_at >= seen.ended_at
    ASOF LEFT JOIN shown done ON safe_id >= done.id
    LEFT JOIN flying USING (tick_id)"""

LOST_EVENTS = """
    WITH shown AS (SELECT id, event_type, writer, ended_at,
                          max(id) OVER (ORDER BY ended_at) AS cursor_id,
                          min(ended_at) OVER (ORDER BY id DESC) AS overtaken_at
                   FROM domain_events JOIN log_writes USING (id) WHERE ended_at IS NOT NULL),
    firings AS (SELECT fired_at, min(tick_id) AS tick_id FROM refresh_ticks GROUP BY fired_at)
    SELECT e.id, e.event_type, e.writer, tick_id, latest.cursor_id
    FROM shown e
    ASOF JOIN firings ON e.overtaken_at <= fired_at
    ASOF JOIN shown latest ON fired_at >= latest.ended_at
    WHERE fired_at < e.ended_at"""

DAILY_LATENCY = f"""
    WITH {_SAFE_TICKS},
    waits AS (
        SELECT ended_at::DATE AS day, epoch_us(fired_at) - epoch_us(ended_at) AS wait
        FROM (FROM log_writes SEMI JOIN domain_events USING (id) WHERE ended_at IS NOT NULL)
        ASOF LEFT JOIN (SELECT safe_id, min(fired_at) AS fired_at FROM ticks GROUP BY safe_id)
             ON id <= safe_id)
    SELECT day, count(*) AS events, count(*) - count(wait) AS unprocessed,
           count(*) FILTER (wait > 120e6) AS late, sum(wait) / 1e6 / count(wait) AS mean_wait,
           max(wait) / 1e6 AS max_wait
    FROM waits GROUP BY day"""

WRITER_BLOCKING = """
    WITH lined_up AS (
        SELECT *, greatest(taken_at, max(coalesce(ended_at, 'infinity')) OVER (
                      ORDER BY id ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)) AS since
        FROM log_writes)
    SELECT writer, count(*) AS writes, count(*) - count(ended_at) AS still_open,
           count(*) FILTER (hold >= 60e6) AS stalls, sum(hold) / 1e6 AS held_seconds,
           max(hold) / 1e6 AS longest_hold
    FROM (SELECT *, if(ended_at > since, epoch_us(ended_at) - epoch_us(since), 0) AS hold
          FROM lined_up)
    GROUP BY writer"""

SEQUENCE_GAPS = """
    WITH gaps AS (SELECT id + 1 AS gap_first, lead(id) OVER (ORDER BY id) - 1 AS gap_last
                  FROM domain_events QUALIFY gap_last >= gap_first)
    SELECT gap_first, gap_last, gap_last - gap_first + 1 AS missing,
           count(*) FILTER (outcome = 'rolled_back') AS rolled_back,
           count(*) FILTER (outcome = 'open') AS still_open,
           gap_last - gap_first + 1 - rolled_back - still_open AS unexplained
    FROM gaps LEFT JOIN log_writes ON id BETWEEN gap_first AND gap_last
    GROUP BY gap_first, gap_last"""
