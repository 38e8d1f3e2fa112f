"""DuckDB reference SQL for the built-in jobs' run report, used to test the Spark jobs."""

from rangefold.registrations.sql import VALIDATED_REGISTRATIONS
from rangefold.views.sql import counted_views_ctes


def _job_runs_sql(
    job_name: str, quarters: list[int], id_column: str, key_expr: str, key_table: str
) -> str:
    return f"""
        SELECT '{job_name}' AS job_name, quarter_no,
               (SELECT count(*) FROM log WHERE run_no BETWEEN previous + 1 AND quarter_no)
                   AS range_rows,
               (SELECT max({id_column}) FROM log WHERE run_no <= quarter_no) AS cursor_id,
               (SELECT count(DISTINCT {key_expr}) FROM {key_table} WHERE run_no <= quarter_no)
                   AS model_rows
        FROM (SELECT quarter_no, lag(quarter_no, 1, 0) OVER (ORDER BY quarter_no) AS previous
              FROM unnest({quarters}) AS quarters(quarter_no))"""


STAGGERED_RUNS = f"""
    (WITH {counted_views_ctes()}
     {_job_runs_sql("view_counts", [1, 2, 3, 4], "event_id", "(day, user_id)", "counted")})
    UNION ALL
    (WITH {VALIDATED_REGISTRATIONS}, registering AS (FROM log WHERE event_type = 'UserRegistered')
     {_job_runs_sql("registrations", [2, 4], "id", "(minute, source)", "accepted")}
     UNION ALL
     {_job_runs_sql("user_status", [1, 4], "id", "user_id", "registering")})"""
