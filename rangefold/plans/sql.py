"""DuckDB SQL fragments for the single-pass reference queries that tests compare jobs against."""


def with_run_no(table: str, id_column: str, runs: int = 4) -> str:
    """Return SQL that adds `run_no`, the number of the equal-width id range containing each row."""
    offset = f"({id_column}::HUGEINT - min({id_column}) OVER ())"
    id_span = f"(max({id_column}::HUGEINT) OVER () - min({id_column}) OVER () + 1)"
    return f"SELECT *, (1 + {runs} * {offset} // {id_span})::INT AS run_no FROM {table}"


def run_numbers(runs: int = 4) -> str:
    return f"SELECT range::INT AS run_no FROM range(1, {runs + 1})"


def strict_outcomes(id_column: str) -> str:
    """Return SQL for the outcome of each run of a strict job.

    Expects the relations `log` and `bad` (its invalid rows). `done` is the last committed run.
    """
    return f"""
        SELECT run_no,
               CASE WHEN run_no < failed THEN 'committed' WHEN run_no = failed THEN 'failed'
                    ELSE 'blocked' END AS outcome,
               (SELECT count(*) FROM bad WHERE bad.run_no = r.run_no) AS bad_rows,
               (SELECT min({id_column}) FROM bad WHERE bad.run_no = r.run_no) AS first_bad_id,
               (SELECT max({id_column}) FROM log WHERE log.run_no <= done) AS cursor_id,
               done
        FROM (SELECT run_no, (SELECT coalesce(min(run_no), 5) FROM bad) AS failed,
                     least(run_no, (SELECT min(run_no) - 1 FROM bad)) AS done
              FROM ({run_numbers()})) r"""
