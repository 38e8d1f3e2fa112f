"""Run a job over successive id ranges and build reports from each run's stored output."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from rangefold.plans.job import Job, RangeFailed, Run
from rangefold.plans.ranges import (
    DEFAULT_RUN_COUNT,
    equal_width_range_ends,
    range_number,
)
from rangefold.scratch import working_scope
from rangefold.sources.store import Table
from rangefold.sources.tables import create_empty_df, create_literal_df, union_all


def run_in_ranges(job: Job, num_ranges: int = DEFAULT_RUN_COUNT) -> list[Run]:
    """Create the job and process its entire log in `num_ranges` equal-width id ranges."""
    return job.create().run_ranges(equal_width_range_ends(job.log, num_ranges))


def prepend_literal_columns(df: DataFrame, **values: object) -> DataFrame:
    """Add literal columns before the existing columns."""
    return df.select(*(lit(value).alias(name) for name, value in values.items()), "*")


def _bigint_literals(**values: int | None) -> list[Column]:
    return [lit(value).cast("bigint").alias(name) for name, value in values.items()]


def build_run_history(spark: SparkSession, runs: Sequence[Run]) -> DataFrame:
    """Return one row per run with its id range, row count and resulting cursor."""
    rows = [
        (run_no, run.extent.first_id, run.extent.last_id, run.extent.rows, run.cursor)
        for run_no, run in enumerate(runs, 1)
    ]
    schema = "run_no int, first_id bigint, last_id bigint, range_rows bigint, cursor_id bigint"
    return create_literal_df(spark, rows, schema)


def summarise_run(
    job_name: str, job: Job, run: Run, **extra_metrics: int | None
) -> DataFrame:
    """Return one row with the run's input row count, cursor, extra metrics and model row count."""
    metrics = _bigint_literals(
        range_rows=run.extent.rows, cursor_id=run.cursor, **extra_metrics
    )
    summary_df = job.model.read(run.stored).select(
        *metrics, count("*").alias("model_rows")
    )
    return prepend_literal_columns(summary_df, job_name=job_name)


def get_rows_added_by_run(
    spark: SparkSession, runs: Sequence[Run], table: Table
) -> DataFrame:
    """Return the rows each run added to the table, tagged with `run_no`."""
    if not runs:
        return create_empty_df(spark, f"run_no int, {table.schema}")
    return union_all(
        prepend_literal_columns(run.added_to(table), run_no=run_no)
        for run_no, run in enumerate(runs, 1)
    )


def interrupt_and_resume(
    job: Job, range_ends: Sequence[int], stop_in: int
) -> tuple[DataFrame, Job]:
    """Simulate crash recovery: stage run `stop_in` without committing, then resume in a new `Job`.

    Returns the model as readers saw it right after the interruption, and the resumed job.
    """
    job.create().run_ranges(range_ends[: stop_in - 1])
    job.stage(range_ends[stop_in - 1])

    resumed_job = Job(job.path, job.log, job.model, job.strict)
    interrupted_df = resumed_job.read()
    resumed_job.run_ranges(range_ends[stop_in - 1 :])
    return interrupted_df, resumed_job


def strict_run_report(
    job: Job,
    summarise: Callable[[DataFrame], DataFrame],
    num_ranges: int = DEFAULT_RUN_COUNT,
) -> DataFrame:
    """Run a strict job over `num_ranges` ranges and return one report row per range.

    `outcome` is 'committed', 'failed', or 'blocked' by an earlier failure. `bad_rows` and
    `first_bad_id` give the count and lowest id of the range's invalid rows. `summarise` reduces
    the model's state after each range to a single row.
    """
    job.create()
    range_ends = equal_width_range_ends(job.log, num_ranges)
    attempts, outcome = [], "committed"
    for range_end in range_ends:
        outcome = _try_run(job, range_end) if outcome == "committed" else "blocked"
        attempts.append((outcome, job.cursor, summarise(job.read())))

    bad_row_stats = _count_bad_rows_by_range(job, range_ends)
    reports = []
    for run_no, (outcome, cursor, summary_df) in enumerate(attempts, 1):
        bad_rows, first_bad_id = bad_row_stats.get(run_no, (0, None))
        metrics = _bigint_literals(
            bad_rows=bad_rows, first_bad_id=first_bad_id, cursor_id=cursor
        )
        reports.append(
            prepend_literal_columns(
                summary_df.select(*metrics, "*"), run_no=run_no, outcome=outcome
            )
        )
    return union_all(reports)


def _try_run(job: Job, up_to: int) -> str:
    try:
        job.run(up_to)
    except RangeFailed:
        return "failed"
    return "committed"


def _count_bad_rows_by_range(
    job: Job, range_ends: Sequence[int]
) -> dict[int, tuple[int, int]]:
    """Return the count and lowest id of the unprocessed invalid rows, keyed by range number."""
    id_column = job.log.id_column
    with working_scope():
        rejects_by_range = job.pending_rejects().groupBy(
            range_number(id_column, range_ends)
        )
        stats = rejects_by_range.agg(count("*"), F.min(id_column)).collect()
    return {run_no: (row_count, first_id) for run_no, row_count, first_id in stats}
