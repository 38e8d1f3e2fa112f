"""View-count job lifecycle: backfill, refresh, restart, catch-up and compaction."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, zeroifnull

from rangefold.plans.history import (
    get_rows_added_by_run,
    interrupt_and_resume,
    run_in_ranges,
    build_run_history,
    strict_run_report,
)
from rangefold.plans.job import Run, make_temp_job
from rangefold.plans.model import Rewriting, SqlBody, counter_table
from rangefold.plans.ranges import DEFAULT_RUN_COUNT, equal_width_range_ends
from rangefold.sources.log import view_log
from rangefold.sources.tables import read_table
from rangefold.views.counts import VIEW_COUNTS, ViewCounts, model_size

HOURLY_TRAFFIC = SqlBody(
    counter_table(
        "hourly_traffic",
        key={"hour_start": "timestamp"},
        counters={"views": "bigint", "timed_views": "bigint", "response_sum": "double"},
    ),
    """
    SELECT timestamp_micros(micros - pmod(micros, 3600000000)),
           count(*), count(seconds), coalesce(sum(seconds), 0)
    FROM (SELECT unix_micros(event_time) AS micros,
                 IF(abs(response_time) < double('Infinity'), response_time, NULL) AS seconds
          FROM {log}
          WHERE event_id BETWEEN :lo AND :hi AND event_time IS NOT NULL)
    GROUP BY 1
    """,
)


def view_counts_refresh(
    spark: SparkSession, data_dir: str, num_runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Incrementally count daily views per user, quarantining views with a null time or user."""
    job = make_temp_job(view_log(spark, data_dir), ViewCounts())
    run_in_ranges(job, num_runs)
    return job.read()


def view_counts_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's counts into the opening counts and report the effect on each key.

    The range is submitted twice to simulate a retry; the cursor makes the second run a no-op.
    """
    job = make_temp_job(view_log(spark, data_dir), Rewriting(ViewCounts()))
    upsert_run = job.create(
        opening=read_table(spark, data_dir, "opening_view_counts")
    ).run()
    job.run(upsert_run.cursor)
    return job.read()


def sql_body_refresh(
    spark: SparkSession,
    data_dir: str,
    body: SqlBody = HOURLY_TRAFFIC,
    num_runs: int = DEFAULT_RUN_COUNT,
) -> DataFrame:
    """Run a SQL query (hourly traffic by default) as an incremental job over the view log."""
    job = make_temp_job(view_log(spark, data_dir), body)
    run_in_ranges(job, num_runs)
    return job.read()


def view_counts_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise three runs: a backfill of 99% of the ids, an incremental run and a no-op run."""
    log = view_log(spark, data_dir)
    job = make_temp_job(log, ViewCounts())
    runs = [
        job.backfill(up_to=equal_width_range_ends(log, 100)[98]),
        job.run(),
        job.run(),
    ]
    return _summarise_model_growth(spark, runs).drop("first_id", "last_id")


def catch_up_in_steps(
    spark: SparkSession, data_dir: str, num_steps: int = 10
) -> DataFrame:
    """Process the whole log in equal-sized batches and report the progress after each one."""
    log = view_log(spark, data_dir)
    backlog_rows = log.extent().rows
    max_rows = max((backlog_rows + num_steps - 1) // num_steps, 1)
    runs = make_temp_job(log, ViewCounts()).create().catch_up(max_rows)
    processed_rows = F.sum("range_rows").over(Window.orderBy("run_no"))
    return _summarise_model_growth(spark, runs).select(
        col("run_no").alias("step_no"),
        "first_id",
        "last_id",
        "range_rows",
        (backlog_rows - processed_rows).alias("rows_left"),
        "model_rows",
        "model_total",
    )


def view_counts_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the counts visible after a failure between write and commit with the final counts.

    An already processed range is resubmitted at the end, which must be a no-op.
    """
    log = view_log(spark, data_dir)
    range_ends = equal_width_range_ends(log)
    at_failure_df, job = interrupt_and_resume(
        make_temp_job(log, ViewCounts()), range_ends, stop_in=3
    )
    job.run(range_ends[1])
    return _join_final_counts(at_failure_df, "count_at_stop", job.read())


def view_counts_compaction(
    spark: SparkSession, data_dir: str, num_runs: int = 16, compact_after: int = 12
) -> DataFrame:
    """Compact partway through many small runs and return the post-compaction and final counts."""
    log = view_log(spark, data_dir)
    job = make_temp_job(log, ViewCounts()).create()
    range_ends = equal_width_range_ends(log, num_runs)
    job.run_ranges(range_ends[:compact_after])
    job.compact()
    compacted_df = job.read()
    job.run_ranges(range_ends[compact_after:])
    return _join_final_counts(compacted_df, "compacted_count", job.read())


def view_counts_strict_runs(
    spark: SparkSession, data_dir: str, num_runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Report on strict-mode runs, where a null key fails its range without advancing the cursor."""
    job = make_temp_job(view_log(spark, data_dir), ViewCounts(), strict=True)
    return strict_run_report(job, model_size, num_runs)


def late_view_corrections(
    spark: SparkSession, data_dir: str, num_runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Report each run's changes to daily totals; late-arriving views count on their event day."""
    job = make_temp_job(view_log(spark, data_dir), ViewCounts())
    cumulative_views = F.sum("views").over(Window.partitionBy("day").orderBy("run_no"))
    return _summarise_upserts(spark, run_in_ranges(job, num_runs), "day").select(
        "run_no",
        "day",
        (cumulative_views - col("views")).alias("views_before"),
        col("views").alias("views_added"),
        col("keys_inserted").alias("users_inserted"),
        col("keys_updated").alias("users_updated"),
    )


def _summarise_upserts(
    spark: SparkSession, runs: list[Run], *group_cols: str
) -> DataFrame:
    """Count the keys inserted, keys updated and views added, from the rows each run wrote."""
    first_run = F.min("run_no").over(Window.partitionBy(*VIEW_COUNTS.key))
    return (
        get_rows_added_by_run(spark, runs, VIEW_COUNTS)
        .withColumn("first_run", first_run)
        .groupBy("run_no", *group_cols)
        .agg(
            expr("count_if(run_no = first_run) AS keys_inserted"),
            expr("count_if(run_no > first_run) AS keys_updated"),
            F.sum("count").alias("views"),
        )
    )


def _summarise_model_growth(spark: SparkSession, runs: list[Run]) -> DataFrame:
    """Compute each run's upserted key counts and resulting model size in a single pass."""
    upserts_df = _summarise_upserts(spark, runs)
    cumulative_window = Window.orderBy("run_no")
    return (
        build_run_history(spark, runs)
        .join(upserts_df, "run_no", "left")
        .fillna(0, upserts_df.columns)
        .withColumn("model_rows", F.sum("keys_inserted").over(cumulative_window))
        .withColumn("model_total", F.sum("views").over(cumulative_window))
        .drop("views")
    )


def _join_final_counts(
    snapshot_df: DataFrame, count_alias: str, final_df: DataFrame
) -> DataFrame:
    joined_df = final_df.join(
        snapshot_df.withColumnRenamed("count", count_alias),
        list(VIEW_COUNTS.key),
        "left",
    )
    return joined_df.select(
        *VIEW_COUNTS.key, zeroifnull(count_alias).alias(count_alias), "count"
    )
