"""Registration jobs: incremental refresh, upsert, rebuild and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rangefold.eventlog.events import IS_REGISTRATION
from rangefold.eventlog.publishing import empty_event_log, publish_actions
from rangefold.plans.catalog import Catalog
from rangefold.plans.history import (
    prepend_literal_columns,
    run_in_ranges,
    strict_run_report,
)
from rangefold.plans.job import make_temp_job
from rangefold.plans.model import Model, Rewriting
from rangefold.plans.ranges import (
    DEFAULT_RUN_COUNT,
    equal_width_range_ends,
    range_number,
)
from rangefold.registrations.models import (
    REGISTRATIONS,
    ExactRegistrations,
    Registrations,
    SketchedRegistrations,
    accepted,
    bucket,
)
from rangefold.registrations.reports import grand_total, build_registrations_report
from rangefold.scratch import new_scratch_path
from rangefold.sources.log import event_log
from rangefold.sources.tables import read_table, union_all


def _run_refresh(
    spark: SparkSession, data_dir: str, model: Model, runs: int
) -> DataFrame:
    job = make_temp_job(event_log(spark, data_dir), model)
    run_in_ranges(job, runs)
    return job.read()


def registrations_refresh(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Count registered users per minute and source by summing each range's distinct count."""
    return _run_refresh(spark, data_dir, Registrations(), runs)


def registrations_exact(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Count registered users per minute and source, deduplicated across all ranges."""
    return _run_refresh(spark, data_dir, ExactRegistrations(), runs)


def approx_registrations(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Estimate distinct registered users per day and source across ranges, in bounded space."""
    return _run_refresh(spark, data_dir, SketchedRegistrations(), runs)


def registrations_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the log's totals into the opening totals and report the effect on each key.

    The range is submitted twice to simulate a retry; the cursor makes the second run a no-op.
    """
    job = make_temp_job(event_log(spark, data_dir), Rewriting(Registrations()))
    first_run = job.create(
        opening=read_table(spark, data_dir, "opening_registrations")
    ).run()
    job.run(first_run.cursor)
    return job.read()


def registrations_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the job at minute grain, then drop and rebuild it at hour grain under the same name."""
    catalog = Catalog(spark, new_scratch_path(spark, "jobs"))
    log = event_log(spark, data_dir)
    catalog.rebuild("registrations", log, Registrations("minute"))
    return catalog.rebuild("registrations", log, Registrations("hour")).read()


def registrations_strict_runs(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Report strict-mode runs, where a missing source or invalid user id fails the whole range."""
    job = make_temp_job(event_log(spark, data_dir), Registrations(), strict=True)
    return strict_run_report(job, grand_total, runs)


def registrations_reconciliation(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Reconcile the stored total against the log's event count after each run.

    An event is either counted, still pending, of another type, quarantined, or uncounted because
    its user id is null or a duplicate. Each count is computed independently, so they add up to the
    log's event count only if the stored model is correct.
    """
    log = event_log(spark, data_dir)
    job = make_temp_job(log, Registrations()).create()
    range_ends = equal_width_range_ends(log, runs)
    stored_totals = [
        prepend_literal_columns(
            grand_total(run.stored.read(REGISTRATIONS)), run_no=run_no
        )
        for run_no, run in enumerate(job.run_ranges(range_ends), 1)
    ]
    run_no = range_number("id", range_ends).alias("run_no")
    events_per_user = (
        accepted(log.read())
        .groupBy(run_no, bucket("minute"), "source", "user_id")
        .count()
    )
    count_dfs = [
        log.read().select(run_no, lit(1).alias("events")),
        log.read()
        .filter(f"NOT {IS_REGISTRATION}")
        .select(run_no, lit(1).alias("other_types")),
        job.quarantined().select(run_no, lit(1).alias("rejected")),
        events_per_user.selectExpr(
            "run_no", "count - int(user_id IS NOT NULL) AS uncounted"
        ),
    ]
    breakdown_cols = ["other_types", "rejected", "uncounted"]
    per_run = (
        union_all([*stored_totals, *count_dfs])
        .fillna(0)
        .groupBy("run_no")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ["model_total", "events", *breakdown_cols]
            )
        )
    )
    # Unpartitioned windows are fine here: the input has only one row per run.
    cumulative_window = Window.orderBy("run_no")
    log_total = F.sum("events").over(Window.partitionBy())
    return per_run.select(
        "run_no",
        "model_total",
        log_total.alias("log_total"),
        (log_total - F.sum("events").over(cumulative_window)).alias("pending"),
        *(F.sum(name).over(cumulative_window).alias(name) for name in breakdown_cols),
    )


def publish_to_registrations_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: publish registrations to a new log, refresh the model and build the report."""
    log = empty_event_log(spark)
    catalog = Catalog(spark, new_scratch_path(spark, "jobs"))
    catalog.drop("registrations")
    job = catalog.define("registrations", log, Registrations())
    publish_actions(
        log, read_table(spark, data_dir, "user_actions").filter("kind = 'register'")
    )
    job.run()
    return build_registrations_report(job.read(), log.read())
