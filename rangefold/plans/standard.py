"""Registry of the built-in jobs."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from rangefold.eventlog.tally import EventTally
from rangefold.parallel import run_concurrently
from rangefold.plans.catalog import Catalog
from rangefold.plans.history import prepend_literal_columns, summarise_run
from rangefold.plans.ranges import equal_width_range_ends
from rangefold.registrations.models import (
    ExactRegistrations,
    Registrations,
    SketchedRegistrations,
)
from rangefold.scratch import new_scratch_path
from rangefold.sources.log import event_log, view_log
from rangefold.sources.tables import union_all
from rangefold.users.changes import StatusChanges
from rangefold.users.status import UserStatus, UserStatusAnyOrder
from rangefold.views.counts import ViewCounts

# Job name -> (function that opens its log from a data directory, model).
STANDARD_JOBS = {
    "view_counts": (view_log, ViewCounts()),
    "registrations": (event_log, Registrations()),
    "registrations_exact": (event_log, ExactRegistrations()),
    "registrations_sketched": (event_log, SketchedRegistrations()),
    "user_status": (event_log, UserStatus()),
    "user_status_any_order": (event_log, UserStatusAnyOrder()),
    "status_changes": (event_log, StatusChanges()),
    "event_tally": (event_log, EventTally()),
}

# Job name -> the quarters of the log's id range after which the job runs.
STAGGERED_SCHEDULE = {
    "view_counts": (1, 2, 3, 4),
    "registrations": (2, 4),
    "user_status": (1, 4),
}


def run_named_jobs(
    spark: SparkSession,
    data_dir: str,
    schedule: Mapping[str, Sequence[int]] = STAGGERED_SCHEDULE,
) -> DataFrame:
    """Run the named jobs, each with its own schedule and cursor, and summarise every run."""
    catalog = Catalog(spark, new_scratch_path(spark, "jobs"))

    def run_scheduled_job(name: str) -> DataFrame:
        log_factory, model = STANDARD_JOBS[name]
        job = catalog.define(name, log_factory(spark, data_dir), model)
        range_ends = equal_width_range_ends(job.log)
        reports = []
        for quarter_no in schedule[name]:
            run = catalog.run(name, up_to=range_ends[quarter_no - 1])
            reports.append(
                prepend_literal_columns(
                    summarise_run(name, job, run), quarter_no=quarter_no
                )
            )
        return union_all(reports)

    reports = run_concurrently(
        spark, [partial(run_scheduled_job, name) for name in schedule]
    )
    return union_all(reports).selectExpr("job_name", "* EXCEPT (job_name)")
