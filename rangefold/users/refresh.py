"""User-status jobs: refresh, merge, restart and rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, desc, expr, zeroifnull

from rangefold.eventlog.events import with_user
from rangefold.eventlog.publishing import publish_actions
from rangefold.operators.fold import Reducer
from rangefold.operators.ranking import top
from rangefold.plans.catalog import Catalog
from rangefold.plans.history import (
    interrupt_and_resume,
    run_in_ranges,
    strict_run_report,
)
from rangefold.plans.job import make_temp_job
from rangefold.plans.model import Projection
from rangefold.plans.ranges import DEFAULT_RUN_COUNT, equal_width_range_ends
from rangefold.scratch import new_scratch_path
from rangefold.sources.log import event_log
from rangefold.sources.stored_log import create_working_copy
from rangefold.sources.tables import read_table
from rangefold.users.reducers import STATUS_TALLY
from rangefold.users.status import UserStatus


def user_status_refresh(
    spark: SparkSession, data_dir: str, num_runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Build each user's status incrementally, quarantining events that cannot be applied."""
    job = make_temp_job(event_log(spark, data_dir), UserStatus())
    run_in_ranges(job, num_runs)
    return job.read()


def user_status_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the log into the initial users snapshot and count duplicate registrations per user."""
    job = make_temp_job(event_log(spark, data_dir), UserStatus())
    initial_users = job.create(
        opening=read_table(spark, data_dir, "opening_users")
    ).read()
    job.run()
    job.compact()
    duplicates = with_user(job.quarantined().filter("reason = 'duplicate_user'"))
    conflicts = duplicates.groupBy(col("user_id").alias("id")).count()
    return (
        job.read()
        .join(initial_users.withColumnRenamed("status", "old_status"), "id", "left")
        .join(conflicts, "id", "left")
        .select("id", "old_status", "status", zeroifnull("count").alias("conflicts"))
    )


def user_status_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's status after a crash between write and commit, and after recovery."""
    log = event_log(spark, data_dir)
    status_at_stop, job = interrupt_and_resume(
        make_temp_job(log, UserStatus()), equal_width_range_ends(log), stop_in=3
    )
    joined = job.read().join(
        status_at_stop.withColumnRenamed("status", "status_at_stop"), "id", "left"
    )
    return joined.select("id", "status_at_stop", "status")


def user_status_strict_runs(
    spark: SparkSession, data_dir: str, num_runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Run in strict mode, where a duplicate registration or invalid user fails its whole range."""

    def count_users(users: DataFrame) -> DataFrame:
        unregistered_expr = "count_if(status = 'unregistered') AS unregistered"
        return users.selectExpr("count(*) AS users", unregistered_expr)

    job = make_temp_job(event_log(spark, data_dir), UserStatus(), strict=True)
    return strict_run_report(job, count_users, num_runs)


def replace_reducer_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each user's status before and after a rebuild that allows re-registration."""
    catalog = Catalog(spark, new_scratch_path(spark, "jobs"))
    log = event_log(spark, data_dir)
    old_status = catalog.rebuild("user_status", log, UserStatus()).read()
    new_status = catalog.rebuild("user_status", log, UserStatus(may_return=True)).read()
    joined = old_status.toDF("id", "old_status").join(
        new_status.toDF("id", "new_status"), "id"
    )
    return joined.withColumn("differs", expr("old_status != new_status"))


def custom_reducer_fold(
    spark: SparkSession,
    data_dir: str,
    reducer: Reducer = STATUS_TALLY,
    num_runs: int = DEFAULT_RUN_COUNT,
) -> DataFrame:
    """Fold each user's events with `reducer`, persisting the state between runs."""
    job = make_temp_job(
        event_log(spark, data_dir), Projection(reducer, with_user, key="user_id")
    )
    run_in_ranges(job, num_runs)
    return job.read()


def get_newest_users(users: DataFrame, limit: int = 10) -> DataFrame:
    """Return the users with the highest ids, with their rank in `place`."""
    return top(users, limit, [desc("id")])


def publish_to_newest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run end to end: backfill, publish pending actions, refresh, return the ten newest users."""
    log = create_working_copy(event_log(spark, data_dir))
    job = Catalog(spark, new_scratch_path(spark, "jobs")).rebuild(
        "user_status", log, UserStatus()
    )
    publish_actions(log, read_table(spark, data_dir, "user_actions"))
    job.run()
    return get_newest_users(job.read())
