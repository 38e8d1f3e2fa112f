"""Fan out one event stream to several jobs without rescanning and reparsing each batch per job."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct, when

from rangefold.eventlog.events import IS_REGISTRATION, IS_USER_EVENT, with_user
from rangefold.eventlog.tally import EventTally
from rangefold.parallel import run_concurrently
from rangefold.plans.job import Job
from rangefold.plans.model import repartition_if_needed
from rangefold.registrations.models import REJECTION_REASON, Registrations
from rangefold.scratch import cache_in_scope, working_scope
from rangefold.sources.log import RangeStats
from rangefold.streaming.position import StreamPosition
from rangefold.users.status import UserStatus

# These models need only the projected columns. All others, including subclasses, get full events.
_PROJECTION_MODELS = (EventTally, Registrations, UserStatus)


class EventFanOutSink:
    """A sink that reads each batch of events and computes its range stats once for all `jobs`.

    Each job still commits separately, and offsets are stored in the first job's checkpoint.
    """

    def __init__(self, jobs: Sequence[Job]):
        self._jobs = jobs

    @property
    def checkpoint(self) -> str:
        return self._jobs[0].checkpoint

    def take_batch(self, batch_df: DataFrame, position: StreamPosition) -> None:
        with working_scope():
            projected_df, stats = _cache_projection(batch_df)

            def process_batch(job: Job) -> None:
                uses_projection = type(job.model) in _PROJECTION_MODELS
                job.take_batch(
                    batch_df, position, stats, projected_df if uses_projection else None
                )

            run_concurrently(
                batch_df.sparkSession,
                [partial(process_batch, job) for job in self._jobs],
            )


def _cache_projection(events_df: DataFrame) -> tuple[DataFrame, RangeStats]:
    """Return the cached event projection, whose large columns are mostly null, and its stats."""
    parsed_df = cache_in_scope(_project_events(events_df))
    stats = RangeStats.of(parsed_df, "id")
    projected_df = repartition_if_needed(parsed_df, "id", stats)
    if projected_df is not parsed_df:
        # Materialize the cache now, or the jobs would race to fill it and each would compute it.
        cache_in_scope(projected_df).count()
    return projected_df.select("*", "rest.*").drop("rest"), stats


def _project_events(events_df: DataFrame) -> DataFrame:
    """Select each event's id, type and timestamp, plus the user and source for user events.

    Only rejected registrations keep their other columns, in the `rest` struct, for quarantining.
    """
    base_columns = ("id", "event_type", "created_at")
    output_columns = (*base_columns, "user_id", "bad_user", "source")
    is_rejected = expr(f"{IS_REGISTRATION} AND {REJECTION_REASON} IS NOT NULL")
    quarantine_struct = when(
        is_rejected, struct(*events_df.drop(*base_columns).columns)
    ).alias("rest")
    user_payloads_df = events_df.withColumn(
        "data", expr(f"IF({IS_USER_EVENT}, data, NULL)")
    )
    return with_user(user_payloads_df, "source").select(
        *output_columns, quarantine_struct
    )
