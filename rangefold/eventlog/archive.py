"""Archive old rows from a shared log once every job has processed them."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, zeroifnull

from rangefold.functions.buckets import timestamp_ntz_literal
from rangefold.plans.catalog import Catalog
from rangefold.plans.job import Job, JobError
from rangefold.plans.model import SqlBody, counter_table
from rangefold.plans.ranges import equal_width_range_ends
from rangefold.scratch import new_scratch_path
from rangefold.sources.log import RangeStats, event_log
from rangefold.sources.store import Table
from rangefold.sources.stored_log import StoredLog, create_working_copy
from rangefold.sources.tables import union_all
from rangefold.streaming.position import StreamPosition

EVENTS_PER_DAY = SqlBody(
    counter_table("events_per_day", key={"day": "date"}, counters={"total": "bigint"}),
    "SELECT date(created_at), count(*) FROM {log} WHERE id BETWEEN :lo AND :hi GROUP BY 1",
)


def _get_archive_table(log: StoredLog) -> Table:
    return replace(log.table, name="archive")


def archived(log: StoredLog) -> DataFrame:
    """Return the log's archived rows, unmodified."""
    return log.store.latest().read(_get_archive_table(log))


def archive(log: StoredLog, jobs: Sequence[Job], is_expired: Column) -> RangeStats:
    """Archive expired rows processed by all `jobs` (the log's consumers); return their range stats.

    The archive and log are updated atomically, so a crash cannot lose or duplicate rows. Only parts
    overlapping the archived range are rewritten. They keep their id ranges, so ids are not reused.
    """
    snapshot = log.store.latest()
    job_progress = [job.stored().progress for job in jobs]
    if not jobs or any(map(StreamPosition.feeds, job_progress)):
        raise JobError(
            "only the cursors of jobs that run by id ranges tell what may be archived"
        )
    cursors = [progress["cursor"] for progress in job_progress]
    if None in cursors:
        return RangeStats()
    is_archivable = is_expired & (col(log.id_column) <= min(cursors))
    stats = RangeStats.of(
        log.read(up_to=min(cursors)).filter(is_archivable), log.id_column
    )
    if not stats.rows:
        return stats

    parts = snapshot.parts_of(log.table)
    parts_before = [part for part in parts if part.last_id < stats.first_id]
    parts_after = [part for part in parts if part.first_id > stats.last_id]
    overlapping = parts[len(parts_before) : len(parts) - len(parts_after)]
    df = log.store.scan(log.table, overlapping)
    archive_table = _get_archive_table(log)
    written_parts = log.store.write_all(
        {
            archive_table: df.filter(is_archivable),
            log.table: df.filter(~is_archivable.eqNullSafe(True)),
        }
    )
    (retained,) = written_parts[log.table.name]
    retained = replace(
        retained, first_id=overlapping[0].first_id, last_id=overlapping[-1].last_id
    )
    new_snapshot = snapshot.adding(
        {archive_table.name: written_parts[archive_table.name]}
    )
    new_snapshot.replacing(
        {log.table.name: [*parts_before, retained, *parts_after]}
    ).commit()
    return stats


def archive_processed_events(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 3, 28)
) -> DataFrame:
    """Archive a log copy read by a fast and a slow job, catch both up, and compare daily counts."""
    log = create_working_copy(event_log(spark, data_dir))
    catalog = Catalog(spark, new_scratch_path(spark, "jobs"))
    range_ends = equal_width_range_ends(log)
    jobs = {
        name: catalog.define(name, log, EVENTS_PER_DAY) for name in ("fast", "slow")
    }
    jobs["fast"].run(range_ends[2])
    jobs["slow"].run(range_ends[1])
    is_expired = col("created_at") < timestamp_ntz_literal(cutoff)
    # The second call simulates a retry and is a no-op.
    for _ in range(2):
        archive(log, list(jobs.values()), is_expired)
    for job in jobs.values():
        job.run()

    day = to_date("created_at").alias("day")
    counts = union_all(
        [
            archived(log).select(day, lit(1).alias("archived")),
            log.read().select(
                day, lit(1).alias("kept"), is_expired.cast("int").alias("held_back")
            ),
            *(job.read().toDF("day", f"{name}_total") for name, job in jobs.items()),
        ]
    )
    sums = (zeroifnull(F.sum(name)).alias(name) for name in counts.columns[1:])
    return counts.groupBy("day").agg(*sums)
