"""Registration model maintenance: stored SQL jobs and quarantine replay."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when, zeroifnull

from rangefold.eventlog.publishing import empty_event_log
from rangefold.functions.payload import set_json_field, with_json_fields
from rangefold.plans.catalog import Catalog
from rangefold.plans.job import make_temp_job
from rangefold.plans.model import SqlBody
from rangefold.plans.ranges import equal_width_range_ends
from rangefold.registrations.models import (
    REGISTRATIONS,
    Registrations,
    accepted,
    bucket,
)
from rangefold.scratch import new_scratch_path
from rangefold.sources.log import event_log

REGISTRATIONS_BODY = """
    SELECT timestampadd(MINUTE, 60 * hour(created_at) + minute(created_at),
                        to_timestamp_ntz(date(created_at))),
           source, count(DISTINCT parse_int32(user_id))
    FROM (SELECT created_at, json_field(data, 'source') AS source,
                 json_field(data, 'user_id') AS user_id
          FROM {log} WHERE id BETWEEN :lo AND :hi AND event_type = 'UserRegistered')
    WHERE source IS NOT NULL AND (user_id IS NULL OR parse_int32(user_id) IS NOT NULL)
    GROUP BY 1, 2"""


def stored_sql_job(
    spark: SparkSession, data_dir: str, body: str = REGISTRATIONS_BODY
) -> DataFrame:
    """Backfill a SQL job on half the log, then resume it by name from a new `Catalog` per range."""
    source_log = event_log(spark, data_dir)
    log = empty_event_log(spark)
    catalog_path = new_scratch_path(spark, "jobs")
    _, backfill_end, *remaining_ends = equal_width_range_ends(source_log)
    log.copy_from(source_log, backfill_end)
    backfilled = (
        Catalog(spark, catalog_path)
        .rebuild("signups", log, SqlBody(REGISTRATIONS, body))
        .read()
    )
    for end in remaining_ends:
        log.copy_from(source_log, end)
        Catalog(spark, catalog_path).run("signups")
    final_totals = Catalog(spark, catalog_path)["signups"].read()
    initial_totals = backfilled.withColumnRenamed("total", "backfilled")
    return initial_totals.join(final_totals, list(REGISTRATIONS.key), "right")


def name_missing_source(events: DataFrame) -> DataFrame:
    """Set the source to 'unknown' in payloads that have no source or are not JSON objects."""
    repaired_payload = set_json_field("data", "source", lit("unknown"))
    payload = when(col("_source").isNull(), repaired_payload).otherwise(col("data"))
    return (
        with_json_fields(events, "data", _source="source")
        .withColumn("data", payload)
        .drop("_source")
    )


def quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    repair: Callable[[DataFrame], DataFrame] = name_missing_source,
) -> DataFrame:
    """Repair and replay quarantined registrations twice, and return the totals before and after."""
    job = make_temp_job(event_log(spark, data_dir), Registrations())
    job.backfill()
    initial_totals = job.read().withColumnRenamed("total", "total_before")
    job.replay_quarantine(repair)
    job.replay_quarantine(repair)
    recovered_counts = (
        accepted(job.released()).groupBy(bucket("minute"), "source").count()
    )
    join_keys = list(REGISTRATIONS.key)
    joined = (
        job.read()
        .join(initial_totals, join_keys, "left")
        .join(recovered_counts, join_keys, "left")
    )
    return joined.select(
        *join_keys, "total_before", zeroifnull("count").alias("recovered"), "total"
    )
