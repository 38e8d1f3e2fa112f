"""Bulk loads into the view log."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, spark_partition_id

from rangefold.operators.joins import salted_join
from rangefold.plans.job import make_temp_job
from rangefold.sources.log import view_log
from rangefold.sources.stored_log import StoredLog, create_working_copy
from rangefold.sources.tables import read_table
from rangefold.views.counts import REPORT_TIME, ViewCounts, get_top_users_today


def append_in_batches(log: StoredLog, views: DataFrame) -> DataFrame:
    """Append views in one commit, assigning each batch a contiguous id range in `batch_id` order."""
    # Order within a batch is arbitrary, so a salt splits large batches, even of identical rows.
    salted = views.withColumn("_spread", F.hash(spark_partition_id(), *views.columns))
    return log.append(salted, order=["batch_id", "_spread"])


def append_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append incoming views to a copy of the log and return them with their batch's id range."""
    source_log = view_log(spark, data_dir)
    log = create_working_copy(
        source_log, schema=f"{source_log.schema}, batch_id bigint"
    )
    appended = append_in_batches(log, read_table(spark, data_dir, "incoming_views"))
    batch_ranges = appended.groupBy("batch_id").agg(
        F.min("event_id").alias("batch_first_id"),
        F.max("event_id").alias("batch_last_id"),
    )
    return salted_join(
        appended, batch_ranges, ["batch_id"], spread_by=["event_id"]
    ).select(
        "event_id", *batch_ranges.columns, "event_time", "user_id", "response_time"
    )


def load_views_to_top_users(
    spark: SparkSession, data_dir: str, as_of: datetime | None = REPORT_TIME
) -> DataFrame:
    """Run end to end: backfill, append incoming views, refresh, return today's top three users."""
    log = create_working_copy(view_log(spark, data_dir))
    job = make_temp_job(log, ViewCounts())
    job.backfill()
    log.append(read_table(spark, data_dir, "incoming_views"))
    job.run()
    return get_top_users_today(job.read(), as_of)


def load_and_summarise(log: StoredLog, views: DataFrame) -> DataFrame:
    """Append views, then aggregate the rows read back from the log by user."""
    return (
        log.append(views)
        .groupBy("user_id")
        .agg(
            F.max("event_time").alias("event_time"),
            count("*").alias("views"),
            avg("response_time").alias("mean_response"),
        )
    )
