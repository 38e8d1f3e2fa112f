"""Reports on registrations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    count,
    desc,
    expr,
    inline,
    lit,
    struct,
    to_date,
    try_divide,
)

from rangefold.functions.buckets import ntz_bucket
from rangefold.operators.ordered import add_row_numbers
from rangefold.plans.ranges import (
    DEFAULT_RUN_COUNT,
    equal_width_range_ends,
    range_number,
)
from rangefold.registrations.models import accepted, bucket, count_distinct_users
from rangefold.sources.log import event_log
from rangefold.sources.tables import read_table


def grand_total(totals: DataFrame) -> DataFrame:
    """Return one row with `model_total`, the sum of all totals (0 for an empty model)."""
    return totals.selectExpr("coalesce(sum(total), 0) AS model_total")


def build_registrations_report(totals: DataFrame, events: DataFrame) -> DataFrame:
    """Add `line_no` (latest minute first) and the model and log grand totals to each row."""
    numbered_totals, _ = add_row_numbers(
        totals, [desc("minute"), asc("source")], "line_no"
    )
    return numbered_totals.withColumns(
        {
            "model_total": grand_total(totals).scalar(),
            "log_total": events.select(count("*")).scalar(),
        }
    )


def registrations_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up minute totals to hours and days, with each source's share of the period total."""
    registrations = accepted(read_table(spark, data_dir, "domain_events"))
    minute_totals = count_distinct_users(registrations, bucket("minute"))
    period_structs = [
        struct(
            lit(grain).alias("grain"), ntz_bucket("minute", grain).alias("period_start")
        )
        for grain in ("hour", "day")
    ]
    period_keys = ["grain", "period_start"]
    totals = (
        minute_totals.select(inline(array(*period_structs)), "source", "total")
        .groupBy(*period_keys, "source")
        .agg(F.sum("total").alias("total"))
    )
    period_totals = totals.groupBy(*period_keys).agg(
        F.sum("total").alias("all_sources")
    )
    share = try_divide("total", "all_sources").alias("share")
    return totals.join(period_totals, period_keys).select(*totals.columns, share)


def registrations_overcount(
    spark: SparkSession, data_dir: str, runs: int = DEFAULT_RUN_COUNT
) -> DataFrame:
    """Compute the overcount per day and source caused by summing per-range distinct user counts."""
    log = event_log(spark, data_dir)
    run_no = range_number("id", equal_width_range_ends(log, runs))
    distinct_run_count = sum(
        F.max((run_no == number).cast("int")) for number in range(1, runs + 1)
    )
    per_user = (
        accepted(log.read())
        .groupBy(to_date("created_at").alias("day"), "source", "user_id")
        .agg(count("*").alias("events"), distinct_run_count.alias("runs"))
    )
    totals = per_user.groupBy("day", "source").agg(
        F.sum("events").alias("events"),
        expr("sum(IF(user_id IS NULL, 0, runs)) AS added_total"),
        count("user_id").alias("exact_total"),
    )
    return totals.withColumn("overcount", expr("added_total - exact_total"))
