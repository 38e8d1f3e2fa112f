"""Detect bursts (spikes) and silences (unexpected gaps) in each source's registrations.

Inputs are pre-aggregated by minute, so a window partitioned by source holds at most one row per
minute, regardless of that source's event volume.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lead,
    lit,
    median,
    percentile_approx,
    sequence,
    timestamp_add,
    timestamp_diff,
    try_divide,
    when,
)

from rangefold.functions.buckets import (
    seconds_between,
    ntz_bucket,
    timestamp_ntz_literal,
)
from rangefold.registrations.models import accepted, bucket, count_distinct_users
from rangefold.scratch import materialize, settled
from rangefold.sources.tables import read_table

# An hour's baseline rate is estimated from the same hour on this many days before and after it.
NEIGHBOUR_DAYS = 7
# If the log has fewer neighbouring days than this, pad the sample with the source's overall rate.
MIN_NEIGHBOUR_DAYS = 3
# Day-to-day variation exceeds sampling noise, so rates within this factor of baseline are normal.
TOLERANCE = 2.0
# Minimum anomaly score (negative log probability) to report: about one in a million.
MIN_ANOMALY_SCORE = 14.0
# A minute with this score is not a burst on its own, but can form one with adjacent minutes.
MIN_MINUTE_ANOMALY_SCORE = 4.0
# The log is active in a minute if its row rate, over DENSITY_WINDOW_RADIUS non-empty minutes on
# either side, is at least MIN_DENSITY_RATIO of the median rate.
DENSITY_WINDOW_RADIUS = 3
MIN_DENSITY_RATIO = 0.1

Period = tuple[datetime, datetime]


def _explode_to_neighbour_days(df: DataFrame, time_column: str) -> DataFrame:
    """Replicate each row to its own day and each neighbouring day; `away` is the offset in days."""
    day_offset = explode(sequence(lit(-NEIGHBOUR_DAYS), lit(NEIGHBOUR_DAYS)))
    return df.withColumn("away", day_offset).withColumn(
        time_column, timestamp_add("DAY", "away", time_column)
    )


def compute_baseline_rates(totals_df: DataFrame) -> DataFrame:
    """Compute the baseline registrations per minute, `rate`, for each source and hour.

    The baseline is the mean of the same hour over the neighbouring `days` that have data, so it
    tracks trend and daily seasonality. The hour itself is excluded and the highest neighbour is
    capped at the second highest, so a burst inflates neither its own baseline nor another day's.
    """
    hour_start = ntz_bucket("minute", "hour").alias("hour_start")
    hourly_df = totals_df.groupBy("source", hour_start).agg(
        F.sum("total").alias("total")
    )
    neighbours_df = (
        _explode_to_neighbour_days(hourly_df, "hour_start")
        .groupBy("source", "hour_start")
        .agg(
            expr("sort_array(collect_list(IF(away != 0, total, NULL)), false) AS seen")
        )
    )
    day = ntz_bucket("hour_start", "day")
    coverage_df = (
        _explode_to_neighbour_days(hourly_df.select(day.alias("day")).distinct(), "day")
        .groupBy("day")
        .agg(expr("count_if(away != 0) AS days"))
    )
    overall_rates_df = totals_df.groupBy("source").agg(
        (median("total") * count("*") / count_distinct(hour_start)).alias("overall")
    )
    padding_sql = f"array_repeat(overall, int({MIN_NEIGHBOUR_DAYS} - days))"
    winsorised_sum_sql = "aggregate(slice(seen, 2, size(seen)), zeroifnull(get(seen, 1)), (sum, n) -> sum + n)"
    return (
        neighbours_df.withColumn("day", day)
        .join(coverage_df, "day")
        .join(overall_rates_df, "source")
        .withColumn("seen", expr(f"sort_array(concat(seen, {padding_sql}), false)"))
        .withColumn(
            "rate",
            expr(f"{winsorised_sum_sql} / greatest(days, {MIN_NEIGHBOUR_DAYS}) / 60"),
        )
        .select("source", "hour_start", "rate")
    )


def _with_expected_counts(totals_df: DataFrame) -> DataFrame:
    """Add each minute's baseline `rate` and `due`, the cumulative expected count before it."""
    source_window = Window.partitionBy("source").orderBy("hour_start")
    expected_before_hour = 60 * (F.sum("rate").over(source_window) - col("rate"))
    rates_df = compute_baseline_rates(totals_df).withColumn("due", expected_before_hour)
    return (
        totals_df.withColumn("hour_start", ntz_bucket("minute", "hour"))
        .join(rates_df, ["source", "hour_start"])
        .withColumn("due", expr("due + rate * minute(minute)"))
    )


def _with_dispersion_index(minutes_df: DataFrame) -> DataFrame:
    """Add `clump`, each source's dispersion index (variance / mean) over non-outlier minutes.

    It estimates how many registrations typically arrive together, as in bulk imports. Scoring
    treats each such batch as a single arrival.
    """
    source_window = Window.partitionBy("source")
    typical_count = greatest(
        "rate", percentile_approx("total", 0.5).over(source_window)
    )
    masked_df = minutes_df.withColumn(
        "usual", when(col("total") <= 3 * typical_count, col("total"))
    )
    variance_sum = F.sum(expr("usual * (usual - rate)")).over(source_window)
    dispersion = greatest(
        try_divide(variance_sum, F.sum("usual").over(source_window)), lit(1)
    )
    return masked_df.withColumn("clump", dispersion).drop("usual")


def _detect_bursts(minutes_df: DataFrame) -> DataFrame:
    flagged_df = (
        minutes_df.withColumn("bar", TOLERANCE * greatest("rate", lit(1 / 60)))
        .filter("total > bar")
        # The score is derived from the Chernoff bound on a Poisson count.
        .withColumn("surprise", expr("(total * ln(total / bar) - total + bar) / clump"))
        .filter(col("surprise") >= MIN_MINUTE_ANOMALY_SCORE)
    )
    # Gaps and islands: the minute minus its row number is constant across consecutive minutes.
    row_number = F.row_number().over(Window.partitionBy("source").orderBy("minute"))
    return (
        flagged_df.withColumn("stretch", timestamp_add("MINUTE", -row_number, "minute"))
        .groupBy("source", "stretch")
        .agg(
            lit("burst").alias("kind"),
            F.min("minute").alias("starts_at"),
            expr("max(minute) + INTERVAL 1 MINUTE AS ends_at"),
            F.sum("total").alias("observed"),
            F.sum("rate").alias("expected"),
            F.sum("surprise").alias("surprise"),
        )
        .filter(col("surprise") >= MIN_ANOMALY_SCORE)
        .drop("stretch")
    )


def _detect_silences(minutes_df: DataFrame) -> DataFrame:
    period_window = Window.partitionBy("source", "period").orderBy("minute")
    expected = col("due") - lag(expr("due + rate")).over(period_window)
    gaps_df = minutes_df.select(
        "source",
        lit("silence").alias("kind"),
        lag(expr("minute + INTERVAL 1 MINUTE")).over(period_window).alias("starts_at"),
        col("minute").alias("ends_at"),
        lit(0).alias("observed"),
        expected.alias("expected"),
        (expected / TOLERANCE / col("clump")).alias("surprise"),
    )
    return gaps_df.filter(col("surprise") >= MIN_ANOMALY_SCORE)


def find_active_periods(log_df: DataFrame) -> list[Period]:
    """Return the first and last minute of each period with dense `created_at` timestamps.

    Clock skew and late-arriving rows mean no single row reliably marks the log's start or end. A
    gap of at least NEIGHBOUR_DAYS starts a new period, which also bounds the number of periods.
    """
    minutes_df = (
        log_df.groupBy(ntz_bucket("created_at", "minute").alias("minute"))
        .count()
        .dropna()
    )
    time_window = Window.orderBy("minute")
    rolling_df = minutes_df.select(
        "minute",
        lag("minute", DENSITY_WINDOW_RADIUS).over(time_window).alias("since"),
        lead("minute", DENSITY_WINDOW_RADIUS).over(time_window).alias("until"),
        F.sum("count")
        .over(time_window.rowsBetween(-DENSITY_WINDOW_RADIUS, DENSITY_WINDOW_RADIUS))
        .alias("rows"),
    )
    row_rate = col("rows") / seconds_between("since", "until").cast("double")
    is_dense = row_rate >= MIN_DENSITY_RATIO * median(row_rate).over(
        Window.partitionBy()
    )
    dense_df = rolling_df.select("minute", is_dense.alias("is_dense")).filter(
        "is_dense"
    )
    gap_days = timestamp_diff("DAY", lag("minute").over(time_window), "minute")
    period_id = count_if(col("pause") >= NEIGHBOUR_DAYS).over(time_window)
    period_groups = (
        dense_df.withColumn("pause", gap_days)
        .withColumn("stretch", period_id)
        .groupBy("stretch")
    )
    return sorted(
        row[1:] for row in period_groups.agg(F.min("minute"), F.max("minute")).collect()
    )


def find_anomalies(totals_df: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Return one row per contiguous burst or silence in the minute totals; `ends_at` is exclusive.

    Silences are detected only within the log's active `periods`. A source that stops permanently
    is reported as silent until the end of its period.
    """
    period_ends = array(*(timestamp_ntz_literal(end) for _, end in periods)).cast(
        "array<timestamp_ntz>"
    )
    sources_df = totals_df.select("source").distinct()
    sentinels_df = sources_df.select(
        "source", explode(period_ends).alias("minute"), lit(0).alias("total")
    )
    padded_df = totals_df.filter("total > 0").unionByName(sentinels_df)
    minutes_df = materialize(_with_dispersion_index(_with_expected_counts(padded_df)))
    period_conditions = [
        col("minute").between(timestamp_ntz_literal(start), timestamp_ntz_literal(end))
        for start, end in periods
    ]
    period_id = array_position(array(*period_conditions).cast("array<boolean>"), True)
    in_period_df = minutes_df.withColumn("period", period_id).filter("period > 0")
    anomalies_df = _detect_bursts(minutes_df).unionByName(
        _detect_silences(in_period_df)
    )
    duration_minutes = seconds_between("starts_at", "ends_at") / 60
    return anomalies_df.withColumn("minutes", duration_minutes.cast("bigint"))


@settled
def registration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find intervals in which a source's registrations spiked or unexpectedly dropped to zero."""
    events_df = read_table(spark, data_dir, "domain_events")
    totals_df = materialize(count_distinct_users(accepted(events_df), bucket("minute")))
    return find_anomalies(totals_df, find_active_periods(events_df))


@settled
def partner_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find bursts and outages in the sign-ups reported by partner sites."""
    signups_df = read_table(spark, data_dir, "partner_signups")
    totals_df = (
        signups_df.dropna()
        .groupBy(bucket("minute"), "source")
        .agg(count("*").alias("total"))
    )
    return find_anomalies(materialize(totals_df), find_active_periods(signups_df))
