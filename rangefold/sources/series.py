"""Synthetic view events for sizing a log and its jobs before real traffic arrives."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit, rint, shiftrightunsigned, xxhash64

from rangefold.functions.buckets import instant


def _uniform(seed: int, salt: str) -> Column:
    """Hash the row id to a uniform value in [0, 1) that is independent of partitioning."""
    return shiftrightunsigned(xxhash64("id", lit(seed), lit(salt)), 11) / 2**53


def generate_random_views(
    spark: SparkSession,
    count: int,
    as_of: datetime | None = None,
    highest_user: int = 100,
    seed: int = 0,
) -> DataFrame:
    """Generate `count` views at `as_of` (default: now) with user ids from 0 to `highest_user`.

    User ids are rounded uniform values, so the two endpoints are half as likely as the others.
    """
    return spark.range(1, count + 1).select(
        instant(as_of).alias("event_time"),
        rint(_uniform(seed, "user") * highest_user).cast("bigint").alias("user_id"),
        _uniform(seed, "response").alias("response_time"),
    )
