"""A forward as-of join: match each left row to the next right row, such as a tick or range end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    lit,
    percentile_approx,
    sequence,
    struct,
    width_bucket,
    zeroifnull,
)
from pyspark.sql.types import DataType, TimestampNTZType

from rangefold.functions.buckets import EPOCH, timestamp_ntz_literal
from rangefold.operators.joins import broadcast_if_small
from rangefold.operators.ordered import highest, with_running_aggregates
from rangefold.scratch import materialize


def asof_join_forward(
    left: DataFrame, right: DataFrame, on: str, inclusive: bool = True
) -> DataFrame:
    """Add `mark`: the `right` row with the smallest `on` greater than the left row's, or null.

    With `inclusive`, an equal value also matches. `on` is an integer or time column that is unique
    in `right`. Its range is split into about one bucket per right row, and each right row is
    replicated to the buckets between it and its predecessor. `left` then needs only an equi-join on
    the bucket, and is not shuffled if `right` is small enough to broadcast.
    """
    key_type = right.schema[on].dataType
    right = materialize(right.dropna(subset=on).select(on, struct("*").alias("mark")))
    quartiles_expr = percentile_approx(
        _to_ordered_double(col(on), key_type), [0.25, 0.75]
    )
    count, quartiles = right.select(F.count("*"), quartiles_expr).first()
    # Outliers far outside the interquartile range fall into the unbounded bucket at either end.
    q1, q3 = quartiles or (0.0, 0.0)
    margin = max(q3 - q1, abs(q3) * 1e-9, 1.0)

    def to_bucket(value: Column) -> Column:
        bounds = map(lit, (q1 - margin, q3 + margin, count + 1))
        return width_bucket(_to_ordered_double(value, key_type), *bounds)

    bucket_range = sequence(zeroifnull(to_bucket(col("_previous"))), to_bucket(col(on)))
    intervals = with_running_aggregates(
        right, [on], _previous=highest(f"`{on}`", frame="before")
    )
    bucketed = materialize(
        intervals.select(explode(bucket_range).alias("_bucket"), "_previous", "mark")
    )

    left_key = col(on)
    prev_key = col("_previous")
    right_key = col("mark")[on]
    if inclusive:
        in_interval = (prev_key.isNull() | (prev_key < left_key)) & (
            left_key <= right_key
        )
    else:
        in_interval = (prev_key.isNull() | (prev_key <= left_key)) & (
            left_key < right_key
        )
    join_condition = (to_bucket(left_key) == col("_bucket")) & in_interval
    return left.join(broadcast_if_small(bucketed), join_condition, "left").drop(
        "_bucket", "_previous"
    )


def _to_ordered_double(value: Column, data_type: DataType) -> Column:
    """Convert the value to a double using a monotonically non-decreasing mapping."""
    if isinstance(data_type, TimestampNTZType):
        value = (value - timestamp_ntz_literal(EPOCH)).cast("bigint")
    return value.cast("double")
