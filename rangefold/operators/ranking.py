"""Top-k rankings and exact medians."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import avg, expr, row_number

from rangefold.operators.ordered import add_row_numbers


def top(df: DataFrame, k: int, order: Sequence[str | Column]) -> DataFrame:
    """Return the top `k` rows with their rank in `place`. Each task emits only its own top `k`."""
    rank = row_number().over(Window.orderBy(*order))
    return df.orderBy(*order).limit(k).select(rank.alias("place"), "*")


def top_per_group(
    df: DataFrame, k: int, by: Sequence[str], order: Sequence[str | Column]
) -> DataFrame:
    """Return the top `k` rows of each group with their rank in `place`.

    Spark applies rank limits of up to 1,000 before the shuffle, so large groups do not cause skew.
    """
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order))
    return df.withColumn("place", rank).filter(f"place <= {k:d}")


def exact_median(
    df: DataFrame, value_col: str, by: Sequence[str], tie_break: str
) -> DataFrame:
    """Return each group's `median` of non-null values, averaging the middle two for even counts.

    Spark's built-in `median` buffers all of a group's values in one task. This uses a distributed
    sort and selects the middle rows by position; `tie_break` spreads equal values across tasks.
    """
    order = [*by, value_col, tie_break]
    numbered_df, _ = add_row_numbers(
        df.select(*order).dropna(subset=[value_col]), order, "_place"
    )
    median_positions_df = (
        numbered_df.groupBy(*by)
        .agg(expr("min(_place) + max(_place) AS _twice"))
        .selectExpr("explode(sequence(_twice div 2, (_twice + 1) div 2)) AS _place")
    )
    median_rows_df = numbered_df.join(median_positions_df, "_place", "left_semi")
    return median_rows_df.groupBy(*by).agg(avg(value_col).alias("median"))
