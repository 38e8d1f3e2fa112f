"""Distributed row numbering and running aggregates.

A window processes each group in a single task, which does not scale to a full log or a hot key.
These operators range-partition rows by both group key and sort order into evenly sized blocks.
Each block is processed independently, and one or two summary rows per block carry values across
block boundaries.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    asc,
    broadcast,
    col,
    desc,
    expr,
    greatest,
    least,
    monotonically_increasing_id,
    struct,
    zeroifnull,
)

from rangefold.scratch import materialize

# monotonically_increasing_id() stores the row number in this many low bits, below the partition id.
_ROW_BITS = 33


def add_row_numbers(
    rows: DataFrame, order: Sequence[str | Column], output_col: str, start: int = 1
) -> tuple[DataFrame, int]:
    """Return the rows numbered consecutively in `order`, along with the row count.

    An empty `order` skips the shuffle.
    """
    if order:
        rows = rows.repartitionByRange(*order).sortWithinPartitions(*order)
    # Range boundaries are resampled on every action, so materialize before counting.
    blocks_df = materialize(rows.withColumn("_serial", monotonically_increasing_id()))
    block_id_sql = f"int(shiftright(_serial, {_ROW_BITS}))"
    block_sizes = dict(blocks_df.groupBy(expr(block_id_sql)).count().collect())
    ordered_sizes = (
        block_sizes.get(block_id, 0) for block_id in range(max(block_sizes, default=0))
    )
    offsets_sql = ", ".join(
        f"{offset}L" for offset in accumulate(ordered_sizes, initial=start)
    )
    row_number = expr(
        f"array({offsets_sql})[{block_id_sql}] + (_serial & {2**_ROW_BITS - 1})"
    )
    return blocks_df.withColumn(output_col, row_number).drop("_serial"), sum(
        block_sizes.values()
    )


Frame = Literal["through", "before", "after"]


@dataclass(frozen=True)
class RunningAggregate:
    """An aggregate of a SQL expression over rows 'before', 'through' or 'after' the current row.

    `combine` merges two partial aggregates, either of which may be null.
    """

    value: str
    frame: Frame
    aggregate: Callable[[Column], Column]
    combine: Callable[[str, str], Column]

    def whole(self) -> Column:
        """Return the aggregate over all rows of a group."""
        return self.aggregate(expr(self.value))

    def over(
        self, value: Column, partition_cols: Sequence[str], order: Sequence[str]
    ) -> Column:
        # Spark recomputes an unbounded-following frame for every row, so reverse the sort instead.
        direction = desc if self.frame == "after" else asc
        window = Window.partitionBy(*partition_cols).orderBy(*map(direction, order))
        frame_end = Window.currentRow if self.frame == "through" else -1
        return self.aggregate(value).over(
            window.rowsBetween(Window.unboundedPreceding, frame_end)
        )


def total(value: str, frame: Frame = "through") -> RunningAggregate:
    """Define a running sum, which is 0 if there are no non-null values."""
    return RunningAggregate(
        value, frame, F.sum, lambda left, right: zeroifnull(left) + zeroifnull(right)
    )


def highest(value: str, frame: Frame = "through") -> RunningAggregate:
    """Define a running maximum. For a struct starting with the sort key, this is the last value."""
    return RunningAggregate(value, frame, F.max, greatest)


def running_min(value: str, frame: Frame = "through") -> RunningAggregate:
    """Define a running minimum. For a struct starting with the sort key, this is the first value."""
    return RunningAggregate(value, frame, F.min, least)


def with_running_aggregates(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Add a column per aggregate, equivalent to a window partitioned on `by` and sorted on `order`.

    Rows with equal sort keys stay in one block, so `order` should be nearly unique.
    """
    return with_running_aggregates_in_blocks(rows, order, by, **aggregates).drop(
        "_block", "_all"
    )


def with_running_aggregates_in_blocks(
    rows: DataFrame,
    order: Sequence[str],
    by: Sequence[str] = (),
    **aggregates: RunningAggregate,
) -> DataFrame:
    """Like `with_running_aggregates`, but retain the block columns.

    The result can be filtered, persisted and passed back in to add more aggregates over the same
    order without a shuffle.
    """
    blocks_df = partitioned_df = rows
    if "_block" not in rows.columns:
        ranged_df = rows.repartitionByRange(*by, *order)
        blocks_df = materialize(
            ranged_df.selectExpr("*", "spark_partition_id() AS _block", "true AS _all")
        )
        partitioned_df = blocks_df.repartitionById(
            max(len(blocks_df.inputFiles()), 1), "_block"
        )
    block_aggs = {
        name: agg.over(expr(agg.value), ["_block", *by], order)
        for name, agg in aggregates.items()
    }

    # Safe to broadcast: at most two rows per shuffle partition, regardless of input size.
    carryover_df = broadcast(_compute_block_carryover(blocks_df, by, aggregates))
    join_condition = " AND ".join(
        f"`{name}` <=> _carried.`{name}`" for name in ["_block", *by]
    )
    merged_aggs = {
        name: agg.combine(name, f"_carried.{name}") for name, agg in aggregates.items()
    }
    joined_df = partitioned_df.withColumns(block_aggs).join(
        carryover_df, expr(join_condition), "left"
    )
    return joined_df.withColumns(merged_aggs).drop("_carried")


def _compute_block_carryover(
    blocks_df: DataFrame, by: Sequence[str], aggregates: Mapping[str, RunningAggregate]
) -> DataFrame:
    """Compute the partial aggregates that other blocks contribute to each block.

    Only a block's first and last groups are included, since no other group can span blocks.
    """
    if by:
        key = struct(*by)
        bounds_df = blocks_df.groupBy("_block").agg(
            array(F.min(key), F.max(key)).alias("_edges")
        )
        blocks_df = blocks_df.join(broadcast(bounds_df), "_block").filter(
            array_contains("_edges", key)
        )
    group_cols = list(by) or ["_all"]
    summaries_df = blocks_df.groupBy("_block", *group_cols).agg(
        *(agg.whole().alias(name) for name, agg in aggregates.items())
    )
    carryover_cols = []
    for name, agg in aggregates.items():
        cross_block_agg = replace(
            agg, frame="after" if agg.frame == "after" else "before"
        )
        carryover_cols.append(
            cross_block_agg.over(col(name), group_cols, ["_block"]).alias(name)
        )
    return summaries_df.select(struct("_block", *by, *carryover_cols).alias("_carried"))
