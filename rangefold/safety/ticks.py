"""Safe watermarks for each scheduled refresh (tick), derived from the write history.

Writers allocate ids in order but commit in any order. An id is *safe* once its write and all writes
with lower ids have committed or rolled back. An id with no write does not block the watermark.

Comparing every tick with every write would be quadratic. Instead, writes are scanned once in id
order, aggregated by the first tick that sees them, and then accumulated over ticks in time order.
"""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from rangefold.operators.asof import asof_join_forward
from rangefold.operators.ordered import (
    RunningAggregate,
    highest,
    with_running_aggregates,
    total,
)
from rangefold.sources.tables import union_all


def compute_safe_watermarks(
    writes: DataFrame, counted_ids: DataFrame | None = None
) -> DataFrame:
    """Return each safe write's id (`safe_id`) and the time it became safe (`at`).

    `safe_count` is the number of `counted_ids` up to and including that id.
    """
    input_dfs = [writes.selectExpr("id", "true AS is_write", "ended_at")]
    if counted_ids is not None:
        input_dfs.append(counted_ids.selectExpr("id", "false AS is_write"))
    cumulative = with_running_aggregates(
        union_all(input_dfs),
        ["id", "is_write"],
        at=highest("ended_at"),
        still_open=total("int(is_write AND ended_at IS NULL)"),
        safe_count=total("int(NOT is_write)"),
    )
    safe_writes = cumulative.filter("is_write AND still_open = 0")
    return safe_writes.selectExpr("at", "id AS safe_id", "safe_count")


def aggregate_as_of_ticks(
    ticks: DataFrame, updates: DataFrame, **measures: RunningAggregate
) -> DataFrame:
    """Compute `measures` for each tick over all `updates` with `at <= fired_at`.

    Ticks are ordered by time and then id, and a 'before' frame gives the previous tick's value.
    """
    tick_times = ticks.groupBy(col("fired_at").alias("at")).agg(
        F.min("tick_id").alias("tick_id")
    )
    per_tick = (
        asof_join_forward(updates, tick_times, on="at")
        .groupBy("mark.tick_id")
        .agg(*(measure.whole().alias(f"_{name}") for name, measure in measures.items()))
    )
    running_aggs = {
        name: replace(measure, value=f"_{name}") for name, measure in measures.items()
    }
    cumulative = with_running_aggregates(
        ticks.join(per_tick, "tick_id", "left"), ["fired_at", "tick_id"], **running_aggs
    )
    return cumulative.select("tick_id", "fired_at", *measures)


def get_range_ends(ticks: DataFrame, writes: DataFrame) -> DataFrame:
    """Return each scheduled range's end `id` and the `fired_at` of the first tick to reach it."""
    watermarks = aggregate_as_of_ticks(
        ticks, compute_safe_watermarks(writes), id=highest("safe_id")
    )
    return watermarks.dropna().groupBy("id").agg(F.min("fired_at").alias("fired_at"))
