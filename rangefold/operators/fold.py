"""Fold each key's events in id order with a user-supplied reducer."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Mapping, Sequence
from copy import deepcopy
from dataclasses import dataclass, field
from functools import reduce
from itertools import groupby, islice
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    max_by,
    raise_error,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from rangefold.operators.ordered import with_running_aggregates, total
from rangefold.scratch import materialize
from rangefold.sources.log import RangeStats
from rangefold.sources.tables import union_all

State = Mapping[str, Any]

# Maximum events per key that a task holds: small for parallel folds, large for sequential ones.
CHUNK_SIZE = 20_000
SEQUENTIAL_CHUNK_SIZE = 500_000


@dataclass(frozen=True)
class Phases:
    """Reducer metadata that allows one key's events to be folded in parallel.

    The reducer may branch only on the state's `column`, which is always one of `values`. Each chunk
    is then folded speculatively from every phase before its start state is known. `chain(earlier,
    later)` merges the states of two consecutive chunks, where `later` started from the initial state
    but in the phase that `earlier` ended in; typically it sums the counters and keeps the later phase.
    """

    column: str
    values: Sequence[Any]
    chain: Callable[[Column, Column], Column]


@dataclass(frozen=True)
class Reducer:
    """A reducer whose `step(state, event)` returns the next state; all three are struct columns.

    Stored state is tied to the reducer's `name`, so change the name whenever the logic changes.
    """

    name: str
    state_schema: str
    initial: State
    step: Callable = field(repr=False)
    phases: Phases | None = field(default=None, repr=False)

    def typed(self, state: Column) -> Column:
        return state.cast(f"struct<{self.state_schema}>")

    def start(self, **overrides: Any) -> Column:
        values = {**self.initial, **overrides}
        names = StructType.fromDDL(self.state_schema).names
        return self.typed(struct(*(lit(values[name]) for name in names)))

    def over(self, events: Column, state: Column) -> Column:
        """Fold an array of events into `state` and return the resulting state."""
        return aggregate(
            events, state, lambda prior, event: self.typed(self.step(prior, event))
        )


class PythonReducer(Reducer):
    """A reducer whose `step` is a Python function of two dicts, for logic beyond column expressions."""

    def over(self, events: Column, state: Column) -> Column:
        step = self.step
        state_type = StructType.fromDDL(self.state_schema)

        def fold_chunks(chunks: pa.Array, start_states: pa.Array) -> pa.Array:
            pairs = zip(chunks, start_states)
            end_states = [
                reduce(step, chunk.as_py(), start.as_py()) for chunk, start in pairs
            ]
            return pa.array(end_states, to_arrow_type(state_type))

        return arrow_udf(fold_chunks, state_type)(events, state)


def fold(
    events: DataFrame,
    key: str,
    id_column: str,
    reducer: Reducer,
    prior: DataFrame,
    extent: RangeStats,
    chunk_size: int | None = None,
) -> DataFrame:
    """Return the new `state` of each key that has events, resuming from its `state` in `prior`.

    Ids must be unique and within `extent`. No task holds more than one chunk of a key's events. The
    execution strategy depends only on the reducer type:

    - With `Phases`, all chunks are folded in parallel, so a hot key adds no cost beyond its rows.
    - A `PythonReducer` streams each partition once, in order, carrying the state forward.
    - Any other reducer folds a key's chunks sequentially, since Spark can fold a column expression
      only over an array. Each additional chunk of the hottest key costs another pass.
    """
    if chunk_size is not None and chunk_size < 2:
        raise ValueError("a chunk must hold at least two events")
    event_struct = struct(
        id_column, *(name for name in events.columns if name != id_column)
    )
    keyed = events.select(key, col(id_column).alias("_id"), event_struct.alias("_item"))
    prior = prior.select(key, "state")
    if not extent.rows:
        return prior.limit(0)
    if reducer.phases:
        return _fold_parallel(
            keyed, key, reducer, prior, extent, chunk_size or CHUNK_SIZE
        )
    if isinstance(reducer, PythonReducer):
        return _fold_streaming(keyed, key, reducer, prior)
    return _fold_sequential(
        keyed, key, reducer, prior, chunk_size or SEQUENTIAL_CHUNK_SIZE
    )


def _collect_sorted_chunks(items: DataFrame, key: str, chunk_expr: str) -> DataFrame:
    """Collect `_item` structs into one array per key and chunk, sorted by their first field."""
    sorted_items = sort_array(collect_list("_item")).alias("_items")
    return items.groupBy(key, expr(chunk_expr).alias("_chunk")).agg(sorted_items)


def _fold_streaming(
    keyed: DataFrame, key: str, reducer: Reducer, prior: DataFrame
) -> DataFrame:
    """Fold in one shuffle and one pass. A key's stored state has a null id, so it sorts first."""
    step = reducer.step
    initial = dict(reducer.initial)
    schema = prior.schema.toNullable()

    def fold_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())

        def iter_final_states() -> Iterator[dict]:
            for key_value, group in groupby(rows, itemgetter(key)):
                state = deepcopy(initial)
                for row in group:
                    state = (
                        row["state"]
                        if row["_id"] is None
                        else step(state, row["_item"])
                    )
                if row["_id"] is not None:
                    yield {key: key_value, "state": state}

        states = iter_final_states()
        while state_batch := list(islice(states, CHUNK_SIZE)):
            yield pa.RecordBatch.from_pylist(state_batch, to_arrow_schema(schema))

    sorted_rows = (
        union_all([keyed, prior]).repartition(key).sortWithinPartitions(key, "_id")
    )
    return sorted_rows.mapInArrow(fold_partition, schema)


def _fold_parallel(
    keyed: DataFrame,
    key: str,
    reducer: Reducer,
    prior: DataFrame,
    extent: RangeStats,
    chunk_size: int,
) -> DataFrame:
    """Fold all chunks in parallel from every phase, then merge the outcomes with a tree reduction."""
    phases = reducer.phases
    start_states = [reducer.start(**{phases.column: value}) for value in phases.values]
    phase_values = array(*(array(start[phases.column]) for start in start_states))

    def apply_outcome(state: Column, outcomes: Column) -> Column:
        position = array_position(phase_values, array(state[phases.column])).cast("int")
        phase_error = raise_error(
            f"{reducer.name} reached a {phases.column} that it did not declare"
        )
        outcome = coalesce(get(outcomes, position - 1), phase_error)
        return reducer.typed(phases.chain(state, outcome))

    def merge_outcomes(start: Column) -> Column:
        return aggregate(
            "_items", start, lambda state, item: apply_outcome(state, item["outcomes"])
        )

    def reduce_level(
        chunks: DataFrame, fold_fn: Callable[[Column], Column]
    ) -> DataFrame:
        item = struct("_chunk", array(*map(fold_fn, start_states)).alias("outcomes"))
        return _collect_sorted_chunks(
            chunks.select(key, item.alias("_item")),
            key,
            f"_item._chunk div {chunk_size}",
        )

    def fold_events(start: Column) -> Column:
        return reducer.over(col("_items"), start)

    first_id = extent.first_id
    last_id = extent.last_id
    chunks, fold_fn, id_span = (
        _collect_sorted_chunks(keyed, key, f"(_id - {first_id}) div {chunk_size}"),
        fold_events,
        chunk_size,
    )
    while id_span <= last_id - first_id:
        chunks, fold_fn, id_span = (
            reduce_level(chunks, fold_fn),
            merge_outcomes,
            id_span * chunk_size,
        )
    state = fold_fn(coalesce("state", reducer.start()))
    return chunks.join(prior, key, "left").select(key, state.alias("state"))


def _fold_sequential(
    keyed: DataFrame, key: str, reducer: Reducer, prior: DataFrame, chunk_size: int
) -> DataFrame:
    """Fold one chunk per key in each pass, in order. The result is exact for any reducer."""
    numbered = with_running_aggregates(keyed, ["_id"], by=[key], _count=total("1"))
    chunks = materialize(
        _collect_sorted_chunks(
            numbered, key, f"(_count - 1) div {chunk_size}"
        ).sortWithinPartitions("_chunk")
    )
    last_chunk = chunks.agg(F.max("_chunk")).first()[0] or 0
    state = reducer.over(col("_items"), coalesce("state", reducer.start()))
    pass_results = []
    for chunk_index in range(last_chunk + 1):
        current_chunks = chunks.where(f"_chunk = {chunk_index}").join(
            prior.select(key, "state"), key, "left"
        )
        prior = materialize(current_chunks.select(key, "_chunk", state.alias("state")))
        pass_results.append(prior)
    return (
        union_all(pass_results)
        .groupBy(key)
        .agg(max_by("state", "_chunk").alias("state"))
    )
