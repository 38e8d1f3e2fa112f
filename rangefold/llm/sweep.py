"""A sort-merge join of keys to all their matching prefixes.

The keys that start with a prefix form one interval of the sorted keys, and two such intervals are
nested or disjoint. A single sweep over prefixes and keys, sorted together, therefore finds all
matches with a stack: pop intervals that have ended, push each prefix, and emit the stack at each key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    collect_list,
    explode,
    inline,
    least,
    left,
    length,
    monotonically_increasing_id,
    shiftright,
    sort_array,
    struct,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, StructType

from rangefold.llm.columns import let, positions
from rangefold.operators.joins import salted_join
from rangefold.scratch import materialize

# Sorted rows are processed in blocks of 2 ** _BLOCK_BITS rows, regardless of key skew.
_BLOCK_BITS = 8


def prefix_join(points: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Join `points` (key, point) to `prefixes` (key, prefix). Keys in `prefixes` must be unique.

    Keys are non-null strings; `point` and `prefix` are non-null payloads. Returns one row per
    point: `serial` (unique), `point`, and `stack` (matching prefix payloads, shortest prefix first).
    """
    rows = points.unionByName(prefixes, allowMissingColumns=True)
    # The hash lets range partitioning split a hot key across partitions.
    sort_cols = ["key", col("prefix").isNull(), xxhash64("point")]
    sorted_rows = rows.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
    row_id = monotonically_increasing_id().alias("serial")
    rows = materialize(sorted_rows.select("key", row_id, "point", "prefix"))
    rows = rows.withColumn("stretch", shiftright("serial", _BLOCK_BITS))

    seeded = rows.unionByName(_build_initial_stacks(rows), allowMissingColumns=True)
    row = struct("key", "serial", "point", "prefix")
    blocks = seeded.groupBy("stretch").agg(sort_array(collect_list(row)).alias("rows"))
    row_type = blocks.schema["rows"].dataType.elementType
    matches = blocks.select(inline(_sweep(col("rows"), row_type)))
    return matches.select("row.serial", "row.point", col("stack.prefix").alias("stack"))


def _build_initial_stacks(rows: DataFrame) -> DataFrame:
    """Return each block's initial stack: the prefixes of its first key found in earlier blocks."""
    prefixes = rows.filter(col("prefix").isNotNull()).select("key", "serial", "prefix")
    max_prefix_length = prefixes.select(zeroifnull(F.max(length("key")))).scalar()
    block_starts = rows.filter(col("serial") % 2**_BLOCK_BITS == 0)
    lengths = positions(least(length("key"), max_prefix_length) + 1)
    candidates = block_starts.withColumn("length", explode(lengths)).select(
        "stretch",
        col("serial").alias("first_serial"),
        left("key", "length").alias("key"),
    )
    matches = salted_join(candidates, prefixes, ["key"], spread_by=["stretch"])
    return matches.filter(col("serial") < col("first_serial")).drop("first_serial")


def _sweep(rows: Column, row_type: StructType) -> Column:
    """Scan the sorted rows and return an array with one (row, stack) struct per point."""

    def build_state(stack: Column, matches: Column) -> Column:
        return struct(stack.alias("stack"), matches.alias("matches"))

    def step(acc: Column, row: Column) -> Column:
        def push_or_emit(stack: Column) -> Column:
            match = struct(row.alias("row"), stack.alias("stack"))
            pushed = build_state(array_append(stack, row), acc.matches)
            emitted = build_state(stack, array_append(acc.matches, match))
            return when(row.prefix.isNotNull(), pushed).otherwise(emitted)

        return let(
            F.filter(acc.stack, lambda entry: row.key.startswith(entry.key)),
            push_or_emit,
        )

    stack_type = ArrayType(row_type)
    match_type = StructType().add("row", row_type).add("stack", stack_type)
    initial_state = build_state(
        array().cast(stack_type), array().cast(ArrayType(match_type))
    )
    return aggregate(rows, initial_state, step).matches
