"""Keyed writes: additive upsert, insert under a unique key, update by key, and repair."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lit,
    max_by,
    struct,
    when,
    zeroifnull,
)

from rangefold.operators.constraints import any_null
from rangefold.operators.joins import salted_join
from rangefold.operators.prefilter import prefilter
from rangefold.sources.tables import union_all


def added(counter: str) -> Column:
    """Merge rule: add up a counter. As with `stored + new`, an unknown value stays unknown."""
    return expr(f"IF(count(`{counter}`) = count(*), sum(`{counter}`), NULL)")


def newest(version: str) -> Callable[[str], Column]:
    """Merge rule: take the value from the row with the highest `version`; null is the oldest."""
    return lambda column: max_by(column, struct(version))


def additive_upsert(
    stored: DataFrame, delta: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the delta's counters to the stored ones.

    `effect` tells for each key whether it was 'inserted', 'updated' or left 'untouched'.
    """
    counters = [name for name in delta.columns if name not in key]
    both = stored.select(*key, *counters, lit(False).alias("_new")).unionByName(
        delta.withColumn("_new", lit(True))
    )
    effect = "IF(every(_new), 'inserted', IF(any(_new), 'updated', 'untouched'))"
    return both.groupBy(*key).agg(
        *(added(name).alias(name) for name in counters), expr(effect).alias("effect")
    )


def check_inserts(
    offered: DataFrame, stored: DataFrame, key: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Add the `outcome` that inserting the rows one by one under a unique key would have.

    It is 'null_key', 'stored' (the table has the key), 'repeated' (an earlier row has it) or
    'inserted'. `order` must identify a row. `offered` is read several times.
    """
    offers, place = offered.count(), struct(*order)
    taken = prefilter(stored, offered.select(*key), offers).selectExpr(
        *key, "true AS _taken"
    )
    claimants = count("*").alias("_claimants")
    contested = (
        union_all([offered.select(*key, place.alias("_place")), taken])
        .groupBy(*key)
        .agg(
            F.min("_place").alias("_first"), F.max("_taken").alias("_taken"), claimants
        )
        .filter("_first IS NOT NULL AND _claimants > 1")
    )
    outcome = (
        when(any_null(key), "null_key")
        .when(col("_taken"), "stored")
        .when(place > col("_first"), "repeated")
        .otherwise("inserted")
    )
    outcomes = salted_join(offered, contested, key, order, "left", row_count=offers)
    return outcomes.select(*offered.columns, outcome.alias("outcome"))


def keyed_update(
    stored: DataFrame, targets: DataFrame, key: Sequence[str], **assignments: Column
) -> DataFrame:
    """Assign columns on the stored rows whose key is among `targets`; other targets do nothing.

    Adds `matches`, the targets that hit each row, and `old_<column>` for every assigned column.
    """
    hits = targets.groupBy(*key).agg(count("*").alias("matches"))
    columns = {"matches": zeroifnull("matches")}
    for name, value in assignments.items():
        columns[f"old_{name}"] = col(name)
        columns[name] = when(col("matches").isNotNull(), value).otherwise(col(name))
    return stored.join(hits, list(key), "left").withColumns(columns)


def differences(stored: DataFrame, truth: DataFrame, key: Sequence[str]) -> DataFrame:
    """The keys on which two tables differ.

    Each other column comes as `stored_<column>` and `true_<column>`. `repair_kind` is the
    'insert', 'update' or 'delete' that would put the stored table right.
    """
    values = [name for name in truth.columns if name not in key]
    pairs = stored.select(*key, struct(*values).alias("_stored")).join(
        truth.select(*key, struct(*values).alias("_true")), list(key), "full_outer"
    )
    sides = [
        col(f"_{side}")[name].alias(f"{side}_{name}")
        for side in ("stored", "true")
        for name in values
    ]
    kind = "IF(_stored IS NULL, 'insert', IF(_true IS NULL, 'delete', 'update'))"
    return pairs.filter("_stored IS DISTINCT FROM _true").select(
        *key, *sides, expr(kind).alias("repair_kind")
    )


def apply_repairs(
    stored: DataFrame, repairs: DataFrame, key: Sequence[str]
) -> DataFrame:
    """The stored table with the `differences` found for it put right."""
    values = [
        col(f"true_{name}").alias(name) for name in stored.columns if name not in key
    ]
    corrected = repairs.filter("repair_kind != 'delete'").select(*key, *values)
    return stored.join(repairs, list(key), "left_anti").unionByName(corrected)
