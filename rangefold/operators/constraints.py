"""Table constraint checks that return violations, since Parquet does not enforce constraints."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    lit,
    raise_error,
    struct,
    when,
)

from rangefold.operators.joins import salted_join
from rangefold.operators.prefilter import prefilter
from rangefold.sources.tables import union_all


def any_null(columns: Sequence[str]) -> Column:
    return expr(" OR ".join(f"`{name}` IS NULL" for name in columns))


def enforce_not_null(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the same rows with a check that fails the write if a required column is null."""
    return df.withColumns(
        {
            name: coalesce(name, raise_error(f"{name} must not be null"))
            for name in required
        }
    )


def with_defaults(df: DataFrame, **defaults: Column) -> DataFrame:
    """Add missing columns with their default values. Nulls in existing columns are preserved."""
    return df.withColumns(
        {name: value for name, value in defaults.items() if name not in df.columns}
    )


def count_nulls(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return `column_name`, `null_rows` and `total_rows` for each required column, in one pass."""
    counts = [
        struct(
            lit(name).alias("column_name"), count_if(isnull(name)).alias("null_rows")
        )
        for name in required
    ]
    summary = df.agg(array(*counts).alias("columns"), count("*").alias("total_rows"))
    return summary.select(inline("columns"), "total_rows")


def find_primary_key_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return invalid key values with their `fault` ('null_key' or 'duplicate') and `row_count`."""
    violation = when(any_null(key), "null_key").when(col("row_count") > 1, "duplicate")
    counts = df.groupBy(*key).agg(count("*").alias("row_count"))
    return counts.select(*key, violation.alias("fault"), "row_count").filter(
        "fault IS NOT NULL"
    )


def find_unique_key_collisions(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str], id_cols: Sequence[str]
) -> DataFrame:
    """Return the incoming rows, identified by `id_cols`, that share a key with any other row.

    `stored_matches` and `incoming_matches` count the conflicting rows without generating pairs.
    Keys that contain a null never collide.
    """
    incoming_keys = incoming.select(*id_cols, *key).dropna(subset=key)
    n_incoming = incoming_keys.count()
    stored_keys = prefilter(stored, incoming_keys.select(*key), n_incoming).selectExpr(
        *key, "1 AS _stored"
    )
    colliding_keys = (
        union_all([incoming_keys.selectExpr(*key, "1 AS _incoming"), stored_keys])
        .groupBy(*key)
        .agg(
            expr("count(_stored) AS stored_matches"),
            expr("count(_incoming) - 1 AS incoming_matches"),
        )
        .filter("incoming_matches >= 0 AND stored_matches + incoming_matches > 0")
    )
    return salted_join(
        incoming_keys, colliding_keys, key, id_cols, row_count=n_incoming
    ).drop(*key)
