"""Skew-resistant joins and size-checked broadcasts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

# These settings only control which keys are salted. They do not affect the join result.
SAMPLE_FRACTION = 0.01
SAMPLE_ROWS_PER_PARTITION = 100
MIN_ROWS_FOR_SKEW_CHECK = 500
HOT_KEY_MIN_SAMPLE_ROWS = 5
# Maximum rows per salt, as a fraction of an evenly sized partition. Salts are hash-partitioned,
# so some partitions receive several.
PARTITION_FRACTION_PER_SALT = 0.25

MAX_BROADCAST_BYTES = 64 * 2**20


def shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _find_hot_keys(
    rows: DataFrame, key: Sequence[str], row_count: int | None
) -> DataFrame | None:
    """Return each hot key's `_hash` and salt count (`_salts`), or None if no key is hot.

    There are at most 1 / PARTITION_FRACTION_PER_SALT hot keys per partition, so the result is
    marked for broadcast.
    """
    num_partitions = shuffle_partitions(rows.sparkSession)
    fraction = SAMPLE_FRACTION
    if row_count is not None:
        if row_count < MIN_ROWS_FOR_SKEW_CHECK:
            return None
        fraction = min(SAMPLE_ROWS_PER_PARTITION * num_partitions / row_count, 1.0)
    sample_df = rows.select(xxhash64(*key).alias("hash")).sample(fraction, seed=0)
    counts_df = sample_df.groupBy("hash").count()
    key_fraction = col("count") / counts_df.select(F.sum("count")).scalar()
    num_salts = ceil(key_fraction * num_partitions / PARTITION_FRACTION_PER_SALT)
    frequent_df = counts_df.filter(col("count") >= HOT_KEY_MIN_SAMPLE_ROWS)
    if not (
        hot_keys := frequent_df.select("hash", num_salts.alias("salts"))
        .filter("salts > 1")
        .collect()
    ):
        return None
    values_sql = ", ".join(f"({key_hash}L, {count})" for key_hash, count in hot_keys)
    return broadcast(
        rows.sparkSession.sql(f"VALUES {values_sql} AS hot(_hash, _salts)")
    )


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    key: Sequence[str],
    spread_by: Sequence[str],
    how: str = "inner",
    row_count: int | None = None,
) -> DataFrame:
    """Join skewed `rows` to a lookup table that has few rows per key.

    Each hot key is salted in proportion to its row count, using a hash of `spread_by`, which
    should uniquely identify a row. Lookup rows are replicated for hot keys only. The salt is
    deterministic, so a retried task sends every row to the same partition.

    Hot keys are detected by sampling `rows`. Pass `row_count`, if known, to size the sample.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the copies of the lookup rows")
    if (hot_keys_df := _find_hot_keys(rows, key, row_count)) is None:
        return rows.join(lookup_df, list(key), how)
    # Hashes are type-dependent, so cast the lookup's join key to the types in `rows` first.
    key_hash = xxhash64(
        *(col(name).try_cast(rows.schema[name].dataType) for name in key)
    )
    num_salts = coalesce("_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined_df = df.join(hot_keys_df, key_hash == col("_hash"), "left")
        return joined_df.withColumn("_salt", salt).drop("_hash", "_salts")

    salted_df = add_salt(rows, pmod(F.hash(*spread_by), num_salts))
    replicated_df = add_salt(lookup_df, explode(sequence(lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*key, "_salt"], how).drop("_salt")


def with_group_aggregates(
    rows: DataFrame,
    key: str,
    spread_by: str,
    row_count: int | None = None,
    **aggregates: Column,
) -> DataFrame:
    """Add per-key aggregates to each row. `key` values must be short and non-null.

    Like a window, this shuffles the rows once, whereas a group-by and join would shuffle twice.
    Hot keys are pre-aggregated so that their rows can be distributed by `spread_by`. `rows` is
    scanned up to three times, so it should be read from materialized tables without a shuffle.
    """
    if (hot_keys_df := _find_hot_keys(rows, [key], row_count)) is None:
        window = Window.partitionBy(key)
        return rows.withColumns(
            {name: value.over(window) for name, value in aggregates.items()}
        )
    hot_rows_df = rows.join(hot_keys_df, xxhash64(key) == col("_hash"), "left_semi")
    hot_aggs = struct(*(value.alias(name) for name, value in aggregates.items())).alias(
        "_hot"
    )
    joined_df = rows.join(
        broadcast(hot_rows_df.groupBy(key).agg(hot_aggs)), key, "left"
    )
    is_hot = col("_hot").isNotNull()
    window = Window.partitionBy(key, "_spread")
    columns = {
        name: when(is_hot, col("_hot")[name]).otherwise(value.over(window))
        for name, value in aggregates.items()
    }
    salted_df = joined_df.withColumn("_spread", when(is_hot, col(spread_by)))
    return salted_df.withColumns(columns).select(*rows.columns, *aggregates)


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Hint a broadcast join if `rows` fits in MAX_BROADCAST_BYTES, otherwise a shuffle hash join.

    Estimating the size scans `rows`, which should be materialized. The scan pays off when the
    other side of the join is very wide, since neither join strategy has to sort that side.
    """
    row_bytes = _estimate_size_bytes(struct("*"), rows.schema)
    total_bytes = rows.select(F.sum(row_bytes)).first()[0] or 0
    return (
        broadcast(rows)
        if total_bytes <= MAX_BROADCAST_BYTES
        else rows.hint("shuffle_hash")
    )


def _estimate_size_bytes(value: Column, kind: DataType) -> Column:
    if isinstance(kind, StructType):
        return sum(
            (_estimate_size_bytes(value[f.name], f.dataType) for f in kind.fields),
            lit(16),
        )
    if isinstance(kind, ArrayType):
        sizes = transform(
            value, lambda element: _estimate_size_bytes(element, kind.elementType)
        )
        return 16 + zeroifnull(
            aggregate(sizes, lit(0).cast("long"), lambda acc, x: acc + x)
        )
    if isinstance(kind, (StringType, BinaryType)):
        return 16 + zeroifnull(octet_length(value))
    return lit(8)
