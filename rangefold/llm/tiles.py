"""Partition the pairwise comparisons within document groups into tiles of bounded size.

Each group is hash-partitioned into blocks, and a tile is a pair of blocks searched together. The
group's largest component (its core) gets separate blocks, which never need comparing to each other.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    array_remove,
    ceil,
    col,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    struct,
    transform,
    when,
    xxhash64,
)

from rangefold.operators.joins import (
    salted_join,
    shuffle_partitions,
    with_group_aggregates,
)
from rangefold.scratch import materialize

# Sizes are in shingles. The per-document overhead also bounds the number of documents in a block.
MIN_BLOCK_SIZE = 10_000
MAX_BLOCK = 200_000
_DOCUMENT_OVERHEAD = 100

_GROUP_KEY = ["neighbourhood", "is_whole", "bucket"]


def assign_tiles(docs: DataFrame) -> DataFrame:
    """Map materialized (doc_id, component, size, buckets, neighbourhood) to (doc_id, component, tiles).

    Two documents in different components share a tile if they share a neighbourhood and a bucket.
    A neighbourhood is searched as one group or per bucket, whichever shuffles less data. The former
    suits dense clusters that collide in every band, the latter long chains of small buckets.
    """
    candidates = docs.select(
        "*", posexplode(array_prepend("buckets", 0)).alias("at", "bucket")
    )
    candidates = candidates.withColumn("is_whole", col("at") == 0).drop("at", "buckets")
    weight = F.sum(col("size") + _DOCUMENT_OVERHEAD).cast("double").alias("weight")
    components = candidates.groupBy(*_GROUP_KEY, "component").agg(weight)
    groups = components.groupBy(*_GROUP_KEY).agg(
        F.max(struct("weight", "component")).component.alias("core"),
        F.max("weight").alias("in_core"),
        (F.sum("weight") - F.max("weight")).alias("outside"),
    )
    groups = materialize(groups.filter("outside > 0"))

    shuffle_cost = (col("in_core") + col("outside")) * ceil(col("outside") / MAX_BLOCK)
    saving = F.sum(
        when(col("is_whole"), -shuffle_cost)
        .otherwise(shuffle_cost)
        .cast("decimal(28, 0)")
    )
    groups_with_saving = with_group_aggregates(
        groups, "neighbourhood", "bucket", saving=saving
    )
    selected_groups = groups_with_saving.filter(col("is_whole") == (col("saving") >= 0))
    members = salted_join(candidates, selected_groups, _GROUP_KEY, spread_by=["doc_id"])
    return members.select(
        "doc_id",
        "component",
        _compute_tile_ids(_choose_block_size(groups)).alias("tiles"),
    )


def _choose_block_size(groups: DataFrame) -> float:
    """Return the largest block size memory allows, reduced if needed to give every task a tile."""
    work = F.sum(expr("outside * (outside / 2 + in_core)")).alias("work")
    work_by_strategy = groups.groupBy("neighbourhood", "is_whole").agg(work)
    min_work = work_by_strategy.groupBy("neighbourhood").agg(
        F.min("work").alias("work")
    )
    work_per_task = (min_work.agg(F.sum("work")).first()[0] or 0) / shuffle_partitions(
        groups.sparkSession
    )
    return min(max(math.sqrt(work_per_task), MIN_BLOCK_SIZE), MAX_BLOCK)


def _compute_tile_ids(block_size: float) -> Column:
    """Return the tile ids for a document's block. Tiles with colliding ids are searched as one."""
    n_outer_blocks, n_core_blocks = (
        ceil(col(name) / block_size) for name in ("outside", "in_core")
    )
    in_core = col("component") == col("core")
    doc_hash = xxhash64("doc_id")
    block = when(in_core, n_outer_blocks + pmod(doc_hash, n_core_blocks)).otherwise(
        pmod(doc_hash, n_outer_blocks)
    )
    last_block = (
        when(in_core, n_outer_blocks).otherwise(n_outer_blocks + n_core_blocks) - 1
    )
    paired_blocks = array_remove(sequence(lit(0), last_block), block)
    return transform(
        paired_blocks,
        lambda other: xxhash64(
            *_GROUP_KEY, least(block, other), greatest(block, other)
        ),
    )
