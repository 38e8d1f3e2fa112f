"""Find the root of every node in a graph where each node has at most one parent."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, count_if, struct

from rangefold.operators.joins import salted_join
from rangefold.scratch import materialize
from rangefold.sources.tables import union_all

_WALK_COLUMNS = ("id", "ancestor", "depth", "at_root")


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return `id`, `root_id` and `depth` for nodes given as `id` and `parent` (null for a root).

    Uses pointer jumping: each pass moves every unresolved node to its ancestor's ancestor, doubling
    the distance covered, so a chain of a million nodes takes twenty passes. If a pass resolves no
    node, the remaining nodes lead into cycles; their root and depth are null.
    """
    walks = nodes.selectExpr(
        "id",
        "coalesce(parent, id) AS ancestor",
        "bigint(parent IS NOT NULL) AS depth",
        "parent IS NULL AS at_root",
    )
    resolved = []
    while True:
        walks, n_resolved, n_unresolved = _materialise_and_count(walks)
        resolved.append(
            walks.filter("at_root").selectExpr("id", "ancestor AS root_id", "depth")
        )
        if not (n_resolved and n_unresolved):
            return union_all([*resolved, walks.filter("NOT at_root").select("id")])
        walks = _jump_pointers(walks, n_unresolved)


def _jump_pointers(walks: DataFrame, n_unresolved: int) -> DataFrame:
    """Extend each unresolved walk by its ancestor's walk, which is stored in `via`.

    An ancestor resolved in an earlier pass is the `via` of a walk resolved in the previous one.
    Each pass therefore reads only the previous pass's rows, whose number shrinks quickly.
    """
    known_walks = walks.select(*_WALK_COLUMNS)
    if "via" in walks.columns:
        known_walks = known_walks.unionByName(
            walks.filter("at_root").select("via.*").distinct()
        )
    ancestor_lookup = known_walks.select(
        col("id").alias("ancestor"), struct(*_WALK_COLUMNS).alias("via")
    )
    unresolved = walks.filter("NOT at_root").select(*_WALK_COLUMNS)
    jumps = salted_join(
        unresolved,
        ancestor_lookup,
        ["ancestor"],
        spread_by=["id"],
        row_count=n_unresolved,
    )
    return jumps.selectExpr(
        "id", "via.ancestor", "depth + via.depth AS depth", "via.at_root", "via"
    )


def _materialise_and_count(walks: DataFrame) -> tuple[DataFrame, int, int]:
    counts = Observation()
    n_resolved = count_if("at_root")
    n_unresolved = count_if(~col("at_root"))
    materialized = materialize(
        walks.observe(
            counts, n_resolved.alias("arrived"), n_unresolved.alias("under_way")
        )
    )
    return materialized, counts.get["arrived"], counts.get["under_way"]
