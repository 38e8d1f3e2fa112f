"""Exact search for the remaining edges between components of similar documents.

With shingles sorted from rarest to most common, two sufficiently similar sets must share a shingle
in their prefixes (prefix filtering; Chaudhuri et al., 2006). Shingles unique to one component cannot
create an edge but still occupy prefix positions, so a document that only shares a passage with many
others is pruned in linear time. The remaining candidates are partitioned into neighbourhoods with
no edges between them. Each is searched in tiles of bounded size, which return only spanning edges.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    greatest,
    size,
    sort_array,
    struct,
)

from rangefold.llm.components import connected_components
from rangefold.llm.minhash import spanning_links
from rangefold.llm.tiles import assign_tiles
from rangefold.operators.joins import (
    broadcast_if_small,
    salted_join,
    with_group_aggregates,
)
from rangefold.scratch import materialize


def links_between_components(
    members: DataFrame, shingle_sets: DataFrame, min_percent: int
) -> DataFrame:
    """Return edges that connect all components with similar members in a shared bucket.

    `members` (doc_id, component, buckets) and `shingle_sets` (doc_id, shingles) should be
    materialized.
    """
    member_shingles = materialize(
        shingle_sets.join(broadcast_if_small(members.drop("buckets")), "doc_id")
    )
    prefixes = materialize(
        _build_candidate_prefixes(member_shingles, min_percent).join(
            members.drop("component"), "doc_id"
        )
    )
    candidate_edges = prefixes.select("component", explode("contacts"))
    roots = connected_components(candidate_edges).withColumnRenamed("node", "component")
    candidates = salted_join(
        prefixes.drop("contacts"), roots, ["component"], ["doc_id"], "left"
    )
    candidates = materialize(
        candidates.withColumn("neighbourhood", coalesce("root", "component")).drop(
            "root"
        )
    )

    def find_tile_edges(tile: pa.Table) -> pa.Table:
        shingles = [row.values.to_numpy() for row in tile["shingles"]]
        src, dst = spanning_links(shingles, tile["component"].to_numpy(), min_percent)
        return pa.table({"one": src, "other": dst})

    tiled = shingle_sets.join(
        broadcast_if_small(materialize(assign_tiles(candidates))), "doc_id"
    )
    tiled = tiled.select(explode("tiles").alias("tile"), "component", "shingles")
    return tiled.groupBy("tile").applyInArrow(
        find_tile_edges, "one bigint, other bigint"
    )


def _build_candidate_prefixes(members: DataFrame, min_percent: int) -> DataFrame:
    """Return (doc_id, component, size, contacts) for documents that could match another component.

    `contacts` holds the smallest component id containing each prefix shingle, so two documents
    with overlapping prefixes share at least one entry.
    """
    with_sizes = members.withColumn("size", size("shingles").cast("long"))
    occurrences = with_sizes.selectExpr(
        "doc_id", "component", "size", "explode(shingles) AS shingle"
    )
    shared_shingles = with_group_aggregates(
        occurrences,
        "shingle",
        "doc_id",
        holders=count("*"),
        smallest=F.min("size"),
        contact=F.min("component"),
        last=F.max("component"),
    ).filter("contact < last")

    def is_in_prefix(shingle: Column, index: Column) -> Column:
        """Check whether this and all later shingles could meet the Jaccard threshold with any
        document that contains this shingle.
        """
        max_overlap = size("shared") - index
        min_union = col("size") + greatest(shingle.smallest, max_overlap) - max_overlap
        return 100 * max_overlap.cast("long") >= min_percent * min_union

    by_frequency = sort_array(
        collect_list(struct("holders", "shingle", "smallest", "contact"))
    )
    documents = shared_shingles.groupBy("doc_id", "component", "size").agg(
        by_frequency.alias("shared")
    )
    prefix_components = array_distinct(F.filter("shared", is_in_prefix).contact)
    return (
        documents.withColumn("contacts", prefix_components)
        .filter("size(contacts) > 0")
        .drop("shared")
    )
