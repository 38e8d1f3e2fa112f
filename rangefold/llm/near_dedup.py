"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute a circulant MinHash signature per text and hash its bands into LSH buckets. Texts with
   identical shingle sets share a single representative in the remaining steps.
2. Compare each bucket member with the bucket's pivot (its most representative member) using the
   full shingle sets. This takes linear time and resolves every bucket whose members are connected.
3. Find any remaining edges in the unresolved buckets exactly, using `leftovers`. Buckets are never
   capped or expanded into all pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    size,
    struct,
)

from rangefold.llm.batches import configure_arrow_batch_size
from rangefold.llm.components import connected_components
from rangefold.llm.corpus import (
    filter_by_ids,
    read_documents,
    find_dropped_or_duplicate_ids,
    drop_duplicate_rows,
)
from rangefold.llm.leftovers import links_between_components
from rangefold.llm.minhash import CirculantMinHash, bands_needed, shingle_set
from rangefold.operators.joins import (
    broadcast_if_small,
    salted_join,
    with_group_aggregates,
)
from rangefold.scratch import materialize, settled


@dataclass(frozen=True)
class SimilaritySettings:
    """Jaccard threshold and LSH parameters, including the target false negative rate (`miss`)."""

    min_percent: int = 80
    shingle_words: int = 5
    rows_per_band: int = 6
    miss: float = 1e-6
    seed: int = 0

    def __post_init__(self):
        if not (0 < self.min_percent <= 100 and 0 < self.miss < 1):
            raise ValueError("min_percent must be in (0, 100] and miss in (0, 1)")

    @property
    def bands(self) -> int:
        return bands_needed(self.min_percent / 100, self.rows_per_band, self.miss)


@settled
def near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Cluster near-duplicates and return doc_id, n_shingles, component_id and kept per input row.

    Each text becomes a set of 64-bit hashes of its `shingle_words`-word shingles, with A-Z
    lowercased; shorter text yields one shingle. Two texts share an edge if their Jaccard similarity
    is at least `min_percent`. There are no false positives, and the false negative probability at
    the threshold is below `miss`. `component_id` is the smallest doc_id in the connected component,
    and that document is marked `kept`.

    Text that is null or has no words matches nothing. Rows with the same doc_id form one graph
    node. Rows with a null doc_id are kept, with a null component. Only doc_id and text are read.
    """
    configure_arrow_batch_size(docs.sparkSession)
    texts_df = docs.select(col("doc_id").cast("long"), col("text").cast("binary"))
    sketches_df = materialize(_compute_sketches(texts_df, similarity))
    valid_df = sketches_df.filter("doc_id IS NOT NULL AND n_shingles > 0")
    digest_groups_df = materialize(
        with_group_aggregates(valid_df, "digest", "doc_id", first=F.min("doc_id"))
    )
    exact_edges_df = digest_groups_df.filter("doc_id != first").select(
        "doc_id", "first"
    )
    edges_df = _build_similarity_edges(
        digest_groups_df.filter("doc_id = first"), texts_df, similarity
    ).union(exact_edges_df)
    roots_df = connected_components(edges_df).withColumnRenamed("node", "doc_id")
    return sketches_df.join(roots_df, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        coalesce("root", "doc_id").alias("component_id"),
        col("root").isNull().alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Return the documents kept by `near_duplicates`, preserving the input columns.

    Kept rows are also deduplicated on (doc_id, text).
    """
    return drop_duplicate_rows(docs, _find_duplicate_ids(docs, similarity))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each document with the smallest doc_id in its transitive near-duplicate cluster."""
    return near_duplicates(
        read_documents(spark, data_dir), SimilaritySettings(min_percent=85)
    )


@settled
def _find_duplicate_ids(docs: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    return find_dropped_or_duplicate_ids(near_duplicates(docs, similarity))


def _build_similarity_edges(
    sketches_df: DataFrame, texts_df: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Return edges that yield the same connected components as all similar pairs in all buckets."""
    non_pivots_df = materialize(
        _assign_bucket_pivots(sketches_df).filter("doc_id != pivot")
    )
    pairs_df = materialize(non_pivots_df.select("doc_id", "pivot").distinct())
    candidate_ids_df = pairs_df.select(
        explode(array("doc_id", "pivot")).alias("doc_id")
    )
    shingles_df = materialize(
        _compute_shingle_sets(
            filter_by_ids(texts_df, candidate_ids_df, "left_semi"),
            similarity.shingle_words,
        )
    )

    roots_df = connected_components(
        _verify_candidate_pairs(pairs_df, shingles_df, similarity.min_percent)
    )
    unresolved_df = materialize(_find_unresolved_members(non_pivots_df, roots_df))
    return roots_df.union(
        links_between_components(unresolved_df, shingles_df, similarity.min_percent)
    )


def _assign_bucket_pivots(sketches_df: DataFrame) -> DataFrame:
    """Return (bucket, doc_id, pivot) for each member of every non-singleton bucket.

    The pivot is the member with the largest total size across its buckets. Among edited copies,
    this is the one closest to the original, and so the one that matches the most other copies.
    """
    members_df = sketches_df.select(explode("buckets").alias("bucket"), "doc_id")
    with_counts_df = with_group_aggregates(
        members_df, "bucket", "doc_id", members=count("*")
    )
    total_bucket_size = F.sum("members").over(Window.partitionBy("doc_id"))
    collisions_df = materialize(
        with_counts_df.filter("members > 1").select(
            "bucket", "doc_id", total_bucket_size.alias("reach")
        )
    )
    with_pivots_df = with_group_aggregates(
        collisions_df, "bucket", "doc_id", top=F.max(struct("reach", "doc_id"))
    )
    return with_pivots_df.select("bucket", "doc_id", col("top.doc_id").alias("pivot"))


def _verify_candidate_pairs(
    pairs_df: DataFrame, shingles_df: DataFrame, min_percent: int
) -> DataFrame:
    """Return pairs that meet the Jaccard threshold. Each member's set is shuffled to its pivot."""
    member_shingles_df = shingles_df.join(broadcast_if_small(pairs_df), "doc_id")
    pivot_ids_df = pairs_df.selectExpr("pivot AS doc_id")
    pivot_shingles_df = filter_by_ids(shingles_df, pivot_ids_df, "left_semi").toDF(
        "pivot", "theirs"
    )
    intersection_size = size(array_intersect("shingles", "theirs")).cast("long")
    total_size = size("shingles").cast("long") + size("theirs")
    joined_df = salted_join(
        member_shingles_df, pivot_shingles_df, ["pivot"], spread_by=["doc_id"]
    )
    return joined_df.filter(
        (100 + min_percent) * intersection_size >= min_percent * total_size
    ).select(pairs_df.columns)


def _find_unresolved_members(
    non_pivots_df: DataFrame, roots_df: DataFrame
) -> DataFrame:
    """Return (doc_id, component, buckets) for non-pivots that share a bucket across components."""
    labeled_df = materialize(
        non_pivots_df.join(
            roots_df, non_pivots_df.doc_id == roots_df.node, "left"
        ).select("bucket", "doc_id", coalesce("root", "doc_id").alias("component"))
    )
    component_bounds = {"first": F.min("component"), "last": F.max("component")}
    unresolved_df = with_group_aggregates(
        labeled_df, "bucket", "doc_id", **component_bounds
    ).filter("first < last")
    return unresolved_df.groupBy("doc_id", "component").agg(
        collect_set("bucket").alias("buckets")
    )


def _compute_sketches(texts_df: DataFrame, similarity: SimilaritySettings) -> DataFrame:
    def sketch_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = CirculantMinHash(
            similarity.bands, similarity.rows_per_band, similarity.seed
        )
        for batch in batches:
            sizes, digests, buckets = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text.as_py(), similarity.shingle_words)
                sizes.append(len(shingles))
                digests.append(xxhash.xxh3_128_digest(shingles))
                buckets.append(hasher.buckets(shingles))
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": pa.array(sizes, pa.int64()),
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": pa.array(buckets, pa.list_(pa.int64())),
                }
            )

    schema = "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>"
    return texts_df.mapInArrow(sketch_batches, schema)


def _compute_shingle_sets(texts_df: DataFrame, width: int) -> DataFrame:
    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            shingle_sets = [
                shingle_set(text.as_py(), width).view(np.int64)
                for text in batch["text"]
            ]
            shingles = pa.array(shingle_sets, pa.list_(pa.int64()))
            yield pa.record_batch({"doc_id": batch["doc_id"], "shingles": shingles})

    return texts_df.mapInArrow(shingle_batches, "doc_id bigint, shingles array<bigint>")
