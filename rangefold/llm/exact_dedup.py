"""Exact text deduplication, using staged aggregation to distribute large groups across tasks.

Digests are only used to find candidates. Texts with a unique digest need no comparison and are
never shuffled; all others are grouped by their full content at every stage.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    sha2,
    size,
    spark_partition_id,
)

from rangefold.llm.columns import ascii_lower, null_to_empty
from rangefold.llm.corpus import (
    filter_by_ids,
    read_documents,
    find_dropped_or_duplicate_ids,
    drop_duplicate_rows,
)
from rangefold.operators.joins import salted_join
from rangefold.scratch import materialize, settled

# Input partitions per salt value. Bounds a salted group's size however often its text occurs.
PARTITIONS_PER_SALT = 4


def _sha256(content: Column) -> Column:
    return sha2(content, 256)


@settled
def exact_duplicates(
    docs: DataFrame, digest: Callable[[Column], Column] = _sha256
) -> DataFrame:
    """Return (doc_id, keep_id, group_size, kept, digest) for each row of `docs`.

    Texts are duplicates if they match after lowercasing A-Z; null text is treated as empty. The
    largest doc_id in each group is kept. Hash collisions do not affect the grouping.

    Duplicate rows each count towards group_size and get the same result. A row with a null doc_id
    is kept as its own group, with a null keep_id. Other columns are not read.
    """
    texts = docs.select("doc_id", "text")
    content = ascii_lower(null_to_empty("text"))
    digests = materialize(texts.select("doc_id", digest(content).alias("digest")))
    duplicate_digests = digests.groupBy("digest").count().filter("count > 1")
    candidate_digests = salted_join(
        digests, duplicate_digests, ["digest"], ["doc_id"], "left_semi"
    )
    candidate_ids = materialize(candidate_digests.select("doc_id"))

    singletons = filter_by_ids(digests, candidate_ids, "left_anti").withColumns(
        {"keep_id": col("doc_id"), "group_size": lit(1).cast("long")}
    )
    candidates = filter_by_ids(texts, candidate_ids, "left_semi").select(
        "doc_id", content.alias("content")
    )
    grouped = _deduplicate_salted(
        candidates.withColumn("digest", digest(col("content")))
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id")).alias("kept")
    return singletons.unionByName(grouped).select(
        "doc_id", "keep_id", "group_size", is_kept, "digest"
    )


def _deduplicate_salted(candidates: DataFrame) -> DataFrame:
    """Deduplicate within each task, then per salt, then globally across salts."""
    salt = floor(spark_partition_id() / PARTITIONS_PER_SALT)
    # Partial aggregation runs before the shuffle, so a task sends each text only once.
    per_salt = materialize(
        candidates.withColumn("salt", salt)
        .groupBy("digest", "content", "salt")
        .agg(F.max("doc_id").alias("winner"), collect_list("doc_id").alias("members"))
        .withColumns({"size": size("members"), "entry": monotonically_increasing_id()})
    )
    global_groups = per_salt.groupBy("digest", "content").agg(
        F.max("winner").alias("keep_id"),
        F.sum("size").alias("group_size"),
        collect_list("entry").alias("entries"),
    )
    group_lookup = global_groups.select(
        "keep_id", "group_size", explode("entries").alias("entry")
    )
    return per_salt.join(group_lookup, "entry").select(
        explode("members").alias("doc_id"), "digest", "keep_id", "group_size"
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the documents kept by `exact_duplicates`, with the same schema and no duplicate rows."""
    return drop_duplicate_rows(docs, _find_duplicate_ids(docs))


@settled
def _find_duplicate_ids(docs: DataFrame) -> DataFrame:
    return find_dropped_or_duplicate_ids(exact_duplicates(docs))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's duplicate group size and which document in the group is kept."""
    groups = exact_duplicates(read_documents(spark, data_dir))
    return groups.withColumnRenamed("digest", "text_sha256")
