"""Read, annotate and filter document tables while preserving their columns.

A document table has an integer `doc_id`, a `text` column and any number of other columns.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, length, struct, when

from rangefold.operators.joins import broadcast_if_small
from rangefold.sources.tables import table_path


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def unique_column_name(df: DataFrame, candidate: str) -> str:
    """Return a temporary column name that does not collide with an existing column."""
    existing_names = {name.lower() for name in df.columns}
    while candidate in existing_names:
        candidate = f"_{candidate}"
    return candidate


def with_computed_column(df: DataFrame, name: str, value: Column) -> DataFrame:
    """Add or replace an expensive column so that downstream filters do not recompute it."""
    return df.withColumn(name, explode(array(value)))


def join_annotations(
    docs: DataFrame,
    annotations_df: DataFrame,
    name: str,
    on: Mapping[str, Column],
    how: str,
) -> DataFrame:
    """Join narrow, materialized annotations to wide documents as a single struct column.

    `name` must be an unused column name. `on` maps annotation columns to expressions over `docs`.
    Documents are not shuffled if the annotations are small enough to broadcast, and are shuffled
    once otherwise.
    """
    struct_df = broadcast_if_small(annotations_df).select(struct("*").alias(name))
    return docs.join(
        struct_df, [col(name)[key] == value for key, value in on.items()], how
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Keep ("left_semi") or drop ("left_anti") documents whose `doc_id` is in materialized `ids`."""
    name = unique_column_name(docs, "listed")
    return join_annotations(
        docs, ids.select("doc_id"), name, {"doc_id": col("doc_id")}, how
    )


def find_dropped_or_duplicate_ids(keep_flags: DataFrame) -> DataFrame:
    """Return the ids that are not kept or occur more than once, given (doc_id, kept) rows."""
    id_counts = keep_flags.groupBy("doc_id").agg(
        F.max("kept").alias("kept"), count("*").alias("rows")
    )
    return id_counts.filter("doc_id IS NOT NULL AND (NOT kept OR rows > 1)").drop(
        "rows"
    )


def drop_duplicate_rows(docs: DataFrame, flagged_ids: DataFrame) -> DataFrame:
    """Remove ids that are not kept, and deduplicate kept ids on (doc_id, text).

    `flagged_ids` is the materialized output of `find_dropped_or_duplicate_ids`.
    """
    unique_docs = filter_by_ids(docs, flagged_ids, "left_anti")
    if (duplicate_ids := flagged_ids.filter("kept")).isEmpty():
        return unique_docs
    return unique_docs.union(
        filter_by_ids(docs, duplicate_ids, "left_semi").dropDuplicates(
            ["doc_id", "text"]
        )
    )


def update_text(docs: DataFrame, text: Column, changed: Column) -> DataFrame:
    """Replace the text where `changed` is true, and update `n_chars` if that column exists."""
    updates = {"text": text, "n_chars": length(text)}
    return docs.withColumns(
        {
            name: when(changed, value.cast(docs.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in updates.items()
            if name in docs.columns
        }
    )
