"""Deduplicate boilerplate lines, such as footers and notices, keeping each in only one document.

Only line hashes and positions are shuffled, and rare lines contribute just one short hash. The
documents are read a second time to rebuild their text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    btrim,
    coalesce,
    col,
    collect_set,
    count,
    length,
    lit,
    posexplode,
    sha2,
    size,
    struct,
    substring,
    transform,
    unhex,
    xxhash64,
)

from rangefold.llm.columns import WHITE_SPACE, ascii_lower, let, split_lines, positions
from rangefold.llm.corpus import (
    join_annotations,
    read_documents,
    unique_column_name,
    with_computed_column,
    update_text,
)
from rangefold.operators.joins import salted_join
from rangefold.operators.prefilter import prefilter
from rangefold.scratch import materialize, settled

MIN_CHARS = 40
MIN_DOCUMENTS = 5


def dedup_lines(
    docs: DataFrame,
    min_chars: int = MIN_CHARS,
    min_documents: int = MIN_DOCUMENTS,
    output: str = "deduped",
) -> DataFrame:
    """Deduplicate lines, adding or replacing the struct column `output` (n_lines, n_dropped, text).

    A line's key is the line with ASCII whitespace trimmed and A-Z lowercased. Keys are compared by
    128 bits of their SHA-256. If a key has at least `min_chars` code points and appears in at least
    `min_documents` distinct doc_ids, its lines are removed from all but the largest of those
    doc_ids. Other lines keep their content and order.

    Null or empty text counts as one empty line, and text with all lines removed becomes empty. Rows
    with the same doc_id count as one document. Rows with a null doc_id are not counted or modified.
    """
    temp_col = unique_column_name(docs, "drops")
    drop_positions_df = _positions_to_drop(docs, min_chars, min_documents)
    # The text hash distinguishes rows with the same doc_id but different text.
    join_keys = {"doc_id": col("doc_id"), "text_hash": xxhash64("text")}
    drop_positions = coalesce(col(temp_col).positions, array().cast("array<int>"))

    def rebuild_text(lines: Column) -> Column:
        keep_positions = array_except(positions(size(lines)), drop_positions)
        return struct(
            size(lines).cast("long").alias("n_lines"),
            size(drop_positions).cast("long").alias("n_dropped"),
            array_join(transform(keep_positions, lambda pos: lines[pos]), "\n").alias(
                "text"
            ),
        )

    annotated_df = join_annotations(
        docs, drop_positions_df, temp_col, join_keys, "left"
    )
    deduped_df = with_computed_column(
        annotated_df, temp_col, let(split_lines("text"), rebuild_text)
    )
    return (
        deduped_df
        if temp_col == output
        else deduped_df.withColumn(output, col(temp_col)).drop(temp_col)
    )


def drop_shared_lines(
    docs: DataFrame, min_chars: int = MIN_CHARS, min_documents: int = MIN_DOCUMENTS
) -> DataFrame:
    """Apply `dedup_lines` to the text column, preserving all rows and the input columns."""
    temp_col = unique_column_name(docs, "deduped")
    deduped_df = dedup_lines(docs, min_chars, min_documents, temp_col)
    return update_text(
        deduped_df, col(temp_col).text, col(temp_col).n_dropped > 0
    ).drop(temp_col)


def shared_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's total and dropped line counts and the SHA-256 of its remaining text."""
    return dedup_lines(read_documents(spark, data_dir)).select(
        "doc_id",
        "deduped.n_lines",
        "deduped.n_dropped",
        sha2("deduped.text", 256).alias("kept_sha256"),
    )


@settled
def _positions_to_drop(
    docs: DataFrame, min_chars: int, min_documents: int
) -> DataFrame:
    lines_df = docs.filter(col("doc_id").isNotNull()).select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        split_lines("text").alias("lines"),
    )
    lines_df = lines_df.select(
        "doc_id", "text_hash", posexplode("lines").alias("position", "line")
    )
    trimmed_line = btrim("line", lit(WHITE_SPACE))
    key = unhex(substring(sha2(ascii_lower(trimmed_line), 256), 1, 32)).alias("key")
    long_lines_df = lines_df.filter(length(trimmed_line) >= min_chars)
    candidates_df = materialize(
        long_lines_df.select("doc_id", "text_hash", "position", key)
    )
    candidates_df = _prefilter_frequent_lines(candidates_df, min_documents)

    by_key = candidates_df.select("key", "doc_id").distinct().groupBy("key")
    key_stats_df = by_key.agg(
        count("*").alias("documents"), F.max("doc_id").alias("keeper")
    )
    shared_keys_df = materialize(
        key_stats_df.filter(col("documents") >= min_documents).select("key", "keeper")
    )
    duplicates_df = salted_join(
        candidates_df, shared_keys_df, ["key"], ["doc_id", "position"]
    ).filter("doc_id != keeper")
    return duplicates_df.groupBy("doc_id", "text_hash").agg(
        collect_set("position").alias("positions")
    )


def _prefilter_frequent_lines(lines_df: DataFrame, min_count: int) -> DataFrame:
    """Return all lines whose key occurs at least `min_count` times, plus possible false positives.

    `lines_df` must be materialized. Counting documents per key and joining the result back takes
    three shuffles. A plain count by hash rules out most lines first, in one shuffle of narrow rows.
    """
    hashed_df = lines_df.withColumn("hash", xxhash64("key"))
    counts_df = hashed_df.groupBy("hash").count()
    frequent_df = materialize(
        counts_df.filter(col("count") >= min_count).select("hash")
    )
    return materialize(
        prefilter(hashed_df, frequent_df, frequent_df.count()).drop("hash")
    )
