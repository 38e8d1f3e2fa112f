"""Turn raw documents into training tokens: clean, deduplicate, mix and encode them.

Every stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All but
the last preserve the document schema. See each stage's underlying operator for how it handles null,
empty and duplicate rows.
"""

from __future__ import annotations

from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from rangefold.llm.corpus import read_documents
from rangefold.llm.line_dedup import drop_shared_lines
from rangefold.llm.mixing import mixed_documents
from rangefold.llm.near_dedup import drop_near_duplicates
from rangefold.llm.pieces import tokenize_and_verify, load_vocabulary
from rangefold.llm.quality import filter_by_quality
from rangefold.scratch import materialize, settled, working_scope
from rangefold.session import build_session


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter out non-prose lines and null, short or low-quality documents."""
    return filter_by_quality(docs)


def line_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate frequent lines across documents, retaining documents that become empty."""
    return drop_shared_lines(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest doc_id per near-duplicate cluster (80% overlap of five-word shingles)."""
    return drop_near_duplicates(docs)


def source_mixing(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total word count.

    Documents with no words are dropped.
    """
    return mixed_documents(docs)


def piece_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document with SentencePiece and verify that the ids decode to its text."""
    return tokenize_and_verify(docs, load_vocabulary(), "lang", "source")


STAGES = [
    ("quality_rules", quality_rules),
    ("line_dedup", line_dedup),
    ("near_dedup", near_dedup),
    ("source_mixing", source_mixing),
    ("piece_encoding", piece_encoding),
]


def _run_all_stages(spark: SparkSession, sf_dir: str) -> DataFrame:
    docs = read_documents(spark, sf_dir)
    *upstream_stages, (_, final_stage) = STAGES
    for _, stage in upstream_stages:
        docs = materialize(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


@settled
def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each stage's output in shared storage."""
    return _run_all_stages(spark, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    parser = ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data", help="folder that holds documents.parquet")
    parser.add_argument("out", help="new Parquet folder for the tokens")
    args = parser.parse_args(argv)
    spark = SparkSession.getActiveSession() or build_session()
    with working_scope():
        _run_all_stages(spark, args.data).write.parquet(args.out)


if __name__ == "__main__":
    main()
