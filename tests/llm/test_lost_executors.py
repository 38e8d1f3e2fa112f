"""Test that operators tolerate executor loss and do not depend on input partitioning."""

import pytest
from pyspark.sql import DataFrameWriter

from rangefold.llm.exact_dedup import exact_duplicates
from rangefold.llm.line_dedup import drop_shared_lines
from rangefold.llm.mixing import mixed_documents
from rangefold.llm.near_dedup import near_duplicates
from tests.llm.support import documents, replace_random_words, random_sentence
from tests.support import simulate_executor_loss, collect_sorted


@pytest.mark.parametrize(
    "operator", [exact_duplicates, drop_shared_lines, near_duplicates, mixed_documents]
)
def test_result_is_unchanged_by_executor_loss_after_each_write(
    spark, monkeypatch, operator
):
    texts = [
        replace_random_words(random_sentence(n % 20, 80), n, n % 3 // 2)
        for n in range(300)
    ]
    docs_df = documents(spark, texts, sources=["a", "a", "b"] * 100)
    expected = collect_sorted(operator(docs_df))
    original_write = DataFrameWriter.parquet

    def write_with_executor_loss(writer, path):
        original_write(writer, path)
        simulate_executor_loss(spark)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_with_executor_loss)
    assert collect_sorted(operator(docs_df.repartition(5))) == expected
