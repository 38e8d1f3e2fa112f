import random

import pytest
from pyspark.sql.functions import length

from rangefold.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rangefold.operators import joins
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.support import collect_sorted

RESULT_COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_handles_hash_collisions_and_a_salted_hot_key(
    spark, as_on_large_data, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(1)
    texts = [
        rng.choice(["hot", "HOT", f"{rng.randrange(900):03}"]) for _ in range(3000)
    ]
    ids_by_text = {}
    for doc_id, text in enumerate(texts):
        ids_by_text.setdefault(text.lower(), []).append(doc_id)
    expected = sorted(
        (i, ids[-1], len(ids), i == ids[-1])
        for ids in ids_by_text.values()
        for i in ids
    )
    result_df = exact_duplicates(documents(spark, texts).repartition(20), digest=length)
    assert collect_sorted(result_df, *RESULT_COLUMNS) == expected


def test_handles_null_ids_duplicate_rows_and_long_texts(spark):
    long_text = random_sentence(1, 200_000)
    rows = [(None, "a"), (1, "a"), (1, "b"), (2, "A"), (2, "A")]
    rows += [(3, long_text), (4, long_text), (5, long_text + "!")]
    docs_df = with_clashing_columns(
        documents(spark, [t for _, t in rows], [i for i, _ in rows])
    )
    assert collect_sorted(exact_duplicates(docs_df), *RESULT_COLUMNS) == [
        (None, None, 1, True),
        (1, 1, 1, True),
        (1, 2, 3, False),
        (2, 2, 3, True),
        (2, 2, 3, True),
        (3, 4, 2, False),
        (4, 4, 2, True),
        (5, 5, 1, True),
    ]


def test_deduplication_keeps_one_row_per_text(spark):
    texts = ["a", "A", "A", None, "", "b"]
    docs_df = with_clashing_columns(documents(spark, texts, [1, 2, 2, 3, 4, 5]))
    deduped_df = drop_exact_duplicates(docs_df)
    assert collect_sorted(deduped_df, "doc_id", "text") == [(2, "A"), (4, ""), (5, "b")]
    assert_clashing_columns_survive(docs_df, deduped_df)
