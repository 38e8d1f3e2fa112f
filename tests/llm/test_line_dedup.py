import pytest

from rangefold.llm import line_dedup
from rangefold.llm.line_dedup import dedup_lines, drop_shared_lines
from rangefold.operators import joins, prefilter
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    random_sentence,
    with_clashing_columns,
)
from tests.support import collect_sorted

FOOTER = "é" * 39 + "z"


def test_dedup_requires_forty_characters_and_five_documents(spark):
    short_line, rare_line = FOOTER[1:], "r" * 40
    texts = [f"{short_line}\n {FOOTER}\r\n{rare_line}\n{rare_line}\n{FOOTER[:-1]}Z"] * 4
    texts.append(f"{FOOTER}\n{short_line}\n{FOOTER}")
    result_df = dedup_lines(documents(spark, texts)).select("doc_id", "deduped.*")
    expected = [
        (doc_id, 5, 2, f"{short_line}\n{rare_line}\n{rare_line}") for doc_id in range(4)
    ]
    assert collect_sorted(result_df) == [*expected, (4, 3, 0, texts[4])]


@pytest.mark.parametrize("broadcast_bytes", [joins.MAX_BROADCAST_BYTES, 0])
def test_preserves_edge_case_rows_and_columns(
    spark, as_on_large_data, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", broadcast_bytes)
    single_doc_line = "o" * 40
    rows = [
        (None, FOOTER, FOOTER),
        (1, FOOTER, ""),
        (2, f"a\n{FOOTER}", "a"),
        (2, f"{FOOTER}\nb", "b"),
        (3, None, None),
        (4, single_doc_line, single_doc_line),
        (4, single_doc_line, single_doc_line),
        (5, f"{FOOTER}\nc\n" * 50_000, "c\n" * 50_000),
        (6, FOOTER, FOOTER),
    ]
    ids, texts, _ = zip(*rows)
    docs_df = with_clashing_columns(documents(spark, texts, ids))
    deduped_df = drop_shared_lines(docs_df, min_documents=2)
    expected = [
        (doc_id, text, None if text is None else len(text)) for doc_id, _, text in rows
    ]
    assert collect_sorted(deduped_df, "doc_id", "text", "n_chars") == expected
    assert_clashing_columns_survive(docs_df, deduped_df)


def test_rare_lines_are_filtered_before_the_join(spark, monkeypatch):
    join_input_counts = []

    def counting_join(df, *args):
        join_input_counts.append(df.count())
        return joins.salted_join(df, *args)

    monkeypatch.setattr(line_dedup, "salted_join", counting_join)
    result_df = dedup_lines(
        documents(spark, [f"{random_sentence(seed)}\n{FOOTER}" for seed in range(50)])
    )
    assert collect_sorted(result_df, "deduped.n_dropped") == [(0,)] + [(1,)] * 49
    assert join_input_counts == [50]


@pytest.mark.parametrize("filtered_keys", [prefilter.MAX_FILTERED_KEYS, 0])
def test_keeps_frequent_line_with_too_few_distinct_doc_ids(
    spark, monkeypatch, filtered_keys
):
    monkeypatch.setattr(prefilter, "MAX_FILTERED_KEYS", filtered_keys)
    texts = [FOOTER] * 6 + [f"{FOOTER}\n" * 9, None, ""]
    docs_df = documents(spark, texts, [None, None, 1, 1, 2, 3, 4, 5, 6])
    assert collect_sorted(drop_shared_lines(docs_df)) == collect_sorted(docs_df)
    assert drop_shared_lines(documents(spark, [])).isEmpty()
