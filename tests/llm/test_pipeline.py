from collections import Counter

import pyarrow.parquet as pq

import corpus_pipeline
from rangefold.scratch import materialize
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_sentence,
    with_clashing_columns,
)
from tests.support import arrow_table, collect_sorted

FOOTER = "This made-up footer stands under a good many pages."


def test_each_stage_transforms_previous_stage_output(spark):
    texts = [
        f"{random_sentence(seed, 100)}\n{FOOTER}\nHome | Shop | Help"
        for seed in range(40)
    ]
    texts += [
        replace_random_words(random_sentence(0, 100), 1, 1),
        random_sentence(1, 100).upper(),
        "SPAM!! " * 50,
        *EDGE_CASE_TEXTS,
    ]
    sources = ["large"] * 35 + [None] * (len(texts) - 35)
    docs = with_clashing_columns(documents(spark, texts, sources=sources))
    docs = docs.union(docs.filter("doc_id = 2"))
    input_dtypes, outputs = docs.dtypes, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = outputs[name] = materialize(stage(spark, docs, None))

    cleaned = dict(collect_sorted(outputs["quality_rules"], "doc_id", "text"))
    assert (
        list(cleaned) == list(range(42))
        and cleaned[3] == f"{random_sentence(3, 100)}\n{FOOTER}"
    )
    deduped = collect_sorted(outputs["line_dedup"], "doc_id", "text")
    assert [doc_id for doc_id, text in deduped if FOOTER in text] == [39]
    assert collect_sorted(outputs["near_dedup"], "doc_id") == [
        (doc_id,) for doc_id in range(40)
    ]
    source_counts = Counter(
        source for (source,) in collect_sorted(outputs["source_mixing"], "source")
    )
    assert 20 <= source_counts["large"] < 30 and 10 < source_counts[None] <= 20
    encoded = outputs["piece_encoding"].filter("round_trip AND n_tokens > 100")
    assert collect_sorted(encoded, "doc_id") == collect_sorted(
        outputs["source_mixing"], "doc_id"
    )


def test_main_writes_tokens_to_parquet(spark, tmp_path):
    rows = [
        (1, random_sentence(1), "en", "web", None),
        (2, random_sentence(1), "en", "web", None),
    ]
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet")
    corpus_pipeline.main([str(tmp_path), str(tmp_path / "tokens")])
    tokens = spark.read.parquet(str(tmp_path / "tokens"))
    assert collect_sorted(tokens, "doc_id", "round_trip") == [(1, True)]


def test_empty_corpus_returns_empty_output_with_expected_columns(spark, tmp_path):
    pq.write_table(arrow_table(DOCUMENTS_SCHEMA, []), tmp_path / "documents.parquet")
    tokens = corpus_pipeline.run(spark, str(tmp_path))
    assert tokens.isEmpty()
    assert tokens.columns == [
        "doc_id",
        "lang",
        "source",
        "token_ids",
        "n_tokens",
        "round_trip",
    ]
