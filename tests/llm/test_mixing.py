import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import lit

from rangefold.llm.mixing import (
    MixtureSettings,
    choose_exponent,
    mix_sources,
    mixed_documents,
)
from rangefold.operators import joins
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    with_clashing_columns,
)
from tests.support import collect_sorted

SIZES = (90_000, 9_000, 500, 500)


def weights(sizes, exponent):
    return [size**exponent / sum(other**exponent for other in sizes) for size in sizes]


def entropy(sizes, exponent):
    return -sum(weight * math.log(weight) for weight in weights(sizes, exponent))


def exponent_for(**settings):
    return choose_exponent(Counter(SIZES), sum(SIZES), MixtureSettings(**settings))


def test_exponent_meets_target_entropy():
    target_entropy = (entropy(SIZES, 1) + math.log(4)) / 2
    assert entropy(SIZES, exponent_for(evenness=0.5, max_epochs=99)) == pytest.approx(
        target_entropy
    )
    assert exponent_for(evenness=0) == 1
    assert exponent_for(evenness=1, max_epochs=99) == pytest.approx(0, abs=1e-6)


def test_max_epochs_takes_precedence_over_target_entropy():
    assert weights(SIZES, exponent_for(max_epochs=3))[-1] * sum(SIZES) == pytest.approx(
        3 * 500
    )
    with pytest.raises(ValueError):
        exponent_for(max_epochs=0.5)


def test_each_source_meets_its_budget_regardless_of_partitioning(
    spark, as_on_large_data, monkeypatch
):
    rng = random.Random(1)
    sources = rng.choices(["hot", "warm", "cold", None], [70, 20, 7, 3], k=4000)
    token_counts = [rng.randint(1, 40) for _ in sources]
    docs_df = documents(
        spark, ["w " * count for count in token_counts], sources=sources
    )
    settings = MixtureSettings(budget=100_000, blocks_per_source=64, max_epochs=5)
    sampled_rows = collect_sorted(mix_sources(docs_df, settings), "doc_id", "draw.*")

    source_sizes = Counter()
    for source, count in zip(sources, token_counts):
        source_sizes[source] += count
    exponent = choose_exponent(
        Counter(source_sizes.values()), settings.budget, settings
    )
    sample_counts = Counter(row[0] for row in sampled_rows)
    for source, weight in zip(source_sizes, weights(source_sizes.values(), exponent)):
        ids = [
            doc_id for doc_id, doc_source in enumerate(sources) if doc_source == source
        ]
        sampled_tokens = sum(
            sample_counts[doc_id] * token_counts[doc_id] for doc_id in ids
        )
        assert 0 <= sampled_tokens - round(weight * settings.budget) < 40
        epochs = sampled_tokens / source_sizes[source]
        assert {sample_counts[doc_id] for doc_id in ids} == {
            math.floor(epochs),
            math.ceil(epochs),
        }
        first_half_tokens = sum(
            token_counts[i]
            for i, *_, position in sampled_rows
            if sources[i] == source and position < 0.5
        )
        assert first_half_tokens / sampled_tokens == pytest.approx(0.5, abs=0.05)

    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", 0)
    assert (
        collect_sorted(
            mix_sources(docs_df.repartition(5), settings), "doc_id", "draw.*"
        )
        == sampled_rows
    )


def test_shuffle_order_differs_by_epoch_and_seed(spark):
    def get_epoch_orders(seed):
        settings = MixtureSettings(budget=100, seed=seed)
        sampled_df = mix_sources(documents(spark, [None] * 50), settings, tokens=lit(1))
        ids = [
            doc_id
            for _, doc_id in collect_sorted(sampled_df, "draw.position", "doc_id")
        ]
        assert sorted(ids[:50]) == sorted(ids[50:]) == list(range(50))
        return {tuple(ids[:50]), tuple(ids[50:])}

    assert len(get_epoch_orders(seed=1) | get_epoch_orders(seed=2)) == 4


def test_handles_edge_case_rows(spark):
    texts = ["a b", "a b", "c", "long " * 100_000, None, "", " "]
    ids = [1, 1, None, 2, 3, 4, 5]
    sources = [None] * 6 + ["x"]
    docs_df = with_clashing_columns(documents(spark, texts, ids, sources))
    mixed_df = mixed_documents(docs_df)
    assert collect_sorted(mixed_df, "doc_id") == [(None,), (1,), (1,), (2,)]
    assert_clashing_columns_survive(docs_df, mixed_df)
    assert mixed_documents(documents(spark, [])).isEmpty()
