import random
from collections import Counter
from itertools import combinations

import numpy as np

from rangefold.llm import leftovers, tiles
from rangefold.llm.components import connected_components
from rangefold.llm.minhash import CirculantMinHash, shingle_set
from rangefold.llm.near_dedup import (
    SimilaritySettings,
    drop_near_duplicates,
    near_duplicates,
)
from tests.llm.support import (
    assert_clashing_columns_survive,
    documents,
    replace_random_words,
    random_sentence,
    with_clashing_columns,
)
from tests.support import frame, collect_sorted


def reference_connected_components(nodes, edges):
    roots = {node: node for node in nodes}
    for src, dst in edges:
        low, high = sorted((roots[src], roots[dst]))
        if low != high:
            roots = {
                node: low if label == high else label for node, label in roots.items()
            }
    return roots


def similar_pairs(sets, min_percent):
    for left, right in combinations(sets, 2):
        overlap = len(sets[left] & sets[right])
        if 100 * overlap >= min_percent * (
            len(sets[left]) + len(sets[right]) - overlap
        ):
            yield left, right


def make_adversarial_texts():
    """Build a near-threshold cluster, a chain of small edits, and texts with a common prefix."""
    texts = [
        replace_random_words(random_sentence(0, 150), seed, 1 + seed % 4)
        for seed in range(150)
    ]
    texts.append(random_sentence(1, 100))
    for seed in range(25):
        texts.append(replace_random_words(texts[-1], seed, 2))
    texts += [
        f"{random_sentence(2, 100)} {random_sentence(seed, 8 + seed % 30)}"
        for seed in range(100, 220)
    ]
    random.Random(1).shuffle(texts)
    return texts


def reference_shingle_sets(texts):
    tokenized = [text.lower().split() for text in texts]
    return {
        n: set(zip(*(words[k:] for k in range(5)))) for n, words in enumerate(tokenized)
    }


def test_signature_is_minimum_rank_per_circular_shift():
    hasher = CirculantMinHash(bands=3, rows_per_band=4, seed=0)
    shingles = shingle_set(random_sentence(1, 5000).encode(), 5)
    indices = hasher.places(shingles)
    expected = [np.roll(hasher.ranks, -shift)[indices].min() for shift in range(12)]
    assert hasher.signature(shingles).tolist() == expected


def test_band_collision_rate_matches_independent_hashes():
    hasher = CirculantMinHash(bands=30, rows_per_band=6, seed=0)
    rng = np.random.default_rng(1)
    unions = rng.integers(2**64, size=(500, 100), dtype=np.uint64)
    hits = np.array(
        [hasher.buckets(union[:90]) == hasher.buckets(union[5:]) for union in unions]
    )
    assert abs(hits.mean() - 0.85**6) < 0.02 and hits.any(axis=1).all()
    assert (1 - 0.85**6) ** SimilaritySettings(min_percent=85).bands < 1e-6


def test_connected_components_on_chain_star_and_random_graphs(spark, as_on_large_data):
    rng = random.Random(1)
    chain = rng.sample(range(-100, 0), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((2000, leaf) for leaf in range(1000, 2000)),
        (5, 5),
    ]
    edges += [(rng.randrange(300), rng.randrange(300)) for _ in range(150)]
    roots = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    actual = connected_components(frame(spark, "one bigint, other bigint", edges))
    assert collect_sorted(actual) == sorted(
        (node, root) for node, root in roots.items() if node != root
    )


def test_clusters_match_brute_force_comparison(spark, as_on_large_data):
    texts = make_adversarial_texts()
    sets = reference_shingle_sets(texts)
    roots = reference_connected_components(sets, similar_pairs(sets, 80))
    assert 20 < len(set(roots.values())) < 200
    actual = near_duplicates(documents(spark, texts).repartition(4))
    assert collect_sorted(actual) == [
        (n, len(sets[n]), roots[n], n == roots[n]) for n in sets
    ]


def test_exact_search_connects_all_similar_pairs_across_tiles(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_BLOCK", 3000)
    texts = make_adversarial_texts()
    sets = reference_shingle_sets(texts)
    # Start with one component large enough to span several blocks by itself.
    initial = {n: n if n % 3 else 0 for n in sets}
    shingle_hashes = [
        shingle_set(text.encode(), 5).view(np.int64).tolist() for text in texts
    ]
    members = frame(spark, "doc_id bigint, component bigint", initial.items())
    edges = leftovers.links_between_components(
        members.selectExpr("*", "array(1L, 2L) AS buckets"),
        spark.createDataFrame(
            list(enumerate(shingle_hashes)), "doc_id bigint, shingles array<bigint>"
        ),
        min_percent=85,
    )
    expected = reference_connected_components(
        sets, [*initial.items(), *similar_pairs(sets, 85)]
    )
    assert (
        reference_connected_components(sets, [*initial.items(), *collect_sorted(edges)])
        == expected
    )


def test_dense_cluster_is_tiled_once_and_long_chain_per_bucket(spark, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_BLOCK", 10_000)
    cluster = [(n, max(n, 99), [-1, -2, -3], 0) for n in range(200)]
    chain = [(n, n, [n, n + 1], 1000) for n in range(1000, 3000)]
    schema = "doc_id long, component long, buckets array<long>, neighbourhood long"
    members = spark.createDataFrame(cluster + chain, schema).selectExpr(
        "*", "100L AS size"
    )
    doc_tiles = {row[0]: set() for row in cluster + chain}
    for doc_id, _, tile_ids in collect_sorted(tiles.assign_tiles(members)):
        doc_tiles[doc_id].update(tile_ids)

    assert all(
        doc_tiles[left] & doc_tiles[right]
        for left in range(200)
        for right in range(100, 200)
    )
    assert all(doc_tiles[n] & doc_tiles[n + 1] for n in range(1000, 2999))
    assert [len(doc_tiles[n]) for n in (0, 199, 2000)] == [2, 3, 2]
    assert (
        max(
            Counter(
                tile for tile_ids in doc_tiles.values() for tile in tile_ids
            ).values()
        )
        < 130
    )


def test_rows_with_duplicate_ids_form_one_node(spark):
    texts = [
        random_sentence(1),
        random_sentence(1),
        random_sentence(2, 200),
        replace_random_words(random_sentence(2, 200), 1, 1),
    ]
    actual = near_duplicates(documents(spark, texts, ids=[1, 2, 2, 3]))
    assert collect_sorted(actual, "doc_id", "component_id") == [
        (1, 1),
        (2, 1),
        (2, 1),
        (3, 1),
    ]


def test_dedup_keeps_one_row_per_cluster_and_all_blank_rows(spark):
    long_text = random_sentence(1, 100_000)
    words = random_sentence(2, 104).split()
    rows = [
        (None, "a b"),
        (1, "A\tb"),
        (1, "A\tb"),
        (2, "a b"),
        (3, None),
        (4, None),
        (5, ""),
        (6, " "),
        (7, long_text),
        (8, replace_random_words(long_text, 1, 100)),
        (9, " ".join(words)),
        (10, " ".join(words[:84])),
        (11, " ".join(words[21:])),
    ]
    docs = with_clashing_columns(
        documents(spark, [t for _, t in rows], [i for i, _ in rows])
    )
    deduped = drop_near_duplicates(docs)
    assert collect_sorted(deduped, "doc_id") == [
        (i,) for i in (None, 1, 3, 4, 5, 6, 7, 9, 11)
    ]
    assert_clashing_columns_survive(docs, deduped)
