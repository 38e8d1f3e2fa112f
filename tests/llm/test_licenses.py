import random
import re

import pytest

from rangefold.llm.license_texts import NOTICES
from rangefold.llm.licenses import (
    MAX_TEMPLATE_CHARS,
    ScanSettings,
    license_notices,
    scan_licenses,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    random_sentence,
    with_clashing_columns,
)
from tests.support import get_physical_plan, collect_sorted


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return set(zip(words, words[1:], words[2:]))


NOTICE_SHINGLES = [(name, shingles(notice)) for name, notice in NOTICES]


def reference_license_scan(text):
    doc_shingles = shingles(text)
    candidates = [
        (name, len(doc_shingles & template) / len(template), doc_shingles & template)
        for name, template in NOTICE_SHINGLES
    ]
    matches = [
        (name, score)
        for name, score, overlap in candidates
        if score >= 0.8
        and not any(
            other_name != name
            and other_score > score
            and len(overlap & other_overlap) / len(overlap) >= 0.8
            for other_name, other_score, other_overlap in candidates
        )
    ]
    return sorted({name for name, _ in matches}), max(
        (s for _, s in matches), default=None
    )


def test_scan_matches_brute_force_reference(spark):
    rng, texts = random.Random(1), list(EDGE_CASE_TEXTS)
    for seed, (_, notice) in enumerate(NOTICES):
        texts += [
            notice,
            notice.upper().replace(" ", "\n * "),
            replace_random_words(notice, seed, 1),
        ]
        texts += [
            f"{random_sentence(n, n)} {notice} {random_sentence(seed, rng.randrange(6))}"
            for n in range(8)
        ]
        texts.append(" and then ".join(map(" ".join, shingles(notice))))
    texts.append(f"{random_sentence(1, 100_000)} All rights reserved. {NOTICES[0][1]}")
    expected = [
        (doc_id, *reference_license_scan(text)) for doc_id, text in enumerate(texts)
    ]
    assert collect_sorted(scan_licenses(documents(spark, texts))) == expected


def test_scan_matches_reference_on_sample_corpus(spark, sample_dir):
    result_df = license_notices(spark, sample_dir)
    assert not re.search("Python|Arrow|NestedLoop", get_physical_plan(result_df))
    rows = collect_sorted(
        spark.read.parquet(f"{sample_dir}/documents.parquet"), "doc_id", "text"
    )
    expected = [(doc_id, *reference_license_scan(text)) for doc_id, text in rows]
    assert collect_sorted(result_df) == expected
    assert len({name for _, names, _ in expected for name in names}) >= 3


def test_distinguishes_similar_notices(spark):
    texts = [
        "Licensed under CC BY-NC 4.0.",
        "The GNU General Public License, version 2.",
        "MIT",
    ]
    actual = collect_sorted(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses"
    )
    assert actual == [(0, ["CC-BY-NC-4.0"]), (1, ["GPL-2.0"]), (2, [])]


def test_each_notice_matches_only_its_own_license(spark):
    result_df = scan_licenses(documents(spark, [notice for _, notice in NOTICES]))
    assert collect_sorted(result_df) == [
        (doc_id, [name], 1.0) for doc_id, (name, _) in enumerate(NOTICES)
    ]


def test_partial_match_is_suppressed_only_by_a_related_license(spark):
    header = (
        "GNU {}General Public License as published by the Free Software Foundation, {}"
    )
    full_clause = "either version 3 of the License."
    truncated_clause = "either version 3."
    texts = [
        header.format("Lesser ", full_clause),
        header.format("Lesser ", full_clause) + header.format("", full_clause),
        header.format("Affero ", truncated_clause) + " All rights reserved.",
    ]
    assert collect_sorted(
        scan_licenses(documents(spark, texts)), "doc_id", "licenses"
    ) == [
        (0, ["LGPL-3.0"]),
        (1, ["GPL-3.0", "LGPL-3.0"]),
        (2, ["AGPL-3.0", "LicenseRef-All-Rights-Reserved"]),
    ]


def test_handles_edge_case_rows_and_templates(spark):
    notice = "free for all"
    docs_df = with_clashing_columns(
        documents(spark, [notice, notice, notice, None], [None, 1, 1, 1])
    )
    result_df = scan_licenses(
        docs_df, [("short", "free for"), ("mine", notice), ("mine", notice)]
    )
    assert (
        collect_sorted(result_df)
        == [(None, [], None), (1, [], None)] + [(1, ["mine"], 1.0)] * 2
    )
    assert collect_sorted(scan_licenses(docs_df, []), "licenses") == [([],)] * 4
    assert scan_licenses(documents(spark, [])).isEmpty()
    with pytest.raises(ValueError):
        scan_licenses(docs_df, [("huge", "x" * (MAX_TEMPLATE_CHARS + 1))])


def test_band_count_bounds_miss_rate_for_single_shingle_template():
    settings = ScanSettings()
    assert (1 - 1 / settings.window_shingles) ** settings.bands < settings.miss
