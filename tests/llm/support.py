"""Helpers for building small document DataFrames. All text is synthetic test data."""

import random

from pyspark.sql.functions import lit

from tests.support import frame

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names the operators use internally, plus two that require quoting.
CLASHING_COLUMNS = (
    "quality",
    "_quality",
    "deduped",
    "drops",
    "listed",
    "planned",
    "draw",
    "kept",
    "key",
    "rank",
    "block",
    "tokens",
    "count",
    "digest",
    "content",
    "col",
    "pos",
    "Retrieved",
    "a.b",
    "c d",
)

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\r\n\x0b\x0c",
    "\n\n",
    "one",
    "No\u00a0break\u2003em\x1cfile\x85next space",
    "ÉCOLE İstanbul ΣΊΣΥΦΟΣ \u212a Straße",
    "😀 👩‍👩‍👧 中文字 \x00 \ufeff ▁marker▁ <s> <0x41>",
    "  two  spaces \r\n and  a  tab\t ",
)


def random_sentence(seed, num_words=60):
    """Generate a sentence of words built from random syllables."""
    rng = random.Random(seed)
    syllables = [consonant + vowel for consonant in "bdklmnprst" for vowel in "aeiou"]
    words = ("".join(rng.choices(syllables, k=3)) for _ in range(num_words))
    return " ".join(words).capitalize() + "."


def replace_random_words(text, seed, num_edits):
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def documents(spark, texts, ids=None, sources=None):
    ids = range(len(texts)) if ids is None else ids
    sources = sources or ["web"] * len(texts)
    rows = [
        (doc_id, text, "en", source, None if text is None else len(text))
        for doc_id, text, source in zip(ids, texts, sources, strict=True)
    ]
    return frame(spark, DOCUMENTS_SCHEMA, rows)


def with_clashing_columns(df):
    return df.withColumns({name: lit(f"my {name}") for name in CLASHING_COLUMNS})


def assert_clashing_columns_survive(input_df, result_df):
    assert result_df.dtypes == input_df.dtypes
    table = result_df.toArrow()
    assert table.num_rows
    for name in CLASHING_COLUMNS:
        assert set(table[name].to_pylist()) == {f"my {name}"}
