"""Prefilter a large table by key with a Bloom filter, without shuffling the table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

FILTER_WORDS = 4_000_000
# Four bits per key and eight keys per 64-bit word give a false positive rate of about 3%.
MAX_FILTERED_KEYS = 8 * FILTER_WORDS
KEYS_PER_TASK = 100_000


def prefilter(rows: DataFrame, keys_df: DataFrame, key_count: int) -> DataFrame:
    """Return all rows that match `keys_df` on its columns, possibly with false positives.

    The keys are broadcast as the non-zero words of a Bloom filter: at most one per key and
    FILTER_WORDS in total. `key_count` is an upper bound on the number of keys. If they would
    saturate the filter, all rows are returned and the caller's join or aggregation does the
    matching. Small key sets are coalesced into few tasks, so keys derived from a large scan
    should be materialized or persisted first.
    """
    if key_count > MAX_FILTERED_KEYS:
        return rows
    # Hashes are eight bytes regardless of key length, but are type-dependent, so align the types.
    keys_df = keys_df.to(rows.select(*keys_df.columns).schema.toNullable())
    key_hash = f"xxhash64({', '.join(f'`{name}`' for name in keys_df.columns)})"
    word_index = f"pmod({key_hash} >> 24, {FILTER_WORDS})"
    bitmask = " | ".join(
        f"(1L << int(({key_hash} >> {shift}) & 63))" for shift in (0, 6, 12, 18)
    )
    keys_df = keys_df.coalesce(key_count // KEYS_PER_TASK + 1)
    bloom_df = keys_df.groupBy(expr(f"{word_index} AS _word")).agg(
        expr(f"bit_or({bitmask}) AS _bits")
    )
    join_condition = expr(f"_word = {word_index} AND (({bitmask}) & ~_bits) = 0")
    return rows.join(broadcast(bloom_df), join_condition, "left_semi")
