"""Split a log into id ranges. Each range starts after the cursor and is identified by its end."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator, Sequence
from itertools import accumulate

from pyspark.sql import Column
from pyspark.sql.functions import expr, shiftright

from rangefold.sources.log import RangeStats, Log

DEFAULT_RUN_COUNT = 4

# One search pass returns at most STEPS_PER_SEARCH * 2**BITS_PER_PASS counts.
STEPS_PER_SEARCH = 32
BITS_PER_PASS = 11


def equal_width_range_ends(log: Log, num_ranges: int = DEFAULT_RUN_COUNT) -> list[int]:
    """Return the end ids of `num_ranges` equal-width ranges that cover the log."""
    stats = log.extent()
    if not stats.rows:
        return [0] * num_ranges
    id_span = stats.last_id - stats.first_id + 1
    return [
        stats.first_id + (i * id_span - 1) // num_ranges
        for i in range(1, num_ranges + 1)
    ]


def range_number(id_column: str, range_ends: Sequence[int]) -> Column:
    """Return a column with the 1-based number of the range that contains each id."""
    cases = (
        f"WHEN `{id_column}` <= {end} THEN {i}" for i, end in enumerate(range_ends, 1)
    )
    return expr(f"CASE {' '.join(cases)} END")


def row_count_range_ends(
    log: Log, max_rows: int, after: int | None = None, up_to: int | None = None
) -> Iterator[int]:
    """Yield the end ids of `max_rows`-row ranges, regardless of id gaps. The last may be smaller."""
    if max_rows < 1:
        raise ValueError("a step must take at least one row")
    while (backlog := log.extent(after, up_to)).rows:
        ranks = range(max_rows, backlog.rows, max_rows)
        range_ends = _find_ids_at_ranks(log, backlog, ranks[:STEPS_PER_SEARCH])
        yield from range_ends
        if len(ranks) <= STEPS_PER_SEARCH:
            yield backlog.last_id
            return
        after = range_ends[-1]


def _find_ids_at_ranks(log: Log, stats: RangeStats, ranks: Sequence[int]) -> list[int]:
    """Find the n-th smallest id for each n in `ranks`, using radix selection to avoid a sort.

    Each pass counts the ids by their leading bits and keeps only the prefixes that contain a target
    rank, so every pass after the first scans only a small fraction of the log.
    """
    range_df = log.between(stats.first_id, stats.last_id)
    quoted_id = f"`{log.id_column}`"
    searches = [(stats.first_id, stats.last_id, rank) for rank in ranks]
    shift = (stats.last_id - stats.first_id).bit_length()
    while shift and searches:
        shift = max(shift - BITS_PER_PASS, 0)
        predicate = " OR ".join(
            {f"{quoted_id} BETWEEN {low} AND {high}" for low, high, _ in searches}
        )
        prefix_counts_df = (
            range_df.filter(predicate).groupBy(shiftright(log.id_column, shift)).count()
        )
        prefixes, counts = zip(*sorted(prefix_counts_df.collect()))
        cumulative_counts = list(accumulate(counts, initial=0))
        next_searches = []
        for low, _, rank in searches:
            overall_rank = cumulative_counts[bisect_left(prefixes, low >> shift)] + rank
            index = bisect_left(cumulative_counts, overall_rank) - 1
            start = prefixes[index] << shift
            next_searches.append(
                (
                    start,
                    start + (1 << shift) - 1,
                    overall_rank - cumulative_counts[index],
                )
            )
        searches = next_searches
    return [low for low, _, _ in searches]
