"""Tests for the refresh schedule reports, using a small hand-verifiable write history."""

from datetime import timedelta
from pathlib import Path

import pytest

from rangefold.safety import reports
from rangefold.scratch import get_scratch_root
from tests.support import IN, NOON, event, collect_sorted, write_tables


def at(seconds):
    return None if seconds is None else NOON + timedelta(seconds=seconds)


@pytest.fixture(scope="module")
def history(tmp_path_factory):
    """Create a history where write 2 commits late, 4 rolls back, 5 is missing and 7 stays open.

    Refresh ticks 3 and 4 have the same timestamp.
    """
    writes = [
        (1, "quick", 10, 11, "committed"),
        (2, "slow", 20, 150, "committed"),
        (3, "quick", 30, 31, "committed"),
        (4, "quick", 40, 170, "rolled_back"),
        (6, "quick", 175, 180, "committed"),
        (7, "stuck", 190, None, "open"),
        (8, "quick", 200, 201, "committed"),
    ]
    user_by_log_id = {1: 100, 2: 100, 3: 101, 6: 101, 8: 102}
    return write_tables(
        tmp_path_factory.mktemp("schedule"),
        log_writes=[
            (n, n, writer, at(start), at(end), outcome)
            for n, writer, start, end, outcome in writes
        ],
        domain_events=[
            event(n, IN, user_id=user_id, source="web")
            for n, user_id in user_by_log_id.items()
        ],
        refresh_ticks=[
            (n, at(seconds)) for n, seconds in enumerate([0, 60, 120, 180, 180, 240])
        ],
    )


def test_safe_ranges_wait_for_slow_writers_but_not_rollbacks_or_missing_ids(
    spark, history
):
    assert collect_sorted(reports.safe_ranges(spark, history)) == [
        (0, None, None, 0),
        (1, None, 1, 1),
        (2, 1, 1, 0),
        (3, 1, 6, 3),
        (4, 6, 6, 0),
        (5, 6, 6, 0),
    ]


def test_users_are_deduplicated_within_each_scheduled_range(spark, history):
    assert collect_sorted(reports.scheduled_registrations(spark, history)) == [
        (NOON, "web", 3, 2)
    ]


def test_backlog_counts_visible_rows_beyond_safe_range(spark, history):
    assert collect_sorted(reports.backlog_by_tick(spark, history)) == [
        (0, 0, 0, 0, 0),
        (1, 2, 1, 1, 2),
        (2, 2, 1, 1, 2),
        (3, 4, 4, 0, 0),
        (4, 4, 4, 0, 0),
        (5, 5, 4, 1, 1),
    ]


def test_unsafe_cursor_skips_late_commit(spark, history):
    assert collect_sorted(reports.unsafe_cursor_losses(spark, history)) == [
        (2, IN, "slow", 1, 3)
    ]


def test_latency_is_measured_from_commit_to_first_safe_tick(spark, history):
    latencies = [49, 30, 149, 0]
    expected = [(NOON.date(), 5, 1, 1, sum(latencies) / 4, 149.0)]
    assert collect_sorted(reports.refresh_latency(spark, history)) == expected


def test_stalls_are_attributed_only_to_earliest_open_write(spark, history):
    assert collect_sorted(reports.writer_stalls(spark, history)) == [
        ("quick", 5, 0, 0, 1.0 + 20 + 5, 20.0),
        ("slow", 1, 0, 1, 130.0, 130.0),
        ("stuck", 1, 1, 0, 0.0, 0.0),
    ]


def test_gaps_are_classified_as_rolled_back_open_or_unexplained(spark, history):
    gaps_df = reports.sequence_gaps(spark, history)
    assert collect_sorted(gaps_df) == [(4, 5, 2, 1, 0, 1), (7, 7, 1, 0, 1, 0)]


def test_report_cleans_up_intermediate_scratch_data(spark, history):
    def list_scratch_dirs():
        return set(Path(get_scratch_root(spark)).glob("rangefold/pinned-*"))

    existing_dirs = list_scratch_dirs()
    report_df = reports.backlog_by_tick(spark, history)
    (result_dir,) = list_scratch_dirs() - existing_dirs
    assert all(result_dir.name in file for file in report_df.inputFiles())
