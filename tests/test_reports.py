"""Tests for reports, data quality checks and keyed writes, using small hand-verifiable tables."""

from datetime import date, datetime, timedelta

import pytest

from rangefold.eventlog import links, lookups, payloads
from rangefold.quality import checks
from rangefold.registrations.reports import (
    registrations_overcount,
    registrations_rollup,
)
from rangefold.users import reports, writes
from rangefold.views.reports import top_users_per_day, view_counts_local_days
from tests.support import (
    IN,
    NOON,
    OUT,
    event,
    get_physical_plan,
    collect_sorted,
    utc,
    make_uuid,
    view,
    write_tables,
)


def noon(day):
    return datetime(2025, 4, day, 12)


def april(day):
    return date(2025, 4, day)


def envelope(txn_id, event_id, stream=None, position=None):
    return (txn_id, 1, event_id, IN, None, "{}", NOON, None, stream, position)


def action(txn_id, action_type, user_id):
    return (txn_id, 1, action_type, user_id, None, None, NOON)


@pytest.fixture(scope="module")
def site(tmp_path_factory):
    """Write tables where user 1 re-registers, 2 unregisters before registering, and 3 has no source."""
    return write_tables(
        tmp_path_factory.mktemp("site"),
        domain_events=[
            event(1, OUT, noon(1), user_id=2),
            event(2, IN, noon(1), user_id=1, source="web"),
            event(3, IN, noon(1), user_id="2", source="web"),
            event(4, OUT, noon(3), user_id=1),
            event(5, IN, noon(1) + timedelta(hours=1), user_id=1, source="web"),
            event(6, "UserRenamed", noon(4), user_id=1),
            (*event(7, IN, noon(4), user_id=3)[:-1], noon(1)),
            event(8, IN, noon(4), user_id=1.5, source="app"),
        ],
        view_events=[
            view(1, 1),
            view(2, 1),
            view(3, 2),
            view(4, 9),
            view(5, 2, 8),
            view(6, None),
        ],
        opening_view_counts=[
            (utc(2025, 4, 1), *user_count) for user_count in [(9, 1), (5, None), (6, 1)]
        ],
        opening_users=[(1, "registered"), (2, "registered")],
        user_actions=[
            *(
                action(txn_id, "register", user_id)
                for txn_id, user_id in enumerate([1, 5, 5, None])
            ),
            *(
                action(txn_id, "unregister", user_id)
                for txn_id, user_id in [(7, 2), (7, 2), (8, 2), (9, 5)]
            ),
        ],
        stream_links=[
            (1, "a", 3, make_uuid(4), NOON),
            (2, "a", 0, make_uuid(99), NOON),
            (3, "a", None, make_uuid(2), NOON),
            (4, "b", 5, make_uuid(2), NOON),
        ],
        incoming_events=[
            envelope(1, make_uuid(2).upper(), "b", 6),
            envelope(2, make_uuid(99), "b", 6),
            envelope(3, "junk", "a", 3),
            envelope(4, None, "a"),
        ],
    )


def test_status_as_of_uses_business_time(spark, site):
    assert collect_sorted(reports.user_status_as_of(spark, site, noon(2))) == [
        (user_id, "registered", noon(1)) for user_id in (1, 2, 3)
    ]
    assert (
        collect_sorted(reports.user_status_as_of(spark, site, noon(3)))[0][1]
        == "unregistered"
    )


def test_status_history_includes_reregistrations(spark, site):
    reregistered_at = noon(1) + timedelta(hours=1)
    assert collect_sorted(reports.user_status_history(spark, site)) == [
        (1, 1, "registered", 2, noon(1), 4, noon(3)),
        (1, 2, "unregistered", 4, noon(3), 5, reregistered_at),
        (1, 3, "registered", 5, reregistered_at, None, None),
        (2, 1, "registered", 3, noon(1), None, None),
        (3, 1, "registered", 7, noon(4), None, None),
    ]


def test_daily_user_counts_include_days_without_events(spark, site):
    assert collect_sorted(reports.registered_users_daily(spark, site)) == [
        (april(1), 2, 0, 2),
        (april(2), 0, 0, 2),
        (april(3), 0, 1, 1),
        (april(4), 1, 0, 2),
    ]


def test_unregistration_by_source(spark, site):
    assert collect_sorted(reports.unregistration_by_source(spark, site)) == [
        ("web", 2, 1, 0.5, 172_800.0)
    ]


def test_views_by_status_and_cohort(spark, site):
    assert collect_sorted(reports.daily_views_by_status(spark, site)) == [
        (utc(2025, 4, 1), "registered", 1, 1),
        (utc(2025, 4, 1), "unknown", 1, 1),
        (utc(2025, 4, 1), "unregistered", 1, 2),
        (utc(2025, 4, 8), "registered", 1, 1),
    ]
    cohort_week = date(2025, 3, 31)
    assert collect_sorted(reports.cohort_activity(spark, site)) == [
        (cohort_week, 0, 3, 2, 3),
        (cohort_week, 1, 3, 1, 1),
    ]


def test_top_users_include_opening_counts_and_break_ties_by_id(spark, site):
    assert collect_sorted(top_users_per_day(spark, site)) == [
        (utc(2025, 4, 1), 1, 1, 2, 6),
        (utc(2025, 4, 1), 2, 9, 2, 6),
        (utc(2025, 4, 1), 3, 2, 1, 6),
        (utc(2025, 4, 8), 1, 2, 1, 1),
    ]


def test_local_view_counts_handle_23_hour_dst_day(spark, tmp_path):
    event_times = [(29, 22, 59), (29, 23), (30, 21, 59), (30, 22)]
    views = [
        (event_id, utc(2025, 3, *time_parts), 7, None)
        for event_id, time_parts in enumerate(event_times)
    ]
    data_dir = write_tables(tmp_path, view_events=views)
    assert collect_sorted(view_counts_local_days(spark, data_dir)) == [
        (date(2025, 3, 29), 7, utc(2025, 3, 28, 23), 1),
        (date(2025, 3, 30), 7, utc(2025, 3, 29, 23), 2),
        (date(2025, 3, 31), 7, utc(2025, 3, 30, 22), 1),
    ]


def test_keyed_writes(spark, site):
    assert collect_sorted(
        writes.users_keyed_insert(spark, site), "txn_id", "user_id", "outcome"
    ) == [
        (0, 1, "stored"),
        (1, 5, "inserted"),
        (2, 5, "repeated"),
        (3, None, "null_key"),
    ]
    assert collect_sorted(writes.users_keyed_update(spark, site)) == [
        (1, "registered", "registered", 0),
        (2, "registered", "unregistered", 2),
    ]


def test_key_violations(spark, site):
    assert collect_sorted(checks.primary_key_violations(spark, site)) == [
        ("users", None, None, "null_key", 1),
        ("users", None, 1, "duplicate", 2),
        ("users", None, 5, "duplicate", 2),
        ("view_counts", utc(2025, 4, 1), None, "null_key", 1),
        ("view_counts", utc(2025, 4, 1), 9, "duplicate", 2),
    ]
    assert collect_sorted(checks.unique_key_violations(spark, site)) == [
        ("event_id", 1, 1, 1, 0),
        ("stream_event", 1, 1, 1, 0),
        ("stream_position", 1, 1, 0, 1),
        ("stream_position", 2, 1, 0, 1),
        ("stream_position", 3, 1, 1, 0),
    ]


def test_checks_report_rejected_events_and_unexpected_types(spark, site):
    assert collect_sorted(checks.rejected_user_events(spark, site)) == [
        ("registrations", 7, IN, "no_source"),
        ("registrations", 8, IN, "bad_user"),
        ("user_status", 5, IN, "duplicate_user"),
        ("user_status", 8, IN, "bad_user"),
    ]
    assert collect_sorted(checks.unexpected_event_types(spark, site)) == [
        (3, "UserRenamed", 1, 6, "Unexpected event type: UserRenamed")
    ]


def test_rollup_and_overcount(spark, site):
    assert collect_sorted(registrations_rollup(spark, site)) == [
        ("day", datetime(2025, 4, 1), "web", 3, 1.0),
        ("hour", noon(1), "web", 2, 1.0),
        ("hour", noon(1) + timedelta(hours=1), "web", 1, 1.0),
    ]
    assert collect_sorted(registrations_overcount(spark, site)) == [
        (april(1), "web", 3, 3, 2, 1)
    ]


def test_lookup_and_audit_distinguish_stored_and_missing_events(spark, site):
    assert collect_sorted(lookups.event_lookup_by_uuid(spark, site)) == [
        (make_uuid(2), True, 2, IN, noon(1), 2),
        (make_uuid(99), False, None, None, None, 1),
        ("junk", False, None, None, None, 0),
    ]
    assert collect_sorted(links.stream_link_audit(spark, site)) == [
        ("a", 3, 1, 3, 2, 1, False),
        ("b", 1, 0, 5, 0, 0, True),
    ]


def test_streams_are_read_in_link_order_and_payloads_shuffle_once(
    spark, site, as_on_large_data
):
    result_df = links.read_streams_in_order(spark, site)
    assert collect_sorted(result_df.drop("data")) == [
        ("a", 1, 3, 4, OUT),
        ("a", 2, None, 2, IN),
        ("b", 1, 5, 2, IN),
    ]
    # One exchange is for the events, and one for the numbered links, which have no payloads.
    assert (
        get_physical_plan(result_df).count("Exchange") == 2
        and get_physical_plan(result_df).count("data:string") == 1
    )


def test_duplicate_uuid_resolves_to_lowest_id_and_causation_id_must_be_string(
    spark, tmp_path
):
    metadata_by_id = {
        1: None,
        2: None,
        3: '{"causation_id": "123"}',
        4: '{"causation_id": 123}',
    }
    events = [
        (n, "123" if n < 3 else str(n), IN, metadata_by_id[n], "{}", NOON, None)
        for n in metadata_by_id
    ]
    data_dir = write_tables(
        tmp_path, domain_events=events, stream_links=[(1, "a", 0, "123", NOON)]
    )
    roots_df = payloads.causation_roots(spark, data_dir)
    assert collect_sorted(roots_df) == [(1, 1, 0), (2, 2, 0), (3, 1, 1), (4, 4, 0)]
    assert collect_sorted(links.read_streams_in_order(spark, data_dir), "log_id") == [
        (1,)
    ]
