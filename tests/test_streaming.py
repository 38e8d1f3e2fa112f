import pytest
from pyspark.sql.streaming import DataStreamWriter

from rangefold import (
    Registrations,
    UserStatus,
)
from rangefold.eventlog.sql import VALIDATED_ENVELOPES
from rangefold.eventlog.tally import EventTally
from rangefold.plans.job import make_temp_job
from rangefold.streaming import feeds
from rangefold.streaming.board import LiveLeaderboardSink
from rangefold.streaming.feeds import streaming_event_ingest
from rangefold.streaming.position import CheckpointMismatchError, StreamPosition
from tests.support import (
    AppendableTestLog,
    connect_duckdb,
    event,
    check_concurrently,
    collect_sorted,
    utc,
    view,
    wait_until,
)


class FailingSink:
    """A sink that fails every batch, so the other sinks' commits are never checkpointed."""

    def take_batch(self, batch_df, position):
        raise OSError("power cut")


@pytest.fixture
def views(spark, tmp_path):
    return AppendableTestLog(spark, tmp_path, "view_events")


@pytest.fixture
def events(spark, tmp_path):
    return AppendableTestLog(spark, tmp_path, "domain_events")


def create_event_jobs(log, *extra_models):
    models = (Registrations(), UserStatus(), EventTally(), *extra_models)
    return [make_temp_job(log, model).create() for model in models]


def test_sink_accepts_only_last_or_next_batch_from_same_stream():
    progress = StreamPosition("ours", 4).as_progress()
    assert StreamPosition("ours", 4).is_applied(progress)
    assert not StreamPosition("ours", 5).is_applied(progress)
    for stream_id, batch_id in [("ours", 3), ("ours", 6), ("theirs", 4)]:
        with pytest.raises(CheckpointMismatchError):
            StreamPosition(stream_id, batch_id).is_applied(progress)
    with pytest.raises(CheckpointMismatchError):
        StreamPosition("ours", 1).is_applied({})


def test_live_leaderboard_rolls_over_at_midnight_without_new_rows(tmp_path, views):
    views.add(view(1, 7, day=1), view(2, 8, day=2), view(3, 8, day=2))
    now = utc(2025, 4, 1, 23, 59)
    leaderboard = LiveLeaderboardSink(tmp_path / "board", views, clock=lambda: now)
    queries = leaderboard.start(views.stream(), interval="200 milliseconds")
    try:
        wait_until(
            lambda: collect_sorted(leaderboard.read()) == [(utc(2025, 4, 1), 1, 7, 1)]
        )
        now = utc(2025, 4, 2)
        wait_until(lambda: collect_sorted(leaderboard.read()) == [(now, 1, 8, 2)])
        now = utc(2025, 4, 3)
        wait_until(lambda: collect_sorted(leaderboard.read()) == [])
    finally:
        for query in queries:
            query.stop()


@pytest.mark.parametrize(
    "query",
    [
        feeds.streaming_view_counts,
        feeds.streaming_registrations,
        feeds.streaming_user_status,
    ],
)
def test_interval_sets_trigger_without_delaying_completion(
    spark, odd_dir, monkeypatch, query
):
    trigger_calls = []
    original_trigger = DataStreamWriter.trigger

    def spy_trigger(writer, **options):
        trigger_calls.append(options)
        return original_trigger(writer, **options)

    monkeypatch.setattr(DataStreamWriter, "trigger", spy_trigger)
    query(spark, odd_dir, batches=1)
    query(spark, odd_dir, batches=2, interval="1 day")
    assert [options["processingTime"] for options in trigger_calls] == [
        "1 minute",
        "1 day",
        "1 day",
    ]


def test_ingest_appends_each_new_valid_uuid_once(spark, all_dirs):
    def check(data_dir):
        db = connect_duckdb(data_dir, found=streaming_event_ingest(spark, data_dir))
        db.sql(f"CREATE VIEW valid AS FROM ({VALIDATED_ENVELOPES}) WHERE fault IS NULL")
        expected = db.sql(
            """SELECT event_id, count(*) FROM valid ANTI JOIN domain_events USING (event_id)
               GROUP BY 1 ORDER BY 1"""
        ).fetchall()
        assert (
            db.sql("SELECT event_id, deliveries FROM found ORDER BY 1").fetchall()
            == expected
        )
        for violations_sql in (
            "FROM found ANTI JOIN valid USING (event_id, event_type, created_at)",
            "FROM found WHERE id <= (SELECT max(id) FROM domain_events)",
            "SELECT id FROM found GROUP BY id HAVING count(*) > 1",
        ):
            assert db.sql(violations_sql).fetchall() == []

    check_concurrently(all_dirs, check)
