"""Tests for job maintenance: file pruning, stored definitions, quarantine replay and archiving."""

from dataclasses import replace
from datetime import datetime, timedelta
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from rangefold import (
    Catalog,
    Job,
    JobError,
    ParquetLog,
    Projection,
    Registrations,
    SqlBody,
    UserStatus,
    ViewCounts,
)
from rangefold.eventlog.event_store import EventStore
from rangefold.eventlog.events import with_user
from rangefold.registrations.models import REGISTRATIONS
from rangefold.registrations.upkeep import REGISTRATIONS_BODY, name_missing_source
from rangefold.sources.log import RangeStats
from rangefold.users import status
from rangefold.users.reducers import STATUS_TALLY
from tests.support import (
    IN,
    NOON,
    OUT,
    AppendableTestLog,
    event,
    collect_sorted,
    utc,
    make_uuid,
    view,
)


def corrupt_files(files):
    """Overwrite files with invalid Parquet data so that any attempt to read them fails."""
    assert files
    for file in files:
        file.write_bytes(b"no longer Parquet")


@pytest.fixture
def events(spark, tmp_path):
    return AppendableTestLog(spark, tmp_path, "domain_events")


def test_reopened_catalog_reads_only_new_file(spark, tmp_path):
    log = AppendableTestLog(spark, tmp_path / "odd name%20", "view_events")
    for event_id in range(200):
        log.add(view(event_id, 7))
    Catalog(spark, tmp_path / "jobs").rebuild("views", log.add(), ViewCounts())
    processed_files = set(Path(log.path).iterdir())
    corrupt_files(processed_files)
    (new_file,) = (
        set(Path(log.add(view(200, 7), view(205, None)).path).iterdir())
        - processed_files
    )
    new_file.rename(new_file.with_name("é [new] {1}*.parquet"))

    catalog = Catalog(spark, tmp_path / "jobs")
    assert catalog.run("views").extent == RangeStats(2, 200, 205)
    assert catalog.run("views").extent == RangeStats()
    assert collect_sorted(catalog["views"].read()) == [(utc(2025, 4, 1), 7, 201)]


def test_file_arriving_mid_run_is_counted_once(spark, tmp_path, monkeypatch):
    log = AppendableTestLog(spark, tmp_path, "view_events").add(view(1, 7))
    job = Job(tmp_path / "job", log, ViewCounts(), strict=True).create()
    original_extent = log.extent

    def get_extent_then_append(after, up_to):
        extent = original_extent(after, up_to)
        log.add(view(2, 7))
        return extent

    with monkeypatch.context() as patch:
        patch.setattr(log, "extent", get_extent_then_append)
        job.run_ranges([100])
    job.run()
    assert collect_sorted(job.read(), "count") == [(2,)]


def test_range_read_scans_only_overlapping_files(spark, tmp_path):
    source_log = AppendableTestLog(spark, tmp_path, "view_events")
    for first_id in range(0, 100, 10):
        source_log.add(view(first_id, 7), view(first_id + 5, 7))
    log = ParquetLog(spark, source_log.path, source_log.schema, "event_id")
    assert len(log.read(22, 40).inputFiles()) == 3
    assert (
        log.extent(22, 40) == RangeStats(4, 25, 40)
        and log.extent(21, 24) == RangeStats()
    )


@pytest.mark.parametrize("max_findings", [100, 0], ids=["broadcast", "filtered"])
def test_status_run_reads_only_affected_user_partitions(
    spark, tmp_path, events, monkeypatch, max_findings
):
    monkeypatch.setattr(status, "MAX_BROADCAST_FINDINGS", max_findings)
    job = Job(tmp_path / "job", events, UserStatus())
    job.create(
        opening=spark.range(0, 400_000, 10).withColumn("status", lit("registered"))
    )
    corrupt_files(list(tmp_path.glob("job/users/part-*/key_folder=[!1]/*.parquet")))
    events.add(event(1, OUT, user_id=80_000), event(2, IN, user_id=80_010))
    events.add(event(3, IN, user_id=80_011))
    changed_df = job.run().added_to(status.USERS)
    assert collect_sorted(changed_df, "id", "status") == [
        (80_000, "unregistered"),
        (80_011, "registered"),
    ]
    assert collect_sorted(job.quarantined(), "id", "reason") == [(2, "duplicate_user")]


def test_sql_job_resumes_by_name_from_stored_definition(spark, tmp_path, events):
    events.add(
        event(1, IN, user_id=1, source="web"),
        event(2, IN, user_id=" +01", source="web"),
    )
    body = SqlBody(REGISTRATIONS, REGISTRATIONS_BODY)
    Catalog(spark, tmp_path / "jobs").rebuild("sql", events, body)
    events.add(
        event(3, IN, user_id=1, source="web"), event(4, IN, user_id=1.5, source="web")
    )
    assert Catalog(spark, tmp_path / "jobs").run("sql").extent == RangeStats(2, 3, 4)
    assert collect_sorted(Catalog(spark, tmp_path / "jobs")["sql"].read()) == [
        (NOON, "web", 2)
    ]


def test_job_with_python_code_must_be_redefined(spark, tmp_path, events):
    custom_merge_table = replace(REGISTRATIONS, merge={"total": F.max})
    models = {
        "fold": Projection(STATUS_TALLY, with_user, "user_id"),
        "sql": SqlBody(custom_merge_table, ""),
    }
    for name, model in models.items():
        Catalog(spark, tmp_path).define(name, events, model)
        with pytest.raises(JobError, match="define it again"):
            Catalog(spark, tmp_path).run(name)
    with pytest.raises(JobError, match="no job exists"):
        Catalog(spark, tmp_path).run("unknown")


def test_quarantine_replay_applies_repaired_rows_once_without_reading_log(
    tmp_path, events
):
    invalid_user_event = event(4, IN, user_id="x")
    non_object_event = (5, make_uuid(5), IN, None, "[]", NOON, None)
    events.add(
        event(1, IN, user_id=1, source="web"),
        event(2, IN, user_id=2),
        invalid_user_event,
        non_object_event,
    )
    job = Job(tmp_path / "job", events, Registrations())
    job.backfill()
    corrupt_files(list(Path(events.path).iterdir()))

    with pytest.raises(JobError, match="neither repeat"):
        job.replay_quarantine(lambda df: name_missing_source(df.union(df)))
    assert (
        job.replay_quarantine(lambda df: name_missing_source(df.filter("id != 5"))).rows
        == 1
    )
    assert job.replay_quarantine(name_missing_source) == RangeStats(1, 5, 5)
    version = job.stored().version
    assert job.replay_quarantine(name_missing_source) == RangeStats()
    assert (job.stored().version, job.cursor) == (version, 5)
    assert collect_sorted(job.read()) == [(NOON, "unknown", 1), (NOON, "web", 1)]
    assert collect_sorted(job.quarantined()) == [(*invalid_user_event, "bad_user")]
    status_job = Job(tmp_path / "users", events, UserStatus()).create()
    with pytest.raises(JobError, match="id order"):
        status_job.replay_quarantine(name_missing_source)


def test_event_store_lookups_skip_most_files(spark, tmp_path, events):
    start = datetime(2025, 1, 1)
    links = AppendableTestLog(spark, tmp_path, "stream_links")
    valid_at = [start + timedelta(days=n) if n % 3 else None for n in range(200)]
    for batch in (range(100), range(100, 200), []):
        events.add(*((*event(n, IN)[:-1], valid_at[n]) for n in batch))
        links.add(
            *((n, f"user-{n % 50}", None, make_uuid(n % 150), NOON) for n in batch)
        )
        EventStore(spark, tmp_path / "store", folders=8).extend(events, links)
    store = EventStore(spark, tmp_path / "store")

    def count_scanned_and_total_files(df, table):
        stored_files = list(tmp_path.glob(f"store/{table}/**/*.parquet"))
        return sum(f"/{table}/" in file for file in df.inputFiles()), len(stored_files)

    by_uuid_df = store.with_uuids([make_uuid(7)])
    assert (
        collect_sorted(by_uuid_df, "id"),
        count_scanned_and_total_files(by_uuid_df, "by_event_id"),
    ) == ([(7,)], (2, 16))
    assert collect_sorted(store.in_stream("user-7"), "id") == [(7,), (57,), (107,)]
    assert count_scanned_and_total_files(store.links_of("user-7"), "by_stream") == (
        2,
        16,
    )
    by_time_df = store.valid_between(
        start + timedelta(days=10), start + timedelta(days=11)
    )
    assert (
        collect_sorted(by_time_df, "id"),
        count_scanned_and_total_files(by_time_df, "by_valid_at"),
    ) == ([(10,)], (4, 16))
    assert store.valid_between(start, datetime(2030, 1, 1)).count() == 133
    assert store.with_uuids([]).isEmpty()
