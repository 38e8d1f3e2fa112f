import random

import pytest
from pyspark.errors import PySparkException

from rangefold import (
    Catalog,
    Changes,
    ConcurrentCommit,
    Job,
    JobError,
    RangeFailed,
    Registrations,
    SqlBody,
    UserStatus,
    ViewCounts,
    counter_table,
)
from rangefold.plans import ranges
from tests.support import (
    IN,
    AppendableTestLog,
    event,
    get_physical_plan,
    collect_sorted,
    utc,
    view,
)


@pytest.fixture
def log(spark, tmp_path):
    return AppendableTestLog(spark, tmp_path, "view_events")


@pytest.fixture
def job(tmp_path, log):
    return Job(tmp_path / "job", log, ViewCounts()).create()


def read_counts(job):
    return {
        (day.day, user_id): count for day, user_id, count in collect_sorted(job.read())
    }


def test_new_job_has_empty_table_with_schema(job):
    assert job.read().dtypes == [
        ("day", "timestamp"),
        ("user_id", "bigint"),
        ("count", "bigint"),
    ]
    assert (read_counts(job), job.run().cursor) == ({}, None)


def test_counts_accumulate_across_id_gaps_and_late_rows(job, log):
    log.add(view(1, 7, day=8), view(2, 7, day=8), view(4, 7, day=1))
    assert job.run().cursor == 4
    log.add(
        view(5, 7, day=8), view(6, 7, day=8), view(7, 7, day=8), view(900, 7, day=1)
    )
    assert job.run().extent.rows == 4
    assert read_counts(job) == {(8, 7): 5, (1, 7): 2}


def test_range_filter_is_end_inclusive_and_pushed_down(job, log):
    log.add(*(view(event_id, event_id) for event_id in range(1, 6)))
    job.run(up_to=1)
    assert collect_sorted(job.run(up_to=4).added_to(job.model.table), "user_id") == [
        (2,),
        (3,),
        (4,),
    ]
    assert "GreaterThan(event_id,1), LessThanOrEqual(event_id,4)" in get_physical_plan(
        log.read(1, 4)
    )


def test_idle_and_repeated_runs_commit_nothing(job, log):
    log.add(view(1, 7), view(2, 7))
    version = job.run().stored.version
    assert [job.run(up_to).stored.version for up_to in (None, 1, 2, 50)] == [
        version
    ] * 4
    log.add(view(3, 7))
    job.run()
    assert read_counts(job) == {(1, 7): 3}


def test_every_row_is_counted_or_quarantined(job, log):
    null_key_rows = [(2, None, 7, 0.5), (3, utc(2025, 4, 1), None, None)]
    log.add(view(1, 7), *null_key_rows)
    job.run()
    assert read_counts(job) == {(1, 7): 1}
    assert collect_sorted(job.quarantined()) == [
        (*row, "null_key") for row in null_key_rows
    ]


def test_strict_job_fails_before_writing(tmp_path, log):
    log.add(view(1, 7), view(2, 7), view(3, None))
    job = Job(tmp_path / "strict", log, ViewCounts(), strict=True)
    job.backfill(up_to=1)
    with pytest.raises(RangeFailed, match="1 bad rows, the first with id 3"):
        job.run()
    assert (job.cursor, read_counts(job), job.store.unused_parts()) == (
        1,
        {(1, 7): 1},
        [],
    )


def test_range_is_fully_reprocessed_after_partial_write_failure(job, log, monkeypatch):
    def failing_changes(model, increment):
        changes = original_changes(model, increment)
        reason_expr = "IF(event_id = 2, raise_error('disk full'), reason) AS reason"
        return Changes(
            changes.added, rejected=changes.rejected.selectExpr("event_id", reason_expr)
        )

    original_changes = ViewCounts.changes
    log.add(view(1, 7), view(2, None))
    with monkeypatch.context() as patch, pytest.raises(
        PySparkException, match="disk full"
    ):
        patch.setattr(ViewCounts, "changes", failing_changes)
        job.run()
    assert (job.cursor, read_counts(job)) == (None, {})
    job.run()
    assert (read_counts(job), job.quarantined().count()) == ({(1, 7): 1}, 1)


def test_concurrent_ranges_commit_in_order(job, log):
    log.add(*(view(event_id, 7) for event_id in (1, 2, 3, 4, 8, 9, 10)))
    job.run(up_to=2)
    runs = job.run_ranges([1, 3, 5, 7, 8, 20])
    assert [run.cursor for run in runs] == [2, 3, 4, 4, 8, 10]
    totals = [collect_sorted(run.stored.read(job.model.table), "count") for run in runs]
    assert totals == [[(count,)] for count in (2, 3, 4, 4, 5, 7)]


def test_concurrent_commit_of_same_range_is_rejected(job, log):
    log.add(view(1, 7))
    staged = job.stage()
    Job(job.path, log, ViewCounts()).run()
    with pytest.raises(ConcurrentCommit):
        job.commit(staged)
    assert read_counts(job) == {(1, 7): 1}


def test_compaction_leaves_one_row_per_key_without_affecting_readers(job, log):
    log.add(*(view(event_id, event_id % 2) for event_id in range(6)))
    assert [run.extent.rows for run in job.catch_up(max_rows=4)] == [4, 2]
    pre_compaction_df = job.read()
    job.compact()
    assert job.stored().unmerged(job.model.table).count() == 2
    assert (job.cursor, collect_sorted(job.read())) == (
        5,
        collect_sorted(pre_compaction_df),
    )


def test_jobs_sharing_a_log_have_independent_cursors(spark, tmp_path):
    log = AppendableTestLog(spark, tmp_path, "domain_events").add(
        event(1, IN, user_id=1, source="web")
    )
    catalog = Catalog(spark, tmp_path / "jobs")
    catalog.define("registrations", log, Registrations())
    catalog.define("users", log, UserStatus())
    catalog.run("users")
    assert (catalog["users"].cursor, catalog["registrations"].cursor) == (1, None)
    assert Catalog(spark, catalog.root).define("users", log, UserStatus()).cursor == 1
    with pytest.raises(ValueError, match="no job name"):
        catalog.drop("../users")


def test_job_must_be_dropped_before_redefinition(spark, tmp_path):
    log = AppendableTestLog(spark, tmp_path, "domain_events").add(
        event(1, IN, source="web"), event(2, IN)
    )
    catalog = Catalog(spark, tmp_path / "jobs")
    assert catalog.drop("totals") is False
    old_job = catalog.rebuild("totals", log, Registrations("minute"))
    with pytest.raises(JobError, match="drop it"):
        catalog.define("totals", log, Registrations("hour")).run()

    assert catalog.drop("totals") is True
    with pytest.raises(JobError, match="no job exists"):
        old_job.run()
    new_job = catalog.define("totals", log, Registrations("hour"))
    assert (new_job.cursor, new_job.read().count(), new_job.quarantined().count()) == (
        None,
        0,
        0,
    )


def test_sql_body_receives_range_bounds_as_parameters(tmp_path, log):
    table = counter_table(
        "ranges", {"lo": "bigint", "hi": "bigint"}, {"views": "bigint"}
    )
    body = SqlBody(table, "SELECT :lo, :hi, count(*) FROM {log}")
    job = Job(
        tmp_path / "sql",
        log.add(*(view(event_id, 7) for event_id in (2, 3, 5, 8, 9))),
        body,
    )
    job.backfill(up_to=3)
    job.run(up_to=4)
    job.run()
    assert collect_sorted(job.read()) == [(2, 3, 2), (5, 9, 3)]


def test_sql_body_enforces_primary_key(tmp_path, log):
    table = counter_table("per_user", {"user_id": "bigint"}, {"views": "bigint"})
    log.add(view(1, 7), view(2, 7), view(3, None))
    job = Job(tmp_path / "sql", log, SqlBody(table, "SELECT user_id, 1 FROM {log}"))
    job.backfill(up_to=2)
    with pytest.raises(PySparkException, match="user_id must not be null"):
        job.run()
    assert (job.cursor, collect_sorted(job.read())) == (2, [(7, 2)])


@pytest.mark.parametrize(
    "ids", [[5], [5, 6], [-7, 3], [1, 100], [-(2**63) + 1, 2**63 - 1]]
)
def test_equal_width_ranges_split_id_span_evenly(log, ids):
    min_id, max_id = ids[0], ids[-1]
    range_ends = ranges.equal_width_range_ends(
        log.add(*(view(event_id, 7) for event_id in ids)), 4
    )
    assert range_ends[-1] == max_id
    for range_number, end in enumerate(range_ends, 1):
        assert (
            4 * (end - min_id)
            < range_number * (max_id - min_id + 1)
            <= 4 * (end + 1 - min_id)
        )


@pytest.mark.parametrize("max_rows", [7, 150, 300, 1000])
def test_row_count_ranges_are_equal_sized_with_sparse_ids(log, max_rows):
    rng = random.Random(max_rows)
    ids = sorted([*rng.sample(range(-5000, 5000), 298), 2**40, 2**40 + 1, 2**62])
    log.add(*(view(event_id, 7) for event_id in ids))
    pending_ids = ids[1:]
    expected = sorted({*pending_ids[max_rows - 1 :: max_rows], pending_ids[-1]})
    assert list(ranges.row_count_range_ends(log, max_rows, after=ids[0])) == expected
