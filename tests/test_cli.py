import json

import pytest

from rangefold.cli import main
from rangefold.queries import discover_queries
from tests.support import AppendableTestLog, collect_sorted, view


@pytest.fixture
def views(spark, tmp_path):
    return AppendableTestLog(spark, tmp_path, "view_events")


@pytest.fixture
def run(tmp_path, capsys):
    def run_command(command, *options):
        data_args = ["--data", tmp_path] if command in ("refresh", "stream") else []
        args = [
            command,
            "view_counts",
            "--store",
            tmp_path / "jobs",
            *data_args,
            *options,
        ]
        exit_code = main([str(arg) for arg in args])
        captured = capsys.readouterr()
        return captured.err if exit_code else captured.out

    return run_command


def test_job_lifecycle_from_backfill_to_drop(spark, tmp_path, views, run):
    views.add(view(1, 7), view(2, 7), view(3, None))
    assert "no job exists" in run("status")
    assert "the first with id 3" in run("refresh", "--strict")
    assert json.loads(run("refresh", "--max-rows", 2)) == {"rows_taken": 3, "cursor": 3}
    assert json.loads(run("refresh")) == {"rows_taken": 0, "cursor": 3}
    assert "null_key" in run("show", "--quarantine")

    run("compact")
    assert len(run("unused").splitlines()) == 2
    run("show", "--out", tmp_path / "export")
    assert collect_sorted(
        spark.read.parquet(str(tmp_path / "export")), "user_id", "count"
    ) == [(7, 2)]
    assert [json.loads(run("drop"))["dropped"] for _ in range(2)] == [True, False]


def test_sql_job_is_created_once_and_refreshed_by_name(tmp_path, views, capsys):
    views.add(view(1, 7), view(2, 8))
    job_args = ["per_user", "--store", str(tmp_path / "jobs")]
    source_args = ["--data", str(tmp_path), "--log", "view_events"]
    table_args = ["--key", "user_id:bigint", "--counter", "views:bigint"]
    sql = "SELECT user_id, count(*) FROM {log} WHERE event_id BETWEEN :lo AND :hi GROUP BY 1"
    assert main(["create", *job_args, *source_args, *table_args, "--sql", sql]) == 0
    views.add(view(3, 7))
    assert main(["refresh", *job_args]) == 0
    reports = list(map(json.loads, capsys.readouterr().out.splitlines()))
    assert reports == [{"rows_taken": 2, "cursor": 2}, {"rows_taken": 1, "cursor": 3}]


def test_stream_once_processes_all_available_rows(views, run):
    views.add(view(1, 7), view(2, 7))
    assert json.loads(run("stream", "--once")) == {"rows_taken": 2, "cursor": 2}
    assert json.loads(run("status"))["rows_taken"] == 2


def test_user_errors_print_short_message(spark, run):
    assert run("refresh").startswith("[PATH_NOT_FOUND]")
    with pytest.raises(SystemExit):
        run("refresh", "--max-rows", 0)


def test_queries_are_listed_and_run_by_name(spark, capsys, odd_dir):
    assert main(["queries"]) == 0
    listed = dict(line.split(": ", 1) for line in capsys.readouterr().out.splitlines())
    assert list(listed) == list(discover_queries())
    assert main(["query", "not_null_violations", "--data", odd_dir]) == 0
    assert "incoming_views" in capsys.readouterr().out
