import random
from dataclasses import replace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import length, lit, struct

from rangefold import Job, Projection, PythonReducer, Reducer
from rangefold.eventlog.events import with_user
from rangefold.operators.fold import Phases, fold
from rangefold.plans.history import run_in_ranges
from rangefold.sources.log import RangeStats
from rangefold.sources.tables import create_empty_df
from rangefold.users.reducers import STATUS_TALLY
from tests.support import (
    IN,
    OUT,
    AppendableTestLog,
    event,
    get_physical_plan,
    collect_sorted,
    make_uuid,
)

_rng = random.Random(9)
HISTORY = [
    (
        log_id,
        _rng.choice([IN, OUT, OUT, "Other"]),
        _rng.choice([7, 7, 7, 1, 2, 3, log_id, None]),
    )
    for log_id in sorted(_rng.sample(range(-50, 400), 120))
]


def fold_log(spark, base_dir, reducer, chunk_size):
    log = AppendableTestLog(spark, base_dir, "domain_events")
    log.add(
        *(event(log_id, kind, user_id=user) for log_id, kind, user in reversed(HISTORY))
    )
    job = Job(
        base_dir / "job",
        log,
        Projection(reducer, with_user, "user_id", chunk_size=chunk_size),
    )
    run_in_ranges(job, 2)
    return {user: tuple(state) for user, *state in collect_sorted(job.read())}


def reference_fold(step, initial_state):
    states = {}
    for log_id, kind, user in HISTORY:
        if user is not None:
            states[user] = step(states.get(user, initial_state), log_id, kind)
    return states


def tally(state, log_id, kind):
    status, n_changes, n_ignored, last_change_id = state
    new_status = {IN: "registered", OUT: status and "unregistered"}.get(kind, status)
    if new_status == status:
        return status, n_changes, n_ignored + 1, last_change_id
    return new_status, n_changes + 1, n_ignored, make_uuid(log_id)


def digest(state, log_id, kind):
    return ((state[0] * 31 + abs(log_id) + len(kind)) % 1_000_003,)


@pytest.mark.parametrize("chunk_size", [5, 50, 1000])
def test_parallel_chunked_fold_matches_sequential_fold(spark, tmp_path, chunk_size):
    actual = fold_log(spark, tmp_path, STATUS_TALLY, chunk_size)
    assert actual == reference_fold(tally, (None, 0, 0, None))


def test_reducer_without_phases_processes_all_events_in_order(spark, tmp_path):
    def step(state, row):
        checksum = state["sum"] * 31 + F.abs(row["id"]) + length(row["event_type"])
        return struct(checksum % 1_000_003)

    actual = fold_log(
        spark, tmp_path, Reducer("digest", "sum bigint", {"sum": 1}, step), 12
    )
    assert actual == reference_fold(digest, (1,))


def test_python_reducer_matches_sequential_fold(spark, tmp_path):
    def step(state, row):
        return {
            "sum": (state["sum"] * 31 + abs(row["id"]) + len(row["event_type"]))
            % 1_000_003
        }

    actual = fold_log(
        spark, tmp_path, PythonReducer("digest", "sum bigint", {"sum": 1}, step), 16
    )
    assert actual == reference_fold(digest, (1,))


@pytest.mark.parametrize("in_phases", [False, True])
def test_python_reducer_handles_hot_key_without_extra_pass(spark, in_phases):
    def step(state, row):
        return {
            "odd": state["odd"] != (row["id"] % 3 == 0),
            "sum": state["sum"] + state["odd"],
        }

    phases = Phases(
        "odd", [False, True], lambda a, b: struct(b["odd"], a["sum"] + b["sum"])
    )
    schema = "odd boolean, sum bigint"
    initial_state = {"odd": False, "sum": 0}
    reducer = PythonReducer(
        "flip", schema, initial_state, step, phases if in_phases else None
    )
    events = spark.range(60_000).withColumn("key", lit(7))
    prior_states = create_empty_df(
        spark, f"key int, state struct<{reducer.state_schema}>"
    )
    states = fold(
        events,
        "key",
        "id",
        reducer,
        prior_states,
        RangeStats(60_000, 0, 59_999),
        chunk_size=250,
    )
    assert (
        not states.inputFiles()
        and get_physical_plan(states).count("Exchange") == 1 + in_phases
    )
    assert collect_sorted(states) == [(7, {"odd": False, "sum": 30_000})]


def test_undeclared_phase_raises_error(spark, tmp_path):
    phases = replace(STATUS_TALLY.phases, values=[None, "registered"])
    with pytest.raises(PySparkException, match="did not declare"):
        fold_log(spark, tmp_path, replace(STATUS_TALLY, phases=phases), 20)
