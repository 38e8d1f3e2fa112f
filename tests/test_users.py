from datetime import timedelta
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from rangefold import SCHEMAS, Job, StatusChanges, UserStatus
from rangefold.operators import prefilter
from rangefold.plans import model
from rangefold.plans.history import run_in_ranges
from rangefold.sources.tables import read_table
from rangefold.users import churn
from rangefold.users.sql import STATUS
from tests.support import (
    IN,
    NOON,
    OUT,
    AppendableTestLog,
    connect_duckdb,
    event,
    check_concurrently,
    frame,
    collect_sorted,
    utc,
)

# One user for every sequence of six events, with the users' events interleaved in the log.
SEQUENCES = list(product([IN, OUT, "Other"], repeat=6))
HISTORY = [
    (event_types[step], user_id)
    for step in range(6)
    for user_id, event_types in enumerate(SEQUENCES)
]


@pytest.fixture
def log(spark, tmp_path):
    events = [
        event(log_id, event_type, user_id=user_id)
        for log_id, (event_type, user_id) in enumerate(HISTORY)
    ]
    return AppendableTestLog(spark, tmp_path, "domain_events").add(*reversed(events))


def reference_replay(allow_reregistration=False):
    statuses, rejected, changes = {}, [], []
    for log_id, (event_type, user_id) in enumerate(HISTORY):
        old_status = statuses.get(user_id)
        if event_type == IN and (old_status is None or allow_reregistration):
            statuses[user_id] = "registered"
        elif event_type == IN:
            rejected.append((log_id, "duplicate_user"))
        elif event_type == OUT and old_status:
            statuses[user_id] = "unregistered"
        if statuses.get(user_id) != old_status:
            changes.append((log_id, user_id, old_status, statuses[user_id], NOON))
    return sorted(statuses.items()), rejected, changes


@pytest.mark.parametrize("may_return", [False, True])
@pytest.mark.parametrize(
    ("runs", "words", "max_filtered"),
    [(1, 1, 0), (2, 1, 0), (2, 500, 10**6), (3, 10**6, 10**6)],
)
def test_status_matches_sequential_replay(
    tmp_path, log, monkeypatch, may_return, runs, words, max_filtered
):
    monkeypatch.setattr(prefilter, "FILTER_WORDS", words)
    monkeypatch.setattr(prefilter, "MAX_FILTERED_KEYS", max_filtered)
    monkeypatch.setattr(model, "ROWS_WORTH_A_TASK", 1000)
    job = Job(tmp_path / "job", log, UserStatus(may_return))
    run_in_ranges(job, runs)
    expected_statuses, expected_rejected, _ = reference_replay(may_return)
    assert collect_sorted(job.read()) == expected_statuses
    assert collect_sorted(job.quarantined(), "id", "reason") == expected_rejected


def test_change_feed_matches_sequential_replay(tmp_path, log, monkeypatch):
    monkeypatch.setattr(prefilter, "MAX_FILTERED_KEYS", 0)
    job = Job(tmp_path / "job", log, StatusChanges())
    run_in_ranges(job, 3)
    assert collect_sorted(job.read()) == reference_replay()[2]


def test_invalid_events_are_quarantined_with_all_columns(spark, tmp_path):
    events = [
        event(1, IN),
        event(2, IN, user_id="x"),
        event(3, OUT, user_id=1.5),
        event(4, OUT),
    ]
    log = AppendableTestLog(spark, tmp_path, "domain_events").add(*events)
    job = Job(tmp_path / "job", log, UserStatus())
    job.backfill()
    reasons = ["no_user", "bad_user", "bad_user"]
    assert collect_sorted(job.quarantined()) == [
        (*row, reason) for row, reason in zip(events, reasons)
    ]
    assert job.read().isEmpty()


def log_loss(labels, probabilities):
    return -np.mean(np.log(np.where(labels, probabilities, 1 - probabilities)))


def test_every_user_gets_label_and_probability(spark, all_dirs):
    def check(data_dir):
        db = connect_duckdb(
            data_dir, found=churn.predict_unregistration(spark, data_dir)
        )
        sql = f"""FROM found FULL JOIN ({STATUS}) ON id = user_id
                  WHERE (unregistered = (status = 'unregistered') AND held_out = (id % 5 = 0)
                         AND probability > 0 AND probability < 1) IS NOT TRUE"""
        assert db.sql(sql).fetchall() == []

    check_concurrently(all_dirs, check)


def test_predictions_beat_per_source_baseline_without_label_leakage(
    spark, large_sample_dir
):
    events_df = read_table(spark, large_sample_dir, "domain_events")
    views_df = read_table(spark, large_sample_dir, "view_events")
    users_df = churn.signups(events_df, views_df)
    is_held_out = col("user_id") % 5 == 0
    flipped_holdout_df = users_df.withColumn(
        "unregistered", col("unregistered") != is_held_out
    )
    scores_df = churn.score(flipped_holdout_df, is_held_out).drop("unregistered")
    scored_pdf = (
        users_df.join(scores_df, "user_id").toPandas().fillna({"source": "(none)"})
    )

    train_pdf = scored_pdf[~scored_pdf.held_out]
    test_pdf = scored_pdf[scored_pdf.held_out]
    labels_by_source = train_pdf.groupby("source").unregistered
    churn_rates = (labels_by_source.sum() + 1) / (labels_by_source.count() + 2)
    baseline_loss = log_loss(test_pdf.unregistered, test_pdf.source.map(churn_rates))
    assert log_loss(test_pdf.unregistered, test_pdf.probability) < 0.97 * baseline_loss


@pytest.mark.parametrize("per_class", [1, 30])
def test_views_affect_churn_probability_on_small_samples(spark, per_class):
    rows = [(n, "web", NOON, n % 2 == 0, 20 * (n % 2)) for n in range(2 * per_class)]
    schema = "user_id int, source string, created_at timestamp_ntz, unregistered boolean, views int"
    scores_df = churn.score(spark.createDataFrame(rows, schema), held_out=lit(False))
    (_, churned_user_score), (_, retained_user_score), *_ = collect_sorted(
        scores_df, "user_id", "probability"
    )
    assert churned_user_score > 0.52 and retained_user_score < 0.48


def test_counts_only_views_in_first_24_hours_after_signup(spark):
    signup_time = utc(2025, 4, 1, 12)
    offsets = [-1, 0, 86_399_999_999, 86_400_000_000]
    views = [
        (micros, signup_time + timedelta(microseconds=micros), 7, None)
        for micros in offsets
    ]
    signups_df = churn.signups(
        frame(
            spark,
            SCHEMAS["domain_events"],
            [event(1, IN, user_id=7), event(2, IN, user_id=8)],
        ),
        frame(spark, SCHEMAS["view_events"], [*views, (9, None, 7, None)]),
    )
    assert collect_sorted(signups_df, "user_id", "views") == [(7, 2), (8, 0)]
