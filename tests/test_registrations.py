from datetime import datetime, timedelta

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from rangefold import ExactRegistrations, Job, Registrations, SketchedRegistrations
from rangefold.operators import prefilter
from rangefold.registrations.anomalies import (
    find_anomalies,
    partner_anomalies,
    registration_anomalies,
)
from rangefold.registrations.forecast import forecast_hours, forecast_registrations
from rangefold.registrations.inserts import insert_totals
from rangefold.registrations.models import REGISTRATIONS
from rangefold.registrations.refresh import approx_registrations
from rangefold.registrations.reports import build_registrations_report
from rangefold.registrations.sql import HOURLY_TOTALS, OVERCOUNT
from rangefold.sources.store import Store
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
    write_tables,
)


def create_job(spark, base_dir, model, *events):
    log = AppendableTestLog(spark, base_dir, "domain_events").add(*events)
    return Job(base_dir / "job", log, model).create()


def test_report_reconciles_with_log_after_catch_up(spark, tmp_path):
    first_minute = datetime(2024, 12, 23, 13, 18)
    second_minute = datetime(2024, 12, 23, 13, 19)
    # Sign-ups per minute and source, in report order.
    expected = [
        (second_minute, "bsky", 2),
        (second_minute, "facebook", 47),
        (second_minute, "linkedin", 427),
        (first_minute, "bsky", 3),
        (first_minute, "facebook", 41),
        (first_minute, "linkedin", 365),
    ]
    signups = [
        (minute, source)
        for minute, source, total in sorted(expected)
        for _ in range(total)
    ]
    events = [
        event(
            log_id,
            IN,
            minute + timedelta(seconds=log_id % 60),
            user_id=log_id,
            source=source,
        )
        for log_id, (minute, source) in enumerate(signups, 1)
    ]
    job = create_job(spark, tmp_path, Registrations(), *events)

    def collect_report():
        return sorted(
            collect_sorted(build_registrations_report(job.read(), job.log.read())),
            key=lambda row: row[3],
        )

    job.run(up_to=409)
    assert collect_report() == [
        (*row, row_number, 409, 885) for row_number, row in enumerate(expected[3:], 1)
    ]
    job.run()
    assert collect_report() == [
        (*row, row_number, 885, 885) for row_number, row in enumerate(expected, 1)
    ]


def test_counts_valid_registrations_and_quarantines_invalid_ones(spark, tmp_path):
    job = create_job(
        spark,
        tmp_path,
        Registrations(),
        event(1, IN, user_id=7, source="web"),
        event(2, IN, user_id="7", source="web"),
        event(3, IN, source=""),
        event(4, IN, user_id=1.5, source="web"),
        event(5, IN, user_id="x"),
        event(6, IN, user_id=8),
        event(7, OUT, user_id="x"),
    )
    job.run()
    assert collect_sorted(job.read()) == [(NOON, "", 0), (NOON, "web", 1)]
    rejected = zip(
        collect_sorted(job.log.between(4, 6)), ["bad_user", "bad_user", "no_source"]
    )
    assert collect_sorted(job.quarantined()) == [
        (*row, reason) for row, reason in rejected
    ]


@pytest.mark.parametrize(
    ("chosen", "total"),
    [(Registrations(), 2), (ExactRegistrations(), 1), (SketchedRegistrations(), 1)],
)
def test_user_deduplication_across_ranges_depends_on_model(
    spark, tmp_path, chosen, total
):
    duplicate_events = [event(log_id, IN, user_id=7, source="web") for log_id in (1, 2)]
    job = create_job(spark, tmp_path, chosen, *duplicate_events)
    job.catch_up(max_rows=1)
    assert [row[-1] for row in collect_sorted(job.read())] == [total]


SIGNUPS = st.tuples(
    st.integers(0, 2), st.sampled_from(["a", ""]), st.sampled_from([1, 2, 3, None])
)


@given(
    signups=st.lists(SIGNUPS, min_size=20, max_size=40),
    cuts=st.sets(st.integers(0, 19), max_size=2),
    few_keys=st.booleans(),
)
def test_exact_totals_are_independent_of_range_boundaries(
    spark, tmp_path_factory, signups, cuts, few_keys
):
    events, users_by_key = [], {}
    for log_id, (minute, source, user_id) in enumerate(signups):
        event_time = NOON + timedelta(minutes=minute)
        events.append(event(log_id, IN, event_time, user_id=user_id, source=source))
        users_by_key.setdefault((event_time, source), set()).add(user_id)
    job = create_job(
        spark, tmp_path_factory.mktemp("exact"), ExactRegistrations(), *events
    )
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(prefilter, "MAX_FILTERED_KEYS", 100 if few_keys else 0)
        for end in [*sorted(cuts), None]:
            job.run(end)
    expected = [
        (*key, len(user_ids - {None})) for key, user_ids in users_by_key.items()
    ]
    assert collect_sorted(job.read()) == sorted(expected)


def test_sketched_totals_are_within_five_percent(spark, all_dirs, large_sample_dir):
    def check(data_dir):
        db = connect_duckdb(data_dir, found=approx_registrations(spark, data_dir))
        sql = f"""SELECT found.events, exact.events, approx_users, exact_total
                  FROM found FULL JOIN ({OVERCOUNT}) exact USING (day, source)"""
        for events, exact_events, approx_users, exact_users in db.sql(sql).fetchall():
            assert events == exact_events
            assert approx_users == pytest.approx(exact_users, rel=0.05, abs=2)

    check_concurrently([*all_dirs, large_sample_dir], check)


def test_inserts_default_missing_total_and_reject_null_total_or_duplicate_key(
    spark, tmp_path
):
    def make_batch(*totals):
        return frame(spark, REGISTRATIONS.schema, [(NOON, *row) for row in totals])

    store = Store(spark, tmp_path).load(REGISTRATIONS, make_batch(("a", 4)))
    result_df = insert_totals(
        store, [make_batch(("b", None), ("c", 2)), make_batch(("d", 9)).drop("total")]
    )
    assert collect_sorted(result_df, "source", "total", "outcome") == [
        ("a", 4, "stored"),
        ("b", None, "refused"),
        ("c", 2, "inserted"),
        ("d", 0, "defaulted"),
    ]
    with pytest.raises(ValueError, match="twice"):
        insert_totals(store, [make_batch(("e", 1), ("a", 1))])
    assert collect_sorted(store.latest().read(REGISTRATIONS), "source") == [
        ("a",),
        ("c",),
        ("d",),
    ]


def test_forecast_error_is_within_tolerance_of_median_baseline(
    spark, all_dirs, large_sample_dir
):
    def check(data_dir):
        db = connect_duckdb(data_dir, found=forecast_registrations(spark, data_dir))
        db.sql(f"CREATE TABLE hourly AS {HOURLY_TOTALS}")
        result_pdf = db.sql("""WITH grid AS (
                   SELECT source, hour_start, coalesce(total, 0) AS total,
                          median(coalesce(total, 0)) FILTER (hour_start < '2025-04-07')
                              OVER (PARTITION BY source, hour(hour_start)) AS median
                   FROM (SELECT source, unnest(range(TIMESTAMP '2025-03-24', TIMESTAMP '2025-04-13',
                                                     INTERVAL 1 HOUR)) AS hour_start
                         FROM hourly WHERE hourly.hour_start < '2025-04-07' GROUP BY source)
                   LEFT JOIN hourly USING (source, hour_start)
                   QUALIFY hour_start >= '2025-04-07')
               SELECT actual, total, forecast, median
               FROM found FULL JOIN grid USING (source, hour_start)""").df()
        assert (
            result_pdf.actual.tolist() == result_pdf.total.tolist()
            and (result_pdf.forecast >= 0).all()
        )
        forecast_error = (result_pdf["forecast"] - result_pdf.total).abs().sum()
        baseline_error = (result_pdf["median"] - result_pdf.total).abs().sum()
        assert forecast_error <= 1.05 * baseline_error + 0.01 * len(result_pdf)

    check_concurrently([*all_dirs, large_sample_dir], check)


def test_forecast_ignores_bursts_and_future_data(spark):
    start = datetime(2025, 4, 7)
    baseline = {
        start + timedelta(hours=offset): 1000 + 100 * (offset % 24)
        for offset in range(-336, 24)
    }
    observed = {
        ts: 10**6 if ts >= start or ts.day == 1 else total
        for ts, total in baseline.items()
    }
    hourly_df = frame(
        spark,
        "hour_start timestamp_ntz, source string, total bigint",
        [(ts, "web", total) for ts, total in observed.items()],
    )
    forecasts = dict(
        collect_sorted(forecast_hours(hourly_df, start, 24), "hour_start", "forecast")
    )
    expected = {ts: total for ts, total in baseline.items() if ts >= start}
    assert forecasts == pytest.approx(expected, rel=0.01)


def test_forecast_uses_old_history_but_ignores_outlier_dates(spark):
    start = datetime(2025, 4, 7)

    def compute_mean_forecast(oldest_week_rate, *outlier_dates):
        totals = enumerate([100] * 3 * 168 + [oldest_week_rate] * 168, 1)
        counts = [
            (start - timedelta(hours=hours_ago), total) for hours_ago, total in totals
        ]
        rows = [
            (ts, "web", total)
            for ts, total in [*counts, *((ts, 1) for ts in outlier_dates)]
        ]
        hourly_df = frame(
            spark, "hour_start timestamp_ntz, source string, total bigint", rows
        )
        return np.mean(collect_sorted(forecast_hours(hourly_df, start, 24), "forecast"))

    assert compute_mean_forecast(100, datetime(1970, 1, 1), datetime(2025, 3, 8)) == 100
    assert 150 < compute_mean_forecast(1000) < (3 * 100 + 1000) / 4


def make_steady_log(hours, count_overrides):
    """Generate two registrations per minute, unless `count_overrides` sets that minute's count."""
    minutes = [n for n in range(60 * hours) for _ in range(count_overrides.get(n, 2))]
    return [
        event(
            log_id, IN, NOON + timedelta(minutes=minute), user_id=log_id, source="web"
        )
        for log_id, minute in enumerate(minutes)
    ]


@pytest.mark.parametrize("hours", [2, 48])
def test_detects_burst_in_short_log(spark, tmp_path, hours):
    data_dir = write_tables(tmp_path, domain_events=make_steady_log(hours, {70: 5000}))
    actual = collect_sorted(
        registration_anomalies(spark, data_dir), "kind", "starts_at", "observed"
    )
    assert actual == [("burst", NOON + timedelta(minutes=70), 5000)]


@pytest.mark.parametrize("days_off", [-20_000, 1, 6, 300])
def test_outlier_timestamps_do_not_affect_silence_detection(spark, tmp_path, days_off):
    outlier_events = [
        event(log_id, "Other", NOON + timedelta(days=days_off))
        for log_id in (-1, 10**6)
    ]
    events = make_steady_log(120, dict.fromkeys(range(4000, 4180), 0))
    data_dir = write_tables(tmp_path, domain_events=events + outlier_events)
    actual = collect_sorted(
        registration_anomalies(spark, data_dir), "kind", "starts_at", "minutes"
    )
    assert actual == [("silence", NOON + timedelta(minutes=4000), 180)]


def test_partner_anomalies_use_signup_row_counts(spark, tmp_path):
    events = make_steady_log(96, {100: 300} | dict.fromkeys(range(2000, 2060), 0))
    signups = [(row[0], "partner", row[5]) for row in events]
    signups += [(-1, None, NOON), (-2, "partner", None)]
    anomalies_df = partner_anomalies(
        spark, write_tables(tmp_path, partner_signups=signups)
    )
    assert collect_sorted(anomalies_df, "kind", "minutes", "observed") == [
        ("burst", 1, 300),
        ("silence", 60, 0),
    ]


def test_detects_burst_outage_and_inactive_source_in_noisy_data(spark):
    start = datetime(2025, 4, 1)
    num_minutes = 10 * 1440
    rng = np.random.default_rng(0)
    seasonality = 1.1 - np.cos(np.arange(num_minutes) * 2 * np.pi / 1440)
    base_rates = {"a": 5, "b": 1, "c": 0.01}
    counts = {
        source: rng.poisson(seasonality * rate) for source, rate in base_rates.items()
    }
    counts["in bulk"] = 20 * rng.poisson(seasonality * 0.05)
    counts["a"][3000:3010] = 200
    counts["a"][7900:7960], counts["a"][[7899, 7960]] = 0, 9
    counts["b"][-700:], counts["b"][-701] = 0, 1

    def to_timestamp(minute):
        return start + timedelta(minutes=int(minute))

    rows = [
        (to_timestamp(minute), source, int(source_counts[minute]))
        for source, source_counts in counts.items()
        for minute in np.flatnonzero(source_counts)
    ]
    totals_df = frame(
        spark, REGISTRATIONS.schema, [*rows, (datetime(1970, 1, 1), "a", 1)]
    )
    anomalies_df = find_anomalies(totals_df, [(start, to_timestamp(num_minutes))])
    assert collect_sorted(
        anomalies_df, "source", "kind", "starts_at", "minutes", "observed"
    ) == [
        ("a", "burst", to_timestamp(3000), 10, 2000),
        ("a", "silence", to_timestamp(7900), 60, 0),
        ("b", "silence", to_timestamp(num_minutes - 700), 700, 0),
    ]


def test_anomalies_are_well_formed_on_all_datasets(spark, all_dirs, sample_dir):
    def check(data_dir):
        anomalies_pdf = registration_anomalies(spark, data_dir).toPandas()
        assert (
            anomalies_pdf.minutes > 0
        ).all() and not anomalies_pdf.isna().any().any()
        assert (
            (anomalies_pdf.observed > anomalies_pdf.expected)
            == (anomalies_pdf.kind == "burst")
        ).all()
        assert data_dir != sample_dir or 0 < len(anomalies_pdf) < 50

    check_concurrently(all_dirs, check)
