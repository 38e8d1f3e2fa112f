import pytest
from pyspark.sql.functions import input_file_name

from rangefold import SCHEMAS, Job, StoredLog, ViewCounts
from rangefold.sources.series import generate_random_views
from rangefold.views import estimates
from rangefold.views.counts import VIEW_COUNTS, count_daily_views, get_top_users_today
from rangefold.views.loading import append_in_batches, append_views, load_and_summarise
from rangefold.views.repair import repair_counts
from rangefold.views.sql import counted_views_ctes, utc_trunc_sql
from tests.support import (
    AppendableTestLog,
    connect_duckdb,
    check_concurrently,
    frame,
    get_physical_plan,
    collect_sorted,
    utc,
    view,
)


def test_loads_counts_and_ranks_one_million_random_views(spark, tmp_path):
    as_of = utc(2025, 4, 13, 18)
    log = StoredLog(
        spark, tmp_path / "log", SCHEMAS["view_events"], "event_id"
    ).recreate()
    summary = collect_sorted(
        load_and_summarise(log, generate_random_views(spark, 1_000_000, as_of))
    )
    assert [user_id for user_id, *_ in summary] == list(range(101))
    for user_id, event_time, views, mean_response in summary:
        assert event_time == as_of
        assert views == pytest.approx(5_000 if user_id in (0, 100) else 10_000, rel=0.1)
        assert 0.47 < mean_response < 0.53

    job = Job(tmp_path / "job", log, ViewCounts())
    assert (
        job.backfill().cursor == sum(views for _, _, views, _ in summary) == 1_000_000
    )
    top_users = sorted(summary, key=lambda row: (-row[2], row[0]))[:3]
    assert collect_sorted(get_top_users_today(job.read(), as_of)) == [
        (rank, user_id, views)
        for rank, (user_id, _, views, _) in enumerate(top_users, 1)
    ]


def test_top_users_today_defaults_to_current_date(spark):
    views_df = generate_random_views(spark, 50, highest_user=0).union(
        generate_random_views(spark, 9, utc(2020, 1, 1))
    )
    assert collect_sorted(get_top_users_today(count_daily_views(views_df))) == [
        (1, 0, 50)
    ]


def test_daily_count_prunes_columns_and_preaggregates_before_single_shuffle(
    spark, tmp_path
):
    plan = get_physical_plan(
        count_daily_views(AppendableTestLog(spark, tmp_path, "view_events").read())
    )
    assert "ReadSchema: struct<event_time:timestamp,user_id:bigint>" in plan
    assert plan.count("Exchange") == 1 and "partial_count" in plan


def test_append_views_preserves_values_and_assigns_contiguous_ids(
    spark, all_dirs, as_on_large_data
):
    def check(data_dir):
        db = connect_duckdb(data_dir, found=append_views(spark, data_dir))
        sql_template = "SELECT batch_id, event_time, user_id, response_time::TEXT FROM {} ORDER BY ALL"
        expected = db.sql(sql_template.format("incoming_views")).fetchall()
        assert db.sql(sql_template.format("found")).fetchall() == expected
        id_mismatches = db.sql("""FROM found WINDOW batch AS (PARTITION BY batch_id)
               QUALIFY event_id != (SELECT coalesce(max(event_id), 0) FROM view_events)
                                   + row_number() OVER (ORDER BY batch_id, event_id)
                    OR batch_first_id != min(event_id) OVER batch
                    OR batch_last_id != max(event_id) OVER batch""")
        assert id_mismatches.fetchall() == []

    check_concurrently(all_dirs, check)


def test_large_batch_id_assignment_is_distributed_across_tasks(
    spark, tmp_path, as_on_large_data
):
    log = StoredLog(
        spark, tmp_path / "log", SCHEMAS["view_events"], "event_id"
    ).recreate()
    single_partition_df = spark.range(0, 8000, 1, 1).selectExpr(
        "1L AS batch_id", "id AS user_id"
    )
    rows_per_file_df = (
        append_in_batches(log, single_partition_df).groupBy(input_file_name()).count()
    )
    assert max(collect_sorted(rows_per_file_df, "count")) < (2000,)


def test_repaired_job_resumes_from_existing_cursor(spark, tmp_path):
    log = AppendableTestLog(spark, tmp_path, "view_events").add(view(1, 7), view(2, 8))
    job = Job(tmp_path / "job", log, ViewCounts())
    day = utc(2025, 4, 1)
    job.backfill()
    job.store.load(
        VIEW_COUNTS, frame(spark, VIEW_COUNTS.schema, [(day, 7, 5), (day, 9, 1)])
    )
    log.add(view(3, 7))

    repairs_df = repair_counts(job.store, log.read(up_to=job.cursor))
    repair_kinds = dict(collect_sorted(repairs_df, "user_id", "repair_kind"))
    assert repair_kinds == {7: "update", 8: "insert", 9: "delete"}
    job.run()
    assert collect_sorted(job.read()) == [(day, 7, 2), (day, 8, 1)]


@pytest.fixture
def sketch_dirs(all_dirs, large_sample_dir, as_on_large_data):
    return [*all_dirs, large_sample_dir]


def test_approx_active_users_are_within_five_percent(spark, sketch_dirs):
    def check(data_dir):
        db = connect_duckdb(
            data_dir, found=estimates.approx_active_users(spark, data_dir)
        )
        rows = db.sql(
            f"""WITH {counted_views_ctes()}
                SELECT views, day_users, week_users, exact_views, exact_users,
                       (SELECT count(DISTINCT user_id) FROM counted c
                        WHERE c.day BETWEEN exact.day - INTERVAL 6 DAY AND exact.day)
                FROM (SELECT day, count(*) AS exact_views, count(DISTINCT user_id) AS exact_users
                      FROM counted GROUP BY day) exact FULL JOIN found USING (day)"""
        ).fetchall()
        for views, day_users, week_users, exact_views, *exact_users in rows:
            assert views == exact_views
            assert [day_users, week_users] == pytest.approx(
                exact_users, rel=0.05, abs=2
            )

    check_concurrently(sketch_dirs, check)


def test_approx_top_users_includes_all_heavy_hitters_and_no_infrequent_users(
    spark, sketch_dirs
):
    def check(data_dir):
        sql = "SELECT user_id, count(*) FROM view_events WHERE user_id IS NOT NULL GROUP BY 1"
        exact_counts = dict(connect_duckdb(data_dir).sql(sql).fetchall())
        actual = collect_sorted(estimates.approx_top_users(spark, data_dir))
        total_views = sum(exact_counts.values())
        heavy_hitters = {
            user_id
            for user_id, views in exact_counts.items()
            if views * 1000 >= total_views
        }
        assert heavy_hitters <= {user_id for user_id, _, _ in actual}
        for user_id, estimate, reported_total in actual:
            assert reported_total == total_views
            assert (
                abs(estimate - exact_counts[user_id])
                <= total_views / 2000
                <= exact_counts[user_id]
            )

    check_concurrently(sketch_dirs, check)


def test_approx_percentile_rank_error_is_within_half_a_percent(spark, sketch_dirs):
    def check(data_dir):
        sql = f"""SELECT {utc_trunc_sql("day")}, list(response_time ORDER BY response_time)
                  FROM view_events
                  WHERE event_time IS NOT NULL AND isfinite(response_time) GROUP BY 1"""
        response_times = dict(connect_duckdb(data_dir).sql(sql).fetchall())
        actual = collect_sorted(estimates.approx_response_percentiles(spark, data_dir))
        assert {day: count for day, count, *_ in actual} == {
            day: len(response_times[day]) for day in response_times
        }
        for day, count, *percentiles in actual:
            for per_mille, estimate in zip((500, 950, 990), percentiles):
                min_rank = max((per_mille - 5) * count // 1000, 1)
                max_rank = min(-(-(per_mille + 5) * count // 1000), count)
                assert (
                    response_times[day][min_rank - 1]
                    <= estimate
                    <= response_times[day][max_rank - 1]
                )

    check_concurrently(sketch_dirs, check)
