"""Test that results stay correct when executor loss drops shuffle output and cached data."""

from rangefold import Increment, Job, UserStatus, event_log
from rangefold.plans import model
from rangefold.plans.history import run_in_ranges
from rangefold.users.sql import STATUS
from tests.support import assert_equals_sql, simulate_executor_loss


def test_job_recovers_from_mid_run_executor_loss(spark, tmp_path, odd_dir, monkeypatch):
    def parse_with_executor_loss(increment, parse):
        parsed_df = original_parsed(increment, parse)
        parsed_df.count()
        simulate_executor_loss(spark)
        return parsed_df

    original_parsed = Increment.parsed
    monkeypatch.setattr(Increment, "parsed", parse_with_executor_loss)
    monkeypatch.setattr(model, "ROWS_WORTH_A_TASK", 10)
    job = Job(tmp_path, event_log(spark, odd_dir), UserStatus())
    run_in_ranges(job, 2)
    assert_equals_sql(job.read(), STATUS, odd_dir)
