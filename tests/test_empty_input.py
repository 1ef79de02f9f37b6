import pytest

from auditlake.cli import discover_jobs
from auditlake.plans.polling import APP_FEED
from tests.building import make_df, write_tables

# Expected row counts for jobs that produce output even when the input is empty.
EMPTY_INPUT_ROW_COUNTS = {
    "run_all_feeds": 4,
    "incremental_tick": 2,
    "scheduled_ticks": 10,
    "forward_ticks": 12,
    "requests_today": 1,
    "login_silence": 954,
    "volume_forecast": 672,
}


@pytest.fixture(scope="module")
def job_input(spark, tmp_path_factory) -> str:
    input_dir = write_tables(tmp_path_factory.mktemp("empty"))
    make_df(spark, APP_FEED.landing.schema, []).write.parquet(
        f"{input_dir}/events.parquet"
    )
    return input_dir


@pytest.mark.parametrize("name", discover_jobs())
def test_job_handles_empty_tables(job_results, name):
    assert job_results[name].result().num_rows == EMPTY_INPUT_ROW_COUNTS.get(name, 0)
