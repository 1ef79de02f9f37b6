import pytest

from auditlake.cli import discover_jobs
from auditlake.plans import sql
from tests.comparing import assert_matches_sql


@pytest.fixture(scope="module")
def job_input(data_dir) -> str:
    return data_dir


@pytest.mark.parametrize("name", sql.names())
def test_job_matches_reference_sql(job_results, data_dir, name):
    assert_matches_sql(job_results[name].result(), data_dir, sql.load_sql(name))


def test_standardized_telemetry_matches_distinct_records_sql(spark, data_dir):
    result = discover_jobs()["standardize_telemetry"](spark, data_dir)
    assert_matches_sql(
        result.drop("event_id"), data_dir, sql.load_sql("distinct_records")
    )
    assert result.select("event_id").distinct().dropna().count() == result.count()
