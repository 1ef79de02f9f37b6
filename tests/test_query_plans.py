"""Tests for the physical plan properties that jobs need in order to scale to 1000x the data."""

from unittest.mock import patch

import pytest

from auditlake.analytics import reports
from auditlake.cli import discover_jobs
from auditlake.functions.times import utc
from auditlake.plans.inputs import read_audit_units
from tests.comparing import rows

REPORTS = [
    "volume_by_vendor",
    "failed_auth",
    "api_key_lifecycle",
    "compliance_self_audit",
    "cross_vendor_cohorts",
    "geo_enrich_source_ips",
    "dlp_card_numbers",
    "costly_call_followups",
    "prompt_activity",
    "new_ips_per_key",
    "login_rate_drop",
    "feed_silence",
    "delivery_envelopes",
]


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(autouse=True)
def whole_plans(set_conf):
    set_conf({"spark.sql.maxMetadataStringLength": "1000"})


def assert_parses_once_and_reduces_early(plan: str) -> None:
    (scan,) = (line for line in plan.splitlines() if "bus_messages.parquet" in line)
    assert "(vendor" in scan.partition("PushedFilters")[2] and "attributes" not in scan
    # Fallback parsing of irregular rows yields variant arrays, not a struct, so it is not counted.
    assert plan.count("from_json(StructField") == 1
    assert "row_number(), 1, Partial" in plan
    assert not any(
        node in plan
        for node in ("Python", "Cartesian", "NestedLoop", "SinglePartition")
    )


@pytest.mark.parametrize("name", REPORTS)
def test_report_parses_once_in_jvm_and_reduces_before_shuffle(spark, tiny_dir, name):
    assert_parses_once_and_reduces_early(
        get_physical_plan(discover_jobs()[name](spark, tiny_dir))
    )


def test_ip_addresses_are_collected_only_for_top_users(spark, tiny_dir):
    with patch.object(
        reports, "materialize", wraps=reports.materialize
    ) as materialize_spy:
        plan = get_physical_plan(
            discover_jobs()["actor_ip_distribution"](spark, tiny_dir)
        )
    assert_parses_once_and_reduces_early(
        get_physical_plan(materialize_spy.call_args.args[0])
    )
    assert plan.rindex("collect_list") < plan.index("limit=100")


def test_volume_by_arrival_prunes_payload_column(spark, tiny_dir):
    plan = get_physical_plan(discover_jobs()["volume_by_arrival"](spark, tiny_dir))
    assert "GreaterThanOrEqual(publish_time" in plan and "data:string" not in plan


def test_only_small_tables_are_repartitioned_before_parsing(
    spark, tiny_dir, monkeypatch
):
    repartitioned_df = discover_jobs()["failed_auth"](spark, tiny_dir)
    monkeypatch.setattr("auditlake.sources.tables._BYTES_PER_CORE", 0)
    baseline_df = discover_jobs()["failed_auth"](spark, tiny_dir)
    assert "REPARTITION" in get_physical_plan(
        repartitioned_df
    ) and "REPARTITION" not in get_physical_plan(baseline_df)
    assert_parses_once_and_reduces_early(get_physical_plan(baseline_df))
    assert rows(baseline_df) == rows(repartitioned_df) != []


def test_ingest_time_filter_is_pushed_down_to_page_scan(spark, tiny_dir):
    records_df = read_audit_units(spark, tiny_dir)
    assert "GreaterThanOrEqual(fetched_at" in get_physical_plan(
        records_df.filter(records_df.ingest_time >= utc("2026-04-10"))
    )


def test_telemetry_lookback_filter_is_pushed_down_to_scan(spark, tiny_dir):
    plan = get_physical_plan(discover_jobs()["file_access_by_user"](spark, tiny_dir))
    assert "GreaterThanOrEqual(time_unix_nano" in plan and "body" not in plan
