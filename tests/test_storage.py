"""Tests for table upserts, materialized reports and the shared checkpoint directory."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import DEFAULT, patch

import pytest

from auditlake.analytics import alerts, reports
from auditlake.cli import discover_jobs
from auditlake.ingest.flatten import flatten_messages, standard_events
from auditlake.plans import operations, sql, warehouse
from auditlake.storage.daily_report import refresh_daily_report
from auditlake.storage.folders import OwnFolder, get_checkpoint_folder, temporary
from auditlake.storage.tables import BatchTable
from auditlake.vocabulary import ACTIVITY_FEED
from tests.building import (
    NOON,
    activity,
    at,
    get_file_mtimes,
    events,
    make_df,
    write_landing_file,
    message,
)
from tests.comparing import assert_matches_sql, assert_rows, values


def test_temporary_tables_use_checkpoint_dir_and_are_cleaned_up(spark):
    with temporary(spark.range(3)) as temp_df:
        path = temp_df.inputFiles()[0].removeprefix("file://")
        assert (
            path.startswith(spark.conf.get("spark.checkpoint.dir"))
            and Path(path).exists()
        )
    assert not Path(path).parent.exists()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_folder(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_upsert_replaces_by_key_and_is_idempotent_per_batch(spark, out):
    schema = "day int, name string, total bigint"
    table = BatchTable(spark, out, schema, ["day"])
    table.upsert(
        make_df(spark, schema, [(1, "a", 1), (1, None, 1), (2, "a", 1)]),
        ["day", "name"],
        0,
    )
    table.upsert(
        make_df(spark, schema, [(1, None, 5), (3, "a", 1)]), ["day", "name"], 1
    )
    table.upsert(make_df(spark, schema, [(1, "a", 99)]), ["day", "name"], 1)
    assert_rows(
        table.read(), [(1, "a", 1, 1), (1, None, 5, 1), (2, "a", 1, 0), (3, "a", 1, 1)]
    )
    assert table.obsolete_folders() == [f"{out}/batch=0/day=1"]


def test_flattening_is_independent_of_load_order(spark, out):
    early_messages = [
        message(
            1, ACTIVITY_FEED, at(0), activity("moved", at(days=-3), type="original")
        ),
        message(2, ACTIVITY_FEED, at(0), "cut {"),
        message(3, "nonesuch", at(0), activity("x", NOON)),
    ]
    late_messages = [
        message(
            4, ACTIVITY_FEED, at(9), activity("moved", at(days=-1), type="changed")
        ),
        message(5, ACTIVITY_FEED, at(9), activity("other", NOON, type="other")),
    ]
    for batch in (late_messages, early_messages, late_messages, early_messages):
        flatten_messages(make_df(spark, "bus_messages", batch), out)
    standard_events(spark, out)
    assert values(spark.sql("SELECT * FROM standard_events"), "event_type") == [
        "original",
        "other",
    ]
    assert values(spark.read.parquet(f"{out}/quarantine"), "reason") == [
        "malformed",
        "unknown_feed",
    ]


def test_flattened_table_compaction_merges_only_fragmented_partitions(spark, out):
    loads = [{"old": at(days=-1), "a": NOON}, {"b": NOON}]
    for event_times in loads:
        messages = [
            message(event_id, ACTIVITY_FEED, NOON, activity(event_id, ts))
            for event_id, ts in event_times.items()
        ]
        flatten_messages(make_df(spark, "bus_messages", messages), out)
    obsolete_paths = [
        f"{out}/standard_events/batch={batch_id}/{subdir}"
        for batch_id in (0, 1)
        for subdir in ("_ids", f"vendor={ACTIVITY_FEED}/event_date={NOON.date()}")
    ]
    for _ in range(2):
        assert (
            values(operations.compact_standard_table(spark, out), "path")
            == obsolete_paths
        )
    assert values(standard_events(spark, out), "event_id") == ["a", "b", "old"]


@pytest.fixture(scope="module")
def flattened_dir(spark, tiny_dir, tmp_path_factory) -> str:
    output_dir = str(tmp_path_factory.mktemp("flattened"))
    warehouse.flatten_message_table(spark, tiny_dir, out=output_dir)
    return output_dir


@pytest.mark.parametrize(
    "name", ["failed_auth", "volume_by_vendor", "login_silence", "delivery_envelopes"]
)
def test_jobs_on_flattened_table_match_reference_sql(
    spark, tiny_dir, flattened_dir, name
):
    assert_matches_sql(
        discover_jobs()[name](spark, flattened_dir), tiny_dir, sql.load_sql(name)
    )


def test_report_scan_prunes_partitions_and_columns_and_pushes_down_filters(
    spark, flattened_dir, capsys
):
    discover_jobs()["failed_auth"](spark, flattened_dir).explain("formatted")
    scan = dict(
        line.partition(": ")[::2] for line in capsys.readouterr().out.splitlines()
    )
    assert (
        "2026-04-08)" in scan["PartitionFilters"]
        and "event_type" in scan["PushedFilters"]
    )
    assert "raw" not in scan["ReadSchema"]


def test_reports_include_unloaded_messages_after_complete_or_interrupted_load(
    spark, tmp_path
):
    def land_failed_logins(*numbers):
        failures = {
            n: activity(f"e{n}", NOON, type="sso_login_failed") for n in numbers
        }
        messages = [
            message(n, ACTIVITY_FEED, at(n), payload) for n, payload in failures.items()
        ]
        write_landing_file(tmp_path, "bus_messages.parquet", messages)

    def run_burst_report():
        return discover_jobs()["failed_login_bursts"](spark, lake_dir, as_of=at(60))

    lake_dir = str(tmp_path)
    land_failed_logins(0)
    warehouse.flatten_message_table(spark, lake_dir, cuts=[], out=lake_dir)
    land_failed_logins(*range(10))
    assert values(run_burst_report(), "failure_count") == [10]

    side_effects = [DEFAULT, OSError("interrupted")]
    with patch(
        "auditlake.ingest.flatten.flatten_messages", wraps=flatten_messages
    ) as mock_flatten:
        mock_flatten.side_effect = side_effects
        with pytest.raises(OSError, match="interrupted"):
            warehouse.flatten_message_table(spark, lake_dir, cuts=[at(3)], out=lake_dir)
    assert standard_events(spark, lake_dir).count() == 3 and values(
        run_burst_report(), "failure_count"
    ) == [10]

    warehouse.flatten_message_table(spark, lake_dir, cuts=[], out=lake_dir)
    assert values(run_burst_report(), "failure_count") == [10]
    assert not any("bus_messages" in path for path in run_burst_report().inputFiles())


def test_remove_rejects_paths_outside_owned_folder(spark, tmp_path):
    owned_folder = OwnFolder(spark, "test")
    for path in (
        str(tmp_path),
        f"{owned_folder.path}/../other",
        f"{owned_folder.path}-sibling",
    ):
        with pytest.raises(ValueError, match="does not lie in"):
            owned_folder.remove([path])


def test_refresh_rewrites_only_partitions_with_new_events(spark, out):
    def refresh_report(*specs):
        report_df = refresh_daily_report(
            events(spark, *specs), out, reports.hourly_volume, "hour"
        )
        return report_df.select("hour", "event_count", "batch")

    old_event = {"event_id": "old", "event_time": at(days=-1)}
    older_event = {
        "event_id": "older",
        "event_time": at(days=-2),
    }
    refresh_report(old_event, older_event)
    mtimes_before = get_file_mtimes(f"{out}/report")
    late_events = [
        older_event | {"ingest_time": NOON},
        old_event | {"event_id": "late", "ingest_time": NOON},
    ]
    expected = [(at(days=-2), 1, 0), (at(days=-1), 2, 1)]
    assert_rows(refresh_report(*late_events), expected)
    assert_rows(refresh_report(*late_events), expected)
    mtimes_after = get_file_mtimes(f"{out}/report")
    assert (
        mtimes_before.items() <= mtimes_after.items()
        and len(mtimes_after) == len(mtimes_before) + 1
    )


def test_alert_is_retracted_when_earlier_duplicate_does_not_match_rule(spark, out):
    export_event = {
        "event_id": "x",
        "event_type": "audit_log_export_started",
        "organization_id": "org",
    }
    benign_duplicate = export_event | {"event_type": "other", "ingest_time": at(-1)}
    alert_counts = [
        refresh_daily_report(
            events(spark, spec), out, alerts.evaluate_rules, "bin_start"
        ).count()
        for spec in (export_event, export_event, benign_duplicate)
    ]
    assert alert_counts == [1, 1, 0]
