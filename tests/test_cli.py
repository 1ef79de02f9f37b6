import pytest

from auditlake import cli
from auditlake.plans import forwarding, operations
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED
from tests.building import NOON, activity, at, write_landing_file, message, page
from tests.comparing import rows, values


def test_job_runs_with_typed_options_and_saves_result(spark, tiny_dir, out):
    cli.main(
        ["requests_today", tiny_dir, "--as-of", "2026-03-20T01:00+02:00", "--save", out]
    )
    assert [str(day) for day in values(spark.read.parquet(out), "day")] == [
        "2026-03-19"
    ]


def test_ingest_accepts_feed_names_and_directories(spark, tiny_dir, out, capsys):
    cli.main(
        ["run_all_feeds", tiny_dir, "--feeds", "anthropic", "openai", "--out", out]
    )
    assert "skipped_duplicate" in capsys.readouterr().out
    assert set(values(spark.read.parquet(f"{out}/events"), "vendor")) == {
        "anthropic",
        "openai",
    }


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text and job.__doc__ for name, job in cli.discover_jobs().items()
    )


def test_streaming_store_can_be_inspected_and_pruned(spark, tmp_path, out):
    elements = [activity("old", at(-30)), activity("new", NOON), {"id": "timeless"}]
    write_landing_file(tmp_path, "api_pages", [page(1, ACTIVITY_FEED, NOON, elements)])
    cli.main(["live_ingest", str(tmp_path), "--feeds", ACTIVITY_FEED, "--out", out])
    cli.main(["prune_ledgers", out, "--feeds", ACTIVITY_FEED])
    history = rows(operations.run_history(spark, out), "kind", "forwarded", "watermark")
    assert history == [("prune", 0, NOON), ("stream", 2, NOON)]
    assert rows(operations.quarantine_summary(spark, out), "reason", "units") == [
        ("bad_time", 1)
    ]


def test_streaming_rules_share_one_deduplicated_stream(spark, tmp_path, out, set_conf):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    event_types = ["compliance_api_accessed", *["sso_login_failed"] * 6]
    payloads = [
        activity(f"e{i}", NOON, type=event_type)
        for i, event_type in enumerate(event_types)
    ]
    write_landing_file(
        tmp_path,
        "bus_messages",
        [message(p["id"], ACTIVITY_FEED, NOON, p) for p in payloads],
    )
    write_landing_file(tmp_path, "otlp_exports", [(1, NOON, "/v1/logs", None)])
    row_counts = rows(operations.live_alerts(spark, str(tmp_path), out=out))
    row_counts += rows(operations.live_telemetry(spark, str(tmp_path), out=out))
    non_empty = {table for table, count in row_counts if count}
    assert (
        non_empty == {"api_heartbeat", "failed_login_alerts", "quarantine"}
        and len(row_counts) == 7
    )


def test_events_excluded_by_lateness_threshold_are_counted(
    spark, tmp_path, out, set_conf
):
    set_conf({"spark.sql.shuffle.partitions": "2"})
    future_event = activity("a", at(days=9), type="sso_login_failed")
    write_landing_file(
        tmp_path, "bus_messages", [message(1, ACTIVITY_FEED, NOON, future_event)]
    )
    row_counts = operations.live_alerts(
        spark, str(tmp_path), out=out, lateness="1 day", max_bytes=10**6
    )
    assert rows(row_counts.filter("rows > 0")) == [("excluded_watched_events", 1)]


def test_written_archive_can_be_scanned(spark, tiny_dir, out):
    archived_df = forwarding.forward_audit_feed(spark, tiny_dir, out=out)
    scanned_df = operations.scan_archive(
        spark, f"{out}/archive", feeds=[AUDIT_FEED], start=NOON
    )
    expected = values(archived_df.filter(archived_df.archive_hour >= NOON), "event_id")
    assert values(scanned_df, "id") == expected != []
