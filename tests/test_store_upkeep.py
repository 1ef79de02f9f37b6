"""Tests for tick sinks, log ingestion, and event store compaction, retention and restore."""

import gzip
import json
from pathlib import Path
from unittest.mock import patch

import pytest

from auditlake.functions.times import HOUR
from auditlake.ingest import ticks
from auditlake.plans import operations, polling
from auditlake.sinks.delivery import FileSender
from auditlake.sinks.targets import ArchiveSink, HttpSink, MessageSink
from auditlake.sources.tables import read_table
from auditlake.storage.event_store import EventStore
from auditlake.storage.folders import Folder, OwnFolder
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED, CHATS_FEED, LOGS_FEED
from tests.building import (
    NOON,
    activity,
    as_json,
    at,
    get_file_mtimes,
    events,
    page,
    write_tables,
)
from tests.comparing import assert_rows, rows, values
from tests.odd_landing import make_edge_case_tables

STORED_COLUMNS = ("event_id", "event_time", "ingest_time", "raw", "run")


def tick(store: EventStore, now, **event_times):
    """Run an activity feed tick at `now`, ingesting one event per `event_id=event_time` pair."""
    event_specs = (
        {"event_id": event_id, "event_time": event_time, "ingest_time": now}
        | {"raw": as_json(activity(event_id, event_time))}
        for event_id, event_time in event_times.items()
    )
    return ticks.tick(store, ACTIVITY_FEED, events(store.spark, *event_specs), now)


def test_failed_send_commits_no_events_and_is_retried_on_next_tick(spark, out):
    def failing_send(name, body):
        raise ConnectionError("collector is down")

    def make_store(send) -> EventStore:
        return EventStore(spark, f"{out}/state", HttpSink(send))

    store = make_store(FileSender(f"{out}/sent"))
    tick(store, NOON, a=at(-1))
    with pytest.raises(Exception, match="collector is down"):
        tick(make_store(failing_send), at(5), a=at(-1), b=at(4))
    assert (
        store.state(ACTIVITY_FEED).status,
        store.state(ACTIVITY_FEED).watermark,
    ) == ("failed", at(-1))
    assert values(store.ledger(ACTIVITY_FEED), "event_id") == ["a"]

    assert [
        tick(store, at(minute), a=at(-1), b=at(4)).forwarded for minute in (10, 15)
    ] == [1, 0]
    bodies = (
        Path(path).read_bytes()
        for path in sorted(get_file_mtimes(f"{out}/sent", "*.gz"))
    )
    batches = [json.loads(gzip.decompress(body)) for body in bodies]
    assert [[item["event"]["id"] for item in batch] for batch in batches] == [
        ["a"],
        ["b"],
    ]


def test_store_can_be_restored_from_archive_for_all_feeds(spark, tmp_path, out):
    tables = write_tables(tmp_path / "in", **make_edge_case_tables())
    summary_df = polling.forward_ticks(
        spark, tables, schedule=[at(30), at(31)], out=out
    )
    sent_counts = {
        row[:2]: row[2] for row in rows(summary_df, "vendor", "tick_time", "forwarded")
    }
    assert sent_counts[CHATS_FEED, at(30)] and sent_counts[LOGS_FEED, at(30)]
    assert not any(
        count for (_, tick_time), count in sent_counts.items() if tick_time == at(31)
    )

    mtimes_before = get_file_mtimes(f"{out}/archive", "*.gz")
    key_columns = ("vendor", "event_id")
    for _ in range(2):
        restored_df = operations.restore_store(
            spark, f"{out}/archive", out=f"{out}/restored"
        )
    original_store = EventStore(spark, f"{out}/state/archive")
    assert_rows(
        restored_df.select(*key_columns), rows(original_store.forwarded(), *key_columns)
    )
    assert get_file_mtimes(f"{out}/archive", "*.gz") == mtimes_before
    resumed_df = polling.incremental_tick(
        spark, tables, as_of=at(30), out=f"{out}/restored"
    )
    assert values(resumed_df, "forwarded") == [0, 0]


def test_unknown_sink_is_rejected(spark, tiny_dir):
    with pytest.raises(ValueError, match="unknown sink"):
        polling.forward_ticks(spark, tiny_dir, sink="nonesuch")


def test_compaction_preserves_rows_and_bounds_file_count(spark):
    folder = OwnFolder(spark, "store")
    store = EventStore(spark, folder.path)
    tick(store, at(days=-1), yesterday=at(-1, days=-1))
    for minute in range(3):
        tick(store, at(minute), **{f"e{minute}": at(minute)})
    rows_before = rows(store.forwarded(), *STORED_COLUMNS)
    state_before = store.state(ACTIVITY_FEED)

    with patch.object(Folder, "move_to", side_effect=OSError), pytest.raises(OSError):
        store.compact(ACTIVITY_FEED)
    assert_rows(store.forwarded().select(*STORED_COLUMNS), rows_before)

    # Nine directories are obsolete: three for events, four for IDs, two from the failed compaction.
    assert rows(operations.compact_store(spark, folder.path)) == [
        (ACTIVITY_FEED, 4 + 4, 2 + 1, 9)
    ]
    assert_rows(store.forwarded().select(*STORED_COLUMNS), rows_before)
    folder.remove(values(operations.obsolete_files(spark, folder.path), "path"))
    assert (
        len(get_file_mtimes(folder.path)) == 3
        and store.compact(ACTIVITY_FEED).run == state_before.run + 1
    )

    assert (
        store.state(ACTIVITY_FEED).watermark == state_before.watermark
        and store.runs().count() == 5
    )
    assert tick(store, at(3), e2=at(2), e3=at(3)).forwarded == 1
    assert_rows(
        store.forwarded().filter("event_id <> 'e3'").select(*STORED_COLUMNS),
        rows_before,
    )


def test_retention_lists_expired_paths_without_deleting_caller_owned_files(
    spark, tmp_path, out
):
    roots = {
        "archive": f"{out}/archive",
        "messages": f"{out}/messages",
        "store": f"{out}/store",
    }

    def write_to_both_sinks(run, new_events):
        ArchiveSink(roots["archive"])(run, new_events)
        MessageSink(roots["messages"])(run, new_events)

    store = EventStore(spark, roots["store"], write_to_both_sinks)
    midnight = at(hours=12)
    tick(store, midnight - HOUR, old=midnight - HOUR)
    tick(store, midnight, same_date=midnight - HOUR, next_date=midnight)
    store.compact(ACTIVITY_FEED)
    tables = write_tables(tmp_path / "in", feed_state=[(ACTIVITY_FEED, None, 60, 10)])
    options = {"as_of": midnight + 240 * HOUR, **roots}
    mtimes_before = get_file_mtimes(out, "part-*")

    assert operations.expired_days(
        spark, tables, **options | {"as_of": at(days=10)}
    ).isEmpty()
    expected = [
        (name, ACTIVITY_FEED, NOON.date(), 1)
        for name in ("archive", "events", "messages")
    ]
    assert_rows(operations.expired_days(spark, tables, **options), expected)
    expired_paths = values(operations.expire_stores(spark, tables, **options), "path")
    assert [
        path.removeprefix(out).replace(f"/vendor={ACTIVITY_FEED}", "")
        for path in expired_paths
    ] == [
        "/archive/year=2026/month=4/day=10/hour=23",
        "/messages/publish_date=2026-04-10",
        "/store/events/run=0/_state/ledger",
        "/store/events/run=0/event_date=2026-04-10",
        "/store/events/run=1/_state/ledger",
        "/store/events/run=1/event_date=2026-04-10",
        "/store/events/run=2/_state/kept.json",
        "/store/events/run=2/event_date=2026-04-10",
    ]
    assert mtimes_before.items() <= get_file_mtimes(out, "part-*").items()
    assert values(store.forwarded(), "event_id") == ["next_date", "same_date"]
    assert (
        store.ledger(ACTIVITY_FEED).count() == 3
        and store.state(ACTIVITY_FEED).watermark == midnight
    )
    assert (
        values(operations.expire_stores(spark, tables, **options), "path")
        == expired_paths
    )


def test_log_ingestion_is_idempotent_and_reports_per_line_outcomes(
    spark, tmp_path, out
):
    entries = [{"id": file_id} for file_id in ("listed", "_hidden b", ".dot")]
    tables = write_tables(
        tmp_path / "in", api_pages=[page(1, LOGS_FEED, NOON, entries)]
    )
    # The invalid lines are synthetic test data.
    line_outcomes = {
        ' {"id": "a"}\f': "stored",
        '{"id": "a", "again": true}': "duplicate",
        '{"id": "b", "timestamp": "soon"}': "unusable",
        "[1]": "not_object",
        '{"id": "c"} junk': "malformed",
    }
    (log_dir := tmp_path / "files").mkdir()
    (log_dir / "listed.jsonl").write_text("\n\n".join(line_outcomes))
    (log_dir / "other.jsonl").write_text('{"id": "d"}\ncut {')
    expected = [
        ("listed", 2 * n + 1, outcome)
        for n, outcome in enumerate(line_outcomes.values())
    ]
    expected += [("other", 1, "unlisted"), ("other", 2, "malformed")]
    (log_dir / "deeper").mkdir()
    (log_dir / "_SUCCESS").write_text("a marker, not a log")
    (log_dir / "_hidden b.jsonl").write_text('{"id": "e"}\r\n\r{"id": "f"}')
    (log_dir / "deeper/.dot.jsonl.gz").write_bytes(gzip.compress(b'{"id": "g"}\n'))
    expected += [
        ("_hidden b", 1, "stored"),
        ("_hidden b", 3, "stored"),
        (".dot", 1, "stored"),
    ]
    for _ in range(2):
        outcomes_df = operations.ingest_log_files(
            spark, str(log_dir), tables=tables, out=out
        )
        assert_rows(outcomes_df.select("file_id", "line_no", "outcome"), expected)
    assert values(EventStore(spark, out).forwarded(), "event_id") == [
        "a",
        "e",
        "f",
        "g",
    ]
    assert sum(values(operations.quarantine_summary(spark, out), "units")) == 4
