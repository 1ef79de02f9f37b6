"""Check jobs not expressible in SQL against a Python reference on sample and edge-case data."""

import base64
import json
from collections import Counter
from datetime import timedelta

import pytest

from auditlake.plans import forwarding, polling, replays
from auditlake.vocabulary import (
    ACTIVITY_FEED,
    AUDIT_FEED,
    AUDIT_FEEDS,
    CHATS_FEED,
    LOGS_FEED,
    POLLED_FEEDS,
)
from tests import brute_force as B
from tests.building import write_tables
from tests.comparing import assert_rows, rows
from tests.odd_landing import make_edge_case_tables


@pytest.fixture(scope="module", params=["sample", "handmade"])
def tables(request, spark, data_dir, tmp_path_factory) -> str:
    if request.param == "sample":
        return data_dir
    return write_tables(tmp_path_factory.mktemp("handmade"), **make_edge_case_tables())


def assert_archive(result, expected):
    """Assert that rows match, comparing the last column (the payload) as parsed JSON."""
    actual = rows(result)
    assert_rows([row[:-1] for row in actual], [row[:-1] for row in expected])
    assert {r[0]: json.loads(r[-1]) for r in actual} == {r[0]: r[-1] for r in expected}


@pytest.mark.parametrize(
    ("vendor", "job"),
    [
        (ACTIVITY_FEED, forwarding.forward_activity_feed),
        (AUDIT_FEED, forwarding.forward_audit_feed),
    ],
)
def test_forward_audit_feeds(spark, tables, vendor, job):
    deduplicated = B.deduplicate(B.read_landed_copies(tables, vendor))
    expected = [
        (c.event_id, c.event_time, c.event_type, c.hour, c.payload)
        for c in deduplicated
    ]
    assert_archive(job(spark, tables), expected)


def test_forward_chat_messages(spark, tables):
    expected = [
        (c.event_id, c.event_time, c.origin[2], role, c.hour, c.payload)
        for c in B.deduplicate(B.read_landed_copies(tables, CHATS_FEED))
        for role in [B.text(c.payload, "message", "role")]
    ]
    assert_archive(forwarding.forward_chat_messages(spark, tables), expected)


def test_forward_conversation_logs(spark, tables):
    expected = [
        (c.event_id, c.event_time, *c.origin, c.event_type, c.hour, c.payload)
        for c in B.deduplicate(B.read_landed_copies(tables, LOGS_FEED))
    ]
    assert_archive(forwarding.forward_conversation_logs(spark, tables), expected)


def test_publish_log_messages(spark, tables):
    max_lengths = {
        "conversation_id": 128,
        "workspace_id": 64,
        "user_id": 256,
        "role": 32,
        "model": 64,
    }
    expected = [
        (
            c.event_id,
            c.arrived,
            c.origin[0][:128],
            B.string(c.payload, "list_entry", "event_type", length=64),
            *(
                B.string(c.payload, "record", key, length=n)
                for key, n in max_lengths.items()
            ),
        )
        for c in B.deduplicate(B.read_landed_copies(tables, LOGS_FEED))
    ]
    assert_rows(forwarding.publish_log_messages(spark, tables), expected)


def test_run_all_feeds(spark, tables):
    expected = []
    for vendor in POLLED_FEEDS:
        copies = B.read_landed_copies(tables, vendor)
        times = [copy.event_time for copy in B.deduplicate(copies)]
        expected.append(
            (vendor, len(times), len(copies) - len(times), min(times), max(times))
        )
    assert_rows(polling.run_all_feeds(spark, tables), expected)


def test_scheduled_ticks(spark, tables):
    expected = [
        (vendor, now, first_run, len(new_events), skipped_count, watermark)
        for vendor in AUDIT_FEEDS
        for now, first_run, new_events, skipped_count, watermark in B.simulate_ticks(
            B.read_landed_copies(tables, vendor), polling.SCHEDULE
        )
    ]
    assert_rows(polling.scheduled_ticks(spark, tables), expected)


def test_incremental_log_sync(spark, tables):
    (state,) = (
        row for row in B.table(tables, "feed_state") if row["vendor"] == LOGS_FEED
    )
    window_start = state["watermark"] - timedelta(seconds=300)
    files = {
        file_id: (B.text(entry.payload, "event_type"), end_time)
        for file_id, entry in B.manifest(tables).items()
        for end_time in [B.parse_timestamp(B.get_file_end_time(entry.payload))]
        if end_time is None or window_start < end_time <= polling.TICK_TIME
    }
    forwarded_ids = {
        row["event_id"]
        for row in B.table(tables, "forwarded_ids")
        if row["vendor"] == LOGS_FEED
    }
    copies = [
        copy
        for copy in B.read_landed_copies(tables, LOGS_FEED)
        if copy.origin[0] in files
    ]
    total_counts, new_counts = (
        Counter(c.origin[0] for c in records)
        for records in (copies, B.deduplicate(copies, forwarded_ids))
    )
    expected = [
        (
            file_id,
            *metadata,
            new_counts[file_id],
            total_counts[file_id] - new_counts[file_id],
        )
        for file_id, metadata in files.items()
    ]
    assert_rows(polling.incremental_log_sync(spark, tables), expected)


def test_forward_chats_with_attachments(spark, tables):
    content_by_file_id = {
        row["file_id"]: row["content"] for row in B.table(tables, "chat_files")
    }
    original_payloads = {}
    for copy in B.read_landed_copies(tables, CHATS_FEED):
        original_payloads.setdefault((copy.event_id, copy.origin[2]), []).append(
            copy.payload
        )
    published = polling.forward_chats_with_attachments(spark, tables)
    key_columns = ("event_id", "event_time", "chat_id")
    without_files = polling.incremental_chat_sync(spark, tables)
    assert_rows(published.select(*key_columns), rows(without_files, *key_columns))

    for event_id, _, chat_id, *totals, payload_json in rows(published):
        payload = json.loads(payload_json)
        entries = [
            entry
            for entry in B.items(payload, "message", "files")
            if B.text(entry, "id")
        ]
        contents = [content_by_file_id.get(B.text(entry, "id")) for entry in entries]
        for entry, content in zip(entries, contents, strict=True):
            if content is None:
                assert entry.pop("content_fetch_error")
            else:
                assert entry.pop("content_base64") == base64.b64encode(content).decode()
        failed_count = contents.count(None)
        assert totals == [
            len(contents) - failed_count,
            failed_count,
            sum(map(len, filter(None, contents))),
        ]
        assert payload in original_payloads[event_id, chat_id]


def test_stream_ingest_feeds(spark, tables):
    assert_rows(
        replays.stream_ingest_feeds(spark, tables), expected_deduplicated_events(tables)
    )


@pytest.mark.parametrize("slices", [1, 7])
def test_stored_events_are_independent_of_micro_batch_boundaries(
    spark, tmp_path, slices
):
    input_dir = write_tables(tmp_path, **make_edge_case_tables())
    stored = replays.stream_ingest_feeds(spark, input_dir, slices=slices)
    assert_rows(stored, expected_deduplicated_events(input_dir))


def expected_deduplicated_events(input_dir: str) -> list[tuple]:
    return [
        (vendor, c.event_id, c.event_time, c.arrived, c.event_type)
        for vendor in POLLED_FEEDS
        for c in B.deduplicate(B.read_landed_copies(input_dir, vendor))
    ]
