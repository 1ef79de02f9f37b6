"""Tests for ticks and streams that poll APIs directly. Endpoints are stubbed with plain functions."""

from datetime import timedelta
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark import TaskContext
from pyspark.errors import StreamingQueryException

from auditlake.functions.times import HOUR
from auditlake.ingest import polls
from auditlake.sources.downloads import LogFile, Transcript
from auditlake.sources.tables import read_table
from auditlake.storage.event_store import EventStore
from auditlake.storage.tables import append_missing
from auditlake.streaming.paged_source import PagedSourceConfig, start_landing
from auditlake.vocabulary import (
    ACTIVITY_FEED,
    AUDIT_FEED,
    AUDIT_FEEDS,
    CHATS_FEED,
    CONTENT_FEEDS,
    LOGS_FEED,
)
from tests import brute_force as B
from tests.building import NOON, activity, as_json, at, audit
from tests.comparing import assert_rows, rows, values


def endpoint(log_path: Path, broken=(), **minutes):
    """Return a stub fetch function that serves one event per page and logs each poll to `log_path`."""

    def fetch(poll, cursor):
        vendor, offset = poll["vendor"], int(cursor or 0)
        if not cursor:
            with open(log_path, "a") as request_log:
                request_log.write(
                    f"{vendor} {poll['start']:%H:%M} {poll['end']:%H:%M}\n"
                )
        make_event = activity if vendor == ACTIVITY_FEED else audit
        window_events = [
            make_event(n, at(m))
            for n, m in minutes.items()
            if poll["start"] <= at(m) <= poll["end"]
        ]
        pagination = {
            "has_more": offset + 1 < len(window_events),
            "last_id": str(offset + 1),
        }
        if vendor in broken:
            pagination = {"has_more": True}
        return as_json({"data": window_events[offset : offset + 1], **pagination})

    return fetch


def test_poll_fetches_per_feed_window_and_commits_nothing_on_failure(
    spark, tmp_path, out
):
    def run_poll(minutes, **options):
        log_path = tmp_path / f"{minutes}.log"
        store = EventStore(spark, out, sink)
        fetch = endpoint(log_path, too_old=-61, a=-30, b=-10, c=4, **options)
        runs = polls.poll_events(
            store, AUDIT_FEEDS, at(minutes), fetch, {AUDIT_FEED: HOUR / 2}
        )
        return [(run.status, run.forwarded) for run in runs], sorted(
            log_path.read_text().splitlines()
        )

    def sink(run, events):
        sent.extend(rows(events, "vendor", "event_id"))

    sent = []
    assert run_poll(0) == (
        [("success", 2)] * 2,
        ["anthropic 11:00 12:00", "openai 11:30 12:00"],
    )
    assert run_poll(5, broken=[AUDIT_FEED])[0] == [("success", 1), ("failed", 0)]
    assert "bad_cursor" in EventStore(spark, out).state(AUDIT_FEED).error
    outcomes, requests = run_poll(10)
    assert outcomes == [("success", 0), ("success", 1)]
    assert requests == ["anthropic 11:59 12:10", "openai 11:45 12:10"]
    assert_rows(
        sent, [(vendor, event_id) for vendor in AUDIT_FEEDS for event_id in "abc"]
    )


def test_chat_download_error_is_reported_and_log_download_error_fails_run(spark, out):
    class StubEndpoint:
        def __init__(self, is_flaky):
            self.is_flaky = is_flaky

        def page(self, poll, cursor):
            ids = ["two", "one", ""] if cursor else ["one"]
            return as_json(
                {"data": [{"id": item_id} for item_id in ids], "has_more": not cursor}
                | cursors
            )

        def transcript(self, chat_id):
            if chat_id == "two":
                raise TimeoutError("no answer")
            return Transcript(
                as_json({"id": chat_id, "chat_messages": [event, event, {}]})
            )

        def log_file(self, file_id):
            if file_id == "two" and self.is_flaky:
                raise TimeoutError("no answer")
            return LogFile(enumerate([as_json(event), "cut {"], 1))

    event = activity("e", at(days=9))
    cursors = {"last_id": "next", "last_end_time": "next"}
    store = EventStore(spark, out)
    runs = polls.poll_content(store, CONTENT_FEEDS, NOON, StubEndpoint(is_flaky=True))
    assert [(run.status, run.watermark) for run in runs] == [
        ("success", NOON),
        ("failed", None),
    ]
    polls.poll_content(store, CONTENT_FEEDS, at(5), StubEndpoint(is_flaky=False))

    failed_download = ("two", False, 0, 0, "TimeoutError('no answer')")
    expected = [
        (CHATS_FEED, 0, "one", True, 1, 1, None),
        (CHATS_FEED, 1, "one", True, 0, 2, None),
    ]
    expected += [(CHATS_FEED, 0, *failed_download), (CHATS_FEED, 1, *failed_download)]
    expected += [
        (LOGS_FEED, 1, "one", True, 1, 0, None),
        (LOGS_FEED, 1, "two", True, 0, 1, None),
    ]
    assert_rows(polls.downloads(store), expected)
    assert list(map(B.parse, values(store.forwarded(), "raw"))) == [
        {"chat": {"id": "one"}, "message": event},
        {"file_id": "one", "list_entry": {"id": "one"}, "record": event},
    ]
    assert (
        values(spark.read.parquet(store.quarantine_path(LOGS_FEED)), "reason")
        == ["malformed"] * 2
    )


@pytest.mark.parametrize("feed", CONTENT_FEEDS)
def test_downloads_are_range_partitioned_sorted_and_deduplicated(
    spark, tmp_path, out, feed
):
    def log_request(file_name, request):
        with open(tmp_path / file_name, "a") as request_log:
            request_log.write(f"{request}\n")

    class StubEndpoint:
        def page(self, poll, cursor):
            log_request("pages", poll["vendor"])
            return as_json(
                {"data": [{"id": item_id} for item_id in ids[::-1] + ids[:9]]}
            )

        def transcript(self, chat_id):
            log_request(f"task-{TaskContext.get().partitionId():04}", chat_id)
            return Transcript("{}")

        def log_file(self, file_id):
            log_request(f"task-{TaskContext.get().partitionId():04}", file_id)
            return LogFile([])

    ids = [f"item-{n:03}" for n in range(200)]
    polls.poll_content(EventStore(spark, out), [feed], NOON, StubEndpoint())
    ids_by_task = [path.read_text().split() for path in sorted(tmp_path.glob("task-*"))]
    assert [
        item_id for requested_ids in ids_by_task for item_id in requested_ids
    ] == ids
    assert len(ids_by_task) == spark.sparkContext.defaultParallelism
    assert (tmp_path / "pages").read_text().split() == [feed]


def test_stream_resumes_from_offset_without_duplicating_pages(spark, tmp_path, out):
    def run_stream(minutes):
        log_path = tmp_path / f"{minutes}.log"
        fetch = endpoint(log_path, a=1, b=2, c=61, d=125)
        source_config = PagedSourceConfig(
            [ACTIVITY_FEED], fetch, NOON, HOUR, timedelta(0), lambda: at(minutes)
        )
        query = start_landing(spark, source_config, out, every="1 second")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        return [line.split()[1] for line in sorted(log_path.read_text().splitlines())]

    def append_then_fail(*args):
        append_missing(*args)
        raise OSError("lost after landing")

    assert run_stream(70) == ["12:00"]
    failure_patch = patch(
        "auditlake.streaming.paged_source.append_missing", append_then_fail
    )
    with failure_patch, pytest.raises(StreamingQueryException):
        run_stream(130)
    assert run_stream(185) == ["13:00", "14:00"]
    bodies = map(B.parse, values(read_table(spark, out, "api_pages"), "body"))
    assert sorted(event["id"] for body in bodies for event in body["data"]) == list(
        "abcd"
    )
