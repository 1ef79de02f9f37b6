"""Tests for polling ticks, commits and state management in the event store."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from auditlake.feeds import FEEDS
from auditlake.ingest import state, ticks
from auditlake.ingest.attachments import inline_attachments
from auditlake.ingest.loading import load_feeds
from auditlake.plans import polling
from auditlake.storage.event_store import EventStore
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED, CHATS_FEED, LOGS_FEED
from tests import brute_force as B
from tests.building import (
    NOON,
    activity,
    as_json,
    at,
    get_file_mtimes,
    events,
    make_df,
    page,
    write_tables,
)
from tests.comparing import assert_rows, rows, values
from tests.odd_landing import make_edge_case_tables


@pytest.fixture
def store(spark, out) -> EventStore:
    return EventStore(spark, out)


def copies(spark, vendor=ACTIVITY_FEED, **minute_offsets):
    specs = (
        {"vendor": vendor, "event_id": event_id, "event_time": at(offset)}
        for event_id, offset in minute_offsets.items()
    )
    return events(spark, *specs)


def outcome(run) -> tuple:
    return run.first_run, run.forwarded, run.skipped_duplicate, run.watermark


def test_tick_overlaps_previous_window_and_skips_duplicates(spark, store):
    first_batch = copies(
        spark, too_old=-61, on_edge=-60, early=-10, newest=-4, future=1
    )
    assert outcome(ticks.tick(store, ACTIVITY_FEED, first_batch, NOON)) == (
        True,
        3,
        0,
        at(-4),
    )
    second_batch = first_batch.union(copies(spark, just_in_time=-9, too_late=-9.01))
    assert outcome(ticks.tick(store, ACTIVITY_FEED, second_batch, at(5))) == (
        False,
        2,
        1,
        at(1),
    )
    assert outcome(ticks.tick(store, ACTIVITY_FEED, second_batch, at(5))) == (
        False,
        0,
        2,
        at(1),
    )
    assert store.forwarded().count() == 5 and store.runs().count() == 3


def test_watermark_never_decreases(spark, store):
    ticks.tick(store, ACTIVITY_FEED, copies(spark, a=-1), NOON)
    assert outcome(ticks.tick(store, ACTIVITY_FEED, copies(spark, b=-3), at(5))) == (
        False,
        1,
        0,
        at(-1),
    )


def test_window_bounds_are_truncated_only_for_second_precision_feed(spark, store):
    now = at(milliseconds=500)
    assert (
        ticks.tick(store, AUDIT_FEED, copies(spark, AUDIT_FEED, a=-60), now).forwarded
        == 1
    )
    assert outcome(ticks.tick(store, ACTIVITY_FEED, copies(spark, a=-60), now)) == (
        True,
        0,
        0,
        None,
    )


def test_failed_write_commits_nothing_and_next_tick_recovers(spark, store, out):
    class FailingEventStore(EventStore):
        def write_events(self, run, events, path):
            super().write_events(run, events.filter("event_id = 'b'"), path)
            super().write_events(
                run,
                events.withColumn("raw", F.raise_error("disk full").cast("string")),
                path,
            )

    ticks.tick(store, ACTIVITY_FEED, copies(spark, a=-1), NOON)
    ticks.tick(store, AUDIT_FEED, copies(spark, AUDIT_FEED, a=-2), NOON)
    audit_state = store.state(AUDIT_FEED)
    batch = copies(spark, a=-1, b=2, c=3)
    with pytest.raises(Exception, match="disk full"):
        ticks.tick(FailingEventStore(spark, out), ACTIVITY_FEED, batch, at(5))

    failed_state = store.state(ACTIVITY_FEED)
    assert (failed_state.status, failed_state.watermark) == (
        "failed",
        at(-1),
    ) and "disk full" in failed_state.error
    assert values(spark.read.parquet(f"{out}/events"), "event_id") == ["a", "a"]
    run = ticks.tick(EventStore(spark, out), ACTIVITY_FEED, batch, at(10))
    assert outcome(run) == (False, 2, 1, at(3))
    assert values(store.forwarded(ACTIVITY_FEED), "event_id") == ["a", "b", "c"]
    assert store.state(AUDIT_FEED) == audit_state


def test_only_one_of_two_concurrent_runs_commits(spark, store):
    batch = copies(spark, a=-1)
    with pytest.raises(FileExistsError), store.running(
        ACTIVITY_FEED, "tick", NOON
    ) as stale_run:
        ticks.tick(store, ACTIVITY_FEED, batch, NOON)
        store.commit(stale_run, batch, batch)
    assert (
        store.forwarded().count() == 1
        and store.state(ACTIVITY_FEED).status == "success"
    )


def test_backfill_adds_only_missing_events_even_after_pruning(spark, store):
    ticks.tick(store, ACTIVITY_FEED, copies(spark, old=-50, new=-1), NOON)
    assert state.prune_store(store, ACTIVITY_FEED).watermark == at(-1)
    assert values(store.ledger(ACTIVITY_FEED), "event_id") == ["new"]

    history = copies(spark, missed=-200, old=-50, new=-1, before=-306)
    run = ticks.backfill(store, ACTIVITY_FEED, history, at(-300), NOON)
    assert outcome(run) == (False, 1, 2, at(-1))
    assert ticks.backfill(store, ACTIVITY_FEED, history, at(-300), NOON).forwarded == 0


def test_reset_replays_lookback_window_and_reads_stay_deduplicated(spark, store):
    for vendor in (ACTIVITY_FEED, AUDIT_FEED):
        ticks.tick(store, vendor, copies(spark, vendor, a=-1), NOON)
    state.reset_feed(store, AUDIT_FEED)
    run = ticks.tick(store, AUDIT_FEED, copies(spark, AUDIT_FEED, a=-1), at(5))
    assert outcome(run) == (True, 1, 0, at(-1))
    assert store.ledger(ACTIVITY_FEED).count() == 1
    assert (store.forwarded().count(), store.events().count()) == (3, 2)


def test_ledger_pruning_uses_overlap_or_retention_and_is_idempotent(spark):
    feed_state = [
        (ACTIVITY_FEED, NOON, 60, 1),
        (AUDIT_FEED, None, 60, 1),
        (CHATS_FEED, NOON, 10, 2),
        (LOGS_FEED, NOON, 10, 0),
    ]
    event_times = {
        "edge": at(-5),
        "out": at(-5.01),
        "two_days": at(days=-2),
        "ancient": at(days=-900),
    }
    vendors = [ACTIVITY_FEED, AUDIT_FEED, CHATS_FEED, LOGS_FEED, "unknown"]
    ledger = [
        (event_id, vendor, time)
        for vendor in vendors
        for event_id, time in event_times.items()
    ]
    ledger.append(("edge", ACTIVITY_FEED, at(days=-1)))
    feed_state_df = make_df(spark, "feed_state", feed_state)
    pruned = state.prune_ledger(make_df(spark, "forwarded_ids", ledger), feed_state_df)
    assert_rows(
        pruned.groupBy("vendor").count(), zip(vendors, [1, 4, 3, 4, 4], strict=True)
    )
    assert_rows(state.prune_ledger(pruned, feed_state_df), rows(pruned))


def test_cap_flags_latest_ids_and_breaks_ties_by_smallest_id(spark):
    ledger = [
        ("b", AUDIT_FEED, at(1)),
        ("a", AUDIT_FEED, at(1)),
        ("c", AUDIT_FEED, at(2)),
        ("d", LOGS_FEED, at(0)),
    ]
    flagged = state.flag_ids_within_cap(
        make_df(spark, "forwarded_ids", ledger), max_ids=2
    )
    assert values(flagged.filter("within_cap"), "event_id") == ["a", "c", "d"]


def test_unknown_feed_is_rejected_before_any_load(spark, tiny_dir, out):
    with pytest.raises(ValueError, match="unknown feed"):
        load_feeds(spark, [ACTIVITY_FEED, "nonesuch"], tiny_dir, out)
    assert not Path(out).exists()


def test_feed_failure_does_not_affect_other_feeds(spark, store, tiny_dir, out):
    audit_feed = FEEDS[AUDIT_FEED]
    failing_feed = replace(
        audit_feed,
        landing=replace(audit_feed.landing, table="absent", schema="body string"),
    )
    with pytest.raises(Exception, match="absent"):
        load_feeds(spark, [failing_feed, ACTIVITY_FEED], tiny_dir, out)
    assert_rows(
        store.runs().select("vendor", "status"),
        [(AUDIT_FEED, "failed"), (ACTIVITY_FEED, "success")],
    )
    assert store.events().count() == len(
        B.deduplicate(B.read_landed_copies(tiny_dir, ACTIVITY_FEED))
    )
    assert get_file_mtimes(
        f"{out}/events/vendor={ACTIVITY_FEED}/run=0/event_date=2026-04-10"
    )


def test_rerunning_jobs_on_the_same_store_forwards_nothing(spark, tiny_dir, out):
    def run_and_count_forwarded():
        return [
            sum(
                values(polling.incremental_tick(spark, tiny_dir, out=out), "forwarded")
            ),
            sum(
                values(
                    polling.incremental_log_sync(spark, tiny_dir, out=out), "forwarded"
                )
            ),
            polling.incremental_chat_sync(spark, tiny_dir, out=out).count(),
            polling.backfill_feed(spark, tiny_dir, out=out).count(),
        ]

    assert all(run_and_count_forwarded())
    assert not any(run_and_count_forwarded())


def test_tick_reads_old_pages_unless_landed_since_is_set(spark, tmp_path):
    fetch_times = {
        "dated_ahead": at(days=-3),
        "recent": at(-1),
        "not_yet_fetched": at(1),
    }
    pages = [
        page(page_number, ACTIVITY_FEED, fetched_at, [activity(event_id, at(-2))])
        for page_number, (event_id, fetched_at) in enumerate(fetch_times.items())
    ]
    input_dir = write_tables(tmp_path, api_pages=pages)
    for landed_since, expected_count in ((None, 2), (at(-60), 1)):
        summary = polling.incremental_tick(
            spark, input_dir, as_of=NOON, landed_since=landed_since
        )
        assert values(summary, "forwarded") == [0, expected_count]


def test_future_dated_event_does_not_stall_feed(spark, tmp_path, out):
    first_page = page(1, ACTIVITY_FEED, NOON, [activity("ahead", at(days=400))])
    input_dir = write_tables(tmp_path / "first", api_pages=[first_page])
    summary = polling.run_all_feeds(spark, input_dir, feeds=[ACTIVITY_FEED], out=out)
    assert values(summary, "watermark") == [at(days=400)]
    second_page = page(2, ACTIVITY_FEED, at(4), [activity("new", at(3))])
    input_dir = write_tables(tmp_path / "second", api_pages=[first_page, second_page])
    summary = polling.incremental_tick(spark, input_dir, as_of=at(5), out=out)
    assert values(summary, "forwarded") == [0, 1]


def test_syncs_report_skipped_records_and_filter_by_category(
    spark, store, tmp_path, out
):
    input_dir = write_tables(tmp_path / "in", **make_edge_case_tables())
    messages = polling.incremental_chat_sync(spark, input_dir, as_of=at(5), out=out)
    assert_rows(
        messages.select("event_id", "before_window"),
        [(f"m{n}", True) for n in (1, 3, 5)],
    )
    skipped = spark.read.parquet(f"{out}/skipped_chats")
    assert rows(skipped, "chat_id", "status") == [("c3", "failed")]

    files = polling.incremental_log_sync(
        spark, input_dir, category="conversations", out=out
    )
    assert values(files, "file_id") == ["f1"]
    reasons = values(spark.read.parquet(store.quarantine_path(LOGS_FEED)), "reason")
    assert set(reasons) == {"malformed", "not_object", "missing_id", "bad_time"}


def test_attachments_are_inlined_in_place(spark):
    entries = [
        {"id": "long", "size": 1.0},
        {"name": "no id"},
        None,
        {"id": "lost"},
        {"id": "empty"},
    ]
    payload_with_files = {
        "chat": {"files": [{"id": "long"}]},
        "message": {"files": entries, "text": "é"},
    }
    raw_without_files = '{"chat": {}, "message": {"files": [ ]}}'
    messages = events(
        spark, {"raw": as_json(payload_with_files)}, {"raw": raw_without_files}
    )
    files = make_df(
        spark,
        "chat_files",
        [("long", b"\0" * 90), ("long", b"\0" * 90), ("empty", b"")],
    )

    first_row, second_row = rows(
        inline_attachments(messages, files).orderBy("event_id"), "raw"
    )
    inlined = B.parse(first_row[0])
    assert inlined["message"]["files"][3].pop("content_fetch_error")
    entries[0]["content_base64"], entries[4]["content_base64"] = "A" * 120, ""
    assert inlined == payload_with_files and second_row == (raw_without_files,)
