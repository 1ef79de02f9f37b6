"""Streaming tests that write input manually and restart from checkpoints between batches."""

import json
import os
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from auditlake.sources.agent_records import agent_records
from auditlake.sources.messages import message_copies
from auditlake.storage.event_store import EventStore
from auditlake.storage.tables import BatchTable
from auditlake.streaming import alerts
from auditlake.streaming.dedupe import Deduplicator
from auditlake.streaming.ingest import start_ingest
from auditlake.streaming.runtime import await_all, read_landing
from auditlake.streaming.screen import WatermarkFilter
from auditlake.vocabulary import ACTIVITY_FEED, CHATS_FEED, LOGS_FEED
from tests.building import (
    NOON,
    activity,
    at,
    get_file_mtimes,
    write_landing_file,
    message,
    page,
    record,
    transcript,
)
from tests.comparing import assert_rows, rows, values


@pytest.fixture
def landing(tmp_path, set_conf) -> Path:
    set_conf({"spark.sql.shuffle.partitions": "2"})
    return tmp_path / "landing"


def read_landed_copies(spark, landing, **options):
    messages_df = read_landing(spark, str(landing), "bus_messages", **options)
    fields = ["event_type", "user_email", "user_id", "role"]
    return message_copies(messages_df, [ACTIVITY_FEED, CHATS_FEED], fields)


def make_deduplicator(spark, landing, out, **options) -> Deduplicator:
    return Deduplicator(read_landed_copies(spark, landing, **options), out)


def feed(landing, messages, *jobs) -> None:
    write_landing_file(landing, "bus_messages", messages)
    for job in jobs:
        await_all([job.start()])


def test_deduplication_keeps_first_record_within_and_across_batches(
    spark, landing, out
):
    deduplicator = make_deduplicator(spark, landing, out)
    feed(
        landing,
        [
            message(n, ACTIVITY_FEED, at(n), activity("a", NOON, type=f"v{n}"))
            for n in (3, 1, 2)
        ],
        deduplicator,
    )
    next_payloads = [
        activity("a", NOON, type="again"),
        activity("b", at(days=-400), type="ancient"),
    ]
    feed(
        landing,
        [
            message(9 + n, ACTIVITY_FEED, at(days=90), p)
            for n, p in enumerate(next_payloads)
        ],
        deduplicator,
    )
    assert values(deduplicator.events.read(), "event_type") == ["ancient", "v1"]


def test_crash_between_write_and_checkpoint_creates_no_duplicates(
    spark, landing, out, monkeypatch
):
    failing_job = make_deduplicator(spark, landing, out)
    original_append = failing_job.events.append

    def append_and_crash(*args):
        original_append(*args)
        raise OSError("lost after publishing")

    monkeypatch.setattr(failing_job.events, "append", append_and_crash)
    with pytest.raises(StreamingQueryException):
        feed(
            landing, [message(1, ACTIVITY_FEED, NOON, activity("a", NOON))], failing_job
        )
    restarted_job = make_deduplicator(spark, landing, out)
    next_batch = [
        message(n, ACTIVITY_FEED, at(1), activity(event_id, NOON))
        for n, event_id in ((2, "a"), (3, "b"))
    ]
    feed(landing, next_batch, restarted_job)
    assert values(restarted_job.events.read(), "sequence") == ["1", "3"]


def test_watermark_evicts_old_ids_from_deduplication_state(spark, landing, out):
    watermark_filter = WatermarkFilter(
        read_landed_copies(spark, landing),
        out,
        "arrivals",
        "1 hour",
        time="ingest_time",
    )
    deduplicator = Deduplicator(watermark_filter, out)
    arrivals = [("a", 0), ("a", 30), ("b", 600), ("a", 601), ("behind", 40)]
    for sequence, (event_id, minutes) in enumerate(arrivals):
        bus_message = message(
            sequence, ACTIVITY_FEED, at(minutes), activity(event_id, NOON)
        )
        feed(landing, [bus_message], watermark_filter, deduplicator)
    assert values(deduplicator.events.read(), "sequence") == ["0", "2", "3"]
    assert rows(watermark_filter.set_aside(), "event_id", "excluded") == [
        ("behind", "late")
    ]


def test_rate_limited_backlog_is_processed_in_order(spark, landing, out):
    for sequence in range(3):
        write_landing_file(
            landing,
            "bus_messages",
            [message(sequence, ACTIVITY_FEED, at(sequence), activity("a", NOON))],
        )
    for mtime, path in enumerate(sorted(get_file_mtimes(landing))):
        os.utime(path, (mtime, mtime))
    deduplicator = make_deduplicator(spark, landing, out, max_bytes=1)
    await_all([deduplicator.start()])
    assert deduplicator.events.last_batch() == 2 and values(
        deduplicator.events.read(), "sequence"
    ) == ["0"]


def test_alert_is_emitted_mid_stream_and_updated_by_late_events(spark, landing, out):
    def make_failed_logins(message_ids, arrival_time):
        return [
            message(
                n,
                ACTIVITY_FEED,
                arrival_time,
                activity(f"e{n}", at(1), type="sso_login_failed"),
            )
            for n in message_ids
        ]

    deduplicator = make_deduplicator(spark, landing, out)
    rule = alerts.failed_login_alerts(deduplicator.events, out, threshold=2)
    feed(landing, make_failed_logins([1, 2, 2], at(1)), deduplicator, rule)
    assert rows(rule.read()) == []
    feed(landing, make_failed_logins([3], at(2)), deduplicator, rule)
    assert rows(rule.read()) == [(NOON, ACTIVITY_FEED, None, 3)]
    feed(landing, make_failed_logins([4], at(days=9)), deduplicator, rule)
    assert rows(rule.read()) == [(NOON, ACTIVITY_FEED, None, 4)]


def test_chat_spike_alert_keeps_arrival_time_of_triggering_prompt(spark, landing, out):
    def make_prompts(*minutes):
        payloads = {
            m: {"message": activity(f"m{m}", NOON, role="user")} for m in minutes
        }
        return [
            message(m, CHATS_FEED, at(m), payload) for m, payload in payloads.items()
        ]

    deduplicator = make_deduplicator(spark, landing, out)
    rule = alerts.chat_spike_alerts(deduplicator.events, out, threshold=2)
    for batch in (make_prompts(1), make_prompts(4, 3, 2), make_prompts(5)):
        feed(landing, batch, deduplicator, rule)
    assert rows(rule.read()) == [(NOON, None, 5, at(3))]


def test_followup_is_joined_once_regardless_of_arrival_order(spark, landing, out):
    def make_action(event_id, minutes):
        actor = {"email_address": "ann@example.com"}
        return message(
            event_id,
            ACTIVITY_FEED,
            NOON,
            activity(event_id, at(minutes), type="skill_added", actor=actor),
        )

    deduplicator = make_deduplicator(spark, landing, out)
    records_df = agent_records(read_landing(spark, str(landing), "agent_events"))
    rule = alerts.costly_call_alerts(records_df, deduplicator.events, out)
    feed(landing, [make_action("before", 1)], deduplicator, rule)
    write_landing_file(
        landing,
        "agent_events",
        [record(1, NOON, user_email="Ann@example.com", cost_usd="2")],
    )
    await_all([rule.start()])
    feed(
        landing,
        [make_action("before", 1), make_action("after", 5), make_action("too_late", 6)],
        deduplicator,
        rule,
    )
    assert values(rule.read(), "event_id") == ["after", "before"]


def test_watermark_bounds_aggregation_and_join_state(spark, landing, out):
    deduplicator = make_deduplicator(spark, landing, out)
    records_df = agent_records(read_landing(spark, str(landing), "agent_events"))
    event_filter = WatermarkFilter(
        deduplicator.events.read_stream(), out, "watched", "1 day"
    )
    call_filter = WatermarkFilter(
        records_df, out, "calls", "1 day", arrival="received_at"
    )
    login_rule = alerts.failed_login_alerts(event_filter, out, threshold=0)
    costly_call_rule = alerts.costly_call_alerts(
        call_filter.read_stream(), event_filter, out
    )

    def run_and_count_state_rows(arrival_day: int, *event_days: int) -> list[int]:
        arrival_time = at(days=arrival_day)
        actor = {"email_address": "ann@example.com"}
        payloads = [
            activity(f"{event_type}{day}", at(days=day), type=event_type, actor=actor)
            for day in event_days
            for event_type in ("sso_login_failed", "skill_added")
        ]
        call_fields = {
            "received": arrival_time,
            "user_email": "ann@example.com",
            "cost_usd": "2",
        }
        write_landing_file(
            landing,
            "agent_events",
            [record(day, at(days=day), **call_fields) for day in event_days],
        )
        feed(
            landing,
            [message(p["id"], ACTIVITY_FEED, arrival_time, p) for p in payloads],
            deduplicator,
        )
        await_all([event_filter.start(), call_filter.start()])
        queries = [login_rule.start(), costly_call_rule.start()]
        await_all(queries)
        return [query.lastProgress.stateOperators[0].numRowsTotal for query in queries]

    # State holds only the latest day: its count, one action row per salt, and its call in two bins.
    assert run_and_count_state_rows(9, 0, 3, 9, 999) == [1, alerts.JOIN_SALTS + 2]
    assert run_and_count_state_rows(12, 1, 12) == [1, alerts.JOIN_SALTS + 2]
    assert values(login_rule.read(), "bin_start") == [
        at(days=day) for day in (0, 3, 9, 12)
    ]
    assert values(costly_call_rule.read(), "record_id") == [0, 3, 9, 12]
    excluded_df = call_filter.set_aside().select("record_id", "excluded")
    assert_rows(excluded_df, [(1, "late"), (999, "dated_ahead")])
    assert (
        values(event_filter.set_aside(), "excluded")
        == ["dated_ahead"] * 2 + ["late"] * 2
    )


def test_unlisted_content_is_buffered_and_keeps_arrival_order(spark, landing, out):
    def run_ingest():
        await_all(
            start_ingest(spark, [CHATS_FEED, LOGS_FEED], str(landing), out).values()
        )
        return EventStore(spark, out).forwarded().select("event_id", "ingest_time")

    shared_event = activity("shared", at(days=-200))
    write_landing_file(
        landing,
        "chat_transcripts",
        [
            transcript(0, "never", at(0), [shared_event]),
            transcript(1, "late", at(1), [shared_event]),
            transcript(
                2, "soon", at(2), [shared_event, shared_event | {"id": "beside"}]
            ),
        ],
    )
    write_landing_file(landing, "log_lines", [("file", 1, json.dumps({"id": "line"}))])
    write_landing_file(
        landing, "api_pages", [page(1, CHATS_FEED, at(0), [{"id": "soon"}])]
    )
    assert_rows(run_ingest(), [("shared", at(2)), ("beside", at(2))])
    schema = "chat_id string, landed_in int"
    pending_table = BatchTable(
        spark, f"{out}/listings/{CHATS_FEED}/waiting", schema, ["landed_in"]
    )
    assert values(pending_table.read(), "chat_id") == ["late", "never"]

    write_landing_file(
        landing,
        "api_pages",
        [
            page(2, CHATS_FEED, at(8), [{"id": "late"}]),
            page(3, LOGS_FEED, at(9), [{"id": "file"}]),
        ],
    )
    write_landing_file(
        landing,
        "chat_transcripts",
        [transcript(3, "soon", at(days=99), [shared_event])],
    )
    assert_rows(run_ingest(), [("shared", at(1)), ("beside", at(2)), ("line", at(9))])
    assert values(pending_table.read(), "chat_id") == ["never"]


def test_feed_failure_does_not_stop_other_feeds(spark, landing, out):
    write_landing_file(
        landing,
        "api_pages",
        [page(1, ACTIVITY_FEED, NOON, [activity("a", NOON), None])],
    )
    (landing / "log_lines").mkdir()
    # Write a deliberately corrupt file to make the logs feed fail.
    (landing / "log_lines" / "broken.parquet").write_text("not Parquet")
    queries = start_ingest(
        spark, [LOGS_FEED, ACTIVITY_FEED], str(landing), out, every="1 second"
    )
    try:
        with pytest.raises(StreamingQueryException):
            queries[LOGS_FEED].awaitTermination(120)
        write_landing_file(
            landing, "api_pages", [page(2, ACTIVITY_FEED, at(1), [activity("b", NOON)])]
        )
        queries[ACTIVITY_FEED].processAllAvailable()
        queries[ACTIVITY_FEED].processAllAvailable()
    finally:
        for query in queries.values():
            query.stop()
    store = EventStore(spark, out)
    assert values(store.forwarded(), "event_id") == ["a", "b"]
    assert store.state(LOGS_FEED).status == "failed"
    assert values(
        spark.read.parquet(store.quarantine_path(ACTIVITY_FEED)), "reason"
    ) == ["not_object"]
