"""Tests for long-running streams: compaction, bounded state and micro-batch execution."""

from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from auditlake.analytics import agents
from auditlake.plans import operations
from auditlake.sources.agent_records import agent_records
from auditlake.sources.messages import message_copies
from auditlake.storage.event_store import EventStore
from auditlake.storage.folders import OwnFolder
from auditlake.storage.tables import MERGE_AFTER_BATCHES, BatchTable
from auditlake.streaming import alerts, ingest
from auditlake.streaming.dedupe import Deduplicator
from auditlake.streaming.lateness import BoundedDeduplicator
from auditlake.streaming.runtime import await_all, read_landing, start
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED
from tests.building import (
    NOON,
    activity,
    at,
    audit,
    make_df,
    write_landing_file,
    message,
    page,
    record,
)
from tests.comparing import assert_rows, rows, values


@pytest.fixture
def landing(tmp_path, set_conf) -> Path:
    set_conf({"spark.sql.shuffle.partitions": "2"})
    return tmp_path / "landing"


def make_deduplicator(spark, landing, root) -> Deduplicator:
    messages_df = read_landing(spark, str(landing), "bus_messages")
    return Deduplicator(
        message_copies(messages_df, [ACTIVITY_FEED], ["event_type", "user_email"]), root
    )


def compact_and_clean_up(spark, root: OwnFolder) -> None:
    root.remove(values(operations.compact_live_tables(spark, root.path), "path"))


def test_compaction_and_restart_preserve_rows_and_limit_file_count(spark, landing):
    def run_stream(line_numbers):
        for line_no in line_numbers:
            write_landing_file(landing, "log_lines", [("file", line_no, "")])
        table = BatchTable(spark, f"{root.path}/lines", "line_no bigint")
        lines_df = read_landing(spark, str(landing), "log_lines", max_bytes=1)
        await_all(
            [
                start(
                    lines_df.writeStream.foreachBatch(table.append),
                    root.path,
                    "lines",
                    None,
                )
            ]
        )
        return table

    root = OwnFolder(spark, "live")
    table = run_stream(range(50))
    rows_before = rows(table.read())
    assert (
        table.last_batch() == 49
        and len(table.read().inputFiles()) <= MERGE_AFTER_BATCHES
    )
    compact_and_clean_up(spark, root)
    assert_rows(table.read(), rows_before)
    assert values(table.read_since(47), "batch") == [47, 48, 49]

    table = run_stream([50, 51])
    assert (
        values(table.read(), "line_no")
        == values(table.read(), "batch")
        == list(range(52))
    )
    assert len(table.folder.children()) == 4 and len(table.read().inputFiles()) == 4


def test_compaction_retains_unread_batches_without_downstream_duplicates(
    spark, landing
):
    def run_pipeline(*event_ids, with_rule=True):
        failed_logins = [
            activity(event_id, NOON, type="sso_login_failed") for event_id in event_ids
        ]
        write_landing_file(
            landing,
            "bus_messages",
            [message(p["id"], ACTIVITY_FEED, NOON, p) for p in failed_logins],
        )
        deduplicator = make_deduplicator(spark, landing, root.path)
        rule = alerts.failed_login_alerts(deduplicator.events, root.path, threshold=0)
        for job in (deduplicator, rule)[: 1 + with_rule]:
            await_all([job.start()])
        return deduplicator.events, rule

    root = OwnFolder(spark, "live")
    run_pipeline("a")
    for event_id in "bc":
        run_pipeline(event_id, with_rule=False)
    compact_and_clean_up(spark, root)
    run_pipeline("a", "d")
    run_pipeline("e")
    compact_and_clean_up(spark, root)
    table, rule = run_pipeline("b", "f")
    assert values(table.read(), "event_id") == list("abcdef")
    assert rows(rule.read(), "failure_count") == [(6,)]
    assert table.folder.children() == ["batch=3", "batch=4", "batch=5"]


def test_ingest_stream_continues_after_auto_compaction(
    spark, landing, out, monkeypatch
):
    monkeypatch.setattr(ingest, "COMPACT_AFTER_RUNS", 2)
    for i, event_ids in enumerate(["a", "ab", "c", "bd"]):
        elements = [activity(event_id, NOON) for event_id in event_ids]
        write_landing_file(
            landing, "api_pages", [page(i, ACTIVITY_FEED, at(i), elements)]
        )
        await_all(
            ingest.start_ingest(spark, [ACTIVITY_FEED], str(landing), out).values()
        )
    store = EventStore(spark, out)
    assert values(store.forwarded(), "event_id") == list("abcd")
    assert (
        len(store.files(ACTIVITY_FEED))
        == len(store.ledger(ACTIVITY_FEED).inputFiles())
        == 2
    )


def test_deduplication_reads_each_message_once(spark, landing, out):
    write_landing_file(
        landing,
        "bus_messages",
        [message(n, ACTIVITY_FEED, NOON, activity("a", NOON)) for n in "xyz"],
    )
    query = make_deduplicator(spark, landing, out).start()
    await_all([query])
    assert sum(progress.numInputRows for progress in query.recentProgress) == 3


def test_skewed_join_bin_is_salted_across_tasks(spark, landing, out, set_conf):
    # Use many more shuffle partitions than salt values, as on a real cluster.
    set_conf({"spark.sql.shuffle.partitions": "24"})
    calls = [
        record(n, at(seconds=n), user_email="a@example.com", cost_usd="2")
        for n in range(200)
    ]
    action = activity(
        "e", at(4), type="skill_added", actor={"email_address": "a@example.com"}
    )
    write_landing_file(landing, "agent_events", calls)
    write_landing_file(
        landing, "bus_messages", [message(1, ACTIVITY_FEED, NOON, action)]
    )
    deduplicator = make_deduplicator(spark, landing, out)
    records_df = agent_records(read_landing(spark, str(landing), "agent_events"))
    rule = alerts.costly_call_alerts(records_df, deduplicator.events, out)
    for job in (deduplicator, rule):
        await_all([job.start()])

    static_calls_df = agent_records(make_df(spark, "agent_events", calls))
    assert_rows(
        rule.read(),
        rows(agents.costly_call_followups(static_calls_df, deduplicator.events.read())),
    )
    rows_per_task = values(rule.read().groupBy("_metadata.file_name").count(), "count")
    assert (
        sum(rows_per_task) == 200
        and len(rows_per_task) >= 4
        and max(rows_per_task) < 100
    )


def test_bounded_deduplication_is_independent_of_batch_boundaries(
    spark, landing, monkeypatch
):
    def make_message(
        sequence, publish_minute, event_id, event_minute, vendor=ACTIVITY_FEED
    ):
        make_event = activity if vendor == ACTIVITY_FEED else audit
        return message(
            sequence, vendor, at(publish_minute), make_event(event_id, at(event_minute))
        )

    expected_reasons = {
        make_message(0, 0, "forgotten", -60): None,
        make_message(1, 0, "a", -60): None,
        make_message(2, 1, "b", 0): None,
        make_message(3, 2, "a", -60): "duplicate",
        make_message(4, 3, "c", 9): "future",
        make_message(5, 5, "a", -5): None,
        make_message(6, 6, "d", -6): "late",
        make_message(7, 7, "b", 1): "duplicate",
        make_message(8, 8, "", 8): "unusable",
        make_message(9, 9, "d", -900, AUDIT_FEED): None,
    }
    messages = list(expected_reasons)
    scenarios = {
        "whole": [messages],
        "cut": [messages[:3], messages[2:5], messages[5:]],
    }
    for name, batches in scenarios.items():
        stream_df = read_landing(spark, str(landing / name), "bus_messages")
        deduplicator = BoundedDeduplicator(stream_df, str(landing / f"{name}-out"))
        for batch in batches:
            write_landing_file(landing / name, "bus_messages", batch)
            if batch == messages[2:5]:
                with monkeypatch.context() as patcher, pytest.raises(
                    StreamingQueryException
                ):
                    patcher.setattr(deduplicator.set_aside, "append", None)
                    await_all([deduplicator.start()])
            await_all([deduplicator.start()])
        classified_df = deduplicator.set_aside.read().unionByName(
            deduplicator.accepted.read(), True
        )
        assert_rows(
            classified_df.select("sequence", "reason"),
            [(m[0], v) for m, v in expected_reasons.items()],
        )
    assert rows(deduplicator.remembered.read().orderBy("batch"), "ids") == [
        (3,),
        (3,),
        (3,),
    ]
