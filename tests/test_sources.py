import gzip
import json
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from auditlake.feeds import FEEDS, log_feed
from auditlake.functions import json_fields as J
from auditlake.sources import archive, log_files, otlp
from auditlake.sources.agent_records import agent_records, standardize
from auditlake.sources.messages import message_events
from auditlake.sources.pages import pages_to_records
from auditlake.storage.folders import materialize
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED, LOGS_FEED
from tests.building import NOON, at, audit, make_df, message, page, write_tables
from tests.comparing import assert_rows, rows, values


def test_page_elements_preserve_raw_json(spark):
    element = (
        '{"z":1.50, "a" : 1e-07,"text":"\\u00e9 é","big":0.12345678901234567890123}'
    )
    pages_df = make_df(
        spark,
        "api_pages",
        [page(1, ACTIVITY_FEED, NOON, f'{{"data": [ {element} , null ]}}')],
    )
    assert values(pages_to_records(pages_df, ACTIVITY_FEED), "raw") == ["null", element]


def test_extracts_audit_actor_fields(spark):
    owner = {"id": "u2", "email": "owner@example.com"}
    actors = {
        "session": {
            "session": {
                "ip_address": "192.0.2.1",
                "user": {"id": "u1", "email": "a@example.com"},
            }
        },
        "key": {"session": None, "api_key": {"id": "k", "user": owner}},
        "empty": {"session": {}, "api_key": {"id": "k", "user": owner}},
        "neither": {"session": "text", "api_key": []},
    }
    messages = [
        message(name, AUDIT_FEED, NOON, audit(name, NOON, actor=actor))
        for name, actor in actors.items()
    ]
    fields = ["actor_type", "user_email", "login_email", "user_id", "attributes"]
    events_df = message_events(make_df(spark, "bus_messages", messages), fields=fields)
    events_df = events_df.withColumn("attributes", F.map_keys("attributes"))
    assert_rows(
        events_df.select("event_id", *fields),
        [
            (
                "session",
                "session",
                "a@example.com",
                "a@example.com",
                "u1",
                ["vendor", "actor_type", "actor_user_id"],
            ),
            (
                "key",
                "api_key",
                owner["email"],
                None,
                "u2",
                ["vendor", "actor_type", "actor_api_key_id"],
            ),
            ("empty", "session", owner["email"], None, "u2", ["vendor", "actor_type"]),
            ("neither", None, None, None, None, ["vendor"]),
        ],
    )


def test_deduplication_by_conversation_id_is_opt_in(spark):
    payloads = [
        {"record": {"conversation_id": "c", "message_id": message_id}}
        for message_id in ("m1", "m2")
    ]
    messages_df = make_df(
        spark,
        "bus_messages",
        [message(n, LOGS_FEED, NOON, payload) for n, payload in enumerate(payloads)],
    )
    assert values(message_events(messages_df), "event_id") == ["m1", "m2"]
    conversation_feed = log_feed(["id", "event_id", "conversation_id", "message_id"])
    assert values(message_events(messages_df, [conversation_feed]), "event_id") == ["c"]


def test_invalid_feed_definitions_are_rejected():
    with pytest.raises(ValueError, match="plain word"):
        replace(FEEDS[ACTIVITY_FEED], key="../elsewhere")
    with pytest.raises(ValueError, match="colour"):
        replace(FEEDS[ACTIVITY_FEED], fields={"colour": J.text("colour")})


def make_pagination_cases() -> tuple[list[tuple], list[tuple]]:
    """Return API pages covering every pagination stop condition, and each poll's expected result."""

    def make_page_args(
        poll_id, cursor, next_cursor, vendor=ACTIVITY_FEED, fetched_at=NOON, **overrides
    ):
        body = {"data": [1, None], "has_more": True, "last_id": next_cursor} | overrides
        return vendor, fetched_at, body, cursor, poll_id

    page_args = [
        *(
            make_page_args(1, str(n) if n else None, n + 1, has_more=n < 39)
            for n in range(40)
        ),
        make_page_args(1, "stray", "1"),
        *(
            make_page_args(2, cursor, next_cursor)
            for cursor, next_cursor in [(None, "a"), ("a", "b"), ("b", "a")]
        ),
        make_page_args(3, None, "gone"),
        make_page_args(4, None, "a"),
        make_page_args(4, "a", None, has_more=False),
        (ACTIVITY_FEED, at(1), "cut {", "a", 4),
        make_page_args(5, None, ""),
        make_page_args(5, "", "a"),
        make_page_args(6, "", "a"),
        make_page_args(7, None, "a", has_more="true", data={}),
        make_page_args(7, None, "ignored", LOGS_FEED, last_end_time="t"),
        make_page_args(7, "t", None, LOGS_FEED, last_end_time="t"),
    ]
    expected = [
        (ACTIVITY_FEED, 1, 40, 80, "complete"),
        (ACTIVITY_FEED, 2, 3, 6, "bad_cursor"),
        (ACTIVITY_FEED, 3, 1, 2, "missing_page"),
        (ACTIVITY_FEED, 4, 1, 2, "unreadable"),
        (ACTIVITY_FEED, 5, 1, 2, "bad_cursor"),
        (ACTIVITY_FEED, 6, 0, 0, "missing_page"),
        (ACTIVITY_FEED, 7, 1, 0, "complete"),
        (LOGS_FEED, 7, 2, 4, "bad_cursor"),
    ]
    return [page(page_id, *args) for page_id, args in enumerate(page_args)], expected


def test_log_line_numbers_are_consecutive_across_splits(spark, tmp_path, set_conf):
    set_conf({"spark.sql.files.maxPartitionBytes": "300"})
    lines = [json.dumps({"id": number}) for number in range(200)] + ["", "cut {"]
    (tmp_path / "plain 100%.jsonl").write_bytes("\r\n".join(lines).encode())
    (tmp_path / "id=_a%2Fb+.jsonl.gz").write_bytes(gzip.compress(b"{}\r[]\n"))
    (tmp_path / "empty.jsonl").touch()
    expected = [("plain 100%", n, line) for n, line in enumerate(lines, 1)]
    expected += [("_a/b+", 1, "{}"), ("_a/b+", 2, "[]")]
    assert_rows(log_files.read_log_files(spark, str(tmp_path)), expected)


def write_archive_file(root, partition_path: str, *lines: str) -> None:
    (root / partition_path).mkdir(parents=True)
    (root / partition_path / "part.jsonl.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )


def test_archive_parser_skips_malformed_lines_and_ignores_key_case(spark, tmp_path):
    line = '{"ID":"old","Id":7,"TYPE":{},"actor":null,"Actor":{"Type":"user"},"inner":{"id":0}}'
    write_archive_file(
        tmp_path,
        "openai/audit/2026/04/10/07",
        line,
        "!broken",
        "[1]",
        "",
        '{"actor":null}',
    )
    partition_values = ("openai", 2026, 4, 10, 7)
    assert_rows(
        archive.parse_archive_lines(archive.read_archive_lines(spark, str(tmp_path))),
        [
            (*partition_values, "7", None, None, None, '{"Type":"user"}', line),
            (*partition_values, None, None, None, None, None, '{"actor":null}'),
        ],
    )


def test_archive_parser_handles_deep_nesting_and_escaped_keys(spark, tmp_path):
    nested_json = "[" * 30 + "]" * 30
    line = f'{{"id":"first","actor":{nested_json},"id":"second","\\u0054ype":"t"}}'
    write_archive_file(tmp_path, "openai/audit/2026/04/10/07", line)
    parsed_df = archive.parse_archive_lines(
        archive.read_archive_lines(spark, str(tmp_path))
    )
    assert rows(parsed_df, "id", "type", "actor") == [("second", "t", nested_json)]


def test_archive_filters_prune_partitions_in_both_layouts(spark, tmp_path):
    matching_paths = [
        "openai/audit/2026/04/10/12",
        "vendor=openai/year=2026/month=4/day=11/hour=3",
    ]
    pruned_paths = [
        "openai/audit/2026/04/10/11",
        "openai/audit/2025/04/10/12",
        "anthropic/audit/2026/04/10/12",
        "vendor=openai/year=2026/month=4/day=11/hour=13",
    ]
    for partition_path in matching_paths + pruned_paths:
        write_archive_file(tmp_path, partition_path, partition_path)
    lines_df = archive.read_archive_lines(
        spark, str(tmp_path), ["openai"], at(30), at(days=1)
    )
    assert len(lines_df.inputFiles()) == 2
    assert_rows(
        lines_df,
        [
            ("openai", 2026, 4, 10, 12, matching_paths[0]),
            ("openai", 2026, 4, 11, 3, matching_paths[1]),
        ],
    )
    assert archive.read_archive_lines(spark, str(tmp_path), ["absent"]).count() == 0


def test_otlp_schema_mismatch_drops_only_invalid_parts(spark):
    scopes = [
        {"logRecords": None},
        5,
        {"logRecords": [{"timeUnixNano": 1775822400000000999}, {"body": 3}]},
    ]
    payload = {
        "resourceLogs": [{"scopeLogs": "none"}, {"resource": [], "scopeLogs": scopes}]
    }
    exports_df = make_df(
        spark, "otlp_exports", [(1, NOON, "/v1/logs", json.dumps(payload))]
    )
    assert_rows(
        otlp.log_records(exports_df).select("position", "event_time"),
        [(1, NOON), (2, None)],
    )


def test_resent_telemetry_is_deduplicated_only_when_content_is_identical(spark):
    attributes = [("event.name", "old"), ("event.name", "prompt")]
    contents = [
        (1000, "x", attributes, [], "s"),
        (1000, "x", attributes, [], "s"),
        (1001, "x", attributes, [], "s"),
        (1000, "x", attributes[::-1], [], "s"),
        (1000, "x", attributes, None, "s"),
        (None, None, None, None, None),
        (None, None, None, None, None),
        (None, "", None, None, None),
        (None, None, [None], None, None),
        (None, None, [(None, None)], None, None),
    ]
    records = [
        (record_id, at(-record_id), *content)
        for record_id, content in enumerate(contents)
    ]
    events_df = standardize(agent_records(make_df(spark, "agent_events", records)))
    assert len(set(values(events_df, "event_id"))) == 8
    duplicates_df = events_df.filter("copies > 1").select(
        "record_id", "ingest_time", "event_type", "copies"
    )
    assert_rows(duplicates_df, [(0, at(-1), "prompt", 2), (5, at(-6), None, 2)])
