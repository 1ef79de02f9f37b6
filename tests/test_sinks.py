import gzip
import json
from pathlib import Path
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from auditlake.ingest.collector import collect_metrics, write_points_report
from auditlake.operators.telemetry import tag_and_scrub
from auditlake.plans import forwarding, monitoring, telemetry, warehouse
from auditlake.sinks import archive, dead_letters, delivery, envelopes, governance
from auditlake.sinks.otlp import export_logs, export_metrics
from auditlake.sources import otlp
from auditlake.sources.messages import message_events
from auditlake.sources.tables import read_table
from auditlake.storage.folders import materialize
from auditlake.vocabulary import (
    ACTIVITY_FEED,
    AUDIT_FEED,
    CHATS_FEED,
    LOGS_FEED,
    TELEMETRY_FEED,
)
from tests.building import (
    NOON,
    at,
    get_file_mtimes,
    events,
    make_df,
    message,
    write_tables,
)
from tests.comparing import assert_rows, rows, values


def read_gzip_files(directory: str) -> dict[str, str]:
    paths = sorted(get_file_mtimes(directory, "*.gz"))
    return {path: gzip.decompress(Path(path).read_bytes()).decode() for path in paths}


def make_numbered_events(spark, numbers, **overrides):
    specs = (
        {
            "event_id": f"e{n}",
            "event_time": at(-n),
            "ingest_time": NOON,
            "raw": f'{{"n":\n{n}}}',
        }
        | overrides
        for n in numbers
    )
    return events(spark, *specs)


def with_null_envelope_fields(df):
    return df.withColumns(
        dict.fromkeys(envelopes.ENVELOPE_FIELDS, F.lit(None).cast("string"))
    )


def test_archive_files_are_row_limited_sorted_and_partitioned_by_hour(spark, out):
    archive.archive_events(make_numbered_events(spark, range(2500)), out, ACTIVITY_FEED)
    files = read_gzip_files(out)
    assert all(
        f"/vendor={ACTIVITY_FEED}/year=2026/month=4/day=10/hour=12/" in path
        for path in files
    )
    contents = [
        [json.loads(line)["n"] for line in text.splitlines()] for text in files.values()
    ]
    assert sorted(map(len, contents)) == [500, 1000, 1000]
    assert all(numbers == sorted(numbers, reverse=True) for numbers in contents)


def test_archive_rerun_appends_only_new_events(spark, out):
    archive.archive_events(make_numbered_events(spark, []), out, ACTIVITY_FEED)
    assert not read_gzip_files(out)
    archive.archive_events(make_numbered_events(spark, [1, 2]), out, ACTIVITY_FEED)
    archive.archive_events(make_numbered_events(spark, [1, 2]), out, ACTIVITY_FEED)
    archive.archive_events(
        make_numbered_events(spark, [2, 3], ingest_time=at(90)), out, ACTIVITY_FEED
    )
    archived_df = archive.read_archived_events(spark, out, ACTIVITY_FEED).select(
        "event_id", "archive_hour"
    )
    assert_rows(archived_df, [("e1", NOON), ("e2", NOON), ("e3", at(60))])


def test_archive_recovers_from_index_write_failure(spark, out):
    source_df = make_numbered_events(spark, [1, 2])
    with patch.object(archive, "write_index", side_effect=OSError), pytest.raises(
        OSError
    ):
        archive.archive_events(source_df, out, ACTIVITY_FEED)
    assert read_gzip_files(out)
    archive.archive_events(source_df, out, ACTIVITY_FEED)
    assert "".join(read_gzip_files(out).values()).count("\n") == 2
    assert values(
        archive.read_archived_events(spark, out, ACTIVITY_FEED), "event_id"
    ) == ["e1", "e2"]


def test_publish_is_idempotent_and_events_round_trip(spark, tiny_dir, out):
    published_ids = values(
        forwarding.publish_audit_messages(spark, tiny_dir, out=out), "event_id"
    )
    forwarding.publish_audit_messages(spark, tiny_dir, out=out)
    messages_df = read_table(spark, out, "bus_messages")
    assert (
        messages_df.count()
        == len(published_ids)
        == len(set(values(messages_df, "message_id")))
    )
    assert values(message_events(messages_df), "event_id") == published_ids
    assert {
        json.loads(text)["vendor"] for text in values(messages_df, "attributes")
    } == {AUDIT_FEED}
    assert get_file_mtimes(
        f"{out}/bus_messages.parquet/vendor={AUDIT_FEED}/publish_date=2026-04-10"
    )


def test_batches_are_packed_greedily_and_oversized_envelope_gets_own_batch(spark, out):
    header = '{"_vendor":"anthropic","_product":"anthropic_audit_log","_time":null,"_event":null'
    sizes = [1200, 400, 600, 200, 801, 1200, 200, 200, 200]
    payloads = ['{"é":"' + "x" * (size - len(header) - 19) + '"}' for size in sizes]
    source_df = with_null_envelope_fields(
        events(
            spark,
            *({"raw": raw, "event_time": at(n)} for n, raw in enumerate(payloads)),
        )
    )
    batches = envelopes.pack_batches(source_df, max_bytes=1000, flush_size=8)
    receipts_df = delivery.deliver(
        batches, delivery.FileSender(f"{out}/sent"), f"{out}/receipts"
    )

    exploded_df = receipts_df.select("*", F.inline("events")).orderBy("position")
    flush_numbers = [1] * 8 + [2]
    batch_numbers = [1, 2, 2, 3, 4, 5, 6, 6, 1]
    assert rows(exploded_df, "flush_no", "batch_no", "envelope_bytes") == list(
        zip(flush_numbers, batch_numbers, sizes, strict=True)
    )
    sent = [
        item["event"]
        for text in read_gzip_files(f"{out}/sent").values()
        for item in json.loads(text)
    ]
    assert sent == [json.loads(raw) for raw in payloads]


def test_later_deliveries_do_not_overwrite_earlier_ones(spark, out):
    sender = delivery.FileSender(f"{out}/sent")
    for attempt, number in enumerate([1, 2, 1]):
        batches = envelopes.pack_batches(
            with_null_envelope_fields(make_numbered_events(spark, [number]))
        )
        delivery.deliver(batches, sender, f"{out}/receipts-{attempt}")
    sent = [
        json.loads(text)[0]["event"]["n"]
        for text in read_gzip_files(f"{out}/sent").values()
    ]
    assert sorted(sent) == [1, 2]


def test_send_error_fails_the_job(spark, out):
    def fail_send(name, body):
        raise ConnectionError("collector is down")

    batches = envelopes.pack_batches(
        with_null_envelope_fields(make_numbered_events(spark, [1]))
    )
    with pytest.raises(Exception, match="collector is down"):
        delivery.deliver(batches, fail_send, out)


def test_every_event_is_delivered_or_dead_lettered(spark, out):
    class TimeoutReceiver(delivery.FileReceiver):
        def offer(self, vendor, batch_hour, event_count, attempt):
            if vendor == "openai" or attempt < 5:
                raise TimeoutError(f"attempt {attempt}")

    source_df = make_numbered_events(spark, range(60)).union(
        make_numbered_events(spark, [60, 61], vendor=AUDIT_FEED)
    )
    receipts_df = dead_letters.deliver_or_dead_letter(
        with_null_envelope_fields(source_df),
        TimeoutReceiver(f"{out}/sent"),
        out,
        part_bytes=1000,
    )
    assert_rows(
        receipts_df.select("vendor", "event_count", "attempts", "outcome"),
        [(ACTIVITY_FEED, 60, 5, "delivered"), (AUDIT_FEED, 2, 5, "dead_letter")],
    )
    parts = [json.loads(text) for text in read_gzip_files(f"{out}/sent").values()]
    assert len(parts) > 3
    assert sorted(item["event"]["n"] for part in parts for item in part) == list(
        range(60)
    )
    dead_lettered = rows(
        spark.read.parquet(f"{out}/dead_letters"), "envelope", "last_error"
    )
    assert sorted(
        json.loads(envelope)["event"]["n"] for envelope, _ in dead_lettered
    ) == [60, 61]
    assert all("attempt 5" in error for _, error in dead_lettered)


def test_failed_sends_and_commits_are_retried_then_dead_lettered(spark, tmp_path, out):
    attempts_dir = tmp_path / "tries"
    attempts_dir.mkdir()

    class FlakyReceiver(delivery.FileReceiver):
        def send(self, name, body):
            with open(attempts_dir / name.replace("/", "-"), "a") as counter_file:
                previous_attempts = counter_file.tell()
                counter_file.write("x")
            if "13-000001" in name or ("14-00000" in name and previous_attempts < 2):
                raise ConnectionError("reset by peer")
            delivery.FileReceiver.send(self, name, body)

        def commit(self, names):
            if "15-00000" in names[0]:
                raise TimeoutError("no commit")
            delivery.FileReceiver.commit(self, names)

    hour_offset = F.expr("make_dt_interval(0, int(substr(event_id, 2) div 20))")
    source_df = with_null_envelope_fields(
        make_numbered_events(spark, range(80))
    ).withColumn("ingest_time", NOON + hour_offset)
    receipts_df = dead_letters.deliver_or_dead_letter(
        source_df, FlakyReceiver(f"{out}/sent"), out, part_bytes=1000
    )
    assert rows(
        receipts_df.orderBy("batch_hour"), "attempts", "outcome", "last_error"
    ) == [
        (1, "delivered", None),
        (5, "dead_letter", "ConnectionError('reset by peer')"),
        (3, "delivered", "ConnectionError('reset by peer')"),
        (5, "dead_letter", "TimeoutError('no commit')"),
    ]
    sent = [
        item
        for text in read_gzip_files(f"{out}/sent").values()
        for item in json.loads(text)
    ]
    dead_lettered = map(
        json.loads, values(spark.read.parquet(f"{out}/dead_letters"), "envelope")
    )
    assert sorted(item["event"]["n"] for item in sent) == [*range(20), *range(40, 60)]
    assert sorted(item["event"]["n"] for item in dead_lettered) == [
        *range(20, 40),
        *range(60, 80),
    ]


def test_dead_lettered_batches_are_replayed_until_they_expire(spark, out):
    class RecoveringReceiver(delivery.FileReceiver):
        def offer(self, vendor, batch_hour, event_count, attempt):
            if vendor == "openai" or (event_count > 1 and attempt < 7):
                raise TimeoutError(f"attempt {attempt}")

    def run_delivery(days, source_df):
        store = dead_letters.DeadLetterStore(spark, out)
        receipts_df = store.deliver(
            with_null_envelope_fields(source_df),
            RecoveringReceiver(f"{out}/sent"),
            at(days=days),
        )
        return sorted(rows(receipts_df, "vendor", "event_count", "attempts", "outcome"))

    initial_df = make_numbered_events(spark, [1, 2]).union(
        make_numbered_events(spark, [3], vendor=AUDIT_FEED)
    )
    assert run_delivery(1, initial_df) == [
        (ACTIVITY_FEED, 2, 5, "parked"),
        (AUDIT_FEED, 1, 5, "parked"),
    ]
    dead_letters_df = dead_letters.DeadLetterStore(spark, out).letters()
    assert_rows(
        dead_letters_df.select(envelopes.extract_payload()), rows(initial_df, "raw")
    )

    second_receipts = run_delivery(2, make_numbered_events(spark, [2, 4]))
    delivered = [(ACTIVITY_FEED, 1, 1, "delivered"), (ACTIVITY_FEED, 2, 7, "delivered")]
    assert (
        second_receipts
        == run_delivery(2, make_numbered_events(spark, [5]))
        == [*delivered, (AUDIT_FEED, 1, 10, "parked")]
    )
    assert run_delivery(15, initial_df) == [(AUDIT_FEED, 1, 10, "expired")]
    sent = [
        item
        for text in read_gzip_files(f"{out}/sent").values()
        for item in json.loads(text)
    ]
    assert sorted(item["event"]["n"] for item in sent) == [1, 2, 4]
    assert values(read_table(spark, out, "queue_depths"), "depth") == [0] * 9 + [1] * 3
    assert values(monitoring.dead_letter_alarm(spark, out), "vendor") == [
        ACTIVITY_FEED,
        AUDIT_FEED,
        AUDIT_FEED,
    ]


def test_all_metric_types_are_forwarded_with_all_fields(spark, out):
    def make_metrics(*extra_attributes):
        attributes = [
            {"key": "model", "value": {"stringValue": "kept"}},
            *extra_attributes,
        ]
        point = {"timeUnixNano": "5000", "attributes": attributes, "flags": 1}
        distribution_point = point | {"count": "3", "sum": 1.5}
        buckets = {"offset": -2, "bucketCounts": ["1", "0"]}
        exemplars = [
            {"asDouble": 0.5, "spanId": "ab", "filteredAttributes": attributes}
        ]
        histogram_fields = {
            "explicitBounds": [0.5],
            "bucketCounts": ["1", "2"],
            "min": 0.25,
            "max": 1.0,
        }
        exponential_fields = {
            "scale": 3,
            "zeroCount": "1",
            "positive": buckets,
            "negative": buckets,
        }
        data_by_type = {
            "histogram": {
                "dataPoints": [
                    distribution_point | histogram_fields | {"exemplars": exemplars}
                ]
            },
            "exponentialHistogram": {
                "aggregationTemporality": 2,
                "dataPoints": [distribution_point | exponential_fields],
            },
            "summary": {
                "dataPoints": [
                    distribution_point | {"quantileValues": [{"quantile": 0.5}]}
                ]
            },
            "sum": {
                "aggregationTemporality": 1,
                "isMonotonic": True,
                "dataPoints": [point],
            },
            "gauge": {"dataPoints": [point | {"asInt": "7"}]},
        }
        common_fields = {"unit": "ms", "metadata": attributes[:1]}
        return [
            common_fields | {"name": kind, kind: data_by_type[kind]}
            for kind in sorted(data_by_type)
        ]

    # Dummy credential for this test.
    header = {
        "key": "http.request.header.authorization",
        "value": {"stringValue": "Bearer x"},
    }
    body = json.dumps(
        {"resourceMetrics": [{"scopeMetrics": [{"metrics": make_metrics(header)}]}]}
    )
    points_df = collect_metrics(
        make_df(spark, "otlp_exports", [(1, NOON, "/v1/metrics", body)]), out
    )
    assert rows(points_df.filter("position <= 2").orderBy("position"), "kind") == [
        ("gauge",),
        ("sum",),
    ]
    assert_rows(
        write_points_report(points_df, out),
        [(kind, 1, 1) for kind in otlp.METRIC_TYPES],
    )
    (resource,) = json.loads("".join(read_gzip_files(out).values()))["resourceMetrics"]
    assert (
        sorted(resource["scopeMetrics"][0]["metrics"], key=lambda m: m["name"])
        == make_metrics()
    )


def test_payloads_are_excluded_from_sorting_and_packing(spark):
    with patch.object(
        envelopes, "with_position", wraps=envelopes.with_position
    ) as with_position_spy:
        envelopes.pack_batches(
            with_null_envelope_fields(make_numbered_events(spark, [1]))
        )
    input_df = with_position_spy.call_args.args[0]
    assert input_df.columns == ["vendor", "event_id", "event_time", "envelope_bytes"]


def test_authorization_is_masked_in_quarantined_exports_truncated_at_any_offset(spark):
    # Dummy credential for this test.
    credential = {"stringValue": 'Bearer §§"}§§'}
    attributes = [
        {"key": "http.request.header.authorization", "value": credential},
        {"key": "model", "value": {"stringValue": "kept"}},
    ]
    body = json.dumps({"attributes": attributes}, ensure_ascii=False)
    reordered = json.dumps([dict(reversed(attributes[0].items()))], ensure_ascii=False)
    payloads = [reordered, *(body[:end] for end in range(len(body)))]
    exports_df = make_df(
        spark, "otlp_exports", [(1, NOON, "/v1/logs", payload) for payload in payloads]
    )
    quarantined = values(otlp.get_malformed_exports(exports_df), "raw")
    assert (
        len(quarantined) == len(payloads)
        and "§" not in "".join(quarantined)
        and "kept" in "".join(quarantined)
    )


@pytest.mark.parametrize(
    ("endpoint", "flatten", "export"),
    [
        (otlp.LOGS_ENDPOINT, otlp.log_records, export_logs),
        (otlp.METRICS_ENDPOINT, otlp.metric_points, export_metrics),
    ],
)
def test_telemetry_export_respects_max_rows_and_round_trips(
    spark, data_root, out, endpoint, flatten, export
):
    def to_json_rows(df):
        content_df = df.drop("export_id", "position", "received_at", "removed")
        return values(content_df.select(F.to_json(F.struct("*")).alias("json")), "json")

    exports_df = read_table(spark, str(data_root / "sf0.01"), "otlp_exports")
    scrubbed_df = materialize(tag_and_scrub(flatten(exports_df)))
    export(scrubbed_df, out, max_rows=25)
    lines = "".join(read_gzip_files(out).values()).split("\n")[:-1]
    round_trip_df = flatten(
        make_df(
            spark,
            "otlp_exports",
            [(n, NOON, endpoint, line) for n, line in enumerate(lines)],
        )
    )

    assert to_json_rows(round_trip_df) == to_json_rows(scrubbed_df)
    assert max(values(round_trip_df, "position")) == 25
    assert any(
        values(scrubbed_df, "removed")
    ) and '"http.request.header.authorization"' not in "".join(lines)


def test_malformed_exports_are_quarantined_with_raw_payload(spark, tmp_path, out):
    exports = [
        (1, NOON, "/v1/logs", '{"resourceLogs": ['),
        (2, NOON, "/v1/logs", "[]"),
        (3, NOON, "/v1/logs", "{}"),
    ]
    make_df(spark, "otlp_exports", exports).write.parquet(
        str(tmp_path / "otlp_exports.parquet")
    )
    assert telemetry.collect_telemetry_logs(spark, str(tmp_path), out=out).count() == 0
    quarantine_df = spark.read.parquet(f"{out}/quarantine").select("raw", "reason")
    assert_rows(quarantine_df, [(exports[0][3], "malformed"), ("[]", "not_object")])


def test_content_feeds_are_not_written_to_internal_root(spark, tiny_dir, out):
    warehouse.split_by_sensitivity(
        spark, tiny_dir, internal_root=f"{out}/a", restricted_root=f"{out}/b"
    )
    assert set(values(spark.read.parquet(f"{out}/a"), "vendor")) == {
        ACTIVITY_FEED,
        AUDIT_FEED,
    }
    assert set(values(spark.read.parquet(f"{out}/b"), "vendor")) == {
        CHATS_FEED,
        LOGS_FEED,
        TELEMETRY_FEED,
    }


def test_redacted_table_excludes_unmasked_columns(spark, tiny_dir, out):
    warehouse.redact_content(spark, tiny_dir, out=out)
    assert not {"raw", "content_text"} & set(
        spark.read.parquet(f"{out}/events").columns
    )


def test_retention_deletes_only_expired_partitions(spark):
    ages = [
        (vendor, days)
        for vendor in (ACTIVITY_FEED, AUDIT_FEED, "odd/feed")
        for days in (10, 11, 366)
    ]
    store = governance.WorkingStore(spark)
    events_df = events(
        spark, *({"vendor": v, "ingest_time": at(days=-d)} for v, d in ages)
    )
    store.add(events_df, F.col("event_id"))
    policy_df = make_df(
        spark, "feed_state", [(ACTIVITY_FEED, None, 60, 10), (AUDIT_FEED, None, 60, 0)]
    )
    mtimes_before = get_file_mtimes(store.path)

    expired_df = (
        store.expire(policy_df, NOON)
        .filter("expired")
        .select("vendor", "ingest_date", "rows_after")
    )
    expected_expired = [(ACTIVITY_FEED, 11), (ACTIVITY_FEED, 366), ("odd/feed", 366)]
    assert_rows(
        expired_df,
        [(vendor, at(days=-days).date(), 0) for vendor, days in expected_expired],
    )
    mtimes_after = get_file_mtimes(store.path)
    assert (
        mtimes_after.items() <= mtimes_before.items()
        and len(mtimes_after) == store.rows().count() == 6
    )
    assert (
        store.expire(policy_df, NOON).filter("expired").isEmpty()
        and get_file_mtimes(store.path) == mtimes_after
    )


def test_working_store_with_explicit_path_is_reused_without_deleting_files(
    spark, tmp_path, out
):
    def run_retention(name, *ages):
        messages = [message(days, ACTIVITY_FEED, at(days=-days), None) for days in ages]
        input_dir = write_tables(tmp_path / name, bus_messages=messages)
        report_df = warehouse.apply_retention(spark, input_dir, as_of=NOON, out=out)
        return rows(
            report_df.orderBy("ingest_date"), "rows_before", "expired", "rows_after"
        )

    assert run_retention("first", 400, 2, 2) == [(1, True, 0), (2, False, 2)]
    mtimes_before = get_file_mtimes(out)
    assert run_retention("second", 400, 2, 2, 1) == [(2, False, 2), (1, False, 1)]
    assert mtimes_before.items() <= get_file_mtimes(out).items()
    expired_partition = (
        f"{out}/vendor={ACTIVITY_FEED}/ingest_date={at(days=-400).date()}"
    )
    assert governance.WorkingStore(spark, out).obsolete_paths() == [expired_partition]
