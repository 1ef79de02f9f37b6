"""Jobs that forward events to an archive, the message table or an HTTP collector."""

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.feeds import FEEDS, landed_units, usable
from auditlake.ingest.attachments import inline_attachments
from auditlake.operators.dedupe import first_copies
from auditlake.plans.inputs import read_events, stored_events
from auditlake.session import run_concurrently
from auditlake.sinks import envelopes
from auditlake.sinks.archive import archive_events, read_archived_events, arrival_span
from auditlake.sinks.dead_letters import deliver_or_dead_letter
from auditlake.sinks.delivery import FileReceiver, FileSender, Receiver, Sender, deliver
from auditlake.sinks.message_table import append_messages, routing_columns, to_messages
from auditlake.sinks.quarantine import quarantine
from auditlake.sources import chats
from auditlake.sources.tables import read_table
from auditlake.storage.folders import Folder, new_temp_path, temporary
from auditlake.storage.tables import append_missing
from auditlake.vocabulary import (
    ACTIVITY_FEED,
    AUDIT_FEED,
    CHATS_FEED,
    LOGS_FEED,
    POLLED_FEEDS,
)

_OUTGOING_FIELDS = (*envelopes.ENVELOPE_FIELDS, "raw")


def forward_activity_feed(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Deduplicate and archive landed activity events, and return the archived rows."""
    return _archive_feed(spark, data_dir, ACTIVITY_FEED, out, ["event_type"])


def forward_audit_feed(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Deduplicate and archive landed audit events, and return the archived rows."""
    return _archive_feed(spark, data_dir, AUDIT_FEED, out, ["event_type"])


def forward_chat_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    attachments: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Deduplicate and archive messages from the listed chats, and return the archived rows.

    Listed chats without a valid transcript are recorded in `{out}/skipped_chats`.
    """
    out = out or new_temp_path(spark, "archive")
    listed_chats = chats.listed_chats(read_table(spark, data_dir, "api_pages"))
    skipped_chats = chats.skipped_chats(
        listed_chats, read_table(spark, data_dir, "chat_transcripts")
    )
    archived, _ = run_concurrently(
        spark,
        lambda: _archive_feed(
            spark, data_dir, CHATS_FEED, out, ["role"], ["chat_id"], attachments
        ),
        lambda: append_missing(
            skipped_chats, f"{out}/skipped_chats", ["chat_id", "status"]
        ),
    )
    return archived


def forward_conversation_logs(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Deduplicate and archive records from the listed log files, and return the archived rows."""
    archived = _archive_feed(
        spark,
        data_dir,
        LOGS_FEED,
        out,
        ["event_type"],
        origin=["source_id", "position"],
    )
    return archived.withColumnsRenamed({"source_id": "file_id", "position": "line_no"})


def publish_activity_messages(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish landed activity events to a message table, and return their routing attributes."""
    return _publish_feed(spark, data_dir, ACTIVITY_FEED, out)


def publish_audit_messages(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish landed audit events to a message table, and return their routing attributes."""
    return _publish_feed(spark, data_dir, AUDIT_FEED, out)


def publish_chat_messages(
    spark: SparkSession,
    data_dir: str,
    *,
    attachments: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Publish messages of listed chats to a message table, and return their routing attributes."""
    return _publish_feed(spark, data_dir, CHATS_FEED, out, attachments)


def publish_log_messages(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Publish records of listed files to a message table, and return their routing attributes."""
    return _publish_feed(spark, data_dir, LOGS_FEED, out)


def delivery_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wrap events from all four feeds in the envelope format that an HTTP log collector expects."""
    return envelopes.build_envelopes(_read_outgoing_events(spark, data_dir))


def deliver_http_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    send: Sender | None = None,
    out: str | None = None,
) -> DataFrame:
    """Send all events as gzipped batches of at most 4 MiB, and return their batch assignments.

    If `send` is not provided, batches are written as files under `{out}/outbox`.
    """
    out = out or new_temp_path(spark, "delivery")
    send = send or FileSender(Folder(spark, f"{out}/outbox").uri)
    batches = envelopes.pack_batches(_read_outgoing_events(spark, data_dir))
    delivered = deliver(batches, send, f"{out}/receipts").select(
        "*", F.inline("events")
    )
    return delivered.select(
        "vendor", "event_id", "position", "flush_no", "batch_no", "envelope_bytes"
    )


def deliver_hourly_batches(
    spark: SparkSession,
    data_dir: str,
    *,
    receiver: Receiver | None = None,
    out: str | None = None,
) -> DataFrame:
    """Deliver all events in batches by feed and hour, and return the delivery receipts.

    Batches are dead-lettered after five failed attempts. If `receiver` is not provided, batches
    are written as files under `{out}/outbox`.
    """
    out = out or new_temp_path(spark, "delivery")
    receiver = receiver or FileReceiver(Folder(spark, f"{out}/outbox").uri)
    with stored_events(spark, data_dir, POLLED_FEEDS, _OUTGOING_FIELDS) as events:
        receipts = deliver_or_dead_letter(events, receiver, out)
    return receipts.select("vendor", "batch_hour", "event_count", "attempts", "outcome")


def _read_outgoing_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_events(spark, data_dir, POLLED_FEEDS, _OUTGOING_FIELDS)


def _archive_feed(
    spark: SparkSession,
    data_dir: str,
    vendor: str,
    out: str | None,
    fields: Sequence[str],
    origin: Sequence[str] = (),
    attachments: bool = False,
) -> DataFrame:
    """Archive a feed, and read back the hourly partitions that cover its input's arrival times."""
    out = out or new_temp_path(spark, "archive")
    archive_root = f"{out}/archive"
    index_columns = [*origin, *fields]
    _, hour_range = _pass_on(
        landed_units(spark, data_dir, vendor, fields),
        [
            lambda df: archive_events(
                df, archive_root, vendor, index_columns, stored=True
            ),
            arrival_span,
        ],
        f"{out}/quarantine/{vendor}",
        read_table(spark, data_dir, "chat_files") if attachments else None,
    )
    archived = read_archived_events(spark, archive_root, vendor, *hour_range)
    return archived.select(
        "event_id", "event_time", *index_columns, "archive_hour", "payload"
    )


def _publish_feed(
    spark: SparkSession,
    data_dir: str,
    vendor: str,
    out: str | None,
    attachments: bool = False,
) -> DataFrame:
    out = out or new_temp_path(spark, "messages")
    path = f"{out}/bus_messages.parquet"
    (messages,) = _pass_on(
        landed_units(spark, data_dir, vendor, ["attributes"]),
        [lambda df: append_messages(to_messages(first_copies(df)), path, vendor)],
        f"{out}/quarantine/{vendor}",
        read_table(spark, data_dir, "chat_files") if attachments else None,
    )
    return routing_columns(messages, list(FEEDS[vendor].attributes))


def _pass_on(
    records: DataFrame,
    consumers: Sequence[Callable[[DataFrame], object]],
    quarantine_path: str,
    files: DataFrame | None,
) -> list:
    """Run `consumers` on the valid records while concurrently quarantining the invalid ones.

    Records are materialized so that they are parsed only once. Attachment `files` are large, so
    they are inlined after deduplication.
    """
    with ExitStack() as stack:
        records = stack.enter_context(temporary(records))
        valid_records = usable(records)
        if files is not None:
            messages = stack.enter_context(temporary(first_copies(valid_records)))
            valid_records = stack.enter_context(
                temporary(inline_attachments(messages, files))
            )
        actions = (partial(consumer, valid_records) for consumer in consumers)
        quarantine_invalid = partial(quarantine, records, quarantine_path)
        return run_concurrently(records.sparkSession, *actions, quarantine_invalid)[:-1]
