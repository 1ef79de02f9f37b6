"""Jobs that load feeds into an event store, in full or incrementally, and maintain its state.

A tick is one incremental polling run, and `out` is the store path. Where a job says so, a new store
is bootstrapped from the `feed_state` and `forwarded_ids` tables. Those tables are never modified;
subsequent runs use the store's own state.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.analytics.content import REDACTION_PATTERNS
from auditlake.feeds import (
    Feed,
    in_window,
    landed_units,
    table_landing,
    usable,
    with_feed_fields,
)
from auditlake.functions import json_fields as J
from auditlake.functions.times import HOUR, utc
from auditlake.ingest import state, ticks
from auditlake.ingest.attachments import with_attachment_totals
from auditlake.ingest.loading import load_feeds
from auditlake.operators.dedupe import EVENT_KEY
from auditlake.plans.inputs import LANDING_END, LANDING_START
from auditlake.session import run_concurrently
from auditlake.sinks.delivery import FileSender, Sender
from auditlake.sinks.envelopes import product_name
from auditlake.sinks.masking import PayloadMasker
from auditlake.sinks.message_table import published_event_id
from auditlake.sinks.targets import ArchiveSink, HttpSink, MessageSink
from auditlake.sources.tables import read_table
from auditlake.storage.event_store import EventStore, Run, Sink
from auditlake.storage.folders import Folder, new_temp_path, temporary, write_table
from auditlake.vocabulary import (
    ACTIVITY_FEED,
    AUDIT_FEED,
    AUDIT_FEEDS,
    CHATS_FEED,
    CONTENT_FEEDS,
    LOGS_FEED,
    POLLED_FEEDS,
)

TICK_TIME = utc("2026-04-10 23:00")
RESET_TIME = utc("2026-04-10 06:30")
SCHEDULE = tuple(utc("2026-04-10 01:00") + 6 * HOUR * i for i in range(5))
FORWARDING_SCHEDULE = (TICK_TIME - 12 * HOUR, TICK_TIME - 6 * HOUR, TICK_TIME)

# Complete example of a custom feed definition, backed by an application's event table.
APP_FEED = Feed(
    key="app",
    landing=table_landing(
        "events",
        "event_id bigint, ts timestamp_ntz, user_id bigint, event_type string, value double,"
        " props string",
        arrival="ts",
        ties=["event_type", "user_id"],
    ),
    event_id=J.text("event_id"),
    event_time=J.parse_rfc3339("ts"),
    fields={"event_type": J.text("event_type"), "user_id": J.text("user_id")},
    envelope_time=J.text("ts"),
    envelope_event=J.text("event_type"),
)

_OUTCOME_COLUMNS = ("first_run", "forwarded", "skipped_duplicate", "watermark")


def run_all_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    feeds: Sequence[str] = POLLED_FEEDS,
    out: str | None = None,
) -> DataFrame:
    """Load all landed data into a single events table and return one summary row per feed.

    The summary's `watermark` is the latest event time. Later ticks resume from no later than that
    event's ingest time, in case the event is future-dated.
    """
    out = out or new_temp_path(spark, "store")
    runs = EventStore(spark, out).runs(load_feeds(spark, feeds, data_dir, out))
    watermark = F.greatest("newest_event", "watermark").alias("watermark")
    return runs.select(
        "vendor", "forwarded", "skipped_duplicate", "oldest_event", watermark
    )


def ingest_custom_feed(
    spark: SparkSession, data_dir: str, *, feed: Feed = APP_FEED, out: str | None = None
) -> DataFrame:
    """Load a custom feed with the same job as the built-in feeds and return its stored events."""
    out = out or new_temp_path(spark, "store")
    load_feeds(spark, [feed], data_dir, out)
    events = EventStore(spark, out).forwarded(feed.key)
    return with_feed_fields(
        events, [feed], ["event_type", "user_id", "attributes"]
    ).select(
        "vendor",
        "event_id",
        "event_time",
        "event_type",
        "user_id",
        product_name().alias("product"),
        F.map_keys("attributes").alias("attribute_keys"),
    )


def incremental_tick(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = TICK_TIME,
    landed_since: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Run one tick of both audit feeds from the stored state and return a summary per feed.

    If the landing table has a long history, `landed_since` limits a store's first tick to recent
    pages. Later ticks always read only new files.
    """
    store, settings = _resume_store(spark, data_dir, AUDIT_FEEDS, out)

    def run_tick(vendor: str) -> Run:
        lookback = settings[vendor].lookback
        return ticks.tick_landed(
            store, vendor, data_dir, [as_of], lookback, landed_since
        )[0]

    runs = run_concurrently(
        spark, *(partial(run_tick, vendor) for vendor in AUDIT_FEEDS)
    )
    return store.runs(runs).select("vendor", *_OUTCOME_COLUMNS)


def scheduled_ticks(
    spark: SparkSession,
    data_dir: str,
    *,
    schedule: Sequence[datetime] = SCHEDULE,
    out: str | None = None,
) -> DataFrame:
    """Run a tick of both audit feeds at each scheduled time, resuming from the previous state."""
    store = EventStore(spark, out or new_temp_path(spark, "store"))
    jobs = [
        partial(ticks.tick_landed, store, vendor, data_dir, schedule)
        for vendor in AUDIT_FEEDS
    ]
    runs = [run for feed_runs in run_concurrently(spark, *jobs) for run in feed_runs]
    return store.runs(runs).select(
        "vendor", F.col("run_time").alias("tick_time"), *_OUTCOME_COLUMNS
    )


def incremental_chat_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = TICK_TIME,
    attachments: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Forward new messages from chats updated since the stored watermark."""
    store, settings = _resume_store(spark, data_dir, [CHATS_FEED], out)
    return ticks.sync_chats(
        store, data_dir, as_of, settings[CHATS_FEED].lookback, attachments
    )


def incremental_log_sync(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = TICK_TIME,
    category: str | None = None,
    out: str | None = None,
) -> DataFrame:
    """Forward new records from log files closed since the stored watermark."""
    store, settings = _resume_store(spark, data_dir, [LOGS_FEED], out)
    return ticks.sync_logs(
        store, data_dir, as_of, settings[LOGS_FEED].lookback, category
    )


def forward_ticks(
    spark: SparkSession,
    data_dir: str,
    *,
    sink: str = "archive",
    feeds: Sequence[str] = POLLED_FEEDS,
    schedule: Sequence[datetime] = FORWARDING_SCHEDULE,
    attachments: bool = False,
    redact: bool = False,
    send: Sender | None = None,
    out: str | None = None,
) -> DataFrame:
    """Forward feeds to a sink, resuming from stored state, and return a summary per tick.

    `sink` is "archive", "messages" or "http". A tick commits only after the sink has accepted all
    its events. Each sink keeps its own state under `out`. If `send` is not provided, HTTP batches
    are written as files under `{out}/outbox`. With `redact`, sensitive text in messages is masked
    before it reaches the sink or the stored state.
    """
    out = out or new_temp_path(spark, "forwarder")
    target = _create_sink(spark, sink, out, send)
    store, settings = _resume_store(
        spark, data_dir, feeds, f"{out}/state/{sink}", target
    )
    store.prepare = PayloadMasker() if redact else None
    sync_fns = {
        CHATS_FEED: partial(ticks.sync_chats, attachments=attachments),
        LOGS_FEED: ticks.sync_logs,
    }

    def forward_feed(vendor: str) -> list[Run]:
        lookback = settings[vendor].lookback
        if vendor not in sync_fns:
            return ticks.tick_landed(store, vendor, data_dir, schedule, lookback)
        sync_fn = partial(sync_fns[vendor], store, data_dir, lookback=lookback)
        return ticks.run_on_schedule(store, vendor, schedule, sync_fn)

    runs_by_feed = run_concurrently(
        spark, *(partial(forward_feed, vendor) for vendor in feeds)
    )
    summaries = store.runs(run for feed_runs in runs_by_feed for run in feed_runs)
    return summaries.select(
        "vendor", F.col("run_time").alias("tick_time"), "status", *_OUTCOME_COLUMNS
    )


def forward_chats_with_attachments(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = TICK_TIME,
    out: str | None = None,
) -> DataFrame:
    """Publish new chat messages with their attachments inlined and return the published rows."""
    out = out or new_temp_path(spark, "forwarder")
    target = _create_sink(spark, "messages", out)
    store, settings = _resume_store(
        spark, data_dir, [CHATS_FEED], f"{out}/state/messages", target
    )
    sent = ticks.sync_chats(
        store, data_dir, as_of, settings[CHATS_FEED].lookback, attachments=True
    )
    published = read_table(spark, out, "bus_messages").filter(
        F.col("vendor") == CHATS_FEED
    )
    payloads = published.select(
        "vendor", published_event_id(), F.col("data").alias("raw")
    )
    return with_attachment_totals(payloads.join(sent, "event_id")).select(
        *(
            "event_id",
            "event_time",
            "chat_id",
            "files_inlined",
            "files_failed",
            "inlined_bytes",
        ),
        F.col("raw").alias("payload"),
    )


def forward_redacted_content(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = TICK_TIME,
    out: str | None = None,
) -> DataFrame:
    """Redact and publish new chat and log messages, returning them with per-pattern hit counts."""
    out = out or new_temp_path(spark, "forwarder")
    tick_options = {"feeds": CONTENT_FEEDS, "schedule": [as_of], "redact": True}
    forward_ticks(spark, data_dir, sink="messages", out=out, **tick_options)
    sent = EventStore(spark, f"{out}/state/messages").forwarded()
    published = read_table(spark, out, "bus_messages").select("*", published_event_id())
    hit_columns = (
        F.col("masked")[name].alias(f"{name}_hits") for name in REDACTION_PATTERNS
    )
    payloads = published.withColumnRenamed("data", "payload").join(
        sent, list(EVENT_KEY)
    )
    return payloads.select(*EVENT_KEY, "event_time", "payload", *hit_columns)


def backfill_feed(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str = ACTIVITY_FEED,
    since: datetime = LANDING_START,
    as_of: datetime = LANDING_END,
    out: str | None = None,
) -> DataFrame:
    """Backfill one feed from `since` and return the newly added events.

    `recovered` flags events too far behind the stored watermark for a regular tick to pick up.
    """
    events = usable(landed_units(spark, data_dir, feed))
    store, _ = _resume_store(spark, data_dir, [feed], out)
    cutoff = F.lit(store.state(feed).watermark).cast("timestamp") - state.OVERLAP
    run = ticks.backfill(store, feed, events, since, as_of)
    recovered = F.coalesce(F.col("event_time") < cutoff, F.lit(False)).alias(
        "recovered"
    )
    return store.forwarded_by(run).select(
        "event_id", "event_time", "ingest_time", recovered
    )


def reset_feed_state(
    spark: SparkSession,
    data_dir: str,
    *,
    feed: str = AUDIT_FEED,
    as_of: datetime = RESET_TIME,
    out: str | None = None,
) -> DataFrame:
    """Reset one feed's state, run an initial tick, and flag the events that were already sent."""
    events = usable(landed_units(spark, data_dir, feed))
    store, settings = _resume_store(spark, data_dir, POLLED_FEEDS, out)
    prior_ids = (
        store.ledger(feed)
        .select("event_id", F.lit(True).alias("sent_before"))
        .distinct()
    )
    state.reset_feed(store, feed)
    lookback = settings[feed].lookback
    with temporary(in_window(events, [feed], as_of - lookback, as_of)) as staged:
        run = ticks.tick(store, feed, staged, as_of, lookback)
    sent = store.forwarded_by(run).select("event_id", "event_time")
    return sent.join(prior_ids, "event_id", "left").fillna(False)


def prune_dedupe_state(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write a copy of the deduplication ledger pruned to the IDs that can still be refetched."""
    out = out or new_temp_path(spark, "ledger")
    ledger, feed_state = (
        read_table(spark, data_dir, name) for name in ("forwarded_ids", "feed_state")
    )
    pruned = state.flag_ids_within_cap(state.prune_ledger(ledger, feed_state))
    return write_table(pruned, f"{out}/forwarded_ids.parquet")


def _resume_store(
    spark: SparkSession,
    data_dir: str,
    vendors: Sequence[str],
    out: str | None,
    sink: Sink | None = None,
) -> tuple[EventStore, dict[str, state.FeedSettings]]:
    store = EventStore(spark, out or new_temp_path(spark, "store"), sink)
    settings = state.get_feed_settings(
        read_table(spark, data_dir, "feed_state"), vendors
    )
    state.bootstrap_state(store, settings, read_table(spark, data_dir, "forwarded_ids"))
    return store, settings


def _create_sink(
    spark: SparkSession, name: str, out: str, send: Sender | None = None
) -> Sink:
    sinks = {
        "archive": ArchiveSink(f"{out}/archive"),
        "messages": MessageSink(f"{out}/bus_messages.parquet"),
        "http": HttpSink(send or FileSender(Folder(spark, f"{out}/outbox").uri)),
    }
    if name not in sinks:
        raise ValueError(f"unknown sink {name!r}; the sinks are {', '.join(sinks)}")
    return sinks[name]
