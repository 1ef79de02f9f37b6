"""Replay historical data through the streaming jobs.

Input tables are written to the landing directory in arrival order, split into `slices`. After each
slice the queries resume from their checkpoints, process the available data and stop, as they would
under a scheduler. The state and output under `out` can then be reused with live input.
"""

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.analytics import conditions
from auditlake.feeds import with_feed_fields
from auditlake.functions.times import HOUR, bin_start
from auditlake.operators.dedupe import union_feeds
from auditlake.sources.agent_records import agent_records
from auditlake.sources.messages import message_copies
from auditlake.sources.otlp import LOGS_ENDPOINT, METRICS_ENDPOINT, SCALAR_METRIC_TYPES
from auditlake.storage.event_store import EventStore
from auditlake.storage.folders import new_temp_path
from auditlake.streaming import alerts
from auditlake.streaming.dedupe import Deduplicator
from auditlake.streaming.ingest import start_ingest
from auditlake.streaming.lateness import BoundedDeduplicator
from auditlake.streaming.replay import replay
from auditlake.streaming.runtime import ParquetSink, await_all, read_landing
from auditlake.streaming.telemetry import TelemetryCollector
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEEDS, CHATS_FEED, POLLED_FEEDS

DEFAULT_SLICES = 3


def stream_ingest_feeds(
    spark: SparkSession,
    data_dir: str,
    *,
    slices: int = DEFAULT_SLICES,
    out: str | None = None,
) -> DataFrame:
    """Stream the four polled feeds independently into an event store and return its events."""
    out = out or new_temp_path(spark, "stream")
    tables = ["api_pages", "chat_transcripts", "log_lines"]
    landing_dir = f"{out}/landing"
    for _ in replay(spark, data_dir, tables, landing_dir, slices):
        await_all(start_ingest(spark, POLLED_FEEDS, landing_dir, out).values())
    events = with_feed_fields(
        EventStore(spark, out).forwarded(), POLLED_FEEDS, ["event_type"]
    )
    return events.select(
        "vendor", "event_id", "event_time", "ingest_time", "event_type"
    )


def stream_collect_telemetry(
    spark: SparkSession,
    data_dir: str,
    *,
    slices: int = DEFAULT_SLICES,
    out: str | None = None,
) -> DataFrame:
    """Stream OTLP exports into log and metric tables and count total and scrubbed rows per hour."""
    out = out or new_temp_path(spark, "stream")
    collector = TelemetryCollector(
        read_landing(spark, f"{out}/landing", "otlp_exports"), out
    )
    for _ in replay(spark, data_dir, ["otlp_exports"], f"{out}/landing", slices):
        await_all(collector.start())
    scalar_metrics = collector.metrics.read().filter(
        F.col("kind").isin(*SCALAR_METRIC_TYPES)
    )
    tables = {LOGS_ENDPOINT: collector.logs.read(), METRICS_ENDPOINT: scalar_metrics}
    dfs = (
        table.select(F.lit(endpoint).alias("endpoint"), "event_time", "removed")
        for endpoint, table in tables.items()
    )
    by_hour = union_feeds(*dfs).groupBy(
        "endpoint", bin_start("event_time", HOUR).alias("hour")
    )
    scrubbed_count = F.count_if(F.col("removed") > 0)
    return by_hour.agg(
        F.count("*").alias("record_count"), scrubbed_count.alias("scrubbed_count")
    )


def stream_dedupe(
    spark: SparkSession,
    data_dir: str,
    *,
    slices: int = DEFAULT_SLICES,
    out: str | None = None,
) -> DataFrame:
    """Deduplicate the message stream into a table of unique events and their payloads."""
    out = out or new_temp_path(spark, "stream")
    dedupe = _create_deduplicator(spark, out, POLLED_FEEDS, ["raw"])
    for _ in replay(spark, data_dir, ["bus_messages"], f"{out}/landing", slices):
        await_all([dedupe.start()])
    return dedupe.events.read().selectExpr(
        "vendor",
        "event_id",
        "sequence AS message_id",
        "ingest_time AS publish_time",
        "event_time",
    )


def screen_late_events(
    spark: SparkSession,
    data_dir: str,
    *,
    lateness_seconds: int = 300,
    slices: int = DEFAULT_SLICES,
    out: str | None = None,
) -> DataFrame:
    """Deduplicate the message stream with bounded state and return the rejected messages."""
    out = out or new_temp_path(spark, "stream")
    messages = read_landing(spark, f"{out}/landing", "bus_messages")
    dedupe = BoundedDeduplicator(messages, out, timedelta(seconds=lateness_seconds))
    for _ in replay(spark, data_dir, ["bus_messages"], f"{out}/landing", slices):
        await_all([dedupe.start()])
    return dedupe.set_aside.read().selectExpr(
        *("sequence AS message_id", "vendor", "ingest_time AS publish_time"),
        *("event_id", "event_time", "cutoff", "reason"),
    )


def stream_api_heartbeat(
    spark: SparkSession,
    data_dir: str,
    *,
    slices: int = DEFAULT_SLICES,
    out: str | None = None,
) -> DataFrame:
    """Maintain a five-minute heartbeat per API key from the message stream."""
    out = out or new_temp_path(spark, "stream")
    fields = ["event_type", "actor_api_key_id"]
    dedupe = _create_deduplicator(
        spark, out, [ACTIVITY_FEED], fields, conditions.api_access()
    )
    return _run_rule(
        spark, data_dir, out, slices, dedupe, alerts.api_heartbeat(dedupe.events, out)
    )


def stream_failed_login_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    slices: int = DEFAULT_SLICES,
    out: str | None = None,
) -> DataFrame:
    """Evaluate the failed-login burst alert rule on the message stream."""
    out = out or new_temp_path(spark, "stream")
    fields = ["event_type", "user_email"]
    dedupe = _create_deduplicator(
        spark, out, AUDIT_FEEDS, fields, conditions.failed_login()
    )
    rule = alerts.failed_login_alerts(dedupe.events, out)
    return _run_rule(spark, data_dir, out, slices, dedupe, rule)


def stream_chat_spike_alerts(
    spark: SparkSession,
    data_dir: str,
    *,
    slices: int = DEFAULT_SLICES,
    out: str | None = None,
) -> DataFrame:
    """Evaluate the chat volume alert rule on the message stream."""
    out = out or new_temp_path(spark, "stream")
    dedupe = _create_deduplicator(
        spark, out, [CHATS_FEED], ["role", "user_id"], conditions.chat_prompt()
    )
    rule = alerts.chat_spike_alerts(dedupe.events, out)
    return _run_rule(spark, data_dir, out, slices, dedupe, rule)


def stream_costly_call_followups(
    spark: SparkSession,
    data_dir: str,
    *,
    slices: int = DEFAULT_SLICES,
    out: str | None = None,
) -> DataFrame:
    """Join the telemetry and activity streams, alerting on actions that follow a costly request."""
    out = out or new_temp_path(spark, "stream")
    fields = ["event_type", "user_email"]
    dedupe = _create_deduplicator(
        spark, out, [ACTIVITY_FEED], fields, conditions.followup_action()
    )
    records = agent_records(read_landing(spark, f"{out}/landing", "agent_events"))
    rule = alerts.costly_call_alerts(records, dedupe.events, out)
    return _run_rule(spark, data_dir, out, slices, dedupe, rule, "agent_events")


def _create_deduplicator(
    spark: SparkSession,
    out: str,
    feeds: Sequence[str],
    fields: Sequence[str],
    where: Column | None = None,
) -> Deduplicator:
    messages = read_landing(spark, f"{out}/landing", "bus_messages")
    return Deduplicator(message_copies(messages, feeds, fields), out, where)


def _run_rule(
    spark: SparkSession,
    data_dir: str,
    out: str,
    slices: int,
    dedupe: Deduplicator,
    rule: alerts.StreamingAggregate | ParquetSink,
    *other_tables: str,
) -> DataFrame:
    """Run the rule concurrently with the deduplicator and return the rule's output.

    The rule lags by about one slice, so it runs once more at the end to catch up.
    """
    for _ in replay(
        spark, data_dir, ["bus_messages", *other_tables], f"{out}/landing", slices
    ):
        await_all([dedupe.start(), rule.start()])
    await_all([rule.start()])
    return rule.read()
