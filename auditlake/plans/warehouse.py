"""Warehouse table jobs: flattening, materialization, redaction, classification and retention."""

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.analytics import alerts, content, reports
from auditlake.feeds import STANDARD_FIELDS
from auditlake.functions.times import utc
from auditlake.ingest.flatten import flatten_new_files, standard_events
from auditlake.operators.dedupe import union_feeds
from auditlake.plans.inputs import read_events, read_records
from auditlake.sinks import governance
from auditlake.sources.agent_records import as_events
from auditlake.sources.messages import message_events, split_by_arrival
from auditlake.sources.tables import read_table
from auditlake.storage.daily_report import refresh_daily_report
from auditlake.storage.folders import new_temp_path, write_table
from auditlake.vocabulary import (
    AUDIT_FEEDS,
    CHATS_FEED,
    CONTENT_FEEDS,
    INTERNAL,
    POLLED_FEEDS,
    RESTRICTED,
    TELEMETRY_FEED,
)

# Publish-time cutoffs that split the input into successive incremental loads.
LOAD_CUTS = (utc("2026-04-08 00:00"),)
ALERT_CUTS = (utc("2026-04-09 15:00"),)
RETENTION_AS_OF = utc("2026-06-20 00:00")


def flatten_message_table(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = LOAD_CUTS,
    out: str | None = None,
) -> DataFrame:
    """Incrementally upsert the message table into the `standard_events` table and view.

    A rerun loads only new files. If `out` equals `data_dir`, reports on that directory read this
    table and parse only the messages that have arrived since the last load.
    """
    out = out or new_temp_path(spark, "standard")
    flatten_new_files(spark, data_dir, out, cuts)
    detail_columns = [
        "sequence",
        "login_email",
        "subject_api_key_id",
        "raw",
        "event_date",
    ]
    return standard_events(spark, out).drop(*detail_columns)


def materialize_volume_report(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = LOAD_CUTS,
    out: str | None = None,
) -> DataFrame:
    """Materialize hourly volume by date, refreshing only the dates affected by later messages."""
    out = out or new_temp_path(spark, "volume")
    for messages in _read_message_slices(spark, data_dir, cuts):
        events = message_events(messages, POLLED_FEEDS, [])
        report = refresh_daily_report(events, out, reports.hourly_volume, "hour")
    refreshed = (F.col("batch") > 0).alias("refreshed")
    return report.select("vendor", "hour", "report_date", "event_count", refreshed)


def materialize_alert_table(
    spark: SparkSession,
    data_dir: str,
    *,
    cuts: Sequence[datetime] = ALERT_CUTS,
    out: str | None = None,
) -> DataFrame:
    """Evaluate the threshold rules incrementally and maintain a single findings table."""
    out = out or new_temp_path(spark, "alerts")
    for messages in _read_message_slices(spark, data_dir, cuts):
        events = message_events(
            messages, [*AUDIT_FEEDS, CHATS_FEED], alerts.RULE_FIELDS
        )
        findings = refresh_daily_report(events, out, alerts.evaluate_rules, "bin_start")
    return findings.drop("report_date", "batch")


def redact_content(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Store chat and log messages with card numbers, social security numbers and secrets masked."""
    out = out or new_temp_path(spark, "redacted")
    events = read_events(spark, data_dir, CONTENT_FEEDS, STANDARD_FIELDS)
    hit_columns = [f"{name}_hits" for name in content.REDACTION_PATTERNS]
    stored = write_table(content.redact(events), f"{out}/events")
    return stored.select("vendor", "event_id", "redacted_text", *hit_columns)


def split_by_sensitivity(
    spark: SparkSession,
    data_dir: str,
    *,
    internal_root: str | None = None,
    restricted_root: str | None = None,
) -> DataFrame:
    """Write metadata and content feeds to separate roots and return daily event counts per feed."""
    roots = {
        INTERNAL: internal_root or new_temp_path(spark, "internal"),
        RESTRICTED: restricted_root or new_temp_path(spark, "restricted"),
    }
    polled_events = read_events(spark, data_dir, POLLED_FEEDS, ["raw"])
    events = union_feeds(polled_events, as_events(read_records(spark, data_dir)))
    events = events.select("vendor", "event_id", "event_time", "ingest_time", "raw")
    stored = governance.split_by_sensitivity(events, roots)
    by_day = stored.groupBy("classification", "vendor", "ingest_date")
    return by_day.agg(F.count("*").alias("event_count"))


def apply_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = RETENTION_AS_OF,
    out: str | None = None,
) -> DataFrame:
    """Load messages and telemetry into a working store and apply each feed's retention period.

    If `out` is given, that store is reopened and only new rows are appended. Its expired days are
    soft-deleted; physical deletion is left to the store's owner.
    """
    messages = read_table(spark, data_dir, "bus_messages")
    telemetry = read_table(spark, data_dir, "agent_events").withColumn(
        "vendor", F.lit(TELEMETRY_FEED)
    )
    store = governance.WorkingStore(spark, out)
    store.add(
        union_feeds(
            messages.withColumnRenamed("publish_time", "ingest_time"),
            telemetry.withColumnsRenamed(
                {"received_at": "ingest_time", "attributes": "record_attributes"}
            ),
        ),
        row_id=F.coalesce("message_id", F.col("record_id").cast("string")),
    )
    return store.expire(read_table(spark, data_dir, "feed_state"), as_of)


def _read_message_slices(
    spark: SparkSession, data_dir: str, cuts: Sequence[datetime]
) -> Iterator[DataFrame]:
    return split_by_arrival(read_table(spark, data_dir, "bus_messages"), cuts)
