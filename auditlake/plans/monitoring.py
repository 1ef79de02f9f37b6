"""Health checks and alarms for the pollers and the event pipeline."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from auditlake.analytics import conditions, health
from auditlake.feeds import usable
from auditlake.operators.dedupe import first_copies
from auditlake.plans.inputs import (
    AS_OF,
    HISTORY_START,
    LANDING_END,
    LANDING_START,
    POLLER_KEY,
    read_audit_units,
    read_events,
)
from auditlake.sources.messages import message_copies
from auditlake.sources.tables import read_table
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED, POLLED_FEEDS


def api_heartbeat(
    spark: SparkSession, data_dir: str, *, own_key: str = POLLER_KEY
) -> DataFrame:
    """Count audit API requests per five-minute window, in total and for the poller's own key."""
    fields = ["event_type", "actor_api_key_id"]
    events = read_events(
        spark, data_dir, [ACTIVITY_FEED], fields, conditions.api_access()
    )
    return health.api_heartbeat(events, own_key)


def login_silence(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = HISTORY_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Find hours with no successful logins in the audit feed."""
    return health.login_silence(
        read_events(spark, data_dir, [AUDIT_FEED], ["event_type"]), start, end
    )


def login_rate_drop(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = HISTORY_START,
    end: datetime = AS_OF,
) -> DataFrame:
    """Find hours that complete a sustained drop in successful logins, a sign of data loss."""
    return health.login_rate_drop(
        read_events(spark, data_dir, [AUDIT_FEED], ["event_type"]), start, end
    )


def feed_silence(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find gaps of more than six hours in each feed, including any ongoing gap."""
    return health.feed_silence(read_events(spark, data_dir, POLLED_FEEDS), as_of)


def poller_silence(
    spark: SparkSession,
    data_dir: str,
    *,
    own_key: str = POLLER_KEY,
    as_of: datetime = AS_OF,
    minutes: int = 60,
) -> DataFrame:
    """Find long gaps between the poller's own API requests, as recorded by the platform."""
    fields = ["event_type", "actor_api_key_id"]
    events = read_events(
        spark, data_dir, [ACTIVITY_FEED], fields, conditions.api_access()
    )
    return health.find_key_activity_gaps(
        events, own_key, as_of, timedelta(minutes=minutes)
    )


def poll_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hourly load and overrun counts per poller as an early warning of a backlog."""
    return health.poll_load(read_table(spark, data_dir, "poll_runs"))


def error_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each poller's five-minute windows that contain a failed run."""
    return health.error_alarm(read_table(spark, data_dir, "poll_runs"))


def stale_feed_alarm(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = LANDING_START,
    end: datetime = LANDING_END,
) -> DataFrame:
    """Find each poller's five-minute windows with no successful run in the trailing 30 minutes."""
    return health.detect_stale_feeds(
        read_table(spark, data_dir, "poll_runs"), start, end
    )


def dead_letter_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each poller's five-minute windows with a non-empty dead-letter queue."""
    return health.dead_letter_alarm(read_table(spark, data_dir, "queue_depths"))


def late_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed audit events that arrived too late for the overlap window and need a backfill."""
    return health.find_late_events(
        first_copies(usable(read_audit_units(spark, data_dir)))
    )


def duplicate_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find events delivered more than once: redelivered by the bus, resent or modified."""
    messages = read_table(spark, data_dir, "bus_messages")
    return health.duplicate_deliveries(message_copies(messages, POLLED_FEEDS, ["raw"]))


def approx_delivery_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of event-to-arrival lag per feed and day."""
    return health.compute_delivery_lag(read_events(spark, data_dir, POLLED_FEEDS))
