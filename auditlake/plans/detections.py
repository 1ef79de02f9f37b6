"""Security detections over the delivered events and telemetry."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.analytics import access, agents, anomalies, conditions, content
from auditlake.functions.times import HOUR, recent
from auditlake.plans.inputs import (
    AS_OF,
    POLLER_AGENTS,
    POLLER_NETWORKS,
    read_events,
    read_records,
)
from auditlake.sources.tables import read_table
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEED, AUDIT_FEEDS, CHATS_FEED

_ACCESS_FIELDS = ("event_type", "actor_api_key_id", "source_ip")


def api_keys_created(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the API keys created on either platform in the last day."""
    fields = [
        "event_type",
        "actor_type",
        "user_email",
        "actor_api_key_id",
        "subject_api_key_id",
    ]
    events = read_events(
        spark, data_dir, AUDIT_FEEDS, fields, conditions.key_creation()
    )
    return access.api_keys_created(events, as_of)


def failed_login_bursts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, threshold: int = 5
) -> DataFrame:
    """Detect per-user failed login bursts in five-minute tumbling windows in the last six hours."""
    fields = ["event_type", "user_email"]
    events = read_events(
        spark, data_dir, AUDIT_FEEDS, fields, conditions.failed_login()
    )
    return access.failed_login_bursts(recent(events, as_of, 6 * HOUR), threshold)


def sliding_login_bursts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF, threshold: int = 5
) -> DataFrame:
    """Return one row per failed login burst in the last six hours (five-minute sliding window)."""
    fields = ["event_type", "user_email"]
    events = read_events(
        spark, data_dir, AUDIT_FEEDS, fields, conditions.failed_login()
    )
    return access.detect_failed_login_bursts(recent(events, as_of, 6 * HOUR), threshold)


def sso_allowlist_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return SSO and IP allowlist events from both platforms."""
    fields = ["event_type", "user_email", "source_ip", "organization_id"]
    events = read_events(
        spark, data_dir, AUDIT_FEEDS, fields, conditions.sso_or_allowlist()
    )
    return access.sso_allowlist_changes(events)


def compliance_setting_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return compliance setting changes and audit log exports, with actor and timestamp."""
    fields = ["event_type", "organization_id", "user_email", "user_id", "source_ip"]
    events = read_events(
        spark, data_dir, [ACTIVITY_FEED], fields, conditions.posture_change()
    )
    return access.compliance_setting_changes(events)


def admin_actions_daily(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count admin actions in the audit feed per event type and day over the last seven days."""
    events = read_events(
        spark, data_dir, [AUDIT_FEED], ["event_type"], conditions.admin_action()
    )
    return access.admin_actions_daily(events, as_of)


def events_by_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag audit events with their security topics."""
    events = read_events(spark, data_dir, AUDIT_FEEDS, ["event_type", "user_email"])
    return access.events_by_topic(events)


def ips_per_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct source IPs from which each API key accessed the audit API."""
    events = read_events(
        spark, data_dir, [ACTIVITY_FEED], _ACCESS_FIELDS, conditions.api_access()
    )
    return access.ips_per_key(events)


def new_ips_per_key(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Find API keys used this week from IPs not seen for that key in the preceding 30 days."""
    events = read_events(
        spark, data_dir, [ACTIVITY_FEED], _ACCESS_FIELDS, conditions.api_access()
    )
    return access.new_ips_per_key(events, as_of)


def unexpected_api_access(
    spark: SparkSession,
    data_dir: str,
    *,
    networks: Sequence[str] = POLLER_NETWORKS,
    user_agents: Sequence[str] = POLLER_AGENTS,
) -> DataFrame:
    """Find audit API requests from outside the allowed networks or with an unknown user agent."""
    fields = [*_ACCESS_FIELDS, "user_agent"]
    events = read_events(
        spark, data_dir, [ACTIVITY_FEED], fields, conditions.api_access()
    )
    return access.find_unexpected_api_access(events, networks, user_agents)


def rolling_auth_failures(
    spark: SparkSession, data_dir: str, *, at_least: int = 5
) -> DataFrame:
    """Detect users with repeated authentication failures in a rolling one-hour window."""
    fields = ["event_type", "login_email"]
    events = read_events(spark, data_dir, AUDIT_FEEDS, fields, conditions.failed_auth())
    return access.detect_repeated_auth_failures(events, at_least=at_least)


def rolling_distinct_ips(
    spark: SparkSession, data_dir: str, *, threshold: int = 3
) -> DataFrame:
    """Detect users with many distinct source IPs in a rolling 24-hour window."""
    return access.detect_multi_ip_users(
        _read_events_with_ip(spark, data_dir), threshold=threshold
    )


def impossible_travel(
    spark: SparkSession, data_dir: str, *, speed_kmh: float = 900.0
) -> DataFrame:
    """Detect travel between a user's geolocated events that is faster than `speed_kmh`."""
    ip_ranges = read_table(spark, data_dir, "ip_ranges")
    return access.impossible_travel(
        _read_events_with_ip(spark, data_dir), ip_ranges, speed_kmh
    )


def dlp_card_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find chat prompts that match a payment card number pattern."""
    fields = ["role", "user_email", "organization_id", "content_text"]
    events = read_events(
        spark, data_dir, [CHATS_FEED], fields, content.prompt_with_card_number()
    )
    return content.dlp_card_numbers(events)


def dlp_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find telemetry bodies that match a cloud access key or source control token pattern."""
    return content.dlp_secrets(read_records(spark, data_dir))


def chat_volume_spikes(
    spark: SparkSession, data_dir: str, *, threshold: int = 100
) -> DataFrame:
    """Detect spikes in hourly chat prompt volume per account, largest first."""
    events = read_events(
        spark, data_dir, [CHATS_FEED], ["role", "user_id"], conditions.chat_prompt()
    )
    return content.detect_chat_volume_spikes(events, threshold).orderBy(
        F.desc("message_count"), "hour"
    )


def costly_call_followups(
    spark: SparkSession, data_dir: str, *, min_cost: float = 1.0
) -> DataFrame:
    """Find admin actions that a user took within five minutes of a costly agent request."""
    records = read_records(spark, data_dir)
    actions = _read_followup_events(spark, data_dir)
    return agents.costly_call_followups(records, actions, min_cost)


def costly_call_next_event(
    spark: SparkSession, data_dir: str, *, min_cost: float = 1.0
) -> DataFrame:
    """Match each costly agent request to the next admin action."""
    records = read_records(spark, data_dir)
    actions = _read_followup_events(spark, data_dir)
    return agents.match_costly_calls_to_next_event(records, actions, min_cost)


def unusual_user_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank active user-days by how strongly they indicate account compromise."""
    fields = ["event_type", "user_email", "source_ip", "role"]
    events = read_events(spark, data_dir, [*AUDIT_FEEDS, CHATS_FEED], fields)
    return anomalies.rank_user_days(
        anomalies.build_daily_user_signals(events, read_records(spark, data_dir))
    )


def _read_events_with_ip(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["user_email", "source_ip"]
    return read_events(
        spark, data_dir, AUDIT_FEEDS, fields, conditions.has_user_and_source_ip()
    )


def _read_followup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    fields = ["event_type", "user_email"]
    return read_events(
        spark, data_dir, [ACTIVITY_FEED], fields, conditions.followup_action()
    )
