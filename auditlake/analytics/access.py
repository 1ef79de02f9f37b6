"""Identity and access detections for API keys, logins, settings and source IPs."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake import vocabulary as V
from auditlake.analytics import conditions
from auditlake.analytics.reports import failures, sort_newest_first
from auditlake.functions.network import great_circle_km, in_networks, ipv4_to_long
from auditlake.functions.times import (
    DAY,
    FIVE_MINUTES,
    HOUR,
    MONTH,
    WEEK,
    bin_start,
    count_per_bin,
    micros,
    recent,
    utc,
)
from auditlake.operators.geo import with_location
from auditlake.operators.ordered import with_previous_row
from auditlake.operators.rolling import rolling_count, rolling_distinct


def api_keys_created(
    events: DataFrame, as_of: datetime, lookback: timedelta | None = DAY
) -> DataFrame:
    """Return admin and platform API keys created within `lookback`, newest first."""
    return sort_newest_first(
        recent(events, as_of, lookback)
        .filter(conditions.event_type_in(V.AUDIT_FEEDS, V.WATCHED_KEY_CREATION_TYPES))
        .select(
            "vendor",
            "event_id",
            "event_time",
            "event_type",
            "actor_type",
            "user_email",
            "actor_api_key_id",
            F.col("subject_api_key_id").alias("api_key_id"),
        )
    )


def failed_login_bursts(
    events: DataFrame, threshold: int = 5, window_size: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Return tumbling windows where a user's failed logins exceed `threshold`. Supports streaming."""
    failed_logins = events.filter(conditions.failed_login())
    counts = count_per_bin(
        failed_logins, ["vendor", "user_email"], "failure_count", window_size
    )
    return counts.filter(F.col("failure_count") > threshold)


def detect_failed_login_bursts(
    events: DataFrame, threshold: int = 5, window_size: timedelta = FIVE_MINUTES
) -> DataFrame:
    """Return one row per burst of more than `threshold` failed logins in a rolling window.

    `first_alert` and `last_alert` are the first and last times the count exceeded the threshold,
    and `peak_failures` is its maximum. A gap between alerts longer than `window_size` ends a burst.
    """
    user_keys = ["vendor", "user_email"]
    counts = rolling_count(
        events.filter(conditions.failed_login()), user_keys, window_size
    )
    # Alerts in the same bin share a burst, so pre-aggregate high-volume users to one row per bin.
    bins = (
        counts.filter(F.col("in_window") > threshold)
        .groupBy(*user_keys, bin_start("event_time", window_size).alias("bin"))
        .agg(
            F.min("event_time").alias("first"),
            F.max("event_time").alias("last"),
            F.max("in_window").alias("peak"),
        )
    )
    user_window = Window.partitionBy(*user_keys).orderBy("bin")
    return (
        bins.withColumn(
            "after_pause",
            F.col("first") > F.lag("last").over(user_window) + window_size,
        )
        .withColumn("burst", F.count_if("after_pause").over(user_window))
        .groupBy(*user_keys, "burst")
        .agg(
            F.min("first").alias("first_alert"),
            F.max("last").alias("last_alert"),
            F.max("peak").alias("peak_failures"),
        )
        .drop("burst")
    )


def sso_allowlist_changes(events: DataFrame) -> DataFrame:
    """Return SSO and IP allowlist events, including SSO logins, newest first."""
    columns = [
        "event_id",
        "event_time",
        "event_type",
        "user_email",
        "source_ip",
        "organization_id",
    ]
    return sort_newest_first(
        events.filter(conditions.sso_or_allowlist()).select("vendor", *columns)
    )


def compliance_setting_changes(events: DataFrame) -> DataFrame:
    """Return compliance setting changes and audit log exports, newest first."""
    columns = [
        "event_time",
        "event_type",
        "organization_id",
        "user_email",
        "user_id",
        "source_ip",
    ]
    return sort_newest_first(
        events.filter(conditions.posture_change()).select("event_id", *columns)
    )


def admin_actions_daily(
    events: DataFrame, as_of: datetime, lookback: timedelta | None = WEEK
) -> DataFrame:
    """Count actions on keys, service accounts, users, roles and invites by day and event type."""
    return (
        recent(events, as_of, lookback)
        .filter(conditions.admin_action())
        .groupBy(F.to_date("event_time").alias("day"), "event_type")
        .agg(F.count("*").alias("event_count"))
    )


def events_by_topic(
    events: DataFrame, topics: Mapping[str, Sequence[str]] = V.TOPICS
) -> DataFrame:
    """Explode each audit event into one row per topic that matches its event type."""
    topic_matches = [
        F.when(reduce(or_, map(_event_type_matches, patterns)), topic)
        for topic, patterns in topics.items()
    ]
    return (
        events.filter(conditions.vendor_in(*V.AUDIT_FEEDS))
        .withColumn("topic", F.explode(F.array(*topic_matches)))
        .filter(F.col("topic").isNotNull())
        .select("vendor", "event_id", "topic", "event_time", "event_type", "user_email")
    )


def ips_per_key(events: DataFrame) -> DataFrame:
    """Count audit API requests and distinct source IPs per API key."""
    return (
        events.filter(conditions.api_access())
        .groupBy(F.col("actor_api_key_id").alias("api_key_id"))
        .agg(
            F.count_distinct("source_ip").alias("distinct_ips"),
            F.count("*").alias("request_count"),
        )
    )


def new_ips_per_key(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta = WEEK,
    history: timedelta = MONTH,
) -> DataFrame:
    """Return (API key, IP) pairs seen within `lookback` but not in the preceding `history`."""
    return (
        recent(events, as_of, lookback + history)
        .filter(conditions.api_access())
        .dropna(subset=["actor_api_key_id", "source_ip"])
        .groupBy(F.col("actor_api_key_id").alias("api_key_id"), "source_ip")
        .agg(
            F.min("event_time").alias("first_seen"), F.count("*").alias("request_count")
        )
        .filter(F.col("first_seen") >= utc(as_of) - lookback)
    )


def find_unexpected_api_access(
    events: DataFrame,
    allowed_networks: Sequence[str],
    allowed_agents: Sequence[str] | None = None,
) -> DataFrame:
    """Return audit API requests from outside the allowed CIDR networks or user agents.

    A null IP or user agent is unexpected. If `allowed_agents` is None, user agents are not checked.
    """
    is_allowed_agent = F.lit(True)
    if allowed_agents is not None:
        is_allowed_agent = F.coalesce(
            F.col("user_agent").isin(list(allowed_agents)), F.lit(False)
        )
    return (
        events.filter(conditions.api_access())
        .select(
            "event_id",
            "event_time",
            "actor_api_key_id",
            "source_ip",
            "user_agent",
            (~in_networks(ipv4_to_long("source_ip"), allowed_networks)).alias(
                "unexpected_ip"
            ),
            (~is_allowed_agent).alias("unexpected_agent"),
        )
        .filter(F.col("unexpected_ip") | F.col("unexpected_agent"))
    )


def detect_repeated_auth_failures(
    events: DataFrame, window_size: timedelta = HOUR, at_least: int = 5
) -> DataFrame:
    """Return users with `at_least` or more authentication failures in any rolling window."""
    user_failures = failures(events).filter(F.col("user_email").isNotNull())
    return _summarize_alerts_by_user(
        rolling_count(user_failures, ["user_email"], window_size),
        at_least,
        "peak_failures",
    )


def detect_multi_ip_users(
    events: DataFrame, window_size: timedelta = DAY, threshold: int = 3
) -> DataFrame:
    """Return users with more than `threshold` distinct source IPs in any rolling window."""
    user_ip_events = events.filter(conditions.has_user_and_source_ip())
    counts = rolling_distinct(user_ip_events, ["user_email"], "source_ip", window_size)
    return _summarize_alerts_by_user(counts, threshold + 1, "peak_ips")


def impossible_travel(
    events: DataFrame,
    ip_ranges: DataFrame,
    speed_kmh: float = 900.0,
    min_distance_km: float = 100.0,
) -> DataFrame:
    """Return events too far from the user's previous geolocated event to reach at `speed_kmh`."""
    columns = ["vendor", "event_id", "user_email", "event_time", "source_ip"]
    geo_columns = ["country", "latitude", "longitude"]
    geolocated = (
        with_location(
            events.filter(conditions.has_user_and_source_ip()).select(*columns),
            ip_ranges,
        )
        .dropna(subset=["latitude", "longitude"])
        .select(*columns, *geo_columns)
    )
    with_previous = with_previous_row(
        geolocated,
        ["user_email"],
        ["event_time", "vendor", "event_id"],
        ["source_ip", *geo_columns],
    )
    previous = F.col("previous")
    distance = great_circle_km(
        previous["latitude"],
        previous["longitude"],
        F.col("latitude"),
        F.col("longitude"),
    )
    elapsed_hours = (
        F.unix_micros("event_time") - F.unix_micros("previous_time")
    ) / micros(HOUR)
    return with_previous.select(
        *columns,
        "country",
        previous["event_time"].alias("previous_time"),
        previous["source_ip"].alias("previous_ip"),
        previous["country"].alias("previous_country"),
        distance.alias("distance_km"),
    ).filter(
        F.col("distance_km")
        > F.greatest(F.lit(min_distance_km), elapsed_hours * speed_kmh)
    )


def _event_type_matches(pattern: str) -> Column:
    event_type = F.col("event_type")
    return (
        event_type.startswith(pattern[:-1])
        if pattern.endswith("*")
        else event_type == pattern
    )


def _summarize_alerts_by_user(
    counts: DataFrame, at_least: int, peak_column: str
) -> DataFrame:
    return (
        counts.filter(F.col("in_window") >= at_least)
        .groupBy("user_email")
        .agg(
            F.min("event_time").alias("first_alert"),
            F.max("event_time").alias("last_alert"),
            F.max("in_window").alias(peak_column),
        )
    )
