"""Dashboard reports over normalized events.

Each function takes deduplicated events from either the message table or the flattened table.
`as_of` replaces the current time so that reruns are deterministic. Lookback windows include both
bounds. Where a report accepts `time`, pass `ingest_time` to report by ingest time instead.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake import vocabulary as V
from auditlake.analytics import conditions
from auditlake.functions.times import DAY, HOUR, MONTH, WEEK, bin_start, recent, utc
from auditlake.operators.dedupe import top_n_per_key
from auditlake.operators.geo import with_location
from auditlake.storage.folders import materialize


def volume_by_vendor(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta | None = WEEK,
    time: str = "event_time",
) -> DataFrame:
    """Count events per feed and hour, newest hour first."""
    counts = hourly_volume(recent(events, as_of, lookback, time), time)
    return counts.orderBy(F.desc("hour"), "vendor")


def hourly_volume(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Return `event_count` per `vendor` and `hour`, omitting hours with no events."""
    return events.groupBy("vendor", _hour_start(time)).agg(
        F.count("*").alias("event_count")
    )


def failed_auth(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta | None = DAY,
    limit: int = 200,
    time: str = "event_time",
) -> DataFrame:
    """Return the top authentication failure counts by feed, user, source IP and event type.

    Each group has at most one IP, so `distinct_ips` is 0 or 1. See `failing_users` for per-user
    counts.
    """
    group_cols = ["vendor", "user_email", "source_ip", "event_type"]
    return (
        failures(recent(events, as_of, lookback, time))
        .groupBy(*group_cols)
        .agg(
            F.count("*").alias("failure_count"),
            F.col("source_ip").isNotNull().cast("long").alias("distinct_ips"),
            F.min(time).alias("first_seen"),
            F.max(time).alias("last_seen"),
        )
        .orderBy(F.desc("failure_count"), *map(F.asc_nulls_last, group_cols))
        .limit(limit)
    )


def failures(events: DataFrame) -> DataFrame:
    """Return failed authentications, with `user_email` from the session, not the API key owner."""
    return events.filter(conditions.failed_auth()).withColumn(
        "user_email", F.col("login_email")
    )


def failing_users(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta | None = DAY,
    threshold: int = 5,
) -> DataFrame:
    """Return users with over `threshold` failed authentications and their distinct IP counts."""
    return (
        failures(recent(events, as_of, lookback))
        .filter(F.col("user_email").isNotNull())
        .groupBy("user_email")
        .agg(
            F.count("*").alias("failure_count"),
            F.count_distinct("source_ip").alias("distinct_ips"),
        )
        .filter(F.col("failure_count") > threshold)
    )


def failure_trend(
    events: DataFrame, as_of: datetime, lookback: timedelta | None = DAY
) -> DataFrame:
    """Count failed authentications per hour and event type."""
    grouped = failures(recent(events, as_of, lookback)).groupBy(
        _hour_start("event_time"), "event_type"
    )
    return grouped.agg(F.count("*").alias("failure_count"))


def api_key_lifecycle(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta | None = MONTH,
    time: str = "event_time",
) -> DataFrame:
    """Return API key create, update and delete events with their actors, newest first."""
    return sort_newest_first(
        recent(events, as_of, lookback, time)
        .filter(conditions.key_lifecycle())
        .select(
            "vendor",
            F.col(time).alias("event_time"),
            "event_id",
            "event_type",
            "actor_type",
            F.col("user_email").alias("actor_email"),
            F.col("user_id").alias("actor_user_id"),
            "actor_api_key_id",
            "subject_api_key_id",
            "organization_id",
        )
    )


def compliance_self_audit(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta | None = WEEK,
    time: str = "event_time",
) -> DataFrame:
    """Count audit API requests per hour, with the API keys used and the distinct IP count."""
    return (
        recent(events, as_of, lookback, time)
        .filter(conditions.api_access())
        .groupBy(_hour_start(time))
        .agg(
            F.count("*").alias("request_count"),
            F.size(F.collect_set("actor_api_key_id"))
            .cast("long")
            .alias("distinct_keys"),
            F.count_distinct("source_ip").alias("distinct_ips"),
            F.sort_array(F.collect_set("actor_api_key_id")).alias("api_key_ids"),
        )
        .orderBy(F.desc("hour"))
    )


def requests_today(events: DataFrame, as_of: datetime) -> DataFrame:
    """Return a single row counting audit API requests from midnight UTC to `as_of`."""
    as_of_utc = utc(as_of)
    since_midnight = as_of_utc - as_of_utc.replace(
        hour=0, minute=0, second=0, microsecond=0
    )
    requests = recent(events, as_of_utc, since_midnight).filter(conditions.api_access())
    return requests.agg(
        F.lit(as_of_utc.date()).alias("day"), F.count("*").alias("request_count")
    )


def actor_ip_distribution(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta | None = WEEK,
    limit: int = 100,
    time: str = "event_time",
) -> DataFrame:
    """Return the users with the most distinct source IPs, along with those IPs.

    Users are ranked on counts alone, so IP lists are collected only for the top `limit` users.
    """
    user_ips = materialize(
        summarize_user_ips(recent(events, as_of, lookback, time), time)
    )
    order_cols = [F.desc("distinct_ips"), F.desc("event_count"), "user_email"]
    top_users = (
        user_ips.groupBy("user_email")
        .agg(
            F.count("*").alias("distinct_ips"),
            F.sum("events").alias("event_count"),
            F.min("first").alias("first_seen"),
            F.max("last").alias("last_seen"),
        )
        .filter(F.col("distinct_ips") > 1)
        .orderBy(*order_cols)
        .limit(limit)
    )
    return (
        user_ips.join(top_users, "user_email")
        .groupBy(*top_users.columns)
        .agg(F.sort_array(F.collect_list("source_ip")).alias("source_ips"))
        .orderBy(*order_cols)
    )


def summarize_user_ips(events: DataFrame, time: str = "event_time") -> DataFrame:
    """Return the event count and first and last timestamps per `user_email` and `source_ip`."""
    return (
        events.filter(conditions.has_user_and_source_ip("login_email"))
        .groupBy(F.col("login_email").alias("user_email"), "source_ip")
        .agg(
            F.count("*").alias("events"),
            F.min(time).alias("first"),
            F.max(time).alias("last"),
        )
    )


def cross_vendor_cohorts(
    events: DataFrame,
    as_of: datetime,
    lookback: timedelta | None = WEEK,
    time: str = "event_time",
) -> DataFrame:
    """Classify each user, keyed by lowercased email, as active on both platforms or only one."""
    in_activity_feed, in_audit_feed = (
        F.bool_or(conditions.vendor_in(vendor)) for vendor in V.AUDIT_FEEDS
    )
    cohort = (
        F.when(in_activity_feed & in_audit_feed, "both")
        .when(in_activity_feed, f"{V.ACTIVITY_FEED}_only")
        .otherwise(f"{V.AUDIT_FEED}_only")
    )
    return (
        recent(events, as_of, lookback, time)
        .filter(conditions.vendor_in(*V.AUDIT_FEEDS) & F.col("user_email").isNotNull())
        .groupBy(F.lower("user_email").alias("user_email"))
        .agg(cohort.alias("cohort"))
        .select("cohort", "user_email")
        .orderBy("cohort", "user_email")
    )


def geo_enrich_source_ips(events: DataFrame, ip_ranges: DataFrame) -> DataFrame:
    """Count events per user and source IP, and enrich each pair with its geolocation."""
    grouped = events.filter(conditions.has_user_and_source_ip()).groupBy(
        "user_email", "source_ip"
    )
    return with_location(grouped.agg(F.count("*").alias("event_count")), ip_ranges)


def latest_events(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the latest `limit` events for each feed."""
    ranked_events = top_n_per_key(
        events, ["vendor"], [F.desc("event_time"), "event_id"], limit, "position"
    )
    return ranked_events.select(
        "vendor", F.col("position").cast("long"), "event_id", "event_time", "event_type"
    )


def sort_newest_first(events: DataFrame) -> DataFrame:
    return events.orderBy(F.desc("event_time"), "event_id")


def _hour_start(time: str) -> Column:
    return bin_start(time, HOUR).alias("hour")
