"""Reports for the volume, identity and threat dashboards."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.analytics import active_users, conditions, forecast, reports
from auditlake.functions.times import WEEK, utc
from auditlake.plans.inputs import AS_OF, HISTORY_START, read_events
from auditlake.sources.messages import message_copies
from auditlake.sources.tables import read_table
from auditlake.storage.folders import Folder, materialize, new_temp_path
from auditlake.vocabulary import ACTIVITY_FEED, AUDIT_FEEDS, POLLED_FEEDS

FAILURE_FIELDS = ("event_type", "login_email", "source_ip")


def volume_by_vendor(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count events per feed and hour over the last seven days."""
    return reports.volume_by_vendor(read_events(spark, data_dir, POLLED_FEEDS), as_of)


def volume_by_arrival(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count messages per feed and arrival hour over the last seven days to show collector load.

    Counts include redeliveries and invalid messages. Payloads are not read.
    """
    messages = read_table(spark, data_dir, "bus_messages")
    volume = reports.volume_by_vendor(messages, as_of, time="publish_time")
    return volume.withColumnRenamed("event_count", "message_count")


def failed_auth(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the 200 largest groups of authentication failures in the last day."""
    events = read_events(
        spark, data_dir, AUDIT_FEEDS, FAILURE_FIELDS, conditions.failed_auth()
    )
    return reports.failed_auth(events, as_of)


def failing_users(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return users with more than five authentication failures in the last day."""
    events = read_events(
        spark, data_dir, AUDIT_FEEDS, FAILURE_FIELDS, conditions.failed_auth()
    )
    return reports.failing_users(events, as_of)


def failure_trend(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count authentication failures per hour and event type in the last day."""
    fields = ["event_type", "login_email"]
    events = read_events(spark, data_dir, AUDIT_FEEDS, fields, conditions.failed_auth())
    return reports.failure_trend(events, as_of)


def api_key_lifecycle(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report API key creations, updates and deletions in the last 30 days, with their actors."""
    actor_fields = ["actor_type", "user_email", "user_id", "actor_api_key_id"]
    fields = ["event_type", *actor_fields, "subject_api_key_id", "organization_id"]
    events = read_events(
        spark, data_dir, AUDIT_FEEDS, fields, conditions.key_lifecycle()
    )
    return reports.api_key_lifecycle(events, as_of)


def compliance_self_audit(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Report audit API access per caller and hour over the last seven days."""
    fields = ["event_type", "actor_api_key_id", "source_ip"]
    events = read_events(
        spark, data_dir, [ACTIVITY_FEED], fields, conditions.api_access()
    )
    return reports.compliance_self_audit(events, as_of)


def requests_today(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Count audit API requests since midnight."""
    events = read_events(
        spark, data_dir, [ACTIVITY_FEED], ["event_type"], conditions.api_access()
    )
    return reports.requests_today(events, as_of)


def actor_ip_distribution(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Return the top 100 users by distinct source IP count over the last seven days."""
    events = read_events(spark, data_dir, AUDIT_FEEDS, ["login_email", "source_ip"])
    return reports.actor_ip_distribution(events, as_of)


def cross_vendor_cohorts(
    spark: SparkSession, data_dir: str, *, as_of: datetime = AS_OF
) -> DataFrame:
    """Segment users by whether they used one or both platforms in the last seven days."""
    events = read_events(spark, data_dir, AUDIT_FEEDS, ["user_email"])
    return reports.cross_vendor_cohorts(events, as_of)


def geo_enrich_source_ips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each user's source IPs with geolocation data for display on a map."""
    events = read_events(spark, data_dir, AUDIT_FEEDS, ["user_email", "source_ip"])
    return reports.geo_enrich_source_ips(
        events, read_table(spark, data_dir, "ip_ranges")
    )


def latest_events(spark: SparkSession, data_dir: str, *, limit: int = 10) -> DataFrame:
    """Return the latest events for each feed to verify that data is arriving."""
    return reports.latest_events(
        read_events(spark, data_dir, POLLED_FEEDS, ["event_type"]), limit
    )


def approx_active_users(
    spark: SparkSession,
    data_dir: str,
    *,
    since: datetime | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write a user sketch per feed and day, then estimate daily and weekly active users.

    Reruns append to the sketches in `out`, so they only need to read messages published `since`
    the previous run. Overlapping input does not double-count users.
    """
    path = f"{out or new_temp_path(spark, 'active-users')}/sketches"
    copies = message_copies(
        read_table(spark, data_dir, "bus_messages"), POLLED_FEEDS, ["user_id"]
    )
    copies = copies.filter(F.col("ingest_time") >= utc(since)) if since else copies
    active_users.build_daily_sketches(copies).write.mode("append").parquet(path)
    return active_users.active_users(spark.read.parquet(path))


def volume_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = HISTORY_START,
    trained_until: datetime = AS_OF - WEEK,
    out: str | None = None,
) -> DataFrame:
    """Fit and save an hourly volume model per feed, and return a one-week forecast with actuals.

    If `out` already contains a model for the same training period, it is reused.
    """
    out = out or new_temp_path(spark, "forecast")
    cutoff = utc(trained_until)
    events = read_events(spark, data_dir, POLLED_FEEDS)
    series = materialize(
        forecast.build_hourly_series(events, POLLED_FEEDS, utc(start), cutoff + WEEK)
    )
    models_dir = Folder(spark, f"{out}/models")
    period = f"{utc(start):%Y%m%dT%H%M}-{cutoff:%Y%m%dT%H%M}"
    if not (models_dir / period).exists():
        with models_dir.publishing(period) as staging_dir:
            model = forecast.fit(series.filter(F.col("hour") < cutoff))
            model.write.mode("append").parquet(staging_dir.path)
    model = spark.read.parquet((models_dir / period).path)
    return forecast.predict(model, series.filter(F.col("hour") >= cutoff))
