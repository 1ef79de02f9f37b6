"""Pipeline health checks: heartbeats, feed gaps, alarms, late events and duplicate deliveries."""

import math
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake import vocabulary as V
from auditlake.analytics import conditions
from auditlake.functions.times import (
    FIVE_MINUTES,
    HOUR,
    MICROSECOND,
    bin_start,
    count_per_bin,
    generate_hour_range,
    micros,
    recent,
    utc,
)
from auditlake.operators.dedupe import EVENT_KEY
from auditlake.operators.joins import lookup_join

POLLER_KEY_COLUMNS = ("deployment", "vendor")


def api_heartbeat(events: DataFrame, poller_key_id: str) -> DataFrame:
    """Count audit API requests per five-minute bin, in total and for the poller's API key."""
    return (
        events.filter(conditions.api_access())
        .groupBy(bin_start("event_time", FIVE_MINUTES).alias("bin_start"))
        .agg(
            F.count("*").alias("request_count"),
            F.count_if(F.col("actor_api_key_id") == poller_key_id).alias(
                "own_key_count"
            ),
        )
    )


def heartbeat_per_key(events: DataFrame) -> DataFrame:
    """Count audit API requests per five-minute bin and API key. Supports streaming."""
    api_requests = events.filter(conditions.api_access())
    counts = count_per_bin(
        api_requests, ["actor_api_key_id"], "request_count", FIVE_MINUTES
    )
    return counts.withColumnRenamed("actor_api_key_id", "api_key_id")


def hourly_logins(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return the audit feed's `login_count` and `other_events` for every hour in `[start, end)`."""
    login_count = F.count_if(conditions.successful_login())
    counts = (
        recent(events, end + HOUR, end - start + HOUR)
        .filter(conditions.vendor_in(V.AUDIT_FEED))
        .groupBy(bin_start("event_time", HOUR).alias("hour"))
        .agg(
            login_count.alias("login_count"),
            (F.count("*") - login_count).alias("other_events"),
        )
    )
    return (
        generate_hour_range(events.sparkSession, start, end)
        .join(counts, "hour", "left")
        .fillna(0)
    )


def login_silence(events: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return hours with no successful login. `other_events` is 0 if the feed had no events."""
    return (
        hourly_logins(events, start, end)
        .filter(F.col("login_count") == 0)
        .drop("login_count")
    )


def login_rate_drop(
    events: DataFrame,
    start: datetime,
    end: datetime,
    ratio: float = 0.5,
    baseline_hours: int = 24,
    sustained_hours: int = 3,
) -> DataFrame:
    """Return hours when logins have been below `ratio` of the trailing mean for `sustained_hours`."""
    hourly_df = hourly_logins(events, start, end).drop("other_events")
    hourly_df = _with_preceding_sum(
        hourly_df, F.col("login_count"), baseline_hours, "logins_before"
    )
    hourly_df = hourly_df.select(
        "hour",
        "login_count",
        (F.col("logins_before") / baseline_hours).alias("baseline"),
    )
    below_threshold = hourly_df.filter(F.col("login_count") < F.col("baseline") * ratio)
    return _with_preceding_sum(
        below_threshold, F.lit(1), sustained_hours - 1, "low_before"
    ).drop("low_before")


def feed_silence(
    events: DataFrame, as_of: datetime, gap_threshold: timedelta = 6 * HOUR
) -> DataFrame:
    """Find feed gaps longer than `gap_threshold`. A trailing gap ends at `as_of` (`still_open`)."""
    # A qualifying gap cannot fit inside one bin, so the window only needs one row per bin.
    bins = (
        recent(events, as_of, None)
        .groupBy("vendor", bin_start("event_time", gap_threshold))
        .agg(F.min("event_time").alias("first"), F.max("event_time").alias("gap_start"))
    )
    next_event_time = F.lead("first").over(
        Window.partitionBy("vendor").orderBy("first")
    )
    return bins.select(
        "vendor",
        "gap_start",
        F.coalesce(next_event_time, F.lit(utc(as_of))).alias("gap_end"),
        next_event_time.isNull().alias("still_open"),
    ).filter(F.col("gap_end") > F.col("gap_start") + gap_threshold)


def find_key_activity_gaps(
    events: DataFrame, api_key_id: str, as_of: datetime, gap_threshold: timedelta = HOUR
) -> DataFrame:
    """Find gaps between one key's audit API requests. For a poller's key, these are downtime."""
    api_requests = events.filter(
        conditions.api_access() & (F.col("actor_api_key_id") == api_key_id)
    )
    return feed_silence(api_requests, as_of, gap_threshold).drop("vendor")


def poll_load(runs: DataFrame, interval: timedelta = FIVE_MINUTES) -> DataFrame:
    """Compute each poller's hourly utilization and count runs longer than `interval`.

    Runs of a feed never overlap, so a `busy_share` near 1 means that a backlog is building up.
    """
    duration = F.col("duration_ms")
    return (
        runs.select(
            "run_id",
            *POLLER_KEY_COLUMNS,
            bin_start("started_at", HOUR).alias("hour"),
            duration,
        )
        .distinct()
        .groupBy(*POLLER_KEY_COLUMNS, "hour")
        .agg(
            F.count("*").alias("runs"),
            F.count_if(duration > micros(interval) / 1000).alias("overruns"),
            F.max(duration).alias("longest_ms"),
            (F.sum(duration) / (micros(HOUR) / 1000)).alias("busy_share"),
        )
    )


def error_alarm(runs: DataFrame) -> DataFrame:
    """Return five-minute periods with a failed poller run. A null status is not a failure."""
    return (
        runs.select(
            "run_id", *POLLER_KEY_COLUMNS, _period_start("started_at"), "status"
        )
        .distinct()
        .groupBy(*POLLER_KEY_COLUMNS, "period_start")
        .agg(
            F.count_if(F.col("status") != "success").alias("failed_runs"),
            F.count("*").alias("total_runs"),
        )
        .filter(F.col("failed_runs") > 0)
    )


def dead_letter_alarm(queue_depths: DataFrame) -> DataFrame:
    """Return five-minute periods in which a poller's dead-letter queue was not empty."""
    max_depths = queue_depths.groupBy(
        *POLLER_KEY_COLUMNS, _period_start("sampled_at")
    ).agg(F.max("depth").alias("max_depth"))
    return max_depths.filter(F.col("max_depth") > 0)


def detect_stale_feeds(
    runs: DataFrame,
    start: datetime,
    end: datetime,
    stale_after: timedelta = 6 * FIVE_MINUTES,
) -> DataFrame:
    """Return five-minute periods in `[start, end)` with no successful run in the last `stale_after`.

    Having no runs at all counts as stale. Only the periods inside long gaps are generated.
    """
    stale_after = math.ceil(stale_after / FIVE_MINUTES) * FIVE_MINUTES
    period_before_start = bin_start(F.lit(utc(start) - MICROSECOND), FIVE_MINUTES)
    last_period = bin_start(F.lit(utc(end) - MICROSECOND), FIVE_MINUTES)
    is_success = (F.col("status") == "success") & (F.col("started_at") < utc(end))
    success_time = F.when(is_success, F.col("started_at"))

    # A gap starts after each period with a success. Every poller also gets one just before `start`.
    gap_starts = F.array(
        period_before_start,
        F.greatest(period_before_start, bin_start(success_time, FIVE_MINUTES)),
    )
    success_before_gap = F.when(
        F.col("success") < F.col("opened") + FIVE_MINUTES, F.col("success")
    )
    gaps = (
        runs.select(
            *POLLER_KEY_COLUMNS,
            success_time.alias("success"),
            F.explode(gap_starts).alias("opened"),
        )
        .groupBy(*POLLER_KEY_COLUMNS, "opened")
        .agg(F.max(success_before_gap).alias("last_success"))
    )
    gap_end = F.lead("opened").over(
        Window.partitionBy(*POLLER_KEY_COLUMNS).orderBy("opened")
    )
    first_alarm = F.col("opened") + stale_after
    periods = F.sequence(first_alarm, F.col("last_alarm"), F.lit(FIVE_MINUTES))
    return (
        gaps.withColumn("last_alarm", F.coalesce(gap_end - FIVE_MINUTES, last_period))
        .filter(first_alarm <= F.col("last_alarm"))
        .select(
            *POLLER_KEY_COLUMNS,
            F.explode(periods).alias("period_start"),
            "last_success",
        )
    )


def find_late_events(events: DataFrame, overlap: timedelta = FIVE_MINUTES) -> DataFrame:
    """Return events that first arrived more than `overlap` behind their feed's watermark.

    The watermark of a five-minute poll is the latest event time fetched by any earlier poll,
    ignoring event times later than their ingest time. A regular poll would miss the returned events.
    """
    binned_events = events.select(
        *EVENT_KEY,
        "event_time",
        F.col("ingest_time").alias("fetched_at"),
        bin_start("ingest_time", FIVE_MINUTES).alias("tick"),
    )
    valid_event_time = F.when(
        F.col("event_time") <= F.col("fetched_at"), F.col("event_time")
    )
    # This window runs over one row per feed and poll, regardless of event volume.
    feed_window = Window.partitionBy("vendor").orderBy("tick")
    preceding_window = feed_window.rowsBetween(Window.unboundedPreceding, -1)
    watermarks = (
        binned_events.groupBy("vendor", "tick")
        .agg(F.max(valid_event_time).alias("newest"))
        .select(
            "vendor", "tick", F.max("newest").over(preceding_window).alias("watermark")
        )
    )
    with_watermarks = lookup_join(binned_events, watermarks, ["vendor", "tick"])
    return with_watermarks.filter(
        F.col("event_time") < F.col("watermark") - overlap
    ).drop("tick")


def duplicate_deliveries(messages: DataFrame) -> DataFrame:
    """Return events duplicated in the message table, with counts that indicate the cause.

    More rows than messages means the bus redelivered a message. Multiple messages mean the event
    was republished, and multiple payload versions mean it changed between deliveries.
    """
    return (
        messages.groupBy(
            *EVENT_KEY, "sequence", F.unhex(F.sha2("raw", 256)).alias("version")
        )
        .agg(F.count("*").alias("rows"), F.min("ingest_time").alias("published"))
        .groupBy(*EVENT_KEY)
        .agg(
            F.sum("rows").alias("row_count"),
            F.count("*").alias("message_count"),
            F.count_distinct("version").alias("payload_versions"),
            F.min("published").alias("first_published"),
            F.max("published").alias("last_published"),
        )
        .filter(F.col("row_count") > 1)
    )


def compute_delivery_lag(events: DataFrame, relative_error: float = 0.001) -> DataFrame:
    """Compute approximate percentiles of ingestion lag in seconds, per feed and ingest date."""
    lag_seconds = (F.unix_micros("ingest_time") - F.unix_micros("event_time")) / 1e6
    percentiles = (50, 95, 99)
    quantiles = F.percentile_approx(
        lag_seconds, [p / 100 for p in percentiles], math.ceil(1 / relative_error)
    )
    return events.groupBy("vendor", F.to_date("ingest_time").alias("day")).agg(
        F.count("*").alias("event_count"),
        *(
            quantiles[index].alias(f"p{percentile}_lag")
            for index, percentile in enumerate(percentiles)
        ),
        F.max(lag_seconds).alias("max_lag"),
    )


def _period_start(time_column: str) -> Column:
    return bin_start(time_column, FIVE_MINUTES).alias("period_start")


def _with_preceding_sum(
    hourly_df: DataFrame, value: Column, window_hours: int, output_column: str
) -> DataFrame:
    """Sum `value` over the preceding `window_hours`, dropping rows with an incomplete window."""
    other_columns = [column for column in hourly_df.columns if column != "hour"]
    is_current_hour = F.col("_ahead") == 0
    return (
        hourly_df.withColumn(
            "_ahead", F.explode(F.sequence(F.lit(0), F.lit(window_hours)))
        )
        .groupBy((F.col("hour") + F.col("_ahead") * F.lit(HOUR)).alias("hour"))
        .agg(
            *(
                F.max(F.when(is_current_hour, F.col(column))).alias(column)
                for column in other_columns
            ),
            F.sum(F.when(~is_current_hour, value)).alias(output_column),
            F.count("*").alias("_hours"),
        )
        .filter(F.col("_hours") == window_hours + 1)
        .drop("_hours")
    )
