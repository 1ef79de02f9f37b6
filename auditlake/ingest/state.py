"""Manage feed state: bootstrap it from existing tables, reset it, and prune the ledger."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.feeds import FEEDS, Feed, resolve_feed
from auditlake.functions.times import DAY, HOUR, from_micros, micros
from auditlake.operators.dedupe import ARRIVAL_ORDER, EVENT_KEY
from auditlake.operators.joins import lookup_join
from auditlake.operators.ordered import with_position
from auditlake.session import run_concurrently
from auditlake.sinks.governance import DEFAULT_RETENTION_DAYS
from auditlake.storage.event_store import EventStore, Run

# How far before the watermark a tick starts, to catch events that arrive out of order.
OVERLAP = timedelta(seconds=300)
DEFAULT_LOOKBACK = HOUR
MAX_LEDGER_IDS = 10_000


@dataclass(frozen=True)
class FeedSettings:
    watermark: datetime | None = None
    lookback: timedelta = DEFAULT_LOOKBACK
    retention_days: int = DEFAULT_RETENTION_DAYS


def get_feed_settings(
    feed_state: DataFrame, vendors: Iterable[str]
) -> dict[str, FeedSettings]:
    """Return each vendor's settings from `feed_state`, or the defaults if it has no row."""
    defaults = dict.fromkeys(vendors, FeedSettings())
    vendor_state = feed_state.filter(F.col("vendor").isin(*defaults)).select(
        "vendor", F.unix_micros("watermark"), "lookback_minutes", "retention_days"
    )
    return defaults | {
        vendor: FeedSettings(from_micros(watermark), timedelta(minutes=minutes), days)
        for vendor, watermark, minutes, days in vendor_state.collect()
    }


def bootstrap_state(
    store: EventStore, settings: dict[str, FeedSettings], ledger: DataFrame
) -> None:
    """Initialize feeds with no previous runs from an external watermark and ledger."""

    def bootstrap_feed(vendor: str) -> None:
        if store.state(vendor).run < 0:
            vendor_ledger = ledger.filter(F.col("vendor") == vendor)
            store.replace_state(
                vendor, "import", settings[vendor].watermark, vendor_ledger
            )

    run_concurrently(
        store.spark, *(partial(bootstrap_feed, vendor) for vendor in settings)
    )


def reset_feed(store: EventStore, feed: Feed | str) -> Run:
    """Clear a feed's watermark and ledger so its next tick is a first run. Events are retained."""
    return store.replace_state(resolve_feed(feed).key, "reset", None, None)


def prune_ledger(
    ledger: DataFrame,
    feed_state: DataFrame,
    feeds: Iterable[Feed] = FEEDS.values(),
    overlap: timedelta = OVERLAP,
) -> DataFrame:
    """Return one row per id still needed for deduplication, with its latest `event_time`.

    Ids are retained for the overlap window if the feed is fetched by event time, or for the
    retention period if it can resend old events. Feeds without a watermark retain all ids.
    """
    windowed_vendors = [feed.key for feed in feeds if not feed.resends_history]
    days = F.col("retention_days")
    age = F.unix_micros("watermark") - F.unix_micros("event_time")
    within_retention = (days <= 0) | (age <= days.cast("decimal(10,0)") * micros(DAY))
    should_retain = F.when(
        F.col("vendor").isin(windowed_vendors), age <= micros(overlap)
    ).otherwise(within_retention)
    return (
        lookup_join(
            ledger, feed_state.select("vendor", "watermark", days), ["vendor"], "left"
        )
        .filter(F.col("watermark").isNull() | should_retain)
        .groupBy(*EVENT_KEY)
        .agg(F.max("event_time").alias("event_time"))
    )


def flag_ids_within_cap(ledger: DataFrame, max_ids: int = MAX_LEDGER_IDS) -> DataFrame:
    """Add a `within_cap` flag that is true for each feed's `max_ids` most recent ids."""
    with_age = ledger.withColumn("_age", -F.unix_micros("event_time"))
    ranked = with_position(with_age, ["vendor"], ["_age", "event_id"])
    return ranked.select(
        *ledger.columns, (F.col("position") <= max_ids).alias("within_cap")
    )


def prune_store(
    store: EventStore, feed: Feed | str, retention_days: int = DEFAULT_RETENTION_DAYS
) -> Run:
    """Prune a feed's ledger in the store, leaving the watermark unchanged."""
    feed = resolve_feed(feed)
    watermark = store.state(feed.key).watermark
    ledger = store.ledger(feed.key)
    feed_state = store.spark.range(1).select(
        F.lit(feed.key).alias("vendor"),
        F.lit(watermark).cast("timestamp").alias("watermark"),
        F.lit(retention_days).alias("retention_days"),
    )
    retained = ledger.join(
        prune_ledger(ledger, feed_state, [feed]), list(EVENT_KEY), "left_semi"
    )
    return store.replace_state(
        feed.key,
        "prune",
        watermark,
        retained.select("event_id", "event_time", *ARRIVAL_ORDER),
    )
