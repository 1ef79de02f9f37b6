"""Normalize raw records by extracting the event ID, event time and requested fields."""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.feeds.builtin import resolve_feed, resolve_feeds
from auditlake.feeds.declaration import Feed
from auditlake.functions import json_fields as J
from auditlake.functions.times import utc
from auditlake.sources.tables import read_table
from auditlake.storage.file_log import InputFile


def normalize(
    records: DataFrame, feeds: Iterable[Feed | str], fields: Sequence[str] = ()
) -> DataFrame:
    """Add `event_id`, `event_time` and `fields`, and set a rejection `reason` on invalid records.

    Handles multiple feeds in a single pass, in batch or streaming mode. No rows are dropped.
    """
    feeds = resolve_feeds(feeds)
    columns = _build_fields_by_feed(feeds, ["event_id", "event_time", *fields])
    columns["reason"] = J.coalesce(J.column("reason"), J.parse_error_reason())
    rejection_reason = (
        F.when(~F.col("vendor").isin([feed.key for feed in feeds]), "unknown_feed")
        .when(F.expr("event_id IS NULL OR event_id = ''"), "missing_id")
        .when(F.col("event_time").isNull(), "bad_time")
    )
    return J.with_fields(records, "raw", columns).withColumn(
        "reason", F.coalesce("reason", rejection_reason)
    )


def with_feed_fields(
    events: DataFrame, feeds: Iterable[Feed | str], fields: Sequence[str]
) -> DataFrame:
    """Add `fields` to stored events by reparsing their `raw` payloads."""
    return J.with_fields(
        events, "raw", _build_fields_by_feed(resolve_feeds(feeds), fields)
    )


def usable(records: DataFrame) -> DataFrame:
    """Return the valid normalized records, those with no rejection `reason`."""
    return records.filter(F.col("reason").isNull())


def in_window(
    records: DataFrame, feeds: Iterable[Feed | str], start: datetime, end: datetime
) -> DataFrame:
    """Keep records of `feeds` with `event_time` in `[start, end]`, at each feed's precision."""

    def build_window_filter(feed: Feed) -> Column:
        lower_bound = (
            utc(start).replace(microsecond=0) if feed.whole_seconds else utc(start)
        )
        return (F.col("vendor") == feed.key) & F.col("event_time").between(
            lower_bound, utc(end)
        )

    return records.filter(reduce(or_, map(build_window_filter, resolve_feeds(feeds))))


def landed_units(
    spark: SparkSession,
    folder: str,
    feed: Feed | str,
    fields: Sequence[str] = (),
    files: Sequence[InputFile] | None = None,
) -> DataFrame:
    """Read and normalize a feed's landing table in `folder`, optionally limited to `files`."""
    feed = resolve_feed(feed)
    landing = feed.landing
    inputs = [read_table(spark, folder, landing.table, landing.schema, files)]
    if landing.listing:
        inputs.append(landing.listing.entries(read_table(spark, folder, "api_pages")))
    return normalize(
        landing.units(*inputs).withColumn("vendor", F.lit(feed.key)), [feed], fields
    )


def _build_fields_by_feed(
    feeds: Sequence[Feed], field_names: Sequence[str]
) -> dict[str, J.Field]:
    vendor_conditions = [
        J.sql_expr("vendor = {0}", J.constant(feed.key)) for feed in feeds
    ]
    return {
        name: J.case_when(
            zip(vendor_conditions, (feed.value_of(name) for feed in feeds), strict=True)
        )
        for name in field_names
    }
