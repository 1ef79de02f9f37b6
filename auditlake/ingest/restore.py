"""Rebuild an event store, including its ledgers and watermarks, using only the raw archive."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.feeds import Feed, normalize, resolve_feeds, usable
from auditlake.functions import json_fields as J
from auditlake.functions.json_text import value_of
from auditlake.functions.times import HOUR
from auditlake.operators.dedupe import (
    EVENT_KEY,
    drop_seen,
    first_row_per_key,
    union_feeds,
)
from auditlake.operators.places import (
    ROW_POSITION_COLUMNS,
    filter_by_positions,
    with_row_positions,
)
from auditlake.session import run_concurrently
from auditlake.sinks.quarantine import quarantine
from auditlake.sources import log_files
from auditlake.sources.archive import archive_hour, read_archive_lines
from auditlake.storage.event_store import EventStore
from auditlake.storage.folders import COMPRESSION_OPTIONS, materialize, temporary
from auditlake.vocabulary import LOGS_FEED


def restore_feeds(
    store: EventStore, archive: str, feeds: Iterable[Feed | str]
) -> DataFrame:
    """Commit archived events missing from `store`, and return each archived event's `copies` count.

    A line's ingest time is its archive partition hour. Deduplication keeps the first row by ingest
    time, event time and raw text. Only events dated before the end of their partition hour advance
    the watermark, so ticks can resume from it. Invalid lines are quarantined. The archive is not
    modified.
    """
    tasks = (
        partial(_restore_feed, store, archive, feed) for feed in resolve_feeds(feeds)
    )
    return union_feeds(*run_concurrently(store.spark, *tasks))


def read_archived_units(spark: SparkSession, archive: str, feed: Feed) -> DataFrame:
    """Read and normalize a feed's archived lines, with the ids they were forwarded under."""
    units = _lines_to_units(read_archive_lines(spark, archive, [feed.key]))
    return normalize(
        _with_synthetic_ids(units) if feed.key == LOGS_FEED else units, [feed]
    )


def _restore_feed(store: EventStore, archive: str, feed: Feed) -> DataFrame:
    """Restore one feed. Only duplicated events are ranked, since ranking needs their raw text."""
    with (
        store.running(feed.key, "restore") as run,
        temporary(
            read_archived_units(store.spark, archive, feed), COMPRESSION_OPTIONS
        ) as units,
    ):
        quarantine(units, store.quarantine_path(feed.key))
        valid_units = with_row_positions(usable(units))
        position_aggs = (F.min(name).alias(name) for name in ROW_POSITION_COLUMNS)
        counts = materialize(
            valid_units.groupBy(*EVENT_KEY).agg(
                F.count("*").alias("copies"), *position_aggs
            )
        )
        non_duplicates = counts.filter("copies = 1").drop("copies")
        duplicates = filter_by_positions(valid_units, non_duplicates, "left_anti")
        deduplicated = first_row_per_key(
            duplicates, EVENT_KEY, ["ingest_time", "event_time", "raw"]
        )
        unseen = drop_seen(
            non_duplicates.union(deduplicated.select(*non_duplicates.columns)),
            store.ledger(feed.key),
        )
        watermark_col = F.when(
            F.col("event_time") < F.col("ingest_time") + HOUR, F.col("event_time")
        )
        store.commit(
            run,
            filter_by_positions(valid_units, unseen).drop(*ROW_POSITION_COLUMNS),
            valid_units,
            watermark_col,
        )
        return counts.drop(*ROW_POSITION_COLUMNS)


def _lines_to_units(lines: DataFrame) -> DataFrame:
    """Convert non-blank lines to units, identified by MD5 hash since they have no source offset."""
    return lines.filter(F.col("line").rlike(r"\S")).select(
        "vendor",
        F.col("line").alias("raw"),
        archive_hour().alias("ingest_time"),
        F.md5("line").alias("sequence"),
        F.lit("archived_line").alias("source"),
        F.md5("line").alias("source_id"),
        F.lit(0).cast("long").alias("position"),
        F.lit(None).cast("string").alias("reason"),
    )


def _with_synthetic_ids(units: DataFrame) -> DataFrame:
    """Recompute the original synthetic id for wrapped log records that have no id of their own."""
    needs_id = J.sql_expr(
        "{0} AND NOT {1}", J.is_object("record"), log_files.has_id("record")
    )
    parsed = J.with_fields(
        units, "raw", {"file_id": J.text("file_id"), "is_anonymous": needs_id}
    )
    # Spark cannot evaluate lambdas in a Python UDF's argument; `explode` prevents inlining them.
    record = F.explode(
        F.array(F.when(F.col("is_anonymous"), value_of("raw", "record")))
    )
    fallback_id = log_files.synthetic_id(F.col("record")).alias("fallback_id")
    return parsed.withColumn("record", record).select(*units.columns, fallback_id)
