"""Reconcile events across the landing zone, ledger and archive, and repair the archive."""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.feeds import Feed, landed_units, resolve_feeds, usable
from auditlake.ingest.restore import read_archived_units
from auditlake.operators.dedupe import ARRIVAL_ORDER, EVENT_KEY, union_feeds
from auditlake.operators.joins import lookup_join
from auditlake.session import run_concurrently
from auditlake.sinks.archive import archive_events
from auditlake.storage.folders import Folder, materialize
from auditlake.storage.horizon import Horizon
from auditlake.storage.tables import distinct_values

LOST = "lost"


def reconcile_events(
    landing_path: str, ledger: DataFrame, archive_path: str, feeds: Iterable[Feed | str]
) -> DataFrame:
    """Return a materialized table with the `status` of each event in the landing zone or ledger.

    An event is `archived` if it appears in the archive files, regardless of the archive index.
    Otherwise it is `no_source` if only in the ledger, or `unrecorded` if only in the landing zone.
    The rest were forwarded but are missing from the archive: `expired` if ingested before its
    retention horizon, else `lost`. Only ids and timestamps are shuffled, and no input is modified.
    """
    spark, feeds = ledger.sparkSession, resolve_feeds(feeds)
    landed = union_feeds(
        *(usable(landed_units(spark, landing_path, feed)) for feed in feeds)
    )
    archived = union_feeds(
        *(usable(read_archived_units(spark, archive_path, feed)) for feed in feeds)
    )
    occurrences = union_feeds(
        landed.select(
            *EVENT_KEY, F.struct(*ARRIVAL_ORDER, "event_time").alias("source")
        ),
        ledger.select(*EVENT_KEY, F.lit(True).alias("recorded")),
        archived.select(*EVENT_KEY, F.lit(True).alias("archived")),
    )
    agg_exprs = (F.min(name).alias(name) for name in ("source", "recorded", "archived"))
    status = (
        F.when(F.col("archived"), "archived")
        .when(F.col("source").isNull(), "no_source")
        .when(F.col("recorded").isNull(), "unrecorded")
        .when(
            Horizon.of(Folder(spark, archive_path)).has_passed("source.ingest_time"),
            "expired",
        )
        .otherwise(LOST)
    )
    events = (
        occurrences.groupBy(*EVENT_KEY)
        .agg(*agg_exprs)
        .filter("source IS NOT NULL OR recorded")
    )
    return materialize(events.select(*EVENT_KEY, status.alias("status"), "source.*"))


def summarize_reconciliation(reconciled: DataFrame) -> DataFrame:
    groups = reconciled.groupBy("vendor", "status")
    return groups.agg(
        F.count("*").alias("event_count"), F.min("event_time").alias("earliest")
    )


def rearchive_lost_events(
    reconciled: DataFrame,
    landing_path: str,
    archive_path: str,
    feeds: Iterable[Feed | str],
) -> None:
    """Re-archive lost events under their original ingest hour, without modifying existing files."""
    spark = reconciled.sparkSession
    lost = reconciled.filter(F.col("status") == LOST)
    affected_vendors = distinct_values(lost, F.col("vendor"))

    def rearchive_feed(feed: Feed) -> None:
        valid_units = usable(landed_units(spark, landing_path, feed))
        lost_units = lookup_join(
            valid_units, lost.select(*EVENT_KEY), EVENT_KEY, "left_semi"
        )
        archive_events(lost_units, archive_path, feed.key, trust_index=False)

    feeds = (feed for feed in resolve_feeds(feeds) if feed.key in affected_vendors)
    run_concurrently(spark, *(partial(rearchive_feed, feed) for feed in feeds))
