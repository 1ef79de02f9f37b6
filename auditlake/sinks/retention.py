"""Enforce retention on every persistent store that contains payloads.

Expiry starts as a logical delete: once it is applied, none of the library's readers return an
expired payload. Files with both expired and unexpired rows are rewritten. The library never deletes
caller-supplied paths, so expiry returns the obsolete paths for the store owner or a bucket
lifecycle job to delete.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.times import HOUR, utc
from auditlake.operators.dedupe import union_feeds
from auditlake.session import run_concurrently
from auditlake.sinks.dead_letters import MAX_DEAD_LETTER_AGE
from auditlake.sinks.governance import DEFAULT_RETENTION_DAYS, with_expiry
from auditlake.sources.archive import list_expired_folders, read_archive_hours
from auditlake.storage.event_store import EventStore
from auditlake.storage.event_table import open_table, find_tables
from auditlake.storage.folders import Folder
from auditlake.storage.horizon import Horizon, later
from auditlake.storage.tables import BatchTable


def compute_retention_horizon(policy: DataFrame, as_of: datetime) -> Horizon:
    """Compute each feed's cutoff from `retention_days` in `policy`, which has one row per feed.

    Feeds missing from `policy` are retained for a year, and a period of 0 or less disables expiry.
    """
    as_of = utc(as_of)

    def compute_cutoff(days: int) -> datetime | None:
        return as_of - timedelta(days) if 0 < days < as_of.toordinal() - 1 else None

    retention_periods = policy.select("vendor", "retention_days").collect()
    return Horizon(
        {vendor: compute_cutoff(days) for vendor, days in retention_periods},
        compute_cutoff(DEFAULT_RETENTION_DAYS),
    )


@dataclass(frozen=True)
class PersistentStores:
    """Paths of the persistent stores; omit any that are unused. Every call reopens the stores.

    `events` is an event store or a sink's state, including its quarantines and pending content.
    `standard` is the output folder for flattened messages, and `dead_letters` is a delivery folder.
    `tables` lists additional quarantine or streaming tables. `archive`, `messages` and `events`
    expire by ingest date; the others expire row by row.
    """

    spark: SparkSession
    archive: str | None = None
    messages: str | None = None
    events: str | None = None
    standard: str | None = None
    dead_letters: str | None = None
    tables: Sequence[str] = ()

    def __post_init__(self):
        if not any(value for name, value in vars(self).items() if name != "spark"):
            raise ValueError("name at least one store")

    def days(self, before: datetime | None = None) -> DataFrame:
        """Count `rows` per `store`, `vendor` and `ingest_date`, optionally before a given midnight.

        Expired archive and message table partitions are counted until their folders are deleted.
        """
        ingest_cols = "vendor", F.to_date("ingest_time")
        store_dfs = [
            (_name_of(table), table.read().select(*ingest_cols))
            for table in self._tables()
        ]
        if self.archive:
            lines = read_archive_hours(
                self.spark, self.archive, end=before and before - HOUR
            )
            store_dfs.append(
                ("archive", lines.select("vendor", F.to_date("archive_hour")))
            )
        if self.messages:
            reader = self.spark.read.schema(
                "message_id string, vendor string, publish_date date"
            )
            store_dfs.append(
                ("messages", reader.parquet(self.messages).drop("message_id"))
            )
        if self.events:
            forwarded_events = EventStore(self.spark, self.events).forwarded()
            store_dfs.append(("events", forwarded_events.select(*ingest_cols)))
        group_cols = ("store", "vendor", "ingest_date")
        combined_df = union_feeds(
            *(df.select(F.lit(name), "*").toDF(*group_cols) for name, df in store_dfs)
        )
        combined_df = (
            combined_df.filter(F.col("ingest_date") < before.date())
            if before
            else combined_df
        )
        return combined_df.groupBy(*group_cols).agg(F.count("*").alias("rows"))

    def expired_days(self, policy: DataFrame, as_of: datetime) -> DataFrame:
        """Return the `days` that are past their feed's retention, without modifying any store."""
        horizon = compute_retention_horizon(policy, as_of).in_whole_days()
        latest_cutoff = later(
            *horizon.cuts.values(), horizon.others, datetime.fromtimestamp(0, UTC)
        )
        return (
            with_expiry(self.days(latest_cutoff), policy, as_of)
            .filter("expired")
            .drop("expired")
        )

    def expire(self, policy: DataFrame, as_of: datetime) -> list[str]:
        """Apply retention to all stores and return the paths to delete.

        Only those paths still contain expired payloads. Ledgers, watermarks and indexes are kept,
        so a late duplicate never reinserts an expired event. Dead letters are retained for at most
        two weeks. Rerunning with the same arguments writes nothing.
        """
        horizon = compute_retention_horizon(policy, as_of)
        tasks = []
        daily_expiry_paths: dict[Callable, str | None] = {
            _expire_archive: self.archive,
            _expire_messages: self.messages,
            _expire_events: self.events,
        }
        for expire_fn, path in daily_expiry_paths.items():
            if path:
                tasks.append(
                    partial(
                        expire_fn, Folder(self.spark, path), horizon.in_whole_days()
                    )
                )
        for table in self._tables():
            dead_letter_cutoff = (
                utc(as_of) - MAX_DEAD_LETTER_AGE
                if _name_of(table) == "dead_letters"
                else None
            )
            tasks.append(
                partial(
                    _expire_table,
                    table,
                    horizon.latest(Horizon(others=dead_letter_cutoff)),
                )
            )
        return [
            path
            for store_paths in run_concurrently(self.spark, *tasks)
            for path in store_paths
        ]

    def _tables(self) -> list[BatchTable]:
        table_globs = [
            (self.events, "quarantine/*"),
            (self.standard, "{standard_events,quarantine}"),
            (self.dead_letters, "dead_letters"),
        ]
        tables = [open_table(self.spark, path) for path in self.tables]
        for root, pattern in table_globs:
            if root and not Folder(self.spark, root).exists():
                raise FileNotFoundError(f"there is no store at {root}")
            tables += find_tables(Folder(self.spark, root), pattern) if root else []
        return tables


def _expire_archive(root: Folder, horizon: Horizon) -> list[str]:
    horizon.publish(root)
    return list_expired_folders(root.spark, root.path)


def _expire_messages(root: Folder, horizon: Horizon) -> list[str]:
    horizon.publish(root)
    effective_horizon = Horizon.of(root)
    return [
        f"{root.path}/{vendor_dir}/{date_dir}"
        for vendor_dir in root.children()
        if (
            cutoff := effective_horizon.cut(unquote(vendor_dir.removeprefix("vendor=")))
        )
        for date_dir in (root / vendor_dir).children()
        if date_dir < f"publish_date={cutoff.date()}"
        and date_dir.startswith("publish_date=")
    ]


def _expire_events(root: Folder, horizon: Horizon) -> list[str]:
    store = EventStore(root.spark, root.path)

    def expire_feed(vendor: str) -> list[str]:
        if not (cutoff := horizon.cut(vendor)):
            return []
        store.expire(vendor, cutoff)
        paths = store.obsolete_paths(vendor)
        for pending_table in find_tables(root, f"listings/{vendor}/waiting"):
            # A log line has no ingest time until its file is listed.
            if "fetched_at" in pending_table.schema.names:
                pending_table.purge(F.col("fetched_at") < cutoff)
            paths += pending_table.obsolete_folders(
                needed_from=pending_table.last_batch() + 1
            )
        return paths

    paths_per_feed = run_concurrently(
        root.spark, *(partial(expire_feed, vendor) for vendor in store.vendors())
    )
    return [path for feed_paths in paths_per_feed for path in feed_paths]


def _expire_table(table: BatchTable, horizon: Horizon) -> list[str]:
    horizon.publish(table.folder)
    table.purge(Horizon.of(table.folder).has_passed())
    return table.obsolete_folders()


def _name_of(table: BatchTable) -> str:
    parent, name = table.folder.path.split("/")[-2:]
    return parent if parent == "quarantine" else name
