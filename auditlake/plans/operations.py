"""Operational commands for a deployment. Each takes a landing directory, a store or an archive.

By default, the live commands process the available data and exit. Set `every` to a trigger
interval, such as "5 minutes", to keep them running. Set `max_bytes` to process a backlog in
micro-batches of about that size.
"""

from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import partial
from itertools import chain

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.analytics import conditions
from auditlake.feeds import with_feed_fields
from auditlake.ingest import reconcile
from auditlake.ingest.flatten import compact_standard_events
from auditlake.ingest.log_folders import load_log_folder
from auditlake.ingest.restore import restore_feeds
from auditlake.ingest.state import prune_store
from auditlake.operators.dedupe import EVENT_KEY, union_feeds
from auditlake.operators.joins import lookup_join
from auditlake.session import run_concurrently
from auditlake.sinks.governance import DEFAULT_RETENTION_DAYS
from auditlake.sinks.quarantine import quarantine_table
from auditlake.sinks.retention import PersistentStores
from auditlake.sources.agent_records import agent_records
from auditlake.sources.archive import read_archive_lines, parse_archive_lines
from auditlake.sources.messages import message_copies
from auditlake.sources.tables import read_table
from auditlake.storage.event_store import EventStore
from auditlake.storage.folders import Folder
from auditlake.storage.tables import BatchTable
from auditlake.streaming import alerts
from auditlake.streaming.dedupe import Deduplicator
from auditlake.streaming.ingest import start_ingest
from auditlake.streaming.runtime import await_all, read_landing
from auditlake.streaming.screen import WatermarkFilter
from auditlake.streaming.telemetry import TelemetryCollector
from auditlake.streaming.upkeep import compact_tables
from auditlake.vocabulary import AUDIT_FEEDS, CHATS_FEED, POLLED_FEEDS


def live_ingest(
    spark: SparkSession,
    landing: str,
    *,
    out: str,
    feeds: Sequence[str] = POLLED_FEEDS,
    every: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream feeds from a landing directory into the store at `out`, and return its run history."""
    await_all(start_ingest(spark, feeds, landing, out, every, max_bytes).values())
    return run_history(spark, out)


def live_telemetry(
    spark: SparkSession,
    landing: str,
    *,
    out: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Stream OTLP exports from a landing directory into tables, and return their row counts."""
    exports = read_landing(spark, landing, "otlp_exports", max_bytes=max_bytes)
    collector = TelemetryCollector(exports, out)
    await_all(collector.start(every))
    return _table_sizes([collector.logs, collector.metrics, collector.quarantine])


def live_alerts(
    spark: SparkSession,
    landing: str,
    *,
    out: str,
    every: str | None = None,
    lateness: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Run all alert rules on one deduplicated stream, and return the row count of each table.

    Setting `lateness`, such as "14 days", bounds all streaming state. The rows it excludes are
    stored and reported as `excluded_` tables. Without it, late events are always processed.
    """
    fields = ["event_type", "user_email", "user_id", "actor_api_key_id", "role"]
    is_monitored = (
        conditions.api_access()
        | conditions.failed_login()
        | conditions.chat_prompt()
        | conditions.followup_action()
    )
    read_source = partial(read_landing, spark, landing, max_bytes=max_bytes)
    records = agent_records(read_source("agent_events"))
    copies = message_copies(
        read_source("bus_messages"), [*AUDIT_FEEDS, CHATS_FEED], fields
    )
    if lateness is None:
        deduplicator = Deduplicator(copies, out, is_monitored)
        events = deduplicator.events
        watermark_filters = []
        upstream = [deduplicator]
    else:
        arrivals = WatermarkFilter(
            copies, out, "arrivals", lateness, time="ingest_time"
        )
        deduplicator = Deduplicator(arrivals, out, is_monitored)
        events = WatermarkFilter(
            deduplicator.events.read_stream(), out, "watched_events", lateness
        )
        telemetry = WatermarkFilter(
            records, out, "records", lateness, arrival="received_at"
        )
        watermark_filters = [arrivals, events, telemetry]
        upstream = [arrivals, deduplicator, events, telemetry]
        records = telemetry.read_stream()
    rules = [
        alerts.api_heartbeat(events, out),
        alerts.failed_login_alerts(events, out),
        alerts.chat_spike_alerts(events, out),
        alerts.costly_call_alerts(records, events, out),
    ]
    queries = []
    for step in upstream:
        queries.append(step.start(every))
        if every is None:
            queries[-1].awaitTermination()
    await_all([*queries, *(rule.start(every) for rule in rules)])
    return _table_sizes(rules, watermark_filters)


def run_history(spark: SparkSession, store: str) -> DataFrame:
    """Return the run history of all feeds in a store, newest first."""
    return EventStore(spark, store).runs().orderBy(F.desc("run"), "vendor")


def quarantine_summary(spark: SparkSession, store: str) -> DataFrame:
    """Count a store's quarantined records by feed, source and reason."""
    folder = Folder(spark, f"{store}/quarantine")
    paths = [folder.path, *(f"{folder.path}/{vendor}" for vendor in folder.children())]
    tables = (
        quarantine_table(spark, path).read() for path in paths if "/batch=" not in path
    )
    grouped = union_feeds(*tables).groupBy("vendor", "source", "reason")
    return grouped.agg(
        F.count("*").alias("units"), F.max("ingest_time").alias("last_arrival")
    )


def prune_ledgers(
    spark: SparkSession,
    store: str,
    *,
    feeds: Sequence[str] = POLLED_FEEDS,
    retention_days: int = DEFAULT_RETENTION_DAYS,
) -> DataFrame:
    """Prune a store's ledgers to the IDs that a future ingest run could see again. Run daily."""
    event_store = EventStore(spark, store)
    return event_store.runs(
        [prune_store(event_store, feed, retention_days) for feed in feeds]
    )


def compact_store(spark: SparkSession, store: str) -> DataFrame:
    """Compact a store's small files, and return the file counts before and after.

    Run daily. The counts cover only active files. Replaced files stay on disk: `paths_to_remove`
    counts their paths, and `obsolete_files` lists them for the store's owner to delete.
    """
    event_store = EventStore(spark, store)

    def count_files(vendor: str) -> int:
        return len(event_store.files(vendor)) + len(
            event_store.ledger(vendor).inputFiles()
        )

    def compact_feed(vendor: str) -> tuple[str, int, int, int]:
        files_before = count_files(vendor)
        event_store.compact(vendor)
        return (
            vendor,
            files_before,
            count_files(vendor),
            len(event_store.obsolete_paths(vendor)),
        )

    counts = run_concurrently(
        spark, *(partial(compact_feed, vendor) for vendor in event_store.vendors())
    )
    schema = (
        "vendor string, files_before bigint, files_after bigint, paths_to_remove bigint"
    )
    return spark.createDataFrame(counts, schema)


def compact_standard_table(spark: SparkSession, folder: str) -> DataFrame:
    """Compact the flattened table, and list the obsolete paths for its owner to delete."""
    return _paths_to_df(spark, compact_standard_events(spark, folder))


def compact_live_tables(spark: SparkSession, root: str) -> DataFrame:
    """Compact the tables of running streams, and list obsolete paths for the owner to delete."""
    return _paths_to_df(spark, compact_tables(spark, root))


def obsolete_files(spark: SparkSession, store: str) -> DataFrame:
    """List the paths in a store that are no longer read, for its owner to delete."""
    event_store = EventStore(spark, store)
    return _paths_to_df(
        spark,
        chain.from_iterable(map(event_store.obsolete_paths, event_store.vendors())),
    )


def expired_days(
    spark: SparkSession,
    tables: str,
    *,
    as_of: datetime,
    archive: str | None = None,
    messages: str | None = None,
    store: str | None = None,
) -> DataFrame:
    """List days in the given stores that are past the `feed_state` retention period. Read-only."""
    stores = PersistentStores(spark, archive, messages, store)
    return stores.expired_days(read_table(spark, tables, "feed_state"), as_of)


def expire_stores(
    spark: SparkSession,
    tables: str,
    *,
    as_of: datetime,
    archive: str | None = None,
    messages: str | None = None,
    store: str | None = None,
    standard: str | None = None,
    dead_letters: str | None = None,
    others: Sequence[str] = (),
) -> DataFrame:
    """Expire old payloads for all readers of the given stores, and list the paths to delete.

    `store` may be a sink's state directory. `others` lists extra quarantine or streaming tables.
    """
    stores = PersistentStores(
        spark, archive, messages, store, standard, dead_letters, others
    )
    return _paths_to_df(
        spark, stores.expire(read_table(spark, tables, "feed_state"), as_of)
    )


def check_archive(
    spark: SparkSession,
    tables: str,
    *,
    archive: str,
    store: str | None = None,
    feeds: Sequence[str] = POLLED_FEEDS,
    repair: bool = False,
    out: str | None = None,
) -> DataFrame:
    """Reconcile landed and forwarded events against the archive, and return each event's status.

    Uses the ledger from `store` if given, otherwise the `forwarded_ids` table. If `repair` is set,
    lost events are re-archived. If `out` is set, each call appends its pre-repair counts per feed
    and status to `{out}/summary`.
    """
    if store:
        ledger = union_feeds(*map(EventStore(spark, store).ledger, feeds))
    else:
        ledger = read_table(spark, tables, "forwarded_ids")
    reconciliation = reconcile.reconcile_events(tables, ledger, archive, feeds)
    if out:
        summary = reconcile.summarize_reconciliation(reconciliation)
        BatchTable(spark, f"{out}/summary", summary.schema).append(summary)
    if repair:
        reconcile.rearchive_lost_events(reconciliation, tables, archive, feeds)
    return reconciliation.select(*EVENT_KEY, "status", "event_time")


def restore_store(
    spark: SparkSession, archive: str, *, out: str, feeds: Sequence[str] = POLLED_FEEDS
) -> DataFrame:
    """Rebuild events, ledgers and watermarks from an archive, and return the restored events."""
    store = EventStore(spark, out)
    copy_counts = restore_feeds(store, archive, feeds)
    events = store.forwarded().join(copy_counts, list(EVENT_KEY))
    watermarks = store.runs(map(store.state, feeds)).select("vendor", "watermark")
    return lookup_join(
        with_feed_fields(events, feeds, ["event_type"]), watermarks, ["vendor"]
    ).select(
        *(*EVENT_KEY, "event_time", "event_type"),
        F.col("ingest_time").alias("archive_hour"),
        F.col("raw").alias("payload"),
        *("copies", "watermark"),
    )


def ingest_log_files(
    spark: SparkSession, files: str, *, tables: str, out: str
) -> DataFrame:
    """Load a directory of JSONL log files into a store, and return the outcome for each line.

    `tables` is the directory containing the `api_pages` table, whose manifest lists the files.
    """
    return load_log_folder(
        EventStore(spark, out), files, read_table(spark, tables, "api_pages")
    )


def scan_archive(
    spark: SparkSession,
    archive: str,
    *,
    feeds: Sequence[str] = POLLED_FEEDS,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Parse archive lines into a DataFrame, reading only the given feeds and hours."""
    return parse_archive_lines(read_archive_lines(spark, archive, feeds, start, end))


def _paths_to_df(spark: SparkSession, paths: Iterable[str]) -> DataFrame:
    return spark.createDataFrame([(path,) for path in paths], "path string")


def _table_sizes(
    tables: Sequence, watermark_filters: Sequence[WatermarkFilter] = ()
) -> DataFrame:
    dfs_by_name = {table.name: table.read() for table in tables}
    dfs_by_name |= {
        f"excluded_{step.name}": step.set_aside() for step in watermark_filters
    }
    row_count = F.count("*").alias("rows")
    count_dfs = (
        df.agg(F.lit(name).alias("table"), row_count)
        for name, df in dfs_by_name.items()
    )
    return union_feeds(*count_dfs)
