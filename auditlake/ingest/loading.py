"""Load whole feeds from their landing tables into the event store."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.feeds import Feed, landed_units, resolve_feed, resolve_feeds, usable
from auditlake.operators.dedupe import drop_preceded, drop_seen, first_copies
from auditlake.operators.places import select_rows
from auditlake.session import run_concurrently
from auditlake.sinks.quarantine import quarantine
from auditlake.storage.event_store import EventStore, Run
from auditlake.storage.folders import temporary


def load_feeds(
    spark: SparkSession,
    feeds: Iterable[Feed | str],
    input_folder: str,
    output_folder: str,
) -> list[Run]:
    """Load all unseen events of `feeds` concurrently, and return one run per feed.

    Unknown feed names are rejected before anything runs. A feed that fails is recorded as failed,
    and its error is raised only after the other feeds have completed.
    """
    feeds = resolve_feeds(feeds)
    store = EventStore(spark, output_folder)
    return run_concurrently(
        spark, *(partial(load_feed, store, feed, input_folder) for feed in feeds)
    )


def load_feed(store: EventStore, feed: Feed | str, input_folder: str) -> Run:
    """Load all unseen events of one feed, regardless of event time."""
    feed = resolve_feed(feed)
    with (
        store.running(feed.key, "load") as run,
        temporary(landed_units(store.spark, input_folder, feed)) as records,
    ):
        return forward_units(store, run, records)


def forward_units(
    store: EventStore, run: Run, records: DataFrame, supersede: bool = False
) -> Run:
    """Quarantine invalid normalized records, and commit deduplicated events not in the ledger.

    With `supersede`, a duplicate that arrived before the stored record replaces it. An event never
    advances the watermark past its own ingest time, so a future-dated event cannot make the next
    tick skip data. `records` is read several times, so it should be materialized.
    """
    valid_records = usable(records)
    drop = drop_preceded if supersede else drop_seen
    events = unseen_events(store, run.vendor, valid_records, drop)
    watermark_time = F.least("event_time", "ingest_time")
    actions = [make_quarantine_action(store, run, records)]
    return store.commit(
        run,
        events,
        valid_records,
        watermark_time,
        supersede=supersede,
        alongside=actions,
    )


def unseen_events(
    store: EventStore,
    vendor: str,
    copies: DataFrame,
    drop: Callable[[DataFrame, DataFrame], DataFrame] = drop_seen,
) -> DataFrame:
    """Keep the first record of each event, then use `drop` to filter against the feed's ledger.

    `copies` should be materialized.
    """
    return drop(first_copies(copies), store.ledger(vendor, among=copies))


def find_unseen_without_payload_shuffle(
    store: EventStore, vendor: str, copies: DataFrame
) -> DataFrame:
    """Find the `unseen_events` in rows of a single Parquet table without shuffling payloads."""
    return select_rows(copies, partial(unseen_events, store, vendor))


def make_quarantine_action(
    store: EventStore, run: Run, records: DataFrame
) -> Callable[[], object]:
    """Return a callable that quarantines a run's invalid records."""
    return partial(quarantine, records, store.quarantine_path(run.vendor))
