"""Incremental runs (ticks): derive a window from stored state, forward new events and commit.

A tick starts shortly before the watermark, or uses the first-run lookback if there is none. Events
in the overlap are deduplicated against the ledger. A failed run commits nothing, so the next run
retries its work.

A tick also checkpoints the landing files it has parsed, along with a small backlog of parsed rows
that could fall in a later window. The next tick reads only unprocessed files and that backlog.
Every page is therefore processed regardless of its arrival time or timestamp, and the cost scales
only with new input.
"""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.feeds import (
    Feed,
    in_window,
    landed_units,
    normalize,
    resolve_feed,
    usable,
)
from auditlake.functions.times import utc
from auditlake.ingest.attachments import inline_attachments
from auditlake.ingest.landing_index import LandingIndex
from auditlake.ingest.loading import (
    make_quarantine_action,
    unseen_events,
    find_unseen_without_payload_shuffle,
)
from auditlake.ingest.state import DEFAULT_LOOKBACK, OVERLAP
from auditlake.operators.dedupe import ARRIVAL_ORDER, EVENT_KEY, drop_seen
from auditlake.operators.joins import prefilter_history
from auditlake.session import run_concurrently
from auditlake.sinks.quarantine import quarantine
from auditlake.sources import chats, log_files
from auditlake.sources.tables import read_table, list_unprocessed_files
from auditlake.storage.event_store import EventStore, RunInput, Run
from auditlake.storage.file_log import InputFile
from auditlake.storage.folders import materialize, temporary
from auditlake.storage.tables import append_missing
from auditlake.vocabulary import CHATS_FEED, LOGS_FEED

_log = logging.getLogger(__name__)


@contextmanager
def ticking(
    store: EventStore, vendor: str, as_of: datetime, lookback: timedelta
) -> Iterator[Run]:
    """Start a feed's next tick and yield its run, which covers `window_start` to `as_of`."""
    with store.running(vendor, "tick", as_of) as run:
        start = (
            run.run_time - lookback
            if run.watermark is None
            else run.watermark - OVERLAP
        )
        yield replace(run, window_start=start)


def tick(
    store: EventStore,
    feed: Feed | str,
    valid_units: DataFrame,
    as_of: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
    intake: RunInput | None = None,
    alongside: Sequence[Callable[[], object]] = (),
) -> Run:
    """Forward the unseen events in `valid_units` that fall within the feed's next window.

    `valid_units` is read more than once, so it should be materialized. See `EventStore.commit` for
    `intake` and `alongside`.
    """
    feed = resolve_feed(feed)
    with ticking(store, feed.key, as_of, lookback) as run:
        window_units = in_window(valid_units, [feed], run.window_start, as_of)
        events = unseen_events(store, feed.key, window_units)
        return store.commit(
            run, events, window_units, intake=intake, alongside=alongside
        )


def tick_landed(
    store: EventStore,
    feed: Feed | str,
    input_folder: str,
    schedule: Sequence[datetime],
    lookback: timedelta = DEFAULT_LOOKBACK,
    landed_since: datetime | None = None,
) -> list[Run]:
    """Run a tick at each time in `schedule` on the data that had landed in `input_folder` by then.

    New files are parsed once; the last tick quarantines invalid rows and marks the files processed.
    Any old page could contain an event within the window, so all pages are read unless
    `landed_since` sets a minimum ingest time.
    """
    feed, schedule = resolve_feed(feed), sorted(map(utc, schedule))
    # Content awaiting its listing can become eligible at any time, so it is never marked processed.
    files = None
    if not feed.landing.listing:
        processed_files = store.consumed(feed.key)
        files = list_unprocessed_files(
            store.spark, input_folder, feed.landing.table, processed_files
        )

    def run_tick(units: DataFrame, as_of: datetime) -> Run:
        available_units = usable(units).filter(F.col("ingest_time") <= as_of)
        if as_of < schedule[-1]:
            return tick(store, feed, available_units, as_of, lookback)
        intake = (
            None if files is None else _build_intake(files, usable(units), "event_time")
        )
        quarantine_action = partial(quarantine, units, store.quarantine_path(feed.key))
        return tick(
            store, feed, available_units, as_of, lookback, intake, [quarantine_action]
        )

    # The watermark never falls below this, so payloads older than its overlap can be dropped.
    min_watermark = store.state(feed.key).watermark or schedule[0] - lookback
    landed = landed_units(store.spark, input_folder, feed, files=files)
    if landed_since:
        landed = landed.filter(F.col("ingest_time") >= utc(landed_since))
    landed = landed if files is None else store.with_backlog(feed.key, landed)
    landed = landed.filter(
        F.col("reason").isNotNull() | _is_within_overlap("event_time", min_watermark)
    )
    with temporary(landed) as units:
        return run_on_schedule(store, feed.key, schedule, partial(run_tick, units))


def run_on_schedule(
    store: EventStore,
    vendor: str,
    schedule: Sequence[datetime],
    step: Callable[[datetime], object],
) -> list[Run]:
    """Call a feed's `step` for each time in `schedule` and return the resulting runs.

    A failure is logged and the schedule continues, since the next step starts from the same state.
    Only a failure in the last step is raised.
    """
    runs, run_times = [], sorted(map(utc, schedule))
    for as_of in run_times:
        try:
            step(as_of)
        except Exception as error:
            if as_of == run_times[-1]:
                raise
            _log.warning("the %s tick at %s failed: %s", vendor, as_of, error)
        runs.append(store.state(vendor))
    return runs


def backfill(
    store: EventStore,
    feed: Feed | str,
    valid_units: DataFrame,
    since: datetime,
    as_of: datetime,
) -> Run:
    """Backfill events that earlier runs missed, treating `since` as the watermark.

    The ledger may have been pruned past `since`, so this also deduplicates against stored events.
    """
    feed = resolve_feed(feed)
    with (
        store.running(feed.key, "backfill", as_of) as run,
        temporary(
            in_window(valid_units, [feed], utc(since) - OVERLAP, as_of)
        ) as window_units,
    ):
        stored_keys = prefilter_history(
            store.forwarded(feed.key).select(*EVENT_KEY), window_units, EVENT_KEY
        )
        return store.commit(
            run,
            drop_seen(unseen_events(store, feed.key, window_units), stored_keys),
            window_units,
        )


def sync_chats(
    store: EventStore,
    input_folder: str,
    as_of: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
    attachments: bool = False,
) -> DataFrame:
    """Forward unseen messages of any age from the chats updated in the next window.

    Returns the forwarded messages with their `chat_id` and a `before_window` flag. Only files that
    contain those chats are read, once each. Chats without a valid transcript are appended to
    `{root}/skipped_chats`. If `attachments` is set, downloaded files are inlined in each message.
    """
    with ticking(store, CHATS_FEED, as_of, lookback) as run:
        files, pages = _read_new_pages(store, CHATS_FEED, input_folder)
        listings = materialize(
            store.with_backlog(CHATS_FEED, chats.parse_listings(pages).dropna())
        )
        updated_chats = chats.filter_updated_between(listings, run.window_start, as_of)
        index = _index(store, input_folder, "chat_transcripts", "chat_id")
        units = _messages(store, run, updated_chats, index.rows_for(updated_chats))
        chat_files = (
            read_table(store.spark, input_folder, "chat_files") if attachments else None
        )
        commit_content(
            store, run, units, _build_intake(files, listings, "updated_at"), chat_files
        )
    forwarded = flag_forwarded_units(store, run, units).filter("forwarded")
    before_window = (F.col("event_time") < run.window_start).alias("before_window")
    return forwarded.select("event_id", "chat_id", "event_time", before_window)


def sync_logs(
    store: EventStore,
    input_folder: str,
    as_of: datetime,
    lookback: timedelta = DEFAULT_LOOKBACK,
    category: str | None = None,
) -> DataFrame:
    """Forward unseen records from log files closed in the next window, optionally for one category.

    Returns each selected file with its `forwarded` and `skipped_duplicate` record counts. Only the
    landing files that contain their lines are read. The watermark is shared by the whole feed, so
    each category needs a separate store.
    """
    with ticking(store, LOGS_FEED, as_of, lookback) as run:
        files, pages = _read_new_pages(store, LOGS_FEED, input_folder)
        entries = store.with_backlog(LOGS_FEED, log_files.parse_manifest_entries(pages))
        entries = materialize(log_files.deduplicate_entries(entries))
        manifest = log_files.to_manifest(entries)
        selected = log_files.select_files(manifest, run.window_start, as_of, category)
        lines = _index(store, input_folder, "log_lines", "file_id").rows_for(selected)
        units = materialize(
            normalize(log_files.record_units(lines, selected), [LOGS_FEED])
        )
        commit_content(store, run, units, _build_intake(files, entries, "end_time"))
    counts = count_forwarded_and_skipped(
        store, run, units, F.col("source_id").alias("file_id")
    )
    return (
        selected.drop("list_entry", "fetched_at")
        .join(counts, "file_id", "left")
        .fillna(0)
    )


def commit_content(
    store: EventStore,
    run: Run,
    units: DataFrame,
    intake: RunInput | None = None,
    attachments: DataFrame | None = None,
    trust_dates: bool = False,
) -> Run:
    """Commit unseen events of any age from `units`, which must come from a single Parquet table.

    The watermark is capped at the run time so that a future-dated event cannot make the next tick
    skip data. Set `trust_dates` to use event times without the cap.
    """
    valid_units = usable(units)
    events = find_unseen_without_payload_shuffle(store, run.vendor, valid_units)
    if attachments is not None:
        events = inline_attachments(materialize(events), attachments)
    watermark_col = (
        "event_time" if trust_dates else F.least("event_time", F.lit(run.run_time))
    )
    actions = [make_quarantine_action(store, run, units)]
    return store.commit(
        run, events, valid_units, watermark_col, intake, alongside=actions
    )


def flag_forwarded_units(store: EventStore, run: Run, units: DataFrame) -> DataFrame:
    """Return the valid units with a `forwarded` flag marking those that `run` committed."""
    join_keys = ["event_id", *ARRIVAL_ORDER]
    committed = store.forwarded_by(run).select(
        *join_keys, F.lit(True).alias("forwarded")
    )
    return usable(units).join(committed, join_keys, "left").fillna(False, "forwarded")


def count_forwarded_and_skipped(
    store: EventStore, run: Run, units: DataFrame, item: Column
) -> DataFrame:
    """Count a run's `forwarded` and `skipped_duplicate` valid units, grouped by `item`."""
    flagged = (
        flag_forwarded_units(store, run, units)
        .select(item, *ARRIVAL_ORDER, "forwarded")
        .distinct()
    )
    return flagged.groupBy(flagged.columns[0]).agg(
        F.count_if("forwarded").alias("forwarded"),
        F.count_if(~F.col("forwarded")).alias("skipped_duplicate"),
    )


def _messages(
    store: EventStore, run: Run, listings: DataFrame, transcripts: DataFrame
) -> DataFrame:
    """Materialize messages from each listed chat's latest valid transcript; record skipped chats."""
    with temporary(chats.latest_fetches(transcripts, listings)) as fetches:
        messages = chats.message_units(usable(fetches).drop("reason"))
        skipped = chats.unresolved_chats(listings, fetches).withColumn(
            "run", F.lit(run.run)
        )
        units, _ = run_concurrently(
            store.spark,
            lambda: materialize(normalize(messages, [CHATS_FEED])),
            lambda: append_missing(
                skipped, f"{store.root.path}/skipped_chats", ["run", "chat_id"]
            ),
        )
    return units


def _read_new_pages(
    store: EventStore, vendor: str, folder: str
) -> tuple[list[InputFile], DataFrame]:
    files = list_unprocessed_files(
        store.spark, folder, "api_pages", store.consumed(vendor)
    )
    return files, read_table(store.spark, folder, "api_pages", files=files)


def _index(store: EventStore, folder: str, table: str, key: str) -> LandingIndex:
    return LandingIndex(
        store.spark, f"{store.root.path}/landing_index/{table}", folder, table, key
    )


def _build_intake(files: Sequence[InputFile], parsed: DataFrame, time: str) -> RunInput:
    """Build a `RunInput` that marks `files` as processed and defines the backlog.

    The backlog is the distinct rows of `parsed` whose `time` could fall in a later window.
    `parsed` should be materialized.
    """
    return RunInput(
        files,
        lambda watermark: parsed.filter(_is_within_overlap(time, watermark)).distinct(),
    )


def _is_within_overlap(time: str, watermark: datetime) -> Column:
    return F.col(time).isNull() | (
        F.col(time) >= (watermark - OVERLAP).replace(microsecond=0)
    )
