"""Incremental polling: each tick fetches its window from the caller's endpoint into a sink.

Window bounds come from stored state rather than the caller, and no landing table is needed. A tick
commits only after its whole window has been fetched and the sink has accepted the new events.
"""

import logging
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.feeds import Feed, in_window, normalize, resolve_feeds, usable
from auditlake.functions.times import HOUR, MICROSECOND
from auditlake.ingest import ticks
from auditlake.ingest.loading import (
    make_quarantine_action,
    find_unseen_without_payload_shuffle,
)
from auditlake.ingest.state import DEFAULT_LOOKBACK
from auditlake.operators.dedupe import union_feeds
from auditlake.session import run_concurrently
from auditlake.sources import chats, log_files
from auditlake.sources.cursors import POLL, Fetch, fetch_pages, time_slices
from auditlake.sources.downloads import (
    ContentClient,
    download_log_lines,
    download_transcripts,
)
from auditlake.sources.pages import pages_to_records
from auditlake.sources.units import sortable_number
from auditlake.storage.event_store import EventStore, Run
from auditlake.storage.folders import COMPRESSION_OPTIONS, temporary
from auditlake.storage.tables import BatchTable
from auditlake.vocabulary import CHATS_FEED, CONTENT_FEEDS, LOGS_FEED

_DOWNLOAD_SCHEMA = (
    "vendor string, run bigint, item_id string, downloaded boolean, forwarded bigint,"
    " skipped_duplicate bigint, error string"
)

# The listed items with any `error`, and their materialized records. Valid only within the context.
_DownloadResults = Iterator[tuple[DataFrame, DataFrame]]

_log = logging.getLogger(__name__)


def poll_events(
    store: EventStore,
    feeds: Iterable[Feed | str],
    as_of: datetime,
    fetch: Fetch,
    lookbacks: Mapping[str, timedelta] | None = None,
    slice_length: timedelta = HOUR,
) -> list[Run]:
    """Poll feeds whose pages contain the events directly, and return one run per feed.

    Each window is fetched in parallel time slices. A failed request, malformed page or invalid
    cursor fails that feed's run. Failed runs are returned without raising, so check each `status`.
    """

    def poll(feed: Feed, run: Run) -> None:
        fetched = pages_to_records(
            _fetch_window_pages(store, run, fetch, slice_length), feed.key
        )
        sort_key = F.concat(sortable_number(F.unix_micros("ingest_time")), "sequence")
        fetched = fetched.withColumn("sequence", sort_key)
        fetched = fetched.withColumn("ingest_time", F.lit(run.run_time))
        with temporary(normalize(fetched, [feed]), COMPRESSION_OPTIONS) as records:
            window_records = in_window(
                usable(records), [feed], run.window_start, run.run_time
            )
            events = find_unseen_without_payload_shuffle(
                store, feed.key, window_records
            )
            store.commit(
                run,
                events,
                window_records,
                alongside=[make_quarantine_action(store, run, records)],
            )

    return _poll_feeds_concurrently(
        store, resolve_feeds(feeds), as_of, lookbacks or {}, poll
    )


def poll_content(
    store: EventStore,
    feeds: Iterable[str],
    as_of: datetime,
    endpoint: ContentClient,
    lookbacks: Mapping[str, timedelta] | None = None,
    trust_dates: bool = False,
) -> list[Run]:
    """Poll feeds whose pages list chats or log files, downloading each once. See `poll_events`.

    A failed chat download is reported in `downloads` and does not stop the others. A failed log
    file download fails its feed's run. For `trust_dates` see `ticks.commit_content`.
    """
    feeds, downloaders = resolve_feeds(feeds), {
        CHATS_FEED: _download_chats,
        LOGS_FEED: _download_logs,
    }
    if unsupported_feeds := [feed.key for feed in feeds if feed.key not in downloaders]:
        raise ValueError(f"not feeds of content: {', '.join(unsupported_feeds)}")

    def poll(feed: Feed, run: Run) -> None:
        window_length = max(run.run_time - run.window_start, MICROSECOND)
        pages = _fetch_window_pages(store, run, endpoint.page, window_length)
        with downloaders[feed.key](pages, endpoint, run.run_time) as (items, records):
            ticks.commit_content(store, run, records, trust_dates=trust_dates)
            counts = ticks.count_forwarded_and_skipped(
                store, run, records, F.col("item_id")
            )
            run_columns = {
                "vendor": F.lit(run.vendor),
                "run": F.lit(run.run).cast("long"),
            }
            report = (
                items.join(counts, "item_id", "left").fillna(0).withColumns(run_columns)
            )
            _get_downloads_table(store, feed.key).append(
                report.withColumn("downloaded", F.isnull("error"))
            )

    return _poll_feeds_concurrently(store, feeds, as_of, lookbacks or {}, poll)


def downloads(store: EventStore) -> DataFrame:
    """Return each item listed by a run, with its `downloaded` status and event counts."""
    return union_feeds(
        *(_get_downloads_table(store, feed).read() for feed in CONTENT_FEEDS)
    ).drop("batch")


def _get_downloads_table(store: EventStore, vendor: str) -> BatchTable:
    return BatchTable(
        store.spark, f"{store.root.path}/downloads/{vendor}", _DOWNLOAD_SCHEMA
    )


def _poll_feeds_concurrently(
    store: EventStore,
    feeds: list[Feed],
    as_of: datetime,
    lookbacks: Mapping[str, timedelta],
    poll: Callable[[Feed, Run], None],
) -> list[Run]:
    def run_poll(feed: Feed) -> Run:
        previous_state = store.state(feed.key)
        lookback = lookbacks.get(feed.key, DEFAULT_LOOKBACK)
        try:
            with ticks.ticking(store, feed.key, as_of, lookback) as run:
                poll(feed, run)
        except Exception as error:
            current_state = store.state(feed.key)
            if current_state == previous_state or current_state.status != "failed":
                raise
            _log.warning("the %s poll at %s failed: %s", feed.key, as_of, error)
        return store.state(feed.key)

    return run_concurrently(store.spark, *(partial(run_poll, feed) for feed in feeds))


def _fetch_window_pages(
    store: EventStore, run: Run, fetch: Fetch, slice_length: timedelta
) -> DataFrame:
    slices = time_slices(
        store.spark, run.vendor, run.window_start, run.run_time, slice_length
    )
    repartitioned = slices.repartition(
        store.spark.sparkContext.defaultParallelism, *POLL
    )
    return fetch_pages(repartitioned, fetch, strict=True)


@contextmanager
def _download_chats(
    pages: DataFrame, endpoint: ContentClient, now: datetime
) -> _DownloadResults:
    listed_chats = chats.listed_chats(pages).filter(F.col("chat_id") != "")
    transcripts = download_transcripts(listed_chats, endpoint, now)
    with temporary(chats.validate_transcripts(transcripts)) as validated:
        messages = normalize(
            chats.message_units(usable(validated).drop("reason")), [CHATS_FEED]
        )
        items = validated.select("chat_id", F.coalesce("error", "reason")).toDF(
            "item_id", "error"
        )
        with temporary(messages.withColumnRenamed("chat_id", "item_id")) as records:
            yield items, records


@contextmanager
def _download_logs(
    pages: DataFrame, endpoint: ContentClient, now: datetime
) -> _DownloadResults:
    with (
        temporary(
            log_files.manifest(pages).select("file_id", "list_entry")
        ) as manifest,
        temporary(download_log_lines(manifest, endpoint, now)) as lines,
    ):
        files = manifest.join(
            lines.select("file_id", "fetched_at").distinct(), "file_id"
        )
        normalized = normalize(
            log_files.record_units(lines.drop("fetched_at"), files), [LOGS_FEED]
        )
        with temporary(normalized.withColumn("item_id", F.col("source_id"))) as records:
            yield manifest.selectExpr(
                "file_id AS item_id", "CAST(NULL AS STRING) AS error"
            ), records
