"""Destinations for a run's events. Pass one to an `EventStore` as its `sink`.

Events are stored under the time of the run that sent them. The store commits only after its sink
returns, so a failed or partial send is retried by the next run. Each sink needs its own store,
because the ledger tracks what has been delivered to that sink.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.feeds import FEEDS, Feed, with_feed_fields
from auditlake.sinks.archive import archive_events
from auditlake.sinks.delivery import Sender, deliver
from auditlake.sinks.envelopes import ENVELOPE_FIELDS, pack_batches
from auditlake.sinks.message_table import append_messages, to_messages
from auditlake.storage.event_store import Run
from auditlake.storage.folders import OwnFolder


@dataclass(frozen=True)
class ArchiveSink:
    """Writes gzipped JSON Lines under `root`, partitioned by feed and hour, skipping duplicates."""

    root: str

    def __call__(self, run: Run, events: DataFrame) -> None:
        archive_events(_with_run_ingest_time(run, events), self.root, run.vendor)


@dataclass(frozen=True)
class MessageSink:
    """Appends payloads with routing attributes to the message table at `path`, skipping duplicates.

    `declared` lists custom feeds beyond the built-in ones.
    """

    path: str
    declared: tuple[Feed, ...] = ()

    def __call__(self, run: Run, events: DataFrame) -> None:
        enriched_events = with_feed_fields(
            events, [get_feed(run, self.declared)], ["attributes"]
        )
        append_messages(
            to_messages(_with_run_ingest_time(run, enriched_events)),
            self.path,
            run.vendor,
        )


@dataclass(frozen=True)
class HttpSink:
    """Delivers gzipped envelope batches named `{run_time}/{feed}/...` via `send`, at least once."""

    send: Sender
    declared: tuple[Feed, ...] = ()

    def __call__(self, run: Run, events: DataFrame) -> None:
        enriched_events = with_feed_fields(
            events, [get_feed(run, self.declared)], ENVELOPE_FIELDS
        )
        batch_name = F.concat(F.lit(f"{run.run_time:%Y%m%dT%H%M%S}/"), "name")
        with OwnFolder(events.sparkSession, "receipts") as receipts_dir:
            deliver(
                pack_batches(enriched_events).withColumn("name", batch_name),
                self.send,
                receipts_dir.path,
            )


def _with_run_ingest_time(run: Run, events: DataFrame) -> DataFrame:
    return events.withColumn("ingest_time", F.lit(run.run_time))


def get_feed(run: Run, custom_feeds: tuple[Feed, ...]) -> Feed:
    return (FEEDS | {feed.key: feed for feed in custom_feeds})[run.vendor]
