"""Shared input readers and default option values for jobs."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

from auditlake.feeds import normalize
from auditlake.functions.times import utc
from auditlake.ingest.flatten import read_current_events, is_flattened
from auditlake.operators.dedupe import first_copies
from auditlake.operators.places import select_rows
from auditlake.sources.agent_records import agent_records
from auditlake.sources.messages import message_copies, message_events
from auditlake.sources.pages import pages_to_records
from auditlake.sources.tables import read_table
from auditlake.storage.folders import COMPRESSION_OPTIONS, temporary
from auditlake.vocabulary import AUDIT_FEEDS

# Jobs never read the system clock, so reruns are deterministic. A scheduler passes its own times.
HISTORY_START = utc("2026-03-01 00:00")
AS_OF = utc("2026-04-09 18:00")
LANDING_START = utc("2026-04-10 00:00")
LANDING_END = utc("2026-04-11 00:00")

# Default account for investigation queries.
SUBJECT_EMAIL = "svc.batch@veldrona.example"
SUBJECT_USER_ID = "user-svcbatch"

# Values that identify the organization's own poller in the activity feed.
POLLER_KEY = "apikey_veldrona_poller"
POLLER_NETWORKS = ("192.0.2.0/26", "198.51.100.0/24")
POLLER_AGENTS = ("log-poller/2.0",)


def read_events(
    spark: SparkSession,
    data_dir: str,
    feeds: Sequence[str],
    fields: Sequence[str] = (),
    where: Column | None = None,
) -> DataFrame:
    """Read the deduplicated delivered events from `feeds` that match `where`, including `fields`.

    Only the requested fields are parsed from the message table. Messages already flattened into
    `data_dir` are read from the standard table instead, with the same result.
    """
    if not is_flattened(spark, data_dir):
        return message_events(
            read_table(spark, data_dir, "bus_messages"), feeds, fields, where
        )
    return read_current_events(spark, data_dir, data_dir, feeds, fields, where)


@contextmanager
def stored_events(
    spark: SparkSession, data_dir: str, feeds: Sequence[str], fields: Sequence[str]
) -> Iterator[DataFrame]:
    """Yield the same rows as `read_events`, backed by temporary storage until the context exits.

    Deduplication shuffles only the keys, not the full rows.
    """
    if is_flattened(spark, data_dir):
        with temporary(
            read_events(spark, data_dir, feeds, fields), COMPRESSION_OPTIONS
        ) as events:
            yield events
    else:
        messages = read_table(spark, data_dir, "bus_messages")
        with temporary(
            message_copies(messages, feeds, fields), COMPRESSION_OPTIONS
        ) as copies:
            yield select_rows(copies, first_copies)


def read_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the stored telemetry records, including resent duplicates."""
    return agent_records(read_table(spark, data_dir, "agent_events"))


def read_audit_units(
    spark: SparkSession, data_dir: str, fields: Sequence[str] = ()
) -> DataFrame:
    """Parse the landed API pages of both audit feeds into normalized records in a single pass."""
    pages = read_table(spark, data_dir, "api_pages")
    return normalize(pages_to_records(pages, *AUDIT_FEEDS), AUDIT_FEEDS, fields)
