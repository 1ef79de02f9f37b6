"""Maintain the standard table: one row per event, with flattened fields and the raw payload.

Reports can read the message table directly, but each must then parse and deduplicate all of it.
The standard table lets them scan only the feeds, dates and columns they need. It tracks which
message files it has processed, so readers can merge in the rest and never see stale data.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.feeds import FEEDS, STANDARD_FIELDS, normalize, usable, with_feed_fields
from auditlake.operators.dedupe import (
    ARRIVAL_ORDER,
    EVENT_KEY,
    drop_seen,
    first_row_per_key,
    masked,
    unmask_rows,
)
from auditlake.operators.places import select_rows
from auditlake.session import run_concurrently, configure
from auditlake.sinks.quarantine import quarantine
from auditlake.sources.messages import (
    message_copies,
    messages_to_records,
    split_by_arrival,
)
from auditlake.sources.tables import read_table, table_folder, list_unprocessed_files
from auditlake.storage.event_table import EventTable, select_superseded, select_upserts
from auditlake.storage.file_log import InputFile, write_file_log, read_file_log
from auditlake.storage.folders import (
    COMPRESSION_OPTIONS,
    Folder,
    materialize,
    temporary,
)
from auditlake.storage.horizon import Horizon

_SCHEMA = (
    "vendor string, event_id string, event_time timestamp, ingest_time timestamp, sequence string, "
    + "".join(f"{name} string, " for name in STANDARD_FIELDS)
    + "raw string, event_date date"
)
_PARTITION_COLUMNS = ("vendor", "event_date")


def flatten_new_files(
    spark: SparkSession, data_dir: str, root: str, split_times: Sequence[datetime] = ()
) -> None:
    """Upsert unprocessed message files into the table under `root`, in batches by publish time.

    Files are logged only after the last batch, so an interrupted load leaves them unprocessed.
    """
    if files := _list_unprocessed_files(spark, data_dir, root):
        messages = read_table(spark, data_dir, "bus_messages", files=files)
        for batch in split_by_arrival(messages, split_times):
            flatten_messages(batch, root)
        write_file_log(Folder(spark, f"{root}/flattened_files"), files)


def read_current_events(
    spark: SparkSession,
    data_dir: str,
    root: str,
    feeds: Sequence[str],
    fields: Sequence[str] = (),
    predicate: Column | None = None,
) -> DataFrame:
    """Return the events the standard table would hold after a load, using merge-on-read.

    Only the ids of new messages are deduplicated, against the table's index. The resulting upserts
    are unioned with the stored rows, minus the few they supersede. Stored rows are never compared
    with each other, so filters on feed, `event_date` and fields are still pushed down to the scan.
    """
    table = get_standard_table(spark, root)
    predicate = F.lit(True) if predicate is None else predicate
    events = table.read().filter(F.col("vendor").isin(*feeds))
    if missing_fields := [name for name in fields if name not in events.columns]:
        events = with_feed_fields(events, feeds, missing_fields)
    events = events.select(
        *EVENT_KEY, "event_time", "event_date", *ARRIVAL_ORDER, *fields
    ).filter(predicate)
    if files := _list_unprocessed_files(spark, data_dir, root):
        messages = read_table(spark, data_dir, "bus_messages", files=files)
        incoming = masked(
            _with_event_date(message_copies(messages, feeds, fields)), predicate
        )
        deduped = materialize(first_row_per_key(incoming, EVENT_KEY, ARRIVAL_ORDER))
        conflicts = materialize(table.rivals(deduped))
        events = drop_seen(events, select_superseded(conflicts)).unionByName(
            unmask_rows(select_upserts(deduped, conflicts))
        )
    message_horizon = Horizon.of(table_folder(spark, data_dir, "bus_messages"))
    return Horizon.of(table.folder).latest(message_horizon).unexpired(events)


def flatten_messages(messages: DataFrame, root: str) -> None:
    """Upsert messages into the standard table under `root`, and quarantine the invalid ones.

    The load is idempotent and independent of batching and batch order. A single parse classifies
    each message as either an event record or a quarantine record, so none is lost.
    """
    spark = messages.sparkSession
    table = get_standard_table(spark, root)
    records = normalize(messages_to_records(messages), FEEDS, STANDARD_FIELDS)
    invalid_source_id = F.when(F.col("reason").isNotNull(), F.col("source_id"))
    with temporary(
        records.withColumn("unusable", invalid_source_id), COMPRESSION_OPTIONS
    ) as parsed:
        deduped = select_rows(
            parsed,
            lambda df: first_row_per_key(df, [*EVENT_KEY, "unusable"], ARRIVAL_ORDER),
        )
        dated_records = _with_event_date(deduped)
        run_concurrently(
            spark,
            lambda: table.merge(usable(dated_records).select(*table.schema.names)),
            lambda: quarantine(dated_records, f"{root}/quarantine"),
        )


def standard_events(
    spark: SparkSession, root: str, view: str = "standard_events"
) -> DataFrame:
    """Read the standard table under `root` and register it as the temporary view `view`."""
    events = get_standard_table(spark, root).read().drop("batch")
    events.createOrReplaceTempView(view)
    return events


def compact_standard_events(spark: SparkSession, root: str) -> list[str]:
    """Compact each (feed, date) partition and return the obsolete folders."""
    table = get_standard_table(spark, root)
    table.compact()
    return table.obsolete_folders()


def is_flattened(spark: SparkSession, root: str) -> bool:
    exists = Folder(spark, f"{root}/standard_events").exists()
    return exists and get_standard_table(spark, root).last_batch() >= 0


def get_standard_table(spark: SparkSession, root: str) -> EventTable:
    return EventTable(
        configure(spark), f"{root}/standard_events", _SCHEMA, _PARTITION_COLUMNS
    )


def _list_unprocessed_files(
    spark: SparkSession, data_dir: str, root: str
) -> list[InputFile]:
    if not table_folder(spark, data_dir, "bus_messages").exists():
        return []
    log_folder = Folder(spark, f"{root}/flattened_files")
    processed_files = read_file_log(
        spark, [log_folder.path] if log_folder.exists() else []
    )
    return list_unprocessed_files(spark, data_dir, "bus_messages", processed_files)


def _with_event_date(events: DataFrame) -> DataFrame:
    return events.withColumn("event_date", F.to_date("event_time"))
