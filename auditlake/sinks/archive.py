"""Per-feed archive of raw payloads as gzipped JSON Lines, partitioned by ingest hour.

{root}/vendor={feed}/year=/month=/day=/hour=/   payloads, sorted by event time within a file
{root}/_index/{feed}/                           the ID and origin of every archived event
"""

from collections.abc import Sequence
from contextlib import nullcontext
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.json_text import to_single_line
from auditlake.functions.times import HOUR, from_micros, micros
from auditlake.operators.dedupe import ARRIVAL_ORDER, EVENT_KEY, drop_seen, first_copies
from auditlake.operators.places import filter_by_positions, with_row_positions
from auditlake.sources.archive import (
    HOUR_PARTITION_COLUMNS,
    archive_hour,
    read_archive_lines,
)
from auditlake.storage.event_table import EventTable, open_table
from auditlake.storage.folders import (
    COMPRESSION_OPTIONS,
    Folder,
    rebalance_by,
    temporary,
)

# Gzip is not splittable, so cap the file size to allow parallel reads of the archive.
EVENTS_PER_FILE = 1000


def archive_events(
    events: DataFrame,
    root: str,
    vendor: str,
    index_columns: Sequence[str] = (),
    events_per_file: int = EVENTS_PER_FILE,
    trust_index: bool = True,
    stored: bool = False,
) -> None:
    """Deduplicate a feed's events, keeping the first arrival, and append those not yet archived.

    `index_columns` lists extra columns to store in the index. The index is written last; lines left
    unindexed by an interrupted call are detected in their hourly partitions and not rewritten.
    If `trust_index` is False, indexed events whose lines are missing are also written.
    `events` is staged in a temporary table first, unless `stored` indicates that its rows already
    come from a single Parquet table.
    """
    spark = events.sparkSession
    folder = Folder(spark, f"{root}/vendor={vendor}")
    events = events.select(
        *EVENT_KEY, "event_time", *ARRIVAL_ORDER, *index_columns, "raw"
    )
    entries = events.withColumn("digest", _digest("raw")).drop("raw", *ARRIVAL_ORDER)
    index = EventTable(spark, f"{root}/_index/{vendor}", entries.schema)

    def deduplicate(rows: DataFrame) -> DataFrame:
        if trust_index and index.last_batch() >= 0:
            return drop_seen(first_copies(rows), index.ids_for(rows))
        return first_copies(rows)

    with (
        nullcontext(events) if stored else temporary(events, COMPRESSION_OPTIONS)
    ) as staged:
        positioned = with_row_positions(staged)
        deduped = filter_by_positions(positioned, deduplicate(positioned)).withColumn(
            "line", to_single_line("raw")
        )
        deduped = deduped.withColumn("digest", _digest("line"))
        to_write, time_range = deduped, arrival_span(deduped)
        if time_range and folder.exists():
            digests = read_archive_lines(spark, root, [vendor], *time_range).select(
                _digest("line")
            )
            already_archived = deduped.join(
                digests.toDF("digest"), "digest", "left_semi"
            )
            to_write = filter_by_positions(deduped, already_archived, "left_anti")
        _write_lines(to_write, time_range, folder, events_per_file)
        write_index(deduped if trust_index else index.unseen(deduped), index)


def arrival_span(rows: DataFrame) -> list[datetime]:
    """Return the minimum and maximum `ingest_time`, or an empty list if there are no rows."""
    bounds = rows.agg(
        F.unix_micros(F.min("ingest_time")), F.unix_micros(F.max("ingest_time"))
    )
    return [
        from_micros(timestamp) for timestamp in bounds.first() if timestamp is not None
    ]


def read_archived_events(
    spark: SparkSession,
    root: str,
    vendor: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Read a feed's archived lines as `payload`, with their `archive_hour` and index entries.

    Only the hourly partitions from `start` through `end` are scanned.
    """
    lines = read_archive_lines(spark, root, [vendor], start, end).select(
        archive_hour().alias("archive_hour"),
        F.col("line").alias("payload"),
        _digest("line").alias("digest"),
    )
    index = open_table(spark, f"{root}/_index/{vendor}")
    return index.read().join(lines, "digest").drop("digest", "batch")


def write_index(entries: DataFrame, index: EventTable) -> None:
    index.add(entries, entries)


def _write_lines(
    events: DataFrame,
    time_range: Sequence[datetime],
    folder: Folder,
    events_per_file: int,
) -> None:
    """Append events to the archive as gzipped lines, partitioned by ingest hour.

    Rows are rebalanced across tasks by hour, or by event ID if they all arrived in the same hour,
    as a tick's events do.
    """
    is_single_hour = (
        len({micros(timestamp) // micros(HOUR) for timestamp in time_range}) == 1
    )
    hour_columns = {
        part: F.date_part(F.lit(part), F.col("ingest_time"))
        for part in HOUR_PARTITION_COLUMNS
    }
    (
        rebalance_by(
            events.withColumns(hour_columns),
            *(["event_id"] if is_single_hour else HOUR_PARTITION_COLUMNS),
        )
        .sortWithinPartitions(*HOUR_PARTITION_COLUMNS, "event_time", "event_id")
        .select(*HOUR_PARTITION_COLUMNS, "line")
        .write.partitionBy(*HOUR_PARTITION_COLUMNS)
        .option("maxRecordsPerFile", events_per_file)
        .mode("append")
        .text(folder.path, compression="gzip")
    )


def _digest(line: str) -> Column:
    return F.unhex(F.sha2(line, 256))
