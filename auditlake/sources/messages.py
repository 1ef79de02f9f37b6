"""Parse the warehouse's message table, which holds every delivery of every event."""

from collections.abc import Iterable, Iterator, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.feeds import STANDARD_FIELDS, Feed, normalize, resolve_feeds, usable
from auditlake.functions.times import utc
from auditlake.operators.dedupe import ARRIVAL_ORDER, EVENT_KEY, first_copies
from auditlake.vocabulary import POLLED_FEEDS


def messages_to_records(messages: DataFrame) -> DataFrame:
    """Convert each message to a raw record. Log records without an id fall back to `message_id`."""
    return messages.selectExpr(
        "vendor",
        "data AS raw",
        "publish_time AS ingest_time",
        "message_id AS sequence",
        "'bus_message' AS source",
        "message_id AS source_id",
        "0L AS position",
        "CAST(NULL AS STRING) AS reason",
        "message_id AS fallback_id",
    )


def message_copies(
    messages: DataFrame,
    feeds: Iterable[Feed | str] = POLLED_FEEDS,
    fields: Sequence[str] = STANDARD_FIELDS,
) -> DataFrame:
    """Return the valid messages of `feeds` with `fields`, including duplicates.

    Include `raw` in `fields` to select the payload.
    """
    feeds = resolve_feeds(feeds)
    records = messages_to_records(
        messages.filter(F.col("vendor").isin([feed.key for feed in feeds]))
    )
    valid_records = usable(
        normalize(records, feeds, [name for name in fields if name != "raw"])
    )
    return valid_records.select(*EVENT_KEY, "event_time", *ARRIVAL_ORDER, *fields)


def message_events(
    messages: DataFrame,
    feeds: Iterable[Feed | str] = POLLED_FEEDS,
    fields: Sequence[str] = STANDARD_FIELDS,
    condition: Column | None = None,
) -> DataFrame:
    """Return the first published delivery of each event in `feeds`, filtered by `condition`."""
    return first_copies(message_copies(messages, feeds, fields), condition)


def split_by_arrival(
    messages: DataFrame,
    boundaries: Sequence[datetime],
    arrival_column: str = "publish_time",
) -> Iterator[DataFrame]:
    """Split `messages` into batches at `boundaries`. Rows on a boundary go to the later batch."""
    for start, end in pairwise([None, *sorted(map(utc, boundaries)), None]):
        batch = (
            messages
            if start is None
            else messages.filter(F.col(arrival_column) >= start)
        )
        yield batch if end is None else batch.filter(F.col(arrival_column) < end)
