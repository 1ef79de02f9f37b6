"""Streaming source for cursor-paginated feeds, backed by a caller-supplied `fetch`.

The offset is the timestamp up to which data has been fetched. Spark checkpoints it before a
micro-batch starts, so a retried batch requests the same time slices and produces the same page
IDs. Each slice of each feed is one input partition, paginated to the end on an executor.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from datetime import UTC, datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery

from auditlake.functions.times import FIVE_MINUTES, from_micros, micros
from auditlake.session import configure
from auditlake.sources.cursors import Fetch, follow_poll, page_id, poll_id
from auditlake.storage.folders import temporary
from auditlake.storage.tables import append_missing
from auditlake.streaming.runtime import start

_PAGE_COLUMNS = ("vendor", "fetched_at", "request_cursor", "body")
_SCHEMA = (
    "opens bigint, closes bigint, vendor string, fetched_at timestamp, request_cursor string,"
    " body string"
)


@dataclass(frozen=True)
class PagedSourceConfig(DataSourceStreamReader):
    """Reads `feeds` from `since` onward in time slices, fetching each one `delay` after it ends.

    The delay allows for late-arriving events. A failed request, unreadable page or invalid cursor
    fails the micro-batch, which is retried on restart.
    """

    feeds: Sequence[str]
    fetch: Fetch
    since: datetime
    slice_length: timedelta = FIVE_MINUTES
    delay: timedelta = FIVE_MINUTES
    clock: Callable[[], datetime] = field(
        default_factory=lambda: partial(datetime.now, UTC)
    )

    def initialOffset(self) -> dict:
        return {"micros": micros(self.since)}

    def latestOffset(self) -> dict:
        available_micros = max(
            micros(self.clock() - self.delay) - micros(self.since), 0
        )
        return {
            "micros": micros(self.since)
            + available_micros
            - available_micros % micros(self.slice_length)
        }

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        slice_micros = micros(self.slice_length)
        return [
            InputPartition(
                (
                    vendor,
                    slice_start,
                    min(slice_start + slice_micros, end["micros"]) - 1,
                )
            )
            for slice_start in range(start["micros"], end["micros"], slice_micros)
            for vendor in self.feeds
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        vendor, slice_start, slice_end = partition.value
        window = {"start": from_micros(slice_start), "end": from_micros(slice_end)}
        poll = {"vendor": vendor, "poll_id": slice_start} | window
        for page in follow_poll(poll, self.fetch, strict=True):
            yield slice_start, slice_end, *(page[name] for name in _PAGE_COLUMNS)


def read_pages(spark: SparkSession, source: PagedSourceConfig) -> DataFrame:
    """Return a streaming DataFrame of fetched pages with the `api_pages` schema."""
    format_name = f"paged_feeds_{uuid.uuid4().hex}"

    # Pass `source` by closure: options appear in plans and logs, and `fetch` may hold credentials.
    class Source(DataSource):
        @classmethod
        def name(cls) -> str:
            return format_name

        def schema(self) -> str:
            return _SCHEMA

        def streamReader(self, schema) -> DataSourceStreamReader:
            return source

    configure(spark).dataSource.register(Source)
    pages = spark.readStream.format(format_name).load()
    pages = pages.withColumn("poll_id", poll_id(F.col("opens"), F.col("closes")))
    return pages.select(page_id().alias("page_id"), "poll_id", *_PAGE_COLUMNS)


def start_landing(
    spark: SparkSession,
    source: PagedSourceConfig,
    folder: str,
    every: str | None = None,
) -> StreamingQuery:
    """Idempotently append pages to the `api_pages` table in `folder` for ingest runs to read."""

    def write_batch(pages: DataFrame, _: int) -> None:
        with temporary(pages) as materialized_df:
            append_missing(materialized_df, f"{folder}/api_pages.parquet", ["page_id"])

    return start(
        read_pages(spark, source).writeStream.foreachBatch(write_batch),
        folder,
        "pages",
        every,
    )
