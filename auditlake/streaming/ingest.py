"""Continuously ingest feeds from their landing folders into the event store.

Each feed is a query with its own checkpoint, so it can fail or restart independently.
A micro-batch is a regular run of the store and shares its ledger with batch jobs. Since a feed
allows only one writer at a time, its stream also runs compaction between micro-batches.
"""

from collections.abc import Callable, Iterable
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.feeds import Feed, Listing, normalize, resolve_feeds
from auditlake.ingest.loading import forward_units
from auditlake.operators.dedupe import union_feeds
from auditlake.operators.joins import lookup_join, prefilter_history
from auditlake.storage.event_store import EventStore
from auditlake.storage.folders import temporary
from auditlake.storage.tables import BatchTable
from auditlake.streaming.runtime import read_landing, start

# One day of five-minute batches.
COMPACT_AFTER_RUNS = 288


def start_ingest(
    spark: SparkSession,
    feeds: Iterable[Feed | str],
    landing: str,
    root: str,
    every: str | None = None,
    max_bytes: int | None = None,
) -> dict[str, StreamingQuery]:
    """Start one query per feed from the tables under `landing` into the store at `root`.

    `max_bytes` rate-limits each table's input, as in `read_landing`.
    """
    read_source = partial(read_landing, spark, landing, max_bytes=max_bytes)
    return {
        feed.key: _start_feed(read_source, feed, root, every)
        for feed in resolve_feeds(feeds)
    }


def _start_feed(
    read_source: Callable[..., DataFrame], feed: Feed, root: str, every: str | None
) -> StreamingQuery:
    source = feed.landing
    stream = _pack_rows(read_source(source.table, source.schema), "row")
    if source.listing:
        pages = read_source("api_pages").filter(F.col("vendor") == feed.key)
        stream = union_feeds(stream, _pack_rows(pages, "page"))

    def ingest_batch(batch_df: DataFrame, batch: int) -> None:
        store = EventStore(batch_df.sparkSession, root)
        if batch <= store.state(feed.key).stream_batch:
            return
        with store.running(feed.key, "stream") as run:
            inputs = [_unpack_rows(batch_df, "row")]
            if source.listing:
                folder = f"{root}/listings/{feed.key}"
                inputs = _match_content_to_listing(
                    *inputs,
                    _unpack_rows(batch_df, "page"),
                    source.listing,
                    folder,
                    batch,
                )
            records = normalize(
                source.units(*inputs).withColumn("vendor", F.lit(feed.key)), [feed]
            )
            with temporary(records) as materialized_df:
                forward_units(
                    store,
                    replace(run, stream_batch=batch),
                    materialized_df,
                    supersede=True,
                )
        if run.run - run.ledger_from >= COMPACT_AFTER_RUNS:
            store.compact(feed.key)

    return start(stream.writeStream.foreachBatch(ingest_batch), root, feed.key, every)


def _match_content_to_listing(
    rows: DataFrame, pages: DataFrame, listing: Listing, folder: str, batch: int
) -> tuple[DataFrame, DataFrame]:
    """Return the content rows to process in this micro-batch and their candidate listing entries.

    Content that lands before its listing entry is buffered in a table until the entry arrives. It
    keeps its original arrival order, so it can supersede a duplicate forwarded in the meantime.
    Both tables are read as of the previous batch, so a retried batch gets the same rows.
    """
    spark = rows.sparkSession
    join_keys = [listing.key]
    incoming_entries = listing.entries(pages)
    incoming_content = rows.withColumn("landed_in", F.lit(batch))
    entries_table = BatchTable(spark, f"{folder}/entries", incoming_entries.schema)
    pending_table = BatchTable(
        spark, f"{folder}/waiting", incoming_content.schema, ["landed_in"]
    )

    existing_entries = prefilter_history(
        entries_table.read(as_of=batch - 1), incoming_entries, join_keys
    )
    entries_table.append(
        incoming_entries.join(existing_entries, join_keys, "left_anti"), batch
    )
    new_entry_keys = entries_table.read_since(batch).select(*join_keys)
    candidate_entries = prefilter_history(
        entries_table.read(), rows.select(*join_keys).union(new_entry_keys), join_keys
    )

    pending_df = pending_table.read(as_of=batch - 1)
    affected_partitions = pending_table.partitions_of(
        lookup_join(pending_df, new_entry_keys, join_keys, "left_semi")
    )
    affected_df = pending_table.read(affected_partitions, as_of=batch - 1).drop("batch")
    unmatched_df = lookup_join(
        incoming_content, candidate_entries.select(*join_keys), join_keys, "left_anti"
    ).unionByName(lookup_join(affected_df, new_entry_keys, join_keys, "left_anti"))
    pending_table.append(unmatched_df, batch, replacing=affected_partitions)
    matched_df = lookup_join(affected_df, new_entry_keys, join_keys, "left_semi").drop(
        "landed_in"
    )
    return rows.unionByName(matched_df), candidate_entries.drop("batch")


def _pack_rows(rows: DataFrame, kind: str) -> DataFrame:
    """Pack each row into one struct column so two tables can share a stream and its checkpoint."""
    return rows.select(F.struct("*").alias(kind))


def _unpack_rows(packed_df: DataFrame, kind: str) -> DataFrame:
    return packed_df.filter(F.col(kind).isNotNull()).select(f"{kind}.*")
