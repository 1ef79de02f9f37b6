"""Deduplicate an at-least-once event stream into a table that can also be read as a stream."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.dedupe import (
    ARRIVAL_ORDER,
    EVENT_KEY,
    first_row_per_key,
    masked,
    unmask_rows,
)
from auditlake.storage.event_table import EventTable
from auditlake.storage.folders import temporary
from auditlake.storage.tables import BatchTable
from auditlake.streaming.runtime import start
from auditlake.streaming.screen import WatermarkFilter


class Deduplicator:
    """Appends the first occurrence of each event, if it satisfies `where`, to `{root}/events`.

    Each micro-batch is scanned and parsed once. Duplicates are ranked by arrival order, whereas
    `dropDuplicates` would keep an arbitrary one. The state is the table's own ID index. It commits
    with the rows and holds no payloads, and a small batch reads only a small part of it.

    Files must land in arrival order, since appended rows are final. IDs are retained indefinitely,
    because an event can be redelivered at any time. Input from a `WatermarkFilter` on `ingest_time`
    is already parsed and stored. Its IDs are kept in Spark's state store, bounded by the filter's
    watermark: duplicates further apart than the allowed lateness are treated as new events.
    """

    def __init__(
        self,
        source: DataFrame | WatermarkFilter,
        root: str,
        where: Column | None = None,
    ):
        self._is_screened = isinstance(source, WatermarkFilter)
        source = source.read_stream().drop("batch") if self._is_screened else source
        self._copies = masked(source, F.lit(True) if where is None else where)
        self._root, table_cls = root, BatchTable if self._is_screened else EventTable
        self.events = table_cls(
            source.sparkSession, f"{root}/events", source.schema.toDDL()
        )

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        if self._is_screened:
            ids = self._copies.select(*EVENT_KEY, "ingest_time")
            new_ids = ids.dropDuplicatesWithinWatermark(list(EVENT_KEY)).select(
                *EVENT_KEY
            )
            events_and_markers = self._copies.unionByName(
                new_ids, allowMissingColumns=True
            )
            writer = events_and_markers.writeStream.outputMode("update").foreachBatch(
                self._append_announced
            )
        else:
            writer = self._copies.writeStream.foreachBatch(self._append_unseen)
        return start(writer, self._root, "dedupe", trigger_interval)

    def _append_unseen(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.events.last_batch():
            with temporary(
                first_row_per_key(batch_df, EVENT_KEY, ARRIVAL_ORDER)
            ) as deduplicated_df:
                new_events = self.events.unseen(deduplicated_df)
                self.events.add(unmask_rows(new_events), new_events, batch_id)

    def _append_announced(self, batch_df: DataFrame, batch_id: int) -> None:
        """Append the first occurrence of each ID marked as new by a row with null `ingest_time`."""
        if batch_id <= self.events.last_batch():
            # Already committed before a crash, but the state store must still record these IDs.
            batch_df.write.format("noop").mode("append").save()
            return
        arrival_order = F.when(
            F.col("ingest_time").isNotNull(), F.struct(*ARRIVAL_ORDER)
        )
        new_events = (
            batch_df.groupBy(F.xxhash64(*EVENT_KEY), *EVENT_KEY)
            .agg(
                (F.count("*") > F.count(arrival_order)).alias("_new"),
                F.min_by(F.struct(*ARRIVAL_ORDER, "_wanted"), arrival_order).alias(
                    "_first"
                ),
            )
            .filter("_new")
            .select(*EVENT_KEY, "_first.*")
        )
        self.events.append(unmask_rows(new_events), batch_id)
