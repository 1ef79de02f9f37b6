"""Deduplicated event table that keeps each event's earliest arrival and indexes every id seen."""

import json
from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.operators.dedupe import ARRIVAL_ORDER, EVENT_KEY, drop_seen
from auditlake.storage.folders import Folder, temporary
from auditlake.storage.horizon import Horizon
from auditlake.storage.id_files import IdIndex
from auditlake.storage.tables import LAYOUT, BatchTable, Generation, distinct_values

_INDEX = IdIndex(
    "vendor string, event_id string, held struct<ingest_time:timestamp, sequence:string>,"
    " held_in string",
    EVENT_KEY,
)
_IDS_FOLDER = "_ids"


class EventTable(BatchTable):
    """A `BatchTable` that commits an index of ids, arrival order and partitions with each batch.

    New events are deduplicated against the index, never the rows, so the cost of a batch scales
    with its own size. Ids are retained after a purge, so a later duplicate cannot restore an event.
    """

    def unseen(self, events: DataFrame) -> DataFrame:
        """Return the `events` whose ids are not in the index. `events` must be materialized."""
        return drop_seen(events, self.ids_for(events))

    def ids_for(self, events: DataFrame) -> DataFrame:
        """Return a subset of the index that includes all entries for the materialized `events`."""
        last_batch = self.last_batch()
        names = self._side_folders(self._generation(last_batch), last_batch)
        return _INDEX.read_for(events, [f"{self.folder.path}/{name}" for name in names])

    def rivals(self, events: DataFrame) -> DataFrame:
        """Return the ids of materialized, deduplicated `events` that are already in the index.

        If the incoming event arrived earlier, `displaced_from` is the existing row's partition.
        """
        incoming = events.select(*EVENT_KEY, F.struct(*ARRIVAL_ORDER).alias("arrival"))
        matches = incoming.join(self.ids_for(events), list(EVENT_KEY)).groupBy(
            *EVENT_KEY
        )
        stale_partition = F.when(
            F.min("arrival") < F.min("held"), F.min_by("held_in", "held")
        )
        return matches.agg(stale_partition.alias("displaced_from"))

    def add(
        self,
        df: DataFrame,
        events_to_index: DataFrame,
        batch: int | None = None,
        replacing: Collection[str] = (),
    ) -> None:
        """Append the unexpired rows of `df`, and add `events_to_index` to the index."""
        index_cols = F.struct(*ARRIVAL_ORDER).alias("held"), self.partition().alias(
            "held_in"
        )

        def write_ids(staging: Folder) -> None:
            _INDEX.write(
                events_to_index.select(*EVENT_KEY, *index_cols), staging / _IDS_FOLDER
            )

        self.append(Horizon.of(self.folder).unexpired(df), batch, replacing, write_ids)

    def merge(self, events: DataFrame) -> None:
        """Upsert materialized, deduplicated events, keeping the earliest arrival of each.

        Input in arrival order only appends files. A partition is rewritten only if one of its rows
        is superseded by a duplicate that arrived earlier.
        """
        if self.last_batch() < 0:
            return self.add(events, events)
        with temporary(self.rivals(events)) as matches:
            upserts = select_upserts(events, matches)
            superseded = select_superseded(matches)
            partitions = distinct_values(superseded, F.col("displaced_from"))
            retained = drop_seen(self.read(partitions).drop("batch"), superseded)
            self.add(
                upserts.unionByName(retained) if partitions else upserts,
                upserts,
                replacing=partitions,
            )

    def _side_folders(self, generation: Generation, last_batch: int) -> list[str]:
        recent = (
            f"batch={batch}/{_IDS_FOLDER}"
            for batch in range(generation.through + 1, last_batch + 1)
        )
        return [*generation.side_folders, *recent]

    def _merge_side_folders(self, names: Collection[str], staging: Folder) -> str:
        paths = [f"{self.folder.path}/{name}" for name in names]
        _INDEX.write(_INDEX.read(self.spark, paths), staging / _IDS_FOLDER)
        return _IDS_FOLDER


def select_upserts(events: DataFrame, matches: DataFrame) -> DataFrame:
    """Return the events that are new or supersede an existing row, given their index `matches`."""
    return drop_seen(events, matches.filter(F.col("displaced_from").isNull()))


def select_superseded(matches: DataFrame) -> DataFrame:
    return matches.filter(F.col("displaced_from").isNotNull())


def open_table(spark: SparkSession, path: str) -> BatchTable:
    """Open the table at `path` with the table type and schema it was created with."""
    layout = json.loads(Folder(spark, path).read_text(LAYOUT))
    table_cls = EventTable if layout["kind"] == EventTable.__name__ else BatchTable
    return table_cls(
        spark, path, StructType.fromJson(layout["schema"]), layout["partition_by"]
    )


def find_tables(root: Folder, pattern: str) -> list[BatchTable]:
    """Return the tables whose paths relative to `root` match a glob such as `quarantine/*`."""
    names = (
        name.removesuffix(f"/{LAYOUT}") for name in root.glob(f"{pattern}/{LAYOUT}")
    )
    return [open_table(root.spark, f"{root.path}/{name}") for name in names]
