"""Batch delivery by feed and hour, with a persistent dead-letter store for repeated failures.

    {root}/dead_letters/            dead-lettered envelopes and the IDs of all attempted events
    {root}/receipts/                delivery outcome per batch and run
    {root}/queue_depths.parquet/    dead-lettered batch count per feed after each run, for alerting

A run commits when it writes its batch to `dead_letters`. A run that fails before then leaves the
store unchanged and its batches are retried, so delivery is at-least-once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.times import HOUR, bin_start, utc
from auditlake.operators.dedupe import ARRIVAL_ORDER, EVENT_KEY
from auditlake.operators.joins import broadcast_if_fits, lookup_join
from auditlake.operators.places import select_rows
from auditlake.sinks.delivery import BATCH_KEY, MAX_ATTEMPTS, Receiver, deliver_batches
from auditlake.sinks.envelopes import MAX_BATCH_BYTES, envelope_json
from auditlake.storage.event_table import EventTable
from auditlake.storage.folders import COMPRESSION_OPTIONS, temporary
from auditlake.storage.tables import BatchTable, append_missing
from auditlake.vocabulary import POLLED_FEEDS

# A batch expires and is no longer retried this long after it was first dead-lettered.
MAX_DEAD_LETTER_AGE = timedelta(days=14)

DELIVERED = "delivered"
PARKED = "parked"
EXPIRED = "expired"

_DEAD_LETTER_SCHEMA = (
    "vendor string, event_id string, ingest_time timestamp, sequence string, batch_hour timestamp,"
    " first_offered timestamp, envelope string, last_error string"
)
_RECEIPT_SCHEMA = (
    "vendor string, batch_hour timestamp, first_offered timestamp, run_time timestamp,"
    " event_count bigint, attempts bigint, outcome string, last_error string, run bigint"
)


@dataclass(frozen=True)
class DeadLetterStore:
    """Dead-letter store at `root`. Queue depth metrics are labeled with `deployment`."""

    spark: SparkSession
    root: str
    feeds: Sequence[str] = POLLED_FEEDS
    deployment: str = "delivery"

    def deliver(
        self,
        events: DataFrame,
        receiver: Receiver,
        run_time: datetime,
        max_attempts: int = MAX_ATTEMPTS,
        part_bytes: int = MAX_BATCH_BYTES,
    ) -> DataFrame:
        """Deliver new `events`, retry or expire dead letters, and return the run's receipts.

        Each batch gets up to `max_attempts` in this run and is dead-lettered if all fail. Late
        events for an hour that was already attempted form a separate batch. Nothing is sent if
        receipts already exist for a run at or after `run_time`.
        """
        run_time = utc(run_time)
        is_first_run = self._letters().last_batch() < 0
        if (
            is_first_run
            or self.receipts().filter(F.col("run_time") >= run_time).isEmpty()
        ):
            self._run(events, receiver, run_time, max_attempts, part_bytes)
        receipts = self.receipts().filter(F.col("run_time") == run_time)
        if not is_first_run:
            self._letters().purge(
                receipts.filter(F.col("outcome") != PARKED).select(*BATCH_KEY)
            )
        self._report_depths(run_time)
        return receipts

    def receipts(self) -> DataFrame:
        """Return one row per run and attempted or expired batch, with cumulative `attempts`."""
        is_committed = F.col("run") <= self._letters().last_batch()
        return self._receipts().read().filter(is_committed).drop("run", "batch")

    def letters(self) -> DataFrame:
        """Return the dead-lettered envelopes with their batch's `attempts` and `last_error`."""
        batches = self._parked().select(*BATCH_KEY, "attempts", "last_error")
        return lookup_join(
            self._letters().read().drop("last_error", "batch"), batches, BATCH_KEY
        )

    def depths(self) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/queue_depths.parquet")

    def _run(
        self,
        events: DataFrame,
        receiver: Receiver,
        now: datetime,
        max_attempts: int,
        part_bytes: int,
    ) -> None:
        dead_letters = self._letters()
        receipts = self._receipts()
        run_id = dead_letters.last_batch() + 1
        incoming = events.select(
            *(*EVENT_KEY, *ARRIVAL_ORDER),
            bin_start("ingest_time", HOUR).alias("batch_hour"),
            F.lit(now).alias("first_offered"),
            envelope_json().alias("envelope"),
            F.lit(0).cast("long").alias("attempts"),
        )
        with temporary(incoming, COMPRESSION_OPTIONS) as incoming:
            new_events = (
                select_rows(incoming, dead_letters.unseen) if run_id else incoming
            )
            to_retry = self.letters().filter(
                F.col("first_offered") > now - MAX_DEAD_LETTER_AGE
            )
            outbox = new_events.unionByName(to_retry.drop("last_error"))
            outcome = F.when(F.col("accepted"), DELIVERED).otherwise(PARKED)
            attempted = deliver_batches(outbox, receiver, max_attempts, part_bytes)
            expired = self._parked().join(
                to_retry.select(*BATCH_KEY).distinct(), list(BATCH_KEY), "anti"
            )
            results = attempted.withColumn("outcome", outcome).unionByName(
                expired.withColumn("outcome", F.lit(EXPIRED)), allowMissingColumns=True
            )
            run_receipts = results.withColumns(
                {"run_time": F.lit(now), "run": F.lit(run_id)}
            )
            receipts.append(run_receipts, replacing=[f"run={run_id}"])
            failed = broadcast_if_fits(
                self._parked(run_id).select(*BATCH_KEY, "last_error")
            )
            dead_letters.add(
                lookup_join(new_events, failed, BATCH_KEY), new_events, run_id
            )

    def _report_depths(self, run_time: datetime) -> None:
        receipts = self.receipts().filter(F.col("run_time") <= run_time)
        batches = receipts.groupBy(*BATCH_KEY).agg(
            F.max_by("outcome", "run_time").alias("outcome")
        )
        feeds = self.spark.range(1).select(
            F.explode(F.lit(list(self.feeds))).alias("vendor")
        )
        depths = (
            batches.unionByName(feeds, allowMissingColumns=True)
            .groupBy(F.lit(self.deployment).alias("deployment"), "vendor")
            .agg(
                F.lit(run_time).alias("sampled_at"),
                F.count_if(_is_dead_lettered()).alias("depth"),
            )
        )
        append_missing(depths, f"{self.root}/queue_depths.parquet", depths.columns[:3])

    def _parked(self, run_id: int | None = None) -> DataFrame:
        """Return the receipts of dead-lettered batches as of `run_id` (default: the latest run).

        Every run writes a receipt for each dead-lettered batch, so only one run needs to be read.
        """
        run_id = self._letters().last_batch() if run_id is None else run_id
        return self._receipts().read([f"run={run_id}"]).filter(_is_dead_lettered())

    def _letters(self) -> EventTable:
        return EventTable(self.spark, f"{self.root}/dead_letters", _DEAD_LETTER_SCHEMA)

    def _receipts(self) -> BatchTable:
        return BatchTable(self.spark, f"{self.root}/receipts", _RECEIPT_SCHEMA, ["run"])


def deliver_or_dead_letter(
    events: DataFrame,
    receiver: Receiver,
    root: str,
    max_attempts: int = MAX_ATTEMPTS,
    part_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Run one delivery at the current time using the store at `root` and return its receipts.

    The `parked` outcome is reported as `dead_letter`.
    """
    store = DeadLetterStore(events.sparkSession, root)
    receipts = store.deliver(
        events, receiver, datetime.now(UTC), max_attempts, part_bytes
    )
    return receipts.replace(PARKED, "dead_letter", "outcome")


def _is_dead_lettered() -> Column:
    return F.col("outcome") == PARKED
