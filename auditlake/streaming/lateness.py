"""Deduplicate the message stream with state bounded by the allowed lateness, without data loss.

Spark's built-in watermark advances per micro-batch, so the rows it drops depend on batch
boundaries. Here each feed has its own watermark, which advances with publish-time bins. It is the
maximum event time in earlier bins, ignoring events timestamped after their publish time.
"""

from collections.abc import Iterable
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.feeds import Feed, normalize
from auditlake.functions.times import FIVE_MINUTES, bin_start
from auditlake.operators.dedupe import (
    ARRIVAL_ORDER,
    EVENT_KEY,
    first_row_per_key,
    union_feeds,
)
from auditlake.operators.joins import lookup_join
from auditlake.operators.places import (
    ROW_POSITION_COLUMNS,
    filter_by_positions,
    with_row_positions,
)
from auditlake.session import run_concurrently
from auditlake.sources.messages import messages_to_records
from auditlake.storage.folders import COMPRESSION_OPTIONS, temporary
from auditlake.storage.tables import BatchTable
from auditlake.streaming.runtime import start
from auditlake.vocabulary import POLLED_FEEDS

_ID_SCHEMA = "vendor string, event_id string, event_time timestamp"
_EVENT_SCHEMA = f"{_ID_SCHEMA}, ingest_time timestamp, sequence string, raw string"
_WATERMARK_STATE_SCHEMA = (
    "vendor string, bin timestamp, watermark timestamp, newest timestamp,"
    " last struct<ingest_time:timestamp, sequence:string>"
)
_WHOLE_TABLE = [""]


class BoundedDeduplicator:
    """Routes each message of a publish-ordered stream to `accepted` or `set_aside`.

    A message's `cutoff` is its watermark minus `lateness`. It is quarantined with the first `reason`
    that applies: `unusable`; `future`, if its event time exceeds its publish time by more than
    `lateness`; `late`, if its event time is before its cutoff; `duplicate`, if an earlier occurrence
    passed these checks and has an event time at or after that cutoff. Older IDs can therefore be
    evicted. `remembered` records the number of IDs left in state after each batch.
    """

    def __init__(
        self,
        messages: DataFrame,
        root: str,
        lateness: timedelta = FIVE_MINUTES,
        feeds: Iterable[Feed | str] = POLLED_FEEDS,
    ):
        self._messages = messages
        self._root = root
        self._lateness = lateness
        self._feeds = [*feeds]

        def open_table(name: str, schema: str) -> BatchTable:
            return BatchTable(messages.sparkSession, f"{root}/{name}", schema)

        self.accepted = open_table("accepted", _EVENT_SCHEMA)
        self.set_aside = open_table(
            "set_aside", f"{_EVENT_SCHEMA}, cutoff timestamp, reason string"
        )
        self.remembered = open_table("remembered", "ids bigint")
        self._ids = open_table("state/ids", _ID_SCHEMA)
        self._clocks = open_table("state/clocks", _WATERMARK_STATE_SCHEMA)

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        writer = self._messages.writeStream.foreachBatch(self._judge)
        return start(writer, self._root, "bounded_dedupe", trigger_interval)

    def _judge(self, messages: DataFrame, batch_id: int) -> None:
        """Process a micro-batch against the previous batch's state, so retries are idempotent."""
        if batch_id <= self.remembered.last_batch():
            return
        records = normalize(messages_to_records(messages), self._feeds)
        records = records.select(
            *EVENT_KEY, "event_time", *ARRIVAL_ORDER, "reason", "raw"
        )
        with temporary(records, COMPRESSION_OPTIONS) as parsed_df:
            self._sort_out(with_row_positions(parsed_df), batch_id)
        self.remembered.append(
            self._ids.read().agg(F.count("*").alias("ids")), batch_id
        )

    def _sort_out(self, parsed_df: DataFrame, batch_id: int) -> None:
        """Classify messages without their payloads, then fetch those by row position on write."""
        watermark_state, seen_ids = (
            table.read(as_of=batch_id - 1) for table in (self._clocks, self._ids)
        )
        with (
            temporary(
                _drop_repeated_messages(parsed_df.drop("raw"), watermark_state),
                COMPRESSION_OPTIONS,
            ) as records,
            temporary(_with_watermarks(records, watermark_state)) as bins,
        ):
            cutoffs = bins.select("vendor", "bin", self._cutoff())
            validated_df = self._screened(
                lookup_join(records, cutoffs, ["vendor", "bin"])
            )
            with (
                temporary(
                    _aggregate_by_event_and_bin(validated_df, seen_ids),
                    COMPRESSION_OPTIONS,
                ) as event_bins,
                temporary(
                    _flag_duplicates(validated_df, event_bins), COMPRESSION_OPTIONS
                ) as classified_df,
            ):
                accepted_df = classified_df.filter("reason IS NULL")
                rejected_df = classified_df.filter("reason IS NOT NULL")
                watermark_state = first_row_per_key(bins, ["vendor"], [F.desc("bin")])
                run_concurrently(
                    parsed_df.sparkSession,
                    lambda: self.accepted.append(
                        filter_by_positions(parsed_df, accepted_df), batch_id
                    ),
                    lambda: self.set_aside.append(
                        _with_payloads(rejected_df, parsed_df), batch_id
                    ),
                    lambda: self._clocks.append(
                        watermark_state, batch_id, _WHOLE_TABLE
                    ),
                    lambda: self._ids.append(
                        self._recent(event_bins, watermark_state),
                        batch_id,
                        _WHOLE_TABLE,
                    ),
                )

    def _screened(self, records: DataFrame) -> DataFrame:
        is_usable = F.col("reason").isNull()
        event_time = F.col("event_time")
        reason = (
            F.when(~is_usable, "unusable")
            .when(event_time > F.col("ingest_time") + self._lateness, "future")
            .when(event_time < F.col("cutoff"), "late")
        )
        event_columns = {
            name: F.when(is_usable, F.col(name)) for name in ("event_id", "event_time")
        }
        return records.withColumns(event_columns | {"reason": reason})

    def _recent(self, event_bins: DataFrame, watermark_state: DataFrame) -> DataFrame:
        cutoffs = watermark_state.select("vendor", self._cutoff())
        with_cutoffs_df = lookup_join(event_bins.drop("cutoff"), cutoffs, ["vendor"])
        unexpired_df = with_cutoffs_df.filter(_is_within_cutoff(F.col("event_time")))
        return unexpired_df.groupBy(*EVENT_KEY).agg(
            F.max("event_time").alias("event_time")
        )

    def _cutoff(self) -> Column:
        return (F.col("watermark") - self._lateness).alias("cutoff")


def _drop_repeated_messages(
    records: DataFrame, watermark_state: DataFrame
) -> DataFrame:
    """Deduplicate messages by `sequence` and assign each to a time bin.

    Duplicate rows are adjacent, so only the last message from earlier batches can recur.
    """
    deduplicated_df = first_row_per_key(records, ["sequence"], ["ingest_time"])
    # Safe to broadcast: the watermark state has one row per feed.
    new_records = deduplicated_df.join(
        F.broadcast(watermark_state.select("last.sequence")), "sequence", "left_anti"
    )
    return new_records.withColumn("bin", bin_start("ingest_time", FIVE_MINUTES))


def _with_payloads(classified_df: DataFrame, parsed_df: DataFrame) -> DataFrame:
    return classified_df.join(
        filter_by_positions(parsed_df, classified_df).select(
            *ROW_POSITION_COLUMNS, "raw"
        ),
        list(ROW_POSITION_COLUMNS),
    )


def _with_watermarks(records: DataFrame, watermark_state: DataFrame) -> DataFrame:
    """Compute the watermark for each feed and bin.

    `watermark_state` summarizes each feed's latest processed bin and all earlier ones.
    """
    is_eligible = F.col("reason").isNull() & (
        F.col("event_time") <= F.col("ingest_time")
    )
    eligible_event_time = F.when(is_eligible, F.col("event_time"))
    arrival_order = F.struct(*ARRIVAL_ORDER)
    bins = union_feeds(
        records.select(
            "vendor",
            "bin",
            eligible_event_time.alias("newest"),
            arrival_order.alias("last"),
        ),
        watermark_state.select("vendor", "bin", "newest", "last"),
        watermark_state.select("vendor", F.col("watermark").alias("newest")),
    ).groupBy("vendor", "bin")
    bins = bins.agg(F.max("newest").alias("newest"), F.max("last").alias("last"))
    return bins.withColumn("watermark", _over_preceding_bins(F.max("newest"), "vendor"))


def _aggregate_by_event_and_bin(
    validated_df: DataFrame, seen_ids: DataFrame
) -> DataFrame:
    """Aggregate to one row per event and bin, so bursts of duplicates collapse before the shuffle.

    An event's rows in one bin share a cutoff and none is late, so only the first can be new.
    """
    grouped = validated_df.filter(F.col("reason").isNull()).groupBy(
        *EVENT_KEY, "bin", "cutoff"
    )
    first_sequence = F.min(F.struct(*ARRIVAL_ORDER))["sequence"].alias("sequence")
    bins = grouped.agg(first_sequence, F.max("event_time").alias("event_time"))
    bins = union_feeds(bins, seen_ids.drop("batch"))
    prior_event_time = _over_preceding_bins(F.max("event_time"), *EVENT_KEY)
    return bins.withColumn(
        "is_new", prior_event_time.isNull() | ~_is_within_cutoff(prior_event_time)
    )


def _flag_duplicates(validated_df: DataFrame, event_bins: DataFrame) -> DataFrame:
    new_events = event_bins.filter("is_new").select("sequence", "is_new")
    reason = F.coalesce("reason", F.when(F.col("is_new").isNull(), "duplicate"))
    return validated_df.join(new_events, "sequence", "left").withColumn(
        "reason", reason
    )


def _over_preceding_bins(aggregate: Column, *keys: str) -> Column:
    window = (
        Window.partitionBy(*keys)
        .orderBy("bin")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return aggregate.over(window)


def _is_within_cutoff(event_time: Column) -> Column:
    return F.col("cutoff").isNull() | (event_time >= F.col("cutoff"))
