"""Streaming alert rules over a deduplicated event table, sharing code with the batch detections.

One `Deduplicator` can feed any number of rules. A rule's state is one count per time bin and
entity, or the few rows eligible for a join. State is retained indefinitely by default, because
audit events can arrive days late and must still be counted. An upstream `WatermarkFilter` bounds
the state and quarantines late events.
"""

from collections.abc import Callable, Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from auditlake.analytics import access, agents, conditions, content, health
from auditlake.functions.times import HOUR, bin_start
from auditlake.operators.dedupe import top_n_per_key
from auditlake.operators.joins import lookup_join
from auditlake.storage.folders import temporary
from auditlake.storage.tables import BatchTable
from auditlake.streaming.runtime import ParquetSink, start
from auditlake.streaming.screen import WatermarkFilter

EventSource = BatchTable | WatermarkFilter

JOIN_SALTS = 8

_FIRST_BATCH = "first_batch"


class StreamingAggregate:
    """Upserts a streaming aggregate into `{root}/{name}`, one row per key.

    The first of `keys` is the bin start time; a micro-batch rewrites only the dates it affects.
    `enrich` may add the columns declared in `extra_fields` to updated rows before they are written.
    """

    def __init__(
        self,
        counts: DataFrame,
        keys: Sequence[str],
        root: str,
        name: str,
        enrich: Callable[[DataFrame], DataFrame] | None = None,
        extra_fields: Sequence[StructField] = (),
    ):
        self._counts = counts.withColumn("day", F.to_date(keys[0]))
        self._keys = keys
        self._root = root
        self.name = name
        self._complete = enrich
        schema = StructType([*self._counts.schema, *extra_fields])
        self._table = BatchTable(counts.sparkSession, f"{root}/{name}", schema, ["day"])

    def start(self, trigger_interval: str | None = None) -> StreamingQuery:
        writer = self._counts.writeStream.outputMode("update").foreachBatch(
            self._upsert
        )
        return start(writer, self._root, self.name, trigger_interval)

    def read(self) -> DataFrame:
        return self._table.read().drop("day", "batch", _FIRST_BATCH)

    def _upsert(self, updates: DataFrame, batch_id: int) -> None:
        with ExitStack() as stack:
            # Materialize first, because every action on a micro-batch would update the state again.
            updates = stack.enter_context(temporary(updates))
            if self._complete:
                updates = stack.enter_context(temporary(self._complete(updates)))
            self._table.upsert(updates, self._keys, batch_id)


def api_heartbeat(events: EventSource, root: str) -> StreamingAggregate:
    """Count audit API reads per five-minute bin and API key."""
    counts = health.heartbeat_per_key(events.read_stream())
    return StreamingAggregate(
        counts, ["bin_start", "api_key_id"], root, "api_heartbeat"
    )


def failed_login_alerts(
    events: EventSource, root: str, threshold: int = 5
) -> StreamingAggregate:
    """Alert when a user has more than `threshold` failed logins in a five-minute bin."""
    counts = access.failed_login_bursts(events.read_stream(), threshold)
    return StreamingAggregate(
        counts, ["bin_start", "vendor", "user_email"], root, "failed_login_alerts"
    )


def chat_spike_alerts(
    events: EventSource, root: str, threshold: int = 100
) -> StreamingAggregate:
    """Alert when an account sends more than `threshold` prompts in an hourly bin.

    `raised_at` is the ingest time of the prompt that crossed the threshold. It is looked up only
    for the few alerting groups, scanning the batches since their first prompt, so the state does
    not have to hold ingest times for every group.
    """
    group_key = F.struct("hour", "user_id").alias("group")

    def with_raised_at(alerts: DataFrame) -> DataFrame:
        (min_batch_id,) = alerts.agg(F.min(_FIRST_BATCH)).first()
        if min_batch_id is None:
            return alerts.withColumn("raised_at", F.lit(None).cast("timestamp"))
        prompts = (
            events.read_since(min_batch_id)
            .filter(conditions.chat_prompt())
            .withColumn("hour", bin_start("event_time", HOUR))
            .select(group_key, "ingest_time")
        )
        alert_prompts = lookup_join(prompts, alerts.select("*", group_key), ["group"])
        ranked_prompts = top_n_per_key(
            alert_prompts, ["group"], ["ingest_time"], threshold + 1, "rank"
        )
        triggering_prompts = ranked_prompts.filter(F.col("rank") == threshold + 1)
        return triggering_prompts.select(
            *alerts.columns, F.col("ingest_time").alias("raised_at")
        )

    first_batch = F.min("batch").alias(_FIRST_BATCH)
    counts = content.detect_chat_volume_spikes(
        events.read_stream(), threshold, first_batch
    )
    keys = ["hour", "user_id"]
    extra_fields = [StructField("raised_at", TimestampType())]
    return StreamingAggregate(
        counts, keys, root, "chat_spike_alerts", with_raised_at, extra_fields
    )


def costly_call_alerts(
    records: DataFrame, events: EventSource, root: str, num_salts: int = JOIN_SALTS
) -> ParquetSink:
    """Alert on actions that follow a costly call in the `records` stream, in any arrival order.

    The join is salted: a user's calls in one bin are spread over `num_salts` tasks, and the few
    actions are replicated to each. `num_salts` must not change for an existing checkpoint. To bound
    the state, `records` must also come from a `WatermarkFilter`.
    """
    pairs = agents.costly_call_followups(records, events.read_stream(), salts=num_salts)
    return ParquetSink(pairs, root, "costly_call_alerts")
