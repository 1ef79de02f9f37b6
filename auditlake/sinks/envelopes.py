"""Build and batch event envelopes for an HTTP log collector."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.json_text import build_json_array
from auditlake.operators.dedupe import EVENT_KEY
from auditlake.operators.ordered import with_position
from auditlake.storage.folders import materialize

# Events must be normalized with these fields before they can be wrapped in envelopes.
ENVELOPE_FIELDS = ("envelope_time", "envelope_event")

MAX_BATCH_BYTES = 4 * 1024 * 1024
EVENTS_PER_FLUSH = 1000


def product_name(product: str = "audit_log") -> Column:
    """Return the product name under which the collector stores a feed's events."""
    return F.concat("vendor", F.lit(f"_{product}"))


def envelope_header(product: str = "audit_log") -> Column:
    return F.struct(
        F.col("vendor").alias("_vendor"),
        product_name(product).alias("_product"),
        F.col("envelope_time").alias("_time"),
        F.col("envelope_event").alias("_event"),
    )


def build_envelopes(events: DataFrame, product: str = "audit_log") -> DataFrame:
    """Return each event's envelope fields as columns."""
    with_header = events.select(
        F.inline(F.array(envelope_header(product))), "event_id", "raw"
    )
    return with_header.selectExpr(
        "_vendor", "event_id", "_product", "_time", "_event", "raw AS event"
    )


def envelope_json(product: str = "audit_log") -> Column:
    """Serialize an envelope as compact JSON, embedding the payload verbatim under `event`."""
    header = F.to_json(envelope_header(product), {"ignoreNullFields": "false"})
    return F.concat(F.rtrim(header, F.lit("}")), F.lit(',"event":'), "raw", F.lit("}"))


def extract_payload(envelope_col: str = "envelope") -> Column:
    """Extract the exact payload `envelope_json` embedded. Relies on header values being escaped."""
    start = F.instr(envelope_col, ',"event":') + len(',"event":')
    return F.substr(envelope_col, start, F.length(envelope_col) - start)


def order_for_delivery(events: DataFrame) -> DataFrame:
    """Add `position`, a 1-based row number within each feed, oldest event first."""
    return with_position(events, ["vendor"], ["event_time", "event_id"])


def pack_batches(
    events: DataFrame,
    max_bytes: int = MAX_BATCH_BYTES,
    flush_size: int = EVENTS_PER_FLUSH,
) -> DataFrame:
    """Pack each feed's envelopes into JSON arrays in delivery order.

    Events are grouped into flushes of `flush_size`, which are packed independently in parallel. A
    batch ends when the next envelope would take it over `max_bytes`; an oversized envelope gets its
    own batch. Returns one row per batch: `vendor, flush_no, batch_no, name, body, events`. Sorting
    and packing use IDs and sizes; payloads are only joined back at the end.
    """
    outbox = events.select(*EVENT_KEY, "event_time", envelope_json().alias("envelope"))
    envelope_bytes = F.octet_length("envelope").cast("long")
    outbox = materialize(outbox.withColumn("envelope_bytes", envelope_bytes))
    return (
        assign_batches(outbox.drop("envelope"), max_bytes, flush_size)
        .join(outbox.select(*EVENT_KEY, "envelope"), list(EVENT_KEY))
        .groupBy("vendor", "flush_no", "batch_no")
        .agg(
            F.sort_array(F.collect_list(F.struct("position", "envelope"))).alias(
                "contents"
            ),
            F.collect_list(F.struct("event_id", "position", "envelope_bytes")).alias(
                "events"
            ),
        )
        .withColumns(
            {
                "name": F.format_string(
                    "%s/%012d-%04d", "vendor", "flush_no", "batch_no"
                ),
                "body": build_json_array(F.col("contents.envelope")),
            }
        )
        .drop("contents")
    )


def assign_batches(
    event_sizes: DataFrame, max_bytes: int, flush_size: int
) -> DataFrame:
    """Assign `position, flush_no, batch_no` to deduplicated events, packing by `envelope_bytes`."""
    flush_no = F.expr(f"(position - 1) div {int(flush_size)} + 1").alias("flush_no")
    items = F.sort_array(
        F.collect_list(F.struct("position", "event_id", "envelope_bytes"))
    )
    batch_no = F.size(
        F.filter("starts", lambda start: start <= F.col("position"))
    ).cast("long")
    return (
        order_for_delivery(event_sizes)
        .groupBy("vendor", flush_no)
        .agg(items.alias("items"), _batch_starts(items, max_bytes).alias("starts"))
        .select("vendor", "flush_no", "starts", F.inline("items"))
        .withColumn("batch_no", batch_no)
        .drop("starts")
    )


def _batch_starts(items: Column, max_bytes: int) -> Column:
    """Return the start position of each batch using greedy packing."""

    def add_item(acc: Column, item: Column) -> Column:
        item_bytes = item["envelope_bytes"]
        same_batch_state = acc.withField("filled", acc["filled"] + item_bytes)
        new_batch_state = F.struct(
            F.array_append(acc["starts"], item["position"]).alias("starts"),
            item_bytes.alias("filled"),
        )
        return F.when(
            acc["filled"] + item_bytes <= max_bytes, same_batch_state
        ).otherwise(new_batch_state)

    initial_state = F.expr(
        "named_struct('starts', CAST(array() AS ARRAY<BIGINT>), 'filled', CAST(NULL AS BIGINT))"
    )
    return F.aggregate(items, initial_state, add_item, lambda acc: acc["starts"])
