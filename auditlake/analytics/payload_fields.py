"""Profile each feed's payload fields to detect schema drift before it breaks detection rules."""

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from auditlake.operators.joins import lookup_join
from auditlake.storage.folders import materialize

_ROOT = "$"
_JSON_TYPES = {
    dict: "object",
    list: "array",
    str: "string",
    float: "number",
    bool: "boolean",
    type(None): "null",
}
_FIELD_COUNTS_TYPE = pa.struct(
    dict.fromkeys(("vendor", "path", "json_type"), pa.string())
    | dict.fromkeys(("value_count", "event_count"), pa.int64())
    | dict.fromkeys(("first_seen", "last_seen"), pa.timestamp("us", "UTC"))
)


def profile_fields(events: DataFrame) -> DataFrame:
    """Profile deduplicated event payloads, returning one row per `vendor`, `path` and `json_type`.

    Paths have the form `$/message/content[]/text`. `value_count` counts occurrences, `event_count`
    counts events with at least one, and `share` is their fraction of the feed's events.
    `first_seen` and `last_seen` are ingest times. `mixed` flags paths with multiple non-null types.
    """
    field_stats = materialize(
        events.select("vendor", F.unix_micros("ingest_time"), "raw")
        .mapInArrow(_count_fields_in_batches, from_arrow_type(_FIELD_COUNTS_TYPE))
        .groupBy("vendor", "path", "json_type")
        .agg(
            F.sum("value_count").alias("value_count"),
            F.sum("event_count").alias("event_count"),
            F.min("first_seen").alias("first_seen"),
            F.max("last_seen").alias("last_seen"),
        )
    )
    is_root = F.col("path") == _ROOT
    feed_totals = field_stats.where(is_root).select(
        "vendor", F.col("event_count").alias("feed_events")
    )
    type_count = F.count_if(F.col("json_type") != "null").over(
        Window.partitionBy("vendor", "path")
    )
    return lookup_join(field_stats.where(~is_root), feed_totals, ["vendor"]).select(
        *("vendor", "path", "json_type", "value_count", "event_count"),
        (F.col("event_count") / F.col("feed_events")).alias("share"),
        *("first_seen", "last_seen"),
        (type_count > 1).alias("mixed"),
    )


def _count_fields_in_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate field counts within each batch, since a batch has few distinct fields."""
    for batch in batches:
        field_stats = {}
        for vendor, ingest_time, payload in zip(
            *batch.to_pydict().values(), strict=True
        ):
            for field, count in _count_payload_fields(payload).items():
                value_count, event_count, first_seen, last_seen = field_stats.get(
                    (vendor, field), (0, 0, ingest_time, ingest_time)
                )
                time_range = min(first_seen, ingest_time), max(last_seen, ingest_time)
                field_stats[vendor, field] = (
                    value_count + count,
                    event_count + 1,
                    *time_range,
                )
        rows = [
            (vendor, *field, *stats) for (vendor, field), stats in field_stats.items()
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, _FIELD_COUNTS_TYPE))


def _count_payload_fields(payload: str) -> Counter[tuple[str, str]]:
    """Count values by path and JSON type, in Python as Spark cannot traverse arbitrary nesting."""
    counts = Counter()
    stack = [(_ROOT, json.loads(payload, parse_int=float))]
    while stack:
        path, value = stack.pop()
        counts[path, _JSON_TYPES[type(value)]] += 1
        if isinstance(value, dict):
            keys = (key.encode(errors="replace").decode() for key in value)
            stack += zip((f"{path}/{key}" for key in keys), value.values(), strict=True)
        elif isinstance(value, list):
            stack += ((f"{path}[]", element) for element in value)
    return counts
