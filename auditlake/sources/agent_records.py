"""Stored agent telemetry: one row per log record, with a list of attributes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.attributes import get_attribute
from auditlake.functions.times import from_unix_nanos
from auditlake.vocabulary import TELEMETRY_FEED

_CONTENT_COLUMNS = ("time_unix_nano", "body", "attributes", "resource", "scope_name")


def agent_records(agent_events: DataFrame) -> DataFrame:
    """Add `event_time` and the attributes every analysis needs. Supports streaming DataFrames."""
    return agent_events.withColumns(
        {
            "event_time": from_unix_nanos(F.col("time_unix_nano")),
            "event_type": get_attribute("event.name"),
            "user_email": get_attribute("user.email"),
            "prompt_id": get_attribute("prompt.id"),
        }
    )


def as_events(records: DataFrame) -> DataFrame:
    """Convert each record to a telemetry feed event, using `record_id` as the event ID."""
    return records.select(
        F.lit(TELEMETRY_FEED).alias("vendor"),
        F.col("record_id").cast("string").alias("event_id"),
        "event_time",
        F.col("received_at").alias("ingest_time"),
        "event_type",
        "user_email",
        _payload().alias("raw"),
    )


def standardize(records: DataFrame) -> DataFrame:
    """Deduplicate records into standard events, using a content hash as the event ID.

    The store assigns a new `record_id` to a resent record, so only content can identify duplicates.
    """
    return (
        records.groupBy(
            F.sha2(_payload(), 256).alias("event_id"),
            "event_time",
            "event_type",
            "user_email",
            F.col("prompt_id").alias("correlation_id"),
            F.col("body").alias("content_text"),
        )
        .agg(
            F.min("record_id").alias("record_id"),
            F.min("received_at").alias("ingest_time"),
            F.count("*").alias("copies"),
        )
        .select(
            "record_id",
            F.lit(TELEMETRY_FEED).alias("vendor"),
            "event_id",
            "event_time",
            "ingest_time",
            "event_type",
            "user_email",
            "correlation_id",
            "content_text",
            "copies",
        )
    )


def _payload():
    return F.to_json(F.struct(*_CONTENT_COLUMNS), {"ignoreNullFields": "false"})
