"""Convert events to bus messages with a payload body and routing attributes for subscribers."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.storage.folders import Folder
from auditlake.storage.horizon import Horizon
from auditlake.storage.tables import append_missing


def to_messages(events: DataFrame) -> DataFrame:
    """Build one message per event. Events must be normalized with the `attributes` field.

    Message IDs are derived from the event key, so republishing an event produces the same ID.
    """
    return events.select(
        F.concat_ws(":", "vendor", "event_id").alias("message_id"),
        "vendor",
        F.col("ingest_time").alias("publish_time"),
        F.col("raw").cast("binary").alias("value"),
        "attributes",
    )


def append_messages(
    messages: DataFrame, path: str, vendor: str, subscription: str = "analytics"
) -> DataFrame:
    """Append a feed's new messages to the table and return all messages for that feed.

    The table is partitioned by feed and date. Each feed writes only to its own partition, so feeds
    can append concurrently. Dates before the retention horizon are neither written nor returned.
    """
    horizon = Horizon.of(Folder(messages.sparkSession, path))
    incoming_df = horizon.unexpired(messages, "publish_time").select(
        "message_id",
        F.concat_ws("-", "vendor", F.lit(subscription)).alias("subscription_name"),
        "publish_time",
        F.col("value").cast("string").alias("data"),
        F.to_json("attributes").alias("attributes"),
        F.to_date("publish_time").alias("publish_date"),
    )
    stored_df = append_missing(
        incoming_df, f"{path}/vendor={vendor}", ["message_id"], "publish_date"
    )
    return horizon.unexpired(
        stored_df.withColumn("vendor", F.lit(vendor)), "publish_time"
    )


def routing_columns(messages: DataFrame, attribute_names: list[str]) -> DataFrame:
    """Select the event ID, publish time and given attributes from `append_messages` output."""
    attributes = F.from_json(
        "attributes", ", ".join(f"{name} string" for name in attribute_names)
    )
    return messages.select(
        published_event_id(), "publish_time", F.inline(F.array(attributes))
    )


def published_event_id() -> Column:
    """Extract `event_id` from the `message_id` of a row written by `append_messages`."""
    return F.substr("message_id", F.length("vendor") + 2).alias("event_id")
