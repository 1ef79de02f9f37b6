"""Message content analytics: data loss prevention (DLP), redaction, conversations, chat volume."""

from collections.abc import Mapping
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake import vocabulary as V
from auditlake.analytics import conditions
from auditlake.analytics.reports import sort_newest_first
from auditlake.functions.times import HOUR, count_per_bin

# Applied in order. A `card` match is replaced with `[CARD]` and counted in `card_hits`.
REDACTION_PATTERNS = {
    "card": V.CARD_PATTERN,
    "ssn": V.SSN_PATTERN,
    "secret": V.SECRET_PATTERN,
}


def prompt_with_card_number() -> Column:
    """Match chat prompts against the card number regex, without checksum validation."""
    return conditions.chat_prompt() & F.col("content_text").rlike(V.CARD_PATTERN)


def dlp_card_numbers(events: DataFrame) -> DataFrame:
    """Return chat prompts that contain a possible payment card number."""
    columns = [
        "event_id",
        "event_time",
        "user_email",
        "organization_id",
        "content_text",
    ]
    return events.filter(prompt_with_card_number()).select(*columns)


def dlp_secrets(
    records: DataFrame, markers: tuple[str, ...] = V.SECRET_MARKERS
) -> DataFrame:
    """Return telemetry records whose body contains any of `markers`."""
    has_marker = reduce(or_, map(F.col("body").contains, markers))
    return records.filter(has_marker).select(
        "record_id", "event_time", "user_email", "body"
    )


def redact(
    events: DataFrame, patterns: Mapping[str, str] = REDACTION_PATTERNS
) -> DataFrame:
    """Return events with text, replacing `content_text` and `raw` with masked text and hit counts."""
    redacted = (
        events.filter(F.col("content_text").isNotNull())
        .withColumnRenamed("content_text", "redacted_text")
        .drop("raw")
    )
    for name, pattern in patterns.items():
        text = F.col("redacted_text")
        hits_column = f"{name}_hits"
        masked = F.when(
            F.col(hits_column) > 0, F.regexp_replace(text, pattern, f"[{name.upper()}]")
        )
        redacted = redacted.withColumn(
            hits_column, F.regexp_count(text, F.lit(pattern)).cast("long")
        )
        redacted = redacted.withColumn("redacted_text", masked.otherwise(text))
    return redacted


def is_message_for_user(email: str, user_id: str) -> Column:
    """Match a user's messages by email in the chats feed and by user ID in conversation logs."""
    in_chats = conditions.vendor_in(V.CHATS_FEED) & (F.col("user_email") == email)
    return in_chats | (
        conditions.vendor_in(V.LOGS_FEED) & (F.col("user_id") == user_id)
    )


def user_conversations(events: DataFrame, email: str, user_id: str) -> DataFrame:
    """Return all messages a user sent or received on both platforms, newest first."""
    columns = [
        "event_id",
        "event_time",
        "conversation_id",
        "role",
        "model",
        "content_text",
    ]
    return sort_newest_first(
        events.filter(is_message_for_user(email, user_id)).select("vendor", *columns)
    )


def detect_chat_volume_spikes(
    events: DataFrame, threshold: int = 100, *extra_aggs: Column
) -> DataFrame:
    """Return hours in which a user sent more than `threshold` prompts, with any `extra_aggs`.

    Supports streaming.
    """
    prompts = events.filter(conditions.chat_prompt())
    counts = count_per_bin(prompts, ["user_id"], "message_count", HOUR, extra_aggs)
    return counts.filter(F.col("message_count") > threshold).withColumnRenamed(
        "bin_start", "hour"
    )
