"""Parse chat listings, which identify changed chats, and transcripts, which hold full histories."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions import json_fields as J
from auditlake.functions.json_text import (
    array_elements,
    members_except,
    build_json_object,
    wrap,
)
from auditlake.functions.times import utc
from auditlake.operators.dedupe import first_row_per_key
from auditlake.operators.joins import lookup_join
from auditlake.sources.pages import parse_page_entries
from auditlake.sources.units import sortable_number, not_object_reason
from auditlake.vocabulary import CHATS_FEED

_TRANSCRIPT_PROBLEM = J.sql_expr(
    "IF(status_code <=> 200, {0}, 'failed_request')", J.parse_error_reason()
)


def parse_listings(pages: DataFrame) -> DataFrame:
    """Return one `chat_id, updated_at, ingest_time` row per listing that has an id."""
    fields = {"chat_id": J.text("id"), "updated_at": J.parse_rfc3339("updated_at")}
    entries = parse_page_entries(pages, CHATS_FEED, fields).filter(
        F.col("chat_id").isNotNull()
    )
    return entries.select(*fields, "ingest_time")


def listed_chats(pages: DataFrame) -> DataFrame:
    """Return the distinct `chat_id` values across all listings."""
    return parse_listings(pages).select("chat_id").distinct()


def filter_updated_between(
    listings: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the distinct `chat_id` values of listings with `updated_at` in `[start, end]`."""
    in_window = F.col("updated_at").between(utc(start), utc(end))
    return listings.filter(in_window).select("chat_id").distinct()


def latest_fetches(transcripts: DataFrame, chats: DataFrame) -> DataFrame:
    """Return the latest valid transcript (status 200, JSON object body) for each of `chats`.

    A chat with no valid transcript gets its latest invalid one, with a `reason` and a null body.
    """
    is_valid = F.col("reason").isNull()
    fetches = validate_transcripts(transcripts, chats)
    fetches = fetches.withColumn("body", F.when(is_valid, F.col("body")))
    return first_row_per_key(
        fetches, ["chat_id"], [~is_valid, F.desc("fetched_at"), F.desc("fetch_id")]
    )


def unresolved_chats(chats: DataFrame, fetches: DataFrame) -> DataFrame:
    """Return the same result as `skipped_chats`, computed from the `latest_fetches` of `chats`."""
    status = (
        F.when(F.col("reason").isNull(), "resolved").otherwise("failed").alias("status")
    )
    chat_statuses = chats.join(fetches.select("chat_id", status), "chat_id", "left")
    return (
        chat_statuses.select("chat_id", "status")
        .fillna("missing")
        .filter("status <> 'resolved'")
    )


def message_units(transcripts: DataFrame, chats: DataFrame | None = None) -> DataFrame:
    """Return one raw record per message in the transcripts of `chats`, or per invalid transcript.

    The payload is `{chat, message}`, where `chat` is the transcript without its messages.
    If `chats` is omitted, all transcripts are included.
    """
    is_valid = F.col("reason").isNull()
    chat_metadata = F.when(
        is_valid, build_json_object(members_except("body", "chat_messages"))
    )
    elements = F.when(is_valid, array_elements("body", "chat_messages")).otherwise(
        F.array("body")
    )
    messages = (
        validate_transcripts(transcripts, chats)
        .withColumn("chat", chat_metadata)
        .select("*", F.posexplode(elements).alias("index", "message"))
    )
    payload = wrap(chat=F.col("chat"), message=F.col("message"))
    return messages.select(
        F.lit(CHATS_FEED).alias("vendor"),
        F.when(is_valid, payload).otherwise(F.col("message")).alias("raw"),
        F.col("fetched_at").alias("ingest_time"),
        F.concat(sortable_number("fetch_id"), sortable_number("index")).alias(
            "sequence"
        ),
        F.when(is_valid, "message").otherwise("transcript").alias("source"),
        F.col("fetch_id").cast("string").alias("source_id"),
        F.when(is_valid, F.col("index") + 1)
        .otherwise(0)
        .cast("long")
        .alias("position"),
        F.coalesce("reason", not_object_reason("message")).alias("reason"),
        "chat_id",
    )


def resolve_chats(chats: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Add each chat's `status`, plus the `fetch_id` and `message_count` of its latest valid fetch.

    A chat is `resolved` if it has a valid transcript, `failed` if it has only invalid ones, and
    `missing` if it has none.
    """
    fields = {
        "reason": _TRANSCRIPT_PROBLEM,
        "message_count": J.array_length("chat_messages"),
    }
    valid_fetch = F.when(
        F.col("reason").isNull(), F.struct("fetched_at", "fetch_id", "message_count")
    )
    fetches = (
        J.with_fields(transcripts, "body", fields)
        .groupBy("chat_id")
        .agg(F.max(valid_fetch).alias("last_good"), F.count("*").alias("requests"))
    )
    status = (
        F.when(F.col("last_good").isNotNull(), "resolved")
        .when(F.col("requests").isNotNull(), "failed")
        .otherwise("missing")
    )
    return chats.join(fetches, "chat_id", "left").select(
        *chats.columns,
        status.alias("status"),
        "last_good.fetch_id",
        "last_good.message_count"
    )


def skipped_chats(chats: DataFrame, transcripts: DataFrame) -> DataFrame:
    """Return `chat_id` and `status` for the `chats` that have no valid transcript."""
    resolved = resolve_chats(
        chats, lookup_join(transcripts, chats, ["chat_id"], "left_semi")
    )
    return resolved.filter(F.col("status") != "resolved").select("chat_id", "status")


def validate_transcripts(
    transcripts: DataFrame, chats: DataFrame | None = None
) -> DataFrame:
    """Add an error `reason` (null if valid) to each transcript, optionally filtering to `chats`."""
    if chats is not None:
        transcripts = lookup_join(transcripts, chats, ["chat_id"], "left_semi")
    return J.with_fields(transcripts, "body", {"reason": _TRANSCRIPT_PROBLEM})
