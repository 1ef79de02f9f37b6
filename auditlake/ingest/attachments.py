"""Inline attachment content into chat messages. Run after deduplication, as files are large."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import json_fields as J
from auditlake.functions.json_text import (
    array_elements,
    build_json_array,
    quoted,
    value_of,
    with_member,
)
from auditlake.operators.dedupe import EVENT_KEY, first_row_per_key
from auditlake.operators.joins import lookup_join

_FETCH_ERROR_MESSAGE = "the file's content could not be fetched"


def inline_attachments(messages: DataFrame, files: DataFrame) -> DataFrame:
    """Add `content_base64` or `content_fetch_error` to the file entries of chat events.

    `files` must have `file_id` and `content`. Entries without an id, the order of entries and the
    rest of `raw` are preserved. `messages` is read twice.
    """
    contents = first_row_per_key(files, ["file_id"], ["file_id"]).select(
        "file_id", "content"
    )
    entries = lookup_join(explode_file_entries(messages), contents, ["file_id"], "left")
    encoded = F.concat(
        F.lit('"'), F.replace(F.base64("content"), F.lit("\r\n")), F.lit('"')
    )
    entry = (
        F.when(~_has_file_id(), F.col("entry"))
        .when(
            F.col("content").isNotNull(),
            with_member("entry", "content_base64", encoded),
        )
        .otherwise(
            with_member(
                "entry", "content_fetch_error", quoted(F.lit(_FETCH_ERROR_MESSAGE))
            )
        )
    )
    sorted_entries = F.sort_array(
        F.collect_list(F.struct("position", entry.alias("entry")))
    )
    rebuilt = entries.groupBy(*EVENT_KEY).agg(
        build_json_array(sorted_entries["entry"]).alias("_files")
    )

    inlined = with_member(
        "raw", "message", with_member(_message_json(), "files", F.col("_files"))
    )
    raw = F.when(F.col("_files").isNull(), F.col("raw")).otherwise(inlined)
    return (
        messages.join(rebuilt, list(EVENT_KEY), "left")
        .withColumn("raw", raw)
        .drop("_files")
    )


def explode_file_entries(messages: DataFrame, **fields: J.Field) -> DataFrame:
    """Explode messages into one row per file `entry`, with `position`, `file_id` and `fields`."""
    entries = (
        messages.select(*EVENT_KEY, _message_json().alias("message"))
        .select(
            *EVENT_KEY,
            F.posexplode(array_elements("message", "files")).alias("index", "entry")
        )
        .select(
            *EVENT_KEY, (F.col("index") + 1).cast("long").alias("position"), "entry"
        )
    )
    return J.with_fields(entries, "entry", {"file_id": J.text("id"), **fields})


def get_attachment_outcomes(inlined_messages: DataFrame) -> DataFrame:
    """Return each file entry's outcome: `inlined`, `fetch_error`, or `unchanged` (no file id)."""
    entries = explode_file_entries(
        inlined_messages,
        filename=J.text("filename"),
        content=J.string("content_base64"),
        error=J.string("content_fetch_error"),
    )
    outcome = (
        F.when(~_has_file_id(), "unchanged")
        .when(F.col("error") == _FETCH_ERROR_MESSAGE, "fetch_error")
        .otherwise("inlined")
    )
    return entries.select(
        "event_id",
        "position",
        "file_id",
        "filename",
        outcome.alias("outcome"),
        F.when(outcome == "inlined", F.col("content")).alias("content_base64"),
    )


def with_attachment_totals(inlined_messages: DataFrame) -> DataFrame:
    """Add `files_inlined`, `files_failed` and `inlined_bytes` (decoded size) to each message."""
    totals = (
        get_attachment_outcomes(inlined_messages)
        .groupBy("event_id")
        .agg(
            F.count_if(F.col("outcome") == "inlined").alias("files_inlined"),
            F.count_if(F.col("outcome") == "fetch_error").alias("files_failed"),
            F.sum(F.octet_length(F.unbase64("content_base64"))).alias("inlined_bytes"),
        )
    )
    return inlined_messages.join(totals, "event_id", "left").fillna(
        0, totals.columns[1:]
    )


def _message_json() -> Column:
    return value_of("raw", "message")


def _has_file_id() -> Column:
    return F.coalesce("file_id", F.lit("")) != ""
