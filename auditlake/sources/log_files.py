"""Parse conversation logs: a manifest lists the files, which hold one JSON record per line."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions import json_fields as J
from auditlake.functions.canonical_json import content_digest
from auditlake.functions.json_text import quoted, wrap
from auditlake.functions.times import utc
from auditlake.operators.dedupe import ARRIVAL_ORDER, first_row_per_key
from auditlake.operators.joins import lookup_join
from auditlake.sources.pages import parse_page_entries
from auditlake.sources.text_files import read_numbered_lines
from auditlake.sources.units import sortable_number, sortable_text
from auditlake.vocabulary import LOGS_FEED

# Candidate keys for a record's id and timestamp and its file's end time, in order of precedence.
# `conversation_id` is excluded because all messages in a conversation share it.
ID_KEYS = ("id", "event_id", "message_id")
TIME_KEYS = ("created_at", "timestamp", "effective_at", "event_time")
END_TIME_KEYS = ("end_time", "last_end_time")

_WHITESPACE = " \t\r\n"


def manifest(pages: DataFrame) -> DataFrame:
    """Return each file's first entry as `file_id, list_entry, fetched_at, event_type, end_time`."""
    return to_manifest(deduplicate_entries(parse_manifest_entries(pages)))


def parse_manifest_entries(pages: DataFrame) -> DataFrame:
    """Parse entries that have a file id into raw records with `file_id, event_type, end_time`."""
    fields = {
        "file_id": J.text("id"),
        "event_type": J.text("event_type"),
        "end_time": J.first_truthy_timestamp(*END_TIME_KEYS),
    }
    return parse_page_entries(pages, LOGS_FEED, fields).filter(F.col("file_id") != "")


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    return first_row_per_key(entries, ["file_id"], ARRIVAL_ORDER)


def to_manifest(entries: DataFrame) -> DataFrame:
    return entries.select(
        "file_id",
        F.col("raw").alias("list_entry"),
        F.col("ingest_time").alias("fetched_at"),
        "event_type",
        "end_time",
    )


def select_files(
    files: DataFrame, start: datetime, end: datetime, event_type: str | None = None
) -> DataFrame:
    """Filter the manifest to files whose `end_time` is in `(start, end]` or null."""
    end_time = F.col("end_time")
    selected = files.filter(
        end_time.isNull() | ((end_time > utc(start)) & (end_time <= utc(end)))
    )
    return (
        selected
        if event_type is None
        else selected.filter(F.col("event_type") == event_type)
    )


def read_log_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read downloaded `{file_id}.jsonl` files, plain or gzipped, as `file_id, line_no, line`.

    Lines end with LF, CRLF or CR. Ids that are not valid file names can be percent-encoded, as in
    `id=a%2Fb.jsonl`. Files whose names start with an underscore or a dot are included.
    """
    lines = read_numbered_lines(spark, folder, hidden="*.{json,jsonl,json.gz,jsonl.gz}")

    def percent_decode(text: Column) -> Column:
        return F.coalesce(
            F.try_url_decode(F.replace(text, F.lit("+"), F.lit("%2B"))), text
        )

    stem = percent_decode(
        F.regexp_extract("path", r"([^/]*?)(?:\.jsonl?)?(?:\.gz)?$", 1)
    )
    file_id = F.when(
        stem.startswith("id="), percent_decode(F.substr(stem, F.lit(4)))
    ).otherwise(stem)
    return lines.select(file_id.alias("file_id"), "line_no", "line")


def has_id(*parent_keys: str) -> J.Field:
    """Check whether a record, optionally nested under `parent_keys`, has its own id."""
    id_checks = [J.is_truthy((*parent_keys, key)) for key in ID_KEYS]
    return J.sql_expr(" OR ".join(["{}"] * len(id_checks)), *id_checks)


def synthetic_id(record: Column) -> Column:
    """Build an id from `file_id` and the record's content hash; null if either is null."""
    return F.concat(F.lit("synthetic_"), "file_id", F.lit("_"), content_digest(record))


def validate_lines(lines: DataFrame, **fields: J.Field) -> DataFrame:
    """Drop blank lines, then add `fields` and a `reason` for lines that are not JSON objects."""
    non_blank_lines = lines.filter(_trim_line(F.col("line")) != "")
    return J.with_fields(
        non_blank_lines, "line", {"reason": J.parse_error_reason(), **fields}
    )


def with_synthetic_ids(lines: DataFrame) -> DataFrame:
    """Apply `validate_lines` and add a content-based `fallback_id` for records without an id."""
    line_without_id = F.when(F.col("reason").isNull() & ~F.col("has_id"), F.col("line"))
    return validate_lines(lines, has_id=has_id()).withColumn(
        "fallback_id", synthetic_id(line_without_id)
    )


def record_units(lines: DataFrame, files: DataFrame) -> DataFrame:
    """Return one raw record per line of the manifest's `files`.

    The payload is `{file_id, list_entry, record}`. A line downloaded twice yields two identical
    records. They are removed downstream when events are deduplicated or counted, which avoids
    shuffling the text here.
    """
    matched_lines = lookup_join(
        lines, files.select("file_id", "list_entry", "fetched_at"), ["file_id"]
    )
    payload = wrap(
        file_id=quoted("file_id"),
        list_entry=F.col("list_entry"),
        record=_trim_line(F.col("line")),
    )
    return lines_to_records(
        with_synthetic_ids(matched_lines).withColumn(
            "line", F.when(F.col("reason").isNull(), payload).otherwise(F.col("line"))
        ),
        "fallback_id",
    )


def get_invalid_lines(lines: DataFrame) -> DataFrame:
    """Return raw records for lines that are not JSON objects or have an unparseable timestamp.

    Lines are included whether or not their file is in the manifest.
    """
    record_time = J.first_truthy_timestamp(
        *TIME_KEYS, otherwise=J.Field("timestamp_seconds(0)")
    )
    reason = J.sql_expr(
        "coalesce({0}, IF({1} IS NULL, 'bad_time', NULL))",
        J.parse_error_reason(),
        record_time,
    )
    invalid_lines = validate_lines(lines, reason=reason).filter(
        F.col("reason").isNotNull()
    )
    return lines_to_records(
        invalid_lines.withColumn("fetched_at", F.lit(None).cast("timestamp"))
    )


def lines_to_records(lines: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert validated lines, which must have a `fetched_at` column, to raw records."""
    return lines.select(
        F.lit(LOGS_FEED).alias("vendor"),
        F.col("line").alias("raw"),
        F.col("fetched_at").alias("ingest_time"),
        F.concat(sortable_text("file_id"), sortable_number("line_no")).alias(
            "sequence"
        ),
        F.lit("line").alias("source"),
        F.col("file_id").alias("source_id"),
        F.col("line_no").alias("position"),
        "reason",
        *extra_columns,
    )


def _trim_line(line: Column) -> Column:
    """Trim whitespace. Spark's trim scans the whole string, so skip lines enclosed in braces."""
    is_trimmed = line.startswith("{") & line.endswith("}")
    return F.when(is_trimmed, line).otherwise(F.btrim(line, F.lit(_WHITESPACE)))
