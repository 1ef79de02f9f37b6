"""Schemas and readers for the input tables, each stored at `{folder}/{name}.parquet`."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession

from auditlake.session import configure
from auditlake.storage.file_log import (
    InputFile,
    list_new_files,
    to_reader_paths,
    list_current_files,
)
from auditlake.storage.folders import Folder, estimate_size_bytes
from auditlake.storage.horizon import Horizon

_ENTRIES_SCHEMA = "array<struct<key:string,value:string>>"

SCHEMAS = {
    # One row per event delivery; `data` is the payload. Rows sharing a `message_id` are duplicates.
    "bus_messages": "message_id string, vendor string, subscription_name string,"
    " publish_time timestamp, data string, attributes string",
    # Stored telemetry records. A resent record gets a new `record_id`.
    "agent_events": "record_id bigint, received_at timestamp, time_unix_nano bigint, body string,"
    f" attributes {_ENTRIES_SCHEMA}, resource {_ENTRIES_SCHEMA}, scope_name string",
    # Responses from paginated feeds. A poll's first request has a null cursor.
    "api_pages": "page_id bigint, poll_id bigint, vendor string, fetched_at timestamp,"
    " request_cursor string, body string",
    # Responses to chat requests, each containing the chat's full history.
    "chat_transcripts": "fetch_id bigint, chat_id string, fetched_at timestamp, status_code int,"
    " body string",
    # Downloaded attachments.
    "chat_files": "file_id string, content binary",
    # The lines of downloaded log files, numbered from 1.
    "log_lines": "file_id string, line_no bigint, line string",
    # Telemetry exports sent to `/v1/logs` or `/v1/metrics`, in OTLP JSON.
    "otlp_exports": "export_id bigint, received_at timestamp, endpoint string, body string",
    # One row per feed: its watermark, first-run lookback and retention period.
    "feed_state": "vendor string, watermark timestamp, lookback_minutes int, retention_days int",
    # Ids of events already forwarded, tracked alongside those watermarks.
    "forwarded_ids": "event_id string, vendor string, event_time timestamp",
    # One row per poller run. A poller handles one feed in one deployment.
    "poll_runs": "run_id bigint, deployment string, vendor string, started_at timestamp,"
    " duration_ms bigint, status string, error_text string",
    # Samples of each poller's dead-letter queue depth.
    "queue_depths": "deployment string, vendor string, sampled_at timestamp, depth bigint",
    # Inclusive IPv4 ranges with their geolocations.
    "ip_ranges": "range_id bigint, first_ip bigint, last_ip bigint, country string, city string,"
    " latitude double, longitude double",
}

# Row id columns for the JSON text tables, which cost far more to parse than to read.
_JSON_TABLES = {
    "bus_messages": ("message_id",),
    "api_pages": ("page_id",),
    "chat_transcripts": ("fetch_id",),
    "log_lines": ("file_id", "line_no"),
    "otlp_exports": ("export_id",),
}

# Spark's minimum split size is 4 MiB, so below this many bytes per core half the cores sit idle.
_BYTES_PER_CORE = 2 * 1024 * 1024


def read_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str | None = None,
    files: Collection[InputFile] | None = None,
) -> DataFrame:
    """Read an input table, or only the given `files`. Pass `schema` for a table not in `SCHEMAS`.

    Expired messages are filtered out. Payload tables with too few splits to use all cores are
    repartitioned before parsing. Larger tables keep their input partitioning.
    """
    table = scan_table(spark, folder, name, schema, files)
    partition_keys = table.columns if schema else _JSON_TABLES.get(name)
    if name == "bus_messages":
        table = Horizon.of(table_folder(spark, folder, name)).unexpired(
            table, "publish_time"
        )
    num_cores = spark.sparkContext.defaultParallelism
    if partition_keys and estimate_size_bytes(table) < num_cores * _BYTES_PER_CORE:
        return table.repartition(num_cores, *partition_keys)
    return table


def scan_table(
    spark: SparkSession,
    folder: str,
    name: str,
    schema: str | None = None,
    files: Collection[InputFile] | None = None,
) -> DataFrame:
    """Return the Parquet scan underlying `read_table`, with file metadata still available."""
    reader = configure(spark).read.schema(schema or SCHEMAS[name])
    if files is None:
        return reader.parquet(f"{folder}/{name}.parquet")
    if files and (table_root := table_folder(spark, folder, name)).is_directory():
        reader = reader.option("basePath", table_root.path)
    return reader.parquet(*to_reader_paths(files))


def list_unprocessed_files(
    spark: SparkSession, folder: str, name: str, processed_files: DataFrame | None
) -> list[InputFile]:
    """List the files of an input table that are not in the `processed_files` log."""
    return list_new_files(
        list_current_files(spark, f"{folder}/{name}.parquet"), processed_files
    )


def table_folder(spark: SparkSession, folder: str, name: str) -> Folder:
    return Folder(spark, f"{folder}/{name}.parquet")
