"""Test data builders. All ids, addresses, messages and credentials in the tests are synthetic."""

import json
import os
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditlake.feeds import STANDARD_FIELDS
from auditlake.functions.times import utc
from auditlake.sources.tables import SCHEMAS
from auditlake.vocabulary import ACTIVITY_FEED

NOON = utc("2026-04-10 12:00")

_EVENT_SCHEMA = ", ".join(
    [
        "vendor string, event_id string, event_time timestamp, ingest_time timestamp",
        *(f"{name} string" for name in ("sequence", *STANDARD_FIELDS, "raw")),
    ]
)


def at(minutes: float = 0, **timedelta_kwargs: float) -> datetime:
    """Return the timestamp at the given offset from `NOON`."""
    return NOON + timedelta(minutes=minutes, **timedelta_kwargs)


def activity(event_id, time: datetime, **fields) -> dict:
    return {"id": event_id, "created_at": time.isoformat(), **fields}


def audit(event_id, time: datetime, **fields) -> dict:
    return {"id": event_id, "effective_at": int(time.timestamp()), **fields}


def as_json(value) -> str | None:
    return value if value is None or isinstance(value, str) else json.dumps(value)


def page(
    page_id: int, vendor: str, time: datetime, data, cursor=None, poll_id=1, **fields
) -> tuple:
    """Build an `api_pages` row. `data` is either a list of elements or the full response body."""
    body = {"data": data, **fields} if isinstance(data, list) else data
    return page_id, poll_id, vendor, time, cursor, as_json(body)


def transcript(
    fetch_id: int, chat_id: str, time: datetime, messages, status=200, **fields
) -> tuple:
    body = {"id": chat_id, "chat_messages": messages, **fields}
    return fetch_id, chat_id, time, status, as_json(body)


def message(message_id, vendor: str, time: datetime, payload) -> tuple:
    return str(message_id), vendor, "subscription", time, as_json(payload), None


def record(
    record_id: int, time: datetime | None, body=None, received=NOON, **attributes
) -> tuple:
    """Build an `agent_events` row, replacing underscores in attribute names with dots."""
    entries = [(key.replace("_", "."), value) for key, value in attributes.items()]
    nanos = time and int(time.timestamp()) * 10**9 + time.microsecond * 1000
    return record_id, received, nanos, body, entries, [], "agent"


def make_arrow_table(schema: str, rows: list[tuple]) -> pa.Table:
    """Build an Arrow table from rows. `schema` is a DDL string or the name of an input table."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(SCHEMAS.get(schema, schema)))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def make_df(spark: SparkSession, schema: str, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows))


def events(spark: SparkSession, *specs: dict) -> DataFrame:
    """Build normalized events. Each defaults to a unique activity event with no ingestion delay."""
    columns = StructType.fromDDL(_EVENT_SCHEMA).names
    records = [
        {
            "vendor": ACTIVITY_FEED,
            "event_id": f"e{index:03}",
            "sequence": f"{index:03}",
            "raw": "{}",
        }
        | dict.fromkeys(("event_time", "ingest_time"), spec.get("event_time", NOON))
        | spec
        for index, spec in enumerate(specs)
    ]
    return make_df(
        spark, _EVENT_SCHEMA, [tuple(map(spec.get, columns)) for spec in records]
    )


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write all input tables to `folder` and return its path. Unspecified tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_landing_file(landing: Path, name: str, rows: list[tuple]) -> None:
    """Atomically add one Parquet file to a stream's landing directory."""
    folder = landing / name
    folder.mkdir(parents=True, exist_ok=True)
    pq.write_table(make_arrow_table(folder.stem, rows), folder / "_unfinished")
    (folder / "_unfinished").rename(folder / f"{len(list(folder.iterdir()))}.parquet")


def corrupt_files(*paths: str | Path) -> None:
    """Overwrite files with zeros so that reads fail, preserving file sizes and timestamps."""
    for path in map(Path, paths):
        file_stat = path.stat()
        path.write_bytes(bytes(file_stat.st_size))
        os.utime(path, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))


def get_file_mtimes(folder: str | Path, pattern: str = "*.parquet") -> dict[str, int]:
    """Map each matching file under `folder` to its modification time in nanoseconds."""
    return {str(path): path.stat().st_mtime_ns for path in Path(folder).rglob(pattern)}
