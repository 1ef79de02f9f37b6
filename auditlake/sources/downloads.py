"""Download chat transcripts and log files on the executors, through the caller's endpoint."""

from collections.abc import Callable, Iterable, Iterator
from datetime import datetime
from typing import NamedTuple, Protocol

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from auditlake.sources.tables import SCHEMAS

# A task passes on what it has downloaded whenever it holds so many characters.
_BUFFER_BYTES = 4 * 1024 * 1024


class Transcript(NamedTuple):
    """A chat's whole history. An endpoint that answers from a cache may say when it was fetched."""

    body: str
    fetched_at: datetime | None = None
    fetch_id: int | None = None


class LogFile(NamedTuple):
    """A file's lines with their numbers. They may come from a generator, however many they are."""

    lines: Iterable[tuple[int, str]]
    fetched_at: datetime | None = None


class ContentClient(Protocol):
    """Where content comes from. Credentials, retries and rate limits are its own business."""

    def page(self, poll: dict, cursor: str | None) -> str:
        """A page of the items of the poll's `vendor` that changed between its `start` and `end`."""

    def transcript(self, chat_id: str) -> Transcript:
        """Raise if the chat cannot be had."""

    def log_file(self, file_id: str) -> LogFile:
        """Raise if the file cannot be had."""


def download_transcripts(
    chats: DataFrame, endpoint: ContentClient, now: datetime
) -> DataFrame:
    """A row of `chat_transcripts` for each `chat_id`. One that fails has only its `error`.

    Every action downloads anew, so write the result before using it.
    """

    def download(chat_id: str) -> Iterator[dict]:
        try:
            yield {"chat_id": chat_id, "status_code": 200} | endpoint.transcript(
                chat_id
            )._asdict()
        except Exception as error:
            yield {"chat_id": chat_id, "error": repr(error)}

    schema = f"{SCHEMAS['chat_transcripts']}, error string"
    rows = _download_in_parallel(chats.select("chat_id"), download, schema, now)
    return rows.withColumn(
        "fetch_id", F.coalesce("fetch_id", F.xxhash64("chat_id", "fetched_at"))
    )


def download_log_lines(
    files: DataFrame, endpoint: ContentClient, now: datetime
) -> DataFrame:
    """The rows of `log_lines` for each `file_id`, with `fetched_at`. Any failure fails the job.

    Every action downloads anew, so write the result before using it.
    """

    def download(file_id: str) -> Iterator[dict]:
        lines, fetched_at = endpoint.log_file(file_id)
        for number, line in lines:
            yield {
                "file_id": file_id,
                "line_no": number,
                "line": line,
                "fetched_at": fetched_at,
            }

    schema = f"{SCHEMAS['log_lines']}, fetched_at timestamp"
    return _download_in_parallel(files.select("file_id"), download, schema, now)


def _download_in_parallel(
    ids: DataFrame,
    download: Callable[[str], Iterator[dict]],
    schema: str,
    now: datetime,
) -> DataFrame:
    """The ids are tiny but each waits for the endpoint, so they are spread over all cores.

    Each core asks for one range of them in ascending order, so an endpoint that keeps its items by
    id finds the next one beside the last.
    """
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def download_all(chunks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        items = (item for chunk in chunks for item in chunk.column(0).to_pylist())
        for row in (row for item in items for row in download(item)):
            held.append(row)
            size += sum(len(value) for value in row.values() if isinstance(value, str))
            if size >= _BUFFER_BYTES:
                yield pa.RecordBatch.from_pylist(held, arrow_schema)
                held, size = [], 0
        yield pa.RecordBatch.from_pylist(held, arrow_schema)

    spread = ids.repartitionByRange(
        ids.sparkSession.sparkContext.defaultParallelism, *ids.columns
    )
    rows = spread.sortWithinPartitions(*ids.columns).mapInArrow(download_all, schema)
    return rows.withColumn("fetched_at", F.coalesce("fetched_at", F.lit(now)))
