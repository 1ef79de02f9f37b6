"""Send batches through a caller-supplied transport that runs on the executors.

Delivery is at-least-once because Spark retries the tasks of a lost executor. Each batch name ends
with a content hash, so receivers can deduplicate batches by name.
"""

import gzip
import uuid
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import Protocol

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from auditlake.functions.json_text import build_json_array
from auditlake.operators.joins import broadcast_if_fits, lookup_join
from auditlake.sinks.envelopes import MAX_BATCH_BYTES
from auditlake.storage.folders import materialize, write_table

MAX_ATTEMPTS = 5

# Takes a batch's name and its JSON array, and raises if the batch was not accepted.
Sender = Callable[[str, bytes], None]

BATCH_KEY = ("vendor", "batch_hour", "first_offered")

_FAILURE_SCHEMA = "failures bigint, last_error string"

# Target number of full-size parts that each task builds and sends, regardless of total volume.
_PARTS_PER_TASK = 8


class Receiver(Protocol):
    """Receives batches of any size atomically. Any call may be retried."""

    def offer(
        self, vendor: str, batch_hour: datetime, event_count: int, attempt: int
    ) -> None:
        """Raise to reject the batch."""

    def send(self, name: str, body: bytes) -> None:
        """Stage one part of an accepted batch without publishing it."""

    def commit(self, names: Sequence[str]) -> None:
        """Publish the given parts, which together make up one batch."""

    def abort(self, names: Sequence[str]) -> None:
        """Discard any of the given parts that are staged; their batch will be dead-lettered."""


@dataclass(frozen=True)
class FileSender:
    """A `Sender` that writes each batch to a file under a URI accessible to all executors."""

    uri: str
    suffix: str = ".json.gz"

    def __call__(self, name: str, body: bytes) -> None:
        file_system, target_path = self.location(name)
        if file_system.get_file_info(target_path).is_file:
            return
        parent_dir = target_path.rpartition("/")[0]
        temp_path = f"{parent_dir}/_{uuid.uuid4().hex}"
        file_system.create_dir(parent_dir)
        with file_system.open_output_stream(temp_path, compression=None) as file:
            file.write(body)
        file_system.move(temp_path, target_path)

    def location(self, name: str) -> tuple[fs.FileSystem, str]:
        file_system, root = fs.FileSystem.from_uri(
            self.uri.replace("s3a://", "s3://", 1)
        )
        return file_system, f"{root}/{name}{self.suffix}"


@dataclass(frozen=True)
class FileReceiver:
    """A file-based `Receiver` that accepts every batch and stages parts in `_held` until commit."""

    uri: str

    def offer(
        self, vendor: str, batch_hour: datetime, event_count: int, attempt: int
    ) -> None:
        return None

    def send(self, name: str, body: bytes) -> None:
        self._holding()(name, body)

    def commit(self, names: Sequence[str]) -> None:
        for name in names:
            file_system, target_path = FileSender(self.uri).location(name)
            if not file_system.get_file_info(target_path).is_file:
                file_system.create_dir(target_path.rpartition("/")[0])
                file_system.move(self._holding().location(name)[1], target_path)

    def abort(self, names: Sequence[str]) -> None:
        """Do nothing: staged parts stay hidden from readers unless they are committed."""

    def _holding(self) -> FileSender:
        return FileSender(f"{self.uri}/_held", ".part")


def deliver(
    batches: DataFrame, send: Sender, receipts_path: str, compress: bool = True
) -> DataFrame:
    """Send the `body` of each batch under its `name`; any failure fails the job.

    The remaining columns and `sent_bytes` are written to `receipts_path` and read back, so actions
    on the result never resend a batch.
    """

    def send_batch(name: str, text: str) -> tuple[int]:
        body = _gzip_text(text) if compress else text.encode()
        send(name, body)
        return (len(body),)

    receipts = _call_transport(
        _add_content_hash_to_name(batches),
        send_batch,
        ["name", "body"],
        "sent_bytes bigint",
    )
    return write_table(receipts, receipts_path)


def deliver_batches(
    outbox: DataFrame,
    receiver: Receiver,
    max_attempts: int = MAX_ATTEMPTS,
    part_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Deliver a materialized outbox with `BATCH_KEY`, prior `attempts` and one `envelope` per row.

    Each batch is offered, sent in parallel in parts of about `part_bytes`, and committed. A failed
    step is retried, which counts as another attempt for the batch. A batch that exhausts
    `max_attempts` is aborted without affecting the others. Returns each batch's `event_count`,
    total `attempts`, `accepted` flag and `last_error`. Evaluating the result commits the batches,
    so write it exactly once.
    """
    client = _DeliveryClient(receiver, max_attempts)
    attempts_exhausted = F.col("failures") >= max_attempts
    batch_bytes = F.sum(F.octet_length("envelope"))
    batch_sizes = outbox.groupBy(*BATCH_KEY, "attempts").agg(
        F.count("*").alias("event_count"),
        batch_bytes.alias("bytes"),
        F.ceil(batch_bytes / part_bytes).alias("parts"),
    )
    offer_cols = ["vendor", "batch_hour", "event_count", "attempts"]
    offer_results = materialize(
        _call_transport(
            _repartition_across_cores(batch_sizes),
            client.offer,
            offer_cols,
            _FAILURE_SCHEMA,
        )
    )
    accepted_batches = offer_results.where(~attempts_exhausted)
    num_partitions = (accepted_batches.agg(F.sum("bytes")).first()[0] or 0) // (
        part_bytes * _PARTS_PER_TASK
    )
    parts = _parts(
        lookup_join(
            outbox.drop("attempts"), broadcast_if_fits(accepted_batches), BATCH_KEY
        ),
        num_partitions,
    )
    send_results = _call_transport(
        parts, client.send, ["name", "body", "failures"], _FAILURE_SCHEMA
    )
    batch_status = (
        offer_results.unionByName(materialize(send_results), allowMissingColumns=True)
        .groupBy(*BATCH_KEY)
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("event_count", "attempts", "failures")
            ),
            F.max(F.struct("failures", "last_error"))["last_error"].alias("last_error"),
            F.sort_array(F.collect_list("name")).alias("names"),
        )
    )
    commit_results = _call_transport(
        _repartition_across_cores(batch_status),
        client.settle,
        ["names", "failures", "last_error"],
        _FAILURE_SCHEMA,
    )
    total_attempts = F.col("attempts") + F.least(
        F.col("failures") + 1, F.lit(max_attempts)
    )
    status_cols = (
        total_attempts.alias("attempts"),
        (~attempts_exhausted).alias("accepted"),
        "last_error",
    )
    return commit_results.select(*BATCH_KEY, "event_count", *status_cols)


@dataclass(frozen=True)
class _DeliveryClient:
    """Runs delivery steps with retries. Each returns the batch's failure count and last error."""

    receiver: Receiver
    max_attempts: int

    def offer(
        self, vendor: str, batch_hour: datetime, event_count: int, prior_attempts: int
    ) -> tuple[int, str | None]:
        return self._persist(
            lambda attempt: self.receiver.offer(
                vendor, batch_hour, event_count, prior_attempts + attempt
            )
        )

    def send(self, name: str, text: str, failures: int) -> tuple[int, str | None]:
        body = _gzip_text(text)
        return self._persist(lambda _: self.receiver.send(name, body), failures)

    def settle(
        self, names: list[str], failures: int, last_error: str | None
    ) -> tuple[int, str | None]:
        failures, last_error = self._persist(
            lambda _: self.receiver.commit(names), failures, last_error
        )
        if failures == self.max_attempts and names:
            # Uncommitted parts are never published, so a failed abort does not affect the result.
            self._persist(lambda _: self.receiver.abort(names))
        return failures, last_error

    def _persist(
        self,
        operation: Callable[[int], None],
        failures: int = 0,
        last_error: str | None = None,
    ) -> tuple[int, str | None]:
        while failures < self.max_attempts:
            try:
                operation(failures + 1)
            except Exception as exc:
                failures, last_error = failures + 1, repr(exc)
            else:
                break
        return failures, last_error


def _parts(envelopes: DataFrame, num_partitions: int) -> DataFrame:
    """Split each batch's envelopes into `parts` groups by hashing the event ID.

    Repartition before grouping, since partial aggregation would not reduce the shuffle size.
    """
    num_partitions = max(
        num_partitions, envelopes.sparkSession.sparkContext.defaultParallelism
    )
    with_part = envelopes.withColumn(
        "part", F.pmod(F.xxhash64("event_id"), F.col("parts"))
    )
    body = build_json_array(F.sort_array(F.collect_list("envelope"))).alias("body")
    parts = (
        with_part.repartition(num_partitions, *BATCH_KEY, "part")
        .groupBy(*BATCH_KEY, "failures", "part")
        .agg(body)
    )
    hour = F.date_format("batch_hour", "yyyyMMddHH")
    name = F.format_string("%s/%s-%06d", "vendor", hour, "part")
    return _add_content_hash_to_name(parts.withColumn("name", name).drop("part"))


def _add_content_hash_to_name(batches: DataFrame) -> DataFrame:
    return batches.withColumn(
        "name", F.format_string("%s-%016x", "name", F.xxhash64("body"))
    )


def _repartition_across_cores(batches: DataFrame) -> DataFrame:
    """Repartition across all cores: the rows are small, but each blocks on a receiver call."""
    return batches.repartition(batches.sparkSession.sparkContext.defaultParallelism)


def _gzip_text(text: str) -> bytes:
    return gzip.compress(text.encode(), compresslevel=4, mtime=0)


def _call_transport(
    df: DataFrame,
    transport_fn: Callable[..., tuple],
    arg_cols: Sequence[str],
    result_ddl: str,
) -> DataFrame:
    """Call the transport once per row, add or replace the `result_ddl` columns, and drop `body`."""
    result_schema = StructType.fromDDL(result_ddl)
    arrow_type = to_arrow_type(result_schema)
    passthrough_schema = df.drop("body", *result_schema.names).schema

    def process_partition(
        record_batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for record_batch in record_batches:
            arg_rows = zip(*record_batch.select(arg_cols).columns, strict=True)
            results = [
                transport_fn(*(value.as_py() for value in row)) for row in arg_rows
            ]
            yield record_batch.select(passthrough_schema.names).append_column(
                "result", pa.array(results, arrow_type)
            )

    result_df = df.mapInArrow(
        process_partition,
        StructType(list(passthrough_schema)).add("result", result_schema),
    )
    return result_df.select(*passthrough_schema.names, "result.*")
