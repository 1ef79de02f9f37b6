"""Helpers for streaming from landing directories and for starting and awaiting queries."""

from collections.abc import Iterable

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from auditlake.session import configure, set_defaults
from auditlake.sources.tables import SCHEMAS
from auditlake.storage.folders import Folder

# State outgrows the heap at scale, so default to RocksDB unless a state store is configured.
_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_SETTINGS = {
    _STATE_STORE_PROVIDER_KEY: "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Use one state store per join partition instead of four.
    "spark.sql.streaming.join.stateFormatVersion": "3",
}


def read_landing(
    spark: SparkSession,
    landing: str,
    table: str,
    schema: str | None = None,
    max_bytes: int | None = None,
) -> DataFrame:
    """Read Parquet files recursively from `{landing}/{table}` as a stream.

    If `max_bytes` is set, a backlog is processed in micro-batches of about that size, oldest files
    first. Input over the limit is deferred to later batches, never dropped.
    """
    if configure(spark).conf.get(_STATE_STORE_PROVIDER_KEY, None) is None:
        set_defaults(spark, _ROCKSDB_SETTINGS)
    reader = spark.readStream.schema(schema or SCHEMAS[table]).option(
        "recursiveFileLookup", "true"
    )
    if max_bytes:
        reader = reader.option("maxBytesPerTrigger", max_bytes)
    return reader.parquet(Folder(spark, f"{landing}/{table}").create().path)


def start(
    writer: DataStreamWriter, root: str, name: str, interval: str | None
) -> StreamingQuery:
    """Start or resume a query using the checkpoint at `{root}/checkpoints/{name}`.

    With a trigger `interval` such as "5 minutes", the query runs until stopped. Otherwise it
    processes all available data and terminates.
    """
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.trigger(**trigger).start(
        checkpointLocation=f"{root}/checkpoints/{name}"
    )


class ParquetSink:
    """Appends each row of a stream exactly once to the Parquet table `{root}/{name}`."""

    def __init__(self, rows: DataFrame, root: str, name: str, *partition_by: str):
        self._rows = rows
        self._root = root
        self.name = name
        self._path = f"{root}/{name}"
        self._partition_by = partition_by

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self._rows.writeStream.format("parquet").option("path", self._path)
        return start(
            writer.partitionBy(*self._partition_by), self._root, self.name, interval
        )

    def read(self) -> DataFrame:
        return self._rows.sparkSession.read.schema(self._rows.schema).parquet(
            self._path
        )


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for all queries to terminate, then raise the first failure, if any."""
    failures = []
    for query in queries:
        try:
            query.awaitTermination()
        except StreamingQueryException as exc:
            failures.append(exc)
    if failures:
        raise failures[0]
