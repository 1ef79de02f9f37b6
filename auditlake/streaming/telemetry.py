"""Stream OTLP telemetry exports into tagged, scrubbed tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.telemetry import tag_and_scrub
from auditlake.sinks.quarantine import quarantine, quarantine_table
from auditlake.sources import otlp
from auditlake.streaming.runtime import ParquetSink, start


class TelemetryCollector:
    """Routes a stream of OTLP exports to the `logs`, `metrics` and `quarantine` tables in `root`.

    All steps are stateless, and each row is written exactly once. All metric types are retained.
    """

    def __init__(self, exports_df: DataFrame, root: str):
        self.logs = _create_daily_sink(otlp.log_records(exports_df), root, "logs")
        self.metrics = _create_daily_sink(
            otlp.metric_points(exports_df, otlp.METRIC_TYPES), root, "metrics"
        )
        self.quarantine = QuarantineSink(otlp.get_malformed_exports(exports_df), root)

    def start(self, interval: str | None = None) -> list[StreamingQuery]:
        return [
            sink.start(interval) for sink in (self.logs, self.metrics, self.quarantine)
        ]


class QuarantineSink:
    """Appends a stream of rejected records to `{root}/quarantine`, where retention applies."""

    name = "quarantine"

    def __init__(self, rejected_df: DataFrame, root: str):
        self._units, self._root, self._path = rejected_df, root, f"{root}/{self.name}"

    def start(self, interval: str | None = None) -> StreamingQuery:
        writer = self._units.writeStream.foreachBatch(
            lambda df, _: quarantine(df, self._path)
        )
        return start(writer, self._root, self.name, interval)

    def read(self) -> DataFrame:
        return (
            quarantine_table(self._units.sparkSession, self._path).read().drop("batch")
        )


def _create_daily_sink(df: DataFrame, root: str, name: str) -> ParquetSink:
    scrubbed_df = tag_and_scrub(df).withColumn("ingest_date", F.to_date("received_at"))
    return ParquetSink(scrubbed_df, root, name, "ingest_date")
