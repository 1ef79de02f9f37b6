"""Telemetry collector: flatten, tag, scrub, store and forward OTLP export requests.

{output_dir}/table/        one row per log record or metric point
{output_dir}/batches/      the same data as OTLP JSON, in size-limited batches
{output_dir}/quarantine/   malformed requests
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.dedupe import union_feeds
from auditlake.operators.telemetry import tag_and_scrub
from auditlake.session import run_concurrently
from auditlake.sinks.otlp import export_logs, export_metrics, read_exported_batches
from auditlake.sinks.quarantine import quarantine
from auditlake.sources import otlp
from auditlake.storage.folders import write_table


def collect_logs(requests: DataFrame, output_dir: str) -> DataFrame:
    """Ingest logs from `otlp_exports` rows and return the stored records."""
    requests = requests.filter(F.col("endpoint") == otlp.LOGS_ENDPOINT)
    return _collect(requests, otlp.log_records(requests), export_logs, output_dir)


def collect_metrics(requests: DataFrame, output_dir: str) -> DataFrame:
    """Ingest metrics of every type from `otlp_exports` rows and return the stored points."""
    requests = requests.filter(F.col("endpoint") == otlp.METRICS_ENDPOINT)
    return _collect(
        requests,
        otlp.metric_points(requests, otlp.METRIC_TYPES),
        export_metrics,
        output_dir,
    )


def read_exported_points(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read metric points from the exported batches, as a downstream receiver would."""
    batches = read_exported_batches(
        spark, f"{output_dir}/batches", otlp.METRICS_ENDPOINT
    )
    return otlp.metric_points(batches, otlp.METRIC_TYPES)


def write_points_report(points: DataFrame, output_dir: str) -> DataFrame:
    """Write the `received` and `exported` point counts per `kind` to `{output_dir}/report`."""
    combined = union_feeds(
        points.select("kind", F.lit(True).alias("received")),
        read_exported_points(points.sparkSession, output_dir).select(
            "kind", F.lit(True).alias("exported")
        ),
    )
    counts = (F.count(name).alias(name) for name in ("received", "exported"))
    return write_table(combined.groupBy("kind").agg(*counts), f"{output_dir}/report")


def _collect(
    requests: DataFrame,
    records: DataFrame,
    export: Callable[[DataFrame, str], None],
    output_dir: str,
) -> DataFrame:
    stored, _ = run_concurrently(
        requests.sparkSession,
        lambda: write_table(tag_and_scrub(records), f"{output_dir}/table"),
        lambda: quarantine(
            otlp.get_malformed_exports(requests), f"{output_dir}/quarantine"
        ),
    )
    export(stored, f"{output_dir}/batches")
    return stored
