"""Jobs that collect, clean and aggregate agent telemetry."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.analytics import agents
from auditlake.functions.attributes import get_attribute
from auditlake.ingest.collector import (
    collect_logs,
    collect_metrics,
    write_points_report,
)
from auditlake.operators import telemetry
from auditlake.plans.inputs import read_records
from auditlake.sources import otlp
from auditlake.sources.agent_records import standardize
from auditlake.sources.tables import read_table
from auditlake.storage.folders import new_temp_path, write_table


def collect_telemetry_logs(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Flatten, tag, scrub and store OTLP logs, then export them in size-limited batches."""
    out = out or new_temp_path(spark, "telemetry-logs")
    return collect_logs(
        _read_otlp_exports(spark, data_dir, otlp.LOGS_ENDPOINT), out
    ).select(
        "export_id",
        "position",
        "event_time",
        F.col("scope.name").alias("scope_name"),
        get_attribute("event.name")["stringValue"].alias("event_name"),
        get_attribute("user.email")["stringValue"].alias("user_email"),
        F.col("body.stringValue").alias("body_text"),
        telemetry.attribute_keys().alias("attribute_keys"),
        telemetry.resource_tags().alias("resource_tags"),
    )


def collect_telemetry_metrics(
    spark: SparkSession, data_dir: str, *, report: bool = False, out: str | None = None
) -> DataFrame:
    """Flatten, tag, scrub and store OTLP metrics, then export them in size-limited batches.

    All metric types are exported, but only sum and gauge data points are returned. With `report`,
    the batches are read back and data point counts per metric type are written to `{out}/report`.
    """
    out = out or new_temp_path(spark, "telemetry-metrics")
    points = collect_metrics(
        _read_otlp_exports(spark, data_dir, otlp.METRICS_ENDPOINT), out
    )
    if report:
        write_points_report(points, out)
    return points.filter(F.col("kind").isin(*otlp.SCALAR_METRIC_TYPES)).select(
        "export_id",
        "position",
        "event_time",
        "name",
        "unit",
        "kind",
        "value",
        get_attribute("user.email")["stringValue"].alias("user_email"),
        telemetry.attribute_keys().alias("attribute_keys"),
        telemetry.resource_tags().alias("resource_tags"),
    )


def token_usage_by_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate tokens, cost and users by hour and model from deduplicated raw metric exports."""
    exports = otlp.deduplicate_exports(
        _read_otlp_exports(spark, data_dir, otlp.METRICS_ENDPOINT)
    )
    return agents.token_usage_by_model(otlp.metric_points(exports))


def tool_usage_and_approvals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize agent tool calls, outcomes and approval sources by organization and day."""
    return agents.tool_usage_and_approvals(read_records(spark, data_dir))


def standardize_telemetry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert stored telemetry to standard events, with content-based IDs to dedupe resends."""
    return standardize(read_records(spark, data_dir))


def scrub_telemetry_attributes(
    spark: SparkSession,
    data_dir: str,
    *,
    prefixes: Sequence[str] = ("http.request.header.",),
    fragments: Sequence[str] = ("password", "secret"),
    out: str | None = None,
) -> DataFrame:
    """Drop attributes whose keys suggest they hold credentials and write the scrubbed telemetry."""
    out = out or new_temp_path(spark, "scrubbed")
    records = read_table(spark, data_dir, "agent_events")
    scrubbed = telemetry.scrub_attributes(
        records, [], telemetry.key_pattern(prefixes, fragments)
    )
    stored = write_table(scrubbed, f"{out}/agent_events.parquet")
    return stored.select("record_id", "attributes", "removed")


def _read_otlp_exports(spark: SparkSession, data_dir: str, endpoint: str) -> DataFrame:
    return read_table(spark, data_dir, "otlp_exports").filter(
        F.col("endpoint") == endpoint
    )
