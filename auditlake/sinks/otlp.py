"""Export flattened telemetry back to OTLP JSON, with one size-limited batch per line."""

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.functions.json_text import build_json_array, quoted, wrap
from auditlake.sources.otlp import (
    DISTRIBUTION_FIELDS,
    METRIC_TYPES,
    POINT_FIELDS,
    RECORD_FIELDS,
)

MAX_BATCH_ROWS = 5000


def export_logs(records: DataFrame, path: str, max_rows: int = MAX_BATCH_ROWS) -> None:
    """Write a materialized table of log records in batches of at most `max_rows`."""
    scopes = _batch_rows(records, RECORD_FIELDS, max_rows).groupBy(
        "batch", "resource", "scope"
    )
    scope_json = wrap(scope=F.col("scope"), logRecords=_collect_ordered_json())
    _write(scopes.agg(*_json_with_order(scope_json)), "Logs", path)


def export_metrics(
    points: DataFrame, path: str, max_rows: int = MAX_BATCH_ROWS
) -> None:
    """Write a materialized table of metric points in batches of at most `max_rows`."""
    descriptor_cols = ("name", "description", "unit")
    aggregation_cols = ("aggregationTemporality", "isMonotonic")
    data_json = wrap(
        **{col_name: F.col(col_name).cast("string") for col_name in aggregation_cols},
        dataPoints=_collect_ordered_json(),
    )
    metric_json = wrap(
        **{
            descriptor: F.nullif(quoted(descriptor), F.lit("null"))
            for descriptor in descriptor_cols
        },
        metadata=F.col("metadata"),
        **{kind: F.when(F.col("kind") == kind, data_json) for kind in METRIC_TYPES},
    )
    fields = [
        name for name in POINT_FIELDS | DISTRIBUTION_FIELDS if name in points.columns
    ]
    scopes = (
        _batch_rows(
            points.withColumn("metadata", F.to_json("metadata")), fields, max_rows
        )
        .groupBy(
            "batch",
            "resource",
            "scope",
            "kind",
            "metadata",
            *descriptor_cols,
            *aggregation_cols,
        )
        .agg(*_json_with_order(metric_json))
        .groupBy("batch", "resource", "scope")
    )
    _write(
        scopes.agg(
            *_json_with_order(
                wrap(scope=F.col("scope"), metrics=_collect_ordered_json())
            )
        ),
        "Metrics",
        path,
    )


def read_exported_batches(spark: SparkSession, path: str, endpoint: str) -> DataFrame:
    """Read exported batches as `otlp_exports` rows, which can be flattened like other exports."""
    return (
        spark.read.schema("body string")
        .text(path)
        .select(
            F.xxhash64("body").alias("export_id"),
            F.col("_metadata.file_modification_time").alias("received_at"),
            F.lit(endpoint).alias("endpoint"),
            "body",
        )
    )


def _batch_rows(df: DataFrame, fields: Iterable[str], max_rows: int) -> DataFrame:
    """Serialize rows to JSON and repartition by batches of up to `max_rows` consecutive rows.

    Rows are numbered in read order, which is deterministic across retries because they come
    directly from files. Every downstream grouping includes `batch`, so this is the only shuffle.
    """
    return (
        df.withColumns(
            {
                "order": F.monotonically_increasing_id(),
                "resource": wrap(attributes=F.to_json("resource")),
                "scope": F.to_json("scope"),
                "json": F.to_json(F.struct(*fields), {"ignoreNullFields": "true"}),
            }
        )
        .withColumn("batch", F.call_function("div", F.col("order"), F.lit(max_rows)))
        .repartition("batch")
    )


def _collect_ordered_json() -> Column:
    """Collect a group's JSON strings into a JSON array, preserving their original order."""
    return build_json_array(
        F.sort_array(F.collect_list(F.struct("order", "json")))["json"]
    )


def _json_with_order(json_col: Column) -> tuple[Column, Column]:
    return json_col.alias("json"), F.min("order").alias("order")


def _write(scopes: DataFrame, signal: str, path: str) -> None:
    resource_json = wrap(
        resource=F.col("resource"), **{f"scope{signal}": _collect_ordered_json()}
    )
    (
        scopes.groupBy("batch", "resource")
        .agg(*_json_with_order(resource_json))
        .groupBy("batch")
        .agg(wrap(**{f"resource{signal}": _collect_ordered_json()}).alias("line"))
        .select("line")
        .write.text(path, compression="gzip")
    )
