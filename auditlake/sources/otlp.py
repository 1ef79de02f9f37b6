"""Flatten OTLP JSON telemetry exports to one row per log record or metric data point.

Rows keep their OTLP fields and value types, so they can be re-exported. `position` numbers the
rows of an export in document order. Flattening needs no shuffle and also works on streams.
"""

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions import json_fields as J
from auditlake.functions.times import from_unix_nanos
from auditlake.vocabulary import AUTHORIZATION_KEYS, TELEMETRY_FEED

LOGS_ENDPOINT = "/v1/logs"
METRICS_ENDPOINT = "/v1/metrics"

# 64-bit integers arrive as strings or numbers; reading them as strings handles both losslessly.
ANY_VALUE_SCHEMA = (
    "struct<stringValue:string, boolValue:boolean, intValue:string, doubleValue:double,"
    " bytesValue:string, arrayValue:variant, kvlistValue:variant>"
)
_ATTRIBUTES_SCHEMA = f"array<struct<key:string, value:{ANY_VALUE_SCHEMA}>>"

RECORD_FIELDS = {
    "timeUnixNano": "string",
    "observedTimeUnixNano": "string",
    "severityNumber": "int",
    "severityText": "string",
    "eventName": "string",
    "body": ANY_VALUE_SCHEMA,
    "attributes": _ATTRIBUTES_SCHEMA,
    "droppedAttributesCount": "bigint",
    "flags": "bigint",
    "traceId": "string",
    "spanId": "string",
}
_BUCKETS_SCHEMA = "struct<offset:int, bucketCounts:array<string>>"
POINT_FIELDS = {
    "startTimeUnixNano": "string",
    "timeUnixNano": "string",
    "asInt": "string",
    "asDouble": "double",
    "attributes": _ATTRIBUTES_SCHEMA,
    "flags": "bigint",
}

# Additional fields for histogram and summary data points, plus exemplars, which any point can have.
DISTRIBUTION_FIELDS = {
    "count": "string",
    "sum": "double",
    "min": "double",
    "max": "double",
    "bucketCounts": "array<string>",
    "explicitBounds": "array<double>",
    "scale": "int",
    "zeroCount": "string",
    "zeroThreshold": "double",
    "positive": _BUCKETS_SCHEMA,
    "negative": _BUCKETS_SCHEMA,
    "quantileValues": "array<struct<quantile:double, value:double>>",
    "exemplars": f"array<struct<filteredAttributes:{_ATTRIBUTES_SCHEMA}, timeUnixNano:string,"
    " asInt:string, asDouble:double, spanId:string, traceId:string>>",
}

SCALAR_METRIC_TYPES = ("sum", "gauge")
METRIC_TYPES = (*SCALAR_METRIC_TYPES, "histogram", "exponentialHistogram", "summary")

# Match an authorization key and the value before or after it, which may be truncated anywhere.
_PARTIAL_STRING_PATTERN = r'"(?:[^"\\]++|\\.?)*+"?'
_PARTIAL_VALUE_PATTERN = rf'"value"\s*+:\s*+(?:\{{(?:{_PARTIAL_STRING_PATTERN}|[^"}}]++)*+\}}?|{_PARTIAL_STRING_PATTERN})'
_AUTHORIZATION_PATTERN = (
    rf'(?is)(?:{_PARTIAL_VALUE_PATTERN}\s*+,\s*+)?"key"\s*+:\s*+'
    rf'"({"|".join(map(re.escape, AUTHORIZATION_KEYS))})"(?:\s*+,\s*+{_PARTIAL_VALUE_PATTERN})?'
)


def log_records(exports: DataFrame) -> DataFrame:
    """Return one row per log record, with its `resource` attributes, `scope` and `event_time`."""
    parsed = _parse_exports(
        exports,
        LOGS_ENDPOINT,
        "Logs",
        f"logRecords:array<{_struct_ddl(RECORD_FIELDS)}>",
    )
    return _flatten_exports(parsed, "Logs", lambda scope: scope["logRecords"])


def metric_points(
    exports: DataFrame, kinds: Sequence[str] = SCALAR_METRIC_TYPES
) -> DataFrame:
    """Return one row per data point for metrics of `kinds`, with their `name`, `unit` and `kind`.

    Within an export, sums and gauges come first by `position`. Only they have a `value`.
    """
    distribution_kinds = [kind for kind in kinds if kind not in SCALAR_METRIC_TYPES]
    point_ddl = _struct_ddl(
        POINT_FIELDS | (DISTRIBUTION_FIELDS if distribution_kinds else {})
    )
    flags_ddl = "aggregationTemporality:variant, isMonotonic:boolean"
    data_ddl = f"struct<{flags_ddl}, dataPoints:array<{point_ddl}>>"
    metric_fields = dict.fromkeys(("name", "description", "unit"), "string") | {
        "metadata": _ATTRIBUTES_SCHEMA
    }
    metrics_ddl = (
        f"metrics:array<{_struct_ddl(metric_fields | dict.fromkeys(kinds, data_ddl))}>"
    )

    def extract_points(metric: Column, kind: str) -> Column:
        descriptor = F.struct(
            *(metric[name].alias(name) for name in metric_fields),
            F.lit(kind).alias("kind"),
            F.to_json(metric[kind]["aggregationTemporality"]).alias(
                "aggregationTemporality"
            ),
            metric[kind]["isMonotonic"].alias("isMonotonic"),
        )
        return F.transform(
            metric[kind]["dataPoints"],
            lambda point: point.withField("metric", descriptor),
        )

    def make_extractor(group_kinds: Sequence[str]) -> Callable[[Column], Column]:
        def flatten_metric(metric: Column) -> Column:
            return F.coalesce(*(extract_points(metric, kind) for kind in group_kinds))

        return lambda scope: _flat_map(scope["metrics"], flatten_metric)

    kind_groups = filter(
        None,
        ([kind for kind in kinds if kind in SCALAR_METRIC_TYPES], distribution_kinds),
    )
    parsed = _parse_exports(exports, METRICS_ENDPOINT, "Metrics", metrics_ddl)
    rows = _flatten_exports(parsed, "Metrics", *map(make_extractor, kind_groups))
    value = F.coalesce(F.col("asInt").try_cast("double"), "asDouble")
    return rows.select("*", "metric.*", value.alias("value")).drop("metric")


def get_malformed_exports(exports: DataFrame) -> DataFrame:
    """Return raw records to quarantine for exports whose body is not a JSON object.

    Malformed JSON cannot be redacted by key, so any value adjacent to an authorization key within
    the same attribute is masked.
    """
    validated = J.with_fields(exports, "body", {"reason": J.parse_error_reason()})
    return validated.filter(F.col("reason").isNotNull()).select(
        F.lit(TELEMETRY_FEED).alias("vendor"),
        F.regexp_replace(
            "body", _AUTHORIZATION_PATTERN, '"key":"$1","value":"[masked]"'
        ).alias("raw"),
        F.col("received_at").alias("ingest_time"),
        F.lit("push").alias("source"),
        F.col("export_id").cast("string").alias("source_id"),
        F.lit(0).cast("long").alias("position"),
        "reason",
    )


def deduplicate_exports(exports: DataFrame) -> DataFrame:
    """Deduplicate exports by endpoint and body, since exporter retries resend identical text."""
    min_columns = (F.min(name).alias(name) for name in ("export_id", "received_at"))
    grouped = exports.groupBy("endpoint", F.sha2("body", 256).alias("digest"))
    return grouped.agg(F.first("body").alias("body"), *min_columns).drop("digest")


def _parse_exports(
    exports: DataFrame, endpoint: str, signal: str, items_ddl: str
) -> DataFrame:
    scope_ddl = f"struct<scope:struct<name:string, version:string>, {items_ddl}>"
    resource_ddl = f"struct<resource:struct<attributes:{_ATTRIBUTES_SCHEMA}>, scope{signal}:array<{scope_ddl}>>"
    endpoint_exports = exports.filter(F.col("endpoint") == endpoint)
    return J.with_object(
        endpoint_exports, "body", "push", [f"resource{signal}:array<{resource_ddl}>"]
    )


def _flatten_exports(
    parsed: DataFrame, signal: str, *extractors: Callable[[Column], Column]
) -> DataFrame:
    """Explode the items that `extractors` select from each scope, numbered in extractor order."""

    def flatten_export(extract_items: Callable[[Column], Column]) -> Column:
        def flatten_resource(resource: Column) -> Column:
            def flatten_scope(scope: Column) -> Column:
                return F.transform(
                    F.array_compact(extract_items(scope)),
                    lambda item: F.struct(
                        resource["resource"]["attributes"].alias("resource"),
                        scope["scope"].alias("scope"),
                        item.alias("item"),
                    ),
                )

            return _flat_map(resource[f"scope{signal}"], flatten_scope)

        return _flat_map(F.col("push")[f"resource{signal}"], flatten_resource)

    exploded = F.posexplode(F.concat(*map(flatten_export, extractors)))
    nanos = F.col("row.item.timeUnixNano").try_cast("decimal(20,0)")
    return parsed.select(
        "export_id", "received_at", exploded.alias("index", "row")
    ).select(
        "export_id",
        (F.col("index") + 1).cast("long").alias("position"),
        "received_at",
        from_unix_nanos(nanos).alias("event_time"),
        "row.resource",
        "row.scope",
        "row.item.*",
    )


def _flat_map(values: Column, func: Callable[[Column], Column]) -> Column:
    return F.flatten(F.array_compact(F.transform(values, func)))


def _struct_ddl(fields: dict[str, str]) -> str:
    return f"struct<{', '.join(f'{name}:{data_type}' for name, data_type in fields.items())}>"
