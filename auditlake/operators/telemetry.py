"""Resource tagging and attribute scrubbing, applied to every telemetry row before it is stored."""

import json
import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.functions.attributes import deduplicate_attributes
from auditlake.vocabulary import AUTHORIZATION_KEYS, TELEMETRY_TAGS


def tag_and_scrub(df: DataFrame) -> DataFrame:
    """Tag the resource of flattened OTLP rows and remove authorization headers.

    Exemplars carry the attributes filtered out of their data point, so those are scrubbed as well.
    """

    def scrub_exemplar(exemplar: Column) -> Column:
        safe_attributes = _drop_matching_entries(
            exemplar["filteredAttributes"], AUTHORIZATION_KEYS
        )
        return exemplar.withField("filteredAttributes", safe_attributes)

    if "exemplars" in df.columns:
        df = df.withColumn("exemplars", F.transform("exemplars", scrub_exemplar))
    return scrub_attributes(tag_resource(df))


def tag_resource(df: DataFrame, tags: Mapping[str, str] = TELEMETRY_TAGS) -> DataFrame:
    """Upsert string attributes into the `resource` of flattened OTLP rows."""
    entries = [
        {"key": key, "value": {"stringValue": value}} for key, value in tags.items()
    ]
    tag_attributes = F.from_json(
        F.lit(json.dumps(entries)), df.schema["resource"].dataType
    )
    other_attributes = F.filter("resource", lambda entry: ~entry["key"].isin(*tags))
    return df.withColumn(
        "resource",
        F.coalesce(F.concat(other_attributes, tag_attributes), tag_attributes),
    )


def scrub_attributes(
    df: DataFrame, keys: Sequence[str] = AUTHORIZATION_KEYS, pattern: str | None = None
) -> DataFrame:
    """Remove the `attributes` whose key is in `keys` or matches `pattern`.

    Other entries keep their values and order. The `removed` column counts the removed entries.
    """
    n_removed = F.coalesce(F.array_size("attributes") - F.array_size("_kept"), F.lit(0))
    return (
        df.withColumn(
            "_kept", _drop_matching_entries(F.col("attributes"), keys, pattern)
        )
        .withColumns({"removed": n_removed.cast("long"), "attributes": F.col("_kept")})
        .drop("_kept")
    )


def key_pattern(prefixes: Sequence[str], substrings: Sequence[str]) -> str | None:
    """Build a regex matching keys with any given prefix or substring, ignoring ASCII case."""
    alternatives = [
        *(f"^{re.escape(prefix)}" for prefix in prefixes),
        *map(re.escape, substrings),
    ]
    return f"(?i){'|'.join(alternatives)}" if alternatives else None


def attribute_keys() -> Column:
    """Return the sorted, distinct keys of a row's attributes."""
    keys = F.array_distinct(F.array_compact(F.col("attributes.key")))
    return F.coalesce(F.sort_array(keys), F.array())


def resource_tags() -> Column:
    """Return a flattened OTLP row's string resource attributes as a sorted `key=value` array."""
    tags = F.transform(
        deduplicate_attributes(F.col("resource")),
        lambda entry: F.concat(entry["key"], F.lit("="), entry["value"]["stringValue"]),
    )
    return F.sort_array(F.array_compact(tags))


def _drop_matching_entries(
    entries: Column, keys: Sequence[str], pattern: str | None = None
) -> Column:
    def should_keep(entry: Column) -> Column:
        is_sensitive = entry["key"].isin(list(keys))
        if pattern is not None:
            is_sensitive |= entry["key"].rlike(pattern)
        return ~F.coalesce(is_sensitive, F.lit(False))

    return F.filter(entries, should_keep)
