"""Mask sensitive text in payloads before they are written to a store and its sink."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.analytics.content import REDACTION_PATTERNS
from auditlake.feeds import Feed
from auditlake.functions.json_text import (
    split_at_string_values,
    quoted,
    decode_json_string,
)
from auditlake.sinks.targets import get_feed
from auditlake.storage.event_store import Run


@dataclass(frozen=True)
class PayloadMasker:
    """An `EventStore` `prepare` hook that masks the content of every new event.

    It runs after IDs and timestamps are assigned, so masking never merges or drops events. Match
    counts are stored per event in `masked`. `declared` lists custom feeds beyond the built-in ones.
    """

    patterns: Mapping[str, str] = field(default_factory=REDACTION_PATTERNS.copy)
    declared: tuple[Feed, ...] = ()

    def __call__(self, run: Run, events: DataFrame) -> DataFrame:
        content_path = get_feed(run, self.declared).content_path
        return (
            mask_payloads(events, content_path, self.patterns)
            if content_path
            else events
        )


def mask_payloads(
    events: DataFrame,
    content_path: Sequence[str],
    patterns: Mapping[str, str] = REDACTION_PATTERNS,
) -> DataFrame:
    """Mask string values at or below `content_path` in `raw`; count matches per rule in `masked`.

    Each string is unescaped and processed independently, with the rules applied in order. Strings
    with no match are preserved verbatim, as are keys and all other values.
    """
    split_df = events.withColumn(
        "_pieces", split_at_string_values(F.col("raw"), content_path)
    )
    decoded_values = F.transform(
        "_pieces",
        lambda fragment: F.when(
            fragment["is_value"], decode_json_string(fragment["json"])
        ),
    )
    df = split_df.withColumn("_before", decoded_values).withColumn(
        "_after", F.col("_before")
    )
    count_cols = {name: f"_hits_{index}" for index, name in enumerate(patterns)}
    for name, pattern in patterns.items():
        df = df.withColumn(count_cols[name], _count_matches(pattern))
        df = df.withColumn("_after", _replace_matches(pattern, f"[{name.upper()}]"))

    changed_values = F.zip_with(
        "_before", "_after", lambda old, new: F.when(old != new, quoted(new))
    )
    output_fragments = F.zip_with(
        changed_values, "_pieces.json", lambda new, old: F.coalesce(new, old)
    )
    match_counts = F.map_from_arrays(
        F.lit(list(count_cols)), F.array(*count_cols.values())
    )
    masked_df = df.withColumns(
        {"raw": F.array_join(output_fragments, ""), "masked": match_counts}
    )
    return masked_df.select(*events.columns, "masked")


def _count_matches(pattern: str) -> Column:
    def add_match_count(total: Column, text: Column) -> Column:
        return total + F.coalesce(F.regexp_count(text, F.lit(pattern)), F.lit(0))

    return F.aggregate("_after", F.lit(0).cast("long"), add_match_count)


def _replace_matches(pattern: str, replacement: str) -> Column:
    return F.transform(
        "_after", lambda text: F.regexp_replace(text, pattern, replacement)
    )
