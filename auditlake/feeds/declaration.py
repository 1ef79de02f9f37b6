"""Declarative feed definitions. Jobs get all feed-specific behavior from these definitions."""

import re
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from auditlake.functions import json_fields as J
from auditlake.sources.units import sortable_number, sortable_text
from auditlake.vocabulary import RESTRICTED

# String fields with the same meaning in every feed; null if a feed does not provide them.
# `login_email` is the email of an interactive session, never that of an API key's owner.
STANDARD_FIELDS = (
    "event_type",
    "actor_type",
    "user_email",
    "login_email",
    "user_id",
    "actor_api_key_id",
    "subject_api_key_id",
    "source_ip",
    "user_agent",
    "organization_id",
    "project_id",
    "conversation_id",
    "role",
    "model",
    "content_text",
)


@dataclass(frozen=True)
class Listing:
    """A feed's content manifest. `entries` extracts one row per `key` from the API pages."""

    key: str
    entries: Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class Landing:
    """A feed's landing table and the `units` transform that converts its rows to raw records.

    If `listing` is set, `units` also receives the listing entries and ignores unlisted content.
    """

    table: str
    units: Callable[..., DataFrame]
    listing: Listing | None = None
    schema: str | None = None


@dataclass(frozen=True)
class Feed:
    """Definition of an event source.

    `fields` maps standard field names to payload expressions. `attributes` maps routing attribute
    names to an expression and a maximum length. `resends_history` marks feeds that can redeliver
    events of any age, so their IDs need long retention for deduplication.
    `content_path` is the key path to user-written content in the payload, if any.
    """

    key: str
    landing: Landing
    event_id: J.Field
    event_time: J.Field
    fields: Mapping[str, J.Field] = field(default_factory=dict)
    attributes: Mapping[str, tuple[J.Field, int]] = field(default_factory=dict)
    envelope_time: J.Field = J.coalesce(J.text("created_at"), J.text("effective_at"))
    envelope_event: J.Field = J.text("type")
    classification: str = RESTRICTED
    whole_seconds: bool = False
    resends_history: bool = False
    content_path: tuple[str, ...] = ()

    def __post_init__(self):
        if not re.fullmatch(r"[a-z][a-z0-9_]*", self.key):
            raise ValueError(
                f"a feed key names folders, so it must be a plain word: {self.key!r}"
            )
        if unknown_fields := set(self.fields) - set(STANDARD_FIELDS):
            raise ValueError(
                f"not standard fields: {', '.join(sorted(unknown_fields))}"
            )

    def value_of(self, name: str) -> J.Field:
        """Return the expression for a standard field, envelope field or routing `attributes`."""
        if name in STANDARD_FIELDS:
            return self.fields.get(name, J.constant(None))
        if name in ("event_id", "event_time", "envelope_time", "envelope_event"):
            return getattr(self, name)
        if name == "attributes":
            return self._routing_map()
        raise ValueError(f"unknown field: {name}")

    def _routing_map(self) -> J.Field:
        map_args = [J.constant("vendor"), J.constant(self.key)]
        for name, (value, max_length) in self.attributes.items():
            map_args += [
                J.constant(name),
                J.sql_expr(f"left({{0}}, {max_length})", value),
            ]
        placeholders = ", ".join(["{}"] * len(map_args))
        return J.sql_expr(
            f"map_filter(map({placeholders}), (name, value) -> value IS NOT NULL)",
            *map_args,
        )


def table_landing(
    table: str, schema: str, arrival: str, ties: Sequence[str] = ()
) -> Landing:
    """Build a `Landing` for a regular table, serializing each row as a JSON payload.

    Arrival order is defined by the timestamp column `arrival`, then by the string or integer
    tiebreaker columns `ties`, nulls last. Timestamps without a time zone are treated as UTC.
    """
    time_format = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"
    json_options = {
        "ignoreNullFields": "false",
        "timestampFormat": time_format,
        "timestampNTZFormat": time_format,
    }

    def rows_to_records(df: DataFrame) -> DataFrame:
        sort_keys = [
            (
                sortable_number(name)
                if isinstance(df.schema[name].dataType, IntegralType)
                else sortable_text(name)
            )
            for name in ties
        ]
        return df.select(
            F.to_json(F.struct(*df.columns), json_options).alias("raw"),
            F.col(arrival).cast("timestamp").alias("ingest_time"),
            F.concat(*sort_keys).alias("order"),
        ).selectExpr(
            "raw",
            "ingest_time",
            "md5(raw) AS source_id",
            "concat(order, source_id) AS sequence",
            "'row' AS source",
            "0L AS position",
            "CAST(NULL AS STRING) AS reason",
        )

    return Landing(table, rows_to_records, schema=schema)
