"""Helpers for raw records, the common schema that every source produces.

A raw record holds one payload, or one piece of input that could not be split into payloads:

    vendor        the feed
    raw           the raw text
    ingest_time   the arrival timestamp
    sequence      a string sort key that breaks ties on `ingest_time`
    source, source_id, position   lineage, used for quarantined records
    reason        why the record is invalid, or null if valid
"""

from pyspark.sql import Column
from pyspark.sql import functions as F


def sortable_number(number: Column | str) -> Column:
    """Encode a 64-bit integer as a string sort key, nulls last, that is safe to concatenate."""
    unsigned = _to_column(number).cast("long").bitwiseXOR(F.lit(-(2**63)))
    return F.coalesce(F.lpad(F.hex(unsigned), 16, "0"), F.lit("~"))


def sortable_text(text: Column | str) -> Column:
    """Encode `text` as a string sort key, nulls last, that is safe to concatenate."""
    return F.coalesce(F.concat(F.lit(":"), _to_column(text), F.lit("\0\0")), F.lit("~"))


def not_object_reason(json_text: Column | str) -> Column:
    """Return the reason `not_object` for non-object JSON. Assumes valid, trimmed JSON text."""
    return F.when(~_to_column(json_text).startswith("{"), "not_object")


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
