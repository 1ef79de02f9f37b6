"""Helpers for telemetry `{key, value}` attribute arrays. Duplicate keys use the last entry."""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER_PATTERN = r"^-?\d{1,12}\z"
_NUMERIC_PATTERN = r"^-?\d{1,12}(?:\.\d+)?\z"


def get_attribute(key: str, attributes_col: str = "attributes") -> Column:
    """Return the value of the last entry with `key`, or null if there is none."""
    position_from_end = F.array_position(
        F.reverse(F.col(attributes_col)["key"]), key
    ).cast("int")
    return F.get(attributes_col, F.size(attributes_col) - position_from_end)["value"]


def numeric_text_or_null(value: Column) -> Column:
    """Return the string if it is a plain decimal, else null. A cast would accept `NaN` or `1e3`."""
    return F.regexp_substr(value, F.lit(_NUMERIC_PATTERN))


def parse_integer(value: Column) -> Column:
    """Parse an integer string of up to 12 digits as a long; return null for anything else."""
    return F.regexp_substr(value, F.lit(_INTEGER_PATTERN)).cast("long")


def deduplicate_attributes(attributes: Column) -> Column:
    """Deduplicate attributes by key, keeping the last entry for each."""

    def is_last_for_key(entry: Column, index: Column) -> Column:
        return F.array_position(
            F.reverse(attributes["key"]), entry["key"]
        ) + index == F.size(attributes)

    return F.filter(attributes, is_last_for_key)
