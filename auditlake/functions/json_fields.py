"""Typed JSON field extraction. Declare fields, then extract them together with `with_fields`.

Third-party payloads change without notice, so extraction never raises on bad data:

* Parsing is strict. Truncation, trailing data, single quotes and `NaN` make a payload malformed.
* A text field is null if the value is missing, null, an object or an array. Numbers and booleans
  keep their original representation.
* A value is *truthy* unless it is missing, null, `""`, `0`, `false`, `[]` or `{}`.
* A valid timestamp is an RFC 3339 string or, where declared, a number of Unix seconds, in the
  years 1 to 9999.
"""

import zlib
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from auditlake.functions import json_parsing as parsing
from auditlake.functions.json_parsing import (
    ARRAY_WILDCARD,
    OBJECT,
    PARSED,
    STRINGS,
    TEXT,
    VARIANT,
)
from auditlake.session import require_configured

# A dot-separated string, or a tuple of keys if any key contains a dot. `[]` is the array wildcard.
Path = str | parsing.KeyPath

_RFC_3339 = (
    r"^\d{4}-\d\d-\d\d[Tt]\d\d:\d\d:\d\d(?:\.\d+)?(?:[+-]\d\d:\d\d\z|(?=[Zz]\z))"
)
_TIMESTAMP_RANGE_SQL = (
    "BETWEEN TIMESTAMP '0001-01-01' AND TIMESTAMP '9999-12-31 23:59:59.999999'"
)

# Spark's representations of falsy non-string values, with braces escaped for `str.format`.
_FALSY_VALUES_SQL = "'0', '0.0', '-0.0', 'false', '[]', '{{}}'"


@dataclass(frozen=True)
class Field:
    """A Spark SQL expression over a payload.

    `uses` lists the required JSON paths and the access mode of each. `shared` lists the names and
    expressions of intermediate values, which are computed once per row.
    """

    sql: str
    uses: tuple[parsing.Use, ...] = ()
    shared: tuple[tuple[str, str], ...] = ()


def with_fields(df: DataFrame, json_col: str, fields: Mapping[str, Field]) -> DataFrame:
    """Add or replace one column per field, extracted from the JSON string in `json_col`."""
    uses = list(dict.fromkeys(use for field in fields.values() for use in field.uses))
    shared_exprs = dict(
        named_expr for field in fields.values() for named_expr in field.shared
    )
    output_exprs = {name: field.sql for name, field in fields.items()}
    return _with_computed_columns(
        df,
        [*parsing.build_path_parse_steps(json_col, uses), shared_exprs],
        output_exprs,
    )


def with_object(
    df: DataFrame, json_col: str, output_col: str, struct_fields: Sequence[str]
) -> DataFrame:
    """Parse `json_col` into the struct `output_col` and add its `parse_error_reason` as `reason`.

    `struct_fields` declares each field as `name: type`. A value that does not match its declared
    type becomes null without affecting other fields.
    """
    output_exprs = {output_col: PARSED, "reason": parse_error_reason().sql}
    return _with_computed_columns(
        df, parsing.build_struct_parse_steps(json_col, struct_fields), output_exprs
    )


def parse_error_reason() -> Field:
    """Return `malformed` or `not_object` if the payload is not a JSON object, otherwise null."""
    return Field(
        f"IF({PARSED} IS NULL, IF({parsing.is_json()}, 'not_object', 'malformed'), NULL)"
    )


def text(path: Path) -> Field:
    """Extract a string, number or boolean as text; null for any other type."""
    return _value(path, TEXT, struct=TEXT)


def string(path: Path) -> Field:
    """Extract a JSON string; null for any other type."""
    return _value(path, STRINGS, struct=STRINGS)


def joined_text(path: Path, separator: str) -> Field:
    """Concatenate non-null text values at an array path with `separator`; null if none exist."""
    template = "IF(array_max({0}) IS NULL, NULL, array_join({0}, {1}))"
    return sql_expr(template, text(path), constant(separator))


def first_truthy_text(*paths: Path, otherwise: Field | None = None) -> Field:
    """Extract the first truthy value among `paths` as text."""
    return case_when(((is_truthy(path), text(path)) for path in paths), otherwise)


def array_length(path: Path) -> Field:
    """Return the array length, or 0 if the value is not an array."""
    elements = _value((*_keys(path), ARRAY_WILDCARD), PARSED)
    return sql_expr("CAST(coalesce(array_size({0}), 0) AS BIGINT)", elements)


def is_truthy(path: Path) -> Field:
    template = f"coalesce({{0}} <> '', CAST({{1}} AS STRING) NOT IN ({_FALSY_VALUES_SQL}), false)"
    return sql_expr(template, string(path), _value(path, PARSED))


def is_object(path: Path) -> Field:
    return sql_expr("{0} IS NOT NULL", _value(path, OBJECT))


def is_true(path: Path) -> Field:
    return sql_expr("to_json({0}) <=> 'true'", _value(path, VARIANT))


def parse_rfc3339(path: Path) -> Field:
    """Parse an RFC 3339 string as a timestamp, truncated to microseconds."""
    return _timestamp_from_text(sql_expr("CAST({0} AS STRING)", _value(path, PARSED)))


def unix_seconds(path: Path) -> Field:
    """Parse a JSON number of Unix seconds as a timestamp, truncated to whole seconds."""
    return _timestamp_from_seconds(_value(path, VARIANT))


def first_truthy_timestamp(*paths: Path, otherwise: Field | None = None) -> Field:
    """Parse the first truthy value among `paths` as RFC 3339 or Unix seconds; null if invalid."""
    value = _first_truthy_variant(paths)
    timestamp = coalesce(
        _timestamp_from_seconds(value), _timestamp_from_text(_variant_to_string(value))
    )
    return case_when([(sql_expr("{0} IS NOT NULL", value), timestamp)], otherwise)


def first_truthy_timestamp_text(*paths: Path) -> Field:
    """Return the first truthy value among `paths`: strings unchanged, Unix seconds as RFC 3339."""
    value = _first_truthy_variant(paths)
    return coalesce(
        _variant_to_string(value), format_iso_seconds(_timestamp_from_seconds(value))
    )


def format_iso_seconds(timestamp: Field) -> Field:
    return sql_expr(
        "date_format({0}, {1})", timestamp, constant("yyyy-MM-dd'T'HH:mm:ss'Z'")
    )


def constant(value: str | None) -> Field:
    return Field(
        "CAST(NULL AS STRING)" if value is None else parsing.sql_string_literal(value)
    )


def column(name: str) -> Field:
    """Reference a DataFrame column rather than a payload field."""
    return Field(parsing.identifier(name))


def coalesce(*fields: Field) -> Field:
    return sql_expr(f"coalesce({', '.join(['{}'] * len(fields))})", *fields)


def case_when(
    branches: Iterable[tuple[Field, Field]], otherwise: Field | None = None
) -> Field:
    """Build a CASE expression returning the value of the first matching `(condition, value)`."""
    operands = [field for branch in branches for field in branch]
    template = f"CASE {'WHEN {} THEN {} ' * (len(operands) // 2)}ELSE {{}} END"
    return sql_expr(template, *operands, otherwise or Field("NULL"))


def sql_expr(template: str, *fields: Field) -> Field:
    """Build a field from a SQL template, substituting `fields` for `{0}`, `{1}`, etc."""
    return Field(
        template.format(*(f"({field.sql})" for field in fields)),
        tuple(use for field in fields for use in field.uses),
        tuple(named_expr for field in fields for named_expr in field.shared),
    )


def _with_computed_columns(
    df: DataFrame, steps: list[parsing.ParseStep], output_exprs: parsing.ParseStep
) -> DataFrame:
    """Add the columns in `output_exprs`, which may reference intermediate columns from `steps`.

    The outputs pass through a single-row generator to block predicate pushdown. Otherwise Catalyst
    would push later filters down to the raw JSON and reparse it for every column they reference.
    """
    require_configured(df.sparkSession)
    passthrough_cols = [
        parsing.identifier(name) for name in df.columns if name not in output_exprs
    ]
    temp_exprs = {
        f"_json_result_{index}": sql for index, sql in enumerate(output_exprs.values())
    }
    for step in filter(None, [*steps, temp_exprs]):
        df = df.selectExpr("*", *(f"{sql} AS {name}" for name, sql in step.items()))
    dtypes = dict(df.dtypes)
    validated_exprs = (
        (
            f"IF({temp_col} {_TIMESTAMP_RANGE_SQL}, {temp_col}, NULL)"
            if dtypes[temp_col] == "timestamp"
            else temp_col
        )
        for temp_col in temp_exprs
    )
    struct_args = ", ".join(
        map("{} AS {}".format, validated_exprs, map(parsing.identifier, output_exprs))
    )
    return df.selectExpr(*passthrough_cols, f"inline(array(struct({struct_args})))")


def _first_truthy_variant(paths: Iterable[Path]) -> Field:
    template = (
        f"""IF(to_json({{0}}) IN ('null', '""', {_FALSY_VALUES_SQL}), NULL, {{0}})"""
    )
    first_truthy = coalesce(
        *(sql_expr(template, _value(path, VARIANT)) for path in paths)
    )
    alias = f"_json_first_{zlib.crc32(first_truthy.sql.encode())}"
    return Field(alias, first_truthy.uses, ((alias, first_truthy.sql),))


def _variant_to_string(variant: Field) -> Field:
    return sql_expr("CAST(try_cast({0} AS BINARY) AS STRING)", variant)


def _timestamp_from_text(value: Field) -> Field:
    # The match excludes a trailing Z: the session is in UTC, and Spark time zone lookups are slow.
    matched = sql_expr("regexp_extract({0}, {1}, 0)", value, constant(_RFC_3339))
    return sql_expr("try_cast(replace({0}, 't', 'T') AS TIMESTAMP)", matched)


def _timestamp_from_seconds(variant: Field) -> Field:
    template = (
        "IF(schema_of_variant({0}) IN ('STRING', 'BOOLEAN'), NULL,"
        " timestamp_micros(try_multiply(try_cast({0} AS BIGINT), 1000000)))"
    )
    return sql_expr(template, variant)


def _value(path: Path, access_mode: str, struct: str = PARSED) -> Field:
    return Field(parsing.access(struct, _keys(path)), ((_keys(path), access_mode),))


def _keys(path: Path) -> parsing.KeyPath:
    return tuple(path.split(".")) if isinstance(path, str) else path
