"""Spark SQL builders for `json_fields`: strict, typed JSON parsing on top of `from_json`.

`from_json` with string columns is Spark's fastest parser, but it has three limitations:

* It ignores trailing content after a complete value. To detect this, the payload is parsed as the
  first element of an array whose second element is a sentinel, which trailing content displaces.
* A type mismatch can corrupt neighbouring fields. Such rows are cast from a variant instead.
* The number `7` and the string `"7"` parse identically, as do an object and a string containing
  its JSON. Rows where this could matter are *reparsed*, also from a variant.

Typical rows are therefore parsed once, and only edge cases use the slower variant parser.

Strings and numbers may have any length. Two Spark limits remain, and rows that exceed them count
as malformed: 1,000 levels of nesting, and 128 MiB for a row that needs a variant.
"""

import secrets
import zlib
from collections.abc import Callable, Iterable, Sequence

# The path segment that selects every element of an array.
ARRAY_WILDCARD = "[]"

# Helper columns: the payload, the struct parsed from it, and two reparsed versions of that struct.
# In TEXT objects and arrays are null and other values verbatim; in STRINGS only strings remain.
SOURCE = "_json"
PARSED = "_json_parsed"
TEXT = "_json_text"
STRINGS = "_json_strings"

# A path is accessed through one of the three structs above, as a variant, or to test for an object.
VARIANT, OBJECT = "variant", "object"

KeyPath = tuple[str, ...]
Use = tuple[KeyPath, str]
# SQL expressions by column name. Each step may reference columns added by earlier steps.
ParseStep = dict[str, str]

# Matched against NUL-delimited parsed values to find possible non-strings, and the subset that may
# also differ from the source text. Spark prints -0 as 0, and an overflowing number as "Infinity".
_MAYBE_NOT_STRING = r'\x00(?:[\[{]|(?:-?\d[\d.E-]*|"-?Infinity"|true|false)\x00)'
_MAYBE_NOT_TEXT = r'\x00(?:[\[{]|(?:-?\d+\.\d+(?:E-?\d+)?|0|"-?Infinity")\x00)'
# Captures everything up to the next number or boolean outside a string, then that token.
_UNQUOTED_TOKEN_PATTERN = r'\G((?:"(?:[^"\\]++|\\.)*+"|[^"\dtf-]++)*+)([\w.+-]++)'

# Randomized so that a payload cannot spoof the sentinel.
_SENTINEL_FIELD = f"end_{secrets.token_hex(4)}"
_MISMATCH_CONDITION = "_json_frame.mismatch IS NOT NULL"
_UNLIMITED = 2**31 - 1
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false',"
    f" 'maxStringLen', '{_UNLIMITED}', 'maxNumLen', '{_UNLIMITED}',"
    " 'columnNameOfCorruptRecord', 'mismatch')"
)


def build_path_parse_steps(source: str, uses: Sequence[Use]) -> list[ParseStep]:
    """Build the steps that parse the column `source` for only the given paths and access modes."""
    tree = _build_path_tree(uses)
    reparse_modes = [
        mode for mode in (TEXT, STRINGS) if any(use == mode for _, use in uses)
    ]
    reparse_step = {mode: _reparse_expr(mode, tree, uses) for mode in reparse_modes}
    steps = build_struct_parse_steps(
        source,
        _struct_fields_ddl(tree, identifier),
        _struct_fields_ddl(tree, _field_name),
    )
    return [*steps, reparse_step]


def build_struct_parse_steps(
    source: str, fields: Sequence[str], renamed_fields: Sequence[str] | None = None
) -> list[ParseStep]:
    """Build the steps that add PARSED: a struct of `fields`, null unless `source` is an object."""
    schema = _struct_ddl(fields)
    framed = f"""concat('{{"in_{_SENTINEL_FIELD}":[', {SOURCE}, ',{{"{_SENTINEL_FIELD}":true}}]}}')"""
    frame_schema = sql_string_literal(
        f"in_{_SENTINEL_FIELD} ARRAY<{schema}>, mismatch STRING"
    )
    elements = f"_json_frame.in_{_SENTINEL_FIELD}"
    parsed = f"""CASE
        WHEN NOT ({_MISMATCH_CONDITION}) THEN IF(get({elements}, 1).{_SENTINEL_FIELD}, get({elements}, 0), NULL)
        WHEN {is_json()} THEN try_cast({_parse_variant_at(SOURCE)} AS {schema}) END"""
    return [
        {SOURCE: identifier(source)},
        {"_json_frame": f"from_json({framed}, {frame_schema}, {_STRICT_JSON_OPTIONS})"},
        {PARSED: f"CAST({parsed} AS {_struct_ddl(renamed_fields or fields)})"},
    ]


def is_json() -> str:
    """Return a SQL predicate that SOURCE is exactly one strict JSON value of any type."""
    sentinel = _parse_variant_at(
        f"""concat({SOURCE}, ',"{_SENTINEL_FIELD}"')""", place=1
    )
    return f"try_cast({sentinel} AS STRING) <=> '{_SENTINEL_FIELD}'"


def access(struct: str, keys: KeyPath) -> str:
    """Return the SQL expression for the value at a path in one of the helper structs."""
    return ".".join(
        [struct, *(_field_name(key) for key in keys if key != ARRAY_WILDCARD)]
    )


def identifier(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def sql_string_literal(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _parse_variant_at(values: str, place: int = 0) -> str:
    """Return SQL that parses the comma-separated JSON value at index `place` as a variant.

    Uses `from_json` because `parse_json` rejects long strings.
    """
    return f"get(from_json(concat('[', {values}, ']'), 'ARRAY<VARIANT>', {_STRICT_JSON_OPTIONS}), {place})"


def _reparse_expr(mode: str, tree: dict, uses: Sequence[Use]) -> str:
    """Return SQL for a version of PARSED that is exact at the paths accessed in `mode`.

    Relies on strings being the only variants that can be cast to binary.
    """
    paths = [path for path, use in uses if use == mode]
    # A value that is also used as a variant is parsed as one, which prints even 1.0 as 1.
    as_variant = any((path, VARIANT) in uses for path in paths)
    ambiguous_pattern = (
        _MAYBE_NOT_STRING if mode == STRINGS or as_variant else _MAYBE_NOT_TEXT
    )
    values = ", ".join(
        f"CAST({access(PARSED, path)} AS {'ARRAY<STRING>' if ARRAY_WILDCARD in path else 'STRING'})"
        for path in paths
    )
    is_ambiguous = f"concat_ws(char(0), '', {values}, '') RLIKE r'{ambiguous_pattern}'"
    payload = SOURCE
    if mode == TEXT:
        # Quote numbers and booleans to preserve their original text.
        payload = (
            f"""regexp_replace({SOURCE}, r'{_UNQUOTED_TOKEN_PATTERN}', '$1"$2"')"""
        )
    binary_schema = _struct_ddl(_struct_fields_ddl(tree, identifier, mode, "BINARY"))
    string_schema = _struct_ddl(_struct_fields_ddl(tree, _field_name, mode, "STRING"))
    return f"""IF({PARSED} IS NOT NULL AND ({_MISMATCH_CONDITION} OR {is_ambiguous}),
        CAST(try_cast({_parse_variant_at(payload)} AS {binary_schema}) AS {string_schema}),
        CAST({PARSED} AS {string_schema}))"""


def _build_path_tree(uses: Iterable[Use]) -> dict:
    """Build nested dicts keyed by path segment, with each value's set of access modes as a leaf."""
    tree: dict = {}
    for path, use in uses:
        node = tree
        for depth, key in enumerate(path, start=1):
            expected_type = set if depth == len(path) and use != OBJECT else dict
            node = node.setdefault(key, expected_type())
            if not isinstance(node, expected_type):
                raise ValueError(
                    f"{'.'.join(path[:depth])} is read as a value and as an object"
                )
        if use != OBJECT:
            node.add(use)
    return tree


def _struct_fields_ddl(
    tree: dict,
    name: Callable[[str], str],
    mode: str | None = None,
    leaf_type: str = "STRING",
) -> list[str]:
    """Return struct field DDL for a path tree, using `leaf_type` for values accessed in `mode`."""

    def to_ddl_type(node: dict | set) -> str:
        if isinstance(node, set):
            return (
                leaf_type
                if mode in node
                else "VARIANT" if VARIANT in node else "STRING"
            )
        if ARRAY_WILDCARD in node:
            return f"ARRAY<{to_ddl_type(node[ARRAY_WILDCARD])}>"
        return f"STRUCT<{', '.join(_struct_fields_ddl(node, name, mode, leaf_type))} >"

    return [f"{name(key)}: {to_ddl_type(node)}" for key, node in tree.items()]


def _struct_ddl(fields: Iterable[str]) -> str:
    return f"STRUCT<{', '.join([*fields, f'{_SENTINEL_FIELD}: BOOLEAN'])}>"


def _field_name(key: str) -> str:
    """Return the quoted field name for a JSON key, with a checksum suffix if it has capitals.

    The suffix prevents collisions: JSON keys are case-sensitive but Spark field names are not.
    """
    return identifier(
        key if key == key.lower() else f"{key}_{zlib.crc32(key.encode())}"
    )
