"""Split and assemble raw JSON text without reserializing it.

An audit archive should preserve the bytes that the platform sent. Spark's JSON functions reformat
numbers and reorder keys on output, so payload fragments are extracted with a regex that matches
balanced brackets. JSON nested deeper than the regex supports falls back to tracking bracket depth,
which is slower but gives identical results. The input must already have been validated as a JSON
object.
"""

import json
import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

_MAX_PATTERN_DEPTH = 16
_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
_NEXT_DELIMITER_PATTERN = rf'(?:{_STRING_PATTERN}|[^"\[\]{{}},]++)*+[\[\]{{}},]'


def _build_nested_pattern(depth: int) -> str:
    inner = f"|{_build_nested_pattern(depth - 1)}" if depth > 1 else ""
    return rf'[\[{{](?:{_STRING_PATTERN}|[^"\[\]{{}}]++{inner})*+[\]}}]'


# Matches an array element or object member, without surrounding whitespace.
_ITEM_PATTERN = rf'(?:\s*+(?:{_STRING_PATTERN}|[^"\[\]{{}},\s]++|{_build_nested_pattern(_MAX_PATTERN_DEPTH)}))++'


def array_elements(text: Column | str, key: str) -> Column:
    """Extract the raw JSON elements of the array under a top-level key; empty if there is none."""
    # The first match skips to the array, and later matches resume after a comma. A bracket that
    # _ITEM_PATTERN cannot balance, in an element or a skipped member, matches outside the capture.
    array_start = rf"{_key(key)}\["
    skipped = rf"\A\s*+\{{(?:(?!{array_start}){_ITEM_PATTERN}\s*+,)*+"
    element = (
        rf"(?:{skipped}{array_start}|\G(?!\A)\s*+,)\s*+(?:({_ITEM_PATTERN})|[\[{{])"
    )
    deep_member = rf"{skipped}(?!{array_start}){_ITEM_PATTERN}\s*+[\[{{]"
    member = F.get(
        F.filter(
            _split_top_level_items(text), lambda part: part.rlike(rf"\A{array_start}")
        ),
        0,
    )
    elements = _split_top_level_items(F.regexp_replace(member, rf"\A{_key(key)}", ""))
    return _extract_all_with_fallback(
        text, f"{element}|{deep_member}", F.coalesce(elements, F.array())
    )


def members(text: Column | str) -> Column:
    """Extract the raw `"key":value` text of each top-level member, in order."""
    pattern = rf"(?:\A\s*+\{{|\G(?!\A)\s*+,)\s*+(?:({_ITEM_PATTERN})(?=\s*+[,}}])|\")"
    return _extract_all_with_fallback(text, pattern, _split_top_level_items(text))


def value_of(text: Column | str, key: str) -> Column:
    """Extract the raw JSON value of the last occurrence of a top-level key; null if absent."""
    pattern = rf"\A{_key(key)}"
    member = F.try_element_at(
        F.filter(members(text), lambda part: part.rlike(pattern)), F.lit(-1)
    )
    return F.regexp_replace(member, pattern, "")


def member_value(raw_members: Column | str, keys: Column | str, key: str) -> Column:
    """Extract the raw JSON value of the last of `raw_members` whose entry in `keys` is `key`."""
    position_from_end = F.array_position(F.reverse(keys), key).cast("int")
    member = F.get(F.reverse(raw_members), position_from_end - 1)
    return F.regexp_replace(member, rf"\A{_STRING_PATTERN}\s*+:\s*+", "")


def members_except(text: Column | str, *keys: str) -> Column:
    """Return the top-level members whose key is not in `keys`."""
    pattern = rf"\A(?:{'|'.join(_key(key) for key in keys)})"
    return F.filter(members(text), lambda part: ~part.rlike(pattern))


def with_member(text: Column | str, key: str, value: Column) -> Column:
    """Return the object `text` with `key` set to the raw JSON `value`."""
    new_member = F.concat(F.lit(json.dumps(key) + ":"), value)
    return build_json_object(F.array_append(members_except(text, key), new_member))


def build_json_object(raw_members: Column) -> Column:
    """Build a JSON object from an array of raw `"key":value` members."""
    return F.concat(F.lit("{"), F.array_join(raw_members, ","), F.lit("}"))


def build_json_array(elements: Column) -> Column:
    """Build a JSON array from an array of raw JSON values."""
    return F.concat(F.lit("["), F.array_join(elements, ","), F.lit("]"))


def wrap(**values: Column) -> Column:
    """Build a JSON object from named raw JSON values, omitting SQL nulls."""
    raw_members = [
        F.concat(F.lit(json.dumps(key) + ":"), value) for key, value in values.items()
    ]
    return F.concat(F.lit("{"), F.concat_ws(",", *raw_members), F.lit("}"))


def quoted(value: Column | str) -> Column:
    """Encode a string column as a JSON string, or as `null` if it is null."""
    return F.btrim(F.to_json(F.array(value)), F.lit("[]"))


def decode_json_string(json_string: Column) -> Column:
    """Decode a JSON string literal of any length."""
    json_array = F.concat(F.lit("["), json_string, F.lit("]"))
    return F.from_json(json_array, "array<string>", {"maxStringLen": str(2**31 - 1)})[0]


def split_at_string_values(text: Column, path: Sequence[str]) -> Column:
    """Split `text` into `json` fragments, setting `is_value` on string values at or below `path`.

    Concatenating the fragments reconstructs `text`. Every occurrence of a duplicate key is
    included. Keys themselves are never flagged as values.
    """

    def as_non_value(part: Column) -> Column:
        return F.array(F.struct(part.alias("json"), F.lit(False).alias("is_value")))

    if not path:
        tokens = F.regexp_extract_all(
            text, F.lit(rf'{_STRING_PATTERN}(?:\s*+:)?|[^"]++'), 0
        )
        return F.transform(
            tokens,
            lambda part: F.struct(
                part.alias("json"), part.endswith('"').alias("is_value")
            ),
        )
    key_pattern = rf"\A{_key(path[0])}"

    def split_member(member: Column, index: Column) -> Column:
        comma = F.when(index > 0, ",").otherwise("")
        key = F.regexp_extract(member, key_pattern, 0)
        value_parts = split_at_string_values(
            F.regexp_replace(member, key_pattern, ""), path[1:]
        )
        member_parts = F.concat(as_non_value(F.concat(comma, key)), value_parts)
        return F.when(key != "", member_parts).otherwise(
            as_non_value(F.concat(comma, member))
        )

    body_parts = F.flatten(F.transform(members(text), split_member))
    object_parts = F.concat(
        as_non_value(F.lit("{")), body_parts, as_non_value(F.lit("}"))
    )
    return F.when(text.rlike(r"\A\s*+\{"), object_parts).otherwise(as_non_value(text))


def to_single_line(text: Column | str) -> Column:
    """Replace line breaks with spaces. Safe because valid JSON only has them between tokens."""
    return F.replace(F.replace(text, F.lit("\n"), F.lit(" ")), F.lit("\r"), F.lit(" "))


def _extract_all_with_fallback(
    text: Column | str, pattern: str, fallback: Column
) -> Column:
    """Return all captures of `pattern`, or `fallback` if an empty one signals excessive nesting."""

    def apply_fallback(captures: Column) -> Column:
        return F.when(F.array_contains(captures, ""), fallback).otherwise(captures)

    return _evaluate_once(F.regexp_extract_all(text, F.lit(pattern)), apply_fallback)


def _split_top_level_items(text: Column | str) -> Column:
    """Split an array into elements or an object into members, with no limit on nesting depth."""

    def scan_token(acc: Column, token: Column) -> Column:
        delim = F.right(token, F.lit(1))
        prev_depth = acc["depth"]
        depth = prev_depth + F.when(delim.isin("[", "{"), 1).when(
            delim == ",", 0
        ).otherwise(-1)
        end = acc["end"] + F.octet_length(token)
        is_boundary = (F.least(prev_depth, depth) == 0) | (
            F.greatest(prev_depth, depth) == 1
        )
        offsets = F.when(is_boundary, F.array_append(acc["cuts"], end)).otherwise(
            acc["cuts"]
        )
        return F.struct(depth.alias("depth"), end.alias("end"), offsets.alias("cuts"))

    def split_items(encoded: Column) -> Column:
        def extract_item(start: Column, end: Column) -> Column:
            item = F.substr(encoded, start + 1, end - start - 1).cast("string")
            return F.btrim(item, F.lit(" \t\r\n"))

        def slice_items(acc: Column) -> Column:
            offsets = acc["cuts"]
            return F.zip_with(
                offsets, F.slice(offsets, 2, F.size(offsets)), extract_item
            )

        tokens = F.regexp_extract_all(
            encoded.cast("string"), F.lit(_NEXT_DELIMITER_PATTERN), 0
        )
        initial = F.expr(
            "named_struct('depth', 0, 'end', 0, 'cuts', CAST(array() AS ARRAY<INT>))"
        )
        return F.filter(
            F.aggregate(tokens, initial, scan_token, slice_items),
            lambda item: item != "",
        )

    return _evaluate_once(F.to_binary(text, F.lit("utf-8")), split_items)


def _evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` through a one-element array so that `value` is evaluated only once."""
    return F.transform(F.array(value), func)[0]


def _key(key: str) -> str:
    """Build a regex for `"key":` that allows any character of the key to be Unicode-escaped."""
    char_patterns = (rf"(?:{re.escape(char)}|\\u(?i:{ord(char):04x}))" for char in key)
    return rf'\s*+"{"".join(char_patterns)}"\s*+:\s*+'
