"""Tests for JSON field extraction and splitting. Malformed payloads are deliberate test data."""

import json

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from auditlake.functions import json_fields as J
from auditlake.functions import json_text
from auditlake.functions.canonical_json import content_digest
from tests import brute_force as B
from tests.building import make_df
from tests.comparing import assert_rows, rows, values

KEYS = st.sampled_from(["a", "b", "A", "data", "a.b"])
SCALARS = st.one_of(
    st.sampled_from(
        [
            None,
            True,
            False,
            0,
            0.0,
            "",
            "0",
            "false",
            "[]",
            "{}",
            '{"a":1}',
            "1.5",
            '",]',
        ]
    ),
    st.integers(-(10**25), 10**25),
    st.floats(allow_nan=False, allow_infinity=False),
    st.text(max_size=8),
)
VALUES = st.recursive(
    SCALARS,
    lambda inner: st.lists(inner, max_size=3)
    | st.dictionaries(KEYS, inner, max_size=4),
)
OBJECTS = st.dictionaries(KEYS, VALUES, max_size=5)


def json_encodings(strategy):
    return st.builds(
        json.dumps,
        strategy,
        ensure_ascii=st.booleans(),
        indent=st.sampled_from([None, 1, "\t"]),
    )


def read(spark, texts, *fields):
    source = make_df(spark, "raw string", [(text,) for text in texts]).coalesce(1)
    return rows(
        J.with_fields(source, "raw", {f"f{n}": field for n, field in enumerate(fields)})
    )


@given(st.lists(json_encodings(OBJECTS | VALUES), min_size=60, max_size=80))
def test_extracted_fields_match_reference_parser(spark, texts):
    fields = [
        J.parse_error_reason(),
        J.text("a"),
        J.string("a"),
        J.is_truthy("a"),
        J.text("b.a"),
        J.is_object("b"),
        J.text(("a.b",)),
        J.array_length("data"),
        J.is_true("A"),
        J.first_truthy_timestamp("A", ("a.b",)),
    ]
    expected = [
        (
            text,
            B.rejection_reason(doc),
            B.text(doc, "a"),
            B.string(doc, "a"),
            bool(B.at(doc, "a")),
            B.text(doc, "b", "a"),
            isinstance(B.at(doc, "b"), dict),
            B.text(doc, "a.b"),
            len(B.items(doc, "data")),
            B.at(doc, "A") is True,
            B.parse_timestamp(B.first_truthy(doc, ["A", "a.b"])),
        )
        for text in texts
        for doc in [B.parse(text)]
    ]
    assert_rows(read(spark, texts, *fields), expected)


def test_corruption_at_any_position_matches_strict_parser(spark):
    valid_json = '{"a": "x\\n", "b": {"a": [1, true, {"c": null}], "b": -2.5e3}, "c": [{"a": "y"}]}'
    mutated_texts = [
        valid_json[:position] + inserted + valid_json[position + num_removed :]
        for position in range(len(valid_json) + 1)
        for num_removed in (0, 1, len(valid_json))
        for inserted in ("", ",", "}", "]", '"', "x", "\t", "'", ',"k":{}', "]}")
    ]
    actual = read(
        spark,
        mutated_texts,
        J.parse_error_reason(),
        J.text("a"),
        J.text("b.b"),
        J.joined_text("c.[].a", "+"),
    )
    expected = [
        (text, B.rejection_reason(doc), B.text(doc, "a"), B.text(doc, "b", "b"))
        for text in mutated_texts
        for doc in [B.parse(text)]
    ]
    assert_rows([row[:-1] for row in actual], expected)


def test_numbers_preserve_original_formatting(spark):
    numbers = [
        "1.50",
        "2.0",
        "1e-07",
        "1E3",
        "-0",
        "-0.0",
        "10",
        "1775800000.25",
        "1" + "0" * 45,
    ]
    texts = [f'{{"a": {number}}}' for number in numbers]
    for other_field in (J.string("a"), J.unix_seconds("a")):
        assert [
            row[1] for row in read(spark, texts, J.text("a"), other_field)
        ] == numbers
    assert read(spark, ['{"a":1e400}'], J.text("a"), J.string("a"))[0][1:] == (
        "1e400",
        None,
    )


def test_parse_rfc3339_accepts_only_valid_timestamp_strings(spark):
    inputs = [
        "2026-03-01T08:05:09Z",
        "2026-03-01t08:05:09.1234567891z",
        "2026-03-01T00:05:09-07:30",
        "0001-01-01T00:30:00+01:00",
        "0001-01-01T02:00:00+01:00",
        "9999-12-31T23:30:00-01:00",
        "9999-12-31T23:59:59.999999Z",
        "2026-02-30T00:00:00Z",
        "2026-03-01T08:05:09",
        "2026-03-01T08:05:09Z\n",
        " 2026-03-01T08:05:09Z",
        "2026-03-01",
        "2026",
        1775800000,
    ]
    actual = read(
        spark, [json.dumps({"t": value}) for value in inputs], J.parse_rfc3339("t")
    )
    assert [timestamp for _, timestamp in actual] == [
        B.from_text(value) for value in inputs
    ]


def test_joined_text_skips_missing_null_and_non_scalar_values(spark):
    blocks = [
        [{"t": "a"}, {"t": None}, "loose", {"t": {"x": 1}}, {"t": 2.50}, {"t": "[b]"}],
        [{"t": ""}],
        [{"other": 1}],
        [],
        "no list",
    ]
    actual = read(
        spark,
        [json.dumps({"c": value}) for value in blocks],
        J.joined_text("c.[].t", "|"),
    )
    assert [text for _, text in actual] == ["a|2.5|[b]", "", None, None, None]


def test_rejects_path_used_as_both_value_and_object(spark):
    with pytest.raises(ValueError, match="value and as an object"):
        read(spark, ["{}"], J.text("a"), J.text("a.b"))


@given(st.lists(json_encodings(OBJECTS), min_size=60, max_size=80))
def test_json_text_operations_match_parsed_object(spark, texts):
    result = make_df(spark, "raw string", [(text,) for text in texts]).select(
        "raw",
        json_text.array_elements("raw", "data").alias("elements"),
        json_text.build_json_object(json_text.members_except("raw", "data")).alias(
            "rest"
        ),
        json_text.with_member("raw", "a", F.lit("[1]")).alias("changed"),
    )
    for text, elements, remaining_json, updated_json in rows(result):
        doc = json.loads(text)
        assert [json.loads(element) for element in elements] == B.items(doc, "data")
        assert all(
            element in text and element == element.strip() for element in elements
        )
        assert json.loads(remaining_json) == {
            key: value for key, value in doc.items() if key != "data"
        }
        assert json.loads(updated_json) == doc | {"a": [1]}


def test_splitting_handles_long_strings_and_large_collections(spark):
    elements = [{"text": '\\"{[' * 200_000}, *range(50_000)]
    doc = {f"key{number}": number for number in range(20_000)} | {"data": elements}
    source = make_df(spark, "raw string", [(json.dumps(doc),)])
    split_columns = [json_text.array_elements("raw", "data"), json_text.members("raw")]
    assert rows(source.select(*map(F.size, split_columns))) == [
        (len(elements), len(doc))
    ]


def test_digest_ignores_formatting_but_not_content(spark):
    records = [
        '{"a":1.0,"b":"é"}',
        '{ "b":"\\u00e9", "a":1.00 }',
        '{"a":1,"b":"é"}',
        None,
    ]
    source = make_df(spark, "raw string", [(text,) for text in records])
    digests = values(
        source.select(content_digest(F.col("raw")).alias("digest")), "digest"
    )
    assert digests.count(None) == 1 and len(set(digests)) == 3


@pytest.mark.parametrize("depth", [15, 16, 17, 100, 900])
def test_splitting_preserves_raw_text_at_any_nesting_depth(spark, depth):
    nested_json = '[{"é]" : ' * (depth // 2) + "[" * (depth % 2) + "1.50"
    nested_json += "]" * (depth % 2) + " }]" * (depth // 2)
    elements = [
        '{"id": 1.50, "n":1e400}',
        nested_json,
        "0." + "3" * 44,
        '"\\",[ é"',
        "[ ]",
    ]
    members = [
        f'"before":{nested_json}',
        f'"data" : [ {" ,\n".join(elements)} ]',
        '"after": 1E3',
    ]
    texts = [
        f" {{ {', '.join(subset)} }}\n"
        for subset in (members, members[1:], members[:1])
    ]
    result = make_df(spark, "raw string", [(text,) for text in texts]).select(
        json_text.array_elements("raw", "data").alias("elements"),
        json_text.members("raw").alias("members"),
        json_text.value_of("raw", "after").alias("after"),
    )
    expected = [
        (elements, members, "1E3"),
        (elements, members[1:], "1E3"),
        ([], members[:1], None),
    ]
    assert rows(result) == expected


def test_rejects_non_utc_session_without_changing_its_time_zone(spark, set_conf):
    set_conf({"spark.sql.session.timeZone": "Asia/Tokyo"})
    with pytest.raises(ValueError, match="timeZone must be UTC"):
        read(spark, ["{}"], J.text("a"))
    assert spark.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
