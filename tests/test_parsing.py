"""Parser tests using synthetic records, most of which are deliberately malformed."""

from __future__ import annotations

import json

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clicksieve.functions import wire
from clicksieve.operators.parsing import parse_lenient, parse_strict
from clicksieve.plans import decoding
from clicksieve.schemas import EVENT_KEY
from clicksieve.sources import archive
from clicksieve.sources.topic import POSITION
from tests.builders import START, create_df, record, rows_of

VALID_RECORD = record(0)
EXPECTED_EVENT = ("a", 0, 1000, "view")


def with_time(value: str) -> str:
    return VALID_RECORD.replace(str(START), value)


def with_member(member: str) -> str:
    return f"{VALID_RECORD[:-1]}, {member}}}"


# (input text, lenient result, strict result). Each result is an event or a rejection reason.
CASES = [
    (VALID_RECORD, EXPECTED_EVENT, EXPECTED_EVENT),
    (f"[{VALID_RECORD},", EXPECTED_EVENT, EXPECTED_EVENT),
    (f"{VALID_RECORD}]", EXPECTED_EVENT, EXPECTED_EVENT),
    (json.dumps(json.dumps(f"{VALID_RECORD},")), EXPECTED_EVENT, EXPECTED_EVENT),
    (VALID_RECORD.replace(", ", " ,\n\t"), EXPECTED_EVENT, EXPECTED_EVENT),
    (
        with_member('"slot": {"type": "banner", "ip": [1, {"a": "}"}]}'),
        EXPECTED_EVENT,
        EXPECTED_EVENT,
    ),
    (
        with_member('"_corrupt_record": "x", "\\\\end": true'),
        EXPECTED_EVENT,
        EXPECTED_EVENT,
    ),
    (with_member('"ip": "b"'), ("b", 0, 1000, "view"), ("b", 0, 1000, "view")),
    (with_member('"ip": null'), "missing_field", "missing_field"),
    ('{"ip": 5, ' + VALID_RECORD[1:], EXPECTED_EVENT, EXPECTED_EVENT),
    (record(0, "", " a, b: {"), (" a, b: {", 0, 1000, ""), (" a, b: {", 0, 1000, "")),
    (
        VALID_RECORD.replace("view", "vi\\u0065w"),
        ("a", 0, 1000, "viu0065w"),
        ("a", 0, 1000, "viu0065w"),
    ),
    (None, "no_object", "no_object"),
    ("", "no_object", "no_object"),
    ("[]", "no_object", "no_object"),
    ("} {", "no_object", "no_object"),
    (VALID_RECORD[:20], "no_object", "no_object"),
    ("{" * 200_000, "no_object", "no_object"),
    (
        with_member('"ip": ' + '{"a": ' * 990 + "1" + "}" * 990),
        "malformed",
        "malformed",
    ),
    (with_member('"x": ' + "[" * 5000), "malformed", "malformed"),
    ("{not json}", "malformed", "malformed"),
    (VALID_RECORD.replace('"', "'"), "malformed", "malformed"),
    (with_member(""), "malformed", "malformed"),
    (with_member('"x": NaN'), "malformed", "malformed"),
    (VALID_RECORD.replace("view", "vi\tew"), "malformed", "malformed"),
    (VALID_RECORD + VALID_RECORD, EXPECTED_EVENT, "malformed"),
    (f"{VALID_RECORD}],[{VALID_RECORD}", EXPECTED_EVENT, "malformed"),
    (VALID_RECORD.replace('"ip"', '"IP"'), "missing_field", "missing_field"),
    (VALID_RECORD.replace('"a"', "5"), "malformed", "malformed"),
    (VALID_RECORD.replace('"ip": "a"', '"category_id": "x"'), "malformed", "malformed"),
    (VALID_RECORD.replace("1000", '"1000"'), "malformed", "malformed"),
    (VALID_RECORD.replace("1000", "1000.0"), "malformed", "malformed"),
    (VALID_RECORD.replace("1000", "01000"), "malformed", "malformed"),
    (VALID_RECORD.replace("1000", "2147483648"), "malformed", "malformed"),
    (with_time(f"{START}.99999999999"), "malformed", EXPECTED_EVENT),
    (with_time("1.7040672e9"), "malformed", EXPECTED_EVENT),
    (with_time(f'"{START}"'), "malformed", "malformed"),
    (with_time(f"{START}000"), "malformed", "malformed"),
    (with_time("9" * 30), "malformed", "malformed"),
    (with_time("1e400"), "malformed", "malformed"),
    (with_time("-1"), "malformed", "malformed"),
    (with_time("true"), "malformed", "malformed"),
    (with_time("0"), ("a", -START, 1000, "view"), ("a", -START, 1000, "view")),
    (with_time('"2024-01-01T00:00:00Z"'), EXPECTED_EVENT, "malformed"),
    (with_time('"2024-01-01T00:00Z"'), EXPECTED_EVENT, "malformed"),
    (with_time('"2024-01-01T05:30:00.999+05:30"'), EXPECTED_EVENT, "malformed"),
    (with_time('"2024-01-01T00:00:00"'), "malformed", "malformed"),
    (with_time('"2024-02-30T00:00:00Z"'), "malformed", "malformed"),
    (with_time('"1969-12-31T23:59:59Z"'), "malformed", "malformed"),
]


def outcomes(spark, parse, texts) -> list:
    parsed = parse(
        create_df(spark, enumerate(texts), "number int, text string"), "text"
    )
    rows = rows_of(parsed, "number", "reason", *EVENT_KEY)
    return [reason or tuple(fields) for _, reason, *fields in rows]


@pytest.mark.parametrize("parse, column", [(parse_lenient, 1), (parse_strict, 2)])
def test_parser_returns_expected_event_or_rejection_reason(spark, parse, column):
    assert outcomes(spark, parse, [case[0] for case in CASES]) == [
        case[column] for case in CASES
    ]


def lenient_by_the_standard_library(text: str) -> tuple | str:
    text = text.replace("\\", "")
    if "{" not in text.rpartition("}")[0]:
        return "no_object"
    try:
        fields, _ = json.JSONDecoder().raw_decode(
            text[text.index("{") : text.rindex("}") + 1]
        )
    except ValueError:
        return "malformed"
    unix_time, category, ip, event_type = values = [
        fields.get(name) for name in ("unix_time", "category_id", "ip", "type")
    ]
    validity = [
        type(unix_time) is int and 0 <= unix_time < 253_402_300_800,
        type(category) is int and -(2**31) <= category < 2**31,
        type(ip) is str,
        type(event_type) is str,
    ]
    if any(
        value is not None and not is_valid for value, is_valid in zip(values, validity)
    ):
        return "malformed"
    return (
        (ip, unix_time - START, category, event_type)
        if all(validity)
        else "missing_field"
    )


def test_lenient_parser_matches_stdlib_on_mutated_records(spark):
    edits = [
        "",
        '"',
        ",",
        ":",
        " ",
        "{",
        "}",
        "0",
        "-",
        ".",
        "e",
        "\\",
        "\n",
        "é",
        "null",
    ]
    texts = [
        VALID_RECORD[:position] + edit + VALID_RECORD[position + num_removed :]
        for position in range(len(VALID_RECORD) + 1)
        for num_removed in (0, 1, 3)
        for edit in edits
    ]
    expected = list(map(lenient_by_the_standard_library, texts))
    assert outcomes(spark, parse_lenient, texts) == expected


@settings(max_examples=5, deadline=None, database=None)
@given(texts=st.lists(st.text(), min_size=40, max_size=80))
def test_quoting_round_trip(spark, texts):
    texts = [*texts, "[", "]", "\\" * 50_000]
    quoted = create_df(spark, zip(texts), "text string").withColumn(
        "quoted", wire.quote_json("text")
    )
    for text, as_json, unquoted in rows_of(
        quoted.withColumn("back", wire.unquote_json("quoted"))
    ):
        assert json.loads(as_json) == unquoted == text


def test_only_a_single_json_string_is_unquoted(spark):
    texts = [
        '"a", "b"',
        '"a"]',
        '"a" x',
        "a",
        "5",
        '"\\x"',
        '"a\tb"',
        VALID_RECORD,
        "",
        None,
    ]
    df = create_df(spark, zip(texts), "text string")
    assert df.filter(F.isnotnull(wire.unquote_json("text"))).isEmpty()


@pytest.mark.slow
def test_payload_decoding_matches_python(spark, tables):
    messages = archive.read(spark, tables, "topic_messages")
    decoded = [
        (partition, offset, None if value is None else value.decode(errors="replace"))
        for partition, offset, value in rows_of(messages, *POSITION, "msg_value")
    ]
    assert rows_of(decoding.decode_payload(spark, tables)) == decoded
    stripped = [
        (*position, text and text.replace("\\", "")) for *position, text in decoded
    ]
    assert rows_of(decoding.strip_backslashes(spark, tables)) == stripped
