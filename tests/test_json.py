"""Tests that JSON handling matches Python's parser. The malformed inputs are synthetic."""

from __future__ import annotations

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tarnflow.audits.schemas import infer_schema
from tarnflow.datasets import POSTS
from tarnflow.functions import json_text
from tarnflow.functions.clock import utc
from tarnflow.operators.json_records import (
    explode_json_fields,
    explode_payload,
    parse_records,
)
from tarnflow.sources.responses import classify_responses
from tests.support import create_df, sort_rows, responses, collect_sorted_rows

INVALID = object()

LINES = [
    '{"userId": 1, "id": 2, "title": "t", "body": "line\\nbreak \\"quoted\\" \\\\ \\u00e9 \\ud83c\\udf31"}',
    '  {"id": -0, "title": "", "body": null, "unknown": {"id": 9}}\t',
    '{"id": 9223372036854775807, "userId": -9223372036854775808}',
    '{"id": 9223372036854775808, "userId": 5.0, "title": 12, "body": false}',
    '{"id": 5e0, "userId": "2", "title": {"a": [1, null]}, "body": ["x"]}',
    '{"id": 1, "id": "2", "userId": "x", "userId": 3, "title": "first", "title": null}',
    '{"id": 4, "extra": {"a": 1, "a": 2}, "ID": 5, "userid": 6, "\\u0074itle": "escaped name"}',
    '{"id": [1], "userId": {"a": 1, "a": 2}, "title": "\'", "body": "{\\"a\\":1}"}',
    "{}",
    '{"id": 1} trailing',
    '{"id": 1}{"id": 2}',
    '{"id": 1},{"id": 2}',
    '{"id": 1}]',
    '{"id": 1,}',
    '{"id": 01}',
    '{"id": NaN}',
    "{'id': 1}",
    '{"title": "raw\ttab"}',
    '{"title": "bad \\q escape"}',
    '[{"id": 1}]',
    '"{}"',
    "null",
    "7",
    "",
]


def corrupt_texts(texts: list[str], count: int) -> list[str]:
    """Return randomly mutated copies of the texts, each truncated or with one character deleted or inserted."""
    rng = random.Random(3)
    corrupted = []
    for text in rng.choices(
        [text for text in texts if text and "\\ud" not in text], k=count
    ):
        position = rng.randrange(len(text))
        inserted_char = rng.choice('{}[]",:\\ 1')
        head, tail = text[:position], text[position:]
        corrupted.append(
            rng.choice([head, tail, head + tail[1:], head + inserted_char + tail])
        )
    return corrupted


def loads(text: str):
    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        return json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return INVALID


def json_type(value) -> str:
    if type(value) is int:
        return "integer" if -(2**63) <= value < 2**63 else "number"
    return {
        type(None): "null",
        bool: "boolean",
        float: "number",
        str: "string",
        list: "array",
        dict: "object",
    }[type(value)]


def expected_record(line: str) -> tuple:
    fields = record if isinstance(record := loads(line), dict) else {}
    integer_values = [
        value if json_type(value) == "integer" else None
        for value in map(fields.get, ["userId", "id"])
    ]
    string_values = [
        (
            value
            if value is None or isinstance(value, str)
            else json.dumps(value, separators=(",", ":"))
        )
        for value in map(fields.get, ["title", "body"])
    ]
    return *integer_values, *string_values


def expected_validation_result(payload: str) -> tuple:
    if (value := loads(payload)) is INVALID:
        return "invalid_json", None
    if not isinstance(value, list):
        return "not_array", None
    return (
        ("ok", len(value))
        if all(isinstance(item, dict) for item in value)
        else ("bad_element", None)
    )


def test_parse_records_matches_strict_parser(spark):
    lines = LINES + corrupt_texts(LINES, 3000)
    parsed_df = parse_records(
        create_df(spark, "line string, text string", zip(lines, lines)),
        "line",
        POSTS.fields,
    )
    assert collect_sorted_rows(parsed_df) == sort_rows(
        (*expected_record(line), line) for line in lines
    )


def test_explode_json_fields_keeps_last_duplicate_key_and_preserves_types(spark):
    lines = LINES + corrupt_texts(LINES, 3000)
    fields_df = explode_json_fields(
        create_df(spark, "line string, text string", zip(lines, lines)), "line"
    )
    assert collect_sorted_rows(
        fields_df.select("text", "name", json_text.json_type(F.col("value")))
    ) == sort_rows(
        (line, name, json_type(value))
        for line in lines
        if isinstance(record := loads(line), dict)
        for name, value in record.items()
    )


def test_classify_responses_matches_strict_parser(spark):
    arrays = [f"[{line}]" for line in LINES] + [
        f" [\n{LINES[0]}, {line}\n] " for line in LINES
    ]
    payloads = LINES + arrays + corrupt_texts(arrays, 3000)
    classified_df = classify_responses(
        responses(spark, utc(2024, 1, 1), *payloads)
    ).select("payload", "verdict", "record_count")
    assert collect_sorted_rows(classified_df) == sort_rows(
        (payload, *expected_validation_result(payload)) for payload in payloads
    )


def test_set_json_field_overwrites_target_and_preserves_other_fields(spark):
    records = [
        {},
        {"at": "old"},
        {
            "id": 5.0,
            "at": {"at": 1},
            "text": "say \"at\": 'x' [\\]",
            "none": None,
            "list": ["]", 2**70, {"'": "'"}],
        },
        {"nested": {"at": "stays"}, "": "", "title": "line\nbreak é"},
    ]
    records_df = explode_payload(
        create_df(spark, "payload string", [(json.dumps(records, indent=2),)]),
        "payload",
    )
    lines = [
        line
        for (line,) in records_df.select(
            json_text.set_json_field(F.col("record"), "at", F.lit("new"))
        ).collect()
    ]
    expected = [
        {**{name: value for name, value in record.items() if name != "at"}, "at": "new"}
        for record in records
    ]
    assert [repr(json.loads(line)) for line in lines] == [
        repr(record) for record in expected
    ]
    assert all(
        Counter(name for name, _ in json.loads(line, object_pairs_hook=list))["at"] == 1
        for line in lines
    )
    assert not any("\n" in line for line in lines)


@pytest.mark.parametrize("payload", ['[{"id": 1}, {cut', '{"id": 1}'])
def test_explode_payload_raises_on_malformed_payload(spark, payload):
    with pytest.raises(Exception, match="MALFORMED_RECORD"):
        explode_payload(
            create_df(spark, "payload string", [(payload,)]), "payload"
        ).collect()


def test_nested_fields_are_null_only_on_type_mismatch(spark):
    schema = StructType.fromDDL(
        "tags array<string>, inner struct<n: int>, counts map<string, bigint>, score double"
    )
    lines = [
        '{"tags": ["a", null], "inner": {"n": 1, "n": 2}, "counts": {"a": 1, "b": "2"}, "score": 3}',
        '{"tags": ["a", 1], "inner": {"n": 3000000000}, "counts": 4, "score": "3"}',
        '{"tags": [], "inner": [], "score": 1e2}',
    ]
    parsed_df = parse_records(
        create_df(spark, "line string", [(line,) for line in lines]), "line", schema
    )
    assert [
        tuple(row.asDict(recursive=True).values()) for row in parsed_df.collect()
    ] == [
        (["a", None], {"n": 2}, {"a": 1, "b": None}, 3.0),
        (None, {"n": None}, None, None),
        ([], None, None, 100.0),
    ]


def test_long_strings_are_not_truncated(spark):
    body = 'a "quoted" line\n\\' * 100_000
    records = [{"id": 1, "at": "old", "body": body}]
    records_df = explode_payload(
        create_df(spark, "payload string", [(json.dumps(records),)]), "payload"
    )
    lines_df = records_df.select(
        json_text.set_json_field(F.col("record"), "at", F.lit("new")).alias("line")
    )
    assert collect_sorted_rows(
        parse_records(lines_df, "line", POSTS.fields).select("body")
    ) == [(body,)]
    assert collect_sorted_rows(
        explode_json_fields(lines_df, "line").select("name")
    ) == [("at",), ("body",), ("id",)]


def test_infer_schema_handles_deeply_nested_fields(spark):
    payload = '[{"a": {"b": [[{"c": 1, "c": "{}"}], []]}, "n": 1, "z": null}, {"a": {"b": null}, "n": 1.5, "": "[1]"}]'
    assert collect_sorted_rows(
        infer_schema(responses(spark, utc(2024, 1, 1), payload, payload, "[{"))
    ) == sort_rows(
        [
            ("a", "struct", 4, 0),
            ("a.b", "array", 2, 2),
            ("a.b[]", "array", 4, 0),
            ("a.b[][]", "struct", 2, 0),
            ("a.b[][].c", "string", 2, 0),
            ("n", "double", 4, 0),
            ("z", "string", 0, 2),
            ("", "string", 2, 0),
        ]
    )
