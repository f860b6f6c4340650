"""Tests for extracting fields from JSON text. The malformed payloads are synthetic."""

from __future__ import annotations

import json
import random
from datetime import datetime

import pytest

from rollbook.entities import COURSE, SUBMISSION
from rollbook.functions.payload import with_json_fields
from rollbook.functions.text import hours_between, to_integer_id, parse_utc
from tests.builders import make_df, iso, make_raw_df, collect_sorted_rows

MIDNIGHT = datetime(2026, 1, 1)

# For each reader: a mapping of JSON literals to expected values, and a list of literals that parse to null.
PARSING_CASES = {
    "integer": (
        {
            "7": 7,
            "-0": 0,
            "2.7": 2,
            "-2.7": -2,
            "1e3": 1000,
            "1.5E1": 15,
            "1e-400": 0,
            '" 7 "': 7,
            '"+07"': 7,
            '"\\u00a07\\t"': 7,
            "2.99999999999999999999": 2,
            "9007199254740993.0": 2**53 + 1,
            "9.007199254740993e15": 2**53 + 1,
            "9223372036854775807": 2**63 - 1,
            "-9223372036854775808.9": -(2**63),
        },
        [
            "9223372036854775808",
            "1e19",
            "1e400",
            '"7.0"',
            '"1e3"',
            '"７"',
            '"\\u00017"',
            '""',
            "true",
            "[7]",
            "{}",
        ],
    ),
    "int32": ({"2147483647": 2**31 - 1, '"-5"': -5}, ["2147483648"]),
    "number": (
        {
            "80": 80.0,
            "0.1": 0.1,
            "-1.5e2": -150.0,
            '" 80.5 "': 80.5,
            '".5"': 0.5,
            '"5."': 5.0,
            '"+1E2"': 100.0,
        },
        [
            "1e400",
            '"1e400"',
            '"NaN"',
            '"Infinity"',
            '"8,5"',
            '"1d"',
            '"0x10"',
            '"B+"',
            '""',
            "true",
            "[1]",
        ],
    ),
    "flag": (
        {"true": True, "false": False},
        ["1", "0", '"true"', '"tru\\u0065"', "[true]"],
    ),
    "text": (
        {
            '" a "': " a ",
            '""': "",
            '"{x"': "{x",
            '"12"': "12",
            '"null"': "null",
            '"\\"é\\n"': '"é\n',
            "12": "12",
            "1.50": "1.50",
            "-0": "-0",
            "1E+3": "1E+3",
            "1e400": "1e400",
            "true": "true",
        },
        ["[]", '{"a": 1}'],
    ),
    "string": ({'"true"': "true", '"5"': "5", '"x"': "x"}, ["5", "true", '["x"]']),
    "time": (
        {
            '"2026-01-01"': MIDNIGHT,
            '"2026-01-01T02:00:00+02:00"': MIDNIGHT,
            '" 2026-01-01 00:00Z "': MIDNIGHT,
            '"2025-12-31T23:30-00:30"': MIDNIGHT,
            '"2026-01-01T23:00:00+23:00"': MIDNIGHT,
            '"2026-01-01T00:00:00.123456789"': MIDNIGHT.replace(microsecond=123456),
            '"2025-03-09T02:30:00"': datetime(2025, 3, 9, 2, 30),
            '"0001-01-01"': datetime.min,
        },
        [
            '"2026"',
            '"2026-1-1"',
            '"2026-02-30"',
            '"12:00:00"',
            '"2026-01-01T24:00"',
            '"2026-01-01T23:59:60Z"',
            '"2026-01-01Z"',
            '"2026-01-01T10"',
            '"2026-01-01T10:00+0200"',
            '"0000-01-01T00:00Z"',
            '"9999-12-31T23:00-05:00"',
            '""',
            "20260101",
        ],
    ),
}


def read(spark, texts, reader):
    df = make_df(spark, enumerate(texts), position="int", text="string")
    parsed_df = with_json_fields(df, "text", lambda payload: {"value": reader(payload)})
    return [
        value for _, value in sorted(parsed_df.select("position", "value").collect())
    ]


@pytest.mark.parametrize("kind", PARSING_CASES)
@pytest.mark.parametrize(
    ("path", "layout"),
    [("v", '{"v": %s}'), ("v", ' {"o":{},"v":%s}'), ("o.v", '{"o":{"v":%s}}')],
)
def test_readers_agree_on_plain_padded_and_nested_payloads(spark, kind, path, layout):
    valid_cases, invalid_cases = PARSING_CASES[kind]
    expected = {**valid_cases, **dict.fromkeys([*invalid_cases, "null"])}
    actual = read(
        spark,
        [layout % value for value in expected],
        lambda payload: getattr(payload.field(path), kind)(),
    )
    assert dict(zip(expected, actual, strict=True)) == expected


def test_keys_must_be_strings_or_integer_literals(spark):
    expected = {
        "1": "1",
        '"1"': "1",
        "0": "0",
        '""': "",
        '"1.0"': "1.0",
        "9" * 45: "9" * 45,
    }
    expected |= dict.fromkeys(["1.0", "1e2", "true", "null", "[1]", '{"id": 1}'])
    actual = read(
        spark,
        [f'{{"id": {value}}}' for value in expected],
        lambda payload: payload.key("id"),
    )
    assert actual == list(expected.values())


def test_paths_match_exact_names_and_traverse_only_objects(spark):
    texts = [
        '{"a": {"b": 1}}',
        '{"a": [{"b": 1}]}',
        '{"a": "{\\"b\\": 1}"}',
        '{"a.b": 1}',
        '{"A": {"b": 1}}',
        '[{"a": {"b": 1}}]',
    ]
    assert read(spark, texts, lambda payload: payload.field("a.b").integer()) == [
        1,
        None,
        None,
        None,
        None,
        None,
    ]
    assert read(spark, texts, lambda payload: payload.member("a.b").integer()) == [
        None,
        None,
        None,
        1,
        None,
        None,
    ]


def test_long_strings_are_not_truncated_and_lone_surrogate_does_not_affect_other_fields(
    spark,
):
    long_text = "a🙂" * 50_000
    texts = [
        json.dumps({"name": name, "id": 1}, ensure_ascii=escaped)
        for name, escaped in [(long_text, False), ("\ud83d", True)]
    ]
    actual = read(
        spark,
        texts,
        lambda payload: f"struct({payload.field('name').text()}, {payload.key('id')})",
    )
    assert actual == [(long_text, "1"), ("?", "1")]


def reference_json_kind(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        value = json.loads(text, parse_constant=reject_constant)
    except ValueError:
        return "invalid"
    return {dict: "object", list: "array"}.get(type(value), "scalar")


def generate_mutated_payloads(count):
    rng = random.Random(7)
    seed_payloads = [
        '{"id": 1, "name": "a b", "ok": true, "n": -1.5e3}',
        '{"id":1,"t":{"l":[1,"\\"]",null]}}',
        '[{"id":1},2]',
        '"x"',
        "10",
    ]
    for _ in range(count):
        text = rng.choice(seed_payloads)
        for _ in range(rng.randint(0, 2)):
            offset = rng.randint(0, len(text))
            text = (
                text[:offset]
                + rng.choice(["", *"{}[],:\"'\\ \t\x01\xa00.e-/"])
                + text[offset + rng.randint(0, 1) :]
            )
        yield text


def test_validation_matches_strict_parser_on_mutated_payloads(spark):
    suffixes = [
        " x",
        '{"id": 2}',
        ',{"id": 2}',
        "]",
        "] [",
        "}",
        ',"x":[1]',
        ",null",
        "\n",
    ]
    values = ["NaN", "01", "1,", "'x'", '1, "a": "\t"', '1, "a": "it\'s"']
    texts = ["", " ", "null", "﻿{}", *generate_mutated_payloads(4000)]
    texts += ['{"id": 1}' + suffix for suffix in suffixes] + [
        f'{{"id": {value}}}' for value in values
    ]
    actual = read(
        spark,
        texts,
        lambda payload: f"struct({payload.kind()}, {payload.field('id').integer()})",
    )
    for text, (kind, value) in zip(texts, actual, strict=True):
        assert kind == reference_json_kind(text), text
        assert value is None or kind == "object", text
    assert read(spark, [None], lambda payload: payload.kind()) == ["null"]


def test_integer_id_requires_canonical_decimal_form(spark):
    ids_df = make_df(
        spark,
        zip(["7", "-7", "0", "07", "+7", " 7", "-0", "7.0", "a-7", "", str(2**63)]),
        id="string",
    )
    assert collect_sorted_rows(ids_df.selectExpr(to_integer_id("id")).dropna()) == [
        (-7,),
        (0,),
        (7,),
    ]


def test_hours_between_ignores_daylight_saving(spark):
    df = make_df(
        spark,
        [(datetime(2025, 3, 9), datetime(2025, 3, 10, 0, 30))],
        start="time",
        end="time",
    )
    assert collect_sorted_rows(
        df, hours_between("start", "end"), hours_between("end", "start")
    ) == [(24.5, -24.5)]


def test_parse_utc_matches_payload_timestamp_parsing():
    valid_cases, invalid_cases = PARSING_CASES["time"]
    assert {text: parse_utc(json.loads(text)) for text in valid_cases} == valid_cases
    for text in invalid_cases:
        with pytest.raises(ValueError):
            parse_utc(text.strip('"'))


def test_on_time_flag_uses_timestamps_then_falls_back_to_late_or_missing_flags(spark):
    payloads = [
        {"submitted_at": iso(1), "due_at": iso(1), "late": True},
        {"submitted_at": iso(2), "due_at": iso(1), "late": False},
        {"submitted_at": iso(1), "missing": True},
        {"submitted_at": iso(1), "late": False},
        {"due_at": iso(1), "late": "true"},
    ]
    submissions_df = SUBMISSION.records(
        make_raw_df(spark, enumerate(payloads)), "on_time_flag"
    )
    assert collect_sorted_rows(submissions_df, "submission_id", "on_time_flag") == list(
        enumerate([True, False, False, None, None])
    )


def test_records_require_integer_id_and_object_payload(spark):
    rows = [
        (1, {"id": 99, "term": {"name": "Fall"}}),
        (2, {"term": "Fall"}),
        ("x", {}),
        (3, "[]"),
        (4, "{"),
        (5, None),
    ]
    assert collect_sorted_rows(
        COURSE.records(make_raw_df(spark, rows)), "course_id", "term_name"
    ) == [(1, "Fall"), (2, None)]
