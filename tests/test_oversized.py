"""Tests for JSON that exceeds Spark's parser limits. All payloads are synthetic."""

from __future__ import annotations

import json
import random

from rollbook.entities import SUBMISSION
from rollbook.functions.oversized import fit_to_parser_limits
from rollbook.functions.payload import with_json_fields
from rollbook.operators.identity import user_emails
from rollbook.operators.lines import classify_lines
from tests.builders import make_df, make_raw_df, collect_sorted_rows

LONG_NAME, LONG_NUMBER = "n" * 60_000, "7" * 2000
OVERSIZED_FIELDS = [
    '"x": ' + '{"a":[' * 2500 + '"deep@x.test"' + "]}" * 2500,
    f'"x": {LONG_NUMBER}',
    f'"{LONG_NAME}": 1',
]
VALID_PAYLOADS = [
    f'{{"id": 5, {field}, "score": 1.5, "late": true, "email": "top@x.test"}}'
    for field in OVERSIZED_FIELDS
]
MALFORMED_PAYLOADS = [
    *(text[:-1] for text in VALID_PAYLOADS),
    *(f"{text}]" for text in VALID_PAYLOADS),
    VALID_PAYLOADS[0].replace('.test"]', '.test",]'),
]


def test_oversized_payloads_support_loading_projection_and_email_search_unless_malformed(
    spark,
):
    texts = [*VALID_PAYLOADS, *MALFORMED_PAYLOADS]
    lines_df = classify_lines(
        make_df(spark, enumerate(texts), line_id="int", line_text="string")
    )
    expected = [("good", "5")] * len(VALID_PAYLOADS) + [("invalid_json", None)] * len(
        MALFORMED_PAYLOADS
    )
    assert [
        row[1:] for row in collect_sorted_rows(lines_df, "line_id", "verdict", "id")
    ] == expected

    submissions_df = SUBMISSION.records(make_raw_df(spark, enumerate(texts)))
    assert collect_sorted_rows(
        submissions_df, "submission_id", "score", "late_flag"
    ) == [(submission_id, 1.5, True) for submission_id in range(len(VALID_PAYLOADS))]
    emails = collect_sorted_rows(
        user_emails(
            make_raw_df(
                spark, enumerate([*VALID_PAYLOADS, f"{{{OVERSIZED_FIELDS[0]}}}"])
            )
        )
    )
    assert [email for _, email in emails] == [
        *["top@x.test"] * len(VALID_PAYLOADS),
        "deep@x.test",
    ]


def test_long_numbers_and_field_names_are_preserved(spark):
    long_decimal = "4." + "9" * 2000
    text = f'{{"id": {LONG_NUMBER}, "a": {long_decimal}, "in": {{"a": {long_decimal}, "b": -{LONG_NUMBER}}}, "{LONG_NAME}": []}}'

    def build_field_exprs(payload):
        value_exprs = {
            f"{path} {reader}": getattr(payload.field(path), reader)()
            for path in ("a", "in.a", "in.b")
            for reader in ("text", "integer", "number")
        }
        return {
            "id": payload.key("id"),
            "types": payload.root.member_types(),
            **value_exprs,
        }

    _, key, types, *values = with_json_fields(
        make_df(spark, [(text,)], text="string"), "text", build_field_exprs
    ).first()
    assert (key, types) == (
        LONG_NUMBER,
        {"id": "number", "a": "number", "in": "object", LONG_NAME: "array"},
    )
    assert values == [
        long_decimal,
        4,
        5.0,
        long_decimal,
        4,
        5.0,
        f"-{LONG_NUMBER}",
        None,
        None,
    ]


def test_json_grammar_matches_strict_parser(spark):
    def try_parse(text):
        try:
            return [json.loads(text)]
        except (TypeError, ValueError):
            return None

    rng = random.Random(8)
    texts = ["", " ", "1", "1 1", '"a":', "[]", "[] "]
    document = (
        '{"a": [1, -0.5e+3, true, null, {}, [], "x\\n\\u00e9"], "b" : {"c": false}}'
    )
    for _ in range(3000):
        offset = rng.randrange(len(document))
        texts.append(
            document[:offset]
            + rng.choice(["", *'{}[],:"\\ 01e.-\t'])
            + document[offset + rng.randrange(3) :]
        )
    actual = collect_sorted_rows(
        make_df(spark, zip(texts), text="string"), "text", fit_to_parser_limits("text")
    )
    assert all(
        try_parse(text) == try_parse(rewritten)
        and (rewritten is None) == (try_parse(text) is None)
        for text, rewritten in actual
    )
