"""Tests for email discovery and identity resolution. All addresses are synthetic."""

from __future__ import annotations

import itertools
import json
import random

import pytest

from rollbook.functions.emails import PREFERRED_EMAIL_FIELDS
from rollbook.jobs.identity import IdentityReport, build_identity_map
from rollbook.operators import identity
from rollbook.schemas import IDENTITY_EXCEPTIONS, IDENTITY_MAP, row_quarantine
from tests.builders import (
    day,
    make_df,
    append_raw_rows,
    make_raw_df,
    collect_sorted_rows,
    stopping_before_write_to,
)

FIRST_EMAIL_CASES = {
    '{"z": "z@x.test", "login_id": "l@x.test"}': "l@x.test",
    '{"email": "nope", "z": ["z@x.test"], "a": "a@x.test"}': "z@x.test",
    '{"contact": {"email": "c@x.test"}, "user": {"note": "u@x.test"}}': "u@x.test",
    '{"login_id": "l@x.test", "email": [{"deep": "d@x.test"}]}': "d@x.test",
    '{"key@x.test": 1, "note": "write to a@x.test"}': None,
    '{"email": "\\u00a0ÉA.b+c\\u0040X.test\\t"}': "éa.b+c@x.test",
    '{"z": "z@x.test", "\\u0075ser" : "u@x.test"}': "u@x.test",
    '{"note": "{\\"email\\": \\"", "z": "z@x.test"}': "z@x.test",
    '{"email": "a@b@x.test", "z": "a@test", "y": "a\\u2003b@x.test", "x": "a@.b"}': None,
    '"bare@x.test"': "bare@x.test",
    " Bare@x.test ": "bare@x.test",
    '{"email": "cut@x.test"': None,
    "": None,
    None: None,
}


def test_email_search_checks_preferred_fields_then_document_order(spark):
    actual = identity.user_emails(make_raw_df(spark, enumerate(FIRST_EMAIL_CASES)))
    assert collect_sorted_rows(actual) == list(enumerate(FIRST_EMAIL_CASES.values()))


def random_json_value(rng, depth):
    type_draw = rng.random() if depth else 1
    if type_draw < 0.45:
        field_names = rng.sample(
            [*PREFERRED_EMAIL_FIELDS, "a", "z", "k@x.test", "}"], rng.randint(0, 4)
        )
        return {name: random_json_value(rng, depth - 1) for name in field_names}
    if type_draw < 0.6:
        return [random_json_value(rng, depth - 1) for _ in range(rng.randint(0, 3))]
    return rng.choice(
        [None, 3, True, "", '{":', "\\", f"u{rng.randint(0, 10**6)}@x.test"]
    )


def find_emails_in_search_order(document):
    """Return all emails in search order, using a brute-force depth-first traversal with an explicit stack."""
    emails, stack = [], [document]
    while stack:
        match stack.pop():
            case dict() as fields:
                search_order = [*PREFERRED_EMAIL_FIELDS, *fields]
                stack += [
                    fields[name]
                    for name in sorted(fields, key=search_order.index, reverse=True)
                ]
            case list() as elements:
                stack += reversed(elements)
            case str() as text if "@" in text:
                emails.append(text)
    return emails


def test_email_search_matches_brute_force_on_random_documents(spark):
    rng = random.Random(3)
    documents = [random_json_value(rng, 5) for _ in range(1500)]
    raw_df = make_raw_df(spark, enumerate(map(json.dumps, documents)))
    expected = [find_emails_in_search_order(document) for document in documents]
    assert [
        email for _, email in collect_sorted_rows(identity.user_emails(raw_df))
    ] == [next(iter(emails), None) for emails in expected]
    assert [
        set(emails)
        for _, emails in collect_sorted_rows(identity.user_addresses(raw_df))
    ] == [set(emails) for emails in expected]


def test_email_search_handles_long_and_deeply_nested_payloads(spark):
    long_payload = json.dumps({"bio": 'say "hi" @ a.b ' * 20_000, "z": "end@x.test"})
    nested_payload = '{"a":[' * 400 + '"deep@x.test"' + "]}" * 400
    assert collect_sorted_rows(
        identity.user_emails(
            make_raw_df(spark, [(1, long_payload), (2, nested_payload)])
        )
    ) == [
        (1, "end@x.test"),
        (2, "deep@x.test"),
    ]


def test_user_emails_uses_latest_row_and_breaks_ties_by_greatest_payload(spark):
    rows = [
        (1, "z@x.test", None),
        (1, "a@x.test", day(1)),
        (2, "a@x.test", day(1)),
        (2, "b@x.test", day(1)),
    ]
    rows += [(3, "a@x.test", day(1)), (3, None, day(2)), ("03", "c@x.test", day(3))]
    assert collect_sorted_rows(identity.user_emails(make_raw_df(spark, rows))) == [
        (1, "a@x.test"),
        (2, "b@x.test"),
        (3, None),
    ]


def test_numerically_smallest_id_is_primary_and_invalid_ids_are_quarantined(warehouse):
    append_raw_rows(
        warehouse,
        "users",
        (10, {"email": " A@X.test "}),
        (9, {"email": "a@x.test"}),
        (11, {}),
        ("u-1", "b@x.test"),
    )
    for _ in range(2):
        assert build_identity_map(warehouse, day(1)) == IdentityReport(
            primaries=1, exceptions=1, rejected=1
        )
    assert collect_sorted_rows(warehouse.read(IDENTITY_MAP)) == [
        (9, "a@x.test", "email_exact", 100, day(1))
    ]
    assert collect_sorted_rows(warehouse.read(IDENTITY_EXCEPTIONS)) == [
        (10, "a@x.test", "duplicate_email", "warn", 9, day(1))
    ]
    assert collect_sorted_rows(
        warehouse.read(row_quarantine("raw.users")), "id", "bad_id"
    ) == [("u-1", True)]


def test_refresh_is_atomic_and_retains_demoted_primary(warehouse):
    append_raw_rows(warehouse, "users", (10, {"email": "a@x.test"}))
    build_identity_map(warehouse, day(1))
    append_raw_rows(warehouse, "users", (9, {"email": "a@x.test"}))
    with stopping_before_write_to(IDENTITY_EXCEPTIONS.name):
        build_identity_map(warehouse, day(2))
    assert collect_sorted_rows(warehouse.read(IDENTITY_MAP), "user_id") == [(10,)]

    build_identity_map(warehouse, day(3))
    assert collect_sorted_rows(
        warehouse.read(IDENTITY_MAP), "user_id", "updated_at"
    ) == [(9, day(3)), (10, day(1))]
    assert collect_sorted_rows(warehouse.read(IDENTITY_EXCEPTIONS), "user_id") == [
        (10,)
    ]


@pytest.mark.usefixtures("many_partitions")
def test_clustering_handles_long_chain_and_hot_key(spark):
    chained_users = {
        user_id: [f"c{user_id}@x.test", f"c{user_id + 1}@x.test"]
        for user_id in range(-5, 195)
    }
    hot_key_users = {user_id: ["nobody@x.test"] for user_id in range(1000, 1300)}
    isolated_users = {2000: [], 2001: ["alone@x.test"]}
    raw_df = make_raw_df(
        spark,
        [
            (user_id, {"emails": emails})
            for user_id, emails in (
                chained_users | hot_key_users | isolated_users
            ).items()
        ],
    )
    expected = [
        (user_id, min(cluster), len(cluster))
        for cluster in (chained_users, hot_key_users, [2000], [2001])
        for user_id in cluster
    ]
    assert (
        collect_sorted_rows(identity.cluster_users(identity.user_addresses(raw_df)))
        == expected
    )


def is_one_edit_apart(left, right):
    def get_deletion_variants(text):
        return {text[:i] + text[i + 1 :] for i in range(len(text))}

    if len(left) == len(right):
        return sum(a != b for a, b in zip(left, right, strict=True)) == 1
    return left in get_deletion_variants(right) or right in get_deletion_variants(left)


def test_near_duplicate_emails_match_all_pairs_comparison(spark):
    local_parts = [
        "".join(letters)
        for length in (1, 2, 3, 4)
        for letters in itertools.product("aé🙂", repeat=length)
    ]
    emails = list(enumerate(itertools.product(local_parts, ["x.test", "y.test"])))
    students_df = make_df(
        spark,
        [(user_id, "@".join(parts)) for user_id, parts in emails],
        user_id="bigint",
        email_normalized="string",
    )
    expected = [
        (id_a, id_b)
        for (id_a, (local_a, domain_a)), (
            id_b,
            (local_b, domain_b),
        ) in itertools.combinations(emails, 2)
        if domain_a == domain_b and is_one_edit_apart(local_a, local_b)
    ]
    assert (
        collect_sorted_rows(
            identity.near_duplicate_emails(students_df), "user_id_a", "user_id_b"
        )
        == expected
    )


def test_detects_very_long_emails_one_edit_apart(spark):
    local_part = "".join(random.Random(4).choices("abcé", k=100_000))
    variants = [
        local_part,
        f"{local_part[:51_200]}x{local_part[51_200:]}",
        f"x{local_part[1:-1]}x",
        f"{local_part[:-1]}y",
    ]
    emails = (f"{variant}@x.test" for variant in variants)
    students_df = make_df(
        spark, enumerate(emails), user_id="bigint", email_normalized="string"
    )
    assert collect_sorted_rows(
        identity.near_duplicate_emails(students_df), "user_id_a", "user_id_b"
    ) == [(0, 1), (0, 3)]
