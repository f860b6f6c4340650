"""SQL expressions that extract email addresses at any depth of a payload, for `payload.with_json_fields`.

An address is a string value that matches the email pattern after trimming. It is normalized by
trimming and lowercasing only, since dots and plus tags can distinguish mailboxes. A payload that
is not valid JSON is matched as a single plain string.
"""

from __future__ import annotations

from rollbook.functions.payload import JSON_STRING, Payload
from rollbook.functions.sql import let, string_literal
from rollbook.functions.text import trim_whitespace

# Basic email address format.
EMAIL_PATTERN = r"[^\s@]+@[^\s@]+\.[^\s@]+"

# Object fields that are searched first, in priority order.
PREFERRED_EMAIL_FIELDS = (
    "email",
    "email_address",
    "login_id",
    "user_email",
    "user",
    "contact",
)

# (?U) makes \s match Unicode whitespace. The lookahead rejects long free text without backtracking.
_FULL_EMAIL_PATTERN = string_literal(rf"(?U)\A(?=[^\s@]++@[^\s@]++\z){EMAIL_PATTERN}\z")

# Matches the only tokens the search needs: braces, string values, and field names with their colon.
_TOKEN_PATTERN = string_literal(rf"[{{}}]|{JSON_STRING}(?:\s*+:)?")


def normalize_email(text: str) -> str:
    """Trim and lowercase an email address; null if the text is not an address."""
    return let(
        trim_whitespace(text),
        lambda trimmed: f"if({trimmed} RLIKE {_FULL_EMAIL_PATTERN}, lower({trimmed}), NULL)",
    )


def extract_top_level_email(payload: Payload) -> str:
    """Return the normalized top-level `email` field; null if it is not an address."""
    return normalize_email(payload.member(PREFERRED_EMAIL_FIELDS[0]).string())


def first_email(payload: Payload) -> str:
    """Return the first address found depth-first, visiting `PREFERRED_EMAIL_FIELDS` and then the rest in document order."""
    json_email = (
        f"coalesce({extract_top_level_email(payload)}, {_find_nested_email(payload)})"
    )
    return f"if({payload.is_valid}, {json_email}, {normalize_email(payload.text)})"


def all_emails(payload: Payload) -> str:
    """Return an array of the distinct addresses at any depth of the payload."""
    json_emails = f"transform({_tokenize_payload(payload)}, _piece -> {_parse_email_token('_piece')})"
    candidates = (
        f"if({payload.is_valid}, {json_emails}, array({normalize_email(payload.text)}))"
    )
    return f"array_distinct(filter({candidates}, _found -> _found IS NOT NULL))"


def _tokenize_payload(payload: Payload) -> str:
    return f"regexp_extract_all({payload.text}, {_TOKEN_PATTERN}, 0)"


def _decode_json_string(token: str) -> str:
    """Decode the JSON string at the start of `token`."""
    return rf"""if(contains({token}, '\\'), CAST(try_parse_json({token}) AS string), split_part({token}, '"', 2))"""


def _parse_email_token(token: str) -> str:
    is_candidate = rf"""endswith({token}, '"') AND (contains({token}, '@') OR contains({token}, '\\'))"""
    return f"if({is_candidate}, {normalize_email(_decode_json_string(token))}, NULL)"


def _find_nested_email(payload: Payload) -> str:
    """Run the depth-first search as a single pass over the tokens, since SQL expressions cannot recurse.

    Each address gets a path as its sort key: the start position and field rank for each enclosing
    object, followed by its own position. The smallest path comes first in search order.
    """
    preferred_fields = ", ".join(map(string_literal, PREFERRED_EMAIL_FIELDS))
    rank = f"-CAST(array_position(reverse(array({preferred_fields})), {_decode_json_string('_next.piece')}) AS int)"
    path = f"""CASE right(_next.piece, 1)
        WHEN '{{' THEN concat(_search.path, array(_next.position, 0))
        WHEN '}}' THEN slice(_search.path, 1, size(_search.path) - 2)
        WHEN ':' THEN concat(slice(_search.path, 1, size(_search.path) - 1), array({rank}))
        ELSE _search.path END"""
    candidate = "struct(concat(_search.path, array(_next.position)) AS path, _next.address AS address)"
    return f"""aggregate(
        transform({_tokenize_payload(payload)}, (_piece, _position) ->
            struct(_piece AS piece, _position AS position, {_parse_email_token("_piece")} AS address)),
        CAST(struct(array(), NULL) AS struct<path: array<int>, best: struct<path: array<int>, address: string>>),
        (_search, _next) -> struct(
            {path} AS path,
            if(_next.address IS NULL, _search.best, least(_search.best, {candidate})) AS best),
        _search -> _search.best.address)"""
