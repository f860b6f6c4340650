"""Handle valid JSON that exceeds Spark's parser limits: nesting over 1,000 deep, or very long numbers or field names.

The text is validated against the JSON grammar iteratively, then rewritten to fit the parser limits while
preserving everything the field extractors can access. All functions return SQL expressions.
"""

from __future__ import annotations

from rollbook.functions.sql import let, string_literal

# Safe parser limits. Text shorter than the maximum number length cannot exceed any of the parsers' limits.
MAX_NUMBER_LENGTH = 1000
_MAX_NAME_LENGTH = 10_000
_MAX_DEPTH = 200

# RFC 8259 tokens. A field name token includes its trailing colon.
_SPACE = r"[ \t\r\n]*+"
_STRING = r'"(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})*+"'
_NUMBER = r"-?(?:0|[1-9]\d*+)(?:\.\d++)?(?:[eE][+-]?\d++)?"
_TOKEN = rf"[\[\]{{}},]|{_STRING}(?:{_SPACE}:)?|{_NUMBER}|true|false|null"

# Unrecognized input produces an empty token.
_NEXT_TOKEN = string_literal(rf"(?s)\G{_SPACE}(?:({_TOKEN})|.++)")

# The JSON grammar as a pushdown automaton. The top state and a token's last character map to the replacement states.
#   V  top-level value     [  first element or end of array     e  element     ]  after an element
#   {  first field name or end of object     n  field name     m  field value     }  after a field
_STATE_AFTER_VALUE = {"V": "", "[": "]", "e": "]", "m": "}"}
_TRANSITIONS = {
    **{
        state + last_char: next_state
        for state, next_state in _STATE_AFTER_VALUE.items()
        for last_char in '"0123456789el'
    },
    **{
        state + opener: opener + next_state
        for state, next_state in _STATE_AFTER_VALUE.items()
        for opener in "[{"
    },
    **{
        "[]": "",
        "]]": "",
        "],": "e",
        "{}": "",
        "}}": "",
        "},": "n",
        "{:": "m",
        "n:": "m",
    },
}

# An oversized field name is replaced with this prefix followed by its token index.
_NAME_PLACEHOLDER_PREFIX = "\uffff name "


def fit_to_parser_limits(text: str) -> str:
    """Empty containers beyond the depth limit and replace long field names with placeholders; null for invalid JSON."""

    def validate_and_rewrite(tokens: str) -> str:
        positions = f"transform({tokens}, (_token, _at) -> _at)"
        initial_state = "struct(binary('V') AS stack, array(0) AS cuts)"
        finish = f"if(length(_end.stack) = 0, {let(_shorten_long_names(tokens), _join_retained_tokens)}, NULL)"
        return f"aggregate({positions}, {initial_state}, (_so_far, _at) -> {_apply_transition(f'{tokens}[_at]')}, _end -> {finish})"

    return let(_tokens(text), validate_and_rewrite)


def shorten_long_numbers(text: str) -> str:
    """Replace each oversized number in valid JSON with the nearest double."""
    as_double = "replace(format_string('%.17e', double(_token)), 'Infinity', '1e999')"
    is_oversized = f"""octet_length(_token) >= {MAX_NUMBER_LENGTH} AND NOT startswith(_token, '"')"""
    return f"array_join(transform({_tokens(text)}, _token -> if({is_oversized}, {as_double}, _token)), '')"


def restore_field_name(name: str, text: str) -> str:
    """Map a field name from `fit_to_parser_limits(text)` back to its original in `text`."""
    token = f"get({_tokens(text)}, try_cast(substr({name}, {len(_NAME_PLACEHOLDER_PREFIX) + 1}) AS int))"
    return f"if(startswith({name}, '{_NAME_PLACEHOLDER_PREFIX}'), coalesce(string(try_parse_json({token})), {name}), {name})"


def _tokens(text: str) -> str:
    return f"regexp_extract_all({text}, {_NEXT_TOKEN}, 1)"


def _apply_transition(token: str) -> str:
    """Advance the automaton by one token. `cuts` alternates the start indexes of retained and over-depth token ranges."""

    def build_state(stack: str) -> str:
        crosses_depth_limit = (
            f"length({stack}) + length(_so_far.stack) = {2 * _MAX_DEPTH + 1}"
        )
        cuts = f"if({crosses_depth_limit}, array_append(_so_far.cuts, _at + length({stack}) - {_MAX_DEPTH}), _so_far.cuts)"
        return f"struct({stack} AS stack, {cuts} AS cuts)"

    transition_map = f"str_to_map({string_literal(' '.join(map('='.join, _TRANSITIONS.items())))}, ' ', '=')"
    next_states = (
        f"{transition_map}[string(substr(_so_far.stack, 1, 1)) || right({token}, 1)]"
    )
    return let(f"binary({next_states}) || substr(_so_far.stack, 2)", build_state)


def _shorten_long_names(tokens: str) -> str:
    is_oversized = (
        f"octet_length(_token) > {_MAX_NAME_LENGTH} AND endswith(_token, ':')"
    )
    return f"""transform({tokens}, (_token, _at) -> if({is_oversized}, concat('"{_NAME_PLACEHOLDER_PREFIX}', _at, '":'), _token))"""


def _join_retained_tokens(tokens: str) -> str:
    length = (
        f"if(_n % 2 = 0, coalesce(get(_end.cuts, _n + 1), size({tokens})) - _from, 0)"
    )
    return f"array_join(flatten(transform(_end.cuts, (_from, _n) -> slice({tokens}, _from + 1, {length}))), '')"
