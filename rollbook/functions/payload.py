"""Extract typed fields from JSON text::

    with_json_fields(df, "raw_payload", lambda payload: {
        "kind": payload.kind(),
        "user_id": payload.field("user_id").integer(),
        "term_name": payload.field("term.name").text(),
    })

A valid payload is exactly one RFC 8259 value. A field that is missing, JSON null or of the wrong type
evaluates to null, and no payload raises an error.

Two Spark parsers are used. `json_tuple` extracts all requested fields as text in one cheap
pass, but it is lenient and discards JSON types. The variant parser is exact but several times more
expensive, so it is a fallback for rows and values where the extracted text is ambiguous.
Long text that both reject falls back to `oversized`, so parser limits never reject valid JSON.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame

from rollbook.functions import oversized
from rollbook.functions.sql import identifier, let, string_literal
from rollbook.functions.text import to_integer, to_number, to_utc

JSON_STRING = r'"(?:[^"\\]++|\\.)*+"'

# In valid JSON, group 2 is the next number and group 1 is everything before it.
_NEXT_NUMBER = string_literal(rf'\G((?:[^"\d-]++|{JSON_STRING})*+)([\d.eE+-]++)')

# Input that `json_tuple` would ignore or mask: content after a closing brace, single quotes, escapes and
# control characters. A "plain" object has none of these. Enumerated characters match faster than a range.
_SPECIAL_CHAR_PATTERN = string_literal(
    r"(?s)[}'\\" + "".join(rf"\x{code:02x}" for code in (*range(32), 127)) + "]."
)

_INTEGER = string_literal(r"\A-?\d+\z")

# Possible first characters of a rendered number, object or array. Numeric overflow renders as Infinity, possibly quoted.
_NON_STRING_START = string_literal('-0123456789{["I')


@dataclass(frozen=True)
class Json:
    """A single value within a payload. Its extractor methods return SQL expressions.

    `parsed` is the variant that holds the value at `path`. Variants do not preserve number
    formatting, so `verbatim` is the same document with every number quoted as a string. `tuple_text`
    is the `json_tuple` output for the value, if available.
    """

    parsed: str
    verbatim: str
    path: str = "$"
    tuple_text: str | None = None

    def member(self, name: str) -> Json:
        """Return the object field with exactly this name."""
        quote = "'" if '"' in name else '"'
        return Json(self.parsed, self.verbatim, f"{self.path}[{quote}{name}{quote}]")

    def rendered(self) -> str:
        """Return a string's value, or any other value as JSON text; null if missing or JSON null."""
        return self.tuple_text or self._get("string")

    def json_type(self) -> str:
        """Return 'string', 'number', 'boolean', 'null', 'object' or 'array'; null if the value is missing."""
        return _json_type(self._get("variant"))

    def string(self) -> str:
        """Return the value if it is a JSON string, otherwise null."""
        return self._read(
            lambda rendered: f"if({_is_unambiguous_string(rendered)} AND {rendered} NOT IN ('true', 'false'), {rendered}, NULL)",
            lambda rendered: {"string": rendered},
        )

    def scalar(self) -> str:
        """Like `rendered`, but null for objects and arrays."""
        return self._read(
            lambda rendered: f"if(substr({rendered}, 1, 1) IN ('{{', '['), NULL, {rendered})",
            lambda rendered: {"string": rendered},
        )

    def text(self) -> str:
        """Return a string's value, or the source text of a number or boolean."""
        return self._read(
            lambda rendered: f"if({_is_unambiguous_string(rendered)}, {rendered}, NULL)",
            lambda rendered: {"string": rendered, "number": self._as_written()},
        )

    def flag(self) -> str:
        """Return the value if it is a JSON boolean; 1 and "true" are not coerced and yield null."""
        return self._read(
            lambda rendered: f"""if(_plain AND {rendered} IN ('true', 'false') AND NOT contains(_text, {rendered} || '"'),
                {rendered} = 'true', NULL)""",
            lambda rendered: {"boolean": f"{rendered} = 'true'"},
        )

    def integer(self) -> str:
        """Convert a number (truncated toward zero) or a digit string to a 64-bit integer; null on overflow."""
        # A cast also ignores control characters, but a plain payload contains none.
        return self._read(
            lambda rendered: f"if(_plain OR {rendered} RLIKE {_INTEGER}, try_cast({rendered} AS bigint), NULL)",
            lambda rendered: {
                "string": to_integer(rendered),
                "number": let(self._as_written(), _truncate_to_integer),
            },
        )

    def int32(self) -> str:
        """Like `integer`, but null unless the value fits in 32 bits."""
        return f"try_cast({self.integer()} AS int)"

    def number(self) -> str:
        """Convert a number or numeric string to a finite double."""
        return to_number(self.rendered())

    def time(self) -> str:
        """Parse an ISO-8601 string as a UTC timestamp."""
        return to_utc(self.rendered())

    def elements(self, extractor: Callable[[Json, str], str]) -> str:
        """Apply `extractor(element, position)` to each array element; null if the value is not an array."""
        verbatim = f"get({replace(self, parsed=self.verbatim)._get('array<variant>')}, _position)"
        body = extractor(Json("_element", verbatim), "_position")
        return (
            f"transform({self._get('array<variant>')}, (_element, _position) -> {body})"
        )

    def member_types(self) -> str:
        """Return a map from field name to `json_type`; null if the value is not an object."""
        types = f"transform_values({self._get('map<string, variant>')}, (_name, _member) -> {_json_type('_member')})"
        return f"transform_keys({types}, (_name, _type) -> {oversized.restore_field_name('_name', '_text')})"

    def _get(self, data_type: str) -> str:
        return f"try_variant_get({self.parsed}, {string_literal(self.path)}, '{data_type}')"

    def _as_written(self) -> str:
        return replace(self, parsed=self.verbatim)._get("string")

    def _read(
        self,
        fast_path: Callable[[str], str],
        fallbacks_by_type: Callable[[str], Mapping[str, str]],
    ) -> str:
        """Apply `fast_path` to the rendered text; if that yields null, use the fallback for the value's JSON type."""

        def convert(rendered: str) -> str:
            when_clauses = " ".join(
                f"WHEN '{type_name}' THEN {expression}"
                for type_name, expression in fallbacks_by_type(rendered).items()
            )
            fallback = let(
                self.json_type(),
                lambda json_type: f"CASE {json_type} {when_clauses} END",
            )
            return f"if({rendered} IS NULL, NULL, coalesce({fast_path(rendered)}, {fallback}))"

        return let(self.rendered(), convert)


class Payload:
    """One row's JSON payload, passed to the `with_json_fields` callback to build SQL expressions."""

    text = "_text"
    is_valid = "(_plain OR _checked IS NOT NULL)"

    def __init__(self) -> None:
        self.members: list[str] = []
        self.root = Json(
            parsed=f"if(_plain, {_parse_wrapped_in_array('_text')}, _checked)",
            verbatim=_parse_wrapped_in_array(
                f"""regexp_replace(coalesce(_fitted, _text), {_NEXT_NUMBER}, '$1"$2"')"""
            ),
            path="$[0]",
        )
        # Null for plain payloads, to avoid parsing them when they cannot contain the value.
        self.unless_plain = replace(self.root, parsed="_checked")

    def kind(self) -> str:
        """Classify the payload as 'object', 'array', 'scalar' (including JSON null), 'invalid' or 'null' (SQL NULL)."""
        return f"""CASE WHEN _plain THEN 'object' WHEN _text IS NULL THEN 'null' WHEN _checked IS NULL THEN 'invalid'
            ELSE CASE {_FIRST_CHARACTER} WHEN '{{' THEN 'object' WHEN '[' THEN 'array' ELSE 'scalar' END END"""

    def member(self, name: str) -> Json:
        """Return the top-level field with exactly this name."""
        if name not in self.members:
            self.members.append(name)
        return replace(
            self.root.member(name), tuple_text=f"_m{self.members.index(name)}"
        )

    def key(self, name: str) -> str:
        """Extract a top-level string or integer literal as text, so that 1 and "1" are the same key."""
        value = self.member(name)
        return f"if({value.rendered()} RLIKE {_INTEGER}, {value.rendered()}, {value.string()})"

    def field(self, dotted_path: str) -> Json:
        """Return the value at a dotted path, traversing objects only."""
        segments = dotted_path.split(".")
        return (
            self.member(dotted_path)
            if len(segments) == 1
            else reduce(Json.member, segments, self.unless_plain)
        )


def _is_unambiguous_string(rendered: str) -> str:
    return f"NOT contains({_NON_STRING_START}, substr({rendered}, 1, 1))"


def _truncate_to_integer(number: str) -> str:
    """Truncate a JSON number's text to an integer. Casting via double would lose precision for ids above 2^53."""
    return f"""CASE
        WHEN {number} NOT RLIKE '[eE]' THEN try_cast(substring_index({number}, '.', 1) AS bigint)
        WHEN abs(CAST({number} AS double)) < 1 THEN 0
        ELSE try_cast(try_cast({number} AS decimal(38, 19)) AS bigint) END"""


def _json_type(variant: str) -> str:
    types = """map('STR', 'string', 'BIG', 'number', 'DEC', 'number', 'DOU', 'number',
        'BOO', 'boolean', 'VOI', 'null', 'OBJ', 'object', 'ARR', 'array')"""
    return f"{types}[substr(schema_of_variant({variant}), 1, 3)]"


def _parse_wrapped_in_array(text: str) -> str:
    return f"try_parse_json(concat('[', {text}, ']'))"


_FIRST_CHARACTER = (
    r"if(startswith(_text, '{'), '{', regexp_extract(_text, '[^ \t\r\n]', 0))"
)

# Spark's parser ignores everything after the first value. Wrapping the text in brackets turns trailing
# content into a syntax error or a second element, unless it closes the bracket itself, so text containing
# `]` must also parse inside braces. The result is a single-element variant array, or null.
_STRICTLY_PARSED = let(
    _parse_wrapped_in_array("_text"),
    lambda wrapped: f"""if(
        try_variant_get({wrapped}, '$[1]') IS NULL AND {_FIRST_CHARACTER} != ''
            AND (NOT contains(_text, ']') OR try_parse_json(concat('{{"value":', _text, '}}')) IS NOT NULL),
        {wrapped}, NULL)""",
)


def with_json_fields(
    df: DataFrame,
    json_expr: str,
    extract_fields: Callable[[Payload], Mapping[str, str]],
) -> DataFrame:
    """Parse the JSON in `json_expr` and add the columns defined by `extract_fields`.

    The columns are emitted by a single-row generator to block predicate pushdown. With a plain
    projection, every filter on a field would be pushed down and re-evaluate its conversion.
    """
    payload = Payload()
    fields = extract_fields(payload)
    input_columns = [identifier(name) for name in df.columns]
    tuple_columns = [f"_m{index}" for index in range(len(payload.members))]
    df, is_plain = df.selectExpr("*", f"{json_expr} AS _text"), "false"
    if tuple_columns:
        field_names = ", ".join(map(string_literal, payload.members))
        df = df.selectExpr(
            "*", f"json_tuple(_text, {field_names}) AS ({', '.join(tuple_columns)})"
        )
        # `json_tuple` returns all nulls on a syntax error, so any non-null value means the whole object parsed.
        is_plain = f"coalesce({', '.join(tuple_columns)}) IS NOT NULL AND _text NOT RLIKE {_SPECIAL_CHAR_PATTERN}"
    validated_columns = [
        f"if({payload.is_valid}, coalesce({column}, {_extract_field_via_variant(payload, name)}), NULL) AS {column}"
        for column, name in zip(tuple_columns, payload.members, strict=True)
    ]
    may_exceed_limits = f"NOT _plain AND _parsed IS NULL AND octet_length(_text) >= {oversized.MAX_NUMBER_LENGTH}"
    reparsed = _parse_wrapped_in_array(oversized.shorten_long_numbers("_fitted"))
    field_exprs = ", ".join(
        f"{expression} AS {identifier(name)}" for name, expression in fields.items()
    )
    return (
        df.selectExpr("*", f"{is_plain} AS _plain")
        .selectExpr("*", f"if(_plain, NULL, {_STRICTLY_PARSED}) AS _parsed")
        .selectExpr(
            "*",
            f"if({may_exceed_limits}, {oversized.fit_to_parser_limits('_text')}, NULL) AS _fitted",
        )
        .selectExpr("*", f"if(_fitted IS NULL, _parsed, {reparsed}) AS _checked")
        .selectExpr(
            *input_columns, "_text", "_plain", "_fitted", "_checked", *validated_columns
        )
        .selectExpr(*input_columns, f"struct({field_exprs}) AS _fields")
        .selectExpr(*input_columns, "inline(array(_fields))")
    )


def _extract_field_via_variant(payload: Payload, name: str) -> str:
    """Extract a field when `json_tuple` fails on valid JSON, e.g. at its parser limits or on an unpaired surrogate."""
    value = payload.unless_plain.member(name)
    return f"coalesce(if(_fitted IS NULL, NULL, {value._as_written()}), {value.rendered()})"
