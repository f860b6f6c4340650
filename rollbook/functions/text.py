"""Strict string conversions. The SQL expressions return null for invalid input and never raise."""

from __future__ import annotations

import re
from contextlib import suppress
from datetime import datetime

from rollbook.functions.sql import let, to_naive_utc, string_literal, time_literal

# The code points with the Unicode property White_Space.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009"
    "\u200a\u2028\u2029\u202f\u205f\u3000"
)

_PADDING = r"\p{IsWhite_Space}*+"
_DIGITS = r"([+-]?\d++)"
_DECIMAL = r"([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?)"

# Extended ISO-8601. Group 1 is the local date and time, group 2 the UTC offset.
# A time zone is only allowed after a time of day, and year 0 is rejected.
_ISO_TIME = (
    r"(?!0000)(\d{4}-\d\d-\d\d(?:[T ]\d\d:\d\d(?::\d\d(?:\.\d+)?)?|(?![Z+-])))"
    r"(?:Z|([+-](?:[01]\d|2[0-3]):[0-5]\d))?"
)

# Fast path: the most common formats can be cast directly.
_SIMPLE_NUMBER = string_literal(r"\A\d{1,99}(?:\.\d++)?\z")
_SIMPLE_UTC_TIME = string_literal(r"\A2\d\d\d-\d\d-\d\dT\d\d:\d\d:\d\d(?:\.\d++)?Z\z")


def _extract_full_match(text: str, pattern: str, group: int = 1) -> str:
    """Extract a capture group if `pattern` matches the entire trimmed text, otherwise an empty string."""
    anchored_pattern = string_literal(rf"\A{_PADDING}{pattern}{_PADDING}\z")
    return f"regexp_extract({text}, {anchored_pattern}, {group})"


def _cast_if_matches(text: str, pattern: str, data_type: str) -> str:
    # A failed try_cast constructs an exception internally, so skip the cast for text that does not match.
    return let(
        _extract_full_match(text, pattern),
        lambda match: f"if({match} = '', NULL, try_cast({match} AS {data_type}))",
    )


def trim_whitespace(text: str) -> str:
    """Strip leading and trailing Unicode whitespace. Spark's `trim` removes only ASCII spaces."""
    return f"btrim({text}, {string_literal(WHITE_SPACE)})"


def normalize_text(text: str) -> str:
    """Trim and lowercase the text; null if the result is empty."""
    return let(
        f"lower({trim_whitespace(text)})",
        lambda normalized: f"if({normalized} = '', NULL, {normalized})",
    )


def to_integer_id(text: str) -> str:
    """Parse a 64-bit integer in canonical decimal form only: '007' and '+7' yield null."""
    number = f"try_cast({text} AS bigint)"
    return f"if(CAST({number} AS string) = {text}, {number}, NULL)"


def to_integer(text: str) -> str:
    """Parse digits as a 64-bit integer, allowing a sign and surrounding whitespace."""
    return _cast_if_matches(text, _DIGITS, "bigint")


def is_finite(number: str) -> str:
    """Check that a number is neither infinite nor NaN. Spark orders NaN above infinity."""
    return f"abs({number}) < double('infinity')"


def to_number(text: str) -> str:
    """Parse a decimal number as a finite double, allowing a sign, decimal point, exponent and surrounding whitespace."""

    def convert(value: str) -> str:
        fallback = let(
            _cast_if_matches(value, _DECIMAL, "double"),
            lambda number: f"if({is_finite(number)}, {number}, NULL)",
        )
        return f"if({value} IS NULL OR {value} RLIKE {_SIMPLE_NUMBER}, try_cast({value} AS double), {fallback})"

    return let(text, convert)


def to_utc(text: str) -> str:
    """Parse an ISO-8601 date or timestamp as a UTC `timestamp_ntz`. Text without a time zone is treated as UTC.

    The offset is subtracted explicitly because a cast to `timestamp_ntz` drops it, and a cast to
    `timestamp` depends on the session time zone. Timestamps outside the years 1 to 9999 yield null.
    """

    def null_if_out_of_range(utc: str) -> str:
        return f"if({utc} >= {time_literal(datetime.min)} AND {utc} <= {time_literal(datetime.max)}, {utc}, NULL)"

    def convert(value: str) -> str:
        local_time = _cast_if_matches(value, _ISO_TIME, "timestamp_ntz")
        offset = f"CAST(lpad({_extract_full_match(value, _ISO_TIME, 2)}, 6, '+00:00') AS INTERVAL HOUR TO MINUTE)"
        fast_path = f"try_cast(substring_index({value}, 'Z', 1) AS timestamp_ntz)"
        return f"if({value} IS NULL OR {value} RLIKE {_SIMPLE_UTC_TIME}, {fast_path}, {let(f'{local_time} - {offset}', null_if_out_of_range)})"

    return let(text, convert)


def hours_between(start: str, end: str) -> str:
    """Return `end` minus `start` in fractional hours. `timestampdiff` would apply the session time zone's DST rules."""
    return f"(CAST(CAST({end} - {start} AS decimal(18, 6)) AS double) / 3600)"


def parse_utc(text: str) -> datetime:
    """Parse a job argument using the same rules as `to_utc`. Raises `ValueError` for an invalid date or timestamp."""
    stripped = text.strip(WHITE_SPACE)
    if re.fullmatch(_ISO_TIME, stripped, re.ASCII):
        with suppress(ValueError, OverflowError):
            return to_naive_utc(datetime.fromisoformat(stripped))
    raise ValueError(f"not an ISO-8601 date or time: {text!r}")
