"""Helpers for building Spark SQL expressions as strings.

The functions in this package take and return SQL strings. A string expression reaches the JVM in one
call, whereas a `Column` tree costs several calls per node, which adds seconds to wide projections.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to Columns, for DataFrame methods such as `agg` that do not accept SQL strings."""
    return [expr(expression) for expression in expressions]


def identifier(name: str) -> str:
    """Quote a column or field name."""
    return "`" + name.replace("`", "``") + "`"


def string_literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def to_naive_utc(timestamp: datetime) -> datetime:
    """Convert a datetime to naive UTC. Naive input is assumed to be UTC already."""
    return (
        timestamp
        if timestamp.tzinfo is None
        else timestamp.astimezone(UTC).replace(tzinfo=None)
    )


def time_literal(timestamp: datetime | None) -> str:
    """Build a `timestamp_ntz` literal. Unlike `lit`, it is independent of the session and system time zones."""
    if timestamp is None:
        return "CAST(NULL AS timestamp_ntz)"
    return f"TIMESTAMP_NTZ '{to_naive_utc(timestamp).isoformat(sep=' ')}'"


def let(value: str, body: Callable[[str], str]) -> str:
    """Build `body(value)` as a let binding, so `value` is evaluated once however often the body references it."""
    if value.isidentifier():
        return body(value)
    name = f"_v{zlib.crc32(value.encode()):x}"
    return f"transform(array({value}), {name} -> {body(name)})[0]"


def to_json(value: str) -> str:
    """Serialize a struct or array to JSON, including null fields."""
    return f"to_json({value}, map('ignoreNullFields', 'false'))"
