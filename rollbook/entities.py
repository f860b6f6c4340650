"""Parse raw rows into users, courses, enrollments and submissions.

A valid record is a raw row with an integer id and a JSON object payload. An invalid field
only nulls that column; an invalid id or payload invalidates the whole row.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from rollbook.functions.payload import Json, Payload, with_json_fields
from rollbook.functions.text import normalize_text, to_integer_id
from rollbook.operators.groups import latest_per_key
from rollbook.runtime import repartition_small_scan, stage_with_metrics

IS_VALID_RECORD = "(NOT bad_id AND payload_kind = 'object')"

# Compare the timestamps if both are present. Otherwise a true flag means not on time; a false flag is inconclusive.
_ON_TIME = (
    "coalesce(submitted_at <= due_at, if(late_flag OR missing_flag, false, NULL))"
)

# Number of hash buckets for tracking duplicate user ids, which bounds the broadcast size. False positives are harmless.
_DUPLICATE_HASH_SLOTS = 1 << 22


def _extract_payload_id(payload: Payload) -> dict[str, str]:
    return {"own_id": payload.key("id")}


def parse_raw_rows(
    raw_df: DataFrame,
    extract_fields: Callable[[Payload], Mapping[str, str]] = _extract_payload_id,
) -> DataFrame:
    """Add `bad_id`, `payload_kind` and the payload columns defined by `extract_fields` to every raw row.

    Extracts the payload's id as `own_id` by default, since reading a field is the cheapest way to validate an object.
    """
    parsed_df = with_json_fields(
        repartition_small_scan(raw_df),
        "raw_payload",
        lambda payload: {"payload_kind": payload.kind(), **extract_fields(payload)},
    )
    return parsed_df.selectExpr("*", f"{to_integer_id('id')} IS NULL AS bad_id")


@dataclass(frozen=True)
class Entity:
    """Typed column definitions for one feed.

    `fields` maps a column to its payload path and extractor. `derived` maps a column to a SQL expression
    and its source fields. Methods that take column names extract only those, or all if none are given.
    """

    feed: str
    id_column: str
    fields: Mapping[str, tuple[str, Callable[[Json], str]]]
    derived: Mapping[str, tuple[str, tuple[str, ...]]] = field(default_factory=dict)

    def inspect(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        """Parse rows with `parse_raw_rows`, adding the typed columns, the integer id and `raw_updated_at`."""
        columns = columns or (*self.fields, *self.derived)
        derived = {name: self.derived[name] for name in columns if name in self.derived}
        required_columns = {
            *columns,
            *(source for _, sources in derived.values() for source in sources),
        }

        def extract_fields(payload: Payload) -> dict[str, str]:
            return {
                name: extractor(payload.field(path))
                for name, (path, extractor) in self.fields.items()
                if name in required_columns
            }

        return parse_raw_rows(raw_df, extract_fields).selectExpr(
            "*",
            f"{to_integer_id('id')} AS {self.id_column}",
            "updated_at AS raw_updated_at",
            *(f"{expression} AS {name}" for name, (expression, _) in derived.items()),
        )

    def records(self, raw_df: DataFrame, *columns: str) -> DataFrame:
        return filter_valid_records(self.inspect(raw_df, *columns))


def filter_valid_records(parsed_df: DataFrame) -> DataFrame:
    """Filter `Entity.inspect` output to valid records, dropping the superseded raw columns and validation columns."""
    return parsed_df.filter(IS_VALID_RECORD).drop(
        "id", "raw_payload", "updated_at", "bad_id", "payload_kind"
    )


COURSE = Entity(
    "courses",
    "course_id",
    {
        "name": ("name", Json.text),
        "course_code": ("course_code", Json.text),
        "workflow_state": ("workflow_state", Json.text),
        "start_at": ("start_at", Json.time),
        "end_at": ("end_at", Json.time),
        "term_name": ("term.name", Json.text),
        "sis_course_id": ("sis_course_id", Json.text),
        "account_id": ("account_id", Json.integer),
    },
)

ENROLLMENT = Entity(
    "enrollments",
    "enrollment_id",
    {
        "user_id": ("user_id", Json.integer),
        "course_id": ("course_id", Json.integer),
        "status": ("status", Json.text),
    },
    {"status_normalized": (normalize_text("status"), ("status",))},
)

SUBMISSION = Entity(
    "submissions",
    "submission_id",
    {
        "user_id": ("user_id", Json.integer),
        "course_id": ("course_id", Json.integer),
        "assignment_id": ("assignment_id", Json.integer),
        "submitted_at": ("submitted_at", Json.time),
        "graded_at": ("graded_at", Json.time),
        "due_at": ("due_at", Json.time),
        "score": ("score", Json.number),
        "attempt": ("attempt", Json.int32),
        "late_flag": ("late", Json.flag),
        "missing_flag": ("missing", Json.flag),
        "workflow_state": ("workflow_state", Json.text),
    },
    {
        "on_time_flag": (
            _ON_TIME,
            ("submitted_at", "due_at", "late_flag", "missing_flag"),
        )
    },
)


def get_distinct_user_ids(raw_users_df: DataFrame) -> DataFrame:
    """Return the distinct integer user ids, including those of users with invalid payloads."""
    return (
        raw_users_df.selectExpr(f"{to_integer_id('id')} AS user_id")
        .filter("user_id IS NOT NULL")
        .distinct()
    )


def users(raw_users_df: DataFrame, **extractors: Callable[[Payload], str]) -> DataFrame:
    """Return the most recently ingested row per `user_id`, with one column per extractor.

    Duplicate ids are rare, and only their payloads are shuffled and compared. The result is materialized.
    """

    def add_user_id_and_bucket(df: DataFrame) -> DataFrame:
        bucket_expr = f"pmod(hash(id), {_DUPLICATE_HASH_SLOTS}) AS slot"
        return df.selectExpr(
            f"{to_integer_id('id')} AS user_id", bucket_expr, "*"
        ).filter("user_id IS NOT NULL")

    duplicate_ids_df = (
        add_user_id_and_bucket(raw_users_df)
        .groupBy("slot", "user_id")
        .count()
        .filter("count > 1")
    )
    duplicate_buckets_df = broadcast(
        duplicate_ids_df.selectExpr("slot", "true AS repeated").distinct()
    )
    flagged_df = add_user_id_and_bucket(repartition_small_scan(raw_users_df)).join(
        duplicate_buckets_df, "slot", "left"
    )
    parsed_df = with_json_fields(
        flagged_df,
        "raw_payload",
        lambda payload: {
            name: extractor(payload) for name, extractor in extractors.items()
        },
    )
    candidates_df = parsed_df.selectExpr(
        "*", "if(repeated, raw_payload, NULL) AS tie_break"
    )
    return stage_with_metrics(
        latest_per_key(
            candidates_df,
            ["user_id"],
            ["ingested_at", "tie_break"],
            keep=list(extractors),
        )
    )[0]
